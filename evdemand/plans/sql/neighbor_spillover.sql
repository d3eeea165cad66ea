-- needs: stage_charger_events, station_utilization_15min, station_pairs
-- How often a neighbour's utilization rises after slots in which the focal station was saturated, or not.
WITH u AS (SELECT station_id, timestamp_15min AS slot, utilization_pct AS pct, 1 AS seen FROM station_utilization_15min),
c AS (
    SELECT p.focal_station_id, p.neighbor_station_id, p.distance_km, f.pct >= 80 AS saturated,
           CASE WHEN a.seen IS NULL THEN 0 ELSE a.pct END AS now, CASE WHEN b.seen IS NULL THEN 0 ELSE b.pct END AS next
    FROM station_pairs p
    JOIN u f ON f.station_id = p.focal_station_id
    LEFT JOIN u a ON a.station_id = p.neighbor_station_id AND a.slot = f.slot
    LEFT JOIN u b ON b.station_id = p.neighbor_station_id AND b.slot = f.slot + INTERVAL 15 MINUTE
    WHERE p.neighbor_capacity_kw <> 0 AND f.pct IS NOT NULL AND f.slot < (SELECT max(slot) FROM u)
),
t AS (
    SELECT focal_station_id, neighbor_station_id, distance_km,
           count(*) FILTER (saturated) AS saturated_slots, count(*) FILTER (saturated AND next > now) AS saturated_rises,
           count(*) FILTER (NOT saturated) AS other_slots, count(*) FILTER (NOT saturated AND next > now) AS other_rises
    FROM c WHERE now IS NOT NULL AND next IS NOT NULL
    GROUP BY ALL
)
SELECT *, saturated_rises / saturated_slots AS saturated_rise_rate,
       CASE WHEN other_slots > 0 THEN other_rises / other_slots END AS other_rise_rate
FROM t WHERE saturated_slots > 0
