-- Ordered station pairs within 3 km by haversine distance, ranked per focal station.
WITH d AS (
    SELECT a.station_id AS focal_station_id, b.station_id AS neighbor_station_id,
           CAST(b.max_capacity_kw AS DOUBLE) AS neighbor_capacity_kw,
           CAST(b.total_connectors AS INTEGER) AS neighbor_connectors,
           2 * 6371.0 * asin(sqrt(least(1.0,
               pow(sin(radians(b.latitude - a.latitude) / 2), 2)
               + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2)
           ))) AS dist
    FROM stations a JOIN stations b ON a.station_id <> b.station_id
)
SELECT focal_station_id, neighbor_station_id, neighbor_capacity_kw, neighbor_connectors,
       round(dist, 3) AS distance_km,
       CAST(row_number() OVER (PARTITION BY focal_station_id ORDER BY dist, neighbor_station_id) AS INTEGER) AS neighbor_rank
FROM d
WHERE dist <= 3.0
