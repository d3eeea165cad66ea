-- needs: fact_station_utilization
-- Utilization history of every registered station beside its neighbours', in time order.
SELECT f.station_id, f.timestamp_15min, f.utilization_pct, f.nearby_weighted_avg_utilization, f.cluster_saturation_pct
FROM fact_station_utilization f
WHERE f.station_id IN (SELECT station_id FROM stations)
ORDER BY f.station_id, f.timestamp_15min
