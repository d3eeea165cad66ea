-- needs: fact_station_utilization
-- Each known station's latest slot with its name, type and coordinates.
SELECT f.station_id, s.station_name, s.station_type, s.latitude, s.longitude, f.timestamp_15min,
       f.utilization_pct, f.active_sessions, f.total_power_kw, f.nearby_avg_utilization,
       f.cluster_saturation_pct, f.isolation_score
FROM fact_station_utilization f
JOIN stations s ON s.station_id = f.station_id
QUALIFY row_number() OVER (PARTITION BY f.station_id ORDER BY f.timestamp_15min DESC) = 1
