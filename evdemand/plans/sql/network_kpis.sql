-- needs: station_snapshot, anomaly_flags
-- Network headline figures as one row.
SELECT CAST(count(*) AS BIGINT) AS total_stations,
       avg(utilization_pct) AS avg_utilization_pct,
       CAST(count(*) FILTER (WHERE utilization_pct > 80) AS BIGINT) AS stations_above_80,
       (SELECT CAST(count(*) AS BIGINT) FROM anomaly_flags WHERE NOT is_resolved) AS active_anomalies,
       avg(latitude) AS center_latitude,
       avg(longitude) AS center_longitude
FROM station_snapshot
