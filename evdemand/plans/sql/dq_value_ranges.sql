-- needs: fact_charging_sessions, fact_station_utilization
-- Negative energy, durations outside (0, 1440] minutes, utilization outside 0-100.
SELECT 'negative_energy' AS check_name, session_id, station_id, CAST(NULL AS TIMESTAMP) AS timestamp_15min,
       CAST(energy_kwh AS DOUBLE) AS value
FROM fact_charging_sessions WHERE energy_kwh < 0
UNION ALL
SELECT 'duration_out_of_range', session_id, station_id, CAST(NULL AS TIMESTAMP), CAST(duration_minutes AS DOUBLE)
FROM fact_charging_sessions WHERE duration_minutes <= 0 OR duration_minutes > 1440
UNION ALL
SELECT 'utilization_out_of_range', CAST(NULL AS VARCHAR), station_id, timestamp_15min, utilization_pct
FROM fact_station_utilization WHERE utilization_pct < 0 OR utilization_pct > 100
