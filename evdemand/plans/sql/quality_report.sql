-- needs: dq_not_null, dq_unique_keys, dq_accepted_values, dq_station_relationship, fact_charging_sessions, fact_station_utilization, dq_pair_symmetry
-- All 34 data tests with a violation count and a pass flag.
WITH tests AS (
    SELECT 'not_null' AS check_type, table_name, column_name, violations FROM dq_not_null
    UNION ALL
    SELECT 'unique', t.table_name, t.column_name, CAST(coalesce(u.n, 0) AS BIGINT)
    FROM (VALUES ('stage_charger_events', 'event_id'), ('stage_weather', 'weather_reading_id'),
                 ('stage_grid_prices', 'pricing_id'), ('dim_station', 'station_id'),
                 ('dim_date_time', 'date_time_15min'), ('dim_geography', 'geo_key'),
                 ('anomaly_flags', 'anomaly_id')) t(table_name, column_name)
    LEFT JOIN (SELECT table_name, column_name, count(*) AS n FROM dq_unique_keys GROUP BY table_name, column_name) u
           USING (table_name, column_name)
    UNION ALL
    SELECT 'accepted_values', t.table_name, t.column_name, CAST(coalesce(a.n, 0) AS BIGINT)
    FROM (VALUES ('stage_charger_events', 'event_type'), ('anomaly_flags', 'anomaly_type')) t(table_name, column_name)
    LEFT JOIN (SELECT table_name, column_name, count(*) AS n FROM dq_accepted_values GROUP BY table_name, column_name) a
           USING (table_name, column_name)
    UNION ALL
    SELECT 'relationship', 'fact_charging_sessions', 'station_id', CAST(count(*) AS BIGINT) FROM dq_station_relationship
    UNION ALL
    SELECT 'range', 'fact_charging_sessions', 'energy_kwh', CAST(count(*) FILTER (WHERE energy_kwh < 0) AS BIGINT)
    FROM fact_charging_sessions
    UNION ALL
    SELECT 'range', 'fact_charging_sessions', 'duration_minutes',
           CAST(count(*) FILTER (WHERE duration_minutes <= 0 OR duration_minutes > 1440) AS BIGINT)
    FROM fact_charging_sessions
    UNION ALL
    SELECT 'range', 'fact_station_utilization', 'utilization_pct',
           CAST(count(*) FILTER (WHERE utilization_pct < 0 OR utilization_pct > 100) AS BIGINT)
    FROM fact_station_utilization
    UNION ALL
    SELECT 'symmetry', 'station_pairs', 'distance_km', CAST(count(*) AS BIGINT) FROM dq_pair_symmetry
)
SELECT check_type, table_name, column_name, violations, violations = 0 AS passed FROM tests
