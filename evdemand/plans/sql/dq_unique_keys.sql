-- needs: stage_charger_events, stage_weather, stage_grid_prices, dim_station, dim_geography, anomaly_flags
-- Key values that occur more than once in the seven uniqueness tests.
WITH calendar AS (
    SELECT CAST(s AS TIMESTAMP) AS date_time_15min
    FROM generate_series(TIMESTAMP '2026-07-01 00:00:00', TIMESTAMP '2026-07-30 23:45:00', INTERVAL 15 MINUTE) t(s)
),
keyed AS (
    SELECT 'stage_charger_events' AS table_name, 'event_id' AS column_name, event_id AS key_value FROM stage_charger_events
    UNION ALL SELECT 'stage_weather', 'weather_reading_id', weather_reading_id FROM stage_weather
    UNION ALL SELECT 'stage_grid_prices', 'pricing_id', pricing_id FROM stage_grid_prices
    UNION ALL SELECT 'dim_station', 'station_id', station_id FROM dim_station
    UNION ALL SELECT 'dim_date_time', 'date_time_15min', strftime(date_time_15min, '%Y-%m-%d %H:%M:%S') FROM calendar
    UNION ALL SELECT 'dim_geography', 'geo_key', geo_key FROM dim_geography
    UNION ALL SELECT 'anomaly_flags', 'anomaly_id', anomaly_id FROM anomaly_flags
)
SELECT table_name, column_name, key_value, CAST(count(*) AS BIGINT) AS occurrences
FROM keyed
WHERE key_value IS NOT NULL
GROUP BY table_name, column_name, key_value
HAVING count(*) > 1
