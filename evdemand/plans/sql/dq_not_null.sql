-- needs: stage_charger_events, stage_weather, stage_grid_prices, dim_station, dim_geography, fact_charging_sessions, fact_station_utilization, anomaly_flags
-- Null counts of the 20 not-null tests.
WITH calendar AS (
    SELECT CAST(s AS TIMESTAMP) AS date_time_15min
    FROM generate_series(TIMESTAMP '2026-07-01 00:00:00', TIMESTAMP '2026-07-30 23:45:00', INTERVAL 15 MINUTE) t(s)
)
SELECT 'stage_charger_events' AS table_name, 'event_id' AS column_name, CAST(count(*) FILTER (WHERE event_id IS NULL) AS BIGINT) AS violations FROM stage_charger_events
UNION ALL SELECT 'stage_charger_events', 'station_id', CAST(count(*) FILTER (WHERE station_id IS NULL) AS BIGINT) FROM stage_charger_events
UNION ALL SELECT 'stage_charger_events', 'event_type', CAST(count(*) FILTER (WHERE event_type IS NULL) AS BIGINT) FROM stage_charger_events
UNION ALL SELECT 'stage_charger_events', 'power_kw', CAST(count(*) FILTER (WHERE power_kw IS NULL) AS BIGINT) FROM stage_charger_events
UNION ALL SELECT 'stage_weather', 'weather_reading_id', CAST(count(*) FILTER (WHERE weather_reading_id IS NULL) AS BIGINT) FROM stage_weather
UNION ALL SELECT 'stage_weather', 'region_id', CAST(count(*) FILTER (WHERE region_id IS NULL) AS BIGINT) FROM stage_weather
UNION ALL SELECT 'stage_weather', 'temperature_c', CAST(count(*) FILTER (WHERE temperature_c IS NULL) AS BIGINT) FROM stage_weather
UNION ALL SELECT 'stage_grid_prices', 'pricing_id', CAST(count(*) FILTER (WHERE pricing_id IS NULL) AS BIGINT) FROM stage_grid_prices
UNION ALL SELECT 'stage_grid_prices', 'zone_id', CAST(count(*) FILTER (WHERE zone_id IS NULL) AS BIGINT) FROM stage_grid_prices
UNION ALL SELECT 'stage_grid_prices', 'price_per_kwh_usd', CAST(count(*) FILTER (WHERE price_per_kwh_usd IS NULL) AS BIGINT) FROM stage_grid_prices
UNION ALL SELECT 'dim_station', 'station_id', CAST(count(*) FILTER (WHERE station_id IS NULL) AS BIGINT) FROM dim_station
UNION ALL SELECT 'dim_station', 'latitude', CAST(count(*) FILTER (WHERE latitude IS NULL) AS BIGINT) FROM dim_station
UNION ALL SELECT 'dim_station', 'longitude', CAST(count(*) FILTER (WHERE longitude IS NULL) AS BIGINT) FROM dim_station
UNION ALL SELECT 'dim_date_time', 'date_time_15min', CAST(count(*) FILTER (WHERE date_time_15min IS NULL) AS BIGINT) FROM calendar
UNION ALL SELECT 'dim_geography', 'geo_key', CAST(count(*) FILTER (WHERE geo_key IS NULL) AS BIGINT) FROM dim_geography
UNION ALL SELECT 'fact_charging_sessions', 'session_id', CAST(count(*) FILTER (WHERE session_id IS NULL) AS BIGINT) FROM fact_charging_sessions
UNION ALL SELECT 'fact_charging_sessions', 'station_id', CAST(count(*) FILTER (WHERE station_id IS NULL) AS BIGINT) FROM fact_charging_sessions
UNION ALL SELECT 'fact_station_utilization', 'station_id', CAST(count(*) FILTER (WHERE station_id IS NULL) AS BIGINT) FROM fact_station_utilization
UNION ALL SELECT 'fact_station_utilization', 'utilization_pct', CAST(count(*) FILTER (WHERE utilization_pct IS NULL) AS BIGINT) FROM fact_station_utilization
UNION ALL SELECT 'anomaly_flags', 'anomaly_id', CAST(count(*) FILTER (WHERE anomaly_id IS NULL) AS BIGINT) FROM anomaly_flags
