-- Time-of-use price and peak flag for every zone and 5-minute slot of July 2026.
WITH zones AS (SELECT DISTINCT utility_zone AS zone_id FROM stations WHERE utility_zone IS NOT NULL),
slots AS (
    SELECT CAST(s AS TIMESTAMP) AS pricing_timestamp
    FROM generate_series(TIMESTAMP '2026-07-01 00:00:00', TIMESTAMP '2026-07-30 23:55:00', INTERVAL 5 MINUTE) t(s)
)
SELECT zone_id, pricing_timestamp,
       CASE WHEN hour(pricing_timestamp) BETWEEN 16 AND 20 THEN 0.18
            WHEN hour(pricing_timestamp) IN (22, 23, 0, 1, 2, 3, 4, 5) THEN 0.06
            ELSE 0.10 END::DOUBLE AS price_per_kwh_usd,
       hour(pricing_timestamp) BETWEEN 16 AND 20 AS is_peak_hour
FROM zones, slots
