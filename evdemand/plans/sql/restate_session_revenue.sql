-- needs: pair_session_events, stage_weather, stage_grid_prices, fact_charging_sessions
-- Sessions whose price differs from the one that had landed when they ended.
WITH landed AS (
    SELECT CAST(landed_at AS TIMESTAMP) AS landed_at, json_extract_string(content, '$.zone_id') AS zone_id,
           CAST(timezone('UTC', TRY_CAST(json_extract_string(content, '$.timestamp') AS TIMESTAMPTZ)) AS TIMESTAMP) AS at,
           TRY_CAST(json_extract_string(content, '$.price_per_kwh_usd') AS DOUBLE) AS price
    FROM grid_price_files WHERE json_valid(content) AND json_type(content) = 'OBJECT'
),
b AS (
    SELECT f.session_id, f.station_id, f.session_start, f.energy_kwh, f.price_per_kwh_usd AS final_price,
           last(l.price ORDER BY l.landed_at, l.price) AS booked_price
    FROM fact_charging_sessions f LEFT JOIN stations s ON s.station_id = f.station_id
    LEFT JOIN landed l ON l.zone_id = s.utility_zone AND l.at = time_bucket(INTERVAL 5 MINUTE, f.session_start)
         AND l.landed_at <= f.session_end AND l.price IS NOT NULL
    GROUP BY ALL
)
SELECT session_id, station_id, session_start, energy_kwh, booked_price, final_price,
       energy_kwh * coalesce(booked_price, 0) AS booked_revenue, energy_kwh * coalesce(final_price, 0) AS final_revenue,
       energy_kwh * coalesce(final_price, 0) - energy_kwh * coalesce(booked_price, 0) AS revenue_change
FROM b WHERE booked_price IS DISTINCT FROM final_price
