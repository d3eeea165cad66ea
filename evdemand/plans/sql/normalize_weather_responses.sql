-- One weather reading per successful API call. An absent key gives 0, an
-- explicit null or a value that is not a number gives null.
WITH ok AS (
    SELECT region_id, CAST(fetched_at AS TIMESTAMP) AS fetched_at, body
    FROM weather_responses
    WHERE http_status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
)
SELECT region_id, fetched_at,
       time_bucket(INTERVAL 15 MINUTE, fetched_at) AS reading_timestamp,
       CASE WHEN json_type(body, '$.current.temperature_2m') IS NULL THEN 0.0
            WHEN json_type(body, '$.current.temperature_2m') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
            THEN CAST(json_extract(body, '$.current.temperature_2m') AS DOUBLE) END AS temperature_c,
       CASE WHEN json_type(body, '$.current.precipitation') IS NULL THEN 0.0
            WHEN json_type(body, '$.current.precipitation') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
            THEN CAST(json_extract(body, '$.current.precipitation') AS DOUBLE) END AS precipitation_mm,
       CASE WHEN json_type(body, '$.current.wind_speed_10m') IS NULL THEN 0.0
            WHEN json_type(body, '$.current.wind_speed_10m') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
            THEN CAST(json_extract(body, '$.current.wind_speed_10m') AS DOUBLE) END AS wind_speed_kmh,
       CASE WHEN json_type(body, '$.current.cloud_cover') IS NULL THEN 0
            WHEN json_type(body, '$.current.cloud_cover') IN ('UBIGINT', 'BIGINT')
            THEN CAST(json_extract(body, '$.current.cloud_cover') AS INTEGER)
            WHEN json_type(body, '$.current.cloud_cover') = 'DOUBLE'
            THEN CAST(trunc(CAST(json_extract(body, '$.current.cloud_cover') AS DOUBLE)) AS INTEGER) END AS cloud_cover_pct
FROM ok
