-- One grid price per zone and stamp: the latest landing wins, then the
-- highest price; a null or absent peak flag reads as false.
WITH parsed AS (
    SELECT CAST(landed_at AS TIMESTAMP) AS landed_at,
           CASE WHEN json_type(content, '$.zone_id') = 'VARCHAR' THEN json_extract_string(content, '$.zone_id') END AS zone_id,
           CASE WHEN json_type(content, '$.timestamp') = 'VARCHAR'
                 AND regexp_matches(json_extract_string(content, '$.timestamp'),
                     '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|z|[+-]\d{2}(:?\d{2})?)?$')
                THEN CAST(timezone('UTC', TRY_CAST(json_extract_string(content, '$.timestamp') AS TIMESTAMPTZ)) AS TIMESTAMP) END AS pricing_timestamp,
           CASE WHEN json_type(content, '$.price_per_kwh_usd') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
                THEN CAST(json_extract(content, '$.price_per_kwh_usd') AS DOUBLE)
                WHEN json_type(content, '$.price_per_kwh_usd') = 'VARCHAR'
                THEN TRY_CAST(trim(json_extract_string(content, '$.price_per_kwh_usd')) AS DOUBLE) END AS price_per_kwh_usd,
           TRY_CAST(json_extract(content, '$.is_peak_hour') AS BOOLEAN) AS is_peak_hour
    FROM grid_price_files
    WHERE json_valid(content) AND json_type(content) = 'OBJECT'
)
SELECT md5(to_json([zone_id, strftime(pricing_timestamp, '%Y-%m-%d %H:%M:%S.%f')])) AS pricing_id,
       zone_id, pricing_timestamp, price_per_kwh_usd,
       coalesce(is_peak_hour, false) AS is_peak_hour,
       landed_at AS _kafka_timestamp
FROM parsed
WHERE zone_id IS NOT NULL AND pricing_timestamp IS NOT NULL AND price_per_kwh_usd IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY zone_id, pricing_timestamp ORDER BY landed_at DESC, price_per_kwh_usd DESC) = 1
