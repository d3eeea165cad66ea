-- Stageable charger messages, parsed and typed, before copies are collapsed.
WITH msgs AS (
    SELECT DISTINCT ON (msg_partition, msg_offset) msg_partition, msg_offset, create_time, msg_value
    FROM charger_messages
),
parsed AS (
    SELECT
        msg_partition, msg_offset, create_time, msg_value,
        CASE WHEN json_type(msg_value, '$.event_type') = 'VARCHAR' THEN json_extract_string(msg_value, '$.event_type') END AS event_type,
        CASE WHEN json_type(msg_value, '$.station_id') = 'VARCHAR' THEN json_extract_string(msg_value, '$.station_id') END AS station_id,
        CASE WHEN json_type(msg_value, '$.charger_id') NOT IN ('NULL') THEN json_extract_string(msg_value, '$.charger_id') END AS charger_id,
        CASE WHEN json_type(msg_value, '$.connector_type') NOT IN ('NULL') THEN json_extract_string(msg_value, '$.connector_type') END AS connector_type,
        CASE WHEN json_type(msg_value, '$.session_id') NOT IN ('NULL') THEN json_extract_string(msg_value, '$.session_id') END AS session_id,
        CASE WHEN json_type(msg_value, '$.user_id_hash') NOT IN ('NULL') THEN json_extract_string(msg_value, '$.user_id_hash') END AS user_id_hash,
        CASE WHEN json_type(msg_value, '$.energy_kwh_cumulative') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract(msg_value, '$.energy_kwh_cumulative') AS DOUBLE) END AS energy_kwh_cumulative,
        CASE WHEN json_type(msg_value, '$.power_kw') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract(msg_value, '$.power_kw') AS DOUBLE) END AS power_kw,
        CASE WHEN json_type(msg_value, '$.soc_pct') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(msg_value, '$.soc_pct') AS INTEGER)
             WHEN json_type(msg_value, '$.soc_pct') = 'DOUBLE' THEN TRY_CAST(trunc(CAST(json_extract(msg_value, '$.soc_pct') AS DOUBLE)) AS INTEGER) END AS soc_pct,
        json_type(msg_value, '$.timestamp') AS ts_type,
        json_extract_string(msg_value, '$.timestamp') AS ts_text
    FROM msgs
    WHERE msg_value IS NOT NULL AND json_valid(msg_value) AND json_type(msg_value) = 'OBJECT'
),
typed AS (
    SELECT *,
        CASE WHEN regexp_matches(ts_text, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|z|[+-]\d{2}(:?\d{2})?)?$')
             THEN timezone('UTC', TRY_CAST(ts_text AS TIMESTAMPTZ)) END AS event_timestamp
    FROM parsed
    WHERE event_type IS NOT NULL AND station_id IS NOT NULL AND ts_type IS NOT NULL AND ts_type <> 'NULL'
)
SELECT
    md5(to_json([station_id, session_id, strftime(event_timestamp, '%Y-%m-%d %H:%M:%S.%f'), event_type])) AS event_id,
    event_type, station_id, charger_id, connector_type,
    CAST(event_timestamp AS TIMESTAMP) AS event_timestamp,
    session_id, energy_kwh_cumulative, power_kw, soc_pct, user_id_hash,
    CAST(create_time AS TIMESTAMP) AS _kafka_timestamp,
    CAST(msg_offset AS BIGINT) AS _kafka_offset,
    CAST(msg_partition AS INTEGER) AS _kafka_partition
FROM typed
WHERE event_timestamp IS NOT NULL
