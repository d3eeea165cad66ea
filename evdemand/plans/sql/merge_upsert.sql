-- needs: staged_event_rows
-- Events staged from arrivals before 2026-07-15, upserted with the events
-- staged from arrivals since six hours before that (keys equal null-safely).
WITH target AS (
    SELECT * FROM staged_event_rows
    WHERE _kafka_timestamp < TIMESTAMP '2026-07-15 00:00:00'
    QUALIFY row_number() OVER (
        PARTITION BY station_id, session_id, event_timestamp, event_type
        ORDER BY _kafka_offset DESC, _kafka_timestamp DESC, _kafka_partition DESC) = 1
),
updates AS (
    SELECT * FROM staged_event_rows
    WHERE _kafka_timestamp >= TIMESTAMP '2026-07-14 18:00:00'
    QUALIFY row_number() OVER (
        PARTITION BY station_id, session_id, event_timestamp, event_type
        ORDER BY _kafka_offset DESC, _kafka_timestamp DESC, _kafka_partition DESC) = 1
)
SELECT t.* FROM target t
WHERE NOT EXISTS (
    SELECT 1 FROM updates u
    WHERE u.station_id IS NOT DISTINCT FROM t.station_id
      AND u.session_id IS NOT DISTINCT FROM t.session_id
      AND u.event_timestamp IS NOT DISTINCT FROM t.event_timestamp
      AND u.event_type IS NOT DISTINCT FROM t.event_type)
UNION ALL
SELECT * FROM updates
