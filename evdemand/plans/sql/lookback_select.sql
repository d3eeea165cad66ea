-- needs: staged_event_rows, stage_charger_events
-- Staged events newer than the latest utilization slot built from arrivals
-- before 2026-07-15, minus a 2-hour lookback (every row when there is none).
WITH target AS (
    SELECT * FROM staged_event_rows
    WHERE _kafka_timestamp < TIMESTAMP '2026-07-15 00:00:00'
    QUALIFY row_number() OVER (
        PARTITION BY station_id, session_id, event_timestamp, event_type
        ORDER BY _kafka_offset DESC, _kafka_timestamp DESC, _kafka_partition DESC) = 1
),
mark AS (
    SELECT max(time_bucket(INTERVAL 15 MINUTE, event_timestamp)) AS m
    FROM target WHERE event_type IN ('SESSION_START', 'HEARTBEAT')
)
SELECT s.* FROM stage_charger_events s, mark
WHERE mark.m IS NULL OR s.event_timestamp > mark.m - INTERVAL 2 HOUR
