-- needs: staged_event_rows, stage_charger_events
-- Staged events that arrived after the newest row of the table staged from
-- messages that arrived before 2026-07-15 (every row when that table is empty).
WITH target AS (
    SELECT * FROM staged_event_rows
    WHERE _kafka_timestamp < TIMESTAMP '2026-07-15 00:00:00'
    QUALIFY row_number() OVER (
        PARTITION BY station_id, session_id, event_timestamp, event_type
        ORDER BY _kafka_offset DESC, _kafka_timestamp DESC, _kafka_partition DESC) = 1
),
mark AS (SELECT max(_kafka_timestamp) AS m FROM target)
SELECT s.* FROM stage_charger_events s, mark
WHERE mark.m IS NULL OR s._kafka_timestamp > mark.m
