-- needs: staged_event_rows
-- Staged charger events: the latest copy per event key.
SELECT *
FROM staged_event_rows
QUALIFY row_number() OVER (
    PARTITION BY station_id, session_id, event_timestamp, event_type
    ORDER BY _kafka_offset DESC, _kafka_timestamp DESC, _kafka_partition DESC) = 1
