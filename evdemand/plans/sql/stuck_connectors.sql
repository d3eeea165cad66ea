-- needs: stage_charger_events
-- Runs of zero-power readings in a session that last 15 minutes or more.
WITH e AS (
    SELECT *, event_type <> 'SESSION_END' AND power_kw = 0 AS idle,
           CASE event_type WHEN 'SESSION_START' THEN 0 WHEN 'HEARTBEAT' THEN 1 ELSE 2 END AS rank
    FROM stage_charger_events
    WHERE session_id IS NOT NULL
      AND (event_type = 'SESSION_END' OR (event_type IN ('SESSION_START', 'HEARTBEAT') AND power_kw IS NOT NULL))
),
n AS (
    SELECT *, row_number() OVER w AS i, row_number() OVER (PARTITION BY station_id, session_id, idle ORDER BY event_timestamp, rank) AS j,
           lead(event_timestamp) OVER w AS following
    FROM e WINDOW w AS (PARTITION BY station_id, session_id ORDER BY event_timestamp, rank)
),
r AS (
    SELECT station_id, session_id, first(charger_id ORDER BY i) AS charger_id, min(event_timestamp) AS stall_start,
           coalesce(last(following ORDER BY i), max(event_timestamp)) AS stall_end, count(*) AS zero_readings
    FROM n WHERE idle GROUP BY station_id, session_id, i - j
)
SELECT station_id, session_id, charger_id, stall_start, stall_end,
       (epoch_us(stall_end) - epoch_us(stall_start)) / 60000000.0 AS stalled_minutes, zero_readings
FROM r WHERE stall_end - stall_start >= INTERVAL 15 MINUTE
