-- needs: stage_charger_events
-- Every start paired with every end of the same session and station.
WITH s AS (
    SELECT session_id, station_id, charger_id, connector_type, user_id_hash,
           event_timestamp AS session_start, soc_pct AS start_soc_pct
    FROM stage_charger_events
    WHERE event_type = 'SESSION_START' AND session_id IS NOT NULL AND station_id IS NOT NULL
),
e AS (
    SELECT session_id, station_id, event_timestamp AS session_end,
           coalesce(energy_kwh_cumulative, 0.0) AS energy_kwh, soc_pct AS end_soc_pct
    FROM stage_charger_events
    WHERE event_type = 'SESSION_END' AND session_id IS NOT NULL AND station_id IS NOT NULL
),
p AS (
    SELECT s.*, e.session_end, e.energy_kwh, e.end_soc_pct,
           CAST(date_diff('minute', date_trunc('minute', s.session_start), date_trunc('minute', e.session_end)) AS INTEGER) AS duration_minutes
    FROM s JOIN e USING (session_id, station_id)
)
SELECT session_id, station_id, charger_id, connector_type, user_id_hash, session_start, session_end,
       duration_minutes, energy_kwh, start_soc_pct, end_soc_pct
FROM p
WHERE duration_minutes > 0 AND duration_minutes < 1440
