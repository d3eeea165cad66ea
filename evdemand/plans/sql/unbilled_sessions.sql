-- needs: stage_charger_events, pair_session_events, stage_grid_prices
-- Sessions with metered energy that have no start/end pair.
WITH s AS (
    SELECT session_id, station_id, min(event_timestamp) AS first_event, max(event_timestamp) AS last_event,
           max(energy_kwh_cumulative) AS energy_kwh, list(event_type) AS types
    FROM stage_charger_events
    WHERE session_id IS NOT NULL AND event_type IN ('SESSION_START', 'HEARTBEAT', 'SESSION_END')
    GROUP BY session_id, station_id
)
SELECT s.session_id, s.station_id,
       CASE WHEN NOT list_contains(types, 'SESSION_START') THEN 'no_start'
            WHEN NOT list_contains(types, 'SESSION_END') THEN 'no_end' ELSE 'bad_duration' END AS reason,
       first_event, last_event, energy_kwh, g.price_per_kwh_usd,
       energy_kwh * coalesce(g.price_per_kwh_usd, 0) AS estimated_revenue
FROM s LEFT JOIN stations t USING (station_id)
LEFT JOIN stage_grid_prices g ON g.zone_id = t.utility_zone AND g.pricing_timestamp = time_bucket(INTERVAL 5 MINUTE, first_event)
WHERE energy_kwh > 0
  AND NOT EXISTS (FROM pair_session_events p WHERE p.session_id = s.session_id AND p.station_id = s.station_id)
