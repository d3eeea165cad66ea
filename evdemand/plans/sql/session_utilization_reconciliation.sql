-- needs: stage_charger_events, pair_session_events
-- Metered energy and the integral of power over each session, per station and start date.
WITH s AS (
    SELECT * FROM pair_session_events
    QUALIFY row_number() OVER (PARTITION BY session_id, station_id ORDER BY session_start, session_end) = 1
),
r AS (
    SELECT s.session_id, s.station_id, s.session_start, s.session_end, s.energy_kwh, e.event_timestamp AS moment, avg(e.power_kw) AS kw
    FROM s JOIN stage_charger_events e ON e.session_id = s.session_id AND e.station_id = s.station_id
     AND e.event_type IN ('SESSION_START', 'HEARTBEAT') AND e.power_kw IS NOT NULL
     AND e.event_timestamp BETWEEN s.session_start AND s.session_end
    GROUP BY ALL
),
points AS (
    SELECT * FROM r
    UNION ALL SELECT session_id, station_id, session_start, session_end, energy_kwh, session_start, arg_min(kw, moment) FROM r GROUP BY ALL
    UNION ALL SELECT session_id, station_id, session_start, session_end, energy_kwh, session_end, arg_max(kw, moment) FROM r GROUP BY ALL
),
steps AS (
    SELECT *, coalesce((kw + lag(kw) OVER w) / 2 * (epoch_us(moment) - lag(epoch_us(moment)) OVER w) / 3600000000.0, 0) AS kwh
    FROM points WINDOW w AS (PARTITION BY session_id, station_id ORDER BY moment)
),
sums AS (SELECT session_id, station_id, session_start, energy_kwh, sum(kwh) AS kwh FROM steps GROUP BY ALL)
SELECT station_id, CAST(session_start AS DATE) AS session_date, count(*) AS sessions, sum(energy_kwh) AS metered_kwh,
       sum(kwh) AS integrated_kwh, CASE WHEN sum(kwh) <> 0 THEN sum(energy_kwh) / sum(kwh) END AS meter_ratio
FROM sums GROUP BY ALL
