-- needs: stage_charger_events
-- Station load per 15-minute slot. Power is summed in exact micro-kW
-- integers and rounded half away from zero with integer arithmetic.
WITH ev AS (
    SELECT station_id,
           time_bucket(INTERVAL 15 MINUTE, event_timestamp) AS timestamp_15min,
           session_id,
           CAST(round(power_kw * 1000000) AS HUGEINT) AS p
    FROM stage_charger_events
    WHERE event_type IN ('SESSION_START', 'HEARTBEAT')
),
agg AS (
    SELECT station_id, timestamp_15min,
           count(DISTINCT session_id) AS active_sessions,
           sum(p) AS s, max(p) AS mx, count(p) AS n
    FROM ev GROUP BY station_id, timestamp_15min
),
j AS (
    SELECT a.*, st.total_connectors AS conn,
           CAST(round(st.max_capacity_kw * 1000000) AS HUGEINT) AS cap
    FROM agg a LEFT JOIN stations st USING (station_id)
)
SELECT station_id, CAST(timestamp_15min AS TIMESTAMP) AS timestamp_15min,
       CAST(active_sessions AS BIGINT) AS active_sessions,
       CASE WHEN n > 0 THEN sign(s) * ((2 * abs(s) * 100 + n * 1000000) // (2 * n * 1000000)) / 100.0 END::DOUBLE AS avg_power_kw,
       (sign(mx) * ((2 * abs(mx) * 100 + 1000000) // 2000000) / 100.0)::DOUBLE AS peak_power_kw,
       (sign(s) * ((2 * abs(s) * 100 + 1000000) // 2000000) / 100.0)::DOUBLE AS total_power_kw,
       CASE WHEN conn IS NOT NULL THEN CAST(greatest(conn - active_sessions, 0) AS INTEGER) END AS available_connectors,
       CASE WHEN cap IS NOT NULL AND cap <> 0 AND s IS NOT NULL
            THEN least(100.0, sign(s) * ((2 * abs(s) * 1000 + cap) // (2 * cap)) / 10.0) END::DOUBLE AS utilization_pct,
       CAST(hour(timestamp_15min) AS INTEGER) AS hour_of_day,
       CAST(dayofweek(timestamp_15min) AS INTEGER) AS day_of_week,
       dayofweek(timestamp_15min) IN (0, 6) AS is_weekend
FROM j
