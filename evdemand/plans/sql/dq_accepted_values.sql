-- needs: stage_charger_events, anomaly_flags
-- Event and anomaly types outside their accepted sets, with counts.
SELECT 'stage_charger_events' AS table_name, 'event_type' AS column_name, event_type AS value,
       CAST(count(*) AS BIGINT) AS occurrences
FROM stage_charger_events
WHERE event_type IS NOT NULL AND event_type NOT IN ('SESSION_START', 'HEARTBEAT', 'SESSION_END')
GROUP BY event_type
UNION ALL
SELECT 'anomaly_flags', 'anomaly_type', anomaly_type, CAST(count(*) AS BIGINT)
FROM anomaly_flags
WHERE anomaly_type IS NOT NULL
  AND anomaly_type NOT IN ('GHOST_SESSION', 'CAPACITY_BREACH', 'DEMAND_SPIKE', 'CLUSTER_OVERLOAD')
GROUP BY anomaly_type
