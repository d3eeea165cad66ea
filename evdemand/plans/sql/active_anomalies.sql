-- needs: anomaly_flags
-- Unresolved flags, newest first.
SELECT station_id, detected_at, anomaly_type, severity, description
FROM anomaly_flags
WHERE NOT is_resolved
ORDER BY detected_at DESC, station_id, anomaly_type
