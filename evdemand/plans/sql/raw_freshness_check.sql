-- Raw telemetry rows (one per partition and offset) that arrived in the
-- 6 hours up to 2026-07-31 02:00.
SELECT TIMESTAMP '2026-07-31 02:00:00' AS as_of,
       CAST(count(*) AS BIGINT) AS recent_rows,
       count(*) > 0 AS passed
FROM (SELECT DISTINCT msg_partition, msg_offset, create_time FROM charger_messages)
WHERE create_time >= TIMESTAMP '2026-07-30 20:00:00' AND create_time <= TIMESTAMP '2026-07-31 02:00:00'
