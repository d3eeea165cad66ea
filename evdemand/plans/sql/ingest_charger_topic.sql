-- Every message once per (partition, offset), payload kept as text.
SELECT DISTINCT ON (msg_partition, msg_offset)
       CAST(msg_partition AS INTEGER) AS msg_partition, CAST(msg_offset AS BIGINT) AS msg_offset,
       topic, msg_key, msg_value AS record_content, CAST(create_time AS TIMESTAMP) AS create_time
FROM charger_messages
