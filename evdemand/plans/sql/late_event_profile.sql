-- needs: stage_charger_events
-- Arrival delay per station and event date.
SELECT station_id, CAST(event_timestamp AS DATE) AS event_date,
       CAST(count(*) AS BIGINT) AS events,
       CAST(count(*) FILTER (WHERE epoch_us(_kafka_timestamp) - epoch_us(event_timestamp) > 7200000000) AS BIGINT) AS late_events,
       CAST(count(*) FILTER (WHERE epoch_us(_kafka_timestamp) - epoch_us(event_timestamp) > 172800000000) AS BIGINT) AS very_late_events,
       CAST(max(trunc((epoch_us(_kafka_timestamp) - epoch_us(event_timestamp)) / 1000000.0)) AS BIGINT) AS max_delay_seconds
FROM stage_charger_events
GROUP BY station_id, CAST(event_timestamp AS DATE)
