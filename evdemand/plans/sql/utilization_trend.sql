-- needs: fact_station_utilization
-- Mean utilization per calendar day over the slots that exist.
SELECT CAST(timestamp_15min AS DATE) AS calendar_date,
       avg(utilization_pct) AS avg_utilization_pct,
       CAST(count(*) AS BIGINT) AS slot_rows
FROM fact_station_utilization
GROUP BY CAST(timestamp_15min AS DATE)
