-- needs: fact_station_utilization
-- Mean utilization by station, weekday (0 = Sunday) and hour.
SELECT station_id, day_of_week, hour_of_day,
       avg(utilization_pct) AS avg_utilization_pct,
       CAST(count(*) AS BIGINT) AS slot_rows
FROM fact_station_utilization
GROUP BY station_id, day_of_week, hour_of_day
