-- needs: fact_station_utilization
-- Mean utilization per station over hours 17 to 21.
SELECT station_id, avg(utilization_pct) AS peak_avg_utilization_pct, CAST(count(*) AS BIGINT) AS peak_rows
FROM fact_station_utilization
WHERE hour_of_day BETWEEN 17 AND 21
GROUP BY station_id
