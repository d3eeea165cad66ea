-- needs: ml_training_dataset, time_split
-- Previous-slot forecast scored on the test split, per station.
WITH s AS (
    SELECT d.station_id, d.target_utilization_pct AS y, coalesce(d.util_lag_15min, 0.0) AS p
    FROM ml_training_dataset d
    JOIN time_split t USING (station_id, timestamp_15min)
    WHERE t.split = 'test'
)
SELECT station_id, CAST(count(*) AS BIGINT) AS n_rows,
       avg(abs(y - p)) AS mae,
       sqrt(avg((y - p) * (y - p))) AS rmse,
       100 * avg(abs((y - p) / y)) FILTER (WHERE y > 5) AS mape,
       CAST(count(*) FILTER (WHERE y > 5) AS BIGINT) AS mape_rows
FROM s GROUP BY station_id
