-- needs: ml_training_dataset
-- Each station's newest 96 training rows, rank 1 the newest.
SELECT station_id, timestamp_15min,
       CAST(row_number() OVER (PARTITION BY station_id ORDER BY timestamp_15min DESC) AS INTEGER) AS recency_rank
FROM ml_training_dataset
QUALIFY recency_rank <= 96
