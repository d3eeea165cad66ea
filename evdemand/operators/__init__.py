"""DataFrame-to-DataFrame operators: staging, dimensions, sessions,
utilization, neighbour features, facts, anomalies, model features, reports,
data-quality checks, incremental maintenance and forecasting."""
