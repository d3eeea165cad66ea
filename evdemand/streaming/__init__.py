"""Structured Streaming jobs: topic ingestion, continuous staging,
utilization, session pairing and anomaly alerts."""
