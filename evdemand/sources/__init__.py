"""Readers and writers: raw tables, the station register, the telemetry topic,
weather responses, landed reading files and the materialized tables."""
