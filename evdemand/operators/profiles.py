"""Profiles for capacity planning and operations: arrival delay and
sketch-based estimates that stay cheap at network scale.

The estimates use mergeable sketches (HyperLogLog++ for distinct counts, the
Greenwald-Khanna summary behind ``percentile_approx`` for quantiles), so
each map task ships a bounded summary per group instead of the group's rows;
a hot station costs no more shuffle than a quiet one.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evdemand.functions.columns import epoch_micros, seconds_between

LATE_SECONDS = 2 * 3600
VERY_LATE_SECONDS = 2 * 86400


def late_event_profile(events: DataFrame) -> DataFrame:
    """Per (station, event date): events, events over 2 hours late, over 2 days
    late, and the largest delay in whole seconds (arrival minus event time)."""
    delay_us = epoch_micros("_kafka_timestamp") - epoch_micros("event_timestamp")
    d = events.select(
        "station_id",
        F.to_date("event_timestamp").alias("event_date"),
        delay_us.alias("_us"),
        seconds_between("event_timestamp", "_kafka_timestamp").alias("_s"),
    )
    return d.groupBy("station_id", "event_date").agg(
        F.count(F.lit(1)).cast("long").alias("events"),
        F.count_if(F.col("_us") > LATE_SECONDS * 1_000_000).cast("long").alias("late_events"),
        F.count_if(F.col("_us") > VERY_LATE_SECONDS * 1_000_000).cast("long").alias("very_late_events"),
        F.max("_s").cast("long").alias("max_delay_seconds"),
    )


def approx_daily_sessions(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct sessions and exact event count per (station, day).

    ``rsd`` is the sketch's relative standard deviation; 0.01 keeps 95% of
    estimates within 2% and virtually all within 10%. Sketches start small and
    grow with the sessions they hold, so many quiet stations need little memory.
    """
    size = min(21, max(4, math.ceil(2 * math.log2(1.04 / rsd))))
    e = events.filter(F.col("session_id").isNotNull()).select(
        "station_id", F.to_date("event_timestamp").alias("event_date"), "session_id"
    )
    return e.groupBy("station_id", "event_date").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64("session_id"), size)).cast("long").alias("sessions_estimate"),
        F.count(F.lit(1)).cast("long").alias("events"),
    )


def approx_utilization_quantiles(facts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per station: median, 90th and 99th percentile slot utilization with
    rank error at most 1/``accuracy`` of the station's value count."""
    vals = facts.filter(F.col("utilization_pct").isNotNull())
    q = vals.groupBy("station_id").agg(
        F.count(F.lit(1)).cast("long").alias("n_values"),
        F.percentile_approx("utilization_pct", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return q.select(
        "station_id",
        "n_values",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )
