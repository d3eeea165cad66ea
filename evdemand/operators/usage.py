"""Small daily summaries of each station's usage, from which any group of stations and days is answered.

A summary holds an exact event count and two sketches: a HyperLogLog of session
ids (standard error 0.8%) and a KLL sketch of power values (rank error below 1%).
Sketches of different stations and days merge without losing accuracy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SESSION_SKETCH_BITS = 14
POWER_SKETCH_SIZE = 400


def daily_usage(events: DataFrame) -> DataFrame:
    """One summary per station and day of events that belong to a running session."""
    running = events.where(F.col("event_type").isin("SESSION_START", "HEARTBEAT") & F.col("session_id").isNotNull())
    return running.groupBy("station_id", F.to_date("event_timestamp").alias("day")).agg(
        F.count("*").alias("events"), F.hll_sketch_agg("session_id", SESSION_SKETCH_BITS).alias("sessions"),
        F.kll_sketch_agg_double("power_kw", POWER_SKETCH_SIZE).alias("power"))


def usage(summaries: DataFrame, *by: Column | str) -> DataFrame:
    """Events, estimated distinct sessions and power quantiles of merged summaries, per group."""
    merged = summaries.groupBy(*by).agg(
        F.sum("events").alias("events"), F.hll_sketch_estimate(F.hll_union_agg("sessions")).alias("sessions_estimate"),
        F.kll_merge_agg_double("power").alias("_power"))

    def quantile(q: float) -> Column:
        return F.when(F.kll_sketch_get_n_double("_power") > 0, F.kll_sketch_get_quantile_double("_power", F.lit(q)))

    return merged.withColumns({"power_p50": quantile(0.5), "power_p90": quantile(0.9)}).drop("_power")


def zone_weeks(summaries: DataFrame, stations: DataFrame) -> DataFrame:
    """Usage per utility zone and week, from Monday on; stations without a known zone share the null zone."""
    zoned = summaries.join(stations.select("station_id", "utility_zone"), "station_id", "left")
    return usage(zoned, "utility_zone", F.to_date(F.date_trunc("week", "day")).alias("week_start"))
