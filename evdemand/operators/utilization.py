"""Station load per 15-minute slot.

Events are bucketed into half-open slots labelled by their start and grouped
by (station, slot) with a partial/final hash aggregate. Power is summed as an
exact decimal so rounding and the capacity ratio see the exact decimal value
rather than an order-dependent floating-point sum. The station register is
joined after the aggregate, on far fewer rows; adaptive execution broadcasts
it when its measured size is under the broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evdemand.functions.columns import as_decimal, day_of_week_sunday0, floor_minutes, round_half_away

UTILIZATION_COLUMNS = [
    "station_id",
    "timestamp_15min",
    "active_sessions",
    "avg_power_kw",
    "peak_power_kw",
    "total_power_kw",
    "available_connectors",
    "utilization_pct",
    "hour_of_day",
    "day_of_week",
    "is_weekend",
]

LOAD_EVENT_TYPES = ("SESSION_START", "HEARTBEAT")


def calendar_parts(slot_col: str = "timestamp_15min") -> list:
    dow = day_of_week_sunday0(slot_col)
    return [
        F.hour(slot_col).cast("int").alias("hour_of_day"),
        dow.alias("day_of_week"),
        dow.isin(0, 6).alias("is_weekend"),
    ]


def slot_loads(events: DataFrame, slot_minutes: int = 15) -> DataFrame:
    """Per (station, slot) session count and exact power statistics."""
    load = events.filter(F.col("event_type").isin(*LOAD_EVENT_TYPES)).select(
        "station_id",
        floor_minutes("event_timestamp", slot_minutes).alias("timestamp_15min"),
        "session_id",
        as_decimal("power_kw", 24, 6).alias("_p"),
    )
    return load.groupBy("station_id", "timestamp_15min").agg(
        F.count_distinct("session_id").alias("active_sessions"),
        F.avg("_p").alias("_avg"),
        F.max("_p").alias("_max"),
        F.sum("_p").alias("_sum"),
    )


def station_utilization(events: DataFrame, stations: DataFrame, slot_minutes: int = 15) -> DataFrame:
    """Active sessions, mean/peak/total power, free connectors and capped
    utilization per station and slot that had a start or heartbeat.

    Free connectors and utilization are null for an unknown station or a
    missing attribute; utilization is also null for zero capacity.
    """
    loads = slot_loads(events, slot_minutes)
    attrs = stations.select(
        "station_id",
        F.col("total_connectors").alias("_conn"),
        as_decimal("max_capacity_kw", 24, 6).alias("_cap"),
    )
    joined = loads.join(attrs, "station_id", "left")
    ratio = F.try_divide(F.col("_sum") * F.lit(100), F.col("_cap"))
    util = F.when(
        F.col("_cap").isNotNull() & (F.col("_cap") != 0),
        F.least(F.lit(100.0), round_half_away(ratio, 1)),
    )
    free = F.when(
        F.col("_conn").isNotNull(),
        F.greatest(F.col("_conn") - F.col("active_sessions"), F.lit(0)),
    )
    return joined.select(
        "station_id",
        "timestamp_15min",
        F.col("active_sessions").cast("long").alias("active_sessions"),
        round_half_away("_avg", 2).alias("avg_power_kw"),
        round_half_away("_max", 2).alias("peak_power_kw"),
        round_half_away("_sum", 2).alias("total_power_kw"),
        free.cast("int").alias("available_connectors"),
        util.alias("utilization_pct"),
        *calendar_parts(),
    )
