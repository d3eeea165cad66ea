"""What the energy of charging sessions cost while it flowed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from evdemand.operators.asof import with_latest_reading

#: Order of a session's events at one instant.
EVENT_ORDER = ("SESSION_START", "HEARTBEAT", "SESSION_END")


def energy_steps(events: DataFrame, sessions: DataFrame) -> DataFrame:
    """The energy that each meter reading of a session adds, and since when (``since``)."""
    readings = events.where(F.col("event_type").isin(*EVENT_ORDER) & F.col("energy_kwh_cumulative").isNotNull()).select(
        "session_id", "station_id", "event_timestamp", F.array_position(F.lit(list(EVENT_ORDER)), F.col("event_type")).alias("_order"),
        "energy_kwh_cumulative")
    spans = sessions.select("session_id", "station_id", "session_start", "session_end")
    inside = readings.join(spans, ["session_id", "station_id"]).where("event_timestamp BETWEEN session_start AND session_end")
    w = Window.partitionBy("session_id", "station_id").orderBy("event_timestamp", "_order")
    return inside.select(
        "session_id", "station_id", F.coalesce(F.lag("event_timestamp").over(w), "session_start").alias("since"),
        (F.col("energy_kwh_cumulative") - F.lag("energy_kwh_cumulative", 1, 0.0).over(w)).alias("step_kwh"))


def session_energy_cost(events: DataFrame, sessions: DataFrame, stations: DataFrame, prices: DataFrame) -> DataFrame:
    """Energy of each session at the grid price in force when each part of it began to flow; ``prices`` at most an hour old."""
    zones = stations.select("station_id", F.col("utility_zone").alias("zone_id"))
    steps = energy_steps(events, sessions).join(zones, "station_id", "left")
    priced = with_latest_reading(steps, prices, "zone_id", "since", "pricing_timestamp", "price_per_kwh_usd")
    price = F.col("price_per_kwh_usd")
    costs = priced.groupBy("session_id", "station_id").agg(
        F.sum("step_kwh").alias("energy_kwh"), F.sum(F.when(price.isNull(), F.col("step_kwh"))).alias("unpriced_kwh"),
        F.sum(F.col("step_kwh") * price).alias("energy_cost"))
    return sessions.select("session_id", "station_id", "session_start", "estimated_revenue").join(
        costs, ["session_id", "station_id"], "left").select(
        "session_id", "station_id", "session_start",
        *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ("energy_kwh", "unpriced_kwh", "energy_cost")], "estimated_revenue")
