"""Audits of charging sessions: blocked connectors, missing revenue, drifting meters, changed prices.

All of them work per session of a station, so one shuffle by that key carries
each audit. A session spans a day at most, which bounds the rows that a window
sorts together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evdemand.functions.columns import epoch_micros, floor_minutes
from evdemand.operators.sessions import first_pair_per_session

SESSION_KEY = ["station_id", "session_id"]
SESSION_EVENT_TYPES = ["SESSION_START", "HEARTBEAT", "SESSION_END"]

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 3_600_000_000


def session_events(events: DataFrame) -> DataFrame:
    return events.where(F.col("session_id").isNotNull() & F.col("event_type").isin(*SESSION_EVENT_TYPES))


def _micros_between(start: str, end: str) -> Column:
    return epoch_micros(end) - epoch_micros(start)


def stuck_connectors(events: DataFrame, min_minutes: float = 15.0) -> DataFrame:
    """Stalls of at least ``min_minutes``: unbroken runs of readings without power in a session.

    A stall lasts until the session's next event, or until its own last reading
    when nothing follows. Readings without a power value are passed over.
    """
    order = F.when(F.col("event_type") == "SESSION_START", 0).when(F.col("event_type") == "HEARTBEAT", 1).otherwise(2)
    is_end = F.col("event_type") == "SESSION_END"
    rows = session_events(events).where(is_end | F.col("power_kw").isNotNull()).select(
        *SESSION_KEY, "charger_id", "event_timestamp", order.alias("_order"), (~is_end & (F.col("power_kw") == 0)).alias("_idle"))
    in_order = Window.partitionBy(*SESSION_KEY).orderBy("event_timestamp", "_order")
    runs = rows.withColumns({
        "_run": F.sum((~F.col("_idle")).cast("long")).over(in_order),
        "_until": F.coalesce(F.lead("event_timestamp").over(in_order), "event_timestamp")}).where("_idle")
    stalls = runs.groupBy(*SESSION_KEY, "_run").agg(
        F.min_by("charger_id", F.struct("event_timestamp", "_order")).alias("charger_id"),
        F.min("event_timestamp").alias("stall_start"), F.max("_until").alias("stall_end"),
        F.count("*").alias("zero_readings"))
    length = _micros_between("stall_start", "stall_end")
    return stalls.where(length >= min_minutes * MICROS_PER_MINUTE).select(
        *SESSION_KEY, "charger_id", "stall_start", "stall_end", (length / MICROS_PER_MINUTE).alias("stalled_minutes"),
        "zero_readings")


def unbilled_sessions(events: DataFrame, pairs: DataFrame, stations: DataFrame, prices: DataFrame) -> DataFrame:
    """Sessions that delivered energy but have no start/end pair, so no row in the session fact.

    Revenue is what the largest meter reading would have cost at the price of
    the session's first event.
    """
    def has(event_type: str) -> Column:
        return F.bool_or(F.col("event_type") == event_type)

    seen = session_events(events).groupBy(*SESSION_KEY).agg(
        has("SESSION_START").alias("_started"), has("SESSION_END").alias("_ended"),
        F.min("event_timestamp").alias("first_event"), F.max("event_timestamp").alias("last_event"),
        F.max("energy_kwh_cumulative").alias("energy_kwh")).where("energy_kwh > 0")
    missing = seen.join(pairs.select(*SESSION_KEY), SESSION_KEY, "left_anti")
    zones = stations.select("station_id", F.col("utility_zone").alias("zone_id"))
    slots = prices.select("zone_id", F.col("pricing_timestamp").alias("_slot"), "price_per_kwh_usd")
    priced = (missing.join(zones, "station_id", "left")
              .withColumn("_slot", floor_minutes("first_event", 5))
              .join(slots, ["zone_id", "_slot"], "left"))
    reason = F.when(~F.col("_started"), "no_start").when(~F.col("_ended"), "no_end").otherwise("bad_duration")
    return priced.select(
        "session_id", "station_id", reason.alias("reason"), "first_event", "last_event", "energy_kwh", "price_per_kwh_usd",
        (F.col("energy_kwh") * F.coalesce("price_per_kwh_usd", F.lit(0.0))).alias("estimated_revenue"))


def meter_reconciliation(events: DataFrame, pairs: DataFrame) -> DataFrame:
    """Metered energy beside power integrated over time, per station and start date.

    Power runs in a straight line between readings, and level before the first
    and after the last one. Sessions without a reading are left out.
    """
    sessions = first_pair_per_session(pairs).select(*SESSION_KEY, "session_start", "session_end", "energy_kwh")
    readings = session_events(events).where((F.col("event_type") != "SESSION_END") & F.col("power_kw").isNotNull())
    during = (sessions.join(readings.select(*SESSION_KEY, "event_timestamp", "power_kw"), SESSION_KEY)
              .where("event_timestamp between session_start and session_end")
              .groupBy(*SESSION_KEY, "session_start", "session_end", "energy_kwh", "event_timestamp")
              .agg(F.avg("power_kw").alias("_kw")))
    in_order = Window.partitionBy(*SESSION_KEY).orderBy("event_timestamp")
    steps = during.withColumns({"_last_kw": F.lag("_kw").over(in_order), "_last": F.lag("event_timestamp").over(in_order),
                                "_next": F.lead("event_timestamp").over(in_order)})
    before = F.when(F.col("_last").isNull(), F.col("_kw") * _micros_between("session_start", "event_timestamp")).otherwise(
        (F.col("_kw") + F.col("_last_kw")) / 2 * _micros_between("_last", "event_timestamp"))
    after = F.when(F.col("_next").isNull(), F.col("_kw") * _micros_between("event_timestamp", "session_end")).otherwise(0.0)
    per_session = steps.groupBy(*SESSION_KEY, "session_start", "energy_kwh").agg(
        (F.sum(before + after) / MICROS_PER_HOUR).alias("_integrated"))
    days = per_session.groupBy("station_id", F.to_date("session_start").alias("session_date")).agg(
        F.count("*").alias("sessions"), F.sum("energy_kwh").alias("metered_kwh"), F.sum("_integrated").alias("integrated_kwh"))
    ratio = F.when(F.col("integrated_kwh") != 0, F.col("metered_kwh") / F.col("integrated_kwh"))
    return days.withColumn("meter_ratio", ratio)


def with_booked_price(facts: DataFrame, stations: DataFrame, price_readings: DataFrame) -> DataFrame:
    """Session facts with ``booked_price``, the price known when the session ended.

    ``price_readings`` holds every landed reading, not only the latest of a slot.
    """
    zones = stations.select("station_id", F.col("utility_zone").alias("zone_id"))
    slots = facts.select(*SESSION_KEY, "session_end", floor_minutes("session_start", 5).alias("pricing_timestamp"))
    landed = price_readings.select("zone_id", "pricing_timestamp", "landed_at", F.col("price_per_kwh_usd").alias("_price"))
    booked = (slots.join(zones, "station_id").join(landed, ["zone_id", "pricing_timestamp"])
              .where("landed_at <= session_end").groupBy(*SESSION_KEY)
              .agg(F.max_by("_price", F.struct("landed_at", "_price")).alias("booked_price")))
    return facts.join(booked, SESSION_KEY, "left")


def revenue_restatements(booked: DataFrame) -> DataFrame:
    """The sessions of :func:`with_booked_price` whose price has changed since they ended."""
    def revenue(price: str) -> Column:
        return F.col("energy_kwh") * F.coalesce(price, F.lit(0.0))

    final = booked.withColumnRenamed("price_per_kwh_usd", "final_price")
    changed = final.where(~F.col("booked_price").eqNullSafe(F.col("final_price")))
    return changed.select(
        "session_id", "station_id", "session_start", "energy_kwh", "booked_price", "final_price",
        revenue("booked_price").alias("booked_revenue"), revenue("final_price").alias("final_revenue"),
        (revenue("final_price") - revenue("booked_price")).alias("revenue_change"))
