"""Charging sessions: start/end pairing and the session fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evdemand.functions.columns import minutes_between_boundaries
from evdemand.operators.enrichment import with_context

MAX_SESSION_MINUTES = 1440

PAIR_COLUMNS = [
    "session_id",
    "station_id",
    "charger_id",
    "connector_type",
    "user_id_hash",
    "session_start",
    "session_end",
    "duration_minutes",
    "energy_kwh",
    "start_soc_pct",
    "end_soc_pct",
]

SESSION_FACT_COLUMNS = [
    "session_id",
    "station_id",
    "charger_id",
    "connector_type",
    "session_start",
    "session_end",
    "user_id_hash",
    "duration_minutes",
    "energy_kwh",
    "start_soc_pct",
    "end_soc_pct",
    "pricing_tier",
    "station_type",
    "temperature_c",
    "precipitation_mm",
    "price_per_kwh_usd",
    "is_peak_hour",
    "estimated_revenue",
]


def session_starts(events: DataFrame) -> DataFrame:
    return events.filter(
        (F.col("event_type") == "SESSION_START")
        & F.col("session_id").isNotNull()
        & F.col("station_id").isNotNull()
    ).select(
        "session_id",
        "station_id",
        "charger_id",
        "connector_type",
        "user_id_hash",
        F.col("event_timestamp").alias("session_start"),
        F.col("soc_pct").alias("start_soc_pct"),
    )


def session_ends(events: DataFrame) -> DataFrame:
    return events.filter(
        (F.col("event_type") == "SESSION_END")
        & F.col("session_id").isNotNull()
        & F.col("station_id").isNotNull()
    ).select(
        "session_id",
        "station_id",
        F.col("event_timestamp").alias("session_end"),
        F.coalesce(F.col("energy_kwh_cumulative"), F.lit(0.0)).alias("energy_kwh"),
        F.col("soc_pct").alias("end_soc_pct"),
    )


def duration_filter(max_minutes: int = MAX_SESSION_MINUTES):
    d = F.col("duration_minutes")
    return (d > 0) & (d < max_minutes)


def pair_sessions(events: DataFrame, max_minutes: int = MAX_SESSION_MINUTES) -> DataFrame:
    """Every start joined to every end of the same session and station, kept
    when 0 < minute boundaries crossed < ``max_minutes``."""
    pairs = session_starts(events).join(session_ends(events), ["session_id", "station_id"], "inner")
    pairs = pairs.withColumn(
        "duration_minutes", minutes_between_boundaries("session_start", "session_end").cast("int")
    )
    return pairs.filter(duration_filter(max_minutes)).select(*PAIR_COLUMNS)


def first_pair_per_session(pairs: DataFrame) -> DataFrame:
    """One pair per (session, station): earliest start, then earliest end."""
    payload = F.struct(*[F.col(c) for c in PAIR_COLUMNS])
    order = F.struct("session_start", "session_end")
    return pairs.groupBy("session_id", "station_id").agg(F.min_by(payload, order).alias("_p")).select(
        "_p.*"
    )


def session_facts(
    pairs: DataFrame, stations: DataFrame, weather: DataFrame, prices: DataFrame
) -> DataFrame:
    """The session fact: first pair per session with station, weather and
    price at the start, and revenue = energy x price (a missing price is 0)."""
    sessions = first_pair_per_session(pairs)
    out = with_context(
        sessions,
        "session_start",
        stations,
        weather,
        prices,
        ["pricing_tier", "station_type"],
        ["temperature_c", "precipitation_mm"],
        ["price_per_kwh_usd", "is_peak_hour"],
    )
    out = out.withColumn(
        "estimated_revenue",
        F.col("energy_kwh") * F.coalesce(F.col("price_per_kwh_usd"), F.lit(0.0)),
    )
    return out.select(*SESSION_FACT_COLUMNS)
