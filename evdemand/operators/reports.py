"""Reporting views and measures over the facts.

These are the operations behind the network health view, the station map,
the demand charts and the BI measures. All are grouped aggregates or
filtered, ordered projections of the facts; the only one-row inputs (the
calendar day count, the anomaly count) are joined as one-row tables.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SNAPSHOT_COLUMNS = [
    "station_id",
    "station_name",
    "station_type",
    "latitude",
    "longitude",
    "timestamp_15min",
    "utilization_pct",
    "active_sessions",
    "total_power_kw",
    "nearby_avg_utilization",
    "cluster_saturation_pct",
    "isolation_score",
]

# Utilization bands of the station map: red above 80, yellow above 60.
RED_ABOVE = 80.0
YELLOW_ABOVE = 60.0

# Reporting definition of the evening peak: hours 17 to 21 inclusive.
PEAK_HOURS = (17, 21)


def latest_slot_per_station(facts: DataFrame, cols: list[str]) -> DataFrame:
    """The fact row with the latest slot for each station (hash aggregate)."""
    payload = F.struct(*[F.col(c) for c in cols])
    return facts.groupBy("station_id").agg(F.max_by(payload, F.col("timestamp_15min")).alias("_r")).select(
        "station_id", "_r.*"
    )


def station_snapshot(facts: DataFrame, dim_station: DataFrame) -> DataFrame:
    """Each known station's latest slot with its name, type and coordinates."""
    latest = latest_slot_per_station(
        facts,
        [
            "timestamp_15min",
            "utilization_pct",
            "active_sessions",
            "total_power_kw",
            "nearby_avg_utilization",
            "cluster_saturation_pct",
            "isolation_score",
        ],
    )
    st = dim_station.select("station_id", "station_name", "station_type", "latitude", "longitude")
    return latest.join(st, "station_id", "inner").select(*SNAPSHOT_COLUMNS)


def active_anomalies(flags: DataFrame) -> DataFrame:
    """Unresolved flags, newest first."""
    return (
        flags.filter(~F.col("is_resolved"))
        .select("station_id", "detected_at", "anomaly_type", "severity", "description")
        .orderBy(F.col("detected_at").desc(), F.col("station_id").asc(), F.col("anomaly_type").asc())
    )


def network_kpis(snapshot: DataFrame, flags: DataFrame) -> DataFrame:
    """Reporting stations, mean latest utilization, stations above 80%,
    unresolved anomalies and the map centre, as one row."""
    s = snapshot.agg(
        F.count(F.lit(1)).alias("total_stations"),
        F.avg("utilization_pct").alias("avg_utilization_pct"),
        F.count_if(F.col("utilization_pct") > RED_ABOVE).alias("stations_above_80"),
        F.avg("latitude").alias("center_latitude"),
        F.avg("longitude").alias("center_longitude"),
    )
    a = flags.agg(F.count_if(~F.col("is_resolved")).alias("active_anomalies"))
    return s.join(F.broadcast(a), how="cross").select(
        F.col("total_stations").cast("long"),
        "avg_utilization_pct",
        F.col("stations_above_80").cast("long"),
        F.col("active_anomalies").cast("long"),
        "center_latitude",
        "center_longitude",
    )


def utilization_band(col: str = "utilization_pct"):
    u = F.col(col)
    return F.when(u > RED_ABOVE, "red").when(u > YELLOW_ABOVE, "yellow").otherwise("green")


def utilization_bands(snapshot: DataFrame) -> DataFrame:
    """Red above 80, yellow above 60, otherwise (and for null) green."""
    return snapshot.select("station_id", "utilization_pct", utilization_band().alias("band"))


def station_series(
    spark: SparkSession,
    facts: DataFrame,
    dim_station: DataFrame,
    station_ids: Iterable[str] | None = None,
) -> DataFrame:
    """Utilization history of the chosen stations beside their neighbours'
    weighted utilization and cluster saturation, ordered by station and slot.

    Ids are passed as data and semi-joined, never pasted into SQL text; by
    default every station of the dimension is chosen.
    """
    if station_ids is None:
        chosen = dim_station.select("station_id")
    else:
        chosen = spark.createDataFrame([(s,) for s in station_ids], "station_id string")
    rows = facts.join(chosen, "station_id", "left_semi")
    return rows.select(
        "station_id",
        "timestamp_15min",
        "utilization_pct",
        "nearby_weighted_avg_utilization",
        "cluster_saturation_pct",
    ).orderBy("station_id", "timestamp_15min")


def avg_utilization(facts: DataFrame, *by: str) -> DataFrame:
    """Unweighted mean utilization over existing slots, grouped by ``by``."""
    return facts.groupBy(*by).agg(
        F.avg("utilization_pct").alias("avg_utilization_pct"),
        F.count(F.lit(1)).alias("slot_rows"),
    )


def utilization_trend(facts: DataFrame) -> DataFrame:
    """Mean utilization per calendar day of the slots that exist."""
    daily = facts.withColumn("calendar_date", F.to_date("timestamp_15min"))
    return avg_utilization(daily, "calendar_date").select(
        "calendar_date", "avg_utilization_pct", F.col("slot_rows").cast("long")
    )


def utilization_heatmap(facts: DataFrame) -> DataFrame:
    """Mean utilization by station, weekday (0 = Sunday) and hour."""
    return avg_utilization(facts, "station_id", "day_of_week", "hour_of_day").select(
        "station_id", "day_of_week", "hour_of_day", "avg_utilization_pct", F.col("slot_rows").cast("long")
    )


def peak_hour_utilization(facts: DataFrame, hours: tuple[int, int] = PEAK_HOURS) -> DataFrame:
    """Mean utilization per station over slots in the reporting peak hours."""
    peak = facts.filter(F.col("hour_of_day").between(hours[0], hours[1]))
    return peak.groupBy("station_id").agg(
        F.avg("utilization_pct").alias("peak_avg_utilization_pct"),
        F.count(F.lit(1)).cast("long").alias("peak_rows"),
    )


def revenue_per_charger_day(sessions: DataFrame, calendar: DataFrame) -> DataFrame:
    """Session revenue / (distinct chargers x calendar days) per station.

    The day count comes from the calendar passed in, independent of the
    sessions; it is a one-row table joined to the per-station aggregate.
    """
    per_station = sessions.groupBy("station_id").agg(
        F.sum("estimated_revenue").alias("total_revenue"),
        F.count_distinct("charger_id").alias("chargers"),
    )
    days = calendar.agg(F.count_distinct("calendar_date").alias("calendar_days"))
    out = per_station.join(F.broadcast(days), how="cross")
    divisor = (F.col("chargers") * F.col("calendar_days")).cast("double")
    return out.select(
        "station_id",
        "total_revenue",
        F.col("chargers").cast("long"),
        F.col("calendar_days").cast("long"),
        F.try_divide(F.col("total_revenue"), F.nullif(divisor, F.lit(0.0))).alias("revenue_per_charger_day"),
    )


def revenue_by_station_tier(sessions: DataFrame) -> DataFrame:
    """Revenue and session counts by (tier, station), by tier and in total.

    A rollup: ``grouping_id`` tells a subtotal's null from a null tier value.
    """
    rolled = sessions.rollup("pricing_tier", "station_id").agg(
        F.sum("estimated_revenue").alias("revenue"),
        F.count(F.lit(1)).alias("sessions"),
        F.grouping_id().alias("_g"),
    )
    level = F.when(F.col("_g") == 0, "station").when(F.col("_g") == 1, "tier").otherwise("total")
    return rolled.select(
        level.alias("grouping_level"),
        "pricing_tier",
        "station_id",
        "revenue",
        F.col("sessions").cast("long"),
    )
