"""Anomaly rules over the utilization fact, evaluated in one pass.

The four rules are checked on the same scan: each row produces an array of
the flags that fire and the array is exploded, so a slot can carry several
flags without reading the fact four times. Threshold comparisons use exact
decimals (a capacity of 100 kW breaches only above 110.00 kW).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from evdemand.functions.columns import as_decimal, surrogate_key, ts_text

ANOMALY_COLUMNS = [
    "anomaly_id",
    "station_id",
    "detected_at",
    "anomaly_type",
    "severity",
    "description",
    "is_resolved",
]

# Rule name, severity and operator-facing description of each anomaly type.
GHOST_SESSION = ("GHOST_SESSION", "WARNING", "Active sessions but zero power draw")
CAPACITY_BREACH = ("CAPACITY_BREACH", "CRITICAL", "Power exceeded rated capacity")
DEMAND_SPIKE = ("DEMAND_SPIKE", "WARNING", "Utilization jumped 40+ points in one interval")
CLUSTER_OVERLOAD = ("CLUSTER_OVERLOAD", "CRITICAL", "Station and cluster both above 90%")

ACCEPTED_ANOMALY_TYPES = [r[0] for r in (GHOST_SESSION, CAPACITY_BREACH, DEMAND_SPIKE, CLUSTER_OVERLOAD)]


def _flag(rule: tuple[str, str, str], cond):
    name, severity, description = rule
    return F.when(
        F.coalesce(cond, F.lit(False)),
        F.struct(
            F.lit(name).alias("anomaly_type"),
            F.lit(severity).alias("severity"),
            F.lit(description).alias("description"),
        ),
    )


def ghost_condition():
    return (F.col("active_sessions") > 0) & (F.col("total_power_kw") == 0)


def breach_condition(factor: float = 1.1):
    cap = as_decimal("max_capacity_kw", 24, 6)
    return (
        F.col("max_capacity_kw").isNotNull()
        & (as_decimal("total_power_kw", 24, 6) > cap * F.lit(factor).cast("decimal(10,4)"))
    )


def with_station_capacity(facts: DataFrame, stations: DataFrame) -> DataFrame:
    cap = stations.select("station_id", "max_capacity_kw")
    return facts.join(cap, "station_id", "left")


def anomaly_rows(flagged: DataFrame, flags: list) -> DataFrame:
    exploded = flagged.select(
        "station_id",
        F.col("timestamp_15min").alias("detected_at"),
        F.explode(F.filter(F.array(*flags), lambda x: x.isNotNull())).alias("_f"),
    )
    return exploded.select(
        surrogate_key("station_id", ts_text("detected_at"), "_f.anomaly_type").alias("anomaly_id"),
        "station_id",
        "detected_at",
        "_f.anomaly_type",
        "_f.severity",
        "_f.description",
        F.lit(False).alias("is_resolved"),
    )


def anomaly_flags(
    facts: DataFrame,
    stations: DataFrame,
    capacity_factor: float = 1.1,
    spike_points: float = 40.0,
    overload_pct: float = 90.0,
    saturation: float = 0.8,
) -> DataFrame:
    """One row per (station, slot, rule) that fires, ``detected_at`` the slot.

    The spike rule compares with the station's previous slot row, however
    far back it lies (idle slots have no row).
    """
    w = Window.partitionBy("station_id").orderBy("timestamp_15min")
    u = as_decimal("utilization_pct", 24, 6)
    prev = F.lag(u, 1).over(w)
    base = with_station_capacity(
        facts.select(
            "station_id",
            "timestamp_15min",
            "active_sessions",
            "total_power_kw",
            "utilization_pct",
            "cluster_saturation_pct",
            "nearby_station_count",
        ),
        stations,
    ).withColumn("_jump", u - prev)
    flags = [
        _flag(GHOST_SESSION, ghost_condition()),
        _flag(CAPACITY_BREACH, breach_condition(capacity_factor)),
        _flag(DEMAND_SPIKE, F.col("_jump") > F.lit(spike_points).cast("decimal(10,4)")),
        _flag(
            CLUSTER_OVERLOAD,
            (F.col("utilization_pct") > F.lit(overload_pct))
            & (F.col("cluster_saturation_pct") > F.lit(saturation))
            & (F.col("nearby_station_count") > 0),
        ),
    ]
    return anomaly_rows(base, flags)


def latest_slot_rows(facts: DataFrame, cols: list[str]) -> DataFrame:
    """Each station's latest row (all of ``cols``), e.g. to seed the spike
    rule when only newer rows are re-evaluated."""
    payload = F.struct(*[F.col(c) for c in cols])
    return facts.groupBy("station_id").agg(F.max_by(payload, F.col("timestamp_15min")).alias("_r")).select("_r.*")
