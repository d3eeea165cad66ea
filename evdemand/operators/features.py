"""The model training table: row lags, trailing statistics and context.

All windows share one partitioning (station) and one ordering (slot), so the
plan has a single shuffle and sort. Trailing means and the deviation are not
evaluated over sliding frames of up to 672 rows, which would cost frame-width
work per row; they are differences of running sums (exact decimals), so each
row costs the same whatever the window length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from evdemand.functions.columns import as_decimal
from evdemand.operators.spatial import SPATIAL_FEATURES

# Row offsets of the lag features: one slot, one hour, one day, one week of slots.
LAGS = {"util_lag_15min": 1, "util_lag_1h": 4, "util_lag_1d": 96, "util_lag_1w": 672}
DAY_ROWS = 96
WEEK_ROWS = 672

TRAINING_COLUMNS = [
    "station_id",
    "timestamp_15min",
    "target_utilization_pct",
    "util_lag_15min",
    "util_lag_1h",
    "util_lag_1d",
    "util_lag_1w",
    "rolling_24h_avg_util",
    "rolling_7d_avg_util",
    "rolling_24h_std_util",
    *SPATIAL_FEATURES,
    "hour_of_day",
    "day_of_week",
    "is_weekend",
    "temperature_c",
    "precipitation_mm",
    "wind_speed_kmh",
    "max_capacity_kw",
    "total_connectors",
    "station_type",
    "pricing_tier",
    "price_per_kwh_usd",
]


def _trailing(running, w, rows: int):
    """Sum of a running total over the ``rows`` rows before the current one."""
    return F.lag(running, 1, 0).over(w) - F.lag(running, rows + 1, 0).over(w)


def lag_and_rolling(facts: DataFrame, value_col: str = "utilization_pct") -> DataFrame:
    """Add the lag and trailing-window columns, ordered by slot per station."""
    w = Window.partitionBy("station_id").orderBy("timestamp_15min")
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    u = as_decimal(value_col, 18, 6)
    staged = facts.select(
        "*",
        F.sum(u).over(run).alias("_s"),
        F.sum(u * u).over(run).alias("_q"),
        F.count(u).over(run).alias("_c"),
    )
    day_sum = _trailing(F.col("_s"), w, DAY_ROWS)
    day_sq = _trailing(F.col("_q"), w, DAY_ROWS)
    day_n = _trailing(F.col("_c"), w, DAY_ROWS)
    week_sum = _trailing(F.col("_s"), w, WEEK_ROWS)
    week_n = _trailing(F.col("_c"), w, WEEK_ROWS)
    out = staged.select(
        "*",
        *[F.lag(value_col, k).over(w).alias(name) for name, k in LAGS.items()],
        day_sum.alias("_ds"),
        day_sq.alias("_dq"),
        day_n.alias("_dn"),
        week_sum.alias("_ws"),
        week_n.alias("_wn"),
    )
    # Exact decimals up to the division: equal values deviate by exactly 0.
    dn, ds = F.col("_dn").cast("decimal(4,0)"), F.col("_ds").cast("decimal(16,6)")
    squares = (dn * F.col("_dq").cast("decimal(28,12)") - ds * ds).cast("double")
    var = squares / (F.col("_dn") * (F.col("_dn") - F.lit(1))).cast("double")
    return out.select(
        *[c for c in facts.columns],
        *LAGS.keys(),
        F.when(F.col("_dn") > 0, F.col("_ds").cast("double") / F.col("_dn")).alias("rolling_24h_avg_util"),
        F.when(F.col("_wn") > 0, F.col("_ws").cast("double") / F.col("_wn")).alias("rolling_7d_avg_util"),
        F.when(F.col("_dn") >= 2, F.sqrt(F.greatest(var, F.lit(0.0)))).alias("rolling_24h_std_util"),
    )


def training_dataset(facts: DataFrame, stations: DataFrame) -> DataFrame:
    """Per station slot: target, lags, trailing means and deviation, neighbour,
    calendar, weather, price and station attributes. Rows without a one-hour
    lag are dropped after the windows are evaluated."""
    feats = lag_and_rolling(facts).filter(F.col("util_lag_1h").isNotNull())
    st = stations.select("station_id", "max_capacity_kw", "total_connectors", "station_type", "pricing_tier")
    out = feats.join(st, "station_id", "left").withColumn(
        "target_utilization_pct", F.col("utilization_pct")
    )
    return out.select(*TRAINING_COLUMNS)
