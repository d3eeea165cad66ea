"""Dimension tables: stations, geography and the 15-minute calendar."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evdemand.functions.columns import day_of_week_sunday0, ntz_lit, surrogate_key
from evdemand.sources.stations import STATION_COLUMNS, typed_stations

# Constant validity window of the station dimension (no history is kept).
VALID_FROM = dt.date(2026, 1, 1)
VALID_TO = dt.date(9999, 12, 31)

GEOGRAPHY_COLUMNS = ["city", "state", "zip_code", "grid_region", "utility_zone"]

# Period of day by UTC hour: 6-9 morning_commute, 10-15 midday,
# 16-19 evening_peak, 20-22 evening, otherwise overnight.
PERIODS_OF_DAY = [
    (6, 9, "morning_commute"),
    (10, 15, "midday"),
    (16, 19, "evening_peak"),
    (20, 22, "evening"),
]


def dim_station(stations: DataFrame) -> DataFrame:
    """The register as given plus constant validity columns."""
    typed = typed_stations(stations)
    return typed.select(
        *[F.col(n) for n, _ in STATION_COLUMNS],
        F.lit(VALID_FROM).alias("valid_from"),
        F.lit(VALID_TO).alias("valid_to"),
        F.lit(True).alias("is_current"),
    )


def dim_geography(stations: DataFrame) -> DataFrame:
    """Distinct (city, state, zip, region, zone) combinations with a hash key;
    values compared exactly, null equal to null."""
    combos = stations.select(*GEOGRAPHY_COLUMNS).distinct()
    return combos.select(surrogate_key(*GEOGRAPHY_COLUMNS).alias("geo_key"), *GEOGRAPHY_COLUMNS)


def dim_date_time(
    spark: SparkSession,
    start: dt.datetime = dt.datetime(2026, 7, 1),
    slots: int = 2880,
    slot_minutes: int = 15,
) -> DataFrame:
    """A 15-minute calendar of ``slots`` rows from ``start`` with date parts."""
    base = ntz_lit(start)
    ts = base + F.make_dt_interval(F.lit(0), F.lit(0), F.col("id") * F.lit(slot_minutes))
    rng = spark.range(0, slots).select(ts.alias("date_time_15min"))
    hour = F.hour("date_time_15min")
    period = F.lit("overnight")
    for lo, hi, name in reversed(PERIODS_OF_DAY):
        period = F.when(hour.between(lo, hi), F.lit(name)).otherwise(period)
    dow = day_of_week_sunday0("date_time_15min")
    return rng.select(
        "date_time_15min",
        F.to_date("date_time_15min").alias("calendar_date"),
        hour.cast("int").alias("hour_of_day"),
        F.minute("date_time_15min").cast("int").alias("minute_of_hour"),
        dow.alias("day_of_week"),
        F.date_format("date_time_15min", "E").alias("day_name"),
        F.weekofyear("date_time_15min").cast("int").alias("week_of_year"),
        F.month("date_time_15min").cast("int").alias("month_num"),
        F.year("date_time_15min").cast("int").alias("year_num"),
        dow.isin(0, 6).alias("is_weekend"),
        period.alias("time_period"),
    )
