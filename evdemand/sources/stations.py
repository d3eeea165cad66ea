"""The station register: typed loading and validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

STATION_COLUMNS = [
    ("station_id", "string"),
    ("station_name", "string"),
    ("latitude", "double"),
    ("longitude", "double"),
    ("city", "string"),
    ("state", "string"),
    ("zip_code", "string"),
    ("grid_region", "string"),
    ("utility_zone", "string"),
    ("max_capacity_kw", "double"),
    ("total_connectors", "int"),
    ("pricing_tier", "string"),
    ("station_type", "string"),
    ("install_date", "date"),
]
STATION_SCHEMA = ", ".join(f"{n} {t}" for n, t in STATION_COLUMNS)


def typed_stations(df: DataFrame) -> DataFrame:
    """Cast a station DataFrame to the declared column types, values untouched.

    ``zip_code`` stays text so leading zeros and ZIP+4 forms survive.
    """
    return df.select(*[F.col(n).cast(t).alias(n) for n, t in STATION_COLUMNS])


def read_stations_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a station CSV with a header using the declared schema (no inference)."""
    raw = spark.read.option("header", True).schema(STATION_SCHEMA).csv(path)
    return typed_stations(raw)


def station_violations(stations: DataFrame) -> DataFrame:
    """Rows of the register that break its key or coordinate rules, with a reason.

    Nothing is dropped from the register itself; this is a report.
    """
    counts = stations.groupBy("station_id").agg(F.count(F.lit(1)).alias("_n"))
    joined = stations.join(counts, "station_id", "left")
    reasons = F.array_compact(
        F.array(
            F.when(F.col("station_id").isNull(), F.lit("null_station_id")),
            F.when(F.col("station_id").isNotNull() & (F.col("_n") > 1), F.lit("repeated_station_id")),
            F.when(F.col("latitude").isNull(), F.lit("null_latitude")),
            F.when(~F.col("latitude").between(-90.0, 90.0), F.lit("latitude_out_of_range")),
            F.when(F.col("longitude").isNull(), F.lit("null_longitude")),
            F.when(~F.col("longitude").between(-180.0, 180.0), F.lit("longitude_out_of_range")),
        )
    )
    return (
        joined.select("station_id", "latitude", "longitude", F.explode(reasons).alias("reason"))
    )


def load_stations(stations: DataFrame, strict: bool = False) -> DataFrame:
    """Type the register and validate it.

    With ``strict`` the call raises when any row breaks the key or coordinate
    rules; otherwise the checks are available from :func:`station_violations`.
    """
    typed = typed_stations(stations)
    if strict:
        bad = station_violations(typed).limit(20).collect()
        if bad:
            raise ValueError(f"station register has invalid rows: {bad}")
    return typed
