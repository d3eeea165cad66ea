"""Schemas of the raw inputs and helpers to read and write stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CHARGER_MESSAGES_SCHEMA = (
    "msg_offset bigint, msg_partition int, topic string, msg_key string, "
    "msg_value string, create_time timestamp_ntz"
)
WEATHER_RESPONSES_SCHEMA = (
    "region_id string, fetched_at timestamp_ntz, http_status int, body string"
)
GRID_PRICE_FILES_SCHEMA = "source_file string, landed_at timestamp_ntz, content string"
API_REQUESTS_SCHEMA = (
    "request_id bigint, requested_at timestamp_ntz, endpoint string, station_id string, "
    "proposed_price double, client string"
)

RAW_TABLES = ("charger_messages", "stations", "weather_responses", "grid_price_files", "api_requests")


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one Parquet table ``<base>/<name>.parquet``.

    Timestamps are read as zone-less values: the tables hold UTC wall-clock
    times, and every job works in UTC.
    """
    df = spark.read.parquet(table_path(base, name))
    return _ntz(df)


def _ntz(df: DataFrame) -> DataFrame:
    from pyspark.sql import functions as F
    from pyspark.sql.types import TimestampType

    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, TimestampType):
            cols.append(F.col(f.name).cast("timestamp_ntz").alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Full-refresh materialization of a table (overwrite)."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
