"""Landing periodic readings as JSON files and loading them back.

Readings are written as JSON lines under ``year=/month=/day=`` folders of
their reading time. Reruns overwrite only the day folders they write
(dynamic partition overwrite), so replaying a day replaces its files instead
of adding copies, and other days stay untouched. Loading reads every line
with the file's path and modification time from the file-source metadata;
lines that do not parse as a JSON object go to a rejects output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evdemand.functions.columns import is_json_object

WEATHER_FILE_SCHEMA = (
    "region_id string, fetched_at timestamp_ntz, timestamp timestamp_ntz, temperature_c double, "
    "precipitation_mm double, wind_speed_kmh double, cloud_cover_pct int"
)
#: Readings keep their microseconds; the JSON writer's own format has milliseconds.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
PRICE_FILE_SCHEMA = "zone_id string, timestamp string, price_per_kwh_usd double, is_peak_hour boolean"


def write_readings(df: DataFrame, path: str, ts_col: str, max_records_per_file: int | None = None,
                   drop: tuple[str, ...] = ()) -> None:
    """Write ``df`` as JSON lines partitioned by year, month and day of ``ts_col``.

    Nulls are written as JSON null. ``max_records_per_file`` caps file size
    (1 gives one file per reading, as a per-reading puller would land them).
    """
    out = df.withColumn("year", F.year(ts_col)).withColumn("month", F.month(ts_col)).withColumn(
        "day", F.dayofmonth(ts_col)
    ).drop(*drop)
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode", "static")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        writer = out.repartition("year", "month", "day").write.mode("overwrite").option(
            "ignoreNullFields", "false"
        ).option("timestampNTZFormat", TIMESTAMP_FORMAT)
        if max_records_per_file:
            writer = writer.option("maxRecordsPerFile", max_records_per_file)
        writer.partitionBy("year", "month", "day").json(path)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)


def land_weather_readings(readings: DataFrame, path: str) -> None:
    """Land normalized weather readings as the weather puller does."""
    body = readings.select(
        "region_id",
        "fetched_at",
        F.col("reading_timestamp").alias("timestamp"),
        "temperature_c",
        "precipitation_mm",
        "wind_speed_kmh",
        "cloud_cover_pct",
    )
    write_readings(body, path, "timestamp")


def read_landed_weather(spark: SparkSession, path: str) -> DataFrame:
    """Landed weather files read back with year, month and day from the folders."""
    reader = spark.read.schema(WEATHER_FILE_SCHEMA + ", year int, month int, day int")
    df = reader.option("timestampNTZFormat", TIMESTAMP_FORMAT).json(path)
    return df.select(
        "region_id",
        "fetched_at",
        F.col("timestamp").alias("reading_timestamp"),
        "temperature_c",
        "precipitation_mm",
        "wind_speed_kmh",
        "cloud_cover_pct",
        "year",
        "month",
        "day",
    )


def iso_utc_text(ts_col: str):
    """ISO-8601 text of a zone-less UTC timestamp, with an explicit +00:00."""
    return F.concat(F.date_format(ts_col, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), F.lit("+00:00"))


def land_price_readings(prices: DataFrame, path: str, max_records_per_file: int | None = None) -> None:
    """Land grid price readings as the price puller does."""
    body = prices.select(
        "zone_id",
        iso_utc_text("pricing_timestamp").alias("timestamp"),
        "price_per_kwh_usd",
        "is_peak_hour",
        F.col("pricing_timestamp").alias("_ts"),
    )
    write_readings(body, path, "_ts", max_records_per_file, drop=("_ts",))


def read_landed_prices(spark: SparkSession, path: str) -> DataFrame:
    df = spark.read.schema(PRICE_FILE_SCHEMA + ", year int, month int, day int").json(path)
    return df.select(
        "zone_id",
        F.try_to_timestamp(F.col("timestamp")).cast("timestamp_ntz").alias("pricing_timestamp"),
        "price_per_kwh_usd",
        "is_peak_hour",
        "year",
        "month",
        "day",
    )


def load_landed_files(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Landed JSON-lines files as raw envelopes, plus the rejected lines.

    Returns ``(rows, rejects)``: rows have ``record_content`` (the JSON
    object), ``file_path`` and ``create_time`` (the file's modification
    time); rejects have the line, its file and the reason.
    """
    lines = spark.read.option("recursiveFileLookup", "true").text(path).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("create_time"),
    )
    lines = lines.filter(F.length(F.trim(F.col("line"))) > 0)
    ok = is_json_object(F.try_parse_json(F.col("line")))
    rows = lines.filter(ok).select(F.col("line").alias("record_content"), "file_path", "create_time")
    rejects = lines.filter(~ok).select("line", "file_path", F.lit("invalid_json").alias("reason"))
    return rows, rejects
