"""Join rows with the latest reading at or before their time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evdemand.functions.columns import epoch_micros


def with_latest_reading(rows: DataFrame, readings: DataFrame, key: str, at: str, reading_at: str, value: str,
                        max_age_minutes: int = 60) -> DataFrame:
    """``rows`` with ``value`` of their ``key``'s latest reading that is at most ``max_age_minutes`` older than ``at``.

    Time is cut into buckets as long as the greatest age. Each bucket carries its key's readings and those of the
    bucket before, in order, so rows find theirs by an equality join and keep their own distribution. A row without
    a reading gets null. The latest reading counts even if its value is null.
    """
    width = max_age_minutes * 60 * 1_000_000
    time = epoch_micros(reading_at)
    bucket = F.floor(time / width)
    buckets = readings.where(F.col(key).isNotNull()).select(
        key, F.explode(F.array(bucket, bucket + 1)).alias("_bucket"), F.struct(time.alias("at"), F.col(value).alias("value")).alias("_r"),
    ).groupBy(key, "_bucket").agg(F.sort_array(F.collect_list("_r")).alias("_readings"))
    own = epoch_micros(at)
    usable = F.filter("_readings", lambda r: (r["at"] <= own) & (r["at"] >= own - width))
    return rows.withColumn("_bucket", F.floor(own / width)).join(buckets, [key, "_bucket"], "left").withColumn(
        value, F.try_element_at(usable, F.lit(-1))["value"]).drop("_bucket", "_readings")
