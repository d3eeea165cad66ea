"""The history of a register: every version of an entry with the dates it was valid."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FOREVER = dt.date(9999, 12, 31)
VALIDITY = ["valid_from", "valid_to", "is_current"]


def first_versions(register: DataFrame, day: dt.date) -> DataFrame:
    """A history in which all entries of the register begin on ``day``."""
    return register.withColumns({"valid_from": F.lit(day), "valid_to": F.lit(FOREVER), "is_current": F.lit(True)})


def register_changes(history: DataFrame, register: DataFrame, key: str, day: dt.date) -> DataFrame:
    """The versions that a register dated ``day`` closes and opens, to be merged into the history by key and valid_from.

    Null equals null and text is compared exactly. A register that was applied already changes nothing; one older
    than the newest version is refused, as its entries would overlap later ones.
    """
    newest = history.agg(F.max("valid_from"), F.max(F.when(~F.col("is_current"), F.col("valid_to")))).first()
    if any(d is not None and d > day for d in newest):
        raise ValueError(f"the history already goes beyond {day}")
    current = history.where("is_current").select(F.col(key), F.struct(*register.columns).alias("_old"), "valid_from")
    given = register.select(F.col(key), F.struct(*register.columns).alias("_new"))
    differs = ~F.col("_old").eqNullSafe(F.col("_new"))
    both = current.join(given, key, "full").where(differs)
    # A second register of the same day replaces what the first one opened.
    closed = both.where((F.col("_old").isNotNull() & (F.col("valid_from") < F.lit(day))) | F.col("_new").isNull()).select(
        "_old.*", "valid_from", F.lit(day).alias("valid_to"), F.lit(False).alias("is_current"))
    opened = first_versions(both.where("_new is not null").select("_new.*"), day)
    return closed.unionByName(opened)


def version_sessions(history: DataFrame, sessions: DataFrame) -> DataFrame:
    """``history`` with the number of ``sessions`` that started while each version was valid."""
    daily = sessions.groupBy("station_id", F.to_date("session_start").alias("_day")).agg(F.count("*").alias("_n"))
    valid = (F.col("_day") >= F.col("valid_from")) & (F.col("_day") < F.col("valid_to"))
    counts = history.select("station_id", "valid_from", "valid_to").join(daily, "station_id").where(valid).groupBy(
        "station_id", "valid_from").agg(F.sum("_n").alias("sessions"))
    return history.join(counts, ["station_id", "valid_from"], "left").withColumn("sessions", F.coalesce("sessions", F.lit(0)))
