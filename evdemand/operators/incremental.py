"""Incremental maintenance: high-water selection, lookback and keyed upsert.

High-water marks are computed as a one-value aggregate and applied as a
literal filter, so Parquet scans can skip row groups and date partitions.
The upsert is an anti-join plus union on the key (null equal to null); on
storage it rewrites only the date partitions the updates touch.
"""

from __future__ import annotations

import datetime as dt
import functools
import operator
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evdemand.functions.columns import ntz_lit
from evdemand.session import join_path

#: Beside each table, the folder of merge results that wait to be swapped in.
MERGES = "_merges"


class DuplicateKeyError(ValueError):
    """Raised when an update batch holds the same key more than once."""


def high_water(target: DataFrame, col: str):
    """Largest value of ``col`` in ``target`` (None for an empty table)."""
    row = target.agg(F.max(col).alias("m")).collect()[0]
    return row["m"]


def incremental_select(source: DataFrame, target: DataFrame, source_col: str, target_col: str | None = None) -> DataFrame:
    """Source rows strictly after the target's newest value; all rows when the
    target is empty (rows exactly at the maximum are not selected)."""
    mark = high_water(target, target_col or source_col)
    if mark is None:
        return source
    return source.filter(F.col(source_col) > ntz_lit(mark))


def lookback_select(
    source: DataFrame,
    target: DataFrame,
    source_col: str,
    target_col: str,
    lookback: dt.timedelta = dt.timedelta(hours=2),
) -> DataFrame:
    """Source rows strictly after (target's newest ``target_col`` - lookback);
    all rows when the target is empty."""
    mark = high_water(target, target_col)
    if mark is None:
        return source
    return source.filter(F.col(source_col) > ntz_lit(mark - lookback))


def _key_match(left: DataFrame, right: DataFrame, keys: list[str]):
    return functools.reduce(operator.and_, [left[k].eqNullSafe(right[k]) for k in keys])


def assert_unique_keys(updates: DataFrame, keys: list[str]) -> None:
    dup = updates.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
    sample = dup.limit(5).collect()
    if sample:
        raise DuplicateKeyError(f"update batch repeats keys {keys}: {[r.asDict() for r in sample]}")


def merge_upsert(target: DataFrame, updates: DataFrame, keys: list[str], check: bool = True) -> DataFrame:
    """Replace target rows whose key has an update, insert new keys, keep the
    rest. Keys compare null-safely. Refuses an update batch with repeated keys."""
    if check:
        assert_unique_keys(updates, keys)
    u_keys = updates.select(*keys)
    kept = target.join(u_keys, _key_match(target, u_keys, keys), "left_anti")
    return kept.unionByName(updates.select(*target.columns))


def merge_into_table(
    spark: SparkSession,
    path: str,
    updates: DataFrame,
    keys: list[str],
    partition_col: str,
    check: bool = True,
) -> None:
    """Upsert ``updates`` into the Parquet table at ``path``, partitioned by
    ``partition_col``, rewriting only the partitions the updates touch.

    Refuses an update batch with repeated keys. The merged partitions are
    first written to a staging folder and then swapped in with dynamic
    partition overwrite, so the target is never read and overwritten by the
    same job; a rerun with the same updates gives the same table. Creates the
    table when it does not exist yet.
    """
    if check:
        assert_unique_keys(updates, keys)
    merge_by_key(spark, path, updates, keys, partition_col, keep="replace")


def _hadoop(spark: SparkSession, path: str):
    """The path and its file system."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _exists(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop(spark, path)
    return fs.exists(p)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table has been written to ``path`` to the end."""
    return _exists(spark, path + "/_SUCCESS")


def overwrite_partitions(df: DataFrame, path: str, partition_col: str, dates: Sequence[dt.date] = ()) -> None:
    """Replace the partitions present in ``df`` and those of ``dates``.

    Overwriting can't empty a partition, so each of ``dates`` gets one row of
    nulls besides its own, which readers leave out.
    """
    spark = df.sparkSession
    if dates:
        blank = spark.range(1).select(F.explode(F.array(*[F.lit(d) for d in dates])).alias(partition_col))
        df = df.unionByName(blank, allowMissingColumns=True)
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode", "static")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        df.hint("rebalance", partition_col).write.mode("overwrite").partitionBy(partition_col).parquet(path)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)


def finish_merges(spark: SparkSession, path: str, partition_col: str) -> None:
    """Swap in merge results that an interrupted run had stored but not, or only partly, swapped in."""
    folder, fs = _hadoop(spark, path + MERGES)
    if not fs.exists(folder):
        return
    for status in fs.listStatus(folder):
        merged = status.getPath().toString()
        if table_exists(spark, merged) and not _exists(spark, merged + "/_SWAPPED"):
            overwrite_partitions(spark.read.parquet(merged), path, partition_col)
            fs.create(_hadoop(spark, merged + "/_SWAPPED")[0]).close()


def merge_by_key(
    spark: SparkSession,
    path: str,
    updates: DataFrame,
    keys: list[str],
    partition_col: str,
    keep: str = "replace",
    order: list[str] | None = None,
    also: Sequence[dt.date] = (),
) -> None:
    """Merge ``updates`` into the Parquet table at ``path`` by ``keys``.

    ``keep`` decides between an existing row and an update with the same key:
    ``replace`` takes the update, ``last`` the greater ``order`` tuple and
    ``first`` the smaller. Only partitions (by ``partition_col``) that the
    updates touch are rewritten, through a staging folder and dynamic
    partition overwrite. Rerunning the same merge leaves the same table. A swap
    that a crash cuts short is repeated from the stored result before the next
    merge reads the table (see :func:`finish_merges`).
    An empty update batch leaves the table as it is (and creates nothing).
    The touched partition values (dates, bounded by the batch's time span)
    become a literal filter, so only those partitions are read.
    With ``replace``, keys of updates also leave the partitions of ``also``; one
    that this empties keeps a row of nulls, which readers leave out.
    """
    touched = [r[0] for r in updates.select(partition_col).distinct().collect()]
    if not touched:
        return
    if not table_exists(spark, path):
        rows = updates if keep == "replace" else _pick(updates, keys, keep, order)
        rows.hint("rebalance", partition_col).write.mode("overwrite").partitionBy(partition_col).parquet(path)
        return
    finish_merges(spark, path, partition_col)
    existing = spark.read.schema(updates.schema).parquet(path)  # an empty table has no schema of its own
    cols = existing.columns
    updates = updates.select(*cols)
    in_touched = existing.filter(_in_partitions(partition_col, [*touched, *also]))
    if keep == "replace":
        merged = merge_upsert(in_touched, updates, keys, check=False)
    else:
        merged = _pick(in_touched.unionByName(updates), keys, keep, order)
    if also:
        blank = spark.range(1).select(F.explode(F.array(*[F.lit(d) for d in also])).alias(partition_col))
        merged = merged.unionByName(blank, allowMissingColumns=True)
    result = join_path(path + MERGES, uuid.uuid4().hex)
    merged.select(*cols).write.partitionBy(partition_col).parquet(result)
    overwrite_partitions(spark.read.parquet(result), path, partition_col)
    own, fs = _hadoop(spark, result)
    fs.delete(own, True)


def _in_partitions(col: str, values: list):
    present = [v for v in values if v is not None]
    cond = F.col(col).isin(*present) if present else F.lit(False)
    if len(present) < len(values):
        cond = cond | F.col(col).isNull()
    return cond


def _pick(rows: DataFrame, keys: list[str], keep: str, order: list[str] | None) -> DataFrame:
    if not order:
        raise ValueError("keep='first' or 'last' needs an order")
    payload = F.struct(*[F.col(c) for c in rows.columns])
    o = F.struct(*[F.col(c) for c in order])
    agg = F.max_by(payload, o) if keep == "last" else F.min_by(payload, o)
    return rows.groupBy(*keys).agg(agg.alias("_row")).select("_row.*")
