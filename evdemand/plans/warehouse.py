"""Maintained tables: results that jobs keep as Parquet and bring up to date on every run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evdemand.operators.incremental import assert_unique_keys, finish_merges, merge_by_key, merge_into_table, table_exists
from evdemand.session import join_path, new_work_dir

#: Date partition of every merged table.
DATE = "partition_date"


class Warehouse:
    """A folder of tables. Without a ``root``, one of its own below the shared checkpoint folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root or new_work_dir(spark, "warehouse")

    def overwrite(self, name: str, df: DataFrame, time_col: str | None = None) -> DataFrame:
        """Store ``df`` as the whole table, by date of ``time_col`` if given, and return the table."""
        path = join_path(self.root, name)
        if time_col is None:
            df.write.mode("overwrite").parquet(path)
            return self.spark.read.schema(df.schema).parquet(path)
        if table_exists(self.spark, path):  # or the next merge would bring back what an interrupted one had left
            finish_merges(self.spark, path, DATE)
        dated = df.withColumn(DATE, F.to_date(time_col))
        dated.hint("rebalance", DATE).write.mode("overwrite").partitionBy(DATE).parquet(path)
        return self.spark.read.schema(dated.schema).parquet(path).select(*df.columns)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Add the rows to the table and return those rows."""
        new = Warehouse(self.spark).overwrite(name, df)
        new.write.mode("append").parquet(join_path(self.root, name))
        return new

    def merge(self, name: str, df: DataFrame, keys: list[str], time_col: str) -> DataFrame:
        """Upsert ``df`` by ``keys`` and return the table.

        The table is partitioned by the date of ``time_col``, which belongs to the
        key or never changes for one, so only dates with updates are rewritten.
        """
        path = join_path(self.root, name)
        if not table_exists(self.spark, path):
            return self.overwrite(name, df, time_col)
        updates = Warehouse(self.spark).overwrite(name, df.withColumn(DATE, F.to_date(time_col)))  # computed once
        merge_into_table(self.spark, path, updates, keys, DATE)
        return self.spark.read.schema(updates.schema).parquet(path).select(*df.columns)

    def merge_moving(self, name: str, df: DataFrame, keys: list[str], time_col: str) -> DataFrame:
        """Upsert ``df`` by ``keys`` where a row's date may have changed, and return the table.

        Rows that are equal in the table already are left alone. A changed one also goes from the date where it lay
        before. Only these dates are rewritten.
        """
        path = join_path(self.root, name)
        if not table_exists(self.spark, path):
            return self.overwrite(name, df, time_col)
        finish_merges(self.spark, path, DATE)
        work = Warehouse(self.spark)
        new = work.overwrite("new", df.withColumn(DATE, F.to_date(time_col)))
        assert_unique_keys(new, keys)
        before = self.spark.read.schema(new.schema).parquet(path)
        updates = work.overwrite("updates", new.exceptAll(before))
        left = before.join(updates.select(*keys, F.col(DATE).alias("_to")), keys).where(f"NOT ({DATE} <=> _to)")
        merge_by_key(self.spark, path, updates, keys, DATE, also=[r[0] for r in left.select(DATE).distinct().collect()])
        return self.read(name, df, keys)

    def read(self, name: str, like: DataFrame, keys: list[str]) -> DataFrame:
        """The table with the columns of ``like``, without the blank rows that keep emptied dates."""
        path = join_path(self.root, name)
        finish_merges(self.spark, path, DATE)  # nobody reads a table that an interrupted merge left half done
        stored = self.spark.read.schema(like.schema).parquet(path)
        return stored.dropna("all", subset=keys).select(*like.columns)
