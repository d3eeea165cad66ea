"""What several text operators share: names, word patterns and stored tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evdemand.session import join_path, new_work_dir

#: ASCII white space, the separator of words and the padding of lines.
SPACE = r"[\x20\x09-\x0D]+"


def column(name: str) -> Column:
    """A column by its literal name, dots and all."""
    return F.col("`" + name.replace("`", "``") + "`")


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, or a longer name if ``df`` has that column already."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted = "_" + wanted
    return wanted


def split_words(text: Column, separator: str = SPACE) -> Column:
    """The words of ``text`` between runs of ``separator``; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), separator), "")


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character as it is."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


class Scratch:
    """Tables of one run, written as Parquet below the shared checkpoint folder.

    Storing a table cuts its lineage: a lost executor costs a re-read, not a
    recomputation, and the planner knows the table's true size, so it
    broadcasts only what is below its threshold.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = new_work_dir(spark, job)
        self._written: set[str] = set()

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        path = join_path(self.folder, name)
        df.write.parquet(path)
        self._written.add(name)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Delete tables that this run wrote and no later step reads."""
        for name in names:
            self._written.remove(name)
            path = self.spark._jvm.org.apache.hadoop.fs.Path(join_path(self.folder, name))
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
