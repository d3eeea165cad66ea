"""Mixing of sources to target weights.

A source's target is its weight's share of all words, but at most ``cap``
times what it has; what it can't take goes to the others by weight. The
repetition rate of a source is its target over its size. Each document is
taken floor(rate) times, plus once more with the rate's fraction as
probability, drawn from a hash of its id, so reruns agree. Where a few long
documents hold most of a source's words, one draw can miss the target by far; so
each source uses the seed, out of some, whose draw comes nearest.

Defined results: a null text has size 0; a null source is a source of its own;
rows that repeat an id draw alike; a source without words has rate 0; an
empty table gives an empty mix. A column that has the name of a result column
is replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from evdemand.llm.common import Scratch, column, free_name, split_words
from evdemand.sources.tables import read_table


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``size``, the number of words of the text."""
    return docs.withColumn("size", F.size(split_words(column(text_col))).cast("long"))


def source_sizes(sized: DataFrame, source_col: str = "source") -> DataFrame:
    return sized.groupBy(column(source_col).alias("source")).agg(F.sum("size").alias("source_size"))


def rotating_weights(sources: DataFrame, weights: tuple[float, ...] = (1.0, 2.0, 3.0)) -> DataFrame:
    """Add ``weight``: the given weights in turn over the sources by name.

    The names are ranked in one task; there is one row per source.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), place % len(weights)))


def target_sizes(sources: DataFrame, cap: float = 3.0) -> DataFrame:
    """Add ``target`` to rows of source, source_size and weight.

    The level is the number of words for each unit of weight that uses up all
    words once full sources stop at ``cap`` times their size. A full source
    stays full as the level rises, so this ends after at most one round per
    source, in practice after a few; each round fetches three numbers.
    """
    most, weight = cap * F.col("source_size"), F.col("weight")
    total, weights = sources.agg(F.sum("source_size"), F.sum("weight")).first()
    total, level, n_full = total or 0, (total or 0) / (weights or 1.0), 0
    while total:
        full = most <= weight * F.lit(level)
        now, taken, left = sources.agg(
            F.count_if(full), F.sum(F.when(full, most).otherwise(0.0)), F.sum(F.when(full, 0.0).otherwise(weight))).first()
        if now == n_full or not left:
            break
        n_full, level = now, (total - taken) / left
    return sources.withColumn("target", F.least(most, weight * F.lit(float(level))).cast("double"))


def _rate() -> Column:
    return F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)


def _extra_copy(seed: Column, id_col: str) -> Column:
    """Whether a row is taken once more than its source's rate says in whole numbers."""
    draw = F.shiftrightunsigned(F.xxhash64(seed, column(id_col)), 11) / F.lit(float(2**53))
    return draw < _rate() - F.floor(_rate())


def _with_targets(sized: DataFrame, targets: DataFrame, source_col: str) -> DataFrame:
    name = free_name(sized, "__source")
    sized = sized.drop("source_size", "target", "seed")
    return sized.join(targets.select(F.col("source").alias(name), "source_size", "target", "seed"),
                      column(source_col).eqNullSafe(F.col(name)), "left").drop(name)


def choose_seeds(sized: DataFrame, targets: DataFrame, seeds: int = 64, id_col: str = "doc_id",
                 source_col: str = "source") -> DataFrame:
    """``targets`` with ``seed``, the one of 1 to ``seeds`` whose draw takes the number of words nearest to the target.

    One aggregate sums the words of all draws per source. ``sized`` should be stored.
    """
    rows = _with_targets(sized, targets.withColumn("seed", F.lit(0)), source_col)
    taken = [F.sum(F.when(_extra_copy(F.lit(k), id_col), F.col("size")).otherwise(0)) for k in range(1, seeds + 1)]
    missing = F.col("target") - F.floor(_rate()) * F.col("source_size")
    drawn = rows.groupBy(column(source_col).alias("source"), "source_size", "target").agg(F.array(*taken).alias("taken"))
    nearest = F.array_min(F.transform("taken", lambda n, k: F.struct(F.abs(n - missing).alias("off"), (k + 1).alias("seed"))))
    return drawn.select("source", "source_size", "target", nearest["seed"].alias("seed"))


def plan_mix(sized: DataFrame, targets: DataFrame, id_col: str = "doc_id", source_col: str = "source") -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies``, how often a row is taken."""
    joined = _with_targets(sized.drop("copies"), targets, source_col)
    return joined.withColumn("copies", (F.floor(_rate()) + _extra_copy(F.col("seed"), id_col).cast("int")).cast("int")).drop("seed")


def emit_copies(planned: DataFrame) -> DataFrame:
    """Each row as often as its ``copies`` say."""
    copy = free_name(planned, "__copy")
    return (planned.where("copies > 0")
            .withColumn(copy, F.explode(F.sequence(F.lit(1), F.col("copies")))).drop(copy))


def mix_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document of the folder the mix takes."""
    scratch = Scratch(spark, "mixing")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    sized = scratch.keep(count_words(docs).drop("text"), "sizes")
    targets = scratch.keep(rotating_weights(source_sizes(sized)), "sources")
    planned = plan_mix(sized, scratch.keep(choose_seeds(sized, target_sizes(targets)), "seeds"))
    return planned.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
                          "source", "copies")
