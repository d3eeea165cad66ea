"""Training corpus from raw documents, stage by stage.

Each stage takes the session, the documents that the stage before kept and the
data folder, and returns a DataFrame that is stored before the next one reads
it. All but the last return documents with their own columns.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evdemand.llm.common import Scratch, free_name
from evdemand.llm.decontamination import drop_contaminated
from evdemand.llm.mixing import choose_seeds, count_words, emit_copies, plan_mix, rotating_weights, source_sizes, target_sizes
from evdemand.llm.near_duplicates import near_duplicates
from evdemand.llm.quality_rules import judge_documents, measure_documents
from evdemand.llm.sharding import shard_documents, text_group
from evdemand.sources.tables import read_table

N_SHARDS = 40


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules and come from a host that mostly does."""
    judged = judge_documents(measure_documents(docs), Scratch(spark, "quality_rules"))
    return judged.where("kept").select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates.

    Rows are numbered, so exactly one row of a group stays even if ids repeat or are missing.
    """
    scratch, row = Scratch(spark, "near_duplicates"), free_name(docs, "__row")
    numbered = scratch.keep(docs.withColumn(row, F.monotonically_increasing_id()), "numbered")
    classes = scratch.keep(near_duplicates(numbered, scratch, id_col=row).join(
        numbered.select(row, "doc_id"), row).select(row, "doc_id", "component_id"), "classes")
    first = scratch.keep(classes.groupBy("component_id").agg(F.min(F.struct("doc_id", row))[row].alias("first")), "first_rows")
    copies = scratch.keep(classes.join(first, "component_id").where(F.col(row) != F.col("first")).select(row), "copies")
    return numbered.join(copies, row, "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return drop_contaminated(docs, benchmark, Scratch(spark, "decontamination")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as their source's target weight asks for."""
    scratch = Scratch(spark, "mixing")
    sizes = scratch.keep(count_words(docs).select("doc_id", "source", "size"), "sizes")
    targets = target_sizes(scratch.keep(rotating_weights(source_sizes(sizes)), "sources"))
    return emit_copies(plan_mix(docs, scratch.keep(choose_seeds(sizes, targets), "targets"))).select(docs.columns)


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their shard and slot; equal texts share a shard where its quota allows."""
    linked = docs.withColumn("text_group", text_group())
    return shard_documents(linked, Scratch(spark, "sharding"), N_SHARDS, group_col="text_group").drop("text_group")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_rules", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs, scratch = read_table(spark, sf_dir, "documents"), Scratch(spark, "corpus")
    for k, (name, stage) in enumerate(STAGES):
        docs = scratch.keep(stage(spark, docs, sf_dir), name)
        if k:
            scratch.drop(STAGES[k - 1][0])
    return docs
