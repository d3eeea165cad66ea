"""Sharding that keeps linked documents together: balanced label propagation.

Documents start in shards dealt by a hash of their id. In each round every group
of linked documents, whatever its size, looks where most of its members are
among the shards that have room for all of it, and the others ask to move
there. A shard grants larger groups first and never more than its quota; who
gets nothing asks elsewhere in the next round. A group that fits nowhere fills
the emptiest shard where it has members and goes on with the rest. A last step
makes the sizes exactly even: rows above a shard's quota, first those without
links, fill the places that other shards have left.

Defined results: shards differ by one row at most; rows get slots without
gaps, from 0, in every shard; a document with a null group has no links; rows
that repeat an id are rows of their own; an empty table gives an empty result.
A column that has the name of a result column is replaced.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from evdemand.llm.common import Scratch, column, free_name
from evdemand.sources.tables import read_table

#: Rows that one task ranks in the last step, about.
RANKED_TOGETHER = 100_000


def granted_moves(waiting: DataFrame, free: list[int], round_: int) -> DataFrame:
    """group, wanted and share: where each group of ``waiting`` rows may gather, and the share of its rows that may.

    Groups ask as sums per size class and a few bits of a hash, so what a shard
    adds up stays small however many groups there are. A group that fits gathers
    whole or not at all.
    """
    def room(shard: Column) -> Column:
        return F.get(_longs(free), shard)

    places = waiting.groupBy("group", "shard").agg(F.count("*").alias("n")).groupBy("group").agg(
        F.sum("n").alias("size"), F.collect_list(F.struct("shard", "n")).alias("places"))
    best = F.array_max(F.transform("places", lambda p: F.struct(
        (room(p["shard"]) >= F.col("size")).alias("fits"),
        F.when(room(p["shard"]) >= F.col("size"), p["n"]).otherwise(room(p["shard"])).alias("value"),
        F.xxhash64(F.lit(round_), "group", p["shard"]).alias("draw"), p["shard"].alias("shard"))))
    asking = places.withColumn("best", best).select(
        "group", "size", F.col("best.shard").alias("wanted"), F.col("best.fits").alias("fits"),
        F.round(8 * F.log2("size")).cast("int").alias("class"), F.pmod(F.xxhash64("group"), F.lit(64)).alias("part"))
    order = Window.partitionBy("wanted").orderBy(F.desc("fits"), F.desc("class"), "part")
    keys = ["wanted", "fits", "class", "part"]
    sums = asking.groupBy(*keys).agg(F.sum("size").alias("sum")).withColumn(
        "until", F.sum("sum").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    left = (room(F.col("wanted")) - F.col("until")) / F.col("sum") + 1
    share = F.when(F.col("fits"), (left >= 1).cast("double")).otherwise(F.least(left, F.lit(1.0)))
    return asking.join(sums.withColumn("share", share).where("share > 0"), keys).select("group", "wanted", "share")


def propagate_labels(members: DataFrame, scratch: Scratch, n_shards: int, rounds: int = 10) -> DataFrame:
    """Deal ``members`` (row, id, group, linked) to shards and gather linked ones.

    ``linked`` then says which rows have gathered. The driver sees two counts per
    shard. Rounds end when under a thousandth of the rows waits.
    """
    dealt = F.pmod(F.xxhash64("id"), F.lit(n_shards)).cast("int")
    now = scratch.keep(members.withColumns({"shard": dealt, "waits": F.col("linked"), "linked": F.lit(False)}), "round_0")
    n_rows = now.count()
    for r in range(1, rounds + 1):
        free, waiting = [n_rows // n_shards] * n_shards, 0
        for s in now.groupBy("shard").agg(F.count_if("linked").alias("gathered"), F.count_if("waits").alias("waiting")).collect():
            free[s["shard"]] -= s["gathered"]
            waiting += s["waiting"]
        if waiting * 1000 <= n_rows:
            break
        granted = scratch.keep(granted_moves(now.where("waits"), free, r), f"granted_{r}")
        drawn = F.shiftrightunsigned(F.xxhash64(F.lit(r), "row"), 11) / F.lit(float(2**53))
        moves = F.col("waits") & F.coalesce(drawn < F.col("share"), F.lit(False))
        now = scratch.keep(now.join(granted, "group", "left").withColumn("moves", moves).select(
            "row", "id", "group", F.when(F.col("moves"), F.col("wanted")).otherwise(F.col("shard")).alias("shard"),
            (F.col("waits") & ~F.col("moves")).alias("waits"), (F.col("linked") | F.col("moves")).alias("linked")), f"round_{r}")
        scratch.drop(f"granted_{r}", f"round_{r - 1}")
    return now


def _longs(values: list[int]) -> Column:
    return F.array(*[F.lit(v).cast("long") for v in values])


def even_out(now: DataFrame, scratch: Scratch, n_shards: int) -> DataFrame:
    """``row``, ``shard`` and ``slot`` with row counts at most one apart.

    Rows are ranked within their shard, linked ones first, in small pieces
    whose offsets are sums over the table of piece sizes. Rank r of a shard with
    quota q keeps slot r if r < q; the rest are numbered through over all shards
    and fill the gaps in order.
    """
    sizes = dict(now.groupBy("shard").count().collect())
    total = sum(sizes.values())
    have = [sizes.get(s, 0) for s in range(n_shards)]
    quota = [total // n_shards + (s < total % n_shards) for s in range(n_shards)]
    over = [max(0, h - q) for h, q in zip(have, quota, strict=True)]
    gaps = [max(0, q - h) for h, q in zip(have, quota, strict=True)]
    over_before, gaps_before = [0, *accumulate(over)][:-1], [0, *accumulate(gaps)]

    n_pieces = max(1, total // n_shards // RANKED_TOGETHER)
    piece = F.pmod(F.xxhash64("id"), F.lit(n_pieces)) + F.when(F.col("linked"), 0).otherwise(n_pieces)
    placed = scratch.keep(now.withColumn("piece", piece), "placed")
    before = Window.partitionBy("shard").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy("shard", "piece").agg(F.count("*").alias("n"))
               .select("shard", "piece", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")))
    within = F.row_number().over(Window.partitionBy("shard", "piece").orderBy("group", "id", "row")) - 1
    ranked = (placed.withColumn("within", within).join(offsets, ["shard", "piece"])
              .withColumn("rank", F.col("within") + F.col("offset")))

    stays = F.col("rank") < F.get(_longs(quota), F.col("shard"))
    number = F.get(_longs(over_before), F.col("shard")) + F.col("rank") - F.get(_longs(quota), F.col("shard"))
    # The shard whose gap holds a number comes after all shards whose gaps end at or before it.
    gap = F.size(F.filter(_longs(gaps_before[1:]), lambda end: end <= F.col("number")))
    moved = (ranked.withColumn("number", F.when(~stays, number))
             .withColumn("to", F.when(stays, F.col("shard")).otherwise(gap)))
    slot = F.when(stays, F.col("rank")).otherwise(
        F.get(_longs(have), F.col("to")) + F.col("number") - F.get(_longs(gaps_before), F.col("to")))
    return moved.select("row", F.col("to").cast("int").alias("shard"), slot.cast("long").alias("slot"))


def shard_documents(docs: DataFrame, scratch: Scratch, n_shards: int, id_col: str = "doc_id",
                    group_col: str = "group", rounds: int = 10) -> DataFrame:
    """Add ``shard`` and ``slot`` to documents, those of equal ``group_col`` being linked.

    The rows are stored with a number each, so rows that repeat an id, as a
    mix of sources makes them, keep their own places.
    """
    row = free_name(docs, "__row")
    docs = scratch.keep(docs.drop("shard", "slot").withColumn(row, F.monotonically_increasing_id()), "numbered")
    rows = docs.select(F.col(row).alias("row"), column(id_col).alias("id"), column(group_col).alias("group"))
    # Stored, so that the join may split a group that holds many of the rows.
    groups = scratch.keep(rows.where("group is not null").groupBy("group").count().where("count > 1").select(
        "group", F.lit(True).alias("linked")), "groups")
    members = rows.join(groups, "group", "left").withColumn("linked", F.coalesce("linked", F.lit(False)))
    spread = even_out(propagate_labels(members, scratch, n_shards, rounds), scratch, n_shards)
    return docs.join(spread.withColumnRenamed("row", row), row).drop(row)


def text_group(text_col: str = "text"):
    """The link of equal texts, null counting as empty."""
    return F.xxhash64(F.coalesce(column(text_col), F.lit("")))


def shard_plan(spark: SparkSession, data_dir: str, n_shards: int = 40) -> DataFrame:
    """Shard and slot of every document of the folder, equal texts being linked."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        text_group().alias("group"))
    placed = shard_documents(docs, Scratch(spark, "sharding"), n_shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
