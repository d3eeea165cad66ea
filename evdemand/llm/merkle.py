"""A Merkle manifest of a dataset: one root hash, and for each row what proves that it belongs there.

Rows are leaves of one hash tree per group, and the groups' roots are leaves of
a last tree. Each level is a pivot: conditional aggregates spread the children
of a parent into ``FANOUT`` columns. All columns together hash to the parent;
all but a child's own are its siblings. Proofs are handed down from the root, so
a parent's part of the proof is made once for all rows below it.

Leaves are numbered by a sort over all partitions, so one group may hold most of
the rows.

Defined results: a null group comes first, groups go by UTF-8 bytes; rows that
tie in their order go by digest; a group of one row has that row's digest as its
root; all columns of the rows are returned; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evdemand.llm.common import Scratch, column

FANOUT = 8
_PATH = "array<struct<left: string, right: string>>"


def row_digest(*values: Column) -> Column:
    """SHA-256 in hex of a row's values, each with its length in bytes, so that no two rows read alike."""

    def part(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(part, values)), 256)


def _number(rows: DataFrame, order: list, scratch: Scratch, name: str) -> DataFrame:
    """``rows`` with ``pos``, the place from 0 in their ``tree``, and ``n``, the tree's number of rows."""
    placed = scratch.keep(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order).withColumn(
        "place", F.monotonically_increasing_id()), name).withColumn("part", F.shiftright("place", 33))
    tree, before = Window.partitionBy("tree"), Window.unboundedPreceding
    parts = placed.groupBy("tree", "part").agg(F.count("*").alias("rows"), F.min("place").alias("first")).select(
        "tree", "part", F.sum("rows").over(tree).alias("n"),
        (F.sum("rows").over(tree.orderBy("part").rowsBetween(before, 0)) - F.col("rows") - F.col("first")).alias("shift"))
    return placed.join(parts, ["tree", "part"]).withColumn("pos", F.col("place") + F.col("shift"))


def _children() -> list[Column]:
    return [F.col(f"child_{k}") for k in range(FANOUT)]


def _digests(children: list[Column]) -> Column:
    """The children's digests in one string; missing ones add nothing."""
    return F.concat_ws("", *[c["digest"] for c in children])


def _grow(nodes: DataFrame, scratch: Scratch, name: str) -> tuple[list[DataFrame], DataFrame]:
    """Levels of parents over rows of tree, pos, n and item (a struct with its digest), lowest first; and the roots."""
    widest = nodes.agg(F.max("n")).first()[0] or 0
    levels, roots = [], nodes.where("n = 1").select("tree", "item.digest")
    while widest > 1:
        slot = F.col("pos") % FANOUT
        runs = nodes.where("n > 1").groupBy("tree", "n", F.expr(f"pos div {FANOUT}").alias("pos")).agg(
            *[F.first(F.when(slot == k, F.col("item")), ignorenulls=True).alias(f"child_{k}") for k in range(FANOUT)])
        levels.append(scratch.keep(runs, f"{name}_{len(levels)}"))
        nodes = levels[-1].select("tree", "pos", F.expr(f"(n + {FANOUT - 1}) div {FANOUT}").alias("n"),
                                  F.struct(F.sha2(_digests(_children()), 256).alias("digest")).alias("item"))
        roots = roots.unionByName(nodes.where("n = 1").select("tree", "item.digest"))
        widest = -(-widest // FANOUT)
    return levels, roots


def _hand_down(nodes: DataFrame, levels: list[DataFrame], trees: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """The items of ``nodes`` with their siblings on the way up; ``trees`` has each tree's own path from its root on."""
    children = _children()
    slots = F.array(*[F.struct(
        F.lit(k).alias("slot"), children[k].alias("item"),
        F.struct(_digests(children[:k]).alias("left"), _digests(children[k + 1:]).alias("right")).alias("step"))
        for k in range(FANOUT)])
    above = None
    for k in reversed(range(len(levels))):
        runs = levels[k].where(f"n <= {FANOUT}").join(trees, "tree")
        if above is not None:
            runs = runs.unionByName(levels[k].where(f"n > {FANOUT}").join(above.drop("item"), ["tree", "pos"]))
        child = runs.withColumn("child", F.explode(slots)).where("child.item is not null")
        above = child.select("tree", (F.col("pos") * FANOUT + F.col("child.slot")).alias("pos"), "child.item", "subroot",
                             F.concat(F.array("child.step"), "path").cast(_PATH).alias("path"))
        if k:
            above = scratch.keep(above, f"{name}_{k}")
    alone = nodes.where("n = 1").join(trees, "tree").select("tree", "pos", "item", "subroot", "path")
    return alone if above is None else above.unionByName(alone)


def prove_rows(rows: DataFrame, scratch: Scratch, group_col: str, order_col: str, digest_col: str) -> DataFrame:
    """``rows`` with ``subroot`` (their group's), ``root`` and ``path``: per level the digests left and right of the way up."""
    group = F.coalesce(F.concat(F.lit("+"), column(group_col).cast("string")), F.lit(""))
    leaves = _number(rows.select(
        group.alias("tree"), column(order_col).alias("order"), column(digest_col).alias("digest"),
        F.struct(*map(column, rows.columns)).alias("row")), ["order", "digest"], scratch, "leaves")
    leaves = leaves.select("tree", "pos", "n", F.struct("digest", "row").alias("item"))
    levels, subroots = _grow(leaves, scratch, "runs")

    tops = _number(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest"), ["group"], scratch, "tops")
    tops = tops.select("tree", "pos", "n", F.struct("digest", "group").alias("item"))
    top_levels, top = _grow(tops, scratch, "top_runs")
    root = top.first()
    start = top.select("tree", F.lit(None).cast("string").alias("subroot"), F.array().cast(_PATH).alias("path"))
    trees = _hand_down(tops, top_levels, start, scratch, "top_paths").select(
        F.col("item.group").alias("tree"), F.col("item.digest").alias("subroot"), "path")
    proven = _hand_down(leaves, levels, scratch.keep(trees, "trees"), scratch, "paths")
    kept = [F.col("item.row")[c].alias(c) for c in rows.columns]
    return proven.select(*kept, "subroot", F.lit(root.digest if root else None).cast("string").alias("root"), "path")


def fold(digest: Column, path: Column) -> Column:
    """The root that a row's digest leads to along its path; any other row, or place, leads elsewhere."""
    return F.aggregate(path, digest, lambda below, step: F.sha2(F.concat(step["left"], below, step["right"]), 256))


def proof_digest(path: Column) -> Column:
    """One digest of all siblings on the path, to compare proofs by."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""), 256)
