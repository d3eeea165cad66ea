"""The trie of shared conversation beginnings, with totals over each subtree.

Conversations that begin with the same turns share nodes, so a trainer or an
inference cache handles each shared beginning once. A node is one distinct
sequence of first turns. Its key is a polynomial hash of the turns, which can be
put together from parts: a conversation may lie across many sorted partitions.

Subtree totals are passed upwards in time: nodes come in reverse level order,
each takes the messages that its children left in a priority queue, and leaves
its own total there for its parent. Nodes of at most ``MEMBERS_PER_SHARD``
conversations form whole subtrees, which are dealt over shards and worked
through side by side; their roots' totals are summed by parent and passed on
through the few nodes above. What only one conversation holds needs no pass: it
is one leaf and saves nothing.

Defined results: turns go by number, null first, and equal numbers by role, the
text's first 64 characters and its digest; null roles and texts are empty; rows without a conversation id are left
out; conversations named in ``all_ids`` count even without turns; an empty table
has no node; other columns are not read.
"""

from __future__ import annotations

import hashlib
import heapq
import os
import pickle
import tempfile
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evdemand.llm.common import Scratch

MEMBERS_PER_SHARD = 2_000
#: Messages that a queue holds in memory before it writes them to a file in order.
QUEUE_LENGTH = 500_000
PRIME, BASE = 2**127 - 1, 0x5851F42D4C957F2D14057B7EF767814F
ROOT = bytes(16)
IDS_PER_BLOCK = 4096


# ------------------------------------------------------------ keys of beginnings

def _hash_in_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the turns of each conversation and hash its beginnings, as far as this partition knows."""
    part, owner, depth, value = TaskContext.get().partitionId(), None, 0, 0
    for batch in batches:
        depths, keys, parents = [], [], []
        for conv_id, digest in zip(batch["conv_id"].to_pylist(), batch["digest"].to_pylist(), strict=True):
            if conv_id != owner:
                owner, depth, value = conv_id, 0, 0
            parents.append(value.to_bytes(16))
            depth, value = depth + 1, (value * BASE + int.from_bytes(digest)) % PRIME
            depths.append(depth)
            keys.append(value.to_bytes(16))
        columns = [batch["conv_id"], batch["chars"], pa.array([part] * len(keys), pa.int32()), pa.array(depths, pa.int64()),
                   pa.array(keys, pa.binary()), pa.array(parents, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["conv_id", "chars", "part", "depth", "key", "parent"])


_PREFIX = "conv_id long, chars long, part int, depth long, key binary, parent binary"


def _carried(lasts: list) -> dict[int, tuple[int, int, int]]:
    """For each partition that goes on with a conversation: its id, turns and hash so far."""
    carried, open_turns = {}, None
    for row in lasts:
        if open_turns:
            carried[row.part] = open_turns
        conv_id, depth, value = row.last.conv_id, row.last.depth, int.from_bytes(row.last.key)
        if open_turns and open_turns[0] == conv_id:
            value = (open_turns[2] * pow(BASE, depth, PRIME) + value) % PRIME
            depth += open_turns[1]
        open_turns = conv_id, depth, value
    return carried


def beginnings(turns: DataFrame, scratch: Scratch) -> DataFrame:
    """One row per turn: conv_id, depth, key and parent key of the beginning that ends with it, chars of its text.

    Turns are sorted over all partitions, so no conversation has to fit one.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    slim = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", role.alias("role"), F.substring(text, 1, 64).alias("start"),
        F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))).alias("digest"),
        F.length(text).cast("long").alias("chars"))
    order = ["conv_id", "turn", "role", "start", "digest"]
    hashed = scratch.keep(slim.repartitionByRange(*order).sortWithinPartitions(*order).select("conv_id", "chars", "digest")
                          .mapInArrow(_hash_in_partition, _PREFIX), "hashed")
    lasts = hashed.groupBy("part").agg(F.max(F.struct("conv_id", "depth", "key")).alias("last")).orderBy("part").collect()
    carried = _carried(lasts)  # one entry a partition

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            depths, keys, parents = (batch[c].to_pylist() for c in ("depth", "key", "parent"))
            for k, (conv_id, part) in enumerate(zip(batch["conv_id"].to_pylist(), batch["part"].to_pylist(), strict=True)):
                if part in carried and carried[part][0] == conv_id:
                    _, before, value = carried[part]
                    above = value * pow(BASE, depths[k] - 1, PRIME)
                    parents[k] = ((above + int.from_bytes(parents[k])) % PRIME).to_bytes(16)
                    keys[k] = ((above * BASE + int.from_bytes(keys[k])) % PRIME).to_bytes(16)
                    depths[k] += before
            yield pa.RecordBatch.from_arrays(
                [batch["conv_id"], batch["chars"], batch["part"], pa.array(depths, pa.int64()), pa.array(keys, pa.binary()),
                 pa.array(parents, pa.binary())], batch.schema.names)

    return scratch.keep(hashed.mapInArrow(whole, _PREFIX).drop("part"), "beginnings")


# ------------------------------------------------------------ totals, passed on in time

class SpillingQueue:
    """A priority queue that keeps at most ``length`` items in memory, the rest in sorted files of this task."""

    def __init__(self, length: int = QUEUE_LENGTH):
        self.length, self.items, self.runs = length, [], []

    def push(self, item: tuple) -> None:
        heapq.heappush(self.items, item)
        if len(self.items) > self.length:
            run = _stored(sorted(self.items))
            self.items = []
            heapq.heappush(self.runs, (next(run), id(run), run))

    def pop_up_to(self, limit: tuple) -> Iterator[tuple]:
        """The items not above ``limit``, smallest first."""
        while self.items or self.runs:
            from_file = bool(self.runs) and not (self.items and self.items[0] < self.runs[0][0])
            item = self.runs[0][0] if from_file else self.items[0]
            if item > limit:
                return
            if from_file:
                _, number, run = heapq.heappop(self.runs)
                for following in islice(run, 1):
                    heapq.heappush(self.runs, (following, number, run))
            else:
                heapq.heappop(self.items)
            yield item


def _stored(items: list[tuple]) -> Iterator[tuple]:
    """The items, read back from a file beside Spark's own spill files; it goes with the task."""
    folder = os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0]
    with tempfile.TemporaryFile(dir=folder or None) as file:
        for k in range(0, len(items), 1000):
            pickle.dump(items[k:k + 1000], file)
        size = file.tell()
        del items
        file.seek(0)
        while file.tell() < size:
            yield from pickle.load(file)


def _pass_upwards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Totals of nodes that come deepest first, by key within a level; ``top`` ones tell nobody here."""
    queue = SpillingQueue()
    for batch in batches:
        leaves, saved = batch["n_leaves"].to_pylist(), batch["saved"].to_pylist()
        rows = zip(*(batch[c].to_pylist() for c in ("depth", "key", "parent", "top")), strict=True)
        for k, (depth, key, parent, top) in enumerate(rows):
            for _, _, more_leaves, more_saved in queue.pop_up_to((-depth, key, float("inf"), 0)):
                leaves[k] += more_leaves
                saved[k] += more_saved
            if not top:
                queue.push((1 - depth, parent, leaves[k], saved[k]))
        yield pa.RecordBatch.from_arrays(
            [batch["key"], batch["parent"], batch["top"], pa.array(leaves, pa.int64()), pa.array(saved, pa.int64())],
            ["key", "parent", "top", "n_leaves", "saved"])


def _totals(nodes: DataFrame) -> DataFrame:
    return (nodes.sortWithinPartitions(F.desc("depth"), "key").select("depth", "key", "parent", "top", "n_leaves", "saved")
            .mapInArrow(_pass_upwards, "key binary, parent binary, top boolean, n_leaves long, saved long"))


def prefix_trie(turns: DataFrame, scratch: Scratch, all_ids: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes over rows of conv_id, turn, role and text, and where each conversation ends.

    Nodes have their key, depth, conv_id (the smallest of their conversations), parent_conv_id, n_convs, n_children,
    n_leaves and saved_tokens: the characters that need no second reading thanks to the subtree. Ends are rows of
    conv_id and key. ``all_ids`` (conv_id) may name conversations without turns.
    """
    rows = beginnings(turns, scratch)
    ids = rows.select("conv_id")
    if all_ids is not None:
        ids = ids.unionByName(all_ids.select(F.col("conv_id").cast("long").alias("conv_id")).where("conv_id is not null"))
    ids = scratch.keep(ids.distinct(), "ids")
    root = ids.agg(F.lit(ROOT).alias("key"), F.lit(None).cast("binary").alias("parent"), F.lit(0).cast("long").alias("depth"),
                   F.lit(0).cast("long").alias("chars"), F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"))
    nodes = scratch.keep(rows.groupBy("key").agg(
        F.max("parent").alias("parent"), F.max("depth").alias("depth"), F.max("chars").alias("chars"),
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).unionByName(root.where("n_convs > 0")), "nodes")

    # Each conversation's last node, and its first one that is small enough for a shard.
    large = F.col("n_convs") > MEMBERS_PER_SHARD
    above = nodes.where(large & (F.col("depth") > 0)).select("key", F.lit(True).alias("above"))
    paths = rows.join(above, "key", "left").groupBy("conv_id").agg(
        F.max(F.struct("depth", "key")).alias("last"),
        F.min(F.when(F.col("above").isNull(), F.struct("depth", "key"))).alias("shard"))
    paths = scratch.keep(ids.join(paths, "conv_id", "left").select(
        "conv_id", F.coalesce("last.key", F.lit(ROOT)).alias("key"), F.col("shard.key").alias("shard")), "paths")

    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("key")).agg(
        F.count("*").alias("n_children"), F.count_if(F.col("n_convs") == 1).alias("single"))
    saved = (F.col("n_convs") - 1) * F.col("chars")
    shared = nodes.where("n_convs > 1 or depth = 0").join(children, "key", "left").select(
        "key", "parent", "depth", "conv_id", (large | (F.col("depth") == 0)).alias("above"),
        F.coalesce("n_children", F.lit(0)).alias("n_children"),
        F.when(F.col("n_children").isNull(), 1).otherwise(F.col("single")).alias("n_leaves"), saved.alias("saved"))
    shared = scratch.keep(shared, "shared")

    dealt = shared.where("not above").join(paths.select("conv_id", "shard"), "conv_id").withColumn(
        "top", F.col("key") == F.col("shard"))
    within = scratch.keep(_totals(dealt.repartition("shard")), "within")
    told = within.where("top").groupBy(F.col("parent").alias("key")).agg(
        F.sum("n_leaves").alias("more_leaves"), F.sum("saved").alias("more_saved"))
    upper = shared.where("above").join(told, "key", "left").select(
        "depth", "key", "parent", (F.col("depth") == 0).alias("top"),
        (F.col("n_leaves") + F.coalesce("more_leaves", F.lit(0))).alias("n_leaves"),
        (F.col("saved") + F.coalesce("more_saved", F.lit(0))).alias("saved"))
    totals = within.unionByName(_totals(upper.repartition(1))).select("key", "n_leaves", F.col("saved").alias("saved_tokens"))
    totals = scratch.keep(shared.select("key", "n_children").join(totals, "key"), "totals")

    last = paths.select("key", F.lit(True).alias("ends")).distinct()
    owner = nodes.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    single = F.when(F.col("ends"), 0).otherwise(1)
    done = nodes.join(totals, "key", "left").join(last, "key", "left").join(owner, "parent", "left").select(
        "key", "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", single).cast("long").alias("n_children"),
        F.coalesce("n_leaves", F.lit(1)).cast("long").alias("n_leaves"),
        F.coalesce("saved_tokens", F.lit(0)).cast("long").alias("saved_tokens"))
    return done, paths.select("conv_id", "key")


# ------------------------------------------------------------ digests of id lists

def _hash_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One SHA-256 per key over its blocks of text, which come in order."""
    owner, digest = None, None
    for batch in batches:
        done = []
        for key, block in zip(batch["key"].to_pylist(), batch["block"].to_pylist(), strict=True):
            if key != owner:
                if owner is not None:
                    done.append((owner, digest.hexdigest()))
                owner, digest = key, hashlib.sha256(block.encode())
            else:
                digest.update(b"," + block.encode())
        yield _digest_rows(done)
    if owner is not None:
        yield _digest_rows([(owner, digest.hexdigest())])


def _digest_rows(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.string())],
                                      ["key", "sha256"])


def id_list_digests(ends: DataFrame, scratch: Scratch) -> DataFrame:
    """Per key the SHA-256 of its conversation ids, ascending, in decimal and joined by commas.

    Ids are sorted over all partitions and joined to blocks there, so the one task that hashes a long list reads
    few rows.
    """
    placed = scratch.keep(ends.repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id").withColumn(
        "place", F.monotonically_increasing_id()), "places")
    ids = F.transform(F.array_sort(F.collect_list("conv_id")), lambda x: x.cast("string"))
    blocks = placed.groupBy("key", F.floor(F.col("place") / IDS_PER_BLOCK).alias("run")).agg(
        F.array_join(ids, ",").alias("block"))
    return blocks.repartition("key").sortWithinPartitions("key", "run").select("key", "block").mapInArrow(
        _hash_blocks, "key binary, sha256 string")


def no_ids_digest() -> Column:
    """The digest of a list without ids."""
    return F.sha2(F.lit(""), 256)
