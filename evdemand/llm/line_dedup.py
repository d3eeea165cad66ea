"""Removal of lines that other documents have too.

A line that several documents hold stays in the one with the smallest id.
Repeated lines are indexed, not joined: their hashes are spread over shards,
and each shard is a minimal perfect hash over its lines with arrays of
fingerprints, document counts and first documents. Documents send the
hashes of their lines to the shard and get back those to drop. A shard that a
very common line makes busy is copied as often as its document counts call
for, so no task answers for more than a few million lines.

Defined results: lines are compared without white space at their ends and with
A-Z in lower case; short ones always stay; a null text is one empty line; rows
that repeat an id are one document; rows without an id keep all lines and don't
count; an empty table gives an empty result; other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evdemand.llm.byte_text import mix64, text_slices
from evdemand.llm.common import Scratch, column
from evdemand.sources.tables import read_table

LINES_PER_SHARD = 200_000
PROBES_PER_TASK = 2_000_000


def line_key(line: bytes, min_chars: int) -> int | None:
    """Hash of the line as it is compared; none for a short one."""
    key = line.strip().lower()
    if len(key) < min_chars or (len(key) < 4 * min_chars and len(key.decode()) < min_chars):
        return None
    return xxhash.xxh64_intdigest(key) - 2**63


class PerfectHash:
    """A minimal perfect hash over distinct 64-bit keys.

    Each level is a bit array twice as large as the keys left; a key that has
    a place of its own there takes it, the others go on to the next level.
    A key's number is the count of taken places before its own.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        self.ranks = [np.cumsum(taken) - 1 for taken in levels]

    @staticmethod
    def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix64(keys.view(np.uint64) + np.uint64(level + 1)) % np.uint64(size)).astype(np.int64)

    @classmethod
    def over(cls, keys: np.ndarray) -> PerfectHash:
        levels: list[np.ndarray] = []
        while len(keys):
            places = cls._places(keys, len(levels), size := 2 * len(keys))
            levels.append(np.bincount(places, minlength=size) == 1)
            keys = keys[~levels[-1][places]]
        return cls(levels)

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The number of each indexed key; some number or -1 for any other."""
        found, left, before = np.full(len(keys), -1), np.arange(len(keys)), 0
        for level, (taken, ranks) in enumerate(zip(self.levels, self.ranks, strict=True)):
            places = self._places(keys[left], level, len(taken))
            here = taken[places]
            found[left[here]] = before + ranks[places[here]]
            left, before = left[~here], before + ranks[-1] + 1
        return found


def _index_shard(lines: pa.Table) -> pa.Table:
    """One row with the perfect hash of a shard's lines and the arrays it points into."""
    keys = np.array(lines["key"])
    index = PerfectHash.over(keys)
    order = np.argsort(index.numbers(keys))
    row = {
        "shard": lines["shard"][0].as_py(), "level_sizes": [len(x) for x in index.levels],
        "levels": [np.packbits(x).tobytes() for x in index.levels], "fingerprints": keys[order].tobytes(),
        "counts": np.array(lines["n_docs"])[order].tobytes(), "first_ids": np.array(lines["first_id"])[order].tobytes()}
    return pa.Table.from_pylist([row], pa.schema(_INDEX))


_INDEX = [("shard", pa.int32()), ("level_sizes", pa.list_(pa.int32())), ("levels", pa.list_(pa.binary())),
          ("fingerprints", pa.binary()), ("counts", pa.binary()), ("first_ids", pa.binary())]
_INDEX_ROW = ("shard int, level_sizes array<int>, levels array<binary>, fingerprints binary, counts binary, "
              "first_ids binary")


def _probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Answer the probes that follow each index row: those of repeated lines in a later document."""
    index = fingerprints = first_ids = None
    for batch in batches:
        ids, keys = np.array(batch["id"].fill_null(0)), np.array(batch["key"].fill_null(0))
        heads = np.flatnonzero(np.array(batch["fingerprints"].is_valid()))
        for start, stop in zip([0, *heads], [*heads, batch.num_rows], strict=True):
            if start in heads:
                row = batch.slice(start, 1).to_pylist()[0]
                index = PerfectHash([np.unpackbits(np.frombuffer(b, np.uint8), count=n).astype(bool)
                                     for b, n in zip(row["levels"], row["level_sizes"], strict=True)])
                fingerprints, first_ids = (np.frombuffer(row[c], np.int64) for c in ("fingerprints", "first_ids"))
                start += 1
            if start < stop:
                own, key = ids[start:stop], keys[start:stop]
                number = index.numbers(key)
                drop = (number >= 0) & (fingerprints[number] == key) & (first_ids[number] != own)
                yield pa.record_batch([pa.array(own[drop]), pa.array(key[drop])], ["id", "key"])


def repeated_lines(docs: DataFrame, scratch: Scratch, min_chars: int = 10) -> DataFrame:
    """Rows of id and key: the lines that each document of ``docs`` (id, text) has to drop."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                own = [np.array(sorted({k for line in (text or "").encode().split(b"\n")
                                        if (k := line_key(line, min_chars)) is not None}), np.int64)
                       for text in part.column(0).to_pylist()]
                ids = np.repeat(np.array(part.column(1)), [len(k) for k in own])
                yield pa.record_batch([pa.array(ids), pa.array(np.concatenate(own))], ["id", "key"])

    lines = scratch.keep(docs.where("id is not null").select("text", "id").mapInArrow(keys, "id long, key long"), "lines")
    repeated = scratch.keep(
        lines.groupBy("key").agg(F.count("*").alias("n_docs"), F.min("id").alias("first_id"), F.max("id").alias("last_id"))
        .where("first_id < last_id").drop("last_id"), "repeated")
    n_shards = max(8, repeated.count() // LINES_PER_SHARD)
    shard = F.pmod(F.xxhash64("key"), F.lit(n_shards)).cast("int").alias("shard")
    repeated = repeated.select("*", shard)
    index = scratch.keep(repeated.groupBy("shard").applyInArrow(_index_shard, _INDEX_ROW), "index")
    copies = scratch.keep(repeated.groupBy("shard").agg(
        F.ceil(F.sum("n_docs") / PROBES_PER_TASK).cast("int").alias("copies")), "copies")

    heads = index.join(copies, "shard").withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)))
    probes = lines.select("*", shard).join(copies, "shard").withColumn("copy", F.pmod(F.xxhash64("id"), "copies").cast("int"))
    routed = (heads.unionByName(probes, allowMissingColumns=True)
              .repartition(max(8, lines.count() // PROBES_PER_TASK), "shard", "copy")
              .sortWithinPartitions("shard", "copy", F.col("fingerprints").isNull()))
    return routed.select("fingerprints", "level_sizes", "levels", "first_ids", "id", "key").mapInArrow(
        _probe, "id long, key long")


def drop_repeated_lines(docs: DataFrame, scratch: Scratch, min_chars: int = 10, id_col: str = "doc_id",
                        text_col: str = "text") -> DataFrame:
    """Id, n_lines, n_dropped and ``kept_text`` of each document."""

    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                rows = []
                for text, dropped in zip(part["text"].to_pylist(), part["dropped"].to_pylist(), strict=True):
                    text = text or ""
                    n_lines = kept = text.count("\n") + 1
                    if dropped:
                        dropped = set(dropped)
                        left = [x for x in text.encode().split(b"\n") if line_key(x, min_chars) not in dropped]
                        text, kept = b"\n".join(left).decode(), len(left)
                    rows.append((n_lines, n_lines - kept, text))
                n_lines, n_dropped, texts = zip(*rows, strict=True)
                yield pa.record_batch([part["id"], pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64()),
                                       pa.array(texts, pa.string())], ["id", "n_lines", "n_dropped", "kept_text"])

    docs = docs.select(column(text_col).alias("text"), column(id_col).cast("long").alias("id"))
    dropped = repeated_lines(docs, scratch, min_chars).groupBy("id").agg(F.collect_set("key").alias("dropped"))
    both = docs.join(scratch.keep(dropped, "dropped"), "id", "left").select("text", "id", "dropped")
    return both.mapInArrow(rebuild, "id long, n_lines long, n_dropped long, kept_text string").withColumnRenamed("id", id_col)


def line_dedup_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line counts and a digest of what is left of every document of the folder."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    done = drop_repeated_lines(docs, Scratch(spark, "line_dedup"))
    return done.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
