"""Near-duplicate documents by SimHash and ball hashing.

Two fingerprints within 2r bits have a bit string halfway between them, at
most r bits from each. So every fingerprint emits all its variants within r
bits, and whoever meets on a variant is linked: by the triangle inequality all
that meet are within 2r bits of each other, so links to the smallest of them
lose nothing, and a crowd of copies costs no pairs.

A fingerprint of 64 bits has 2081 variants within 2 bits, and most
fingerprints have no neighbour at all. So a first round finds those that may
have one: of three parts of a fingerprint, the two that differ least differ
in 2r * 2 / 3 bits at most, and the same trick on two parts needs only their
variants within half of that. It drops no fingerprint that has a neighbour.

Defined results: a null or empty text has fingerprint zero and is linked like
any other; a text of fewer words than a shingle is one shingle; equal
fingerprints are one group; a null id takes part but never names a group that
has another id; an empty table gives an empty result; other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evdemand.llm.byte_text import text_slices
from evdemand.llm.common import Scratch, column
from evdemand.llm.links import components
from evdemand.sources.tables import read_table

HASH_SEED = 42

#: Variants that one task sorts at once, about.
VARIANTS_PER_TASK = 2_000_000


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """64-bit SimHash of the text's word shingles; each bit is set if over half of the shingle hashes have it."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) <= shingle:
        return xxhash.xxh64_intdigest(b" ".join(words), HASH_SEED)
    shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle)), strict=False))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles), np.uint64, len(words) - shingle + 1)
    votes = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 8192):
        piece = hashes[part:part + 8192]
        votes += np.unpackbits(piece.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``print``, the fingerprint as a signed long."""

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                found = np.array([fingerprint(t, shingle) for t in part.column(0).to_pylist()], np.uint64)
                yield pa.record_batch([part.column(1), pa.array(found.view(np.int64))], ["id", "print"])

    docs = docs.select(column(text_col).alias("text"), column(id_col).alias("id"))
    return docs.mapInArrow(prints, f"id {docs.schema['id'].dataType.simpleString()}, print long")


def _ball(bits: list[int], radius: int) -> np.ndarray:
    """Masks that flip up to ``radius`` of the given bits."""
    return np.array([sum(1 << b for b in flips) for r in range(radius + 1) for flips in combinations(bits, r)], np.uint64)


def _variants(prints: DataFrame, groups: list[tuple[int, np.ndarray]], n_tasks: int) -> DataFrame:
    """Rows of variant and print, those of equal variant in one task. Each group is (bits to keep, masks)."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                own = np.array(batch.column(0)[start:start + 256]).view(np.uint64)
                for k, (keep, masks) in enumerate(groups):
                    variants = (own[:, None] & np.uint64(keep)) ^ masks[None, :]
                    yield pa.record_batch([
                        pa.array(np.full(variants.size, k, np.int8)), pa.array(variants.ravel().view(np.int64)),
                        pa.array(np.repeat(own, len(masks)).view(np.int64))], ["part", "variant", "print"])

    spread = prints.select("print").repartition(max(8, n_tasks // 4), "print")
    return spread.mapInArrow(emit, "part byte, variant long, print long").repartition(n_tasks, "variant", "part")


def _meetings(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A task's prints sorted by part, variant and print; where each meeting starts; how many meet there."""
    rows = [(np.array(b.column(0)), np.array(b.column(1)), np.array(b.column(2))) for b in batches if b.num_rows]
    if not rows:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    part, variant, prints = (np.concatenate(c) for c in zip(*rows, strict=True))
    order = np.lexsort((prints, variant, part))
    part, variant, prints = part[order], variant[order], prints[order]
    new = np.ones(len(prints), bool)
    new[1:] = (variant[1:] != variant[:-1]) | (part[1:] != part[:-1])
    starts = np.flatnonzero(new)
    return prints, starts, np.diff(np.append(starts, len(prints)))


def _with_company(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    prints, _, sizes = _meetings(batches)
    yield pa.record_batch([pa.array(np.unique(prints[np.repeat(sizes > 1, sizes)]))], ["print"])


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    prints, starts, sizes = _meetings(batches)
    first = np.repeat(prints[starts], sizes)
    links = np.unique(np.stack([prints, first], axis=1)[prints != first], axis=0)
    yield pa.record_batch([pa.array(links[:, 0]), pa.array(links[:, 1])], ["a", "b"])


def near_links(prints: DataFrame, scratch: Scratch, max_bits: int = 4) -> DataFrame:
    """Links a - b that join all distinct ``prints`` within ``max_bits`` differing bits (even) of each other."""
    if max_bits % 2:
        raise ValueError("max_bits must be even: a variant lies halfway between two fingerprints")
    thirds = [list(range(0, 21)), list(range(21, 42)), list(range(42, 64))]
    two_of_three = []
    for a, b in combinations(thirds, 2):
        near = (2 * max_bits // 3 + 1) // 2  # half of what two of three parts can differ in
        two_of_three.append((sum(1 << k for k in a + b), _ball(a + b, near)))
    ball = _ball(list(range(64)), max_bits // 2)

    def tasks(n: int, each: int) -> int:
        return max(8, n * each // VARIANTS_PER_TASK)

    n = prints.count()
    met = _variants(prints, two_of_three, tasks(n, sum(len(m) for _, m in two_of_three)))
    company = scratch.keep(met.mapInArrow(_with_company, "print long").distinct(), "company")
    met = _variants(company, [(2**64 - 1, ball)], tasks(company.count(), len(ball)))
    return met.mapInArrow(_linked, "a long, b long")


def near_duplicates(docs: DataFrame, scratch: Scratch, shingle: int = 4, max_bits: int = 4, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Id, ``fingerprint`` (hex) and ``component_id``, the smallest id that near links reach."""
    own = scratch.keep(fingerprints(docs, shingle, id_col, text_col), "fingerprints")
    distinct = scratch.keep(own.groupBy("print").agg(F.min("id").alias("first_id")), "distinct")
    roots = scratch.keep(components(near_links(distinct, scratch, max_bits), scratch), "roots")
    known = distinct.join(roots.withColumnRenamed("node", "print"), "print", "left").withColumn(
        "root", F.coalesce("root", "print"))
    # Stored, so that the join may split a root that many fingerprints share.
    first = scratch.keep(known.groupBy("root").agg(F.min("first_id").alias("component_id")), "first")
    named = scratch.keep(known.join(first, "root").select("print", "component_id"), "components")
    return own.join(named, "print").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate class of every document of the folder."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return near_duplicates(docs, Scratch(spark, "near_duplicates"))
