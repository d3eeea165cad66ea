"""Benchmark items inside training documents.

A document is read in windows as long as a benchmark item. A window's SimHash
over five-word shingles is looked up among the items of that length; blocks of
the fingerprint index them so that every item within the radius is found
(15 differing bits over 8 blocks leave one block with one at most). The exact
similarity of the weighted shingles then decides. Windows that hold too few
shingles of any item to reach that similarity are passed over unhashed, which
loses none.

Defined results: words are runs of letters and digits, A-Z in lower case; an
item of fewer than five words has no shingle and matches nothing; null texts are
empty; repeated items and repeated rows give their match once each; an empty
table gives an empty result; other columns are not read.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evdemand.llm.byte_text import shingle_hashes, text_bytes, text_slices, word_hashes
from evdemand.llm.common import Scratch, column
from evdemand.sources.tables import read_table

SHINGLE = 5
MAX_BITS = 15
BLOCKS = 8

#: Benchmark items that one pass over the documents looks for; more take more passes.
ITEMS_PER_PASS = 20_000

_NEAR_BYTES = [[v, *(v ^ (1 << k) for k in range(8))] for v in range(256)]


def simhash(shingles: np.ndarray) -> int:
    votes = np.unpackbits(shingles.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(shingles)).tobytes())


def weighted_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Shared over all shingles, each as often as it occurs."""
    (x, n), (y, m) = np.unique(a, return_counts=True), np.unique(b, return_counts=True)
    _, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
    shared = int(np.minimum(n[i], m[j]).sum())
    return shared / (len(a) + len(b) - shared)


@dataclass
class ItemIndex:
    """Benchmark items by length, each length with its fingerprint blocks."""

    items: list[tuple[int, np.ndarray, int]] = field(default_factory=list)  # id, shingles, fingerprint
    blocks: dict[int, dict[tuple[int, int], list[int]]] = field(default_factory=lambda: defaultdict(dict))

    def add(self, item_id: int, text: str) -> None:
        shingles, _ = shingle_hashes(*word_hashes(*text_bytes(pa.array([text]))), SHINGLE)
        if not len(shingles):
            return
        print_ = simhash(shingles)
        for block, value in enumerate(print_.to_bytes(BLOCKS)):
            self.blocks[len(shingles)].setdefault((block, value), []).append(len(self.items))
        self.items.append((item_id, shingles, print_))

    def near(self, length: int, print_: int) -> set[int]:
        """Items of the length within MAX_BITS of the fingerprint."""
        blocks = self.blocks[length]
        found = {i for block, value in enumerate(print_.to_bytes(BLOCKS)) for v in _NEAR_BYTES[value]
                 for i in blocks.get((block, v), ())}
        return {i for i in found if (self.items[i][2] ^ print_).bit_count() <= MAX_BITS}

    def matches(self, shingles: np.ndarray, known: np.ndarray, threshold: float) -> dict[int, tuple]:
        """Best window per item of a document: (similarity, -first word, words, differing bits)."""
        best: dict[int, tuple] = {}
        held = np.concatenate([[0], np.cumsum(known)])
        for length in self.blocks:
            size = min(length, len(shingles))
            least = threshold / (1 + threshold) * (length + size) - 1e-9
            for start in np.flatnonzero(held[size:] - held[:len(held) - size] >= least):
                window = shingles[start:start + size]
                print_ = simhash(window)
                for i in self.near(length, print_):
                    item_id, own, item_print = self.items[i]
                    match = (weighted_similarity(window, own), -int(start), size + SHINGLE - 1,
                             (item_print ^ print_).bit_count())
                    if match[0] >= threshold and match > best.get(item_id, (0,)):
                        best[item_id] = match
        return best


def _search(index: ItemIndex, threshold: float):
    """A function for mapInArrow over (text, id) that looks for the index's items."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.unique(np.concatenate([s for _, s, _ in index.items]))
        maybe = np.zeros(2**22, bool)  # answers nearly all shingles without a search
        maybe[wanted & np.uint64(2**22 - 1)] = True
        for batch in batches:
            for part in text_slices(batch):
                words, texts = word_hashes(*text_bytes(part.column(0)))
                shingles, places = shingle_hashes(words, texts, SHINGLE)
                known = maybe[shingles & np.uint64(2**22 - 1)]
                some = np.flatnonzero(known)
                known[some] = wanted[np.minimum(np.searchsorted(wanted, shingles[some]), len(wanted) - 1)] == shingles[some]
                owner = texts[places]
                rows = []
                for text in np.unique(owner[known]):
                    own = slice(*np.searchsorted(owner, [text, text + 1]))
                    found = index.matches(shingles[own], known[own], threshold)
                    rows += [(int(text), item, -at, n, bits, sim) for item, (sim, at, n, bits) in sorted(found.items())]
                if rows:
                    text, *columns = zip(*rows, strict=True)
                    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.float64())
                    yield pa.record_batch(
                        [part.column(1).take(pa.array(text)), *(pa.array(c, t) for c, t in zip(columns, kinds, strict=True))],
                        ["id", "item_id", "first_word", "n_words", "differing_bits", "similarity"])

    return search


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """One row per document and item found in it: id, item_id, first_word, n_words, differing_bits, similarity.

    ``benchmark`` (item_id, text) is the stated query set. It is sent to the
    tasks in passes of a bounded number of items.
    """
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("item_id is not null and text is not null").distinct()
    passes = max(1, -(-items.count() // ITEMS_PER_PASS))
    rows = docs.select(column(text_col).alias("text"), column(id_col).alias("id"))
    schema = (f"id {rows.schema['id'].dataType.simpleString()}, item_id long, first_word long, n_words long, "
              "differing_bits int, similarity double")
    found = docs.sparkSession.createDataFrame([], schema)
    for k in range(passes):
        index = ItemIndex()
        for item in items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).collect():
            index.add(item["item_id"], item["text"])
        if index.items:
            found = found.unionByName(rows.mapInArrow(_search(index, threshold), schema))
    return found.withColumnRenamed("id", id_col)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, scratch: Scratch, id_col: str = "doc_id") -> DataFrame:
    """The documents in which no benchmark item is found."""
    found = scratch.keep(find_benchmark_items(docs, benchmark, id_col=id_col).select(id_col).distinct(), "contaminated")
    return docs.join(found, id_col, "left_anti")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in the documents of the folder."""
    return find_benchmark_items(read_table(spark, data_dir, "documents").select("doc_id", "text"),
                                read_table(spark, data_dir, "benchmark"))
