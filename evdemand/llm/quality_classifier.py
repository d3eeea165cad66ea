"""Quality scores from statistics of a document's text.

Each text is reduced to a few shape statistics (kinds of characters, lengths
of words and lines, repetition), computed for many texts at once. Boosted trees
over histograms of these are fitted to labelled documents. The trees are kept
as flat arrays, so a batch of documents walks down all of them with a few array
look-ups per level.

Defined results: null and empty texts have statistics of zero and are scored by
them; repeated rows are scored alike; without both kinds of labelled
documents every score is the share of good ones (1 without any); an empty
table gives an empty result; other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evdemand.llm.byte_text import SLICE_BYTES, text_bytes, text_slices, word_hashes
from evdemand.llm.common import Scratch, column
from evdemand.llm.labelled import held_out, logistic, training_labels
from evdemand.sources.tables import read_table

#: Labelled documents that the trees are fitted to at most; only their statistics are fetched.
MAX_TRAINING_DOCS = 50_000

_KINDS = ["lower", "upper", "digit", "space", "newline", "symbol", "mark", "other"]
_BYTES = [chr(b) if b < 128 else "é" for b in range(256)]
_KIND = np.array([
    7 if c == "é" else 0 if c.islower() else 1 if c.isupper() else 2 if c.isdigit() else 4 if c == "\n"
    else 3 if c.isspace() else 5 if c in "#*$%&|<>{}[]\\^~=+@_" else 6 for c in _BYTES])

STATISTICS = ["log_bytes", "word_bytes", "line_words", "distinct_words", "repeated_pairs", *[f"{k}_share" for k in _KINDS]]


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of STATISTICS per text."""
    data, offsets = text_bytes(texts)
    n, sizes = len(texts), np.diff(offsets)
    kinds = np.zeros(n * len(_KINDS), np.int64)
    for first in range(0, len(data), SLICE_BYTES):
        piece = data[first:first + SLICE_BYTES]
        owner = np.repeat(np.arange(n), np.diff(np.clip(offsets, first, first + len(piece))))
        kinds += np.bincount(owner * len(_KINDS) + _KIND[piece], minlength=len(kinds))
    kinds = kinds.reshape(n, -1)
    words, texts_of = word_hashes(data, offsets)
    n_words = np.bincount(texts_of, minlength=n)

    def distinct(values: np.ndarray, of: np.ndarray) -> np.ndarray:
        order = np.lexsort((values, of))
        values, of = values[order], of[order]
        new = np.ones(len(of), bool)
        new[1:] = (values[1:] != values[:-1]) | (of[1:] != of[:-1])
        return np.bincount(of[new], minlength=n)

    inner = np.flatnonzero(texts_of[1:] == texts_of[:-1])
    pairs = words[inner] * np.uint64(3) + words[inner + 1]
    n_pairs, some, some_bytes = np.maximum(n_words - 1, 0), np.maximum(n_words, 1), np.maximum(sizes, 1)
    return np.column_stack([
        np.log1p(sizes), (sizes - kinds[:, 3] - kinds[:, 4]) / some, n_words / (kinds[:, 4] + 1),
        distinct(words, texts_of) / some, (n_pairs - distinct(pairs, texts_of[inner])) / np.maximum(n_pairs, 1), kinds / some_bytes[:, None]])


@dataclass
class Trees:
    """Trees of equal depth as arrays [tree, node]; the children of node i are 2i + 1 and 2i + 2."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    base: float

    def score(self, x: np.ndarray) -> np.ndarray:
        total, rows = np.full(len(x), self.base), np.arange(len(x))
        depth = int(np.log2(self.leaf.shape[1]))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf, strict=True):
            node = np.zeros(len(x), np.int64)
            for _ in range(depth):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaf[node - (2**depth - 1)]
        return logistic(total)


def fit_trees(x: np.ndarray, y: np.ndarray, n_trees: int = 60, depth: int = 4, rate: float = 0.15, bins: int = 64,
              ridge: float = 5.0) -> Trees:
    """Boost trees on the logistic loss, splits being chosen from histograms of binned columns."""
    share = float(np.clip(y.mean(), 1e-6, 1 - 1e-6)) if len(y) else 1 - 1e-6
    base = float(np.log(share / (1 - share)))
    if not 0 < y.sum() < len(y):
        return Trees(np.zeros((0, 1), int), np.zeros((0, 1)), np.zeros((0, 2)), base)
    n, m = x.shape
    edges = [np.unique(np.quantile(x[:, j], np.linspace(0, 1, bins + 1)[1:-1])) for j in range(m)]
    binned = np.column_stack([np.searchsorted(e, x[:, j], side="left") for j, e in enumerate(edges)])
    feature, threshold = np.zeros((n_trees, 2**depth - 1), int), np.full((n_trees, 2**depth - 1), np.inf)
    leaf, margin = np.zeros((n_trees, 2**depth)), np.full(n, base)
    for t in range(n_trees):
        p = logistic(margin)
        slope, curve, node = y - p, p * (1 - p), np.zeros(n, np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            best = np.full(width, 1e-6)
            for j in range(m):
                cell = (node - first) * bins + binned[:, j]
                g, h = (np.bincount(cell, v, width * bins).reshape(width, bins).cumsum(axis=1) for v in (slope, curve))
                all_g, all_h = g[:, -1:], h[:, -1:]
                gain = g**2 / (h + ridge) + (all_g - g)**2 / (all_h - h + ridge) - all_g**2 / (all_h + ridge)
                cut = gain[:, :len(edges[j])].argmax(axis=1)
                better = gain[np.arange(width), cut] > best
                best[better] = gain[np.arange(width), cut][better]
                feature[t, first:first + width][better] = j
                threshold[t, first:first + width][better] = edges[j][cut[better]]
            node = 2 * node + 1 + (x[np.arange(n), feature[t, node]] > threshold[t, node])
        at = node - (2**depth - 1)
        leaf[t] = rate * np.bincount(at, slope, 2**depth) / (np.bincount(at, curve, 2**depth) + ridge)
        margin += leaf[t, at]
    return Trees(feature, threshold, leaf, base)


def document_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``statistics``, an array in the order of STATISTICS."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                rows = text_statistics(part.column(0)).astype(np.float32)
                lists = pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], rows.ravel())
                yield pa.record_batch([part.column(1), lists], ["id", "statistics"])

    rows = docs.select(column(text_col).alias("text"), column(id_col).alias("id"))
    return rows.mapInArrow(measure, f"id {rows.schema['id'].dataType.simpleString()}, statistics array<float>")


def _matrix(lists: pa.Array) -> np.ndarray:
    return np.array(lists.flatten(), np.float64).reshape(len(lists), len(STATISTICS))


def score_quality(statistics: DataFrame, labels: DataFrame, scratch: Scratch) -> DataFrame:
    """``id`` and ``score`` from stored statistics, after fitting trees to a bounded sample of ``labels`` (doc_id, quality)."""
    chosen = scratch.keep(training_labels(labels, "quality", MAX_TRAINING_DOCS), "quality_labels")
    rows = statistics.join(chosen, F.col("id") == F.col("doc_id")).select("id", "statistics", "label").toArrow().sort_by("id")
    trees = fit_trees(_matrix(rows["statistics"].combine_chunks()), np.array(rows["label"], np.float64))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch["id"], pa.array(trees.score(_matrix(batch["statistics"])))], ["id", "score"])

    return statistics.select("id", "statistics").mapInArrow(
        score, f"id {statistics.schema['id'].dataType.simpleString()}, score double")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document of the folder."""
    scratch = Scratch(spark, "quality_classifier")
    statistics = scratch.keep(document_statistics(read_table(spark, data_dir, "documents")), "statistics")
    scored = score_quality(statistics, read_table(spark, data_dir, "labels"), scratch)
    return scored.select(F.col("id").alias("doc_id"), held_out(F.col("id")).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))
