"""Toxicity by compression distance.

Two zstandard dictionaries are trained, one on toxic and one on ordinary
text. A window of a text that gets shorter with the toxic dictionary than with
the ordinary one speaks of toxicity. The windows are single words: insults are
few among many ordinary words, and a word's two lengths need computing only
once per task, however often it occurs. A document's score comes from how many
of its windows get shorter by one byte, by two and so on, weighted on labelled
documents that the dictionaries have not seen.

Most of what toxic documents say is ordinary. So the toxic dictionary holds the
telling pieces of their words, those that make up a much larger share of toxic
than of ordinary text, and the ordinary dictionary the words without any. The
toxic one is trained on the words that have such pieces; the pieces themselves
follow it, the most frequent last, as few labels make a thin dictionary. What
counts is how often a piece occurs where it occurs at all, so the insults of a
language with few documents are found like those of a common one.

Defined results: null and empty texts have no window and get the score of a
document without toxic windows; repeated rows are scored alike; without both
kinds of labelled documents every score is the share of toxic ones (0 without
any); an empty table gives an empty result; other columns are not read.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evdemand.llm.byte_text import text_slices
from evdemand.llm.common import Scratch, column
from evdemand.llm.labelled import fit_logistic, held_out, logistic, training_labels
from evdemand.sources.tables import read_table

#: Labelled documents that the model learns from at most, and the longest text among them.
MAX_TRAINING_DOCS = 6_000
MAX_TRAINING_CHARS = 40_000

_BREAK = re.compile(rb"[^0-9a-z\x80-\xff]+")
#: Text after every window that both dictionaries hold: a compressor looks for no match in the last few bytes.
_FRAME = b"0123456789abcdefghijklmnopqrstuvwxyz:"
_PIECE = 6
#: Windows that get shorter by more bytes count like those of this gain.
MAX_GAIN = 7
#: Size of a trained dictionary at most.
DICTIONARY_BYTES = 16_384


def _words(text: str | None) -> list[bytes]:
    return [w for w in _BREAK.split((text or "").encode().lower()) if w]


def _pieces(word: bytes) -> list[bytes]:
    padded = b" " + word + b" "
    return [padded[k:k + _PIECE] for k in range(max(1, len(padded) - _PIECE + 1))]


def _gain(word: bytes, ordinary: zstandard.ZstdCompressor, toxic: zstandard.ZstdCompressor) -> int:
    """How many bytes shorter the toxic dictionary makes the word."""
    window = b" " + word + b" " + _FRAME
    return len(ordinary.compress(window)) - len(toxic.compress(window))


def _piece_counts(words: Counter[bytes]) -> Counter[bytes]:
    counts: Counter[bytes] = Counter()
    for word, n in words.items():
        for piece in set(_pieces(word)):
            counts[piece] += n
    return counts


def telling_pieces(toxic: list[Counter[bytes]], ordinary: Counter[bytes], min_ratio: float = 4.0,
                   prior: float = 3.0) -> set[bytes]:
    """Pieces that toxic text has ``min_ratio`` times as often as ordinary text of equal length.

    ``toxic`` has the words of each document, ``ordinary`` those of all. Both
    sides start at ``prior`` occurrences, so that a few by chance tell nothing;
    a single document's own words don't either.
    """
    have: Counter[bytes] = Counter()
    documents: Counter[bytes] = Counter()
    for words in toxic:
        counts = _piece_counts(words)
        have.update(counts)
        documents.update(counts.keys())
    lack = _piece_counts(ordinary)
    scale = sum(w.total() for w in toxic) / max(1, ordinary.total())
    return {p for p, n in have.items() if documents[p] > 1 and n + prior >= min_ratio * (scale * lack[p] + prior)}


def telling_parts(words: Counter[bytes], telling: set[bytes]) -> list[bytes]:
    """Text of the words from their first telling piece to their last, the most frequent at the end.

    A part goes on for as long as half of its occurrences go on alike: the
    longer a match is, the more bytes it saves.
    """
    found: list[tuple[bytes, bytes]] = []
    counts: Counter[bytes] = Counter()
    for word, n in words.items():
        at = [k for k, piece in enumerate(_pieces(word)) if piece in telling]
        if at:
            text, end = (b" " + word + b" ")[at[0]:], at[-1] - at[0] + _PIECE
            found.append((text[:end], text))
            for k in range(end, max(end, len(text)) + 1):
                counts[text[:k]] += n
    parts = {max((text[:k] for k in range(len(part), len(text) + 1) if 2 * counts[text[:k]] >= counts[part]), key=len)
             for part, text in found}
    return sorted(parts, key=lambda part: (counts[part], part))


def _dictionary(size: int, samples: list[bytes]) -> bytes:
    """A trained dictionary, or the samples' own text where there is too little to train on."""
    try:
        return zstandard.train_dictionary(size, samples, k=16, d=_PIECE).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-size:]


@dataclass
class CompressionModel:
    """The two dictionaries, the gain that makes a window toxic and the document score's weights."""

    toxic: bytes
    ordinary: bytes
    threshold: int = 3
    weights: np.ndarray = field(default_factory=lambda: np.array([0.0] * 2 * MAX_GAIN + [-30.0]))

    def compressors(self) -> list[zstandard.ZstdCompressor]:
        options = zstandard.ZstdCompressionParameters.from_level(
            3, min_match=4, strategy=zstandard.STRATEGY_GREEDY, write_content_size=False, write_checksum=False,
            write_dict_id=False)
        return [zstandard.ZstdCompressor(compression_params=options, dict_data=zstandard.ZstdCompressionDict(
            content + _FRAME, dict_type=zstandard.DICT_TYPE_RAWCONTENT)) for content in (self.ordinary, self.toxic)]

    def counts(self, texts: list[list[bytes]]) -> np.ndarray:
        """Per text, how many words the toxic dictionary makes shorter by 0, 1, ... bytes at least."""
        ordinary, toxic = self.compressors()
        known: dict[bytes, int] = {}
        return np.array([_gain_counts(words, known, ordinary, toxic) for words in texts]).reshape(-1, MAX_GAIN + 1)

    def scores(self, counts: np.ndarray) -> np.ndarray:
        return logistic(np.column_stack([_document_features(counts), np.ones(len(counts))]) @ self.weights)


def _gain_counts(words: list[bytes], known: dict[bytes, int], ordinary: zstandard.ZstdCompressor,
                 toxic: zstandard.ZstdCompressor) -> np.ndarray:
    for w in words:
        if w not in known:
            known[w] = min(MAX_GAIN, max(0, _gain(w, ordinary, toxic)))
    gains = np.fromiter(map(known.__getitem__, words), np.int64, len(words))
    return np.bincount(gains, minlength=MAX_GAIN + 1)[::-1].cumsum()[::-1]


def _document_features(counts: np.ndarray) -> np.ndarray:
    """Number and share of the words of every gain."""
    return np.hstack([np.log1p(counts[:, 1:]), np.log1p(200.0 * counts[:, 1:] / (counts[:, :1] + 20.0))])


def _log_loss(p: np.ndarray, y: np.ndarray) -> float:
    return -float(np.mean(np.log(np.clip(np.where(y, p, 1 - p), 1e-9, 1))))


def train_model(texts: list[str], labels: list[int]) -> CompressionModel:
    """Dictionaries from two thirds of the labelled texts, threshold and weights from the rest."""
    words, toxic = [_words(t) for t in texts], np.array(labels) == 1
    rest = np.arange(len(texts)) % 3 == 2
    learn = [[w for w, t, r in zip(words, toxic, rest, strict=True) if t == kind and not r] for kind in (True, False)]
    if not all(learn) or not rest.any():
        share = float(np.clip(toxic.mean(), 1e-6, 1 - 1e-6)) if len(toxic) else 1e-6
        return CompressionModel(b"-", b"-", 99, np.array([0.0] * 2 * MAX_GAIN + [np.log(share / (1 - share))]))
    in_toxic, in_ordinary = [Counter(w) for w in learn[0]], Counter(w for words_ in learn[1] for w in words_)
    telling = telling_pieces(in_toxic, in_ordinary)
    toxic_words = Counter(w for words_ in learn[0] for w in words_)
    by_count = telling_parts(toxic_words, telling)
    usual_toxic = {w for w in toxic_words if telling.isdisjoint(_pieces(w))}
    usual = {w for w in in_ordinary if telling.isdisjoint(_pieces(w))}
    ordinary_text = [b" " + b" ".join(w for w in words_ if w in usual) + b" " for words_ in learn[1] if words_]
    toxic_text = [b" " + b" ".join(w for w in words_ if w not in usual_toxic) + b" " for words_ in learn[0]]
    model = CompressionModel(
        _dictionary(DICTIONARY_BYTES, toxic_text) + b"".join(by_count)[-DICTIONARY_BYTES:], _dictionary(DICTIONARY_BYTES, ordinary_text))

    counts, y = model.counts([w for w, r in zip(words, rest, strict=True) if r]), toxic[rest]
    features = _document_features(counts)
    model.weights = fit_logistic(features, y)
    losses = []
    for k in range(MAX_GAIN):
        alone = features[:, [k, k + MAX_GAIN]]
        losses.append(_log_loss(logistic(np.column_stack([alone, np.ones(len(y))]) @ fit_logistic(alone, y)), y))
    model.threshold = 1 + int(np.argmin(losses))
    return model


def score_toxicity(docs: DataFrame, model: CompressionModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Id, ``n_toxic_windows`` and ``score`` of every document."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ordinary, toxic = model.compressors()
        known: dict[bytes, int] = {}
        for batch in batches:
            for part in text_slices(batch):
                counts = np.zeros((part.num_rows, MAX_GAIN + 1), np.int64)
                for k, text in enumerate(part.column(0).to_pylist()):
                    counts[k] = _gain_counts(_words(text), known, ordinary, toxic)
                if len(known) > 500_000:  # lengths of words can be found anew; memory is bounded
                    known.clear()
                windows = counts[:, model.threshold] if model.threshold <= MAX_GAIN else np.zeros(len(counts), np.int64)
                yield pa.record_batch([part.column(1), pa.array(windows), pa.array(model.scores(counts))],
                                      ["id", "n_toxic_windows", "score"])

    rows = docs.select(column(text_col).alias("text"), column(id_col).alias("id"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(score, f"id {kind}, n_toxic_windows long, score double").withColumnRenamed("id", id_col)


def fit_toxicity(docs: DataFrame, labels: DataFrame, scratch: Scratch) -> CompressionModel:
    """Train on a bounded sample of the labelled documents (doc_id, text; doc_id, toxic)."""
    chosen = scratch.keep(training_labels(labels, "toxic", MAX_TRAINING_DOCS), "toxic_labels")
    rows = (docs.join(chosen, "doc_id").where(F.length("text") <= MAX_TRAINING_CHARS)
            .select("doc_id", "text", "label").collect())
    rows.sort(key=lambda r: r["doc_id"])
    return train_model([r["text"] for r in rows], [r["label"] for r in rows])


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document of the folder."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels"), Scratch(spark, "toxicity"))
    return score_toxicity(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"),
        "n_toxic_windows")
