"""Texts of an Arrow batch as one byte buffer, for numpy to read many at once."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes that numpy handles at once; its temporary arrays take some thirty times as much. Longer texts are read in pieces.
SLICE_BYTES = 2_000_000


def text_slices(batch: pa.RecordBatch, slice_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Runs of rows whose first column holds about ``slice_bytes`` of text, one row at least."""
    if not batch.num_rows:
        return
    ends = np.cumsum(np.array(pc.fill_null(pc.binary_length(batch.column(0)), 0)), dtype=np.int64)
    start = 0
    while start < len(ends):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + slice_bytes, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes end to end, and where each text starts (with a last end). Null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits (the finisher of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTES = np.arange(256)
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint64)
#: Letters, digits and every byte of a character beyond ASCII belong to words.
_IN_WORD = np.array([b >= 128 or chr(b).isalnum() for b in _BYTES])
_BASE = 0x9E3779B97F4A7C15


@cache
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2^64, up to ``n``."""
    return tuple(np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n, base, np.uint64)]))
                 for base in (_BASE, pow(_BASE, -1, 2**64)))


def word_hashes(data: np.ndarray, offsets: np.ndarray, piece_bytes: int = SLICE_BYTES) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word, A-Z read as lower case, and the number of the text it is in.

    A word may go on over any number of pieces: the hash of its next part is
    shifted by the part's place in the word and added.
    """
    powers, inverse = _powers(piece_bytes)
    hashes, texts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int32)]
    open_word, last_start = False, 0
    for first in range(0, len(data), piece_bytes):
        piece = data[first:first + piece_bytes]
        inside = _IN_WORD[piece]
        cut = np.zeros(len(piece) + 1, bool)  # between two texts
        cut[offsets[slice(*np.searchsorted(offsets, [first, first + len(piece) + 1]))] - first] = True
        before = np.concatenate([[False], inside[:-1]]) & ~cut[:-1]
        after = np.concatenate([inside[1:], [False]]) & ~cut[1:]
        starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_LOWER[piece] * powers[:len(piece)])])
        found = (sums[ends] - sums[starts]) * inverse[starts]
        if open_word and inside[0] and not cut[0]:
            hashes[-1][-1:] += found[:1] * np.uint64(pow(_BASE, first - last_start, 2**64))
            starts, found = starts[1:], found[1:]
        if len(found):
            hashes.append(found)
            texts.append((np.searchsorted(offsets, starts + first, side="right") - 1).astype(np.int32))
            last_start = int(starts[-1]) + first
        open_word = inside[-1]
    return np.concatenate([mix64(part) for part in hashes]), np.concatenate(texts)


def shingle_hashes(words: np.ndarray, texts: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each run of ``n`` words within one text, and the place of its first word."""
    if len(words) < n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    size = len(words) - n + 1
    run = np.zeros(size, np.uint64)
    for k in range(n):
        run = run * np.uint64(_BASE) + words[k:k + size]
    places = np.flatnonzero(texts[:size] == texts[n - 1:])
    return mix64(run[places]), places
