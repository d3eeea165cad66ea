"""Encoding texts as the ids of a byte-pair vocabulary, and back.

A merge only ever builds a token of the vocabulary, so two neighbouring bytes
that stand side by side in no token can't end up in one: the text may be cut
there without changing a single id. White space is such a place in any
vocabulary that drops it, so texts are first taken apart there, and each
distinct piece is encoded once a task. Inside a piece, every word is cut again
at its own certain places and its fragments are encoded one by one. A word of
millions of letters is therefore many short jobs.

Ids are kept as little-endian unsigned 32-bit integers, packed one after the
other, the form that training jobs map into memory.

Defined results: a null or empty text has no ids; strings of the vocabulary's
own special tokens become those tokens; other columns pass through; an empty
table gives an empty result.
"""

from __future__ import annotations

import json
import os
import re
import string
import struct
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from evdemand.llm.byte_text import text_slices
from evdemand.llm.common import column, free_name
from evdemand.sources.tables import read_table

WHITE_SPACE = b" \t\n\v\f\r"
PIECE_BYTES = 1_000_000
#: Longer pieces are hardly ever seen twice; the memory of what is remembered stays below some 100 MB.
REMEMBERED_BYTES, REMEMBERED_PIECES = 64, 400_000


@lru_cache(1)
def fragment_encoder(vocabulary: str) -> FragmentEncoder:
    """The encoder of a worker process, which goes on to its next tasks with all that it remembers."""
    return FragmentEncoder(vocabulary)


class FragmentEncoder(dict):
    """Packed ids of pieces of text without ASCII white space; remembers short ones."""

    def __init__(self, vocabulary: str):
        super().__init__()
        spec = json.loads(vocabulary)
        self.suffix = spec["model"]["end_of_word_suffix"] or ""
        self.whole = Tokenizer.from_str(vocabulary)
        self.word_end = self.whole.model
        spec["model"]["end_of_word_suffix"] = None
        self.word_inside = Tokenizer.from_str(json.dumps(spec)).model
        specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.specials = {text.encode(): np.uint32(number).tobytes() for text, number in specials.items()}
        self.special = re.compile(b"(" + b"|".join(map(re.escape, self.specials)) + b")") if specials else None
        tokens = (token.removesuffix(self.suffix) for token in spec["model"]["vocab"])
        #: Neighbours within any token; between all others a cut is certain.
        self.joined = {pair for token in tokens for pair in pairwise(token)}
        letters = string.ascii_letters
        #: Whether a run of ASCII letters is always one word in lower case, and the marks that are a word apart after it.
        self.plain = self._words(letters) == [letters.lower()]
        self.closing = {mark.encode() for mark in ".,;:!?" if not any(mark in text for text in specials)
                        and self._words(letters + mark) == [letters.lower(), mark]}

    def fragments(self, word: str) -> Iterator[str]:
        """The word cut wherever its neighbours stand side by side in no token."""
        if self.joined.issuperset(pairwise(word)):
            yield word
            return
        start = 0
        for k, pair in enumerate(pairwise(word), 1):
            if pair not in self.joined:
                yield word[start:k]
                start = k
        yield word[start:]

    def _words(self, text: str) -> list[str]:
        """The normalized words of a text, with one character for each byte, as the vocabulary has them."""
        return [word for word, _ in self.whole.pre_tokenizer.pre_tokenize_str(self.whole.normalizer.normalize_str(text))]

    def _encode(self, words: list[str]) -> bytes:
        ids: list[int] = []
        for word in words:
            *inside, last = self.fragments(word)
            for fragment in inside:
                ids += [t.id for t in self.word_inside.tokenize(fragment)]
            ids += [t.id for t in self.word_end.tokenize(last)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def __missing__(self, piece: bytes) -> bytes:
        if self.plain and piece.isalpha():
            lower = piece.lower()
            ids = self._encode([piece.decode()]) if piece == lower else self[lower]
        elif piece[-1:] in self.closing and piece[-2:-1].isalpha():
            ids = self[piece[:-1]] + self[piece[-1:]]
        else:
            parts = self.special.split(piece) if self.special else [piece]
            ids = b"".join(self.specials[p] if p in self.specials else self._encode(self._words(p.decode())) for p in parts if p)
        if len(piece) <= REMEMBERED_BYTES:
            if len(self) >= REMEMBERED_PIECES:
                self.clear()
            self[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Packed ids of a whole text, a megabyte at a time."""
        data, start, packed = text.encode(), 0, []
        while start < len(data):
            stop = start + PIECE_BYTES
            if stop < len(data):
                gap = _GAP.search(data, stop)
                stop = gap.start() if gap else len(data)
            packed.append(b"".join(map(self.__getitem__, data[start:stop].split())))
            start = stop
        return b"".join(packed)


_GAP = re.compile(b"[" + WHITE_SPACE + b"]")


def vocabulary_text(path: str) -> str:
    """The vocabulary file's content; a few megabytes that travel to the tasks with their code."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def _map_column(df: DataFrame, source: str, target: str, kind: str, make: Callable[[], Callable]) -> DataFrame:
    """``df`` with ``target``, made from each value of ``source``; ``make`` runs once a task."""
    given, name = df.columns, free_name(df, "_source")
    schema = df.select("*", F.lit(None).cast(kind).alias(target)).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = make()
        for batch in batches:
            for part in text_slices(batch):
                made = pa.array([turn(x) for x in part.column(0).to_pylist()], pa.string() if kind == "string" else pa.binary())
                yield pa.RecordBatch.from_arrays([*part.columns[1:], made], names=[*given, target])

    return df.select(column(source).alias(name), *map(column, given)).mapInArrow(run, schema)


def encode_texts(df: DataFrame, vocabulary: str, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """``df`` with the packed token ids of ``text_col``; ``vocabulary`` is the JSON text of a tokenizer."""

    def make() -> Callable:
        encoder = fragment_encoder(vocabulary)
        return lambda text: encoder.encode(text or "")

    return _map_column(df, text_col, ids_col, "binary", make)


def decode_ids(df: DataFrame, vocabulary: str, ids_col: str = "ids", text_col: str = "decoded") -> DataFrame:
    """``df`` with the text that the vocabulary reads from packed ids, special tokens included.

    A vocabulary without a rule for joining tokens puts a blank between them.
    """

    def make() -> Callable:
        tokenizer = Tokenizer.from_str(vocabulary)
        if tokenizer.decoder is not None:
            return lambda ids: tokenizer.decode(np.frombuffer(ids or b"", "<u4").tolist(), skip_special_tokens=False)
        size = 1 + max(tokenizer.get_vocab(with_added_tokens=True).values())
        tokens = [tokenizer.id_to_token(k) or "" for k in range(size)]

        def decode(ids: bytes | None) -> str:
            numbers = np.frombuffer(ids or b"", "<u4")
            parts = (numbers[k:k + PIECE_BYTES].tolist() for k in range(0, len(numbers), PIECE_BYTES))
            return " ".join(" ".join(map(tokens.__getitem__, part)) for part in parts)

        return decode

    return _map_column(df, ids_col, text_col, "string", make)


def token_digests(spark: SparkSession, data_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, for every document of the folder.

    ``vocabulary_path`` defaults to ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    """
    vocabulary = vocabulary_text(vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = encode_texts(docs, vocabulary).select("doc_id", "ids")
    return decode_ids(encoded, vocabulary).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
