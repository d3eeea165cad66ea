"""Token ids against the tokenizer library's own encoding and decoding."""

import hashlib
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from evdemand.llm import token_ids

if not os.environ.get("TOKENIZER_DIR"):
    pytest.skip("TOKENIZER_DIR is not set", allow_module_level=True)

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def vocabulary():
    return token_ids.vocabulary_text(PATH)


def odd_texts():
    rng = random.Random(5)
    alphabet = "abcdefgh EIOU'!?.,<|>\t\n0129éßÅÅσΣς漢字🙂👩‍👩‍👧  \x1c\x85​́İ"
    texts = [None, "", " \n\t", "It's DON'T we'll o'clock!'s", "<|endoftext|>a<|startoftext|><|ENDOFTEXT|>",
             "a <|endoftext|> b", "x" * 5000, "zqxj" * 3000, "漢" * 2000, "é ́e", "ΟΔΥΣΣΕΥΣ ς"]
    return texts + ["".join(rng.choice(alphabet) for _ in range(rng.randint(1, 300))) for _ in range(400)]


def test_ids_and_text_equal_the_library(spark, vocabulary):
    texts = odd_texts()
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, _source string")
    done = token_ids.decode_ids(token_ids.encode_texts(docs, vocabulary), vocabulary)
    assert done.columns == ["doc_id", "text", "_source", "ids", "decoded"]
    library = Tokenizer.from_str(vocabulary)
    for row in done.collect():
        expected = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == expected, repr(texts[row.doc_id])
        assert row.decoded == library.decode(expected, skip_special_tokens=False)


def test_long_texts_are_encoded_in_parts(vocabulary, monkeypatch):
    monkeypatch.setattr(token_ids, "PIECE_BYTES", 50)
    monkeypatch.setattr(token_ids, "REMEMBERED_PIECES", 3)
    encoder, library = token_ids.FragmentEncoder(vocabulary), Tokenizer.from_str(vocabulary)
    for text in filter(None, odd_texts()):
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_words_are_cut_only_where_no_token_reaches(vocabulary):
    encoder = token_ids.FragmentEncoder(vocabulary)
    assert list(encoder.fragments("the")) == ["the"]
    assert max(map(len, encoder.fragments("zqxj" * 3000))) <= 4


def test_an_empty_table_has_no_ids(spark, vocabulary):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_ids.decode_ids(token_ids.encode_texts(docs, vocabulary), vocabulary).collect() == []


def test_digests_of_a_folder(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    library = Tokenizer.from_file(PATH)
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(folder + "/documents.parquet").collect()}
    rows = token_ids.token_digests(spark, folder).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = library.encode(texts[row.doc_id], add_special_tokens=False).ids
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()
