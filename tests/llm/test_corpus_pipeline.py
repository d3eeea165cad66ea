"""The corpus pipeline over made-up documents, odd rows among them."""

import os
import random
import tempfile

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(rng, n):
    return ["".join(rng.choice(["ba", "do", "ki", "lu", "ro", "ta", "ne"]) for _ in range(rng.randint(2, 5))) for _ in range(n)]


def folder_with(spark, texts, items):
    folder = tempfile.mkdtemp(prefix="run-")
    rows = [(i, t, "en", s, len(t or "")) for i, t, s in texts]
    spark.createDataFrame(rows, SCHEMA).write.parquet(os.path.join(folder, "documents.parquet"))
    spark.createDataFrame(items, "item_id long, text string").write.parquet(os.path.join(folder, "benchmark.parquet"))
    return folder


def test_odd_rows_and_recall(spark):
    rng = random.Random(12)
    texts = [" ".join(words(rng, 400)) for _ in range(60)]
    item = " ".join(words(rng, 40))
    near = []
    for text in texts[20:40]:  # one word of 400 changed
        changed = text.split()
        changed[rng.randrange(400)] = "changed"
        near.append(" ".join(changed))
    rows = [(i, t, f"s{i % 2}") for i, t in enumerate(texts)]
    rows += [(3, texts[3], "s0"), (3, texts[4], "s0"), (None, texts[5], None), (None, " ".join(words(rng, 400)), None)]  # ids 3 and none
    rows += [(100 + k, t, "s1") for k, t in enumerate(near)]
    rows += [(200, texts[0][:900] + " " + item, "s0"), (201, None, "s0"), (202, "", "s0"), (203, "too short", None)]
    folder = folder_with(spark, rows, [(1, item), (2, None)])

    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    good = corpus_pipeline.keep_good_documents(spark, docs, folder).persist()
    assert good.count() == len(rows) - 3 and good.columns == docs.columns
    unique = [r.text for r in corpus_pipeline.keep_one_of_near_duplicates(spark, good, folder).collect()]
    assert len(unique) == len(set(unique))
    # Every text stays once, whatever ids its copies have; of a group with the id missing one row stays, too.
    assert set(texts) - set(unique) <= set(texts[20:40]) and len(set(texts[:20]) & set(unique)) == 20
    caught = sum((a in unique) + (b in unique) == 1 for a, b in zip(texts[20:40], near, strict=True))
    assert caught >= 10, f"{caught} of 20 near copies caught"

    corpus = corpus_pipeline.run(spark, folder).collect()
    assert corpus and all(item not in r.text for r in corpus)
    assert {"shard", "slot"} <= set(corpus[0].asDict()) and {r.text for r in corpus} <= set(unique)


def test_no_documents_no_corpus(spark):
    assert corpus_pipeline.run(spark, folder_with(spark, [], [])).collect() == []
