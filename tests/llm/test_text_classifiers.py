"""Classifiers of documents on made-up labelled texts: accuracy on texts that they have not seen."""

import random

import numpy as np
import pyarrow as pa

from evdemand.llm import quality_classifier, toxicity
from evdemand.llm.common import Scratch

SYLLABLES = ["an", "ber", "con", "du", "el", "fi", "gor", "hu", "it", "ka", "lom"]
# Made-up words that stand for insults.
INSULTS = ["zonkbrain", "vexhead", "quagface"]


def made_up(rng, toxic):
    words = ["".join(rng.choice(SYLLABLES) for _ in range(rng.randint(1, 4))) for _ in range(rng.randint(40, 150))]
    for _ in range(toxic * 4):
        words[rng.randrange(len(words))] = rng.choice(INSULTS)
    return " ".join(words)


def test_toxic_texts_score_higher(spark):
    rng = random.Random(2)
    labels = [int(i % 5 == 0) for i in range(900)]
    texts = [made_up(rng, y) for y in labels]
    docs = spark.createDataFrame([*enumerate(texts), (900, None), (901, "")], "doc_id long, text string")
    known = spark.createDataFrame(list(enumerate(labels)), "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, known, Scratch(spark, "test"))
    scored = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, model).collect()}
    right = np.mean([(scored[i] >= 0.3) == bool(y) for i, y in enumerate(labels)])
    assert right > 0.95 and scored[900] == scored[901] < 0.3


def test_toxic_words_of_a_rare_language_count(spark):
    """Few labels, and one text in eight is of another language, whose insults are a word start of its own."""
    rng = random.Random(6)

    def text(rare, toxic):
        if not rare:
            return made_up(rng, toxic)
        words = ["".join(rng.choice(["ñu", "zé", "osk", "ypt", "wra"]) for _ in range(3)) for _ in range(60)]
        for k in range(0, 60, 6 if toxic else 60):
            words[k] = "grufmol" + words[k][:4]  # made up; ordinary texts have it too, but once
        return " ".join(words)

    kinds = [(i % 8 == 0, int(i // 8 % 4 == 0 if i % 8 == 0 else i % 5 == 0)) for i in range(480)]
    model = toxicity.train_model([text(*k) for k in kinds[:240]], [y for _, y in kinds[:240]])
    docs = spark.createDataFrame([(i, text(*k)) for i, k in enumerate(kinds[240:])], "doc_id long, text string")
    scores = [r.score for r in toxicity.score_toxicity(docs, model).orderBy("doc_id").collect()]
    for rare in (True, False):
        toxic, ordinary = ([s for s, k in zip(scores, kinds[240:], strict=True) if k == (rare, y)] for y in (1, 0))
        assert np.mean([a > b for a in toxic for b in ordinary]) > 0.95


def test_toxicity_without_labels(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    model = toxicity.fit_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"), Scratch(spark, "test"))
    assert all(r.score < 0.01 for r in toxicity.score_toxicity(docs, model).collect())


def test_junk_scores_lower(spark):
    rng = random.Random(4)
    labels = [int(i % 4 > 0) for i in range(800)]
    texts = [made_up(rng, 0) if y else made_up(rng, 0).replace(" ", " | ") for y in labels]
    docs = spark.createDataFrame([*enumerate(texts), (800, None)], "doc_id long, text string")
    scratch = Scratch(spark, "test")
    statistics = scratch.keep(quality_classifier.document_statistics(docs), "statistics")
    known = spark.createDataFrame(list(enumerate(labels)), "doc_id long, quality int")
    scored = {r.id: r.score for r in quality_classifier.score_quality(statistics, known, scratch).collect()}
    assert len(scored) == 801 and np.mean([(scored[i] >= 0.7) == bool(y) for i, y in enumerate(labels)]) > 0.98


def test_statistics_of_odd_texts():
    rows = quality_classifier.text_statistics(pa.array([None, "", "a a b a a\nÉ", "x" * 10_000]))
    assert np.isfinite(rows).all() and not rows[:2, 3:].any()
    assert rows[2, quality_classifier.STATISTICS.index("distinct_words")] == 3 / 6


def test_trees_fit_a_rule():
    x = np.random.default_rng(0).random((3000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 2] > 0.3)).astype(float)
    trees = quality_classifier.fit_trees(x[:2000], y[:2000])
    assert ((trees.score(x[2000:]) > 0.5) == y[2000:]).mean() > 0.97


def test_flat_trees_equal_a_plain_walk():
    x = np.random.default_rng(1).random((400, 4))
    trees = quality_classifier.fit_trees(x, (x.sum(axis=1) > 2).astype(float), n_trees=8, depth=3)

    def walk(tree, row, node=0):
        if node >= 7:
            return trees.leaf[tree, node - 7]
        right = row[trees.feature[tree, node]] > trees.threshold[tree, node]
        return walk(tree, row, 2 * node + (2 if right else 1))

    margins = [trees.base + sum(walk(t, row) for t in range(8)) for row in x]
    assert np.allclose(trees.score(x), 1 / (1 + np.exp(-np.array(margins))))
