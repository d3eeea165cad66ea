"""The Merkle manifest against a plain recursive version."""

import hashlib
import random
from collections import defaultdict

from pyspark.sql import functions as F

from evdemand.llm import merkle
from evdemand.llm.common import Scratch

SCHEMA = "doc_id long, lang string, text string, path int"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_digest(*values):
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def plain_tree(nodes):
    """Root and the siblings of each node on its way up."""
    paths, place = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for k, p in enumerate(place):
            run = nodes[p // 8 * 8:p // 8 * 8 + 8]
            paths[k].append(("".join(run[:p % 8]), "".join(run[p % 8 + 1:])))
        nodes = [sha(*nodes[k:k + 8]) for k in range(0, len(nodes), 8)]
        place = [p // 8 for p in place]
    return nodes[0], paths


def made_up_rows():
    rng = random.Random(2)
    sizes = {"en": 700, "de": 65, "é": 64, "fr": 9, "it": 8, "": 2, None: 3, "x": 1, **{f"l{k}": 1 for k in range(60)}}
    langs = [lang for lang, n in sizes.items() for _ in range(n)]
    rows = [(i, lang, rng.choice([None, "", "Ab é", f"Text {i}"]), i) for i, lang in enumerate(rng.sample(langs, len(langs)))]
    return rows + [(None, "en", "no id", 0), (5, "de", "again", 1), (5, "de", "again", 1)]


def prove(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    rows = docs.withColumn("leaf", merkle.row_digest(F.col("doc_id"), F.col("lang"), F.col("text")))
    return merkle.prove_rows(rows.withColumnRenamed("path", "clash"), Scratch(spark, "test"), "lang", "doc_id", "leaf")


def test_proofs_equal_a_plain_tree(spark):
    rows = made_up_rows()
    groups = defaultdict(list)
    for doc_id, lang, text, _ in rows:
        groups[lang].append((doc_id is not None, doc_id or 0, plain_digest(doc_id, lang, text)))
    order = sorted(groups, key=lambda x: (x is not None, (x or "").encode()))
    trees = {lang: plain_tree([x[2] for x in sorted(groups[lang])]) for lang in order}
    root, tops = plain_tree([trees[lang][0] for lang in order])
    expected = []
    for lang, top in zip(order, tops, strict=True):
        for (_, _, leaf), path in zip(sorted(groups[lang]), trees[lang][1], strict=True):
            expected.append((leaf, trees[lang][0], root, sha(*[a + b for a, b in path + top])))
    proven = prove(spark, rows).withColumns({
        "proof": merkle.proof_digest(F.col("path")), "folded": merkle.fold(F.col("leaf"), F.col("path")),
        "other": merkle.fold(F.sha2("leaf", 256), F.col("path"))}).collect()
    assert sorted((r.leaf, r.subroot, r.root, r.proof) for r in proven) == sorted(expected)
    assert all(r.folded == root != r.other for r in proven)


def test_few_rows(spark):
    assert prove(spark, []).collect() == []
    row = prove(spark, [(1, None, None, None)]).first()
    assert row.leaf == row.subroot == row.root == plain_digest(1, None, None) and row.path == []
    assert row.clash is None
