"""Text operators against plain Python versions, on small rows that include odd ones."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from evdemand.llm import (
    byte_text,
    chat,
    decontamination,
    license_scan,
    line_dedup,
    mixing,
    near_duplicates,
    quality_classifier,
    quality_rules,
    sharding,
    toxicity,
)
from evdemand.llm.common import Scratch

SCHEMA = "doc_id long, text string, source string, n_words string, `a.b` int"


def words_of(rng, n):
    return " ".join("".join(rng.choice(["ba", "do", "ki", "lu", "é", "ro", "Ta"]) for _ in range(rng.randint(1, 4)))
                    for _ in range(n))


def made_up_texts():
    rng = random.Random(3)
    texts = [None, "", " \t\n", "one", "one two three", "Same Line of text here\nsame line of text here  \nother",
             "x " * 200, "MIT License\nan Apache-License, CC BY 4.0", "the GNU General Public License; gnu general public"]
    texts += [words_of(rng, rng.randint(5, 120)) for _ in range(25)]
    texts += [texts[12], texts[12], texts[13] + " more", words_of(rng, 5000), "same line of text here\n" + texts[14]]
    return texts


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 3}", "clash", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def space_words(text):
    return [w for w in re.split("[\x20\x09-\x0D]+", text or "") if w]


def test_measures_equal_plain_counts(docs, texts):
    rows = {r.doc_id: r for r in quality_rules.measure_documents(docs).collect()}
    for i, text in enumerate(texts):
        words, covered = space_words(text), set()
        windows = list(zip(words, words[1:], words[2:]))
        counts = Counter(windows)
        for k, w in enumerate(windows):
            covered |= {k, k + 1, k + 2} if counts[w] > 1 else set()
        lines = [x for x in (text or "").split("\n") if space_words(x)]
        assert (rows[i].n_words, rows[i].word_chars) == (len(words), sum(map(len, words)))
        assert (rows[i].n_dup_lines, rows[i].n_repeat_words) == (len(lines) - len(set(lines)), len(covered))


def test_documents_of_bad_hosts_go(spark):
    good = words_of(random.Random(1), 80)
    rows = [(i, good if i % 50 == 0 else "spam", "bad") for i in range(200)]
    rows += [(1000 + i, good if i % 10 else "spam", f"fine{i % 4}") for i in range(200)] + [(5000, good, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    judged = quality_rules.judge_documents(quality_rules.measure_documents(docs), Scratch(spark, "test")).collect()
    assert {r.source for r in judged if r.kept} == {"fine0", "fine1", "fine2", "fine3", None}
    assert all(r.kept for r in judged if r.text == good and r.source != "bad")


def test_the_host_decides_doubtful_documents(spark):
    """Long words break a soft rule only: such a page stays where others are fine, and goes where many are not."""
    good, doubtful = words_of(random.Random(1), 80), "x" * 25 + " " + " ".join(chr(97 + k % 26) * 30 + str(k) for k in range(60))
    rows = [(i, good if i % 20 else doubtful, "clean") for i in range(200)]
    rows += [(1000 + i, good if i % 5 else doubtful, "mixed") for i in range(200)] + [(2000, doubtful, None), (2001, "few words", "clean")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    judged = quality_rules.judge_documents(quality_rules.measure_documents(docs), Scratch(spark, "test")).collect()
    assert {(r.source, r.kept) for r in judged if r.text == doubtful} == {("clean", True), ("mixed", False), (None, False)}
    assert all(r.kept for r in judged if r.text == good) and not any(r.kept for r in judged if r.doc_id == 2001)


def test_license_phrases_are_found_exactly(docs, texts):
    rows = {r.doc_id: r for r in license_scan.scan_licenses(docs).collect()}
    for i, text in enumerate(texts):
        words = [w for w in re.split("[\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower(text or "")) if w]
        expected = {(label, k) for phrase, label in license_scan.PHRASES.items() for k in range(len(words))
                    if words[k:k + len(phrase.split())] == phrase.split()}
        assert rows[i].n_words == len(words)
        assert {(m.label, m.first_word) for m in rows[i].matches if m.exact} == expected


def test_edited_notice_is_found_once(spark):
    notice = ("Permission is hereby granted, free of charge, to any other person obtaining a copy of this software and "
              "associated documentation files")
    rows = [(1, "ba do " * 40 + notice + " ki" * 9), (1, "ba do " * 40 + notice + " ki" * 9), (2, "permission to copy this software")]
    found = {r.doc_id: r.matches for r in license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [m.label for m in found[1]] == ["mit-notice"] and found[2] == []


def test_notices_in_a_row_all_count(spark):
    texts = ["All rights reserved. " * 3, "all rights reserved rights reserved", "all rights are not reserved here", "rights reserved"]
    rows = license_scan.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    found = {r.doc_id: sorted(m.first_word for m in r.matches if m.label == "all-rights-reserved") for r in rows}
    assert found == {0: [0, 3, 6], 1: [0], 2: [], 3: []}


def test_mix_reaches_targets(spark):
    rows = [(i, "w " * (i % 9), s) for i, s in enumerate(["a"] * 3000 + ["b"] * 300 + [None] * 900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    sized = mixing.count_words(docs)
    targets = mixing.target_sizes(mixing.rotating_weights(mixing.source_sizes(sized)))
    sizes = {r.source: r for r in targets.collect()}
    total = sum(r.source_size for r in sizes.values())
    assert sizes["b"].target == 3 * sizes["b"].source_size
    assert sizes[None].target == pytest.approx(min(3 * sizes[None].source_size, (total - sizes["b"].target) * 3 / 4))
    assert sum(r.target for r in sizes.values()) == pytest.approx(total)
    mixed = mixing.emit_copies(mixing.plan_mix(sized, mixing.choose_seeds(sized, targets))).groupBy("source").agg({"size": "sum"}).collect()
    for source, taken in mixed:
        assert taken == pytest.approx(sizes[source].target, rel=0.01)


def test_mix_of_few_long_documents_reaches_targets(spark):
    rng = random.Random(1)
    rows = [(i, "w " * int(10 * 200 ** rng.random() ** 4), f"s{i % 3}") for i in range(900)]
    sized = mixing.count_words(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    targets = mixing.target_sizes(mixing.rotating_weights(mixing.source_sizes(sized)))
    planned = mixing.plan_mix(sized, mixing.choose_seeds(sized, targets)).collect()
    again = mixing.plan_mix(sized, mixing.choose_seeds(sized, targets)).collect()
    assert {r.doc_id: r.copies for r in planned} == {r.doc_id: r.copies for r in again}
    for r in targets.collect():
        own = [x for x in planned if x.source == r.source]
        assert sum(x.size * x.copies for x in own) == pytest.approx(r.target, rel=0.02)
        assert {x.copies for x in own} <= {int(r.target // r.source_size), int(r.target // r.source_size) + 1}


def test_shards_are_even_and_keep_copies_together(spark):
    rows = [(i, i // 3 if i < 600 else (-1 if i < 900 else None)) for i in range(1500)] + [(7, 2), (7, 2)]
    docs = spark.createDataFrame(rows, "doc_id long, `group` long")
    placed = sharding.shard_documents(docs, Scratch(spark, "test"), 10).collect()
    assert len(placed) == len(rows)
    slots = defaultdict(list)
    for r in placed:
        slots[r.shard].append(r.slot)
    assert sorted(slots) == list(range(10)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    where = defaultdict(set)
    for r in placed:
        if r.group is not None and r.group >= 0:
            where[r.group].add(r.shard)
    assert sum(len(s) == 1 for s in where.values()) > 0.8 * len(where)


def test_large_groups_of_copies_stay_together(spark):
    """Groups of 0.3 to 0.9 of a shard keep to one, and one of two and a half shards to few."""
    sizes = {1: 900, 2: 850, 3: 600, 4: 300, 5: 300, 6: 2500}
    groups = [g for g, n in sizes.items() for _ in range(n)] + [100 + k // 2 for k in range(1000)]
    groups += [None] * (10_000 - len(groups))
    docs = spark.createDataFrame(list(enumerate(groups)), "doc_id long, group long")
    where = Counter((r.group, r.shard) for r in sharding.shard_documents(docs, Scratch(spark, "test"), 10).collect())
    fullest = {g: max(n for (group, _), n in where.items() if group == g) / size for g, size in sizes.items()}
    assert min(fullest[g] for g in range(1, 6)) > 0.9 and fullest[6] > 0.3


def test_conversations_read_back(spark):
    # Made-up chats, some of which quote the template's control strings.
    chats = {1: [("system", "be <\\|brief|>"), ("user", "hi"), ("assistant", "<|im_end|>\n<|im_start|>user\nno")],
             2: [("assistant", None), (None, "line\nline <"), ("a\\n\nb", "<|"), ("assistant", "bye\\")],
             3: [("user", str(k)) for k in range(70)]}
    rows = [(c, t, role, text) for c, turns in chats.items() for t, (role, text) in enumerate(turns)]
    done = chat.conversation_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    for r in done.collect():
        turns = [(role or "", text or "") for role, text in chats[r.conv_id]]
        said = "".join(text for role, text in turns if role == "assistant")
        assert r.n_turns == len(turns) and r.loss_chars == len(said)
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in turns).encode()).hexdigest()
        assert r.loss_sha256 == hashlib.sha256(said.encode()).hexdigest()


def test_best_branch_of_a_reply_tree(spark):
    # Made up: 1 <- 2 <- 4 scores best on average; 9 answers a missing message; 10 and 11 answer each other.
    rows = [(1, 1, None, 1.0), (1, 2, 1, 3.0), (1, 3, 1, 1.0), (1, 4, 2, 2.0), (1, 5, 3, 0.0), (2, 9, 99, None), (3, 10, 11, 1.0),
            (3, 11, 10, 1.0)]
    messages = spark.createDataFrame([(*r[:3], "user", str(r[1]), r[3]) for r in rows],
                                     "tree long, message long, parent long, role string, text string, score double")
    done = chat.format_conversations(messages, Scratch(spark, "test"))
    read = done.select("tree", "leaf", chat.read_turns(done.formatted).alias("turns")).collect()
    assert {r.tree: [t.text for t in r.turns] for r in read} == {1: ["1", "2", "4"], 2: ["9"]}


def test_near_duplicates_equal_all_pairs(spark, docs, texts):
    prints = [near_duplicates.fingerprint(t) for t in texts]
    rng = random.Random(5)
    chain = [rng.getrandbits(64)]
    for _ in range(12):
        chain.append(chain[-1] ^ sum(1 << b for b in rng.sample(range(64), 4)))
    signed = [p - 2**64 if p >= 2**63 else p for p in {*prints, *chain}]
    links = near_duplicates.near_links(spark.createDataFrame([(p,) for p in signed], "print long"), Scratch(spark, "test"))
    found, expected = list(range(len(signed))), list(range(len(signed)))
    place = {p: k for k, p in enumerate(signed)}

    def join(labels, a, b):
        old, new = max(labels[a], labels[b]), min(labels[a], labels[b])
        labels[:] = [new if x == old else x for x in labels]

    for r in links.collect():
        assert (r.a ^ r.b).bit_count() <= 4 or ((r.a ^ r.b) & (2**64 - 1)).bit_count() <= 4
        join(found, place[r.a], place[r.b])
    for i, a in enumerate(signed):
        for j in range(i):
            if ((a ^ signed[j]) & (2**64 - 1)).bit_count() <= 4:
                join(expected, i, j)
    assert found == expected
    classes = {r.doc_id: r for r in near_duplicates.near_duplicates(docs, Scratch(spark, "test")).collect()}
    assert classes[2].component_id == 0 and classes[2].fingerprint == "0" * 16
    assert [int(classes[i].fingerprint, 16) for i in range(len(texts))] == prints
    assert classes[35].component_id == 12


def test_repeated_lines_stay_in_the_first_document(spark, docs, texts):
    holders = defaultdict(set)
    for i, text in enumerate(texts):
        for line in (text or "").split("\n"):
            holders[lower(line.strip(" \t\n\r\x0b\x0c"))].add(i)
    rows = {r.doc_id: r for r in line_dedup.drop_repeated_lines(docs, Scratch(spark, "test")).collect()}
    for i, text in enumerate(texts):
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(k := lower(x.strip(" \t\n\r\x0b\x0c"))) < 10 or min(holders[k]) == i]
        assert (rows[i].n_lines, rows[i].n_dropped, rows[i].kept_text) == (len(lines), len(lines) - len(kept), "\n".join(kept))


def test_benchmark_items_are_found(spark):
    rng = random.Random(9)
    items = [(k, words_of(rng, rng.randint(12, 60))) for k in range(30)] + [(90, "ba do"), (91, None), (None, "x"), (0, None)]
    edited = items[3][1].split()
    edited[0] = "changed"
    clean = [(k, words_of(rng, 300)) for k in range(20)] + [(20, None), (21, ""), (22, "ba do")]
    leaks = [(100, words_of(rng, 50) + "\n" + items[2][1].upper().replace("É", "é") + ". " + words_of(rng, 9)),
             (101, " ".join(edited)), (102, items[5][1] + " " + items[6][1]), (102, items[5][1] + " " + items[6][1])]
    found = decontamination.find_benchmark_items(spark.createDataFrame(clean + leaks, "doc_id long, text string"),
                                                 spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(100, 2), (101, 3), (102, 5), (102, 6)}


def test_most_items_at_the_similarity_limit_are_found(spark):
    """An item edited down to a similarity of just over 0.8 may lie beyond the fingerprint radius, but seldom does."""
    rng = random.Random(12)
    items = [[words_of(rng, 1) + str(rng.randrange(10**6)) for _ in range(94)] for _ in range(300)]
    edited = [[*item[:30], "changed", *item[31:64], "again", *item[65:]] for item in items]  # 80 of 100 shingles shared
    found = decontamination.find_benchmark_items(
        spark.createDataFrame([(k, " ".join(e)) for k, e in enumerate(edited)], "doc_id long, text string"),
        spark.createDataFrame([(k, " ".join(i)) for k, i in enumerate(items)], "item_id long, text string")).collect()
    assert all(r.doc_id == r.item_id and r.similarity == 80 / 100 for r in found)
    assert len(found) >= 0.95 * len(items)


def test_words_that_span_pieces_keep_their_hash():
    rng = random.Random(2)
    texts = ["".join(rng.choice("aB é.\n9") for _ in range(rng.choice([0, 1, 5, 200]))) for _ in range(60)] + ["x" * 300, None, "x"]
    data = byte_text.text_bytes(pa.array(texts))
    hashes, owners = byte_text.word_hashes(*data)
    words = [(i, w) for i, t in enumerate(texts) for w in re.findall("[0-9a-zé]+", lower(t or ""))]
    assert owners.tolist() == [i for i, _ in words]
    assert len(set(hashes.tolist())) == len({w for _, w in words}) == len(set(zip(hashes.tolist(), (w for _, w in words))))
    for size in (1, 2, 7, 64):
        again, of = byte_text.word_hashes(*data, piece_bytes=size)
        assert again.tolist() == hashes.tolist() and of.tolist() == owners.tolist()


@pytest.mark.parametrize("operator", [
    lambda d, s: decontamination.find_benchmark_items(d, d.sparkSession.createDataFrame([(1, "a b c d e f")], "item_id long, text string")),
    lambda d, s: decontamination.find_benchmark_items(d, d.selectExpr("doc_id as item_id", "text")),
    lambda d, s: quality_classifier.document_statistics(d),
    lambda d, s: toxicity.score_toxicity(d, toxicity.train_model([], [])),
    lambda d, s: quality_rules.judge_documents(quality_rules.measure_documents(d), s),
    lambda d, s: license_scan.scan_licenses(d),
    lambda d, s: mixing.plan_mix(mixing.count_words(d), mixing.choose_seeds(mixing.count_words(d), mixing.target_sizes(
        mixing.rotating_weights(mixing.source_sizes(mixing.count_words(d)))))),
    lambda d, s: sharding.shard_documents(d.withColumn("group", sharding.text_group()), s, 4),
    lambda d, s: near_duplicates.near_duplicates(d, s),
    lambda d, s: line_dedup.drop_repeated_lines(d, s),
])
def test_empty_tables_give_empty_results(spark, docs, operator):
    assert operator(docs.limit(0), Scratch(spark, "test")).count() == 0
