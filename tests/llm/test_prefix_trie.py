"""The prefix trie against a plain dictionary of beginnings."""

import hashlib
import random
from collections import defaultdict

import pytest

from evdemand.llm import prefix_trie
from evdemand.llm.common import Scratch

SCHEMA = "conv_id long, turn int, role string, text string, depth string"


def made_up_turns():
    """Invented turns: shared beginnings, copies, one long conversation, nulls and tied numbers."""
    rng = random.Random(4)
    rows = []
    for conv_id in range(120):
        for turn in range(rng.choice([1, 2, 3, 6])):
            rows.append((conv_id, turn, "user" if turn % 2 == 0 else "assistant", rng.choice(["yes", "no, é"])))
    rows += [(500 + c, t, "user", "copy") for c in range(40) for t in range(4)]
    rows += [(-7, t, "user", f"long {t % 3}") for t in range(900)] + [(600, t, "user", f"long {t % 3}") for t in range(300)]
    rows += [(700, None, None, None), (700, 1, "user", "b"), (700, 1, "user", "a"), (700, 1, "user", "a"), (None, 1, "user", "x")]
    return rows


def plain_trie(rows, all_ids):
    turns = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            turns[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    members = defaultdict(list)
    ends = defaultdict(list)
    for c in all_ids | set(turns):
        said = tuple(t[2:] for t in sorted(turns[c]))
        for d in range(len(said) + 1):
            members[said[:d]].append(c)
        ends[said].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = children[node]
        leaves[node] = sum(leaves[x] for x in below) or 1
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        saved[node] = own + sum(saved[x] for x in below)
    return sorted((min(m), len(n), min(members[n[:-1]]) if n else None, len(m), len(children[n]), leaves[n], saved[n],
                   hashlib.sha256(",".join(map(str, sorted(ends[n]))).encode()).hexdigest()) for n, m in members.items())


@pytest.mark.parametrize("members_per_shard", [1, 20, 10_000])
def test_nodes_equal_a_plain_trie(spark, monkeypatch, members_per_shard):
    monkeypatch.setattr(prefix_trie, "MEMBERS_PER_SHARD", members_per_shard)
    monkeypatch.setattr(prefix_trie, "IDS_PER_BLOCK", 8)
    rows, without_turns = made_up_turns(), {900, 901}
    turns = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA)
    ids = spark.createDataFrame([(i,) for i in without_turns], "conv_id long")
    scratch = Scratch(spark, "test")
    nodes, ends = prefix_trie.prefix_trie(turns, scratch, ids)
    done = nodes.join(prefix_trie.id_list_digests(ends, scratch), "key", "left").selectExpr(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        "coalesce(sha256, sha2('', 256)) sha256")
    assert sorted(map(tuple, done.collect())) == plain_trie(rows, without_turns)


def test_no_conversations_no_nodes(spark):
    nodes, ends = prefix_trie.prefix_trie(spark.createDataFrame([], SCHEMA), Scratch(spark, "test"))
    assert nodes.collect() == [] and ends.collect() == []


def test_a_queue_that_spills_stays_in_order():
    rng, queue, pushed, popped = random.Random(1), prefix_trie.SpillingQueue(50), [], []
    for step in range(40):
        for _ in range(30):
            item = (rng.randint(step, 60), b"k", rng.randint(0, 3), 0)
            queue.push(item)
            pushed.append(item)
        popped += list(queue.pop_up_to((step, b"z", 0, 0)))
    popped += list(queue.pop_up_to((100, b"", 0, 0)))
    assert len(queue.runs) == 0
    assert popped == sorted(popped, key=lambda x: x[0]) and sorted(popped) == sorted(pushed)
