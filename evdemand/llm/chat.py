"""Chat formatting of reply trees.

A tree of messages is turned into conversations, one for each chosen branch
from the root to a leaf. Ancestors are found by self-joins that double the
distance each time, so a chain of a thousand replies takes ten joins. Branches
are ranked by the mean score of their messages; only chosen ones are spelled
out.

Turns are written as ``<|im_start|>role, newline, text, <|im_end|>, newline``.
A control string inside a role or text gets a backslash after its ``<``, one
more if it has some already, which :func:`read_turns` takes off again.

Defined results: null roles and texts are empty; a null score counts as 0; a
message whose parent is missing starts a tree of its own; messages that answer
each other in a circle have no root and are left out; (tree, message) pairs
must be unique; an empty table gives no conversation; other columns are not
read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evdemand.llm.common import Scratch

START, END = "<|im_start|>", "<|im_end|>\n"


def _escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _escape_role(role: Column) -> Column:
    """A role stands on one line: its newlines become \\n, its backslashes \\b."""
    return _escape(F.replace(F.replace(role, F.lit("\\"), F.lit("\\b")), F.lit("\n"), F.lit("\\n")))


def _unescape_role(role: Column) -> Column:
    return F.replace(F.replace(_unescape(role), F.lit("\\n"), F.lit("\n")), F.lit("\\b"), F.lit("\\"))


def _jump_tables(messages: DataFrame, scratch: Scratch) -> list[DataFrame]:
    """Table k has the ancestor 2^k above each message (``up``), and the score
    sum and number of the messages below that, itself included. A message whose
    ``up`` is null has reached its root and is not in later tables."""
    known = messages.select("tree", F.col("message").alias("up"), F.lit(True).alias("known"))
    first = (messages.select("tree", "message", F.col("parent").alias("up"), F.coalesce("score", F.lit(0.0)).alias("score"))
             .join(known, ["tree", "up"], "left")
             .select("tree", "message", F.when(F.col("known"), F.col("up")).alias("up"), "score", F.lit(1).alias("n")))
    tables = [scratch.keep(first, "jump_0")]
    limit = messages.count().bit_length() + 1  # only a circle still has ancestors then
    while len(tables) <= limit and not tables[-1].where("up is not null").isEmpty():
        state = _at_root(tables[:-1]).unionByName(tables[-1]) if len(tables) > 1 else tables[-1]
        above = state.select("tree", F.col("message").alias("up"), F.col("up").alias("top"), F.col("score").alias("s"),
                             F.col("n").alias("m"))
        further = tables[-1].where("up is not null").join(above, ["tree", "up"]).select(
            "tree", "message", F.col("top").alias("up"), (F.col("score") + F.col("s")).alias("score"),
            (F.col("n") + F.col("m")).alias("n"))
        tables.append(scratch.keep(further, f"jump_{len(tables)}"))
    return tables


def _at_root(tables: list[DataFrame]) -> DataFrame:
    """The messages that have reached their root, with the sums of their whole branch."""
    return reduce(DataFrame.unionByName, [t.where("up is null") for t in tables])


def choose_branches(messages: DataFrame, scratch: Scratch, branches: int = 1) -> DataFrame:
    """Messages of the best branches: tree, leaf, branch_score, message, above (replies up from the leaf)."""
    tables = _jump_tables(messages, scratch)
    parents = messages.select("tree", F.col("parent").alias("message")).where("message is not null").distinct()
    leaves = (_at_root(tables).join(parents, ["tree", "message"], "left_anti")
              .withColumn("branch_score", F.col("score") / F.col("n")))
    best = Window.partitionBy("tree").orderBy(F.desc("branch_score"), F.desc("n"), "message")
    paths = scratch.keep(
        leaves.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= branches)
        .select("tree", F.col("message").alias("leaf"), "branch_score", "message", F.lit(0).alias("above")), "paths")
    # Each distance from the leaf is one sum of powers of two, so every ancestor is reached once.
    for k in reversed(range(len(tables) - 1)):
        jump = tables[k].where("up is not null").select("tree", "message", "up")
        further = paths.join(jump, ["tree", "message"]).select(
            "tree", "leaf", "branch_score", F.col("up").alias("message"), (F.col("above") + 2**k).alias("above"))
        paths = scratch.keep(paths.unionByName(further), f"paths_{k}")
    return paths


def _segment(text: Column, loss: Column) -> Column:
    return F.struct(text.alias("text"), loss.alias("loss"))


def format_conversations(messages: DataFrame, scratch: Scratch, branches: int = 1) -> DataFrame:
    """One row per chosen branch of rows of tree, message, parent, role, text, score.

    Returns tree, leaf, branch_score, ``formatted`` and ``segments``: the same
    text in pieces, each with ``loss``, true for what an assistant says.
    """
    paths = choose_branches(messages, scratch, branches)
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = paths.join(messages.select("tree", "message", "role", "text"), ["tree", "message"]).select(
        "tree", "leaf", "branch_score", F.struct(
            (-F.col("above")).alias("order"), F.concat(F.lit(START), _escape_role(role), F.lit("\n")).alias("head"),
            _escape(text).alias("body"), (role == "assistant").alias("loss")).alias("turn"))
    whole = turns.groupBy("tree", "leaf", "branch_score").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    segments = F.flatten(F.transform("turns", lambda t: F.array(
        _segment(t["head"], F.lit(False)), _segment(t["body"], t["loss"]), _segment(F.lit(END), F.lit(False)))))
    whole = whole.select("tree", "leaf", "branch_score", segments.alias("segments"))
    return whole.withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as structs of role and text."""
    turns = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda t: t != "")
    head = F.lit(len(START) + 1)
    return F.transform(turns, lambda t: F.struct(
        _unescape_role(F.substring_index(F.substring(t, head, F.length(t)), "\n", 1)).alias("role"),
        _unescape(F.substring(t, F.locate("\n", t) + 1, F.length(t))).alias("text")))


def chain_of_turns(conversations: DataFrame) -> DataFrame:
    """Plain conversations (conv_id, turn, role, text) as trees in which each turn answers the one before."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    place = F.row_number().over(order).cast("long")
    return conversations.select(
        F.col("conv_id").alias("tree"), place.alias("message"), "role", "text", F.lit(0.0).alias("score")
    ).withColumn("parent", F.when(F.col("message") > 1, F.col("message") - 1))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format plain conversations and read turns and loss text back from the result."""
    scratch = Scratch(conversations.sparkSession, "chat")
    messages = scratch.keep(chain_of_turns(conversations), "messages")
    done = format_conversations(messages, scratch)
    said = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: _unescape(s["text"])), "")
    read = done.select(F.col("tree").alias("conv_id"), read_turns(F.col("formatted")).alias("turns"), said.alias("said"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
                       F.length("said").cast("long").alias("loss_chars"), F.sha2("said", 256).alias("loss_sha256"),
                       "formatted_chars")
