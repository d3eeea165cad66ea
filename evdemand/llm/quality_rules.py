"""Quality rules for documents and for the hosts that they come from.

Every document is measured once, row by row. Rule failures are then counted
per host, each host's failure rate is shrunk towards the rate of all hosts
with a beta prior fitted to the hosts, and the host's verdict is joined back
to its documents. It decides the doubtful ones: a page that only breaks a soft
rule stays if its host fails no more often than hosts do on average, and a page
from a host that mostly publishes junk goes even if it slips through itself.

Defined results: a null text has no words and fails; a null host has no
record of its own and gets the prior's rate; repeated rows are measured and
counted each; an empty table gives an empty result. A column that has the name
of a result column is replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evdemand.llm.common import SPACE, Scratch, column, free_name, split_words
from evdemand.sources.tables import read_table

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

#: Words of a window whose repetition within a text counts.
WINDOW = 3


def measure_documents(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the rule measures and ``base_failed``, ``rule_failed`` to each row.

    ``n_repeat_words`` counts the words that lie in a window of three words
    found at least twice in the text. The windows' hashes are sorted with
    their places, so equal ones are neighbours; only texts that have a repeat
    at all take that path.
    """
    words, lines, hashes, placed = (free_name(docs, n) for n in ("__words", "__lines", "__hashes", "__placed"))
    text = F.coalesce(column(text_col), F.lit(""))
    w, h, p, line = (F.col(n) for n in (words, hashes, placed, lines))

    def window_hash(i: Column) -> Column:
        return F.xxhash64(*[F.get(w, i + k) for k in range(WINDOW)])

    split = docs.withColumns({words: split_words(column(text_col)), lines: F.split(text, "\n")})
    hashed = split.withColumns({
        hashes: F.when(F.size(w) > WINDOW, F.transform(F.sequence(F.lit(0), F.size(w) - WINDOW), window_hash)),
        "n_words": F.size(w).cast("long"),
        "word_chars": F.length(F.array_join(w, "")).cast("long"),
        "n_symbols": F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long"),
        lines: F.filter(line, lambda x: x.rlike(r"[^\x20\x09-\x0D]")),
    })
    sorted_places = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
    measured = hashed.withColumns({
        "n_dup_lines": (F.size(line) - F.size(F.array_distinct(line))).cast("long"),
        placed: F.when(F.size(F.array_distinct(h)) < F.size(h), sorted_places),
    }).withColumn("n_repeat_words", F.coalesce(_covered(p), F.lit(0)).cast("long"))

    few, repeated = F.col("n_words") < 50, 100 * F.col("n_repeat_words") > 50 * F.col("n_words")
    symbols = 10 * F.col("n_symbols") > F.col("n_words")
    dup_lines = 10 * F.col("n_dup_lines") > 3 * F.col("n_words")
    odd_words = ~F.col("word_chars").between(2 * F.col("n_words"), 20 * F.col("n_words"))
    return (measured.drop(words, lines, hashes, placed)
            .withColumn("base_failed", few | repeated)
            .withColumn("rule_failed", F.col("base_failed") | symbols | dup_lines | odd_words))


def _covered(placed: Column) -> Column:
    """Words covered by the repeated windows of ``placed``, sorted by hash."""
    repeated = F.filter(placed, lambda x, k: (
        F.coalesce(F.get(placed, k - 1)["h"] == x["h"], F.lit(False))
        | F.coalesce(F.get(placed, k + 1)["h"] == x["h"], F.lit(False))))
    starts = F.array_sort(F.transform(repeated, lambda x: x["i"]))
    zero = F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last"))
    return F.aggregate(
        starts, zero,
        lambda a, i: F.struct((a["n"] + F.least(F.lit(WINDOW), i - a["last"])).alias("n"), i.alias("last")),
        lambda a: a["n"])


def host_rates(measured: DataFrame, host_col: str = "source", max_strength: float = 1000.0) -> DataFrame:
    """Failure rate per host, shrunk with a beta prior fitted to all hosts.

    The prior has the mean and the spread of the hosts' own rates (method of
    moments), so a host with few pages stays near the common rate. Returns
    host, n_docs, n_failed, shrunk_rate, common_rate. ``measured`` is read twice: store it.
    """
    hosts = (measured.where(column(host_col).isNotNull())
             .groupBy(column(host_col).alias("host"))
             .agg(F.count("*").alias("n_docs"), F.sum(F.col("rule_failed").cast("long")).alias("n_failed")))
    rate = F.col("n_failed") / F.col("n_docs")
    common = hosts.agg(F.avg(rate), F.var_pop(rate)).first()
    mean, spread = (common[0], common[1]) if common[0] is not None else (0.5, 0.0)
    strength = min(max_strength, max(2.0, mean * (1 - mean) / spread - 1)) if spread > 0 else max_strength
    return hosts.withColumns({
        "shrunk_rate": (F.col("n_failed") + strength * mean) / (F.col("n_docs") + strength), "common_rate": F.lit(mean)})


def judge_documents(measured: DataFrame, scratch: Scratch, host_col: str = "source",
                    max_host_rate: float = 0.5) -> DataFrame:
    """Add ``host_rate`` and ``kept`` to rows from :func:`measure_documents`.

    A document that fails no base rule stays if its host's shrunk failure rate is
    at most ``max_host_rate``, or at most the common rate if it breaks a soft
    rule. Without a host, only the soft rules count. Both tables are stored first, so the
    measures are computed once and the hosts are broadcast only if small.
    """
    measured = scratch.keep(measured, "measured")
    hosts = scratch.keep(host_rates(measured, host_col), "hosts")
    host = free_name(measured, "__host")
    clean = free_name(measured, "__clean")
    measured = measured.drop("host_rate")
    joined = measured.join(hosts.select(
        F.col("host").alias(host), F.col("shrunk_rate").alias("host_rate"), (F.col("shrunk_rate") <= F.col("common_rate")).alias(clean)),
        column(host_col) == F.col(host), "left").drop(host)
    fine = F.coalesce(F.col("host_rate") <= max_host_rate, F.lit(True))
    doubtful = F.coalesce(F.col(clean), F.lit(False))
    return joined.withColumn("kept", ~F.col("base_failed") & fine & (~F.col("rule_failed") | doubtful)).drop(clean)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document of the folder."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    judged = judge_documents(measure_documents(docs).drop("text"), Scratch(spark, "quality_rules"))
    return judged.select("doc_id", *MEASURES, "base_failed", "kept", "rule_failed", "host_rate")
