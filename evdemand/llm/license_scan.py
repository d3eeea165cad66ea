"""License scans by diagonal voting.

Every rolling pair of words of a text is hashed and joined to the places of
that pair in the license templates. A match at text word t and template word p
votes for the diagonal t - p: a copied template puts all its votes on one
diagonal, an edited copy on a few neighbouring ones. Neighbouring diagonals are
merged, and the merged span counts if it holds enough of the template's pairs.
Where it is too long, as when a notice stands twice in a row, each of its
diagonals that holds enough pairs counts by itself. A short phrase must hold all of them, on one diagonal, so it is found exactly.

Defined results: a null or empty text has no words and no matches; rows that
repeat an id are read as one document (the union of their matches, the larger
word count); an empty table gives an empty result; other columns of the
documents are not read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from evdemand.llm.common import column, lower_ascii, split_words
from evdemand.sources.tables import read_table

#: What separates words once A-Z are lower-cased: ASCII characters other than letters and digits.
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Phrases that name a license, with its label. Found only whole.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Openings of license notices, with the label. Found also when slightly edited.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files": "mit-notice",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the "
    "following conditions are met": "bsd-notice",
    "you may not use this file except in compliance with the license": "apache-notice",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public "
    "license": "gpl-notice",
    "this work is licensed under a creative commons attribution": "cc-notice",
    "this source code form is subject to the terms of the mozilla public license": "mpl-notice",
    "all rights reserved": "all-rights-reserved",
}


def _pairs(words: Column) -> Column:
    """Rows of place and hash for each pair of neighbouring words; one null row without any."""
    return F.posexplode_outer(F.arrays_zip(words.alias("a"), F.slice(words, 2, 2**31 - 1).alias("b")))


def template_places(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """One row per pair of template words: template, label, exact, n_pairs, place, bit (of the place), pair_hash.

    The places found are kept as the bits of a long, so a template has at most
    64 pairs; a whole license text is better given as several telling passages.
    """
    if any(len(text.split()) > 65 for text in [*phrases, *notices]):
        raise ValueError("a license template may have at most 65 words")
    entries = [F.struct(F.lit(i).alias("template"), F.lit(text).alias("text"), F.lit(label).alias("label"),
                        F.lit(i < len(phrases)).alias("exact"))
               for i, (text, label) in enumerate([*phrases.items(), *notices.items()])]
    table = spark.range(1).select(F.explode(F.array(*entries)).alias("t")).select("t.*")
    table = table.withColumn("words", split_words(F.col("text"), NOT_WORD))
    return (table.select("template", "label", "exact", (F.size("words") - 1).alias("n_pairs"), _pairs(F.col("words")))
            .where(F.col("col.b").isNotNull())
            .select("template", "label", "exact", "n_pairs", F.col("pos").alias("place"),
                    F.expr("shiftleft(1L, pos)").alias("bit"), F.xxhash64("col.a", "col.b").alias("pair_hash")))


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  phrases: dict[str, str] | None = None, notices: dict[str, str] | None = None,
                  max_shift: int = 3, min_coverage: float = 0.8) -> DataFrame:
    """Matches per document: id, n_words and ``matches``, an array of structs of
    label, exact, first_word, last_word and coverage.

    All matches of a document come from pairs that one task reads, so counting
    votes is a partial aggregate before the shuffle and only documents and
    diagonals with votes travel. Templates are an argument of the call and a few
    hundred rows, hence the broadcast.
    """
    places = template_places(docs.sparkSession, PHRASES if phrases is None else phrases,
                             NOTICES if notices is None else notices)
    words = docs.select(column(id_col).alias("id"),
                        split_words(lower_ascii(column(text_col)), NOT_WORD).alias("words"))
    pairs = (words.select("id", F.size("words").alias("n_words"), _pairs(F.col("words")))
             .select("id", "n_words", "pos", F.xxhash64("col.a", "col.b").alias("pair_hash")))
    votes = (pairs.join(F.broadcast(places), "pair_hash", "left")
             .groupBy("id", "template", "label", "exact", "n_pairs", (F.col("pos") - F.col("place")).alias("diagonal"))
             .agg(F.max("n_words").alias("n_words"), F.bit_or("bit").alias("held"), F.min("pos").alias("first_word"),
                  F.max("pos").alias("last_pair")))

    # An exact phrase keeps its diagonals apart; a notice merges those within max_shift.
    by_diagonal = Window.partitionBy("id", "template").orderBy("diagonal")
    apart = F.col("exact") | F.coalesce(F.col("diagonal") - F.lag("diagonal").over(by_diagonal) > max_shift, F.lit(True))
    coverage = F.bit_count("held") / F.col("n_pairs")

    def match(first_word: Column, last_word: Column, held: Column) -> Column:
        return F.struct("label", "exact", first_word.cast("long").alias("first_word"), last_word.cast("long").alias("last_word"),
                        held.alias("coverage"))

    alone = F.when(coverage >= min_coverage, match(F.col("first_word"), F.col("last_pair") + 1, coverage))
    spans = (votes.withColumns({"apart": apart.cast("int"), "alone": alone}).withColumn("span", F.sum("apart").over(by_diagonal))
             .groupBy("id", "template", "label", "exact", "n_pairs", "span")
             .agg(F.max("n_words").alias("n_words"), F.bit_or("held").alias("held"), F.min("first_word").alias("first_word"),
                  (F.max("last_pair") + 1).alias("last_word"), F.collect_list("alone").alias("alone")))
    whole = F.array(match(F.col("first_word"), F.col("last_word"), coverage))
    short = F.col("last_word") - F.col("first_word") <= 1.5 * F.col("n_pairs") + 1
    found = (F.when(F.col("exact"), F.when(coverage == 1, whole))
             .when(short, F.when(coverage >= min_coverage, whole)).otherwise(F.col("alone")))
    return (spans.withColumn("found", found).groupBy("id")
            .agg(F.max("n_words").cast("long").alias("n_words"), F.flatten(F.collect_list("found")).alias("matches"))
            .withColumnRenamed("id", id_col))


def _labels(matches: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices of every document of the folder."""
    found = scan_licenses(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    base = F.filter("matches", lambda m: m["exact"])
    starts = F.transform(base, lambda m: m["first_word"])
    return found.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), _labels(base).alias("base_labels"), _labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max(F.transform("matches", lambda m: m["coverage"])), F.lit(0.0)).alias("score"))
