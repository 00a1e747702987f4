"""Licence notices in documents, by phrases and by an exact set-similarity join with templates."""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylake.session import materialize

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: What stands between words: ASCII characters other than digits and lower-case letters.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: A line, or a few words in a row, carries a notice if it holds this share of the notice's distinct words.
CONTAINMENT = 0.9
#: Usual notices of public licences, each as it stands on one line.
NOTICES = [
    ("mit-notice", "Released under the MIT License."),
    ("mit-notice", "Permission is hereby granted, free of charge, to any person obtaining a copy"),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("gpl-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("gpl-notice", "it under the terms of the GNU General Public License as published by"),
    ("cc-by-nc-4.0", "Licensed under CC BY-NC 4.0."),
    ("cc-by-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("cc-by-sa-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
]


def _words(text: str) -> list[str]:
    return re.findall(WORD, text.lower())


def phrase_places(padded: Column, n_words: Column, phrases: dict[str, str]) -> list[Column]:
    """n_base, first_word, last_word, base_labels of phrases in a text of words with a space around each."""
    def spaces(text: Column) -> Column:
        return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))
    counts, firsts, lasts, labels = [], [], [], []
    for phrase, label in phrases.items():
        found = F.contains(padded, F.lit(f" {phrase} "))
        counts.append(F.when(found, F.regexp_count(padded, F.lit(f" {phrase}(?= )"))).otherwise(0))
        firsts.append(F.when(found, spaces(F.substring_index(padded, f" {phrase} ", 1))))
        after = spaces(F.substring_index(padded, f" {phrase} ", -1))
        lasts.append(F.when(found, n_words - after - len(phrase.split())))
        labels.append(F.when(found, F.lit(label)))
    return [sum(counts[1:], counts[0]).cast("bigint").alias("n_base"),
            F.array_min(F.array(*firsts)).cast("bigint").alias("first_word"),
            F.array_max(F.array(*lasts)).cast("bigint").alias("last_word"),
            F.array_sort(F.array_distinct(F.array_compact(F.array(*labels)))).alias("base_labels")]


def scan_licenses(docs: DataFrame, text: str = "text", key: str = "doc_id", phrases: dict[str, str] = PHRASES,
                  notices: list[tuple[str, str]] = NOTICES, containment: float = CONTAINMENT) -> DataFrame:
    """(key, n_words, n_base, first_word, last_word, base_labels, labels, score) for every document.

    Words are runs of digits, letters and characters beyond ASCII, without the
    case of A-Z. ``n_base`` counts the places where a phrase's words stand in a
    row; ``first_word`` and ``last_word`` are the least and greatest start, from
    0, and null without one. ``labels`` adds those of the notices that some line
    holds to at least ``containment``, or some window of as many words in a row
    as the longest notice has, as notices are often wrapped. ``score`` is the
    greatest containment found, 1 for a phrase and 0 for none. Null and empty
    texts have no words.

    The list of notices is small, so what a line has in common with it is all
    that the join needs; only that is kept of each line. Windows are taken from
    blocks of twice their width that hold a word no notice can do without.
    """
    width = max(len(_words(notice)) for _, notice in notices)
    templates = [(label, sorted(set(_words(notice)))) for label, notice in notices]
    needed = [math.ceil(containment * len(words) - 1e-9) for _, words in templates]
    vocabulary = F.array(*map(F.lit, sorted({w for _, words in templates for w in words})))
    scanned = docs.select(F.col(key), F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER).alias("_text"))
    lines = F.transform(F.split("_text", "\n"), lambda line: F.array_intersect(F.split(line, BETWEEN), vocabulary))
    scanned = scanned.select(
        key, F.filter(lines, lambda words: F.size(words) >= min(needed)).alias("lines"),
        F.concat(F.lit(" "), F.trim(F.regexp_replace("_text", BETWEEN, " ")), F.lit(" ")).alias("padded"))
    n_words = F.when(F.col("padded") == "  ", 0).otherwise(
        F.length("padded") - F.length(F.replace("padded", F.lit(" "), F.lit(""))) - 1)
    scanned = scanned.withColumn("n_words", n_words.cast("bigint"))
    # Each match is ``width`` words long and looks ahead over as many more.
    blocks = F.regexp_extract_all("padded", F.lit(f"(?=((?: [^ ]++){{1,{2 * width}}}))(?: [^ ]++){{1,{width}}}"), F.lit(1))
    telling = F.array(*map(F.lit, _telling_words(templates, needed)))
    blocks = F.filter(F.transform(blocks, lambda block: F.split(F.ltrim(block), " ")), lambda words: F.arrays_overlap(words, telling))
    scanned = materialize(scanned.select(F.monotonically_increasing_id().alias("row"), key, "lines", blocks.alias("blocks"), "n_words",
                                         *phrase_places(F.col("padded"), F.col("n_words"), phrases)))
    windows = (scanned.select("row", F.explode("blocks").alias("block"))
               .select("row", "block", F.explode(F.sequence(F.lit(1), F.least(F.lit(width), F.size("block")))).alias("start"))
               .select("row", F.array_intersect(F.slice("block", F.col("start"), F.lit(width)), vocabulary).alias("words"))
               .where(F.size("words") >= min(needed)))
    lines = scanned.select("row", F.explode("lines").alias("words")).union(windows)
    found = _containing_lines(lines, templates, needed).groupBy("row").agg(
        F.collect_set("label").alias("found"), F.max("contained").alias("contained"))
    labels = F.array_sort(F.array_union("base_labels", F.coalesce("found", F.array().cast("array<string>"))))
    score = F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("contained", F.lit(0.0)))
    return scanned.join(found, "row", "left").select(
        key, "n_words", "n_base", "first_word", "last_word", F.array_join("base_labels", ",").alias("base_labels"),
        F.array_join(labels, ",").alias("labels"), score.alias("score"))


def _telling_words(templates: list[tuple[str, list[str]]], needed: list[int]) -> list[str]:
    """Words of which every text that holds enough of a template has one: its longest, one more than may be missing."""
    return sorted({word for (_, words), need in zip(templates, needed)
                   for word in sorted(words, key=len, reverse=True)[:len(words) - need + 1]})


def _containing_lines(lines: DataFrame, templates: list[tuple[str, list[str]]], needed: list[int]) -> DataFrame:
    """(row, label, contained) for every line and template that share enough words.

    Words are put in order of how many lines hold them, rarest first. A line that
    shares ``need`` words with a template shares one among the first
    (size - need + 1) words of both, so only those are joined; a first shared word
    too far back in either can't be followed by enough others.
    """
    seen = {r["word"]: r["count"] for r in lines.select(F.explode("words").alias("word")).groupBy("word").count().collect()}
    order = sorted({w for _, words in templates for w in words}, key=lambda w: (seen.get(w, 0), w))
    ranked = [sorted(map(order.index, words)) for _, words in templates]
    index = [(word, place, number, label, need, ranks)
             for number, ((label, _), need, ranks) in enumerate(zip(templates, needed, ranked))
             for place, word in enumerate(ranks[:len(ranks) - need + 1])]
    index = lines.sparkSession.createDataFrame(
        index, "word int, place int, template int, label string, need int, ranks array<int>")
    positions = F.array(*map(F.lit, order))
    ordered = lines.select("row", F.array_sort(F.transform(
        "words", lambda w: (F.array_position(positions, w) - 1).cast("int"))).alias("line_ranks"))
    first_words = ordered.select("*", F.posexplode("line_ranks").alias("line_place", "word"))
    enough_left = F.least(F.size("ranks") - F.col("place"), F.size("line_ranks") - F.col("line_place")) >= F.col("need")
    shared = F.size(F.array_intersect("ranks", "line_ranks"))
    return (first_words.join(F.broadcast(index), "word").where(enough_left)
            .where(shared >= F.col("need")).select("row", "label", (shared / F.size("ranks")).alias("contained")))
