"""License notices in texts, found by an exact set-similarity join with known notices.

A text is cut into blocks of ``2 * STEP`` words, one starting every ``STEP``
words.  A notice is found in a block that holds at least ``containment`` of its
distinct words.  To compare few pairs, words are ordered by how many texts hold
them, rarest first; a block and a notice that are similar enough must share one
of the first words of the notice (prefix filter), the block must have enough
words of notices at all (length filter) and enough of them must be left behind
the shared word (positional filter).  The filters lose no pair.

Everything runs in Spark's own functions.  The only collected table has one row
per distinct word of the notices.
"""

from __future__ import annotations

import math
import re
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.functions.decode import with_columns_once
from sensorflow.llm.storage import saved

# What separates words: all of ASCII but digits and lower-case letters.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
STEP = 24

# Phrases that count wherever their words stand consecutively, and their labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Opening or typical sentences of common licenses, and their labels.
NOTICES = [
    ("agpl", "under the terms of the gnu affero general public license"),
    ("apache-2.0", "licensed under the apache license version 2.0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("cc-by", "this work is licensed under a creative commons attribution 4.0 international license"),
    ("cc-by-nc", "licensed under cc by nc 4.0"),
    ("cc-by-sa", "licensed under cc by sa 4.0"),
    ("cc-by-sa", "text is available under the creative commons attribution sharealike license"),
    ("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("gpl-3.0", "licensed under the gnu general public license version 3"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is granted"),
    ("lgpl", "under the terms of the gnu lesser general public license"),
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2.0"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
]


def words_of(text: Column) -> Column:
    """The words of a text in order, A-Z in lower case; none for null."""
    lower = F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)
    return F.array_remove(F.split(lower, BETWEEN_WORDS), "")


def _texts(values: list[str]) -> Column:
    return F.array(*map(F.lit, values)).cast("array<string>")


def phrase_starts(words: Column, phrase: str) -> Column:
    """The places, from 0, at which the words of ``phrase`` stand consecutively."""
    wanted = phrase.split()
    at_first = F.filter(F.transform(words, lambda w, i: F.when(w == wanted[0], i)), lambda i: i.isNotNull())
    starts = F.filter(at_first, lambda i: F.slice(words, i + 1, len(wanted)) == _texts(wanted))
    possible = F.lit(True)
    for word in wanted:
        possible &= F.array_contains(words, word)
    return F.when(possible, starts).otherwise(F.array().cast("array<int>"))


def words_by_rarity(texts: DataFrame, words: list[str]) -> list[str]:
    """The given words, the one that fewest rows of ``texts`` (column ``words``) hold first."""
    held = texts.select(F.explode(F.array_intersect("words", _texts(words))).alias("word"))
    counts = {r["word"]: r["count"] for r in held.groupBy("word").count().collect()}
    return sorted(words, key=lambda w: (counts.get(w, 0), w))


def notice_table(docs: DataFrame, notices: list[tuple[str, str]], order: list[str], containment: float) -> DataFrame:
    """``notice, label, known (words, rarest first), least`` (how many of them a block must hold)."""
    rank = {word: i for i, word in enumerate(order)}
    rows = []
    for number, (label, text) in enumerate(notices):
        known = sorted(set(text_words(text)), key=rank.__getitem__)
        # The small subtraction keeps 0.9 * 10 from being rounded up to 10.
        rows.append((number, label, known, math.ceil(containment * len(known) - 1e-9)))
    return docs.sparkSession.createDataFrame(rows, "notice int, label string, known array<string>, least int")


def text_words(text: str) -> list[str]:
    return re.sub(BETWEEN_WORDS, " ", text).split()


def similar_blocks(blocks: DataFrame, notices: DataFrame) -> DataFrame:
    """``row, label, held``: notices that a block holds closely enough, and the share of their words it holds.

    ``blocks`` has ``row, block`` and ``found``, the block's words that occur
    in notices, rarest first, as are the words of a notice.
    """
    openings = notices.select(
        "*", F.posexplode(F.slice("known", 1, F.size("known") - F.col("least") + 1)).alias("_i", "word"))
    shared = blocks.select("*", F.posexplode("found").alias("_j", "word")).join(openings, "word")
    rest = F.least(F.size("known") - F.col("_i"), F.size("found") - F.col("_j"))
    possible = shared.where((F.size("found") >= F.col("least")) & (rest >= F.col("least")))
    common = F.size(F.array_intersect("known", "found"))
    return possible.where(common >= F.col("least")).select("row", "label", (common / F.size("known")).alias("held"))


def license_scan(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",), phrases: dict[str, str] | None = None,
                 notices: list[tuple[str, str]] | None = None, containment: float = 0.9) -> DataFrame:
    """One row per row of ``docs``: its columns ``keep`` and what its ``text`` says about licenses.

    Adds ``n_words``; ``n_base, first_word, last_word, base_labels`` of the
    phrases (number of places, smallest and largest start, labels); ``labels``
    of phrases and notices; and ``score``: 1 with a phrase, else the largest
    share of a found notice's words in one block, 0 without any.  Labels are
    distinct, sorted and joined by commas.  A null or empty text has no words
    and no labels; repeated rows stay.  Notices of more than ``STEP`` words are refused.
    """
    phrases, notices = phrases or PHRASES, notices or NOTICES
    if any(len(text_words(text)) > STEP for _, text in notices):
        raise ValueError(f"a notice has more than {STEP} words")
    texts = with_columns_once(
        docs.select(F.struct(*keep).alias("doc"), "text"), {"words": words_of(F.col("text"))}).drop("text")
    order = words_by_rarity(texts, sorted({w for _, text in notices for w in text_words(text)}))
    table = notice_table(docs, notices, order, containment)
    rare = sorted({r.known[i] for r in table.collect() for i in range(len(r.known) - r.least + 1)})

    # Blocks that hold an opening word of a notice; the others hold no notice.
    at_rare = F.filter(F.transform("words", lambda w, i: F.when(w.isin(rare), F.floor(i / STEP).cast("int"))),
                       lambda b: b.isNotNull())
    numbers = F.filter(F.array_distinct(F.flatten(F.transform(at_rare, lambda b: F.array(b - 1, b)))), lambda b: b >= 0)
    blocks = F.transform(numbers, lambda b: F.array_intersect(
        _texts(order), F.slice("words", b * STEP + 1, 2 * STEP)))
    starts = [phrase_starts(F.col("words"), phrase) for phrase in phrases]
    read = texts.select(
        "doc", F.size("words").alias("n_words"), F.array(*starts).alias("starts"),
        F.when(F.arrays_overlap("words", _texts(rare)), blocks).alias("blocks"),
        F.monotonically_increasing_id().alias("row"))
    read = saved(read, "license_words")

    notes = similar_blocks(read.select("row", F.explode("blocks").alias("found")), table).groupBy("row").agg(
        F.collect_set("label").alias("_labels"), F.max("held").alias("_held"))
    at = F.flatten("starts")
    own = F.filter(F.array(*[F.when(F.size(F.col("starts")[i]) > 0, label) for i, label in enumerate(phrases.values())]),
                   lambda label: label.isNotNull())
    none = F.array().cast("array<string>")
    return read.join(notes, "row", "left").select(
        "doc.*", F.col("n_words").cast("long"), F.size(at).cast("long").alias("n_base"),
        F.array_min(at).cast("long").alias("first_word"), F.array_max(at).cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(own)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(own, F.coalesce("_labels", none))), ",").alias("labels"),
        F.when(F.size(at) > 0, 1.0).otherwise(F.coalesce("_held", F.lit(0.0))).alias("score"))
