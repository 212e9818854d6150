"""Join texts whose sets of word runs overlap, through a forest of sorted min-hash prefixes.

Each tree of the forest orders the texts by its own sequence of min-hashes; texts that agree on a prefix
of it are candidates.  The prefix is as long as possible, and shortened until a pair at the wanted
similarity is found in some tree with the wanted probability.  Candidates are compared exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.llm.contamination import words
from sensorflow.llm.pairs import by_document, linked_items, steps_of_items
from sensorflow.llm.shingles import mixed, shingles
from sensorflow.llm.storage import saved

HASHED_AT_ONCE = 1 << 12
COLUMNS_AT_ONCE = 1 << 13


def prefix_length(similarity: float, recall: float, trees: int, longest: int) -> int:
    """The longest prefix with which a pair of this similarity meets in some tree often enough."""
    for length in range(longest, 1, -1):
        if 1 - (1 - similarity**length) ** trees >= recall:
            return length
    return 1


def _signature(hashes: np.ndarray, factors: np.ndarray) -> np.ndarray:
    least = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(hashes), HASHED_AT_ONCE):
        part = hashes[i : i + HASHED_AT_ONCE, None] * factors
        np.minimum(least, (part ^ (part >> np.uint64(32))).min(axis=0), out=least)
    return least


def _sketches(size: int, trees: int, prefix: int, seed: int) -> Column:
    """From a text to ``digest``, equal for equal words, and a key per tree; null without words."""

    @F.pandas_udf("digest binary, keys array<long>")
    def sketch(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        factors = np.random.default_rng(seed).integers(0, 2**63, trees * prefix, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        order = factors[:prefix]
        for texts in batches:
            rows = []
            for text in texts:
                hashes = np.unique(shingles(text, size))
                if not len(hashes):
                    rows.append((None, None))
                    continue
                signature = _signature(hashes, factors).reshape(trees, prefix)
                keys = mixed((mixed(signature) * order).sum(axis=1, dtype=np.uint64))
                rows.append((hashlib.blake2b(b" ".join(words(text)), digest_size=16).digest(), keys.view(np.int64)))
            yield pd.DataFrame(rows, columns=["digest", "keys"])

    return sketch.asNondeterministic()


def _shingle_sets(size: int) -> Column:
    @F.pandas_udf("array<long>")
    def sets(texts: pd.Series) -> pd.Series:
        return pd.Series([np.unique(shingles(t, size)).view(np.int64) for t in texts], dtype=object)

    return sets.asNondeterministic()


def _alike(similarity: float):
    def alike(values: np.ndarray, offsets: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        sizes = np.diff(offsets)
        # Sets whose sizes differ too much can't be alike.
        near = np.flatnonzero(np.minimum(sizes[left], sizes[right]) >= similarity * np.maximum(sizes[left], sizes[right]))
        found = np.zeros(len(left), bool)
        left, right = left[near], right[near]
        if len(near) <= 4 * len(sizes):
            sets = [values[a:b] for a, b in zip(offsets, offsets[1:])]
            common = np.array([len(np.intersect1d(sets[a], sets[b], assume_unique=True)) for a, b in zip(left, right)])
        else:
            common = _overlaps(values[offsets[0] : offsets[-1]], np.repeat(np.arange(len(sizes)), sizes), len(sizes))[left, right]
        found[near] = common >= similarity * (sizes[left] + sizes[right] - common) if len(near) else False
        return found

    return alike


def _overlaps(values: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """Common values of every two of ``n`` sets, by products of presence matrices over a part of the values."""
    _, column, count = np.unique(values, return_inverse=True, return_counts=True)
    shared = count > 1
    column, owner = (np.cumsum(shared) - 1)[column[shared[column]]], owner[shared[column]]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    common = np.zeros((n, n), np.float32)
    for begin in range(0, int(shared.sum()), COLUMNS_AT_ONCE):
        part = slice(*np.searchsorted(column, (begin, begin + COLUMNS_AT_ONCE)))
        presence = np.zeros((n, COLUMNS_AT_ONCE), np.float32)
        presence[owner[part], column[part] - begin] = 1
        common += presence @ presence.T
    return common


def similar_texts(
    docs: DataFrame, similarity: float = 0.8, size: int = 5, recall: float = 0.995, trees: int = 16,
    longest_prefix: int = 8, seed: int = 1,
) -> DataFrame:
    """Join ``doc_id, text`` with itself on similarity: ``doc_id, n_links, class_id``, one row per document.

    Two texts are linked if their sets of runs of ``size`` words have at least ``similarity`` of their union
    in common; a text of fewer words is one run.  ``n_links`` counts the other documents linked directly,
    copies included, and ``class_id`` is the smallest doc_id that links lead to.  Null texts and texts
    without words link with nothing.  Rows with a null doc_id are left out; rows that repeat one count
    once.  Other columns are ignored.
    """
    prefix = prefix_length(similarity, recall, trees, longest_prefix)
    rows = docs.filter("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc"), "text")
    sketched = rows.select("doc", _sketches(size, trees, prefix, seed)("text").alias("s")).select("doc", "s.*")
    sketched = saved(sketched, "text_sketches")
    worded = sketched.filter("digest is not null").dropDuplicates(["doc"])
    groups = saved(worded.groupBy("digest").agg(
        F.min(F.struct("doc", "keys")).alias("first"), F.count("*").alias("copies")
    ).select("digest", F.col("first.doc").alias("item"), "first.keys", "copies"), "distinct_texts")
    members = saved(steps_of_items(groups.select("item", "copies", "keys")), "text_candidates")
    texts = rows.withColumnRenamed("doc", "item").join(members, "item").dropDuplicates(["item"])
    members = texts.withColumn("values", _shingle_sets(size)("text")).drop("text")
    linked = linked_items(members, _alike(similarity))
    copies = worded.select("doc", "digest").join(groups.select("digest", "item", "copies"), "digest").drop("digest")
    wordless = sketched.select("doc").distinct().join(worded.select("doc"), "doc", "left_anti").select(
        "doc", F.lit(0).cast("long").alias("links"), F.col("doc").alias("component")
    )
    return by_document(copies, linked).unionByName(wordless).select(
        F.col("doc").alias("doc_id"), F.col("links").alias("n_links"), F.col("component").alias("class_id")
    )


def one_of_each(docs: DataFrame, **settings) -> DataFrame:
    """``docs`` with one document of each class of similar texts, the one with the smallest doc_id.

    Of rows that repeat a doc_id one stays; rows without a doc_id all stay.
    """
    extra = similar_texts(docs, **settings).filter("doc_id != class_id").select("doc_id")
    kept = docs.join(extra, "doc_id", "left_anti").select(*docs.columns)
    return kept.filter("doc_id is not null").dropDuplicates(["doc_id"]).unionByName(kept.filter("doc_id is null"))
