"""Find near-equal embedding vectors of the same label by hashing random projections.

Unit vectors whose cosine is high lie close together, so a projection on a random direction, cut into
steps of fixed width, mostly puts them in the same step.  Each table combines several projections into
one key; vectors that share a key in any table are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.llm.pairs import by_document, linked_items, steps_of_items
from sensorflow.llm.storage import saved

PAIRS_AT_ONCE = 1 << 14


def _units(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length 1 in double precision; scaled first, so that no square overflows or vanishes."""
    vectors = vectors.astype(np.float64)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _keys(tables: int, projections: int, width: float, seed: int) -> Column:
    @F.pandas_udf("array<long>")
    def keys(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        planes: dict[int, tuple] = {}
        for vectors in batches:
            out = pd.Series([None] * len(vectors), dtype=object)
            for size, same in vectors.groupby(vectors.map(len)):
                if size not in planes:
                    rng = np.random.default_rng([seed, size])
                    planes[size] = (
                        rng.standard_normal((size, tables * projections)), rng.uniform(0, width, tables * projections),
                        rng.integers(0, 2**63, projections, dtype=np.int64) | 1,
                    )
                directions, shifts, mix = planes[size]
                steps = np.floor((_units(np.stack(same)) @ directions + shifts) / width).astype(np.int64)
                hashed = (steps.reshape(len(same), tables, projections) * mix).sum(axis=2)
                out.loc[vectors.index.get_indexer(same.index)] = pd.Series(list(hashed), index=vectors.index.get_indexer(same.index))
            yield out

    return keys


def near_equal_vectors(
    vectors: DataFrame, cosine: float = 0.93, tables: int = 32, projections: int = 8, width: float = 1.5, seed: int = 1
) -> DataFrame:
    """Links between the vectors of ``vec_id, embedding, label``: ``vec_id, n_links, component_id``.

    Vectors are linked if their labels are equal and their cosine is at least ``cosine``; a pair at exactly
    0.93 is found with a chance of over 99% at these settings, closer ones nearly always.  ``component_id``
    is the smallest vec_id that links lead to.  A null label, and a vector that is null, empty, zero or has
    null or non-finite components, links with nothing, and neither do vectors of different lengths.  Rows
    with a null vec_id are left out, and vec_id must not repeat with different vectors.
    """
    rows = vectors.filter("vec_id is not null").select(F.col("vec_id").cast("long").alias("doc"), "embedding", "label")
    limit = F.lit(float("inf"))
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == limit))
    usable = F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    usable = F.coalesce(usable, F.lit(False))
    unlike = rows.filter(~usable).select("doc", F.lit(0).cast("long").alias("links"), F.col("doc").alias("component"))
    same = rows.filter(usable).groupBy("label", "embedding").agg(
        F.min("doc").alias("item"), F.count("*").alias("copies")
    )
    same = saved(same, "distinct_vectors")
    keys = F.transform(_keys(tables, projections, width, seed)("embedding"), lambda k: F.xxhash64(k, "label", F.size("embedding")))
    members = steps_of_items(saved(same.select("item", "copies", keys.alias("keys")), "vector_keys"))
    members = members.join(same.select("item", F.col("embedding").alias("values")), "item")

    def alike(values: np.ndarray, offsets: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        size = offsets[1] - offsets[0]
        units = _units(values[offsets[0] : offsets[-1]].reshape(-1, size))
        found = np.empty(len(left), bool)
        for i in range(0, len(left), PAIRS_AT_ONCE):
            part = slice(i, i + PAIRS_AT_ONCE)
            found[part] = np.einsum("ij,ij->i", units[left[part]], units[right[part]]) >= cosine
        return found

    copies = rows.filter(usable).join(same, ["label", "embedding"]).select("doc", "item", "copies")
    found = by_document(copies, linked_items(members, alike)).unionByName(unlike)
    return found.select(F.col("doc").alias("vec_id"), F.col("links").alias("n_links"), F.col("component").alias("component_id"))
