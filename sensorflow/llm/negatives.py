"""Hard negatives for contrastive training: rows of other labels that score nearly as high as true matches.

Scores are exact inner products of integer vectors.  Several candidates are
packed into one number: their components are shifted to be non-negative and put
side by side, each in a field wide enough for a whole score, so that one
multiplication per component of the anchor serves all of them.  The packed
numbers and all sums stay below 2**53, where floating-point products are exact;
vectors too large for that are packed into integers of any width.

Anchors and candidates are dealt into groups, and each pair of groups is a task
of bounded size.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorflow.llm.storage import saved

GROUP_ROWS = 8192
SCORES_AT_ONCE = 1 << 21
EXACT_BITS = 53
WIDE_FIELDS = 16


def packed_scores(anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Inner products of every anchor row with every candidate row, both of whole numbers, exactly."""
    dims, n = anchors.shape[1], len(candidates)
    low_a, low_c = int(anchors.min(initial=0)), int(candidates.min(initial=0))
    high_a, high_c = int(anchors.max(initial=0)), int(candidates.max(initial=0))
    width = max(1, (dims * (high_a - low_a) * (high_c - low_c)).bit_length())
    fields, kind = EXACT_BITS // width, np.float64
    if fields == 0:
        fields, kind = WIDE_FIELDS, object
    whole = np.int64 if kind is np.float64 else object
    fields = min(fields, n)
    per_field = -(-n // fields)
    shifted = np.zeros((fields * per_field, dims), dtype=whole)
    shifted[:n] = candidates.astype(whole) - low_c
    packed = sum(shifted[k * per_field:(k + 1) * per_field] * (1 << (width * k)) for k in range(fields))
    sums = ((anchors.astype(whole) - low_a).astype(kind) @ packed.astype(kind).T).astype(whole)
    scores = np.hstack([(sums >> (width * k)) & ((1 << width) - 1) for k in range(fields)])[:, :n]
    # Take the shifts out again: (a - la)(c - lc) = ac - lc a - la c + la lc.
    return (scores + low_c * anchors.astype(whole).sum(axis=1)[:, None] + low_a * candidates.astype(whole).sum(axis=1)
            - dims * low_a * low_c).astype(np.int64)


def highest(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``k`` highest allowed scores of each row; of equal ones the first columns."""
    lowest = np.iinfo(np.int64).min
    masked = np.where(allowed, scores, lowest)
    if masked.shape[1] > k:
        allowed = allowed & (masked >= np.partition(masked, -k, axis=1)[:, -k][:, None])
    row, column = np.nonzero(allowed)
    order = np.lexsort((column, -masked[row, column], row))
    row, column = row[order], column[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    return row[place < k], column[place < k]


def _matrix(vectors: pd.Series, dims: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    rows = np.zeros((len(vectors), dims), dtype=np.int64)
    for i, vector in enumerate(vectors):
        rows[i, :len(vector)] = vector
    return rows


def _best_of_group(wanted: int, allow: Callable) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """The function that finds, for each row of an anchor group, its ``wanted`` best allowed rows of a candidate group."""

    def find(anchors: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(anchors) and len(candidates):
            candidates = candidates.sort_values("vec_id", ignore_index=True)
            dims = max(max(map(len, anchors["vector"])), max(map(len, candidates["vector"])))
            vectors = _matrix(candidates["vector"], dims)
            step = max(1, SCORES_AT_ONCE // len(candidates))
            for start in range(0, len(anchors), step):
                part = anchors.iloc[start:start + step]
                scores = packed_scores(_matrix(part["vector"], dims), vectors)
                row, column = highest(scores, allow(part, candidates, scores), wanted)
                found.append(pd.DataFrame({
                    "anchor_id": part["vec_id"].to_numpy()[row], "positive_id": part["positive_id"].to_numpy()[row],
                    "positive_score": part["positive_score"].to_numpy()[row],
                    "found_id": candidates["vec_id"].to_numpy()[column], "score": scores[row, column]}))
        return pd.concat(found) if found else pd.DataFrame(
            {name: np.array([], dtype=np.int64) for name in ("anchor_id", "positive_id", "positive_score", "found_id", "score")})

    return find


def _same_label(anchors: pd.DataFrame, candidates: pd.DataFrame, scores: np.ndarray) -> np.ndarray:
    same = anchors["label"].to_numpy()[:, None] == candidates["label"].to_numpy()
    return same & (anchors["vec_id"].to_numpy()[:, None] != candidates["vec_id"].to_numpy())


def _close_below(least: int, most: int) -> Callable:
    """Rows of other labels that score between ``least`` and ``most`` percent of the positive."""

    def allow(anchors: pd.DataFrame, candidates: pd.DataFrame, scores: np.ndarray) -> np.ndarray:
        positive = anchors["positive_score"].to_numpy()[:, None]
        # Whole bounds for the score: rounding up below and down above.
        in_range = (scores >= -(-least * positive // 100)) & (scores <= most * positive // 100)
        return in_range & (anchors["label"].to_numpy()[:, None] != candidates["label"].to_numpy())

    return allow


def _best(anchors: DataFrame, rows: DataFrame, wanted: int, allow: Callable, group_rows: int) -> DataFrame:
    """The ``wanted`` best allowed rows for each row of ``anchors``, with their ``rank`` from 1."""
    groups = [max(1, -(-df.count() // group_rows)) for df in (anchors, rows)]

    def dealt(df: DataFrame, own: str, own_groups: int, other: str, other_groups: int) -> DataFrame:
        # New names for all columns, as both sides come from the same table.
        return df.select(*[F.col(c).alias(c) for c in df.columns],
                         F.pmod(F.xxhash64("vec_id"), F.lit(own_groups)).cast("int").alias(own),
                         F.explode(F.sequence(F.lit(0), F.lit(other_groups - 1))).alias(other))

    left = dealt(anchors, "_a", groups[0], "_c", groups[1]).groupBy("_a", "_c")
    right = dealt(rows, "_c", groups[1], "_a", groups[0]).groupBy("_a", "_c")
    found = left.cogroup(right).applyInPandas(
        _best_of_group(wanted, allow),
        "anchor_id long, positive_id long, positive_score long, found_id long, score long")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= wanted)


def whole_vectors(rows: DataFrame, vector: str, scale: int) -> DataFrame:
    """``vec_id, label, vector`` of the rows that take part, components rounded down to whole ``1 / scale``."""
    component = F.col(vector)
    finite = F.forall(component, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    usable = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & component.isNotNull() & finite)
    scaled = F.transform(component, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    one = usable.groupBy("vec_id").agg(F.min(F.struct("label", scaled.alias("vector"))).alias("_row"))
    return one.select("vec_id", F.col("_row.label").cast("long").alias("label"), "_row.vector")


def hard_negatives(rows: DataFrame, is_anchor: Column, vector: str = "embedding", scale: int = 256, positives: int = 5,
                   negatives: int = 10, least: int = 30, most: int = 90, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Hard negatives for each anchor and each of its positives.

    ``rows`` has ``vec_id``, an integer ``label`` and ``vector``.  A score is the
    inner product of two vectors in whole ``1 / scale`` parts, which must fit a
    BIGINT; a higher one comes first, of equals the smaller ``vec_id``.  An
    anchor's positives are its first ``positives`` other rows of the same label,
    their negatives the first ``negatives`` rows of other labels that score
    ``least`` to ``most`` percent of the positive.  Returns ``anchor_id,
    positive_id, rank, negative_id, positive_score, negative_score``.

    Rows without an id, label or vector, or with a component that is null or not
    finite, take no part.  Of rows with equal ``vec_id`` the least counts.
    Shorter vectors count as ending in zeros.
    """
    usable = saved(whole_vectors(rows, vector, scale), "whole_vectors")
    anchors = usable.where(is_anchor).withColumns({
        "positive_id": F.lit(0).cast("long"), "positive_score": F.lit(0).cast("long")})
    matches = _best(anchors, usable, positives, _same_label, group_rows).select(
        F.col("anchor_id").alias("vec_id"), F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score"))
    pairs = saved(matches.join(usable, "vec_id"), "positive_pairs")
    found = _best(pairs, usable, negatives, _close_below(least, most), group_rows)
    return found.select("anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score",
                        F.col("score").alias("negative_score"))
