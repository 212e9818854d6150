"""Helpers that keep tasks small, also when one key holds a large share of rows.

A window over a whole key (``partitionBy(key).orderBy(...)``) sends every row
of that key to one task.  These helpers split each key's order into buckets
of bounded size, work inside each bucket, and carry the state across bucket
boundaries through a small per-bucket summary (one row per non-empty bucket).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


PARTS_PER_SPLIT = 16  # partitions to deal the rows of one input split into
UNSORTED_PARTS = 200  # up to so many partitions Spark writes a shuffle without sorting it in memory


def dealt(df: DataFrame, *keys: str) -> DataFrame:
    """The rows with those of equal ``keys`` in one partition, in more partitions than the input has splits.

    Where nearly every key is new, counting inside the splits first saves no
    shuffle, but holds each whole split in memory.  Rows dealt before they are
    grouped by ``keys`` and more columns need no other shuffle.
    """
    splits = max(1, df.rdd.getNumPartitions())
    return df.repartition(max(splits, min(PARTS_PER_SPLIT * splits, UNSORTED_PARTS)), *keys)


def _null_safe_join(left: DataFrame, right: DataFrame, cols: list[str], how: str = "inner") -> DataFrame:
    r = right.select(*[F.col(c).alias(f"_r_{c}") for c in cols], *[c for c in right.columns if c not in cols])
    cond = [left[c].eqNullSafe(r[f"_r_{c}"]) for c in cols]
    return left.join(r, cond, how).drop(*[f"_r_{c}" for c in cols])


def previous_row(
    df: DataFrame,
    keys: list[str],
    order_col: str,
    bucket: Column,
    carry: list[str],
    prefix: str = "prev_",
) -> DataFrame:
    """Add the previous row's ``order_col`` and ``carry`` columns within each key.

    Rows are ordered by ``order_col`` (ties are not allowed) and ``bucket``
    must be non-decreasing in that order, e.g. ``order_col div 65536``.  Keys
    may be null; null keys form their own group.  The first row of each key
    gets nulls.
    """
    fields = [order_col] + carry
    row = F.struct(*[F.col(c) for c in fields])
    framed = df.withColumn("_bucket", bucket)
    local = framed.withColumn(
        "_prev", F.lag(row).over(Window.partitionBy(*keys, "_bucket").orderBy(order_col))
    )
    # Summarised from the windowed rows, which are already partitioned by (keys, bucket):
    # the input is read and shuffled once and the shuffle is reused by the join below.
    tails = local.groupBy(*keys, "_bucket").agg(F.max_by(row, F.col(order_col)).alias("_tail"))
    carried = tails.withColumn(
        "_bprev", F.lag("_tail").over(Window.partitionBy(*keys).orderBy("_bucket"))
    ).drop("_tail")
    joined = _null_safe_join(local, carried, keys + ["_bucket"])
    prev = F.coalesce(F.col("_prev"), F.col("_bprev"))
    out = joined
    for c in fields:
        out = out.withColumn(prefix + c, prev[c])
    return out.drop("_prev", "_bprev", "_bucket")


def global_index(df: DataFrame, order_cols: list[str], bucket: Column) -> DataFrame:
    """Add ``index``, the 0-based position of each row in ``order_cols`` order.

    ``bucket`` must be non-decreasing in that order.  Rows are numbered inside
    each bucket, and each bucket's first index is the running total of the row
    counts of the buckets before it, computed over one row per bucket.  Rows
    tied on all ``order_cols`` get distinct indexes in arbitrary order.
    """
    framed = df.withColumn("_bucket", bucket)
    local = framed.withColumn(
        "_n", F.row_number().over(Window.partitionBy("_bucket").orderBy(*order_cols)) - 1
    )
    sizes = local.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    bases = sizes.withColumn(
        "_base",
        F.coalesce(
            F.sum("_size").over(
                Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).drop("_size")
    return (
        local.join(bases, "_bucket")
        .withColumn("index", (F.col("_base") + F.col("_n")).cast("long"))
        .drop("_bucket", "_n", "_base")
    )


def running_count(
    df: DataFrame, key: str, order_cols: list[str], chunk_cols: list[str], name: str = "total"
) -> DataFrame:
    """Add the 1-based running number of each row within its ``key``, in ``order_cols`` order.

    ``chunk_cols`` must be a prefix-compatible coarsening of ``order_cols``
    (e.g. file name and a block of line numbers); rows are numbered inside
    each ``(key, chunk)`` and shifted by the counts of the key's earlier
    chunks, so a very frequent key is spread over many tasks.
    """
    local = df.withColumn(
        "_n", F.row_number().over(Window.partitionBy(key, *chunk_cols).orderBy(*order_cols))
    )
    sizes = local.groupBy(key, *chunk_cols).agg(F.count(F.lit(1)).alias("_size"))
    bases = sizes.withColumn(
        "_base",
        F.coalesce(
            F.sum("_size").over(
                Window.partitionBy(key).orderBy(*chunk_cols).rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).drop("_size")
    return (
        _null_safe_join(local, bases, [key] + chunk_cols)
        .withColumn(name, (F.col("_base") + F.col("_n")).cast("long"))
        .drop("_n", "_base")
    )
