"""The keyed price table: upserts where the latest change wins, and the change log."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.operators.ordering import previous_row
from sensorflow.schemas import PRICE_UPDATE
from sensorflow.sinks.keyed import bucket_of, keyed_batches, read_keyed

STORED = ["id", "num", "price", "seq"]


def latest_per_id(updates: DataFrame) -> DataFrame:
    """``id, num, price, seq``: the highest-seq row of each non-null id.

    Taking the maximum by seq is associative, commutative and idempotent, so
    the result does not depend on batch order and a replayed batch changes
    nothing.  It is a plain aggregation, combined map-side before the shuffle.
    """
    return (
        updates.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.max_by(F.struct("num", "price", "seq"), F.col("seq")).alias("_r"))
        .select("id", "_r.num", "_r.price", "_r.seq")
    )


def rejected_updates(updates: DataFrame) -> DataFrame:
    """Rows that cannot be applied (null id), for quarantine."""
    return updates.where(F.col("id").isNull()).withColumn("reason", F.lit("null id"))


def change_log(updates: DataFrame, rows_per_bucket: int = 250_000) -> DataFrame:
    """``id, seq, num, price, prev_price, changed`` for every change of every id in seq order.

    Replays (rows with the same seq) and rows with a null id are removed.
    ``changed`` is true when num or price differ from the id's previous row
    (null-safe), and for its first row.  The previous row is found per bucket
    of the seq range, each about ``rows_per_bucket`` changes wide, so an id with
    a large share of the changes is still spread over many tasks.
    """
    distinct = updates.where(F.col("id").isNotNull()).dropDuplicates(["seq"])
    rows, first_seq, last_seq = updates.agg(F.count("seq"), F.min("seq"), F.max("seq")).first()
    width = max(1, (last_seq - first_seq + 1) * rows_per_bucket // rows) if rows else 1
    bucket = F.floor((F.col("seq") - F.lit(first_seq)) / F.lit(width))
    with_prev = previous_row(distinct, ["id"], "seq", bucket, carry=["num", "price"])
    first = F.col("prev_seq").isNull()
    same = F.col("num").eqNullSafe(F.col("prev_num")) & F.col("price").eqNullSafe(F.col("prev_price"))
    return with_prev.select(
        "id", "seq", "num", "price", "prev_price", (first | ~same).alias("changed")
    )


def upsert_batches(table_path: str, quarantine_path: str, buckets: int = 16) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function merging each delivered batch into the keyed price table at ``table_path``.

    The latest change of each id wins, whatever the order of the batches.  Rows
    with a null id go to ``quarantine_path``.
    """
    merge = keyed_batches(table_path, bucket_of("id", buckets), latest_per_id)

    def write(batch: DataFrame, epoch_id: int) -> None:
        rejected_updates(batch).write.mode("overwrite").parquet(f"{quarantine_path}/batch_id={epoch_id}")
        merge(batch.where(F.col("id").isNotNull()).select(*STORED), epoch_id)

    return write


def price_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The stored rows ``id, num, price, seq`` of the price table."""
    return read_keyed(spark, table_path, spark.createDataFrame([], PRICE_UPDATE).select(*STORED))
