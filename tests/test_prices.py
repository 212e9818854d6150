import brute
from pyspark.sql import functions as F

from sensorflow.operators import prices
from sensorflow.schemas import PRICE_UPDATE


def _updates(spark, rows):
    return spark.createDataFrame(rows, PRICE_UPDATE)


def test_upsert_case(spark, scratch):
    first = [(1, 0, 1, "a", 10), (2, 0, 2, "b", 20)]
    second = [(3, 1, 1, "c", 30), (4, 1, 3, "d", 40)]
    write = prices.upsert_batches(f"{scratch}/table", f"{scratch}/quarantine")
    write(_updates(spark, first), 0)
    write(_updates(spark, second), 1)
    table = prices.price_table(spark, f"{scratch}/table")
    write(_updates(spark, second), 2)
    again = prices.price_table(spark, f"{scratch}/table")
    want = [(1, "c", 30, 3), (2, "b", 20, 2), (3, "d", 40, 4)]
    assert sorted(tuple(r) for r in table.collect()) == want
    assert sorted(tuple(r) for r in again.collect()) == want


def test_foreach_batch_upsert_writer_is_idempotent(spark, sf001, scratch):
    from sensorflow.sources.tables import read_table

    updates = read_table(spark, sf001, "price_updates")
    write = prices.upsert_batches(f"{scratch}/table", f"{scratch}/quarantine")
    batches = sorted(r.batch_id for r in updates.select("batch_id").distinct().collect())
    for i, b in enumerate(batches):
        write(updates.where(F.col("batch_id") == b), i)
    write(updates.where(F.col("batch_id") == batches[-1]), len(batches) - 1)
    final = prices.price_table(spark, f"{scratch}/table")
    assert sorted(tuple(r) for r in final.collect()) == sorted(tuple(r) for r in prices.latest_per_id(updates).collect())
    nulls = spark.read.parquet(f"{scratch}/quarantine").count()
    assert nulls == updates.where(F.col("id").isNull()).count()


def test_change_log_across_small_buckets(spark, odd):
    from sensorflow.sources.tables import read_table

    updates = read_table(spark, odd, "price_updates")
    a = {tuple(r) for r in prices.change_log(updates, rows_per_bucket=20).collect()}
    b = {tuple(r) for r in prices.change_log(updates).collect()}
    assert a == b
