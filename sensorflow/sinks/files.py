"""Writing job results to Parquet tables partitioned by date, so reruns replace instead of duplicate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from sensorflow.functions.numeric import utc_day
from sensorflow.operators.landing import READING_COLUMNS, REJECTED_COLUMNS


def write_by_date(df: DataFrame, path: str, date: Column, column: str = "event_date") -> None:
    """Write ``df`` partitioned by ``column`` (= ``date``), replacing only the dates present in ``df``.

    Dynamic partition overwrite makes a rerun of some dates idempotent and
    leaves the other dates untouched.  Rows are clustered by date first so
    each task writes few files; a date with much data is split over several tasks.
    """
    (
        df.withColumn(column, date)
        .hint("rebalance", F.col(column))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(column)
        .parquet(path)
    )


def write_landing(classified: DataFrame, folder: str) -> None:
    """Land decoded readings in one write, divided by outcome and date.

    Valid rows go to ``outcome=valid`` by event date, rejected ones with raw
    bytes and reason to ``outcome=rejected`` by record date.  A rerun replaces
    the dates it holds.
    """
    kept = F.col("reason").isNull()
    only_kept = [F.when(kept, F.col(c)).alias(c) for c in READING_COLUMNS if c not in REJECTED_COLUMNS]
    only_rejected = [F.when(~kept, F.col(c)).alias(c) for c in REJECTED_COLUMNS if c not in READING_COLUMNS]
    shared = [c for c in READING_COLUMNS if c in REJECTED_COLUMNS]
    rows = classified.select(
        *shared, *only_kept, *only_rejected, F.when(kept, "valid").otherwise("rejected").alias("outcome"),
        F.when(kept, utc_day(F.col("ts"))).otherwise(utc_day(F.unix_millis("timestamp"))).alias("day"))
    (
        rows.hint("rebalance", F.col("outcome"), F.col("day")).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic").partitionBy("outcome", "day").parquet(folder)
    )


def read_landed(spark: SparkSession, folder: str, outcome: str, schema: StructType) -> DataFrame:
    """The ``valid`` or the ``rejected`` rows that ``write_landing`` wrote, with the columns of ``schema``."""
    parts = StructType([*schema.fields, StructField("outcome", StringType()), StructField("day", DateType())])
    return spark.read.schema(parts).parquet(folder).where(F.col("outcome") == outcome).select(*schema.names)
