"""An archive of topic records that holds each record once, however often it is fetched."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from sensorflow.schemas import TOPIC_RECORD

POSITION = ["topic", "partition", "offset"]
FOLDERS = ["topic", "record_date"]
ARCHIVED = StructType([*TOPIC_RECORD.fields, StructField("record_date", DateType())])


def with_record_date(records: DataFrame) -> DataFrame:
    """Add ``record_date``, the UTC date of the record time."""
    days = F.floor(F.unix_millis("timestamp") / F.lit(86_400_000)).cast("int")
    return records.withColumn("record_date", F.date_from_unix_date(days))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(ARCHIVED).parquet(path)


def archive_batches(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` sink that adds records the archive at ``path`` lacks.

    Copies of a record have its record time, so only the batch's own topics and
    dates are searched, and only the positions in them are read.  A batch that
    is run again after a stop finds what it wrote and adds the rest.
    """

    def write(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        # Makes the folder when the archive is new.
        spark.createDataFrame([], ARCHIVED).write.mode("append").partitionBy(*FOLDERS).parquet(path)
        new = with_record_date(batch.dropDuplicates(POSITION))
        dates = with_record_date(batch).select(*FOLDERS).distinct()
        known = read_archive(spark, path).join(dates, FOLDERS, "left_semi").select(*POSITION)
        new.join(known, POSITION, "left_anti").hint("rebalance", *map(F.col, FOLDERS)).write.mode("append").partitionBy(
            *FOLDERS).parquet(path)

    return write
