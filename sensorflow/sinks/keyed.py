"""Tables that a stream keeps up to date by key, divided so that a batch rewrites only what it touches.

A table is a folder with one subfolder per batch, ``version=<batch id>``, which
holds the parts that the batch changed, each whole: ``part=<value>``.  The
current rows of a part are those of its newest version.  A batch that is run
again reads only versions before its own and replaces its own folder, so it
changes nothing.  A version counts once its write has been committed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The folder name of the part that is null.
EMPTY_PART = "__HIVE_DEFAULT_PARTITION__"


def _subfolders(spark: SparkSession, path: str) -> list[str]:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    return [f.getPath().getName() for f in files.listStatus(folder)] if files.exists(folder) else []


def current_parts(spark: SparkSession, path: str, before: int | None = None) -> dict[str, str]:
    """The newest folder of each part, of versions before ``before`` if given."""
    versions = {int(name.split("=")[1]): name for name in _subfolders(spark, path) if name.startswith("version=")}
    newest = {}
    for version in sorted(versions):
        held = _subfolders(spark, f"{path}/{versions[version]}")
        if (before is None or version < before) and "_SUCCESS" in held:
            newest |= {name: f"{path}/{versions[version]}/{name}" for name in held if name.startswith("part=")}
    return newest


def read_keyed(spark: SparkSession, path: str, like: DataFrame, parts: dict[str, str] | None = None) -> DataFrame:
    """The current rows of a table with the columns of ``like``; none if nothing was written yet."""
    folders = current_parts(spark, path) if parts is None else parts
    if not folders:
        return like.limit(0)
    return spark.read.schema(like.schema).parquet(*folders.values())


def keyed_batches(path: str, part: Column, merge: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], DataFrame]:
    """A ``foreachBatch`` function that merges each batch into the table at ``path``.

    ``merge`` reduces stored and new rows together to the rows to keep; they have
    the same columns.  ``part`` must give all rows of one key the same value,
    such as a bucket of the key's hash or a date.  The function returns the
    current rows of the parts that the batch touched.
    """

    def write(batch: DataFrame, epoch_id: int) -> DataFrame:
        spark = batch.sparkSession
        touched = {f"part={EMPTY_PART if r[0] is None else r[0]}" for r in batch.select(part).distinct().collect()}
        known = {name: folder for name, folder in current_parts(spark, path, epoch_id).items() if name in touched}
        merged = merge(read_keyed(spark, path, batch, known).unionByName(batch))
        target = f"{path}/version={epoch_id}"
        merged.withColumn("part", part).write.mode("overwrite").partitionBy("part").parquet(target)
        return read_keyed(spark, path, merged, {name: f"{target}/{name}" for name in touched})

    return write


def bucket_of(key: str, buckets: int) -> Column:
    """One of ``buckets`` parts by the hash of a key."""
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")
