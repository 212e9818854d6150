"""Reading text files as lines, in batch or as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """``file_name, value``: one row per line of the text files at ``path`` (files are split across tasks)."""
    return spark.read.text(path, lineSep="\n").select(F.input_file_name().alias("file_name"), "value")


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """``file_name, line_no, value`` with 1-based line numbers.

    Each file is read whole by one task to number its lines, so use this for
    files of ordinary size; ``read_lines`` splits large files.  A final line
    feed does not start another line.
    """
    whole = spark.read.text(path, wholetext=True).select(F.input_file_name().alias("file_name"), "value")
    lines = F.split(F.regexp_replace("value", r"\n\z", ""), "\n", -1)
    return whole.select("file_name", F.posexplode(lines).alias("line_no", "value")).select(
        "file_name", (F.col("line_no") + 1).cast("long").alias("line_no"), "value"
    )


def line_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """``file_name, value``: lines of the text files arriving in ``folder``, as a stream."""
    reader = spark.readStream.format("text").option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder).select(F.input_file_name().alias("file_name"), "value")
