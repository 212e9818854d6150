"""Printing rows with a label, as the jobs' console sinks do."""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def labelled(df: DataFrame, label: str) -> DataFrame:
    """The rows with a constant ``label`` column first."""
    return df.select(F.lit(label).alias("label"), *df.columns)


def _print_partition(rows: Iterator[Row]) -> None:
    for row in rows:
        print(*row, sep=" | ")


def print_rows(df: DataFrame, label: str) -> None:
    """Print every row of a batch with its label, each on the executor that holds it."""
    labelled(df, label).foreachPartition(_print_partition)


def printer(label: str) -> Callable[[DataFrame], None]:
    """A sink that prints every row of what it is given with ``label``."""
    return lambda df: print_rows(df, label)


def console_stream(df: DataFrame, label: str, checkpoint: str, output_mode: str = "append") -> StreamingQuery:
    """Start a streaming query printing each micro-batch with a label."""
    return (
        df.writeStream.outputMode(output_mode).foreachBatch(lambda batch, _: print_rows(batch, label))
        .option("checkpointLocation", checkpoint).start()
    )
