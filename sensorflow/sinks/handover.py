"""Handing a job's rows to its sink and to its caller, computed once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from sensorflow.session import run_folder

Sink = Callable[[DataFrame], None]


def hand_over(rows: DataFrame, job_name: str, sink: Sink | None) -> DataFrame:
    """Store ``rows`` in a new folder under the session's checkpoint root, give them to ``sink`` and return them.

    Sink and caller read the stored rows, so both see the same ones and a sink
    that fails can be given them again.  Without a sink the stored table is all.
    """
    folder = run_folder(rows.sparkSession, job_name)
    rows.write.parquet(folder)
    stored = rows.sparkSession.read.schema(rows.schema).parquet(folder)
    if sink is not None:
        sink(stored)
    return stored
