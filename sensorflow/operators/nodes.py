"""Node event counts per payload ts."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.operators.ordering import global_index, previous_row

CYCLES_PER_BUCKET = 1 << 16
DAY_MS = 86_400_000


def node_window_counts(events: DataFrame, time_col: str = "pt", size: str = "10 seconds") -> DataFrame:
    """``ts, window_start, nodenum, groupnum`` per payload ts and tumbling window of ``time_col``.

    ``nodenum`` counts rows whose node is not null (empty or padded names
    count); ``groupnum`` repeats it, as the sink table expects.
    """
    return (
        events.groupBy("ts", F.window(time_col, size).start.alias("window_start"))
        .agg(F.count("node").alias("nodenum"))
        .withColumn("groupnum", F.col("nodenum"))
    )


def node_distinct_counts(events: DataFrame) -> DataFrame:
    """``ts, nodenum, distinct_nodes``: non-null count and exact distinct node strings per ts."""
    return events.groupBy("ts").agg(
        F.count("node").alias("nodenum"), F.count_distinct("node").alias("distinct_nodes")
    )


def node_name(node: Column) -> Column:
    """A node's name as its reports spell it in different ways: composed characters, no outer spaces, a-z for A-Z."""

    @F.pandas_udf("string")
    def composed(names: pd.Series) -> pd.Series:
        return names.map(lambda name: unicodedata.normalize("NFC", name), na_action="ignore")

    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.trim(composed(node)), upper, upper.lower())


def reporting_gaps(events: DataFrame) -> DataFrame:
    """``node, ts, reported_cycles``: cycles in which a node that reports in more than half of them is missing.

    A cycle is a distinct ``ts``.  Cycles are numbered, and what lies between
    two neighbouring reports of a node is missing, so nodes are never paired
    with all cycles.
    """
    reports = events.select("ts", "node").distinct()
    cycles = global_index(reports.select("ts").distinct(), ["ts"], F.floor(F.col("ts") / F.lit(DAY_MS)))
    total = cycles.select(F.count(F.lit(1))).scalar()
    named = reports.withColumn("node", node_name(F.col("node"))).where("node != ''").distinct().join(cycles, "ts")
    usual = named.groupBy("node").agg(F.count(F.lit(1)).alias("reported_cycles")).where(
        F.col("reported_cycles") * 2 > total)
    # A report after the last cycle closes the gap at the end.
    ends = usual.select("node", total.alias("index"))
    seen = named.join(usual, "node", "left_semi").select("node", "index").unionByName(ends)
    bucket = F.floor(F.col("index") / F.lit(CYCLES_PER_BUCKET))
    begin = F.coalesce(F.col("prev_index"), F.lit(-1)) + 1
    missing = previous_row(seen, ["node"], "index", bucket, carry=[]).where(begin < F.col("index")).select(
        "node", F.explode(F.sequence(begin, F.col("index") - 1)).alias("index"))
    return missing.join(cycles, "index").join(usual, "node").select("node", "ts", "reported_cycles")
