"""Streams that keep their own state per key, where built-in aggregations can't express the result.

Rows are counted per key before the shuffle, so a key holding a third of all
rows reaches its state as a few rows per task.

Spark starts a stateful processor in a Python process of its own beside the
driver, which gets no files added to the session (``addPyFile``).  The processors'
classes are therefore local to functions: such classes are sent whole, others by
the name of a module that this process may not find.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from sensorflow.functions.numeric import instant_from_millis
from sensorflow.operators import landing
from sensorflow.operators.text import tokens


def _counted(key: str) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Sum the column ``n`` per ``key`` within each batch of rows that a task reads."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield frame.groupby(key, as_index=False, sort=False)["n"].sum()

    return count


def running_totals() -> StatefulProcessor:
    """The processor of ``token_totals_stream``."""

    class RunningTotals(StatefulProcessor):
        """Keeps one total per word; for each counted row emits the total before it and its count."""

        def init(self, handle: StatefulProcessorHandle) -> None:
            self._total = handle.getValueState("total", "total long")

        def handleInputRows(self, key: Any, rows: Iterator[pd.DataFrame], timerValues: Any) -> Iterator[pd.DataFrame]:
            counts = pd.concat(rows)["n"]
            before = self._total.get()[0] if self._total.exists() else 0
            self._total.update((before + int(counts.sum()),))
            yield pd.DataFrame({"word": [key[0]], "before": [before], "n": [int(counts.sum())]})

        def close(self) -> None:
            pass

    return RunningTotals()


def token_totals_stream(lines: DataFrame, line_col: str = "value") -> DataFrame:
    """``word, cnt``: one row for every token read, with the running total of that token: 1, 2, 3, ...

    The totals go on over batches and restarts.  Tokens read by different tasks
    at the same time are numbered in any order.
    """
    counted = tokens(lines, line_col).select("word", F.lit(1).cast("long").alias("n")).mapInPandas(
        _counted("word"), "word string, n long")
    totals = counted.groupBy("word").transformWithStateInPandas(
        running_totals(), "word string, before long, n long", "update", "none")
    return totals.select("word", F.explode(F.sequence(F.col("before") + 1, F.col("before") + F.col("n"))).alias("cnt"))


def arrival_windows(size_ms: int) -> StatefulProcessor:
    """The processor of ``node_count_timer_stream``."""

    class ArrivalWindows(StatefulProcessor):
        """Counts per key and window of processing time; a timer closes each window, also on an idle input."""

        def init(self, handle: StatefulProcessorHandle) -> None:
            self._handle = handle
            self._open = handle.getMapState("open", "window_start long", "n long")

        def handleInputRows(self, key: Any, rows: Iterator[pd.DataFrame], timerValues: Any) -> Iterator[pd.DataFrame]:
            now = timerValues.getCurrentProcessingTimeInMs()
            start = now - now % size_ms
            before = self._open.getValue((start,))[0] if self._open.containsKey((start,)) else 0
            self._open.updateValue((start,), (before + int(pd.concat(rows)["n"].sum()),))
            self._handle.registerTimer(start + size_ms)
            return iter([])

        def handleExpiredTimer(self, key: Any, timerValues: Any, expiredTimerInfo: Any) -> Iterator[pd.DataFrame]:
            start = expiredTimerInfo.getExpiryTimeInMs() - size_ms
            if self._open.containsKey((start,)):
                count = self._open.getValue((start,))[0]
                self._open.removeKey((start,))
                yield pd.DataFrame({"ts": [key[0]], "start_ms": [start], "nodenum": [count]})

        def close(self) -> None:
            pass

    return ArrivalWindows()


def node_count_timer_stream(records: DataFrame, window_seconds: int = 10) -> DataFrame:
    """``ts, window_start, nodenum, groupnum``: non-null nodes per payload ts and window of processing time.

    Each window comes out once, when the clock has passed its end.
    """
    events = landing.node_events(records).select("ts", F.when(F.col("node").isNotNull(), 1).otherwise(0).cast("long").alias("n"))
    counts = events.mapInPandas(_counted("ts"), "ts long, n long").groupBy("ts").transformWithStateInPandas(
        arrival_windows(window_seconds * 1000), "ts long, start_ms long, nodenum long", "append", "processingTime")
    return counts.select("ts", instant_from_millis(F.col("start_ms")).alias("window_start"), "nodenum",
                         F.col("nodenum").alias("groupnum"))
