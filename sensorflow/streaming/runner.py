"""Starting streaming queries over files or topics and collecting what they emitted."""

from __future__ import annotations

import logging
import threading
from collections import Counter, defaultdict
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery, StreamingQueryListener
from pyspark.sql.streaming.listener import QueryProgressEvent, QueryStartedEvent, QueryTerminatedEvent
from pyspark.sql.types import StructType

from sensorflow.session import ROCKSDB, STATE_STORE
from sensorflow.sources.tables import table_path

log = logging.getLogger(__name__)


def file_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    file_glob: str | None = None,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of the rows of the files in ``folder`` (only names matching ``file_glob``).

    Files are picked up once each, oldest first; the query's checkpoint
    remembers which were read, so a restart reads only new files.
    """
    reader = spark.readStream.schema(schema).format(fmt)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, asked of the file system that holds it."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(target).isDirectory()


def table_stream(spark: SparkSession, tables_dir: str, name: str, schema: StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """One table of ``tables_dir`` read as a stream: a single file or a folder of part files."""
    path = table_path(tables_dir, name)
    if is_folder(spark, path):
        return file_stream(spark, path, schema, max_files_per_trigger=max_files_per_trigger)
    return file_stream(spark, tables_dir, schema, file_glob=path.rsplit("/", 1)[1])


def start_with_own_state(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a query of a stateful processor, whatever state store the session has set.

    Only RocksDB holds such a processor's states.  A query keeps the settings that
    it was started with, so the session gets its own one back at once.
    """
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        return writer.start()
    finally:
        if before is None:
            spark.conf.unset(STATE_STORE)
        else:
            spark.conf.set(STATE_STORE, before)


def run_available(
    df: DataFrame,
    checkpoint: str,
    output_mode: str = "append",
    sink: Callable[[DataFrame, int], None] | None = None,
    path: str | None = None,
    fmt: str = "parquet",
    query_name: str | None = None,
    own_state: bool = False,
) -> StreamingQuery:
    """Run a streaming query over everything available now, then stop.

    Output goes to ``sink`` (a ``foreachBatch`` function) or to files at
    ``path``.  ``own_state`` says that the query has a stateful processor.  Raises if the query failed.  Progress, including rows dropped
    by the watermark, is logged.
    """
    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    if sink is not None:
        writer = writer.foreachBatch(sink)
    else:
        writer = writer.format(fmt).option("path", path)
    late = LateRows()
    df.sparkSession.streams.addListener(late)
    try:
        writer = writer.trigger(availableNow=True)
        query = start_with_own_state(df.sparkSession, writer) if own_state else writer.start()
        query.awaitTermination()
        dropped = late.dropped_by(query)
    finally:
        df.sparkSession.streams.removeListener(late)
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")
    if dropped:
        log.warning("%s: %d rows dropped as late by the watermark", query_name or query.id, dropped)
    return query


class LateRows(StreamingQueryListener):
    """Counts the rows that stateful operators dropped as late, over all batches of each run."""

    def __init__(self) -> None:
        self._dropped: Counter[str] = Counter()
        self._ended: defaultdict[str, threading.Event] = defaultdict(threading.Event)

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        pass

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        progress = event.progress
        self._dropped[str(progress.runId)] += sum(op.numRowsDroppedByWatermark for op in progress.stateOperators)

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        self._ended[str(event.runId)].set()

    def dropped_by(self, query: StreamingQuery, timeout_s: float = 30) -> int:
        """The count of an ended query; waits for its last event, as events arrive behind the query."""
        self._ended[str(query.runId)].wait(timeout_s)
        return self._dropped[str(query.runId)]
