"""The streaming jobs.

Each ``*_stream`` function turns a streaming DataFrame of topic records or
lines into the job's result stream; the caller picks the sinks, the trigger
and the checkpoint folder.  State is bounded by watermarks, except the
running word totals, which are kept forever by design (use the RocksDB
state store for large vocabularies).
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.functions.encode import alert_value, average_message
from sensorflow.functions.numeric import instant_from_millis, ntz_from_millis, rounded_mean, utc_day, widened, window_end
from sensorflow.operators import landing
from sensorflow.operators.telemetry import DAY, HOUR, add_states, mean_states
from sensorflow.operators.text import tokens
from sensorflow.sinks.keyed import keyed_batches


def device_average_stream(records: DataFrame, window: str = "3 seconds", delay: str = "10 milliseconds") -> DataFrame:
    """Mean temperature per device and event-time window of wrapped readings, one row per closed window.

    Returns ``id, window_start, window_end, cnt, avgTemperature, websocketId, content``.
    Rows arriving after the watermark passed their window are dropped.
    """
    readings = landing.envelope_readings(records)
    means = (
        readings.withWatermark("event_time", delay)
        .groupBy(F.window("event_time", window), F.col("deviceId"))
        .agg(F.sum(widened("tmp", 6)).alias("_total"), F.count("tmp").alias("cnt"))
    )
    return means.select(
        F.col("deviceId").alias("id"), F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"), "cnt",
        rounded_mean("_total", "cnt", 6).alias("avgTemperature"),
    ).select("*", *average_message(F.col("id"), F.col("avgTemperature")))


def threshold_alert_stream(records: DataFrame, tem: Decimal | str = "50", lowest_cnt: int = 2,
                           window: str = "10 seconds", t_range: str = "10-SECOND",
                           delay: str = "2 seconds") -> DataFrame:
    """Alerts per device and event-time window of flat readings: ``deviceId, cnt, ts, t_range``.

    Every decodable reading with a ts enters the watermark; only the count is
    conditional on the threshold, so cold readings still close windows.
    """
    readings = landing.alert_readings(records)
    counts = (
        readings.withWatermark("event_time", delay)
        .groupBy(F.window("event_time", window), F.col("deviceId"))
        .agg(F.count_if(F.col("tmp") >= F.lit(Decimal(str(tem)))).alias("cnt"))
    )
    return counts.where(F.col("cnt") >= F.lit(max(int(lowest_cnt), 1))).select(
        "deviceId", "cnt", ntz_from_millis(F.unix_millis(F.col("window.end"))).alias("ts"),
        F.lit(t_range).alias("t_range"),
    )


def alert_topic_records(alerts: DataFrame) -> DataFrame:
    """Alerts as alert-topic records: null key, JSON value with nulls written."""
    return alerts.select(
        F.lit(None).cast("string").alias("key"),
        alert_value(F.col("deviceId"), F.col("cnt"), F.col("ts"), F.col("t_range")).alias("value"),
    )


def running_word_count_stream(lines: DataFrame, line_col: str = "value") -> DataFrame:
    """``word, cnt``: running totals per token; in update mode each batch emits the changed totals."""
    return tokens(lines, line_col).groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def updating_device_average_stream(records: DataFrame, window: str = "5 seconds",
                                   delay: str = "10 seconds") -> DataFrame:
    """Mean per device over windows of record time, re-emitted as it changes (update mode).

    Readings need an integer deviceId and a temperature; ts is not used.
    Returns ``id, window_start, window_end, avgTemperature, cnt``.
    """
    decoded = landing.decode_flat_readings(records).where(
        F.col("is_object") & F.col("deviceId").isNotNull() & F.col("tmp").isNotNull()
    )
    means = (
        decoded.withWatermark("timestamp", delay)
        .groupBy(F.window("timestamp", window), F.col("deviceId"))
        .agg(F.sum(widened("tmp", 2)).alias("_total"), F.count("tmp").alias("cnt"))
    )
    return means.select(
        F.col("deviceId").alias("id"), F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"), rounded_mean("_total", "cnt", 2).alias("avgTemperature"), "cnt",
    )


def dedup_stream(records: DataFrame, horizon: str = "10 minutes") -> DataFrame:
    """Drop repeated deliveries seen within ``horizon`` of record time; state older than that is dropped.

    Rows are the same delivery when partition, key and value are equal (rows
    without a key: partition and offset), as in the batch dedup.
    """
    keyed = records.withColumn(
        "_delivery",
        F.when(F.col("key").isNotNull(), F.sha2(F.concat(F.col("key"), F.lit(b"\x00"), F.coalesce(F.col("value"), F.lit(b""))), 256))
        .otherwise(F.concat_ws(":", F.lit("offset"), F.col("offset").cast("string"))),
    )
    return (
        keyed.withWatermark("timestamp", horizon)
        .dropDuplicatesWithinWatermark(["topic", "partition", "_delivery"])
        .drop("_delivery")
    )


def node_count_stream(records: DataFrame, window: str = "10 seconds", heartbeat: DataFrame | None = None) -> DataFrame:
    """Non-null node count per payload ts and processing-time window: ``ts, window_start, nodenum, groupnum, beat``.

    Each row is stamped with the wall clock as ``pt``.  The watermark on
    ``pt`` moves only when rows arrive, so an idle input keeps its last window
    open; ``heartbeat`` (e.g. a ``rate`` source) supplies rows that move it.
    Heartbeat rows form their own group with ``beat`` true; drop it in the sink.
    """
    events = landing.node_events(records).select("ts", "node", F.lit(False).alias("beat"))
    if heartbeat is not None:
        beats = heartbeat.select(F.lit(None).cast("long").alias("ts"), F.lit(None).cast("string").alias("node"),
                                 F.lit(True).alias("beat"))
        events = events.unionByName(beats)
    stamped = events.withColumn("pt", F.current_timestamp())
    return (
        stamped.withWatermark("pt", "0 seconds")
        .groupBy("ts", "beat", F.window("pt", window).alias("w"))
        .agg(F.count("node").alias("nodenum"))
        .select("ts", F.col("w.start").alias("window_start"), "nodenum", F.col("nodenum").alias("groupnum"), "beat")
    )


def fan_out(sinks: dict[str, Callable[[DataFrame, int], None]], record: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that computes a batch once and hands it to every sink.

    The batch is persisted before the first sink and released after the last,
    so each sink receives the same rows without recomputing the plan.  The
    folder ``record`` notes which sink has taken which batch; when a batch is run
    again after a failure, only the sinks that lack it get it.
    """

    def write(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        batch.persist()
        try:
            for name, sink in sinks.items():
                note = spark._jvm.org.apache.hadoop.fs.Path(f"{record}/{name}/{epoch_id}")
                files = note.getFileSystem(spark._jsc.hadoopConfiguration())
                if not files.exists(note):
                    sink(batch, epoch_id)
                    files.create(note).close()
        finally:
            batch.unpersist()

    return write


def window_mean_batches(path: str, send: Callable[[DataFrame, int], None], size_ms: int = 3000) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that keeps mean states of device windows in a table and sends the changed means.

    The stream holds no state, so windows need not close: a reading that comes
    late changes only its own hour of the table.  Sends ``id, window_start, avgTemperature``.
    """
    keys = ["id", "start_ms"]
    add = keyed_batches(path, F.floor(F.col("start_ms") / F.lit(HOUR)), lambda states: add_states(states, keys))

    def write(readings: DataFrame, epoch_id: int) -> None:
        states = mean_states(readings, ["deviceId"], size_ms, 6).withColumnsRenamed(
            {"deviceId": "id", "bucket_start": "start_ms"}).persist()
        try:
            changed = add(states, epoch_id).join(states.select(*keys), keys, "left_semi")
            send(changed.select("id", instant_from_millis(F.col("start_ms")).alias("window_start"),
                                rounded_mean("total", "cnt", 6).alias("avgTemperature")), epoch_id)
        finally:
            states.unpersist()

    return write


def late_split_batches(folder: str, size_ms: int = 3000, delay_ms: int = 10) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that stores all readings and sets the late ones apart.

    A reading is late when its window had ended ``delay_ms`` before the largest
    event time of the batches before its own.  That time is kept per batch in
    ``<folder>/newest``, so a batch that is run again is divided in the same way.
    The readings go to ``<folder>/readings``, each once, with ``late`` as a folder level.
    """

    def write(readings: DataFrame, epoch_id: int) -> None:
        spark = readings.sparkSession
        times = "batch_id long, newest long"
        # Makes the folder when the table is new; the row says that nothing came before.
        spark.createDataFrame([(None,)], "newest long").write.mode("overwrite").parquet(f"{folder}/newest/batch_id=-1")
        known = spark.read.schema(times).parquet(f"{folder}/newest").where(F.col("batch_id") < epoch_id)
        newest = known.agg(F.max("newest")).first()[0]
        late = F.lit(False) if newest is None else F.coalesce(
            window_end(F.col("ts"), size_ms) <= F.lit(newest - delay_ms), F.lit(False))
        readings.withColumn("late", late).write.mode("overwrite").partitionBy("late").parquet(
            f"{folder}/readings/batch_id={epoch_id}")
        latest = readings.agg(F.max("ts").alias("newest")).select(F.greatest("newest", F.lit(newest)).cast("long").alias("newest"))
        latest.write.mode("overwrite").parquet(f"{folder}/newest/batch_id={epoch_id}")

    return write


def daily_mean_batches(path: str) -> Callable[[DataFrame, int], DataFrame]:
    """A ``foreachBatch`` function that adds readings to a table of mean states per device and UTC day.

    New and late readings change only the days that they belong to.
    """
    add = keyed_batches(path, F.col("day"), lambda states: add_states(states, ["id", "day"]))

    def write(readings: DataFrame, epoch_id: int) -> DataFrame:
        dated = readings.select(F.col("deviceId").alias("id"), utc_day(F.col("ts")).alias("day"), "ts", "tmp")
        return add(add_states(mean_states(dated, ["id", "day"], DAY, 6), ["id", "day"]), epoch_id)

    return write


def latest_temperatures(readings: DataFrame) -> DataFrame:
    """The reading with the largest ``ts`` of each device; of several the one that arrived last."""
    row = F.struct("tmp", "ts", "timestamp", "partition", "offset")
    last = readings.groupBy("deviceId").agg(F.max_by(row, F.struct("ts", "timestamp", "partition", "offset")).alias("_r"))
    return last.select("deviceId", "_r.*")


def parquet_batches(path: str, label: str | None = None) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` sink writing each batch to ``<path>/batch_id=<id>``.

    A replayed batch overwrites its own folder, so it never duplicates rows;
    reading ``path`` gives the rows with their ``batch_id``.
    """

    def write(batch: DataFrame, epoch_id: int) -> None:
        out = batch
        if label is not None:
            out = out.select(F.lit(label).alias("sink"), *out.columns)
        out.write.mode("overwrite").parquet(f"{path}/batch_id={epoch_id}")

    return write
