"""Streaming jobs run over the record and line tables.

Each function streams one input table (every file present is read, then the
query stops), writes what the stream emits into a fresh folder under the
session's checkpoint root, and returns those rows.  On a cluster the same
``*_stream`` functions read live topics instead (see ``sources.topics``).
"""

from __future__ import annotations

import time
from collections.abc import Callable
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.functions.numeric import rounded_mean
from sensorflow.operators import landing, prices
from sensorflow.schemas import DAILY_STATE, PRICE_UPDATE, STATE_TOTAL, TEXT_LINE, TOPIC_RECORD
from sensorflow.session import run_folder
from sensorflow.sinks.console import print_rows
from sensorflow.sinks.keyed import bucket_of, keyed_batches, read_keyed
from sensorflow.sources.tables import RECORD_TABLES
from sensorflow.streaming import jobs
from sensorflow.streaming.archive import archive_batches, read_archive
from sensorflow.streaming.runner import run_available, start_with_own_state, table_stream
from sensorflow.streaming.stateful import node_count_timer_stream, token_totals_stream


def latest_updates(updates: DataFrame, keys: list[str]) -> DataFrame:
    """The last emitted row per key of an update-mode output (highest batch id)."""
    others = [c for c in updates.columns if c not in keys and c != "batch_id"]
    last = updates.groupBy(*keys).agg(F.max_by(F.struct(*others), F.col("batch_id")).alias("_last"))
    return last.select(*keys, *[F.col("_last")[c].alias(c) for c in others])


def run_device_average(spark: SparkSession, source: DataFrame, folder: str) -> DataFrame:
    """Run the device average over ``source`` (topic records) with checkpoints in ``folder``; returns the messages so far."""
    means = jobs.device_average_stream(source)
    run_available(means, f"{folder}/checkpoint", "append", sink=jobs.parquet_batches(f"{folder}/messages"),
                  query_name="device_average")
    return spark.read.parquet(f"{folder}/messages").select(
        "id", "window_end", "avgTemperature", "websocketId", "content")


def device_average_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wrapped readings streamed into one push message per closed device window."""
    source = table_stream(spark, tables_dir, "envelope_records", TOPIC_RECORD)
    return run_device_average(spark, source, run_folder(spark, "device_average_job"))


def run_threshold_alert(spark: SparkSession, source: DataFrame, folder: str) -> DataFrame:
    """Run the alert stream (50, at least 2, 10 s, 2 s delay) into ``folder``; returns alerts so far."""
    alerts = jobs.threshold_alert_stream(source)
    run_available(alerts, f"{folder}/checkpoint", "append", sink=jobs.parquet_batches(f"{folder}/alerts"),
                  query_name="threshold_alert")
    return spark.read.parquet(f"{folder}/alerts").select("deviceId", "cnt", "ts", "t_range")


def threshold_alert_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat readings streamed into threshold alerts."""
    source = table_stream(spark, tables_dir, "reading_records", TOPIC_RECORD)
    return run_threshold_alert(spark, source, run_folder(spark, "threshold_alert_job"))


def run_running_word_count(spark: SparkSession, source: DataFrame, folder: str) -> DataFrame:
    """Running totals in update mode into ``folder``; returns the last total of each word."""
    counts = jobs.running_word_count_stream(source)
    run_available(counts, f"{folder}/checkpoint", "update", sink=jobs.parquet_batches(f"{folder}/updates"),
                  query_name="running_word_count")
    return latest_updates(spark.read.parquet(f"{folder}/updates"), ["word"]).select("word", "cnt")


def running_word_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines streamed into running totals per token; the final total of each token."""
    source = table_stream(spark, tables_dir, "text_lines", TEXT_LINE)
    return run_running_word_count(spark, source, run_folder(spark, "running_word_count_job"))


def run_token_totals(spark: SparkSession, source: DataFrame, folder: str) -> DataFrame:
    """Run the per-token totals over ``source`` with checkpoints in ``folder``; returns all rows emitted so far."""
    run_available(token_totals_stream(source), f"{folder}/checkpoint", "update",
                  sink=jobs.parquet_batches(f"{folder}/totals"), query_name="token_totals", own_state=True)
    return spark.read.parquet(f"{folder}/totals").select("word", "cnt")


def token_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines streamed into one row per token with its running total, as a console shows every change."""
    source = table_stream(spark, tables_dir, "text_lines", TEXT_LINE)
    return run_token_totals(spark, source, run_folder(spark, "token_totals_job"))


def bounded_stream_word_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A line file read as a stream that ends once consumed; prints and returns the totals."""
    source = table_stream(spark, tables_dir, "text_lines", TEXT_LINE)
    totals = run_running_word_count(spark, source, run_folder(spark, "bounded_stream_word_count_job"))
    print_rows(totals, "word count")
    return totals


def updating_device_average_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Means per device over 5 s of record time, in update mode; the last update per device window."""
    folder = run_folder(spark, "updating_device_average_job")
    source = table_stream(spark, tables_dir, "reading_records", TOPIC_RECORD)
    means = jobs.updating_device_average_stream(source)
    run_available(means, f"{folder}/checkpoint", "update", sink=jobs.parquet_batches(f"{folder}/updates"),
                  query_name="updating_device_average")
    updates = spark.read.parquet(f"{folder}/updates")
    return latest_updates(updates, ["id", "window_start"]).select(
        "id", "window_start", "window_end", "avgTemperature", "cnt")


def run_late_split(spark: SparkSession, source: DataFrame, folder: str) -> DataFrame:
    """Store the wrapped readings of ``source`` in ``folder``, the late ones apart; returns all of them with ``late``."""
    readings = landing.envelope_readings(source)
    run_available(readings, f"{folder}/checkpoint", "append", sink=jobs.late_split_batches(folder), query_name="late_split")
    return spark.read.parquet(f"{folder}/readings").select(
        *readings.columns, F.col("late").cast("boolean").alias("late"))


def run_latest_temperatures(spark: SparkSession, source: DataFrame, folder: str) -> DataFrame:
    """Keep each device's current temperature over ``source`` in a keyed table in ``folder``; returns the table."""
    valid = landing.classify_flat(source).where(F.col("reason").isNull() & F.col("tmp").isNotNull())
    readings = valid.select("deviceId", "tmp", "ts", "timestamp", "partition", "offset")
    table = f"{folder}/latest"
    run_available(readings, f"{folder}/checkpoint", "append", query_name="latest_temperature",
                  sink=keyed_batches(table, bucket_of("deviceId", 64), jobs.latest_temperatures))
    return read_keyed(spark, table, readings).select("deviceId", "tmp", "ts", F.col("timestamp").alias("record_time"))


def latest_temperature_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat readings streamed into a table with every device's current temperature."""
    source = table_stream(spark, tables_dir, "reading_records", TOPIC_RECORD)
    return run_latest_temperatures(spark, source, run_folder(spark, "latest_temperature_job"))


def run_daily_means(spark: SparkSession, source: DataFrame, folder: str) -> DataFrame:
    """Add the wrapped readings of ``source`` to the table of daily mean states in ``folder``; returns all daily means."""
    table = f"{folder}/daily_means"
    run_available(landing.envelope_readings(source), f"{folder}/checkpoint", "append", query_name="daily_means",
                  sink=jobs.daily_mean_batches(table))
    states = read_keyed(spark, table, spark.createDataFrame([], DAILY_STATE))
    return states.select("*", rounded_mean("total", "cnt", 6).alias("avgTemperature"))


def daily_mean_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wrapped readings streamed into a table of daily means per device that is updated, not recomputed."""
    source = table_stream(spark, tables_dir, "envelope_records", TOPIC_RECORD)
    return run_daily_means(spark, source, run_folder(spark, "daily_mean_table_job"))


def run_price_upsert(spark: SparkSession, source: DataFrame, folder: str) -> DataFrame:
    """Apply the price updates of ``source`` to the keyed table in ``folder``; returns the table."""
    run_available(source, f"{folder}/checkpoint", "append", query_name="price_upsert",
                  sink=prices.upsert_batches(f"{folder}/prices", f"{folder}/quarantine"))
    return prices.price_table(spark, f"{folder}/prices")


def price_upsert_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price updates streamed into the keyed price table; updates without an id go to quarantine."""
    source = table_stream(spark, tables_dir, "price_updates", PRICE_UPDATE)
    return run_price_upsert(spark, source, run_folder(spark, "price_upsert_job"))


def open_windows(spark: SparkSession, checkpoint: str) -> DataFrame:
    """``id, window_start, window_end, cnt, total``: device windows that a stopped average job still holds.

    They are read from the job's checkpoint, which stays as it is.
    """
    state = spark.read.format("statestore").load(checkpoint)
    return state.select(
        F.col("key.deviceId").alias("id"), F.col("key.window.start").alias("window_start"),
        F.col("key.window.end").alias("window_end"), F.col("value.count").alias("cnt"),
        F.col("value.sum").cast(STATE_TOTAL).alias("total"),
    ).where("cnt > 0")


def open_window_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The device windows that the average job holds open after reading the wrapped readings."""
    folder = run_folder(spark, "open_window_report")
    run_device_average(spark, table_stream(spark, tables_dir, "envelope_records", TOPIC_RECORD), folder)
    return open_windows(spark, f"{folder}/checkpoint")


def reading_dedup_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flat readings stream with deliveries repeated within 10 minutes of record time removed."""
    folder = run_folder(spark, "reading_dedup_stream")
    source = table_stream(spark, tables_dir, "reading_records", TOPIC_RECORD)
    run_available(jobs.dedup_stream(source), f"{folder}/checkpoint", "append",
                  sink=jobs.parquet_batches(f"{folder}/out"), query_name="reading_dedup_stream")
    return spark.read.parquet(f"{folder}/out").drop("batch_id")


def stream_fan_out(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Device window means kept by the stream and handed to two sinks; returns the last mean both have of each window."""
    folder = run_folder(spark, "stream_fan_out")
    source = table_stream(spark, tables_dir, "envelope_records", TOPIC_RECORD)
    return run_fan_out(spark, source, folder)


def run_fan_out(spark: SparkSession, source: DataFrame, folder: str) -> DataFrame:
    """Means per device and 3 s window over ``source``, sent to both sinks whenever a batch changes them.

    A window that is spread over several batches is averaged over all its
    readings, however late they come.  The raw records are written beside the means.
    """
    sinks = {
        "console": jobs.parquet_batches(f"{folder}/sinks", label="console"),
        "topic": jobs.parquet_batches(f"{folder}/topic_sink", label="topic"),
    }
    tap = jobs.parquet_batches(f"{folder}/raw")
    average = jobs.window_mean_batches(f"{folder}/window_means", jobs.fan_out(sinks, f"{folder}/sent"))

    def write(records: DataFrame, epoch_id: int) -> None:
        tap(records, epoch_id)
        average(landing.envelope_readings(records), epoch_id)

    run_available(source, f"{folder}/checkpoint", "append", sink=write, query_name="stream_fan_out")
    received = spark.read.parquet(f"{folder}/sinks").unionByName(spark.read.parquet(f"{folder}/topic_sink"))
    return latest_updates(received, ["sink", "id", "window_start"])


def run_node_count(spark: SparkSession, source: DataFrame, folder: str, window_seconds: int = 10,
                   heartbeat_rows_per_second: int = 1, timeout_s: float | None = None) -> DataFrame:
    """Count nodes per payload ts in processing-time windows until every window holding data has closed.

    A ``rate`` source is the heartbeat: its rows move the watermark while the
    input is idle, so the last window is emitted on time.  Heartbeat groups
    are dropped in the sink.  Returns ``ts, window_start, nodenum, groupnum``.
    With ``timeout_s`` it raises if the windows are still open after that time.
    """
    beats = spark.readStream.format("rate").option("rowsPerSecond", heartbeat_rows_per_second).load()
    counts = jobs.node_count_stream(source, f"{window_seconds} seconds", heartbeat=beats)
    write = jobs.parquet_batches(f"{folder}/counts")

    def sink(batch: DataFrame, epoch_id: int) -> None:
        write(batch.where(~F.col("beat")).drop("beat"), epoch_id)

    return _run_windows(spark, counts, sink, folder, window_seconds, _watermark, timeout_s)


def run_node_count_timers(spark: SparkSession, source: DataFrame, folder: str, window_seconds: int = 10,
                          timeout_s: float | None = None) -> DataFrame:
    """The same counts from windows that close by a timer, without a heartbeat."""
    counts = node_count_timer_stream(source, window_seconds)
    sink = jobs.parquet_batches(f"{folder}/counts")
    return _run_windows(spark, counts, sink, folder, window_seconds, _batch_time, timeout_s, own_state=True)


def _run_windows(spark: SparkSession, counts: DataFrame, sink: Callable[[DataFrame, int], None], folder: str,
                 window_seconds: int, clock: Callable[[dict], float], timeout_s: float | None,
                 own_state: bool = False) -> DataFrame:
    """Run a count of processing-time windows until ``clock`` has passed the end of the last one with data."""
    writer = (
        counts.writeStream.outputMode("append").foreachBatch(sink)
        .option("checkpointLocation", f"{folder}/checkpoint").trigger(processingTime="1 second")
    )
    query = start_with_own_state(spark, writer) if own_state else writer.start()
    deadline = time.time() + timeout_s if timeout_s else float("inf")
    try:
        last_data = None
        while query.exception() is None:
            if time.time() > deadline:
                raise TimeoutError(f"windows of the node count were still open after {timeout_s} s")
            for progress in query.recentProgress:
                if _file_rows(progress) > 0:
                    last_data = max(last_data or 0.0, _batch_time(progress))
            if last_data is not None and clock(query.lastProgress) > last_data + window_seconds:
                break
            time.sleep(0.5)
    finally:
        query.stop()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")
    return spark.read.parquet(f"{folder}/counts").select("ts", "window_start", "nodenum", "groupnum")


def _file_rows(progress) -> int:
    return sum(int(s.get("numInputRows") or 0) for s in progress.get("sources", [])
               if "FileStream" in (s.get("description") or ""))


def _iso_seconds(text: str | None) -> float:
    if not text:
        return 0.0
    return datetime.fromisoformat(text.replace("Z", "+00:00")).timestamp()


def _batch_time(progress) -> float:
    return _iso_seconds(progress.get("timestamp"))


def _watermark(progress) -> float:
    if not progress:
        return 0.0
    return _iso_seconds((progress.get("eventTime") or {}).get("watermark"))


def node_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Node events streamed into non-null counts per payload ts and 10 s processing-time window."""
    source = table_stream(spark, tables_dir, "node_records", TOPIC_RECORD)
    return run_node_count_timers(spark, source, run_folder(spark, "node_count_job"))


def node_count_heartbeat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The live node count with a heartbeat, so its last window closes on an idle input."""
    source = table_stream(spark, tables_dir, "node_records", TOPIC_RECORD)
    return run_node_count(spark, source, run_folder(spark, "node_count_heartbeat"))


def run_archive(spark: SparkSession, source: DataFrame, folder: str) -> DataFrame:
    """Add the records of ``source`` to the archive in ``folder``, each once; returns the whole archive."""
    run_available(source, f"{folder}/checkpoint", "append", sink=archive_batches(f"{folder}/records"),
                  query_name="topic_archive")
    return read_archive(spark, f"{folder}/records").select(
        "topic", "partition", "offset", "key", "value", "timestamp", "timestampType", "record_date")


def topic_archive_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw records of every topic, archived by topic and record date."""
    topics = [table_stream(spark, tables_dir, name, TOPIC_RECORD) for name in RECORD_TABLES]
    return run_archive(spark, reduce(DataFrame.unionByName, topics), run_folder(spark, "topic_archive_job"))
