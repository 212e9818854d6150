"""Batch jobs over the temperature topics."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.functions.encode import average_message, json_text
from sensorflow.functions.numeric import floor_to, instant_from_millis, rounded_mean, widened
from sensorflow.operators import landing, lateness, records as rec, telemetry as tel
from sensorflow.operators.anomalies import device_profiles, flag_anomalies
from sensorflow.operators.ordering import global_index
from sensorflow.plans.streams import run_archive
from sensorflow.schemas import CONSUMER_POSITION, TOPIC_RECORD
from sensorflow.session import run_folder
from sensorflow.sinks.files import read_landed, write_landing
from sensorflow.sinks.console import labelled, printer
from sensorflow.sinks.handover import Sink, hand_over
from sensorflow.sinks.topic import as_topic_records
from sensorflow.sources.tables import read_table
from sensorflow.streaming.runner import table_stream


def _flat(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.flat_readings(read_table(spark, tables_dir, "reading_records"))


def _wrapped(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.envelope_readings(read_table(spark, tables_dir, "envelope_records"))


def land(spark: SparkSession, tables_dir: str, table: str, folder: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Land one readings topic in ``folder``: the tables of its valid readings and of its rejected messages.

    A rerun into the same folder replaces the dates it holds.  Without
    ``folder`` the tables go to a new one under the session's checkpoint root.
    """
    folder = folder or run_folder(spark, f"{table}_landing")
    classify = {"reading_records": landing.classify_flat, "envelope_records": landing.classify_envelope}[table]
    classified = classify(read_table(spark, tables_dir, table))
    write_landing(classified, folder)
    valid, rejected = classified.select(*landing.READING_COLUMNS), landing.quarantine(classified)
    return read_landed(spark, folder, "valid", valid.schema), read_landed(spark, folder, "rejected", rejected.schema)


def blocking_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The message at which a strict job stops in each partition of the readings topics, and what waits behind it."""
    columns = ["topic", "partition", "offset", "reason"]
    flat = landing.classify_flat(read_table(spark, tables_dir, "reading_records"))
    wrapped = landing.classify_envelope(read_table(spark, tables_dir, "envelope_records"))
    return landing.blocking_messages(flat.select(*columns).unionByName(wrapped.select(*columns)))


def reading_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid flat readings as landed, typed: ``partition, offset, deviceId, tmp, ts, event_time``."""
    return land(spark, tables_dir, "reading_records")[0]


def envelope_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid wrapped readings as landed, typed, tmp exact to 6 decimals."""
    return land(spark, tables_dir, "envelope_records")[0]


def quarantine_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``topic, reason, hour_start, rows``: what landing both readings topics put into quarantine."""
    rejected = [land(spark, tables_dir, table)[1] for table in ("reading_records", "envelope_records")]
    return landing.rejections_by_hour(rejected[0].unionByName(rejected[1]))


def decode_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``topic, partition, outcome, rows``: decode outcomes of both readings topics."""
    flat = landing.decode_flat_readings(read_table(spark, tables_dir, "reading_records")).select(
        "topic", "partition", landing.flat_outcome().alias("outcome"))
    wrapped = landing.decode_envelope_readings(read_table(spark, tables_dir, "envelope_records")).select(
        "topic", "partition", landing.envelope_outcome().alias("outcome"))
    return flat.unionByName(wrapped).groupBy("topic", "partition", "outcome").agg(
        F.count(F.lit(1)).alias("rows"))


def device_average_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``id, window_start, window_end, cnt, avgTemperature`` per device and 3 s window, every wrapped reading counted."""
    return tel.window_means(_wrapped(spark, tables_dir), 3 * tel.SECOND, ["deviceId"], 6,
                            key_alias={"deviceId": "id"})


def average_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The push message of every device window mean, with the whole message as JSON ``value``."""
    means = device_average_backfill(spark, tables_dir)
    msgs = means.select("id", "window_start", "avgTemperature", *average_message(F.col("id"), F.col("avgTemperature")))
    return msgs.withColumn(
        "value", json_text(F.col("id"), F.col("avgTemperature"), F.col("websocketId"), F.col("content")))


def device_average_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Device 3 s window means after removing repeated deliveries."""
    once = rec.dedup_deliveries(read_table(spark, tables_dir, "envelope_records"))
    return tel.window_means(landing.envelope_readings(once), 3 * tel.SECOND, ["deviceId"], 6,
                            key_alias={"deviceId": "id"}, with_end=False)


def overall_window_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean over all devices per 3 s window."""
    return tel.window_means(_wrapped(spark, tables_dir), 3 * tel.SECOND, [], 6)


def overall_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``cnt, total, avgTemperature`` over the whole wrapped history."""
    return tel.overall_mean(_wrapped(spark, tables_dir), 6)


def avg_state_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly ``(total, cnt)`` states per device merged into daily states and means."""
    return tel.daily_means_from_hourly_states(_wrapped(spark, tables_dir))


def device_daily_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean per device and UTC day over flat readings with a temperature."""
    return tel.window_means(_flat(spark, tables_dir), tel.DAY, ["deviceId"], 2, with_end=False)


def device_window_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, min, max and exact mean per device and minute."""
    return tel.window_stats(_flat(spark, tables_dir), tel.MINUTE)


def device_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One line per device: readings, null temperatures, first and last ts, mean."""
    return tel.device_activity(_flat(spark, tables_dir))


def device_silence_report(spark: SparkSession, tables_dir: str, allowed_ms: int = 60_000) -> DataFrame:
    """Devices whose last reading is more than a minute older than the topic's latest one."""
    return tel.silent_devices(_flat(spark, tables_dir), allowed_ms)


def distinct_devices_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct devices per UTC hour."""
    return tel.hourly_distinct_devices(_flat(spark, tables_dir))


def temperature_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 95th percentile per device and hour."""
    return tel.hourly_quantiles(_flat(spark, tables_dir))


def ingest_delay_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event-to-record delay per device."""
    classified = landing.classify_flat(read_table(spark, tables_dir, "reading_records"))
    return tel.delay_stats(classified.where(F.col("reason").isNull()))


def ingest_delay_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 99th percentile delay per topic and hour of record time."""
    flat = landing.classify_flat(read_table(spark, tables_dir, "reading_records"))
    wrapped = landing.classify_envelope(read_table(spark, tables_dir, "envelope_records"))
    cols = ["topic", "timestamp", "ts"]
    valid = flat.where(F.col("reason").isNull()).select(*cols).unionByName(
        wrapped.where(F.col("reason").isNull()).select(*cols))
    return tel.delay_quantiles(valid)


def late_reading_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wrapped readings that arrived after their 3 s window closed under a 10 ms watermark."""
    classified = landing.classify_envelope(read_table(spark, tables_dir, "envelope_records"))
    valid = classified.where(F.col("reason").isNull()).select("timestamp", "partition", "offset", "deviceId", "ts")
    return lateness.late_readings(valid, 3000, 10)


def average_messages_of(means: DataFrame) -> DataFrame:
    """Push messages ``key, value`` of means with the columns ``id`` and ``avgTemperature``."""
    parts = means.select("id", "avgTemperature", *average_message(F.col("id"), F.col("avgTemperature")))
    return parts.select(F.lit(None).cast("string").alias("key"), json_text(*map(F.col, parts.columns)).alias("value"))


def _published(means: DataFrame, folder: str, publish: Callable[[DataFrame], None] | None) -> DataFrame:
    """Store the means, then send their push messages to ``publish`` or, without it, to a table beside them."""
    means.write.parquet(f"{folder}/means")
    stored = means.sparkSession.read.schema(means.schema).parquet(f"{folder}/means")
    messages = average_messages_of(stored)
    if publish is None:
        messages.write.parquet(f"{folder}/messages")
    else:
        publish(messages)
    return stored


def average_corrections(spark: SparkSession, tables_dir: str, publish: Callable[[DataFrame], None] | None = None) -> DataFrame:
    """Device window means that late readings change, or that were never published, sent as push messages.

    All readings are written once, the late ones to a part of their own.
    """
    folder = run_folder(spark, "average_corrections")
    classified = landing.classify_envelope(read_table(spark, tables_dir, "envelope_records"))
    valid = classified.where(F.col("reason").isNull()).select("timestamp", "partition", "offset", "deviceId", "ts", "tmp")
    marked = lateness.with_lateness(valid)
    marked.write.partitionBy("late").parquet(f"{folder}/readings")
    readings = spark.read.schema(marked.schema).parquet(f"{folder}/readings")
    return _published(lateness.corrected_means(readings), folder, publish)


def catch_up_averages(records: DataFrame, positions: DataFrame, group_id: str, folder: str,
                      publish: Callable[[DataFrame], None] | None = None) -> tuple[DataFrame, DataFrame]:
    """The 3 s device means that a consumer group still owes, and its positions after they were published.

    ``records`` holds each archived record once.  A window is owed when it has a
    reading at or past the group's position; its mean covers all its readings.
    Returns ``id, window_start, cnt, unread_cnt, avgTemperature`` and rows for
    the table of positions, which are written only after publishing.
    """
    place = ["topic", "partition"]
    saved = rec.latest_positions(positions.where(F.col("group_id") == group_id)).select(*place, "position")
    unread = F.col("offset") >= F.coalesce("position", F.lit(0))
    classified = landing.classify_envelope(records).where(F.col("reason").isNull()).join(saved, place, "left")
    windows = classified.groupBy(F.col("deviceId").alias("id"), floor_to(F.col("ts"), 3 * tel.SECOND).alias("_start")).agg(
        F.sum(widened("tmp", 6)).alias("_total"), F.count("tmp").alias("cnt"), F.count_if(unread).alias("unread_cnt"))
    owed = windows.where("unread_cnt > 0").select(
        "id", instant_from_millis(F.col("_start")).alias("window_start"), "cnt", "unread_cnt",
        rounded_mean("_total", "cnt", 6).alias("avgTemperature"))
    stored = _published(owed, folder, publish)
    ends = rec.end_offsets(records).join(saved, place, "left").select(
        F.lit(group_id).alias("group_id"), *place, F.greatest("end_offset", "position").alias("offset"),
        F.current_timestamp().alias("committed_at"))
    ends.write.parquet(f"{folder}/positions")
    return stored, records.sparkSession.read.schema(CONSUMER_POSITION).parquet(f"{folder}/positions")


def average_catchup(spark: SparkSession, tables_dir: str, publish: Callable[[DataFrame], None] | None = None) -> DataFrame:
    """Archive the wrapped readings topic, then publish the means that the group ``device-avg`` still owes."""
    folder = run_folder(spark, "average_catchup")
    records = run_archive(spark, table_stream(spark, tables_dir, "envelope_records", TOPIC_RECORD), f"{folder}/archive")
    positions = read_table(spark, tables_dir, "consumer_positions")
    return catch_up_averages(records, positions, "device-avg", folder, publish)[0]


def reading_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct ``(deviceId, ts, tmp)`` over both topics, either shape, with ``sources``."""
    both = read_table(spark, tables_dir, "reading_records").unionByName(
        read_table(spark, tables_dir, "envelope_records"))
    return landing.any_shape_readings(both).groupBy("deviceId", "ts", "tmp").agg(
        F.count(F.lit(1)).alias("sources"))


def reading_publish(spark: SparkSession, tables_dir: str, publish: Sink | None = None) -> DataFrame:
    """``key, value``: valid flat readings as keyed JSON records, numbered in (partition, offset) order.

    They go to ``publish``, such as a call of ``sinks.topic.write_topic``, which
    waits for all replicas and retries; without it they are only written as a
    table under the session's checkpoint root.
    """
    decoded = landing.decode_flat_readings(read_table(spark, tables_dir, "reading_records"))
    valid = decoded.where(F.col("is_object") & F.col("deviceId").isNotNull() & F.col("tmp").isNotNull()
                          & F.col("ts").isNotNull()).select("partition", "offset", "deviceId", "tmp", "ts")
    bucket = F.struct(F.col("partition"), F.floor(F.col("offset") / F.lit(1 << 16)))
    numbered = global_index(valid, ["partition", "offset"], bucket)
    messages = numbered.select(
        F.col("index").cast("string").alias("key"),
        json_text(F.col("deviceId"), F.col("tmp"), F.col("ts")).alias("value"),
    )
    return hand_over(as_topic_records(messages, key="key"), "reading_publish", publish)


def reading_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat readings topic with repeated deliveries removed."""
    return rec.dedup_deliveries(read_table(spark, tables_dir, "reading_records"))


def device_reading_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings far from their device's usual temperature (robust z-score over the history).

    Readings and profiles are read several times, so both are stored once.
    """
    readings = hand_over(_flat(spark, tables_dir).where(F.col("tmp").isNotNull()), "device_readings", None)
    profiles = hand_over(device_profiles(readings), "device_profiles", None)
    flagged = flag_anomalies(readings, profiles)
    return flagged.select("deviceId", "partition", "offset", "ts", "event_time", "tmp", "median_tmp",
                          "mad_tmp", "score")


def labelled_readings(spark: SparkSession, tables_dir: str, label: str = "readings", show: Sink | None = None) -> DataFrame:
    """Valid flat readings beside a constant label column; ``show`` gets them without it and prints them with it."""
    stored = hand_over(_flat(spark, tables_dir), "labelled_readings", show or printer(label))
    return labelled(stored, label)
