"""Typed readings from topic records, and the reasons messages are rejected."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.functions.decode import (
    decode_any_reading,
    decode_envelope_readings,
    decode_flat_readings,
    decode_node_events,
)
from sensorflow.functions.numeric import instant_from_millis

OUTCOMES = ("tombstone", "malformed", "wrong_shape", "missing_field", "bad_tmp", "valid")


def flat_outcome() -> Column:
    """Decode outcome of a flat-topic message, first match wins (needs ``decode_flat_readings`` columns)."""
    return (
        F.when(F.col("value").isNull(), "tombstone")
        .when(~F.col("is_object"), "malformed")
        .when(F.col("has_msg"), "wrong_shape")
        .when(F.col("deviceId").isNull() | F.col("ts").isNull(), "missing_field")
        .when(F.col("tmp").isNull(), "bad_tmp")
        .otherwise("valid")
    )


def envelope_outcome() -> Column:
    """Decode outcome of a wrapped-topic message (needs ``decode_envelope_readings`` columns)."""
    return (
        F.when(F.col("value").isNull(), "tombstone")
        .when(~F.col("is_object"), "malformed")
        .when(~F.col("has_msg"), "wrong_shape")
        .when(F.col("deviceId").isNull() | F.col("ts").isNull(), "missing_field")
        .when(F.col("tmp").isNull(), "bad_tmp")
        .otherwise("valid")
    )


def flat_landing_reason() -> Column:
    """Why a flat reading is rejected by the landing job, or null when it is kept.

    A reading is kept when it is a JSON object with non-null deviceId and ts;
    a null tmp is kept as null.
    """
    return (
        F.when(F.col("value").isNull(), "tombstone")
        .when(~F.col("is_object"), "malformed")
        .when(F.col("deviceId").isNull() | F.col("ts").isNull(),
              F.when(F.col("has_msg"), "wrong_shape").otherwise("missing_field"))
    )


def envelope_landing_reason() -> Column:
    """Why a wrapped reading is rejected, or null when it is kept.

    A temperature that can't be read is a missing field, like deviceId and ts.
    """
    outcome = envelope_outcome()
    return F.when(outcome == "bad_tmp", "missing_field").when(outcome != "valid", outcome)


READING_COLUMNS = ["partition", "offset", "deviceId", "tmp", "ts", "event_time"]
REJECTED_COLUMNS = ["topic", "partition", "offset", "timestamp", "key", "value", "reason"]


def classify_flat(records: DataFrame) -> DataFrame:
    """Flat readings decoded, with ``reason`` (null for rows the landing job keeps)."""
    return (
        decode_flat_readings(records)
        .withColumn("reason", flat_landing_reason())
        .withColumn("event_time", instant_from_millis(F.col("ts")))
    )


def classify_envelope(records: DataFrame) -> DataFrame:
    """Wrapped readings decoded, with ``reason`` (null for rows the landing job keeps)."""
    return (
        decode_envelope_readings(records)
        .withColumn("reason", envelope_landing_reason())
        .withColumn("event_time", instant_from_millis(F.col("ts")))
    )


def flat_readings(records: DataFrame) -> DataFrame:
    """Valid flat readings, repeats kept: ``partition, offset, deviceId, tmp DECIMAL(5,2), ts, event_time``."""
    return classify_flat(records).where(F.col("reason").isNull()).select(*READING_COLUMNS)


def envelope_readings(records: DataFrame) -> DataFrame:
    """Valid wrapped readings, repeats kept: ``partition, offset, deviceId, tmp DECIMAL(18,6), ts, event_time``."""
    return classify_envelope(records).where(F.col("reason").isNull()).select(*READING_COLUMNS)


def quarantine(classified: DataFrame) -> DataFrame:
    """Rejected rows with their raw bytes and reason, for the quarantine table."""
    return classified.where(F.col("reason").isNotNull()).select(*REJECTED_COLUMNS)


def fail_on_rejected(classified: DataFrame) -> DataFrame:
    """The kept rows; the job fails at a rejected message, naming its position and reason.

    Tombstones are skipped.  A topic partition is read in offset order, so the
    message named is the first bad one of its partition.  Use it where a bad message must stop a job
    instead of going to quarantine.
    """
    position = F.format_string("message at %s/%d offset %d is rejected: %s", "topic", "partition", "offset", "reason")
    return classified.where(
        F.when(F.col("reason").isNull(), F.lit(True)).when(F.col("reason") == "tombstone", F.lit(False))
        .otherwise(F.raise_error(position).cast("boolean")))


def blocking_messages(classified: DataFrame) -> DataFrame:
    """Where a job that fails on bad messages stops: ``topic, partition, offset, reason, waiting, bad``.

    One row per topic partition with a rejected message other than a
    tombstone: its first one, the distinct offsets behind it and the distinct
    bad offsets.
    """
    place = ["topic", "partition"]
    bad = F.col("reason").isNotNull() & (F.col("reason") != "tombstone")
    once = classified.groupBy(*place, "offset").agg(F.max(F.when(bad, F.col("reason"))).alias("reason"))
    first = once.where("reason IS NOT NULL").groupBy(*place).agg(
        F.min(F.struct("offset", "reason")).alias("_first"), F.count(F.lit(1)).alias("bad"))
    behind = once.join(first, place).where(F.col("offset") > F.col("_first.offset")).groupBy(*place).agg(
        F.count(F.lit(1)).alias("_behind"))
    return first.join(behind, place, "left").select(
        *place, "_first.offset", "_first.reason", F.coalesce("_behind", F.lit(0)).alias("waiting"), "bad")


def rejections_by_hour(rejected: DataFrame) -> DataFrame:
    """``topic, reason, hour_start, rows`` of quarantined messages, by the hour of their record time."""
    return rejected.groupBy("topic", "reason", F.window("timestamp", "1 hour").start.alias("hour_start")).agg(
        F.count(F.lit(1)).alias("rows"))


def alert_readings(records: DataFrame) -> DataFrame:
    """Readings as the threshold alert sees them: ``deviceId`` is the field's text
    (so 7 and "0007" differ, null is its own group), ``tmp`` DECIMAL(5,2), ``ts`` ms.
    Tombstones, malformed messages and messages without ts are skipped."""
    return (
        decode_flat_readings(records)
        .where(F.col("is_object") & F.col("ts").isNotNull())
        .select(
            "timestamp", "partition", "offset",
            F.col("device_text").alias("deviceId"), "tmp", "ts",
            instant_from_millis(F.col("ts")).alias("event_time"),
        )
    )


def any_shape_readings(records: DataFrame) -> DataFrame:
    """Readings in either shape with non-null deviceId, ts and tmp (DECIMAL(5,2), within 999.99)."""
    return (
        decode_any_reading(records)
        .where(F.col("is_object") & F.col("deviceId").isNotNull() & F.col("ts").isNotNull()
               & F.col("tmp").isNotNull())
        .select("deviceId", "ts", "tmp")
    )


def node_events(records: DataFrame) -> DataFrame:
    """Node events with ts present: ``timestamp, partition, offset, ts, node``."""
    return (
        decode_node_events(records)
        .where(F.col("is_object") & F.col("ts").isNotNull())
        .select("timestamp", "partition", "offset", "ts", "node")
    )
