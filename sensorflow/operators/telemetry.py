"""Windowed means and statistics of temperature readings.

Means are exact: temperatures are summed as decimals and divided once, with a
single half-up rounding to two places (see ``rounded_mean``).  All groupings
are plain aggregations, so Spark combines partial sums map-side and a device
sending a large share of the readings does not overload one task.  Times and
differences that no BIGINT or calendar date holds are null; their rows stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.functions.numeric import floor_to, instant_from_millis, rounded_mean, utc_day, widened
from sensorflow.schemas import STATE_TOTAL

SECOND = 1000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def window_means(
    readings: DataFrame,
    size_ms: int,
    keys: list[str],
    scale: int,
    key_alias: dict[str, str] | None = None,
    with_end: bool = True,
) -> DataFrame:
    """Mean ``tmp`` per ``keys`` and half-open ``size_ms`` window of ``ts`` aligned to the epoch.

    Returns ``keys, window_start, [window_end], cnt, avgTemperature``.  Null
    temperatures are not counted; windows with no temperature are left out.
    ``scale`` is the number of decimals of ``tmp``.
    """
    start_ms = floor_to(F.col("ts"), size_ms)
    grouped = (
        readings.where(F.col("tmp").isNotNull())
        .groupBy(*keys, start_ms.alias("_start"))
        .agg(F.sum(widened("tmp", scale)).alias("_total"), F.count("tmp").alias("cnt"))
    )
    cols = [F.col(k).alias((key_alias or {}).get(k, k)) for k in keys]
    cols.append(instant_from_millis(F.col("_start")).alias("window_start"))
    if with_end:
        cols.append(instant_from_millis(F.try_add(F.col("_start"), F.lit(size_ms))).alias("window_end"))
    cols += [F.col("cnt"), rounded_mean("_total", "cnt", scale).alias("avgTemperature")]
    return grouped.select(*cols)


def overall_mean(readings: DataFrame, scale: int) -> DataFrame:
    """One row: ``cnt, total DECIMAL(28,6), avgTemperature`` over all readings with a temperature."""
    return (
        readings.where(F.col("tmp").isNotNull())
        .agg(F.sum(widened("tmp", scale)).alias("_total"), F.count("tmp").alias("cnt"))
        .select("cnt", F.col("_total").cast(STATE_TOTAL).alias("total"),
                rounded_mean("_total", "cnt", scale).alias("avgTemperature"))
    )


def mean_states(readings: DataFrame, keys: list[str], bucket_ms: int, scale: int) -> DataFrame:
    """Mergeable mean states ``keys, bucket_start (ms), total, cnt`` per ``bucket_ms`` of ts."""
    return (
        readings.where(F.col("tmp").isNotNull())
        .groupBy(*keys, floor_to(F.col("ts"), bucket_ms).alias("bucket_start"))
        .agg(F.sum(widened("tmp", scale)).cast(STATE_TOTAL).alias("total"), F.count("tmp").alias("cnt"))
    )


def merge_states(states: DataFrame, keys: list[str]) -> DataFrame:
    """Merge ``(total, cnt)`` states by addition per ``keys``; the mean is taken once at the end."""
    return (
        states.groupBy(*keys)
        .agg(F.sum("total").alias("_total"), F.sum("cnt").alias("cnt"))
        .select(*keys, F.col("_total").cast(STATE_TOTAL).alias("total"), "cnt",
                rounded_mean("_total", "cnt", 6).alias("avgTemperature"))
    )


def add_states(states: DataFrame, keys: list[str]) -> DataFrame:
    """One ``(total, cnt)`` state per ``keys``: the sum of all their states."""
    return states.groupBy(*keys).agg(F.sum("total").cast(STATE_TOTAL).alias("total"), F.sum("cnt").alias("cnt"))


def daily_means_from_hourly_states(readings: DataFrame) -> DataFrame:
    """``id, day, total, cnt, avgTemperature``: hourly states per device merged into UTC days."""
    hourly = mean_states(readings, ["deviceId"], HOUR, 6)
    daily = hourly.withColumn("day", utc_day(F.col("bucket_start")))
    return merge_states(daily, ["deviceId", "day"]).withColumnRenamed("deviceId", "id").select(
        "id", "day", "total", "cnt", "avgTemperature"
    )


def window_stats(readings: DataFrame, size_ms: int) -> DataFrame:
    """``deviceId, window_start, cnt, min_tmp, max_tmp, avg_tmp`` per device and window."""
    return (
        readings.where(F.col("tmp").isNotNull())
        .groupBy("deviceId", floor_to(F.col("ts"), size_ms).alias("_start"))
        .agg(
            F.count("tmp").alias("cnt"),
            F.min("tmp").alias("min_tmp"),
            F.max("tmp").alias("max_tmp"),
            F.sum(widened("tmp", 2)).alias("_total"),
        )
        .select("deviceId", instant_from_millis(F.col("_start")).alias("window_start"), "cnt",
                "min_tmp", "max_tmp", rounded_mean("_total", "cnt", 2).alias("avg_tmp"))
    )


def device_activity(readings: DataFrame) -> DataFrame:
    """``deviceId, readings, null_tmp, first_ts, last_ts, avg_tmp`` per device."""
    return (
        readings.groupBy("deviceId")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.count_if(F.col("tmp").isNull()).alias("null_tmp"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.sum(widened("tmp", 2)).alias("_total"),
            F.count("tmp").alias("_cnt"),
        )
        .select("deviceId", "readings", "null_tmp", "first_ts", "last_ts",
                rounded_mean("_total", "_cnt", 2).alias("avg_tmp"))
    )


def hourly_distinct_devices(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``hour_start, readings, devices_approx``: HyperLogLog++ estimate of devices per UTC hour."""
    return (
        readings.groupBy(floor_to(F.col("ts"), HOUR).alias("_h"))
        .agg(F.count(F.lit(1)).alias("readings"), F.approx_count_distinct("deviceId", rsd).alias("devices_approx"))
        .select(instant_from_millis(F.col("_h")).alias("hour_start"), "readings", "devices_approx")
    )


def hourly_quantiles(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """``deviceId, hour_start, cnt, p50, p95`` of temperature per device and UTC hour.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so it
    aggregates partially before the shuffle; its rank error is ``cnt/accuracy``.
    """
    return (
        readings.where(F.col("tmp").isNotNull())
        .groupBy("deviceId", floor_to(F.col("ts"), HOUR).alias("_h"))
        .agg(F.count("tmp").alias("cnt"),
             F.percentile_approx("tmp", [0.5, 0.95], accuracy).alias("_q"))
        .select("deviceId", instant_from_millis(F.col("_h")).alias("hour_start"), "cnt",
                F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))
    )


def with_delay(readings: DataFrame) -> DataFrame:
    """Adds ``delay_ms``: record time in ms minus the event time ``ts``."""
    return readings.withColumn("delay_ms", F.try_subtract(F.unix_millis(F.col("timestamp")), F.col("ts")))


def delay_stats(readings: DataFrame) -> DataFrame:
    """``deviceId, readings, min_delay_ms, max_delay_ms, avg_delay_ms, over_2s`` per device."""
    return (
        with_delay(readings)
        .groupBy("deviceId")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.min("delay_ms").alias("min_delay_ms"),
            F.max("delay_ms").alias("max_delay_ms"),
            F.avg(F.col("delay_ms").cast("double")).alias("avg_delay_ms"),
            F.count_if(F.col("delay_ms") > 2000).alias("over_2s"),
        )
    )


def delay_quantiles(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """``topic, hour_start, cnt, p50_ms, p99_ms`` of delay per topic and UTC hour of record time."""
    return (
        with_delay(readings)
        .groupBy("topic", F.window("timestamp", "1 hour").start.alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("cnt"),
             F.percentile_approx("delay_ms", [0.5, 0.99], accuracy).alias("_q"))
        .select("topic", "hour_start", "cnt", F.col("_q")[0].alias("p50_ms"), F.col("_q")[1].alias("p99_ms"))
    )


def silent_devices(readings: DataFrame, allowed_ms: int) -> DataFrame:
    """``deviceId, last_event_time, gap_ms`` of devices silent for more than ``allowed_ms``.

    The gap runs from a device's largest ``ts`` to the largest of all devices.
    """
    last = readings.groupBy("deviceId").agg(F.max("ts").alias("_last"))
    gaps = last.withColumn("gap_ms", F.try_subtract(last.select(F.max("_last")).scalar(), F.col("_last")))
    return gaps.where(F.col("gap_ms") > allowed_ms).select(
        "deviceId", instant_from_millis(F.col("_last")).alias("last_event_time"), "gap_ms")
