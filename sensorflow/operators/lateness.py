"""Which readings a live windowed average would drop as late."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorflow.functions.numeric import instant_from_millis, ntz_from_millis, rounded_mean, widened, window_end

ARRIVAL = ["timestamp", "partition", "offset"]


def with_watermark_at_arrival(readings: DataFrame, delay_ms: int, bucket: str = "1 second") -> DataFrame:
    """Add ``wm``: the largest ``ts`` among readings that arrived strictly earlier, minus ``delay_ms``.

    Arrival order is ``(timestamp, partition, offset)``.  The running maximum
    is taken inside buckets of arrival time (``bucket``) and carried across
    buckets through one row per bucket within an hour and one row per hour
    beyond, so no task ever holds the whole stream.
    Rows tied on all three arrival columns are copies of one record; counting
    a copy as earlier never changes whether a row is late.
    """
    framed = readings.withColumn("_bucket", F.window("timestamp", bucket).start)
    earlier = Window.partitionBy("_bucket").orderBy(*ARRIVAL).rowsBetween(Window.unboundedPreceding, -1)
    local = framed.withColumn("_local_max", F.max("ts").over(earlier))
    # From the windowed rows (already partitioned by bucket), so the input is decoded once.
    hour = F.date_trunc("hour", "_bucket").alias("_hour")
    bucket_max = local.groupBy("_bucket", hour).agg(F.max("ts").alias("_bmax"))
    in_hour = Window.partitionBy("_hour").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    hours = Window.orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hour_max = bucket_max.groupBy("_hour").agg(F.max("_bmax").alias("_hmax"))
    carried = (
        bucket_max.withColumn("_earlier", F.max("_bmax").over(in_hour))
        .join(hour_max.select("_hour", F.max("_hmax").over(hours).alias("_hours_before")), "_hour")
        .select("_bucket", F.greatest("_earlier", "_hours_before").alias("_before"))
    )
    return (
        local.join(carried, "_bucket")
        .withColumn("wm", F.try_subtract(F.greatest("_local_max", "_before"), F.lit(delay_ms)))
        .drop("_bucket", "_local_max", "_before")
    )


def missed_alerts(readings: DataFrame, tem, lowest_cnt: int, window_seconds: int, t_range: str,
                  delay_ms: int) -> DataFrame:
    """``deviceId, cnt, ts, t_range, on_time_cnt``: alerts that a live job can miss.

    These are device windows with enough readings at or above ``tem`` of which
    too few arrived before the watermark, ``delay_ms`` behind the largest event
    time, reached the end of the window.  ``readings`` are those of
    ``landing.alert_readings``; cold ones move the watermark too.
    """
    size, least = window_seconds * 1000, max(int(lowest_cnt), 1)
    end_ms = window_end(F.col("ts"), size)
    hot = with_watermark_at_arrival(readings, delay_ms).where(F.col("tmp") >= F.lit(Decimal(str(tem))))
    counts = hot.groupBy("deviceId", end_ms.alias("_end")).agg(
        F.count(F.lit(1)).alias("cnt"),
        F.count_if(F.coalesce(end_ms > F.col("wm"), F.lit(True))).alias("on_time_cnt"),
    )
    return counts.where((F.col("cnt") >= least) & (F.col("on_time_cnt") < least)).select(
        "deviceId", "cnt", ntz_from_millis(F.col("_end")).alias("ts"), F.lit(t_range).alias("t_range"), "on_time_cnt")


def with_lateness(readings: DataFrame, size_ms: int = 3000, delay_ms: int = 10) -> DataFrame:
    """Add ``late``: whether a reading's window had closed when it arrived, as in ``late_readings``."""
    marked = with_watermark_at_arrival(readings, delay_ms)
    return marked.withColumn("late", F.coalesce(window_end(F.col("ts"), size_ms) <= F.col("wm"), F.lit(False))).drop("wm")


def corrected_means(marked: DataFrame, size_ms: int = 3000) -> DataFrame:
    """Window means that late readings change: ``id, window_end, avgTemperature, published, late_cnt``.

    ``marked`` has readings with ``late``.  ``published`` is the mean of the
    on-time readings, null if there is none; rows whose rounded means are equal are left out.
    """
    on_time = F.when(~F.col("late"), widened("tmp", 6))
    sums = marked.groupBy(F.col("deviceId").alias("id"), window_end(F.col("ts"), size_ms).alias("_end")).agg(
        F.sum(widened("tmp", 6)).alias("_total"), F.count("tmp").alias("_cnt"),
        F.sum(on_time).alias("_sent_total"), F.count(on_time).alias("_sent_cnt"), F.count_if("late").alias("late_cnt"))
    means = sums.where("late_cnt > 0").select(
        "id", instant_from_millis(F.col("_end")).alias("window_end"), rounded_mean("_total", "_cnt", 6).alias("avgTemperature"),
        rounded_mean("_sent_total", "_sent_cnt", 6).alias("published"), "late_cnt")
    return means.where(~F.col("avgTemperature").eqNullSafe(F.col("published")))


def late_readings(readings: DataFrame, size_ms: int = 3000, delay_ms: int = 10) -> DataFrame:
    """``partition, offset, id, ts, window_end, lateness_ms`` of readings whose window closed before they arrived.

    A reading is late when the end of its half-open ``size_ms`` window is at
    or below the watermark at its arrival; ``lateness_ms`` is how far the
    largest earlier event time was ahead of it.
    """
    marked = with_watermark_at_arrival(readings, delay_ms)
    end_ms = window_end(F.col("ts"), size_ms)
    return marked.where(end_ms <= F.col("wm")).select(
        "partition", "offset", F.col("deviceId").alias("id"), "ts",
        instant_from_millis(end_ms).alias("window_end"),
        F.try_subtract(F.try_add(F.col("wm"), F.lit(delay_ms)), F.col("ts")).alias("lateness_ms"),
    )
