"""What became of queued notifications, from the sender's log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.functions.decode import field_kind, field_text, with_json_object

NUMBER_KINDS = ("BIGINT", "DOUBLE", "FLOAT", "DECIMAL")


def with_accepted(attempts: DataFrame) -> DataFrame:
    """Add ``ok``: whether the webhook took the message of an attempt.

    It did when it answered with status 200 and a JSON object whose ``errcode``
    is the number 0; it can refuse a message with status 200, so the reply has to say so too.
    """
    read = with_json_object(attempts, F.col("reply"), "_reply")
    number = field_kind(F.col("_reply"), "errcode").rlike(f"^({'|'.join(NUMBER_KINDS)})")
    zero = field_text(F.col("_reply"), "errcode").try_cast("double") == 0
    return read.withColumn("ok", F.coalesce((F.col("status") == 200) & number & zero, F.lit(False))).drop("_reply")


def open_alerts(outbox: DataFrame, attempts: DataFrame) -> DataFrame:
    """Queued alerts that no attempt delivered: ``alert_key, queued_at, attempts, last_status, body``, one row per key.

    ``attempts`` and ``last_status`` describe the earlier attempts; the message
    mentions everyone.  Keys that were never queued are left out.
    """
    tries = with_accepted(attempts).dropDuplicates(["attempt_id"]).groupBy("alert_key").agg(
        F.count(F.lit(1)).alias("attempts"), F.max("ok").alias("_ok"),
        F.max_by("status", F.struct("sent_at", "attempt_id")).alias("last_status"))
    queued = outbox.groupBy("alert_key").agg(F.min("created_at").alias("queued_at"))
    part = F.split("alert_key", r"\|")
    text = F.format_string("Temperature alert: device %s, %s window ending %s", part[0],
                           F.coalesce(F.get(part, F.lit(2)), F.lit("(unknown)")), F.coalesce(F.get(part, F.lit(1)), F.lit("(unknown)")))
    body = F.to_json(F.struct(
        F.lit("text").alias("msgtype"), F.struct(text.alias("content")).alias("text"),
        F.struct(F.lit(True).alias("isAtAll")).alias("at")))
    return queued.join(tries, "alert_key", "left").where(~F.coalesce("_ok", F.lit(False))).select(
        "alert_key", "queued_at", F.coalesce("attempts", F.lit(0)).alias("attempts"), "last_status", body.alias("body"))


def delivery_delays(log: DataFrame) -> DataFrame:
    """How long queued alerts took until their first delivery, per alert range and hour of queueing.

    ``log`` is the result of ``delivery_log``.  Returns ``t_range, hour_start,
    alerts, delivered, waiting, avg_delay_s, p50_delay_s, max_delay_s``.  The
    median is exact; its aggregate keeps each distinct delay of an hour once.
    """
    micros = F.unix_micros("first_delivered_at") - F.unix_micros("queued_at")
    t_range = F.when(F.col("alert_key").contains("|"), F.substring_index("alert_key", "|", -1))
    hour = F.timestamp_micros(F.unix_micros("queued_at") - F.pmod(F.unix_micros("queued_at"), F.lit(3_600_000_000)))
    queued = log.where(F.col("queued_at").isNotNull()).select(
        t_range.alias("t_range"), hour.alias("hour_start"), micros.alias("_us"))
    seconds = F.col("_us") / F.lit(1e6)
    return queued.groupBy("t_range", "hour_start").agg(
        F.count(F.lit(1)).alias("alerts"), F.count("_us").alias("delivered"), F.count_if(F.col("_us").isNull()).alias("waiting"),
        F.avg(seconds).alias("avg_delay_s"), F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY _us / 1e6D)").alias("p50_delay_s"),
        F.max(seconds).alias("max_delay_s"))


def delivery_log(outbox: DataFrame, attempts: DataFrame) -> DataFrame:
    """When each alert was queued and delivered, one row per ``alert_key`` of either table.

    Returns ``alert_key, queued_at, attempts, deliveries, first_delivered_at,
    last_delivered_at``.  Log rows with equal ``attempt_id`` are one attempt.
    Keys that were never queued, sent or delivered stay in.
    """
    sent = with_accepted(attempts).select("attempt_id", "alert_key", "sent_at", "ok")
    queued = outbox.select("alert_key", F.col("created_at").alias("queued_at"))
    both = queued.unionByName(sent.dropDuplicates(["attempt_id"]), allowMissingColumns=True)
    delivered_at = F.when(F.col("ok"), F.col("sent_at"))
    return both.groupBy("alert_key").agg(
        F.min("queued_at").alias("queued_at"), F.count("attempt_id").alias("attempts"),
        F.count_if("ok").alias("deliveries"),
        F.min(delivered_at).alias("first_delivered_at"), F.max(delivered_at).alias("last_delivered_at"),
    )
