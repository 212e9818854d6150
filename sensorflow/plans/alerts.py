"""Batch jobs of the threshold alert."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampNTZType, TimestampType

from sensorflow.functions.encode import alert_value
from sensorflow.operators import alerts as al
from sensorflow.operators import deliveries, landing, lateness
from sensorflow.functions.numeric import ntz_from_millis
from sensorflow.schemas import ALERT_SINK
from sensorflow.session import run_folder
from sensorflow.sources.tables import read_table
from sensorflow.streaming.jobs import alert_topic_records

# The alert job's default arguments: threshold 50, at least 2 readings, 10 s windows.
DEFAULT_TEM = "50"
DEFAULT_LOWEST_CNT = 2
DEFAULT_INTERVAL = "'10' SECOND"

READINGS_VIEW = "plant_readings"

# The alert as SQL over the named readings view; every argument is a bound parameter.
ALERT_SQL = """
SELECT deviceId,
       count_if(tmp >= CAST(:tem AS DECIMAL(10,3))) AS cnt,
       window.end AS window_end
FROM plant_readings
GROUP BY deviceId, window(event_time, :window)
HAVING count_if(tmp >= CAST(:tem AS DECIMAL(10,3))) >= greatest(:lowest_cnt, 1)
"""


def _alert_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.alert_readings(read_table(spark, tables_dir, "reading_records"))


def rule_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each alert rule with its typed values or the first field that is wrong."""
    return al.validate_rules(read_table(spark, tables_dir, "alert_rules"))


def backfill_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rules the backfill runs: tem a decimal, lowest_cnt an integer, a valid interval."""
    rules = al.validate_rules(read_table(spark, tables_dir, "alert_rules"), count_pattern=al.SIGNED_INTEGER_TEXT,
                              tem_type="decimal(38,18)")
    return rules.where("valid")


def threshold_alert_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts over the whole readings history for every valid rule, no watermark."""
    return al.threshold_alerts_for_rules(_alert_readings(spark, tables_dir), backfill_rules(spark, tables_dir))


def daily_threshold_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices with at least two readings at or above 50 per UTC day."""
    return al.threshold_alerts(_alert_readings(spark, tables_dir), "50", 2, 86_400, "1-DAY")


def sql_alert_insert(spark: SparkSession, tables_dir: str, tem: str = DEFAULT_TEM,
                     lowest_cnt: int = DEFAULT_LOWEST_CNT, interval: str = DEFAULT_INTERVAL) -> DataFrame:
    """The alert as SQL text over a named view, parameters bound, result fitted to the sink by position."""
    rule = al.parse_rule(0, tem, str(lowest_cnt), interval)
    _alert_readings(spark, tables_dir).createOrReplaceTempView(READINGS_VIEW)
    result = spark.sql(
        ALERT_SQL,
        args={"tem": str(rule.tem), "window": f"{rule.window_seconds} seconds", "lowest_cnt": rule.lowest_cnt},
    )
    shaped = result.select("deviceId", "cnt", "window_end", F.lit(rule.t_range))
    return insert_by_position(shaped, ALERT_SINK)


def insert_by_position(df: DataFrame, sink_schema: StructType) -> DataFrame:
    """Match columns to a sink schema by position and cast each to the sink's type.

    Instants written to a time-without-zone column become UTC wall-clock times.
    """
    if len(df.schema.fields) != len(sink_schema.fields):
        raise ValueError(f"{len(df.schema.fields)} columns for a sink of {len(sink_schema.fields)}")
    cols = []
    for i, (src, dst) in enumerate(zip(df.schema.fields, sink_schema.fields)):
        c = F.col(f"`{src.name}`") if df.columns.count(src.name) == 1 else df[i]
        if isinstance(dst.dataType, TimestampNTZType) and isinstance(src.dataType, TimestampType):
            c = ntz_from_millis(F.unix_millis(c))
        cols.append(c.cast(dst.dataType).alias(dst.name))
    return df.select(*cols)


def alert_json_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``deviceId, ts, key, value``: alerts encoded as the alert topic's JSON values, key null."""
    alerts = sql_alert_insert(spark, tables_dir)
    return alerts.select(
        "deviceId", "ts", F.lit(None).cast("string").alias("key"),
        alert_value(F.col("deviceId"), F.col("cnt"), F.col("ts"), F.col("t_range")).alias("value"),
    )


def alert_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of adjacent alert windows per device (threshold 50, at least 2, 10 s)."""
    windows = al.alert_windows(_alert_readings(spark, tables_dir), "50", 2, 10)
    return al.alert_episodes(windows, 10)


def alert_delivery_outbox(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One notification per alert of every valid rule, with the rule's mentions."""
    alerts = threshold_alert_backfill(spark, tables_dir)
    return al.alert_outbox(alerts, read_table(spark, tables_dir, "alert_rules"))


def missed_alerts(spark: SparkSession, tables_dir: str, publish: Callable[[DataFrame], None] | None = None) -> DataFrame:
    """Alerts (50, at least 2, 10 s, 2 s delay) that the live job can miss because readings came late.

    Their alert-topic records, ``key, value``, go to ``publish``, such as a
    call of ``sinks.topic.write_topic``; without it they are written as a table
    beside the alerts, under the session's checkpoint root.
    """
    folder = run_folder(spark, "missed_alerts")
    found = lateness.missed_alerts(
        _alert_readings(spark, tables_dir), DEFAULT_TEM, DEFAULT_LOWEST_CNT, 10, "10-SECOND", delay_ms=2000)
    found.write.parquet(f"{folder}/alerts")
    alerts = spark.read.schema(found.schema).parquet(f"{folder}/alerts")
    records = alert_topic_records(alerts)
    if publish is None:
        records.write.parquet(f"{folder}/alert_topic")
    else:
        publish(records)
    return alerts


def alert_tuning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many alerts each threshold from 30 to 60 and minimum count from 1 to 10 would raise in 10 s windows."""
    return al.alert_choices(_alert_readings(spark, tables_dir), range(30, 61), range(1, 11), 10)


def resend_alerts(spark: SparkSession, tables_dir: str, send: Callable[[DataFrame], None] | None = None) -> DataFrame:
    """Queued alerts that the webhook has not accepted yet, each as the message to send.

    They go to ``send``, such as a call of ``sinks.webhook.deliver_open``;
    without it they are only written as a table under the session's checkpoint root.
    """
    waiting = deliveries.open_alerts(
        read_table(spark, tables_dir, "alert_outbox"), read_table(spark, tables_dir, "delivery_attempts"))
    folder = run_folder(spark, "resend_alerts")
    waiting.write.parquet(folder)
    messages = spark.read.schema(waiting.schema).parquet(folder)
    if send is not None:
        content = F.get_json_object("body", "$.text.content")
        send(messages.select("alert_key", content.alias("body"), F.lit(True).alias("at_all"),
                             F.array().cast("array<string>").alias("at_users")))
    return messages


def delivery_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long queued alerts took until their first delivery, per range and hour."""
    return deliveries.delivery_delays(delivery_log(spark, tables_dir))


def delivery_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every queued or sent alert, how often and when it was delivered."""
    return deliveries.delivery_log(
        read_table(spark, tables_dir, "alert_outbox"), read_table(spark, tables_dir, "delivery_attempts"))
