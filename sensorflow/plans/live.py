"""The jobs wired to live sources and sinks: topics, sockets, databases and the console.

Each ``start_*`` function starts its streaming queries and returns them; the
caller waits on them (``awaitTermination``) or stops them.  Checkpoints go
under ``checkpoint_dir``, which must be shared by all executors; a restarted
job resumes from its offsets and open windows there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sensorflow.functions.encode import json_text
from sensorflow.operators.alerts import parse_rule
from sensorflow.plans.alerts import insert_by_position
from sensorflow.schemas import NODE_COUNT_SINK
from sensorflow.sinks import jdbc
from sensorflow.sinks.console import console_stream
from sensorflow.sinks.topic import RELIABLE_PRODUCER
from sensorflow.sources.topics import socket_lines, topic_stream
from sensorflow.streaming import jobs


def _to_topic(df: DataFrame, servers: str, topic: str, checkpoint: str, trigger: str) -> StreamingQuery:
    writer = (
        df.writeStream.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic)
        .option("checkpointLocation", checkpoint).trigger(processingTime=trigger)
    )
    for k, v in RELIABLE_PRODUCER.items():
        writer = writer.option(k, v)
    return writer.start()


def start_device_average(spark: SparkSession, servers: str, source_topic: str, push_topic: str,
                         checkpoint_dir: str, group_id: str | None = None) -> list[StreamingQuery]:
    """Wrapped readings -> device means per 3 s event-time window -> push messages on ``push_topic``.

    Also prints the raw input and the messages.  Checkpoints every 2 s.
    """
    records = topic_stream(spark, servers, topic=source_topic, group_id=group_id)
    means = jobs.device_average_stream(records)
    messages = means.select(
        F.lit(None).cast("string").alias("key"),
        json_text(F.col("id"), F.col("avgTemperature"), F.col("websocketId"), F.col("content")).alias("value"),
    )
    return [
        console_stream(records.select(F.col("value").cast("string")), "origin", f"{checkpoint_dir}/raw"),
        _to_topic(messages, servers, push_topic, f"{checkpoint_dir}/push", "2 seconds"),
        console_stream(means, "device average", f"{checkpoint_dir}/console"),
    ]


def start_threshold_alert(spark: SparkSession, servers: str, source_topic: str, alert_topic: str,
                          checkpoint_dir: str, tem: str = "50", lowest_cnt: int = 2,
                          interval: str = "'10' SECOND") -> list[StreamingQuery]:
    """Flat readings -> alerts (typed arguments) -> JSON on ``alert_topic``; the alert topic is read back and printed."""
    rule = parse_rule(0, tem, str(lowest_cnt), interval)
    records = topic_stream(spark, servers, topic=source_topic)
    alerts = jobs.threshold_alert_stream(records, rule.tem, rule.lowest_cnt, f"{rule.window_seconds} seconds",
                                         rule.t_range)
    written = _to_topic(jobs.alert_topic_records(alerts), servers, alert_topic, f"{checkpoint_dir}/alerts",
                        "2 seconds")
    echoed = topic_stream(spark, servers, topic=alert_topic).select(F.col("value").cast("string"))
    return [written, console_stream(echoed, "alerts", f"{checkpoint_dir}/echo")]


def start_node_count(spark: SparkSession, servers: str, source_topic: str, url: str, table: str,
                     checkpoint_dir: str, properties: dict[str, str] | None = None) -> StreamingQuery:
    """Node events -> non-null counts per payload ts and 10 s processing-time window -> database table.

    A ``rate`` heartbeat closes the last window on an idle input; rows reach
    the table by position as ``(ts, nodenum, groupnum)`` in batches of 3.
    """
    records = topic_stream(spark, servers, topic=source_topic)
    beats = spark.readStream.format("rate").option("rowsPerSecond", 1).load()
    counts = jobs.node_count_stream(records, "10 seconds", heartbeat=beats)
    append = jdbc.append_batches(url, table, properties, batch_size=3)

    def write(batch: DataFrame, epoch_id: int) -> None:
        rows = batch.where(~F.col("beat"))
        rows.createOrReplaceTempView("node_counts")
        append(insert_by_position(rows.sparkSession.table("node_counts").select("ts", "nodenum", "groupnum"),
                                  NODE_COUNT_SINK), epoch_id)

    return (
        counts.writeStream.outputMode("append").foreachBatch(write)
        .option("checkpointLocation", checkpoint_dir).trigger(processingTime="1 second").start()
    )


def start_socket_word_count(spark: SparkSession, host: str, port: int, checkpoint_dir: str) -> StreamingQuery:
    """Lines from a socket -> running total per token, printed in update mode."""
    counts = jobs.running_word_count_stream(socket_lines(spark, host, port))
    return console_stream(counts, "word count", checkpoint_dir, output_mode="update")
