"""Writing rows to a topic as JSON values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Producer settings for full acknowledgement and bounded batching.
RELIABLE_PRODUCER = {
    "kafka.acks": "all",
    "kafka.retries": "2147483647",
    "kafka.enable.idempotence": "true",
    "kafka.batch.size": "16384",
    "kafka.linger.ms": "1",
}


def as_topic_records(df: DataFrame, value: str = "value", key: str | None = None) -> DataFrame:
    """``key, value`` columns as a topic sink expects; the key is null when not given."""
    k = F.col(key).cast("string") if key else F.lit(None).cast("string")
    return df.select(k.alias("key"), F.col(value).cast("string").alias("value"))


def write_topic(df: DataFrame, servers: str, topic: str, options: dict[str, str] | None = None) -> None:
    """Write a batch of ``key, value`` rows to a topic with the reliable producer settings."""
    writer = df.write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic)
    for k, v in {**RELIABLE_PRODUCER, **(options or {})}.items():
        writer = writer.option(k, v)
    writer.save()


def topic_stream_writer(df: DataFrame, servers: str, topic: str, checkpoint: str):
    """A streaming writer of ``key, value`` rows to a topic (at least once)."""
    writer = (
        df.writeStream.format("kafka").option("kafka.bootstrap.servers", servers)
        .option("topic", topic).option("checkpointLocation", checkpoint)
    )
    for k, v in RELIABLE_PRODUCER.items():
        writer = writer.option(k, v)
    return writer
