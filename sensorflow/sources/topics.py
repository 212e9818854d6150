"""Reading topics: live topic sources, and views over fetched topic records.

On a cluster with the Kafka connector, ``topic_stream`` is the entry point.
The other functions work on any DataFrame with the topic record schema, a
stream from ``topic_stream`` or a table of fetched records alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.functions.decode import utf8_text


def topic_stream(
    spark: SparkSession,
    servers: str,
    topic: str | None = None,
    pattern: str | None = None,
    starting_offsets: str = "latest",
    group_id: str | None = None,
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """A streaming DataFrame of topic records (``key, value, topic, partition, offset, timestamp, timestampType``).

    Give either ``topic`` (one or more, comma-separated) or ``pattern`` (a
    regular expression over topic names).  Positions are kept in the query's
    checkpoint, so a restarted query resumes where it stopped.
    """
    if (topic is None) == (pattern is None):
        raise ValueError("give exactly one of topic and pattern")
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("startingOffsets", starting_offsets)
    )
    reader = reader.option("subscribe", topic) if topic else reader.option("subscribePattern", pattern)
    if group_id:
        reader = reader.option("kafka.group.id", group_id)
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load()


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """A stream of text lines (``value``) from a TCP endpoint.  Not replayable: for demos only."""
    return spark.readStream.format("socket").option("host", host).option("port", port).load()


def inspect(records: DataFrame) -> DataFrame:
    """``topic, partition, offset, record_time, key, value`` with key and value as text (bad bytes as U+FFFD)."""
    return records.select(
        "topic", "partition", "offset", F.col("timestamp").alias("record_time"),
        utf8_text(F.col("key")).alias("key"), utf8_text(F.col("value")).alias("value"),
    )


def record_lines(inspected: DataFrame) -> DataFrame:
    """One formatted text line per record, as a topic viewer prints it."""
    return inspected.select(
        F.format_string(
            "topic=%s partition=%d offset=%d time=%s key=%s value=%s",
            "topic", "partition", "offset", F.col("record_time").cast("string"),
            F.coalesce("key", F.lit("null")), F.coalesce("value", F.lit("null")),
        ).alias("line")
    )


def echo(records: DataFrame, label: str = "origin") -> DataFrame:
    """``label, value``: each record's value as text beside a constant label."""
    return records.select(F.lit(label).alias("label"), utf8_text(F.col("value")).alias("value"))


def matching_topics(records: DataFrame, pattern: str) -> DataFrame:
    """``topic, partition, offset, value`` of records whose whole topic name matches ``pattern``."""
    whole = pattern if pattern.startswith("^") else "^" + pattern
    whole = whole if whole.endswith("$") else "(" + whole + ")$"
    return records.where(F.col("topic").rlike(whole)).select(
        "topic", "partition", "offset", utf8_text(F.col("value")).alias("value")
    )


def drain_from_positions(records: DataFrame, positions: DataFrame, group_id: str, topic: str) -> DataFrame:
    """``partition, offset, key, value`` of the records at or after the group's saved position.

    The start of each partition is the group's latest commit (greatest
    ``committed_at``, ties to the greater offset), else 0, the earliest
    offset.  The start table has one row per partition.
    """
    starts = (
        positions.where((F.col("group_id") == group_id) & (F.col("topic") == topic))
        .groupBy("partition")
        .agg(F.max_by("offset", F.struct("committed_at", "offset")).alias("_start"))
    )
    mine = records.where(F.col("topic") == topic)
    return (
        mine.join(starts, "partition", "left")
        .where(F.col("offset") >= F.coalesce(F.col("_start"), F.lit(0)))
        .select("partition", "offset", utf8_text(F.col("key")).alias("key"),
                utf8_text(F.col("value")).alias("value"))
    )


def next_positions(drained: DataFrame, group_id: str, topic: str) -> DataFrame:
    """The positions to save after handling drained records: last offset plus one per partition."""
    return drained.groupBy("partition").agg((F.max("offset") + 1).alias("offset")).select(
        F.lit(group_id).alias("group_id"), F.lit(topic).alias("topic"), "partition", "offset",
        F.current_timestamp().alias("committed_at"),
    )


def register_table(spark_df: DataFrame, name: str) -> DataFrame:
    """Expose decoded topic rows as a named view for SQL (``spark.sql`` with bound parameters)."""
    spark_df.createOrReplaceTempView(name)
    return spark_df.sparkSession.table(name)
