"""Declared schemas.  Inputs are never inferred from the data."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

# One fetched topic record, as a topic source delivers it.
TOPIC_RECORD = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestampType", IntegerType()),
    ]
)

# Lines of text files: relative file name, 1-based line number, line without its line feed.
TEXT_LINE = StructType(
    [
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("value", StringType()),
    ]
)

# Changes for the keyed price table.
PRICE_UPDATE = StructType(
    [
        StructField("seq", LongType()),
        StructField("batch_id", LongType()),
        StructField("id", IntegerType()),
        StructField("num", StringType()),
        StructField("price", IntegerType()),
    ]
)

# Threshold alert argument sets, as raw text.
ALERT_RULE = StructType(
    [
        StructField("rule_id", LongType()),
        StructField("tem", StringType()),
        StructField("lowest_cnt", StringType()),
        StructField("interval", StringType()),
        StructField("at_all", BooleanType()),
        StructField("at_users", ArrayType(StringType())),
    ]
)

# Committed positions of consumer groups.
CONSUMER_POSITION = StructType(
    [
        StructField("group_id", StringType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("committed_at", TimestampType()),
    ]
)

# Notifications queued for the chat webhook.
ALERT_OUTBOX = StructType(
    [
        StructField("outbox_id", LongType()),
        StructField("alert_key", StringType()),
        StructField("created_at", TimestampType()),
    ]
)

# Requests to the webhook and its answers.
DELIVERY_ATTEMPT = StructType(
    [
        StructField("attempt_id", LongType()),
        StructField("alert_key", StringType()),
        StructField("sent_at", TimestampType()),
        StructField("status", IntegerType()),
        StructField("reply", StringType()),
    ]
)

TABLE_SCHEMAS = {
    "reading_records": TOPIC_RECORD,
    "envelope_records": TOPIC_RECORD,
    "node_records": TOPIC_RECORD,
    "text_lines": TEXT_LINE,
    "price_updates": PRICE_UPDATE,
    "alert_rules": ALERT_RULE,
    "consumer_positions": CONSUMER_POSITION,
    "alert_outbox": ALERT_OUTBOX,
    "delivery_attempts": DELIVERY_ATTEMPT,
}

# Wire and sink schemas of the jobs.
FLAT_READING_TMP = DecimalType(5, 2)
EXACT_TMP = DecimalType(18, 6)
MEAN = DecimalType(18, 2)
STATE_TOTAL = DecimalType(28, 6)

# Mergeable mean state per device and UTC day.
DAILY_STATE = StructType(
    [
        StructField("id", LongType()),
        StructField("day", DateType()),
        StructField("total", STATE_TOTAL),
        StructField("cnt", LongType()),
    ]
)

ALERT_SINK = StructType(
    [
        StructField("deviceId", StringType()),
        StructField("cnt", LongType()),
        StructField("ts", TimestampNTZType()),
        StructField("t_range", StringType()),
    ]
)

NODE_COUNT_SINK = StructType(
    [
        StructField("ts", LongType()),
        StructField("nodenum", LongType()),
        StructField("groupnum", LongType()),
    ]
)
