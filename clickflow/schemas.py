"""Explicit schemas of the input tables and records; nothing is inferred."""

from pyspark.sql.types import (BinaryType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)

CLICK_EVENTS = StructType([
    StructField("category", StringType()),
    StructField("product", StringType()),
    StructField("userId", StringType()),
    StructField("eventTime", TimestampType()),
    StructField("eventType", StringType()),
])

CLICK_COLUMNS = [f.name for f in CLICK_EVENTS.fields]

CLICK_CSV_LINES = StructType([
    StructField("file", StringType()),
    StructField("line_no", LongType()),
    StructField("line", StringType()),
])

ACTIVITY_MESSAGES = StructType([
    StructField("key", BinaryType()),
    StructField("value", BinaryType()),
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
    StructField("timestampType", IntegerType()),
])

FEED_LINES = StructType([
    StructField("file", StringType()),
    StructField("line_no", LongType()),
    StructField("value", StringType()),
])

ALERT_STORE = StructType([
    StructField("id", LongType()),
    StructField("ip", StringType()),
    StructField("problem", StringType()),
    StructField("ts", LongType()),
    StructField("window_start", TimestampType()),
])

# The activity record carried by each message.
ACTIVITY = StructType([
    StructField("type", StringType()),
    StructField("ip", StringType()),
    StructField("unix_time", LongType()),
    StructField("category_id", LongType()),
])

ALERT_COLUMNS = ["ip", "problem", "ts", "id", "window_start"]
ALERTS = StructType([ALERT_STORE[name] for name in ALERT_COLUMNS])

TABLES = {
    "click_events": CLICK_EVENTS,
    "click_csv_lines": CLICK_CSV_LINES,
    "activity_messages": ACTIVITY_MESSAGES,
    "feed_lines": FEED_LINES,
    "alert_store": ALERT_STORE,
}
