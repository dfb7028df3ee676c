"""Streaming jobs over the stored tables read as file streams.

Each function starts a Structured Streaming query over a table of ``data_dir`` (every
file of the table is stream input), drains it with an ``availableNow`` trigger, and
returns the sink table it wrote under the shared checkpoint folder
(``spark.checkpoint.dir``). Checkpoints live beside the sink, so a job that is started
again on the same folders resumes where it stopped.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BinaryType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)

from clickflow.runtime import run_dir
from clickflow.schemas import ALERTS
from clickflow.sources.tables import read_table, read_table_stream
from clickflow.sources.topics import read_batches
from clickflow.streaming import runners

def _latest_arrival(spark: SparkSession, data_dir: str, unit: str) -> int:
    """Detection time for a replayed topic: the newest arrival (one aggregate row)."""
    ts = F.max("timestamp")
    now = F.unix_seconds(ts) if unit == "s" else F.unix_millis(ts)
    row = read_table(spark, data_dir, "activity_messages").agg(now.alias("now")).first()
    return int(row["now"]) if row and row["now"] is not None else 0


def run_arrival_alerts(spark: SparkSession, source_dir: str, sink: str, checkpoint: str,
                       now_ms: int | None) -> DataFrame:
    """Drain the arrival-time detector over the messages under ``source_dir`` and return
    the alert table. Called again with the same folders, it resumes from the checkpoint."""
    stream = read_table_stream(spark, source_dir, "activity_messages")
    query = runners.arrival_time_alert_stream(stream, sink, checkpoint, now_ms=now_ms)
    query.awaitTermination()
    return runners.arrival_alerts(spark, sink, now_ms)


def _read_sink(spark: SparkSession, sink: str, schema: StructType) -> DataFrame:
    if not _exists(spark, sink):
        return spark.createDataFrame([], schema)
    return read_batches(spark, sink, schema)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def bot_alerts_arrival_time_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival-time alerts from the activity topic read as a checkpointed stream; the
    window holding the newest arrival stays open."""
    base = run_dir(spark, "arrival-alerts")
    now_ms = _latest_arrival(spark, data_dir, "ms")
    return run_arrival_alerts(spark, data_dir, os.path.join(base, "alerts"),
                              os.path.join(base, "checkpoint"), now_ms)


def bot_alerts_event_time_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event-time alerts from the activity topic read as a stream with a one-minute
    watermark; each closed window's alerts are appended once. Events dated ahead of their arrival,
    which would spoil the watermark, are stored beside them."""
    base = run_dir(spark, "event-alerts")
    sink, checkpoint = os.path.join(base, "alerts"), os.path.join(base, "checkpoint")
    now = _latest_arrival(spark, data_dir, "s")
    decoded = os.path.join(base, "activity")
    runners.decoded_activity_stream(read_table_stream(spark, data_dir, "activity_messages"), decoded,
                                    os.path.join(base, "activity-checkpoint")).awaitTermination()
    runners.event_time_alert_stream(runners.stored_activity(spark, decoded), sink, checkpoint, now=now).awaitTermination()
    runners.early_event_stream(runners.stored_activity(spark, decoded), os.path.join(base, "early"),
                               os.path.join(base, "early-checkpoint")).awaitTermination()
    return _read_sink(spark, sink, ALERTS)


INGEST_SCHEMA = StructType([
    StructField("topic", StringType()), StructField("partition", IntegerType()),
    StructField("offset", LongType()), StructField("ip", StringType()), StructField("type", StringType()),
    StructField("unix_time", LongType()), StructField("category_id", LongType()),
    StructField("event_time", TimestampType()),
])


def activity_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed activity table written by the checkpointed ingest stream (rejects go to a
    quarantine table beside it)."""
    base = run_dir(spark, "activity-ingest")
    sink, checkpoint = os.path.join(base, "tables"), os.path.join(base, "checkpoint")
    query = runners.activity_ingest_stream(read_table_stream(spark, data_dir, "activity_messages"),
                                           sink, checkpoint)
    query.awaitTermination()
    return _read_sink(spark, os.path.join(sink, "records"), INGEST_SCHEMA)


def _latest_batch(spark: SparkSession, sink: str, schema: StructType) -> DataFrame:
    """The newest ``batch=<id>`` folder of a complete-mode sink (the current result)."""
    if not _exists(spark, sink):
        return spark.createDataFrame([], schema)
    df = spark.read.parquet(sink)
    newest = df.agg(F.max("batch")).scalar()
    return df.filter(F.col("batch") == newest).select(*[f.name for f in schema.fields])


TRAFFIC_SCHEMA = StructType([
    StructField("category_id", LongType()), StructField("window_start", TimestampType()),
    StructField("events", LongType()), StructField("clicks", LongType()),
    StructField("views", LongType()), StructField("ips", LongType()),
])


def category_minute_traffic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running per-category, per-minute traffic counts kept by a stream."""
    base = run_dir(spark, "category-traffic")
    sink, checkpoint = os.path.join(base, "result"), os.path.join(base, "checkpoint")
    query = runners.category_minute_traffic_stream(
        read_table_stream(spark, data_dir, "activity_messages"), sink, checkpoint)
    query.awaitTermination()
    return _latest_batch(spark, sink, TRAFFIC_SCHEMA)


SESSION_WINDOW_SCHEMA = StructType([
    StructField("userId", StringType()), StructField("category", StringType()),
    StructField("sessionStart", TimestampType()), StructField("sessionEnd", TimestampType()),
    StructField("events", LongType()),
])


def streaming_gap_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-minute session windows per user and category, kept by a stream."""
    base = run_dir(spark, "session-windows")
    sink, checkpoint = os.path.join(base, "result"), os.path.join(base, "checkpoint")
    query = runners.session_window_stream(read_table_stream(spark, data_dir, "click_events"), sink, checkpoint)
    query.awaitTermination()
    return _latest_batch(spark, sink, SESSION_WINDOW_SCHEMA)


def probe_records_per_interval_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probe messages and valid records per five-second arrival span, summed over the counts that a
    stream stores for each micro-batch."""
    base = run_dir(spark, "probe-counter")
    sink, checkpoint = os.path.join(base, "counts"), os.path.join(base, "checkpoint")
    runners.probe_counter_stream(read_table_stream(spark, data_dir, "activity_messages"), sink, checkpoint).awaitTermination()
    return runners.probe_intervals(runners.probe_log(spark, sink))


def topic_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether every message of both topics was delivered, per partition, from the counts that a
    stream stores for each micro-batch."""
    base = run_dir(spark, "delivery-audit")
    sink, checkpoint = os.path.join(base, "counts"), os.path.join(base, "checkpoint")
    runners.delivery_audit_stream(read_table_stream(spark, data_dir, "activity_messages"), sink, checkpoint).awaitTermination()
    return runners.delivery_report(runners.delivery_log(spark, sink))


def activity_prior_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity records as they arrive, each with the latest earlier alert of its address, so that
    repeat offenders can be treated differently."""
    base = run_dir(spark, "prior-alerts")
    sink, checkpoint = os.path.join(base, "records"), os.path.join(base, "checkpoint")
    runners.prior_alerts_stream(read_table_stream(spark, data_dir, "activity_messages"), read_table(spark, data_dir, "alert_store"),
                                sink, checkpoint).awaitTermination()
    return runners.prior_alerts_log(spark, sink).read()


FEED_MESSAGE_SCHEMA = StructType([
    StructField("file", StringType()), StructField("line_no", LongType()),
    StructField("key", BinaryType()), StructField("value", BinaryType()),
])


def feed_lines_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every tailed feed line published as one message (NULL key, the line's bytes), by a
    checkpointed stream: lines published before a stop are not published again."""
    base = run_dir(spark, "feed-to-topic")
    sink, checkpoint = os.path.join(base, "topic"), os.path.join(base, "checkpoint")
    query = runners.lines_to_topic_stream(read_table_stream(spark, data_dir, "feed_lines"), sink, checkpoint)
    query.awaitTermination()
    return _read_sink(spark, sink, FEED_MESSAGE_SCHEMA)
