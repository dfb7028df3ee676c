"""Streaming runs: restart from a checkpoint, and agreement with the batch jobs."""

import os
import tempfile

from pyspark.sql import functions as F

from clickflow.functions.messages import ACTIVITY_FIELDS, decode_rejects, decode_strict
from clickflow.operators import detect
from clickflow.plans import activity, streams
from clickflow.sources.tables import read_table, read_table_stream
from clickflow.streaming import runners
from oracle import rows_of

ALERT_COLUMNS = ["ip", "problem", "ts", "id", "window_start"]


def alert_rows(df):
    return rows_of([r.asDict() for r in df.select(*ALERT_COLUMNS).collect()], ALERT_COLUMNS)


def test_arrival_stream_restart_equals_one_run(spark, small_dir):
    messages = read_table(spark, small_dir, "activity_messages")
    bounds = messages.agg(F.min("timestamp").alias("lo"), F.max("timestamp").alias("hi")).first()
    cut = bounds.lo + (bounds.hi - bounds.lo) / 2
    now_ms = 1_700_000_000_000
    base = tempfile.mkdtemp(prefix="restart-")
    table = os.path.join(base, "source", "activity_messages.parquet")
    sink, checkpoint = os.path.join(base, "alerts"), os.path.join(base, "checkpoint")
    messages.filter(F.col("timestamp") < F.lit(cut)).write.parquet(table)
    first = streams.run_arrival_alerts(spark, os.path.join(base, "source"), sink, checkpoint, now_ms).count()
    messages.filter(F.col("timestamp") >= F.lit(cut)).write.mode("append").parquet(table)
    restarted = streams.run_arrival_alerts(spark, os.path.join(base, "source"), sink, checkpoint, now_ms)

    once = tempfile.mkdtemp(prefix="once-")
    single = streams.run_arrival_alerts(spark, small_dir, os.path.join(once, "alerts"),
                                        os.path.join(once, "checkpoint"), now_ms)
    assert first > 0
    assert alert_rows(restarted) == alert_rows(single)

    # The stream's result is the batch detector's, less the window still open at the end.
    batch = activity.bot_alerts_arrival_time(spark, small_dir).withColumn("ts", F.lit(now_ms))
    closed = batch.filter(F.col("window_start") + F.expr("INTERVAL 1 MINUTE") <= F.lit(bounds.hi))
    assert alert_rows(single) == alert_rows(closed)


def test_event_time_stream_emits_closed_windows_once(spark, small_dir):
    base = tempfile.mkdtemp(prefix="event-stream-")
    sink, checkpoint = os.path.join(base, "alerts"), os.path.join(base, "checkpoint")
    query = runners.event_time_alert_stream(read_table_stream(spark, small_dir, "activity_messages"),
                                            sink, checkpoint, now=123)
    query.awaitTermination()
    got = spark.read.parquet(sink).select(*ALERT_COLUMNS)
    assert got.count() == got.select("ip", "window_start").distinct().count()
    batch = activity.bot_alerts_event_time(spark, small_dir).withColumn("ts", F.lit(123).cast("long"))
    max_event = detect.with_event_window(
        detect.lenient_activity(read_table(spark, small_dir, "activity_messages"))
    ).filter(F.col("unix_time") < 10**11).agg(F.max("unix_time").alias("m")).first().m
    closed = batch.filter((F.unix_seconds("window_start") + 60 <= max_event - 60)
                          & (F.unix_seconds("window_start") < 10**11))
    assert alert_rows(got) == alert_rows(closed)


def _write_batch(folder, name, rows, mtime, arrival):
    """One parquet file of topic messages (made-up clicks) with a chosen modification time."""
    import datetime as dt

    import pyarrow as pa
    import pyarrow.parquet as pq
    values = [('{"unix_time": %d, "category_id": %d, "ip": "10.9.9.9", "type": "click"}' % (t, c)).encode()
              for t, c in rows]
    n = len(values)
    table = pa.table({
        "key": pa.array([None] * n, pa.binary()),
        "value": pa.array(values, pa.binary()),
        "topic": ["web-activity"] * n,
        "partition": pa.array([0] * n, pa.int32()),
        "offset": pa.array(list(range(n)), pa.int64()),
        "timestamp": pa.array([dt.datetime.fromtimestamp(arrival, dt.timezone.utc)] * n, pa.timestamp("us", tz="UTC")),
        "timestampType": pa.array([0] * n, pa.int32()),
    })
    path = os.path.join(folder, name)
    pq.write_table(table, path)
    os.utime(path, (mtime, mtime))


def _drain(spark, batches, start, arrivals=None):
    """Run a detector with one micro-batch for each list of (epoch second, category)."""
    from clickflow.schemas import ACTIVITY_MESSAGES
    base = tempfile.mkdtemp(prefix="batches-")
    source, sink = os.path.join(base, "source"), os.path.join(base, "alerts")
    os.makedirs(source)
    for i, rows in enumerate(batches):
        _write_batch(source, f"b{i}.parquet", rows, 1_700_000_000 + 10 * i, arrivals[i] if arrivals else 1_735_689_600)
    stream = spark.readStream.schema(ACTIVITY_MESSAGES).option("maxFilesPerTrigger", 1).parquet(source)
    start(stream, sink, os.path.join(base, "checkpoint")).awaitTermination()
    return sink


def test_event_from_the_future_does_not_silence_the_detector(spark):
    attack = [(1000 + c, c) for c in range(8)]
    sink = _drain(spark, [[(60_000_000_000, 1), (900, 1)], [(901, 1)], attack, [(5000, 1)], [(5001, 1)]],
                  lambda *a: runners.event_time_alert_stream(*a, now=1))
    got = {(r.s, r.problem) for r in spark.read.parquet(sink).select(
        F.unix_seconds("window_start").alias("s"), "problem").collect()}
    assert (960, "Frequent category switch") in got


def test_minute_from_a_slow_partition_counts_whole(spark):
    sent = []
    sink = _drain(spark, [[(1, 1), (1, 2), (1, 3)], [(1, 1)], [(1, 4), (1, 5), (1, 6)]],
                  lambda *a: runners.arrival_time_alert_stream(*a, now_ms=1, append=lambda b, i: sent.append(b.count())),
                  arrivals=[600, 900, 610])
    got = {(r.s, r.problem) for r in runners.arrival_alerts(spark, sink, 1).select(
        F.unix_seconds("window_start").alias("s"), "problem").collect()}
    assert got == {(600, "Frequent category switch")}
    assert sent == [0, 0, 1]


def test_jobs_write_what_they_return(spark, small_dir):
    for job in (activity.activity_to_topic, activity.bot_alerts_event_time, activity.bot_alerts_arrival_time,
                activity.alert_upsert):
        sent = []
        got = job(spark, small_dir, lambda batch, _: sent.append(batch.count()))
        assert got.inputFiles() and sent == [got.count()] and sent[0] > 0
    sent = []
    activity.feed_file_alerts(spark, small_dir, lambda batch, _: sent.append(batch.count()))
    assert sent == [read_table(spark, small_dir, "feed_lines").count()]


def test_feed_publishing_resumes_without_repeats(spark, small_dir):
    lines = read_table(spark, small_dir, "feed_lines")
    base = tempfile.mkdtemp(prefix="feed-")
    table = os.path.join(base, "feed_lines.parquet")
    sink, checkpoint = os.path.join(base, "topic"), os.path.join(base, "checkpoint")
    lines.filter(F.col("line_no") % 2 == 0).write.parquet(table)
    runners.lines_to_topic_stream(read_table_stream(spark, base, "feed_lines"), sink, checkpoint).awaitTermination()
    lines.filter(F.col("line_no") % 2 == 1).write.mode("append").parquet(table)
    runners.lines_to_topic_stream(read_table_stream(spark, base, "feed_lines"), sink, checkpoint).awaitTermination()
    published = spark.read.parquet(sink).select("file", "line_no", "value")
    assert published.count() == lines.count()
    expected = lines.select("file", "line_no", F.encode("value", "UTF-8").alias("value"))
    assert published.exceptAll(expected).count() == 0 and expected.exceptAll(published).count() == 0


def test_ingest_keeps_no_messages_in_memory(spark, small_dir, monkeypatch):
    """Every message of the topic is in one of the two tables, though none was persisted."""
    from pyspark.sql.classic.dataframe import DataFrame

    monkeypatch.delattr(DataFrame, "persist")
    base = tempfile.mkdtemp(prefix="ingest-")
    runners.activity_ingest_stream(read_table_stream(spark, small_dir, "activity_messages"), base, f"{base}/checkpoint").awaitTermination()
    text = detect.message_text(read_table(spark, small_dir, "activity_messages"))
    records, rejects = spark.read.parquet(f"{base}/records"), spark.read.parquet(f"{base}/quarantine")
    place = ["topic", "partition", "offset"]
    for stored, want, columns in ((records, decode_strict(text), [*place, *ACTIVITY_FIELDS]), (rejects, decode_rejects(text), [*place, "raw", "reason"])):
        assert sorted(map(str, stored.select(columns).collect())) == sorted(map(str, want.select(columns).collect())) != []


def test_detector_and_early_events_share_one_decoding(spark, small_dir, monkeypatch):
    decoded, decode = [], detect.lenient_activity
    monkeypatch.setattr(detect, "lenient_activity", lambda messages: decoded.append(1) or decode(messages))
    found = alert_rows(streams.bot_alerts_event_time_stream(spark, small_dir))
    assert len(decoded) == 1
    base = tempfile.mkdtemp(prefix="direct-")
    now = streams._latest_arrival(spark, small_dir, "s")
    runners.event_time_alert_stream(read_table_stream(spark, small_dir, "activity_messages"), f"{base}/alerts", f"{base}/checkpoint",
                                    now=now).awaitTermination()
    assert found == alert_rows(spark.read.parquet(f"{base}/alerts"))
