"""Structured Streaming versions of the detectors, ingest and counters.

Every runner takes a streaming DataFrame of topic messages (Kafka layout) or click
events, a sink folder and a checkpoint folder, and returns the started query. Sinks are
written with ``foreachBatch`` one folder per batch id, so a retried batch replaces its
own output and a restart from the checkpoint neither loses nor repeats rows. Triggers
default to ``availableNow`` (drain what is there, then stop); pass
``processing_time="5 seconds"`` for a continuously running job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType, TimestampType

from clickflow.functions.columns import MILLIS_THRESHOLD, epoch_to_time, floor_to
from clickflow.functions.messages import ACTIVITY_FIELDS, decode_strict, decode_with_status
from clickflow.operators import detect
from clickflow.operators.as_of import latest_by_then
from clickflow.schemas import ACTIVITY, ACTIVITY_MESSAGES, ALERTS
from clickflow.sources.change_log import ChangeLog, KeyedTable
from clickflow.sources.text_files import number_lines
from clickflow.sources.topics import batch_writer, lines_to_messages

WINDOW = "1 minute"


def _start(df: DataFrame, sink: str, checkpoint: str, mode: str = "append",
           processing_time: str | None = None, write=None) -> StreamingQuery:
    writer = (df.writeStream.outputMode(mode).foreachBatch(write or batch_writer(sink))
                .option("checkpointLocation", checkpoint))
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    else:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _window_alerts(counts: DataFrame, now: int | None, ts_unit: str, integer_ratio: bool) -> DataFrame:
    judged = detect.classify_activity(counts.withColumn("window_start", F.col("w.start")),
                                      integer_ratio=integer_ratio)
    return detect.alert_rows(detect.keep_flagged(judged), now, ts_unit, "stable")


def decoded_activity_stream(message_stream: DataFrame, sink: str, checkpoint: str,
                            processing_time: str | None = None) -> StreamingQuery:
    """Store the leniently decoded activity of the detector topic, so that several streams can read it
    (see :func:`stored_activity`) and each message is decoded once."""
    return _start(detect.lenient_activity(message_stream), sink, checkpoint, "append", processing_time)


def stored_activity(spark: SparkSession, sink: str) -> DataFrame:
    """What :func:`decoded_activity_stream` stores in ``sink``, as a stream."""
    schema = StructType([*[ACTIVITY_MESSAGES[n] for n in ("topic", "partition", "offset", "timestamp")],
                         *[ACTIVITY[n] for n in ACTIVITY_FIELDS]])
    return spark.readStream.schema(schema).parquet(sink).select(*schema.names)


def _lenient(stream: DataFrame) -> DataFrame:
    return detect.lenient_activity(stream) if "value" in stream.columns else stream


def event_time_alert_stream(message_stream: DataFrame, sink: str, checkpoint: str,
                            now: int | None = None, delay: str = "1 minute",
                            max_lead: int = 60, append=None,
                            processing_time: str | None = None, size: str = WINDOW,
                            slide: str | None = None, distinct: str = "exact") -> StreamingQuery:
    """Event-time detector on a stream of messages or of :func:`stored_activity`: lenient decode, watermark ``delay`` on event time,
    one-minute tumbling windows per address, each closed window's alerts appended once.

    Events dated more than ``max_lead`` seconds after their arrival are left out before the
    watermark: one such value would move the watermark ahead and make every later event late.
    The observed metric ``event_times`` counts them, and :func:`early_event_stream` stores them.
    ``append``, a ``foreachBatch`` function such as ``cassandra_writer``, replaces the table in
    ``sink``. Distinct categories are counted by two aggregations in a row, first per category, so
    state holds one small row per address and category and no sets; ``distinct="approx"`` uses a
    HyperLogLog sketch instead. ``size`` and ``slide`` set the window (tumbling when ``slide`` is None)."""
    activity = _lenient(message_stream)
    ahead = F.col("unix_time") > F.unix_seconds("timestamp") + max_lead
    activity = activity.observe("event_times", F.count_if(ahead).alias("ahead")).filter(~ahead).withColumn(
        "event_time", epoch_to_time("unix_time")).filter(F.col("event_time").isNotNull())
    window = F.window("event_time", size, slide) if slide else F.window("event_time", size)
    counts = detect.activity_counts(
        activity.withWatermark("event_time", delay).withColumn("w", window),
        keys=("w", "ip"), distinct=distinct)
    alerts = _window_alerts(counts, now, "s", integer_ratio=False)
    return _start(alerts, sink, checkpoint, "append", processing_time, append)


def early_event_stream(message_stream: DataFrame, sink: str, checkpoint: str, max_lead: int = 60,
                       processing_time: str | None = None) -> StreamingQuery:
    """Store the events that :func:`event_time_alert_stream` leaves out, as dated more than
    ``max_lead`` seconds after their arrival, with ``lead``, by how many seconds."""
    activity = _lenient(message_stream)
    lead = F.try_subtract("unix_time", F.unix_seconds("timestamp"))
    return _start(activity.withColumn("lead", lead).filter(F.col("lead") > max_lead), sink, checkpoint, "append", processing_time)


class ArrivalMinutes:
    """State of the arrival-time detector under ``folder``, one entry per micro-batch: counts of the
    minutes that may still change, how far each topic partition has come, and the alert table.

    A minute is closed when every partition has arrived past its end, so one that lags still counts.
    Counts stay for ``grace`` seconds after that, in case a message comes out of order, and are then
    left behind. ``append``, a ``foreachBatch`` function such as ``cassandra_writer``, also gets the
    alerts that each entry adds."""

    COUNTS = StructType([ALERTS["ip"], ALERTS["window_start"], ACTIVITY["category_id"],
                         *[StructField(n, LongType()) for n in ("rows", "events", "clicks", "views")]])
    MARKS = StructType([ACTIVITY_MESSAGES[n] for n in ("topic", "partition", "timestamp")])

    def __init__(self, spark: SparkSession, folder: str, now_ms: int | None = None, grace: int = 600, append=None):
        self.spark, self.now_ms, self.grace, self.append = spark, now_ms, grace, append
        self.counts = ChangeLog(spark, f"{folder}/counts", self.COUNTS)
        self.marks = ChangeLog(spark, f"{folder}/marks", self.MARKS)
        self.alerts = KeyedTable(spark, f"{folder}/alerts", ALERTS)

    def _closed(self, marks: DataFrame, drained: bool) -> int:
        """The second up to which all minutes are complete."""
        latest = F.unix_seconds(F.max("timestamp") if drained else F.min("timestamp"))
        return marks.agg(latest).first()[0] or 0

    def _judged(self, counts: DataFrame, closed: int) -> DataFrame:
        ended = counts.filter(F.unix_seconds("window_start") + detect.WINDOW_SECONDS <= closed)
        flagged = detect.keep_flagged(detect.classify_activity(detect.merge_category_counts(ended), integer_ratio=True))
        return detect.alert_rows(flagged, self.now_ms, "ms", "stable")

    def advance(self, messages: DataFrame, batch_id: int, drained: bool = False) -> None:
        """Count the messages of a micro-batch, and add alerts that are new or have changed.

        After the last batch of a topic that was read to its end, ``drained`` closes every minute up
        to the latest arrival. Numbers are even for batches and odd for such ends between them, so a
        batch that runs again starts from the same state."""
        number = 2 * batch_id + drained
        earlier = max((n for n in self.counts.folders() if n < number), default=-1)
        marks, closed = self.marks.read([earlier]), 0
        before = self.counts.read([earlier])
        if earlier >= 0:
            closed = self._closed(marks, earlier % 2 == 1)
            before = before.filter(F.unix_seconds("window_start") + detect.WINDOW_SECONDS + self.grace > closed)
        new = detect.category_counts(detect.with_arrival_window(detect.strict_activity(messages)))
        sums = [F.sum(n).alias(n) for n in ("rows", "events", "clicks", "views")]
        marks = self.marks.append(marks.union(messages.select(*self.MARKS.names)).groupBy("topic", "partition")
                                  .agg(F.max("timestamp").alias("timestamp")), number)
        after = self.counts.append(before.unionByName(new).groupBy("ip", "window_start", "category_id").agg(*sums), number)
        known = self._judged(before, closed).select("id", "problem")
        added = self.alerts.upsert(self._judged(after, self._closed(marks, drained)).join(known, ["id", "problem"], "left_anti"))
        if self.append:
            self.append(added, batch_id)


def arrival_time_alert_stream(message_stream: DataFrame, sink: str, checkpoint: str, now_ms: int | None = None,
                              append=None, processing_time: str | None = None) -> StreamingQuery:
    """Arrival-time detector on a stream: strict decode, one-minute windows of the arrival time and
    integer ratio. Each alert is added to the keyed table of :class:`ArrivalMinutes` once, when its
    minute is closed, and passed to ``append`` then."""
    def write(batch: DataFrame, batch_id: int) -> None:
        ArrivalMinutes(batch.sparkSession, sink, now_ms, append=append).advance(batch, batch_id)

    writer = message_stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()


def arrival_alerts(spark: SparkSession, sink: str, now_ms: int | None = None, append=None) -> DataFrame:
    """All alerts in ``sink`` after a stream has read its topic to the end and stopped, those of
    minutes that ended by the latest arrival included."""
    minutes = ArrivalMinutes(spark, sink, now_ms, append=append)
    last = max(minutes.counts.folders(), default=-1)
    if last >= 0 and last % 2 == 0:
        minutes.advance(spark.createDataFrame([], ACTIVITY_MESSAGES), last // 2, drained=True)
    return minutes.alerts.read()


def activity_ingest_stream(message_stream: DataFrame, sink: str, checkpoint: str,
                           topic: str = detect.DETECTOR_TOPIC,
                           processing_time: str | None = None) -> StreamingQuery:
    """Decode the topic into a typed activity table and quarantine everything else.

    Each micro-batch writes ``records/batch=<id>`` (whole records, replays included, with
    ``event_time`` from ``unix_time`` in seconds, NULL beyond year 9999) and
    ``quarantine/batch=<id>`` (raw text and reason), both from ``decoded/batch=<id>``, which is not
    needed once they are there."""
    raw = message_stream.filter(F.col("topic") == topic).select("topic", "partition", "offset", "value")

    def write(batch: DataFrame, batch_id: int) -> None:
        # Decode inside the batch, so a source with few partitions is spread over all cores.
        text = detect.message_text(batch, None, keep=("topic", "partition", "offset"))
        # Each message is decoded once, into files: kept in memory, the texts of a whole split would be
        # one block, many times larger than the compressed split.
        decoded = decode_with_status(text).withColumn("text", F.when(~F.col("complete"), F.col("text")))
        decoded.write.mode("overwrite").parquet(f"{sink}/decoded/batch={batch_id}")
        status = batch.sparkSession.read.schema(decoded.schema).parquet(f"{sink}/decoded/batch={batch_id}")
        records = status.filter(F.col("complete")).select(
            "topic", "partition", "offset", "ip", "type", "unix_time", "category_id",
            epoch_to_time("unix_time").alias("event_time"))
        rejects = status.filter(~F.col("complete")).select(
            "topic", "partition", "offset", F.col("text").alias("raw"), "reason")
        records.write.mode("overwrite").parquet(f"{sink}/records/batch={batch_id}")
        rejects.write.mode("overwrite").parquet(f"{sink}/quarantine/batch={batch_id}")

    writer = (raw.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint))
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()


def prior_alerts_log(spark: SparkSession, sink: str) -> ChangeLog:
    return ChangeLog(spark, sink, StructType([
        *[ACTIVITY_MESSAGES[n] for n in ("partition", "offset")], *[ACTIVITY[n] for n in ("ip", "type", "unix_time", "category_id")],
        StructField("alert_id", LongType()), StructField("alert_problem", StringType()), StructField("alert_window_start", TimestampType())]))


def prior_alerts_stream(message_stream: DataFrame, alerts: DataFrame, sink: str, checkpoint: str,
                        topic: str = detect.DETECTOR_TOPIC, processing_time: str | None = None) -> StreamingQuery:
    """Store every whole record in :func:`prior_alerts_log` with the latest of ``alerts`` for its address
    whose minute was over by the record's time. A batch that runs again after a stop counts once."""
    log = prior_alerts_log(message_stream.sparkSession, sink)
    # Times in milliseconds. Seconds so long ago that they would overflow lie before any alert.
    sent = F.when(F.col("unix_time") >= MILLIS_THRESHOLD, F.col("unix_time")).otherwise(
        F.greatest("unix_time", F.lit(-10**13)) * 1000)
    over = F.ceil(F.unix_micros("window_start") / F.lit(1000)) + detect.WINDOW_SECONDS * 1000

    def write(batch: DataFrame, batch_id: int) -> None:
        records = decode_strict(detect.message_text(batch, topic, keep=("partition", "offset")))
        found = latest_by_then(records, alerts, "ip", sent, over, F.struct("window_start", "id", "problem"), "alert")
        log.append(found.select("*", *[F.col(f"alert.{n}").alias(f"alert_{n}") for n in ("id", "problem", "window_start")]), batch_id)

    return _start(message_stream, sink, checkpoint, "append", processing_time, write)


def category_minute_traffic_stream(message_stream: DataFrame, sink: str, checkpoint: str,
                                   processing_time: str | None = None) -> StreamingQuery:
    """Running per (category_id, event-time minute) counts: events, clicks, views and
    distinct addresses. Complete output: every micro-batch writes the whole, updated
    table to ``sink/batch=<id>``; the newest batch folder is the current result."""
    activity = detect.lenient_activity(message_stream).filter(
        F.col("unix_time").isNotNull() & F.col("category_id").isNotNull()
        & (F.col("unix_time") < MILLIS_THRESHOLD))
    activity = activity.withColumn("window_start", epoch_to_time(F.try_subtract("unix_time", F.pmod("unix_time", F.lit(60)))))
    counts = activity.groupBy("category_id", "window_start").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("type") == "click").alias("clicks"),
        F.count_if(F.col("type") == "view").alias("views"),
        F.size(F.collect_set("ip")).cast("long").alias("ips"))
    return _start(counts, sink, checkpoint, "complete", processing_time)


def session_window_stream(click_stream: DataFrame, sink: str, checkpoint: str, gap: str = "5 minutes",
                          processing_time: str | None = None) -> StreamingQuery:
    """Gap sessions kept as streaming session windows per (userId, category).

    Events at most ``gap`` apart share a session; a session ends at its last event plus
    ``gap``. Complete output keeps every session current, so no out-of-order event is
    dropped; the newest ``sink/batch=<id>`` folder is the current result."""
    events = click_stream.filter(F.col("eventTime").isNotNull() & F.col("userId").isNotNull()
                                 & F.col("category").isNotNull())
    sessions = events.groupBy(F.session_window("eventTime", gap).alias("s"), "userId", "category").agg(
        F.count(F.lit(1)).alias("events"))
    out = sessions.select("userId", "category", F.col("s.start").alias("sessionStart"),
                          F.col("s.end").alias("sessionEnd"), "events")
    return _start(out, sink, checkpoint, "complete", processing_time)


def _count_batches(stream: DataFrame, log: ChangeLog, checkpoint: str, count, processing_time: str | None) -> StreamingQuery:
    """Store what ``count`` finds in each micro-batch under the batch's number, ``batch``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        log.append(count(batch).withColumn("batch", F.lit(batch_id).cast("long")), batch_id)

    return _start(stream, log.path, checkpoint, "append", processing_time, write)


def batch_counts(log: ChangeLog) -> DataFrame:
    """Messages and valid records of every micro-batch that a counting stream has stored in ``log``."""
    return log.read().groupBy("batch").agg(F.sum("messages").alias("messages"), F.sum("records").alias("records"))


def probe_log(spark: SparkSession, sink: str) -> ChangeLog:
    return ChangeLog(spark, sink, StructType([StructField("batch", LongType()), StructField("interval_start", TimestampType()),
                                              StructField("messages", LongType()), StructField("records", LongType())]))


def probe_counter_stream(message_stream: DataFrame, sink: str, checkpoint: str,
                         topic: str = detect.PROBE_TOPIC, interval: int = 5,
                         processing_time: str | None = None) -> StreamingQuery:
    """Probe messages and valid records per micro-batch and ``interval``-second arrival span, stored
    in :func:`probe_log`. Each batch adds its own counts, which :func:`probe_intervals` sums up."""
    def count(batch: DataFrame) -> DataFrame:
        status = decode_with_status(detect.message_text(batch, topic, keep=("timestamp",)))
        return status.groupBy(floor_to("timestamp", interval).alias("interval_start")).agg(
            F.count(F.lit(1)).alias("messages"), F.count_if(F.col("complete")).alias("records"))

    return _count_batches(message_stream, probe_log(message_stream.sparkSession, sink), checkpoint, count, processing_time)


def probe_intervals(log: ChangeLog) -> DataFrame:
    return log.read().groupBy("interval_start").agg(F.sum("messages").alias("messages"), F.sum("records").alias("records"))


def delivery_log(spark: SparkSession, sink: str) -> ChangeLog:
    return ChangeLog(spark, sink, StructType([
        StructField("batch", LongType()), ACTIVITY_MESSAGES["topic"], ACTIVITY_MESSAGES["partition"],
        *[StructField(n, LongType()) for n in ("range", "messages", "records", "first_offset", "last_offset")],
        StructField("last_arrival", TimestampType()), StructField("offsets", BinaryType())]))


def delivery_audit_stream(message_stream: DataFrame, sink: str, checkpoint: str,
                          processing_time: str | None = None) -> StreamingQuery:
    """Count messages and valid records of every topic partition as they arrive, into :func:`delivery_log`.

    Offsets are kept as bitmaps, one bit a message, so :func:`delivery_report` knows the missing ones
    exactly, however the stream was cut into batches."""
    def count(batch: DataFrame) -> DataFrame:
        status = decode_with_status(detect.message_text(batch, None))
        return status.groupBy("topic", "partition", F.bitmap_bucket_number("offset").alias("range")).agg(
            F.count(F.lit(1)).alias("messages"), F.count_if(F.col("complete")).alias("records"),
            F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"), F.max("timestamp").alias("last_arrival"),
            F.bitmap_construct_agg(F.bitmap_bit_position("offset")).alias("offsets"))

    return _count_batches(message_stream, delivery_log(message_stream.sparkSession, sink), checkpoint, count, processing_time)


def delivery_report(log: ChangeLog) -> DataFrame:
    """Per topic partition: messages, records, first and last offset, how many between are missing,
    and the last arrival."""
    totals = [F.sum("messages").alias("messages"), F.sum("records").alias("records"), F.min("first_offset").alias("first_offset"),
              F.max("last_offset").alias("last_offset"), F.max("last_arrival").alias("last_arrival")]
    ranges = log.read().groupBy("topic", "partition", "range").agg(*totals, F.bitmap_count(F.bitmap_or_agg("offsets")).alias("present"))
    whole = ranges.groupBy("topic", "partition").agg(*totals, F.sum("present").alias("present"))
    missing = F.col("last_offset") - F.col("first_offset") + 1 - F.col("present")
    return whole.select("topic", "partition", "messages", "records", "first_offset", "last_offset", missing.alias("missing"), "last_arrival")


def lines_to_topic_stream(line_stream: DataFrame, sink: str, checkpoint: str, publish=None,
                          processing_time: str | None = None) -> StreamingQuery:
    """Publish each new feed line as a message (NULL key, the line's bytes) to a table of messages in
    ``sink`` or by ``publish`` (see ``topic_writer``). Lines come numbered, or from
    :func:`text_file_lines`, and are numbered here.

    Either writer gets every file's lines in one task and in their order. The
    checkpoint records which lines were published, so a restart resumes after them."""
    def write(batch: DataFrame, batch_id: int) -> None:
        lines = batch if "line_no" in batch.columns else number_lines(batch)
        (publish or batch_writer(sink))(
            lines_to_messages(lines).repartition("file").sortWithinPartitions("file", "line_no"), batch_id)

    return _start(line_stream, sink, checkpoint, "append", processing_time, write)
