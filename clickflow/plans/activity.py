"""Activity-topic jobs over ``activity_messages``: decoding, detectors and monitoring.

The detectors take a detection time ``now``. Without one, a job uses the arrival time of
the newest message it reads (a deterministic stand-in for the wall clock of a batch run
that has just consumed everything), so re-running a job gives the same alerts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickflow.functions.columns import (MILLIS_THRESHOLD, epoch_to_time, epoch_window_start, estimated_distinct,
                                         floor_to, hour_start, utc_day)
from clickflow.functions.messages import (ACTIVITY_FIELDS, decode_lenient, decode_rejects, decode_repaired, decode_strict,
                                          decode_with_status, payload_text)
from clickflow.operators import alerts, detect
from clickflow.runtime import shared_dir
from clickflow.schemas import ALERTS
from clickflow.sources.change_log import KeyedTable
from clickflow.sources.tables import read_table
from clickflow.sources.topics import deliver, encode_records, lines_to_messages

ID_COLUMNS = ["topic", "partition", "offset"]
DECODED_COLUMNS = ["topic", "partition", "offset", "ip", "type", "unix_time", "category_id"]


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "activity_messages")


def latest_arrival(messages_df: DataFrame, unit: str = "s") -> Column:
    """The newest arrival time as epoch seconds or milliseconds, as a scalar subquery
    (one aggregate over the timestamp column, evaluated once)."""
    ts = F.max("timestamp")
    now = F.unix_seconds(ts) if unit == "s" else F.unix_millis(ts)
    return messages_df.agg(now.alias("now")).scalar()


def _with_now(alerts_df: DataFrame, messages_df: DataFrame, unit: str) -> DataFrame:
    """Set ``ts`` to the data-derived detection time."""
    return alerts_df.withColumn("ts", latest_arrival(messages_df, unit))


def _text(spark: SparkSession, data_dir: str, topic: str | None) -> DataFrame:
    return detect.message_text(messages(spark, data_dir), topic, keep=ID_COLUMNS)


# --- decoding -----------------------------------------------------------------------------

def activity_decode_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message of both topics with its four fields (NULL where absent or no record)."""
    return decode_lenient(_text(spark, data_dir, None)).select(*DECODED_COLUMNS)


def activity_decode_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages of both topics that carry a whole record."""
    return decode_strict(_text(spark, data_dir, None)).select(*DECODED_COLUMNS)


def activity_decode_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that strict decoding drops, with raw text and reason."""
    return decode_rejects(_text(spark, data_dir, None)).select(*ID_COLUMNS, "raw", "reason")


def activity_reject_repair(spark: SparkSession, data_dir: str, publish=None) -> DataFrame:
    """Rejected messages of the detector topic that hold a whole record behind quotes too many, as
    new messages, stored and sent on by ``publish``, so that the detectors see this traffic."""
    rejects = decode_rejects(_text(spark, data_dir, detect.DETECTOR_TOPIC)).drop("reason")
    repaired = encode_records(decode_repaired(rejects, keep=["partition", "offset"]))
    return deliver(repaired.select("partition", "offset", *ACTIVITY_FIELDS, "key", "value"), "repaired-activity", publish)


def activity_to_topic(spark: SparkSession, data_dir: str, publish=None) -> DataFrame:
    """Whole records of the detector topic re-serialised as JSON message values, stored as a
    table of messages and sent on by ``publish`` (see ``topic_writer``)."""
    records = decode_strict(_text(spark, data_dir, detect.DETECTOR_TOPIC))
    return deliver(encode_records(records).select(*ID_COLUMNS, "key", "value"), "activity-topic", publish)


def activity_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic: messages, complete and incomplete records, junk, millisecond epochs and
    repeated payloads (messages minus distinct non-NULL values)."""
    msgs = messages(spark, data_dir)
    status = decode_with_status(detect.message_text(msgs, None, keep=["topic"]))
    per_topic = status.groupBy("topic").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("complete")).alias("complete"),
        F.count_if(F.col("is_record") & ~F.col("complete")).alias("incomplete"),
        F.count_if(~F.col("is_record")).alias("junk"),
        F.count_if(F.col("complete") & (F.col("unix_time") >= MILLIS_THRESHOLD)).alias("ms_epoch"),
    )
    # Distinct non-NULL payloads; Spark aggregates (topic, value) first, so no topic's
    # values gather in one task.
    distinct_values = msgs.groupBy("topic").agg(F.count_distinct("value").alias("_distinct"))
    return per_topic.join(distinct_values, "topic", "left").select(
        "topic", "messages", "complete", "incomplete", "junk", "ms_epoch",
        (F.col("messages") - F.coalesce(F.col("_distinct"), F.lit(0))).alias("repeated"))


# --- event-time detector ------------------------------------------------------------------

def _event_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return detect.with_event_window(detect.lenient_activity(messages(spark, data_dir)))


def _partitions(spark: SparkSession, data_dir: str) -> int:
    return detect.counting_partitions(messages(spark, data_dir))


def activity_minute_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counters and verdict per address and one-minute event-time window."""
    return detect.minute_summary(_event_windows(spark, data_dir), partitions=_partitions(spark, data_dir))


def activity_without_bots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole records of the detector topic without the traffic of flagged address-minutes, written as
    the clean activity table. A minute is judged by all its messages, incomplete ones included."""
    records = decode_strict(_text(spark, data_dir, detect.DETECTOR_TOPIC)).withColumn("window_start", epoch_window_start("unix_time"))
    flagged = detect.keep_flagged(activity_minute_summary(spark, data_dir)).select("ip", "window_start")
    clean = records.join(flagged, ["ip", "window_start"], "left_anti")
    return deliver(clean.select("partition", "offset", *ACTIVITY_FIELDS), "clean-activity")


def _event_alerts(spark: SparkSession, data_dir: str, distinct: str = "exact",
                  id_mode: str = "stable") -> DataFrame:
    msgs = messages(spark, data_dir)
    activity = detect.with_event_window(detect.lenient_activity(msgs))
    partitions = detect.counting_partitions(msgs) if distinct == "exact" else None
    flagged = detect.keep_flagged(detect.minute_summary(activity, distinct=distinct, partitions=partitions))
    if id_mode == "stable":
        return _with_now(detect.alert_rows(flagged, 0, "s"), msgs, "s").select(
            "ip", "problem", "ts", "id", "window_start")
    with_now = flagged.withColumn("ts", latest_arrival(msgs, "s"))
    ident = F.try_add(detect.ip_digits("ip"), F.col("ts"))
    return with_now.select("ip", "problem", "ts", ident.alias("id"), "window_start")


def alert_table(spark: SparkSession, path: str | None = None) -> KeyedTable:
    """The alert table that detector runs share, keyed by alert id."""
    return KeyedTable(spark, path or f"{shared_dir(spark)}/tables/alerts", ALERTS)


def _store_alerts(found: DataFrame, path: str | None, append) -> DataFrame:
    """Add alerts to the keyed alert table and return them; ``append`` also sends them on."""
    stored = alert_table(found.sparkSession, path).upsert(found)
    if append:
        append(stored, 0)
    return stored


def bot_alerts_event_time(spark: SparkSession, data_dir: str, append=None, table: str | None = None) -> DataFrame:
    """Event-time alerts: one row per flagged (address, one-minute window), added to the keyed alert
    table at ``table`` and by ``append`` to another keyed store (see ``cassandra_writer``)."""
    return _store_alerts(_event_alerts(spark, data_dir), table, append)


def bot_alerts_approx_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event-time alerts with the distinct-category count estimated (HyperLogLog, 5% rsd)."""
    return _event_alerts(spark, data_dir, distinct="approx")


def bot_alerts_legacy_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event-time alerts with the legacy id: address digits plus detection time."""
    return _event_alerts(spark, data_dir, id_mode="ip_time")


def event_lists_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each address's events per one-minute window as one sorted list, duplicates kept."""
    return detect.event_lists(_event_windows(spark, data_dir))


def distinct_categories_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct categories per address and window (HyperLogLog, 2% rsd)."""
    return _event_windows(spark, data_dir).groupBy("ip", "window_start").agg(
        estimated_distinct("category_id", 0.02).alias("categories_est"))


def alerts_per_ip_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged windows per address, UTC day and problem."""
    a = _event_alerts(spark, data_dir)
    return a.groupBy("ip", utc_day("window_start").alias("day"), "problem").agg(
        F.count(F.lit(1)).alias("windows"))


def top_alerted_ips(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The twenty addresses with the most flagged windows (ties by address, byte order)."""
    a = _event_alerts(spark, data_dir).filter(F.col("ip").isNotNull())
    per_ip = a.groupBy("ip").agg(F.count(F.lit(1)).alias("windows"),
                                 F.min("window_start").alias("first_window"),
                                 F.max("window_start").alias("last_window"))
    order = [F.col("windows").desc(), F.col("ip").asc()]
    top = per_ip.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "ip", "windows", "first_window", "last_window")


def alerts_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts and alerted addresses per UTC hour and problem (NULL ip counts as one)."""
    a = _event_alerts(spark, data_dir)
    return a.groupBy(hour_start("window_start").alias("hour_start"), "problem").agg(
        F.count(F.lit(1)).alias("alerts"),
        (F.count_distinct("ip") + F.max(F.col("ip").isNull().cast("int"))).alias("ips"))


def _event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return detect.activity_counts(_event_windows(spark, data_dir), partitions=_partitions(spark, data_dir))


def _judged_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return detect.classify_activity(_event_counts(spark, data_dir))


def alerted_traffic_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC hour, the share of decoded activity from flagged address-minutes."""
    judged = _judged_groups(spark, data_dir)
    return judged.groupBy(hour_start("window_start").alias("hour_start")).agg(
        F.sum("rows").alias("events"),
        F.coalesce(F.sum(F.when(F.col("problem").isNotNull(), F.col("rows"))), F.lit(0)).alias("flagged_events"),
    ).withColumn("share", F.col("flagged_events") / F.col("events"))


def ip_minute_event_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Power-of-two histogram of events per address-minute, to tune the rate rule."""
    groups = _event_windows(spark, data_dir).groupBy("ip", "window_start").agg(F.count(F.lit(1)).alias("n"))
    return detect.events_histogram(groups, "n")


def ratio_rule_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Address-minutes where the real and the integer click/view ratio rules disagree."""
    return detect.ratio_disagreements(_event_counts(spark, data_dir))


def ip_daily_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per address and UTC day: rows, busy minutes, peak minute and flagged minutes."""
    judged = _judged_groups(spark, data_dir)
    return judged.groupBy("ip", utc_day("window_start").alias("day")).agg(
        F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("minutes"),
        F.max("rows").alias("peak"), F.count_if(F.col("problem").isNotNull()).alias("flagged"))


def click_view_ratio_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily events, clicks, views and real click/view ratio per activity category."""
    activity = detect.lenient_activity(messages(spark, data_dir)).filter(
        F.col("unix_time").isNotNull() & (F.col("unix_time") < MILLIS_THRESHOLD))
    day = utc_day(epoch_to_time("unix_time"))
    counted = activity.groupBy("category_id", day.alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("type") == "click").alias("clicks"),
        F.count_if(F.col("type") == "view").alias("views"))
    return counted.withColumn("ratio", F.col("clicks").cast("double") / F.greatest(F.col("views"), F.lit(1)))


def late_arrival_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event-time minute: records, those that arrived over a minute after the window
    closed, and the largest delay."""
    return detect.late_arrivals(detect.strict_activity(messages(spark, data_dir)))


# --- arrival-time detector ----------------------------------------------------------------

def _arrival_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return detect.with_arrival_window(detect.strict_activity(messages(spark, data_dir)))


def arrival_minute_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counters and verdict (integer ratio) per address and arrival minute."""
    return detect.minute_summary(_arrival_windows(spark, data_dir), integer_ratio=True, partitions=_partitions(spark, data_dir))


def bot_alerts_arrival_time(spark: SparkSession, data_dir: str, append=None, table: str | None = None) -> DataFrame:
    """Arrival-time alerts, stored as those by event time; ``ts`` is the detection time in epoch
    milliseconds."""
    msgs = messages(spark, data_dir)
    activity = detect.with_arrival_window(detect.strict_activity(msgs))
    flagged = detect.keep_flagged(detect.minute_summary(activity, integer_ratio=True, partitions=detect.counting_partitions(msgs)))
    found = _with_now(detect.alert_rows(flagged, 0, "ms"), msgs, "ms")
    return _store_alerts(found, table, append)


def probe_records_per_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probe-topic messages and valid records per five-second arrival interval."""
    text = detect.message_text(messages(spark, data_dir), detect.PROBE_TOPIC, keep=["timestamp"])
    status = decode_with_status(text)
    return status.groupBy(floor_to("timestamp", 5).alias("interval_start")).agg(
        F.count(F.lit(1)).alias("messages"), F.count_if(F.col("complete")).alias("records"))


# --- feed files ---------------------------------------------------------------------------

def feed_file_alerts(spark: SparkSession, data_dir: str, publish=None, append=None, table: str | None = None) -> DataFrame:
    """Publish tailed feed lines as topic messages, in line order, and store the event-time alerts
    that these messages raise."""
    lines = lines_to_messages(read_table(spark, data_dir, "feed_lines"))
    text = deliver(lines.orderBy("file", "line_no"), "feed-topic", publish).select(payload_text("value").alias("text"))
    activity = detect.with_event_window(decode_lenient(text))
    flagged = detect.keep_flagged(detect.minute_summary(activity, partitions=detect.counting_partitions(text)))
    # The feed has no arrival time; its newest plausible event time stands in for now.
    now = decode_lenient(text).agg(F.max(F.when(F.col("unix_time") < MILLIS_THRESHOLD, F.col("unix_time")))).scalar()
    found = detect.alert_rows(flagged, 0, "s").withColumn("ts", now)
    return _store_alerts(found, table, append)


# --- alert table --------------------------------------------------------------------------

def alert_store_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored alerts with every detection time in epoch seconds."""
    return alerts.normalize_store(read_table(spark, data_dir, "alert_store"))


def alert_upsert(spark: SparkSession, data_dir: str, write=None) -> DataFrame:
    """Merge new event-time alerts into the alert table by id, and write the merged table."""
    merged = alerts.upsert_alerts(read_table(spark, data_dir, "alert_store"), _event_alerts(spark, data_dir))
    return deliver(merged, "alert-table", write)


def alert_upsert_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each new event-time alert classified against the table as new, changed or unchanged."""
    return alerts.classify_changes(read_table(spark, data_dir, "alert_store"), _event_alerts(spark, data_dir))


def alert_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored and new alerts of each address, joined into incidents of minutes in a row."""
    new = _event_alerts(spark, data_dir).select("id", "ip", "problem", "window_start")
    stored = read_table(spark, data_dir, "alert_store").select(*new.columns)
    return alerts.incidents(new.union(stored.join(new.select("id"), "id", "left_anti")))
