"""Bot detection: per-address activity counters, three rules and alert records.

Two detectors share the rules:

* **event time** - lenient decoding, windows of ``unix_time``, real-valued click/view
  ratio, exact distinct categories by default;
* **arrival time** - strict decoding, windows of the arrival timestamp (nothing is ever
  late), integer click/view ratio.

Most addresses send one or two messages a minute, so counting before the shuffle would save
few rows and fill every task's memory with counters. The exact counts therefore deal the
messages out by group first and count per (group, category), then per group, where they lie;
a hot address (a bot) fills one task with a minute of its messages, but only one counter a
category.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.functions.columns import (MILLIS_THRESHOLD, alert_id, click_view_ratio,
                                         detection_time, epoch_window_start, estimated_distinct,
                                         floor_seconds, floor_to, ip_digits)
from clickflow.functions.messages import decode_lenient, decode_strict, payload_text

DETECTOR_TOPIC = "web-activity"
PROBE_TOPIC = "probe-activity"

# Alert labels in rule priority order, spelled as they are stored in the alert table.
FREQUENT_CATEGORY_SWITCH = "Frequent category switch"
ENORMOUS_EVENT_RATE = "Enormous event rate"
SUSPICIOUS_RATIO = "Suspiciuos view/clicks ratio"
LABELS = (FREQUENT_CATEGORY_SWITCH, ENORMOUS_EVENT_RATE, SUSPICIOUS_RATIO)

WINDOW_SECONDS = 60

#: Messages that one task counts, about. Most of them need counters of their own, so a task's
#: memory grows with this number, whatever the size of the table.
TASK_MESSAGES = 500_000


def message_text(messages: DataFrame, topic: str | None = DETECTOR_TOPIC,
                 keep: Sequence[str] = ("topic", "partition", "offset", "timestamp")) -> DataFrame:
    """Messages of one topic (all topics when ``topic`` is None) with their value as text."""
    if topic is not None:
        messages = messages.filter(F.col("topic") == topic)
    return messages.select(*keep, "value").select(*keep, payload_text("value").alias("text"))


def lenient_activity(messages: DataFrame, topic: str | None = DETECTOR_TOPIC) -> DataFrame:
    """Decoded activity, one row per message, fields NULL where absent or not a record."""
    return decode_lenient(message_text(messages, topic))


def strict_activity(messages: DataFrame, topic: str | None = DETECTOR_TOPIC) -> DataFrame:
    """Decoded activity of messages that carry a whole record."""
    return decode_strict(message_text(messages, topic))


def with_event_window(activity: DataFrame, size: int = WINDOW_SECONDS,
                      max_epoch: int | None = None) -> DataFrame:
    """Add ``window_start`` of ``unix_time`` (epoch seconds) and drop rows without one.

    ``max_epoch`` optionally drops implausible times (such as milliseconds sent as seconds)."""
    if max_epoch is not None:
        activity = activity.filter(F.col("unix_time") < max_epoch)
    return (activity.withColumn("window_start", epoch_window_start("unix_time", size))
                    .filter(F.col("window_start").isNotNull()))


def with_arrival_window(activity: DataFrame, size: int = WINDOW_SECONDS,
                        arrival_col: str = "timestamp") -> DataFrame:
    """Add ``window_start``: the epoch-aligned span of the arrival time."""
    return activity.withColumn("window_start", floor_to(arrival_col, size))


def category_counts(activity: DataFrame, keys: Sequence[str] = ("ip", "window_start")) -> DataFrame:
    """Rows, rows with an ip, clicks and views per group and category: partial counts that add up."""
    return activity.groupBy(*keys, "category_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("ip").alias("events"),
        F.count_if(F.col("type") == "click").alias("clicks"),
        F.count_if(F.col("type") == "view").alias("views"))


def merge_category_counts(per_category: DataFrame, keys: Sequence[str] = ("ip", "window_start")) -> DataFrame:
    """Counts per group from one row per group and category."""
    sums = [F.sum(n).alias(n) for n in ("rows", "events", "clicks", "views")]
    return per_category.groupBy(*keys).agg(*sums, F.count("category_id").alias("categories"))


def counting_partitions(messages: DataFrame) -> int:
    """Partitions in which to count the activity of stored ``messages``: as many as other shuffles
    have, or more if the table is large. Stored tables know their number of rows."""
    usual = int(messages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(usual, -(-messages.count() // TASK_MESSAGES))


def activity_counts(activity: DataFrame, keys: Sequence[str] = ("ip", "window_start"),
                    distinct: str = "exact", rsd: float = 0.05, partitions: int | None = None) -> DataFrame:
    """Per group: ``rows``, ``events`` (rows with an ip), ``clicks``, ``views`` (type exactly 'click',
    'view') and ``categories`` (distinct non-NULL category_id).

    ``distinct="approx"`` estimates categories with a HyperLogLog sketch at ``rsd``;
    ``distinct="set"`` sizes the set of categories, which streaming aggregation supports.
    ``partitions`` is for exact counts of large tables (see :func:`counting_partitions`).
    """
    if distinct == "exact":
        # A fixed number of partitions: Spark would join those of its own choice into larger
        # ones, whose counters take more memory. Both aggregations then need no shuffle. A stream's
        # partitions are those of its state.
        if not activity.isStreaming:
            usual = int(activity.sparkSession.conf.get("spark.sql.shuffle.partitions"))
            activity = activity.repartition(partitions or usual, *keys)
        return merge_category_counts(category_counts(activity, keys), keys)
    if distinct == "approx":
        cats = estimated_distinct("category_id", rsd)
    elif distinct == "set":
        cats = F.size(F.collect_set("category_id")).cast("long")
    else:
        raise ValueError("distinct must be 'exact', 'approx' or 'set'")
    return activity.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("ip").alias("events"),
        F.count_if(F.col("type") == "click").alias("clicks"),
        F.count_if(F.col("type") == "view").alias("views"),
        cats.alias("categories"),
    )


def classify_activity(counts: DataFrame, max_categories: int = 5, max_events: int = 1000,
                      max_ratio: float = 3, integer_ratio: bool = False,
                      labels: Sequence[str] = LABELS) -> DataFrame:
    """Add ``problem``: the label of the first rule that holds, else NULL. All rules are
    strict '>': too many categories, too many events, too high a click/view ratio."""
    ratio = click_view_ratio("clicks", "views", integer=integer_ratio)
    problem = (F.when(F.col("categories") > max_categories, F.lit(labels[0]))
                .when(F.col("events") > max_events, F.lit(labels[1]))
                .when(ratio > max_ratio, F.lit(labels[2])))
    return counts.withColumn("problem", problem)


def keep_flagged(summary: DataFrame) -> DataFrame:
    """Groups with a problem."""
    return summary.filter(F.col("problem").isNotNull())


def alert_rows(flagged: DataFrame, now: int | None = None, ts_unit: str = "s",
               id_mode: str = "stable") -> DataFrame:
    """Alert records ``ip, problem, ts, id, window_start``.

    ``ts`` is the detection time (``now`` when given). ``id_mode="stable"`` keys an alert by
    the MD5 id of ip and window start, so re-running a window overwrites its alert;
    ``id_mode="ip_time"`` keeps the legacy formula, address digits plus ``ts``, which
    different addresses can share.
    """
    ts = detection_time(now, ts_unit)
    if id_mode == "stable":
        ident = alert_id("ip", "window_start")
    elif id_mode == "ip_time":
        ident = F.try_add(ip_digits("ip"), ts)
    else:
        raise ValueError("id_mode must be 'stable' or 'ip_time'")
    return flagged.select("ip", "problem", ts.alias("ts"), ident.alias("id"), "window_start")


def minute_summary(activity: DataFrame, distinct: str = "exact", integer_ratio: bool = False,
                   partitions: int | None = None, **rules) -> DataFrame:
    """Counters and verdict per (ip, window_start) of windowed activity."""
    counts = activity_counts(activity, distinct=distinct, partitions=partitions)
    return classify_activity(counts, integer_ratio=integer_ratio, **rules).select(
        "ip", "window_start", "events", "clicks", "views", "categories", "problem")


def event_lists(activity: DataFrame) -> DataFrame:
    """Per (ip, window_start): every event as ``(unix_time, type, category_id)`` in one
    sorted list, duplicates kept. The list is the result, so each group's events travel
    to one task; the list grows with the group."""
    item = F.struct("unix_time", "type", "category_id")
    return activity.groupBy("ip", "window_start").agg(F.sort_array(F.collect_list(item)).alias("events"))


def ratio_disagreements(summary: DataFrame, max_ratio: float = 3) -> DataFrame:
    """Groups flagged by the real-valued ratio rule but not by the integer one."""
    real = click_view_ratio("clicks", "views") > max_ratio
    whole = click_view_ratio("clicks", "views", integer=True) <= max_ratio
    return summary.filter(real & whole).select("ip", "window_start", "clicks", "views")


def events_histogram(counts: DataFrame, n_col: str = "n") -> DataFrame:
    """Power-of-two histogram of group sizes: bucket b holds 2^b <= n < 2^(b+1)."""
    n = F.col(n_col)
    b = F.floor(F.log2(n.cast("double"))).cast("int")
    # Correct the floating-point logarithm near exact powers of two.
    b = (F.when(F.pow(F.lit(2), b + 1).cast("long") <= n, b + 1)
          .when(F.pow(F.lit(2), b).cast("long") > n, b - 1)
          .otherwise(b))
    return counts.filter(n > 0).groupBy(b.alias("bucket")).agg(
        F.count(F.lit(1)).alias("groups"), F.sum(n).alias("events"), F.max(n).alias("max_events")
    ).select("bucket", F.pow(F.lit(2), F.col("bucket")).cast("long").alias("lower"),
             "groups", "events", "max_events")


def late_arrivals(activity: DataFrame, lateness: int = 60, size: int = WINDOW_SECONDS) -> DataFrame:
    """Per event-time window: records, records that arrived more than ``lateness`` seconds
    after the window closed, and the largest delay in whole seconds."""
    w = with_event_window(activity.filter(F.col("unix_time") < MILLIS_THRESHOLD), size)
    window_end = F.unix_seconds("window_start") + size
    arrival = floor_seconds("timestamp")
    late = F.unix_micros("timestamp") > (window_end + lateness) * 1_000_000
    return w.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(late).alias("late"),
        F.max(arrival - F.col("unix_time")).alias("max_delay_s"),
    )
