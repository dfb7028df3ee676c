"""Detector rules, ratio modes, alert ids and the keyed alert table."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clickflow.functions.columns import alert_id, ip_digits
from clickflow.operators import alerts, detect
from clickflow.plans import activity
from clickflow.schemas import TABLES

SCHEMA = "ip string, type string, unix_time long, category_id long"


def summary(spark, rows, **kw):
    df = detect.with_event_window(spark.createDataFrame(rows, SCHEMA))
    return {r.ip: r.problem for r in detect.minute_summary(df, **kw).collect()}


def test_counting_is_dealt_out_over_all_shuffle_partitions(spark):
    rows = [(f"10.0.0.{i}", "view", 60 * i, i % 3) for i in range(100)] * 2
    counts = detect.activity_counts(detect.with_event_window(spark.createDataFrame(rows, SCHEMA)))
    assert counts.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert {(r.rows, r.events, r.clicks, r.views, r.categories) for r in counts.collect()} == {(2, 2, 0, 2, 1)}


@pytest.mark.parametrize("job", [
    "alert_incidents",
    "alert_upsert",
    "alert_upsert_changes",
    "alerts_per_hour",
    "alerts_per_ip_day",
    "arrival_minute_summary",
    "bot_alerts_arrival_time",
    "bot_alerts_event_time",
    "bot_alerts_legacy_id",
    "top_alerted_ips",
])
def test_larger_tables_are_counted_in_more_tasks(spark, tmp_path, monkeypatch, job):
    # Messages made up for the test.
    value = F.format_string('{"ip": "10.0.0.%d", "type": "click", "unix_time": %d, "category_id": 1}', F.col("id") % 5, F.col("id"))
    made = {"topic": F.lit(detect.DETECTOR_TOPIC), "partition": F.lit(0), "offset": F.col("id"), "value": value.cast("binary"),
            "timestamp": F.timestamp_seconds("id")}
    columns = [made.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in TABLES["activity_messages"]]
    spark.range(60).select(*columns).write.parquet(str(tmp_path / "activity_messages.parquet"))
    spark.createDataFrame([], TABLES["alert_store"]).write.parquet(str(tmp_path / "alert_store.parquet"))
    counted, count = [], detect.category_counts
    monkeypatch.setattr(detect, "TASK_MESSAGES", 4)
    monkeypatch.setattr(detect, "category_counts", lambda df, keys: counted.append(df.rdd.getNumPartitions()) or count(df, keys))
    assert getattr(activity, job)(spark, str(tmp_path)).count() > 0
    assert counted == [15]


@pytest.mark.parametrize("rows, problem", [
    ([("a", "view", 60, c) for c in range(5)], None),
    ([("a", "view", 60, c) for c in range(6)], "Frequent category switch"),
    ([("a", "view", 60, 1)] * 1000, None),
    ([("a", "view", 60, 1)] * 1001, "Enormous event rate"),
    ([("a", "click", 60, c % 6) for c in range(1001)], "Frequent category switch"),
    ([("a", "click", 60, 1)] * 3, None),
    ([("a", "click", 60, 1)] * 4, "Suspiciuos view/clicks ratio"),
])
def test_rules_in_priority_order(spark, rows, problem):
    assert summary(spark, rows) == {"a": problem}


def test_real_and_integer_ratio_disagree(spark):
    rows = [("a", "click", 60, 1)] * 7 + [("a", "view", 60, 1)] * 2
    assert summary(spark, rows) == {"a": "Suspiciuos view/clicks ratio"}
    assert summary(spark, rows, integer_ratio=True) == {"a": None}


def test_windows_are_epoch_aligned(spark):
    df = detect.with_event_window(spark.createDataFrame([("a", "view", 59, 1), ("a", "view", 60, 1)], SCHEMA))
    starts = sorted(r.s for r in df.select(F.unix_seconds("window_start").alias("s")).collect())
    assert starts == [0, 60]


def test_ip_digits(spark):
    df = spark.createDataFrame([("10.1.23.4",), ("10.12.3.4",), ("::1",), (" 1.2",), (None,)], "ip string")
    assert [r.d for r in df.select(ip_digits("ip").alias("d")).collect()] == [101234, 101234, None, None, None]


def test_alert_id_is_md5_prefix(spark):
    import hashlib
    ts = dt.datetime(2025, 3, 3, 0, 1, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([("10.0.0.1", ts), (None, ts)], "ip string, w timestamp")
    got = [r.i for r in df.select(alert_id("ip", "w").alias("i")).collect()]
    secs = int(ts.timestamp())
    expected = [int(hashlib.md5(f"{ip}#{secs}".encode()).hexdigest()[:15], 16) for ip in ("10.0.0.1", "")]
    assert got == expected


def test_upsert_replaces_by_id_and_keeps_the_rest(spark):
    schema = "ip string, problem string, ts long, id long, window_start timestamp"
    ts = dt.datetime(2025, 3, 3)
    store = spark.createDataFrame([("a", "old", 1741000000000, 1, ts), (None, None, None, 2, None)], schema)
    new = spark.createDataFrame([("a", "new", 5, 1, ts), ("b", "x", 5, 3, ts)], schema)
    merged = {r.id: r for r in alerts.upsert_alerts(store, new).collect()}
    assert merged[1].problem == "new" and merged[2].ip is None and merged[3].ip == "b"
    changes = {r.id: r.change for r in alerts.classify_changes(store, new).collect()}
    assert changes == {1: "changed", 3: "new"}


def test_normalized_store(spark):
    schema = "id long, ip string, problem string, ts long, window_start timestamp"
    store = spark.createDataFrame([(1, "a", "p", 1741000000123, None), (2, "a", "p", 1741000000, None),
                                   (3, None, None, None, None)], schema)
    out = {r.id: (r.ts_s, r.ms) for r in alerts.normalize_store(store).collect()}
    assert out == {1: (1741000000, True), 2: (1741000000, False), 3: (None, None)}
