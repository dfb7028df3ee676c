"""Keyed tables on files: replacement by key, repeated writes, merging; and alerts that are sent once."""

import json
import os
import tempfile

from pyspark.sql import functions as F

from clickflow.functions.messages import decode_repaired, decode_strict
from clickflow.operators import sessions
from clickflow.operators.as_of import latest_by_then
from clickflow.plans import activity, exports
from clickflow.plans.reference_sql import ACTIVITY_PRIOR_ALERTS_SQL, REPAIRED_RECORDS_SQL
from clickflow.schemas import ALERTS
from clickflow.sources.session_store import SessionStore
from clickflow.sources.tables import read_table, read_table_stream
from clickflow.streaming import runners
from oracle import diff, duck
from test_streams import _drain, alert_rows


def alerts(spark, *rows):
    """Made-up alerts of (id, problem)."""
    return spark.createDataFrame([("10.0.0.1", problem, 1, key, None) for key, problem in rows], ALERTS)


def stored_problems(table):
    return {r.id: r.problem for r in table.read().collect()}


def test_detector_runs_share_one_alert_table(spark, small_dir):
    path = tempfile.mkdtemp(prefix="alerts-")
    first = activity.bot_alerts_arrival_time(spark, small_dir, table=path)
    again = activity.bot_alerts_arrival_time(spark, small_dir, table=path)
    by_event = activity.bot_alerts_event_time(spark, small_dir, table=path)
    stored = activity.alert_table(spark, path).read()
    assert alert_rows(first) == alert_rows(again)
    assert stored.count() == first.union(by_event).select("id").distinct().count() >= by_event.count() > 0
    replaced = stored.join(by_event.select("id", F.col("ts").alias("new")), "id")
    assert replaced.filter("ts = new").count() == by_event.count()


def test_one_attack_is_sent_once(spark):
    sent = []
    attack = [(1, c) for c in range(8)]
    sink = _drain(spark, [[(1, 1)], attack, [(1, 1)], [(1, 2)], [(1, 3)]],
                  lambda *a: runners.arrival_time_alert_stream(*a, now_ms=1, append=lambda b, i: sent.append(b.count())),
                  arrivals=[600, 665, 730, 800, 100_000])
    assert sent == [0, 0, 1, 0, 0]
    assert runners.arrival_alerts(spark, sink, 1).count() == runners.arrival_alerts(spark, sink, 1).count() == 1
    # Counts of minutes that can no longer change are left behind.
    log = runners.ArrivalMinutes(spark, sink).counts
    assert log.read([8]).agg(F.min(F.unix_seconds("window_start"))).first()[0] == 600
    assert log.read([9]).agg(F.min(F.unix_seconds("window_start"))).first()[0] == 99_960


def test_delivery_counts_add_up_after_a_restart(spark, small_dir):
    messages = read_table(spark, small_dir, "activity_messages").filter("offset % 50 != 7")
    base = tempfile.mkdtemp(prefix="audit-")
    table, sink = os.path.join(base, "activity_messages.parquet"), os.path.join(base, "counts")
    for part in range(2):
        messages.filter(F.col("offset") % 2 == part).repartition(2).write.mode("append").parquet(table)
        stream = read_table_stream(spark, base, "activity_messages", max_files_per_trigger=1)
        runners.delivery_audit_stream(stream, sink, os.path.join(base, "checkpoint")).awaitTermination()
    log = runners.delivery_log(spark, sink)
    messages.createOrReplaceTempView("kept")
    want = spark.sql("""SELECT topic, partition, count(*) AS messages, min(offset), max(offset),
                        max(offset) - min(offset) + 1 - count(DISTINCT offset), max(timestamp) FROM kept GROUP BY ALL""").collect()
    got = runners.delivery_report(log)
    assert sorted(map(tuple, got.drop("records").collect())) == sorted(map(tuple, want))
    batches = runners.batch_counts(log).agg(F.count("*").alias("n"), F.sum("messages").alias("messages"), F.sum("records").alias("records")).first()
    assert batches.n == 4 and batches.messages == messages.count()
    assert batches.records == got.agg(F.sum("records")).first()[0] > 0


def test_sessions_grow_with_deliveries_in_any_order(spark, odd_dir):
    events = read_table(spark, odd_dir, "click_events")
    whole = sessions.session_table(sessions.sessionize_by_gap(events)).drop("sessionId")
    # Every few events in turn, so that deliveries lengthen, precede and join each other's sessions.
    parts = [events.filter(F.pmod(F.xxhash64("eventTime", "product", "eventType"), F.lit(3)) == n) for n in range(3)]
    for order in ((0, 1, 2), (2, 0, 1)):
        store = SessionStore(spark, tempfile.mkdtemp(prefix="sessions-"))
        for n in order:
            store.add(parts[n], delivery=n)
            if n == 0:
                store.add(parts[n], delivery=n)
        if order[0] == 0:
            store.merge()
        got = store.sessions().select(*whole.columns)
        assert got.count() == whole.count() and got.exceptAll(whole).count() == 0


def test_updated_session_store_equals_sessions_of_all_events(spark, odd_dir):
    both = read_table(spark, odd_dir, "click_events").unionByName(exports.clickstream_csv_ingest(spark, odd_dir).drop("file", "line_no"))
    want = sessions.session_table(sessions.sessionize_by_gap(both)).drop("sessionId")
    got = exports.session_store_update(spark, odd_dir).select(*want.columns)
    assert got.count() == want.count() and got.exceptAll(want).count() == 0


def test_latest_fact_by_then(spark):
    rows = spark.createDataFrame([("a", 5), ("a", 10), ("a", 99), ("a", None), (None, 50), ("b", 50)], "k string, t long")
    facts = spark.createDataFrame([("a", 10, 1), ("a", 10, 2), ("a", 12, 0), (None, 1, 7), ("b", 51, 8), ("b", None, 9)], "k string, t long, id long")
    for span in (1, 7, 1000):
        found = latest_by_then(rows, facts, "k", F.col("t"), F.col("t"), F.struct("t", "id"), span=span)
        assert {(r.k, r.t): r.fact and r.fact.id for r in found.collect()} == {
            ("a", 5): None, ("a", 10): 2, ("a", 99): 0, ("a", None): None, (None, 50): None, ("b", 50): None}


def test_records_keep_one_prior_alert_after_a_restart(spark, small_dir):
    messages, alerts = read_table(spark, small_dir, "activity_messages"), read_table(spark, small_dir, "alert_store")
    base = tempfile.mkdtemp(prefix="prior-")
    table, sink = os.path.join(base, "activity_messages.parquet"), os.path.join(base, "records")
    for part in range(2):
        messages.filter(F.col("offset") % 2 == part).coalesce(1).write.mode("append").parquet(table)
        stream = read_table_stream(spark, base, "activity_messages")
        runners.prior_alerts_stream(stream, alerts, sink, os.path.join(base, "checkpoint")).awaitTermination()
    assert diff(runners.prior_alerts_log(spark, sink).read(), duck(small_dir), ACTIVITY_PRIOR_ALERTS_SQL) is None


def test_repaired_messages_match_sql(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        repaired = activity.activity_reject_repair(spark, folder)
        assert diff(repaired.drop("key", "value"), duck(folder), REPAIRED_RECORDS_SQL) is None
        again = decode_strict(repaired.select("partition", "offset", F.col("value").cast("string").alias("text")))
        assert again.exceptAll(repaired.select(*again.columns)).count() == 0 and again.count() == repaired.count() > 0


def test_quotes_come_off_once(spark):
    # Made-up messages with one quote too many, or two.
    whole = '{"unix_time": "-007", "category_id": 5, "ip": "a", "type": "v"}'
    texts = [whole, json.dumps(whole) + " ,", json.dumps(json.dumps(whole)), whole.replace("-007", "7.0"), whole.replace("-007", str(2**63)), '"x" 1', "7", None]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, raw string")
    assert [tuple(r) for r in decode_repaired(df).orderBy("i").collect()] == [(0, "a", "v", -7, 5), (1, "a", "v", -7, 5)]
