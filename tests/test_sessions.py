"""Sessions, product runs and reports on small hand-built clickstreams."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from clickflow.operators import products, reports, sessions

BASE = dt.datetime(2025, 5, 6, 9, 0, 0)
SCHEMA = "category string, product string, userId string, eventTime timestamp, eventType string"

# The worked session example: (category, user, product, seconds after BASE).
WORKED = [
    ("tea", "ann", "Kettle", [0, 40]),
    ("tea", "ann", "Cup", [90, 500, 620]),
    ("tea", "bo", "Tray", [1000, 1300, 1601]),
    ("tools", "ann", "Nail, small", [20, 35]),
    ("tools", "ann", "Saw", [20]),
    ("tools", "bo", "Saw", [700, 1100, 1220, 1620, 1740]),
]


def events(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def worked(spark):
    rows = [(c, p, u, BASE + dt.timedelta(seconds=s), "view") for c, u, p, times in WORKED for s in times]
    return events(spark, rows)


def secs(t):
    return int((t - BASE).total_seconds())


def session_bounds(df):
    return sorted({(r.category, r.userId, secs(r.sessionStartTime), secs(r.sessionEndTime)) for r in df.collect()})


def test_worked_example_gap_sessions(spark):
    out = sessions.sessionize_by_gap(worked(spark))
    assert out.count() == 16
    assert session_bounds(out) == [
        ("tea", "ann", 0, 500), ("tea", "ann", 500, 620), ("tea", "bo", 1000, 1601), ("tea", "bo", 1601, 1601),
        ("tools", "ann", 20, 35), ("tools", "bo", 700, 1100), ("tools", "bo", 1100, 1620), ("tools", "bo", 1620, 1740)]
    assert out.select("sessionId").distinct().count() == 8


def test_worked_example_last_event_end(spark):
    out = sessions.sessionize_by_gap(worked(spark), end="last_event")
    durations = sorted(secs(r.sessionEndTime) - secs(r.sessionStartTime)
                       for r in out.select("sessionStartTime", "sessionEndTime").distinct().collect())
    assert durations == [0, 0, 15, 90, 120, 120, 120, 300]


def test_worked_example_reports(spark):
    durations = sessions.with_duration(sessions.sessionize_by_gap(worked(spark)))
    avg = {r.category: round(r.avgDuration, 4) for r in reports.avg_session_duration(durations).collect()}
    assert avg == {"tea": 305.25, "tools": 263.75}
    pivot = {r.category: (r["<1"], r["1 to 5"], r[">5"])
             for r in reports.users_by_duration(reports.user_time_in_category(durations)).collect()}
    assert pivot == {"tea": (None, None, 2), "tools": (1, None, 1)}
    dwell = products.product_dwell_time(products.product_runs(worked(spark)))
    ranked = products.top_products(dwell, max_rank=9)
    order = {}
    for r in ranked.orderBy("category", "rank").collect():
        order.setdefault(r.category, []).append((r.product, r.totalSeconds))
    assert order == {"tea": [("Kettle", 90), ("Cup", 530), ("Tray", 601)], "tools": [("Nail, small", 0), ("Saw", 1055)]}


def test_last_event_mean_counts_equal_durations_once(spark):
    durations = sessions.with_duration(sessions.sessionize_by_gap(worked(spark), end="last_event"))
    by_value = {r.category: r.avgDuration for r in reports.avg_session_duration(durations).collect()}
    by_session = {r.category: r.avgDuration for r in reports.avg_session_duration(durations, by="session").collect()}
    assert round(by_value["tools"], 4) == 45.0
    assert round(by_session["tools"], 4) == 63.75


def one_key(spark, seconds, product="A"):
    return events(spark, [("c", product, "u", BASE + dt.timedelta(seconds=s), "view") for s in seconds])


@pytest.mark.parametrize("times, starts", [
    ([0, 300], [0, 0]),
    ([0, 301], [0, 301]),
    ([0, 200, 400, 600], [0, 0, 0, 0]),
])
def test_gap_boundaries(spark, times, starts):
    out = sessions.sessionize_by_gap(one_key(spark, times)).orderBy("eventTime").collect()
    assert [secs(r.sessionStartTime) for r in out] == starts


def test_no_gap_session_frame_looks_ahead(spark):
    plan = sessions.sessionize_by_gap(one_key(spark, [0, 400]))._jdf.queryExecution().optimizedPlan().toString()
    assert "unboundedfollowing" not in plan.lower()


@pytest.mark.parametrize("times, starts", [
    ([0, 300], [0, 300]),
    ([0, 200, 400, 600], [0, 0, 400, 400]),
])
def test_anchored_boundaries(spark, times, starts):
    out = sessions.sessionize_anchored(one_key(spark, times)).orderBy("eventTime").collect()
    assert [secs(r.sessionStart) for r in out] == starts
    assert all(r.runningEnd == r.eventTime for r in out)


def test_durations_by_value_and_session(spark):
    durations = sessions.with_duration(sessions.sessionize_by_gap(one_key(spark, [0, 400, 800])))
    got = sorted(r.sessionDuration for r in durations.collect())
    assert got == [0, 400, 400]
    totals = reports.user_time_in_category(durations).collect()
    assert [r.totalSeconds for r in totals] == [400]


def test_duration_bucket_edges(spark):
    df = spark.createDataFrame([(59,), (60,), (300,), (301,), (None,)], "s long")
    got = [r.b for r in df.select(reports.duration_bucket("s").alias("b")).collect()]
    assert got == ["<1", "1 to 5", "1 to 5", ">5", ">5"]


def test_last_run_of_one_event_has_no_duration(spark):
    df = events(spark, [("c", "A", "u", BASE, "view"), ("c", "B", "u", BASE + dt.timedelta(seconds=10), "view")])
    runs = {r.product: r.durationSeconds for r in products.product_runs(df).collect()}
    assert runs == {"A": 10, "B": None}
    ranked = products.top_products(products.product_dwell_time(products.product_runs(df)))
    assert [r.product for r in ranked.orderBy("rank").collect()] == ["B", "A"]


def test_null_product_joins_previous_run(spark):
    times = [(0, "A"), (10, None), (20, "A"), (30, "B"), (40, "A")]
    df = events(spark, [("c", p, "u", BASE + dt.timedelta(seconds=s), "view") for s, p in times])
    runs = sorted((r.runIndex, r.product or "") for r in products.product_runs(df).collect())
    # A and the NULL after it share run 1; the NULL forces a new run for the next A.
    assert runs == [(1, ""), (1, "A"), (2, "A"), (3, "B"), (4, "A")]


def random_stream(spark, seed, n=400):
    """Made-up clickstream with ties, NULL keys and gaps around the thresholds."""
    rnd = random.Random(seed)
    rows, clock = [], {}
    for _ in range(n):
        user = rnd.choice(["u1", "u2", "u1 ", None])
        cat = rnd.choice(["c1", "c2", None])
        t = clock.get((user, cat), 0) + rnd.choice([0, 0, 1, 59, 120, 299, 300, 301, 302, 900, 5000])
        clock[(user, cat)] = t
        micros = rnd.choice([0, 0, 0, 250_000, 999_999])
        rows.append((cat, rnd.choice(["A", "B", None]), user,
                     BASE + dt.timedelta(seconds=t, microseconds=micros), rnd.choice(["view", "like", None])))
    rnd.shuffle(rows)
    return events(spark, rows + [rows[0], rows[1]])


def brute_gap_sessions(rows, gap=300):
    """Sequential reference implementation of gap sessions (end at the next start)."""
    import math
    by_key = {}
    for r in rows:
        if r.eventTime is not None:
            by_key.setdefault((r.userId, r.category), []).append(r)
    out = []
    key_order = (lambda r: (r.eventTime, r.product is not None, r.product or "", r.eventType is not None,
                            r.eventType or ""))
    for key, rs in by_key.items():
        rs.sort(key=key_order)
        floor = [math.floor(r.eventTime.timestamp()) for r in rs]
        starts = [i for i in range(len(rs)) if i == 0 or floor[i] - floor[i - 1] > gap]
        for k, s in enumerate(starts):
            e = starts[k + 1] if k + 1 < len(starts) else None
            end = rs[e].eventTime if e is not None else rs[-1].eventTime
            for r in rs[s:(e if e is not None else len(rs))]:
                out.append((r.category, r.product, r.userId, r.eventTime, r.eventType, rs[s].eventTime, end))
    return sorted(out, key=repr)


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("bucket_seconds", [1, 7, 60, 3600])
def test_gap_sessions_match_sequential_scan_for_any_bucket(spark, seed, bucket_seconds):
    df = random_stream(spark, seed)
    got = sessions.sessionize_by_gap(df.repartition(5), bucket_seconds=bucket_seconds).collect()
    got = sorted(((r.category, r.product, r.userId, r.eventTime, r.eventType, r.sessionStartTime,
                   r.sessionEndTime) for r in got), key=repr)
    assert got == brute_gap_sessions(df.collect())


def brute_anchored(rows, limit_s=300):
    by_key = {}
    for r in rows:
        if r.eventTime is not None:
            by_key.setdefault((r.userId, r.category), set()).add(r.eventTime)
    out = {}
    for key, times in by_key.items():
        times = sorted(times)
        start = None
        members = []
        for t in times:
            if start is None or (t - start).total_seconds() >= limit_s:
                for m in members:
                    out[key + (m,)] = (start, members[-1])
                start, members = t, []
            members.append(t)
        for m in members:
            out[key + (m,)] = (start, members[-1])
    return out


@pytest.mark.parametrize("seed", [4, 5])
@pytest.mark.parametrize("bucket_seconds", [1, 60])
def test_anchored_sessions_match_sequential_scan(spark, seed, bucket_seconds):
    df = random_stream(spark, seed)
    got = sessions.sessionize_anchored(df.repartition(3), bucket_seconds=bucket_seconds).collect()
    expected = brute_anchored(df.collect())
    assert len(got) == len(expected)
    for r in got:
        assert expected[(r.userId, r.category, r.eventTime)] == (r.sessionStart, r.sessionEnd)
        assert r.runningEnd == r.eventTime
    ids = {}
    for r in got:
        ids.setdefault((r.userId, r.category, r.sessionStart), set()).add(r.sessionId)
    assert all(len(v) == 1 for v in ids.values())
    assert len({next(iter(v)) for v in ids.values()}) == len(ids)


def test_event_gaps_match_across_buckets(spark):
    df = random_stream(spark, 9)
    a = sorted(map(tuple, sessions.event_gaps(df, bucket_seconds=1).collect()), key=repr)
    b = sorted(map(tuple, sessions.event_gaps(df, bucket_seconds=86400).collect()), key=repr)
    assert a == b


def test_product_runs_match_across_buckets(spark):
    df = random_stream(spark, 11)
    a = sorted(map(tuple, products.product_runs(df, bucket_seconds=1).collect()), key=repr)
    b = sorted(map(tuple, products.product_runs(df, bucket_seconds=10**7).collect()), key=repr)
    assert a == b


def test_gap_sessions_plan_has_no_python_and_no_unkeyed_window(spark):
    df = random_stream(spark, 1)
    plan = sessions.sessionize_by_gap(df)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "SinglePartition" not in plan


def test_gap_sessions_shuffle_the_rows_once(spark):
    df = random_stream(spark, 2)
    out = sessions.sessionize_by_gap(df)
    out.collect()
    plan = out._jdf.queryExecution().executedPlan().toString()
    # Only the join shuffles rows; the summary branch combines them to buckets in each task first.
    assert "partial_min" in plan


def test_anchored_sessions_across_small_arrow_batches(spark):
    # Tiny Arrow batches cut stretches at many places; the open session must carry over.
    previous = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        df = random_stream(spark, 6)
        got = sessions.sessionize_anchored(df.repartition(2)).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", previous)
    expected = brute_anchored(df.collect())
    assert len(got) == len(expected)
    for r in got:
        assert expected[(r.userId, r.category, r.eventTime)] == (r.sessionStart, r.sessionEnd)


def test_last_event_sessions_group_like_session_windows(spark):
    # Whole-second times: flooring changes nothing, so a gap over 300 s splits in both.
    df = random_stream(spark, 8).withColumn("eventTime", F.date_trunc("second", "eventTime")).filter(
        F.col("userId").isNotNull() & F.col("category").isNotNull())
    ours = sessions.sessionize_by_gap(df, end="last_event").select(
        "userId", "category", "sessionStartTime", "sessionEndTime").distinct()
    windows = df.groupBy(F.session_window("eventTime", "5 minutes").alias("s"), "userId", "category").agg(
        F.max("eventTime").alias("last"))
    theirs = windows.select("userId", "category", F.col("s.start").alias("sessionStartTime"),
                            F.col("last").alias("sessionEndTime"))
    assert sorted(map(tuple, ours.collect()), key=repr) == sorted(map(tuple, theirs.collect()), key=repr)


def test_one_user_without_a_pause_is_split_by_several_tasks(spark):
    rows = [("tea", "Kettle", "ann", BASE + dt.timedelta(seconds=7 * i + i % 3), "view") for i in range(9000)]
    # Spark would join partitions as small as these, and broadcast such a small table.
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        out = sessions.sessionize_anchored(events(spark, rows)).withColumn("part", F.spark_partition_id()).cache()
        assert out.count() == 9000
    finally:
        for name in settings:
            spark.conf.unset(name)
    assert [tuple(r) for r in out.select("eventTime", "sessionStart", "sessionEnd").orderBy("eventTime").collect()] == [
        (t, start, end) for (_, _, t), (start, end) in sorted(brute_anchored(events(spark, rows).collect()).items(), key=lambda x: x[0][2])]
    sizes = [r.n for r in out.groupBy("part").agg(F.count("*").alias("n")).collect()]
    assert max(sizes) < 6000


def test_ranks_across_ranges_equal_one_window(spark):
    from clickflow.runtime import run_dir
    random.seed(6)
    rows = [(random.choice(["tea", "tools", None]), f"p{i}", random.choice([None, 5, *range(40)]), 1) for i in range(900)]
    dwell = spark.createDataFrame(rows, "category string, product string, totalSeconds long, runs long")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ranked = products.rank_all_products(dwell, run_dir(spark, "ranks")).cache()
        assert ranked.count() == 900
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert ranked.exceptAll(products.rank_products(dwell)).count() == 0
