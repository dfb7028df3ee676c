"""Estimating jobs stay within their stated error of the exact results."""

import math

import pytest
from pyspark.sql import functions as F

from clickflow.plans import activity, clickstream, exports


@pytest.fixture(params=["small", "odd"])
def data(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


def test_hourly_users_estimate(spark, data):
    exact = {(r.category, r.hour_start): r for r in clickstream.hourly_active_users(spark, data).collect()}
    est = {(r.category, r.hour_start): r for r in clickstream.hourly_active_users_approx(spark, data).collect()}
    assert exact.keys() == est.keys()
    for k, r in est.items():
        assert r.events == exact[k].events
        assert abs(r.users_est - exact[k].users) <= max(1, 0.15 * exact[k].users)


def keyed(df, *cols):
    """Rows keyed by (ip, window start in epoch microseconds); windows of millisecond
    epochs lie beyond year 9999, which Python datetimes cannot hold."""
    rows = df.select("ip", F.unix_micros("window_start").alias("w"), *cols).collect()
    return {(r.ip, r.w): r for r in rows}


def test_distinct_categories_estimate(spark, data):
    windows = activity._event_windows(spark, data)
    exact = {k: r.c for k, r in keyed(windows.groupBy("ip", "window_start").agg(
        F.count_distinct("category_id").alias("c")), "c").items()}
    est = {k: r.categories_est for k, r in keyed(activity.distinct_categories_approx(spark, data),
                                                  "categories_est").items()}
    assert exact.keys() == est.keys()
    for k, e in est.items():
        assert abs(e - exact[k]) <= max(1, 0.15 * exact[k])


def test_estimates_of_small_groups_take_little_memory(spark):
    from clickflow.functions.columns import estimated_distinct
    rows = [(g, None if g == 0 else v) for g in range(4) for v in range(10 ** g) for _ in range(2)]
    found = spark.createDataFrame(rows, "g int, v long").groupBy("g").agg(estimated_distinct("v", 0.02).alias("n"))
    assert {r.g: r.n for r in found.filter("g < 3").collect()} == {0: 0, 1: 10, 2: 100}
    assert abs(found.filter("g = 3").first().n - 1000) <= 60
    # Its buffer has thousands of registers, however few values a group holds.
    assert "approx_count_distinct" not in found._jdf.queryExecution().toString()
    from clickflow.operators import detect
    windows = spark.createDataFrame([("a", 1, "view", 5)], "ip string, window_start int, type string, category_id long")
    assert "approx_count_distinct" not in detect.activity_counts(windows, distinct="approx")._jdf.queryExecution().toString()


def test_approximate_category_alerts(spark, data):
    summary = keyed(activity.activity_minute_summary(spark, data), "categories")
    exact = {k: r.problem for k, r in keyed(activity.bot_alerts_event_time(spark, data), "problem").items()}
    approx = {k: r.problem for k, r in keyed(activity.bot_alerts_approx_categories(spark, data), "problem").items()}
    for key, s in summary.items():
        if 4 <= s.categories <= 8:
            continue
        assert approx.get(key) == exact.get(key), key


def test_duration_quantiles_within_rank_error(spark, data):
    rows = clickstream.session_summary(spark, data).select("category", "durationSeconds").collect()
    by_cat = {}
    for r in rows:
        by_cat.setdefault(r.category, []).append(r.durationSeconds)
    for r in clickstream.session_duration_quantiles_approx(spark, data).collect():
        values = sorted(by_cat[r.category])
        n = len(values)
        assert r.sessions == n
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            tol = math.ceil(0.01 * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and any(abs(rank - target) <= tol for rank in ranks)


def test_session_report_matches_its_parts(spark, small_dir):
    report = {r.category: r for r in exports.session_report_batch(spark, small_dir).collect()}
    from clickflow.operators import reports, sessions
    from clickflow.sources.csv_lines import accepted_events, parse_lines
    from clickflow.sources.tables import read_table
    events = accepted_events(parse_lines(read_table(spark, small_dir, "click_csv_lines"))).drop("file", "line_no")
    avg = {r.category: r.avgDuration for r in reports.avg_session_duration(
        sessions.with_duration(sessions.sessionize_by_gap(events))).collect()}
    for category, value in avg.items():
        if category is not None:
            assert report[category].avgDuration == pytest.approx(value)
