"""Each job with reference SQL returns exactly what the SQL returns, on the smallest
tables and on the odd tables (NULLs, repeated rows, repeated keys)."""

import pytest
from pyspark.sql import functions as F

from clickflow.plans.catalog import job
from clickflow.plans.reference_sql import REFERENCE_SQL
from oracle import diff, duck

# The restart job stages its own input; it is checked in tests/test_streams.py.
NAMES = sorted(n for n in REFERENCE_SQL if n != "alert_stream_restart")


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_small(spark, small_dir, name):
    assert diff(job(name)(spark, small_dir), duck(small_dir), REFERENCE_SQL[name]) is None


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_odd(spark, odd_dir, name):
    assert diff(job(name)(spark, odd_dir), duck(odd_dir), REFERENCE_SQL[name]) is None


@pytest.mark.parametrize("name, sql", [
    ("gap_sessions", "GAP_SESSION_BOUNDS_SQL"),
    ("gap_sessions_last_event", "GAP_SESSION_BOUNDS_LAST_EVENT_SQL"),
])
def test_gap_session_bounds_match_sql(spark, odd_dir, name, sql):
    import clickflow.plans.reference_sql as reference
    out = job(name)(spark, odd_dir)
    assert diff(out.drop("sessionId"), duck(odd_dir), getattr(reference, sql)) is None
    per_session = out.groupBy("userId", "category", "sessionStartTime").agg(
        F.count_distinct("sessionId").alias("ids"))
    assert per_session.filter("ids <> 1").count() == 0
    assert out.select("sessionId").distinct().count() == per_session.count()
