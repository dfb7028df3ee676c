"""Clickstream jobs over the ``click_events`` table: sessions, product runs and reports.

Each function takes ``(spark, data_dir)``, reads what it needs from ``data_dir`` and
returns a DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.operators import products, reports, sessions
from clickflow.runtime import run_dir
from clickflow.schemas import CLICK_COLUMNS
from clickflow.sources.tables import read_table

SESSION_COLUMNS = CLICK_COLUMNS + ["sessionId", "sessionStartTime", "sessionEndTime"]


def click_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "click_events")


def _gap_sessions(spark: SparkSession, data_dir: str, end: str = "next_start") -> DataFrame:
    return sessions.sessionize_by_gap(click_events(spark, data_dir), end=end)


def gap_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every timed event with its gap session (split at gaps over 300 s); a session ends
    at the first event of the key's next session."""
    return _gap_sessions(spark, data_dir).select(*SESSION_COLUMNS)


def gap_sessions_last_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap sessions where each session ends at its own last event."""
    return _gap_sessions(spark, data_dir, end="last_event").select(*SESSION_COLUMNS)


def event_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Previous and next event time per key and the gap in whole seconds."""
    return sessions.event_gaps(click_events(spark, data_dir))


def _durations(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.with_duration(_gap_sessions(spark, data_dir))


def distinct_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (category, userId, sessionDuration) over sessionised events."""
    return reports.distinct_durations(_durations(spark, data_dir))


def avg_session_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean session duration per category over distinct (user, duration) values."""
    return reports.avg_session_duration(_durations(spark, data_dir), by="value")


def avg_session_duration_by_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean session duration per category, every session counted once."""
    return reports.avg_session_duration(_durations(spark, data_dir), by="session")


def user_time_in_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total session time per (category, user) with its engagement bucket."""
    return reports.user_time_in_category(_durations(spark, data_dir))


def users_by_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per category in each engagement bucket, one column per bucket."""
    return reports.users_by_duration(reports.user_time_in_category(_durations(spark, data_dir)))


def _session_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.session_table(_gap_sessions(spark, data_dir))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per gap session with bounds, event and product counts and duration."""
    return _session_rows(spark, data_dir).select(
        "userId", "category", "sessionStart", "lastEvent", "sessionEnd", "events", "products",
        "durationSeconds")


def sessions_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions, users and events per category and UTC start date."""
    return reports.sessions_per_day(_session_rows(spark, data_dir))


def single_event_session_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category, the share of gap sessions that hold a single event."""
    return reports.session_stats(_session_rows(spark, data_dir))


def session_duration_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of gap-session durations per category."""
    return reports.duration_quantiles(_session_rows(spark, data_dir))


def anchored_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anchored sessions: a new session once an event is 300 s or more after the
    session's first event; one row per distinct (user, category, time)."""
    return sessions.sessionize_anchored(click_events(spark, data_dir))


# The key shown by the printed anchored-session report: the heaviest user's events in one
# category. Parameters of anchored_sessions_slice.
SLICE_USER = "u-1000000001"
SLICE_CATEGORY = "garden tools"


def anchored_sessions_slice(spark: SparkSession, data_dir: str, user: str = SLICE_USER,
                            category: str = SLICE_CATEGORY) -> DataFrame:
    """Anchored sessions of one user in one category (exact match), in time order.

    The filter is pushed into the parquet scan before the split."""
    events = click_events(spark, data_dir).filter(
        (F.col("userId") == F.lit(user)) & (F.col("category") == F.lit(category)))
    return sessions.sessionize_anchored(events).orderBy("eventTime")


def _runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.product_runs(click_events(spark, data_dir))


def product_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of one product per user and category, measured up to the next event."""
    return _runs(spark, data_dir)


def product_dwell_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total run time per (category, product) and the number of runs."""
    return products.product_dwell_time(_runs(spark, data_dir))


def least_time_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category, products ranked by total time ascending (NULL first), ranks 1 to 9."""
    return products.top_products(products.product_dwell_time(_runs(spark, data_dir)),
                                 max_rank=9, descending=False)


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category, the ten products with the most total time (ties share ranks)."""
    return products.top_products(products.product_dwell_time(_runs(spark, data_dir)),
                                 max_rank=10, descending=True)


def product_rank_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every product ranked within its category by total time ascending (NULL first)."""
    ranked = products.rank_all_products(products.product_dwell_time(_runs(spark, data_dir)), run_dir(spark, "product-ranks"))
    return ranked.select("category", "product", "totalSeconds", "rank")


def product_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often users move from one product run to the next within a category."""
    return products.product_transitions(products.product_run_ids(click_events(spark, data_dir)))


def earliest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty earliest timed events in order, with their position."""
    return reports.earliest_rows(click_events(spark, data_dir), 20)


def hourly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users and events per category and UTC hour."""
    return reports.hourly_active_users(click_events(spark, data_dir))


def hourly_active_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users (HyperLogLog++, 2% rsd) and exact events per category and hour."""
    return reports.hourly_active_users(click_events(spark, data_dir), approx_rsd=0.02)


def clickstream_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, exact repeats and NULLs per column of the clickstream."""
    return reports.clickstream_quality(click_events(spark, data_dir))


def product_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions that open a product's details, and how many of them then add it to the cart."""
    return reports.product_conversion(_gap_sessions(spark, data_dir))


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users by the day of their first event, and how many return on each later day."""
    return reports.user_retention(click_events(spark, data_dir))
