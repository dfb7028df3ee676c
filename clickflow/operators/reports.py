"""Session reports and clickstream summaries.

Durations come from gap sessions (:func:`clickflow.operators.sessions.sessionize_by_gap`).
The classic session report collapses events to distinct ``(category, userId, duration)``
values before averaging, so one user's equally long sessions in a category count once;
``by="session"`` counts every session instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow.functions.columns import col, hour_start, utc_day
from clickflow.schemas import CLICK_COLUMNS

BUCKET_LABELS = ("<1", "1 to 5", ">5")


def duration_bucket(c: str | Column, edges: Sequence[int] = (60, 300),
                    labels: Sequence[str] = BUCKET_LABELS) -> Column:
    """Engagement label of a number of seconds: under ``edges[0]``, between the edges
    (inclusive), or anything else (longer, or NULL)."""
    c = col(c)
    return (F.when(c < edges[0], F.lit(labels[0]))
             .when(c.between(edges[0], edges[1]), F.lit(labels[1]))
             .otherwise(F.lit(labels[2])))


def distinct_durations(sessions: DataFrame) -> DataFrame:
    """Distinct ``(category, userId, sessionDuration)`` over sessionised events."""
    return sessions.select("category", "userId", "sessionDuration").distinct()


def session_durations(sessions: DataFrame) -> DataFrame:
    """One row per session: ``(category, userId, sessionId, sessionDuration)``."""
    return sessions.select("category", "userId", "sessionId", "sessionDuration").distinct()


def avg_session_duration(sessions: DataFrame, by: str = "value") -> DataFrame:
    """Mean session duration per category.

    ``by="value"`` averages the distinct (user, duration) values of a category, as the
    classic report does; ``by="session"`` averages every session once.
    """
    if by == "value":
        base = distinct_durations(sessions)
    elif by == "session":
        base = session_durations(sessions)
    else:
        raise ValueError("by must be 'value' or 'session'")
    return base.groupBy("category").agg(F.avg("sessionDuration").alias("avgDuration"))


def user_time_in_category(sessions: DataFrame, edges: Sequence[int] = (60, 300)) -> DataFrame:
    """Per (category, userId): ``totalSeconds`` = sum of distinct durations, with its label."""
    totals = distinct_durations(sessions).groupBy("category", "userId").agg(
        F.sum("sessionDuration").alias("totalSeconds"))
    return totals.withColumn("bucket", duration_bucket("totalSeconds", edges))


def users_by_duration(user_totals: DataFrame, labels: Sequence[str] = BUCKET_LABELS) -> DataFrame:
    """Users per category in each duration bucket, one column per label (NULL when none).

    The labels are passed to the pivot, which saves the job that would discover them."""
    return user_totals.groupBy("category").pivot("bucket", list(labels)).agg(F.count("userId"))


def session_stats(session_rows: DataFrame) -> DataFrame:
    """Per category: sessions and single-event sessions (a bounce measure)."""
    return session_rows.groupBy("category").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("events") == 1).alias("single"),
    ).withColumn("share", F.col("single") / F.col("sessions"))


def sessions_per_day(session_rows: DataFrame) -> DataFrame:
    """Per category and UTC date of the session start: sessions, users and events."""
    per_user = session_rows.groupBy("category", utc_day("sessionStart").alias("day"), "userId").agg(
        F.count(F.lit(1)).alias("_sessions"), F.sum("events").alias("_events"))
    return per_user.groupBy("category", "day").agg(
        F.sum("_sessions").alias("sessions"),
        F.count("userId").alias("users"),
        F.sum("_events").alias("events"),
    )


def duration_quantiles(session_rows: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of session durations per category.

    ``percentile_approx`` keeps a bounded sketch per group and merges partial sketches,
    so no category's durations are gathered in one place."""
    d = F.col("durationSeconds")
    return session_rows.groupBy("category").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.percentile_approx(d, 0.5, accuracy).alias("p50"),
        F.percentile_approx(d, 0.9, accuracy).alias("p90"),
    )


def hourly_active_users(events: DataFrame, approx_rsd: float | None = None) -> DataFrame:
    """Distinct users and events per category and UTC hour (timed events only).

    With ``approx_rsd`` the user count is a HyperLogLog++ estimate with that relative
    standard deviation; events stay exact."""
    timed = events.filter(F.col("eventTime").isNotNull())
    if approx_rsd is None:
        # Per (category, hour, user) first, then per (category, hour).
        per_user = timed.groupBy("category", hour_start("eventTime").alias("hour_start"), "userId").agg(
            F.count(F.lit(1)).alias("_n"))
        return per_user.groupBy("category", "hour_start").agg(
            F.count("userId").alias("users"), F.sum("_n").alias("events"))
    grouped = timed.groupBy("category", hour_start("eventTime").alias("hour_start"))
    return grouped.agg(F.approx_count_distinct("userId", approx_rsd).alias("users_est"),
                       F.count(F.lit(1)).alias("events"))


def clickstream_quality(events: DataFrame, columns: Sequence[str] = tuple(CLICK_COLUMNS)) -> DataFrame:
    """One row: rows, exact repeats (rows minus distinct rows, NULLs equal) and NULLs per column.

    Rows are first counted per distinct value (a partial aggregate on every task), so the
    final pass reads one row per distinct row."""
    counted = events.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))
    aggs = [F.sum("_n").alias("rows"), (F.sum("_n") - F.count(F.lit(1))).alias("repeats")]
    aggs += [F.coalesce(F.sum(F.when(F.col(c).isNull(), F.col("_n"))), F.lit(0)).alias(f"null_{c}")
             for c in columns]
    return counted.agg(*aggs).select(
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.coalesce("repeats", F.lit(0)).cast("long").alias("repeats"),
        *[F.col(f"null_{c}").cast("long") for c in columns])


def earliest_rows(events: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` earliest timed events with their position ``pos``.

    Ties are broken by category, userId, product and eventType (NULLs first, byte order).
    Spark plans ``orderBy().limit()`` as a per-task top-n, so only ``n`` rows per task move."""
    order = [F.col(c).asc_nulls_first() for c in ("eventTime", "category", "userId", "product", "eventType")]
    top = events.filter(F.col("eventTime").isNotNull()).orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("pos"),
                      "category", "product", "userId", "eventTime", "eventType")


def product_conversion(sessions: DataFrame, view: str = "open details", buy: str = "add to cart") -> DataFrame:
    """Per (category, product) that some session of ``sessionize_by_gap`` views: ``viewed`` and
    ``converted`` sessions and their ``rate``. A session converts if it has a ``buy`` event of the
    product at or after its first ``view`` event."""
    time = lambda kind: F.when(F.col("eventType") == kind, F.col("eventTime"))
    per_session = (sessions.filter(F.col("product").isNotNull() & F.col("eventType").isin(view, buy))
                   .groupBy("userId", "category", "sessionId", "product")
                   .agg(F.min(time(view)).alias("viewed"), F.max(time(buy)).alias("bought")).filter("viewed is not null"))
    return per_session.groupBy("category", "product").agg(
        F.count("*").alias("viewed"), F.count_if(F.col("bought") >= F.col("viewed")).alias("converted")
    ).withColumn("rate", F.col("converted") / F.col("viewed"))


def user_retention(events: DataFrame) -> DataFrame:
    """Users by the UTC day of their first event (``cohort``) and how many of them have events
    ``daysAfter`` it; day 0 has them all. Events without a user or time are left out."""
    days = events.filter("userId is not null and eventTime is not null").select("userId", utc_day("eventTime").alias("day")).distinct()
    cohorts = days.groupBy("userId").agg(F.min("day").alias("cohort"))
    counts = days.join(cohorts, "userId").groupBy("cohort", F.date_diff("day", "cohort").alias("daysAfter")).agg(F.count("*").alias("users"))
    whole = counts.filter("daysAfter = 0").select("cohort", F.col("users").alias("cohortUsers"))
    return counts.join(whole, "cohort").select("cohort", "daysAfter", "users", "cohortUsers", (F.col("users") / F.col("cohortUsers")).alias("share"))
