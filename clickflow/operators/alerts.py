"""The keyed alert table: normalising stored rows and merging new alerts by id.

The table is keyed by ``id``; a repeated id overwrites the stored row, as a keyed store
does. Merges are plain equi-joins on ``id``: both sides are hash partitioned on it, so
neither side has to fit in memory and AQE may still broadcast a small batch of alerts
when its measured size allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickflow.functions.columns import MILLIS_THRESHOLD
from clickflow.schemas import ALERT_COLUMNS


def normalize_store(store: DataFrame) -> DataFrame:
    """Every detection time in epoch seconds: ``ts_s`` (milliseconds floored to seconds)
    and ``ms``, whether the stored value was in milliseconds (NULL when ts is NULL)."""
    ts = F.col("ts")
    is_ms = ts >= MILLIS_THRESHOLD
    ts_s = F.when(is_ms, F.floor(ts / F.lit(1000)).cast("long")).otherwise(ts)
    return store.select("id", "ip", "problem", ts_s.alias("ts_s"), "window_start", is_ms.alias("ms"))


def one_per_id(alerts: DataFrame) -> DataFrame:
    """Keep one new alert per id (ids of different windows collide only by hash accident;
    the earliest window, then the smallest ip, wins)."""
    w = Window.partitionBy("id").orderBy(F.col("window_start").asc_nulls_first(), F.col("ip").asc_nulls_first())
    return alerts.withColumn("_n", F.row_number().over(w)).filter(F.col("_n") == 1).drop("_n")


def upsert_alerts(store: DataFrame, new_alerts: DataFrame) -> DataFrame:
    """One row per id of the store or the new alerts; a new alert replaces the stored row
    with the same id entirely, other stored rows stay exactly as stored."""
    new = one_per_id(new_alerts.select(*ALERT_COLUMNS))
    # One full outer join on id: the new alerts are computed once and both sides are
    # shuffled by id only (the per-id window above already partitions by it).
    s = store.select(*[F.col(c).alias(f"_s_{c}") for c in ALERT_COLUMNS])
    joined = new.join(s, new["id"] == s["_s_id"], "full_outer")
    has_new = F.col("id").isNotNull()
    return joined.select(*[F.when(has_new, F.col(c)).otherwise(F.col(f"_s_{c}")).alias(c)
                           for c in ALERT_COLUMNS])


def classify_changes(store: DataFrame, new_alerts: DataFrame) -> DataFrame:
    """Each new alert marked ``new`` (id not stored), ``unchanged`` (same ip, problem and
    window, NULL-safe; ts ignored) or ``changed``, with the stored problem."""
    stored = store.select("id", F.col("ip").alias("_s_ip"), F.col("problem").alias("stored_problem"),
                          F.col("window_start").alias("_s_ws"), F.lit(True).alias("_found"))
    joined = new_alerts.select("id", "ip", "problem", "window_start").join(stored, "id", "left")
    same = (F.col("ip").eqNullSafe(F.col("_s_ip")) & F.col("problem").eqNullSafe(F.col("stored_problem"))
            & F.col("window_start").eqNullSafe(F.col("_s_ws")))
    change = F.when(F.col("_found").isNull(), F.lit("new")).when(same, F.lit("unchanged")).otherwise(F.lit("changed"))
    return joined.select("id", "ip", "problem", "window_start", change.alias("change"), "stored_problem")


def incidents(alert_rows: DataFrame, gap: int = 60) -> DataFrame:
    """One row per incident of an address: alerts whose windows start at most ``gap`` seconds apart.

    ``incident_end`` is the end of its last one-minute window, and ``problems`` are its distinct
    problems in byte order. Alerts without an address or window are left out. An address has about one
    alert a minute at most, however busy it is."""
    in_order = Window.partitionBy("ip").orderBy("window_start")
    start = F.unix_micros("window_start")
    opens = F.coalesce(start - F.lag(start).over(in_order) > gap * 1_000_000, F.lit(True))
    rows = alert_rows.filter("ip is not null and window_start is not null").withColumn("_opens", opens.cast("int"))
    return rows.withColumn("_incident", F.sum("_opens").over(in_order)).groupBy("ip", "_incident").agg(
        F.min("window_start").alias("incident_start"), (F.max("window_start") + F.expr("INTERVAL 1 MINUTE")).alias("incident_end"),
        F.count("*").alias("alerts"), F.array_sort(F.collect_set("problem")).alias("problems")).drop("_incident")
