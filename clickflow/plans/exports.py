"""Jobs over raw CSV export lines (``click_csv_lines``): ingest, rejects, sessions and
the whole batch session report.

The ingest writes one table under a run folder of the shared checkpoint folder, with the typed
clickstream in one part and the quarantine of rejected lines in the other. Downstream steps read the written table, which also cuts the lineage of the parse.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.operators import products, reports, sessions
from clickflow.runtime import run_dir
from clickflow.schemas import CLICK_COLUMNS
from clickflow.sources.csv_lines import accepted_events, csv_scan, parse_lines, rejected_lines, write_csv
from clickflow.sources.session_store import SessionStore
from clickflow.sources.tables import read_table


def write_ingest(lines: DataFrame, out_dir: str) -> DataFrame:
    """Parse export lines once, write accepted rows and rejected lines as two parts of one table, and
    return the accepted rows as stored."""
    path = os.path.join(out_dir, "lines")
    accepted = F.col("reason").isNull()
    parsed = parse_lines(lines).withColumn("accepted", accepted).withColumn("line", F.when(~accepted, F.col("line")))
    parsed.write.partitionBy("accepted").parquet(path)
    stored = lines.sparkSession.read.schema(parsed.schema).parquet(path)
    return accepted_events(stored.filter("accepted"))


def _ingested(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    return write_ingest(read_table(spark, data_dir, "click_csv_lines"), out_dir)


def clickstream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed clickstream rows of every accepted export line (file, line_no, five fields)."""
    return _ingested(spark, data_dir, run_dir(spark, "csv-ingest"))


def session_store_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored session table of the clickstream after a delivery of raw export lines was added."""
    out = run_dir(spark, "session-store")
    store = SessionStore(spark, os.path.join(out, "sessions"))
    store.add(read_table(spark, data_dir, "click_events"))
    store.add(_ingested(spark, data_dir, out))
    return store.sessions()


def clickstream_csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export lines the ingest rejects, with their original text and the reason."""
    return rejected_lines(parse_lines(read_table(spark, data_dir, "click_csv_lines")))


def clickstream_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clickstream as it comes back from headed CSV files that were written for exchange."""
    path = os.path.join(run_dir(spark, "csv-export"), "files")
    write_csv(read_table(spark, data_dir, "click_events"), path)
    return accepted_events(csv_scan(spark, path, exchange=True)).select(*CLICK_COLUMNS)


def csv_export_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap sessions on every accepted export line with a time; writes the sessionised table."""
    out = run_dir(spark, "csv-sessions")
    events = _ingested(spark, data_dir, out)
    sessionised = sessions.sessionize_by_gap(events).select(
        "file", "line_no", *CLICK_COLUMNS, "sessionId", "sessionStartTime", "sessionEndTime")
    path = os.path.join(out, "sessions")
    sessionised.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def session_report_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole batch session report from raw export lines.

    Ingests the lines, builds gap and anchored sessions, then writes four reports under
    the run folder (``avg_duration``, ``user_buckets``, ``least_time_products``,
    ``anchored_sessions``) and returns one row per category: mean session duration, users
    per engagement bucket, anchored sessions, and the least-time product ranking as a
    list of ``(rank, product, totalSeconds)``."""
    out = run_dir(spark, "session-report")
    events = _ingested(spark, data_dir, out).select(*CLICK_COLUMNS)
    durations = sessions.with_duration(sessions.sessionize_by_gap(events))
    avg = reports.avg_session_duration(durations)
    buckets = reports.users_by_duration(reports.user_time_in_category(durations))
    ranking = products.top_products(products.product_dwell_time(products.product_runs(events)), 9)
    anchored = sessions.sessionize_anchored(events)
    for name, df in (("avg_duration", avg), ("user_buckets", buckets),
                     ("least_time_products", ranking), ("anchored_sessions", anchored)):
        df.write.mode("overwrite").parquet(os.path.join(out, name))
    read = {n: spark.read.parquet(os.path.join(out, n))
            for n in ("avg_duration", "user_buckets", "least_time_products", "anchored_sessions")}
    anchored_counts = read["anchored_sessions"].groupBy("category").agg(
        F.count_distinct("sessionId").alias("anchoredSessions"))
    ranked = read["least_time_products"].groupBy("category").agg(
        F.sort_array(F.collect_list(F.struct("rank", "product", "totalSeconds"))).alias("leastTimeProducts"))
    # Grouping, unlike a join, also brings the parts of the NULL category together.
    parts = read["avg_duration"]
    for part in (read["user_buckets"], anchored_counts, ranked):
        parts = parts.unionByName(part, allowMissingColumns=True)
    return parts.groupBy("category").agg(
        *[F.first(c, ignorenulls=True).alias(c) for c in parts.columns if c != "category"])
