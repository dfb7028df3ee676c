"""Product runs, dwell time and product rankings per category.

A *run* is a stretch of one user's events in one category on one product, in scan order
(``eventTime``, then ``product``, NULLs first). An event starts a new run when it is the
key's first, when the previous event's product is NULL, or when both products are
non-NULL and differ. A NULL product therefore joins the run before it, and A, B, A is
three runs. Sessions play no part. Each run is measured from its first event to the
latest *next-event* time of its rows, so a key's last run of one event has no duration.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickflow.functions.columns import floor_seconds
from clickflow.operators import timeline as tl
from clickflow.operators.sessions import KEYS, scan_order, timed_events
from clickflow.operators.timeline import BUCKET, KEY, RN


def product_run_ids(df: DataFrame, keys: Sequence[str] = KEYS, time_col: str = "eventTime",
                    bucket_seconds: int = tl.DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Add ``runIndex`` (1-based run ordinal within the key), ``runHead`` (true on a run's
    first event) and ``nextTime`` (the key's next event time) to every timed event."""
    cols = df.columns
    p = F.col("product")
    rows = tl.with_timeline(timed_events(df, time_col), keys, time_col, bucket_seconds)
    w = tl.local_window(scan_order(time_col))
    rows = (rows.withColumn(RN, F.row_number().over(w))
                .withColumn("_prev_product", F.lag("product").over(w))
                .withColumn("_next", F.lead(time_col).over(w)))
    local_new = (F.col(RN) > 1) & (
        F.col("_prev_product").isNull() | (p.isNotNull() & (p != F.col("_prev_product"))))
    rows = rows.withColumn("_local_new", local_new)

    bw = tl.bucket_window()
    # Products are wrapped in a struct so that a NULL product is still a found value.
    summary = rows.groupBy(KEY, BUCKET).agg(
        F.min(time_col).alias("_first"),
        F.max(F.when(F.col(RN) == 1, F.struct(p.alias("p")))).alias("_first_p"),
        F.max_by(F.struct(p.alias("p")), F.col(RN)).alias("_last_p"),
        F.count_if(F.col("_local_new")).alias("_local_news"),
    )
    prev_p = F.lag("_last_p").over(bw)
    summary = summary.withColumn("_in_prev_p", prev_p)
    first_new = (F.col("_in_prev_p").isNull() | F.col("_in_prev_p.p").isNull()
                 | (F.col("_first_p.p").isNotNull() & (F.col("_first_p.p") != F.col("_in_prev_p.p"))))
    summary = summary.withColumn("_first_new", first_new)
    runs_here = F.col("_local_news") + F.col("_first_new").cast("long")
    summary = summary.select(
        KEY, BUCKET, "_first_new",
        F.coalesce(F.sum(runs_here).over(tl.before(bw)), F.lit(0)).alias("_runs_before"),
        F.lead("_first").over(bw).alias("_in_next"))

    out = tl.attach(rows, summary)
    is_new = F.col("_local_new") | ((F.col(RN) == 1) & F.col("_first_new"))
    out = out.withColumn("runHead", is_new)
    # Second pass in the order the first pass numbered, so tied rows keep their places.
    w2 = tl.local_window([F.col(RN)])
    run_index = F.col("_runs_before") + F.sum(F.col("runHead").cast("long")).over(tl.upto(w2))
    return out.select(*tl.restore(cols, keys), run_index.alias("runIndex"), "runHead",
                      F.coalesce(F.col("_next"), F.col("_in_next")).alias("nextTime"))


def product_runs(events: DataFrame, keys: Sequence[str] = KEYS, time_col: str = "eventTime",
                 bucket_seconds: int = tl.DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """One row per (run, product): ``runStart`` = first event time, ``runEnd`` = latest
    next-event time, ``durationSeconds`` between them (NULL when no row has a next event).

    The aggregation is partial per task, so one very long run is not gathered in one task.
    """
    runs = product_run_ids(events, keys, time_col, bucket_seconds)
    grouped = runs.groupBy(*keys, "runIndex", "product").agg(
        F.min(time_col).alias("runStart"), F.max("nextTime").alias("runEnd"))
    return grouped.select(
        *keys, "runIndex", "product", "runStart", "runEnd",
        (floor_seconds("runEnd") - floor_seconds("runStart")).alias("durationSeconds"))


def product_dwell_time(runs: DataFrame) -> DataFrame:
    """Per (category, product): ``totalSeconds`` = sum of run durations (NULL when none is
    known) and ``runs`` = number of (run, product) rows."""
    return runs.groupBy("category", "product").agg(
        F.sum("durationSeconds").alias("totalSeconds"), F.count(F.lit(1)).alias("runs"))


def rank_products(dwell: DataFrame, descending: bool = False) -> DataFrame:
    """Rank products within their category by ``totalSeconds``; ties share a rank and
    leave gaps. Ascending puts NULL totals first, descending puts them last."""
    order = F.col("totalSeconds").desc_nulls_last() if descending else F.col("totalSeconds").asc_nulls_first()
    w = Window.partitionBy("category").orderBy(order)
    return dwell.withColumn("rank", F.rank().over(w))


def rank_all_products(dwell: DataFrame, scratch: str) -> DataFrame:
    """The ranks of :func:`rank_products`, ascending, for catalogs of any size: no task sorts a
    whole category.

    Products are dealt to tasks by ranges of category and total, so equal totals stay together.
    Each range ranks its own, and the sizes of a category's earlier ranges are added. ``scratch``
    is a new folder that all executors share: the ranges are stored there, so that they stay as
    they are."""
    order = F.col("totalSeconds").asc_nulls_first()
    (dwell.repartitionByRange(F.col("category").asc_nulls_first(), order).withColumn("_range", F.spark_partition_id())
     .write.parquet(scratch))
    ranged = dwell.sparkSession.read.parquet(scratch)
    earlier = Window.partitionBy("_category").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = (ranged.groupBy(F.struct("category").alias("_category"), "_range").agg(F.count("*").alias("_size"))
             .select("_category", "_range", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_earlier")))
    local = F.rank().over(Window.partitionBy("_category", "_range").orderBy(order))
    return (ranged.withColumn("_category", F.struct("category")).withColumn("_rank", local).join(sizes, ["_category", "_range"])
            .select(*dwell.columns, (F.col("_earlier") + F.col("_rank")).cast("int").alias("rank")))


def top_products(dwell: DataFrame, max_rank: int = 9, descending: bool = False) -> DataFrame:
    """Products with ``rank <= max_rank``. Spark plans the rank filter as a per-partition
    group limit before the shuffle, so only candidate rows of each category move."""
    ranked = rank_products(dwell, descending)
    return ranked.filter(F.col("rank") <= max_rank).select("category", "product", "totalSeconds", "rank")


def product_transitions(runs_with_ids: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Count moves from one run to the next within a key, by the runs' first products.

    Each run head is sent twice, as the source of the move that leaves run ``i`` and as
    the target of the move that enters it (slot ``i - 1``); grouping on (key, slot) pairs
    consecutive runs. One aggregation pairs them, so the runs are computed once and a hot
    key's runs spread over all tasks.
    """
    heads = runs_with_ids.filter(F.col("runHead"))
    slots = F.array(
        F.struct(F.col("runIndex").alias("slot"), F.lit(True).alias("is_from"), F.col("product").alias("product")),
        F.struct((F.col("runIndex") - 1).alias("slot"), F.lit(False).alias("is_from"), F.col("product").alias("product")))
    sent = heads.select(*keys, F.inline(slots))
    pairs = sent.groupBy(*keys, "slot").agg(
        F.max(F.when(F.col("is_from"), F.struct(F.col("product").alias("p")))).alias("_from"),
        F.max(F.when(~F.col("is_from"), F.struct(F.col("product").alias("p")))).alias("_to"))
    moves = pairs.filter(F.col("_from").isNotNull() & F.col("_to").isNotNull()).select(
        "category", "userId", F.col("_from.p").alias("fromProduct"), F.col("_to.p").alias("toProduct"))
    per_user = moves.groupBy("category", "fromProduct", "toProduct", "userId").agg(F.count(F.lit(1)).alias("_n"))
    return per_user.groupBy("category", "fromProduct", "toProduct").agg(
        F.sum("_n").alias("transitions"), F.count("userId").alias("users"))
