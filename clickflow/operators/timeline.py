"""Ordered scans over per-key time series that stay balanced when one key is hot.

Sessions and product runs need each event's neighbours in ``(key, time)`` order. The
plain way is ``Window.partitionBy(key).orderBy(time)``, which puts every event of a key
into one task; a user or bot that holds a large share of the data then makes one task
as big as that share. Here the scan runs in two levels instead:

1. Rows are windowed per ``(key, time bucket)`` (a bucket is a fixed span of event
   time, one minute by default), so one task holds at most one key's bucket.
2. Each bucket is reduced to a one-row summary (first and last row, local counts), and
   a window over those summaries per key carries values across bucket borders. The
   summary table has one row per occupied bucket, a small fraction of the events.
3. The summaries are joined back on ``(key, bucket)``; the row side is already hash
   partitioned on those columns by step 1, so only the summary side is shuffled.

The key is packed into one struct column so that NULL key parts group and join as
ordinary values (struct equality treats NULL fields as equal).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

KEY = "_key"
BUCKET = "_bucket"
RN = "_rn"

DEFAULT_BUCKET_SECONDS = 60


def with_timeline(df: DataFrame, keys: Sequence[str], time_col: str,
                  bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Replace the key columns by the packed key and add the time bucket.

    The key columns live only inside the packed key until :func:`restore` takes them out
    again, so the rows the summaries are computed from and the rows they are joined back
    to have the same columns and Spark shuffles them once."""
    micros = F.unix_micros(F.col(time_col))
    size = bucket_seconds * 1_000_000
    rest = [c for c in df.columns if c not in keys]
    # Non-nullable bucket: the join on it then adds no not-null filter to one side only,
    # which would make the two sides' shuffles differ.
    bucket = F.coalesce(F.floor(micros / F.lit(size)), F.lit(0).cast("long"))
    return df.select(F.struct(*[F.col(k) for k in keys]).alias(KEY), *rest, bucket.alias(BUCKET))


def restore(columns: Sequence[str], keys: Sequence[str]) -> list[Column]:
    """The original columns, key columns taken back out of the packed key."""
    return [F.col(KEY)[c].alias(c) if c in keys else F.col(c) for c in columns]


def local_window(order: Sequence[Column]) -> WindowSpec:
    """Rows of one key's bucket in scan order."""
    return Window.partitionBy(KEY, BUCKET).orderBy(*order)


def bucket_window(latest_first: bool = False) -> WindowSpec:
    """Bucket summaries of one key in time order, or from the latest back."""
    return Window.partitionBy(KEY).orderBy(F.desc(BUCKET) if latest_first else F.asc(BUCKET))


def before(w: WindowSpec) -> WindowSpec:
    return w.rowsBetween(Window.unboundedPreceding, -1)


def upto(w: WindowSpec) -> WindowSpec:
    return w.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def attach(rows: DataFrame, summary: DataFrame) -> DataFrame:
    """Join per-bucket carry values back to the rows of that bucket."""
    return rows.join(summary, [KEY, BUCKET], "inner")
