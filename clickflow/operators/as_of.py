"""As-of joins: for every row, the latest fact of its key that was known by then."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.operators import timeline as tl


def latest_by_then(rows: DataFrame, facts: DataFrame, key: str, row_time: Column, fact_time: Column,
                   fact: Column, name: str = "fact", span: int = 3_600_000) -> DataFrame:
    """``rows`` with ``name``: the greatest ``fact`` of the same ``key`` whose time is not after the row's.

    ``fact`` is a struct that begins with what makes a fact later; ``row_time`` and ``fact_time`` are
    integers of one unit. A NULL key or time matches nothing. Rows and facts meet per key and ``span``
    of time, and one value per span is carried on, so a busy key is spread over many tasks."""
    at = lambda time: [time.alias("_time"), F.coalesce(F.floor(time / F.lit(span)), F.lit(0)).alias(tl.BUCKET)]
    asked = rows.select(F.col(key).alias(tl.KEY), *at(row_time), F.struct(*rows.columns).alias("_row"))
    known = facts.filter(F.col(key).isNotNull() & fact_time.isNotNull()).select(F.col(key).alias(tl.KEY), *at(fact_time), fact.alias("_fact"))
    both = asked.unionByName(known, allowMissingColumns=True)
    # The default frame of an ordered window includes all rows of the same time.
    both = both.withColumn("_near", F.max("_fact").over(tl.local_window([F.col("_time")])))
    # Only spans with a fact carry anything on; the others take the last value before them.
    spans = both.groupBy(tl.KEY, tl.BUCKET).agg(F.max("_fact").alias("_last"))
    spans = spans.select(F.col(tl.KEY).alias("_k"), F.col(tl.BUCKET).alias("_b"), F.max("_last").over(tl.before(tl.bucket_window())).alias("_carried"))
    joined = both.filter("_row is not null").join(spans, (F.col(tl.KEY) == F.col("_k")) & (F.col(tl.BUCKET) == F.col("_b")), "left")
    found = F.when(F.col(tl.KEY).isNotNull() & F.col("_time").isNotNull(), F.greatest("_near", "_carried"))
    return joined.select("_row.*", found.alias(name))
