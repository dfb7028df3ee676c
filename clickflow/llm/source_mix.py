"""Mix the documents of many sources towards target weights by weighted fair queueing.

Each source is a queue of its documents in shuffled order. A document's virtual finish time is
the words its source has sent by then, divided by the source's target. Sorted by that time, all
sources advance in step; as the targets add up to the budget, the budget runs out at time 1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
#: Parts of each source's shuffled order that are summed apart, so that no task holds a whole source.
PARTS_BITS = 12


def source_targets(sizes: DataFrame, weights: list[float], budget: float, repeats: float) -> DataFrame:
    """Targets for ``sizes`` (source, source_size), one small row per source.

    Sources in code point order, null last, take ``weights`` in turn and share ``budget`` times
    all words. A target ends at ``repeats`` times the source's size; the excess goes to the rest
    by weight. That is a common level per unit of weight, found from the sources in the order
    in which they fill up.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    ranked = sizes.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]),
                                              (F.row_number().over(order) - 1) % len(weights)))
    ranked = ranked.withColumn("most", F.col("source_size") * float(repeats)).withColumn("full_at", F.col("most") / F.col("weight"))
    filling = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    whole = Window.partitionBy()
    left = F.sum("source_size").over(whole) * float(budget) - F.sum("most").over(filling.rowsBetween(Window.unboundedPreceding, 0)) + F.col("most")
    weight_left = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    level = ranked.withColumn("level", left / weight_left)
    level = level.withColumn("level", F.max(F.when(F.col("level") < F.col("full_at"), F.col("level"))).over(whole))
    return level.select("source", "source_size", F.coalesce(F.least("most", F.col("level") * F.col("weight")), "most").alias("target"))


def mix_sources(docs: DataFrame, scratch: str, weights: list[float] = (5, 2, 1), budget: float = 1.5,
                repeats: int = 2, seed: int = 17) -> DataFrame:
    """One row per document (doc_id, source, text): ``size`` in words, ``source_size``, ``target``,
    ``taken`` and ``finish``, sorted by ``finish``, the virtual time when its first copy is through.

    ``taken`` counts the words that the mix takes, over up to ``repeats`` passes; the last
    document of a source is cut where the budget ends. Rows with one doc_id count each. Null texts have no words and null sources
    form one source. The order depends on doc_id and seed alone, so reruns agree.
    ``scratch`` is a new folder that all executors share.
    """
    spark = docs.sparkSession
    (docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                 F.xxhash64(F.lit(seed), "doc_id").alias("turn"))
     .withColumn("part", F.shiftrightunsigned("turn", 64 - PARTS_BITS)).write.parquet(f"{scratch}/sizes"))
    sizes = spark.read.parquet(f"{scratch}/sizes")
    parts = sizes.groupBy("source", "part").agg(F.sum("size").alias("words"))
    targets = source_targets(parts.groupBy("source").agg(F.sum("words").alias("source_size")), weights, budget, repeats)
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("earlier", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
    starts = (parts.alias("p").join(targets.alias("t"), F.expr("p.source <=> t.source"))
              .selectExpr("p.source as s", "part as p", "earlier", "source_size", "target"))
    rows = sizes.join(starts, F.col("source").eqNullSafe(F.col("s")) & (F.col("part") == F.col("p"))).drop("s", "p")
    inside = Window.partitionBy("source", "part").orderBy("turn", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    before = F.col("earlier") + F.sum("size").over(inside) - F.col("size")

    def sent(copy: int) -> Column:
        left = F.round("target").cast("long") - F.col("source_size") * copy - F.col("before")
        return F.greatest(F.lit(0), F.least(left, "size"))

    return (rows.withColumn("before", before)
            .select("doc_id", "source", "size", "source_size", "target",
                    sum((sent(i) for i in range(1, repeats)), sent(0)).alias("taken"),
                    F.when(F.col("target") > 0, (F.col("before") + F.col("size")) / F.col("target")).alias("finish"))
            .orderBy(F.col("finish").asc_nulls_last(), "doc_id"))


def draw_mix(docs: DataFrame, scratch: str, **options) -> DataFrame:
    """The documents of the mix, whole, one row per copy taken; a cut copy stays whole too.
    Documents without words take no part. Options as for ``mix_sources``."""
    mix = mix_sources(docs, scratch, **options)
    copies = (mix.filter("taken > 0").groupBy("doc_id")
              .agg(F.max(F.ceil(F.col("taken") / F.col("size"))).cast("int").alias("copies")))
    # Packed in one column, the documents' own columns cannot clash with these.
    return (docs.select(F.struct(*docs.columns).alias("row")).join(copies, F.col("row.doc_id").eqNullSafe(F.col("doc_id")))
            .select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*"))
