"""Approximate nearest neighbours by several shifted Hilbert curves.

Vectors are centred, projected and shifted at random for each curve, and cut into slices of about
equal size by their place on it. A query is compared with the vectors in the slices around its own
on every curve, and the best of all curves are its answer. Equal vectors are one point that carries
their smallest ids.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Slices of each curve, and about how many points and queries of a slice are compared in one group.
SLICES, BLOCK = 32, 8192
#: Vectors that a slice has at least; small tables have fewer slices, down to one.
LEAST = 256
AXES, AXIS_BITS = 9, 6
#: Bits of a hash that spread the points of one cell of the curve over the slices.
TIE_BITS = 9




def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place of each row of ``cells`` (coordinates below 2**bits) on the Hilbert curve."""
    x = cells.astype(np.int64).T.copy()
    axes = len(x)
    for bit in reversed(range(1, bits)):
        low = (1 << bit) - 1
        for i in range(axes):
            high = (x[i] >> bit) & 1 == 1
            swap = np.where(high, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(high, low, swap)
            x[i] ^= swap
    for i in range(1, axes):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for bit in reversed(range(1, bits)):
        flip ^= np.where((x[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    x ^= flip
    key = np.zeros_like(flip)
    for bit in reversed(range(bits)):
        for i in range(axes):
            key = key << 1 | (x[i] >> bit) & 1
    return key


def usable(vector: Column) -> Column:
    """Whether a vector has only finite numbers, and not only zeros."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _tie(mixed: Column) -> Column:
    return F.pmod(mixed, F.lit(1 << TIE_BITS))


class Curve(NamedTuple):
    """A random projection, the range of the sample on it, a shift, and where the slices end."""

    axes: np.ndarray
    low: np.ndarray
    span: np.ndarray
    shift: np.ndarray
    ends: np.ndarray

    def places(self, matrix: np.ndarray, ties: np.ndarray) -> np.ndarray:
        cells = (np.clip((matrix @ self.axes - self.low) / self.span, 0, 0.999) * 0.75 + self.shift) * (1 << AXIS_BITS)
        return hilbert_keys(cells, AXIS_BITS) << TIE_BITS | ties


def _curves(sample: np.ndarray, ties: np.ndarray, curves: int, slices: int, seed: int) -> list[Curve]:
    random, out = np.random.default_rng(seed), []
    size = sample.shape[1]
    for _ in range(curves):
        axes = np.linalg.qr(random.normal(size=(size, size)))[0][:, :AXES]
        low, high = np.percentile(sample @ axes, [0.5, 99.5], axis=0)
        curve = Curve(axes, low, np.maximum(high - low, 1e-9), random.uniform(0, 0.25, axes.shape[1]), np.empty(0))
        places = np.sort(curve.places(sample, ties))
        out.append(curve._replace(ends=places[np.arange(1, slices) * len(places) // slices]))
    return out


def _dealt(points: DataFrame, asked: DataFrame, parts: int, blocks: int) -> tuple[DataFrame, DataFrame]:
    """Points (vector) in ``parts`` and queries (query_id) in ``blocks`` of every slice, each copied
    to all of the other side, so that a point and a query meet in one group."""
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    return (points.withColumn("part", F.pmod(F.shiftright(F.xxhash64("vector"), 20), F.lit(parts).cast("long"))).withColumn("block", every(blocks)),
            asked.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks).cast("long"))).withColumn("part", every(parts)))


def nearest_vectors(vectors: DataFrame, queries: Column, k: int = 10, curves: int = 3, side: int = 10,
                    sample_rows: int = 20_000, seed: int = 5) -> DataFrame:
    """The ``k`` nearest vectors found for each row of ``vectors`` (vec_id, embedding) that
    ``queries`` selects: query_id, ``rank`` from 1, vec_id and ``score``, the Euclidean distance in
    double precision; ties go to the smaller vec_id.

    On each curve a query sees its own slice and ``side`` slices on either side of it, which are all
    slices of a small table. Only the
    projections and the ends of the slices come from a sample of about ``sample_rows`` vectors; all
    are indexed. Vectors that are null, zero or not finite take no part, nor does a query match
    its own id. All vectors must have one length. Rows that repeat an id and vector count once.
    """
    spark = vectors.sparkSession
    mixed = F.xxhash64("vector")
    rows = vectors.filter(usable(F.col("embedding")) & F.col("vec_id").isNotNull()).select(
        "vec_id", F.col("embedding").alias("vector"), queries.alias("asks"))
    total, wanted = rows.agg(F.count("*"), F.count_if("asks")).first()
    every = max(1, total // sample_rows)
    sample = rows.filter(F.pmod(mixed, F.lit(every)) == 0).select("vector").distinct().withColumn("tie", _tie(mixed)).orderBy(
        mixed).limit(2 * sample_rows).collect()
    if not sample:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    slices = max(1, min(SLICES, total // LEAST))
    if slices <= 2 * side + 1:
        curves = 1  # A query sees all slices of it.
    lines = _curves(np.array([r.vector for r in sample], float), np.array([r.tie for r in sample]), curves, slices, seed)
    parts = -(-total // (slices * BLOCK))
    query_blocks = max(1, -(-wanted * min(slices, 2 * side + 1) // (slices * BLOCK)))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                matrix, ties = np.stack(batch["vector"]).astype(float), batch["tie"].to_numpy()
                for number, curve in enumerate(lines):
                    yield batch.assign(curve=number, slice=np.searchsorted(curve.ends, curve.places(matrix, ties), "right"))

    def placed(df: DataFrame) -> DataFrame:
        df = df.withColumn("tie", _tie(mixed))
        return df.mapInPandas(place, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema) + ", curve int, slice int")

    # k + 1 ids per point are enough for every query, also for one that is among them.
    first = Window.partitionBy("vector").orderBy("vec_id")
    points = (rows.select("vec_id", "vector").withColumn("n", F.dense_rank().over(first)).filter(F.col("n") <= k + 1)
              .groupBy("vector").agg(F.array_sort(F.collect_set("vec_id")).alias("ids")))
    # Near an end of the curve, the slices on its inner side make up for those that are missing.
    low = F.greatest(F.lit(0), F.least(F.col("slice") - side, F.lit(slices - 1 - 2 * side)))
    asked = (placed(rows.filter("asks").select(F.col("vec_id").alias("query_id"), "vector"))
             .withColumn("slice", F.explode(F.sequence(low, F.least(low + 2 * side, F.lit(slices - 1))))))
    blocks, asked = _dealt(placed(points), asked, parts, query_blocks)

    def compare(points: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(points) and len(asked):
            matrix, wanted = np.stack(points["vector"]).astype(float), np.stack(asked["vector"]).astype(float)
            ids, last = points["ids"].to_numpy(), min(k, len(points) - 1)
            norms = (matrix ** 2).sum(axis=1)
            for query, vector in zip(asked["query_id"], wanted):
                # The quick distance finds the few that may be near enough, with room for its rounding.
                quick = norms - 2 * (matrix @ vector)
                room = 1e-9 * (norms.max() + vector @ vector)
                close = np.flatnonzero(~(quick > np.partition(quick, last)[last] + room))
                distance = np.sqrt(((matrix[close] - vector) ** 2).sum(axis=1))
                found = [(query, i, d) for p, d in zip(close, distance) for i in ids[p] if i != query]
                out += sorted(found, key=lambda f: (f[2], f[1]))[:k]
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"])

    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    group = ["curve", "slice", "part", "block"]
    return (blocks.groupBy(*group).cogroup(asked.groupBy(*group))
            .applyInPandas(compare, "query_id long, vec_id long, score double")
            .groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
            .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
