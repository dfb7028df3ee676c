"""Lines of text files in their order, although Spark reads large files in parts.

A part's place in its file is known, and a task reads it from top to bottom. So lines are numbered
from one count per part, and their texts are neither sorted nor shuffled for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Lines of a file that are scanned for quotes as one group.
SCANNED = 50_000


def text_file_lines(spark: SparkSession, path: str, stream: bool = True) -> DataFrame:
    """Lines of the text files under ``path``: ``file``, ``block`` (where the part begins that the
    line was read with) and ``value``. As a stream, every new file is read once, which is how a
    tailing file connector feeds a topic. Lines end at line feeds only."""
    reader = spark.readStream if stream else spark.read
    return reader.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), "value")


def number_lines(lines: DataFrame) -> DataFrame:
    """Rows of :func:`text_file_lines`, not filtered or moved yet, with ``line_no`` from 1 in each file."""
    placed = lines.withColumn("_place", F.monotonically_increasing_id())
    blocks = placed.groupBy("file", "block").agg(F.min("_place").alias("_first"), F.count("*").alias("_lines"))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("file", "block", (F.coalesce(F.sum("_lines").over(earlier), F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    return placed.join(blocks, ["file", "block"]).select("file", "block", (F.col("_place") + F.col("_shift")).alias("line_no"), "value")


def quoted_records(lines: DataFrame) -> DataFrame:
    """Records of numbered lines (file, line_no, value): a line break between double quotes
    belongs to the record. One row per record: file, ``line_no`` of its first line and ``value``.

    Whether a line begins between quotes depends on all quotes before it in the file. Every ``SCANNED``
    lines are a block that is scanned on its own, however large the file, and blocks are then joined by
    one summary row each. Quotes must be paired: after
    an open one, the rest of the file is cut at the wrong places."""
    inside = Window.partitionBy("file", "block").orderBy("line_no")
    lines = lines.withColumn("block", F.floor(F.col("line_no") / SCANNED))
    odd = lines.withColumn("_odd", F.regexp_count("value", F.lit('"')) % 2)
    odd = odd.withColumn("_parity", (F.sum("_odd").over(inside) - F.col("_odd")) % 2)
    blocks = odd.groupBy("file", "block").agg(
        (F.sum("_odd") % 2).alias("_turns"), *[F.max(F.when(F.col("_parity") == p, F.col("line_no"))).alias(f"_last{p}") for p in (0, 1)])
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_open", F.coalesce(F.sum("_turns").over(earlier), F.lit(0)) % 2)
    last = F.when(F.col("_open") == 0, F.col("_last0")).otherwise(F.col("_last1"))
    blocks = blocks.select("file", "block", "_open", F.max(last).over(earlier).alias("_begun"))
    placed = odd.join(blocks, ["file", "block"])
    # A line begins a record where the quotes before it, in its own block and ahead of it, are even.
    begins = F.when(F.col("_parity") == F.col("_open"), F.col("line_no"))
    placed = placed.withColumn("_record", F.coalesce(F.max(begins).over(inside), "_begun"))
    single = (F.col("_record") == F.col("line_no")) & (F.col("_odd") == 0)
    joined = placed.filter(~single).groupBy("file", "_record").agg(F.array_sort(F.collect_list(F.struct("line_no", "value"))).alias("parts"))
    return placed.filter(single).select("file", "line_no", "value").union(
        joined.select("file", "_record", F.array_join("parts.value", "\n")))
