"""Find documents with equal texts by the recipes of their chunks.

A text without its white space is cut at places that its own content sets, so equal passages
give equal chunks. Each chunk is known by a 64-bit identifier. All distinct chunks are compared
once; an identifier that stands for two different chunks is a clash, and recipes then spell such
chunks out. Equal recipes are therefore equal texts, and only recipes are grouped and joined:
the long documents themselves stay where they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
#: A chunk ends at the first punctuation mark after 512 code points, or after 4096.
CHUNK = r"(?s).{511,4095}?\p{P}|.{1,4096}"


def squeezed(text: Column) -> Column:
    """The text that is compared: without white space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACE, "")


def chunks(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0))


def clashing_identifiers(texts: DataFrame) -> DataFrame:
    """Identifiers that stand for more than one chunk of ``texts`` (squeezed). Among n chunks
    about n * n / 2**65 are expected: none below billions of chunks."""
    distinct = texts.select(F.explode(chunks(F.col("squeezed"))).alias("chunk")).distinct()
    return distinct.groupBy(F.xxhash64("chunk").alias("id")).count().filter("count > 1").select("id")


def group_equal_texts(docs: DataFrame, scratch: str) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256`` of the squeezed text.

    Of equal texts the row with the most code points stays, then the smallest doc_id. Null texts
    and texts of white space equal the empty text. Rows that repeat a doc_id and text are all
    kept or all dropped; a null doc_id comes after all others.
    ``scratch`` is a new folder that all executors share.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", F.coalesce(F.length("text"), F.lit(0)).alias("length"), squeezed(F.col("text")).alias("squeezed"))
    clashing_identifiers(texts).agg(F.collect_list("id").alias("ids")).write.parquet(f"{scratch}/clashes")
    clashes = spark.read.parquet(f"{scratch}/clashes").scalar()
    recipe = F.transform(chunks(F.col("squeezed")), lambda c: F.when(F.array_contains("clashes", F.xxhash64(c)), c)
                         .otherwise(F.xxhash64(c).cast("string")))
    (texts.withColumn("clashes", clashes)
     .select("doc_id", "length", F.sha2("squeezed", 256).alias("text_sha256"), recipe.alias("recipe"))
     .write.parquet(f"{scratch}/recipes"))
    rows = spark.read.parquet(f"{scratch}/recipes")
    # Rows of one length first: plain sums and minima, which each task forms before the shuffle.
    lengths = rows.groupBy("recipe", "length").agg(F.count("*").alias("n"), F.min("doc_id").alias("first"))
    groups = lengths.groupBy("recipe").agg(F.sum("n").alias("group_size"),
                                           F.max_by("first", "length").alias("keep_id"), F.max("length").alias("most"))
    return rows.join(groups, "recipe").select(
        "doc_id", "keep_id", "group_size",
        (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("length") == F.col("most"))).alias("kept"), "text_sha256")


def drop_equal_texts(docs: DataFrame, scratch: str) -> DataFrame:
    """The documents that stay, with all their columns."""
    kept = group_equal_texts(docs, scratch).filter("kept").select(F.col("doc_id").alias("kept_id"))
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi")
