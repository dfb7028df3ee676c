"""Prepare a document table for training, from quality filtering to packed sequences.

Each stage is a function of (spark, docs, data folder). ``run`` writes what a stage returns to the
shared checkpoint folder and reads it again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickflow.llm.exact_duplicates import drop_equal_texts
from clickflow.llm.length_packing import default_tokenizer, pack_documents
from clickflow.llm.near_duplicates import keep_one_of_each
from clickflow.llm.quality_model import keep_good
from clickflow.llm.source_mix import draw_mix
from clickflow.runtime import run_dir
from clickflow.sources.tables import table_path


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that read like the trusted ones."""
    trusted = spark.read.parquet(table_path(data_dir, "labels")).filter("quality = 1")
    return keep_good(docs, trusted, run_dir(spark, "good"))


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each text."""
    return drop_equal_texts(docs, run_dir(spark, "distinct"))


def dissimilar_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates (five-word shingles, similarity 0.8)."""
    return keep_one_of_each(docs, run_dir(spark, "dissimilar"))


def mixed_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents drawn by source weight, some twice."""
    return draw_mix(docs, run_dir(spark, "mixed"))


def packed_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token sequences of power-of-two length; equal lengths lie together in every file, so that
    batches of one length are read without the others."""
    return pack_documents(docs, default_tokenizer()).sortWithinPartitions("length")


STAGES = [
    ("quality", good_documents),
    ("exact duplicates", distinct_documents),
    ("near duplicates", dissimilar_documents),
    ("source mix", mixed_documents),
    ("packing", packed_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packed sequences of the document table in ``data_dir``."""
    docs, folder = spark.read.parquet(table_path(data_dir, "documents")), run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
