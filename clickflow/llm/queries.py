"""Corpus jobs of ``(spark, data_dir)`` over the tables documents, pages, embeddings and labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm import (exact_duplicates, length_packing, licence_rules, quality_model, secret_scan, source_mix,
                           url_filter, vector_search)
from clickflow.llm import near_duplicates as near
from clickflow.llm import pair_encoding
from clickflow.llm import repeated_passages as repeated
from clickflow.runtime import run_dir
from clickflow.sources.tables import table_path

ALLOWED_URLS = ["com/", "www.example.com/en/"]
BLOCKED_URLS = ["example.com/en/", "net/es/", "net/fr/"]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts per kind and all spans as ``kind:start:end``."""
    scratch = run_dir(spark, "secrets")
    found = secret_scan.scan_versions(_table(spark, data_dir, "documents"), f"{scratch}/ledger", scratch)
    count = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    spans = F.array_join(F.transform("spans", lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    return found.select("doc_id", *[count(r.kind) for r in secret_scan.RULES], F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's url."""
    return url_filter.judge_urls(_table(spark, data_dir, "pages").select("page_id", "url"), ALLOWED_URLS, BLOCKED_URLS,
                                 run_dir(spark, "urls")).drop("url")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix at 150% of the corpus takes."""
    return source_mix.mix_sources(_table(spark, data_dir, "documents"), run_dir(spark, "mix")).select(
        "doc_id", "size", "source_size", "target", "taken")


def equal_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose texts are equal but for white space, and the one that stays."""
    return exact_duplicates.group_equal_texts(_table(spark, data_dir, "documents"), run_dir(spark, "equal"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perplexity of every document under a model of trusted text, and whether it is kept."""
    trusted = _table(spark, data_dir, "labels").filter("quality = 1")
    return quality_model.judge_quality(_table(spark, data_dir, "documents"), trusted, run_dir(spark, "quality")).drop("key")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 35 words that occur elsewhere too."""
    cut = repeated.remove_repeats(_table(spark, data_dir, "documents"), run_dir(spark, "passages"), width=35)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors found for every hundredth vec_id."""
    return vector_search.nearest_vectors(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces of power-of-two length, with a checksum of their token ids."""
    pieces = length_packing.pack_documents(_table(spark, data_dir, "documents"), length_packing.default_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         F.lit(0).cast("long").alias("offset"))


def licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence sentences in every document and the licences that they make up."""
    return licence_rules.find_licences(_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles have a similarity of 0.85 or more."""
    return near.near_duplicates(_table(spark, data_dir, "documents"), run_dir(spark, "near"), width=4, percent=85)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of tokens of every document, and digests of its token ids and of the text decoded from them."""
    tokenizer = length_packing.default_tokenizer()
    encoded = pair_encoding.encode_texts(_table(spark, data_dir, "documents").select("doc_id", "text"), tokenizer)
    written = F.array_join(F.col("ids").cast("array<string>"), " ")
    digests = encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(written, 256).alias("ids_sha256"), "ids")
    return pair_encoding.decode_ids(digests, tokenizer).withColumn("decoded_sha256", F.sha2("decoded", 256)).drop("decoded")
