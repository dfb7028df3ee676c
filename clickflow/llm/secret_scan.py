"""Scan every version of a text for secrets once, and remember what has been scanned.

Each text is addressed by its SHA-256 (its *blob*). A ledger keeps two Parquet tables:
``scanned`` holds the pairs of blob and rule version that are done, ``findings`` one row per
secret found. A run scans only pairs that the ledger lacks, so a text stored under many paths,
or kept since the last run, is read by the patterns once. Findings then go back to all paths.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A pattern; matches whose ``group`` has fewer than ``least`` characters are dropped."""

    kind: str
    version: int
    pattern: str
    group: int = 0
    least: int = 0


RULES = (
    Rule("assign", 1, r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", 1, r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", 1, r"[0-9a-f]{32,}"),
)

SCANNED = "blob binary, kind string, version int"
FINDINGS = "blob binary, kind string, version int, start long, end long"


def blob_of(text: Column) -> Column:
    """The content address of a text; null counts as empty."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def open_ledger(spark: SparkSession, ledger: str) -> tuple[str, str]:
    """Paths of the ledger's tables, which exist afterwards."""
    paths = f"{ledger}/scanned", f"{ledger}/findings"
    for path, schema in zip(paths, (SCANNED, FINDINGS)):
        spark.createDataFrame([], schema).write.mode("append").parquet(path)
    return paths


def _matches(rule: Rule) -> Column:
    """Lengths of each match, of its checked group and of the text before it, in order."""
    def lengths(parts: Column) -> Column:
        return F.transform(parts, F.length)

    def found(group: int) -> Column:
        return lengths(F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(group)))

    due = F.array_contains("due", F.lit(rule.kind)) & F.col("text").rlike(rule.pattern)
    return F.when(due, F.struct(
        F.lit(rule.kind).alias("kind"), F.lit(rule.version).alias("version"), F.lit(rule.least).alias("least"),
        F.arrays_zip(found(0).alias("whole"), found(rule.group).alias("checked"),
                     F.slice(lengths(F.split("text", rule.pattern, -1)), 1, F.size(found(0))).alias("gap")).alias("hits")))


def find_secrets(texts: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Findings in ``texts`` (blob, text, due: the kinds to look for). Matches of a kind run from
    the left without overlap; offsets count code points and the end is exclusive."""
    hits = (texts.select("blob", F.explode(F.array(*[_matches(r) for r in rules])).alias("m"))
            .filter("m is not null")
            .select("blob", "m.kind", "m.version", "m.least", F.posexplode("m.hits").alias("at", "hit")))
    so_far = Window.partitionBy("blob", "kind").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("hit.gap") + F.col("hit.whole")).over(so_far).cast("long")
    return (hits.withColumn("end", end).filter(F.col("hit.checked") >= F.col("least"))
            .select("blob", "kind", "version", (F.col("end") - F.col("hit.whole")).alias("start"), "end"))


def scan_versions(versions: DataFrame, ledger: str, scratch: str, path: str = "doc_id", text: str = "text",
                  rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Scan the unseen texts of ``versions``, extend the ledger and return every version's findings.

    One row per input row: ``path``, ``blob`` and ``spans``, an array of (start, rank, kind, end)
    sorted by start and then by the order of ``rules``. A null text is an empty text, without
    findings; null or repeated paths keep their rows. ``scratch`` is a new folder that all
    executors share. If a run breaks off, its findings stay unmarked and are found again;
    repeats in the ledger are dropped on reading.
    """
    spark = versions.sparkSession
    scanned, findings = open_ledger(spark, ledger)
    rows = versions.select(F.col(path).alias("path"), blob_of(F.col(text)).alias("blob"), F.col(text).alias("text"))
    rows.select("path", "blob").write.parquet(f"{scratch}/versions")
    known = spark.read.parquet(f"{scratch}/versions")

    kinds = F.array(*[F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version")) for r in rules])
    (known.groupBy("blob").agg(F.min("path").alias("path"))
     .select("blob", "path", F.inline(kinds))
     .join(spark.read.parquet(scanned), ["blob", "kind", "version"], "left_anti")
     .write.parquet(f"{scratch}/due"))
    due = spark.read.parquet(f"{scratch}/due")
    # One of the paths that hold a blob lends its text.
    lend = due.groupBy("blob", "path").agg(F.collect_set("kind").alias("due")).withColumnsRenamed({"blob": "b", "path": "p"})
    texts = (rows.filter("text != ''")
             .join(lend.hint("shuffle_hash"), F.col("path").eqNullSafe(F.col("p")) & (F.col("blob") == F.col("b")))
             .select("blob", "text", "due"))
    find_secrets(texts, rules).write.mode("append").parquet(findings)
    due.select("blob", "kind", "version").write.mode("append").parquet(scanned)

    rank = F.array_position(F.array(*[F.lit(r.kind) for r in rules]), F.col("kind"))
    by_blob = (spark.read.parquet(findings)
               .join(F.broadcast(spark.createDataFrame([(r.kind, r.version) for r in rules], "kind string, version int")),
                     ["kind", "version"])
               .groupBy("blob").agg(F.array_sort(F.collect_set(F.struct("start", rank.alias("rank"), "kind", "end"))).alias("spans")))
    return known.join(by_blob, "blob", "left").select(
        F.col("path").alias(path), "blob",
        F.coalesce("spans", F.array().cast("array<struct<start:bigint,rank:bigint,kind:string,end:bigint>>")).alias("spans"))
