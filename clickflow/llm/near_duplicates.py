"""Link documents whose sets of word shingles have a high Jaccard similarity, and group them.

Every set lists its shingles in one order for all: the rarest first, by a count-min sketch of the
corpus. Two similar sets must then meet early in their lists. A rare shingle is indexed alone.
Frequent shingles fall into classes by hash, and only pairs inside a class are indexed; the
prefix grows until no allowed number of differences can destroy all keys that two similar sets
share. Candidates are verified on whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.llm.components import connected_components
from clickflow.llm.sketch import Sketch, count_all, level
from clickflow.llm.words import mixed, split_words, window_hashes, word_hashes

#: Shingles are indexed in pairs if their count is this many times that of a usual sketch cell.
FREQUENT = 64
SKETCH_BITS = 25
#: Documents whose results leave a task together.
BATCH = 200


def shingles(text: str | None, width: int) -> np.ndarray:
    """Distinct hashes of ``width`` words in lower case (A-Z); fewer words count as one shingle."""
    words = split_words(text)
    return np.unique(window_hashes(word_hashes([w.lower() for w in words]), min(width, len(words)))) if words else np.empty(0, np.uint64)


def _classes(size: int) -> int:
    """Classes of frequent shingles for sets of about this size: so few that pairs must form."""
    return max(1, (1 << size.bit_length()) // 8)


def index_keys(tokens: np.ndarray, counts: np.ndarray, percent: int, frequent: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of which two sets share one if ``100 * intersection >= percent * union``, and for
    each key how many shingles before it the other set can't have in common."""
    size = len(tokens)
    order = np.lexsort((tokens, counts))
    tokens, counts = tokens[order], counts[order]
    need = size - -(-percent * size // 100) + 1
    rare = min(int(np.searchsorted(counts, frequent)), need)
    keys, skipped = [tokens[:rare]], [np.arange(rare)]
    if rare < need:
        for classes in sorted({_classes(size), _classes(size * 100 // percent)}):
            own = tokens[rare:] % np.uint64(classes)
            adds = np.ones(len(own), np.int64)
            adds[np.unique(own, return_index=True)[1]] = 0
            stop = int(np.searchsorted(np.cumsum(adds), need - rare)) + 1
            by_class = np.argsort(own[:stop], kind="stable")
            own, chosen = own[:stop][by_class], tokens[rare:][:stop][by_class]
            for gap in range(1, len(own)):
                same = own[gap:] == own[:-gap]
                if not same.any():
                    break
                pairs = mixed(chosen[:-gap][same] * np.uint64(3) + chosen[gap:][same] * np.uint64(5) + np.uint64(classes))
                keys.append(pairs)
                skipped.append(np.full(len(pairs), rare))
    return np.concatenate(keys).view(np.int64), np.concatenate(skipped)


def _signed(value: np.uint64) -> int:
    return int(np.uint64(value).view(np.int64))


def _identity(tokens: np.ndarray) -> tuple[int, int]:
    """Two sums that tell sets apart."""
    return _signed(mixed(tokens).sum(dtype=np.uint64)), _signed(mixed(tokens ^ np.uint64(0x5BD1E995)).sum(dtype=np.uint64))


def _per_document(docs: DataFrame, make, schema: str) -> DataFrame:
    """Rows ``make(doc_id, text)`` (or none) of every document, in batches of bounded size."""
    names = [c.split()[0] for c in schema.split(", ")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), BATCH):
                part = batch.iloc[start:start + BATCH]
                ids = part["doc_id"].astype(object).where(part["doc_id"].notna(), None)
                yield pd.DataFrame([make(i, t) for i, t in zip(ids, part["text"])], columns=names)

    return docs.select("doc_id", "text").mapInPandas(run, schema)


def _similar(low: Column, high: Column, shared: Column, percent: int) -> Column:
    """Whether sets of these sizes that share so many shingles reach the similarity."""
    return (100 + percent) * shared >= percent * (low + high)


def _verified(pairs: DataFrame, docs: DataFrame, classes: DataFrame, width: int, percent: int, path: str) -> DataFrame:
    """The pairs (a, b: sets) that are similar; sets are made again from one text of each."""
    spark = docs.sparkSession
    pairs.write.parquet(f"{path}-pairs")
    pairs = spark.read.parquet(f"{path}-pairs")
    (pairs.select(F.explode(F.array("a", "b")).alias("set")).distinct().join(classes, "set")
     .select(F.col("first").alias("id")).distinct().write.parquet(f"{path}-ids"))
    ids = spark.read.parquet(f"{path}-ids")
    texts = docs.join(ids, F.col("doc_id").eqNullSafe(F.col("id")), "left_semi")

    def make(_: int, text: str | None) -> tuple:
        tokens = shingles(text, width)
        return _identity(tokens)[0], tokens.view(np.int64)

    _per_document(texts, make, "set long, tokens array<long>").write.parquet(f"{path}-sets")
    sets = spark.read.parquet(f"{path}-sets")
    side = lambda name: sets.select(F.col("set").alias(name), F.col("tokens").alias(f"tokens_{name}"))
    shared = F.size(F.array_intersect("tokens_a", "tokens_b"))
    (pairs.join(side("a"), "a").join(side("b"), "b")
     .filter(_similar(F.size("tokens_a"), F.size("tokens_b"), shared, percent))
     .select("a", "b").distinct().write.parquet(f"{path}-links"))
    return spark.read.parquet(f"{path}-links")


def near_duplicates(docs: DataFrame, scratch: str, width: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): ``n_shingles`` and ``component_id``, the smallest
    doc_id that links reach from the document, itself included.

    Documents without words link with nothing. Rows with equal sets are one node of the graph, so
    copies are never paired. In each index key's list, all sets are first compared with one
    centre; then only those that the centre's group lacks are compared with the rest. No list is
    cut. Null doc_ids take part but never name a component unless all of it is null.
    ``scratch`` is a new folder that all executors share.
    """
    spark, docs = docs.sparkSession, docs.select("doc_id", "text")
    counted = count_all(docs.select("text"), lambda b: (shingles(t, width) for t in b["text"]), rows=1, bits=SKETCH_BITS)
    held, frequent = spark.sparkContext.broadcast(counted.levels), int(level(FREQUENT * (1 + counted.load)))

    def make(doc_id: int | None, text: str | None) -> tuple:
        tokens = shingles(text, width)
        keys, skipped = index_keys(tokens, Sketch(held.value).estimate(tokens), percent, frequent) if len(tokens) else ([], [])
        return doc_id, len(tokens), *_identity(tokens), keys, skipped

    doc_type = docs.schema["doc_id"].dataType.simpleString()
    _per_document(docs, make, f"doc_id {doc_type}, size long, set long, check long, keys array<long>, skipped array<int>").write.parquet(f"{scratch}/documents")
    held.unpersist()
    rows = spark.read.parquet(f"{scratch}/documents")
    classes = rows.filter("size > 0").groupBy("set", "check").agg(F.min("doc_id").alias("first"))

    index = (rows.select("set", "size", F.explode(F.arrays_zip("keys", "skipped")).alias("k"))
             .select("set", "size", F.col("k.keys").alias("key"), "k.skipped"))
    # Most keys belong to one set alone; finding the others first keeps what is shuffled small.
    (index.groupBy("key").agg(F.min("set").alias("a"), F.max("set").alias("b")).filter("a != b").select("key")
     .write.parquet(f"{scratch}/keys"))
    index.join(spark.read.parquet(f"{scratch}/keys"), "key", "left_semi").distinct().write.parquet(f"{scratch}/index")
    index = spark.read.parquet(f"{scratch}/index")
    lists = index.groupBy("key").agg(F.min("size").alias("least"), F.min(F.struct("skipped", "set", "size")).alias("centre"))
    # A set that can't reach the similarity even with the smallest set of the list leaves it.
    smallest = F.greatest(F.col("least"), F.ceil(F.col("size") * percent / 100))
    (index.join(lists, "key").filter(_similar(F.col("size"), smallest, F.col("size") - F.col("skipped"), percent))
     .drop("least").write.parquet(f"{scratch}/shared"))
    shared = spark.read.parquet(f"{scratch}/shared")

    def can_link(size: str, skipped: str, other: str, other_skipped: str) -> Column:
        most = F.least(F.col(size) - F.col(skipped), F.col(other) - F.col(other_skipped))
        return _similar(F.col(size), F.col(other), most, percent)

    pair = (F.least("set", "other").alias("a"), F.greatest("set", "other").alias("b"))
    around = (shared.withColumns({"other": F.col("centre.set"), "other_size": F.col("centre.size"), "other_skipped": F.col("centre.skipped")})
              .filter("set != other").filter(can_link("size", "skipped", "other_size", "other_skipped")).select(*pair).distinct())
    links = _verified(around, docs, classes, width, percent, f"{scratch}/first")
    groups = connected_components(links, f"{scratch}/first-groups")

    named = (shared.join(groups.withColumnsRenamed({"node": "set", "component": "g"}), "set", "left")
             .join(groups.withColumnsRenamed({"node": "c", "component": "centre_group"}), F.col("centre.set") == F.col("c"), "left")
             .select("key", "set", "size", "skipped", F.coalesce("g", "set").alias("group"),
                     F.coalesce("centre_group", "centre.set").alias("centre_group")))
    named.write.parquet(f"{scratch}/named")
    named = spark.read.parquet(f"{scratch}/named")
    outside = named.filter("group != centre_group").select(
        "key", F.col("set").alias("other"), F.col("size").alias("other_size"), F.col("skipped").alias("other_skipped"), F.col("group").alias("other_group"))
    across = (named.join(outside, "key").filter("group != other_group")
              .filter(can_link("size", "skipped", "other_size", "other_skipped")).select(*pair).distinct()
              .join(spark.read.parquet(f"{scratch}/first-pairs"), ["a", "b"], "left_anti"))
    more = _verified(across, docs, classes, width, percent, f"{scratch}/second")
    groups = connected_components(links.union(more), f"{scratch}/groups")

    grouped = classes.join(groups, F.col("set") == F.col("node"), "left").select(
        "set", "check", "first", F.coalesce("component", "set").alias("component"))
    names = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    by_set = grouped.join(names, "component").select("set", "check", "component_id")
    return rows.join(by_set, ["set", "check"], "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.when(F.col("size") == 0, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def keep_one_of_each(docs: DataFrame, scratch: str, **options) -> DataFrame:
    """``docs`` with one document of each group of near duplicates: that which names it."""
    kept = (near_duplicates(docs, scratch, **options).filter("doc_id <=> component_id")
            .select(F.col("doc_id").alias("kept_id")))
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi")
