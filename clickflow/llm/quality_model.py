"""Judge documents by the perplexity of a language model of trusted text.

The model is an interpolated Kneser-Ney bigram model with the modified discounts (one each for
counts of one, two, and three or more). Half of the trusted documents give the counts. The other
half, which the model has not seen, gives each language its threshold: a high quantile of their
perplexity. All words and pairs of words stay in tables, sharded by hash, that the documents are
joined with. Tasks hold a fixed number of the most frequent ones, and a filter of fixed size that
knows most of what the model has not seen, so that only the rest is moved.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.llm.sketch import bit_filter, may_hold
from clickflow.llm.words import split_words, word_hashes

#: Most frequent terms that every task holds, in 12 bytes each; all others are joined.
HELD = 1_000_000
#: Most frequent words that are broadcast to Spark's own joins, which need more room for each.
BROADCAST = 300_000
#: Ids of trusted documents that are sent to every task; with more of them, the texts are shuffled.
SENT_IDS = 2_000_000
#: Bits of the filter, as a power of two.
FILTER_BITS = 27
#: Texts whose words a task holds at once.
TEXTS = 200
#: Terms that a batch of texts asks for together; more of them take less room each.
ASKED = 1_500_000
#: Joined terms that a task holds at once, about.
SLICE_TERMS = 500_000
#: Words of average text that each document is mixed with, as short texts say little.
PRIOR_WORDS = 20


def discounts(counts_of_counts: dict[int, int]) -> list[float]:
    """Modified Kneser-Ney discounts for counts of 1, 2 and 3 or more."""
    n = [max(1, counts_of_counts.get(i, 0)) for i in range(1, 5)]
    base = n[0] / (n[0] + 2 * n[1])
    return [min(max(i - (i + 1) * base * n[i] / n[i - 1], 0.1), i - 0.1 if i == 1 else float(i)) for i in (1, 2, 3)]


def _by_count(count: str, values: list[float]):
    return F.when(F.col(count) == 0, 0.0).when(F.col(count) == 1, values[0]).when(F.col(count) == 2, values[1]).otherwise(values[2])


def _words(texts: pd.Series) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, the text of each, and whether the next word follows in it."""
    words = [split_words(t) for t in texts]
    row = np.repeat(np.arange(len(words)), [len(w) for w in words])
    hashes = word_hashes(list(chain.from_iterable(words))).view(np.int64) if len(row) else np.empty(0, np.int64)
    return hashes, row, np.append(row[1:] == row[:-1], False)[:len(row)]


def _least_held(table: DataFrame, held: int) -> int:
    """The least count ``n`` that at most ``held`` rows of the table reach."""
    counts = table.groupBy(F.least("n", F.lit(10_000)).alias("n")).count().orderBy(F.desc("n")).collect()
    fits = [r.n for r, rows in zip(counts, np.cumsum([r["count"] for r in counts])) if rows <= held]
    return fits[-1] if fits else 1 << 62


def _joined(rows: DataFrame, table: DataFrame, key: str, least: int) -> DataFrame:
    """Inner join that moves only rows whose key has a count below ``least`` in the table."""
    common = F.broadcast(table.filter(F.col("n") >= least).drop("n"))
    rest = rows.join(F.broadcast(common.select(key)), key, "left_anti").join(table.filter(F.col("n") < least).drop("n"), key)
    return rows.join(common, key).unionByName(rest)


def _slices(terms: np.ndarray, data: np.ndarray, bits: int, batch: int) -> Iterator[pd.DataFrame]:
    """Terms and what belongs to each, in order, one row for each of ``1 << bits`` ranges that has any.

    Only the steps between terms are kept, all first bytes together, then all second ones and so on:
    steps are small, so most of their high bytes are zero and take no room once compressed."""
    order = np.argsort(terms, kind="stable")
    terms, data = terms[order], data[order]
    ends = np.searchsorted(terms, np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits))
    for k, (own, rest) in enumerate(zip(np.split(terms, ends), np.split(data, ends))):
        if len(own):
            steps = np.diff(own, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T
            yield pd.DataFrame({"slice": [k], "batch": [batch], "terms": [steps.tobytes()], "data": [rest.tobytes()]})


def _unpacked(terms: bytes) -> np.ndarray:
    """The terms of one row of :func:`_slices`."""
    return np.cumsum(np.ascontiguousarray(np.frombuffer(terms, np.uint8).reshape(8, -1).T).view(np.uint64).ravel(), dtype=np.uint64)


def _gathered(batches: Iterator[pd.DataFrame], rows: int) -> Iterator[pd.DataFrame]:
    """The same rows in batches of at least ``rows``, but for the last."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += len(batch)
        if size >= rows:
            yield pd.concat(held)
            held, size = [], 0
    if size:
        yield pd.concat(held)


class Model:
    """The fitted model: ``terms``, a table of what each known word and pair adds to the log
    probability of a text over that of unknown words, and ``unknown``, the cost of one of those."""

    def __init__(self, texts: DataFrame, scratch: str, held: int = HELD):
        spark = texts.sparkSession

        def pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                found = []
                for start in range(0, len(batch), TEXTS):
                    word, _, follows = _words(batch["text"][start:start + TEXTS])
                    found.append(np.stack([word[:-1], word[1:]])[:, follows[:-1]])
                before, word = np.concatenate(found, axis=1) if found else np.empty((2, 0), np.int64)
                del found
                _, first, n = np.unique(before << 1 ^ word, return_index=True, return_counts=True)
                yield pd.DataFrame({"before": before[first], "word": word[first], "n": n})

        # Large, and needed for the fit only.
        counted = f"{scratch}/pairs-{uuid.uuid4().hex}"
        (texts.select("text").mapInPandas(pairs, "before long, word long, n long").groupBy("before", "word").agg(F.sum("n").alias("n"))
         .write.parquet(counted))
        table = spark.read.parquet(counted)
        cut = discounts(dict(table.filter("n < 5").groupBy("n").count().collect()))
        after = table.groupBy(F.col("before").alias("word")).agg(F.sum("n").alias("n"), F.sum(_by_count("n", cut)).alias("cut"))
        preceded = table.groupBy("word").agg(F.count("*").alias("kinds"))
        after.join(preceded, "word", "full").fillna(0, ["n", "kinds"]).write.parquet(f"{scratch}/words")
        words = spark.read.parquet(f"{scratch}/words")
        low_cut = discounts(dict(words.filter("kinds between 1 and 4").groupBy("kinds").count().collect()))
        low = _by_count("kinds", low_cut)
        total = words.agg(F.count("*").alias("words"), F.sum("kinds").alias("kinds"), F.sum(low).alias("cut")).first()
        kinds = max(total.kinds or 0, 1)
        # The lower order: what its discounts leave is shared by all words, unknown ones as one more.
        unknown = max(total.cut or 0, 1) / kinds / (total.words + 1)
        self.unknown = -float(np.log(unknown))
        alone = F.greatest(F.col("kinds") - low, F.lit(0.0)) / kinds + unknown
        words = words.select("word", "n", "cut", alone.alias("alone"), F.coalesce(F.try_divide("cut", "n"), F.lit(1.0)).alias("left"))

        # What a pair that was seen gains over the lower order.
        least = _least_held(words, min(held, BROADCAST))
        gains = _joined(table, words.select(F.col("word").alias("before"), "n", "cut"), "before", least)
        gains = _joined(gains, words.select("word", "n", "alone"), "word", least)
        gain = F.log1p((F.col("n") - _by_count("n", cut)) / (F.col("cut") * F.col("alone")))
        single = F.log(F.col("alone") / unknown)

        def term(key: Column, value: Column) -> list[Column]:
            return [key.alias("term"), value.cast("float").alias("value"), "n"]

        # A word that another one follows also brings the weight that it leaves to the lower order.
        (gains.select(*term(F.shiftleft("before", 1).bitwiseXOR(F.col("word")), gain))
         .unionByName(words.select(*term(F.col("word"), single + F.log("left"))))
         .unionByName(words.select(*term(F.bitwise_not("word"), single))).write.parquet(f"{scratch}/terms"))
        self.terms = spark.read.parquet(f"{scratch}/terms")
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(counted)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
        self.least = _least_held(self.terms, held)

    def score(self, docs: DataFrame) -> DataFrame:
        """Words and total negative log probability of every row of ``docs`` (key, text), by key."""
        spark, unknown = docs.sparkSession, self.unknown
        common = self.terms.filter(F.col("n") >= self.least).select("term", "value").toArrow()
        terms, values = (common[name].to_numpy() for name in common.column_names)
        order = np.argsort(terms)
        rare = self.terms.filter(F.col("n") < self.least).select("term", "value")
        held = spark.sparkContext.broadcast((terms[order], values[order], bit_filter(rare.select("term"), FILTER_BITS)))
        bits = max(4, (rare.count() // SLICE_TERMS).bit_length())

        def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            terms, values, seen = held.value
            task, number = TaskContext.get().partitionId() << 32, 0
            for batch in batches:
                start = 0
                while start < len(batch):
                    # Texts that share one set of questions: as many as ask for about ASKED terms.
                    first, asked, texts, costs, sizes = start, 0, [], [], []
                    while start < min(len(batch), first + (1 << 16) - TEXTS) and asked < ASKED:
                        part = batch["text"][start:start + TEXTS]
                        word, row, follows = _words(part)
                        term = np.concatenate([np.where(follows, word, ~word), (word[:-1] << 1 ^ word[1:])[follows[:-1]]])
                        at = np.concatenate([row, row[follows]])
                        place = np.searchsorted(terms, term)
                        place = np.minimum(place, max(len(terms) - 1, 0))
                        known = terms[place] == term if len(terms) else np.zeros(len(term), bool)
                        gain = np.bincount(at[known], values[place[known]], len(part))
                        size = np.bincount(row, minlength=len(part))
                        sizes.append(size)
                        costs.append(size * unknown - gain)
                        rest = ~known & may_hold(seen, term.view(np.uint64))
                        texts.append((term[rest].view(np.uint64), (at[rest] + start - first).astype(np.uint16)))
                        asked, start = asked + len(texts[-1][0]), start + len(part)
                    term, at = (np.concatenate(column) for column in zip(*texts))
                    own = [np.ascontiguousarray(c).tobytes() for c in (batch["key"][first:start].to_numpy(np.int64), np.concatenate(sizes).astype(np.int64), np.concatenate(costs))]
                    yield pd.DataFrame({"slice": [((task >> 32) + number) % (1 << bits)], "batch": [task + number], "terms": [None], "data": [b"".join(own)]})
                    yield from _slices(term, at, bits, task + number)
                    number += 1

        def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in _gathered(batches, SLICE_TERMS):
                yield from _slices(batch["term"].to_numpy().view(np.uint64), batch["value"].to_numpy(np.float32), bits, -1)

        def answer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            current, parts, terms, values = None, [], np.empty(0, np.uint64), np.empty(0, np.float32)
            for batch in batches:
                for k, number, packed, data in zip(batch["slice"], batch["batch"], batch["terms"], batch["data"]):
                    if k != current:
                        current, parts, terms, values = k, [], np.empty(0, np.uint64), np.empty(0, np.float32)
                    if number < 0:
                        parts.append((_unpacked(packed), np.frombuffer(data, np.float32)))
                        continue
                    if packed is None:
                        yield pd.DataFrame({"batch": [number], "texts": [None], "data": [data]})
                        continue
                    if parts:
                        terms, values = (np.concatenate(column) for column in zip(*parts))
                        order, parts = np.argsort(terms), []
                        terms, values = terms[order], values[order]
                    if not len(terms):
                        continue
                    term, at = _unpacked(packed), np.frombuffer(data, np.uint16)
                    place = np.minimum(np.searchsorted(terms, term), len(terms) - 1)
                    known = terms[place] == term
                    gain = np.bincount(at[known], values[place[known]])
                    texts = np.flatnonzero(gain)
                    yield pd.DataFrame({"batch": [number], "texts": [texts.astype(np.uint16).tobytes()], "data": [gain[texts].astype(np.float32).tobytes()]})

        def add_up(answers: pd.DataFrame) -> pd.DataFrame:
            own = answers["texts"].isna()
            key, size, cost = np.frombuffer(answers["data"][own].iloc[0], np.int64).reshape(3, -1)
            cost = cost.view(np.float64).copy()
            for texts, gain in zip(answers["texts"][~own], answers["data"][~own]):
                cost[np.frombuffer(texts, np.uint16)] -= np.frombuffer(gain, np.float32)
            return pd.DataFrame({"key": key, "words": size, "cost": cost})

        packed = "slice int, batch long, terms binary, data binary"
        asked = docs.select("key", "text").mapInPandas(look_up, packed)
        # The terms of a slice come before all questions about them, so a task holds one slice at a time.
        answers = (rare.mapInPandas(pack, packed).unionByName(asked).repartition(1 << bits, "slice").sortWithinPartitions("slice", "batch")
                   .mapInPandas(answer, "batch long, texts binary, data binary"))
        # Repeated rows have one key, and the same words and cost.
        return (answers.groupBy("batch").applyInPandas(add_up, "key long, words long, cost double")
                .groupBy("key").agg(F.max("words").alias("words"), F.max("cost").alias("cost")))


def judge_quality(docs: DataFrame, trusted: DataFrame, scratch: str, quantile: float = 0.995, slack: float = 1.05) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text, lang): ``perplexity``, ``threshold`` and ``keep``.

    ``trusted`` holds doc_ids of good documents. The threshold of a language is the ``quantile``
    of log perplexity among its unseen trusted documents, times ``slack``; languages without any,
    and null, use that of all. Texts are mixed with a few words of average text, so null, empty
    and very short ones stay. Without trusted documents all are kept.
    ``scratch`` is a new folder that all executors share.
    """
    spark = docs.sparkSession
    rows = docs.select("doc_id", "lang", F.xxhash64("doc_id", "text").alias("key"), "text")
    good = trusted.select("doc_id").distinct().withColumn("fits", F.xxhash64(F.lit("fit"), "doc_id") % 2 == 0)
    fits = good.filter("fits").select("doc_id")
    model = Model(rows.join(F.broadcast(fits) if fits.count() <= SENT_IDS else fits, "doc_id").filter("text is not null").select("text"), f"{scratch}/model")
    model.score(rows).write.parquet(f"{scratch}/costs")
    scores = rows.drop("text").join(spark.read.parquet(f"{scratch}/costs"), "key")
    unseen = scores.join(good.filter("not fits"), "doc_id").filter("words > 0")
    average = unseen.groupBy("lang").agg(F.sum("cost").alias("c"), F.sum("words").alias("w")).collect()
    means = {r.lang: r.c / r.w for r in average}
    overall = sum(r.c for r in average) / sum(r.w for r in average) if average else 0.0
    known = spark.createDataFrame([(k, float(v)) for k, v in means.items() if k is not None], "lang string, mean double")

    def settled(df: DataFrame) -> DataFrame:
        mean = F.coalesce("mean", F.lit(float(overall)))
        return df.join(known, "lang", "left").withColumn("log_perplexity", (F.col("cost") + PRIOR_WORDS * mean) / (F.col("words") + PRIOR_WORDS))

    high = F.percentile_approx("log_perplexity", quantile, 10_000) * slack
    unseen = settled(unseen)
    limit = unseen.agg(high.alias("limit")).first().limit
    limits = unseen.filter("lang is not null").groupBy("lang").agg(high.alias("limit"))
    judged = settled(scores).join(limits, "lang", "left").withColumn("limit", F.coalesce("limit", F.lit(limit), F.lit(float("inf"))))
    return judged.select("doc_id", "key", "lang", F.exp("log_perplexity").alias("perplexity"), F.exp("limit").alias("threshold"),
                         (F.col("log_perplexity") <= F.col("limit")).alias("keep"))


def keep_good(docs: DataFrame, trusted: DataFrame, scratch: str, **options) -> DataFrame:
    """The documents that ``judge_quality`` keeps, with all their columns."""
    kept = judge_quality(docs, trusted, scratch, **options).filter("keep").select(F.col("key").alias("kept_key"))
    return docs.join(kept, F.xxhash64(docs["doc_id"], docs["text"]) == kept["kept_key"], "left_semi")
