"""Group spelling variants: rare words that are one letter away from a much more frequent one.

Words are compared by PartEnum signatures. One edit changes the multiset of a word's letters in at
most two places, that is, as binary vectors of letters, by a Hamming distance of two. Letters are
partitioned into ``PARTS`` groups, so all groups but two are equal in both words; every choice of the
others is enumerated as a signature, and near words share one. One edit also leaves one half of a
word as it was, which is part of the signature, so that few other words share it. Words with equal
signatures are joined, and their edit distance is checked.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations
from math import ceil, log, log2

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RUN = re.compile("[A-Za-zÀ-ÿ]+")
UPPER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
#: Letters by how common they are in European languages; dealt in turn, they fill the parts evenly.
COMMON = "eaitnrsoludcmpghbvfzwkyjqx"
PARTS = 4
#: Distinct words that a task counts before it passes the counts on.
COUNTED = 500_000


def count_words(docs: DataFrame, least: int = 6) -> DataFrame:
    """How often each word of at least ``least`` letters occurs in ``docs`` (text): word, n.

    Words are unbroken runs of the letters A to Z and U+00C0 to U+00FF; only A to Z are lower-cased.
    Null texts have none."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()

        def rows() -> pa.RecordBatch:
            words: Counter[str] = Counter()
            for run, n in seen.items():
                if len(run) >= least:
                    words[run.translate(UPPER)] += n
            seen.clear()
            return pa.RecordBatch.from_pydict({"word": pa.array(words, pa.string()), "n": pa.array(words.values(), pa.int64())})

        for batch in batches:
            for text in batch["text"].to_pylist():
                seen.update(map(re.Match.group, RUN.finditer(text or "")))
                if len(seen) > COUNTED:
                    yield rows()
        yield rows()

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def signatures(word: Column, shorter: Column) -> Column:
    """Signatures that ``word`` shares with the words near it, if ``shorter`` is the length of the
    shorter of both."""
    groups = [COMMON[part::PARTS] for part in range(PARTS)]
    # Letters that are not in the list count as the first part's.
    others = [f"[{COMMON.translate({ord(c): None for c in groups[0]})}]", *(f"[^{g}]" for g in groups[1:])]
    letters = F.array_join(F.array_sort(F.split(word, "")), "")
    parts = [F.regexp_replace(letters, other, "") for other in others]
    half = F.floor(shorter / 2).cast("int")
    return F.array(*[F.xxhash64(F.lit(f"{side} {equal}"), shorter, kept, *[parts[p] for p in equal])
                     for side, kept in (("head", F.left(word, half)), ("tail", F.right(word, half)))
                     for equal in combinations(range(PARTS), PARTS - 2)])


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of ``words`` (word, n; distinct) that one inserted, deleted or replaced letter turns into
    each other, each in both directions: word, n, other, other_n."""
    size = F.length("word")
    alike = words.select("word", "n", F.explode(signatures(F.col("word"), size)).alias("signature"))
    longer = words.select("word", "n", F.explode(signatures(F.col("word"), size - 1)).alias("signature"))
    others = alike.union(longer).withColumnsRenamed({"word": "other", "n": "other_n"})
    order = F.length("word") - F.length("other")
    # Signatures are many times larger than the words that Spark estimates them by: never broadcast them.
    pairs = (alike.hint("merge").join(others, "signature")
             .filter(((order < 0) | (order == 0) & (F.col("word") < F.col("other"))) & (F.levenshtein("word", "other", 1) == 1))
             .select("word", "n", "other", "other_n").distinct())
    ways = F.array(*[F.struct(F.col(a).alias("word"), F.col(f"{p}n").alias("n"), F.col(b).alias("other"), F.col(f"{q}n").alias("other_n"))
                     for a, p, b, q in (("word", "", "other", "other_"), ("other", "other_", "word", ""))])
    return pairs.select(F.inline(ways))


def spelling_variants(words: DataFrame, scratch: str, ratio: int = 5) -> DataFrame:
    """``words`` (word, n; distinct, n at least 1) with ``n_near``, the number of near words, ``form``
    and its ``form_n``, and ``root``.

    A word's form is its most frequent near word (ties: the first in code point order), if that is at
    least ``ratio`` times as frequent; else null. Its root is where forms lead in the end, the word
    itself if it has none. ``scratch`` is a new folder that all executors share.
    """
    if ratio < 2:
        raise ValueError("ratio must be 2 or more, or forms could lead in a circle")
    spark = words.sparkSession
    best = F.min(F.struct((-F.col("other_n")).alias("less"), "other")).alias("best")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    has_form = -F.col("best.less") >= ratio * F.col("n")
    (words.join(near.hint("merge"), "word", "left")
     .select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(has_form, F.col("best.other")).alias("form"),
             F.when(has_form, -F.col("best.less")).alias("form_n"))
     .write.parquet(f"{scratch}/forms"))
    forms = spark.read.parquet(f"{scratch}/forms")
    # Each step to a form multiplies n, so chains are short; each round doubles how far roots reach.
    roots = forms.filter("form is not null").select("word", F.col("form").alias("root"))
    steps = log(max(2, forms.agg(F.max("n")).first()[0] or 0), ratio)
    for turn in range(ceil(log2(steps + 1))):
        roots.write.parquet(f"{scratch}/roots-{turn}")
        roots = spark.read.parquet(f"{scratch}/roots-{turn}")
        further = roots.select(F.col("root").alias("further"), F.col("word").alias("root"))
        roots = roots.join(further.hint("merge"), "root", "left").select("word", F.coalesce("further", "root").alias("root"))
    return forms.join(roots.hint("merge"), "word", "left").select("word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))
