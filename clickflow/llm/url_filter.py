"""Judge urls by lists of rules, held in a cascade of Bloom filters instead of a join.

A rule is a host and a path that ends in ``/``; it fits its host, all subdomains and every path
below its own. Each url yields the few keys (host ending + path beginning) that a rule could
have. The first filter of a cascade encodes the listed keys, the second those keys of the
corpus that the first lets through wrongly, the third the listed keys that the second lets
through, and so on until none is left. Over the keys of this corpus the answer is then exact.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a url; both empty for null or without ``://``."""
    part = lambda k: F.coalesce(F.regexp_extract(url, r"://([^/?#]*)([^?#]*)", k), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def candidate_keys(host: Column, path: Column, rules: list[str]) -> Column:
    """Keys that a rule for this url could have, longest first; no deeper than the rules go."""
    labels = F.split(host, r"\.")
    slashes = F.length(path) - F.length(F.replace(path, F.lit("/"), F.lit("")))
    keys = [F.when((F.size(labels) >= n) & (host != "") & (slashes >= depth),
                   F.concat(F.substring_index(host, ".", -n), F.substring_index(path, "/", depth), F.lit("/")))
            for n in range(max(r.split("/")[0].count(".") for r in rules) + 1, 0, -1)
            for depth in range(max(r.count("/") for r in rules), 0, -1)]
    return F.array_sort(F.array_compact(F.array(*keys)), lambda a, b: F.length(b) - F.length(a))


class Filter:
    """A Bloom filter as an array of 64-bit words, built and read with SQL functions."""

    def __init__(self, keys: DataFrame, count: int, false_share: float, salt: int):
        self.bits = max(64, math.ceil(count * -math.log(false_share) / math.log(2) ** 2))
        self.hashes, self.salt = max(1, round(-math.log2(false_share))), salt
        at = F.explode(F.array(*self._positions(F.col("key"))))
        words = (keys.select(at.alias("at")).groupBy(F.expr("at div 64").alias("word"))
                 .agg(F.bit_or(F.expr("shiftleft(1L, cast(at % 64 as int))")).alias("bits")))
        held = dict(words.collect())  # at most bits / 64 rows, bounded by the length of the rule list
        spark = keys.sparkSession
        self.words = spark.createDataFrame([([held.get(i, 0) for i in range(self.bits // 64 + 1)],)], "words array<bigint>")

    def _positions(self, key: Column) -> list[Column]:
        return [F.pmod(F.xxhash64(key, F.lit(self.salt), F.lit(i)), F.lit(self.bits)) for i in range(self.hashes)]

    def column(self) -> Column:
        """The words, to be put on each row before ``has``."""
        return self.words.scalar()

    def has(self, key: Column, words: Column) -> Column:
        held = F.lit(True)
        for at in self._positions(key):
            word = F.get(words, F.floor(at / 64).cast("int"))
            held = held & (F.getbit(word, (at % 64).cast("int")) == 1)
        return held


class Cascade:
    """Exact membership in ``listed`` for every key of ``universe``, a table with a column key.

    ``universe`` may repeat keys. ``scratch`` is a new folder that all executors share."""

    def __init__(self, listed: list[str], universe: DataFrame, name: str, scratch: str):
        spark = universe.sparkSession
        self.name, self.filters = name, []
        inside = spark.createDataFrame([(k,) for k in sorted(set(listed))], "key string")
        count = len(set(listed))
        total = max(universe.agg(F.approx_count_distinct("key")).first()[0], 2 * count, 1)
        outside, share = universe.join(F.broadcast(inside), "key", "left_anti"), max(count, 1) * math.sqrt(0.5) / total
        while count:
            level = Filter(inside, count, share, len(self.filters))
            self.filters.append(level)
            passed = f"{scratch}/{name}-{len(self.filters)}"
            (outside.withColumn("words", level.column()).filter(level.has(F.col("key"), F.col("words")))
             .select("key").distinct().write.parquet(passed))
            inside, outside, share = spark.read.parquet(passed), inside, 0.5
            count = inside.count()

    def columns(self) -> dict[str, Column]:
        return {f"_{self.name}{i}": level.column() for i, level in enumerate(self.filters)}

    def has(self, key: Column) -> Column:
        held = F.lit(len(self.filters) % 2 == 1)
        for i in reversed(range(len(self.filters))):
            held = F.when(self.filters[i].has(key, F.col(f"_{self.name}{i}")), held).otherwise(i % 2 == 1)
        return held


def judge_urls(pages: DataFrame, allow: list[str], block: list[str], scratch: str, url: str = "url",
               unlisted: str = "allow") -> DataFrame:
    """``pages`` with host, path, rule and verdict (allow or block) of each url.

    Rules read ``host/path/``; the longest that fits decides, and ``unlisted`` where none does,
    as for null urls and those without ``://``. Columns of ``pages`` with the new names are replaced.
    """
    rules = sorted({*allow, *block})
    if bad := [r for r in rules if not r.endswith("/") or r.startswith("/") or r in allow and r in block]:
        raise ValueError(f"rules must read host/ or host/path/ and be on one list only: {bad}")
    if not rules:
        host, path = host_and_path(F.col(url))
        return pages.withColumns({"host": host, "path": path}).withColumns(
            {"rule": F.lit(None).cast("string"), "verdict": F.lit(unlisted)})
    keys_of: Callable[[], Column] = lambda: candidate_keys(*host_and_path(F.col(url)), rules)
    universe = pages.select(F.explode(keys_of()).alias("key"))
    lists = [Cascade(allow, universe, "allow", scratch), Cascade(block, universe, "block", scratch)]
    words = {k: v for c in lists for k, v in c.columns().items()}
    host, path = host_and_path(F.col(url))
    first = F.get(F.filter("_keys", lambda k: lists[0].has(k) | lists[1].has(k)), F.lit(0))
    return (pages.withColumns(words | {"_keys": keys_of()}).withColumns({"host": host, "path": path, "rule": first})
            .withColumn("verdict", F.when(F.col("rule").isNull(), unlisted).when(lists[1].has(F.col("rule")), "block").otherwise("allow"))
            .drop("_keys", *words))
