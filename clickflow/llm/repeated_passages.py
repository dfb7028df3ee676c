"""Remove passages that occur more than once in a corpus, word by word.

A passage is a window of consecutive words. Every window is known by its rarest-looking short
phrase (the one with the smallest hash), and neighbouring windows that share a phrase form a run.
A first pass counts the phrases in a count-min sketch. Equal windows hold the same phrase, so the
estimate is never below the window's true count. A second pass groups exactly those runs whose
estimate is two or more: equal runs repeat as a whole. Where one phrase has different runs, a third
pass compares the windows of one run of each kind.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.llm.sketch import Sketch, count_all, level
from clickflow.llm.words import BASE, mixed, sliding, split_words, window_hashes, word_hashes

SKETCH_ROWS, SKETCH_BITS = 2, 24
#: Phrases are compared by the upper half of their hash; the lower half holds their place.
PLACE = np.uint64(0xFFFFFFFF)


def runs_of_windows(hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """First window of each run of windows that share a phrase, and the hash of that phrase."""
    phrase = max(1, width // 2)
    phrases = window_hashes(hashes, phrase)
    inside = width - phrase + 1
    if len(phrases) < inside:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    placed = (phrases & ~PLACE) | np.arange(len(phrases), dtype=np.uint64)
    chosen = (sliding(np.minimum, placed, inside) & PLACE).astype(np.int64)
    starts = np.flatnonzero(np.diff(chosen, prepend=-1))
    return starts, phrases[chosen[starts]]


def _places(key: int | np.ndarray, starts: np.ndarray) -> np.ndarray:
    return (np.int64(key) ^ (starts.astype(np.int64) << 32)).view(np.uint64)


def _frame(parts: list[tuple[np.ndarray, ...]], columns: list[str]) -> pd.DataFrame:
    return pd.DataFrame({c: np.concatenate(p) for c, p in zip(columns, zip(*parts))}, columns=columns)


def suspect_runs(texts: DataFrame, width: int) -> DataFrame:
    """Runs of windows of ``texts`` (key, text) whose phrase may occur more than once: the first
    window's ``start``, the ``size``, and hashes of the phrase and of the ``whole`` run."""
    counted = count_all(texts.select("text"), lambda b: (runs_of_windows(word_hashes(split_words(t)), width)[1] for t in b["text"] if t),
                        SKETCH_ROWS, SKETCH_BITS)
    held = texts.sparkSession.sparkContext.broadcast(counted.levels)

    def suspects(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sketch = Sketch(held.value)
        for batch in batches:
            out = []
            for key, text in zip(batch["key"], batch["text"]):
                hashes = word_hashes(split_words(text))
                starts, phrases = runs_of_windows(hashes, width)
                at = np.flatnonzero(sketch.estimate(phrases) >= level(2))
                if len(at):
                    windows = window_hashes(hashes, width)
                    sizes = np.diff(starts, append=len(windows))
                    # The first and the last window of a run overlap, so they hold all of its words.
                    whole = mixed(windows[starts] * np.uint64(BASE) + windows[starts + sizes - 1] + sizes.astype(np.uint64))
                    out.append((np.full(len(at), key), starts[at], sizes[at], phrases[at].view(np.int64), whole[at].view(np.int64)))
            yield _frame(out, ["key", "start", "size", "phrase", "whole"])

    return texts.filter("text is not null").mapInPandas(suspects, "key long, start int, size int, phrase long, whole long")


def windows_of_runs(texts: DataFrame, places: DataFrame, width: int) -> DataFrame:
    """Each window (key, start, phrase, window) of the runs at ``places``. The places go into a
    sketch, so windows of a few other runs come too; they are further true places of their words."""
    counted = count_all(places, lambda b: [np.tile(b["place"].to_numpy(np.int64).view(np.uint64), 2)], SKETCH_ROWS, SKETCH_BITS)
    held = texts.sparkSession.sparkContext.broadcast(counted.levels)

    def expand(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sketch = Sketch(held.value)
        for batch in batches:
            out = []
            for key, text in zip(batch["key"], batch["text"]):
                hashes = word_hashes(split_words(text))
                starts, phrases = runs_of_windows(hashes, width)
                wanted = sketch.estimate(_places(key, starts)) >= level(2)
                if wanted.any():
                    windows = window_hashes(hashes, width)
                    sizes = np.diff(starts, append=len(windows))
                    at = np.flatnonzero(np.repeat(wanted, sizes))
                    out.append((np.full(len(at), key), at, np.repeat(phrases, sizes)[at].view(np.int64), windows[at].view(np.int64)))
            yield _frame(out, ["key", "start", "phrase", "window"])

    return texts.filter("text is not null").mapInPandas(expand, "key long, start int, phrase long, window long")


def remove_repeats(docs: DataFrame, scratch: str, width: int = 50) -> DataFrame:
    """``docs`` (doc_id, text) as doc_id, ``n_words``, ``n_removed`` and ``kept_text``.

    Every word in a window of ``width`` words that also starts elsewhere, in any document, goes;
    the rest is joined by single spaces. Windows are judged on the input, so all copies of a
    passage go. Null texts have no words. Rows that repeat a doc_id and text are copies of each
    other. ``scratch`` is a new folder that all executors share.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("key"), "text")
    suspect_runs(texts, width).write.parquet(f"{scratch}/runs")
    runs = spark.read.parquet(f"{scratch}/runs")
    place = F.col("key").bitwiseXOR(F.shiftleft(F.col("start").cast("long"), 32))
    (runs.groupBy("phrase", "whole").agg(F.count("*").alias("n"), F.min(place).alias("place"))
     .write.parquet(f"{scratch}/kinds"))
    kinds = spark.read.parquet(f"{scratch}/kinds")
    equal = runs.join(kinds.filter("n > 1").select("phrase", "whole"), ["phrase", "whole"])
    unlike = kinds.groupBy("phrase").agg(F.count("*").alias("kinds")).filter("kinds > 1")
    (windows_of_runs(texts, kinds.join(unlike, "phrase", "left_semi").select("place"), width)
     .write.parquet(f"{scratch}/windows"))
    each = spark.read.parquet(f"{scratch}/windows")
    repeats = each.groupBy("phrase", "window").agg(F.count("*").alias("n")).filter("n > 1")
    single = each.join(repeats, ["phrase", "window"]).select("key", "start", F.lit(1).alias("size"))
    spans = (equal.select("key", "start", "size").union(single).groupBy("key")
             .agg(F.collect_list(F.struct("start", "size")).alias("spans"))
             .select(F.col("key").alias("k"), F.col("spans.start").alias("starts"), F.col("spans.size").alias("sizes")))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for text, starts, sizes in zip(batch["text"], batch["starts"], batch["sizes"]):
                words = split_words(text)
                gone = np.zeros(len(words) + 1, np.int64)
                if starts is not None:
                    np.add.at(gone, starts, 1)
                    np.add.at(gone, starts + sizes + (width - 1), -1)
                gone = np.cumsum(gone)[:-1] > 0
                kept = words if starts is None else [w for w, g in zip(words, gone) if not g]
                out.append((len(words), int(gone.sum()), b" ".join(kept).decode("utf-8", "surrogatepass")))
            yield pd.DataFrame(out, columns=["n_words", "n_removed", "kept_text"]).assign(doc_id=batch["doc_id"])

    doc_type = docs.schema["doc_id"].dataType.simpleString()
    return (texts.join(spans, F.col("key") == F.col("k"), "left")
            .select("doc_id", "text", "starts", "sizes")
            .mapInPandas(cut, f"doc_id {doc_type}, n_words long, n_removed long, kept_text string"))
