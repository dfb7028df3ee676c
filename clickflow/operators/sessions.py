"""Sessions over the clickstream: neighbours, gap sessions and anchored sessions.

Events are grouped per ``(userId, category)`` key (compared exactly; NULL is a key
value) and ordered by ``eventTime``, then ``product`` and ``eventType`` with NULLs first.
Rows without an ``eventTime`` are left out. Seconds are whole: every time is floored
to epoch seconds before gaps and durations are taken.

* :func:`event_gaps` - previous and next event time and the gap in seconds.
* :func:`sessionize_by_gap` - a session starts at a key's first event and after any gap
  over ``gap`` seconds; every event gets the session id, start and end.
* :func:`sessionize_anchored` - a session restarts once an event is ``max_length`` or
  more after the session's *first* event (exact microsecond differences).

The gap scans use the two-level layout of :mod:`clickflow.operators.timeline`, so a hot
key is spread over many tasks.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType, StructField, StructType

from clickflow.functions.columns import floor_seconds, stable_id
from clickflow.operators import timeline as tl
from clickflow.operators.timeline import BUCKET, KEY

KEYS = ("userId", "category")
GAP_SECONDS = 300


def scan_order(time_col: str = "eventTime", tiebreak: Sequence[str] = ("product", "eventType")) -> list[Column]:
    """Scan order within a key: time, then the tiebreak columns, NULLs first."""
    return [F.col(time_col).asc()] + [F.col(c).asc_nulls_first() for c in tiebreak]


def timed_events(df: DataFrame, time_col: str = "eventTime") -> DataFrame:
    """Events that have a time; the others cannot be placed in a session."""
    return df.filter(F.col(time_col).isNotNull())


def event_gaps(df: DataFrame, keys: Sequence[str] = KEYS, time_col: str = "eventTime",
               tiebreak: Sequence[str] = ("product", "eventType"),
               bucket_seconds: int = tl.DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Add ``prevTime``, ``nextTime`` and ``gapSeconds`` (floored seconds since ``prevTime``)."""
    cols = df.columns
    rows = tl.with_timeline(timed_events(df, time_col), keys, time_col, bucket_seconds)
    w = tl.local_window(scan_order(time_col, tiebreak))
    rows = (rows.withColumn("_prev", F.lag(time_col).over(w))
                .withColumn("_next", F.lead(time_col).over(w)))
    bw = tl.bucket_window()
    summary = (rows.groupBy(KEY, BUCKET)
                   .agg(F.min(time_col).alias("_first"), F.max(time_col).alias("_last"))
                   .select(KEY, BUCKET,
                           F.lag("_last").over(bw).alias("_in_prev"),
                           F.lead("_first").over(bw).alias("_in_next")))
    out = tl.attach(rows, summary)
    prev = F.coalesce(F.col("_prev"), F.col("_in_prev"))
    nxt = F.coalesce(F.col("_next"), F.col("_in_next"))
    return out.select(*tl.restore(cols, keys), prev.alias("prevTime"), nxt.alias("nextTime"),
                      (floor_seconds(time_col) - floor_seconds(prev)).alias("gapSeconds"))


def sessionize_by_gap(df: DataFrame, gap: int = GAP_SECONDS, end: str = "next_start",
                      keys: Sequence[str] = KEYS, time_col: str = "eventTime",
                      tiebreak: Sequence[str] = ("product", "eventType"),
                      bucket_seconds: int = tl.DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Put ``sessionId``, ``sessionStartTime`` and ``sessionEndTime`` on every timed event.

    A session starts at a key's first event and at each event more than ``gap`` seconds
    after the previous one (a gap of exactly ``gap`` stays in the session).

    ``end="next_start"`` ends a session at the first event of the key's next session, so
    its duration includes the idle gap that closes it; the key's last session ends at its
    own last event. ``end="last_event"`` ends every session at its own last event.
    ``sessionId`` is a 64-bit id of the key and the session start.
    """
    if end not in ("next_start", "last_event"):
        raise ValueError("end must be 'next_start' or 'last_event'")
    cols = df.columns
    # No bucket is longer than the gap, so all its rows lie in one session, and sessions follow
    # from one summary row per bucket.
    rows = tl.with_timeline(timed_events(df, time_col), keys, time_col, max(1, min(bucket_seconds, gap)))
    forward, backward = tl.bucket_window(), tl.bucket_window(latest_first=True)
    summary = (rows.groupBy(KEY, BUCKET).agg(F.min(time_col).alias("_first"), F.max(time_col).alias("_last"))
               .withColumn("_prev", F.lag("_last").over(forward)))
    starts = F.col("_prev").isNull() | ((floor_seconds("_first") - floor_seconds("_prev")) > gap)
    summary = summary.withColumn("_start", F.when(starts, F.col("_first")))
    closing = F.when(F.col("_start").isNotNull(), F.col("_first" if end == "next_start" else "_prev"))
    summary = summary.select(
        KEY, BUCKET,
        F.last("_start", ignorenulls=True).over(tl.upto(forward)).alias("sessionStartTime"),
        F.coalesce(F.last(closing, ignorenulls=True).over(tl.before(backward)),
                   F.max("_last").over(tl.upto(backward))).alias("sessionEndTime"))
    out = tl.attach(rows, summary)
    session_id = stable_id(*[F.col(KEY)[k] for k in keys], F.unix_micros("sessionStartTime"))
    return out.select(*tl.restore(cols, keys), session_id.alias("sessionId"), "sessionStartTime",
                      "sessionEndTime")


def with_duration(sessions: DataFrame) -> DataFrame:
    """Add ``sessionDuration``: floored seconds from session start to session end."""
    return sessions.withColumn(
        "sessionDuration", floor_seconds("sessionEndTime") - floor_seconds("sessionStartTime"))


def session_table(sessions: DataFrame, keys: Sequence[str] = KEYS,
                  time_col: str = "eventTime") -> DataFrame:
    """One row per session of :func:`sessionize_by_gap` output.

    ``sessionStart``, ``lastEvent`` (its last event), ``sessionEnd``, ``events`` (rows,
    repeats included), ``products`` (distinct non-NULL products) and ``durationSeconds``.
    The aggregations are partial per task, so a long session does not gather in one task.
    """
    # Per (session, product) first, then per session: both aggregations combine per task.
    per_product = sessions.groupBy(*keys, "sessionId", "product").agg(
        F.min("sessionStartTime").alias("_start"),
        F.max(time_col).alias("_last"),
        F.max("sessionEndTime").alias("_end"),
        F.count(F.lit(1)).alias("_events"))
    grouped = per_product.groupBy(*keys, "sessionId").agg(
        F.min("_start").alias("sessionStart"),
        F.max("_last").alias("lastEvent"),
        F.max("_end").alias("sessionEnd"),
        F.sum("_events").alias("events"),
        F.count("product").alias("products"),
    )
    return grouped.withColumn(
        "durationSeconds", floor_seconds("sessionEnd") - floor_seconds("sessionStart"))


# --- anchored sessions -------------------------------------------------------------------

#: Length of a chunk in session lengths.
CHUNK_LENGTHS = 12


def _whole_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rows sorted by chunk as tables of whole chunks, each with the places where chunks begin; Arrow
    batches may cut a chunk, but ``_first`` marks its first row."""
    kept = []
    for batch in batches:
        table = pa.Table.from_batches([*kept, batch]).combine_chunks()
        begins = np.flatnonzero(table["_first"].to_numpy())
        if len(begins) > 1:
            yield table.slice(0, begins[-1]), begins[:-1]
        kept = table.slice(begins[-1]).to_batches() if len(begins) else []
    if kept:
        yield pa.Table.from_batches(kept), np.zeros(1, int)


class _Hops:
    """Which event starts the next session, for every event that might start one, within chunks that
    lie one after another."""

    def __init__(self, table: pa.Table, begins: np.ndarray, length: int, size: int):
        self.times, self.length, self.size = table["_t"].to_numpy(), length, size
        self.begins, self.rows = begins, np.arange(len(self.times))
        self.chunk = np.searchsorted(begins, self.rows, "right") - 1
        self.offsets = table[BUCKET].to_numpy()[begins] * self.size
        # Places in chunks, spread so far that a hop never reaches into the next chunk.
        self.spread = size + length
        self.line = self.chunk * self.spread + self.times - self.offsets[self.chunk]
        self.next = self.within(self.chunk, np.searchsorted(self.line, self.line + length))

    def within(self, chunk: np.ndarray, row: np.ndarray) -> np.ndarray:
        """``row``, or the number of rows where it lies past the end of ``chunk``."""
        return np.where(row < np.append(self.begins[1:], len(self.times))[chunk], row, len(self.times))

    def entries(self) -> tuple[np.ndarray, np.ndarray]:
        """Rows that may start a chunk's first session, and the start of its last session then.

        The session before began ahead of the chunk, so one of the events in the chunk's first
        ``length``, or the first event after it, starts the next."""
        late = self.line - self.chunk * self.spread >= self.length
        rows = np.flatnonzero(~late | np.append(True, (self.chunk[1:] > self.chunk[:-1]) | ~late[:-1]))
        last = rows
        while (further := self.next[last] < len(self.times)).any():
            last = np.where(further, self.next[last], last)
        return rows, self.times[last]

    def starts(self, opened: np.ndarray) -> np.ndarray:
        """Whether each row starts a session, if ``opened`` are the starts of the sessions before the
        chunks (the smallest number: none)."""
        past = np.clip(np.maximum(opened, self.offsets - self.length) + self.length - self.offsets, 0, self.size)
        chunks = np.arange(len(self.begins))
        row = self.within(chunks, np.searchsorted(self.line, chunks * self.spread + past))
        marks = np.zeros(len(self.times) + 1, bool)
        while (row := row[row < len(self.times)]).size:
            marks[row], row = True, self.next[row]
        return marks[:-1]


NO_TIME = -1 << 62


def _chunk_maps(length: int, size: int):
    """Per chunk: the events that may start its first session, and the start of its last one then."""
    def maps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, begins in _whole_chunks(batches):
            hops = _Hops(table, begins, length, size)
            rows, exits = hops.entries()
            ends = pa.array(np.append(np.searchsorted(rows, begins), len(rows)), pa.int32())
            keys = table.select([KEY, BUCKET]).take(begins).combine_chunks()
            yield pa.RecordBatch.from_arrays(
                [*(c.combine_chunks() for c in keys.columns), pa.ListArray.from_arrays(ends, pa.array(hops.times[rows])),
                 pa.ListArray.from_arrays(ends, pa.array(exits))], names=[KEY, BUCKET, "_entries", "_exits"])
    return maps


def _compose(length: int):
    """Go through each key's chunks in order: the session that is open before a chunk, its last event
    in the chunk, and whether another session starts there."""
    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened = NO_TIME
        for batch in batches:
            found = []
            for first, entries, exits in zip(*(batch.column(c).to_pylist() for c in ("_first", "_entries", "_exits"))):
                before = NO_TIME if first else opened
                at = bisect_left(entries, before + length)
                opened = exits[at] if at < len(entries) else before
                found.append((before, entries[at - 1] if at else None, at < len(entries)))
            if found:
                yield pa.RecordBatch.from_arrays(
                    [batch.column(KEY), batch.column(BUCKET), *(pa.array(c, t) for c, t in zip(zip(*found), (pa.int64(), pa.int64(), pa.bool_())))],
                    names=[KEY, BUCKET, "_opened", "_covered", "_starts"])
    return walk


def _split(length: int, size: int):
    """Start and end of every event's session, from what :func:`_compose` found about its chunk."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, begins in _whole_chunks(batches):
            hops = _Hops(table, begins, length, size)
            opened, carried_end, next_end = (table[c].to_numpy()[begins] for c in ("_opened", "_carried_end", "_next_end"))
            marks = hops.starts(opened)
            parts = np.flatnonzero(marks | np.isin(hops.rows, begins))
            lasts = np.append(parts[1:], len(marks)) - 1
            chunk, own = hops.chunk[parts], marks[parts]
            closing = np.append(chunk[1:] != chunk[:-1], True)
            start = np.where(own, hops.times[parts], opened[chunk])
            end = np.where(own, np.where(closing, np.maximum(next_end[chunk], hops.times[lasts]), hops.times[lasts]), carried_end[chunk])
            sizes = lasts - parts + 1
            keys = table.select([KEY, "_t"]).combine_chunks()
            yield from pa.Table.from_arrays([*keys.columns, pa.array(np.repeat(start, sizes)), pa.array(np.repeat(end, sizes))],
                                            names=[KEY, "_t", "_start", "_end"]).to_batches()
    return split


def sessionize_anchored(df: DataFrame, max_length: int = GAP_SECONDS, keys: Sequence[str] = KEYS,
                        time_col: str = "eventTime", bucket_seconds: int | None = None) -> DataFrame:
    """Anchored sessions: one row per distinct key and time.

    Per key, distinct times in order; the first starts a session and a later time ``t``
    starts a new one when ``t - start >= max_length`` seconds (exact microseconds), where
    ``start`` is the current session's first time. Columns: the keys, ``eventTime``, ``sessionId``,
    ``sessionStart``, ``runningEnd`` (the row's own time: the latest time seen so far)
    and ``sessionEnd`` (the session's last time). Input order does not matter.

    Each boundary depends on the one before, yet no key is walked by one task. Times are cut
    into chunks of ``bucket_seconds`` (default: twelve session lengths). For each chunk, a map says where its last session starts,
    for every event that may start its first; only these maps, about a twelfth of a busy key's
    events, are composed in order. Then every chunk is split on its own.
    """
    seconds = bucket_seconds or max_length * CHUNK_LENGTHS
    length, size = max_length * 1_000_000, seconds * 1_000_000
    timed = timed_events(df, time_col).select(*keys, time_col)
    rows = (tl.with_timeline(timed, keys, time_col, seconds)
            .select(KEY, BUCKET, F.unix_micros(time_col).alias("_t")).repartition(KEY, BUCKET).distinct()
            .withColumn("_first", F.row_number().over(tl.local_window([F.col("_t")])) == 1))
    key_type, long = rows.schema[KEY], LongType()
    by_chunk = StructType([key_type, StructField(BUCKET, long)])
    maps = rows.sortWithinPartitions(KEY, BUCKET, "_t").mapInArrow(
        _chunk_maps(length, size), StructType([*by_chunk, StructField("_entries", ArrayType(long)), StructField("_exits", ArrayType(long))]))
    in_order = tl.bucket_window()
    walked = maps.withColumn("_first", F.row_number().over(in_order) == 1).mapInArrow(
        _compose(length), StructType([*by_chunk, StructField("_opened", long), StructField("_covered", long), StructField("_starts", BooleanType())]))
    # A session that is open before a chunk ends in the first chunk where another starts.
    walked = walked.withColumn("_number", F.coalesce(F.count_if("_starts").over(tl.before(in_order)), F.lit(0)))
    walked = walked.withColumn("_carried_end", F.coalesce(F.max("_covered").over(Window.partitionBy(KEY, "_number")), F.lit(NO_TIME)))
    chunks = walked.select(KEY, BUCKET, "_opened", "_carried_end", F.lead("_carried_end", 1, NO_TIME).over(in_order).alias("_next_end"))
    split = tl.attach(rows, chunks).sortWithinPartitions(KEY, BUCKET, "_t").mapInArrow(
        _split(length, size), StructType([key_type, *[StructField(n, long) for n in ("_t", "_start", "_end")]]))
    session_id = stable_id(*[F.col(KEY)[k] for k in keys], F.col("_start"))
    return split.select(*tl.restore(keys, keys), F.timestamp_micros("_t").alias(time_col), session_id.alias("sessionId"),
                        F.timestamp_micros("_start").alias("sessionStart"), F.timestamp_micros("_t").alias("runningEnd"),
                        F.timestamp_micros("_end").alias("sessionEnd"))
