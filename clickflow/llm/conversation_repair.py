"""Repair the structure of conversations with the fewest and cheapest edits.

A repaired conversation has turns of the roles ``(system? (user assistant)+)?``. A turn is kept or
deleted, or its role is changed, and empty turns are inserted. What the rest of a conversation costs
depends only on what came last, so it is a vector of four costs, and after subtracting the first of
them only a few different vectors exist. Tables hold, for every block of ``BLOCK`` turns and every
such vector, the vector before the block; conversations are walked by lookup, a block at a time, from
the end to the start. The edits are then read from the start on: each block is expanded backward
into its single steps again, so that of equally cheap edits the first in the alphabet is known.

Long conversations are cut into chunks by turn number. Only one small number per turn is walked in
order; texts are never gathered.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, lru_cache
from hashlib import sha256
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, LongType, StringType, StructType

WHITE = " \t\n\x0b\f\r"
#: Turn numbers per chunk, as a power of two, and turns per block of the tables.
CHUNK_BITS, BLOCK = 10, 4

# What came last: nothing, a system, a user or an assistant turn; and which turn may follow.
FOLLOW = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
FILLED = (2, 2, 3, 2)
END = (0, 4, 2, 0)
ENDING = ("", "ua", "a", "")
RELABEL, DELETE, INSERT = 2, 3, 2

# A turn as a number: one that has to go, none at all, or 2 + 2 * initial + truncated.
GONE, NONE, ROLES = 0, 1, "sua?"
SYMBOLS = 2 + 2 * len(ROLES)


def _choices(symbol: int, state: int) -> list[tuple[str, int, int]]:
    """Edits of a turn in the order of their initials: code, cost and what came last then."""
    found = [("D", DELETE, state)]
    if symbol > NONE:
        role, truncated = ROLES[(symbol - 2) // 2], symbol % 2
        if role in FOLLOW[state]:
            found.append(("K", truncated, FOLLOW[state][role]))
        found.append(("A" if state == 2 else "U", RELABEL + truncated, FILLED[state]))
    return found


def _before(symbol: int, rest: tuple[int, ...]) -> tuple[int, ...]:
    """Costs from before a turn on, given those from after it."""
    if symbol == NONE:
        return rest
    costs = [min(cost + rest[then] for _, cost, then in _choices(symbol, state)) for state in range(4)]
    for _ in FILLED:
        costs = [min(cost, INSERT + costs[FILLED[state]]) for state, cost in enumerate(costs)]
    return tuple(costs)


class Tables(NamedTuple):
    """Vectors by number, and for each block and vector the vector before it and what it adds."""

    vectors: list[tuple[int, ...]]
    before: list[list[int]]
    added: list[list[int]]


@cache
def block_tables() -> Tables:
    vectors, number, steps = [END], {END: 0}, []
    for vector in vectors:
        row = []
        for symbol in range(SYMBOLS):
            costs = _before(symbol, vector)
            normal = tuple(c - costs[0] for c in costs)
            if normal not in number:
                number[normal] = len(vectors)
                vectors.append(normal)
            row.append((number[normal], costs[0]))
        steps.append(row)
    one, cost = np.array(steps).transpose(2, 1, 0)
    before, added = np.arange(len(vectors))[None], np.zeros((1, len(vectors)), int)
    for _ in range(BLOCK):
        # One more turn in front of every shorter block.
        before, added = (np.concatenate([table[s][before] + plus for s in range(SYMBOLS)])
                         for table, plus in ((one, 0), (cost, added)))
    return Tables(vectors, before.tolist(), added.tolist())


@lru_cache(1 << 18)
def block_edits(block: int, vector: int, state: int) -> tuple[tuple[str, ...], int]:
    """The edits of each turn of a block, inserted turns before it included, and what came last then."""
    symbols = [block // SYMBOLS ** k % SYMBOLS for k in reversed(range(BLOCK))]
    rests = [block_tables().vectors[vector]]
    for symbol in reversed(symbols):
        rests.append(_before(symbol, rests[-1]))
    edits = []
    for symbol, here, rest in zip(symbols, reversed(rests[1:]), reversed(rests[:-1])):
        codes = ""
        while symbol != NONE:
            options = [(c, then) for c, cost, then in _choices(symbol, state) if cost + rest[then] == here[state]]
            if options[:1] != [("D", state)] and here[state] == INSERT + here[FILLED[state]]:
                codes, state = codes + ("a" if state == 2 else "u"), FILLED[state]
                continue
            codes, state = codes + options[0][0], options[0][1]
            break
        edits.append(codes)
    return tuple(edits), state


def _blocks(size: int, marks: np.ndarray) -> list[int]:
    """Numbers of a chunk's blocks; ``marks`` are 16 * place + symbol of the turns that may stay."""
    symbols = np.full(-(-size // BLOCK) * BLOCK, NONE)
    symbols[:size] = GONE
    symbols[marks // 16 - 1] = marks % 16
    return (symbols.reshape(-1, BLOCK) @ SYMBOLS ** np.arange(BLOCK)[::-1]).tolist()


def _chunks(batch: pa.RecordBatch) -> Iterator[tuple[dict | None, list[int]]]:
    marks = batch.column("marks")
    flat, ends = marks.flatten().to_numpy(zero_copy_only=False), np.append(0, np.cumsum(marks.value_lengths().to_numpy(zero_copy_only=False)))
    for row, (conv, size) in enumerate(zip(batch.column("conv").to_pylist(), batch.column("size").to_pylist())):
        yield conv, _blocks(size, flat[ends[row]:ends[row + 1]])


def _walk_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chunks from each conversation's last to its first: the vector after each and what it adds."""
    tables, open_conv, vector = block_tables(), "", 0
    for batch in batches:
        found = []
        for conv, blocks in _chunks(batch):
            last = conv != open_conv
            open_conv, vector = conv, 0 if last else vector
            after, cost = vector, 0
            for block in reversed(blocks):
                cost += tables.added[block][vector]
                vector = tables.before[block][vector]
            found.append((after, cost, last))
        columns = [pa.array(c, t) for c, t in zip(zip(*found), (pa.int32(), pa.int64(), pa.bool_()))]
        if found:
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], names=[*batch.schema.names, "after", "cost", "last"])


def _walk_on(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chunks from each conversation's first to its last: the edits of every turn."""
    tables, open_conv, state = block_tables(), "", 0
    for batch in batches:
        found = []
        for (conv, blocks), after, last, size in zip(_chunks(batch), *(batch.column(c).to_pylist() for c in ("after", "last", "size"))):
            open_conv, state = conv, state if conv == open_conv else 0
            vectors, edits = [after], []
            for block in reversed(blocks[1:]):
                vectors.append(tables.before[block][vectors[-1]])
            for block, vector in zip(blocks, reversed(vectors)):
                codes, state = block_edits(block, vector, state)
                edits += codes
            found.append(edits[:size] + [ENDING[state] if last else ""])
        yield pa.RecordBatch.from_arrays([batch.column("conv"), batch.column("chunk"), pa.array(found, pa.list_(pa.string()))],
                                         names=["conv", "chunk", "edits"])


def _placed(turns: DataFrame) -> DataFrame:
    """Turns with their chunk and place there, and what their structure depends on."""
    order = Window.partitionBy("conv", "chunk").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    ending = F.right(F.rtrim(F.coalesce("text", F.lit("")), F.lit(WHITE)), F.lit(1))
    role = F.array_position(F.array(*map(F.lit, ROLES[:-1])), F.col("initial"))
    return (turns.select(F.struct("conv_id").alias("conv"), F.coalesce(F.shiftright("turn", CHUNK_BITS), F.lit(-1 << 62)).alias("chunk"),
                         "turn", "role", "text", F.left(F.coalesce("role", F.lit("")), F.lit(1)).alias("initial"))
            .withColumn("place", F.row_number().over(order))
            .withColumn("blank", ending == "")
            .withColumn("new_turn", ~F.col("turn").eqNullSafe(F.lag("turn").over(order)) & F.col("turn").isNotNull())
            .withColumn("pair", F.concat(F.lag("initial").over(order), "initial"))
            .withColumn("symbol", 2 + 2 * (F.when(role > 0, role).otherwise(len(ROLES)) - 1) + (~ending.isin(*".!?")).cast("int"))
            .withColumn("content", F.unhex(F.sha2(F.concat_ws(":", F.length("role"), "role", F.coalesce("text", F.lit(""))), 256))))


def repair_conversations(turns: DataFrame, scratch: str) -> tuple[DataFrame, DataFrame]:
    """Faults and cheapest repair of every conversation of ``turns`` (conv_id, turn, role, text).

    Turns go by number, nulls first, then by role and text. Each has at most one fault: *blank*
    without a visible character, *duplicate* if role and text came before in the conversation, or
    *truncated* if its last visible character is none of ``.!?``. Blank and duplicate turns are
    deleted. An edit costs 0 to Keep, 2 to Rerole (to user or assistant), 3 to Delete and 2 to
    Insert; a truncated turn that stays adds 1. Roles count by their first letter.

    The first table has one row per conv_id: ``gaps`` (turn numbers missing between the first and
    the last), ``blank``, ``duplicate``, ``truncated``, ``illegal`` (neighbours that no repaired
    conversation has), ``cost`` and ``audit``, the initials of the edits in order; of equally cheap
    ones the first in the alphabet. The second has the repaired turns: conv_id, ``chunk``, ``place``
    and ``part``, which order them, role and text.

    A null text is blank, and a null or empty role has to change. Null conv_ids are one conversation.
    ``scratch`` is a new folder that all executors share.
    """
    spark = turns.sparkSession
    _placed(turns).write.parquet(f"{scratch}/turns")
    placed = spark.read.parquet(f"{scratch}/turns")
    chunks = placed.groupBy("conv", "chunk").agg(
        F.count("*").alias("size"), F.count_if("blank").alias("blank"), F.count_if("new_turn").alias("turns"),
        F.min("turn").alias("low"), F.max("turn").alias("high"), F.count_if(~F.col("pair").isin("su", "ua", "au")).alias("illegal"),
        F.min_by("initial", "place").alias("first"), F.max_by("initial", "place").alias("final"))
    # Of equal turns the first stays; it is found by their digests, combined in each task.
    stays = (placed.filter("not blank").groupBy("conv", "content").agg(F.min(F.struct("chunk", "place", "symbol")).alias("f"))
             .groupBy("conv", "f.chunk").agg(F.collect_list(F.expr("16L * f.place + f.symbol")).alias("marks"),
                                             F.count_if(F.expr("f.symbol % 2 = 1")).alias("truncated")))
    walked = (chunks.join(stays, ["conv", "chunk"], "left")
              .withColumns({"marks": F.coalesce("marks", F.array().cast("array<bigint>")), "truncated": F.coalesce("truncated", F.lit(0))})
              .repartition("conv").sortWithinPartitions("conv", F.desc("chunk")))
    schema = StructType([*walked.schema.fields]).add("after", IntegerType()).add("cost", LongType()).add("last", BooleanType())
    walked.mapInArrow(_walk_back, schema).write.parquet(f"{scratch}/chunks")
    chunks = spark.read.parquet(f"{scratch}/chunks")
    (chunks.select("conv", "chunk", "size", "marks", "after", "last").repartition("conv").sortWithinPartitions("conv", "chunk")
     .mapInArrow(_walk_on, StructType([*chunks.select("conv", "chunk").schema.fields]).add("edits", ArrayType(StringType())))
     .write.parquet(f"{scratch}/edits"))
    edits = spark.read.parquet(f"{scratch}/edits")

    border = F.concat(F.lag("final").over(Window.partitionBy("conv").orderBy("chunk")), "first")
    audits = edits.groupBy("conv").agg(F.array_sort(F.collect_list(F.struct("chunk", F.array_join("edits", "").alias("codes")))).alias("parts"))
    report = (chunks.withColumn("illegal", F.col("illegal") + F.coalesce((~border.isin("su", "ua", "au")).cast("int"), F.lit(0)))
              .groupBy("conv").agg(F.coalesce(F.max("high") - F.min("low") + 1 - F.sum("turns"), F.lit(0)).alias("gaps"),
                                   F.sum("blank").alias("blank"), (F.sum("size") - F.sum("blank") - F.sum(F.size("marks"))).alias("duplicate"),
                                   *[F.sum(c).alias(c) for c in ("truncated", "illegal", "cost")])
              .join(audits, "conv")
              .select("conv.conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost",
                      F.translate(F.array_join("parts.codes", ""), "UAua", "RRII").alias("audit")))

    steps = edits.select("conv", "chunk", F.posexplode("edits").alias("place", "codes")).withColumn("place", F.col("place") + 1)
    done = (steps.join(placed.select("conv", "chunk", "place", "role", "text"), ["conv", "chunk", "place"], "left")
            .select("conv.conv_id", "chunk", "place", "role", "text", F.posexplode(F.split("codes", "")).alias("part", "code"))
            .filter("code in ('K', 'U', 'A', 'u', 'a')"))
    kept_role = F.when(F.col("code") == "K", F.col("role")).when(F.lower("code") == "u", "user").otherwise("assistant")
    text = F.when(F.col("code").isin("u", "a"), "").otherwise(F.col("text"))
    return report, done.select("conv_id", "chunk", "place", "part", kept_role.alias("role"), text.alias("text"))


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each repaired conversation, its ``role:text`` joined by line breaks. Texts stream
    through in order, so that no conversation is held whole."""
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, id_type = [], pa.null()

        def lines() -> Iterator[tuple]:
            nonlocal id_type
            for batch in batches:
                id_type = batch.column(0).type
                yield from zip(*(column.to_pylist() for column in batch.columns))

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([f[0] for f in found], id_type), pa.array([f[1] for f in found], pa.string())],
                                              names=["conv_id", "repaired_sha256"])

        for conv, group in groupby(lines(), itemgetter(0)):
            total = sha256(next(group)[1].encode())
            for _, line in group:
                total.update(b"\n" + line.encode())
            found.append((conv, total.hexdigest()))
            if len(found) == 10_000:
                yield rows()
                found = []
        if found:
            yield rows()

    lines = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "chunk", "place", "part").select(
        "conv_id", F.concat("role", F.lit(":"), "text").alias("line"))
    return lines.mapInArrow(digests, StructType([lines.schema["conv_id"]]).add("repaired_sha256", StringType()))
