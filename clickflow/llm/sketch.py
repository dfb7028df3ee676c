"""Count-min sketches of a whole table: each task counts its rows, then the counts are added.

A cell holds the count of all values that fall into it, so an estimate is never below the true
count. The result keeps one byte a cell, the count's logarithm: its size is fixed, and so is what
goes to the driver and back, while counts may grow with the table.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

SLICE_BITS = 20
ODD = [0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93, 0xC2B2AE3D27D4EB4F, 0xA0761D6478BD642F]


def level(count: np.ndarray | float) -> np.ndarray:
    """Eight steps for each doubling of a count; 0 for counts of 0 and 1."""
    return np.floor(8 * np.log2(np.maximum(count, 1))).astype(np.uint8)


@dataclass
class Sketch:
    """Levels by row and cell, and the mean count of a cell."""

    levels: np.ndarray
    load: float = 0.0

    def estimate(self, hashes: np.ndarray) -> np.ndarray:
        """Levels that are not below those of the true counts."""
        return np.min([cells[cells_of(hashes, row, len(cells))] for row, cells in enumerate(self.levels)], axis=0)


def cells_of(hashes: np.ndarray, row: int, size: int) -> np.ndarray:
    """The cell of each hash in a row of ``size`` cells."""
    return ((hashes * np.uint64(ODD[row])) >> np.uint64(65 - size.bit_length())).astype(np.int64)


def count_all(df: DataFrame, hashes_of: Callable[[pd.DataFrame], Iterator[np.ndarray]], rows: int, bits: int) -> Sketch:
    """Sketch of the 64-bit hashes that ``hashes_of`` gives for the batches of ``df``."""
    width = 1 << min(bits, SLICE_BITS)

    def add(counts: np.ndarray, hashes: np.ndarray) -> None:
        for row, own in enumerate(counts):
            cells, more = np.unique(cells_of(hashes, row, len(own)), return_counts=True)
            own[cells] = np.minimum(own[cells] + more, 0xFFFF)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts, held, size = np.zeros((rows, 1 << bits), np.uint16), [], 0
        for batch in batches:
            for hashes in hashes_of(batch):
                held.append(hashes)
                size += len(hashes)
                if size > 1_000_000:
                    add(counts, np.concatenate(held))
                    held, size = [], 0
        if held:
            add(counts, np.concatenate(held))
        if counts.any():
            for k, cells in enumerate(counts.reshape(-1, width)):
                yield pd.DataFrame({"slice": [k], "cells": [zlib.compress(cells.tobytes(), 1)]})

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, cells in zip(batch["slice"], batch["cells"]):
                total[k] = total.get(k, 0) + np.frombuffer(zlib.decompress(cells), np.uint16).astype(np.int64)
        for k, cells in total.items():
            yield pd.DataFrame({"slice": [k], "cells": [zlib.compress(level(cells).tobytes(), 1)], "total": [int(cells.sum())]})

    merged = (df.mapInPandas(count, "slice int, cells binary").repartition(max(1, (rows << bits) // width), "slice")
              .mapInPandas(merge, "slice int, cells binary, total long"))
    levels, total = np.zeros((rows, 1 << bits), np.uint8), 0
    for r in merged.collect():
        levels.reshape(-1, width)[r["slice"]] = np.frombuffer(zlib.decompress(r["cells"]), np.uint8)
        total += r["total"]
    return Sketch(levels, total / levels.size)


def _probed(hashes: np.ndarray, bits: int) -> Iterator[np.ndarray]:
    """The two cells of each hash in a filter of ``1 << bits`` bits."""
    return (cells_of(hashes, row, 1 << bits) for row in range(2))


def may_hold(filled: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash may be among those that :func:`bit_filter` was made of; never false for one that is."""
    return np.logical_and.reduce([filled[cell >> 3] >> (cell & 7) & 1 == 1 for cell in _probed(hashes, len(filled).bit_length() + 2)])


def bit_filter(df: DataFrame, bits: int) -> np.ndarray:
    """A Bloom filter of ``1 << bits`` bits, packed in bytes, of the only column of ``df``, 64-bit hashes."""
    size = 1 << bits - 3
    width = min(size, 1 << SLICE_BITS - 3)

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filled = np.zeros(size, np.uint8)
        for batch in batches:
            for cells in _probed(batch.iloc[:, 0].to_numpy().view(np.uint64), bits):
                cells = np.unique(cells)
                places, first = np.unique(cells >> 3, return_index=True)
                if len(cells):
                    filled[places] |= np.bitwise_or.reduceat((1 << (cells & 7)).astype(np.uint8), first)
        if filled.any():
            for k, part in enumerate(filled.reshape(-1, width)):
                yield pd.DataFrame({"slice": [k], "filled": [zlib.compress(part.tobytes(), 1)]})

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        whole: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, part in zip(batch["slice"], batch["filled"]):
                whole[k] = whole.get(k, 0) | np.frombuffer(zlib.decompress(part), np.uint8)
        for k, part in whole.items():
            yield pd.DataFrame({"slice": [k], "filled": [part.tobytes()]})

    schema, filled = "slice int, filled binary", np.zeros(size, np.uint8)
    for r in df.mapInPandas(fill, schema).repartition(size // width, "slice").mapInPandas(merge, schema).toLocalIterator():
        filled.reshape(-1, width)[r["slice"]] = np.frombuffer(r["filled"], np.uint8)
    return filled
