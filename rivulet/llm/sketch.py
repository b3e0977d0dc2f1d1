"""Count-min sketches of 64-bit hashes: one per partition, merged by cell range on the executors.

A sketch has one row of cells. A hash counts in the cell that its top bits name, so a cell's count
is never below the count of any hash in it. The merged sketch is a byte array of fixed width and
is the only thing that reaches the driver; its size is a parameter and never follows the data
beyond ``MAX_BITS``.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rivulet.llm.frames import map_arrow

SLICE_BITS = 16
MAX_BITS = 29
SCHEMA = "slice int, cells binary, counts binary"
BUFFER = 2 << 20


def bits_for(expected: float, least: int = 20) -> int:
    """Cells (as a power of two) for about four times ``expected`` different hashes, within bounds."""
    return min(MAX_BITS, max(least, math.ceil(math.log2(max(expected, 1) * 4))))


def _sparse_rows(hashes: np.ndarray, bits: int) -> pa.RecordBatch:
    """The cells that some hashes touch, with their counts, as one row per slice of cells."""
    cells, counts = np.unique((hashes >> np.uint64(64 - bits)).astype(np.uint32), return_counts=True)
    slices = (cells >> SLICE_BITS).astype(np.int32)
    bounds = np.flatnonzero(np.diff(slices, prepend=-1, append=-1))
    low, counts = cells.astype(np.uint16), np.minimum(counts, 255).astype(np.uint8)
    pairs = list(zip(bounds[:-1], bounds[1:]))
    return pa.record_batch({"slice": pa.array(slices[bounds[:-1]], pa.int32()),
                            "cells": pa.array([low[a:b].tobytes() for a, b in pairs], pa.binary()),
                            "counts": pa.array([counts[a:b].tobytes() for a, b in pairs], pa.binary())})


def partition_sketches(batches: Iterable[pa.RecordBatch], hashes_of: Callable[[pa.RecordBatch], Iterator[np.ndarray]],
                       bits: int) -> Iterator[pa.RecordBatch]:
    """Sketch the hashes of one partition, a few million at a time.

    A count above 255 within one such run is stored as 255; it still counts as repeated.
    """
    held, size = [], 0
    for batch in batches:
        for hashes in hashes_of(batch):
            held.append(hashes)
            size += len(hashes)
            if size >= BUFFER:
                yield _sparse_rows(np.concatenate(held), bits)
                held, size = [], 0
    if size:
        yield _sparse_rows(np.concatenate(held), bits)


def _merge(finish: Callable[[np.ndarray], bytes]) -> Callable:
    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, total = None, np.zeros(1 << SLICE_BITS, dtype=np.uint32)
        row = lambda: pa.record_batch({"slice": pa.array([current], pa.int32()), "cells": pa.array([finish(total)], pa.binary())})
        for batch in batches:
            for piece, cells, counts in zip(*(batch.column(i).to_pylist() for i in range(3))):
                if piece != current:
                    if current is not None:
                        yield row()
                    current = piece
                    total[:] = 0
                total[np.frombuffer(cells, np.uint16)] += np.frombuffer(counts, np.uint8)
        if current is not None:
            yield row()

    return merge


def _collect(sketches: DataFrame, finish: Callable[[np.ndarray], bytes], slice_bytes: int, bits: int) -> np.ndarray:
    merged = map_arrow(sketches.repartition("slice").sortWithinPartitions("slice"), _merge(finish), "slice int, cells binary")
    out = np.zeros(max(1, (1 << bits) >> SLICE_BITS) * slice_bytes, dtype=np.uint8)
    for row in merged.collect():
        out[row["slice"] * slice_bytes:(row["slice"] + 1) * slice_bytes] = np.frombuffer(row["cells"], np.uint8)
    return out


def _half_octaves(total: np.ndarray) -> bytes:
    return np.floor(2 * np.log2(np.maximum(total, 1))).astype(np.uint8).tobytes()


def _repeated_bits(total: np.ndarray) -> bytes:
    return np.packbits(total > 1, bitorder="little").tobytes()


def _present_bits(total: np.ndarray) -> bytes:
    return np.packbits(total > 0, bitorder="little").tobytes()


def count_levels(sketches: DataFrame, bits: int) -> np.ndarray:
    """Per cell, twice the binary logarithm of its count, rounded down: one byte a cell."""
    return _collect(sketches, _half_octaves, 1 << SLICE_BITS, bits)


def repeated_cells(sketches: DataFrame, bits: int) -> np.ndarray:
    """One bit a cell: set where the count is above one. A hash seen twice always has its bit set."""
    return _collect(sketches, _repeated_bits, 1 << (SLICE_BITS - 3), bits)


def present_cells(sketches: DataFrame, bits: int) -> np.ndarray:
    """One bit a cell: set where any hash fell into it."""
    return _collect(sketches, _present_bits, 1 << (SLICE_BITS - 3), bits)


def in_cells(bitmap: np.ndarray, hashes: np.ndarray, bits: int) -> np.ndarray:
    """Which hashes fall into a cell whose bit is set."""
    cells = hashes >> np.uint64(64 - bits)
    return (bitmap[(cells >> np.uint64(3)).astype(np.int64)] >> (cells & np.uint64(7)).astype(np.uint8)) & 1 == 1
