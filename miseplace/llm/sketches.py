"""Count-min sketches of fingerprints, merged over the partitions of a table."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from miseplace.llm.texts import blocks, mix

#: Sketch rows and, as powers of 2, the least and most cells of a row and the cells that are merged together.
SKETCH_ROWS, LEAST_BITS, MOST_BITS, SLICE_BITS = 2, 20, 28, 23
#: Fingerprints gathered in a task before they are passed on, which bounds its memory.
_HELD = 3_000_000
#: Bytes of a sketch that are brought to Spark's driver in one piece.
_AT_ONCE = 1 << 25


def _cells(hashes: np.ndarray, row: int, bits: int) -> np.ndarray:
    return mix(hashes + np.uint64(row + 1)) >> np.uint64(64 - bits)


def _gaps(cells: np.ndarray) -> bytes:
    """Sorted cells as one byte per gap; 255 stands for a step of 255 without a cell."""
    gaps = np.diff(cells, prepend=np.uint64(0)).astype(np.int64)
    ends = np.cumsum(gaps // 255 + 1)
    out = np.full(int(ends[-1]), 255, np.uint8)
    out[ends - 1] = gaps % 255
    return out.tobytes()


def _from_gaps(data: bytes) -> np.ndarray:
    steps = np.frombuffer(data, np.uint8)
    return np.cumsum(steps, dtype=np.int64)[steps < 255]


def _sketch(read: Callable[[pa.RecordBatch], np.ndarray], parts: Callable, bits: int, sketch_rows: int):
    slice_bits = min(bits, SLICE_BITS)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def passed() -> pa.RecordBatch:
            hashes = np.concatenate(held)
            held.clear()
            rows = []
            for row in range(sketch_rows):
                cells = np.sort(_cells(hashes, row, bits))
                cuts = np.searchsorted(cells, np.arange(0, (1 << bits) + 1, 1 << slice_bits, dtype=np.uint64))
                for k in range(len(cuts) - 1):
                    part = cells[cuts[k] : cuts[k + 1]] - np.uint64(k << slice_bits)
                    if len(part):
                        rows.append((row << bits - slice_bits | k, _gaps(part)))
            return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int32()), pa.array([r[1] for r in rows], pa.binary())], ["slice", "gaps"])

        for batch in parts(batches):
            held.append(read(batch))
            if sum(map(len, held)) > _HELD:
                yield passed()
        if sum(map(len, held)):
            yield passed()

    return run


def _merge(levels: tuple[int, ...], cells_all: int):
    """Adds the counts of each slice, up to the highest level, and keeps a bit per cell and level: counted as often."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, gaps in zip(batch.column("slice").to_pylist(), batch.column("gaps").to_pylist()):
                total = counts.setdefault(k, np.zeros(cells_all, np.uint8))
                cells = _from_gaps(gaps)
                first = np.flatnonzero(np.concatenate(([True], cells[1:] != cells[:-1])))
                times = np.diff(np.append(first, len(cells)))
                total[cells[first]] = np.minimum(total[cells[first]] + times, levels[-1])
        for k, total in counts.items():
            bits = b"".join(np.packbits(total >= level, bitorder="little").tobytes() for level in levels)
            yield pa.RecordBatch.from_arrays([pa.array([k], pa.int32()), pa.array([bits], pa.binary())], ["slice", "bits"])

    return run


def merged_sketch(rows: DataFrame, read: Callable[[pa.RecordBatch], np.ndarray], expected: int, levels: tuple[int, ...] = (2,), parts: Callable = blocks, single_row: bool = False) -> np.ndarray:
    """Bits of the merged sketch by level, row and cell.

    ``read`` gives the fingerprints of each of the ``parts`` of the batches; levels rise and stay
    below 256.  A row has twice the ``expected`` number of fingerprints as cells or more, but never
    over 2**28, so a level takes 64 MB at most; beyond that the sketch only estimates more often high.
    A ``single_row`` may have four times as many cells, which tells more fingerprints apart where a sketch is full.
    """
    sketch_rows, most = (1, MOST_BITS + 2) if single_row else (SKETCH_ROWS, MOST_BITS)
    bits = min(max((2 * expected).bit_length(), LEAST_BITS), most)
    cells = 1 << min(bits, SLICE_BITS)
    slices = (sketch_rows << bits) // cells
    gaps = rows.mapInArrow(_sketch(read, parts, bits, sketch_rows), "slice int, gaps binary").repartition(slices, "slice")
    out = np.zeros((len(levels), slices, cells // 8), np.uint8)
    merged = gaps.mapInArrow(_merge(levels, cells), "slice int, bits binary")
    # An iterator holds one partition at a time, but runs a job for each: small sketches come at once.
    for row in merged.collect() if out.nbytes <= _AT_ONCE else merged.toLocalIterator():
        out[:, row["slice"]] = np.frombuffer(row["bits"], np.uint8).reshape(len(levels), -1)
    return out.reshape(len(levels), sketch_rows, -1)


def held_by(ids: DataFrame, column: Column) -> Column:
    """Whether ``column``, a long, is among the ``ids`` (one column of longs); true for few others."""
    read = lambda batch: batch.column(0).to_numpy().view(np.uint64)
    held = ids.sparkSession.sparkContext.broadcast(merged_sketch(ids, read, 4 * ids.count(), (1,), iter))
    return F.pandas_udf(lambda x: pd.Series(at_least(held.value[0], x.to_numpy().view(np.uint64))), "boolean")(column)


def expected_words(docs: DataFrame) -> int:
    """About how many words the texts have."""
    return int((docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / 7)


def at_least(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Marks the fingerprints that every row of a level holds: all that occurred so often, and few others."""
    out = np.ones(len(hashes), bool)
    for row in range(len(bits)):
        cells = _cells(hashes, row, int(bits.shape[-1] * 8).bit_length() - 1)
        out &= (bits[row][cells >> np.uint64(3)] >> (cells & np.uint64(7)).astype(np.uint8)) & 1 > 0
    return out
