"""Texts of an Arrow batch as flat NumPy arrays: words, windows of words, and their fingerprints.

Words are maximal runs of ``[^\\x20\\x09-\\x0D]``.  Fingerprints are polynomial sums modulo 2**64
taken from prefix sums, so a whole batch is hashed without a Python loop over words.
"""

from __future__ import annotations

import functools
import os
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from miseplace.functions.checkpoints import ensure_checkpoint_dir

#: Text bytes handled at a time; a longer text is handled alone.
BLOCK_BYTES = 1 << 21
_BASE = 0x9E3779B97F4A7C15
_WINDOW_BASE = 0xD6E8FEB86659FD93

SPACE = np.zeros(256, bool)
SPACE[[32, *range(9, 14)]] = True
#: Byte values with A-Z turned to a-z.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def remainder(doc_id: str, of: int) -> Column:
    """The crc32 of the id as text, modulo ``of``: a split that every system can repeat."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % of


def stored(df: DataFrame) -> DataFrame:
    """``df`` written as Parquet below the shared checkpoint folder and read back, which cuts its lineage."""
    folder = os.path.join(ensure_checkpoint_dir(df.sparkSession), f"stage-{uuid.uuid4().hex}")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def blocks(batches: Iterable[pa.RecordBatch], limit: int = BLOCK_BYTES, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Row slices of the batches holding about ``limit`` bytes of ``column`` each.

    After the last one, memory that Arrow holds in reserve goes back: Python workers stay for later stages.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        total = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = total[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(total, before + limit, "right")))
            yield batch.slice(start, stop - start)
            start = stop
    pa.default_memory_pool().release_unused()


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column (NULL: none) and the n + 1 bounds of its texts."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    held = column.buffers()[2]
    data = np.frombuffer(held, np.uint8)[bounds[0] : bounds[-1]] if held and bounds[-1] > bounds[0] else np.zeros(0, np.uint8)
    return data, bounds - bounds[0]


@functools.lru_cache(maxsize=2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, below 2**bits."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        run = np.full(1 << bits, base, np.uint64)
        run[0] = 1
        out.append(np.multiply.accumulate(run))
    return out[0], out[1]


def mix(h: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every input bit."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Running polynomial sums: entry i covers the first i bytes."""
    up, _ = _powers(max(21, int(len(data)).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Fingerprints of the byte spans; equal bytes give equal values wherever they stand."""
    _, down = _powers(max(21, int(len(sums) - 1).bit_length()))
    return mix((sums[ends] - sums[starts]) * down[starts])


@dataclass
class Words:
    """Words of a block: byte spans, and for each text the range of its words."""

    data: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @functools.cached_property
    def text(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @functools.cached_property
    def hashes(self) -> np.ndarray:
        return span_hashes(prefix_sums(self.data), self.starts, self.ends)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First words of all runs of ``size`` words within a text, and the runs' fingerprints."""
        n = len(self.starts) - size + 1
        if n <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        total = np.zeros(n, np.uint64)
        for i in range(size):
            total = total * np.uint64(_WINDOW_BASE) + self.hashes[i : i + n]
        inside = np.flatnonzero(self.text[:n] == self.text[size - 1 :])
        return inside, mix(total[inside])


def words(column: pa.Array, space: np.ndarray = SPACE, lower: bool = False) -> Words:
    """The words of each text, split at the bytes that ``space`` marks."""
    data, bounds = flat(column)
    if lower:
        data = LOWER[data]
    inside = ~space[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | edge[1:-1]
    stops = inside.copy()
    stops[:-1] &= ~inside[1:] | edge[1:-1]
    starts = np.flatnonzero(begins)
    return Words(data, bounds, starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, bounds))


def covered(n: int, starts: np.ndarray, length: int | np.ndarray) -> np.ndarray:
    """Of n positions, those within ``length`` of some start."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, np.minimum(starts + length, n), -1)
    return np.cumsum(change[:-1]) > 0


def runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal true runs."""
    change = np.flatnonzero(np.diff(np.concatenate(([False], mask, [False])).astype(np.int8)))
    return change[::2], change[1::2]
