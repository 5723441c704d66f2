"""Removing lines that nearly repeat an earlier line, anywhere in a table.

Distinct lines get MinHash signatures of their character shingles, which are shorter for short lines.
Lines that share a band of their signature are compared exactly, and of all lines connected by
similar ones the first stays.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from miseplace.llm.links import PARITY_WORDS, linked_sets, parities
from miseplace.llm.sketches import at_least, merged_sketch
from miseplace.llm.texts import SPACE, blocks, flat, mix, prefix_sums, span_hashes, stored

#: Characters a shingle, and bands of so many MinHash values: lines 80 % alike share one in 99.5 % of cases.
SHINGLE, BANDS, BAND_ROWS = 8, 10, 4
#: Lines below so many characters have shorter shingles.
SHORT, SHORT_SHINGLE = 30, 4
#: Text bytes whose shingles are held at a time.
BLOCK_BYTES = 1 << 19
_FACTORS = (mix(np.arange(1, BANDS * BAND_ROWS + 1, dtype=np.uint64)) | np.uint64(1)).astype(np.uint32)
#: Bands are 8 bytes each, in a row: arrays of numbers take Spark several times as long.
_LINES = "key long, doc_id long, line int, bands binary"


def _lines(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Running sums over the block's code points, and text, number, start, end and fingerprint of its lines with a word.

    The lowest bit of a fingerprint is free for ``_compared``.
    """
    column = pc.fill_null(batch.column("text"), "")
    data = np.frombuffer("".join(column.to_pylist()).encode("utf-32-le"), np.uint32)
    bounds = np.concatenate(([0], np.cumsum(pc.utf8_length(column).to_numpy())))
    breaks = np.flatnonzero(data == 10)
    text = np.concatenate((np.arange(batch.num_rows), np.searchsorted(bounds, breaks, "right") - 1))
    start = np.concatenate((bounds[:-1], breaks + 1))
    order = np.lexsort((start, text))
    text, start = text[order], start[order]
    last = np.append(text[1:] != text[:-1], True)
    end = np.where(last, bounds[text + 1], np.append(start[1:], 0) - 1)
    number = np.arange(len(text)) - np.searchsorted(text, text)
    inside = np.concatenate(([0], np.cumsum(~SPACE[np.minimum(data, 255)])))
    filled = inside[end] > inside[start]
    text, number, start, end = text[filled], number[filled], start[filled], end[filled]
    sums = prefix_sums(data)
    return sums, text, number, start, end, span_hashes(sums, start, end) & ~np.uint64(1)


def _compared(start: np.ndarray, end: np.ndarray, key: np.ndarray, threshold: float) -> tuple[np.ndarray, ...]:
    """Start, end, shingle size and id of each set of shingles to compare.

    Lines just long enough for long shingles can resemble a short line, so they have a second set, of
    short ones, whose id has the lowest bit set.
    """
    length = end - start
    reach = (SHORT - SHORT_SHINGLE) / threshold + SHORT_SHINGLE - 1
    both = (length >= SHORT) & (length <= reach)
    size = np.where(length < SHORT, np.minimum(length, SHORT_SHINGLE), SHINGLE)
    return (
        np.append(start, start[both]),
        np.append(end, end[both]),
        np.append(size, np.full(both.sum(), SHORT_SHINGLE)),
        np.append(key, key[both] | np.uint64(1)),
    )


def _shingles(sums: np.ndarray, start: np.ndarray, end: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shingle fingerprints of the lines in a row, and where each line's begin."""
    n = end - start - size + 1
    first = np.cumsum(n) - n
    at = np.repeat(start - first, n) + np.arange(n.sum())
    return span_hashes(sums, at, at + np.repeat(size, n)), first


def _packed(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """So many of the values for each row, as bytes."""
    bounds = np.concatenate(([0], 8 * np.cumsum(counts))).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(values))])


def _unpacked(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All such values in a row, and how many each row has."""
    data, bounds = flat(column)
    return data.view(np.uint64), np.diff(bounds) // 8


def _signatures(threshold: float):
    """A row for each line, and one with the bands of each set of shingles, whose line is -1."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, BLOCK_BYTES):
            sums, text, number, start, end, key = _lines(batch)
            own, first = np.unique(key, return_index=True)
            start, end, size, ids = _compared(start[first], end[first], own, threshold)
            values = np.zeros((BANDS, len(ids)), np.uint64)
            if len(ids):
                hashes, begins = _shingles(sums, start, end, size)
                small = (hashes >> np.uint64(32)).astype(np.uint32)
                product = np.empty_like(small)
                for i, factor in enumerate(_FACTORS):
                    least_value = np.minimum.reduceat(np.multiply(small, factor, out=product), begins)
                    values[i // BAND_ROWS] = mix(values[i // BAND_ROWS] + least_value + np.uint64(i))
            # Equal values in different bands differ.
            values = mix(values + np.arange(1, BANDS + 1, dtype=np.uint64)[:, None])
            docs, n, k = batch.column("doc_id").to_numpy(), len(key), len(ids)
            bands = _packed(values.T.ravel(), np.full(k, BANDS))
            columns = [
                pa.array(np.append(key, ids).view(np.int64)),
                pa.array(np.append(docs[text], np.zeros(k, np.int64))),
                pa.array(np.append(number, np.full(k, -1)), pa.int32()),
                pa.concat_arrays([pa.nulls(n, bands.type), bands]),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["key", "doc_id", "line", "bands"])

    return run


def _flat(column: str):
    """Reads the fingerprints of a column of bands or of single ones."""
    return lambda batch: _unpacked(batch.column(column))[0] if column == "bands" else batch.column(column).to_numpy().view(np.uint64)


def _shared_bands(sketch, single: bool = False):
    """Leaves each line the bands that the sketch has seen twice, or gives each a row, and drops lines without any."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bands, counts = _unpacked(batch.column("bands"))
            likely = at_least(sketch.value[0], bands)
            row = np.repeat(np.arange(batch.num_rows), counts)[likely]
            if single:
                yield pa.RecordBatch.from_arrays([batch.column("key").take(pa.array(row)), pa.array(bands[likely].view(np.int64))], ["key", "band"])
                continue
            counts = np.bincount(row, minlength=batch.num_rows)
            some = counts > 0
            yield pa.RecordBatch.from_arrays([batch.column("key").filter(pa.array(some)), _packed(bands[likely], counts[some])], ["key", "bands"])

    return run


def _likely_lines(sketch):
    """The lines whose fingerprint the sketch has seen twice."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(at_least(sketch.value[0], _flat("key")(batch))))

    return run


def _wanted_lines(wanted):
    """The text of each wanted line, once per block."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, BLOCK_BYTES):
            _, _, _, start, end, key = _lines(batch)
            key, first = np.unique(key, return_index=True)
            likely = at_least(wanted.value[0], key)
            whole = "".join(pc.fill_null(batch.column("text"), "").to_pylist())
            found = [whole[a:b] for a, b in zip(start[first[likely]].tolist(), end[first[likely]].tolist())]
            yield pa.RecordBatch.from_arrays([pa.array(key[likely].view(np.int64)), pa.array(found, pa.string())], ["key", "text"])

    return run


def _distinct_shingles(ids: np.ndarray, texts: pa.Array) -> np.ndarray:
    """The distinct shingles of each row's line, sorted: the row in the highest ``_row_bits``, then the fingerprint's start."""
    length = pc.utf8_length(texts).to_numpy().astype(np.int64)
    end = np.cumsum(length)
    size = np.where(length < SHORT, np.minimum(length, SHORT_SHINGLE), SHINGLE)
    size = np.where(ids & 1, SHORT_SHINGLE, size)
    hashes, _ = _shingles(prefix_sums(np.frombuffer("".join(texts.to_pylist()).encode("utf-32-le"), np.uint32)), end - length, end, size)
    bits = _row_bits(len(ids))
    found = np.sort(np.repeat(np.arange(len(ids), dtype=np.uint64) << (np.uint64(64) - bits), length - size + 1) | hashes >> bits)
    return found[np.append(True, found[1:] != found[:-1])] if len(found) else found


def _row_bits(rows: int) -> np.uint64:
    return np.uint64(max(1, rows.bit_length()))


def _sizes(shingles: np.ndarray, rows: int) -> np.ndarray:
    return np.bincount((shingles >> (np.uint64(64) - _row_bits(rows))).astype(np.int64), minlength=rows)


def _described(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each set of shingles of a line that has keys: its size, its parity signature and the line's text."""
    for batch in blocks(batches, BLOCK_BYTES):
        parts = []
        for bit, name in enumerate(("keys", "short_keys")):
            part = batch.filter(pc.greater(pc.list_value_length(batch.column(name)), 0))
            parts.append((part.column("key").to_numpy() | bit, part.column("text"), part.column(name)))
        ids, texts, keys = (join(column) for join, column in zip((np.concatenate, pa.concat_arrays, pa.concat_arrays), zip(*parts)))
        found, n = _distinct_shingles(ids, texts), len(ids)
        sizes = _sizes(found, n)
        marks = parities(np.repeat(np.arange(n), sizes), found << _row_bits(n), n)
        marks = pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * PARITY_WORDS, pa.int32()), pa.array(marks))
        yield pa.RecordBatch.from_arrays([pa.array(ids), texts, pa.array(sizes, pa.int32()), marks, keys], ["id", "text", "size", "parity", "keys"])


def _alike(threshold: float):
    """The pairs of lines whose sets of shingles reach the threshold."""
    percent = round(100 * threshold)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, BLOCK_BYTES, "text_a"):
            n = batch.num_rows
            one, other = (_distinct_shingles(batch.column(k).to_numpy(), batch.column(f"text_{k}")) for k in "ab")
            both = np.sort(np.concatenate((one, other)), kind="stable")
            common = _sizes(both[1:][both[1:] == both[:-1]], n)
            near = 100 * common >= percent * (_sizes(both, n) - common)
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(near))

    return run


def repeated_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Every line (``doc_id``, ``line`` from 0) that repeats or nearly repeats an earlier one, with its group's first.

    Earlier means a smaller document id, then a smaller line number.  Lines without a word repeat nothing.
    """
    lines = stored(docs.select("doc_id", "text").mapInArrow(_signatures(threshold), _LINES))
    context = docs.sparkSession.sparkContext

    def seen_twice(rows: DataFrame, column: str, expected: int):
        return context.broadcast(merged_sketch(rows.select(column), _flat(column), expected, parts=iter))

    # Of the bands only those go on that a count-min sketch has seen twice: first in all parts of the
    # table, then, so that a line's own repeats don't count, in different lines.
    once = lines.where("line < 0").select("key", "bands")
    likely = seen_twice(once, "bands", BANDS * once.count())
    once = stored(once.mapInArrow(_shared_bands(likely), "key long, bands binary").dropDuplicates(["key"]))
    likely = seen_twice(once, "bands", (once.agg(F.sum(F.octet_length("bands"))).first()[0] or 0) // 8)
    banded = stored(once.mapInArrow(_shared_bands(likely, single=True), "key long, band long"))
    shared = banded.groupBy("band").agg(F.count("key").alias("n")).where("n > 1").select("band")
    short = F.col("key").bitwiseAND(1) == 1
    keys = [F.collect_list(F.when(~short, F.col("band"))).alias("keys"), F.collect_list(F.when(short, F.col("band"))).alias("short_keys")]
    keyed = stored(banded.join(shared, "band").groupBy(F.col("key").bitwiseAND(-2).alias("key")).agg(*keys))
    wanted = context.broadcast(merged_sketch(keyed.select("key"), _flat("key"), 4 * keyed.count(), (1,), iter))
    # Texts of different lines are shuffled and kept, not their shingles, which take eight times as much.
    different = docs.select("text").mapInArrow(_wanted_lines(wanted), "key long, text string").dropDuplicates(["key"]).join(keyed, "key")
    sets = different.mapInArrow(_described, "id long, text string, size int, parity array<long>, keys array<long>")
    alike = lambda pairs: pairs.mapInArrow(_alike(threshold), "a long, b long")
    # Both sets of a line stand for the line.
    line = lambda column: F.col(column).bitwiseAND(-2)
    linked = linked_sets(stored(sets.withColumn("free", F.lit(0))), threshold, "text", alike, line).withColumnRenamed("id", "key")
    # Lines that neither repeat nor are linked stay out of the joins: linked ones are counted once more.
    placed = lines.where("line >= 0").select("key", "doc_id", "line")
    counted = placed.select("key").union(linked.select("key")).union(linked.select("component"))
    placed = placed.mapInArrow(_likely_lines(seen_twice(counted, "key", placed.count())), "key long, doc_id long, line int")
    placed = stored(placed.join(linked, "key", "left").select("doc_id", "line", F.coalesce("component", "key").alias("group")))
    first = placed.groupBy("group").agg(F.min(F.struct("doc_id", "line")).alias("first"), F.count("line").alias("n")).where("n > 1")
    return placed.join(first, "group").where(F.struct("doc_id", "line") != F.col("first")).select("doc_id", "line", "first")


def _rest(text: pd.Series, gone: pd.Series) -> pd.Series:
    def rest(x: str, lines) -> str:
        out = {*lines}
        return "\n".join(part for i, part in enumerate(x.split("\n")) if i not in out)

    return pd.Series([x if x is None or g is None else rest(x, g) for x, g in zip(text, gone)], dtype=object)


def without_repeated_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The documents, with all their columns, without lines that nearly repeat an earlier one.

    Adds ``lines_removed``, in place of a column of that name.  A document whose lines all repeat is left
    with an empty text; NULL texts stay NULL.  Of repeated rows the document with the smallest id keeps its
    lines.  Texts of any length are compared line by line, whole.
    """
    gone = stored(repeated_lines(docs, threshold).groupBy("doc_id").agg(F.collect_set("line").alias("gone")))
    # Documents that lose no line stay where they are; a sketch tells nearly all of them.
    number = F.xxhash64(F.col("doc_id").cast("long"))
    losing = docs.sparkSession.sparkContext.broadcast(merged_sketch(gone.select(number.alias("key")), _flat("key"), 4 * gone.count(), (1,), iter))
    loses = F.pandas_udf(lambda ids: pd.Series(at_least(losing.value[0], ids.to_numpy().view(np.uint64))), "boolean")(number)
    left, right = docs.where(loses).alias("_docs"), gone.alias("_gone").hint("shuffle_hash")
    joined = left.join(right, F.col("_docs.doc_id") == F.col("_gone.doc_id"), "left")
    text = F.pandas_udf(_rest, "string")("_docs.text", "_gone.gone").alias("text")
    removed = F.when(F.col("_gone.gone").isNull(), 0).otherwise(F.size("_gone.gone")).alias("lines_removed")
    names = [name for name in docs.columns if name != "lines_removed"]
    changed = joined.select(*(text if name == "text" else F.col(f"_docs.`{name}`") for name in names), removed)
    return changed.union(docs.where(~loses).select(*(F.col(f"`{name}`") for name in names), F.lit(0).alias("lines_removed")))
