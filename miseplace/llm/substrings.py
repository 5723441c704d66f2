"""Removing word windows that an earlier document holds, with a count-min prefilter.

A first pass counts the fingerprints of all windows in sketches, merged over the partitions.  They
only overestimate, so a second pass need group exactly just the windows estimated to repeat.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from miseplace.llm.sketches import at_least, expected_words, merged_sketch
from miseplace.llm.texts import blocks, covered, mix, words

#: Windows gathered in a task before they are passed on, which bounds its memory.
_HELD = 3_000_000


def exact_windows(size: int):
    """Reads the fingerprints of all runs of ``size`` words of a block."""
    return lambda batch: words(batch.column("text")).windows(size)[1]


def _candidates(size: int, sketch):
    """Windows estimated to repeat: runs known to stand in an earlier document, and single open ones.

    Of the documents a task holds at a time, only the one with the smallest id stays open for a
    window, so that a window in very many documents reaches the grouping a few times only.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = sketch.value
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

        def passed() -> pa.RecordBatch:
            hashes, docs, at = (np.concatenate(x) for x in zip(*held))
            held.clear()
            order = np.lexsort((at, docs, hashes))
            hashes, docs, at = hashes[order], docs[order], at[order]
            first = np.flatnonzero(np.concatenate(([True], hashes[1:] != hashes[:-1])))
            least = np.repeat(docs[first], np.diff(np.append(first, len(docs))))
            known = docs > least
            later = np.lexsort((at[known], docs[known]))
            d, a = docs[known][later], at[known][later]
            begins = np.flatnonzero(np.concatenate(([True], (d[1:] != d[:-1]) | (a[1:] != a[:-1] + 1)))) if len(d) else np.zeros(0, np.int64)
            lengths = np.diff(np.append(begins, len(d)))
            # A known run needs no partner: a key of its own spreads it evenly.
            own = mix(d[begins].astype(np.uint64) * np.uint64(0x9E3779B1) + a[begins].astype(np.uint64))
            # In document order, neighbouring rows share their id and compress well.
            left = np.flatnonzero(~known)
            left = left[np.lexsort((at[left], docs[left]))]
            columns = [
                np.concatenate((hashes[left], own)).view(np.int64),
                np.concatenate((docs[left], d[begins])),
                np.concatenate((at[left], a[begins])).astype(np.int32),
                np.concatenate((np.zeros(len(left), np.int32), lengths.astype(np.int32))),
            ]
            return pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["key", "doc_id", "at", "known"])

        for batch in blocks(batches):
            found = words(batch.column("text"))
            at, hashes = found.windows(size)
            likely = at_least(bits[0], hashes)
            at, text = at[likely], found.text[at[likely]]
            held.append((hashes[likely], batch.column("doc_id").to_numpy()[text], at - found.first[text]))
            if sum(len(x[0]) for x in held) > _HELD:
                yield passed()
        if sum(len(x[0]) for x in held):
            yield passed()

    return run


def earlier_windows(docs: DataFrame, size: int = 13) -> DataFrame:
    """Per document the word runs (``spans``: first window, number of windows) that start in one with a smaller id."""
    sketch = docs.sparkSession.sparkContext.broadcast(merged_sketch(docs.select("text"), exact_windows(size), expected_words(docs)))
    found = docs.select("doc_id", "text").mapInArrow(_candidates(size, sketch), "key long, doc_id long, at int, known int")
    least = F.min(F.when(F.col("known") == 0, F.col("doc_id"))).over(Window.partitionBy("key"))
    later = found.withColumn("least", least).where("known > 0 OR doc_id > least")
    return later.groupBy("doc_id").agg(F.collect_list(F.struct("at", F.greatest("known", F.lit(1)).alias("n"))).alias("spans"))


def _cut(size: int, with_text: bool):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            found = words(batch.column("text"))
            spans, data = batch.column("spans"), found.data.tobytes()
            bounds = np.concatenate(([0], np.cumsum(np.diff(spans.offsets.to_numpy()))))
            at, n = (spans.flatten().field(k).to_numpy() for k in (0, 1))
            removed, digests, texts = [], [], []
            for k in range(batch.num_rows):
                own = slice(bounds[k], bounds[k + 1])
                starts, ends = (x[found.first[k] : found.first[k + 1]] for x in (found.starts, found.ends))
                gone = covered(len(starts), at[own], n[own] + size - 1)
                kept = b" ".join([data[a:b] for a, b in zip(starts[~gone].tolist(), ends[~gone].tolist())])
                removed.append(int(gone.sum()))
                digests.append(hashlib.sha256(kept).hexdigest())
                if with_text:
                    texts.append(kept.decode())
            columns, names = [pa.array(found.counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(digests, pa.string())], ["doc_id", "n_words", "n_removed", "kept_sha256"]
            if with_text:
                columns, names = [*columns, pa.array(texts, pa.string())], [*names, "kept_text"]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names)

    return run


def without_earlier_windows(docs: DataFrame, size: int = 13, with_text: bool = True) -> DataFrame:
    """Every document without the words that a window shared with a document of smaller id covers.

    Words are joined by one blank in ``kept_text``.  Windows are judged on the input.  NULL and
    empty texts have no words; documents with the same id count as one and remove nothing from
    each other; texts shorter than a window stay whole.
    """
    schema = "doc_id long, n_words long, n_removed long, kept_sha256 string" + ", kept_text string" * with_text
    spans = earlier_windows(docs, size).hint("shuffle_hash")
    joined = docs.select("doc_id", "text").join(spans, "doc_id", "left")
    none = F.array().cast("array<struct<at:int,n:int>>")
    return joined.select("doc_id", "text", F.coalesce("spans", none).alias("spans")).mapInArrow(_cut(size, with_text), schema)

