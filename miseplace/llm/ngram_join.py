"""Joining documents whose word n-grams overlap, by token-combination prefixes.

Tokens (fingerprints of n-grams) are ordered by how common a count-min sketch estimates them:
single ones first, then rare ones, then frequent ones.  Similar sets share a token near the start of
this order.  Rare tokens are indexed alone.  Frequent ones fall into classes; the prefix is extended
by one token a class, and then similar sets share a pair of tokens within some class.

A sketch that holds too many n-grams takes single ones for repeated.  Texts of a large table are therefore
sieved first, by a part of the n-grams at a time: those with many single ones resemble no other.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from miseplace.llm import sketches
from miseplace.llm.links import linked_sets, parity
from miseplace.llm.sketches import at_least, expected_words, held_by, merged_sketch
from miseplace.llm.texts import Words, blocks, mix, stored, words

#: Estimated count from which a token is frequent.
FREQUENT = 128
_HELD = 2_000_000
_SETS = "doc_id long, n_shingles long, whole long, free int, tokens array<long>, parity array<long>, keys array<long>"


def _shingles(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Text and fingerprint of every n-gram; a shorter text is one n-gram as a whole."""
    at, hashes = found.windows(size)
    text = found.text[at]
    for n in range(1, size):
        short = found.counts == n
        if short.any():
            at, more = found.windows(n)
            whole = short[found.text[at]]
            text, hashes = np.append(text, found.text[at[whole]]), np.append(hashes, more[whole])
    return text, hashes


def _read(size: int, part: int = 0, parts: int = 1):
    def read(batch: pa.RecordBatch) -> np.ndarray:
        hashes = _shingles(words(batch.column("text"), lower=True), size)[1]
        return hashes[_within(hashes, part, parts)]

    return read


def _within(hashes: np.ndarray, part: int, parts: int) -> np.ndarray:
    return mix(hashes) % np.uint64(parts) == part if parts > 1 else np.ones(len(hashes), bool)


def _prefix(n, threshold: float):
    """So many tokens of a set of ``n``, whichever they are, include one of every similar set."""
    return n - np.ceil(threshold * n - 1e-9).astype(np.int64) + 1


def _single(size: int, threshold: float, sketch, part: int, parts: int):
    """A row per text: how many n-grams of the part no other text holds, and how many rule out a similar text."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            text, hashes = _shingles(words(batch.column("text"), lower=True), size)
            own = _within(hashes, part, parts)
            single = text[own][~at_least(sketch.value[0], hashes[own])]
            # N-grams that a text repeats count again here, which only asks for more single ones.
            enough = _prefix(np.bincount(text, minlength=batch.num_rows), threshold)
            columns = [pa.array(np.bincount(single, minlength=batch.num_rows)), pa.array(enough)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *columns], ["id", "single", "enough"])

    return run


def _sieved(docs: DataFrame, size: int, threshold: float) -> tuple[Column, int]:
    """Whether a text may resemble another one, and about how many words such texts have."""
    texts = docs.select("text", F.xxhash64("text").alias("id"))
    left, expected, counted = F.lit(True), expected_words(docs), None
    most = 1 << sketches.MOST_BITS
    parts = -(-expected // (4 * most))
    for part in range(parts):
        if expected <= most:
            break
        rest = texts.where(left)
        sketch = docs.sparkSession.sparkContext.broadcast(merged_sketch(rest.select("text"), _read(size, part, parts), expected, single_row=True))
        found = rest.mapInArrow(_single(size, threshold, sketch, part, parts), "id long, single long, enough long")
        found = found if counted is None else found.union(counted)
        # Equal texts have no single n-grams, so nothing is added up twice.
        found = found.groupBy("id").agg(F.sum("single").alias("single"), F.max("enough").alias("enough"))
        counted = stored(found.where("single < enough"))
        left = held_by(counted.select("id"), F.xxhash64("text"))
        expected = expected_words(docs.where(left))
    return left, expected


def prefix_keys(tokens: np.ndarray, frequent: np.ndarray, free: int, threshold: float) -> np.ndarray:
    """Index keys of one set, its tokens in the global order: ``free`` single ones, rare ones, frequent ones.

    Sets are similar only if their sizes are, so classes are numbered by the size's power of two;
    a set also takes part in the class numbering of the next smaller sizes that it may match.
    """
    n = len(tokens)
    prefix = int(_prefix(np.int64(n), threshold))
    least = n - prefix + 1
    if free >= prefix:
        return np.zeros(0, np.uint64)
    keys = [tokens[free:prefix][~frequent[free:prefix]]]
    if frequent[prefix - 1]:
        level = n.bit_length()
        for k in {level, least.bit_length()}:
            classes = max(1, (1 << k) // 40)
            common = tokens[: prefix + classes][frequent[: prefix + classes]]
            kind = (common >> np.uint64(20)) % np.uint64(classes)
            order = np.argsort(kind, kind="stable")
            common, kind = common[order], kind[order]
            for step in range(1, len(common)):
                same = kind[step:] == kind[:-step]
                if not same.any():
                    break
                pair = mix(common[:-step][same] * np.uint64(3) + common[step:][same] + np.uint64(k))
                keys.append(pair)
    return np.concatenate(keys)


def _sets(size: int, threshold: float, sketch):
    """A row per document; of equal sets held together, only one that is ``left`` by the sieve carries tokens and keys."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        single, common = sketch.value
        seen: set[int] = set()
        for batch in blocks(batches):
            n = batch.num_rows
            text, hashes = _shingles(words(batch.column("text"), lower=True), size)
            level = batch.column("left").to_numpy(zero_copy_only=False)[text].astype(np.int8)
            level[level > 0] = at_least(single, hashes[level > 0])
            level[level > 0] += at_least(common, hashes[level > 0])
            order = np.lexsort((hashes, level, text))
            text, hashes, level = text[order], hashes[order], level[order]
            new = np.concatenate(([True], (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1]))) if len(text) else np.zeros(0, bool)
            text, hashes, level = text[new], hashes[new], level[new]
            bounds = np.searchsorted(text, np.arange(n + 1))
            sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(hashes), dtype=np.uint64)))
            whole = mix(sums[bounds[1:]] - sums[bounds[:-1]])
            alone = np.concatenate(([0], np.cumsum(level == 0)))
            free = alone[bounds[1:]] - alone[bounds[:-1]]
            tokens, marks, keys = [], [], []
            if len(seen) > _HELD:
                seen.clear()
            for k in range(n):
                own = slice(bounds[k], bounds[k + 1])
                found = None
                if bounds[k] < bounds[k + 1] and int(whole[k]) not in seen:
                    found = prefix_keys(hashes[own], level[own] == 2, int(free[k]), threshold)
                    if len(found):
                        seen.add(int(whole[k]))
                held = found is not None and len(found) > 0
                tokens.append(hashes[own].view(np.int64) if held else None)
                marks.append(parity(hashes[own]) if held else None)
                keys.append(found.view(np.int64) if held else None)
            kind = pa.list_(pa.int64())
            columns = [pa.array(np.diff(bounds)), pa.array(whole.view(np.int64)), pa.array(free, pa.int32()), pa.array(tokens, kind), pa.array(marks, kind), pa.array(keys, kind)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], [x.split()[0] for x in _SETS.split(", ")])

    return run


def ngram_components(docs: DataFrame, size: int = 4, threshold: float = 0.85) -> DataFrame:
    """Per document ``n_shingles`` and ``component_id``, the smallest id it is linked to over any number of links.

    Documents link when the Jaccard similarity of their sets of lower-cased (A-Z) ``size``-word
    n-grams reaches ``threshold`` (in whole percent).  NULL texts and texts without words have no
    n-grams and link with nothing; equal sets always link.
    """
    left, expected = _sieved(docs, size, threshold)
    sketch = docs.sparkSession.sparkContext.broadcast(merged_sketch(docs.where(left).select("text"), _read(size), expected, (2, FREQUENT)))
    found = stored(docs.select("doc_id", "text", left.alias("left")).mapInArrow(_sets(size, threshold, sketch), _SETS))
    filled = found.where("n_shingles > 0")
    classes = stored(filled.groupBy("whole").agg(F.min("doc_id").alias("id")))
    # Tasks may each have kept a copy of a set: the first one stands for all.
    kept = filled.where("keys IS NOT NULL").groupBy("whole").agg(F.min("doc_id").alias("doc_id"))
    sets = filled.where("keys IS NOT NULL").join(kept, ["whole", "doc_id"], "left_semi").dropDuplicates(["whole"]).join(classes, "whole").select("id", F.col("n_shingles").cast("int").alias("size"), "free", "tokens", "parity", "keys")
    linked = linked_sets(stored(sets), threshold)
    named = classes.join(linked, "id", "left").select("whole", F.coalesce("component", "id").alias("component_id"))
    joined = found.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("whole")).alias("whole")).join(named, "whole", "left")
    return joined.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
