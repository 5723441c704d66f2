"""Finding benchmark items inside training texts.

The items form a BM25 index, cut into blocks that know the best weight of each term.  Every passage
of every text is a query.  As in block-max WAND, terms too weak to reach the threshold together
don't open a block; only blocks whose best weights can reach it are scored.  Matches must then
hold both the item's question and its answer.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from miseplace.llm.texts import blocks, mix, stored, words

#: Letters, digits and the bytes of other scripts make terms.
_PARTS = np.ones(256, bool)
_PARTS[48:58] = _PARTS[97:123] = _PARTS[128:] = False
#: Items per index, which bounds what is sent to the tasks; more items are searched in turns.
INDEX_ITEMS = 20_000
BLOCK_ITEMS = 8
LEAKS = "doc_id long, item_id long, passage int, score double, question_overlap double, answer_overlap double"


def question_and_answer(text: str) -> tuple[str, str]:
    """An item's last sentence is its answer; a single sentence is halved."""
    sentences = [s for s in re.split(r"(?<=[.?!])\s+|\n", text) if re.search(r"\w", s)]
    if len(sentences) > 1:
        return " ".join(sentences[:-1]), sentences[-1]
    parts = text.split()
    return " ".join(parts[: len(parts) // 2]), " ".join(parts[len(parts) // 2 :])


def _terms(texts: list[str]) -> list[np.ndarray]:
    found = words(pa.array(texts, pa.string()), _PARTS, lower=True)
    return np.split(found.hashes, found.first[1:-1]) if texts else []


def overlap(part: np.ndarray, passage: np.ndarray, size: int = 3) -> float:
    """Share of the part's runs of ``size`` terms that the passage holds."""
    size = max(1, min(size, len(part)))
    runs = lambda x: {x[i : i + size].tobytes() for i in range(len(x) - size + 1)}
    own = runs(part)
    return len(own & runs(passage)) / len(own) if len(part) else 1.0


@dataclass(frozen=True)
class ItemIndex:
    """BM25 weights, each item's scaled to 1 for the item itself; terms by sorted fingerprint."""

    item_ids: np.ndarray
    terms: np.ndarray
    starts: np.ndarray
    items: np.ndarray
    weights: np.ndarray
    opening: np.ndarray
    slack: np.ndarray
    block_starts: np.ndarray
    block_of: np.ndarray
    block_best: np.ndarray
    parts: list[tuple[np.ndarray, np.ndarray]]
    longest: int


@dataclass(frozen=True)
class Collection:
    """What BM25 weights take from the whole benchmark: items, their mean and greatest length, and the items that hold each term."""

    items: int
    mean: float
    longest: int
    terms: np.ndarray
    held_by: np.ndarray


def build_index(item_ids: list[int], texts: list[str], threshold: float, whole: Collection | None = None, k1: float = 1.2, b: float = 0.75) -> ItemIndex:
    """Postings, block maxima, and the terms that can open a block.

    ``whole`` describes the benchmark that the items are a part of; without it they are all of it.

    Weak terms, from the most widespread on, are set aside while no item gains more than half the
    threshold from them together.
    """
    held = [(i, t, x) for i, t, x in zip(item_ids, texts, _terms(texts)) if len(x)]
    lengths = np.array([len(x) for *_, x in held])
    flat_terms = np.concatenate([x for *_, x in held]) if held else np.zeros(0, np.uint64)
    terms, code = np.unique(flat_terms, return_inverse=True)
    pair, tf = np.unique(code * max(len(held), 1) + np.repeat(np.arange(len(held)), lengths), return_counts=True)
    term, item = np.divmod(pair, max(len(held), 1))
    if whole is None:
        whole = Collection(len(held), lengths.mean() if len(held) else 1, int(lengths.max(initial=1)), terms, np.bincount(term, minlength=len(terms)))
    df = whole.held_by[np.searchsorted(whole.terms, terms)]
    idf = np.log(1 + (whole.items - df + 0.5) / (df + 0.5))
    weight = idf[term] * tf * (k1 + 1) / (tf + k1 * (1 - b + b * lengths[item] / max(whole.mean, 1)))
    weight /= np.bincount(item, weight, len(held))[item]
    slack, opening = np.zeros(len(held)), np.ones(len(terms), bool)
    starts = np.searchsorted(term, np.arange(len(terms) + 1))
    for t in np.argsort(-df, kind="stable"):
        own = slice(starts[t], starts[t + 1])
        gained = slack[item[own]] + weight[own]
        if gained.max() > threshold / 2:
            break
        slack[item[own]], opening[t] = gained, False
    blocks_all = -(-len(held) // BLOCK_ITEMS)
    code, of = np.unique(term * max(blocks_all, 1) + item // BLOCK_ITEMS, return_inverse=True)
    best = np.zeros(len(code))
    np.maximum.at(best, of, weight)
    block_slack = np.zeros(blocks_all)
    np.maximum.at(block_slack, np.arange(len(held)) // BLOCK_ITEMS, slack)
    parts = [tuple(_terms([*question_and_answer(t)])) for _, t, _ in held]
    return ItemIndex(
        np.array([i for i, *_ in held], np.int64), terms, starts, item, weight, opening, block_slack,
        np.searchsorted(code // max(blocks_all, 1), np.arange(len(terms) + 1)), code % max(blocks_all, 1), best, parts, whole.longest,
    )


def _expand(starts: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All postings of the keys: which key each belongs to, and its place."""
    n = starts[keys + 1] - starts[keys]
    return np.repeat(np.arange(len(keys)), n), np.repeat(starts[keys] - np.cumsum(n) + n, n) + np.arange(n.sum())


def matches(index: ItemIndex, passage: np.ndarray, term: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Passage, item and score of every pair at or above the threshold, from distinct (passage, term) pairs."""
    opens = index.opening[term]
    p, t = passage[opens], term[opens]
    of, at = _expand(index.block_starts, t)
    blocks_all = len(index.slack)
    code, place = np.unique(p[of] * blocks_all + index.block_of[at], return_inverse=True)
    bound = np.bincount(place, index.block_best[at], len(code)) + index.slack[code % max(blocks_all, 1)]
    code = code[bound >= threshold - 1e-9]
    likely = np.isin(passage, code // max(blocks_all, 1))
    p, t = passage[likely], term[likely]
    of, at = _expand(index.starts, t)
    inside = np.isin(p[of] * blocks_all + index.items[at] // BLOCK_ITEMS, code)
    of, at = of[inside], at[inside]
    pair, place = np.unique(p[of] * len(index.item_ids) + index.items[at], return_inverse=True)
    score = np.bincount(place, index.weights[at], len(pair))
    good = score >= threshold - 1e-9
    return *np.divmod(pair[good], max(len(index.item_ids), 1)), score[good]


def _search(shared, threshold: float, verified: float):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index: ItemIndex = shared.value
        stride = index.longest
        for batch in blocks(batches):
            found = words(batch.column("text"), _PARTS, lower=True)
            place = np.minimum(np.searchsorted(index.terms, found.hashes), len(index.terms) - 1)
            hit = np.flatnonzero(index.terms[place] == found.hashes)
            # Passages are two strides long and overlap by one, so that some passage holds any whole item.
            chunks = np.concatenate(([0], np.cumsum(-(-found.counts // stride))))
            text = found.text[hit]
            chunk = chunks[text] + (hit - found.first[text]) // stride
            before = chunk > chunks[text]
            n = len(index.terms)
            passage, term = np.divmod(np.unique(np.append(chunk * n + place[hit], (chunk[before] - 1) * n + place[hit][before])), n)
            docs = batch.column("doc_id").to_numpy()
            rows = []
            for p, item, score in zip(*matches(index, passage, term, threshold)):
                of = int(np.searchsorted(chunks, p, "right") - 1)
                start = int(found.first[of] + (p - chunks[of]) * stride)
                held = found.hashes[start : min(start + 2 * stride, found.first[of + 1])]
                question, answer = (overlap(part, held) for part in index.parts[item])
                if min(question, answer) >= verified:
                    rows.append((docs[of], index.item_ids[item], int(p - chunks[of]), score, question, answer))
            names, kinds = zip(*(x.split() for x in LEAKS.split(", ")))
            types = {"long": pa.int64(), "int": pa.int32(), "double": pa.float64()}
            columns = zip(*rows) if rows else [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(x, types[k]) for x, k in zip(columns, kinds)], list(names))

    return run


def _item_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct terms of each item, and a row without term for its length."""
    for batch in blocks(batches):
        found = words(batch.column("text"), _PARTS, lower=True)
        once = np.unique(found.hashes ^ mix(found.text.astype(np.uint64)), return_index=True)[1]
        filled, turns = np.flatnonzero(found.counts), batch.column("turn").to_numpy()
        term = pa.concat_arrays([pa.array(found.hashes[once].view(np.int64)), pa.nulls(len(filled), pa.int64())])
        length = np.append(np.zeros(len(once), np.int64), found.counts[filled])
        yield pa.RecordBatch.from_arrays([pa.array(np.append(turns[found.text[once]], turns[filled])), term, pa.array(length)], ["turn", "term", "length"])


def _collections(items: DataFrame, turns: int) -> Iterator[Collection]:
    """The whole benchmark as the items of each turn need it: with the terms that they hold."""
    rows = stored(items.mapInArrow(_item_terms, "turn long, term long, length long"))
    n, mean, longest = rows.where("term IS NULL").agg(F.count("length"), F.avg("length"), F.max("length")).first()
    terms = rows.where("term IS NOT NULL").groupBy("term").agg(F.count("length").alias("held_by"), F.collect_set("turn").alias("turns"))
    terms = stored(terms)
    for turn in range(turns):
        own = terms.where(F.array_contains("turns", F.lit(turn).cast("long"))).select("term", "held_by").toPandas()
        keys = own["term"].to_numpy(np.int64).view(np.uint64)
        order = np.argsort(keys)
        yield Collection(n, mean or 1, longest or 1, keys[order], own["held_by"].to_numpy(np.int64)[order])


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.6, verified: float = 0.6) -> DataFrame:
    """The best matching passage for every document and benchmark item found in it.

    ``threshold`` is the least BM25 score as a share of the item's own; ``verified`` the least share
    of both its question and its answer that the passage holds, as runs of three terms.  Items and
    texts that are NULL or without terms match nothing, and an empty benchmark finds nothing.  Texts of
    any length are searched whole; repeated rows of a document count as one.
    """
    items = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select("item_id", "text")
    turns = max(1, -(-items.count() // INDEX_ITEMS))
    items = items.withColumn("turn", F.pmod(F.xxhash64("item_id"), F.lit(turns).cast("long")))
    found = None
    for turn, whole in enumerate(_collections(items, turns) if turns > 1 else [None]):
        rows = items.where(F.col("turn") == turn).orderBy("item_id").collect()
        if not rows or not any(map(len, _terms([r["text"] for r in rows]))):
            continue  # nothing to look for
        index = build_index([r["item_id"] for r in rows], [r["text"] for r in rows], threshold, whole)
        shared = docs.sparkSession.sparkContext.broadcast(index)
        part = docs.select("doc_id", "text").mapInArrow(_search(shared, threshold, verified), LEAKS)
        found = part if found is None else found.unionByName(part)
    if found is None:
        return docs.sparkSession.createDataFrame([], LEAKS)
    best = F.max_by(F.struct("passage", "score", "question_overlap", "answer_overlap"), F.struct("score", -F.col("passage"))).alias("best")
    return found.groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.*")
