"""Text probabilities by a log-bilinear neural model over word classes.

Frequent words are classes of their own; the others share a class by their last letters and are told
apart by their counts.  The model is trained in NumPy by noise-contrastive estimation on the class
sequences of all training texts, counted by Spark, and its outputs are normalised over all classes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from miseplace.llm.texts import Words, blocks, mix, remainder, stored, words

#: Word classes: the end of a text, frequent words, and classes by ending.
CLASSES, ENDINGS = 128, 40
FREQUENT = CLASSES - ENDINGS - 1
#: Words whose counts are sent to every task; the counts of all others are joined.
COMMON_WORDS = 1 << 17
_END_KEY = np.uint64(0x2545F4914F6CDD1D)
_HELD = 3_000_000
_PARTIAL = "key long, times long, doc_id long, n_tokens long, n_known long, log_counts double, log_classes double"


@dataclass(frozen=True)
class LogBilinear:
    """Predicts a class from the two before it: context vectors, weighted by position, times output vectors."""

    context: np.ndarray
    weights: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def log_probabilities(self) -> np.ndarray:
        """Normalised log10 probabilities for every pair of preceding classes, by one batched matrix product."""
        mixed = self.context[:, None] * self.weights[0] + self.context[None] * self.weights[1]
        scores = mixed.reshape(-1, mixed.shape[-1]) @ self.output.T + self.bias
        scores -= scores.max(1, keepdims=True)
        scores -= np.log(np.exp(scores).sum(1, keepdims=True))
        return (scores / np.log(10)).astype(np.float32).reshape(len(self.context), len(self.context), -1)


def train(triples: np.ndarray, counts: np.ndarray, size: int = 24, steps: int = 800, batch: int = 4096, noise: int = 12, seed: int = 7) -> LogBilinear:
    """Noise-contrastive estimation on class triples (two before, then the target) with their counts.

    The classes are few, so the ``noise`` samples of each target count by their expected numbers.
    """
    rng = np.random.default_rng(seed)
    share = np.bincount(triples[:, 2], counts, CLASSES) + 0.5
    share = (share / share.sum()).astype(np.float32)
    context, output = (rng.normal(0, 0.1, (CLASSES, size)).astype(np.float32) for _ in range(2))
    parameters = [context, np.ones((2, size), np.float32), output, np.log(share)]
    if not len(triples):
        return LogBilinear(*parameters)
    _, weights, _, bias = parameters
    speed = [np.full_like(p, 1e-6) for p in parameters]
    total = np.cumsum(counts / counts.sum())
    expected = noise * share
    for step in range(steps):
        first, second, target = triples[np.minimum(np.searchsorted(total, rng.random(batch)), len(total) - 1)].T
        mixed = context[first] * weights[0] + context[second] * weights[1]
        real = 1 / (1 + np.exp(np.log(expected) - bias - mixed @ output.T))
        error = -expected * real
        error[np.arange(batch), target] += 1 - real[np.arange(batch), target]
        error /= batch
        pull = error @ output
        of_context = np.zeros_like(context)
        np.add.at(of_context, first, pull * weights[0])
        np.add.at(of_context, second, pull * weights[1])
        of_weights = np.stack([(pull * context[c]).sum(0) for c in (first, second)])
        rate = 0.1 * (1 - step / steps)
        for p, s, g in zip(parameters, speed, (of_context, of_weights, error.T @ mixed, error.sum(0))):
            s += g * g
            p += rate * g / np.sqrt(s)
    return LogBilinear(*parameters)


def _tokens(batch: pa.RecordBatch) -> tuple[Words, np.ndarray]:
    """Lower-cased words, and the ending class of each."""
    found = words(batch.column("text"), lower=True)
    last = found.data[found.ends - 1].astype(np.int64)
    before = np.where(found.ends - found.starts > 1, found.data[np.maximum(found.ends - 2, 0)], 0)
    return found, (1 + FREQUENT + (last * 31 + before * 7) % ENDINGS).astype(np.int16)


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of the words that a task holds at a time."""
    held: list[tuple[np.ndarray, np.ndarray]] = []

    def passed() -> pa.RecordBatch:
        keys, endings = (np.concatenate(x) for x in zip(*held))
        held.clear()
        keys, first, counts = np.unique(keys, return_index=True, return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(endings[first]), pa.array(counts)], ["key", "ending", "count"])

    for batch in blocks(batches):
        found, endings = _tokens(batch)
        held.append((np.append(found.hashes, np.full(batch.num_rows, _END_KEY)), np.append(endings, np.zeros(batch.num_rows, np.int16))))
        if sum(len(x[0]) for x in held) > _HELD:
            yield passed()
    if held:
        yield passed()


@dataclass(frozen=True)
class Vocabulary:
    """Counts of the commonest words by sorted fingerprint, and the classes of the frequent ones."""

    keys: np.ndarray
    counts: np.ndarray
    classes: np.ndarray

    def classify(self, found: Words, endings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Class of each word, and its place in the vocabulary or -1."""
        place = np.minimum(np.searchsorted(self.keys, found.hashes), len(self.keys) - 1)
        place = np.where(self.keys[place] == found.hashes, place, -1)
        own = self.classes[place]
        return np.where((place >= 0) & (own > 0), own, endings).astype(np.int64), place


def _sequence(found: Words, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Classes of all texts in a row with an end after each, two ends first, and the place of each text's end."""
    ends = found.first[1:] + np.arange(len(found.counts))
    line = np.zeros(len(classes) + len(ends), np.int64)
    line[np.arange(len(classes)) + found.text] = classes
    return np.concatenate(([0, 0], line)), ends


def _contexts(line: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Two classes before each token, never from another text, and its own."""
    first, second = line[:-2].copy(), line[1:-1]
    after = ends[:-1] + 1
    first[after] = 0
    return first, second, line[2:]


def _triples(vocabulary):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            found, endings = _tokens(batch)
            first, second, target = _contexts(*_sequence(found, vocabulary.value.classify(found, endings)[0]))
            codes, counts = np.unique((first * CLASSES + second) * CLASSES + target, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(codes), pa.array(counts)], ["code", "count"])

    return run


def _score(vocabulary, model, class_logs: np.ndarray):
    """Partial sums of each text, and a row for each of its words whose count must be looked up."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, table = vocabulary.value, model.value
        logs = np.log10(known.counts + 0.5)
        end_log = logs[np.searchsorted(known.keys, _END_KEY)]
        for batch in blocks(batches):
            found, endings = _tokens(batch)
            classes, place = known.classify(found, endings)
            n, docs = batch.num_rows, batch.column("doc_id").to_numpy()
            line, ends = _sequence(found, classes)
            first, second, target = _contexts(line, ends)
            of = np.repeat(np.arange(n), found.counts + 1)
            likely = np.bincount(of, table[first, second, target], n)
            shared = classes > FREQUENT
            # Words of a shared class: their count follows here or from the join, over the class total.
            likely += np.bincount(found.text[shared], (np.where(place >= 0, logs[place], 0) - class_logs[classes])[shared], n)
            held = place >= 0
            log_counts = np.bincount(found.text[held], logs[place[held]], n) + end_log
            keys, at, times = np.unique(found.hashes[~held] ^ mix(found.text[~held].astype(np.uint64)), return_index=True, return_counts=True)
            rare = np.flatnonzero(~held)[at]
            k, zero = len(rare), np.zeros(len(rare))
            own = mix(docs.astype(np.uint64) + np.uint64(1)).view(np.int64)
            columns = [
                np.append(own, found.hashes[rare].view(np.int64)),
                np.append(np.zeros(n, np.int64), times),
                np.append(docs, docs[found.text[rare]]),
                np.append(found.counts + 1, np.zeros(k, np.int64)),
                np.append(np.bincount(found.text[held], minlength=n) + 1, np.zeros(k, np.int64)),
                np.append(log_counts, zero),
                np.append(likely, zero),
            ]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], [x.split()[0] for x in _PARTIAL.split(", ")])

    return run


def text_scores(docs: DataFrame, training: Column) -> DataFrame:
    """Log10 probability of every text under the model and under word counts alone, both learnt where ``training`` holds.

    Tokens are lower-cased (A-Z) words and one end per text; NULL and empty texts are the end alone.
    ``train_tokens`` is the number of training tokens, ``n_known`` that of tokens seen in training.
    """
    spark = docs.sparkSession
    counted = docs.where(training).select("text").mapInArrow(_count, "key long, ending short, count long")
    counts = stored(counted.groupBy("key").agg(F.first("ending").alias("ending"), F.sum("count").alias("count")))
    tokens, distinct = (x or 0 for x in counts.agg(F.sum("count"), F.count("key")).first())
    # All words from some count on, so that they are at most COMMON_WORDS.
    sizes = sorted(counts.groupBy("count").agg(F.count("key").alias("words")).collect(), key=lambda r: -r["count"])
    held = np.cumsum([r["words"] for r in sizes]) <= COMMON_WORDS
    least = min((r["count"] for r, fits in zip(sizes, held) if fits), default=0) if len(sizes) else 0
    # Arrow brings the rows as columns: as single rows they would take many times the driver's memory.
    common = counts.where(F.col("count") >= least).toArrow().to_pandas().sort_values(["count", "key"], ascending=[False, True], ignore_index=True)
    end = np.int64(_END_KEY.view(np.int64))
    if not (common["key"] == end).any():
        common.loc[len(common)] = [end, 0, 0]
    frequent = common[common["key"] != end]["key"].to_numpy()[:FREQUENT]
    keys = common["key"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(keys)
    classes = np.zeros(len(keys), np.int16)
    classes[np.searchsorted(keys[order], frequent.view(np.uint64))] = np.arange(1, len(frequent) + 1)
    vocabulary = spark.sparkContext.broadcast(Vocabulary(keys[order], common["count"].to_numpy(np.int64)[order], classes))

    totals = counts.where(~F.col("key").isin([*map(int, frequent), int(end)])).groupBy("ending").agg(F.sum("count"), F.count("key")).collect()
    class_logs = np.log10(np.full(CLASSES, 0.5))
    for ending, n, v in totals:
        class_logs[ending] = np.log10(n + 0.5 * (v + 1))

    found = docs.where(training).select("text").mapInArrow(_triples(vocabulary), "code long, count long").groupBy("code").agg(F.sum("count").alias("count")).toArrow().to_pandas().sort_values("code")
    codes = found["code"].to_numpy(np.int64)
    triples = np.column_stack((codes // CLASSES**2, codes // CLASSES % CLASSES, codes % CLASSES)).astype(np.uint8)
    model = spark.sparkContext.broadcast(train(triples, found["count"].to_numpy(float)).log_probabilities())

    partial = docs.select("doc_id", "text").mapInArrow(_score(vocabulary, model, class_logs), _PARTIAL)
    joined = partial.join(counts.select("key", "count"), "key", "left")
    rare = F.col("times") * F.log10(F.coalesce("count", F.lit(0)) + 0.5)
    sums = joined.groupBy("doc_id").agg(
        F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.col("n_known") + F.when(F.col("count").isNotNull(), F.col("times")).otherwise(0)).alias("n_known"),
        F.sum(F.col("log_counts") + rare).alias("log_counts"),
        F.sum(F.col("log_classes") + rare).alias("score"),
    )
    base = F.col("log_counts") - F.col("n_tokens") * F.log10(F.lit(tokens + 0.5 * (distinct + 1)))
    return sums.select("doc_id", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), base.alias("base_score"), "score")


def held_out_scores(docs: DataFrame) -> DataFrame:
    """Scores of all texts by a model that never saw the fifth marked ``held_out``."""
    part = remainder("doc_id", 5)
    scores = text_scores(docs, part != 1)
    return scores.select("doc_id", (part == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
