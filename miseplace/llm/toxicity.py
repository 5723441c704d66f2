"""Toxic passages as maximal scoring segments of token log-odds.

Tokens get the log-odds of standing in a toxic text, shrunk by a Dirichlet prior at the background
rate.  One linear scan per text finds every maximal scoring segment; the chance of a segment that
good in a harmless text of the same length follows an extreme-value law, which gives the score.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from miseplace.llm.texts import blocks, mix, remainder, stored, words

#: Everything but ASCII letters and the bytes of other scripts parts tokens.
_PARTS = np.ones(256, bool)
_PARTS[97:123] = _PARTS[128:] = False
#: Beyond this, a smaller chance tells nothing more.
MOST_SURPRISE = 30.0
SCORED = "doc_id long, score double, n_tokens long, segments array<struct<first:int,last:int,score:double>>"


@dataclass(frozen=True)
class ToxicityModel:
    """Log-odds of the marked tokens, by sorted fingerprint; other tokens lower a segment by ``drift``."""

    keys: np.ndarray
    odds: np.ndarray
    drift: float
    rate: float
    density: float
    offset: float = -2.2
    slope: float = 1.0

    def surprise(self, score: float, n_tokens: int) -> float:
        """Minus the log of the chance that a harmless text of this length has a segment scoring as much."""
        expected = self.density * max(n_tokens, 1) * math.exp(-self.rate * score) if score > 0 else math.inf
        return min(-math.log(-math.expm1(-expected)), MOST_SURPRISE) if expected > 0 else MOST_SURPRISE

    def probability(self, score: float, n_tokens: int) -> float:
        """Probability that a text of this length whose best segment scores as much is toxic."""
        return 1 / (1 + math.exp(-self.offset - self.slope * self.surprise(score, n_tokens)))


def logistic_fit(x: np.ndarray, toxic: np.ndarray, harmless: np.ndarray) -> tuple[float, float]:
    """Offset and slope (never negative) of the toxic share by ``x``, from counts of both kinds at each value.

    Counts are smoothed by one text of either kind, so that texts that part cleanly still give finite values.
    """
    n1, n0 = toxic.sum(), harmless.sum()
    target = toxic * (n1 + 1) / (n1 + 2) + harmless / (n0 + 2)
    weight, w = toxic + harmless, np.array([math.log((n1 + 1) / (n0 + 1)), 0.0])
    design = np.stack((np.ones(len(x)), x), 1)
    loss = lambda v: float((weight * np.logaddexp(0, design @ v) - target * (design @ v)).sum())
    for _ in range(100):
        p = 1 / (1 + np.exp(-design @ w))
        slopes = design.T @ (weight * p - target)
        step = np.linalg.solve(design.T @ (design * (weight * p * (1 - p))[:, None]) + 1e-6 * np.eye(2), slopes)
        while loss(w - step) > loss(w) and np.abs(step).max() > 1e-9:
            step = step / 2
        w = w - step
        if np.abs(step).max() < 1e-6:
            break
    return float(w[0]), max(float(w[1]), 0.0)


def maximal_segments(at: list[int], gains: list[float], drift: float) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (first, last, score), given the positive tokens; every other costs ``drift``.

    Linear-time scan: each positive token opens a candidate, which absorbs earlier candidates as
    long as the join scores more than either part.  Each knows the place of the nearest earlier one
    that starts lower, so the search for it passes over a candidate once.
    """
    found: list[tuple[int, int, float, float, int]] = []
    total, last = 0.0, -1
    for i, gain in zip(at, gains):
        total -= drift * (i - last - 1)
        first, low, high = i, total, total + gain
        total, last = high, i
        k = len(found) - 1
        while True:
            while k >= 0 and found[k][2] >= low:
                k = found[k][4]
            if k < 0 or found[k][3] >= high:
                break
            joined = k
            first, _, low, _, k = found[joined]
            del found[joined:]
        found.append((first, i, low, high, k))
    return [(a, b, high - low) for a, b, low, high, _ in found]


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in blocks(batches):
        found = words(batch.column("text"), _PARTS, lower=True)
        toxic = batch.column("toxic").to_numpy(zero_copy_only=False)
        once = np.unique(found.hashes ^ mix(found.text.astype(np.uint64)), return_index=True)[1]
        keys, of = np.unique(found.hashes[once], return_inverse=True)
        harmful = np.bincount(of, toxic[found.text[once]], len(keys)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(harmful), pa.array(np.bincount(of, minlength=len(keys)) - harmful)], ["key", "harmful", "harmless"])


def _score(model: ToxicityModel):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            found = words(batch.column("text"), _PARTS, lower=True)
            place = np.minimum(np.searchsorted(model.keys, found.hashes), len(model.keys) - 1) if len(model.keys) else np.zeros(0, np.int64)
            marked = np.flatnonzero(model.keys[place] == found.hashes) if len(place) else place
            gains, bounds = model.odds[place[marked]], np.searchsorted(marked, found.first)
            scores, segments = [], []
            for k, n in enumerate(found.counts.tolist()):
                own = slice(bounds[k], bounds[k + 1])
                ranked = maximal_segments((marked[own] - found.first[k]).tolist(), gains[own].tolist(), model.drift)
                scores.append(model.probability(max((s for *_, s in ranked), default=0.0), n))
                segments.append([{"first": a, "last": b, "score": s} for a, b, s in ranked if model.probability(s, n) >= 0.5])
            of = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32()), ("score", pa.float64())]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64()), pa.array(found.counts, pa.int64()), pa.array(segments, of)], ["doc_id", "score", "n_tokens", "segments"])

    return run


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, sample_rows: int = 50_000, vocabulary: int = 20_000, prior: float = 5.0, drift: float = 0.1
) -> ToxicityModel:
    """Learn token log-odds from at most ``sample_rows`` labelled documents, chosen by a hash of their id.

    ``prior`` is the weight, in documents, of the background rate in each token's odds; the
    ``vocabulary`` tokens with the clearest excess are kept.  Without labels of both kinds the
    model marks nothing and every text scores the same.
    """
    chosen = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", F.col("toxic").cast("long").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    counts = stored(sample.mapInArrow(_count, "key long, harmful long, harmless long").groupBy("key").agg(F.sum("harmful").alias("harmful"), F.sum("harmless").alias("harmless")))
    harm, rest = (x or 0 for x in counts.agg(F.sum("harmful"), F.sum("harmless")).first())
    none = ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), drift, 1.0, 1.0)
    if not harm or not rest:
        return none
    share = harm / (harm + rest)  # of tokens, so that long texts don't tilt the odds
    harmful, harmless = F.col("harmful") + prior * share, F.col("harmless") + prior * (1 - share)
    odds = F.log(harmful / harmless) - math.log(share / (1 - share))
    clear = odds / F.sqrt(1 / harmful + 1 / harmless)
    table = counts.select("key", odds.alias("odds"), clear.alias("clear")).where("odds > 1.5 AND clear > 3").orderBy(F.desc("clear"), "key").limit(vocabulary).toPandas()
    keys = table["key"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(keys)
    model = replace(none, keys=keys[order], odds=table["odds"].to_numpy(float)[order])
    return _weigh(_calibrate(model, sample.where("toxic = 0")), sample)


def _calibrate(model: ToxicityModel, harmless: DataFrame, bins: float = 0.25) -> ToxicityModel:
    """Fit how fast chance segments thin out with their score, from harmless training texts."""
    open_model = replace(model, density=0.0, offset=0.0)  # reports every segment
    scored = harmless.select("doc_id", "text").mapInArrow(_score(open_model), SCORED)
    tokens = scored.agg(F.sum("n_tokens")).first()[0] or 0
    segments = scored.select(F.explode("segments.score").alias("score")).groupBy(F.floor(F.col("score") / bins).alias("bin")).count().toPandas()
    scores, counts = (segments["bin"] + 0.5) * bins, segments["count"]
    least = float(scores.min()) if len(scores) else float(model.odds.min(initial=1.0))
    # Beyond the least score the excess is exponential: its rate is the inverse mean, kept within what log-odds allow.
    rate = float(np.clip((counts.sum() + 1) / (((scores - least) * counts).sum() + 1), 0.5, 1.5))
    return replace(model, rate=rate, density=float(counts.sum() + 1) / max(tokens, 1) * math.exp(rate * least))


def _weigh(model: ToxicityModel, sample: DataFrame, bins: float = 0.25) -> ToxicityModel:
    """Fit how the share of toxic texts grows with the surprise of their best segment."""
    plain = replace(model, offset=0.0, slope=1.0)
    scored = sample.select("doc_id", "text").mapInArrow(_score(plain), SCORED).join(sample.select("doc_id", "toxic"), "doc_id")
    surprise = F.least(F.log(F.col("score") / (1 - F.col("score"))), F.lit(MOST_SURPRISE))
    counts = scored.groupBy(F.round(surprise / bins).alias("bin")).agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("harmless")).toPandas()
    offset, slope = logistic_fit(*(counts[c].to_numpy(float) * k for c, k in (("bin", bins), ("toxic", 1), ("harmless", 1))))
    return replace(model, offset=offset, slope=slope)


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``score`` from 0 to 1, ``n_tokens`` and the significant ``segments`` (token positions) of every text.

    NULL and empty texts have no segment and score the least.  Repeated rows are scored each.
    """
    return docs.select("doc_id", "text").mapInArrow(_score(model), SCORED)


def without_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """The documents, with all their columns, that score below the threshold."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            (scored,) = _score(model)([batch])
            yield batch.filter(pc.less(scored.column("score"), threshold))

    return docs.mapInArrow(run, docs.schema)


def held_out_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Toxicity of every document by a model that never saw the third of the labels marked ``held_out``."""
    model = fit_toxicity(docs, labels.where(remainder("doc_id", 3) != 1))
    scored = toxicity_scores(docs, model)
    return scored.select(
        "doc_id", (remainder("doc_id", 3) == 1).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"), "n_tokens", "segments"
    )
