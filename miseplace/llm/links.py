"""Linking similar sets: candidates from shared keys, exact Jaccard verification, connected components."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from miseplace.llm.sketches import held_by
from miseplace.llm.texts import stored


#: 64-bit words of a parity signature.
PARITY_WORDS = 8
#: Pairs between components, for each row of a shared key, that are few enough to compare at once.
PAIRS_A_ROW = 4


def parity(tokens: np.ndarray) -> np.ndarray:
    """Whether an odd number of tokens falls into each of 512 classes: sets differ in at least as many tokens as in bits."""
    odd = np.bincount((tokens >> np.uint64(55)).astype(np.int64), minlength=64 * PARITY_WORDS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def parities(row: np.ndarray, tokens: np.ndarray, rows: int) -> np.ndarray:
    """Such signatures of many sets, one after the other, from the row of each distinct token; sorted by row and token."""
    word = row * PARITY_WORDS + (tokens >> np.uint64(61)).astype(np.int64)
    out = np.zeros(rows * PARITY_WORDS, np.uint64)
    if len(word):
        first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
        out[word[first]] = np.bitwise_xor.reduceat(np.uint64(1) << ((tokens >> np.uint64(55)) & np.uint64(63)), first)
    return out.view(np.int64)


def components(edges: DataFrame) -> DataFrame:
    """Distributed union-find over edges (``a``, ``b``): every linked id with its component's smallest id.

    Alternates large and small stars: each node ties its larger, then its smaller neighbours to the
    least one known, until all hang on the root.
    """
    edges = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        above = F.count_if(F.col("b") < F.col("a")).alias("above")
        nodes = stored(both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"), above, F.count("b").alias("n")))
        # All is done once every node that hangs on another one has no further neighbour.
        if not nodes.where("above > 0 AND n > 1").count():
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
        large = both.join(nodes.select("a", "least"), "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        root = large.groupBy("a").agg(F.min("b").alias("root"))
        small = large.join(root, "a").select(F.when(F.col("b") == F.col("root"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("root").alias("b"))
        edges = stored(small.where("a > b").distinct())


def _possible(size: str, free: str, other: str, other_free: str, threshold: float) -> Column:
    """Whether two sets can reach the threshold, given how many of their tokens no other set holds."""
    least = (F.col(size) + F.col(other)) * (threshold / (1 + threshold)) - 1e-6
    return (F.col(size) - F.col(free) >= least) & (F.col(other) - F.col(other_free) >= least)


def _few_differences(threshold: float) -> Column:
    """Whether the parity signatures leave room for similar sets."""
    different = sum((F.bit_count(F.col("parity_a")[i].bitwiseXOR(F.col("parity_b")[i])) for i in range(PARITY_WORDS)), F.lit(0))
    return different <= (F.col("size_a") + F.col("size_b")) * ((1 - threshold) / (1 + threshold)) + 1e-6


def _similar(threshold: float) -> Callable[[DataFrame], DataFrame]:
    """Keeps the pairs whose ``tokens_a`` and ``tokens_b`` reach the threshold."""
    common = F.size(F.array_intersect("tokens_a", "tokens_b"))
    union = F.size("tokens_a") + F.size("tokens_b") - common
    return lambda pairs: pairs.where(100 * common >= round(100 * threshold) * union).select("a", "b")


def linked_sets(
    sets: DataFrame,
    threshold: float,
    content: str = "tokens",
    alike: Callable[[DataFrame], DataFrame] | None = None,
    owner: Callable[[str], Column] = F.col,
) -> DataFrame:
    """Component of every set linked to another: ``id``, ``component``.

    ``sets`` has distinct sets by ``id``, with their distinct ``tokens``, their ``size``, the number of
    tokens known to be in no other set (``free``), their ``parity`` signature, and ``keys`` of which
    similar sets share one.  Where another column takes less room than the tokens, ``content`` names it,
    and ``alike`` keeps the similar ones of pairs ``a``, ``b`` that have it as ``<content>_a`` and ``_b``.
    Where several sets stand for one thing, ``owner`` turns a column of their ids into that of the thing,
    and the result names things instead of sets.

    Each set is first compared with one likely centre.  While many pairs that share
    a key lie in different components, and each turn at least halves them, further centres join
    components.  Then the pairs left are compared, so a large group of near copies costs a few rows a
    member, not a row a pair, and no link is lost.  Keys whose sets are all in one component are done
    with and take no part in what follows.
    """
    alike = alike or _similar(threshold)

    def described(pairs: DataFrame, *columns: str) -> DataFrame:
        # Only the sets that some pair needs are moved, and pairs that are stored are known to be few.
        pairs = stored(pairs)
        needed = sets.where(held_by(pairs.select("a").union(pairs.select("b")), F.col("id")))
        side = lambda k: needed.select(F.col("id").alias(k), *(F.col(c).alias(f"{c}_{k}") for c in columns))
        return pairs.join(side("a"), "a").join(side("b"), "b")

    def promising(pairs: DataFrame) -> DataFrame:
        return described(pairs, "size", "parity").where(_few_differences(threshold)).select("a", "b")

    def verified(pairs: DataFrame) -> DataFrame:
        return alike(described(pairs, content))

    keyed = stored(sets.select("id", "size", "free", F.explode(F.array_distinct("keys")).alias("key")))
    rank = F.struct((F.col("free") / F.col("size")).alias("share"), "id", "size", "free")
    shared = keyed.groupBy("key").agg(F.min(rank).alias("centre"), F.count("id").alias("n")).where("n > 1")
    near = keyed.join(shared, "key").where(F.col("id") != F.col("centre.id"))
    near = near.where(_possible("size", "free", "centre.size", "centre.free", threshold))
    first = near.groupBy("id").agg(F.min("centre").alias("centre")).select(F.col("id").alias("a"), F.col("centre.id").alias("b"))
    edges = verified(promising(first))
    keyed = keyed.join(shared.select("key"), "key")
    left, rows, turn = None, None, 0
    while True:
        joined = components(edges)
        placed = stored(keyed.join(joined, "id", "left").withColumn("component", F.coalesce("component", "id")))
        rows = rows or placed.count()
        held = placed.groupBy("key", "component").agg(F.count("id").cast("double").alias("n"))
        held = held.groupBy("key").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("n")).alias("joined"), F.count("component").alias("parts"))
        apart = stored(held.where("parts > 1"))
        pairs = apart.agg(F.sum(F.col("n") * F.col("n") - F.col("joined")) / 2).first()[0]
        placed = placed.join(apart.select("key"), "key")
        if not pairs or pairs <= PAIRS_A_ROW * rows or (left and pairs > left / 2):
            break
        placed = stored(placed)
        keyed = placed.drop("component")
        left, turn = pairs, turn + 1
        rank = F.struct(F.xxhash64("id", F.lit(turn)).alias("rank"), "id", "size", "free", "component")
        near = placed.join(placed.groupBy("key").agg(F.min(rank).alias("centre")), "key").where(F.col("component") != F.col("centre.component"))
        near = near.where(_possible("size", "free", "centre.size", "centre.free", threshold))
        more = verified(promising(near.select(F.col("id").alias("a"), F.col("centre.id").alias("b")).distinct()))
        edges = joined.select(F.col("id").alias("a"), F.col("component").alias("b")).unionByName(more)

    # What is left: sets sharing a key with a set of another component that they may still reach.
    edges = joined.select(F.col("id").alias("a"), F.col("component").alias("b"))
    if pairs:
        mixed = stored(placed.where(F.col("size") - F.col("free") >= threshold * F.col("size") - 1e-6))
        mixed = stored(mixed.join(sets.where(held_by(mixed.select("id"), F.col("id"))).select("id", "parity"), "id"))
        side = lambda k: mixed.select("key", *(F.col(c).alias(f"{c}_{k}") for c in ("id", "size", "free", "component", "parity")))
        cross = side("a").join(side("b"), "key").where("component_a < component_b").where(_possible("size_a", "free_a", "size_b", "free_b", threshold) & _few_differences(threshold))
        edges = edges.unionByName(verified(cross.select(F.col("id_a").alias("a"), F.col("id_b").alias("b")).distinct()))
    return components(edges.select(owner("a").alias("a"), owner("b").alias("b")))
