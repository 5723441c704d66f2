"""Finding embeddings that nearly repeat one another, by collisions on many one-dimensional projections.

Every vector is projected on a large set of directions, each the sum of two half directions.  Far out on a
direction few vectors lie, so windows are looked at where a vector lies furthest out: vectors close to it
are mostly there too, others hardly ever.  Pairs that collide on enough directions are compared exactly.
How many are enough is measured on all vectors of the table.

Large groups of near copies first become one body each: a centre with everything within half the allowed
angle, so that all its members are linked.  Bodies are compared by centre and radius; only where that
leaves a doubt are their members compared, block by block.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from miseplace.llm.links import components
from miseplace.llm.texts import stored
from miseplace.llm.whitening import finite, matrix

#: Directions on which a vector is listed, and the share of pairs at the threshold that must be found.
LISTED, RECALL = 32, 0.995
#: Distance along a direction, in standard deviations of pairs at the threshold, within which vectors collide.
WINDOW = 3.0
#: Members compared at once.
BLOCK = 256
_SLACK = 1e-9
Batches = Iterator[pa.RecordBatch]


def _units(column: pa.Array) -> np.ndarray:
    rows = matrix(column).astype(np.float64)
    return rows / np.linalg.norm(rows, axis=1)[:, None]


def _lists(values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1) * values.shape[1], pa.int32()), pa.array(values.ravel()))


def _usable(column: pa.Array) -> np.ndarray:
    """Marks the vectors that have a direction and no NULL or non-finite entries."""
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    filled = pc.fill_null(column.flatten().cast(pa.float64()), 0).to_numpy(zero_copy_only=False) != 0
    sums, ends = np.concatenate(([0], np.cumsum(filled))), np.cumsum(lengths)
    return finite(column) & (sums[ends] > sums[ends - lengths])


def _marked(batches: Iterable[pa.RecordBatch]) -> Batches:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(_usable(batch.column("embedding")))], [*batch.schema.names, "usable"])


@functools.lru_cache(maxsize=1)
def _directions(size: int, halves: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A rotation, and random half directions for each half of the rotated dimensions."""
    random = np.random.default_rng(7)
    wide = max(size, 4)
    turn = np.linalg.qr(random.normal(size=(wide, wide)))[0][:size]
    return turn, random.normal(size=(wide // 2, halves)), random.normal(size=(wide - wide // 2, halves))


def furthest(units: np.ndarray, halves: int, listed: int = LISTED) -> tuple[np.ndarray, np.ndarray]:
    """The directions on which each vector lies furthest out, and how far."""
    turn, low, high = _directions(units.shape[1], halves)
    ids, heights = [], []
    for start in range(0, len(units), step := max(1, 4_000_000 // halves)):
        turned = units[start : start + step] @ turn
        own = []
        for half, part in ((turned[:, : len(low)], low), (turned[:, len(low) :], high)):
            values = half @ part
            values = np.concatenate((values, -values), axis=1)  # each direction and its opposite
            top = np.argpartition(-values, listed - 1, axis=1)[:, :listed]
            own.append((top, np.take_along_axis(values, top, 1)))
        sums = (own[0][1][:, :, None] + own[1][1][:, None, :]).reshape(len(turned), -1)
        top = np.argpartition(-sums, listed - 1, axis=1)[:, :listed]
        first, second = np.take_along_axis(own[0][0], top // listed, 1), np.take_along_axis(own[1][0], top % listed, 1)
        ids.append(first * np.int64(2 * halves) + second)
        heights.append(np.take_along_axis(sums, top, 1))
    return np.concatenate(ids), np.concatenate(heights)


def _collisions(units: np.ndarray, places: np.ndarray, heights: np.ndarray, halves: int, threshold: float) -> np.ndarray:
    """How often each listed vector collides with one exactly at the threshold; -1 where there is none."""
    aside = np.random.default_rng(8).normal(size=units.shape)
    aside -= (aside * units).sum(axis=1)[:, None] * units
    length = np.linalg.norm(aside, axis=1)
    near = threshold * units + math.sqrt(1 - threshold**2) * aside / np.where(length > 0, length, 1)[:, None]
    others, reached = furthest(near, halves)
    counts = np.zeros(len(units), np.int64)
    for k in range(LISTED):
        close = np.abs(heights - reached[:, k, None]) <= _window(threshold)
        counts += ((places == others[:, k, None]) & close).sum(axis=1)
    return np.where(length > 0, counts, -1)


def _enough(counts: np.ndarray, vectors: np.ndarray) -> int:
    """The largest number of collisions that enough ``vectors`` reach, of which so many have each of the ``counts``."""
    order = np.argsort(counts)
    counts, vectors = counts[order], np.cumsum(vectors[order])
    return max(1, int(counts[np.searchsorted(vectors, (vectors[-1] - 1) * (1 - RECALL), "right")])) if len(counts) else 1


def needed_collisions(units: np.ndarray, halves: int, threshold: float) -> int:
    """The largest number of collisions that enough pairs exactly at the threshold reach."""
    counts = _collisions(units, *furthest(units, halves), halves, threshold)
    return _enough(*np.unique(counts[counts >= 0], return_counts=True))


def _window(threshold: float) -> float:
    return WINDOW * math.sqrt(2 - 2 * threshold)


def _listed(halves: int, threshold: float):
    def run(batches: Iterable[pa.RecordBatch]) -> Batches:
        for batch in batches:
            if batch.num_rows:
                units = _units(batch.column("embedding"))
                places, heights = furthest(units, halves)
                met = _collisions(units, places, heights, halves, threshold)
                columns = [batch.column("id"), _lists(places), _lists(heights), pa.array(met)]
                yield pa.RecordBatch.from_arrays(columns, ["id", "places", "heights", "met"])

    return run


def _part_sums(batches: Iterable[pa.RecordBatch]) -> Batches:
    """Sums of the unit vectors of each leader's followers within a batch."""
    for batch in batches:
        if batch.num_rows:
            leaders, place = np.unique(batch.column("leader").to_numpy(), return_inverse=True)
            order = np.argsort(place, kind="stable")
            sums = np.add.reduceat(_units(batch.column("embedding"))[order], np.searchsorted(place[order], np.arange(len(leaders))))
            yield pa.RecordBatch.from_arrays([pa.array(leaders), _lists(sums)], ["leader", "sums"])


def _centre(parts: pa.Table) -> pa.Table:
    total = matrix(parts.column("sums").combine_chunks()).sum(axis=0)
    length = np.linalg.norm(total)
    return pa.table({"of": parts.column("leader")[:1], "centre": _lists((total / length if length else total)[None])})


def _angles(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Angles between unit vectors, row by row."""
    return 2 * np.arcsin(np.minimum(np.linalg.norm(first - second, axis=1) / 2, 1))


def _distances(batches: Iterable[pa.RecordBatch]) -> Batches:
    for batch in batches:
        if batch.num_rows:
            angles = _angles(_units(batch.column("embedding")), matrix(batch.column("centre")))
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("leader"), pa.array(angles)], ["id", "leader", "angle"])


def _compared(threshold: float):
    """Whether all members of two bodies are linked, or some may be."""
    most = math.acos(threshold)

    def run(batches: Iterable[pa.RecordBatch]) -> Batches:
        for batch in batches:
            if not batch.num_rows:
                continue
            first, second = matrix(batch.column("centre_a")), matrix(batch.column("centre_b"))
            reach = batch.column("radius_a").to_numpy() + batch.column("radius_b").to_numpy()
            angles = _angles(first, second)
            single = reach == 0
            near = np.where(single, (first * second).sum(axis=1) >= threshold, angles + reach <= most - _SLACK)
            unsure = ~single & ~near & (angles - reach <= most + _SLACK)
            held = pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(near)], ["a", "b", "near"])
            yield held.filter(pa.array(near | unsure))

    return run


def _member_links(threshold: float):
    """Links of the members of one block with those of another, for both sides."""

    def run(batches: Iterable[pa.RecordBatch]) -> Batches:
        for batch in batches:
            for row in range(batch.num_rows):
                blocks = [batch.column(f"members_{k}")[row].values for k in "ab"]
                ids, many, units = zip(*((x.field("id").to_numpy(), x.field("n").to_numpy(), _units(x.field("embedding"))) for x in blocks))
                linked = units[0] @ units[1].T >= threshold
                found = [pa.array(np.concatenate(ids)), pa.array(np.concatenate((linked @ many[1], linked.T @ many[0])))]
                pair = [pa.array(np.full(len(found[0]), batch.column(k)[row].as_py())) for k in "ab"]
                out = pa.RecordBatch.from_arrays([*found, *pair], ["id", "links", "a", "b"])
                yield out.filter(pc.greater(out.column("links"), 0))

    return run


def _bodies(classes: DataFrame, lists: DataFrame, least: int, threshold: float) -> DataFrame:
    """The body of each vector: ``id``, ``body`` (its smallest id), ``centre``, ``angle`` from it."""
    places = lists.select("id", F.explode("places").alias("place"))
    rank = F.struct(F.xxhash64("id").alias("rank"), "id")
    leaders = places.groupBy("place").agg(F.min(rank)["id"].alias("leader"), F.count("id").alias("n")).where("n > 1")
    shared = places.join(leaders.select("place", "leader"), "place").groupBy("id", "leader").agg(F.count("place").alias("n")).where(F.col("n") >= least)
    followed = shared.groupBy("id").agg(F.max(F.struct("n", (-F.xxhash64("leader")).alias("rank"), "leader"))["leader"].alias("leader"))
    followers = stored(classes.join(followed, "id").select("id", "embedding", "leader"))
    sums = followers.select("leader", "embedding").mapInArrow(_part_sums, "leader long, sums array<double>")
    centres = stored(sums.groupBy("leader").applyInArrow(_centre, "of long, centre array<double>"))
    angles = followers.join(centres, F.col("leader") == F.col("of")).mapInArrow(_distances, "id long, leader long, angle double")
    inside = stored(angles.where(F.col("angle") <= math.acos(threshold) / 2 - _SLACK))
    bodies = inside.groupBy("leader").agg(F.min("id").alias("body"), F.max("angle").alias("radius"), F.count("id").alias("size")).where("size > 1")
    return inside.join(bodies, "leader").join(centres, F.col("leader") == F.col("of")).select("id", "body", "centre", "radius")


def near_duplicates(vectors: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Per vector (``vec_id``, ``embedding``) the others whose cosine with it reaches ``threshold``.

    ``n_links`` counts them, ``component_id`` is the smallest id reachable over links, and ``kept`` marks
    the vectors that have that id.  Vectors that are NULL or zero, hold NULL or non-finite entries or have
    another length than most link with nothing.  Repeated rows are vectors of their own, so equal ones are
    linked.  Pairs at the threshold are found with a probability of 0.995 or more, closer ones nearly always.
    """
    # Equal vectors are one class; two fingerprints of 64 bits stand for the vector.
    marks = [F.xxhash64("embedding").alias("mark"), F.xxhash64(F.lit(1), "embedding").alias("mark_too")]
    own = vectors.select("vec_id", "embedding")
    kind = own.schema["embedding"].dataType.simpleString()
    own = stored(own.mapInArrow(_marked, f"vec_id long, embedding {kind}, usable boolean").withColumns({"mark": marks[0], "mark_too": marks[1]}))
    sizes = own.where("usable").groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if sizes is None:
        return own.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    fits = F.col("usable") & (F.size("embedding") == sizes["size"])
    usable = own.where(fits)
    grouped = usable.groupBy("mark", "mark_too").agg(F.min("vec_id").alias("id"), F.count("vec_id").alias("n"), F.first("embedding").alias("embedding"))
    classes = stored(grouped)
    count = classes.count()
    # Twice as many directions as there are listings, so that vectors which aren't close seldom meet.
    halves = max(LISTED, math.ceil(math.sqrt(2 * count * LISTED) / 2))
    lists = stored(classes.select("id", "embedding").mapInArrow(_listed(halves, threshold), "id long, places array<long>, heights array<double>, met long"))
    met = lists.where("met >= 0").groupBy("met").count().toPandas()
    least = _enough(met["met"].to_numpy(), met["count"].to_numpy())
    held = _bodies(classes, lists, least, threshold)
    unit = F.transform("embedding", lambda x: x.cast("double"))
    length = F.sqrt(F.aggregate(unit, F.lit(0.0), lambda total, x: total + x * x))
    alone = F.transform(unit, lambda x: x / length)
    members = classes.join(held, "id", "left").select(
        "id", "n", "embedding", F.coalesce("body", "id").alias("body"), F.coalesce("centre", alone).alias("centre"), F.coalesce("radius", F.lit(0.0)).alias("radius")
    )
    members = stored(members)
    bodies = stored(members.groupBy("body").agg(F.sum("n").alias("n"), F.count("id").alias("size"), F.first("centre").alias("centre"), F.first("radius").alias("radius")))

    listed = lists.join(members.select("id", "body"), "id").select("body", F.explode(F.arrays_zip("places", "heights")).alias("x"))
    listed = stored(listed.groupBy(F.col("x.places").alias("place"), "body").agg(F.min("x.heights").alias("low"), F.max("x.heights").alias("high")))
    side = lambda k: listed.select("place", *(F.col(c).alias(f"{c}_{k}") for c in ("body", "low", "high")))
    window = F.lit(_window(threshold))
    close = (F.col("low_a") <= F.col("high_b") + window) & (F.col("low_b") <= F.col("high_a") + window)
    met = side("a").join(side("b"), "place").where((F.col("body_a") < F.col("body_b")) & close)
    pairs = met.groupBy(F.col("body_a").alias("a"), F.col("body_b").alias("b")).agg(F.count("place").alias("met")).where(F.col("met") >= least)
    end = lambda k: bodies.select(F.col("body").alias(k), F.col("centre").alias(f"centre_{k}"), F.col("radius").alias(f"radius_{k}"))
    found = stored(pairs.join(end("a"), "a").join(end("b"), "b").mapInArrow(_compared(threshold), "a long, b long, near boolean"))

    whole = found.where("near").select("a", "b")
    both = whole.unionByName(whole.select(F.col("b").alias("a"), F.col("a").alias("b")))
    around = both.join(bodies.select(F.col("body").alias("b"), "n"), "b").groupBy(F.col("a").alias("body")).agg(F.sum("n").alias("around"))

    doubt = found.where("NOT near").select("a", "b")
    blocks = F.pmod(F.xxhash64("id"), F.ceil(F.col("size") / BLOCK))
    wanted = doubt.select(F.explode(F.array("a", "b")).alias("body")).distinct()
    block = members.join(wanted, "body").join(bodies.select("body", "size"), "body").groupBy("body", blocks.alias("block"))
    block = stored(block.agg(F.collect_list(F.struct("id", "n", "embedding")).alias("members")))
    part = lambda k: block.select(F.col("body").alias(k), F.col("members").alias(f"members_{k}"))
    single = stored(doubt.join(part("a"), "a").join(part("b"), "b").mapInArrow(_member_links(threshold), "id long, links long, a long, b long"))

    joined = components(whole.unionByName(single.select("a", "b").distinct()))
    named = members.select("id", "body").join(bodies.select("body", F.col("n").alias("within")), "body").join(around, "body", "left")
    named = named.join(joined.withColumnRenamed("id", "body"), "body", "left").join(single.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
    links = F.col("within") - 1 + F.coalesce("around", F.lit(0)) + F.coalesce("links", F.lit(0))
    named = classes.select("id", "mark", "mark_too").join(named.select("id", links.alias("n_links"), F.coalesce("component", "body").alias("component_id")), "id")
    linked = usable.select("vec_id", "mark", "mark_too").join(named, ["mark", "mark_too"]).select("vec_id", "n_links", "component_id")
    rest = own.where(~fits).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(rest).withColumn("kept", F.col("vec_id") == F.col("component_id"))
