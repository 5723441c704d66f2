"""Near duplicates of embeddings against comparing all pairs, on made-up vectors with odd rows."""

import numpy as np
import pytest

from miseplace.llm import neighbours

SCHEMA = "vec_id long, embedding array<float>, label int"


def brute_force(rows, threshold=0.95):
    good = {i: np.array(v, np.float32).astype(float) for i, v in rows if v and None not in v and np.isfinite(v).all() and any(v)}
    if not good:
        return {i: (0, i) for i, _ in rows}
    ids = sorted(good)
    units = np.array([good[i] / np.linalg.norm(good[i]) for i in ids])
    linked = units @ units.T >= threshold
    np.fill_diagonal(linked, False)
    root = dict.fromkeys(i for i, _ in rows)
    for start in range(len(ids)):
        if root[ids[start]] is None:
            reach = [start]
            root[ids[start]] = ids[start]
            while reach:
                for k in np.flatnonzero(linked[reach.pop()]):
                    if root[ids[k]] is None:
                        root[ids[k]] = ids[start]
                        reach.append(k)
    many = dict(zip(ids, linked.sum(axis=1).tolist()))
    return {i: (many.get(i, 0), root[i] if root[i] is not None else i) for i, _ in rows}


def sample(size=48):
    """Lone vectors, tight and wide groups of near copies, chains, exact copies and odd rows."""
    random = np.random.default_rng(3)
    noisy = lambda v, cosine: v / np.linalg.norm(v) + np.tan(np.arccos(cosine)) * random.normal(size=size) / size**0.5
    vectors = list(random.normal(size=(300, size)))
    for cosine, many in ((0.993, 400), (0.98, 60), (0.97, 30)):
        centre = random.normal(size=size)
        vectors += [noisy(centre, cosine) * random.uniform(0.5, 2) for _ in range(many)]
    link = random.normal(size=size)
    for _ in range(30):
        vectors.append(link := noisy(link, 0.97))
    vectors += [vectors[5]] * 20 + [vectors[400]] * 20
    odd = [None, [0.0] * size, [float("nan")] * size, [None] * size, [float("inf")] + [1.0] * (size - 1)]
    rows = [v if v is None or isinstance(v, list) else v.tolist() for v in [*vectors, *odd]]
    order = random.permutation(len(rows)).tolist()
    return [(3 * i + 1, v) for i, v in zip(order, rows)]


def found(spark, rows):
    frame = spark.createDataFrame([(i, v, None) for i, v in rows], SCHEMA).repartition(3)
    return {r["vec_id"]: (r["n_links"], r["component_id"]) for r in neighbours.near_duplicates(frame).collect()}


def test_finds_what_comparing_all_pairs_finds(spark):
    rows = sample()
    got, want = found(spark, rows), brute_force(rows)
    assert got.keys() == want.keys()
    assert all(got[i][0] <= want[i][0] for i in want)
    assert sum(n for n, _ in got.values()) >= 0.995 * sum(n for n, _ in want.values())
    assert np.mean([got[i][1] == want[i][1] for i in want]) >= 0.995


def test_measures_the_collisions_that_close_pairs_reach():
    units = np.random.default_rng(1).normal(size=(500, 64))
    units /= np.linalg.norm(units, axis=1)[:, None]
    assert neighbours.needed_collisions(units, 500, 0.95) >= 2


def test_counts_of_all_vectors_decide_how_many_collisions_are_enough():
    counts = np.random.default_rng(2).integers(0, 30, 5003)
    for some in (counts, counts[:1], counts[:201], counts[:0]):
        want = max(1, int(np.quantile(some, 1 - neighbours.RECALL, method="lower"))) if len(some) else 1
        assert neighbours._enough(*np.unique(some, return_counts=True)) == want


@pytest.mark.parametrize("rows", [[(1, None)], [(1, [1.0, 0.0])], [(2, [1.0, 0.0]), (1, [2.0, 0.0]), (5, [0.0, 1.0]), (7, [1.0]), (8, [])]])
def test_few_rows(spark, rows):
    want = brute_force([(i, v) for i, v in rows if v is None or len(v) == 2]) | {i: (0, i) for i, v in rows if v is not None and len(v) < 2}
    assert found(spark, rows) == want


def test_no_rows(spark):
    assert neighbours.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
