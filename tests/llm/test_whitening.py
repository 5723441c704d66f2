"""Whitening against a full eigenvalue decomposition, on made-up vectors with odd rows."""

import numpy as np
import pytest

from miseplace.llm.whitening import whitened

SCHEMA = "vec_id long, embedding array<float>, label int"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, None) for i, v in enumerate(vectors)], SCHEMA).repartition(3)


def check(spark, vectors, wanted=32):
    rows = {i: v for i, v in enumerate(vectors) if v is not None and all(x is not None and np.isfinite(x) for x in v)}
    x = np.floor(64 * np.array([*rows.values()], np.float32).astype(float)) + 1_000_000
    n = len(x)
    centred = x - x.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    values, directions = values[::-1], directions[:, ::-1]
    count = min(wanted, int((values > 1e-12 * values[0]).sum()))
    got = {}
    for r in whitened(table(spark, vectors), wanted).collect():
        got[r["vec_id"], r["component"]] = r
    assert set(got) == {(i, k) for i in rows for k in range(1, count + 1)}
    exact = {i: sum((n * int(a) - int(s)) ** 2 for a, s in zip(row, x.sum(axis=0))) for i, row in zip(rows, x)}
    whole = np.array([[got[i, k]["whitened"] for k in range(1, count + 1)] for i in rows])
    for i in rows:
        assert got[i, 1]["deviation"] == exact[i] and got[i, 1]["n"] == n
    assert [got[min(rows), k]["explained"] for k in range(1, count + 1)] == pytest.approx(values[:count] / values.sum(), rel=1e-9)
    assert np.abs(whole.T @ whole / n - np.eye(count)).max() < 1e-9 and got[min(rows), 1]["identity_error"] < 1e-9
    return whole, centred @ directions[:, :count] / values[:count] ** 0.5


def test_equals_eigenvectors(spark):
    random = np.random.default_rng(1)
    vectors = [v.tolist() for v in random.normal(size=(400, 40)) * np.linspace(3, 1, 40)]
    vectors += [vectors[0], vectors[0], None, [None] + [1.0] * 39, [float("nan")] * 40, [float("inf")] * 40]
    whole, want = check(spark, vectors)
    assert np.abs(np.abs(whole) - np.abs(want)).max() < 1e-8


def test_stops_early_when_the_leading_components_are_found(spark):
    random = np.random.default_rng(2)
    vectors = [v.tolist() for v in random.normal(size=(300, 120)) * 100 * 0.7 ** np.arange(120)]
    whole, want = check(spark, vectors, 4)
    assert np.abs(np.abs(whole) - np.abs(want)).max() < 1e-8


def test_fewer_dimensions_and_equal_variances(spark):
    corners = [[4.0 * (i == k) * s for k in range(5)] + [0.0, 1.0] for i in range(5) for s in (1, -1)]
    check(spark, corners)


def test_nothing_to_whiten(spark):
    for vectors in ([], [None], [[1.0, 2.0]], [[1.0, 2.0]] * 3, [[]]):
        frame = table(spark, vectors) if vectors else spark.createDataFrame([], SCHEMA)
        assert whitened(frame).count() == 0
