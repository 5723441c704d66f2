"""Whitening embeddings: principal components by Golub-Kahan-Lanczos bidiagonalisation.

With X the centred rows, products Xv and X'u alternate, a pass over the table for each pair of them.  Every new vector is
made orthogonal to all earlier ones.  Left vectors are as long as the table, so each is held as the
combination of dimensions that X maps to it.  The singular values of the small bidiagonal matrix are the
components' deviations, and its right singular vectors lead to the components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from miseplace.llm.texts import stored

#: Entries become whole steps of 1 / SCALE; more than LARGEST steps count as that many.
SCALE, LARGEST = 64, 1 << 40
#: Components below this share of the largest deviation are rounding errors; others are found to FINE of it.
NOTHING, FINE = 1e-9, 1e-13
#: Share of a vector's square that must be left when earlier vectors are taken away.
CANCELLED = 1e-6
#: Partial sums of more tasks than this are added up before they reach the driver.
PARTS = 500
#: Steps between two looks at whether the wanted components are found.
LOOK = 16
_WHITENED = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
Batches = Iterator[pa.RecordBatch]


@dataclass
class Components:
    """Unit directions as columns, the deviation along each, and the share of the variance it explains."""

    directions: np.ndarray
    deviations: np.ndarray
    explained: np.ndarray


def finite(column: pa.Array) -> np.ndarray:
    """Marks the vectors that are not NULL and hold only finite numbers."""
    sizes = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    bad = ~np.isfinite(column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False))
    sums = np.concatenate(([0], np.cumsum(bad)))
    ends = np.cumsum(sizes)
    return column.is_valid().to_numpy(zero_copy_only=False) & (sums[ends] == sums[ends - sizes])


def matrix(column: pa.Array) -> np.ndarray:
    """Vectors of one size as rows."""
    return column.flatten().to_numpy().reshape(len(column), -1)


def _lists(rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * rows.shape[1], pa.int32()), pa.array(rows.ravel()))


def _steps(batches: Iterable[pa.RecordBatch]) -> Batches:
    for batch in batches:
        batch = batch.filter(pa.array(finite(batch.column(1))))
        values = batch.column(1).flatten().cast(pa.float64()).to_numpy()
        steps = np.clip(np.floor(SCALE * values), -LARGEST, LARGEST).astype(np.int64)
        cuts = np.concatenate(([0], np.cumsum(pc.list_value_length(batch.column(1)).to_numpy())))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(steps))], ["vec_id", "steps"])


def _totals(batches: Iterable[pa.RecordBatch]) -> Batches:
    for batch in batches:
        if batch.num_rows:
            sums = matrix(batch.column("steps")).sum(axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sums)), pa.int32()), pa.array(sums)], ["at", "value"])


def _centred(n: int, totals: np.ndarray):
    """Rows less their mean, and the exact sum of (n * value - total) squared, NULL where it is no long."""

    def run(batches: Iterable[pa.RecordBatch]) -> Batches:
        for batch in batches:
            if not batch.num_rows:
                continue
            steps = matrix(batch.column("steps"))
            large = float(np.abs(steps).max()) * n + float(np.abs(totals).max())
            exact = np.int64 if large * large * len(totals) < 2.0**62 else object
            off = steps.astype(exact) * n - totals.astype(exact)
            squares = (off * off).sum(axis=1)
            held = pa.array([int(x) if x < 1 << 63 else None for x in squares] if exact is object else squares, pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), held, _lists((off / n).astype(np.float64))], ["vec_id", "deviation", "centred"])

    return run


def _added(rows: DataFrame, values: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all blocks of rows of an array computed from each."""

    def run(batches: Iterable[pa.RecordBatch]) -> Batches:
        total = sum(values(matrix(batch.column("centred"))) for batch in batches if batch.num_rows)
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total)), pa.int32()), pa.array(total)], ["at", "value"])

    parts = rows.select("centred").mapInArrow(run, "at int, value double")
    if rows.rdd.getNumPartitions() > PARTS:
        parts = parts.groupBy("at").agg(F.sum("value").alias("value"))
    found = parts.toArrow()
    return np.bincount(found.column("at").to_numpy(), found.column("value").to_numpy())


def _products(vector: np.ndarray, lefts: np.ndarray):
    """Of u = Xv: its square, its products with the earlier left vectors, and X'u."""

    def values(x: np.ndarray) -> np.ndarray:
        u = x @ vector
        return np.concatenate(([u @ u], (x @ lefts).T @ u, x.T @ u))

    return values


def _orthogonal(vector: np.ndarray, basis: np.ndarray) -> np.ndarray:
    for _ in range(2):
        vector = vector - basis @ (basis.T @ vector)
    return vector


def principal_components(rows: DataFrame, size: int, n: int, wanted: int) -> Components:
    """The ``wanted`` leading components of the ``n`` vectors ``centred``, whose mean is zero."""
    random = np.random.default_rng(0)
    unit = lambda v: v / np.linalg.norm(v)
    rights, lefts, images = np.zeros((size, 0)), np.zeros((size, 0)), np.zeros((size, 0))
    small = np.zeros((0, 0))  # the bidiagonal matrix: left vectors down, right ones across
    right, link, fresh, scale = unit(random.normal(size=size)), 0.0, True, 0.0
    while True:
        rights = np.column_stack((rights, right))
        small = np.pad(small, ((0, 0), (0, 1)))
        if link:
            small[-1, -1] = link
        k = lefts.shape[1]
        left, square = right, 0.0
        while True:
            found = _added(rows, _products(left, lefts))
            overlap, before = found[1 : k + 1], found[0]
            square = max(before - overlap @ overlap, 0.0)
            left, image = left - lefts @ overlap, found[k + 1 :] - images @ overlap
            scale = max(scale, before**0.5)
            # Where nearly all of a vector was taken away, what is left must be freed of rounding errors again.
            if square > CANCELLED * before or before <= (NOTHING * scale) ** 2:
                break
        length = square**0.5
        link = 0.0
        if length > NOTHING * scale:
            image = image / length
            lefts, images = np.column_stack((lefts, left / length)), np.column_stack((images, image))
            small = np.pad(small, ((0, 1), (0, 0)))
            small[-1, -1] = length
            beyond = _orthogonal(image - length * right, rights)
            link = np.linalg.norm(beyond)
        elif fresh:
            break  # X maps whatever is left to nothing
        if rights.shape[1] == size:
            break
        if link > NOTHING * scale:
            right, fresh = beyond / link, False
        else:  # a closed part of the space: go on outside it
            right, link, fresh = unit(_orthogonal(random.normal(size=size), rights)), 0.0, True
        if link and rights.shape[1] >= 2 * wanted and rights.shape[1] % LOOK == 0:
            ends, values, _ = np.linalg.svd(small)
            if (link * np.abs(ends[-1, :wanted]) <= FINE * values[0]).all():
                break
    _, values, across = np.linalg.svd(small, full_matrices=False)
    kept = min(wanted, int((values > NOTHING * scale).sum()))
    directions = np.linalg.qr(rights @ across.T[:, :kept])[0] if kept else np.zeros((size, 0))
    total = float(_added(rows, lambda x: np.array([np.sum(x * x)]))[0])
    return Components(directions, values[:kept] / n**0.5, values[:kept] ** 2 / total if kept else values[:0])


def _whitened(n: int, found: Components, error: float):
    def run(batches: Iterable[pa.RecordBatch]) -> Batches:
        k = len(found.deviations)
        for batch in batches:
            if not batch.num_rows:
                continue
            values = matrix(batch.column("centred")) @ found.directions / found.deviations
            rows = pa.array(np.repeat(np.arange(batch.num_rows), k))
            columns = [
                batch.column("vec_id").take(rows),
                pa.array(np.tile(np.arange(1, k + 1), batch.num_rows), pa.int32()),
                pa.array(np.full(len(rows), n)),
                batch.column("deviation").take(rows),
                pa.array(values.ravel()),
                pa.array(np.tile(found.explained, batch.num_rows)),
                pa.array(np.full(len(rows), error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, [x.split()[0] for x in _WHITENED.split(", ")])

    return run


def whitened(vectors: DataFrame, wanted: int = 32) -> DataFrame:
    """A row per vector (``vec_id``, ``embedding``) and leading component, numbered from 1 by falling variance.

    Entries are rounded down to whole 1/64 and centred exactly.  ``whitened`` is the vector's place along
    the component in standard deviations, ``explained`` the component's share of the variance, ``deviation``
    the exact sum of (n * value - total) squared over the dimensions (NULL where no long holds it), and
    ``identity_error`` the largest difference between the covariance of ``whitened`` and the identity.

    Vectors that are NULL or hold NULL or non-finite entries are left out, as are those of another length
    than most have.  Repeated rows count as often as they occur.  There are fewer components where the
    vectors span fewer dimensions, and so no rows where all vectors are equal.
    """
    spark = vectors.sparkSession
    steps = stored(vectors.select("vec_id", "embedding").mapInArrow(_steps, "vec_id long, steps array<long>").where("size(steps) > 0"))
    sizes = steps.groupBy(F.size("steps").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if sizes is None:
        return spark.createDataFrame([], _WHITENED)
    size, n = sizes
    steps = steps.where(F.size("steps") == size)
    sums = steps.select("steps").mapInArrow(_totals, "at int, value long").groupBy("at").agg(F.sum("value").alias("value")).collect()
    totals = np.array([r["value"] for r in sorted(sums, key=lambda r: r["at"])])
    rows = stored(steps.mapInArrow(_centred(n, totals), "vec_id long, deviation long, centred array<double>"))
    found = principal_components(rows, size, n, wanted)
    k = len(found.deviations)
    if not k:
        return spark.createDataFrame([], _WHITENED)
    products = _added(rows, lambda x: ((y := x @ found.directions / found.deviations).T @ y).ravel())
    error = float(np.abs(products.reshape(k, k) / n - np.eye(k)).max())
    return rows.mapInArrow(_whitened(n, found, error), _WHITENED)
