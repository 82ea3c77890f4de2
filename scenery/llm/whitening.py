"""Whitening of vectors by Golub-Kahan-Lanczos bidiagonalisation.

The centred vectors are the rows X of a tall matrix that stays on the cluster. The
method multiplies with X and with its transpose in turn: ``U = Xv`` has a value per
row, ``XᵀU`` one per dimension. Each result is made orthogonal to all before it, twice.
In these two bases X is a small (block) bidiagonal matrix; its singular vectors give
the components and its singular values the deviations along them.

The products take ``BLOCK`` vectors at a time, so one pass over the rows does the work
of many, and directions of equal deviation are all found. The values of U are never
stored: how each block came about is a few small matrices, from which a task computes
them again for its own rows. Sums over the rows are added up by Spark, so the driver
gets one small matrix per pass.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scenery.session import run_dir

COMPONENTS = 16
BLOCK = 16
#: Entries are rounded down to a grid of this many steps per unit, then shifted.
STEPS, SHIFT = 64, 1_000_000
#: Entries from this size on do not fit the grid and count as not finite.
LARGEST = float(1 << 56)
#: What is smaller than this part of the largest singular value is rounding.
EXACT = 1e-13
#: Blocks with singular values below this part of the largest add no direction.
RANK = 1e-7
SEED = 7


class Center(NamedTuple):
    """Number of rows and the exact sum of each dimension."""

    n: int
    sums: tuple[int, ...]

    def near(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Rows less the mean rounded down, and what that leaves of it, times n."""
        x = column.flatten().to_numpy().reshape(len(column), len(self.sums))
        return x - np.array([s // self.n for s in self.sums]), np.array([s % self.n for s in self.sums])

    def rows(self, column: pa.Array) -> np.ndarray:
        near, rest = self.near(column)
        return near - rest / self.n

    def deviation(self, column: pa.Array) -> list[int | None]:
        """Exact squared length of each centred row times n; null above 64 bits."""
        near, rest = self.near(column)
        size = ((self.n * near.astype(np.float64) - rest) ** 2).sum(axis=1)
        out = np.full(len(near), None, object)
        fits = size < 2.0**62
        out[fits] = ((self.n * near[fits] - rest) ** 2).sum(axis=1)
        for i in np.flatnonzero(~fits & (size < 2.0**64)):
            exact = sum((self.n * a - b) ** 2 for a, b in zip(near[i].tolist(), rest.tolist()))
            out[i] = exact if exact < 1 << 63 else None
        return out.tolist()


class Step(NamedTuple):
    """A block of U is ``Xv`` less the blocks before it times ``before``."""

    v: np.ndarray
    before: np.ndarray


def _left(rows: np.ndarray, steps: list[Step]) -> np.ndarray:
    """The values of U for some rows."""
    u = np.zeros((len(rows), 0))
    for step in steps:
        u = np.hstack([u, rows @ step.v - u @ step.before])
    return u


def _total(fit: DataFrame, center: Center, product: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all rows of a small matrix that ``product`` makes of some rows."""
    def run(batches):
        total = sum((product(center.rows(batch.column("x"))) for batch in batches), np.zeros(shape))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["at", "value"])

    out = product(np.zeros((0, len(center.sums))))
    shape = out.shape
    for at, value in fit.select("x").mapInArrow(run, "at long, value double").groupBy("at").agg(F.sum("value")).collect():
        out.flat[at] = value
    return out


def _orthonormal(products: np.ndarray, least: float) -> np.ndarray:
    """What turns columns with these inner products into orthonormal ones, without
    directions whose squared length is below ``least``."""
    values, vectors = np.linalg.eigh((products + products.T) / 2)
    return vectors[:, values > least] / np.sqrt(values[values > least])


def _outside(columns: np.ndarray, basis: np.ndarray) -> np.ndarray:
    for _ in range(2):
        columns = columns - basis @ (basis.T @ columns)
    return columns


def bidiagonalize(fit: DataFrame, center: Center, components: int = COMPONENTS) -> tuple[np.ndarray, np.ndarray]:
    """The first right singular vectors of the centred rows, as columns, and their
    singular values. Directions without deviation are left out."""
    d = len(center.sums)
    v = np.linalg.qr(np.random.default_rng(SEED).standard_normal((d, min(max(BLOCK, components), d))))[0]
    basis, back, steps, largest = np.zeros((d, 0)), np.zeros((d, 0)), [], 0.0
    while v.shape[1]:
        k = back.shape[1]
        products = _total(fit, center, lambda x: np.hstack([_left(x, steps), x @ v]).T @ (x @ v))
        before, own = products[:k], products[k:]
        largest = max(largest, np.trace(own))
        scale = _orthonormal(own - before.T @ before, RANK**2 * largest)
        basis = np.hstack([basis, v])
        if not scale.shape[1]:
            break
        step = Step(v @ scale, before @ scale)

        def onward(x):
            u = _left(x, [*steps, step])
            return np.hstack([u, x]).T @ u[:, k:]

        products = _total(fit, center, onward)
        # U is made orthogonal a second time by changing the step just made.
        again, own, onto = products[:k], products[k:-d], products[-d:]
        turn = _orthonormal(own - again.T @ again, 0.0)
        steps.append(Step(step.v @ turn, (step.before + again) @ turn))
        back = np.hstack([back, (onto - back @ again) @ turn])
        left, values, _ = np.linalg.svd(back.T @ basis)
        rest = _outside(back, basis)
        if basis.shape[1] >= d or np.linalg.norm(rest @ left[:, :components], axis=0).max() <= EXACT * values[0]:
            break
        new, sizes, _ = np.linalg.svd(rest[:, k:], full_matrices=False)
        v = _outside(new[:, sizes > EXACT * values[0]], basis)
        v = np.linalg.qr(v)[0] if v.shape[1] else v
    if not back.shape[1]:
        return back, np.zeros(0)
    _, values, right = np.linalg.svd(back.T @ basis, full_matrices=False)
    some = np.flatnonzero(values > RANK * values[0])[:components]
    return basis @ right[some].T, values[some]


def _sums(batches):
    """Exact sums of each dimension, as multiples of 2**31 and the rest."""
    for batch in batches:
        x = batch.column("x")
        x = x.flatten().to_numpy().reshape(len(x), -1)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(x.shape[1])), pa.array((x >> 31).sum(axis=0)), pa.array((x & (1 << 31) - 1).sum(axis=0))],
                                         ["at", "high", "low"])


def _project(center: Center, directions: np.ndarray, explained: np.ndarray, error: float):
    """One row for each vector and component."""
    c = len(explained)

    def run(batches):
        for batch in batches:
            rows = np.repeat(np.arange(len(batch)), c)
            columns = {
                "component": pa.array(np.tile(np.arange(1, c + 1, dtype=np.int32), len(batch))),
                "n": pa.array(np.full(len(rows), center.n)),
                "deviation": pa.array(center.deviation(batch.column("x")), pa.int64()).take(pa.array(rows)),
                "whitened": pa.array((center.rows(batch.column("x")) @ directions).ravel()),
                "explained": pa.array(np.tile(explained, len(batch))),
                "identity_error": pa.array(np.full(len(rows), error))}
            yield pa.RecordBatch.from_arrays([batch.column("vec_id").take(pa.array(rows)), *columns.values()], ["vec_id", *columns])
    return run


def whiten_vectors(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Project vectors on their main components, each scaled to a variance of 1.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored. Rows whose
    vector is null or empty, or holds null or non-finite entries, are left out. Entries
    are put on a grid of 1/64. Each different vector counts once in the mean and the
    covariance, so copies carry no weight. Vectors of different lengths are whitened
    apart.

    Returns a row for each remaining row and component: ``vec_id``, ``component`` from
    1 by falling variance, ``n`` different vectors, ``deviation`` (exact squared distance
    from the mean in grid steps, times n squared; null if it needs over 64 bits),
    ``whitened``, ``explained`` (the component's part of all variance) and
    ``identity_error`` (how far the covariance of the result is from the identity). There
    are fewer components where the vectors vary in fewer directions, and none for equal
    ones.
    """
    spark, out = vectors.sparkSession, run_dir(vectors.sparkSession, "whitening")
    grid = F.transform(F.col("embedding").cast("array<double>"), lambda c: F.floor(c * STEPS) + SHIFT)
    usable = F.forall("embedding", lambda c: c.isNotNull() & (F.abs(c.cast("double")) < LARGEST))
    rows = vectors.where((F.size("embedding") > 0) & usable).select("vec_id", grid.alias("x"))
    rows.select(F.size("x").alias("d"), "x").distinct().write.partitionBy("d").parquet(out)
    fitted = spark.read.schema("x array<long>, d int").parquet(out)
    parts = []
    for d, n in fitted.groupBy("d").count().orderBy("d").collect():
        fit = fitted.where(F.col("d") == d)
        exact = lambda c: F.sum(F.col(c).cast("decimal(38,0)"))
        sums = fit.select("x").mapInArrow(_sums, "at long, high long, low long").groupBy("at").agg(exact("high"), exact("low")).orderBy("at").collect()
        center = Center(n, tuple((int(high) << 31) + int(low) for _, high, low in sums))
        right, values = bidiagonalize(fit, center, components)
        scaled = right / (values / np.sqrt(n))
        c = len(values)
        check = _total(fit, center, lambda x: np.append((x @ scaled).T @ (x @ scaled), (x**2).sum()))
        error = float(np.abs(check[:-1].reshape(c, c) / n - np.eye(c)).max(initial=0.0))
        explained = values**2 / check[-1] if c else values
        parts.append((d, _project(center, scaled, explained, error)))
    kind = vectors.schema["vec_id"].dataType.simpleString()
    schema = f"vec_id {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    return reduce(DataFrame.unionByName, (rows.where(F.size("x") == d).mapInArrow(project, schema) for d, project in parts),
                  spark.createDataFrame([], schema))
