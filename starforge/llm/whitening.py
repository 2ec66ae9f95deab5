"""Whitening of embeddings by Jacobi-Davidson, without ever forming their covariance.

Components are written on a whole-number grid, and every different vector of
the grid counts once. The leading eigenvectors of the covariance are found from
products of the covariance with a few directions at a time. Such a product is
one distributed pass over the centred vectors; the driver only holds a few
vectors of the embedding's dimension.

Each round solves the small eigenproblem inside the subspace found so far
(Rayleigh-Ritz), locks the pairs whose residual has reached double precision
and widens the subspace by a correction of each pair still open. Corrections
come from the projected equation, solved by a few steps of MINRES for all open
pairs at once; as long as residuals are large, they are corrections themselves.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.session import materialize

GRID = 256
_EPS = np.finfo(np.float64).eps
#: Relative residual below which corrections are worth solving for, and the steps spent on one.
_NEAR, _STEPS = 1e-3, 8
_ROUNDS = 500
_TASK_BYTES = 32 << 20


def _orthogonal(vector: np.ndarray, basis: np.ndarray) -> np.ndarray | None:
    """The unit part of ``vector`` outside ``basis``; None when nothing but rounding is left."""
    for _ in range(3):
        length = np.linalg.norm(vector)
        if length < 1e-13:
            return None
        vector = vector / length
        vector = vector - basis @ (basis.T @ vector)
    return vector / np.linalg.norm(vector)


def _minres(apply: Callable[[np.ndarray], np.ndarray], wanted: np.ndarray) -> np.ndarray:
    """Approximate solutions of ``apply(x) = wanted``, column by column, with a shared product per step."""
    def safe(x: np.ndarray) -> np.ndarray:
        return np.where(x > 0, x, 1.0)

    left = np.linalg.norm(wanted, axis=0)
    goal = left / 100
    solution, before, ahead, further = (np.zeros_like(wanted) for _ in range(4))
    now, off = wanted / safe(left), np.zeros_like(left)
    cos, sin, cos_before, sin_before = np.ones_like(left), off, np.ones_like(left), off
    for _ in range(_STEPS):
        image = apply(now)
        along = (now * image).sum(axis=0)
        image = image - along * now - off * before
        length = np.linalg.norm(image, axis=0)
        # One more column of the tridiagonal matrix, turned into triangular form.
        corner = cos * along - cos_before * sin * off
        pivot = safe(np.hypot(corner, length))
        step = (now - (sin * along + cos_before * cos * off) * ahead - sin_before * off * further) / pivot
        cos_before, sin_before, cos, sin = cos, sin, corner / pivot, length / pivot
        solution = solution + cos * left * step
        left = -sin * left
        ahead, further = step, ahead
        before, now, off = now, image / safe(length), length
        if (np.abs(left) <= goal).all():
            break
    return solution


def leading_eigenpairs(product: Callable[[np.ndarray], np.ndarray], dim: int,
                       count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and unit eigenvectors of a symmetric matrix.

    ``product`` multiplies the matrix with the columns it is given. Only
    eigenvalues of zero or more are looked for.
    """
    count = min(count, dim)
    precise = max(64, dim) * _EPS
    basis = np.linalg.qr(np.random.default_rng(dim).standard_normal((dim, min(dim, count + 4))))[0]
    images = product(basis)
    values, vectors, complete = np.zeros(0), np.zeros((dim, 0)), False
    for _ in range(_ROUNDS):
        inside = basis.T @ images
        ritz, turn = np.linalg.eigh((inside + inside.T) / 2)
        ritz, turn = ritz[::-1], turn[:, ::-1]
        basis, images = basis @ turn, images @ turn
        still = count - len(values)
        rest = images[:, :still] - basis[:, :still] * ritz[:still]
        rest -= vectors @ (vectors.T @ rest)
        residual = np.linalg.norm(rest, axis=0) / max(*values, *ritz, np.finfo(np.float64).tiny)
        ready = still if complete else int(np.argmin(np.append(residual <= precise, False)))
        values, vectors = np.append(values, ritz[:ready]), np.hstack([vectors, basis[:, :ready]])
        basis, images, ritz, rest = basis[:, ready:], images[:, ready:], ritz[ready:], rest[:, ready:]
        still -= ready
        if not still:
            order = np.argsort(-values, kind="stable")
            return values[order], vectors[:, order]
        if basis.shape[1] > 10 * count:
            basis, images = basis[:, :3 * count], images[:, :3 * count]
        known = np.hstack([vectors, basis[:, :still]])

        def outside(x: np.ndarray) -> np.ndarray:
            return x - known @ (known.T @ x)

        if residual.max() <= _NEAR:
            rest = _minres(lambda x: outside(product(x) - x * ritz[:still]), outside(-rest))
        taken = np.hstack([vectors, basis])
        for column in rest.T:
            if (fresh := _orthogonal(column, taken)) is not None:
                taken = np.hstack([taken, fresh[:, None]])
        new = taken[:, len(values) + basis.shape[1]:]
        complete = not new.shape[1]  # what is left of the residuals is rounding
        if not complete:
            basis, images = np.hstack([basis, new]), np.hstack([images, product(new)])
    raise ArithmeticError(f"no {count} eigenvectors of double precision after {_ROUNDS} rounds")


def _totals(blocks: Iterator[np.ndarray]) -> list[Decimal]:
    """Exact sums of every dimension."""
    sums = 0
    for block in blocks:
        exact = block if np.abs(block.astype(np.float64)).max() * len(block) < 2 ** 62 else block.astype(object)
        sums = sums + exact.sum(axis=0).astype(object)
    return [Decimal(int(s)) for s in np.atleast_1d(sums)]


class _Fit:
    """The different grid vectors as blocks in the shared folder, their number, sums and mean."""

    def __init__(self, vectors: DataFrame, dim: int):
        self.dim = dim
        blocks = materialize(vectors.select("x").distinct().mapInArrow(self._pack, "block binary"))
        size = blocks.agg(F.sum(F.octet_length("block"))).first()[0]
        self.count = size // (8 * dim)
        # Every pass makes one set of sums a task, so there are only as many tasks as the data needs.
        self.blocks = blocks.coalesce(size // _TASK_BYTES + 1)
        totals = dict(self._sum(_totals, "decimal(38,0)"))
        self.sums = [int(totals[i]) for i in sorted(totals)]
        self.mean = np.array([s / self.count for s in self.sums])

    @staticmethod
    def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                yield pa.record_batch({"block": pa.array([batch.column("x").flatten().to_numpy().tobytes()], pa.binary())})

    def _sum(self, partial: Callable[[Iterator[np.ndarray]], list], kind: str) -> list[tuple]:
        """(place, sum over all tasks) of the numbers that ``partial`` makes of a task's blocks."""
        dim = self.dim

        def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            numbers = partial(np.frombuffer(block.as_buffer(), np.int64).reshape(-1, dim)
                              for batch in batches for block in batch.column("block"))
            value_type = pa.float64() if kind == "double" else pa.decimal128(38, 0)
            yield pa.record_batch({"place": pa.array(np.arange(len(numbers))), "value": pa.array(numbers, value_type)})

        parts = self.blocks.mapInArrow(compute, f"place long, value {kind}")
        return [tuple(row) for row in parts.groupBy("place").agg(F.sum("value")).collect()]

    def product(self, directions: np.ndarray) -> np.ndarray:
        """The covariance times ``directions``: centred vectors first, then their products."""
        mean = self.mean

        def partial(blocks: Iterator[np.ndarray]) -> np.ndarray:
            total = np.zeros_like(directions)
            for block in blocks:
                centred = block - mean
                total += centred.T @ (centred @ directions)
            return total.ravel()

        out = np.zeros(directions.size)
        for place, value in self._sum(partial, "double"):
            out[place] = value
        return out.reshape(directions.shape) / self.count

    def variance(self) -> float:
        """The trace of the covariance."""
        mean = self.mean
        return self._sum(lambda blocks: [float(sum(((b - mean) ** 2).sum() for b in blocks))], "double")[0][1] / self.count


def whiten(table: DataFrame, components: int = 4, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(id, component, n, deviation, whitened, explained, identity_error) for each vector and component.

    A vector's entries become whole numbers, ``floor(256 * entry)``. Mean and
    covariance are those of the ``n`` different vectors on that grid.
    ``whitened`` is the centred vector along a component, in standard
    deviations; ``explained`` is the component's share of all variance;
    ``identity_error`` says how far the covariance of the whitened vectors is
    from the identity. ``deviation`` is the exact squared distance from the
    mean, times n squared; NULL where that exceeds a long.

    Vectors that are NULL, empty or hold a NULL or non-finite entry take no
    part, and neither do vectors of another length than most have (the greater
    length, if two are as frequent). Repeated rows are all returned. Directions
    without variance are no components, so a table whose vectors are all the
    same gives no rows.
    """
    entry = F.col(vector_col).cast("array<double>")
    broken = F.exists(entry, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    usable = table.where(F.coalesce(~broken, F.lit(False)) & (F.size(entry) > 0)).select(
        F.col(id_col).alias("id"), F.transform(entry, lambda c: F.floor(c * GRID)).alias("x"))
    id_type = usable.schema["id"].dataType.simpleString()
    columns = (f"id {id_type}, component int, n long, deviation long, whitened double, explained double, "
               "identity_error double")
    usual = usable.groupBy(F.size("x").alias("dim")).count().orderBy(F.desc("count"), F.desc("dim")).first()
    if usual is None:
        return table.sparkSession.createDataFrame([], columns).withColumnRenamed("id", id_col)
    dim = usual["dim"]
    usable = usable.where(F.size("x") == dim)
    fit = _Fit(usable, dim)
    values, vectors = leading_eigenpairs(fit.product, dim, components)
    kept = values > max(64, dim) * _EPS * values[0]
    values, turn = values[kept], vectors[:, kept] / np.sqrt(values[kept])
    explained = values / (fit.variance() or 1.0)
    identity_error = float(np.abs(turn.T @ fit.product(turn) - np.eye(len(values))).max(initial=0.0))
    count, sums, mean = fit.count, fit.sums, fit.mean

    def deviations(x: np.ndarray) -> pa.Array:
        largest = count * float(np.abs(x.astype(np.float64)).max()) + max(abs(s) for s in sums)
        if dim * largest ** 2 < 2 ** 62:
            return pa.array(((count * x - np.array(sums, np.int64)) ** 2).sum(axis=1))
        exact = ((count * x.astype(object) - np.array(sums, object)) ** 2).sum(axis=1)
        return pa.array([d if d < 2 ** 63 else None for d in exact], pa.int64())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            x = batch.column("x").flatten().to_numpy().reshape(-1, dim)
            whitened, deviation = (x - mean) @ turn, deviations(x)
            for i, share in enumerate(explained):
                n = len(batch)
                yield pa.record_batch({
                    "id": batch.column("id"), "component": pa.array(np.full(n, i + 1, np.int32)),
                    "n": pa.array(np.full(n, count)), "deviation": deviation,
                    "whitened": pa.array(np.ascontiguousarray(whitened[:, i])),
                    "explained": pa.array(np.full(n, share)), "identity_error": pa.array(np.full(n, identity_error))})

    return usable.mapInArrow(project, columns).withColumnRenamed("id", id_col)
