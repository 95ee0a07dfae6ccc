"""Whitening of embeddings: uncorrelated components of unit variance.

The centred rows are reduced by QR in blocks, first in each task and then over
ever fewer tasks, to one triangle that has their singular values and right
singular vectors. The triangle is made bidiagonal by Householder reflections.
Differential quotient-difference steps with shifts find its singular values to
high relative accuracy, small ones included, and twisted factorisations give
each one's vector.

Forming the covariance matrix first would square the condition number.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Entries are rounded down to multiples of 1 / STEPS, so that sums do not depend on their order.
STEPS = 1024
#: Entries beyond it, in steps, are not taken for numbers.
LARGEST = 2.0**40
#: Rows of a block, and triangles that are reduced together.
BLOCK_ROWS, TRIANGLES = 8192, 32
#: Singular values closer than this, relatively, have their vectors made orthogonal to one another.
CLOSE = 1e-3
EPS = np.finfo(float).eps


def bidiagonal(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Householder reflections on both sides: diagonal, superdiagonal and the right factor of ``r``."""
    b, right = r.astype(float).copy(), np.eye(r.shape[1])

    def reflector(x: np.ndarray) -> np.ndarray:
        v = x.copy()
        v[0] += np.copysign(np.linalg.norm(x), x[0])
        size = np.linalg.norm(v)
        return v / size if size else v

    for k in range(r.shape[1]):
        v = reflector(b[k:, k])
        b[k:, k:] -= 2 * np.outer(v, v @ b[k:, k:])
        if k + 2 < r.shape[1]:
            v = reflector(b[k, k + 1 :])
            b[k:, k + 1 :] -= 2 * np.outer(b[k:, k + 1 :] @ v, v)
            right[:, k + 1 :] -= 2 * np.outer(right[:, k + 1 :] @ v, v)
    return np.diag(b).copy(), np.diag(b, 1).copy(), right


def _step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], list[float]]:
    """One differential qd step: the new squares and the pivots, which are below 0 if the shift was too large."""
    d, new_q, new_e, pivots = q[0] - shift, [], [], [q[0] - shift]
    for i in range(len(e)):
        new_q.append(d + e[i])
        ratio = q[i + 1] / new_q[i] if new_q[i] else 0.0
        new_e.append(e[i] * ratio)
        d = (d * ratio if new_q[i] else q[i + 1]) - shift
        pivots.append(d)
    return [*new_q, d], new_e, pivots


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Squares of the singular values of an upper bidiagonal matrix, by dqds, largest first."""
    q, e = (diagonal**2).tolist(), (above**2).tolist()
    found, moved = [], 0.0
    while q:
        while e and e[-1] > EPS * EPS * (moved + q[-1]):
            pivots = _step(q, e, 0.0)[2]
            # The inverse has trace sum(1 / pivot), so no eigenvalue lies below this shift.
            shift = (1 - 1e-12) / sum(1 / p for p in pivots) if min(pivots) > 0 else 0.0
            new_q, new_e, pivots = _step(q, e, shift)
            if min(pivots) < 0:
                shift = 0.0
                new_q, new_e, _ = _step(q, e, shift)
            q, e, moved = new_q, new_e, moved + shift
        found.append(moved + q.pop())
        e = e[:-1]
    return np.sort(np.array(found))[::-1]


def _twisted(q: np.ndarray, ratio: np.ndarray, value: float, twist: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Twisted factorisation of the tridiagonal product less ``value``: the vector it gives, and all twist residuals."""
    n, tiny = len(q), EPS * EPS * max(q.max(), value, 1e-300)
    lower, upper = np.zeros(n - 1), np.zeros(n - 1)
    s, p = np.full(n, -value), np.full(n, -value)
    for i in range(n - 1):
        lower[i] = q[i] * ratio[i] / (s[i] + q[i] or tiny)
        s[i + 1] = lower[i] * ratio[i] * s[i] - value
    p[-1] = q[-1] - value
    for i in range(n - 2, -1, -1):
        below = q[i] * ratio[i] ** 2 + p[i + 1] or tiny
        upper[i] = q[i] * ratio[i] / below
        p[i] = p[i + 1] * q[i] / below - value
    residual = np.abs(s + p + value)
    at = int(residual.argmin()) if twist is None else twist
    z = np.zeros(n)
    z[at] = 1
    for i in range(at - 1, -1, -1):
        z[i] = -lower[i] * z[i + 1]
    for i in range(at, n - 1):
        z[i + 1] = -upper[i] * z[i]
    return z / np.linalg.norm(z), residual


def right_singular_vectors(diagonal: np.ndarray, above: np.ndarray, squares: np.ndarray) -> np.ndarray:
    """A unit vector for each of the falling ``squares`` of singular values, as columns.

    Where singular values are nearly equal, any orthogonal vectors of their
    space do; each is taken from the twist that leaves most of it after the
    ones before.
    """
    # Zeros would cut the matrix in parts; a change below the rounding of its entries joins them.
    size = np.sqrt(squares[0]) or 1.0
    diagonal = np.where(np.abs(diagonal) < EPS * size, EPS * size, diagonal)
    above = np.where(np.abs(above) < EPS * size * 1e-3, EPS * size * 1e-3, above)
    q, ratio, found = diagonal**2, above / diagonal[:-1], []
    for k, value in enumerate(squares):
        z, residual = _twisted(q, ratio, value)
        near = [v for v, other in zip(found, squares) if other - value <= CLOSE * other]
        if near:
            basis, best = np.array(near), 0.0
            for twist in np.argsort(residual)[: len(near) + 8]:
                candidate = _twisted(q, ratio, value, int(twist))[0]
                for _ in range(2):
                    candidate = candidate - basis.T @ (basis @ candidate)
                left = np.linalg.norm(candidate)
                if left > best:
                    best, z = left, candidate / left
                if left > 0.5:
                    break
        found.append(z)
    return np.array(found).T


def _vectors(batch: pa.RecordBatch) -> np.ndarray:
    """The vectors of a batch in whole steps, one per row."""
    flat = pc.cast(pc.list_flatten(batch.column("vector")), pa.float64()).to_numpy(zero_copy_only=False)
    return np.floor(flat * STEPS).astype(np.int64).reshape(batch.num_rows, -1)


def _sliced(batches):
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK_ROWS):
            yield batch.slice(at, BLOCK_ROWS)


def _sums(width: int):
    def read(batches):
        n, total = 0, np.zeros(width, np.int64)
        for batch in _sliced(batches):
            n, total = n + batch.num_rows, total + _vectors(batch).sum(0)
        yield pa.record_batch({"at": np.arange(-1, width), "total": np.r_[n, total]})

    return read


def _triangle(blocks) -> pa.RecordBatch:
    """One triangle for all rows of the blocks, by QR of each block below the triangle so far."""
    r = None
    for block in blocks:
        r = np.linalg.qr(block if r is None else np.concatenate([r, block]), mode="r")
    return pa.record_batch({"row": pa.array([] if r is None else list(r), pa.list_(pa.float64()))})


def _reduced(rows: DataFrame, n: int, sums: np.ndarray) -> np.ndarray:
    """The triangle of all centred rows."""

    def centred(batches):
        yield _triangle((n * _vectors(b) - sums) / n for b in _sliced(batches))

    def merged(batches):
        yield _triangle(np.stack(b.column("row").to_numpy(zero_copy_only=False)) for b in batches if b.num_rows)

    tasks = rows.rdd.getNumPartitions()
    triangles = rows.select("vector").mapInArrow(centred, "row array<double>")
    while tasks > TRIANGLES:
        tasks = -(-tasks // TRIANGLES)
        triangles = triangles.repartition(tasks).mapInArrow(merged, "row array<double>")
    (r,) = _triangle([np.array([x.row for x in triangles.collect()])]).to_pydict().values()
    r = np.array(r)
    return np.pad(r, ((0, r.shape[1] - len(r)), (0, 0)))


def _whitened(batch: pa.RecordBatch, n: int, sums: np.ndarray, directions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's whitened components and its squared distance from the mean, times n squared."""
    away = n * _vectors(batch) - sums
    return away / n @ directions, away


def _squares(away: np.ndarray) -> pa.Array:
    """Exact sums of squares, null beyond 64 bits."""
    fits = np.square(away.astype(float)).sum(1) < 2.0**63 * (1 - 1e-9)
    return pa.array(np.square(np.where(fits[:, None], away, 0)).sum(1), pa.int64(), mask=~fits)


def whiten(embeddings: DataFrame, components: int = 8, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The whitened components of each vector, one row per vector and component.

    Vectors that are null or hold null, infinite or not-a-number entries are
    left out, and so are those of another length than most have. Entries count
    in steps of 1 / 1024, rounded down. Returns ``vec_id, component`` (from 1,
    by falling variance), ``n`` (vectors used), ``deviation`` (sum of squares of
    n times the vector less the sum of all, in steps; null beyond 64 bits),
    ``whitened``, ``explained`` (the component's share of the variance) and
    ``identity_error`` (how far the covariance of the result is from the
    identity at most). Components without variance are left out. Rows that
    repeat an id are whitened each.
    """
    vector = F.col(vector_column).cast("array<double>")
    usable = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < LARGEST / STEPS) & ~F.isnan(x))
    rows = embeddings.where(usable & (F.size(vector) > 0)).select(F.col(id_column).alias("vec_id"), vector.alias("vector"))
    widths = rows.groupBy(F.size("vector").alias("width")).count()
    kind = dict(rows.dtypes)["vec_id"]
    schema = f"vec_id {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    usual = widths.orderBy(F.desc("count"), F.desc("width")).first()
    if usual is None:
        return embeddings.sparkSession.createDataFrame([], schema)
    width = usual.width
    rows = rows.where(F.size("vector") == width)

    totals = rows.select("vector").mapInArrow(_sums(width), "at long, total long").groupBy("at").agg(F.sum("total"))
    n, *sums = (int(total) for _, total in sorted(totals.collect()))
    sums = np.array(sums)

    diagonal, above, right = bidiagonal(_reduced(rows, n, sums))
    squares = squared_singular_values(diagonal, above)
    varied = int((squares > squares[0] * (width * EPS) ** 2).sum()) if squares[0] > 0 else 0
    taken = min(components, varied)
    if not taken:
        return embeddings.sparkSession.createDataFrame([], schema)
    directions = right @ right_singular_vectors(diagonal, above, squares[:taken])
    directions *= np.sign(directions[np.abs(directions).argmax(0), np.arange(taken)])
    directions /= np.sqrt(squares[:taken] / n)
    explained = squares[:taken] / squares.sum()

    def products(batches):
        total = np.zeros((taken + 1, taken + 1))
        for batch in _sliced(batches):
            w = np.c_[_whitened(batch, n, sums, directions)[0], np.ones(batch.num_rows)]
            total += w.T @ w
        yield pa.record_batch({"at": np.arange(total.size), "total": total.ravel()})

    total = rows.select("vector").mapInArrow(products, "at long, total double").groupBy("at").agg(F.sum("total")).collect()
    moments = np.array([t for _, t in sorted(total)]).reshape(taken + 1, -1) / n
    mean = moments[-1, :-1]
    error = float(np.abs(moments[:-1, :-1] - np.outer(mean, mean) - np.eye(taken)).max())

    def write(batches):
        for batch in _sliced(batches):
            w, away = _whitened(batch, n, sums, directions)
            at = pa.array(np.repeat(np.arange(batch.num_rows), taken))
            yield pa.record_batch(
                {
                    "vec_id": batch.column("vec_id").take(at),
                    "component": np.tile(np.arange(1, taken + 1, dtype=np.int32), batch.num_rows),
                    "n": np.full(len(at), n, np.int64),
                    "deviation": _squares(away).take(at),
                    "whitened": w.ravel(),
                    "explained": np.tile(explained, batch.num_rows),
                    "identity_error": np.full(len(at), error),
                }
            )

    return rows.mapInArrow(write, schema)
