"""Whitening of embeddings: uncorrelated components of equal variance.

Tasks reduce blocks of centred vectors to small triangular factors, which are
merged to one, R.  Its singular values give the variances along the principal
components, its right singular vectors their directions.  The products of
columns that a covariance matrix needs, and that lose half of all digits, are
never formed: R is brought to bidiagonal form by reflections, differential
quotient-difference steps with shifts (dqds) find the singular values, and a
factorisation twisted at the right place gives each vector.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.session import stored

COMPONENTS = 16
# factors that one step merges
FANOUT = 32
# components whose spread is this small against the largest are rounding errors
MIN_SPREAD = 1e-10
EPS = float(np.finfo(float).eps)


# ------------------------------------------------------------ singular values


def bidiagonal(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, upper diagonal and V with ``r = U B V^T``, by reflections from both sides."""
    b, d = np.array(r, float), len(r)
    v = np.eye(d)

    def reflector(x: np.ndarray) -> np.ndarray:
        u = x.copy()
        u[0] += math.copysign(np.linalg.norm(x), x[0])
        size = np.linalg.norm(u)
        return u / size if size > 0 else u

    for i in range(d - 1):
        u = reflector(b[i:, i])
        b[i:, i:] -= 2 * np.outer(u, u @ b[i:, i:])
        if i < d - 2:
            u = reflector(b[i, i + 1:])
            b[i:, i + 1:] -= 2 * np.outer(b[i:, i + 1:] @ u, u)
            v[:, i + 1:] -= 2 * np.outer(v[:, i + 1:] @ u, u)
    return np.diag(b).copy(), np.diag(b, 1).copy(), v


def squared_singular_values(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared singular values of an upper bidiagonal matrix, rising, by dqds.

    Every step subtracts a shift that the least value can't be below, until the
    last off-diagonal entry vanishes and the value stands alone.
    """
    q, e, shifted, found = (a * a).tolist(), (b * b).tolist(), 0.0, []
    while len(q) > 1:
        if e[-1] <= (10 * EPS) ** 2 * (shifted + q[-1]) or q[-1] <= 0:
            found.append(shifted + max(0.0, q.pop()))
            e.pop()
            continue
        # without a shift the pivots are the reciprocal diagonal of the inverse,
        # whose sum is at least the reciprocal of the least value
        pivot, total = q[0], 1 / q[0] if q[0] > 0 else math.inf
        for i in range(len(e)):
            pivot *= q[i + 1] / (pivot + e[i]) if pivot + e[i] > 0 else 0.0
            total += 1 / pivot if pivot > 0 else math.inf
        shift = (1 - 1e-12) / total
        while True:
            new_q, new_e, pivot = [], [], q[0] - shift
            for i in range(len(e)):
                new_q.append(pivot + e[i])
                ratio = q[i + 1] / new_q[i] if new_q[i] > 0 else 0.0
                new_e.append(e[i] * ratio)
                pivot = pivot * ratio - shift
            new_q.append(pivot)
            if shift == 0 or min(new_q) >= 0:
                break
            # rounding took the shift too far
            shift = shift / 2 if shift > EPS * shifted else 0.0
        q, e, shifted = new_q, new_e, shifted + shift
    return np.array(sorted([*found, *(shifted + max(0.0, x) for x in q)]))


def twisted_vector(a: np.ndarray, b: np.ndarray, value: float, others: list[np.ndarray]) -> np.ndarray:
    """The right singular vector of a bidiagonal matrix for a squared singular value.

    ``B^T B - value`` is factorised from the top and from the bottom; where the two
    meet with the least remainder, the vector is largest and solved for outwards.
    It is kept orthogonal to ``others``, vectors of close values.
    """
    n, tiny = len(a), EPS * EPS * float(np.max(a * a) + value)
    safe = lambda x: x if abs(x) > tiny else tiny
    d, low = a * a, b / a[:-1]
    for _ in range(2):
        down, up = np.empty(n), np.empty(n)
        lower, upper = np.empty(n - 1), np.empty(n - 1)
        down[0], up[-1] = -value, d[-1] - value
        for i in range(n - 1):
            pivot = safe(down[i] + d[i])
            lower[i] = d[i] * low[i] / pivot
            down[i + 1] = lower[i] * low[i] * down[i] - value
        for i in range(n - 2, -1, -1):
            pivot = safe(d[i] * low[i] ** 2 + up[i + 1])
            upper[i] = d[i] * low[i] / pivot
            up[i] = up[i + 1] * d[i] / pivot - value
        rest = down + up + value
        for twist in np.argsort(np.abs(rest), kind="stable"):
            z = np.zeros(n)
            z[twist] = 1
            for i in range(twist - 1, -1, -1):
                z[i] = -lower[i] * z[i + 1]
            for i in range(twist, n - 1):
                z[i + 1] = -upper[i] * z[i]
            size = float(z @ z)
            z /= math.sqrt(size)
            for other in others:
                z -= (other @ z) * other
            if np.linalg.norm(z) > 0.5:
                break
        value += rest[twist] / size
    return z / np.linalg.norm(z)


def principal_directions(r: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, float]:
    """The largest ``count`` squared singular values of ``r``, their right vectors
    as columns, and the sum of all squared singular values."""
    a, b, v = bidiagonal(r)
    norm = max(np.abs(a).max(), np.abs(b).max(initial=0.0))
    if norm == 0:
        return np.zeros(0), np.zeros((len(r), 0)), 0.0
    # entries that rounding alone explains; zeros there split the matrix
    least = len(a) * EPS * norm
    a = np.where(np.abs(a) < least, least, a)
    cuts = [0, *(np.flatnonzero(np.abs(b) <= least) + 1), len(a)]
    found = [(value, i, j) for i, j in zip(cuts, cuts[1:]) for value in squared_singular_values(a[i:j], b[i:j - 1])]
    found.sort(reverse=True)
    kept: list[tuple[float, int, np.ndarray]] = []
    for value, i, j in found[:count]:
        if value <= (MIN_SPREAD**2) * found[0][0]:
            break
        close = [z for other, start, z in kept if start == i and other - value < 1e-3 * other]
        kept.append((value, i, twisted_vector(a[i:j], b[i:j - 1], value, close)))
    vectors = np.zeros((len(a), len(kept)))
    for column, (_, i, z) in enumerate(kept):
        vectors[i:i + len(z), column] = z
    return np.array([value for value, *_ in kept]), v @ vectors, math.fsum(value for value, *_ in found)


# ------------------------------------------------------------ tables


def whole_numbers(vector: Column, scale: int, offset: int) -> Column:
    """``floor(scale * c) + offset`` for each entry; null where an entry is null or not finite."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(math.inf)))
    numbers = F.transform(vector, lambda c: F.floor(c.cast("double") * scale).cast("long") + offset)
    return F.when(finite & (F.size(vector) > 0), numbers)


@dataclass(frozen=True)
class Whitening:
    """What turns a vector of whole numbers into whitened components."""

    rows: int
    sums: np.ndarray
    # variances of the components, falling, and the variance of all dimensions
    variances: np.ndarray
    total: float
    # a column for each component, scaled to unit variance
    directions: np.ndarray

    def deviations(self, x: pa.ListArray) -> np.ndarray:
        """``rows`` times the distance from the mean, in whole numbers."""
        return self.rows * x.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(self.sums)) - self.sums

    def components(self, deviations: np.ndarray) -> np.ndarray:
        return deviations / self.rows @ self.directions


def triangular_factor(vectors: DataFrame, center: Whitening) -> np.ndarray:
    """R of the centred vectors; no task or driver holds more than ``FANOUT`` factors and a batch."""
    d = len(center.sums)

    def reduce_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        r, place = np.zeros((0, d)), None
        for batch in batches:
            if batch.num_rows:
                place = batch.column(1)[0].as_py()
                r = np.linalg.qr(np.vstack([r, center.deviations(batch.column(0)) / center.rows]), mode="r")
        if place is not None:
            yield pa.RecordBatch.from_pydict({"place": [place], "r": [r.ravel().tolist()]})

    def stacked(rows: pd.Series) -> np.ndarray:
        return np.linalg.qr(np.vstack([np.reshape(r, (-1, d)) for r in rows]), mode="r")

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"place": [group["place"].iloc[0] // FANOUT], "r": [stacked(group["r"]).ravel()]})

    schema = "place long, r array<double>"
    factors = stored(vectors.select("x", F.spark_partition_id().cast("long")).mapInArrow(reduce_rows, schema), "factors")
    while factors.count() > FANOUT:
        factors = stored(factors.groupBy(F.expr(f"place div {FANOUT}")).applyInPandas(merge, schema), "factors")
    r = stacked(factors.orderBy("place").toPandas()["r"])
    return np.vstack([r, np.zeros((d - len(r), d))])


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit on the rows of ``vectors``, whose ``x`` are arrays of one length; None without rows."""
    first = vectors.select(F.size("x")).first()
    if first is None:
        return None
    n, *sums = vectors.agg(F.count("*"), *[F.sum(F.col("x")[i]) for i in range(first[0])]).first()
    center = Whitening(n, np.array(sums, np.int64), np.zeros(0), 0.0, np.zeros((len(sums), 0)))
    squares, directions, total = principal_directions(triangular_factor(vectors, center), components)
    return Whitening(n, center.sums, squares / n, total / n, directions / np.sqrt(squares / n))


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened ``vectors`` is from the identity, at the worst entry."""
    k = len(model.variances)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k + 1, k))
        for batch in batches:
            w = model.components(model.deviations(batch.column(0)))
            total += np.vstack([w.T @ w, w.sum(0)])
        yield pa.RecordBatch.from_pydict({"total": [total.ravel().tolist()]})

    sums = (vectors.select("x").mapInArrow(products, "total array<double>").select(F.posexplode("total"))
            .groupBy("pos").agg(F.sum("col")).orderBy("pos").toPandas().iloc[:, 1].to_numpy().reshape(k + 1, k) / model.rows)
    return float(np.abs(sums[:k] - np.outer(sums[k], sums[k]) - np.eye(k)).max(initial=0.0))


def whiten_vectors(vectors: DataFrame, column: str = "embedding", components: int = COMPONENTS, scale: int = 64,
                   offset: int = 1_000_000) -> DataFrame:
    """Turn each vector into its whitened components.

    Entries are first rounded down to whole numbers ``x = floor(scale * c) + offset``,
    in which sums are exact.  The model is fitted on the distinct vectors, so that
    copies don't weigh more.  Returns one row per vector: ``row``, a struct of all
    columns, ``deviation``, the exact sum of squares of ``n * x`` less the sums of
    the fitted vectors (null if no long holds it), ``whitened``, and for the whole
    table ``n``, ``explained`` (each component's share of the variance) and
    ``identity_error``.

    Dropped are vectors that are null or empty, have a null or non-finite entry, or
    another length than most (of two equally frequent lengths, the greater counts).
    Repeated rows give equal results.  Components without spread are left out, so
    that a table whose vectors are all equal has none.
    """
    rows = vectors.select(F.struct("*").alias("row"), whole_numbers(F.col(column), scale, offset).alias("x")).where("x is not null")
    distinct = stored(rows.select("x").distinct(), "distinct-vectors")
    length = distinct.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    distinct, rows = (df.where(F.size("x") == (length.length if length else 0)) for df in (distinct, rows))
    model = fit_whitening(distinct, components)
    error = identity_error(distinct, model) if model else 0.0

    @F.pandas_udf("deviation long, whitened array<double>")
    def apply(x: pd.Series) -> pd.DataFrame:
        far = model.rows * np.stack(x) - model.sums
        squares = (far * far).sum(1)
        fits = np.square(far.astype(float)).sum(1) < 2.0**63
        return pd.DataFrame({"deviation": pd.Series(squares, dtype="Int64").where(fits), "whitened": list(model.components(far))})

    shares = (model.variances / (model.total or 1)).tolist() if model else []
    return rows.select("row", apply("x").alias("w")).select(
        "row", "w.*", F.lit(model.rows if model else 0).cast("long").alias("n"),
        F.array(*[F.lit(x) for x in shares]).cast("array<double>").alias("explained"), F.lit(error).alias("identity_error"))
