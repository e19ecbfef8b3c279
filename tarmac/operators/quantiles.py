"""Quantile regression for many groups at once.

The loss of a quantile has a corner at every row, where Newton steps fail.  So the
corners are first rounded off, less and less with each pass over the rows; a pass
is one aggregation for all groups.  What is left to settle are the rows close to
the fitted plane: a bounded number of them, with the sums of all others on either
side, make a small exact problem per group, which a task solves.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.operators.joins import maybe_broadcast
from tarmac.operators.polynomial import feature_scaling, standardised
from tarmac.session import cut_lineage, stored

PASSES = 12
# rows next to the plane that are settled exactly, per group and quantile
NEAR_ROWS = 2_000


def quantile_loss(error: Column, q: Column) -> Column:
    """``q`` times what lies above, ``1 - q`` times what lies below."""
    return F.when(error > 0, q * error).otherwise((q - 1) * error)


def exact_fit(x: np.ndarray, y: np.ndarray, q: float) -> np.ndarray:
    """Coefficients of least quantile loss, by a primal-dual interior-point method.

    In the dual problem every row has a weight from 0 (below the plane) to 1 (above).
    ``low`` and ``high`` are the row's distances below and above; at the solution
    one of each pair of weight and distance is 0."""
    b = np.linalg.pinv(x) @ y
    error = y - x @ b
    size = max(float(np.abs(error).mean()), 1e-9 * max(1.0, float(np.abs(y).max())))
    weight, target = np.full(len(y), 1 - q), (1 - q) * x.sum(0)
    high, low = np.maximum(error, 0) + size, np.maximum(-error, 0) + size
    for _ in range(60):
        gap = float(weight @ low + (1 - weight) @ high)
        if gap <= 1e-9 * size * len(y):
            break
        aim = 0.1 * gap / (2 * len(y))
        pull = 1 / (high / (1 - weight) + low / weight)
        rest = y - x @ b - aim / (1 - weight) + aim / weight
        change = np.linalg.pinv((x.T * pull) @ x, rcond=1e-13, hermitian=True) @ (x.T @ (pull * rest) - target + x.T @ weight)
        move = pull * (rest - x @ change)
        low_move = (aim - low * move) / weight - low
        high_move = (aim + high * move) / (1 - weight) - high
        step = lambda values, moves: min(1.0, 0.9995 / max(1e-300, float(np.max(-moves / values))))
        primal = min(step(weight, move), step(1 - weight, -move))
        dual = min(step(low, low_move), step(high, high_move))
        weight, b = weight + primal * move, b + dual * change
        low, high = low + dual * low_move, high + dual * high_move
    return b


def _terms(n_features: int) -> list[Column]:
    return [F.lit(1.0), *[F.col(f"z{i}") for i in range(n_features)]]


def _error(terms: Sequence[Column], b: str = "b") -> Column:
    plane = F.col(b)[0]
    for i, term in enumerate(terms[1:], 1):
        plane = plane + F.col(b)[i] * term
    return F.col("y") - plane


def _newton_step(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Move each group's coefficients by the sums of a pass; keep the best seen."""
    for groups in batches:
        rows = []
        for g in groups.itertuples():
            k = len(g.b)
            curve = np.zeros((k, k))
            curve[np.triu_indices(k)] = g.curve
            curve = curve + np.triu(curve, 1).T
            better = g.loss < g.best_loss
            move = np.linalg.pinv(curve, rcond=1e-10, hermitian=True) @ g.slope
            rows.append((g.b + move, max(0.6 * g.width, g.spread / 200), g.b if better else g.best, min(g.loss, g.best_loss)))
        yield groups.assign(**dict(zip(("b", "width", "best", "best_loss"), zip(*rows)))).drop(
            columns=["curve", "slope", "loss"]) if rows else groups.drop(columns=["curve", "slope", "loss"])


def smoothed_fits(rows: DataFrame, by: Sequence[str], levels: Sequence[float], n_features: int) -> DataFrame:
    """Coefficients ``best`` near the optimum, per group and quantile ``q``."""
    by, terms = list(by), _terms(n_features)
    k = len(terms)
    start = rows.groupBy(*by).agg(F.avg("y").alias("mean"), F.greatest(F.stddev_pop("y"), F.lit(1e-3)).alias("spread"))
    numbers = lambda *values: F.array(*values).cast("array<double>")
    state = cut_lineage(start.withColumn("q", F.explode(F.array(*map(F.lit, levels)))).select(
        *by, "q", numbers("mean", *[F.lit(0.0)] * (k - 1)).alias("b"), "spread", (F.col("spread") / 4).alias("width"),
        numbers(*[F.lit(0.0)] * k).alias("best"), F.lit(float("inf")).alias("best_loss")))
    error = F.col("error")
    for step in range(PASSES):
        # rounded off that much, the median's loss is a parabola: the first step is to least squares
        if step == 0:
            q, above = F.lit(0.5), 0.5 + error / (4 * F.col("width"))
        else:
            q, above = F.col("q"), 1 / (1 + F.exp(-F.greatest(F.lit(-50.0), F.least(F.lit(50.0), error / F.col("width")))))
        curve = F.lit(0.25) if step == 0 else F.col("above") * (1 - F.col("above"))
        near = curve / F.col("width")
        sums = rows.join(maybe_broadcast(state), by).withColumn("error", _error(terms)).withColumn("above", above).groupBy(*by, "q").agg(
            F.sum(quantile_loss(error, F.col("q"))).alias("loss"),
            F.array(*[F.sum((q - 1 + F.col("above")) * t) for t in terms]).alias("slope"),
            F.array(*[F.sum(near * terms[i] * terms[j]) for i in range(k) for j in range(i, k)]).alias("curve"))
        state = cut_lineage(state.join(sums, [*by, "q"]).mapInPandas(_newton_step, state.schema))
    return state.select(*by, "q", F.col("best").alias("b"))


def close_rows(placed: DataFrame, steps: DataFrame, by: Sequence[str], near_rows: int) -> DataFrame:
    """The rows of the first steps that together hold ``near_rows`` rows of a group: few more than these, whatever its size."""
    before = Window.partitionBy(*by).orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    reach = steps.groupBy(*by, "step").agg(F.sum("n").alias("n")).withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))).where(
        F.col("before") < near_rows).groupBy(*by).agg(F.max("step").alias("reach"))
    return placed.join(maybe_broadcast(reach), list(by)).where("step <= reach").drop("reach")


def settled_fits(rows: DataFrame, fits: DataFrame, by: Sequence[str], n_features: int, near_rows: int = NEAR_ROWS) -> DataFrame:
    """Exact coefficients, given that no row but the ``near_rows`` next to the plane changes sides.

    The rows far above and those far below each count as one, their sum."""
    by, terms = list(by), _terms(n_features)
    x = [f"x{i}" for i in range(len(terms))]
    placed = rows.join(maybe_broadcast(fits), by).withColumn("error", _error(terms)).select(
        *by, "q", *[t.alias(name) for t, name in zip(terms, x)], "y", "error", (F.col("error") > 0).alias("side"))
    # how far a row is off, in steps of an eighth; 0 has a step of its own
    placed = placed.withColumn("step", F.when(F.col("error") == 0, F.lit(-100_000)).otherwise(F.floor(F.log2(F.abs("error")) * 6).cast("int")))
    steps = cut_lineage(placed.groupBy(*by, "q", "side", "step").agg(F.count("*").alias("n"), *[F.sum(c).alias(c) for c in (*x, "y")]))
    sides = steps.groupBy(*by, "q", "side").agg(*[F.sum(c).alias(c) for c in (*x, "y")])
    # equal rows are sorted as one
    close = close_rows(placed, steps, [*by, "q"], near_rows).groupBy(*by, "q", *x, "y", "error", "side").agg(F.count("*").alias("n"))
    nearest = Window.partitionBy(*by, "q").orderBy(F.abs("error"), *x, "y").rowsBetween(Window.unboundedPreceding, -1)
    near = close.withColumn("room", near_rows - F.coalesce(F.sum("n").over(nearest), F.lit(0))).where("room > 0").withColumn(
        "copy", F.explode(F.sequence(F.lit(1).cast("long"), F.least("n", "room")))).drop("copy", "room", "n", "error")
    schema = T.StructType([*[rows.schema[c] for c in by], T.StructField("q", T.DoubleType()), T.StructField("b", T.ArrayType(T.DoubleType()))])

    def settle(group: pd.DataFrame) -> pd.DataFrame:
        own, whole = group[~group["whole"]], group[group["whole"]]
        far = []
        for side in whole.itertuples():
            rest = whole.loc[[side.Index], [*x, "y"]].to_numpy(float)[0] - own.loc[own["side"] == side.side, [*x, "y"]].to_numpy(float).sum(0)
            # the constant counts the rows
            far += [rest] if rest[0] > 0.5 else []
        data = np.vstack([own[[*x, "y"]].to_numpy(float), *far])
        result = group[[*by, "q"]].head(1).copy()
        result["b"] = [exact_fit(data[:, :-1], data[:, -1], float(result["q"].iloc[0]))]
        return result

    both = near.withColumn("whole", F.lit(False)).unionByName(sides.withColumn("whole", F.lit(True)))
    return both.groupBy(*by, "q").applyInPandas(settle, schema)


def fit_quantiles(train: DataFrame, by: Sequence[str], features: Sequence[str], label: str, levels: Sequence[float]) -> DataFrame:
    """Planes of least quantile loss per group and level.

    Returns by, q and ``fits``: one or two arrays of the constant and a weight for each
    feature, of which the one with less loss is right.  The smoothed plane is there for
    groups so large that rows beyond the nearest can change sides."""
    scaling = cut_lineage(feature_scaling(train, by, features))
    rows = stored(standardised(train.withColumn("y", F.col(label).cast("double")), maybe_broadcast(scaling), by, features).select(
        *by, *[f"z{i}" for i in range(len(features))], "y"), "standardised-rows")
    smooth = smoothed_fits(rows, by, levels, len(features))
    fits = smooth.unionByName(settled_fits(rows, smooth, by, len(features))).join(scaling, list(by))
    weights = [F.col("b")[i + 1] / F.col(f"sd{i}") for i in range(len(features))]
    constant = F.col("b")[0]
    for i, weight in enumerate(weights):
        constant = constant - weight * F.col(f"mu{i}")
    return cut_lineage(fits.groupBy(*by, "q").agg(F.collect_set(F.array(constant, *weights)).alias("fits")))
