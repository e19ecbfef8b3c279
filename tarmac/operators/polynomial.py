"""Polynomial least-squares models of arrival delay, fitted on Spark.

Design
------
* Features are standardised per group with the training mean and population
  standard deviation before they are expanded into monomials.  The fitted
  values of a least-squares model do not depend on this rescaling, but the
  conditioning of the design matrix improves by many orders of magnitude.
* Terms are ordered by total degree, so the terms of every lower degree form a
  leading prefix of the degree-5 design.  One factorisation therefore serves
  all degrees.
* The fit is a tall-skinny QR (TSQR): every task reduces its rows of
  ``[X | y]`` to a 57 x 57 triangular factor R per (group, fold); the factors
  are combined in a fixed-fanout tree of grouped steps, so no step ever holds
  more than ``fanout`` factors, whatever the data size or skew.  R of any
  union of folds is the QR of the stacked fold factors, which gives the
  cross-validation models (all folds but one) and the full model cheaply.
* Coefficients come from the minimum-norm solution of ``R_pp b = (Q^T y)_p``
  (SVD-based), which is also the minimum-norm least-squares solution.
* Predictions are evaluated in Spark: a monomial array per row dotted with the
  coefficient array of the row's (group, model) via a join on a table whose
  size is bounded by groups x 6 models.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.operators.joins import maybe_broadcast
from tarmac.schema import LABEL, MODEL_FEATURES, N_FOLDS, POLY_DEGREES
from tarmac.session import cut_lineage

MAX_DEGREE = max(POLY_DEGREES)
# Model id of the fit on all training rows; ids 0..4 leave that fold out.
FULL_MODEL = -1
TREE_FANOUT = 64
# rows that a task gathers before it sorts them by group, and rows expanded at once
GATHERED_ROWS = 200_000
BLOCK_ROWS = 10_000


def poly_terms(degree: int, n_features: int = 3) -> list[tuple[int, ...]]:
    """Exponent tuples of every monomial of total degree <= ``degree``, ordered
    by total degree, then in the usual combinations order (x0^2, x0 x1, ...)."""
    terms = []
    for total in range(degree + 1):
        for combo in combinations_with_replacement(range(n_features), total):
            exps = [0] * n_features
            for i in combo:
                exps[i] += 1
            terms.append(tuple(exps))
    return terms


def n_terms(degree: int, n_features: int = 3) -> int:
    return math.comb(degree + n_features, n_features)


def _power_product(cols: Sequence[Column], exps: Sequence[int]) -> Column:
    expr = None
    for c, e in zip(cols, exps):
        for _ in range(e):
            expr = c if expr is None else expr * c
    return F.lit(1.0) if expr is None else expr


def monomial_array(cols: Sequence[Column], degree: int = MAX_DEGREE) -> Column:
    """Array column of all monomials of ``cols`` up to ``degree`` (term order
    of :func:`poly_terms`); built-in expressions only."""
    return F.array(*[_power_product(cols, e) for e in poly_terms(degree, len(cols))])


def monomial_rows(df: DataFrame, features: Sequence[str], degree: int, key: str = "row_key") -> DataFrame:
    """Long form: one row per input row and monomial, with its exponents and
    value ``prod(x_i ^ e_i)`` as a double (x^0 = 1 even for x = 0)."""
    terms = poly_terms(degree, len(features))
    xs = [F.col(f).cast("double") for f in features]
    structs = [
        F.struct(
            *[F.lit(e).cast("int").alias(f"e{i}") for i, e in enumerate(exps)],
            _power_product(xs, exps).alias("value"),
        )
        for exps in terms
    ]
    return df.select(key, F.inline(F.array(*structs)))


# ----------------------------------------------------------------- scaling


def feature_scaling(train: DataFrame, by: Sequence[str], features: Sequence[str] = MODEL_FEATURES) -> DataFrame:
    """Per group: mean and population std of each feature over training rows.
    A constant feature gets scale 1 (its standardised values are all 0)."""
    aggs = []
    for i, f in enumerate(features):
        aggs.append(F.avg(F.col(f).cast("double")).alias(f"mu{i}"))
        aggs.append(F.stddev_pop(F.col(f).cast("double")).alias(f"sd{i}"))
    stats = train.groupBy(*by).agg(*aggs)
    for i in range(len(features)):
        stats = stats.withColumn(f"sd{i}", F.when(F.col(f"sd{i}") > 0, F.col(f"sd{i}")).otherwise(F.lit(1.0)))
    return stats


def identity_scaling(train: DataFrame, by: Sequence[str], features: Sequence[str] = MODEL_FEATURES) -> DataFrame:
    """Scaling table that leaves features unchanged (mean 0, scale 1)."""
    cols = []
    for i in range(len(features)):
        cols += [F.lit(0.0).alias(f"mu{i}"), F.lit(1.0).alias(f"sd{i}")]
    return train.select(*by).distinct().select(*by, *cols)


def standardised(df: DataFrame, scaling: DataFrame, by: Sequence[str], features: Sequence[str] = MODEL_FEATURES) -> DataFrame:
    """Add z0..z2, the features standardised with their group's scaling."""
    joined = df.join(scaling, list(by), "inner")
    for i, f in enumerate(features):
        joined = joined.withColumn(f"z{i}", (F.col(f).cast("double") - F.col(f"mu{i}")) / F.col(f"sd{i}"))
    return joined


# ----------------------------------------------------------------- TSQR


def _design(pdf: pd.DataFrame, terms, n_feat: int) -> np.ndarray:
    zs = [pdf[f"z{i}"].to_numpy(dtype=np.float64) for i in range(n_feat)]
    cols = {}
    for exps in terms:
        # a term is one of the degree below times a feature
        i = next((i for i, e in enumerate(exps) if e), None)
        cols[exps] = np.ones(len(pdf)) if i is None else cols[(*exps[:i], exps[i] - 1, *exps[i + 1:])] * zs[i]
    return np.column_stack([*cols.values(), pdf["y"].to_numpy(dtype=np.float64)])


def _reduce_r(blocks: list[np.ndarray]) -> np.ndarray:
    stacked = np.vstack(blocks)
    return np.linalg.qr(stacked, mode="r")


def _r_schema(by_fields: list[T.StructField]) -> T.StructType:
    return T.StructType(
        by_fields
        + [
            T.StructField("fold", T.IntegerType()),
            T.StructField("part", T.LongType()),
            T.StructField("n", T.LongType()),
            T.StructField("r", T.ArrayType(T.DoubleType())),
        ]
    )


def gathered(batches: Iterator[pd.DataFrame], rows: int) -> Iterator[pd.DataFrame]:
    """The rows of all batches in tables of at least ``rows`` rows, but for the last; none is empty."""
    waiting, size = [], 0
    for pdf in batches:
        if not pdf.empty:
            waiting.append(pdf)
            size += len(pdf)
        if size >= rows:
            yield pd.concat(waiting, ignore_index=True)
            waiting, size = [], 0
    if waiting:
        yield pd.concat(waiting, ignore_index=True)


def partial_factors(rows: DataFrame, by: Sequence[str], degree: int = MAX_DEGREE, n_feat: int = 3) -> DataFrame:
    """Per task and (group, fold): the R factor of that task's ``[X | y]`` rows.

    ``rows`` carries ``by``, ``fold``, ``z0..`` and ``y``.  A task holds at most
    one running factor per key plus ``GATHERED_ROWS`` rows and one Arrow batch.
    Where there are many keys, a single batch has few rows of each, and updating
    a factor costs about as much for a few rows as for many."""
    terms = poly_terms(degree, n_feat)
    by = list(by)
    fields = [rows.schema[c] for c in by]
    schema = _r_schema(fields)
    width = len(terms) + 1

    def reduce_partition(batches):
        state: dict[tuple, list] = {}
        part = None
        for pdf in gathered(batches, GATHERED_ROWS):
            if part is None:
                part = int(pdf["part"].iloc[0])
            for key, g in pdf.groupby(by + ["fold"], sort=False, dropna=False):
                prev = state.setdefault(key, [np.zeros((0, width)), 0])
                for start in range(0, len(g), BLOCK_ROWS):
                    prev[0] = _reduce_r([prev[0], _design(g[start:start + BLOCK_ROWS], terms, n_feat)])
                prev[1] += len(g)
        out = []
        for key, (r, n) in state.items():
            full = np.zeros((width, width))
            full[: r.shape[0], :] = r
            out.append((*key, part, n, full.ravel().tolist()))
        if out:
            yield pd.DataFrame(out, columns=by + ["fold", "part", "n", "r"])

    src = rows.select(*by, "fold", *[f"z{i}" for i in range(n_feat)], F.col("y").cast("double").alias("y"),
                      F.spark_partition_id().cast("long").alias("part"))
    return src.mapInPandas(reduce_partition, schema)


def combine_factors(partials: DataFrame, by: Sequence[str], n_partitions: int, fanout: int = TREE_FANOUT) -> DataFrame:
    """Combine per-task factors into one factor per (group, fold).

    A tree of grouped steps: at each level factors whose task ids share
    ``part // fanout^level`` are stacked and re-factorised, so every step
    handles at most ``fanout`` factors (57 x 57 each)."""
    by = list(by)
    schema = partials.schema

    def merge(pdf: pd.DataFrame) -> pd.DataFrame:
        blocks = [np.asarray(r, dtype=np.float64).reshape(int(math.isqrt(len(r))), -1) for r in pdf["r"]]
        r = _reduce_r(blocks)
        width = blocks[0].shape[1]
        full = np.zeros((width, width))
        full[: r.shape[0], :] = r
        row = {c: pdf[c].iloc[0] for c in by + ["fold", "part"]}
        row["n"] = int(pdf["n"].sum())
        row["r"] = full.ravel().tolist()
        return pd.DataFrame([row], columns=schema.fieldNames())

    current = partials
    span = 1
    # each level leaves at most n_partitions / span factors per key; stop once
    # the final merge would see no more than ``fanout`` of them
    while span * fanout < n_partitions:
        span *= fanout
        level = current.withColumn("part", (F.col("part") / F.lit(span)).cast("long") * F.lit(span))
        current = level.groupBy(*by, "fold", "part").applyInPandas(merge, schema)
    final = current.withColumn("part", F.lit(0).cast("long"))
    return final.groupBy(*by, "fold").applyInPandas(merge, schema)


def _solve_prefix(r: np.ndarray, p: int) -> tuple[np.ndarray, int]:
    """Minimum-norm solution of the first ``p`` terms from a factor of [X | y]."""
    a = r[:p, :p]
    b = r[:p, -1]
    coef, _, rank, _ = np.linalg.lstsq(a, b, rcond=None)
    return coef, int(rank)


def coefficient_schema(by_fields: list[T.StructField]) -> T.StructType:
    return T.StructType(
        by_fields
        + [
            T.StructField("model", T.IntegerType()),
            T.StructField("degree", T.IntegerType()),
            T.StructField("n_train", T.LongType()),
            T.StructField("rank", T.IntegerType()),
            T.StructField("coef", T.ArrayType(T.DoubleType())),
        ]
    )


def solve_models(factors: DataFrame, by: Sequence[str], degrees: Sequence[int] = POLY_DEGREES,
                 n_feat: int = 3, folds: int = N_FOLDS) -> DataFrame:
    """Per group, coefficients of every degree for the full model and for each
    leave-one-fold-out model.  Input: one factor per (group, fold); the
    per-group step stacks at most ``folds`` small factors."""
    by = list(by)
    schema = coefficient_schema([factors.schema[c] for c in by])

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        width = int(math.isqrt(len(pdf["r"].iloc[0])))
        per_fold = {
            int(f): (np.asarray(r, dtype=np.float64).reshape(width, width), int(n))
            for f, r, n in zip(pdf["fold"], pdf["r"], pdf["n"])
        }
        key = {c: pdf[c].iloc[0] for c in by}
        out = []
        for model in [FULL_MODEL] + list(range(folds)):
            parts = [(r, n) for f, (r, n) in per_fold.items() if f != model]
            n_rows = sum(n for _, n in parts)
            if n_rows == 0:
                continue
            r = _reduce_r([r for r, _ in parts]) if len(parts) > 1 else parts[0][0]
            full = np.zeros((width, width))
            full[: r.shape[0], :] = r
            for d in degrees:
                coef, rank = _solve_prefix(full, n_terms(d, n_feat))
                out.append({**key, "model": model, "degree": d, "n_train": n_rows, "rank": rank,
                            "coef": coef.tolist()})
        return pd.DataFrame(out, columns=schema.fieldNames())

    return factors.groupBy(*by).applyInPandas(solve, schema)


def fit_polynomial_models(
    keyed: DataFrame,
    by: Sequence[str],
    features: Sequence[str] = MODEL_FEATURES,
    label: str = LABEL,
    degrees: Sequence[int] = POLY_DEGREES,
    standardise: bool = True,
) -> tuple[DataFrame, DataFrame]:
    """Fit every degree for the full training set and each leave-one-fold-out
    split.  ``keyed`` holds cleaned rows with ``is_test`` and ``fold``.

    Returns ``(coefficients, scaling)``; both are small (per group) and are
    checkpointed so later joins read them without recomputation."""
    train = keyed.where(~F.col("is_test"))
    scaling = cut_lineage((feature_scaling if standardise else identity_scaling)(train, list(by), features))
    factors = fold_factors(train, scaling, by, max(degrees), features, label)
    return cut_lineage(solve_models(factors, by, degrees, len(features))), scaling


def fold_factors(rows: DataFrame, scaling: DataFrame, by: Sequence[str], degree: int = MAX_DEGREE,
                 features: Sequence[str] = MODEL_FEATURES, label: str = LABEL) -> DataFrame:
    """One factor per group and fold, and one of the group's holdout rows under ``FULL_MODEL``."""
    by = list(by)
    rows = rows.select(*by, F.coalesce("fold", F.lit(FULL_MODEL)).alias("fold"), *features, F.col(label).alias("y"))
    partials = partial_factors(standardised(rows, maybe_broadcast(scaling), by, features), by, degree, len(features))
    # one factor comes from each task: of the scan, or of a shuffle if the scaling was too large to broadcast
    n_parts = max(rows.rdd.getNumPartitions(), int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return combine_factors(partials, by, n_parts)


def fit_and_score(keyed: DataFrame, by: Sequence[str], degrees: Sequence[int] = POLY_DEGREES,
                  features: Sequence[str] = MODEL_FEATURES, label: str = LABEL) -> tuple[DataFrame, ...]:
    """The models of :func:`fit_polynomial_models` and their errors, from one pass over the rows.

    Returns coefficients, scaling and the two tables of :func:`score_models`."""
    scaling = cut_lineage(feature_scaling(keyed.where(~F.col("is_test")), list(by), features))
    factors = cut_lineage(fold_factors(keyed, scaling, by, max(degrees), features, label))
    coefs = cut_lineage(solve_models(factors.where(F.col("fold") != FULL_MODEL), by, degrees, len(features)))
    return coefs, scaling, *score_models(factors, coefs, by)


# ----------------------------------------------------------------- prediction


def _dot(monomials: Column, coef: Column) -> Column:
    sliced = F.slice(monomials, F.lit(1), F.size(coef))
    return F.aggregate(F.zip_with(sliced, coef, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x)


def predict(
    rows: DataFrame,
    coefs: DataFrame,
    scaling: DataFrame,
    by: Sequence[str],
    model_col: Column,
    degrees: Sequence[int] = POLY_DEGREES,
    features: Sequence[str] = MODEL_FEATURES,
) -> DataFrame:
    """Add ``pred_<d>`` for each degree, using for each row the model named by
    ``model_col`` (FULL_MODEL or the row's own fold for cross-validation).

    The coefficient table is pivoted to one row per (group, model) and joined;
    it is tiny and checked before broadcasting."""
    by = list(by)
    wide = coefs.groupBy(*by, "model").agg(
        *[F.max(F.when(F.col("degree") == d, F.col("coef"))).alias(f"coef_{d}") for d in degrees]
    )
    wide = maybe_broadcast(wide)
    z = standardised(rows.withColumn("model", model_col), maybe_broadcast(scaling), by, features)
    joined = z.join(wide, by + ["model"], "inner")
    mono = monomial_array([F.col(f"z{i}") for i in range(len(features))], max(degrees))
    joined = joined.withColumn("_mono", mono)
    for d in degrees:
        joined = joined.withColumn(f"pred_{d}", _dot(F.col("_mono"), F.col(f"coef_{d}")))
    return joined.drop("_mono", *[f"coef_{d}" for d in degrees], *[c for c in scaling.columns if c not in by],
                       *[f"z{i}" for i in range(len(features))])


def score_models(factors: DataFrame, coefs: DataFrame, by: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Fold scores and holdout scores of every degree.

    A factor R stands for its rows: the squared error of coefficients b on them is
    ``|R [b, -1]|^2``.  So the errors need the factors of :func:`fold_factors`, not the rows.

    Returns ``(fold_scores, test_scores)``:
    fold_scores: by, degree, fold, n, mse (fold rows predicted by the model
    fitted without that fold); test_scores: by, degree, n, mse."""
    by = list(by)
    # a fold is scored by the model without it, and the holdout rows by the full model, which has their number
    tested = factors.select(*by, F.col("fold").alias("model"), "n", "r").join(coefs.select(*by, "model", "degree", "coef"), [*by, "model"])
    keys = [*by, "degree", "model", "n"]

    def errors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            mses = []
            for r, coef, n in zip(pdf["r"], pdf["coef"], pdf["n"]):
                r = np.reshape(r, (math.isqrt(len(r)), -1))
                mses.append(float(np.sum((r[:, :len(coef)] @ coef - r[:, -1]) ** 2)) / n)
            yield pdf[keys].assign(mse=np.array(mses, float))

    schema = T.StructType([*[tested.schema[c] for c in keys], T.StructField("mse", T.DoubleType())])
    scores = tested.mapInPandas(errors, schema)
    folds = scores.where(F.col("model") != FULL_MODEL).select(*by, "degree", F.col("model").alias("fold"), "n", "mse")
    return folds, scores.where(F.col("model") == FULL_MODEL).select(*by, "degree", "n", "mse")


def raw_coefficients(coefs: DataFrame, scaling: DataFrame, by: Sequence[str], n_feat: int = 3) -> DataFrame:
    """Re-express standardised-scale coefficients as coefficients of monomials
    of the raw features: each term prod(((x_i - mu_i) / s_i) ^ e_i) is expanded
    binomially.  One small pandas step per group (a handful of models)."""
    by = list(by)
    joined = coefs.join(scaling, by, "inner")
    schema = T.StructType(
        [coefs.schema[c] for c in by]
        + [
            T.StructField("model", T.IntegerType()),
            T.StructField("degree", T.IntegerType()),
            *[T.StructField(f"e{i}", T.IntegerType()) for i in range(n_feat)],
            T.StructField("scaled_coefficient", T.DoubleType()),
            T.StructField("coefficient", T.DoubleType()),
        ]
    )

    def expand(pdf: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, row in pdf.iterrows():
            d = int(row["degree"])
            terms = poly_terms(d, n_feat)
            mu = [float(row[f"mu{i}"]) for i in range(n_feat)]
            sd = [float(row[f"sd{i}"]) for i in range(n_feat)]
            raw: dict[tuple, float] = {t: 0.0 for t in terms}
            for exps, c in zip(terms, row["coef"]):
                # prod_i ((x_i - mu_i)/s_i)^e_i = prod_i sum_k C(e_i,k) x_i^k (-mu_i)^(e_i-k) / s_i^e_i
                expansions = [{(): c}]
                for i, e in enumerate(exps):
                    nxt = {}
                    for prefix, v in expansions[-1].items():
                        for k in range(e + 1):
                            w = math.comb(e, k) * (-mu[i]) ** (e - k) / sd[i] ** e
                            nxt[prefix + (k,)] = nxt.get(prefix + (k,), 0.0) + v * w
                    expansions.append(nxt)
                for t, v in expansions[-1].items():
                    raw[t] += v
            scaled = dict(zip(terms, row["coef"]))
            for t in terms:
                out.append({**{c: row[c] for c in by}, "model": int(row["model"]), "degree": d,
                            **{f"e{i}": t[i] for i in range(n_feat)},
                            "scaled_coefficient": float(scaled[t]), "coefficient": float(raw[t])})
        return pd.DataFrame(out, columns=schema.fieldNames())

    return joined.groupBy(*by).applyInPandas(expand, schema)
