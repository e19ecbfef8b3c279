"""Whole-table and per-group statistics of flight tables.

All statistics are single aggregations with map-side partial aggregation, so a
carrier holding a large share of the rows is reduced inside each task before
the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.operators.cleaning import bounds_predicate, complete_rows
from tarmac.schema import CANDIDATE_FEATURES, DEFAULT_DAY_BOUNDS, FLIGHT_COLUMNS, LABEL


def _unpivot(df: DataFrame, by: Sequence[str], name_col: str, entries: dict[str, dict[str, Column]]):
    """Turn per-name column groups into rows ``(by..., name_col, fields...)``."""
    structs = [
        F.struct(F.lit(name).alias(name_col), *[c.alias(k) for k, c in fields.items()])
        for name, fields in entries.items()
    ]
    return df.select(*by, F.inline(F.array(*structs)))


def pearson(x: str, y: str) -> Column:
    """Pearson r of ``x`` and ``y`` over pairs where both are non-null.

    Built from the regression aggregates (numerically stable co-moments).
    Gives null, never an error, when fewer than two pairs exist or either
    column is constant; the result is clamped to [-1, 1] against rounding.
    """
    sxy = F.regr_sxy(F.col(y), F.col(x))
    sxx = F.regr_sxx(F.col(y), F.col(x))
    syy = F.regr_syy(F.col(y), F.col(x))
    denom = F.sqrt(sxx * syy)
    defined = (denom > 0) & (F.regr_count(F.col(y), F.col(x)) >= 2)
    # greatest/least skip nulls, so the clamp sits inside the condition.
    return F.when(defined, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), sxy / denom)))


def correlations(
    df: DataFrame,
    features: Sequence[str] = CANDIDATE_FEATURES,
    label: str = LABEL,
    by: Sequence[str] = (),
) -> DataFrame:
    """One row per (group, feature): ``n`` non-null pairs and Pearson ``r``.

    One pass over the data for all features at once."""
    aggs = []
    for f in features:
        aggs.append(F.regr_count(F.col(label), F.col(f)).alias(f"n__{f}"))
        aggs.append(pearson(f, label).alias(f"r__{f}"))
    wide = df.groupBy(*by).agg(*aggs)
    entries = {f: {"n": F.col(f"n__{f}"), "r": F.col(f"r__{f}")} for f in features}
    return _unpivot(wide, list(by), "feature", entries)


def rank_features(corr: DataFrame, top: int = 3, by: Sequence[str] = ()) -> DataFrame:
    """Rank features by |r| descending, null r last, ties by feature name.

    Adds ``rank`` (1..n without gaps) and ``selected`` (rank <= top)."""
    w = Window.partitionBy(*by).orderBy(
        F.abs(F.col("r")).desc_nulls_last(), F.col("feature").asc()
    )
    ranked = corr.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.withColumn("selected", F.col("rank") <= F.lit(top))


def regression_metrics(
    df: DataFrame, label: str, prediction: str, by: Sequence[str] = ()
) -> DataFrame:
    """``n``, ``mse`` (mean squared error in double precision) and ``rmse``."""
    err = F.col(label).cast("double") - F.col(prediction).cast("double")
    out = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.avg(err * err).alias("mse")
    )
    return out.withColumn("rmse", F.sqrt("mse"))


QUANTILE_LEVELS = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def approx_quantiles(
    df: DataFrame,
    measures: Sequence[str],
    levels: Sequence[float] = QUANTILE_LEVELS,
    by: Sequence[str] = (),
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate quantiles per group and measure, values taken from the data.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so the
    aggregation is partial/final like a sum; rank error is at most n/accuracy.
    """
    aggs = [F.count(F.lit(1)).alias("n")]
    for m in measures:
        aggs.append(F.percentile_approx(m, list(levels), accuracy).alias(f"q__{m}"))
    wide = df.groupBy(*by).agg(*aggs)
    entries = {
        m: {"n": F.col("n"), "values": F.arrays_zip(F.array(*[F.lit(float(q)) for q in levels]).alias("q"), F.col(f"q__{m}").alias("value"))}
        for m in measures
    }
    long = _unpivot(wide, list(by), "measure", entries)
    return long.select(*by, "measure", F.inline("values"), "n").select(
        *by, "measure", F.col("q").cast("double").alias("q"), "n", F.col("value").cast("int").alias("value")
    )


def approx_distinct_complete_rows(df: DataFrame, by: Sequence[str] = ("Carrier",), rsd: float = 0.01) -> DataFrame:
    """Exact row count and a HyperLogLog++ estimate of distinct complete rows.

    The sketch is a fixed-size mergeable aggregate, so no group's rows are ever
    gathered in one place.  ``rsd`` is the target relative standard deviation.
    """
    complete = complete_rows(FLIGHT_COLUMNS)
    row = F.when(complete, F.xxhash64(*[F.col(c) for c in FLIGHT_COLUMNS]))
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(row, rsd).cast("bigint").alias("distinct_estimate"),
    )


def cleaning_funnel(df: DataFrame, by: str = "Carrier", bounds=DEFAULT_DAY_BOUNDS) -> DataFrame:
    """Per carrier code as stored: rows, distinct rows, complete distinct rows
    and complete distinct rows within the day bounds.

    Two aggregations: the first collapses exact repeats (partially, per task),
    the second counts per carrier."""
    distinct = df.groupBy(*FLIGHT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    complete = complete_rows(FLIGHT_COLUMNS)
    in_range = complete & bounds_predicate(bounds)
    return distinct.groupBy(F.col(by).alias("carrier")).agg(
        F.sum("copies").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).cast("bigint").alias("n_distinct"),
        F.count(F.when(complete, 1)).cast("bigint").alias("n_complete"),
        F.count(F.when(in_range, 1)).cast("bigint").alias("n_in_range"),
    )
