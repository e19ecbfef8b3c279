"""Comparisons of many polynomial models from one pass over the rows.

A triangular factor R of ``[X | y]`` stands for its rows: the squared error of
coefficients b on them is ``|R [b, -1]|^2``, the factors of two sets of rows
combine to that of both, and leaving out columns leaves out terms.  So a model
can be refitted and tested for any day or set of features without its rows.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import polynomial as poly
from tarmac.operators.cleaning import clean_flights
from tarmac.operators.joins import maybe_broadcast
from tarmac.operators.landing import landed_flights
from tarmac.plans.polynomial_models import BY, all_carriers, load_keyed
from tarmac.schema import CANDIDATE_FEATURES, FLIGHT_COLUMNS, LABEL, MODEL_FEATURES, N_FOLDS
from tarmac.session import cut_lineage, stored
from tarmac.sources.tables import read_flight_lines, read_flights

# ``fold`` of the rows that no day or fold claims; it sorts before any day
HISTORY = -(2**31)
TEST = -1


def fold_factors(rows: DataFrame, scaling: DataFrame, degree: int, features: tuple[str, ...]) -> DataFrame:
    """One factor per carrier and ``fold`` of the rows, with their number ``n``."""
    z = poly.standardised(rows.withColumnRenamed(LABEL, "y"), maybe_broadcast(scaling), BY, features)
    parts = max(rows.rdd.getNumPartitions(), int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return poly.combine_factors(poly.partial_factors(z, BY, degree, len(features)), BY, parts)


def _square(r: np.ndarray) -> np.ndarray:
    size = int(round(len(r) ** 0.5))
    return np.reshape(r, (size, size))


def _fitted(factor: np.ndarray) -> tuple[np.ndarray, int]:
    """Coefficients that fit the rows of a factor, and how many terms they determine."""
    b, _, rank, _ = np.linalg.lstsq(factor[:, :-1], factor[:, -1], rcond=None)
    return b, int(rank)


def _mse(factor: np.ndarray, b: np.ndarray, n: int) -> float:
    return float(np.sum((factor[:, :-1] @ b - factor[:, -1]) ** 2)) / n


def replay_days(days: pd.DataFrame, terms: int) -> pd.DataFrame:
    """Errors of a model of history and of one that learns each day after it was tested on it.

    ``days`` has one carrier's factors, that of ``HISTORY`` among them if there is one."""
    known, size, fixed, errors = np.zeros((0, terms + 1)), 0, None, []
    for day in days.sort_values("fold").itertuples():
        r = _square(day.r)
        if day.fold != HISTORY:
            current = _fitted(known)[0] if size >= terms else None
            errors.append((day.fold, day.n, *[None if b is None else _mse(r, b, day.n) ** 0.5 for b in (fixed, current)]))
        known, size = np.linalg.qr(np.vstack([known, r]), mode="r"), size + day.n
        if day.fold == HISTORY and size >= terms:
            fixed = _fitted(known)[0]
    found = pd.DataFrame(errors, columns=["day", "n", "static_rmse", "retrained_rmse"])
    found.insert(0, "carrier", days["Carrier"].iloc[0])
    return found


def daily_retraining_backtest(spark: SparkSession, tables_dir: str, degree: int = 3) -> DataFrame:
    """Per carrier and landing day, the error of a model fitted once on history and of one refitted each day.

    Landed flights that history has don't count; each other one counts on the day it
    first landed.  No day needs the rows of an earlier one, only the factor of all."""
    history = clean_flights(read_flights(spark, tables_dir))
    landed = landed_flights(read_flight_lines(spark, tables_dir)).join(history, list(FLIGHT_COLUMNS), "left_anti").withColumn(
        "fold", F.unix_date("landing_date"))
    # days that lie together leave each task few factors to keep; the days' limits are drawn from the stored rows
    landed = stored(landed, "landed-flights").repartitionByRange("fold", "Carrier", F.xxhash64(*FLIGHT_COLUMNS))
    columns = [*BY, "fold", *MODEL_FEATURES, LABEL]
    rows = stored(history.withColumn("fold", F.lit(HISTORY)).select(*columns).unionByName(landed.select(*columns)), "flights-by-day")
    factors = fold_factors(rows, cut_lineage(poly.feature_scaling(rows, BY)), degree, MODEL_FEATURES)
    terms = poly.n_terms(degree)
    errors = factors.groupBy(*BY).applyInPandas(
        lambda days: replay_days(days, terms), "carrier string, day int, n long, static_rmse double, retrained_rmse double")
    return errors.select("carrier", F.date_from_unix_date("day").alias("landing_date"), "n", "static_rmse", "retrained_rmse")


def compare_sets(folds: pd.DataFrame, degree: int, features: tuple[str, ...]) -> pd.DataFrame:
    """Errors of one carrier's models of every set of features, from the factors of its folds."""
    parts = {f.fold: (_square(f.r), f.n) for f in folds.itertuples()}
    train = [f for f in range(N_FOLDS) if f in parts]
    terms, scores = poly.poly_terms(degree, len(features)), []
    together = lambda kept: np.linalg.qr(np.vstack([parts[f][0] for f in kept]), mode="r") if kept else None
    models = {left_out: together([f for f in train if f != left_out]) for left_out in [*range(N_FOLDS), TEST]}

    def error(chosen: list[int], fold: int) -> float | None:
        if fold not in parts or models[fold] is None:
            return None
        b, rank = _fitted(models[fold][:, chosen])
        return _mse(parts[fold][0][:, chosen], b, parts[fold][1]) if rank == len(b) else None

    for size in range(1, len(features) + 1):
        for kept in combinations(range(len(features)), size):
            chosen = [i for i, powers in enumerate(terms) if all(i in kept or not e for i, e in enumerate(powers))] + [len(terms)]
            mses, test = [error(chosen, f) for f in range(N_FOLDS)], error(chosen, TEST)
            whole = None not in mses
            scores.append((",".join(features[i] for i in kept), size, float(np.mean(mses)) if whole else None,
                           float(np.mean(np.sqrt(mses))) if whole else None, None if test is None else test**0.5))
    found = pd.DataFrame(scores, columns=["features", "size", "mean_cv_mse", "mean_cv_rmse", "test_rmse"])
    best = found.dropna(subset="mean_cv_mse").sort_values(["mean_cv_mse", "size", "features"]).index[:1]
    found["is_best"] = found.index.isin(best)
    found.insert(0, "Carrier", folds["Carrier"].iloc[0])
    return found.drop(columns="size")


def feature_set_comparison(spark: SparkSession, tables_dir: str, degree: int = 3) -> DataFrame:
    """Per carrier and set of candidate features, the errors of the polynomial model of those features."""
    keyed = load_keyed(spark, tables_dir)
    rows = keyed.select(*BY, F.coalesce("fold", F.lit(TEST)).alias("fold"), *CANDIDATE_FEATURES, LABEL)
    scaling = cut_lineage(poly.feature_scaling(keyed.where("not is_test"), BY, CANDIDATE_FEATURES))
    schema = "Carrier string, features string, mean_cv_mse double, mean_cv_rmse double, test_rmse double, is_best boolean"
    scores = fold_factors(rows, scaling, degree, CANDIDATE_FEATURES).groupBy(*BY).applyInPandas(
        lambda folds: compare_sets(folds, degree, CANDIDATE_FEATURES), schema)
    sets = [",".join(kept) for size in range(1, len(CANDIDATE_FEATURES) + 1) for kept in combinations(CANDIDATE_FEATURES, size)]
    groups = all_carriers(read_flights(spark, tables_dir)).select(*BY, F.explode(F.array(*map(F.lit, sets))).alias("features"))
    return groups.join(scores, [*BY, "features"], "left").fillna(False, ["is_best"]).withColumnRenamed("Carrier", "carrier")
