"""Polynomial least-squares jobs: features, fits, fold scores and sweeps.

Every job works per carrier group; single-carrier jobs filter first and run
the same plan, so a run over all carriers equals separate runs per carrier.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.operators import polynomial as poly
from tarmac.operators.cleaning import carrier_filter, clean_flights
from tarmac.operators.split import assign_split
from tarmac.schema import DEFAULT_CARRIER, MODEL_FEATURES, N_FOLDS, POLY_DEGREES
from tarmac.session import cut_lineage
from tarmac.sources.tables import read_flights

BY = ["Carrier"]


def keyed_flights(flights: DataFrame, carrier: str | None = None) -> DataFrame:
    """Cleaned flights (of one carrier, or all) with row_key, is_test and fold,
    materialised once in the shared checkpoint folder for reuse."""
    if carrier is not None:
        flights = carrier_filter(flights, carrier)
    return cut_lineage(assign_split(clean_flights(flights)))


def load_keyed(spark: SparkSession, tables_dir: str, carrier: str | None = None) -> DataFrame:
    return keyed_flights(read_flights(spark, tables_dir), carrier)


def all_carriers(flights: DataFrame) -> DataFrame:
    """Every carrier code in the flight table, also those without a clean row."""
    return flights.select(*BY).where(F.col("Carrier").isNotNull()).distinct()


def _degree_grid(groups: DataFrame, degrees: Sequence[int]) -> DataFrame:
    return groups.select(*BY, F.explode(F.array(*[F.lit(d) for d in degrees])).alias("degree"))


def sweep_tables(keyed: DataFrame, degrees: Sequence[int] = POLY_DEGREES,
                 features: Sequence[str] = MODEL_FEATURES):
    """Fit and score all degrees; returns (coefs, scaling, fold_scores, test_scores)."""
    coefs, scaling, fold_scores, test_scores = poly.fit_and_score(keyed, BY, degrees, features)
    return coefs, scaling, cut_lineage(fold_scores), cut_lineage(test_scores)


def summarise_sweep(keyed: DataFrame, fold_scores: DataFrame, test_scores: DataFrame,
                    degrees: Sequence[int] = POLY_DEGREES, groups: DataFrame | None = None) -> DataFrame:
    """Per group (those of ``keyed``, unless ``groups`` are given) and degree: cv_mse (mean of the five fold MSEs, null when a
    fold cannot be scored), mean_cv_rmse, test_mse, test_rmse, is_best."""
    cv = fold_scores.groupBy(*BY, "degree").agg(
        F.count(F.col("mse")).alias("_folds"),
        F.avg("mse").alias("_cv_mse"),
        F.avg(F.sqrt("mse")).alias("_cv_rmse"),
    )
    cv = cv.select(
        *BY, "degree",
        F.when(F.col("_folds") == N_FOLDS, F.col("_cv_mse")).alias("cv_mse"),
        F.when(F.col("_folds") == N_FOLDS, F.col("_cv_rmse")).alias("mean_cv_rmse"),
    )
    test = test_scores.select(*BY, "degree", F.col("mse").alias("test_mse"))
    grid = _degree_grid(groups or keyed.select(*BY).distinct(), degrees)
    out = grid.join(cv, BY + ["degree"], "left").join(test, BY + ["degree"], "left")
    out = out.withColumn("test_rmse", F.sqrt("test_mse"))
    w = Window.partitionBy(*BY).orderBy(F.col("cv_mse").asc_nulls_last(), F.col("degree").asc())
    return out.withColumn("is_best", (F.row_number().over(w) == 1) & F.col("cv_mse").isNotNull())


# ------------------------------------------------------------------ queries


def polynomial_features(spark: SparkSession, tables_dir: str, carrier: str = DEFAULT_CARRIER,
                        degree: int = 3) -> DataFrame:
    """All monomials of the three model features up to ``degree`` for one
    carrier's cleaned rows, in long form keyed by row_key and exponents."""
    keyed = assign_split(clean_flights(carrier_filter(read_flights(spark, tables_dir), carrier)))
    long = poly.monomial_rows(keyed, MODEL_FEATURES, degree)
    return long.select("row_key", F.col("e0").alias("e_origin"), F.col("e1").alias("e_dest"),
                       F.col("e2").alias("e_dep"), "value")


def linear_fit(spark: SparkSession, tables_dir: str, carrier: str = DEFAULT_CARRIER) -> DataFrame:
    """Ordinary least-squares line (intercept and three slopes) on all
    training rows of one carrier, on the raw feature scale."""
    keyed = load_keyed(spark, tables_dir, carrier)
    coefs, _ = poly.fit_polynomial_models(keyed, BY, degrees=[1], standardise=False)
    full = coefs.where((F.col("model") == poly.FULL_MODEL) & (F.col("degree") == 1))
    names = ["intercept", *MODEL_FEATURES]
    structs = [F.struct(F.lit(n).alias("term"), F.col("coef")[i].alias("coefficient")) for i, n in enumerate(names)]
    return full.select(F.inline(F.array(*structs)))


def linear_predict(spark: SparkSession, tables_dir: str, carrier: str = DEFAULT_CARRIER,
                   degree: int = 3) -> DataFrame:
    """Holdout predictions of the degree-``degree`` model fitted on all of one
    carrier's training rows."""
    keyed = load_keyed(spark, tables_dir, carrier)
    coefs, scaling = poly.fit_polynomial_models(keyed, BY, degrees=[degree])
    test = keyed.where(F.col("is_test"))
    pred = poly.predict(test, coefs, scaling, BY, F.lit(poly.FULL_MODEL), [degree])
    return pred.select("row_key", F.col(f"pred_{degree}").alias("prediction"))


def kfold_scores(spark: SparkSession, tables_dir: str, carrier: str = DEFAULT_CARRIER) -> DataFrame:
    """Per degree and fold: the fold's training rows, MSE and RMSE of the model
    fitted on the other four folds."""
    keyed = load_keyed(spark, tables_dir, carrier)
    _, _, fold_scores, _ = sweep_tables(keyed)
    return fold_scores.select("degree", "fold", "n", "mse", F.sqrt("mse").alias("rmse"))


def cv_summary(spark: SparkSession, tables_dir: str, carrier: str = DEFAULT_CARRIER) -> DataFrame:
    """Per degree: unweighted means of the fold RMSEs and of the fold MSEs."""
    keyed = load_keyed(spark, tables_dir, carrier)
    _, _, fold_scores, _ = sweep_tables(keyed)
    return fold_scores.groupBy("degree").agg(
        F.avg(F.sqrt("mse")).alias("mean_cv_rmse"), F.avg("mse").alias("mean_cv_mse")
    )


def degree_sweep_for(keyed: DataFrame, groups: DataFrame | None = None) -> DataFrame:
    _, _, fold_scores, test_scores = sweep_tables(keyed)
    return summarise_sweep(keyed, fold_scores, test_scores, groups=groups)


def polynomial_degree_sweep(spark: SparkSession, tables_dir: str, carrier: str = DEFAULT_CARRIER) -> DataFrame:
    """Degrees 1..5 for one carrier: cv_mse, test_mse, test_rmse and the best
    degree by cv_mse (lower degree on ties)."""
    keyed = load_keyed(spark, tables_dir, carrier)
    return degree_sweep_for(keyed).select("degree", "cv_mse", "test_mse", "test_rmse", "is_best")


def per_carrier_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The degree sweep for every carrier code at once."""
    keyed = load_keyed(spark, tables_dir)
    return degree_sweep_for(keyed, all_carriers(read_flights(spark, tables_dir))).select(
        F.col("Carrier").alias("carrier"), "degree", "cv_mse", "test_mse", "test_rmse", "is_best"
    )


def polynomial_coefficients(spark: SparkSession, tables_dir: str, carrier: str = DEFAULT_CARRIER,
                            degree: int = 3) -> DataFrame:
    """Coefficients of the degree-``degree`` model fitted on all of one
    carrier's training rows, one row per monomial, on the raw feature scale
    and on the standardised scale the fit uses (with the scaling applied)."""
    keyed = load_keyed(spark, tables_dir, carrier)
    coefs, scaling = poly.fit_polynomial_models(keyed, BY, degrees=[degree])
    full = coefs.where(F.col("model") == poly.FULL_MODEL)
    raw = poly.raw_coefficients(full, scaling, BY)
    return raw.select(
        F.col("Carrier").alias("carrier"), "degree",
        F.col("e0").alias("e_origin"), F.col("e1").alias("e_dest"), F.col("e2").alias("e_dep"),
        "coefficient", "scaled_coefficient",
    )
