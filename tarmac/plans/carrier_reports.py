"""One carrier's analysis as three saved reports, from a flight table or CSV files.

All reports have the same columns: ``report``, ``setting`` (a feature, k or
degree), ``score`` (its correlation, or the mean of the fold RMSEs),
``test_rmse`` and ``chosen``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import polynomial, stats
from tarmac.plans import knn_models, polynomial_models
from tarmac.plans.polynomial_models import BY, keyed_flights
from tarmac.schema import DEFAULT_CARRIER
from tarmac.session import new_work_dir
from tarmac.sources.csv_files import read_landed_csv_with_rejects

REPORTS = ("correlation", "knn", "polynomial")
COLUMNS = ("setting", "score", "test_rmse", "chosen")


def correlation_scores(keyed: DataFrame, carrier: str) -> DataFrame:
    """The correlation of each candidate feature with arrival delay."""
    return stats.correlations(keyed).select(
        F.col("feature").alias("setting"), F.col("r").alias("score"), F.lit(None).cast("double").alias("test_rmse"),
        F.lit(None).cast("boolean").alias("chosen"))


def knn_scores(keyed: DataFrame, carrier: str) -> DataFrame:
    """Cross-validated and holdout error for each number of neighbours."""
    _, folds, tests = knn_models.knn_tables(keyed)
    groups = keyed.sparkSession.createDataFrame([(carrier,)], "Carrier string")
    grid = knn_models.summarise_grid(keyed, folds, groups=groups)
    return grid.join(tests.select(*BY, "k", F.sqrt("mse").alias("test_rmse")), [*BY, "k"], "left").select(
        F.col("k").cast("string").alias("setting"), F.col("mean_cv_rmse").alias("score"), "test_rmse",
        F.col("is_best").alias("chosen"))


def polynomial_scores(keyed: DataFrame, carrier: str) -> DataFrame:
    """Cross-validated and holdout error for each degree; null where a fit has fewer rows than terms."""
    _, _, folds, tests = polynomial_models.sweep_tables(keyed)
    # at most one count per fold
    sizes = [r["count"] for r in keyed.where("not is_test").groupBy("fold").count().collect()]
    terms = F.create_map(*[F.lit(x) for d in polynomial.POLY_DEGREES for x in (d, polynomial.n_terms(d))])[F.col("degree")]
    groups = keyed.sparkSession.createDataFrame([(carrier,)], "Carrier string")
    sweep = polynomial_models.summarise_sweep(
        keyed, folds.where(terms <= sum(sizes) - max(sizes, default=0)), tests.where(terms <= sum(sizes)), groups=groups)
    return sweep.select(F.col("degree").cast("string").alias("setting"), F.col("mean_cv_rmse").alias("score"),
                        "test_rmse", F.col("is_best").alias("chosen"))


def save_reports(flights: DataFrame, out_dir: str, carrier: str = DEFAULT_CARRIER,
                 reports: Sequence[str] = REPORTS) -> DataFrame:
    """Write the named reports of one carrier to ``<out_dir>/report=<name>`` and read them back.

    A report that is there already is replaced; others stay."""
    make = dict(zip(REPORTS, (correlation_scores, knn_scores, polynomial_scores)))
    keyed = keyed_flights(flights, carrier)
    for name in reports:
        make[name](keyed, carrier).select(*COLUMNS).coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/report={name}")
    saved = flights.sparkSession.read.option("basePath", out_dir).parquet(*[f"{out_dir}/report={name}" for name in reports])
    return saved.select("report", *COLUMNS)


def csv_carrier_reports(spark: SparkSession, csv_path: str, carrier: str = DEFAULT_CARRIER,
                        out_dir: str | None = None) -> DataFrame:
    """All reports of one carrier from header CSV files.

    Lines with an unreadable number are written to ``<out_dir>/rejected``."""
    out_dir = out_dir or new_work_dir(spark, "carrier-reports")
    flights, rejected = read_landed_csv_with_rejects(spark, csv_path)
    rejected.write.mode("overwrite").parquet(f"{out_dir}/rejected")
    return save_reports(flights, f"{out_dir}/reports", carrier)
