"""Regression trees of arrival delay, a model family beside neighbours and polynomials."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.operators.cleaning import clean_flights
from tarmac.operators.split import assign_split
from tarmac.operators.trees import FULL_TREE, tree_scores
from tarmac.plans.polynomial_models import BY, all_carriers
from tarmac.schema import N_FOLDS
from tarmac.sources.tables import read_flights

MAX_DEPTH = 8


def per_carrier_tree_models(spark: SparkSession, tables_dir: str, max_depth: int = MAX_DEPTH) -> DataFrame:
    """Per carrier and depth, the errors of trees over five folds and on the test rows.

    The best depth has the least mean squared error over the folds, the smaller one
    on ties; trees that no longer change tie but for rounding."""
    scores = tree_scores(assign_split(clean_flights(read_flights(spark, tables_dir))), BY, max_depth)
    fold = F.when(F.col("tree") != FULL_TREE, F.col("mse"))
    errors = scores.groupBy(*BY, "depth").agg(
        F.count(fold).alias("folds"), F.avg(fold).alias("mse"), F.avg(F.sqrt(fold)).alias("rmse"),
        F.max(F.when(F.col("tree") == FULL_TREE, F.sqrt("mse"))).alias("test_rmse"))
    whole = lambda c: F.when(F.col("folds") == N_FOLDS, F.col(c))
    groups = all_carriers(read_flights(spark, tables_dir)).withColumn("depth", F.explode(F.sequence(F.lit(1), F.lit(max_depth))))
    rows = groups.join(errors, [*BY, "depth"], "left").select(
        F.col("Carrier").alias("carrier"), "depth", whole("mse").alias("mean_cv_mse"), whole("rmse").alias("mean_cv_rmse"), "test_rmse")
    group = Window.partitionBy("carrier")
    good = F.col("mean_cv_mse") <= F.min("mean_cv_mse").over(group) * (1 + 1e-12)
    return rows.withColumn("good", good).withColumn(
        "is_best", F.coalesce(F.col("good") & (F.col("depth") == F.min(F.when(F.col("good"), F.col("depth"))).over(group)), F.lit(False))
    ).drop("good")
