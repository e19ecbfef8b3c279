"""Bounds that a share of arrival delays stays under, so that a prediction comes with its risk."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.joins import maybe_broadcast
from tarmac.operators.quantiles import fit_quantiles, quantile_loss
from tarmac.plans.polynomial_models import BY, load_keyed
from tarmac.schema import LABEL, MODEL_FEATURES


def delay_bound_models(spark: SparkSession, tables_dir: str, levels: Sequence[float] = (0.5, 0.9)) -> DataFrame:
    """Per carrier and level, the linear bound of arrival delay, its losses and how many test rows it covers."""
    keyed = load_keyed(spark, tables_dir)
    fits = fit_quantiles(keyed.where("not is_test"), BY, MODEL_FEATURES, LABEL, levels)
    names = ["intercept", "w_origin", "w_dest", "w_dep"]
    planes = fits.select(*BY, "q", F.explode("fits").alias("w")).select(*BY, "q", *[F.col("w")[i].alias(n) for i, n in enumerate(names)])
    bound = F.col("intercept")
    for name, feature in zip(names[1:], MODEL_FEATURES):
        bound = bound + F.col(name) * F.col(feature)
    scored = keyed.join(maybe_broadcast(planes), BY).withColumn("bound", bound).withColumn(
        "loss", quantile_loss(F.col(LABEL) - F.col("bound"), F.col("q")))
    on = lambda test, value: F.avg(F.when(F.col("is_test") == test, value))
    scores = scored.groupBy(*BY, "q", *names).agg(
        F.count_if(~F.col("is_test")).alias("train_rows"), on(False, F.col("loss")).alias("train_loss"),
        on(True, F.col("loss")).alias("test_loss"), on(True, (F.col(LABEL) <= F.col("bound")).cast("double")).alias("test_coverage"))
    columns = ["train_rows", *names, "train_loss", "test_loss", "test_coverage"]
    best = F.min(F.struct("train_loss", *[c for c in columns if c != "train_loss"])).alias("best")
    return scores.groupBy(*BY, "q").agg(best).select(F.col("Carrier").alias("carrier"), "q", *[f"best.{c}" for c in columns])
