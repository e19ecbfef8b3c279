"""Outlying delays, the likelihood of late arrivals, and pooled models."""

from __future__ import annotations

import logging

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import polynomial as poly
from tarmac.operators.cleaning import clean_flights
from tarmac.operators.departures import current_status
from tarmac.operators.joins import maybe_broadcast
from tarmac.plans.polynomial_models import BY, all_carriers, load_keyed
from tarmac.schema import DEFAULT_CARRIER, FLIGHT_COLUMNS, LABEL, MODEL_FEATURES
from tarmac.session import new_work_dir, stored
from tarmac.sources.tables import read_departure_reports, read_flights

log = logging.getLogger(__name__)


def with_delay_bounds(clean: DataFrame, factor: int = 3) -> DataFrame:
    """Add ``change``, the delay gained in the air, and the carrier's bounds for it.

    The bounds lie ``factor`` quartile distances outside the first and third
    quartile, so that a few entry errors don't move them."""
    changed = clean.withColumn("change", F.col("ArrDelay").cast("long") - F.col("DepDelay"))
    quartile = lambda p: F.expr(f"percentile_disc({p}) WITHIN GROUP (ORDER BY change)").cast("long")
    bounds = changed.groupBy(*BY).agg(quartile(0.25).alias("q1"), quartile(0.75).alias("q3"))
    spread = factor * (F.col("q3") - F.col("q1"))
    bounds = bounds.select(*BY, (F.col("q1") - spread).alias("lower"), (F.col("q3") + spread).alias("upper"))
    return changed.join(maybe_broadcast(stored(bounds, "delay-bounds")), BY).select(*FLIGHT_COLUMNS, "change", "lower", "upper")


def delay_outlier_quarantine(spark: SparkSession, tables_dir: str, factor: int = 3, out_dir: str | None = None) -> DataFrame:
    """Clean flights whose arrival delay doesn't fit their departure delay.

    The other clean flights are written to ``<out_dir>/clean``, the table to fit
    models on, and the outliers beside them."""
    out_dir = out_dir or new_work_dir(spark, "delay-outliers")
    # the bounds and both tables below come from the same clean flights
    clean = stored(clean_flights(read_flights(spark, tables_dir)), "clean-flights")
    rows = with_delay_bounds(clean, factor)
    rows.where("change between lower and upper").select(*FLIGHT_COLUMNS).write.parquet(f"{out_dir}/clean")
    rows.where("change not between lower and upper").write.parquet(f"{out_dir}/outliers")
    return spark.read.schema(rows.schema).parquet(f"{out_dir}/outliers")


def late_likelihood(train: DataFrame, late_minutes: int) -> Column:
    """A logistic model of late arrival, as an expression over the model features."""
    labelled = train.select(*[F.col(f).cast("double") for f in MODEL_FEATURES],
                            (F.col(LABEL) > late_minutes).cast("double").alias("label"))
    if labelled.isEmpty():
        return F.lit(0.5)
    rows = VectorAssembler(inputCols=list(MODEL_FEATURES), outputCol="features").transform(labelled)
    model = LogisticRegression(maxIter=500, tol=1e-10, family="binomial").fit(rows)
    z = F.lit(float(model.intercept))
    for feature, weight in zip(MODEL_FEATURES, model.coefficients):
        z = z + F.col(feature) * F.lit(float(weight))
    return 1 / (1 + F.exp(-z))


def delay_likelihood_scoring(spark: SparkSession, tables_dir: str, carrier: str = DEFAULT_CARRIER,
                             late_minutes: int = 15) -> DataFrame:
    """How likely each current departure of a carrier is to arrive more than ``late_minutes`` late."""
    keyed = load_keyed(spark, tables_dir, carrier)
    likelihood = late_likelihood(keyed.where("not is_test"), late_minutes)
    late = (F.col(LABEL) > late_minutes).cast("double")
    check = keyed.where("is_test").agg(F.avg((likelihood - late) ** 2), F.avg(likelihood), F.avg(late)).first()
    log.info("late arrivals on test rows: squared error %s, mean likelihood %s, share late %s", *check)
    status = current_status(read_departure_reports(spark, tables_dir)).where(F.col("Carrier") == carrier)
    return status.dropna(subset=list(MODEL_FEATURES)).select("departure_id", likelihood.alias("late_likelihood"))


def pooled_model_comparison(spark: SparkSession, tables_dir: str, degree: int = 3) -> DataFrame:
    """Per carrier, the test error of its own model and of one model for all carriers."""
    keyed = load_keyed(spark, tables_dir).withColumn("pool", F.lit(0))
    rows = keyed.where("is_test")
    for by, name in ((BY, "own"), (["pool"], "pooled")):
        coefs, scaling = poly.fit_polynomial_models(keyed, by, degrees=[degree])
        rows = poly.predict(rows, coefs, scaling, by, F.lit(poly.FULL_MODEL), [degree]).drop("model").withColumnRenamed(
            f"pred_{degree}", name)
    rmse = lambda name: F.sqrt(F.avg((F.col(name) - F.col(LABEL)) ** 2)).alias(name)
    errors = rows.groupBy(*BY).agg(rmse("own"), rmse("pooled"))
    counts = keyed.groupBy(*BY).agg(F.count_if(~F.col("is_test")).alias("train_rows"), F.count_if("is_test").alias("test_rows"))
    terms, all_rows = poly.n_terms(degree), keyed.where("not is_test").count()
    return (all_carriers(read_flights(spark, tables_dir)).join(counts, BY, "left").join(errors, BY, "left")
            .fillna(0, ["train_rows", "test_rows"]).select(
                F.col("Carrier").alias("carrier"), "train_rows", "test_rows",
                F.when(F.col("train_rows") >= terms, F.col("own")).alias("own_rmse"),
                F.when(F.lit(all_rows >= terms), F.col("pooled")).alias("pooled_rmse"))
            .withColumn("pooled_better", F.col("pooled_rmse") < F.col("own_rmse")))
