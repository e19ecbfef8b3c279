"""Departure status tables and arrival-delay scoring of current departures."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import polynomial as poly
from tarmac.operators.departures import STATUS_COLUMNS, STATUS_ORDER, current_status, merge_status
from tarmac.plans.polynomial_models import BY, keyed_flights
from tarmac.schema import DEFAULT_CARRIER, MODEL_FEATURES
from tarmac.session import new_work_dir
from tarmac.sources.tables import read_departure_reports, read_flights


def upsert_status_table(spark: SparkSession, table_dir: str, version: int, batch: DataFrame) -> int:
    """Merge ``batch`` into the status table kept under ``table_dir``.

    Each merge writes a new version folder (``v=<n+1>``) from version n plus
    the batch, so a failed merge leaves the previous version intact and a
    re-run of the same merge rewrites the same version.  Returns the new
    version number."""
    cols = list(STATUS_COLUMNS)
    if version > 0:
        status = spark.read.parquet(f"{table_dir}/v={version}")
    else:
        status = batch.limit(0).select(*cols)
    merged = merge_status(status, batch)
    merged.write.mode("overwrite").parquet(f"{table_dir}/v={version + 1}")
    return version + 1


def departure_status_upsert(spark: SparkSession, tables_dir: str, table_dir: str | None = None,
                            batches: int = 1) -> DataFrame:
    """Merge all departure reports into a status table, one row per departure.

    Reports are merged in ``batches`` batches (split by a hash of the row); the
    merge is order- and batching-independent, so the result is the same for
    any split."""
    table_dir = table_dir or new_work_dir(spark, "departure-status")
    reports = read_departure_reports(spark, tables_dir).select(*STATUS_COLUMNS)
    version = 0
    if batches <= 1:
        version = upsert_status_table(spark, table_dir, version, reports)
    else:
        bucket = F.pmod(F.xxhash64(*[F.col(c) for c in STATUS_COLUMNS]), F.lit(batches))
        for b in range(batches):
            version = upsert_status_table(spark, table_dir, version, reports.where(bucket == b))
    return spark.read.parquet(f"{table_dir}/v={version}").select(*STATUS_COLUMNS)


def departure_status_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per departure, its distinct reports and how the departure delay changed from the first to the last."""
    at = F.struct("reported_at", "DepDelay")
    spans = read_departure_reports(spark, tables_dir).distinct().groupBy("departure_id").agg(
        F.count("*").alias("reports"), F.min(at)["DepDelay"].alias("first_dep_delay"), F.max(at)["DepDelay"].alias("last_dep_delay"))
    return spans.withColumn("delay_change", F.col("last_dep_delay").cast("long") - F.col("first_dep_delay"))


def departure_status_as_of(spark: SparkSession, tables_dir: str, leads: Sequence[int] = (60, 30, 10)) -> DataFrame:
    """What was known of each departure some minutes before its last report.

    One row per departure and lead, also where nothing was reported by then.  The
    reports are read once for all leads, and each task reduces its own first, so
    that a departure with many reports holds up no other."""
    reports = read_departure_reports(spark, tables_dir).select(*STATUS_COLUMNS)
    final = current_status(reports).select("departure_id", F.struct("reported_at", "DepDelay").alias("final"))
    status = F.struct(*STATUS_ORDER)
    known = reports.join(final, "departure_id").groupBy("departure_id", "final").agg(*[
        F.max(F.when(F.col("reported_at") <= F.col("final.reported_at") - F.expr(f"interval {lead} minutes"), status)).alias(str(lead))
        for lead in leads])
    each = F.array(*[F.struct(F.lit(lead).alias("lead_minutes"), F.col(f"`{lead}`").alias("known")) for lead in leads])
    return known.select("departure_id", "final", F.inline(each)).select(
        "departure_id", "lead_minutes", F.col("known.reported_at").alias("known_at"), F.col("known.DepDelay").alias("known_dep_delay"),
        F.col("final.DepDelay").alias("final_dep_delay"),
        (F.col("known.DepDelay").cast("long") - F.col("final.DepDelay")).alias("error_minutes"))


def fit_departure_model(flights: DataFrame, carrier: str, degree: int) -> tuple[DataFrame, DataFrame]:
    """Coefficients (full training model) and scaling of the degree-``degree``
    polynomial model of one carrier's historical flights."""
    keyed = keyed_flights(flights, carrier)
    coefs, scaling = poly.fit_polynomial_models(keyed, BY, degrees=[degree])
    return coefs.where(F.col("model") == poly.FULL_MODEL), scaling


def score_status(status: DataFrame, coefs: DataFrame, scaling: DataFrame, carrier: str, degree: int) -> DataFrame:
    """Predicted arrival delay of each status row of ``carrier`` with complete
    model features."""
    rows = status.where(F.col("Carrier") == F.lit(carrier))
    for f in MODEL_FEATURES:
        rows = rows.where(F.col(f).isNotNull())
    pred = poly.predict(rows, coefs, scaling, BY, F.lit(poly.FULL_MODEL), [degree])
    return pred.select("departure_id", F.col(f"pred_{degree}").alias("predicted_arr_delay"))


def save_model(coefs: DataFrame, scaling: DataFrame, model_dir: str) -> None:
    """Persist a fitted model (coefficients and scaling) as two small tables."""
    coefs.write.mode("overwrite").parquet(f"{model_dir}/coefficients")
    scaling.write.mode("overwrite").parquet(f"{model_dir}/scaling")


def load_model(spark: SparkSession, model_dir: str) -> tuple[DataFrame, DataFrame]:
    return spark.read.parquet(f"{model_dir}/coefficients"), spark.read.parquet(f"{model_dir}/scaling")


def departure_delay_scoring(spark: SparkSession, tables_dir: str, carrier: str = DEFAULT_CARRIER,
                            degree: int = 3) -> DataFrame:
    """Arrival-delay predictions for the current status of every departure of
    one carrier, from a polynomial model of its historical flights."""
    coefs, scaling = fit_departure_model(read_flights(spark, tables_dir), carrier, degree)
    status = current_status(read_departure_reports(spark, tables_dir))
    return score_status(status, coefs, scaling, carrier, degree)
