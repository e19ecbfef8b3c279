"""Streaming jobs over departure status reports: scoring, and the spans of each status.

Reports arrive as Parquet files in any order.  For scoring, a streaming aggregation keeps
each departure's status as ``max(struct(...))`` (see
:mod:`tarmac.operators.departures`), so a late, older report never replaces a
newer one.  Every micro-batch scores the departures whose status changed with
a model fitted beforehand and writes them into a batch folder; the current
prediction of a departure is its row from the latest batch.  A status that
can no longer be scored (other carrier, missing feature) is written with a
null prediction, which removes the departure from the current view.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.operators.departures import STATUS_COLUMNS, current_status, status_spans
from tarmac.plans.departures import load_model, score_status
from tarmac.session import stored
from tarmac.streaming.landing import _start, latest_per_key, read_batches

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("departure_id", T.LongType(), False),
        T.StructField("reported_at", T.TimestampType(), False),
        T.StructField("DayofMonth", T.IntegerType(), True),
        T.StructField("DayOfWeek", T.IntegerType(), True),
        T.StructField("Carrier", T.StringType(), True),
        T.StructField("OriginAirportID", T.IntegerType(), True),
        T.StructField("DestAirportID", T.IntegerType(), True),
        T.StructField("DepDelay", T.IntegerType(), True),
    ]
)


def _reports(spark: SparkSession, reports_dir: str, files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(REPORT_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    return reader.parquet(reports_dir).select(*STATUS_COLUMNS)


def interval_stream(spark: SparkSession, reports_dir: str, out_dir: str, checkpoint_dir: str, files_per_trigger: int | None = None,
                    available_now: bool = True, interval: str = "1 minute"):
    """Keep the spans in which each status of a departure was valid, as reports arrive.

    The state holds each departure's distinct reports, so a report can be late by any
    time.  A batch writes all spans of the departures that it changed into its own
    folder; they replace those of earlier batches, also where a late report splits one."""
    known = _reports(spark, reports_dir, files_per_trigger).groupBy("departure_id").agg(
        F.collect_set(F.struct(*STATUS_COLUMNS[1:])).alias("reports"))

    def write(batch: DataFrame, batch_id: int) -> None:
        spans = status_spans(batch.select("departure_id", F.inline("reports")))
        spans.write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}")

    return _start(known.writeStream.outputMode("update").foreachBatch(write), checkpoint_dir, available_now, interval)


def read_intervals(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current spans: those that the latest batch with the departure wrote."""
    latest = F.max("batch").over(Window.partitionBy("departure_id"))
    return read_batches(spark, out_dir).withColumn("latest", latest).where("batch = latest").drop("batch", "latest")


def scoring_stream(spark: SparkSession, reports_dir: str, model_dir: str, out_dir: str, checkpoint_dir: str,
                   carrier: str, degree: int, files_per_trigger: int | None = None,
                   available_now: bool = True, interval: str = "1 minute"):
    """Upsert one arrival-delay prediction per departure as reports arrive."""
    coefs, scaling = load_model(spark, model_dir)
    status = current_status(_reports(spark, reports_dir, files_per_trigger))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        # read twice below, but its state must be evaluated once
        batch = stored(batch, "changed-status")
        scored = score_status(batch, coefs, scaling, carrier, degree)
        rows = batch.select("departure_id").join(scored, "departure_id", "left")
        rows.write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}")

    writer = status.writeStream.outputMode("update").foreachBatch(upsert)
    return _start(writer, checkpoint_dir, available_now, interval)


def read_scores(spark: SparkSession, out_dir: str) -> DataFrame:
    latest = latest_per_key(read_batches(spark, out_dir), ["departure_id"])
    return latest.where(F.col("predicted_arr_delay").isNotNull()).select("departure_id", "predicted_arr_delay")
