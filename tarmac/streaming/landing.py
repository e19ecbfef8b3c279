"""Structured Streaming jobs over landed flight files.

Landed files arrive in a landing folder as Parquet files of raw lines
(source_file, line_no, landed_at and the seven text fields), each file holding
whole source files.  Every job reads that folder as a file stream, so each
landed file is processed exactly once: the file source records processed
files in the checkpoint, and the sinks are either Spark's file sink (its own
commit log) or ``foreachBatch`` writes into a folder named for the batch id,
which a replayed batch overwrites rather than duplicates.

Run a job with ``available_now=True`` for a daily incremental run (process
everything landed so far, then stop; the next run resumes from the
checkpoint), or with a processing-time trigger to keep it running.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.operators import landing, stats
from tarmac.operators.cleaning import clean_predicate
from tarmac.operators.joins import maybe_broadcast
from tarmac.schema import CANDIDATE_FEATURES, DEFAULT_FANOUT_CARRIERS, FLIGHT_COLUMNS, LABEL

LINES_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType(), False),
        T.StructField("line_no", T.IntegerType(), False),
        T.StructField("landed_at", T.TimestampType(), False),
        *[T.StructField(c, T.StringType(), True) for c in FLIGHT_COLUMNS],
    ]
)


def landed_lines(spark: SparkSession, landing_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """The landing folder as a stream of raw lines."""
    reader = spark.readStream.schema(LINES_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    return reader.parquet(landing_dir)


def _start(writer, checkpoint_dir: str, available_now: bool, interval: str):
    writer = writer.option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def _batch_writer(path_of: dict[str, str], split):
    """foreachBatch body writing each output of ``split(batch)`` into
    ``<path>/batch=<id>``; a replayed batch overwrites its own folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        for name, df in split(batch).items():
            df.write.mode("overwrite").parquet(f"{path_of[name]}/batch={batch_id}")
        batch.unpersist()

    return write


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """All batch folders of a ``foreachBatch`` output table."""
    return spark.read.parquet(path)


def latest_per_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """For update-style outputs: each key's row from its latest batch."""
    w = Window.partitionBy(*key).orderBy(F.col("batch").desc())
    return df.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r", "batch")


# ------------------------------------------------------------------ jobs


def ingest(spark: SparkSession, landing_dir: str, table_dir: str, quarantine_dir: str, checkpoint_dir: str,
           files_per_trigger: int | None = None, available_now: bool = True, interval: str = "1 minute"):
    """Parse landed lines; append good lines as typed rows to ``table_dir`` and
    bad lines, with their first failing field, to ``quarantine_dir``."""
    parsed = landing.parse_lines(landed_lines(spark, landing_dir, files_per_trigger))

    def split(batch: DataFrame) -> dict[str, DataFrame]:
        return {"good": landing.good_lines(batch), "bad": landing.quarantined_lines(batch)}

    writer = parsed.writeStream.foreachBatch(_batch_writer({"good": table_dir, "bad": quarantine_dir}, split))
    return _start(writer, checkpoint_dir, available_now, interval)


def read_ingested(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_batches(spark, table_dir).drop("batch")


def clean_stream(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str,
                 files_per_trigger: int | None = None, available_now: bool = True, interval: str = "1 minute"):
    """Maintain the cleaned flight table: distinct complete in-range rows over
    everything ever landed.  The de-duplication state keeps every row seen, so
    a repeat in any later file, resend or late line is never output again;
    the file sink commits each batch exactly once."""
    parsed = landing.parse_lines(landed_lines(spark, landing_dir, files_per_trigger))
    clean = parsed.where(F.col("bad_field").isNull()).select(*FLIGHT_COLUMNS).where(clean_predicate())
    distinct = clean.dropDuplicates(list(FLIGHT_COLUMNS))
    writer = distinct.writeStream.format("parquet").option("path", table_dir).outputMode("append")
    return _start(writer, checkpoint_dir, available_now, interval)


def fanout_stream(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                  carriers: Sequence[str] = DEFAULT_FANOUT_CARRIERS, files_per_trigger: int | None = None,
                  available_now: bool = True, interval: str = "1 minute"):
    """Route parsed good lines of the listed carriers into one folder per
    carrier (``Carrier=<code>``) as files land."""
    parsed = landing.parse_lines(landed_lines(spark, landing_dir, files_per_trigger))
    rows = landing.good_lines(parsed).where(F.col("Carrier").isin(list(carriers)))
    writer = (rows.writeStream.format("parquet").option("path", out_dir).partitionBy("Carrier")
              .outputMode("append"))
    return _start(writer, checkpoint_dir, available_now, interval)


def read_fanout_stream(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(out_dir).select("source_file", "line_no", *FLIGHT_COLUMNS)


def correlation_stream(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                       files_per_trigger: int | None = None, available_now: bool = True,
                       interval: str = "1 minute"):
    """Keep per-carrier correlations of the candidate features with arrival
    delay over distinct clean rows, updated with every landed file.

    Distinct rows are kept in the de-duplication state; the per-carrier
    co-moment aggregates are updated incrementally and each batch writes the
    carriers whose statistics changed."""
    parsed = landing.parse_lines(landed_lines(spark, landing_dir, files_per_trigger))
    clean = parsed.where(F.col("bad_field").isNull()).select(*FLIGHT_COLUMNS).where(clean_predicate())
    distinct = clean.dropDuplicates(list(FLIGHT_COLUMNS))
    aggs = [F.count(F.lit(1)).alias("n")]
    for f in CANDIDATE_FEATURES:
        aggs.append(stats.pearson(f, LABEL).alias(f"r__{f}"))
    per_carrier = distinct.groupBy("Carrier").agg(*aggs)

    def split(batch: DataFrame) -> dict[str, DataFrame]:
        structs = [F.struct(F.lit(f).alias("feature"), F.col(f"r__{f}").alias("r")) for f in CANDIDATE_FEATURES]
        return {"out": batch.select(F.col("Carrier").alias("carrier"), "n", F.inline(F.array(*structs)))}

    writer = per_carrier.writeStream.outputMode("update").foreachBatch(_batch_writer({"out": out_dir}, split))
    return _start(writer, checkpoint_dir, available_now, interval)


def read_correlations(spark: SparkSession, out_dir: str) -> DataFrame:
    latest = latest_per_key(read_batches(spark, out_dir), ["carrier", "feature"])
    return latest.select("carrier", "feature", F.col("n").cast("bigint"), "r")


def file_report_stream(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                       files_per_trigger: int | None = None, available_now: bool = True,
                       interval: str = "1 minute"):
    """Per landed file: lines, good and bad, written as files land.

    Each batch writes the counts of its own lines and :func:`read_file_report`
    adds them up, so the stream needs no state, and a file counts however old
    its landing time is."""
    parsed = landing.parse_lines(landed_lines(spark, landing_dir, files_per_trigger))

    def split(batch: DataFrame) -> dict[str, DataFrame]:
        return {"out": landing.file_report(batch)}

    writer = parsed.writeStream.foreachBatch(_batch_writer({"out": out_dir}, split))
    return _start(writer, checkpoint_dir, available_now, interval)


def read_file_report(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, out_dir).groupBy("source_file").agg(
        F.min("landed_at").alias("landed_at"), *[F.sum(c).cast("bigint").alias(c) for c in ("lines", "good", "bad")])


def clean_merge_stream(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str,
                       files_per_trigger: int | None = 1, available_now: bool = True, interval: str = "1 minute"):
    """Merge each landed file's distinct clean rows into the cleaned table,
    inserting only rows not already present (matched on all seven columns).

    Each batch first finds its rows that the table of the earlier batches
    already has, by broadcasting the new rows when they are few, so that the
    table is scanned but not shuffled; the other new rows are added.  A replayed
    batch ignores its own previous output, so merging a file twice changes
    nothing and file order does not matter."""
    parsed = landing.parse_lines(landed_lines(spark, landing_dir, files_per_trigger))
    clean = parsed.where(F.col("bad_field").isNull()).select(*FLIGHT_COLUMNS).where(clean_predicate())

    def merge(batch: DataFrame, batch_id: int) -> None:
        # kept, as it is counted, looked up and then added: each would parse the lines anew
        arrived = batch.dropDuplicates(list(FLIGHT_COLUMNS)).persist()
        new_rows = arrived
        try:
            existing = spark.read.parquet(table_dir).where(F.col("batch") < batch_id).select(*FLIGHT_COLUMNS)
            known = existing.join(maybe_broadcast(new_rows), list(FLIGHT_COLUMNS), "left_semi").distinct()
            new_rows = new_rows.join(known, list(FLIGHT_COLUMNS), "left_anti")
        except Exception as err:  # an empty table has no files to read yet
            if "PATH_NOT_FOUND" not in str(err) and "UNABLE_TO_INFER_SCHEMA" not in str(err):
                raise
        new_rows.write.mode("overwrite").parquet(f"{table_dir}/batch={batch_id}")
        arrived.unpersist()

    writer = clean.writeStream.foreachBatch(merge)
    return _start(writer, checkpoint_dir, available_now, interval)


def read_clean_table(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.parquet(table_dir).select(*FLIGHT_COLUMNS)
