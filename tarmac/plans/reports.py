"""Table reports over the flight tables: filters, cleaning, profiles and
correlations.  Each function reads the tables it needs from ``tables_dir``."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import cleaning, landing, quality, stats
from tarmac.operators.joins import maybe_broadcast
from tarmac.operators.split import assign_split, split_counts
from tarmac.schema import (
    CANDIDATE_FEATURES,
    DEFAULT_CARRIER,
    DEFAULT_DAY_BOUNDS,
    LABEL,
    MODEL_FEATURES,
)
from tarmac.session import new_work_dir
from tarmac.sources.csv_files import read_landed_lines
from tarmac.sources.tables import read_airports, read_flight_lines, read_flights


# ---------------------------------------------------------------- filters


def carrier_filter(spark: SparkSession, tables_dir: str, carrier: str = DEFAULT_CARRIER) -> DataFrame:
    """Flights of one carrier code, matched exactly, repeats kept."""
    return cleaning.carrier_filter(read_flights(spark, tables_dir), carrier)


def drop_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights with no null in any of the seven columns."""
    return cleaning.drop_missing(read_flights(spark, tables_dir))


def range_filter(
    spark: SparkSession, tables_dir: str, bounds: Mapping[str, tuple] = DEFAULT_DAY_BOUNDS
) -> DataFrame:
    """Flights whose day columns satisfy their inclusive bounds."""
    return cleaning.range_filter(read_flights(spark, tables_dir), bounds)


def drop_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct seven-column flight rows."""
    return cleaning.drop_duplicates(read_flights(spark, tables_dir))


def clean_carrier_flights(spark: SparkSession, tables_dir: str, carrier: str = DEFAULT_CARRIER) -> DataFrame:
    """One carrier's cleaned flights: exact carrier match, complete, days in
    range, exact repeats once."""
    return cleaning.clean_flights(cleaning.carrier_filter(read_flights(spark, tables_dir), carrier))


def clean_all_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned flights of every carrier (a null carrier is never complete)."""
    return cleaning.clean_flights(read_flights(spark, tables_dir))


def feature_projection(spark: SparkSession, tables_dir: str, carrier: str = DEFAULT_CARRIER) -> DataFrame:
    """The three model features and the label of one carrier's cleaned rows;
    rows made identical by the projection all stay."""
    return clean_carrier_flights(spark, tables_dir, carrier).select(*MODEL_FEATURES, LABEL)


# ---------------------------------------------------------------- correlation


def feature_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson r of each candidate feature with arrival delay over the raw
    flight table, skipping pairs with a null; ``n`` is the pair count."""
    corr = stats.correlations(read_flights(spark, tables_dir), CANDIDATE_FEATURES, LABEL)
    return corr.select("feature", F.col("n").cast("bigint"), "r")


def correlation_report(spark: SparkSession, tables_dir: str, carrier: str = DEFAULT_CARRIER) -> DataFrame:
    """Correlation of each candidate feature with arrival delay on one
    carrier's cleaned flights."""
    corr = stats.correlations(clean_carrier_flights(spark, tables_dir, carrier))
    return corr.select("feature", "r")


def correlation_by_carrier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per carrier code and candidate feature: cleaned row count and r."""
    clean = clean_all_flights(spark, tables_dir)
    corr = stats.correlations(clean, by=["Carrier"])
    return corr.select(F.col("Carrier").alias("carrier"), "feature", F.col("n").cast("bigint"), "r")


def feature_selection(
    spark: SparkSession, tables_dir: str, carrier: str = DEFAULT_CARRIER, top: int = 3
) -> DataFrame:
    """Candidate features ranked by |r| with the strongest ``top`` selected."""
    corr = stats.correlations(clean_carrier_flights(spark, tables_dir, carrier))
    return stats.rank_features(corr, top).select("feature", "r", "rank", "selected")


# ---------------------------------------------------------------- split


def train_test_split(spark: SparkSession, tables_dir: str, carrier: str = DEFAULT_CARRIER) -> DataFrame:
    """One carrier's cleaned rows with seeded row_key, holdout flag and fold."""
    return assign_split(clean_carrier_flights(spark, tables_dir, carrier))


def split_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned rows per carrier in the holdout set and each training fold."""
    keyed = assign_split(clean_all_flights(spark, tables_dir))
    counts = split_counts(keyed, by=["Carrier"])
    return counts.select(F.col("Carrier").alias("carrier"), "is_test", "fold", F.col("rows").cast("bigint"))


# ---------------------------------------------------------------- profiles


def regression_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per carrier: MSE and RMSE of the baseline that predicts arrival delay as
    departure delay, on cleaned rows."""
    clean = clean_all_flights(spark, tables_dir)
    m = stats.regression_metrics(clean, LABEL, "DepDelay", by=["Carrier"])
    return m.select(F.col("Carrier").alias("carrier"), F.col("n").cast("bigint"), "mse", "rmse")


def cleaning_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per carrier code as stored, rows surviving each cleaning step in turn."""
    return stats.cleaning_funnel(read_flights(spark, tables_dir))


def carrier_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per carrier code as stored: all rows and cleaned rows."""
    funnel = stats.cleaning_funnel(read_flights(spark, tables_dir))
    return funnel.select("carrier", F.col("n_rows").alias("rows"), F.col("n_in_range").alias("clean_rows"))


def delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate per-carrier quantiles of departure and arrival delay on
    cleaned flights (rank error well under one percent)."""
    clean = clean_all_flights(spark, tables_dir)
    q = stats.approx_quantiles(clean, ["DepDelay", "ArrDelay"], by=["Carrier"])
    return q.select(F.col("Carrier").alias("carrier"), "measure", "q", F.col("n").cast("bigint"), "value")


def approx_distinct_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per non-null carrier code: exact rows and estimated distinct complete rows."""
    flights = read_flights(spark, tables_dir).where(F.col("Carrier").isNotNull())
    est = stats.approx_distinct_complete_rows(flights, by=["Carrier"])
    return est.select(F.col("Carrier").alias("carrier"), F.col("rows").cast("bigint"), "distinct_estimate")


def data_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per flight column: rows, nulls and rule-breaking values."""
    return quality.data_quality_report(read_flights(spark, tables_dir), read_airports(spark, tables_dir))


def unknown_airport_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airport IDs used by flights that the airport list does not know."""
    return quality.unknown_airport_ids(read_flights(spark, tables_dir), read_airports(spark, tables_dir))


# ---------------------------------------------------------------- landed lines


def parsed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.parse_lines(read_flight_lines(spark, tables_dir))


def normalize_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed line with trimmed, strictly typed fields (bad ones null)."""
    return landing.normalize_fields(read_flight_lines(spark, tables_dir))


def flights_csv_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed rows of the landed lines that parse, written to ``<out_dir>/flights``.

    The lines come from their table or, where ``tables_dir`` ends with .csv, from the
    landed CSV files that it names (a file, folder or pattern).  Bad lines go to ``<out_dir>/quarantine`` with all their fields as text."""
    out_dir = out_dir or new_work_dir(spark, "ingested-lines")
    landed_files = tables_dir.rstrip("/").endswith(".csv")
    lines = read_landed_lines(spark, tables_dir) if landed_files else read_flight_lines(spark, tables_dir)
    good = landing.good_lines(landing.parse_lines(lines))
    good.write.parquet(f"{out_dir}/flights")
    lines.where(landing.first_bad_field().isNotNull()).write.parquet(f"{out_dir}/quarantine")
    return spark.read.schema(good.schema).parquet(f"{out_dir}/flights")


def line_quarantine(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Landed lines that do not parse, with the first failing field, written to ``out_dir``."""
    out_dir = out_dir or new_work_dir(spark, "quarantined-lines")
    bad = landing.quarantined_lines(parsed_lines(spark, tables_dir))
    bad.write.parquet(out_dir)
    return spark.read.schema(bad.schema).parquet(out_dir)


def landing_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: landing time, lines, good and bad lines."""
    return landing.file_report(parsed_lines(spark, tables_dir))


def bad_field_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per integer field of the landed lines: unreadable and empty counts."""
    return landing.bad_field_counts(read_flight_lines(spark, tables_dir))


def late_arrival_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per landing day and lag in days after the flight day."""
    parsed = parsed_lines(spark, tables_dir)
    good = parsed.where(F.col("bad_field").isNull())
    return landing.late_arrival_profile(good)


# ---------------------------------------------------------------- delay profiles


def route_delay_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per carrier and origin-destination route on cleaned flights: flights,
    mean, minimum and maximum arrival delay, mean departure delay, and the
    airports' cities (null for IDs the airport list does not know)."""
    clean = clean_all_flights(spark, tables_dir)
    per_route = clean.groupBy("Carrier", "OriginAirportID", "DestAirportID").agg(
        F.count(F.lit(1)).alias("flights"),
        F.avg("ArrDelay").alias("mean_arr_delay"),
        F.min("ArrDelay").alias("min_arr_delay"),
        F.max("ArrDelay").alias("max_arr_delay"),
        F.avg("DepDelay").alias("mean_dep_delay"),
    )
    cities = maybe_broadcast(read_airports(spark, tables_dir).select("airport_id", F.trim("city").alias("city")))
    o = cities.select(F.col("airport_id").alias("OriginAirportID"), F.col("city").alias("origin_city"))
    d = cities.select(F.col("airport_id").alias("DestAirportID"), F.col("city").alias("dest_city"))
    out = per_route.join(o, "OriginAirportID", "left").join(d, "DestAirportID", "left")
    return out.select(
        F.col("Carrier").alias("carrier"), F.col("OriginAirportID").alias("origin_airport_id"),
        F.col("DestAirportID").alias("dest_airport_id"), "origin_city", "dest_city",
        F.col("flights").cast("bigint"), "mean_arr_delay", "min_arr_delay", "max_arr_delay", "mean_dep_delay",
    )


def carrier_delay_summary(spark: SparkSession, tables_dir: str, late_minutes: int = 15) -> DataFrame:
    """Per carrier on cleaned flights: flights, mean departure and arrival
    delay, and the share of flights arriving more than ``late_minutes`` late."""
    clean = clean_all_flights(spark, tables_dir)
    return clean.groupBy(F.col("Carrier").alias("carrier")).agg(
        F.count(F.lit(1)).cast("bigint").alias("flights"),
        F.avg("DepDelay").alias("mean_dep_delay"),
        F.avg("ArrDelay").alias("mean_arr_delay"),
        F.avg(F.when(F.col("ArrDelay") > late_minutes, 1.0).otherwise(0.0)).alias("late_share"),
    )
