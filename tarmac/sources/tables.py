"""Readers for the Parquet tables the jobs start from.

Each reader takes the folder that holds ``<name>.parquet`` files and casts the
columns to the declared types, so that downstream code never depends on how
the files were written.  Column selection and filters applied later are pushed
into the Parquet scan by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.schema import AIRPORT_SCHEMA, FLIGHT_SCHEMA


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def _typed(df: DataFrame, schema) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Historical flight records with the flight schema (no key, dirty)."""
    return _typed(read_table(spark, tables_dir, "flights"), FLIGHT_SCHEMA)


def read_airports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The airport list: one row per airport_id."""
    return _typed(read_table(spark, tables_dir, "airports"), AIRPORT_SCHEMA)


def read_flight_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw landed CSV lines: source_file, line_no, landed_at and seven text fields."""
    return read_table(spark, tables_dir, "flight_lines")


def read_departure_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departure status reports, several per departure_id, in no time order."""
    return read_table(spark, tables_dir, "departure_reports")
