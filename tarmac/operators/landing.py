"""Parsing of landed raw flight lines and the reports built on it.

A landed line carries the seven flight fields as text.  Parsing trims pad
characters, maps empty fields to null and reads the six integer fields
strictly; a line with any unreadable integer field is *bad* and set aside
(quarantined) with its first failing field.  Everything is built-in column
expressions: one narrow stage, no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.parsing import is_bad_int, is_empty, strict_int, trim_field
from tarmac.operators.cleaning import clean_predicate
from tarmac.schema import FLIGHT_COLUMNS, INT_FLIGHT_COLUMNS

LINE_KEY = ("source_file", "line_no")


def normalize_fields(lines: DataFrame) -> DataFrame:
    """Every line with its fields typed; unreadable integers become null and the
    rest of the line is kept (for the cleaning step to drop)."""
    typed = [
        (trim_field(F.col(c)) if c == "Carrier" else strict_int(F.col(c))).alias(c)
        for c in FLIGHT_COLUMNS
    ]
    return lines.select(F.col("source_file"), F.col("line_no").cast("int").alias("line_no"), *typed)


def first_bad_field() -> F.Column:
    """Name of the first unreadable integer field in file order, else null."""
    expr = F.lit(None).cast("string")
    for c in reversed(INT_FLIGHT_COLUMNS):
        expr = F.when(is_bad_int(F.col(c)), F.lit(c)).otherwise(expr)
    return expr


def parse_lines(lines: DataFrame) -> DataFrame:
    """Lines with typed fields plus ``bad_field`` (null for good lines) and the
    untrimmed text of that field as ``raw_value``."""
    bad = first_bad_field()
    raw = F.lit(None).cast("string")
    for c in reversed(INT_FLIGHT_COLUMNS):
        raw = F.when(F.col("_bad") == F.lit(c), F.col(c)).otherwise(raw)
    typed = [
        (trim_field(F.col(c)) if c == "Carrier" else strict_int(F.col(c))).alias(c)
        for c in FLIGHT_COLUMNS
    ]
    return (
        lines.withColumn("_bad", bad)
        .select(
            F.col("source_file"),
            F.col("line_no").cast("int").alias("line_no"),
            F.col("landed_at"),
            *typed,
            F.col("_bad").alias("bad_field"),
            raw.alias("raw_value"),
        )
    )


def good_lines(parsed: DataFrame) -> DataFrame:
    """Typed rows of the lines that parse, keyed by (source_file, line_no)."""
    return parsed.where(F.col("bad_field").isNull()).select(*LINE_KEY, *FLIGHT_COLUMNS)


def quarantined_lines(parsed: DataFrame) -> DataFrame:
    """Bad lines with their first failing field and its raw text."""
    return parsed.where(F.col("bad_field").isNotNull()).select(
        *LINE_KEY, F.col("bad_field").alias("field"), "raw_value"
    )


def file_report(parsed: DataFrame) -> DataFrame:
    """Per landed file: landing time, line count, good and bad lines."""
    good = F.col("bad_field").isNull()
    return parsed.groupBy("source_file").agg(
        F.max("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(good, 1)).alias("good"),
        F.count(F.when(~good, 1)).alias("bad"),
    )


def bad_field_counts(lines: DataFrame) -> DataFrame:
    """Per integer field: lines where it is unreadable, lines where it is empty."""
    aggs = []
    for c in INT_FLIGHT_COLUMNS:
        aggs.append(F.count(F.when(is_bad_int(F.col(c)), 1)).alias(f"bad__{c}"))
        aggs.append(F.count(F.when(is_empty(F.col(c)), 1)).alias(f"empty__{c}"))
    wide = lines.agg(*aggs)
    structs = [
        F.struct(
            F.lit(c).alias("field"),
            F.col(f"bad__{c}").cast("bigint").alias("bad_lines"),
            F.col(f"empty__{c}").cast("bigint").alias("empty_lines"),
        )
        for c in INT_FLIGHT_COLUMNS
    ]
    return wide.select(F.inline(F.array(*structs)))


def utc_date(ts: F.Column) -> F.Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def landed_flights(lines: DataFrame) -> DataFrame:
    """Distinct clean flight rows of all landed lines, with ``landing_date``, the UTC
    day on which each landed first; landing it again later changes nothing."""
    good = parse_lines(lines).where(F.col("bad_field").isNull()).where(clean_predicate())
    first = good.groupBy(*FLIGHT_COLUMNS).agg(F.min("landed_at").alias("landed_at"))
    return first.select(*FLIGHT_COLUMNS, utc_date(F.col("landed_at")).alias("landing_date"))


def flight_date_before(landing_date: F.Column, day: F.Column) -> F.Column:
    """The latest date on or before ``landing_date`` whose day of month is ``day``.

    Looks at the landing month and up to two months back (no two consecutive
    months both lack day 31).  ``day`` must lie in 1..31."""
    month_start = F.trunc(landing_date, "month")
    expr = F.lit(None).cast("date")
    for back in (2, 1):
        start = F.add_months(month_start, -back)
        fits = day <= F.dayofmonth(F.last_day(start))
        expr = F.when(fits, F.date_add(start, day - 1)).otherwise(expr)
    same_month = day <= F.dayofmonth(landing_date)
    return F.when(same_month, F.date_add(month_start, day - 1)).otherwise(expr)


def late_arrival_profile(parsed_good: DataFrame) -> DataFrame:
    """Lines per landing day and lag in days between flight day and landing day.

    ``parsed_good`` holds good lines with ``landed_at`` and typed DayofMonth."""
    valid = parsed_good.where(F.col("DayofMonth").between(1, 31))
    landing_date = utc_date(F.col("landed_at"))
    with_dates = valid.select(
        landing_date.alias("landing_date"),
        flight_date_before(landing_date, F.col("DayofMonth")).alias("flight_date"),
    )
    return with_dates.groupBy(
        "landing_date", F.datediff("landing_date", "flight_date").cast("int").alias("lag_days")
    ).agg(F.count(F.lit(1)).alias("lines"))
