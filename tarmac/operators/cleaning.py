"""Row filters and de-duplication for flight tables.

Every function is a lazy DataFrame transformation, but that rows are counted
before repeats are dropped.  The predicates are plain
column comparisons, so Catalyst pushes them into the Parquet scan and merges
them below the de-duplication aggregate.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.schema import DEFAULT_DAY_BOUNDS, FLIGHT_COLUMNS

# rows dealt to a task that drops repeats; distinct rows stay in its memory
SHARE_ROWS = 1_000_000


def carrier_filter(df: DataFrame, carrier: str, column: str = "Carrier") -> DataFrame:
    """Rows whose carrier equals ``carrier`` exactly (case and spaces count;
    null never matches).  Repeated rows keep their multiplicity."""
    return df.where(F.col(column) == F.lit(carrier))


def carriers_filter(df: DataFrame, carriers: Iterable[str], column: str = "Carrier") -> DataFrame:
    """Rows whose carrier is one of ``carriers``, matched exactly."""
    return df.where(F.col(column).isin(list(carriers)))


def complete_rows(columns: Iterable[str] = FLIGHT_COLUMNS) -> Column:
    """True when none of ``columns`` is null."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond


def drop_missing(df: DataFrame) -> DataFrame:
    """Drop rows with a null in any column, not only in the model columns."""
    return df.na.drop(how="any")


def bounds_predicate(bounds: Mapping[str, tuple] = DEFAULT_DAY_BOUNDS) -> Column:
    """Conjunction of inclusive ``low <= col <= high`` checks; either bound may
    be None.  A null in a bounded column fails the predicate."""
    cond = F.lit(True)
    for column, (low, high) in bounds.items():
        c = F.col(column)
        cond = cond & c.isNotNull()
        if low is not None:
            cond = cond & (c >= F.lit(low))
        if high is not None:
            cond = cond & (c <= F.lit(high))
    return cond


def range_filter(df: DataFrame, bounds: Mapping[str, tuple] = DEFAULT_DAY_BOUNDS) -> DataFrame:
    """Keep rows whose bounded columns lie within their inclusive bounds.

    The default keeps DayofMonth <= 31 and DayOfWeek <= 7 with no lower bound,
    so days 0 and below stay."""
    return df.where(bounds_predicate(bounds))


def drop_duplicates(df: DataFrame) -> DataFrame:
    """One row per distinct combination of all columns; nulls equal nulls.

    Rows are dealt out by their values before any are compared.  A task then
    remembers the distinct rows of its share only: about ``SHARE_ROWS`` rows at most,
    however large the table.  A block of a compressed file can hold many millions of
    flights, too many for one task to remember."""
    parts = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-df.count() // SHARE_ROWS))
    return df.repartition(parts, *df.columns).dropDuplicates()


def clean_flights(df: DataFrame, bounds: Mapping[str, tuple] = DEFAULT_DAY_BOUNDS) -> DataFrame:
    """Distinct complete rows within the day bounds.

    The row filters commute with de-duplication, so they run first and shrink
    the shuffle that de-duplication needs."""
    return drop_duplicates(range_filter(drop_missing(df), bounds))


def clean_predicate(bounds: Mapping[str, tuple] = DEFAULT_DAY_BOUNDS) -> Column:
    """The row-level part of cleaning (complete and in range) as one predicate."""
    return complete_rows(FLIGHT_COLUMNS) & bounds_predicate(bounds)
