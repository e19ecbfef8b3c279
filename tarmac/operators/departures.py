"""Current status of departures from their status reports.

A departure's status is its report with the greatest ``reported_at``; among
reports tied at that time, the one with the larger DepDelay (null lowest), then
the larger remaining columns in table order (null lowest, text by code
point).  That order is exactly Spark's ordering of a struct of those columns,
so the status is ``max(struct(...))`` per departure: a commutative, associative
aggregate that is partially aggregated in every task (a departure with many
reports costs nothing extra) and gives the same answer for any order or
batching of the reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

STATUS_ORDER = (
    "reported_at",
    "DepDelay",
    "DayofMonth",
    "DayOfWeek",
    "Carrier",
    "OriginAirportID",
    "DestAirportID",
)
STATUS_COLUMNS = (
    "departure_id",
    "reported_at",
    "DayofMonth",
    "DayOfWeek",
    "Carrier",
    "OriginAirportID",
    "DestAirportID",
    "DepDelay",
)


def current_status(reports: DataFrame) -> DataFrame:
    """One row per departure_id holding its status report."""
    best = F.max(F.struct(*[F.col(c) for c in STATUS_ORDER])).alias("s")
    return reports.groupBy("departure_id").agg(best).select(
        "departure_id", *[F.col(f"s.{c}").alias(c) for c in STATUS_COLUMNS[1:]]
    )


def merge_status(status: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch of reports into a status table: a newer report replaces
    the stored one, an older one never does, repeats change nothing."""
    cols = list(STATUS_COLUMNS)
    return current_status(status.select(*cols).unionByName(batch.select(*cols)))


def status_spans(reports: DataFrame) -> DataFrame:
    """How long each status of a departure was valid: ``valid_from`` up to, but not at, ``valid_to``.

    Of reports made at the same time the one counts that decides the current status;
    reports that change nothing don't begin a new span.  The last span is open."""
    values = [c for c in STATUS_COLUMNS if c not in ("departure_id", "reported_at")]
    counting = reports.groupBy("departure_id", "reported_at").agg(F.max(F.struct(*STATUS_ORDER)).alias("s"))
    in_time = Window.partitionBy("departure_id").orderBy("valid_from")
    status = F.struct(*[f"s.{c}" for c in values])
    rows = counting.select("departure_id", F.col("reported_at").alias("valid_from"), status.alias("status"))
    changes = rows.withColumn("before", F.lag("status").over(in_time)).where(~F.col("before").eqNullSafe(F.col("status")))
    return changes.select("departure_id", "valid_from", F.lead("valid_from").over(in_time).alias("valid_to"), "status.*")
