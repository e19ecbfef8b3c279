"""Data-quality profiles of the flight table against the airport list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.operators.joins import maybe_broadcast
from tarmac.schema import FLIGHT_COLUMNS

# A valid carrier code is exactly two characters from A-Z and 0-9.
CARRIER_CODE_PATTERN = r"^[A-Z0-9]{2}\z"


def _known_ids(airports: DataFrame) -> DataFrame:
    return maybe_broadcast(airports.select(F.col("airport_id").alias("_known_id")).distinct())


def data_quality_report(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Per flight column: row count, nulls, and non-null values breaking the
    column's rule (day ranges, carrier code shape, airport known to the list).

    The airport list is a small dimension: it is broadcast after a size check
    and looked up twice (origin and destination) in the same pass that counts.
    """
    known = _known_ids(airports)
    o = known.select(F.col("_known_id").alias("_o_known"))
    d = known.select(F.col("_known_id").alias("_d_known"))
    joined = flights.join(o, flights["OriginAirportID"] == o["_o_known"], "left").join(
        d, F.col("DestAirportID") == d["_d_known"], "left"
    )
    rules = {
        "DayofMonth": ~F.col("DayofMonth").between(1, 31),
        "DayOfWeek": ~F.col("DayOfWeek").between(1, 7),
        "Carrier": ~F.col("Carrier").rlike(CARRIER_CODE_PATTERN),
        "OriginAirportID": F.col("_o_known").isNull(),
        "DestAirportID": F.col("_d_known").isNull(),
        "DepDelay": F.lit(False),
        "ArrDelay": F.lit(False),
    }
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in FLIGHT_COLUMNS:
        aggs.append(F.count(F.when(F.col(c).isNull(), 1)).alias(f"nulls__{c}"))
        aggs.append(F.count(F.when(F.col(c).isNotNull() & rules[c], 1)).alias(f"invalid__{c}"))
    wide = joined.agg(*aggs)
    structs = [
        F.struct(
            F.lit(c).alias("column"),
            F.col("rows").cast("bigint").alias("rows"),
            F.col(f"nulls__{c}").cast("bigint").alias("nulls"),
            F.col(f"invalid__{c}").cast("bigint").alias("invalid"),
        )
        for c in FLIGHT_COLUMNS
    ]
    return wide.select(F.inline(F.array(*structs)))


def unknown_airport_ids(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Airport IDs used by flights but missing from the airport list, with
    how often each is used as origin and as destination.

    Usage is aggregated first (one small row per distinct ID, partially per
    task, so a hub airport costs nothing extra), then anti-joined."""
    uses = flights.select(
        F.inline(
            F.array(
                F.struct(F.col("OriginAirportID").alias("airport_id"), F.lit(1).alias("o"), F.lit(0).alias("d")),
                F.struct(F.col("DestAirportID").alias("airport_id"), F.lit(0).alias("o"), F.lit(1).alias("d")),
            )
        )
    ).where(F.col("airport_id").isNotNull())
    counts = uses.groupBy("airport_id").agg(
        F.sum("o").cast("bigint").alias("as_origin"), F.sum("d").cast("bigint").alias("as_dest")
    )
    known = _known_ids(airports)
    return counts.join(known, counts["airport_id"] == known["_known_id"], "left_anti").select(
        F.col("airport_id").cast("int").alias("airport_id"), "as_origin", "as_dest"
    )
