"""Holdout and cross-validation fold assignment for cleaned flights."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.keys import fold_of, is_test_flag, row_key
from tarmac.schema import SPLIT_SEED


def assign_split(df: DataFrame, seed: str = SPLIT_SEED) -> DataFrame:
    """Add ``row_key``, ``is_test`` and ``fold`` to cleaned flight rows.

    The assignment is a pure function of each row's values, so it is the same
    whatever the row order, partitioning or number of executors.  It must be
    applied after cleaning: only then are whole rows unique.
    """
    keyed = df.withColumn("row_key", row_key(seed))
    return keyed.withColumn("is_test", is_test_flag(F.col("row_key"))).withColumn(
        "fold", fold_of(F.col("row_key"))
    )


def split_counts(split_df: DataFrame, by=("Carrier",)) -> DataFrame:
    """Rows per group, holdout flag and fold."""
    return split_df.groupBy(*by, "is_test", "fold").agg(F.count(F.lit(1)).alias("rows"))
