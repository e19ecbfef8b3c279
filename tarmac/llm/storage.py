"""Intermediate tables that a job reads more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tarmac.session import new_work_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet in the cluster's shared folder and read it back.

    Later steps neither recompute it nor depend on the executors that made it.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
