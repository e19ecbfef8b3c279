"""Repeatable row keys and the holdout/fold assignment derived from them.

Flight rows have no identifier.  After cleaning, whole rows are unique, so a
seeded MD5 of the row's values is a stable key that does not depend on row
order or partitioning.  The holdout flag and cross-validation fold are read
from different hex digits of that key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarmac.schema import FLIGHT_COLUMNS, N_FOLDS, SPLIT_SEED, TEST_PERCENT


def row_key(seed: str = SPLIT_SEED, columns=FLIGHT_COLUMNS) -> Column:
    """Lowercase hex MD5 of 'seed|v1|...|v7' with values as decimal text.

    Only meaningful for rows without nulls (cleaned rows).
    """
    parts = [F.lit(seed)] + [F.col(c).cast("string") for c in columns]
    return F.md5(F.concat_ws("|", *parts))


def _hex_int(key: Column, start: int) -> Column:
    # Eight hex digits fit in a BIGINT without overflow.
    return F.conv(F.substring(key, start, 8), 16, 10).cast("bigint")


def is_test_flag(key: Column) -> Column:
    return _hex_int(key, 1) % 100 < TEST_PERCENT


def fold_of(key: Column) -> Column:
    """Cross-validation fold 0..4 for training rows, null for holdout rows."""
    return F.when(~is_test_flag(key), (_hex_int(key, 9) % N_FOLDS).cast("int"))
