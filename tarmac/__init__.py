"""tarmac: flight-delay analytics on Spark DataFrames.

The package reads raw flight records, cleans them, measures how each
candidate feature correlates with arrival delay, and trains, cross-validates
and compares k-nearest-neighbour and polynomial least-squares models of
arrival delay, for one carrier or for every carrier at once.  Every step whose
cost grows with the data runs as a Spark job; only model-sized results (a
few coefficients per carrier) ever reach the Spark driver.

Layout:

* ``tarmac.sources``   readers and writers (Parquet tables, header CSV folders)
* ``tarmac.functions`` column expressions (strict text parsing, hashing keys)
* ``tarmac.operators`` DataFrame -> DataFrame building blocks
* ``tarmac.plans``     whole jobs and reports composed from the operators
* ``tarmac.streaming`` Structured Streaming versions of the landing jobs
"""

from tarmac.schema import (
    CANDIDATE_FEATURES,
    FLIGHT_COLUMNS,
    FLIGHT_SCHEMA,
    KNN_GRID,
    LABEL,
    MODEL_FEATURES,
    POLY_DEGREES,
)

__all__ = [
    "CANDIDATE_FEATURES",
    "FLIGHT_COLUMNS",
    "FLIGHT_SCHEMA",
    "KNN_GRID",
    "LABEL",
    "MODEL_FEATURES",
    "POLY_DEGREES",
]


def _ship_by_value() -> None:
    """Pickle this package's functions by value when Spark sends Python code to
    executors, so pandas-UDF steps work on workers where the package is not
    installed."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
