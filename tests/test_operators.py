"""Hand-sized cases for the operators: boundaries, ties, nulls, constants."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.functions.parsing import is_bad_int, strict_int
from tarmac.operators import cleaning, polynomial, stats
from tarmac.operators.departures import current_status, merge_status
from tarmac.operators.split import assign_split
from tarmac.schema import FLIGHT_COLUMNS, FLIGHT_SCHEMA

# A small dirty flight file: an exact repeat, out-of-range days, missing
# delays, another carrier, a lower-case code and a missing carrier.
DIRTY_CSV = """DayofMonth,DayOfWeek,Carrier,OriginAirportID,DestAirportID,DepDelay,ArrDelay
19,5,DL,11433,13303,-3,1
19,5,DL,11433,13303,-3,1
20,6,DL,11433,13303,-3,1
31,7,DL,11433,13303,10,12
0,0,DL,13303,11433,0,-8
32,5,DL,11433,13303,4,4
19,8,DL,11433,13303,4,4
19,5,DL,11433,13303,,4
19,5,DL,11433,13303,4,
19,5,AA,13303,11433,45,50
19,5,dl,13303,11433,1,2
19,5,,13303,11433,1,2
"""


def test_larger_tables_are_dealt_to_more_tasks(spark, monkeypatch):
    """Whatever ``spark.sql.shuffle.partitions`` is, no task remembers much more than its share."""
    monkeypatch.setattr(cleaning, "SHARE_ROWS", 100)
    rows = spark.range(6000).selectExpr("id % 5000 AS a", "id % 5000 AS b")
    distinct = cleaning.drop_duplicates(rows)
    shares = distinct.groupBy(F.spark_partition_id()).count().agg(F.max("count"), F.sum("count")).first()
    assert shares[0] < 200 and shares[1] == 5000


def test_strict_integer_parsing(spark):
    # made-up raw field texts, including a no-break space and full-width digits
    values = [" 5 ", "NA", "5.0", "+4", "-0", " 7\t", "５", "", None, "2147483648", "DayofMonth"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select(strict_int(F.col("v")).alias("i"), is_bad_int(F.col("v")).alias("bad")).collect()
    assert [r["i"] for r in got] == [5, None, None, 4, 0, 7, None, None, None, None, None]
    assert [r["bad"] for r in got] == [False, True, True, False, False, False, True, False, False, True, True]


def test_correlation_skips_nulls_and_constants(spark):
    pairs = spark.createDataFrame([(1, 1), (2, 2), (3, 3), (None, 10)], "x int, ArrDelay int")
    r = stats.correlations(pairs, ["x"], "ArrDelay").collect()[0]
    assert r["n"] == 3 and r["r"] == pytest.approx(1.0)
    const = spark.createDataFrame([(1, 1), (1, 2), (1, 4)], "x int, ArrDelay int")
    assert stats.correlations(const, ["x"], "ArrDelay").collect()[0]["r"] is None
    single = spark.createDataFrame([(1, 1)], "x int, ArrDelay int")
    assert stats.correlations(single, ["x"], "ArrDelay").collect()[0]["r"] is None


def test_feature_ranking_orders_nulls_last(spark):
    corr = spark.createDataFrame(
        [("a", 0.5), ("b", -0.9), ("c", None), ("d", 0.5), ("e", 0.1)], "feature string, r double"
    )
    ranked = {r["feature"]: (r["rank"], r["selected"]) for r in stats.rank_features(corr, 3).collect()}
    assert ranked == {"b": (1, True), "a": (2, True), "d": (3, True), "e": (4, False), "c": (5, False)}


def test_regression_metrics(spark):
    df = spark.createDataFrame([(1, 1), (2, 4), (3, 0)], "y int, p int")
    row = stats.regression_metrics(df, "y", "p").collect()[0]
    assert row["mse"] == pytest.approx(13 / 3)
    assert row["rmse"] == pytest.approx(2.081666, abs=1e-6)


def test_mean_of_fold_rmse_is_not_root_of_mean_mse():
    rmse = [15.210596, 15.6412172, 15.16906986, 15.29447495, 15.24870332]
    assert np.mean(rmse) == pytest.approx(15.312812266, abs=1e-9)
    assert math.sqrt(np.mean(np.square(rmse))) == pytest.approx(15.313749, abs=1e-6)


def test_split_is_independent_of_partitioning(spark, medium_dir):
    flights = spark.read.parquet(os.path.join(medium_dir, "flights.parquet"))
    clean = cleaning.clean_flights(flights.where(F.col("Carrier") == "DL"))
    a = assign_split(clean).select("row_key", "is_test", "fold")
    b = assign_split(clean.repartition(7)).select("row_key", "is_test", "fold")
    assert sorted(a.collect()) == sorted(b.collect())
    rows = a.collect()
    assert len({r["row_key"] for r in rows}) == len(rows)
    assert all((r["fold"] is None) == r["is_test"] for r in rows)


def _knn_frame(spark, rows):
    schema = "Carrier string, row_key string, OriginAirportID int, DestAirportID int, DepDelay int, " \
             "ArrDelay int, is_test boolean, fold int"
    return spark.createDataFrame(rows, schema)


def test_polynomial_features_of_one_row(spark):
    df = spark.createDataFrame([("k", 2, 3, 5)], "row_key string, a int, b int, c int")
    vals = sorted(r["value"] for r in polynomial.monomial_rows(df, ["a", "b", "c"], 2).collect())
    assert vals == sorted([1, 2, 3, 5, 4, 6, 10, 9, 15, 25])
    assert [polynomial.n_terms(d) for d in range(1, 6)] == [4, 10, 20, 35, 56]


def test_polynomial_fit_recovers_a_cubic(spark):
    rows = []
    for a in range(-3, 4):
        for b in range(-3, 4):
            for c in range(-3, 4):
                y = 1 + 2 * a - b * c + 0.5 * c**3
                rows.append(("X", f"{a}{b}{c}", a, b, c, y, False, (a + b + c) % 5))
    df = spark.createDataFrame(
        rows, "Carrier string, row_key string, OriginAirportID int, DestAirportID int, DepDelay int, "
              "ArrDelay double, is_test boolean, fold int")
    coefs, scaling = polynomial.fit_polynomial_models(df, ["Carrier"])
    preds = polynomial.predict(df, coefs, scaling, ["Carrier"], F.lit(polynomial.FULL_MODEL))
    errs = preds.select(*[F.sqrt(F.avg((F.col("ArrDelay") - F.col(f"pred_{d}")) ** 2)).alias(str(d))
                          for d in range(1, 6)]).collect()[0]
    assert errs["1"] > 1 and errs["2"] > 1
    assert errs["3"] < 1e-8 and errs["4"] < 1e-8 and errs["5"] < 1e-8


def test_departure_status_ignores_order_and_older_reports(spark):
    schema = "departure_id long, reported_at timestamp, DayofMonth int, DayOfWeek int, Carrier string, " \
             "OriginAirportID int, DestAirportID int, DepDelay int"
    import datetime as dt

    t0 = dt.datetime(2026, 3, 1, 8, 0)
    t1 = dt.datetime(2026, 3, 1, 9, 0)
    reports = [
        (1, t0, 1, 7, "DL", 10100, 12000, None),
        (1, t1, 1, 7, "DL", 10100, 12000, 15),
        (1, t1, 1, 7, "DL", 10100, 12000, None),
        (2, t1, 1, 7, "AA", 10100, 12000, 3),
        (2, t1, 1, 7, "AA", 10100, 12000, 3),
    ]
    whole = current_status(spark.createDataFrame(reports, schema))
    first = current_status(spark.createDataFrame(reports[1:2] + reports[3:], schema))
    merged = merge_status(first, spark.createDataFrame(reports[:1] + reports[2:3], schema))
    assert sorted(whole.collect()) == sorted(merged.collect())
    got = {r["departure_id"]: r["DepDelay"] for r in whole.collect()}
    assert got == {1: 15, 2: 3}


def test_flight_schema_columns():
    assert [f.name for f in FLIGHT_SCHEMA.fields] == list(FLIGHT_COLUMNS)


def test_flight_day_falls_back_over_short_months(spark):
    import datetime as dt

    from tarmac.operators.landing import late_arrival_profile

    # made-up landed lines: one landing day, flight days on both sides of it
    landed = dt.datetime(2026, 3, 5, 6, 0)
    days = [5, 6, 29, 30, 31, 4]
    df = spark.createDataFrame([(landed, d) for d in days], "landed_at timestamp, DayofMonth int")
    got = {r["lag_days"]: r["lines"] for r in late_arrival_profile(df).collect()}
    # 5 -> same day; 4 -> yesterday; 6 -> 6 Feb; 29, 30 and 31 -> January (2026 has no 29 Feb)
    assert got == {0: 1, 1: 1, 27: 1, 35: 1, 34: 1, 33: 1}


def test_repeated_rows_are_dealt_out_before_they_are_compared(spark):
    """No task remembers more distinct rows than its share, however many its part of a file holds."""
    rows = spark.range(0, 40_000, 1, 1).select((F.col("id") % 10_000).alias("a"), (F.col("id") % 10).cast("string").alias("b"))
    distinct = cleaning.drop_duplicates(rows)
    assert distinct.count() == 10_000
    plan = distinct._jdf.queryExecution().sparkPlan().toString()
    shares = distinct.select(F.spark_partition_id().alias("part")).groupBy("part").count().collect()
    assert len(shares) == int(spark.conf.get("spark.sql.shuffle.partitions")) and max(r["count"] for r in shares) < 2_500
    assert plan.rindex("HashAggregate") < plan.index("Exchange")


def test_few_rows_of_many_groups_are_factorised_together(spark, monkeypatch):
    """Batches with a row or two of each group are gathered until a factor is worth updating."""
    calls = spark.sparkContext.accumulator(0)
    reduce = polynomial._reduce_r

    def counted(blocks):
        calls.add(1)
        return reduce(blocks)

    monkeypatch.setattr(polynomial, "_reduce_r", counted)
    rows = spark.range(0, 4_000, 1, 1).select((F.col("id") % 40).alias("g"), F.lit(0).alias("fold"), F.rand(1).alias("z0"), F.rand(2).alias("y"))
    size = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "80")
    try:
        assert polynomial.partial_factors(rows, ["g"], 1, 1).agg(F.sum("n")).first()[0] == 4_000
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
    assert calls.value == 40


def test_errors_from_factors_equal_those_of_the_rows(spark):
    draw = np.random.default_rng(5)
    rows = [("A" if i % 3 else "B", bool(i % 5 == 0), None if i % 5 == 0 else int(i % 5 - 1 + i % 2) % 5, *map(int, draw.integers(0, 300, 4)))
            for i in range(1_500)]
    keyed = spark.createDataFrame(rows, "Carrier string, is_test boolean, fold int, OriginAirportID int, DestAirportID int, DepDelay int, ArrDelay int")
    coefs, scaling, folds, tests = polynomial.fit_and_score(keyed, ["Carrier"])
    for part, model, found in ((keyed.where("not is_test"), F.col("fold"), folds),
                               (keyed.where("is_test"), F.lit(polynomial.FULL_MODEL), tests.withColumn("fold", F.lit(None)))):
        scored = polynomial.predict(part, coefs, scaling, ["Carrier"], model).toPandas()
        got = {(r.Carrier, r.fold, r.degree): (r.n, r.mse) for r in found.collect()}
        groups = scored.groupby(["Carrier", "fold"], dropna=False)
        assert len(got) == 5 * len(groups)
        for (carrier, fold), own in groups:
            for d in range(1, 6):
                n, mse = got[carrier, None if fold != fold else int(fold), d]
                assert n == len(own) and mse == pytest.approx(((own[f"pred_{d}"] - own.ArrDelay) ** 2).mean(), rel=1e-9)
