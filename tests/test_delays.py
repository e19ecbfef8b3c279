"""Delay models and reports against DuckDB and NumPy."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, duck
from tarmac.operators.polynomial import poly_terms
from tarmac.plans import delay_risks, departures, departures_sql, polynomial_models
from tarmac.plans import reports
from tarmac.plans.reports_sql import KEYED_CTE
from tarmac.schema import FLIGHT_COLUMNS, FLIGHT_SCHEMA, MODEL_FEATURES
from tarmac.sources.tables import read_flights


@pytest.fixture(scope="module")
def keyed(small_dir):
    """Cleaned flights of all carriers with their key, fold and test flag."""
    return duck(small_dir).execute(f"WITH {KEYED_CTE} SELECT * FROM keyed").df()


def fitted(rows, others, degree):
    """Predictions for ``others`` of a least-squares model of ``rows``."""
    x, z = (f[list(MODEL_FEATURES)].to_numpy(float) for f in (rows, others))
    x, z = ((a - x.mean(0)) / x.std(0) for a in (x, z)) if len(rows) else (x, z)
    a, b = (np.column_stack([np.prod(v**np.array(e), axis=1) for e in poly_terms(degree)]) for v in (x, z))
    return b @ np.linalg.lstsq(a, rows["ArrDelay"].to_numpy(float), rcond=None)[0]


def rmse(values, rows):
    return float(np.sqrt(np.mean((values - rows["ArrDelay"]) ** 2)))


def test_status_history(spark, small_dir):
    rows = departures.departure_status_history(spark, small_dir)
    assert_same_rows(rows, duck(small_dir), departures_sql.DEPARTURE_STATUS_HISTORY_SQL)


def test_outliers_and_the_rest_make_up_the_clean_flights(spark, small_dir, scratch_dir):
    rows = delay_risks.delay_outlier_quarantine(spark, small_dir, out_dir=scratch_dir)
    assert_same_rows(rows, duck(small_dir), departures_sql.DELAY_OUTLIERS_SQL)
    rest = spark.read.parquet(f"{scratch_dir}/clean")
    whole = reports.clean_all_flights(spark, small_dir)
    assert rows.count() > 0 and rest.unionByName(rows.select(*FLIGHT_COLUMNS)).exceptAll(whole).isEmpty()
    assert rest.count() + rows.count() == whole.count()


def test_outlier_search_cleans_the_flights_once(spark, small_dir, scratch_dir, monkeypatch):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    # changes of -4, -2, 0, 2 and 1400 minutes, a repeat, and rows that lack a carrier or a delay
    rows = [(1, 1, "DL", 1, 2, 0, x) for x in (-4, -2, 0, 2, 1400, 1400)] + [(1, 1, None, 1, 2, 0, 9000), (1, 1, "DL", 1, 2, None, 9000)]
    for part, outliers in ((rows, [(*rows[4], 1400, -14, 14)]), ([], [])):
        flights = spark.createDataFrame(part, FLIGHT_SCHEMA).mapInArrow(counted, FLIGHT_SCHEMA)
        monkeypatch.setattr(delay_risks, "read_flights", lambda *_: flights)
        found = delay_risks.delay_outlier_quarantine(spark, small_dir, out_dir=f"{scratch_dir}/{len(part)}")
        assert [tuple(r) for r in found.collect()] == outliers
        assert sorted(r.ArrDelay for r in spark.read.parquet(f"{scratch_dir}/{len(part)}/clean").collect()) == [-4, -2, 0, 2][:len(part)]
    # once to count them and once to clean them
    assert read.value == 2 * len(rows)


def test_late_likelihood_fits_the_training_rows(spark, small_dir, keyed):
    rows = keyed[(keyed.Carrier == "DL") & ~keyed.is_test]
    train = spark.createDataFrame(rows[[*MODEL_FEATURES, "ArrDelay"]])
    got = train.select(delay_risks.late_likelihood(train, 15).alias("p"), "ArrDelay", *MODEL_FEATURES).toPandas()
    # at the maximum, the errors have no correlation with the constant or any feature
    error = got.p - (got.ArrDelay > 15)
    assert abs(error.mean()) < 1e-4
    for feature in MODEL_FEATURES:
        x = got[feature].to_numpy(float)
        assert abs(np.mean(error * (x - x.mean()) / x.std())) < 1e-4
    scored = delay_risks.delay_likelihood_scoring(spark, small_dir)
    delays = departures.departure_delay_scoring(spark, small_dir)
    assert scored.count() == scored.where("late_likelihood between 0 and 1").count() == delays.count()


def test_pooled_models_match_numpy(spark, small_dir, keyed):
    train = keyed[~keyed.is_test]
    rows = {r.carrier: r for r in delay_risks.pooled_model_comparison(spark, small_dir).collect()}
    for carrier in ("DL", "AA"):
        own, test = train[train.Carrier == carrier], keyed[keyed.is_test & (keyed.Carrier == carrier)]
        row = rows[carrier]
        assert (row.train_rows, row.test_rows) == (len(own), len(test))
        assert row.own_rmse == pytest.approx(rmse(fitted(own, test, 3), test), rel=1e-6)
        assert row.pooled_rmse == pytest.approx(rmse(fitted(train, test, 3), test), rel=1e-6)
        assert row.pooled_better == (row.pooled_rmse < row.own_rmse)
    for row in rows.values():
        assert row.train_rows >= 20 or row.own_rmse is None


def test_fold_scores_and_predictions_match_numpy(spark, small_dir, keyed):
    own = keyed[keyed.Carrier == "DL"]
    train, test = own[~own.is_test], own[own.is_test]
    want = {}
    for degree in (1, 2, 3):
        for fold in range(5):
            held = train[train.fold == fold]
            want[degree, fold] = rmse(fitted(train[train.fold != fold], held, degree), held)
    got = {(r.degree, r.fold): r.rmse for r in polynomial_models.kfold_scores(spark, small_dir).collect()}
    means = {r.degree: r.mean_cv_rmse for r in polynomial_models.cv_summary(spark, small_dir).collect()}
    for (degree, fold), value in want.items():
        assert got[degree, fold] == pytest.approx(value, rel=1e-6)
        assert means[degree] == pytest.approx(np.mean([want[degree, f] for f in range(5)]), rel=1e-6)
    predicted = {r.row_key: r.prediction for r in polynomial_models.linear_predict(spark, small_dir).collect()}
    assert predicted == pytest.approx(dict(zip(test.row_key, fitted(train, test, 3))), rel=1e-6, abs=1e-6)
