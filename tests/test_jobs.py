"""Jobs: model sweeps against NumPy, grouped runs against single-carrier runs,
CSV sinks and the carrier fan-out."""

from __future__ import annotations

import os

import numpy as np
import pytest

from compare import assert_same_rows, duck
from tarmac.operators.polynomial import poly_terms
from tarmac.plans import departures, polynomial_models
from tarmac.plans import departures_sql
from tarmac.plans.reports_sql import KEYED_CTE


def test_polynomial_sweep_matches_numpy(spark, small_dir):
    sweep = {r["degree"]: r for r in polynomial_models.polynomial_degree_sweep(spark, small_dir).collect()}
    con = duck(small_dir)
    k = con.execute(f"WITH {KEYED_CTE} SELECT * FROM keyed WHERE Carrier = 'DL'").df()
    x = k[["OriginAirportID", "DestAirportID", "DepDelay"]].to_numpy(float)
    y = k["ArrDelay"].to_numpy(float)
    train = ~k["is_test"].to_numpy()
    test = k["is_test"].to_numpy()
    fold = k["fold"].to_numpy()
    z = (x - x[train].mean(0)) / x[train].std(0)
    for d in range(1, 6):
        a = np.column_stack([np.prod([z[:, i] ** e[i] for i in range(3)], axis=0) for e in poly_terms(d)])
        b = np.linalg.lstsq(a[train], y[train], rcond=None)[0]
        test_mse = np.mean((a[test] @ b - y[test]) ** 2)
        folds = []
        for f in range(5):
            fit = train & (fold != f)
            held = train & (fold == f)
            bf = np.linalg.lstsq(a[fit], y[fit], rcond=None)[0]
            folds.append(np.mean((a[held] @ bf - y[held]) ** 2))
        assert sweep[d]["test_mse"] == pytest.approx(test_mse, rel=1e-6)
        assert sweep[d]["cv_mse"] == pytest.approx(np.mean(folds), rel=1e-6)


def test_linear_fit_matches_numpy(spark, small_dir):
    got = {r["term"]: r["coefficient"] for r in polynomial_models.linear_fit(spark, small_dir).collect()}
    k = duck(small_dir).execute(f"WITH {KEYED_CTE} SELECT * FROM keyed WHERE Carrier = 'DL' AND NOT is_test").df()
    a = np.column_stack([np.ones(len(k)), k[["OriginAirportID", "DestAirportID", "DepDelay"]].to_numpy(float)])
    b = np.linalg.lstsq(a, k["ArrDelay"].to_numpy(float), rcond=None)[0]
    for name, value in zip(["intercept", "OriginAirportID", "DestAirportID", "DepDelay"], b):
        assert got[name] == pytest.approx(value, rel=1e-6, abs=1e-9)


def test_status_upsert_in_batches_equals_whole(spark, small_dir, scratch_dir):
    whole = departures.departure_status_upsert(spark, small_dir, os.path.join(scratch_dir, "a"))
    batched = departures.departure_status_upsert(spark, small_dir, os.path.join(scratch_dir, "b"), batches=3)
    assert sorted(whole.collect()) == sorted(batched.collect())
    assert_same_rows(whole, duck(small_dir), departures_sql.DEPARTURE_STATUS_UPSERT_SQL)
