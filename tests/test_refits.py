"""Refitted and compared models against separate fits in NumPy."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from compare import duck
from tarmac.operators.polynomial import poly_terms
from tarmac.plans import refits
from tarmac.plans.landed_checks_sql import LANDED_CTE
from tarmac.plans.reports_sql import CLEAN_CTE, KEYED_CTE
from tarmac.schema import CANDIDATE_FEATURES, FLIGHT_COLUMNS, MODEL_FEATURES


def errors(rows, others, features=MODEL_FEATURES, degree=3):
    """The mean squared error on ``others`` of a model of ``rows``, and the rank of its fit."""
    x, z = (f[list(features)].to_numpy(float) for f in (rows, others))
    middle, spread = x.mean(0), np.where(x.std(0) > 0, x.std(0), 1)
    a, b = (np.column_stack([np.prod(((v - middle) / spread) ** np.array(e), axis=1) for e in poly_terms(degree, len(features))])
            for v in (x, z))
    w, _, rank, _ = np.linalg.lstsq(a, rows["ArrDelay"].to_numpy(float), rcond=None)
    return float(np.mean((b @ w - others["ArrDelay"]) ** 2)), rank, a.shape[1]


def test_each_day_matches_a_separate_fit(spark, small_dir):
    con = duck(small_dir)
    history = con.execute(f"WITH {CLEAN_CTE} SELECT * FROM clean").df()
    landed = con.execute(f"WITH {CLEAN_CTE}, {LANDED_CTE} SELECT * FROM landed ANTI JOIN clean USING ({', '.join(FLIGHT_COLUMNS)})").df()
    got = {(r.carrier, pd.Timestamp(r.landing_date)): r for r in refits.daily_retraining_backtest(spark, small_dir).collect()}
    assert set(got) == set(landed.groupby(["Carrier", "landing_date"]).groups)
    checked = 0
    for (carrier, day), rows in landed.groupby(["Carrier", "landing_date"]):
        row, old = got[carrier, day], history[history.Carrier == carrier]
        known = pd.concat([old, landed[(landed.Carrier == carrier) & (landed.landing_date < day)]])
        assert row.n == len(rows)
        for value, train in ((row.static_rmse, old), (row.retrained_rmse, known)):
            if len(train) < 20:
                assert value is None
                continue
            mse, rank, terms = errors(train, rows)
            if rank == terms:
                checked += 1
                assert value == pytest.approx(mse**0.5, rel=1e-5)
    assert checked > 100


def test_feature_sets_match_separate_fits(spark, small_dir):
    keyed = duck(small_dir).execute(f"WITH {KEYED_CTE} SELECT * FROM keyed").df()
    got = refits.feature_set_comparison(spark, small_dir).toPandas()
    assert (got.groupby("carrier").size() == 31).all() and got.groupby("carrier").is_best.sum().max() == 1
    for carrier in ("DL", "UA"):
        own = keyed[keyed.Carrier == carrier]
        train, test = own[~own.is_test], own[own.is_test]
        rows = got[got.carrier == carrier].set_index("features")
        for kept in [c for n in (1, 3, 5) for c in combinations(CANDIDATE_FEATURES, n)]:
            row = rows.loc[",".join(kept)]
            folds = [errors(train[train.fold != f], train[train.fold == f], kept) for f in range(5)]
            if all(rank == terms for _, rank, terms in folds):
                assert row.mean_cv_mse == pytest.approx(np.mean([m for m, *_ in folds]), rel=1e-5)
                assert row.mean_cv_rmse == pytest.approx(np.mean([m**0.5 for m, *_ in folds]), rel=1e-5)
                assert row.test_rmse == pytest.approx(errors(train, test, kept)[0] ** 0.5, rel=1e-5)
            else:
                assert np.isnan(row.mean_cv_mse)
        assert rows.is_best.idxmax() == rows.mean_cv_mse.idxmin()
