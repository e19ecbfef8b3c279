"""Airport effects against a dense solution in NumPy."""

from __future__ import annotations

import os

import numpy as np
import pytest

from compare import data_root, duck
from tarmac.plans.airport_effects import airport_delay_effects, fit_airport_effects, predict_with_effects
from tarmac.plans.reports_sql import KEYED_CTE


def dense_effects(train, penalty):
    """The same penalised model with one column per role and airport."""
    origins, destinations = (np.unique(train[c]) for c in ("OriginAirportID", "DestAirportID"))
    x = np.hstack([np.ones((len(train), 1)), train[["DepDelay"]].to_numpy(float),
                   train.OriginAirportID.to_numpy()[:, None] == origins, train.DestAirportID.to_numpy()[:, None] == destinations])
    ridge = np.diag([0.0, 0.0] + [penalty] * (x.shape[1] - 2))
    w = np.linalg.solve(x.T @ x + ridge, x.T @ train["ArrDelay"].to_numpy(float))
    keys = [("origin", int(i)) for i in origins] + [("destination", int(i)) for i in destinations]
    return w[0], w[1], dict(zip(keys, w[2:]))


@pytest.mark.parametrize("table_set, carrier, penalty", [("sf0.01", "DL", 1.0), ("sf0.001", "AA", 7.5)])
def test_effects_match_a_dense_solution(spark, table_set, carrier, penalty):
    tables_dir = os.path.join(data_root(), table_set)
    con = duck(tables_dir)
    train = con.execute(f"WITH {KEYED_CTE} SELECT * FROM keyed WHERE Carrier = '{carrier}' AND NOT is_test").df()
    *_, want = dense_effects(train, penalty)
    rows = airport_delay_effects(spark, tables_dir, carrier, penalty).collect()
    assert {(r.role, r.airport_id): r.effect for r in rows} == pytest.approx(want, abs=1e-6)
    names = dict(con.execute("SELECT airport_id, name FROM airports").fetchall())
    assert all(r.name == names.get(r.airport_id) for r in rows)
    for role in ("origin", "destination"):
        assert sum(r.flights for r in rows if r.role == role) == len(train)
        assert abs(sum(r.effect for r in rows if r.role == role)) < 1e-6


def test_few_rows_and_unseen_airports(spark):
    schema = "OriginAirportID int, DestAirportID int, DepDelay int, ArrDelay int"
    effects, a, b = fit_airport_effects(spark.createDataFrame([], schema))
    assert effects.count() == 0 and (a, b) == (0, 0)
    one = spark.createDataFrame([(1, 2, 0, 5)] * 3, schema)
    effects, a, b = fit_airport_effects(one)
    assert [r.effect for r in effects.collect()] == [0, 0] and a == pytest.approx(5)
    two = spark.createDataFrame([(1, 2, 0, 5), (3, 2, 0, 9)] * 20, schema)
    effects, a, b = fit_airport_effects(two)
    got = predict_with_effects(spark.createDataFrame([(7, 8, 0, 0), (1, 8, 0, 0)], schema), effects, a, b)
    assert sorted(r.prediction for r in got.collect()) == pytest.approx([7 - 2 * 20 / 21, 7])
