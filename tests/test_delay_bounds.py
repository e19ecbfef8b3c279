"""Quantile models against every plane through as many rows as it has weights."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import duck
from tarmac.operators import quantiles
from tarmac.operators.quantiles import exact_fit, fit_quantiles, settled_fits, smoothed_fits
from tarmac.plans.delay_bounds import delay_bound_models
from tarmac.plans.reports_sql import KEYED_CTE
from tarmac.schema import MODEL_FEATURES


def loss(errors, q):
    return float(np.mean(np.where(errors > 0, q * errors, (q - 1) * errors)))


def least_loss(x, y, q):
    """Some best plane goes through as many rows as the terms that they determine."""
    found = []
    for rows in combinations(range(len(y)), min(len(y), np.linalg.matrix_rank(x))):
        found.append(loss(y - x @ np.linalg.lstsq(x[list(rows)], y[list(rows)], rcond=None)[0], q))
    return min(found)


def made_rows(seed, n):
    draw = np.random.default_rng(seed)
    x = np.column_stack([draw.choice([10100, 12000, 13000, 99999], n), draw.choice([10100, 12500], n), draw.integers(-10, 200, n)])
    return x, x[:, 2] + draw.integers(-20, 20, n)


def test_small_groups_have_the_least_loss(spark):
    groups = {f"g{n}-{seed}": made_rows(seed, n) for seed, n in enumerate([1, 2, 3, 4, 5, 6, 8, 9, 11, 12, 13, 14])}
    rows = [(name, *map(int, row), int(label)) for name, (x, y) in groups.items() for row, label in zip(x, y)]
    train = spark.createDataFrame(rows, "Carrier string, OriginAirportID int, DestAirportID int, DepDelay int, ArrDelay int")
    fits = fit_quantiles(train, ["Carrier"], MODEL_FEATURES, "ArrDelay", [0.5, 0.9]).collect()
    assert len(fits) == 2 * len(groups)
    for fit in fits:
        x, y = groups[fit.Carrier]
        design = np.column_stack([np.ones(len(y)), x])
        scaled = np.column_stack([np.ones(len(y)), (x - x.mean(0)) / np.where(x.std(0) > 0, x.std(0), 1)])
        best = least_loss(scaled, y, fit.q)
        assert min(loss(y - design @ np.array(w), fit.q) for w in fit.fits) <= max(1.001 * best, best + 0.001), fit


def test_carrier_bounds(spark, small_dir):
    keyed = duck(small_dir).execute(f"WITH {KEYED_CTE} SELECT * FROM keyed").df()
    rows = delay_bound_models(spark, small_dir).toPandas()
    trained = keyed[~keyed.is_test].groupby("Carrier").size()
    assert len(rows) == 2 * len(trained)
    for row in rows.itertuples():
        own = keyed[keyed.Carrier == row.carrier]
        bound = row.intercept + row.w_origin * own.OriginAirportID + row.w_dest * own.DestAirportID + row.w_dep * own.DepDelay
        train, test = ~own.is_test, own.is_test
        errors = (own.ArrDelay - bound).to_numpy(float)
        assert row.train_rows == trained[row.carrier] and row.train_loss == pytest.approx(loss(errors[train], row.q), abs=1e-9)
        x = own.loc[train, list(MODEL_FEATURES)].to_numpy(float)
        scaled = np.column_stack([np.ones(len(x)), (x - x.mean(0)) / np.where(x.std(0) > 0, x.std(0), 1)])
        y = own.loc[train, "ArrDelay"].to_numpy(float)
        best = loss(y - scaled @ exact_fit(scaled, y, row.q), row.q)
        assert row.train_loss <= max(1.0005 * best, best + 0.0005)
        if test.any():
            assert row.test_loss == pytest.approx(loss(errors[test], row.q), abs=1e-9)
            assert row.test_coverage == pytest.approx((errors[test] <= 0).mean())
        else:
            assert np.isnan(row.test_loss) and np.isnan(row.test_coverage)


def test_far_rows_count_on_their_side(spark):
    """With few rows next to the plane, the sums of the others keep it in place."""
    x, y = made_rows(3, 3000)
    rows = spark.createDataFrame([("A", *map(int, r), int(v)) for r, v in zip(x, y)],
                                 "Carrier string, OriginAirportID int, DestAirportID int, DepDelay int, ArrDelay int")
    z = rows.select("Carrier", *[((F.col(f) - float(v.mean())) / float(v.std())).alias(f"z{i}") for i, (f, v) in enumerate(
        zip(MODEL_FEATURES, x.T))], F.col("ArrDelay").cast("double").alias("y"))
    scaled = np.column_stack([np.ones(len(y)), (x - x.mean(0)) / x.std(0)])
    smooth = smoothed_fits(z, ["Carrier"], [0.9], 3)
    best = loss(y - scaled @ exact_fit(scaled, y, 0.9), 0.9)
    settled = settled_fits(z, smooth, ["Carrier"], 3, near_rows=300).collect()[0]
    assert loss(y - scaled @ np.array(settled.b), 0.9) == pytest.approx(best, rel=1e-6)
    assert loss(y - scaled @ np.array(smooth.collect()[0].b), 0.9) == pytest.approx(best, rel=1e-3)


def test_only_rows_close_to_the_plane_are_sorted(spark, monkeypatch):
    """A group's other rows never meet in one task."""
    x, y = made_rows(4, 20_000)
    z = spark.createDataFrame([("A", *map(float, r), float(v)) for r, v in zip((x - x.mean(0)) / x.std(0), y + np.linspace(0, 1, len(y)))],
                              "Carrier string, z0 double, z1 double, z2 double, y double")
    close, sizes = quantiles.close_rows, []

    def counted(*args):
        found = close(*args)
        sizes.append(found.count())
        return found

    monkeypatch.setattr(quantiles, "close_rows", counted)
    plane = spark.createDataFrame([("A", 0.5, [float(y.mean()), 0.0, 0.0, float(x[:, 2].std())])], "Carrier string, q double, b array<double>")
    assert settled_fits(z, plane, ["Carrier"], 3).count() == 1
    assert 2_000 <= sizes[0] < 2_600
