"""Trees grown for all groups at once against one tree at a time, with exact fractions."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pytest

from compare import duck
from tarmac.operators.trees import FULL_TREE, _histograms, node_sums, tree_cells, tree_scores, whole_sums
from tarmac.plans.reports_sql import KEYED_CTE
from tarmac.plans.tree_models import per_carrier_tree_models
from tarmac.schema import MODEL_FEATURES


def grow(x, y, others, depth):
    """Predictions for ``others`` of a tree of ``x`` and ``y``, one for each depth."""
    mean = float(np.mean(y)) if len(y) else None
    if depth == 0 or not len(others):
        return [[mean] * len(others)] * (depth + 1)
    best = None
    for f in range(x.shape[1]):
        for t in sorted(set(x[:, f]))[:-1]:
            left = x[:, f] <= t
            a, b = int(y[left].sum()), int(y[~left].sum())
            gain = Fraction(a * a, int(left.sum())) + Fraction(b * b, int((~left).sum()))
            if best is None or gain > best[0]:
                best = gain, f, t
    if best is None:
        return [[mean] * len(others)] * (depth + 1)
    _, f, t = best
    levels = [[mean] * len(others)] + [[None] * len(others) for _ in range(depth)]
    for own, new in ((x[:, f] <= t, others[:, f] <= t), (x[:, f] > t, others[:, f] > t)):
        for level, values in enumerate(grow(x[own], y[own], others[new], depth - 1), 1):
            for i, value in zip(np.flatnonzero(new), values):
                levels[level][i] = value
    return levels


def plain_errors(rows, depth):
    """Fold and test errors at each depth."""
    errors, x, y = {}, rows[list(MODEL_FEATURES)].to_numpy(), rows["ArrDelay"].to_numpy()
    test, fold = rows["is_test"].to_numpy(bool), rows["fold"].to_numpy(float)
    for tree in range(FULL_TREE, 5):
        new = test if tree == FULL_TREE else fold == tree
        own = ~test & ~new
        if new.any() and own.any():
            for level, values in enumerate(grow(x[own], y[own], x[new], depth)[1:], 1):
                errors[tree, level] = float(np.mean((np.array(values) - y[new]) ** 2))
    return errors


def test_trees_match_single_ones(spark, small_dir):
    keyed = duck(small_dir).execute(f"WITH {KEYED_CTE} SELECT * FROM keyed").df()
    got = {(r.carrier, r.depth): r for r in per_carrier_tree_models(spark, small_dir).collect()}
    for carrier in ("DL", "UA", "dl"):
        want = plain_errors(keyed[keyed.Carrier == carrier], 8)
        means = []
        for depth in range(1, 9):
            row, folds = got[carrier, depth], [want.get((f, depth)) for f in range(5)]
            if None in folds:
                assert row.mean_cv_mse is None and not row.is_best
                continue
            means.append(np.mean(folds))
            assert row.mean_cv_mse == pytest.approx(np.mean(folds)) and row.mean_cv_rmse == pytest.approx(np.mean(np.sqrt(folds)))
            assert row.test_rmse == pytest.approx(want[FULL_TREE, depth] ** 0.5)
        if means:
            assert [got[carrier, d].is_best for d in range(1, 9)].index(True) == int(np.argmin(np.round(means, 9)))


def test_ties_and_huge_values(spark):
    """Symmetric values made up for the test tie between features and thresholds."""
    draw = np.random.default_rng(4)
    rows = [("T", *map(int, draw.integers(0, 3, 3)), int(draw.integers(-1, 2)), bool(i % 6 == 5), None if i % 6 == 5 else i % 6)
            for i in range(90)]
    rows += [("H", *map(int, draw.integers(-2**31, 2**31, 3)), int(draw.integers(-2**31, 2**31)), i % 6 == 5, None if i % 6 == 5 else i % 6)
             for i in range(30)]
    schema = "Carrier string, OriginAirportID int, DestAirportID int, DepDelay int, ArrDelay int, is_test boolean, fold int"
    keyed = spark.createDataFrame(rows, schema)
    scores = {(r.Carrier, r.tree, r.depth): r.mse for r in tree_scores(keyed, ["Carrier"], 4).collect()}
    for group in "TH":
        want = plain_errors(keyed.where(f"Carrier = '{group}'").toPandas(), 4)
        assert {k[1:]: v for k, v in scores.items() if k[0] == group} == pytest.approx(want)


def test_histograms_are_added_up_before_they_are_shuffled(spark):
    """Each task gives one bar for a node's value, not one for each of its cells."""
    rows = spark.range(6000).selectExpr("'T' Carrier", "int(id % 10) OriginAirportID", "int(id / 10 % 10) DestAirportID",
                                        "int(id / 100) DepDelay", "int(id % 7) ArrDelay", "false is_test", "int(id % 5) fold")
    cells = tree_cells(rows, ["Carrier"]).coalesce(1)
    bars = node_sums(cells, ["Carrier"], {}, 0, 3, _histograms, ["node", "feature", "value", "n", "y"])
    values = {row.tree: row["count"] for row in bars.groupBy("tree").count().collect()}
    assert values[FULL_TREE] == 10 + 10 + 60 and bars.where(f"tree = {FULL_TREE} and feature = 0").agg({"n": "sum"}).first()[0] == 6000


def test_sums_beyond_doubles_are_exact():
    values = np.array([2**53, 1, -2**40, 5], np.int64)
    assert whole_sums(np.array([0, 0, 1, 1]), values, 2).tolist() == [2**53 + 1, 5 - 2**40]
