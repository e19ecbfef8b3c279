"""Reference SQL (DuckDB dialect) for the KNN jobs of one carrier ('DL'):
a brute-force neighbour ranking over all (query, training row) pairs, which
is only practical on small tables and serves as the exact answer the grid
search must reproduce."""

from tarmac.plans.reports_sql import KEYED_CTE

_GRID = (3, 5, 7, 9, 11)

_DIST = (
    "(CAST(q.OriginAirportID AS BIGINT) - c.OriginAirportID) ^ 2"
    " + (CAST(q.DestAirportID AS BIGINT) - c.DestAirportID) ^ 2"
    " + (CAST(q.DepDelay AS BIGINT) - c.DepDelay) ^ 2"
)

# Ranked neighbours of every DL row: training rows from the other folds for
# training queries, all training rows for holdout queries.
_RANKED = f"""{KEYED_CTE}, dl AS (SELECT * FROM keyed WHERE Carrier = 'DL'),
ranked AS (
  SELECT q.row_key AS qk, q.fold AS qf, q.is_test AS qt, q.ArrDelay AS y, c.ArrDelay AS cl,
         row_number() OVER (PARTITION BY q.row_key ORDER BY {_DIST}, c.row_key) AS rk
  FROM dl q JOIN dl c ON NOT c.is_test AND (q.is_test OR c.fold <> q.fold)
), preds AS (
  SELECT qk, qf, qt, any_value(y) AS y,
         {", ".join(f"avg(cl) FILTER (WHERE rk <= {k}) AS p{k}" for k in _GRID)}
  FROM ranked WHERE rk <= 11 GROUP BY qk, qf, qt
), folds AS (
  SELECT qf AS fold, count(*) AS n,
         {", ".join(f"avg((y - p{k}) ^ 2) AS m{k}" for k in _GRID)}
  FROM preds WHERE NOT qt GROUP BY qf
), fold_long AS (
  {" UNION ALL ".join(f"SELECT {k} AS k, fold, n, m{k} AS mse FROM folds" for k in _GRID)}
), grid AS (
  SELECT k, avg(mse) AS mean_cv_mse, avg(sqrt(mse)) AS mean_cv_rmse FROM fold_long GROUP BY k
), best AS (
  SELECT k AS best_k FROM grid ORDER BY mean_cv_mse, k LIMIT 1
), test AS (
  {" UNION ALL ".join(f"SELECT {k} AS k, sqrt(avg((y - p{k}) ^ 2)) AS test_rmse FROM preds WHERE qt" for k in _GRID)}
)"""

KNN_PREDICT_SQL = f"""
WITH {KEYED_CTE}, dl AS (SELECT * FROM keyed WHERE Carrier = 'DL'),
ranked AS (
  SELECT q.row_key AS qk, c.ArrDelay AS cl,
         row_number() OVER (PARTITION BY q.row_key ORDER BY {_DIST}, c.row_key) AS rk
  FROM dl q JOIN dl c ON NOT c.is_test AND q.is_test
)
SELECT qk AS row_key, avg(cl) AS prediction FROM ranked WHERE rk <= 5 GROUP BY qk
"""

KNN_KFOLD_SCORES_SQL = f"""
WITH {_RANKED}
SELECT CAST(k AS INTEGER) AS k, fold, CAST(n AS BIGINT) AS n, mse, sqrt(mse) AS rmse FROM fold_long
"""

KNN_GRID_SEARCH_SQL = f"""
WITH {_RANKED}
SELECT CAST(k AS INTEGER) AS k, mean_cv_mse, mean_cv_rmse, k = (SELECT best_k FROM best) AS is_best FROM grid
"""

KNN_REPORT_SQL = f"""
WITH {_RANKED}
SELECT CAST(b.best_k AS INTEGER) AS best_k, f.fold, sqrt(f.mse) AS fold_rmse, g.mean_cv_rmse, t.test_rmse
FROM best b JOIN fold_long f ON f.k = b.best_k JOIN grid g ON g.k = b.best_k JOIN test t ON t.k = b.best_k
"""

# Squared differences in units of each feature's variance over the training rows;
# a feature that never varies adds nothing.
_SCALED_DIST = " + ".join(
    f"coalesce((CAST(q.{f} AS BIGINT) - c.{f}) ^ 2 / (SELECT nullif(var_pop({f}), 0) FROM dl WHERE NOT is_test), 0)"
    for f in ("OriginAirportID", "DestAirportID", "DepDelay")
)

KNN_FEATURE_SCALING_EFFECT_SQL = f"""
SELECT 'unscaled' AS scaling, * FROM ({KNN_GRID_SEARCH_SQL})
UNION ALL
SELECT 'standardised', * FROM ({KNN_GRID_SEARCH_SQL.replace(_DIST, _SCALED_DIST)})
"""
