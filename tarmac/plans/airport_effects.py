"""How many minutes each airport adds to arrival delay, with airports as categories.

Delays are explained by a line in the departure delay plus one effect for the
origin and one for the destination.  A penalty on the effects draws airports with
few flights to 0.  The flights are reduced to sums per route, and the equations for
the effects are solved by conjugate gradients: each step joins the routes with the
current direction and sums them up per airport.  There can be any number of airports;
only single numbers reach the Spark driver.
"""

from __future__ import annotations

import logging

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.joins import maybe_broadcast
from tarmac.plans.polynomial_models import load_keyed
from tarmac.schema import DEFAULT_CARRIER, LABEL
from tarmac.session import cut_lineage
from tarmac.sources.tables import read_airports

log = logging.getLogger(__name__)
ROLES = {"origin": "OriginAirportID", "destination": "DestAirportID"}
MAX_STEPS = 200


def _by_airport(routes: DataFrame, *sums: str) -> DataFrame:
    """Sums over the routes of each airport, once as origin and once as destination."""
    sides = F.inline(F.array(*[F.struct(F.lit(role).alias("role"), F.col(c).alias("airport_id")) for role, c in ROLES.items()]))
    return routes.select("*", sides).groupBy("role", "airport_id").agg(*[F.sum(c).alias(c) for c in sums])


def _route_values(routes: DataFrame, values: DataFrame) -> DataFrame:
    """Add ``value``, the sum of both airports' values, to each route."""
    for role, column in ROLES.items():
        own = values.where(F.col("role") == role).select(F.col("airport_id").alias(column), F.col("p").alias(role))
        routes = routes.join(own, column)
    return routes.withColumn("value", F.col("origin") + F.col("destination"))


def fit_airport_effects(train: DataFrame, penalty: float = 1.0, tolerance: float = 1e-11) -> tuple[DataFrame, float, float]:
    """Effects per role and airport, the constant and the slope of the departure delay.

    They minimise the squared errors on ``train`` plus ``penalty`` times the squared
    effects.  Returns role, airport_id, flights and effect; without rows, no effects."""
    dep, arr = F.col("DepDelay").cast("double"), F.col(LABEL).cast("double")
    routes = cut_lineage(train.groupBy(*ROLES.values()).agg(
        F.count("*").cast("double").alias("n"), F.sum(dep).alias("dep"), F.sum(arr).alias("arr"),
        F.sum(dep * dep).alias("dep2"), F.sum(dep * arr).alias("dep_arr")))
    n, dep_sum, arr_sum, dep2, dep_arr = (x or 0.0 for x in routes.agg(*[F.sum(c) for c in ("n", "dep", "arr", "dep2", "dep_arr")]).first())
    # for given effects, constant and slope are the line through what is left
    line = np.linalg.pinv(np.array([[n, dep_sum], [dep_sum, dep2]]), hermitian=True)
    a, b = line @ [arr_sum, dep_arr]

    # x: effects; r: what is left of the equations; p: direction.  The scale of an
    # airport's equation is its flights.
    scale = F.col("n") + penalty
    state = cut_lineage(_by_airport(routes, "n", "dep", "arr").select(
        "role", "airport_id", "n", "dep", F.lit(0.0).alias("x"), (F.col("arr") - F.col("n") * float(a) - F.col("dep") * float(b)).alias("r")))
    start, old, means = None, 0.0, {}
    for step in range(MAX_STEPS):
        # Both roles' effects sum to 0 at the solution, as the constant has no
        # penalty; so every direction is kept free of the mean.
        sums = state.groupBy("role").agg(F.avg(F.col("r") / scale), F.sum(F.col("r") * F.col("r") / scale)).collect()
        size = sum(s[2] for s in sums)
        start = size if start is None else start
        if size <= tolerance**2 * start or size == 0:
            break
        mean = F.coalesce(*[F.when(F.col("role") == s[0], F.lit(s[1])) for s in sums])
        direction = F.col("r") / scale - mean + (F.lit(size / old) * F.col("p") if old else 0.0)
        old = size
        state = cut_lineage(state.withColumn("p", direction))
        # the line takes its part of the direction away
        line_a, line_b = line @ np.array(state.agg(F.sum(F.col("n") * F.col("p")), F.sum(F.col("dep") * F.col("p"))).first(), float)
        moved = _route_values(routes, maybe_broadcast(state.select("role", "airport_id", "p"))).withColumn("moved", F.col("n") * F.col("value"))
        state = cut_lineage(state.join(_by_airport(moved, "moved"), ["role", "airport_id"]).withColumn(
            "q", F.col("moved") - F.col("n") * float(line_a) - F.col("dep") * float(line_b) + penalty * F.col("p")).drop("moved"))
        length = size / state.agg(F.sum(F.col("p") * F.col("q"))).first()[0]
        state = state.select("role", "airport_id", "n", "dep", (F.col("x") + length * F.col("p")).alias("x"),
                             (F.col("r") - length * F.col("q")).alias("r"), "p")
        log.info("airport effects: step %d, remainder %.1e", step + 1, (size / start) ** 0.5)
    used = np.array([x or 0.0 for x in state.agg(F.sum(F.col("n") * F.col("x")), F.sum(F.col("dep") * F.col("x"))).first()])
    a, b = line @ (np.array([arr_sum, dep_arr]) - used)
    return state.select("role", "airport_id", F.col("n").cast("long").alias("flights"), F.col("x").alias("effect")), float(a), float(b)


def predict_with_effects(rows: DataFrame, effects: DataFrame, a: float, b: float) -> DataFrame:
    """Add ``prediction``; an airport without an effect adds nothing."""
    delay = F.lit(a) + b * F.col("DepDelay")
    for role, column in ROLES.items():
        own = effects.where(F.col("role") == role).select(F.col("airport_id").alias(column), F.col("effect").alias(role))
        rows = rows.join(maybe_broadcast(own), column, "left")
        delay = delay + F.coalesce(role, F.lit(0.0))
    return rows.withColumn("prediction", delay).drop(*ROLES)


def airport_delay_effects(spark: SparkSession, tables_dir: str, carrier: str = DEFAULT_CARRIER, penalty: float = 1.0) -> DataFrame:
    """Minutes that each airport adds to a carrier's arrival delay, as origin and as destination.

    The error on the test flights is logged."""
    keyed = load_keyed(spark, tables_dir, carrier)
    effects, a, b = fit_airport_effects(keyed.where("not is_test"), penalty)
    effects = cut_lineage(effects)
    tested = predict_with_effects(keyed.where("is_test"), effects, a, b)
    log.info("airport effects of %s: delay %.3f + %.3f a minute, test RMSE %s", carrier, a, b,
             tested.agg(F.sqrt(F.avg((F.col("prediction") - F.col(LABEL)) ** 2))).first()[0])
    names = maybe_broadcast(read_airports(spark, tables_dir).select("airport_id", "name"))
    return effects.join(names, "airport_id", "left").select("role", "airport_id", "name", "flights", "effect")
