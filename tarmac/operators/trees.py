"""Regression trees for many groups and folds at once, grown level by level.

Rows are reduced to cells of equal features.  On each level, a task finds the node
of its cells in every tree and adds them up to a histogram of each feature and node;
these are then added up over all tasks.  Sums along a histogram give the error of
every split.  No tree ever gathers its rows.  Sums are whole numbers and splits are
compared exactly, which makes ties go the same way on any partitioning.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.operators.polynomial import gathered
from tarmac.schema import LABEL, MODEL_FEATURES, N_FOLDS
from tarmac.session import stored

# the tree of all training rows; trees 0 to 4 leave that fold out
FULL_TREE = -1
# cells that a task adds up at once
GATHERED_CELLS = 500_000
_DECIMAL = "decimal(38,0)"
# squares are summed in two parts, as their sum can exceed a long
_PART = 1 << 31


def tree_cells(keyed: DataFrame, by: Sequence[str], features: Sequence[str] = MODEL_FEATURES, label: str = LABEL) -> DataFrame:
    """Rows of a fold with equal features as one; the fold of test rows is ``FULL_TREE``.

    Cells are stored in order, so that a task has those of few groups and nodes, and
    its histograms are small."""
    y, xs = F.col(label).cast("long"), [f"x{i}" for i in range(len(features))]
    fold = F.when(F.col("is_test"), FULL_TREE).otherwise(F.coalesce("fold", F.lit(FULL_TREE - 1)))
    cells = keyed.groupBy(*by, fold.alias("fold"), *[F.col(f).cast("int").alias(x) for f, x in zip(features, xs)]).agg(
        F.count("*").alias("n"), F.sum(y).alias("y"), F.sum(F.shiftright(y * y, 31)).alias("high"), F.sum(y * y % _PART).alias("low"))
    return stored(stored(cells, "tree-cells").repartitionByRange(*by, *reversed(xs)), "ordered-tree-cells")


def cell_nodes(x: np.ndarray, splits: tuple[np.ndarray, np.ndarray] | None, tree: int, level: int) -> np.ndarray:
    """The node of each cell on a level; a node without a split passes all on to its first child."""
    node = np.ones(len(x), np.int64)
    if splits is None:
        return node << level
    feature, threshold = (s[tree] for s in splits)
    rows = np.arange(len(x))
    for _ in range(level):
        node = 2 * node + (x[rows, feature[node]] > threshold[node])
    return node


def node_sums(cells: DataFrame, by: Sequence[str], splits: dict[tuple, tuple], level: int, n_features: int,
              add_up: Callable[..., Iterator[pd.DataFrame]], columns: Sequence[str]) -> DataFrame:
    """What ``add_up`` makes of the cells of each group and tree, given their features and nodes.

    Its ``columns`` are whole numbers.  A group comes in parts, which are to be summed."""
    by, xs = list(by), [f"x{i}" for i in range(n_features)]

    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in gathered(batches, GATHERED_CELLS):
            for key, group in part.groupby(by, sort=False, dropna=False):
                x, fold = group[xs].to_numpy(np.int64), group["fold"].to_numpy()
                for tree in range(FULL_TREE, N_FOLDS):
                    # a tree learns from all training rows but those of its own fold
                    fits = (fold != tree) & (fold != FULL_TREE)
                    for sums in add_up(group, x, fits, fold == tree, cell_nodes(x, splits.get(key), tree, level)):
                        yield sums.assign(tree=tree, **dict(zip(by, key)))[[*by, "tree", *columns]]

    keys = [f"`{f.name}` {f.dataType.simpleString()}" for f in cells.select(*by).schema]
    return cells.mapInPandas(work, ", ".join([*keys, "tree int", *[f"{c} long" for c in columns]]))


def whole_sums(code: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """The sum of the whole numbers under each code, exact where a double would round it."""
    if np.abs(values).sum(dtype=float) < 1 << 52:
        return np.bincount(code, values, size).astype(np.int64)
    high, low = (np.bincount(code, part, size).astype(np.int64) for part in (values >> 31, values & (_PART - 1)))
    return (high << 31) + low


def _histograms(group: pd.DataFrame, x: np.ndarray, fits: np.ndarray, tested: np.ndarray, node: np.ndarray) -> Iterator[pd.DataFrame]:
    if not fits.any():
        return
    x, n, y = x[fits], group["n"].to_numpy()[fits], group["y"].to_numpy()[fits]
    node, nodes = pd.factorize(node[fits])
    for i in range(x.shape[1]):
        value, values = pd.factorize(x[:, i])
        code, size = node * len(values) + value, len(nodes) * len(values)
        # few cells in many nodes: only the bars that exist
        code, bars = (code, np.arange(size)) if size <= 4 * len(code) else pd.factorize(code)
        counts, sums = whole_sums(code, n, len(bars)), whole_sums(code, y, len(bars))
        held = counts > 0
        at_node, at_value = np.divmod(bars[held], len(values))
        yield pd.DataFrame({"node": nodes[at_node], "feature": i, "value": values[at_value], "n": counts[held], "y": sums[held]})


def _leaves(group: pd.DataFrame, x: np.ndarray, fits: np.ndarray, tested: np.ndarray, node: np.ndarray) -> Iterator[pd.DataFrame]:
    for rows, learnt in ((fits, 1), (tested, 0)):
        sums = group.loc[rows, ["n", "y", "high", "low"]].groupby(node[rows], sort=False).sum()
        yield sums.assign(node=sums.index.to_numpy(np.int64), learnt=learnt)


def best_splits(bars: DataFrame, by: Sequence[str]) -> DataFrame:
    """The best feature and threshold of each node whose cells differ.

    ``n * y_left - y * n_left``, squared, over the product of both sizes is largest where
    the squared error is least.  It is a decimal; where one is too small to hold it, the
    gain exceeds all others' and is compared as a double."""
    node = [*by, "tree", "node"]
    bars = bars.groupBy(*node, "feature", "value").agg(F.sum("n").alias("n"), F.sum("y").alias("y"))
    whole = Window.partitionBy(*node, "feature")
    upto = whole.orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = bars.select(*node, "feature", "value", F.sum("n").over(upto).alias("left_n"), F.sum("y").over(upto).alias("left_y"),
                       F.sum("n").over(whole).alias("all_n"), F.sum("y").over(whole).alias("all_y")).where("left_n < all_n")
    exact = lambda c: F.col(c).cast("decimal(19,0)")
    gap = (exact("all_n") * exact("left_y") - exact("all_y") * exact("left_n")).cast(_DECIMAL)
    sizes = exact("left_n") * (F.col("all_n") - F.col("left_n")).cast("decimal(19,0)")
    rough = F.pow(gap.cast("double"), F.lit(2.0)) / sizes.cast("double")
    gain = F.try_multiply(gap, gap) / sizes
    # the least of these structs: nulls, for the largest gains, come first
    order = F.struct((-gain).alias("gain"), F.when(gain.isNull(), -rough).alias("rough"), "feature", "value")
    return sums.groupBy(*node).agg(F.min(order).alias("best")).select(*node, "best.feature", F.col("best.value").alias("threshold"))


def add_splits(splits: dict[tuple, tuple], found: pd.DataFrame, by: Sequence[str], depth: int) -> None:
    """Enter the splits of a level: for each group, arrays of features and thresholds by tree and node."""
    for key, rows in found.groupby(list(by), sort=False):
        if key not in splits:
            size = N_FOLDS + 1, 1 << depth
            splits[key] = np.zeros(size, np.int8), np.full(size, _PART, np.int64)
        for values, column in zip(splits[key], ("feature", "threshold")):
            values[rows["tree"], rows["node"]] = rows[column]


def tree_scores(keyed: DataFrame, by: Sequence[str], depth: int, features: Sequence[str] = MODEL_FEATURES) -> DataFrame:
    """The mean squared error ``mse`` of each tree at each depth, on the rows it didn't learn from.

    Null where it had nothing to learn from; trees without such rows are missing."""
    cells = tree_cells(keyed, by, features)
    # a tree has fewer than 2 ** depth splits, however many rows it learns from
    splits: dict[tuple, tuple] = {}
    for level in range(depth):
        bars = node_sums(cells.where(F.col("fold") != FULL_TREE), by, splits, level, len(features), _histograms,
                         ["node", "feature", "value", "n", "y"])
        add_splits(splits, best_splits(bars, by).toPandas(), by, depth)
    leaves = node_sums(cells, by, splits, depth, len(features), _leaves, ["node", "learnt", "n", "y", "high", "low"])
    sums = lambda learnt: [F.sum(F.when(F.col("learnt") == learnt, F.col(c))).alias(f"{'own' if learnt else 'new'}_{c}")
                           for c in ("n", "y", "high", "low")]
    leaves = stored(leaves.groupBy(*by, "tree", "node").agg(*sums(1), *sums(0)), "tree-leaves")
    # the number of a node's ancestor is its own without the last binary digits
    levels = leaves.withColumn("depth", F.explode(F.sequence(F.lit(1), F.lit(depth)))).withColumn(
        "node", F.expr(f"shiftright(node, {depth} - depth)"))
    names = ["own_n", "own_y", "new_n", "new_y", "new_high", "new_low"]
    nodes = levels.groupBy(*by, "tree", "depth", "node").agg(*[F.sum(c).alias(c) for c in names]).where("new_n > 0")
    mean = F.col("own_y") / F.col("own_n")
    squares = (F.col("new_high").cast("decimal(27,0)") * _PART + F.col("new_low")).cast("double")
    error = squares - 2 * mean * F.col("new_y") + F.col("new_n") * mean * mean
    return nodes.groupBy(*by, "tree", "depth").agg((F.sum(error) / F.sum("new_n")).alias("mse"))
