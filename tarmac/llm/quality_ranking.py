"""A quality score for documents, learned from pairs of a better and a worse one.

The Bradley-Terry model gives each document a strength, here a weighted sum of
features of its text; the odds that one is preferred to another follow from the
difference.  The weights minimise the logistic loss over feature differences
of labelled pairs.  The strength at the quantile that equals the share of poor
labels becomes the decision threshold.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.session import cut_lineage

# labelled documents that are paired with each other in one task, about,
# and how many of the rarer class are among them where there are as many
PART_ROWS = 50_000
RARER_ROWS = 1_000
PAIRS_EACH = 8
THRESHOLD = 0.3

_UPPER = bytes(range(ord("A"), ord("Z") + 1))
_LOWER = bytes(range(ord("a"), ord("z") + 1))
_DIGITS = b"0123456789"
_SYMBOLS = b"#*$%&|<>~^_=+@\\{}[]"
_STOPS = b".,;:"
_EXCITED = b"!?"


def text_features(text: str | None) -> list[float]:
    """Length, character classes, variety and repetition of a whole text."""
    raw = (text or "").encode()
    words = raw.split()
    n, size = len(words) or 1, len(raw) or 1
    share = [(len(raw) - len(raw.translate(None, c))) for c in (_UPPER, _LOWER, _DIGITS, _SYMBOLS, _STOPS, _EXCITED)]
    lines = [x for x in raw.split(b"\n") if x.strip()]
    pairs = len(set(zip(words, words[1:])))
    return [
        math.log1p(len(words)), min(size / n, 40.0), share[0] / size, share[1] / size, share[2] / size,
        min(share[3] / n, 3.0), min(share[4] / n, 3.0), min(share[5] / n, 3.0),
        float(share[3] > n / 4), float(share[5] > n / 4), float(share[0] > share[1]),
        len(set(words)) / n, pairs / max(1, len(words) - 1), len(set(lines)) / (len(lines) or 1), math.log1p(len(lines)),
    ]


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def features(texts: pd.Series) -> pd.Series:
    return pd.Series([text_features(t) for t in texts])


@dataclass(frozen=True)
class Ranking:
    """Weights of the standardised features, and the strength at the threshold."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1; ``THRESHOLD`` stands where the strength is ``cut``."""
        strength = (x - self.mean) / self.scale @ self.weights
        return 1 / (1 + np.exp(-np.clip(strength - self.cut + math.log(THRESHOLD / (1 - THRESHOLD)), -50, 50)))


def pair_sums(x: np.ndarray, good: np.ndarray, weights: np.ndarray, seed: int = 7) -> tuple[np.ndarray, np.ndarray, int]:
    """Gradient and curvature of the loss over pairs of a good and a poor document, and the number of pairs.

    Each document of the larger class meets ``PAIRS_EACH`` of the other.
    """
    better, worse = x[good], x[~good]
    gradient, curvature = np.zeros(len(weights)), np.zeros((len(weights),) * 2)
    if not len(better) or not len(worse):
        return gradient, curvature, 0
    i = np.arange(PAIRS_EACH * max(len(better), len(worse)))
    draw = np.random.default_rng(seed)
    drawn = zip(*[np.array_split(draw.permutation(i) % len(side), PAIRS_EACH) for side in (better, worse)])
    for one, other in drawn:
        differences = better[one] - worse[other]
        p = 1 / (1 + np.exp(np.clip(differences @ weights, -50, 50)))
        gradient += differences.T @ p
        curvature += (differences.T * (p * (1 - p))) @ differences
    return gradient, curvature, len(i)


def minimise_loss(sums: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray, int]], size: int, penalty: float = 1e-3) -> np.ndarray:
    """The weights of least loss, found by Newton steps; ``sums`` gives what :func:`pair_sums` does."""
    weights = np.zeros(size)
    for _ in range(25):
        gradient, curvature, pairs = sums(weights)
        step = np.linalg.solve(curvature / pairs + penalty * np.eye(size), gradient / pairs - penalty * weights)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def fit_ranking(x: np.ndarray, good: np.ndarray, penalty: float = 1e-3) -> Ranking | None:
    """Fit a ranking on features at hand.

    Returns None when one of the classes has no document.
    """
    if good.all() or not good.any():
        return None
    mean, scale = x.mean(0), x.std(0) + 1e-9
    x = (x - mean) / scale
    weights = minimise_loss(lambda w: pair_sums(x, good, w), x.shape[1], penalty)
    return Ranking(mean, scale, weights, float(np.quantile(x @ weights, (~good).mean())))


def learn_ranking(docs: DataFrame, labels: DataFrame, part_rows: int = PART_ROWS) -> Ranking | None:
    """Fit a ranking on all labelled documents.

    ``labels`` has doc_id and quality (1 good, 0 poor; others are ignored).  The
    documents are dealt to parts by a hash of their id, alike on every run, and paired
    within these.  Where one class is rare, each of its documents goes to several parts.
    Returns None when one of the classes has no document.
    """
    chosen = labels.where("quality in (0, 1)").select("doc_id", "quality").distinct()
    # only features are shuffled, never texts; repeated rows count once
    labelled = cut_lineage(docs.select("doc_id", features("text").alias("x")).join(chosen, "doc_id").distinct())
    size = len(text_features(""))
    totals = labelled.agg(F.count("*"), F.sum("quality"), *[f(F.col("x")[i]) for f in (F.avg, F.stddev_pop) for i in range(size)]).first()
    n, n_good = totals[0], totals[1] or 0
    if n_good in (0, n):
        return None
    mean, scale = np.array(totals[2:2 + size]), np.array(totals[2 + size:]) + 1e-9

    parts = -(-n // part_rows)
    rarer = min(n_good, n - n_good)
    copies = min(parts, -(-parts * RARER_ROWS // rarer))
    is_rarer = F.col("quality") == int(n_good == rarer)
    dealt = cut_lineage(labelled.select("doc_id", "quality", "x", F.explode(F.sequence(
        F.lit(0), F.when(is_rarer, F.lit(copies - 1)).otherwise(0))).alias("copy")).select(
        "doc_id", "quality", "x", F.pmod(F.xxhash64("doc_id") + F.col("copy"), F.lit(parts)).alias("part")).repartition(parts, "part"))

    def sums(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
        def part_sums(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
            x = np.stack(rows["x"])
            good = rows["quality"].to_numpy() == 1
            # the pairs must not depend on the order of arrival
            order = np.lexsort((*x.T, good, rows["doc_id"]))
            gradient, curvature, pairs = pair_sums((x[order] - mean) / scale, good[order], weights, 7 + int(key[0]))
            return pd.DataFrame({"part": [key[0]], "gradient": [gradient], "curvature": [curvature.ravel()], "pairs": [pairs]})

        found = dealt.groupBy("part").applyInPandas(
            part_sums, "part long, gradient array<double>, curvature array<double>, pairs long").toPandas().sort_values("part")
        return np.stack(found["gradient"]).sum(0), np.stack(found["curvature"]).sum(0).reshape(size, size), int(found["pairs"].sum())

    weights = minimise_loss(sums, size)
    strength = sum(((F.col("x")[i] - float(mean[i])) / float(scale[i]) * float(weights[i]) for i in range(size)), F.lit(0.0))
    strengths = labelled.select(strength.alias("strength"))
    poor = (n - n_good) / n
    below = strengths.agg(F.percentile_approx("strength", poor, 100_000)).first()[0]
    above = strengths.where(F.col("strength") > below).agg(F.min("strength")).first()[0]
    return Ranking(mean, scale, weights, below if above is None else below + (1 - poor) * (above - below))


def score_column(text: Column, ranking: Ranking | None) -> Column:
    """The score of a text; 0.5 for all when there was nothing to learn from."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if ranking is None or texts.empty:
            return pd.Series(0.5, index=texts.index)
        return pd.Series(ranking.score(np.array([text_features(t) for t in texts])))

    return score(text)


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Learn from ``labels`` and score every document.

    Returns one row per row of ``docs``: ``doc``, a struct of all its columns,
    ``score`` and ``predicted`` (1 from ``THRESHOLD`` on).  Null texts are
    scored as empty ones; repeated rows get equal scores.  An empty table gives an
    empty result.
    """
    ranking = learn_ranking(docs, labels)
    return docs.select(F.struct("*").alias("doc"), score_column(F.col("text"), ranking).alias("score")).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int"))
