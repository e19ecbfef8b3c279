"""A toxicity score for documents, learned by weak supervision.

Many voters look at each text: the terms of a lexicon that is mined from
labelled documents, and patterns such as shouting.  Each is often wrong.  A
generative model estimates how often each votes in toxic and in other texts,
and how the votes go together, so that voters that repeat each other don't
count twice.  The given labels are one more voter with an error rate of its
own.  A linear classifier then learns from the labels that the model infers.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.session import stored

# labelled documents that the lexicon and the models are learned from, at most
MAX_LABELLED = 12_000
MAX_TERMS = 100
THRESHOLD = 0.5

# a term is the beginning of a word, of these lengths, or a whole shorter word
TERM_LENGTHS = range(4, 11)
# documents of the toxic kind that a term must occur in, and its least evidence;
# among a million terms, one of no meaning reaches about 14 by chance
MIN_DOCUMENTS = 4
MIN_EVIDENCE = 15.0
# a term votes once when it is there at all, and again when it is frequent
VOTE_LEVELS = (0.7, 2.0)

WORD = re.compile(r"[^\W\d_]+")
MASKED = re.compile(r"\b[^\W\d_]+[*@#$]{2,}[^\W\d_]*")
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
# distinct terms that a task counts before it hands them over
_TERMS_AT_ONCE = 200_000


def word_terms(word: str) -> set[str]:
    """The terms that a word counts for."""
    return {word[:n] for n in TERM_LENGTHS} if len(word) >= TERM_LENGTHS.start else {word}


def patterns(text: str, words: int) -> list[bool]:
    """Votes of the patterns: shouting, exclaiming and masked words."""
    raw = text.encode()
    return [2 * (len(raw) - len(raw.translate(None, _CAPITALS))) > len(raw), 10 * raw.count(b"!") > max(10, words),
            MASKED.search(text) is not None]


@dataclass(frozen=True)
class Lexicon:
    """Terms of toxic texts, with the share of words that they make up in others."""

    terms: tuple[str, ...]
    usual: np.ndarray

    def votes(self, texts: list[str | None]) -> np.ndarray:
        """A row of features for each whole text: by how far each term is more
        frequent than usual, its votes, and those of the patterns."""
        place = {t: i for i, t in enumerate(self.terms)}
        known: dict[str, tuple[int, ...]] = {}
        counts, sizes, shapes = np.zeros((len(texts), len(self.terms))), np.zeros((len(texts), 1)), []
        for row, text in enumerate(texts):
            words = Counter(WORD.findall((text or "").lower()))
            sizes[row] = words.total()
            for word, n in words.items():
                if word not in known:
                    if len(known) >= _TERMS_AT_ONCE:
                        known.clear()
                    known[word] = tuple(place[t] for t in word_terms(word) if t in place)
                for i in known[word]:
                    counts[row, i] += n
            shapes.append(patterns(text or "", words.total()))
        expected = sizes * self.usual
        excess = np.clip((counts - expected) / np.sqrt(expected + 1), -1, 5)
        shapes = np.array(shapes, float).reshape(len(texts), 3)
        return np.hstack([excess, *[excess > level for level in VOTE_LEVELS], shapes])


def mine_lexicon(labelled: DataFrame) -> Lexicon:
    """The terms that are most typical of toxic documents.

    ``labelled`` has text and toxic (0 or 1).  Evidence is the log-likelihood
    ratio of two rates of use against one.  Where one term begins another, only
    the one with more evidence stays.
    """

    def count_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[str, list[int]] = {}
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"]):
                words = Counter(WORD.findall((text or "").lower()))
                terms: Counter[str] = Counter()
                for word, n in words.items():
                    for term in word_terms(word):
                        terms[term] += n
                # a term that one text repeats says little about others
                for term, n in [*((t, min(n, 3)) for t, n in terms.items()), ("", words.total())]:
                    row = found.setdefault(term, [0, 0, 0])
                    row[0] += toxic
                    row[1 if toxic else 2] += n
                if len(found) >= _TERMS_AT_ONCE:
                    yield pd.DataFrame([(t, *row) for t, row in found.items()])
                    found = {}
        yield pd.DataFrame([(t, *row) for t, row in found.items()], columns=range(4))

    # terms of fewer documents can't be chosen; the empty one stands for all words
    counted = stored(labelled.select("text", "toxic").mapInPandas(
        count_terms, "term string, documents long, toxic long, clean long").groupBy("term").agg(
        *[F.sum(c).alias(c) for c in ("documents", "toxic", "clean")]).where(
        (F.col("documents") >= MIN_DOCUMENTS) | (F.col("term") == "")), "term-counts")
    totals = counted.where("term = ''").first()
    if totals is None or not totals.toxic or not totals.clean:
        return Lexicon((), np.zeros(0))
    in_toxic, in_clean = F.col("toxic") / float(totals.toxic), F.col("clean") / float(totals.clean)
    together = (F.col("toxic") + F.col("clean")) / float(totals.toxic + totals.clean)
    evidence = F.col("toxic") * F.log(in_toxic / together) + F.when(
        F.col("clean") > 0, F.col("clean") * F.log(F.greatest(in_clean, F.lit(1e-300)) / together)).otherwise(0.0)
    best = (counted.where((F.col("term") != "") & (in_toxic > in_clean))
            .withColumn("evidence", evidence).where(F.col("evidence") > MIN_EVIDENCE)
            .orderBy(F.desc("evidence"), F.desc(F.length("term")), "term").limit(20 * MAX_TERMS).collect())
    chosen: dict[str, int] = {}
    for row in best:
        if len(chosen) < MAX_TERMS and not any(row.term.startswith(t) or t.startswith(row.term) for t in chosen):
            chosen[row.term] = row.clean
    return Lexicon(tuple(chosen), (np.array(list(chosen.values()), float) + 0.5) / totals.clean)


def infer_labels(votes: np.ndarray, given: np.ndarray, rounds: int = 50) -> np.ndarray:
    """The probability that each text is toxic, from its votes and its given label.

    The model is fitted by expectation and maximisation, starting from the given
    labels: how often each voter votes in both kinds of text (its accuracy), how
    its votes go together with others within a kind (correlation), and the error
    rates of the given labels.  A voter with correlated ones shares its weight with them.
    """
    belief, together = np.where(given == 1, 0.95, 0.05), votes.T @ votes
    for _ in range(rounds):
        kinds = 1 - belief, belief
        share = np.clip(belief.mean(), 1e-6, 1 - 1e-6)
        means = [w @ votes / w.sum() for w in kinds]
        within = together - sum(w.sum() * np.outer(m, m) for w, m in zip(kinds, means))
        size = np.sqrt(np.maximum(np.diag(within), 1e-9))
        alike = np.square(within / np.outer(size, size))
        np.fill_diagonal(alike, 1)
        # half a document more keeps a voter that never votes in one kind from deciding alone
        rates = [np.clip((w.sum() * m + 0.5 * votes.mean(0)) / (w.sum() + 0.5), 1e-6, 1 - 1e-6) for w, m in zip(kinds, means)]
        own = 1 / alike.sum(0)
        odds = math.log(share / (1 - share)) + votes @ (own * np.log(rates[1] / rates[0])) + (1 - votes) @ (
            own * np.log((1 - rates[1]) / (1 - rates[0])))
        # labels are mostly right; this keeps both kinds from changing places
        right = [np.clip(((given == kind) * w).sum() / w.sum(), 0.8, 0.999) for kind, w in enumerate(kinds)]
        odds += np.where(given == 1, math.log(right[1] / (1 - right[0])), math.log((1 - right[1]) / right[0]))
        new = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        done, belief = np.abs(new - belief).max() < 1e-4, new
        if done:
            break
    return belief


@dataclass(frozen=True)
class Classifier:
    """A logistic model of standardised features; the last weight is the constant."""

    lexicon: Lexicon
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def score(self, texts: list[str | None]) -> np.ndarray:
        x = (self.lexicon.votes(texts) - self.mean) / self.scale
        return 1 / (1 + np.exp(-np.clip(x @ self.weights[:-1] + self.weights[-1], -30, 30)))


def fit_classifier(lexicon: Lexicon, x: np.ndarray, belief: np.ndarray, penalty: float = 1e-3) -> Classifier:
    """Fit the weights to probable labels, by Newton steps on the penalised logistic loss."""
    mean, scale = x.mean(0), x.std(0)
    scale[scale < 1e-9] = 1.0
    z = np.hstack([(x - mean) / scale, np.ones((len(x), 1))])
    ridge = np.append(np.full(x.shape[1], penalty), 1e-9)
    weights = np.zeros(z.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(z @ weights, -30, 30)))
        curvature = (z.T * np.maximum(p * (1 - p), 1e-6)) @ z / len(z) + np.diag(ridge)
        step = np.linalg.solve(curvature, z.T @ (belief - p) / len(z) - ridge * weights)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return Classifier(lexicon, mean, scale, weights)


def learn_classifier(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> Classifier | float:
    """Learn from at most ``max_labelled`` labelled documents, chosen by a hash of their id.

    ``labels`` has doc_id and toxic (1 or 0; others are ignored).  Where only one
    kind is labelled there is nothing to tell apart, and the result is the share
    of toxic labels, 0 without any.
    """
    chosen = (labels.where("toxic in (0, 1)").select("doc_id", "toxic").distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(max_labelled))
    # of texts that share an id only one is taken, so that the bound holds; of copies too, as they say nothing new
    sample = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "toxic").agg(
        F.min("text").alias("text")).select("toxic", "text").distinct(), "labelled-texts")
    lexicon = mine_lexicon(sample)

    @F.pandas_udf("array<float>")
    def votes(texts: pd.Series) -> pd.Series:
        return pd.Series(list(lexicon.votes(texts.tolist())), index=texts.index, dtype=object)

    seen = sample.select("toxic", votes("text").alias("x")).toPandas()
    given = seen["toxic"].to_numpy()
    if not len(given) or given.min() == given.max():
        return float(given.mean()) if len(given) else 0.0
    x = np.stack(seen["x"]).astype(float)
    return fit_classifier(lexicon, x, infer_labels(x[:, len(lexicon.terms):], given))


def score_documents(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> DataFrame:
    """Learn from ``labels`` and score every document.

    Returns one row per row of ``docs``: ``doc``, a struct of all its columns,
    ``score`` from 0 to 1 and ``predicted`` (1 from ``THRESHOLD`` on).  Null texts
    are scored as empty ones, long texts whole; repeated rows get equal scores.
    An empty table gives an empty result.
    """
    model = learn_classifier(docs, labels, max_labelled)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if isinstance(model, float) or texts.empty:
            return pd.Series(model if isinstance(model, float) else 0.0, index=texts.index, dtype=float)
        return pd.Series(model.score(texts.tolist()), index=texts.index)

    return docs.select(F.struct("*").alias("doc"), score("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int"))
