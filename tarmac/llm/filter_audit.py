"""How document filters interact, whatever order they run in.

Each document fails some of the filters.  Counting documents by their set of
failures gives a small table per part of the corpus, with two places along one
axis for each filter: passed and failed.  What any order of the filters removes
at any step is a sum over that table: along each axis it takes the documents that
pass, those that fail, or all.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.session import stored

PASS, FAIL, ALL = np.array([1, 0]), np.array([0, 1]), np.array([1, 1])
# filters that look at one text: too short, repetitive, shouting, marked up
TEXT_FILTERS = ("A", "B", "C", "D")
COPY_FILTER = "E"
MARKS = b"#$%&*|"
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))


def failed_filters(text: str | None) -> int:
    """The text filters that a whole text fails, as bits: 1 for A, 2 for B and so on.

    A: under 100 words.  B: fewer distinct words than four in five.  C: more than a
    tenth of the characters are capitals A-Z.  D: has one of ``# $ % & * |``.
    """
    raw = (text or "").encode()
    # bytes are split at ASCII white space only
    words = raw.split()
    capitals = len(raw) - len(raw.translate(None, _CAPITALS))
    return ((len(words) < 100) | (100 * len(set(words)) < 80 * len(words)) << 1
            | (100 * capitals > 10 * len(text or "")) << 2 | (len(raw.translate(None, MARKS)) < len(raw)) << 3)


@F.pandas_udf(T.IntegerType())
def text_failures(texts: pd.Series) -> pd.Series:
    return pd.Series([failed_filters(t) for t in texts], dtype="int32")


def with_failures(docs: DataFrame, part: str = "lang") -> DataFrame:
    """doc_id, part and the filters that each document fails, as bits.

    The last bit marks texts that a smaller doc_id has too.  Only the smallest id of
    each text is looked for, which a group of copies of any size reduces to within
    its tasks.
    """
    text = F.coalesce("text", F.lit(""))
    judged = stored(docs.select(
        "doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), text_failures("text").alias("failed"),
        F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest")), "judged-documents")
    first = judged.where("doc_id is not null").groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    copied = F.col("first").isNull() & F.col("doc_id").isNotNull()
    return judged.join(first, ["digest", "doc_id"], "left").select(
        "doc_id", "part", (F.col("failed") + F.when(copied, 1 << len(TEXT_FILTERS)).otherwise(0)).alias("failed"))


def selected(counts: np.ndarray, choice: Sequence[np.ndarray]) -> np.ndarray:
    """Sums of ``counts`` (its first axis stays) over the documents chosen along each filter's axis."""
    axes = "abcdefgh"[:len(choice)]
    return np.einsum(f"z{axes},{','.join(axes)}->z", counts, *choice)


def audit_orders(counts: np.ndarray, names: str) -> pd.DataFrame:
    """A row for each order of the filters and each step in it.

    ``counts`` has the measures documents, good and toxic along its first axis and
    then an axis for each of the filters ``names``.
    """
    n, rows = len(names), []
    for order in permutations(range(n)):
        for step, filter_ in enumerate(order):
            earlier = order[:step]
            at = lambda own, others: selected(counts, [
                own if i == filter_ else PASS if i in earlier else others for i in range(n)])
            removed, failing = at(FAIL, ALL), selected(counts, [FAIL if i == filter_ else ALL for i in range(n)])
            unique = selected(counts, [FAIL if i == filter_ else PASS for i in range(n)])
            rows.append(("".join(names[i] for i in order), step + 1, names[filter_], at(PASS, ALL)[0], removed[0],
                         failing[0] - removed[0], unique[0], removed[1], removed[2]))
    audit = pd.DataFrame(rows, columns=["filter_order", "step", "filter", "kept", "removed", "redundant", "unique_fails",
                                        "good_lost", "toxic_lost"])
    audit["shapley"] = audit.groupby("filter")["removed"].transform("sum")
    return audit.drop(columns="filter")


def audit_filters(failures: DataFrame, labels: DataFrame, names: str = "".join(TEXT_FILTERS) + COPY_FILTER) -> DataFrame:
    """For each part and order of the filters, what each step keeps and removes.

    ``failures`` has doc_id, part and the bits ``failed``; ``labels`` has doc_id,
    quality and toxic, of which 1 counts.  ``redundant`` documents fail the step's
    filter but went earlier, ``unique_fails`` fail no other one, and ``shapley`` sums
    what its filter removes over all orders.

    Null and empty texts and parts are alike.  Repeated rows count as often as they
    occur; a doc_id with several labels is good, or toxic, if any label says so.  An
    empty table gives an empty result.
    """
    marks = labels.where("doc_id is not null").groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    cells = failures.join(marks, "doc_id", "left").groupBy("part", "failed").agg(
        F.count("*").alias("documents"), F.sum(F.coalesce("good", F.lit(0))).alias("good"),
        F.sum(F.coalesce("toxic", F.lit(0))).alias("toxic"))

    def audit(part: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros((3, 2 ** len(names)), np.int64)
        counts[:, part["failed"]] = part[["documents", "good", "toxic"]].to_numpy().T
        # the first filter has the lowest bit, and so the last axis
        counts = counts.reshape(3, *[2] * len(names)).transpose(0, *range(len(names), 0, -1))
        found = audit_orders(counts, names)
        found.insert(0, "part", part["part"].iloc[0])
        return found

    return cells.groupBy("part").applyInPandas(
        audit, "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
        "good_lost long, toxic_lost long, shapley long")
