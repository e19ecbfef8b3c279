"""Quality rules for documents, judged together with those of their host.

Rule failures are counted per host.  A host with few documents says little by
itself, so its failure rates are drawn towards the corpus by a beta prior that
is estimated from the spread of all hosts.  The verdict on a host then applies
to each of its documents.
"""

from __future__ import annotations

from collections import Counter

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.operators.joins import maybe_broadcast
from tarmac.session import stored

WINDOW_WORDS = 5
SYMBOLS = "#*$%&|<>"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")

# a document that fails one of these goes, whatever its host is like
BASE_RULES = {
    "short": "n_words < 10",
    "repetitive": "100 * n_repeat_words > 20 * n_words",
}
# failures of these count only in the rates of the host
HOST_RULES = BASE_RULES | {
    "symbols": "n_symbols > n_words",
    "repeated_lines": "3 * n_dup_lines > n_lines",
}
MAX_FAILURE_RATE = 0.5


def measure_text(text: str | None) -> tuple[int, int, int, int, int, int]:
    """n_words, word_chars, n_symbols, n_lines, n_dup_lines and n_repeat_words.

    Words are runs of characters other than ASCII white space; lines without a
    word don't count.  Repeated words are those inside five-word windows that
    the text has more than once.
    """
    text = text or ""
    raw = text.encode()
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    windows = list(zip(*(words[i:] for i in range(WINDOW_WORDS))))
    repeated = 0
    if len(set(windows)) < len(windows):
        counts, covered = Counter(windows), 0
        for i, window in enumerate(windows):
            if counts[window] > 1:
                repeated += i + WINDOW_WORDS - max(i, covered)
                covered = i + WINDOW_WORDS
    return (len(words), len(text) - sum(map(text.count, " \t\n\v\f\r")), sum(map(text.count, SYMBOLS)),
            len(lines), len(lines) - len(set(lines)), repeated)


@F.pandas_udf(T.StructType([T.StructField(name, T.LongType()) for name in MEASURES]))
def measures(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([measure_text(t) for t in texts], columns=list(MEASURES))


def _any(rules: dict[str, str]) -> Column:
    return F.expr(" or ".join(f"({rule})" for rule in rules.values()))


def host_verdicts(measured: DataFrame, max_failure_rate: float = MAX_FAILURE_RATE) -> DataFrame:
    """One row per host: its documents, shrunken failure rates and ``rejected``.

    ``measured`` has ``host`` and the measures of each document.  The prior of
    a rule has the corpus-wide failure rate as its mean; its strength follows
    from how far the hosts differ beyond what chance explains.
    """
    # stored, so that the texts are not measured again for every use
    hosts = stored(measured.groupBy("host").agg(F.count("*").alias("n"), *[
        F.count_if(F.expr(rule)).alias(name) for name, rule in HOST_RULES.items()]), "host-counts")
    # one row, whatever the number of hosts
    spread = hosts.agg(F.sum("n").alias("n"), F.count("*").alias("hosts"), *[
        x for name in HOST_RULES for x in (F.sum(name).alias(name), F.expr(f"sum({name} * {name} / n)").alias(f"{name}_sq"))
    ]).first()
    for name in HOST_RULES:
        mean = (spread[name] or 0) / (spread["n"] or 1)
        chance = mean * (1 - mean)
        between = (spread[f"{name}_sq"] or 0) / (spread["n"] or 1) - mean**2 - chance * spread["hosts"] / (spread["n"] or 1)
        strength = min(1e6, max(1.0, chance / between - 1)) if between > 0 else 1e6
        hosts = hosts.withColumn(name, (F.col(name) + mean * strength) / (F.col("n") + strength))
    return hosts.withColumn("rejected", F.greatest(*HOST_RULES) > max_failure_rate)


def judge_documents(docs: DataFrame, host: str = "source", max_failure_rate: float = MAX_FAILURE_RATE) -> DataFrame:
    """Measure each document and decide whether to keep it.

    Returns one row per row of ``docs``: ``doc``, a struct of all its columns,
    the measures, ``base_failed`` and ``kept``.  Null texts have no words and
    fail.  Rows with a null host share one host; repeated rows count as often
    as they occur.  An empty table gives an empty result.
    """
    measured = docs.select(F.struct("*").alias("doc"), F.col(host).alias("host"), measures("text").alias("m")).select(
        "doc", "host", "m.*")
    hosts = maybe_broadcast(host_verdicts(measured, max_failure_rate).select(F.col("host").alias("judged"), "rejected"))
    return measured.join(hosts, F.col("host").eqNullSafe(F.col("judged")), "left").withColumn(
        "base_failed", _any(BASE_RULES)).withColumn("kept", F.expr("not base_failed and not rejected")).drop(
        "host", "judged", "rejected")
