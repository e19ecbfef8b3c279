"""Removal of passages that an earlier document already has.

Texts are cut into units: lines, and in them parts that begin with a capital
letter or follow a sentence.  A unit's digest covers its words in lower case,
without white space and closing punctuation.  Since a passage in running text
seldom begins and ends with a unit, spans of ``MIN_WORDS`` words are digested
too.  Of any ``MIN_WORDS`` spans in a row the one with the least digest is used,
so that copies choose the same spans wherever they stand: a passage of
2 x ``MIN_WORDS`` - 1 words always has one.

Digests are grouped over the whole corpus, and what an earlier document has, or
what stands earlier in the same text, is a repeat.  Of a line, however short,
only the earliest copy stays.  Inside lines, runs of repeats with enough words
are removed; stock phrases and short sentences stay there, as may the parts of
sentences at a passage's ends.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.llm.storage import stored

# words that a run of repeats must have to be removed, unless it is a whole line
MIN_WORDS = 25
# the set of marks stands first, so that the search skips all other letters at once
_BREAK = re.compile(r"[ \t\n。！？।؟](?:(?<=[\n。！？।؟])|(?=[A-ZÀ-ÖØ-ÞΑ-ΩА-Я][^A-Z])|(?<=[.!?][ \t]))")
_EDGES = b" .,;:!?"
# what bytes.split() takes for words
_WORD = re.compile(r"[^ \t\n\r\x0b\x0c]+")
_FACTOR = 0x9E3779B97F4A7C15


def units(text: str) -> Iterator[tuple[int, int, int, int]]:
    """Start, end, number of words and signed 64-bit digest of each unit.

    The units follow one another without a gap; those without a word have the
    digest 0.
    """
    start = 0
    for end in [*[m.end() for m in _BREAK.finditer(text)], len(text)]:
        if end > start:
            words = text[start:end].lower().encode().split()
            digest = xxhash.xxh64_intdigest(b" ".join(words).strip(_EDGES)) if words else 0
            yield start, end, len(words), digest - (digest >> 63 << 64)
            start = end


def lines(text: str) -> Iterator[tuple[int, int, int]]:
    """Start, end and signed 64-bit digest of each line with a word.

    The digests differ from those of units, so that a line repeats only lines.
    """
    start = 0
    for line in text.split("\n"):
        end = min(start + len(line) + 1, len(text))
        words = line.lower().encode().split()
        if words:
            joined = b" ".join(words)
            digest = xxhash.xxh64_intdigest(joined.strip(_EDGES) or joined, 1)
            yield start, end, digest - (digest >> 63 << 64)
        start = end


def chosen_spans(text: str, size: int = MIN_WORDS) -> tuple[list[int], list[int]]:
    """First word and signed 64-bit digest of the chosen spans of ``size`` words."""
    words = text.lower().encode().split()
    n = len(words) - size + 1
    if n < 1:
        return [], []
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    # digests of one word, then of twice as many, and one more where the binary digits of size say so
    digests, width = hashes, 1
    for digit in f"{size:b}"[1:]:
        digests = digests[:-width] * np.uint64(pow(_FACTOR, width, 1 << 64)) + digests[width:]
        width *= 2
        if digit == "1":
            digests = digests[:-1] * np.uint64(_FACTOR) + hashes[width:]
            width += 1
    digests = (digests ^ (digests >> np.uint64(32))) * np.uint64(_FACTOR)
    # the upper half orders the spans; of equal ones the last counts
    least = (digests >> np.uint64(32) << np.uint64(32)) | np.arange(n - 1, -1, -1, dtype=np.uint64)
    width, window = 1, min(size, n)
    while width < window:
        step = min(width, window - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    # neighbouring windows often choose the same span, and never an earlier one
    chosen = n - 1 - (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    chosen = chosen[np.append(True, chosen[1:] != chosen[:-1])]
    return chosen.tolist(), digests[chosen].view(np.int64).tolist()


@F.pandas_udf(T.ArrayType(T.LongType()))
def passage_digests(texts: pd.Series) -> pd.Series:
    return pd.Series([list({d for _, _, n, d in units(t) if n}.union(chosen_spans(t)[1], [d for _, _, d in lines(t)]))
                      for t in texts.fillna("")])


def _joined(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans that overlap or touch, as one."""
    runs: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if runs and start <= runs[-1][1]:
            runs[-1] = runs[-1][0], max(end, runs[-1][1])
        else:
            runs.append((start, end))
    return runs


def repeated_spans(text: str, repeats: Iterable[int], min_words: int) -> list[tuple[int, int]]:
    """Lines, and runs of at least ``min_words``, that are in ``repeats`` or earlier in the text."""
    found, whole, seen = [], [], set(repeats)
    for start, end, digest in lines(text):
        if digest in seen:
            whole.append((start, end))
        seen.add(digest)
    found += whole
    for start, end, n, digest in units(text):
        if not n or digest in seen:
            found.append((start, end))
        if n:
            seen.add(digest)
    firsts, digests = chosen_spans(text)
    again = []
    for first, digest in zip(firsts, digests):
        if digest in seen:
            again.append(first)
        seen.add(digest)
    if again:
        starts = [*[m.start() for m in _WORD.finditer(text)], len(text)]
        found += [(starts[i], starts[i + MIN_WORDS]) for i in again]
    return _joined(whole + [(a, b) for a, b in _joined(found) if len(text[a:b].encode().split()) >= min_words])


def _cutter(min_words: int):
    @F.pandas_udf("text string, removed array<struct<start: long, end: long>>")
    def cut(texts: pd.Series, repeats: pd.Series) -> pd.DataFrame:
        rows = []
        for text, known in zip(texts, repeats):
            spans = repeated_spans(text or "", () if known is None else known.tolist(), min_words)
            kept, at = [], 0
            for a, b in spans:
                kept.append(text[at:a])
                at = b
            rows.append(("".join([*kept, text[at:]]) if spans else text, [{"start": a, "end": b} for a, b in spans]))
        return pd.DataFrame(rows, columns=["text", "removed"])

    return cut


def remove_repeats(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Remove from each document the lines and passages that an earlier one has.

    Documents rank by ``doc_id``.  Returns one row per row of ``docs``: ``doc``,
    a struct of all its columns, ``text`` without the repeats, and ``removed``,
    their spans in the original text.  Rows that share a doc_id count as one
    document; those with a null doc_id lose only what repeats within them.
    Null texts stay null; long ones are read whole.  An empty table gives an empty result.
    """
    marked = stored(docs.select("doc_id", passage_digests("text").alias("digests")), "units")
    found = marked.select("doc_id", F.explode("digests").alias("digest"))
    # written, so that Spark can split the join below where many documents have a unit
    shared = stored(found.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
                    .where("first < last").select("digest", "first"), "shared-units")
    later = (found.join(shared, "digest").where("first < doc_id")
             .groupBy("doc_id").agg(F.collect_set("digest").alias("repeats")))
    rows = docs.select(F.struct("*").alias("doc"), F.col("doc_id").alias("id"))
    return (rows.join(later, F.col("id") == F.col("doc_id"), "left")
            .select("doc", _cutter(min_words)("doc.text", "repeats").alias("cut")).select("doc", "cut.*"))
