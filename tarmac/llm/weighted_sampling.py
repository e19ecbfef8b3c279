"""Document fingerprints by consistent weighted sampling.

A text is a set of words weighted by how often they occur.  For each of a fixed
number of samples, every word draws two gamma values and a uniform one from its
own hash, which turn its weight into a rank; the word with the lowest rank is
the sample.  Two texts agree in a sample with the probability of their
generalised Jaccard similarity: the sum of the smaller weights of all words over
the sum of the larger ones.
"""

from __future__ import annotations

import math
from collections import Counter
from functools import cached_property

import numpy as np
import pandas as pd
import xxhash
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

SAMPLES = 64


def _gamma_table() -> np.ndarray:
    """Quantiles of the gamma distribution of shape 2, whose CDF is 1 - (1 + x) exp(-x)."""
    x = np.linspace(0, 30, 600_001)
    return np.interp((np.arange(65536) + 0.5) / 65536, 1 - (1 + x) * np.exp(-x), x)


class Sampler:
    """Draws signatures; built once and sent to all workers, so that they agree."""

    block = 256

    def __init__(self, samples: int = SAMPLES) -> None:
        gamma = _gamma_table()
        self.gamma = gamma.astype(np.float32)
        self.log_gamma = np.log(gamma).astype(np.float32)
        self.seeds = np.random.default_rng(11).integers(0, 2**64, samples, np.uint64)

    @cached_property
    def work(self) -> list[np.ndarray]:
        """Arrays that every block of words writes to, which saves most of the time."""
        shape = (self.block, len(self.seeds))
        return [np.empty(shape, t) for t in (np.uint64, np.int64, np.float32, np.float32, np.float32, np.float32)]

    def signature(self, text: str | None) -> bytes:
        """Two bytes for each sample; all zero for a text without words."""
        counts = Counter((text or "").encode().lower().split())
        if not counts:
            return bytes(2 * len(self.seeds))
        words = np.fromiter(map(xxhash.xxh64_intdigest, counts), np.uint64, len(counts))[:, None]
        weights = np.log(np.fromiter(counts.values(), np.float64, len(counts))).round(5).astype(np.float32)[:, None]
        lowest = np.full(len(self.seeds), np.inf, np.float32)
        for at in range(0, len(words), self.block):
            draw, part, step, shift, level, rank = (a[:len(words) - at] for a in self.work)
            np.multiply(words[at:at + self.block] ^ self.seeds, np.uint64(0x9E3779B97F4A7C15), out=draw)
            # three 16-bit parts of the draw give two gamma values and a uniform one
            np.right_shift(draw, np.uint64(48), out=part.view(np.uint64))
            np.take(self.gamma, part, out=step, mode="clip")
            np.bitwise_and(np.right_shift(draw, np.uint64(16), out=draw), np.uint64(0xFFFF), out=part.view(np.uint64))
            np.take(self.log_gamma, part, out=rank, mode="clip")
            np.bitwise_and(np.right_shift(draw, np.uint64(16), out=draw), np.uint64(0xFFFF), out=draw)
            np.multiply(draw.view(np.uint32)[:, ::2], np.float32(2**-16), out=shift, casting="same_kind")
            # the weight's logarithm, rounded down on a grid of random step and shift
            np.floor(np.add(np.divide(weights[at:at + self.block], step, out=level), shift, out=level), out=level)
            np.multiply(np.add(np.subtract(level, shift, out=level), np.float32(1), out=level), step, out=level)
            np.minimum(lowest, np.subtract(rank, level, out=rank).min(axis=0), out=lowest)
        mixed = lowest.view(np.uint32) * np.uint32(0x9E3779B1)
        return (mixed >> np.uint32(16)).astype("<u2").tobytes()


def likeness(a: str, b: str) -> float:
    """The share of samples in which two fingerprints agree."""
    x, y = (np.frombuffer(bytes.fromhex(s), "<u2") for s in (a, b))
    return float((x == y).mean())


def fingerprint_column(text: Column, samples: int = SAMPLES) -> Column:
    """The signature of a text in hex digits."""
    sampler = Sampler(samples)

    @F.pandas_udf(T.StringType())
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([sampler.signature(t).hex() for t in texts])

    return fingerprint(text)


@F.pandas_udf(T.DoubleType())
def likeness_column(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([likeness(x, y) for x, y in zip(a, b)], dtype="float64")


def fingerprint_documents(docs: DataFrame, samples: int = SAMPLES) -> DataFrame:
    """Add ``fingerprint`` (hex) to the doc_id and text of each document.

    Null texts count as empty; equal texts have equal fingerprints.  Repeated rows
    stay; an empty table gives an empty result.
    """
    return docs.select("doc_id", "text", fingerprint_column(F.col("text"), samples).alias("fingerprint"))


def with_next_document(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Pair each row with the one that follows by doc_id.

    Returns ``doc``, a struct of all columns, and ``next``, a struct of the
    next row's ``columns``.  The last row is followed by the first.  Rows are dealt into ranges of
    doc_id of about equal size, each with a copy of the row that comes after
    it, so that no task sorts more than a range.  Repeated ids follow one
    another in the order of a hash of ``columns``; null ids come first.
    """
    spark = docs.sparkSession
    ranges = 8 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    cuts = docs.select(key.cast("double").alias("key")).approxQuantile(
        "key", [i / ranges for i in range(1, ranges)], 1 / (4 * ranges))
    keyed = docs.select(F.struct("*").alias("doc"), F.xxhash64(*columns).alias("tie"), key.alias("key"), key.cast("double").alias("at"))
    splits = [-math.inf, *sorted(set(cuts or [0.0])), math.inf]
    placed = Bucketizer(splits=splits, inputCol="at", outputCol="part").transform(keyed).drop("at")
    # the first id of each range, as many rows as there are ranges, and the range before it
    heads = [tuple(row) for row in placed.groupBy("part").agg(F.min("key").alias("key")).orderBy("part").collect()]
    before = [(first, last) for (_, first), (last, _) in zip(heads, [*heads[-1:], *heads[:-1]])]
    placed = placed.join(F.broadcast(spark.createDataFrame(before, "key long, before double")), "key", "left")
    copies = placed.select("*", F.explode(F.array_compact(F.array(
        F.struct(F.lit(False).alias("copy"), F.col("part").alias("at")),
        F.when(F.col("before").isNotNull(), F.struct(F.lit(True).alias("copy"), F.col("before").alias("at")))))).alias("place"))
    following = Window.partitionBy("place.at").orderBy("place.copy", "key", "tie")
    # the row itself, not a struct of its columns, which would be shuffled beside it
    return copies.withColumn("next", F.lead("doc").over(following)).where("not place.copy").select(
        "doc", F.struct(*[F.col("next").getField(c).alias(c) for c in columns]).alias("next"))
