"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint has 64 bits; near copies differ in few of them.  Two
fingerprints that differ in at most two bits share at least six of their eight
bytes, position by position, and so at least two of four 16-bit blocks.  The
inverted index therefore lists each distinct fingerprint under every pair of
its blocks.  Pairs that meet in a list are counted for shared bytes, kept from
the guaranteed minimum on, and verified bit by bit.

A list under single bytes would hold 1/256 of the corpus; under pairs of
blocks, unrelated fingerprints hardly ever meet.  Lists that are long all the
same come from large families of near copies.  Their members are linked
without pairing them: fingerprints at most two bits apart have a common value
at most one bit from both, so each is linked to the least document around
every such value.
"""

from __future__ import annotations

from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.components import connected_components
from tarmac.llm.storage import stored

MAX_BITS = 2
# members of an index list that are paired with each other; longer lists are
# linked through common values instead, with the same result
PAIRED_LIST = 64
# the eight bits of each byte value, spread over eight one-byte counters
_COUNTERS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").view(np.uint64).ravel()


def simhash(text: str | None, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included.

    Words are runs of characters other than ASCII white space, A-Z lower-cased.
    A text with fewer words is one shingle; without any word the result is 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    starts = [0, *accumulate(len(w) + 1 for w in words)]
    hashed = xxhash.xxh64_intdigest
    n = max(1, len(words) - shingle_words + 1)
    hashes = np.fromiter(
        (hashed(line[a:b - 1], 42) for a, b in zip(starts, starts[min(shingle_words, len(words)):])), np.uint64, n)
    counters = _COUNTERS[hashes.view(np.uint8)].reshape(n, 8)
    # a one-byte counter holds up to 255 shingles
    ones = np.add.reduceat(counters, np.arange(0, n, 255), axis=0).view(np.uint8).reshape(-1, 64).sum(axis=0)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def fingerprint_column(text: Column, shingle_words: int) -> Column:
    """``simhash`` as a bigint column."""

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        values = np.fromiter((simhash(t, shingle_words) for t in texts), np.uint64, len(texts))
        return pd.Series(values.view(np.int64))

    return fingerprint(text)


def _shared_bytes(x: Column, y: Column) -> Column:
    """In how many of the eight byte positions two fingerprints agree."""
    differing = x.bitwiseXOR(y)
    return sum((F.shiftrightunsigned(differing, 8 * i).bitwiseAND(F.lit(255)) == 0).cast("int") for i in range(8))


def near_links(prints: DataFrame) -> DataFrame:
    """Links (a, b) that join all fingerprints at most two bits apart.

    ``prints`` holds distinct ``fingerprint`` values, each with a ``node`` id.
    Every pair that close is linked, directly or through other links, and no
    link joins fingerprints that no chain of such pairs joins.
    """
    blocks = [F.shiftrightunsigned("fingerprint", 16 * i).bitwiseAND(F.lit(0xFFFF)) for i in range(4)]
    keys = [F.lit(slot << 32).bitwiseOR(F.shiftleft(blocks[i], 16)).bitwiseOR(blocks[j])
            for slot, (i, j) in enumerate(combinations(range(4), 2))]
    index = prints.select("fingerprint", "node", F.explode(F.array(*keys)).alias("key"))
    sizes = index.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    lists = stored(index.join(sizes, "key"), "index")

    short = lists.where(F.col("size") <= PAIRED_LIST).drop("size")
    x, y = F.col("x.fingerprint"), F.col("y.fingerprint")
    paired = (short.alias("x").join(short.alias("y"), F.expr("x.key = y.key and x.node < y.node"))
              .where(_shared_bytes(x, y) >= 8 - MAX_BITS)
              .where(F.bit_count(x.bitwiseXOR(y)) <= MAX_BITS)
              .select(F.col("x.node").alias("a"), F.col("y.node").alias("b")))

    crowded = lists.where(F.col("size") > PAIRED_LIST).select("fingerprint", "node").distinct()
    around = F.array(F.col("fingerprint"), *[
        F.col("fingerprint").bitwiseXOR(F.lit(1 << i if i < 63 else -(1 << 63))) for i in range(64)])
    near = crowded.select("node", F.explode(around).alias("value"))
    least = near.groupBy("value").agg(F.min("node").alias("a"), F.count("*").alias("size")).where("size > 1")
    bridged = near.join(least, "value").where("a < node").select("a", F.col("node").alias("b"))
    return paired.unionByName(bridged)


def near_duplicates(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked at most two bits apart.

    Reads ``doc_id`` and ``text`` and returns, for each row, ``doc_id``,
    ``fingerprint`` (16 hex digits) and ``component_id``, the smallest doc_id
    that chains of near fingerprints reach.  Null and empty texts have the
    fingerprint zero and are linked like any other.  Rows with a null doc_id
    join the group of their fingerprint, or have a null component_id if nobody
    else has it.  Repeated rows are returned as often as they occur; an empty
    table gives an empty result.
    """
    marked = stored(docs.select("doc_id", fingerprint_column(F.col("text"), shingle_words).alias("fingerprint")),
                    "fingerprints")
    prints = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    roots = connected_components(near_links(prints.where("node is not null")))
    # written, so that Spark can split the join below where a text has many copies
    groups = stored(prints.join(roots, "node", "left")
                    .select("fingerprint", F.coalesce("root", "node").alias("component_id")), "groups")
    return marked.join(groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Keep, of each group of near duplicates, the document with the smallest doc_id.

    Rows that share a doc_id are one document, of which one row stays.  Rows
    without a doc_id cannot be told apart and all stay.
    """
    kept = near_duplicates(docs, shingle_words).where("doc_id = component_id").select("doc_id").distinct()
    same = Window.partitionBy("doc_id").orderBy("doc_id")
    rows = docs.join(kept, "doc_id", "left_semi").select(F.struct(*docs.columns).alias("doc"), "doc_id")
    first = rows.withColumn("place", F.row_number().over(same)).where("place = 1").select("doc.*")
    return first.unionByName(docs.where("doc_id is null"))
