"""Connected components of a large graph, without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.storage import stored


def _signature(edges: DataFrame) -> tuple[int, int]:
    row = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()
    return row[0], row[1] or 0


def _with_least(edges: DataFrame) -> DataFrame:
    """Add to each (node, other) row the least id among the node and its others."""
    least = edges.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
    return edges.join(least, "node")


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node of an undirected graph to the least id it can reach.

    ``edges`` has two bigint columns ``a`` and ``b``; rows with a null or with
    a = b say nothing.  Returns ``node`` and ``root``, one row for each node
    that is not itself the root of its component.

    Alternates the large-star and small-star steps: each node ties its larger,
    then its smaller neighbours to the least id it knows, until every component
    is a star.  Edges never grow in number, a hub's rows are reduced before
    they are shuffled, and each round is written to the shared folder.
    """
    links = stored(
        edges.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct(),
        "links",
    )
    before, now = None, _signature(links)
    while now[0] and now != before:
        both = links.select("node", F.col("root").alias("other")).unionByName(
            links.select(F.col("root").alias("node"), F.col("node").alias("other")))
        large = (_with_least(both).where("other > node and other <> least")
                 .select(F.col("other").alias("node"), F.col("least").alias("other")).distinct())
        small = _with_least(large)
        links = stored(
            small.where("other <> least").select(F.col("other").alias("node"), F.col("least").alias("root"))
            .unionByName(small.select("node", F.col("least").alias("root"))).distinct(),
            "links",
        )
        before, now = now, _signature(links)
    return links
