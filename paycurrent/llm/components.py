"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paycurrent.llm.common import stored


# Edges that one task can handle with ease; rounds over fewer than this need a single one at their end.
TASK_EDGES = 500_000


def _fingerprint(edges: DataFrame) -> tuple:
    """Count and checksum of a set of edges, to see whether a step changed it."""
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame, folder: str) -> DataFrame:
    """The smallest node that each node can reach.

    ``edges`` has two bigint columns, ``a`` and ``b``. Returns ``node`` and ``root`` for every node
    that is not the smallest of its component; nodes without edges do not occur.

    Alternates two steps until nothing changes: every node links its larger neighbours to the
    smallest node it knows, then its smaller ones. That takes a number of rounds that grows with the
    logarithm of the longest path. Minima are taken before anything is shuffled,
    so a node with very many neighbours is no burden. ``folder`` gets one small table per round.
    """
    links = stored(
        edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        folder, "edges",
    )
    before, turn = None, 0
    while (now := _fingerprint(links)) != before:
        before, turn = now, turn + 1
        tasks = 1 + 2 * now[0] // TASK_EDGES
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = links.select(F.col("b").alias("a"), F.col("a").alias("up"))
        outward = larger.join(least, "a").select(F.col("up").alias("a"), F.col("m").alias("b")).distinct()
        down = outward.groupBy("a").agg(F.min("b").alias("m"))
        inward = outward.join(down, "a")
        links = stored(
            inward.select("a", F.col("m").alias("b"))
            .union(inward.where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b")))
            .distinct().coalesce(tasks),
            folder, f"edges{turn}",
        )
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
