"""Connected components of a graph given as pairs of linked nodes.

The method alternates two steps until the links stop changing. In the large
step every node ties its larger neighbours to its smallest neighbour; in the
small step it ties its smaller neighbours and itself to the smallest of them.
The number of rounds grows with the logarithm of the graph's size, also for
long chains, and pairs within a component are never listed. Each step's links
are written to the shared folder, so that a hub with very many links is a
skewed join partition that Spark can split, not one oversized group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.session import staged


def _smallest_neighbour(links: DataFrame) -> DataFrame:
    return staged(links.groupBy("a").agg(F.min("b").alias("least")), "component-least")


def _large_step(links: DataFrame) -> DataFrame:
    """``links`` holds (a, b) with a > b; returns links of the same form."""
    both = links.union(links.select(F.col("b"), F.col("a")))
    least = _smallest_neighbour(both).select("a", F.least("a", "least").alias("least"))
    return both.join(least, "a").where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b"))


def _small_step(links: DataFrame) -> DataFrame:
    least = _smallest_neighbour(links)
    moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.where(F.col("a") != F.col("b")).union(least)


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """One row per node that has a link to another node: ``node`` and
    ``component``, the smallest node that it reaches.

    NULL ends and links of a node to itself are ignored; repeated links and
    links given in both directions count once. No links give no rows.
    """
    a, b = F.col(left), F.col(right)
    links = staged(
        links.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(),
        "component-links",
    )
    seen = _fingerprint(links)
    while seen[0]:
        links = staged(_large_step(links).distinct(), "component-links")
        links = staged(_small_step(links).distinct(), "component-links")
        now = _fingerprint(links)
        if now == seen:
            break
        seen = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
