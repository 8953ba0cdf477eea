"""Connected components of a link table, by alternating star contractions.

Each step hangs the neighbours of every node onto the smallest node it knows
(Kiveris et al., 2014: large-star and small-star), until every component is one
star. Links stay at most as many as at the start, and a node with very many
links is an ordinary join key that Spark can split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.llm.common import saved


def _large_star(links: DataFrame) -> DataFrame:
    """Link the larger neighbours of every node to the smallest node among it and its neighbours."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy(F.col("a").alias("at")).agg(F.min("b").alias("low"))
    return (both.join(least, F.col("a") == F.col("at")).where("b > a")
            .select(F.least("at", "low").alias("a"), "b").distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    least = links.groupBy(F.col("b").alias("at")).agg(F.min("a").alias("low"))
    others = links.join(least, F.col("b") == F.col("at")).select(F.col("low").alias("a"), F.col("a").alias("b"))
    return others.where("a < b").union(least.select("low", "at")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node but the roots: root is the smallest node of its component.

    `links` has two columns a and b of one type; repeated links and links of a
    node to itself do no harm. Every round is written to the shared run folder.
    """
    links = links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct()
    mark = None
    while True:
        links = saved(links, "links")
        before, mark = mark, links.agg(F.count("a"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if mark == before:
            return links.select(F.col("b").alias("node"), F.col("a").alias("root"))
        links = _small_star(saved(_large_star(links), "stars"))
