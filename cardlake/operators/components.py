"""Connected components of a graph by alternating stars.

Each round hooks every node's neighbours onto its smallest neighbour, first
those above the node, then those below it.  Chains of links shorten by a factor
each round, so the number of rounds grows with the logarithm of the longest
chain.  Links are written to the shared checkpoint folder each round, so a lost
executor recomputes one round.

A node with a huge number of links contributes one row per map task to its
minimum, and its join is split by adaptive skew handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.session import materialize


def _star(links: DataFrame) -> DataFrame:
    """Hook each row's ``b`` and its ``a`` onto the smallest ``b`` of that ``a``."""
    smallest = links.groupBy("a").agg(F.min("b").alias("m"))
    return links.join(smallest, "a")


def _settled(links: DataFrame) -> bool:
    """Whether every ``a`` has one link, and that to a node with no link below it."""
    ends = links.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("down")),
                                          F.struct(F.col("b").alias("node"), F.lit(0).alias("down")))).alias("end"))
    nodes = ends.groupBy("end.node").agg(F.sum("end.down").alias("down"), F.min("end.down").alias("root"))
    return nodes.where("down > 1 or (down = 1 and root = 0)").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (columns ``a``, ``b``) that has a link to another.

    A component is named by its smallest node.  Runs until every node links to
    its component's smallest one alone; loops and repeated links are allowed,
    NULL ends are ignored.
    """
    current = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")),
                          "components")
    while not _settled(current):
        both = current.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
                              .alias("link")).select("link.*")
        above = _star(both).where("b > a").select(F.col("b").alias("a"), F.least("a", "m").alias("b"))
        hooked = _star(above).select(F.explode(F.array(F.struct("a", F.col("m").alias("b")),
                                                       F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("link"))
        current = materialize(hooked.select("link.*").where("a <> b").distinct(), "components")
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("component"))
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots).distinct()
