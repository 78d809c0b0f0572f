"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readerscope.sources import Relay


def connected_components(edges: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """(node, component): each node of an edge with the smallest node it can reach.

    Every pass first replaces a node's smaller neighbour by that neighbour's own
    smallest neighbour, then hooks all of a node's neighbours onto the smallest
    one. A chain shrinks by half or more in each pass, so the number of passes
    grows with the logarithm of the longest chain; the loop ends when a pass
    changes nothing. Self-loops and edges with a null end say nothing and are
    ignored, which also leaves out nodes without other edges.
    """
    a, b = F.col(left), F.col(right)
    kept = Relay(edges.sparkSession, "components")
    links = kept.hand_on(edges.filter(a != b)
                         .select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).distinct())
    state = _fingerprint(links)
    while True:
        lowest = links.groupBy("hi").agg(F.min("lo").alias("root"))
        jumped = (links.join(lowest.select(F.col("hi").alias("lo"), "root"), "lo", "left")
                  .select("hi", F.coalesce("root", "lo").alias("lo")).distinct())
        lowest = jumped.groupBy("hi").agg(F.min("lo").alias("root"))
        hooked = (jumped.join(lowest, "hi").filter(F.col("lo") != F.col("root"))
                  .select(F.col("lo").alias("hi"), F.col("root").alias("lo")))
        links = kept.hand_on(hooked.unionByName(lowest.withColumnRenamed("root", "lo")).distinct())
        previous, state = state, _fingerprint(links)
        if state == previous:
            break
    roots = links.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    return links.select(F.col("hi").alias("node"), F.col("lo").alias("component")).unionByName(roots)


def _fingerprint(links: DataFrame) -> tuple:
    """Equal for equal sets of links: their number and the sum of their hashes."""
    h = F.xxhash64("hi", "lo").cast("decimal(38,0)")
    return tuple(links.agg(F.count(F.lit(1)), F.sum(h)).first())
