"""Connected components by alternating large-star and small-star steps.

Both steps replace links by links to smaller neighbours and keep components as
they are.  Large-star links every larger neighbour of a node to the smallest
node around it; small-star does so for the node itself and its smaller
neighbours.  They end when every node is linked to its component's smallest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regioncast.llm.shared import stored


def _large_star(links: DataFrame) -> DataFrame:
    """``links`` as ``a, b`` with a > b; the same shape is returned."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
    # Only larger neighbours are linked anew: of a link (a, b) that is a, seen from b.
    return links.join(least.withColumnRenamed("a", "b"), "b").select("a", F.col("low").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("low"))
    moved = links.join(least, "a").filter("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.unionByName(least.select("a", F.col("low").alias("b"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from every linked node: ``node, component``.

    ``links`` has two columns of comparable ids.  Links of a node with itself or
    with null are ignored, repeated and reversed links count once.  Nodes that
    are the smallest of their component are included.
    """
    one, two = (F.col(c) for c in links.columns)
    now = stored(
        links.filter(one != two).select(F.greatest(one, two).alias("a"), F.least(one, two).alias("b")).distinct(),
        "links",
    )
    digest = None
    while True:
        after = stored(_small_star(_large_star(now)), "links")
        # Equal sets of links have equal counts and sums of hashes.
        sums = after.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if sums == digest:
            break
        now, digest = after, sums
    roots = after.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return after.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
