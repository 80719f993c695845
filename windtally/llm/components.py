"""Connected components of a graph that is held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windtally.llm.rows import stored


# A node with more than a thousandth of all links is busy.  There are fewer than 2 * BUSY_SHARE such nodes.
BUSY_SHARE = 1000


def _centred(links: DataFrame, upward: bool, count: int) -> DataFrame:
    """Links each node's neighbours (only the larger or only the smaller ones) to the least of them and itself.

    Of the ``count`` links, those of busy nodes learn their centre from a small broadcast and are then dealt out by
    their other end, so that no task gets all links of a node.
    """
    if upward:
        links = links.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))
    least = links.groupBy("a").agg(F.min("b").alias("least"), F.count("*").alias("links"))
    least = least.select(F.col("a").alias("node"), F.least("a", "least").alias("centre"), "links")
    busy = least.where(F.col("links") > count // BUSY_SHARE).select(F.col("node").alias("a"), F.col("centre").alias("known"))
    dealt = links.join(F.broadcast(busy), "a", "left").withColumn("by", F.when(F.col("known").isNull(), F.col("a")).otherwise(F.col("b")))
    found = dealt.join(least, (F.col("by") == F.col("node")) & F.col("known").isNull(), "left")
    found = found.select("a", "b", F.coalesce("known", "centre").alias("centre"))
    if upward:
        return found.where("b > a and b != centre").select(F.col("b").alias("a"), F.col("centre").alias("b"))
    ends = F.array(*(F.struct(F.col(end).alias("a"), F.col("centre").alias("b")) for end in ("a", "b")))
    return found.select(F.inline(ends)).where("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """For each node of the links (a, b), the smallest node that it reaches: node, component.

    Alternating star contraction: each round links neighbours to the smallest
    node around them, until every component is one star.  A round takes a few
    shuffles of the remaining links; the number of rounds grows with the logarithm
    of the longest path.  Links of a node with itself and repeated links are allowed.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before = stored(links, "components"), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state[0] == 0 or state == before:
            break
        before = state
        links = stored(_centred(_centred(links, True, state[0]), False, state[0]), "components")
    centres = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(centres)
