"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hortiflux.llm.storage import written


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); component is the smallest node.

    Alternates two steps: every node links its larger neighbours to its smallest
    one, then its smaller neighbours likewise.  It ends once every node has one
    link, to a node that has none.  The steps are minima and joins, so a node
    with many links burdens no single task, and the number of rounds grows with
    the logarithm of the longest path.
    """
    links = edges.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component")).distinct()
    links = written(links, "links")
    while not _settled(links):
        both = links.union(links.select(F.col("component").alias("node"), F.col("node").alias("component")))
        nearest = both.groupBy("node").agg(F.least(F.min("component"), F.first("node")).alias("least"))
        upward = (both.join(nearest, "node").where("component > node")
                  .select(F.col("component").alias("node"), F.col("least").alias("component")).distinct())
        upward = upward.where("node != component")
        nearest = upward.groupBy("node").agg(F.min("component").alias("least"))
        joined = upward.join(nearest, "node")
        links = written(joined.select(F.explode(F.array(
            F.struct(F.col("node"), F.col("least").alias("component")),
            F.struct(F.col("component").alias("node"), F.col("least").alias("component")))).alias("link"))
            .select("link.*").where("node != component").distinct(), "links")
    return links


def _settled(links: DataFrame) -> bool:
    """Whether every node has one link and no node's component has a link of its own."""
    ends = links.select("node", F.lit(1).alias("up")).union(links.select("component", F.lit(0)))
    uses = ends.groupBy("node").agg(F.sum("up").alias("up"), F.count("*").alias("links"))
    return uses.agg(F.count_if(F.expr("up > 0 AND links > 1"))).first()[0] == 0
