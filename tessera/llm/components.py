"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.reuse import stored


def _hook(links: DataFrame, lower_only: bool) -> DataFrame:
    """Connect each node's neighbours to the smallest node around it.

    With ``lower_only`` a node hands on its smaller neighbours and itself, else
    its larger neighbours. Both keep components as they are.
    """
    sides = links if lower_only else links.unionByName(links.select(F.col("low").alias("node"), F.col("node").alias("low")))
    lowest = sides.groupBy("node").agg(F.min("low").alias("least")).withColumn("least", F.least("node", "least"))
    if lower_only:
        moved = links.join(lowest, "node").select(F.col("low").alias("a"), F.col("least").alias("b"))
        moved = moved.unionByName(lowest.select(F.col("node").alias("a"), F.col("least").alias("b")))
    else:
        moved = links.select(F.col("low").alias("node"), F.col("node").alias("other")).join(lowest, "node").select(
            F.col("other").alias("a"), F.col("least").alias("b"))
    return moved.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: node, component.

    ``edges`` has two columns of ids. Links are pulled towards the smallest
    nodes in turns until every component is a star around its smallest node;
    the number of turns grows with the logarithm of the longest path. Nodes
    without links to others, among them null ids, are not in the result.
    """
    a, b = edges.columns[:2]
    links = stored(edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low")).distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "low"))).first()
        if state == before or not state[0]:
            return links.withColumnRenamed("low", "component")
        before = state
        links = stored(_hook(_hook(links, lower_only=False), lower_only=True), "links")
