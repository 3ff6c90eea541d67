"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableprep.workspace import Scratch


def components(edges: DataFrame, scratch: Scratch | None = None) -> DataFrame:
    """(node, component) for each node of the edges (a, b); a component is named by its smallest node.

    Each round hangs every node's larger neighbours on its smallest one, then
    every node's smaller neighbours, until all edges point to the smallest node
    of their component. That takes about as many rounds as the logarithm of the
    longest path, and no round gathers a node's neighbours in one place. The
    rounds are stored in scratch, so that its owner can remove the last one.
    """
    scratch = scratch or Scratch(edges.sparkSession)
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    stored = before = None
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.explode(F.array(F.struct(F.col("v").alias("u"), F.col("m").alias("v")), F.struct("u", F.col("m").alias("v")))).alias("e"))
        links = scratch.save(small.select("e.u", "e.v").where("u <> v").distinct(), "links")
        if stored is not None:
            scratch.drop(stored)
        stored = links
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )
