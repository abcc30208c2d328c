"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.llm.common import TableFolder


def connected_components(links: DataFrame, tables: TableFolder) -> DataFrame:
    """``links`` has ``a`` and ``b``; returns ``id, component`` (smallest identifier reachable).

    Each round hangs every node's larger neighbours on its smallest neighbour, then does the same for the
    smaller ones (Kiveris et al., 2014). Rounds grow with the logarithm of the graph's size; edges stay a
    distributed table throughout, and only a count and a checksum reach the driver. Nodes without a link
    to another node do not appear.
    """
    edges = tables.keep("edges", links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    seen = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).union(
                edges.select("v", "v").distinct()).toDF("id", "component")
        seen = state
        both = edges.union(edges.select("v", "u")).toDF("u", "v")
        low = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = tables.keep("edges", small.union(low).toDF("u", "v").distinct())
