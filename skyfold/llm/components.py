"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfold.llm.common import save


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node of each node's component, as rows (node, root).

    ``edges`` has two columns of node ids. The graph is rewritten into stars by
    turns: every node hands its larger neighbours to its smallest one, then its
    smaller ones. The number of turns grows with the logarithm of the longest
    path; each turn is saved, and edges only ever point at smaller nodes. Nodes
    without an edge to another node are left out.
    """
    a, b = edges.columns
    current = save(edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u != v").distinct(),
                   "components")
    state = None
    while True:
        both = current.union(current.select("v", "u"))
        smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(smallest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest, "u").select(
            F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"), F.col("m").alias("v"))
        current = save(small.where("u != v").distinct(), "components")
        now = current.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return current.select(F.col("u").alias("node"), F.col("v").alias("root"))
        state = now
