"""Connected components of a graph that is stored as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.llm.scratch import saved


def components(edges: DataFrame) -> DataFrame:
    """node and root for every node of the edges (a, b): nodes are connected if their roots are equal.

    Each round, every node joins the smallest node next to it, and edges go
    between what was joined. Node numbers should be random (hashes, say): the
    number of rounds is then about the logarithm of the longest way. The root is
    some node of the component.
    """
    edges = saved(edges.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "edges")
    roots = None
    while roots is None or not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        joined = saved(both.groupBy("a").agg(F.least("a", F.min("b")).alias("to")), "joined")
        if roots is None:
            roots = joined.select(F.col("a").alias("node"), F.col("to").alias("root"))
        else:
            roots = saved(roots.join(joined.withColumnRenamed("a", "root"), "root", "left")
                          .select("node", F.coalesce("to", "root").alias("root")), "roots")
        ends = (edges.join(joined, "a").select("b", F.col("to").alias("x"))
                .join(joined.select(F.col("a").alias("b"), F.col("to").alias("y")), "b").where("x != y"))
        edges = saved(ends.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "edges")
    return roots
