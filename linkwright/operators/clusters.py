"""Connected components of a match graph, as iterated DataFrame joins.

Uses the alternating large-star / small-star algorithm (Kiveris et al.,
"Connected Components in MapReduce and Beyond", SoCC 2014): every round is a
pair of group-by/join steps over the edge list, the number of rounds grows
with the logarithm of the component size, and no component is ever gathered
into one task.  Each round's edges are checkpointed to the shared folder, which
cuts the lineage and survives lost executors.  At the end every node points
to the smallest node of its component.  Node ids may be any orderable type
(numbers, strings, structs).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkwright.session import checkpoint

MAX_ROUNDS = 64


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v")))
    lowest = both.groupBy("u").agg(F.min("v").alias("_m")).select("u", F.least("u", "_m").alias("m"))
    return (both.join(lowest, "u").where(F.col("v") > F.col("u"))
            .select(F.col("v").alias("a"), F.col("m").alias("b")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    # Orient every edge from its larger to its smaller end.
    oriented = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    lowest = oriented.groupBy("u").agg(F.min("v").alias("m"))
    to_min = oriented.join(lowest, "u").where(F.col("v") != F.col("m")).select(F.col("v").alias("a"), F.col("m").alias("b"))
    own = lowest.select(F.col("u").alias("a"), F.col("m").alias("b"))
    return to_min.unionByName(own).distinct()


def _converged(edges: DataFrame) -> bool:
    """Stars: every child has one parent and no parent is itself a child."""
    children = edges.groupBy("a").agg(F.count(F.lit(1)).alias("_n"))
    multi = children.where(F.col("_n") > 1).limit(1).count()
    if multi:
        return False
    parents = edges.select(F.col("b").alias("a")).distinct()
    return parents.join(children.select("a"), "a").limit(1).count() == 0


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, component) for every node on an edge; component = smallest node."""
    e = (edges.where(F.col(src).isNotNull() & F.col(dst).isNotNull() & (F.col(src) != F.col(dst)))
         .select(F.greatest(src, dst).alias("a"), F.least(src, dst).alias("b")).distinct())
    e = checkpoint(e)
    for _ in range(MAX_ROUNDS):
        e = checkpoint(_small_star(_large_star(e)))
        if _converged(e):
            break
    else:
        raise RuntimeError("connected components did not converge")
    children = e.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = e.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return children.unionByName(roots)


def clusters_with_singletons(nodes: DataFrame, edges: DataFrame, node: str = "node", src: str = "src",
                             dst: str = "dst") -> DataFrame:
    """Every node of ``nodes`` with its component and the component size."""
    comp = connected_components(edges, src, dst)
    out = nodes.select(F.col(node).alias("node")).distinct().join(comp, "node", "left").withColumn(
        "component", F.coalesce(F.col("component"), F.col("node")))
    sizes = out.groupBy("component").agg(F.count(F.lit(1)).cast("bigint").alias("size"))
    return out.join(sizes, "component")
