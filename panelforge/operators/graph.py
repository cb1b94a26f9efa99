"""Iterative graph algorithms as DataFrame loops.

Each iteration is a join plus an aggregation over distributed edge and
vertex tables; only a convergence figure (one number) reaches the driver.
Vertex tables are checkpointed to the session's checkpoint directory every
few iterations, which cuts the lineage and lets a lost executor's work be
recomputed from the last checkpoint rather than from the start.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize as _checkpoint


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Connected components of an undirected graph given as an edge list.

    Returns ``(vertex, component)`` where ``component`` is the least vertex
    id of the component.  Edges with a null end are left out.

    Each round makes every vertex hand its larger neighbours to the least one
    it knows (large star), then its smaller ones and itself (small star).
    Every component shrinks to a star around its least vertex within a number
    of rounds that follows the logarithm of its size, long chains included.
    The loop ends when a round changes no edge.
    """
    e = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where("a is not null and b is not null")
    alone = e.where("a = b").select(F.col("a").alias("vertex"), F.col("a").alias("component"))
    edge = lambda a, b: (F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    e = _checkpoint(e.where("a != b").select(*edge("a", "b")).distinct())
    before = None
    while (state := e.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()) != before:
        before = state
        both = e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), "a").alias("least"))
        large = (both.where("b > a").join(least, "a").select(*edge("b", "least")).distinct())
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a")
        e = _checkpoint(small.where("b != least").select(*edge("b", "least"))
                        .unionByName(least.select("a", F.col("least").alias("b"))).distinct())
    stars = e.select(F.col("a").alias("vertex"), F.col("b").alias("component"))
    roots = e.select(F.col("b").alias("vertex"), F.col("b").alias("component"))
    return stars.unionByName(roots.unionByName(alone.join(stars, "vertex", "left_anti")).distinct())


def pagerank(edges: DataFrame, nodes: DataFrame, damping: float = 0.85, tol: float = 1e-10,
             cut_every: int = 20) -> DataFrame:
    """PageRank with uniform teleport and dangling mass spread over all nodes.

    ``edges`` has (src, dst, weight); ``nodes`` has (node).  The ranks solve
    rank(v) = (1 - d) / N + d * (sum over u of rank(u) * w(u, v) / out(u) + dangling / N).
    With uniform teleport and uniform dangling redistribution, that vector
    is the normalised solution of y = (1 - d) / N + d * P'y, where P' simply
    ignores nodes without out-edges; iterating y reads the previous vector
    once per step, so no global sum is needed until the final normalisation.
    The iteration contracts by d in L1 norm, so the distance to the solution
    follows from how far the vector still moves.  It is written out every
    ``cut_every`` iterations, which cuts the lineage, and the loop ends there
    once the error is below ``tol`` after normalisation (the sum of y is at
    least 1 - d).  Returns (node, rank).
    """
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("rank", F.lit(None).cast("double"))
    allowed = tol * (1 - damping) / 4.0
    iterations = max(1, math.ceil(math.log(allowed) / math.log(damping)))
    shrinks = damping ** cut_every
    out = edges.groupBy("src").agg(F.sum("weight").alias("out_w"))
    norm = _checkpoint(edges.join(out, "src").select(
        "src", "dst", (F.col("weight") / F.col("out_w")).alias("p")))
    base = _checkpoint(nodes.select("node").distinct())
    last = y = base.withColumn("y", F.lit(1.0 / n))
    for i in range(1, iterations + 1):
        contrib = (norm.join(y.select(F.col("node").alias("src"), "y"), "src")
                   .groupBy("dst").agg(F.sum(F.col("y") * F.col("p")).alias("c")))
        y = base.join(contrib.withColumnRenamed("dst", "node"), "node", "left").select(
            "node", ((1 - damping) / n + damping * F.coalesce("c", F.lit(0.0))).alias("y"))
        if i % cut_every == 0 or i == iterations:
            y = _checkpoint(y)
            moved = y.join(last.select("node", F.col("y").alias("before")), "node").agg(
                F.sum(F.abs(F.col("y") - F.col("before")))).first()[0] or 0.0
            if moved * shrinks / (1 - shrinks) <= allowed:
                break
            last = y
    total = y.agg(F.sum("y").alias("total")).withColumn("__one", F.lit(1))
    return (y.withColumn("__one", F.lit(1)).join(F.broadcast(total), "__one")
            .select("node", (F.col("y") / F.col("total")).alias("rank")))
