"""Domain link graph and PageRank.

PageRank runs as power iteration over DataFrames: one join of ranks with the
normalised edge list and one grouped sum per step. Dangling domains (no
outgoing links) spread their rank uniformly; with a uniform teleport vector
that equals solving x = (1-d)/N + d * P^T x with dangling rows left empty and
normalising x to sum 1 at the end (the dangling mass is the same uniform
vector as the teleport), so no per-step global sum is needed. Lineage is cut
with ``checkpoint()`` every few steps, in the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webloom.operators.sizing import bounded
from webloom.session import shared_dir


def link_graph(links: DataFrame) -> DataFrame:
    """(src_domain, dst_domain) occurrences -> one row per pair with counts."""
    return links.groupBy("src_domain", "dst_domain").agg(F.count(F.lit(1)).alias("links"))


# Edges per partition of the iterated tables.
EDGES_PER_PARTITION = 2_000_000


def pagerank(graph: DataFrame, damping: float = 0.85, tol: float = 1e-6, max_iter: int = 1000,
             check_every: int = 10) -> DataFrame:
    """PageRank of every node of a weighted graph (src_domain, dst_domain, links).

    Self links are removed. Returns domain, rank with ranks summing to 1.

    A domain without incoming links always has the teleport value; the other
    values come from one join with the edge weights and one grouped sum per
    step. Iterates
    until the largest relative change of a step is below ``tol``; the error
    left after that is about tol * d / (1 - d) per value. Ranks that haven't
    settled after ``max_iter`` steps raise an error.
    """
    spark = graph.sparkSession
    shared_dir(spark)
    edges = graph.where(F.col("src_domain") != F.col("dst_domain"))
    edges = edges.checkpoint()
    # Iteration cost is per task: size the partitions from the edge count.
    parts = max(1, -(-edges.count() // EDGES_PER_PARTITION))
    nodes = (edges.select(F.col("src_domain").alias("domain"))
             .union(edges.select(F.col("dst_domain").alias("domain"))).distinct()
             .repartition(parts, "domain").checkpoint())
    out = edges.groupBy("src_domain").agg(F.sum("links").alias("out_links"))
    weights = (edges.join(out, "src_domain")
               .select(F.col("src_domain").alias("domain"), "dst_domain",
                       (F.col("links") / F.col("out_links")).alias("w"))
               .repartition(parts, "domain").checkpoint())
    if nodes.isEmpty():
        return nodes.select("domain", F.lit(0.0).alias("rank"))
    teleport = 1.0 - damping
    # Domains nobody links to keep the teleport value at every step.
    fixed = (nodes.join(edges.select(F.col("dst_domain").alias("domain")).distinct(), "domain", "left_anti")
             .select("domain", F.lit(teleport).alias("x")).checkpoint())
    # The edge weights are the same at every step: broadcast them when their
    # size allows (the broadcast is then reused by the chained steps of a
    # chunk) and stream the rank table; otherwise both sides shuffle.
    edge_side = bounded(weights)

    def step(x: DataFrame) -> DataFrame:
        contrib = F.sum(F.col("w") * F.col("x"))
        moved = (x.join(edge_side, "domain").groupBy(F.col("dst_domain").alias("domain"))
                 .agg((F.lit(teleport) + F.lit(damping) * contrib).alias("x"))
                 .coalesce(parts))
        return moved.unionByName(fixed)

    x = nodes.select("domain", F.lit(1.0).alias("x"))
    done = 0
    while done < max_iter:
        for _ in range(check_every - 1):
            x = step(x)
        prev = x.checkpoint()
        x = step(prev).checkpoint()
        done += check_every
        change = (x.join(prev.withColumnRenamed("x", "p"), "domain")
                  .agg(F.max(F.abs(F.col("x") - F.col("p")) / F.col("x"))).first()[0])
        if change is None or change < tol:
            break
    else:
        raise RuntimeError(f"ranks still change by {change} after {max_iter} steps")
    total = x.agg(F.sum("x")).first()[0]
    return x.select("domain", (F.col("x") / F.lit(total)).alias("rank"))
