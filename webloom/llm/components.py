"""Connected components of an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webloom.session import shared_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """Columns ``node`` and ``root`` for every node of ``edges`` (``a``, ``b``).

    Nodes of one component share a root, which is one of them. Each step maps
    a node to its smallest neighbour and keeps the edges between the images,
    so the graph shrinks by a constant factor per step for node numbers that
    are hashes. Hot nodes cost one partial minimum per task. Each step is
    checkpointed in the shared folder; nothing is collected.
    """
    shared_dir(edges.sparkSession)
    edges = edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct().checkpoint()
    steps = []
    while not edges.isEmpty():
        ends = edges.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.col("b").alias("other")),
                                              F.struct(F.col("b").alias("node"), F.col("a").alias("other")))).alias("e")).select("e.*")
        near = ends.groupBy("node").agg(F.min("other").alias("other")).select("node", F.least("node", "other").alias("root")).checkpoint()
        steps.append(near)
        edges = (edges.join(near.toDF("a", "ra"), "a").join(near.toDF("b", "rb"), "b").where("ra <> rb")
                 .select(F.least("ra", "rb").alias("a"), F.greatest("ra", "rb").alias("b")).distinct().checkpoint())
    if not steps:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = steps[0]
    for near in steps[1:]:
        roots = (roots.join(near.toDF("root", "next"), "root", "left")
                 .select("node", F.coalesce("next", "root").alias("root")))
    return roots
