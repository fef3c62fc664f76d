"""Approximate nearest neighbours over a hierarchical k-means tree.

A bounded sample of the vectors is split by k-means, level by level, until leaves
are small. Every vector is then filed under the leaf it descends to. A query
walks the tree best bin first: a priority queue holds the branches not taken,
nearest centre first, and yields leaves in the order worth visiting. How many
leaves a search visits is calibrated: sample queries are answered by brute force,
and visits widen until the leaves hold the wanted share of the true neighbours.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from webloom.llm.topk import beside, matrix, usable
from webloom.sources.tables import read_table

SAMPLE, BRANCHES, LEAF_SAMPLE = 20_000, 8, 160
CALIBRATION_QUERIES = 200
# Vectors of a leaf that a task holds at once.
PIECE = 20_000


def k_means(points: np.ndarray, k: int, rng: np.random.Generator, steps: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """Centres, and the centre of each point."""
    centres = points[rng.choice(len(points), k, replace=False)]
    for _ in range(steps):
        near = (2 * points @ centres.T - (centres * centres).sum(1)).argmax(1)
        centres = np.stack([points[near == c].mean(0) if (near == c).any() else centres[c] for c in range(k)])
    return centres, (2 * points @ centres.T - (centres * centres).sum(1)).argmax(1)


@dataclass
class Tree:
    """Centres of each node's children; a child is a node number, or ``~leaf``."""

    centres: list[np.ndarray] = field(default_factory=list)
    children: list[list[int]] = field(default_factory=list)
    leaves: int = 0

    @staticmethod
    def fit(points: np.ndarray, seed: int = 11) -> Tree:
        tree, rng = Tree(), np.random.default_rng(seed)

        def grow(members: np.ndarray) -> int:
            if len(members) <= LEAF_SAMPLE or (members == members[0]).all():
                tree.leaves += 1
                return ~(tree.leaves - 1)
            centres, near = k_means(members, BRANCHES, rng)
            used = np.unique(near)
            if len(used) < 2:
                tree.leaves += 1
                return ~(tree.leaves - 1)
            node = len(tree.centres)
            tree.centres.append(centres[used])
            tree.children.append([])
            tree.children[node] = [grow(members[near == c]) for c in used]
            return node

        grow(points)
        return tree

    def file(self, points: np.ndarray) -> np.ndarray:
        """The leaf that each point descends to."""
        leaf = np.zeros(len(points), np.int32)
        todo = [(0, np.arange(len(points)))] if self.centres else []
        while todo:
            node, rows = todo.pop()
            c = self.centres[node]
            near = (2 * points[rows] @ c.T - (c * c).sum(1)).argmax(1)
            for i, child in enumerate(self.children[node]):
                own = rows[near == i]
                if child < 0:
                    leaf[own] = ~child
                elif len(own):
                    todo.append((child, own))
        return leaf

    def visit(self, query: np.ndarray, most: int) -> list[int]:
        """The first ``most`` leaves, best bin first by inner product with the centre."""
        queue, out = [(0.0, 0 if self.centres else ~0)], []
        while queue and len(out) < most:
            _, node = heapq.heappop(queue)
            if node < 0:
                out.append(~node)
                continue
            for score, child in zip(self.centres[node] @ query, self.children[node]):
                heapq.heappush(queue, (-float(score), child))
        return out


def _best(ids, v, q_ids, q, k, leaf=None) -> pa.Table:
    """The k largest inner products of each query among some vectors."""
    scores = q @ v.T
    scores[q_ids[:, None] == ids[None, :]] = -np.inf
    order = np.lexsort((np.broadcast_to(ids, scores.shape), -scores))[:, :k]
    scores = np.take_along_axis(scores, order, 1)
    found = np.isfinite(scores)
    out = {"query_id": np.broadcast_to(q_ids[:, None], found.shape)[found], "vec_id": ids[order][found], "score": scores[found]}
    return pa.table(out | ({} if leaf is None else {"leaf": leaf[order][found]}))


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def calibrate(filed: DataFrame, tree: Tree, k: int, recall: float) -> int:
    """Leaves to visit so that sample queries find ``recall`` of their true ``k``
    nearest. The truth comes from one pass over all vectors."""
    sample = filed.orderBy(F.xxhash64("vec_id", F.lit(5)), "vec_id").limit(CALIBRATION_QUERIES).collect()
    ids, q = np.array([r["vec_id"] for r in sample]), np.array([r["v"] for r in sample])

    def exact(batches):
        for batch in batches:
            if batch.num_rows:
                t = pa.Table.from_batches([batch])
                yield from _best(t["vec_id"].to_numpy(), matrix(t["v"]), ids, q, k, t["leaf"].to_numpy()).to_batches()

    truth = _ranked(filed.mapInArrow(exact, "query_id bigint, vec_id bigint, score double, leaf int"), k).collect()
    place = {i: {leaf: n for n, leaf in enumerate(tree.visit(v, tree.leaves), 1)} for i, v in zip(ids.tolist(), q)}
    needed = np.sort([place[r["query_id"]][r["leaf"]] for r in truth])
    return int(needed[min(len(needed) - 1, int(np.ceil(recall * len(needed))))]) if len(needed) else 1


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, recall: float = 0.96,
            id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest found of every query, by largest inner product.

    ``is_query`` picks the query rows by ``vec_id``; ``recall`` is the share of
    true neighbours that calibration aims at. The tree is fitted on a sample of
    ``SAMPLE`` vectors, but every vector is searched. Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and the exact ``score`` in double precision,
    nearest first, ties to the smaller id.

    Rows whose vector is null, zero, or holds null or non-finite components take
    no part. A query's candidates are the rows with another id. If there are no
    more than ``k`` candidates, all are returned.
    """
    spark = vectors.sparkSession
    rows = usable(vectors, id_col, vector_col).where(F.exists("v", lambda x: x != 0))
    sample = np.array([r["v"] for r in rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("v").toLocalIterator()])
    if not len(sample):
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    tree = Tree.fit(sample)

    def file(batches):
        for batch in batches:
            if batch.num_rows:
                leaf = tree.file(matrix(pa.chunked_array([batch["v"]])))
                yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["v"], pa.array(leaf)], names=["vec_id", "v", "leaf"])

    filed = rows.mapInArrow(file, "vec_id bigint, v array<double>, leaf int")
    sizes = np.zeros(tree.leaves, np.int64)
    for leaf, n in filed.groupBy("leaf").count().collect():  # bounded by the sample
        sizes[leaf] = n
    visits = calibrate(filed, tree, k, recall)

    def ask(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            at, leaves = [], []
            for i, q in enumerate(matrix(pa.chunked_array([batch["v"]]))):
                held = 0
                for n, leaf in enumerate(tree.visit(q, tree.leaves)):
                    if n >= visits and held > k:
                        break
                    at.append(i)
                    leaves.append(leaf)
                    held += sizes[leaf]
            rows = batch.select(["vec_id", "v"]).take(pa.array(at, pa.int32()))
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(leaves, pa.int32())], names=["vec_id", "v", "leaf"])

    # a large leaf is dealt over several pieces, and its queries go to each
    before = np.append(0, np.cumsum(sizes // PIECE + 1)).tolist()
    first, last = (F.element_at(F.lit(before), F.col("leaf") + n) for n in (1, 2))
    asked = (rows.where(is_query).mapInArrow(ask, "vec_id bigint, v array<double>, leaf int")
             .select("vec_id", "v", F.explode(F.sequence(first, last - 1)).alias("part")))
    index = filed.select("vec_id", "v", (first + F.pmod(F.xxhash64("vec_id"), last - first)).cast("int").alias("part"))

    def opened(part: pa.Table):
        ids, v = part["vec_id"].to_numpy(), matrix(part["v"])
        return lambda queries: _best(ids, v, queries["vec_id"].to_numpy(), matrix(queries["v"]), k)

    found = beside(index, asked, opened, "query_id bigint, vec_id bigint, score double")
    return _ranked(found, k).select("query_id", "rank", "vec_id", "score")


def corpus_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """For every 20th vector the 20 nearest others found."""
    return nearest(read_table(spark, tables, "embeddings"), F.col("vec_id") % 20 == 0, k=20)
