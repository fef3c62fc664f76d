"""Exact top-k inner products over a pivot-distance index.

The largest inner product is the smallest distance once every vector gets one
more component that brings all to the same length (queries get zero there).
Vectors are keyed by their nearest pivot and their distance to it, and sorted by
that key; runs of the sorted vectors are the annuli of the index. By the
triangle inequality no vector of an annulus is nearer to a query than the gap
between the query's own distance and the annulus.

The index is cut into parts. A query first searches the part nearest to it, then
goes only to those that may hold something better than the k-th best found there.
In a part, annuli are expanded in order of the bound, up to the k-th best distance.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from webloom.session import shared_dir
from webloom.sources.tables import read_table

PIVOTS = 16
# Vectors of an index part and of an annulus in it; queries compared together.
PART, ANNULUS, QUERY_BLOCK = 20_000, 500, 2_000


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``vec_id`` and ``v`` (doubles) of the rows whose vectors are whole and finite."""
    v = F.col("v")
    return (vectors.select(F.col(id_col).cast("bigint").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("v"))
            .where(v.isNotNull() & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))))


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Equally long list values as the rows of a matrix."""
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1) if len(column) else flat.reshape(0, 0)


def _keyed(pivots: np.ndarray, most: float):
    """Nearest pivot of each vector, and the distance to it, at equal length."""
    def keyed(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            v = matrix(pa.chunked_array([batch["v"]]))
            extra = np.sqrt(np.maximum(most - (v * v).sum(1), 0))
            d = np.sqrt(np.maximum(most + (pivots * pivots).sum(1) - 2 * (v @ pivots[:, :-1].T + np.outer(extra, pivots[:, -1])), 0))
            near = d.argmin(1)
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["v"], pa.array(near.astype(np.int32)), pa.array(d[np.arange(len(d)), near])],
                                             names=["vec_id", "v", "pivot", "distance"])
    return keyed


def beside(kept: DataFrame, asked: DataFrame, opened, schema: str) -> DataFrame:
    """Bring queries to the parts of an index, each part held once by one task.

    Both tables have ``part``, ``vec_id`` and ``v``. ``opened`` takes a part's
    rows as an Arrow table and returns a function that answers a batch of queries.
    The queries of a part stream past it, so that any number of them fits in memory.
    """
    def run(batches):
        part, held, answer = None, [], None
        for batch in batches:
            key = 2 * batch["part"].to_numpy().astype(np.int64) + batch["is_query"].to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(key)) + 1), len(key)]
            for a, b in zip(cuts[:-1], cuts[1:]):
                if a == b:
                    continue
                if key[a] // 2 != part:
                    part, held, answer = key[a] // 2, [], None
                if key[a] % 2 == 0:
                    held.append(batch.slice(a, b - a))
                elif held:
                    answer = answer or opened(pa.Table.from_batches(held))
                    for first in range(a, b, QUERY_BLOCK):
                        yield from answer(pa.Table.from_batches([batch.slice(first, min(QUERY_BLOCK, b - first))])).to_batches()

    both = kept.withColumn("is_query", F.lit(0)).unionByName(asked.withColumn("is_query", F.lit(1)), allowMissingColumns=True)
    return both.repartition("part").sortWithinPartitions("part", "is_query").mapInArrow(run, schema)


class Bounds:
    """What the distances to the pivots say about queries and index parts.

    A query may be scaled without changing the order of its candidates; at the
    candidates' own length the bounds are tightest.
    """

    def __init__(self, pivots: np.ndarray, most: float):
        self.pivots, self.most, self.slack = pivots, most, 1e-6 * math.sqrt(2 * most)

    def scale(self, q: np.ndarray) -> np.ndarray:
        length = np.sqrt((q * q).sum(1))
        return np.divide(math.sqrt(self.most), length, out=np.zeros(len(q)), where=length > 0)

    def to_pivots(self, q: np.ndarray) -> np.ndarray:
        q = q * self.scale(q)[:, None]
        return np.sqrt(np.maximum((q * q).sum(1)[:, None] + (self.pivots * self.pivots).sum(1) - 2 * q @ self.pivots[:, :-1].T, 0))

    def reach(self, q: np.ndarray, score: np.ndarray) -> np.ndarray:
        """Distance within which all candidates lie that score at least ``score``."""
        scale = self.scale(q)
        known = np.isfinite(score)
        squared = (scale > 0) * self.most + self.most - 2 * scale * np.where(known, score, 0)
        return np.where(known, np.sqrt(np.maximum(squared, 0)) + self.slack, np.inf)

    @staticmethod
    def gaps(own: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        return np.maximum(np.maximum(low - own, own - high), 0)


def _nearest_part(bounds: Bounds, spans: np.ndarray):
    """Send each query to the part that its nearest pivot and distance point to."""
    def route(batches):
        for batch in batches:
            for first in range(0, batch.num_rows, QUERY_BLOCK):
                rows = batch.slice(first, QUERY_BLOCK)
                own = bounds.to_pivots(matrix(pa.chunked_array([rows["v"]])))[:, spans["pivot"]]
                part = spans["part"][(own + bounds.gaps(own, spans["low"], spans["high"])).argmin(1)]
                yield pa.RecordBatch.from_arrays([rows["vec_id"], rows["v"], pa.array(part), pa.array(np.full(len(part), -np.inf))], names=["vec_id", "v", "part", "least"])
    return route


def _other_parts(bounds: Bounds, spans: np.ndarray, k: int):
    """Send each query to all further parts that may hold one of its ``k`` best,
    with the ``least`` score that still counts."""
    parts, starts = np.unique(spans["part"], return_index=True)

    def route(batches):
        for batch in batches:
            for first in range(0, batch.num_rows, QUERY_BLOCK):
                rows = batch.slice(first, QUERY_BLOCK)
                q = matrix(pa.chunked_array([rows["v"]]))
                least = np.array([s[-1] if len(s) == k else -np.inf for s in rows["scores"].to_pylist()])
                near = bounds.gaps(bounds.to_pivots(q)[:, spans["pivot"]], spans["low"], spans["high"]) <= bounds.reach(q, least)[:, None]
                near = np.logical_or.reduceat(near, starts, axis=1) & (parts != rows["part"].to_numpy()[:, None])
                for at, column in enumerate(near.T):  # a part at a time, so that no batch grows with the number of parts
                    asks = np.flatnonzero(column)
                    if len(asks):
                        sent = rows.select(["vec_id", "v"]).take(pa.array(asks))
                        yield pa.RecordBatch.from_arrays([*sent.columns, pa.array(np.full(len(asks), parts[at])), pa.array(least[asks])],
                                                         names=["vec_id", "v", "part", "least"])
    return route


def _search(bounds: Bounds, k: int):
    """The k best candidates of one index part for a batch of queries."""
    def opened(part: pa.Table):
        part = part.sort_by([("pivot", "ascending"), ("distance", "ascending")])
        ids, v, pivot, distance = part["vec_id"].to_numpy(), matrix(part["v"]), part["pivot"].to_numpy(), part["distance"].to_numpy()
        cuts = np.union1d(np.flatnonzero(np.append(True, pivot[1:] != pivot[:-1])), np.arange(0, len(ids), ANNULUS))
        ends = np.append(cuts[1:], len(ids))

        def answer(queries: pa.Table) -> pa.Table:
            q_ids, q, least = queries["vec_id"].to_numpy(), matrix(queries["v"]), queries["least"].to_numpy()
            best_score = np.full((len(q), k), -np.inf)
            best_id = np.full((len(q), k), np.iinfo(np.int64).max)
            gap = bounds.gaps(bounds.to_pivots(q)[:, pivot[cuts]], distance[cuts], distance[ends - 1])
            for a in np.argsort(gap.mean(0), kind="stable"):
                open_ = np.flatnonzero(gap[:, a] <= bounds.reach(q, np.maximum(best_score[:, -1], least)))
                if not len(open_):
                    continue
                run = slice(cuts[a], ends[a])
                scores = q[open_] @ v[run].T
                scores[q_ids[open_][:, None] == ids[run][None, :]] = -np.inf
                scores = np.concatenate([best_score[open_], scores], 1)
                names = np.concatenate([best_id[open_], np.broadcast_to(ids[run], (len(open_), ends[a] - cuts[a]))], 1)
                order = np.lexsort((names, -scores))[:, :k]
                best_score[open_], best_id[open_] = np.take_along_axis(scores, order, 1), np.take_along_axis(names, order, 1)
            found = np.isfinite(best_score)
            offsets = pa.array(np.append(0, found.sum(1).cumsum()).astype(np.int32))
            return pa.table({"query_id": q_ids, "v": queries["v"], "part": queries["part"], "ids": pa.ListArray.from_arrays(offsets, best_id[found]),
                             "scores": pa.ListArray.from_arrays(offsets, best_score[found])})
        return answer
    return opened


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Exact ``k`` largest inner products of every query with all other rows.

    ``is_query`` picks the query rows by ``vec_id``. Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller id, and
    there are fewer than ``k`` rows where there are fewer candidates. Rows whose
    vector is null or holds null or non-finite components take no part. All
    vectors need the same number of components. A query's candidates are the
    rows with another id, so rows that repeat an id never find each other.
    """
    spark = vectors.sparkSession
    shared_dir(spark)
    rows = usable(vectors, id_col, vector_col)
    count, most = rows.agg(F.count("*"), F.max(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))).first()
    if not count:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    # a bounded sample of vectors, spread by hash, serves as pivots
    sample = np.array([r["v"] for r in rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).collect()])
    pivots = np.unique(np.column_stack([sample, np.sqrt(np.maximum(most - (sample * sample).sum(1), 0))]), axis=0)
    index = (rows.mapInArrow(_keyed(pivots, most), "vec_id bigint, v array<double>, pivot int, distance double")
             .repartitionByRange(math.ceil(count / PART), "pivot", "distance", "vec_id").withColumn("part", F.spark_partition_id()).checkpoint())
    spans = index.groupBy("part", "pivot").agg(F.min("distance"), F.max("distance")).orderBy("part", "pivot").collect()  # a row for each part and pivot
    spans = np.array([tuple(r) for r in spans], [("part", np.int32), ("pivot", np.int32), ("low", float), ("high", float)])
    bounds, query = Bounds(pivots, most), "vec_id bigint, v array<double>, part int, least double"
    result = "query_id bigint, v array<double>, part int, ids array<bigint>, scores array<double>"
    first = beside(index, rows.where(is_query).mapInArrow(_nearest_part(bounds, spans), query), _search(bounds, k), result).checkpoint()
    further = first.withColumnRenamed("query_id", "vec_id").mapInArrow(_other_parts(bounds, spans, k), query)
    found = (first.unionByName(beside(index, further, _search(bounds, k), result))
             .select("query_id", F.explode(F.arrays_zip("ids", "scores")).alias("f")).select("query_id", F.col("f.ids").alias("vec_id"), F.col("f.scores").alias("score")))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def corpus_top_k(spark: SparkSession, tables: str) -> DataFrame:
    """For every 50th vector the 5 largest inner products with all others, on
    components scaled by 256 and rounded down, so that scores are whole numbers."""
    scaled = F.transform(F.col("embedding").cast("array<double>"),
                         lambda x: F.when(F.isnan(x) | (F.abs(x) == float("inf")), x).otherwise(F.floor(x * 256).cast("double")))
    vectors = read_table(spark, tables, "embeddings").select("vec_id", scaled.alias("embedding"))
    return top_k(vectors, F.col("vec_id") % 50 == 0, k=5).withColumn("score", F.col("score").cast("bigint"))
