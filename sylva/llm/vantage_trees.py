"""Nearest neighbours by inner product, with vantage-point trees over shards.

One extra coordinate turns the largest inner product into the smallest
Euclidean distance: it gives every stored vector the same norm and is zero in
queries.  A tree splits its vectors at each node by their distance to one of
them, the vantage point.  By the triangle inequality a half can be left out if
its ring around the vantage point is farther from the query than the worst
neighbour kept so far.  ``relax`` scales that gap: at 1 the search is exact,
above 1 it leaves out more.

Vectors are dealt to shards of bounded size, every shard is searched for every
block of queries, and each query keeps the best over all shards.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARD_VECTORS = 50_000
BLOCK_QUERIES = 20_000
LEAF_VECTORS = 256


class VantageTree:
    """A tree over the rows of ``points``, which it reorders so that every leaf is one slice."""

    def __init__(self, points: np.ndarray, leaf: int = LEAF_VECTORS):
        self.points, self.leaf = points, leaf
        self.order = np.arange(len(points))
        self.root = self._build(0, len(points), np.random.default_rng(0))

    def _build(self, begin: int, end: int, random: np.random.Generator) -> tuple:
        if end - begin <= self.leaf:
            return (begin, end)
        rows = self.order[begin:end]
        vantage = self.points[random.choice(rows)]
        distance = np.linalg.norm(self.points[rows] - vantage, axis=1)
        by_distance = np.argsort(distance, kind="stable")
        self.order[begin:end] = rows[by_distance]
        middle = (begin + end) // 2
        inner_end, outer_begin = distance[by_distance[middle - begin - 1]], distance[by_distance[middle - begin]]
        return vantage, inner_end, outer_begin, self._build(begin, middle, random), self._build(middle, end, random)

    def search(self, queries: np.ndarray, names: np.ndarray, own: np.ndarray, count: int, relax: float) -> tuple:
        """Names and negative inner products of the ``count`` nearest rows of each query, other than its own name.

        All rows have one norm, and the last coordinate of a query is 0.  Rows are
        ranked by the inner product itself, which stays exact beside very long
        vectors; distances only decide what can be left out.
        """
        self.best = np.full((len(queries), count), np.inf)
        self.found = np.full((len(queries), count), np.iinfo(np.int64).max)
        self.queries, self.names, self.own, self.relax = queries, names[self.order], own, relax
        self.sorted_points = self.points[self.order]
        self.lengths = np.linalg.norm(self.sorted_points[:, :-1], axis=1)
        self.squares = (queries**2).sum(axis=1) + (self.points**2).sum(axis=1).max(initial=0)
        self._visit(self.root, np.arange(len(queries)))
        return self.found, self.best

    def _visit(self, node: tuple, active: np.ndarray) -> None:
        if not len(active):
            return
        if len(node) == 2:
            for first in range(0, len(active), 4096):
                self._scan(slice(*node), active[first : first + 4096])
            return
        vantage, inner_end, outer_begin, inner, outer = node
        distance = np.linalg.norm(self.queries[active] - vantage, axis=1)
        closer = distance < (inner_end + outer_begin) / 2
        self._visit(inner, active[closer])
        self._visit(outer, active[~closer])
        squares = self.squares[active]
        # The margin covers the rounding of distances.
        reach = np.sqrt(np.maximum(squares + 2 * self.best[active, -1], 0)) + 1e-9 + 1e-12 * np.sqrt(squares)
        self._visit(outer, active[closer & ((outer_begin - distance) * self.relax <= reach)])
        self._visit(inner, active[~closer & ((distance - inner_end) * self.relax <= reach)])

    def _scan(self, rows: slice, active: np.ndarray) -> None:
        queries = self.queries[active]
        sizes = np.linalg.norm(queries, axis=1)[:, None] * self.lengths[rows]
        # Equal vectors must tie, whatever the order of the sums.
        costs = -np.round(queries @ self.sorted_points[rows].T / sizes, 13) * sizes
        costs[self.names[rows] == self.own[active][:, None]] = np.inf
        improved = costs.min(axis=1) <= self.best[active, -1]
        active, costs = active[improved], costs[improved]
        ranked = np.concatenate([self.best[active], costs], axis=1)
        names = np.concatenate([self.found[active], np.broadcast_to(self.names[rows], costs.shape)], axis=1)
        order = np.lexsort((names, ranked), axis=1)[:, : self.best.shape[1]]
        self.best[active] = np.take_along_axis(ranked, order, axis=1)
        self.found[active] = np.take_along_axis(names, order, axis=1)


def _matrix(table: pa.Table) -> np.ndarray:
    vectors = table["vector"].combine_chunks()
    return np.asarray(vectors.flatten(), float).reshape(len(vectors), -1)


def nearest_neighbours(
    vectors: DataFrame, is_query: Column, count: int = 20, relax: float = 1.0, shard_vectors: int = SHARD_VECTORS
) -> DataFrame:
    """The ``count`` vectors with the largest inner product for every query.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` picks the queries
    among them, which are candidates for each other too.  Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``, the inner product in double
    precision; equal scores are ranked by the smaller id.  A query with fewer
    candidates gets them all.  Vectors that are null, all zero, of another
    length than most, or hold a null or non-finite number take no part.
    """
    vector = F.transform("embedding", lambda x: x.cast("double"))
    usable = vectors.select("vec_id", vector.alias("vector"), is_query.alias("asks")).where(
        "vec_id is not null and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
        " and exists(vector, x -> x != 0)"
    )
    width = usable.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if width is None:
        return usable.select(
            F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0.0).alias("score")
        ).limit(0)
    usable = usable.where(F.size("vector") == width["width"])
    norm = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    longest, asking = usable.agg(F.max(norm), F.count_if("asks")).first()
    shards, blocks = -(-width["count"] // shard_vectors), max(1, -(-asking // BLOCK_QUERIES))
    stored_rows = usable.select(
        F.pmod(F.xxhash64("vec_id"), F.lit(shards)).alias("shard"),
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
        "vec_id",
        "vector",
    )
    queries = usable.where("asks").select(
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("shard"),
        F.pmod(F.hash("vec_id"), F.lit(blocks)).alias("block"),
        "vec_id",
        "vector",
    )

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not shard.num_rows or not block.num_rows:
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        points, asked = _matrix(shard), _matrix(block)
        names, own = np.asarray(shard["vec_id"], np.int64), np.asarray(block["vec_id"], np.int64)
        lift = np.sqrt(np.maximum(longest - (points**2).sum(axis=1), 0))
        tree = VantageTree(np.column_stack([points, lift]))
        found, best = tree.search(np.column_stack([asked, np.zeros(len(asked))]), names, own, count, relax)
        query, place = np.nonzero(np.isfinite(best))
        found = found[query, place]
        by_name = np.argsort(names)
        pairs = points[by_name[np.searchsorted(names, found, sorter=by_name)]] * asked[query]
        return pa.table({"query_id": own[query], "vec_id": found, "score": pairs.sum(axis=1)})

    found = (
        stored_rows.groupBy("shard", "block")
        .cogroup(queries.groupBy("shard", "block"))
        .applyInArrow(search, "query_id long, vec_id long, score double")
    )
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= count).select(
        "query_id", "rank", "vec_id", "score"
    )
