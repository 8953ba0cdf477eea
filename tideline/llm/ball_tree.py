"""Exact top-k search by inner product: ball trees with branch and bound.

Each shard of vectors gets a ball tree. No vector of a ball scores higher than
query . centre + |query| * radius, so balls are visited in the order of that
bound and dropped once it falls below the query's k-th score so far. Every
query first searches one shard; the k-th score found there is then shared with
the search of all others.
"""

from __future__ import annotations

from functools import partial
from heapq import heappop, heappush
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.llm.common import saved
from tideline.llm.vectors import BLOCK_ROWS, FOUND, best, rows_of, search_shards, shard_count, shard_of, usable

LEAF_ROWS = 128

# Queries that walk the tree together; they are chosen to prefer the same leaf.
TOGETHER = 128


def _whole(rows: np.ndarray) -> np.ndarray:
    """`rows`, which hold whole numbers, as Python's integers of any size."""
    return np.array([[int(x) for x in row] for row in rows.tolist()], object).reshape(rows.shape)


class BallTree:
    """Balls over the rows of a matrix: each has a centre, a radius and either two children or a leaf's rows."""

    def __init__(self, rows: np.ndarray) -> None:
        self.rows = rows
        self.centres: list[np.ndarray] = []
        self.radii: list[float] = []
        self.children: list[tuple[int, int] | None] = []
        self.members: list[np.ndarray] = []
        self._grow(np.arange(len(rows)))

    def _grow(self, members: np.ndarray) -> int:
        points = self.rows[members]
        centre = points.mean(axis=0)
        away = ((points - centre) ** 2).sum(axis=1)
        node = len(self.centres)
        self.centres.append(centre)
        self.radii.append(float(np.sqrt(away.max())))
        self.children.append(None)
        self.members.append(members)
        if len(members) > LEAF_ROWS and away.max() > 0:
            far = points[away.argmax()]
            across = points[((points - far) ** 2).sum(axis=1).argmax()]
            order = np.argsort(points @ (across - far), kind="stable")
            half = len(order) // 2
            self.children[node] = self._grow(members[order[:half]]), self._grow(members[order[half:]])
        return node

    def search(self, queries: np.ndarray, k: int, floors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query, row, score) of each query's k best rows scoring at least its floor; ties to the lower row.

        Queries and rows are whole numbers. A score and its row are compared as one
        integer, score * n + (n - 1 - row); where that or a sum of products could leave
        the exact range, whole numbers of any size take the place of machine ones.
        """
        n = len(self.rows)
        largest = np.abs(queries).max(initial=0) * np.abs(self.rows).sum(axis=1).max(initial=0)
        self.whole = largest >= 2 ** 53 or largest * n >= 2 ** 62
        if self.whole:
            floors = floors.astype(object)
            self.whole_rows, self.whole_queries = _whole(self.rows), _whole(queries)
        norms = np.linalg.norm(queries, axis=1)
        top = np.repeat(floors[:, None] * n - 1, k, axis=1)
        leaves = [i for i, c in enumerate(self.children) if c is None]
        preferred = (queries @ np.array([self.centres[i] for i in leaves]).T).argmax(axis=1)
        order = np.argsort(preferred, kind="stable")
        for start in range(0, len(order), TOGETHER):
            self._walk(queries, norms, order[start:start + TOGETHER], top)
        query, place = np.nonzero((top >= floors[:, None] * n).astype(bool))
        value = top[query, place]
        return query, (n - 1 - value % n).astype(np.int64), value // n

    def _walk(self, queries: np.ndarray, norms: np.ndarray, group: np.ndarray, top: np.ndarray) -> None:
        """Visit balls for `group`, highest upper bound first, and keep each query's best values in `top`."""
        n, k = len(self.rows), top.shape[1]

        def bounds(node: int, asking: np.ndarray) -> np.ndarray:
            above = queries[asking] @ self.centres[node] + norms[asking] * self.radii[node]
            return above + 1e-9 * (1 + np.abs(above))  # never below the true bound for rounding

        heap = [(-np.inf, 0, group)]
        while heap:
            _, node, asking = heappop(heap)
            asking = asking[(bounds(node, asking) >= top[asking].min(axis=1) // n).astype(bool)]
            if not len(asking):
                continue
            if self.children[node]:
                for child in self.children[node]:
                    heappush(heap, (-bounds(child, asking).max(), child, asking))
                continue
            members = self.members[node]
            if self.whole:
                scores = self.whole_queries[asking] @ self.whole_rows[members].T
            else:
                scores = np.rint(queries[asking] @ self.rows[members].T).astype(np.int64)
            values = scores * n + (n - 1 - members)
            better = (values.max(axis=1) > top[asking].min(axis=1)).astype(bool)
            asking, values = asking[better], np.concatenate([top[asking[better]], values[better]], axis=1)
            top[asking] = (np.sort if self.whole else partial(np.partition, kth=-k))(values, axis=1)[:, -k:]


def exact_top_k(vectors: DataFrame, k: int = 20, every: int = 20, scale: float = 64.0, key: str = "vec_id",
                vector: str = "embedding") -> DataFrame:
    """query_id, rank, vec_id and score: the k highest inner products of each query with all other vectors.

    Components are turned into floor(scale * x) first, so scores are whole
    numbers. Queries are the rows whose id is divisible by `every`. Ties go to
    the smaller id. Vectors that are null, empty or hold null or non-finite
    components take no part; vectors of different length have no score; of rows
    that share an id the smallest vector counts. A score that a BIGINT cannot hold
    stops the search with an error.
    """
    stored = usable(vectors, key, vector)
    rows = stored.count()
    shards, blocks = shard_count(rows), max(1, ceil(rows / every / BLOCK_ROWS))
    queries = stored.where(F.col("vec_id") % every == 0)

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        ids, values = rows_of(held)
        asking, wanted = rows_of(asked)
        found = [np.empty(0, np.int64)] * 3
        if len(ids) and len(asking):
            known = dict(zip(asked["vec_id"].to_pylist(), asked["floor"].to_pylist()))
            lowest = -(2 ** 62) // len(ids) + 1
            most = np.abs(np.floor(wanted * scale)).max() * np.abs(np.floor(values * scale)).sum(axis=1).max()
            if most >= -lowest:
                lowest = -(2 ** 63)
            floors = np.array([lowest if known[i] is None else known[i] for i in asking.tolist()], np.int64)
            # One more than k, since a query also finds itself.
            query, row, score = BallTree(np.floor(values * scale)).search(np.floor(wanted * scale), k + 1, floors)
            other = asking[query] != ids[row]
            found = [asking[query][other], ids[row][other], score[other]]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(pa.array, found))))

    schema = FOUND.format("BIGINT")
    home = shard_of(shards, salt=1)
    near = queries.withColumns({"floor": F.lit(None).cast("bigint"), "to": F.array(home)})
    near = saved(best(search_shards(near, stored, shards, blocks, search, schema), k), "near")
    shared = near.groupBy("query_id").agg(F.min(F.when(F.col("rank") == k, F.col("score"))).alias("floor"))
    others = F.array_remove(F.sequence(F.lit(0), F.lit(shards - 1)), home)
    rest = queries.join(shared, F.col("vec_id") == F.col("query_id"), "left").drop("query_id").withColumn("to", others)
    found = search_shards(rest, stored, shards, blocks, search, schema)
    return best(found.union(near.select("query_id", "vec_id", "score")), k)
