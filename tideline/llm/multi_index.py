"""Approximate nearest neighbours by cosine with an inverted multi-index.

Vectors are scaled to length one and cut in half, and each half is quantised by
a codebook of its own; a pair of centroids names a list of vectors. A query
visits the pairs in the order of their summed distance, drawn from a heap, until
the lists seen hold a set share of the vectors, and reranks what they hold by
the cosine itself.
"""

from __future__ import annotations

from heapq import heappop, heappush
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.llm.vectors import BLOCK_ROWS, FOUND, best, rows_of, search_shards, shard_count, usable

# Centroids per half.
CENTROIDS = 32

# Vectors the codebooks are fitted on, about; every vector is indexed.
CODEBOOK_ROWS = 20_000

# Share of the vectors that a query reranks. High because vectors without clusters, the hardest
# case, have neighbours in many lists; clustered ones need far less.
VISITED_SHARE = 0.65


def fit_codebook(points: np.ndarray, size: int = CENTROIDS, steps: int = 10) -> np.ndarray:
    """Centroids of `points` by Lloyd's k-means from evenly spread rows."""
    centres = points[np.linspace(0, len(points) - 1, min(size, len(points))).astype(int)].copy()
    for _ in range(steps):
        nearest = distances(points, centres).argmin(axis=1)
        counts = np.bincount(nearest, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return centres


def distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances of all points to all centres."""
    return (points ** 2).sum(axis=1)[:, None] + (centres ** 2).sum(axis=1) - 2 * points @ centres.T


def nearest_pairs(left: np.ndarray, right: np.ndarray, counts: np.ndarray, enough: float) -> list[int]:
    """Pairs (i * len(right) + j) by rising left[i] + right[j] until their `counts` add up to `enough`."""
    rows, columns = np.argsort(left), np.argsort(right)
    a, b = left[rows].tolist(), right[columns].tolist()
    reached = [0] * len(a)  # how many columns of each row have left the heap
    heap, seen, pairs = [(a[0] + b[0], 0, 0)], 0, []
    while heap and seen < enough:
        _, i, j = heappop(heap)
        pair = int(rows[i] * len(b) + columns[j])
        pairs.append(pair)
        seen += counts[pair]
        reached[i] = j + 1
        # A pair follows once its neighbours with a smaller row and a smaller column have been drawn.
        if j + 1 < len(b) and (i == 0 or reached[i - 1] > j + 1):
            heappush(heap, (a[i] + b[j + 1], i, j + 1))
        if i + 1 < len(a) and reached[i + 1] == j:
            heappush(heap, (a[i + 1] + b[j], i + 1, j))
    return pairs


class MultiIndex:
    """Inverted lists of one shard's vectors, which are sorted by their pair of centroids."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, codebooks: tuple[np.ndarray, np.ndarray],
                 copies: int) -> None:
        # Of vectors in one direction only the `copies` smallest ids can be among a query's nearest.
        direction = np.round(vectors / np.linalg.norm(vectors, axis=1)[:, None], 12) + 0.0
        _, group = np.unique(direction, axis=0, return_inverse=True)
        order = np.argsort(group.ravel(), kind="stable")
        edges = np.flatnonzero(np.diff(group.ravel()[order], prepend=-1))
        place = np.arange(len(order)) - np.repeat(edges, np.diff(np.r_[edges, len(order)]))
        kept = order[place < copies]
        unit = vectors[kept] / np.linalg.norm(vectors[kept], axis=1)[:, None]
        half = codebooks[0].shape[1]
        pair = (distances(unit[:, :half], codebooks[0]).argmin(axis=1) * len(codebooks[1])
                + distances(unit[:, half:], codebooks[1]).argmin(axis=1))
        order = np.argsort(pair, kind="stable")
        self.ids, self.vectors, self.unit = ids[kept][order], vectors[kept][order], unit[order]
        self.counts = np.bincount(pair, minlength=len(codebooks[0]) * len(codebooks[1]))
        self.starts = np.r_[0, np.cumsum(self.counts)]
        self.codebooks, self.half = codebooks, half

    def search(self, queries: np.ndarray, k: int, share: float) -> tuple[np.ndarray, np.ndarray]:
        """(query, row) of at least the k rows with the highest cosines in the lists each query visits."""
        unit = queries / np.linalg.norm(queries, axis=1)[:, None]
        left = distances(unit[:, :self.half], self.codebooks[0])
        right = distances(unit[:, self.half:], self.codebooks[1])
        counts, enough = self.counts.tolist(), max(share * len(self.ids), min(k, len(self.ids)))
        visits = np.zeros((len(self.counts), len(queries)), bool)
        for q in range(len(queries)):
            visits[nearest_pairs(left[q], right[q], counts, enough), q] = True
        spare = 3 * k  # room for cosines that differ only by rounding
        top = np.full((len(queries), spare), -np.inf)
        rows = np.full((len(queries), spare), -1)
        for pair in np.flatnonzero(self.counts):
            asking, held = np.flatnonzero(visits[pair]), np.arange(self.starts[pair], self.starts[pair + 1])
            near = unit[asking] @ self.unit[held].T
            better = near.max(axis=1, initial=-np.inf) > top[asking].min(axis=1)
            asking, near = asking[better], near[better]
            values = np.concatenate([top[asking], near], axis=1)
            places = np.concatenate([rows[asking], np.broadcast_to(held, near.shape)], axis=1)
            chosen = np.argpartition(values, -spare, axis=1)[:, -spare:]
            top[asking] = np.take_along_axis(values, chosen, axis=1)
            rows[asking] = np.take_along_axis(places, chosen, axis=1)
        query, place = np.nonzero(rows >= 0)
        return query, rows[query, place]


def cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosine of each row of `a` with the same row of `b`; equal rows always give equal results."""
    return (a * b).sum(axis=1) / (np.sqrt((a * a).sum(axis=1)) * np.sqrt((b * b).sum(axis=1)))


def nearest_neighbours(vectors: DataFrame, k: int = 5, every: int = 50, share: float = VISITED_SHARE,
                       key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """query_id, rank, vec_id and score: the k nearest other vectors found for each query, by cosine.

    Queries are the rows whose id is divisible by `every`. Ties go to the smaller
    id. Vectors that are null, empty, zero or hold null or non-finite components
    take no part; vectors are compared with those of their own length; of rows
    that share an id the smallest vector counts.
    """
    stored = usable(vectors, key, vector).where(F.exists("vector", lambda x: x != 0))
    rows = stored.count()
    shards, blocks = shard_count(rows), max(1, ceil(rows / every / BLOCK_ROWS))
    sample = stored.where(F.pmod(F.xxhash64("vec_id", F.lit(7)), F.lit(rows // CODEBOOK_ROWS + 1)) == 0)
    codebooks = {}
    fitted = sample.select("vec_id", "vector", "dim").toArrow()
    for dim in set(fitted["dim"].to_pylist()):
        _, points = rows_of(fitted.filter(pc.equal(fitted["dim"], dim)))
        unit = points / np.linalg.norm(points, axis=1)[:, None]
        codebooks[dim] = fit_codebook(unit[:, :dim // 2]), fit_codebook(unit[:, dim // 2:])

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        ids, values = rows_of(held)
        asking, wanted = rows_of(asked)
        found = [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]
        if len(ids) and len(asking):
            dim = values.shape[1]
            books = codebooks.get(dim) or (np.zeros((1, dim // 2)), np.zeros((1, dim - dim // 2)))
            index = MultiIndex(ids, values, books, k + 1)
            query, row = index.search(wanted, k + 1, share)
            other = asking[query] != index.ids[row]
            query, row = query[other], row[other]
            found = [asking[query], index.ids[row], cosines(wanted[query], index.vectors[row])]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(pa.array, found))))

    asked = stored.where(F.col("vec_id") % every == 0) \
        .withColumn("to", F.sequence(F.lit(0), F.lit(shards - 1)))
    # Cosines of parallel vectors may differ in their last digits only, and are ties.
    return best(search_shards(asked, stored, shards, blocks, search, FOUND.format("DOUBLE")), k, F.round("score", 12))
