"""Searching a stated set of query vectors against a whole table, block by block.

Vectors are dealt by a hash of their id into shards, queries into blocks, and a
task searches one block in one shard. Both are bounded, whatever the data.
"""

from __future__ import annotations

from collections.abc import Callable
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Largest number of rows in a shard and in a block of queries, on average.
SHARD_ROWS = 200_000
BLOCK_ROWS = 20_000

# score is a column of the found type; a search returns its best rows of one shard.
FOUND = "query_id BIGINT, vec_id BIGINT, score {}"


def usable(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """vec_id, vector and its length `dim`; without rows whose id, vector or any component is null or not finite."""
    values = vectors.select(vectors[key].cast("bigint").alias("vec_id"), vectors[vector].alias("vector"))
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return values.where(F.col("vec_id").isNotNull() & (F.size("vector") > 0) & finite) \
        .withColumn("dim", F.size("vector"))


def shard_count(rows: int) -> int:
    """Shards for a table: growing with the root of its rows balances what is sent against how many tasks share it."""
    return max(1, ceil(rows / SHARD_ROWS), round(sqrt(rows) / 20))


def shard_of(shards: int, salt: int = 0) -> Column:
    """Shard of a vec_id; another salt gives an unrelated one."""
    return F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(shards)).cast("int")


def search_shards(queries: DataFrame, vectors: DataFrame, shards: int, blocks: int,
                  search: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """`search` applied to every block of queries and every shard it is sent to, among vectors of equal length.

    `queries` has, beside its other columns, an array column `to` with the shards a query visits.
    """
    keys = ["dim", "shard", "block"]
    asked = queries.withColumn("block", shard_of(blocks)).withColumn("shard", F.explode("to")).drop("to")
    asked = asked.select(*[F.col(c).alias(c) for c in asked.columns])  # told apart from the same columns of `vectors`
    stored = vectors.withColumn("shard", shard_of(shards)) \
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    return asked.groupBy(keys).cogroup(stored.groupBy(keys)).applyInArrow(search, schema)


def rows_of(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids in ascending order and their vectors as a matrix of doubles; of rows that share an id the smallest vector."""
    ids = table["vec_id"].to_numpy()
    if not len(ids):
        return ids, np.empty((0, 0))
    values = table["vector"].combine_chunks()
    matrix = values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(ids), -1)
    order = np.argsort(ids, kind="stable")
    if (np.diff(ids[order]) == 0).any():
        order = np.lexsort([*matrix.T[::-1], ids])
        order = order[np.r_[True, np.diff(ids[order]) != 0]]
    return ids[order], matrix[order]


def best(found: DataFrame, k: int, level: Column | None = None) -> DataFrame:
    """query_id, rank, vec_id and score of each query's k highest scores, ties in `level` to the smaller vec_id."""
    by_score = Window.partitionBy("query_id").orderBy((F.col("score") if level is None else level).desc(), "vec_id")
    return (found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
