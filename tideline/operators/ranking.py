"""Exact 1-based ranks by a unique column without a single-partition window.

The rows are range-partitioned and sorted by the column, each row gets its
position inside its partition, and one small job counts the rows of every
partition. The rank is the partition's offset plus the position. Only one
count per partition reaches the driver, so this scales with the cluster
instead of funnelling every row through one task.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_LOW_BITS = (1 << 33) - 1


def with_rank(df: DataFrame, order: str, out: str = "rank") -> tuple[DataFrame, DataFrame]:
    """`df` with `out` = 1-based rank of the unique, non-null column `order`.

    Returns the ranked rows and the persisted intermediate they are read
    from; positions must not be recomputed differently by later actions, so
    unpersist the intermediate only when done.
    """
    tagged = (df.repartitionByRange(order).sortWithinPartitions(order)
              .withColumn("__mid", F.monotonically_increasing_id())
              .withColumn("__part", F.shiftright("__mid", 33)).persist())
    counts = {r["__part"]: r["n"] for r in tagged.groupBy("__part").agg(F.count(F.lit(1)).alias("n")).collect()}
    parts = sorted(counts)
    starts = [0] + list(accumulate(counts[p] for p in parts))[:-1]
    offset = F.create_map(*[x for p, s in zip(parts, starts) for x in (F.lit(p), F.lit(s))]) if parts \
        else F.create_map().cast("map<bigint,bigint>")
    ranked = tagged.withColumn(out, (F.try_element_at(offset, F.col("__part"))
                                     + F.col("__mid").bitwiseAND(F.lit(_LOW_BITS)) + 1).cast("bigint"))
    return ranked.drop("__mid", "__part"), tagged
