"""Mixing sources to target weights.

Every source gets a target in words, and Sainte-Laguë apportionment hands equal
blocks of words to the sources, highest quotient first. Documents are dealt into
shards by a hash. A source's blocks are spread over its shards by the words that
it has there, so that the whole numbers add up, and are taken from its documents
in seeded order, starting over when they run out.
Everything is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tideline.llm.common import saved

# Words are what ASCII white space separates.
SPACE = r"[\x20\x09-\x0D]+"

# Documents per shard on average. A source's share of a shard is put in order by one task.
SHARD_DOCUMENTS = 1000

# Words per block: how closely a source follows its target.
BLOCK_WORDS = 4


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), repeats: int = 3) -> DataFrame:
    """source_size and target of every source, from a table (source, source_size) with one row per source.

    Sources in code point order, null last, weigh `weights` in turn and share the
    sum of all sizes. A target stops at `repeats` times the source's size; what
    is over goes to the others by weight, until no target is above.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))),
                          ((F.row_number().over(ordered) - 1) % len(weights) + 1).cast("int"))
    full = F.lit(float(repeats)) * F.col("source_size")
    # Sources fill up in the order of limit by weight. `level` is the target per unit of weight if all
    # sources before this one are full; the first source that has room at its level sets it for the rest.
    by_room = Window.orderBy("room", F.col("source").asc_nulls_last())
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = F.coalesce(F.sum("full").over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing))
    return (sizes.withColumn("weight", weight).withColumn("full", full)
            .withColumn("room", F.col("full") / F.col("weight"))
            .withColumn("level", (F.sum("source_size").over(everything) - before) / rest)
            .withColumn("level", F.max(F.when(F.col("level") <= F.col("room"), F.col("level"))).over(everything))
            .withColumn("target", F.least("full", F.coalesce(F.col("level") * F.col("weight"), F.col("full"))))
            .select("source", "source_size", "target"))


def shard_quotas(claims: DataFrame, repeats: int = 3, block: int = BLOCK_WORDS) -> DataFrame:
    """shard, source and `quota`, the blocks each source gets in each shard, from `claims` (shard, source, words, claim).

    A source's k-th block has the quotient claim / (2k - 1). All but the last few
    blocks of a source are certain, because no source strays further from its exact
    share than rounding allows, so only quotients near the cut are ranked.
    """
    shard = Window.partitionBy("shard")
    limit = F.floor(F.col("words") * repeats / block)
    slack = F.col("sources") / (2 * F.col("blocks"))
    even = F.col("claim") / F.sum("claim").over(shard) * F.col("blocks")
    bounds = (claims.withColumn("sources", F.count(F.lit(1)).over(shard))
              .withColumn("blocks", F.round(F.sum("claim").over(shard) / block))
              .where("blocks > 0")
              .withColumn("certain", F.least(limit, F.greatest(F.lit(0), F.floor(even * (1 - slack) - 0.5))))
              .withColumn("possible", F.least(limit, F.ceil(even * (1 + slack) + 0.5)))
              .withColumn("open", F.col("blocks") - F.sum("certain").over(shard)))
    quotients = (bounds.where("possible > certain")
                 .withColumn("k", F.explode(F.sequence(F.col("certain") + 1, F.col("possible"))))
                 .withColumn("quotient", F.col("claim") / (2 * F.col("k") - 1)))
    highest = Window.partitionBy("shard").orderBy(F.desc("quotient"), F.col("source").asc_nulls_last())
    won = (quotients.withColumn("place", F.row_number().over(highest)).where("place <= open")
           .select("shard", "source", F.lit(1).alias("quota")))
    return (bounds.select("shard", "source", F.col("certain").alias("quota")).union(won)
            .groupBy("shard", "source").agg(F.sum("quota").alias("quota")))


def mix_sources(docs: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text",
                weights: tuple[float, ...] = (5, 2, 1), repeats: int = 3, seed: int = 0,
                row: str | None = None) -> DataFrame:
    """key, size, source_size, target and taken of every row: how many of its words the mix takes, repeats counted.

    A null text has size 0, a null source is a source of its own and comes last.
    Repeated rows count each. No document is taken more than `repeats` times, and
    the same rows and seed always give the same result. Rows without a key are
    dealt by their text. `row` names a column to carry along, which tells rows apart
    that share a key and has no part in the choice.
    """
    carried = [docs[row].alias("row")] if row else []
    sized = saved(docs.select(docs[key].alias("key"), docs[source].cast("string").alias("source"),
                              F.size(F.array_remove(F.split(F.coalesce(docs[text], F.lit("")), SPACE), ""))
                              .cast("bigint").alias("size"), F.xxhash64(docs[text]).alias("content"), *carried), "sizes")
    shards = sized.count() // SHARD_DOCUMENTS + 1
    # A null adds nothing to a hash.
    spread = F.when(F.col("key").isNull(), F.col("content"))
    dealt = sized.withColumn("shard", F.pmod(F.xxhash64(F.lit(seed), "key", spread), F.lit(shards)))
    cells = saved(dealt.groupBy("shard", "source").agg(F.sum("size").alias("words")), "cells")
    targets = saved(source_targets(cells.groupBy("source").agg(F.sum("words").alias("source_size")), weights, repeats),
                    "targets")
    # The table is apportioned as one shard. Were each shard apportioned alone, small sources would get nothing in any.
    whole = targets.select(F.lit(0).alias("shard"), "source", F.col("source_size").alias("words"),
                           F.col("target").alias("claim"))
    quotas = shard_quotas(whole, repeats).select(F.col("source").alias("to"), "quota")
    shares = (targets.join(quotas, F.col("source").eqNullSafe(F.col("to")), "left")
              .select(F.col("source").alias("of"), "source_size", "target",
                      (F.coalesce("quota", F.lit(0)) * BLOCK_WORDS).alias("blocks")))
    # What a source takes up to a shard is rounded, not each part, so nothing is lost or added over many shards.
    passed = F.sum("words").over(Window.partitionBy("source").orderBy("shard"))

    def up_to(words: Column) -> Column:
        return F.floor(F.coalesce(F.try_divide(words, "source_size"), F.lit(0.0)) * F.col("blocks"))

    taking = saved(
        cells.withColumn("passed", passed).join(shares, F.col("source").eqNullSafe(F.col("of")))
        .select(F.col("shard").alias("s"), "of", "words", "source_size", "target",
                F.least(up_to(F.col("passed")) - up_to(F.col("passed") - F.col("words")), repeats * F.col("words"))
                .cast("bigint").alias("take")), "quotas")
    # Seeded order of a source's documents in a shard; each is taken from where the ones before it end.
    seeded = Window.partitionBy("shard", "source").orderBy(F.xxhash64(F.lit(seed + 1), "key", spread), "key", "size",
                                                            "content")
    start = F.coalesce(F.sum("size").over(seeded.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rounds = F.coalesce(F.expr("try_divide(take, words)").cast("bigint"), F.lit(0))
    rest = F.col("take") - rounds * F.col("words")
    return (dealt.withColumn("start", start)
            .join(taking, (F.col("shard") == F.col("s")) & F.col("source").eqNullSafe(F.col("of")))
            .select(F.col("key").alias(key), "size", "source_size", "target",
                    (rounds * F.col("size") + F.greatest(F.lit(0), F.least("size", rest - F.col("start"))))
                    .cast("bigint").alias("taken"), *([F.col("row").alias(row)] if row else [])))
