"""A trie of conversations that begin alike, with what sharing each beginning would save.

A node stands for all conversations with the same first turns. Every prefix gets
a digest, chained from turn to turn. A count-min sketch of the digests never
counts too low, so an estimate of one proves that a single conversation has the
prefix: what follows it is a chain of its own and its nodes are made on the
spot. Only prefixes that may be shared are shuffled and grouped exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tideline.llm.common import saved

# Counters per sketch row: about four for each prefix, up to a bound. A fuller sketch proves
# fewer prefixes single, which costs shuffling but changes no result.
SKETCH_ROWS, MOST_COUNTERS = 2, 1 << 26

# Counters merged together.
CHUNK = 4096

# Conversation ids joined into one piece of text before it is hashed.
PIECE = 2000

ROOT = bytes(16)
NODE = "conv_id BIGINT, depth BIGINT, parent BINARY, node BINARY, size BIGINT, ends BOOLEAN"


def _prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per prefix of every conversation, the empty one included, from turns in order."""
    names = [field.split()[0] for field in NODE.split(", ")]
    rows: list[list] = []
    for batch in batches:
        for conv, kind, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "kind", "role", "text"))):
            if not rows or rows[-1][0] != conv:
                rows.append([conv, 0, None, ROOT, 0, True])
            if kind:
                last = rows[-1]
                last[5] = False
                role, text = role.encode(), text.encode()
                digest = blake2b(b"%b%d:%b%b" % (last[3], len(role), role, text), digest_size=16).digest()
                rows.append([conv, last[1] + 1, last[3], digest, len(text), True])
        # The last prefix may go on in the next batch.
        done, rows = rows[:-1], rows[-1:]
        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*done) if done else [[]] * 6, TYPES)], names)
    if rows:
        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), TYPES)], names)


TYPES = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.bool_()]


def _counters(digests: pa.Array, width: int) -> np.ndarray:
    """The counter of each digest in every row of the sketch (rows x n); counters of later rows follow the first's."""
    halves = np.frombuffer(b"".join(digests.to_pylist()), np.uint64).reshape(-1, SKETCH_ROWS).T
    return (halves % np.uint64(width)).astype(np.int64) + width * np.arange(SKETCH_ROWS)[:, None]


def shared_counters(prefixes: DataFrame, width: int) -> np.ndarray:
    """For every counter of a sketch of `prefixes`, whether it counts more than one.

    Tasks send what they have counted in compact pieces, and the result is one bit per counter.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hit, times = np.unique(_counters(batch.column("node"), width), return_counts=True)
            hit = np.repeat(hit, np.minimum(times, 2))  # two are as good as many
            chunks = hit // CHUNK
            edges = np.flatnonzero(np.diff(chunks, prepend=-1))
            pieces = [p.tobytes() for p in np.split((hit % CHUNK).astype(np.uint16), edges[1:])] if len(hit) else []
            yield pa.record_batch({"chunk": pa.array(chunks[edges]), "piece": pa.array(pieces, pa.binary())})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, total = None, np.zeros(CHUNK, np.int64)
        for batch in batches:
            for chunk, piece in zip(batch.column("chunk").to_pylist(), batch.column("piece").to_pylist()):
                if chunk != at:
                    if at is not None:
                        yield pa.record_batch({"chunk": [at], "bits": [np.packbits(total > 1).tobytes()]})
                    at, total = chunk, np.zeros(CHUNK, np.int64)
                total += np.bincount(np.frombuffer(piece, np.uint16), minlength=CHUNK)
        if at is not None:
            yield pa.record_batch({"chunk": [at], "bits": [np.packbits(total > 1).tobytes()]})

    counted = prefixes.select("node").mapInArrow(count, "chunk BIGINT, piece BINARY")
    merged = counted.repartition("chunk").sortWithinPartitions("chunk").mapInArrow(merge, "chunk BIGINT, bits BINARY")
    shared = np.zeros((SKETCH_ROWS * width // CHUNK, CHUNK // 8), np.uint8)
    for row in merged.collect():  # at most SKETCH_ROWS * MOST_COUNTERS bits
        shared[row.chunk] = np.frombuffer(row.bits, np.uint8)
    return shared.ravel()


def mark_single(prefixes: DataFrame) -> DataFrame:
    """`prefixes` with `single` and `parent_single`: whether a sketch proves that one conversation has the (parent) prefix."""
    turns = prefixes.where("depth > 0")
    width = CHUNK
    while width < min(4 * turns.count(), MOST_COUNTERS):
        width *= 2
    shared = prefixes.sparkSession.sparkContext.broadcast(shared_counters(turns, width))

    def single(digests: pa.Array) -> pa.Array:
        at = _counters(digests, width)
        return pa.array(~(shared.value[at // 8] >> (7 - at % 8).astype(np.uint8) & 1).astype(bool).all(0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # The empty prefix, which all share, is not in the sketch.
            top, first = (pa.array(batch.column("depth").to_numpy() > d) for d in (0, 1))
            yield (batch.append_column("single", pc.and_(top, single(batch.column("node"))))
                   .append_column("parent_single",
                                  pc.and_(first, single(pc.fill_null(batch.column("parent"), ROOT)))))

    return prefixes.mapInArrow(run, NODE + ", single BOOLEAN, parent_single BOOLEAN")


def _end_digests(ends: DataFrame) -> DataFrame:
    """node and ends_sha256, the SHA-256 of its conversation ids in ascending order, comma-joined.

    Ids of one node are joined in pieces by many tasks, so the one that hashes them reads few rows.
    """
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[tuple[bytes, int, list[str]]] = []
            for node, conv in zip(batch.column("node").to_pylist(), batch.column("conv_id").to_pylist()):
                if not found or found[-1][0] != node or len(found[-1][2]) == PIECE:
                    found.append((node, conv, []))
                found[-1][2].append(str(conv))
            yield pa.record_batch({"node": pa.array([n for n, _, _ in found], pa.binary()),
                                   "first": pa.array([c for _, c, _ in found], pa.int64()),
                                   "ids": pa.array([",".join(ids) for _, _, ids in found], pa.string())})

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = digest = None
        for batch in batches:
            done = []
            for node, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
                if node == at:
                    digest.update(b"," + ids.encode())
                else:
                    done += [(at, digest.hexdigest())] if digest else []
                    at, digest = node, sha256(ids.encode())
            yield result(done)
        if digest:
            yield result([(at, digest.hexdigest())])

    def result(done: list[tuple[bytes, str]]) -> pa.RecordBatch:
        return pa.record_batch({"ended": pa.array([n for n, _ in done], pa.binary()),
                                "ends_sha256": pa.array([d for _, d in done], pa.string())})

    joined = (ends.select("node", "conv_id").repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
              .mapInArrow(pieces, "node BINARY, first BIGINT, ids STRING"))
    return (joined.repartition("node").sortWithinPartitions("node", "first")
            .mapInArrow(hashed, "ended BINARY, ends_sha256 STRING"))


def prefix_trie(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """One row per node: a distinct sequence of first turns (role and text), the empty one included.

    `turns` has conv_id, turn, role and text; `ids` may name more conversations,
    which then have no turns. Turns are ordered by turn (null first), then role and
    text; a null role or text counts as empty, repeated rows are turns of their own,
    and rows without conv_id take no part. Without conversations there are no nodes.

    conv_id: the smallest conversation of the node; parent_conv_id: that of the node
    above; n_convs: its conversations; n_children and n_leaves: nodes right below, and
    childless nodes in its subtree, itself included; saved_tokens: UTF-8 bytes of last
    turns in the subtree that need not be stored again; ends_sha256: digest of the ids
    of conversations that end there.
    """
    empty = F.lit("")
    rows = turns.select(F.col("conv_id").cast("bigint"), F.lit(1).alias("kind"), F.col("turn").cast("bigint"),
                        F.coalesce(F.col("role").cast("string"), empty).alias("role"),
                        F.coalesce(F.col("text").cast("string"), empty).alias("text"))
    if ids is not None:
        rows = rows.union(ids.select(F.col("conv_id").cast("bigint"), F.lit(0), F.lit(None).cast("bigint"), empty, empty))
    ordered = (rows.where("conv_id IS NOT NULL").repartition("conv_id")
               .sortWithinPartitions("conv_id", "kind", F.col("turn").asc_nulls_first(), "role", "text"))
    prefixes = saved(ordered.select("conv_id", "kind", "role", "text").mapInArrow(_prefixes, NODE), "prefixes")
    marked = saved(mark_single(prefixes), "marked-prefixes")

    # The sketch may miss that what follows a single prefix is single too, which the conversation's other rows tell.
    proven = F.min(F.when(F.col("single"), F.col("depth"))).over(Window.partitionBy("conv_id"))
    possible = saved(marked.where("NOT parent_single").withColumn("alone", F.coalesce(F.col("depth") > proven, F.lit(False))),
                     "possibly-shared")
    exact = possible.where("NOT alone")

    one, nothing = F.lit(1).cast("bigint"), F.sha2(F.lit(""), 256)
    tails = marked.where("parent_single").union(possible.where("alone").drop("alone")).select(
        "conv_id", "depth", F.col("conv_id").alias("parent_conv_id"), one.alias("n_convs"),
        (~F.col("ends")).cast("bigint").alias("n_children"), one.alias("n_leaves"),
        F.lit(0).cast("bigint").alias("saved_tokens"),
        F.when(F.col("ends"), F.sha2(F.col("conv_id").cast("string"), 256)).otherwise(nothing).alias("ends_sha256"))

    nodes = saved(exact.groupBy("node").agg(
        F.min("conv_id").alias("first"), F.min("depth").alias("depth"), F.min("parent").alias("parent"),
        F.count("conv_id").alias("n_convs"), F.min("size").alias("size"),
        F.max((F.col("single") & ~F.col("ends")).cast("int")).alias("tail")), "nodes")
    children = nodes.groupBy(F.col("parent").alias("above")).agg(F.count("node").alias("below"))
    nodes = saved(nodes.join(children, F.col("node") == F.col("above"), "left").drop("above")
                  .withColumn("below", F.coalesce("below", F.lit(0))), "nodes-with-children")

    # A node counts for its first conversation. What that one has from a depth on belongs to all its prefixes above.
    own = nodes.select(F.col("first").alias("conv_id"), "depth", F.lit(None).cast("binary").alias("node"),
                       ((F.col("n_convs") - 1) * F.col("size")).alias("saved"),
                       (F.col("below") == 0).cast("bigint").alias("leaf"))
    zero = F.lit(0).cast("bigint")
    deeper = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    below = (exact.select("conv_id", "depth", "node", zero.alias("saved"), zero.alias("leaf")).union(own)
             .withColumn("saved", F.sum("saved").over(deeper)).withColumn("leaf", F.sum("leaf").over(deeper))
             .where("node IS NOT NULL").groupBy(F.col("node").alias("top"))
             .agg(F.sum("saved").alias("saved_tokens"), F.sum("leaf").alias("n_leaves")))
    whole = (nodes.join(below, F.col("node") == F.col("top"))
             .join(_end_digests(exact.where("ends")), F.col("node") == F.col("ended"), "left"))

    # A few nodes may have most of the children: those go to every task, at most a thousand of them.
    many = F.greatest(F.lit(1000), F.lit(nodes.count() // 1000))
    above = nodes.select(F.col("node").alias("above"), F.col("first").alias("parent_conv_id"), "below")
    large, small = (above.where(c).drop("below") for c in (F.col("below") > many, F.col("below") <= many))
    named = nodes.select(F.col("node").alias("child"), "parent")
    large = F.broadcast(large)
    parents = (named.join(large, F.col("parent") == F.col("above")).select("child", "parent_conv_id")
               .union(named.join(large, F.col("parent") == F.col("above"), "left_anti")
                      .join(small, F.col("parent") == F.col("above")).select("child", "parent_conv_id")))
    return (whole.join(parents, F.col("node") == F.col("child"), "left")
            .select(F.col("first").alias("conv_id"), "depth", "parent_conv_id", "n_convs",
                    (F.col("below") + F.col("tail")).alias("n_children"), "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", nothing).alias("ends_sha256"))
            .union(tails))
