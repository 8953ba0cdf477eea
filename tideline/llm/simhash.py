"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits. Two fingerprints that differ in at most d bits agree
in at least b - d of any b blocks (pigeonhole), so every choice of b - d blocks
is a bucket key and close pairs meet in some bucket. Buckets hold distinct
fingerprints only: exact copies never meet pair by pair. Within a bucket the
Hamming distance is verified, and of the links found only as many are kept as
connect the same fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.llm.common import key_schema, keyed_text, saved, text_slices
from tideline.llm.components import connected_components

# Blocks per fingerprint. With distance 3, each key fixes 3 of 6 blocks, 32 bits or so: chance meetings
# stay rare up to billions of documents, for 20 bucket entries per distinct fingerprint.
BLOCKS = 6

# Fingerprints compared directly, each with each; a larger bucket is first split again by the same rule.
DIRECT = 1024

# Shingles hashed at a time, so that a very long text needs no more memory than a long one.
SHINGLES_AT_ONCE = 1_000_000


def fingerprint(text: str, words: int = 3, seed: int = 42) -> int:
    """SimHash of a text: bit i is set if more than half of the shingle hashes have it set."""
    tokens = text.encode().lower().split()  # of bytes: only A-Z change case, only ASCII white space separates
    if not tokens:
        return 0
    columns = [islice(tokens, i, None) for i in range(min(words, len(tokens)))]
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, zip(*columns)), repeat(seed))
    ones, total = np.zeros(64, np.int64), 0
    while len(part := np.fromiter(islice(hashes, SHINGLES_AT_ONCE), ">u8")):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
        total += len(part)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big")


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 3) -> DataFrame:
    """key and fingerprint (BIGINT holding the 64 bits) of every row; a null text counts as empty."""
    keyed = keyed_text(docs, key, text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            prints = np.array([fingerprint(t, words) for t in part.column("text").to_pylist()], np.uint64)
            yield pa.record_batch({"key": part.column("key"), "fingerprint": pa.array(prints.view(np.int64))})

    return keyed.mapInArrow(run, key_schema(keyed, "fingerprint BIGINT")).withColumnRenamed("key", key)


def _key_masks(bits: list[int], blocks: int, distance: int) -> list[int]:
    """Masks of all choices of blocks that fingerprints within `distance` must share, over the given bit positions."""
    parts = [sum(1 << b for b in chunk) for chunk in np.array_split(np.array(bits, object), blocks)]
    return [sum(chosen) for chosen in combinations(parts, blocks - distance)]


def _roots(size: int, links: np.ndarray) -> np.ndarray:
    """Smallest index reachable from each of `size` items over `links` (n x 2)."""
    root = np.arange(size)
    while len(links):
        low = np.minimum(root[links[:, 0]], root[links[:, 1]])
        before = root.copy()
        for side in (0, 1):
            np.minimum.at(root, root[links[:, side]], low)
            np.minimum.at(root, links[:, side], low)
        root = root[root]
        if (root == before).all():
            break
    return root


def bucket_links(prints: np.ndarray, distance: int, free: int) -> np.ndarray:
    """Links (index pairs) that connect the distinct `prints` of a bucket exactly as all close pairs would.

    `free` masks the bits in which the prints may differ. A bucket of more than
    DIRECT prints is split by the pigeonhole rule over those bits.
    """
    size = len(prints)
    if size > DIRECT and free.bit_count() > 12:  # 12 free bits allow no more than 4096 prints
        found = []
        bits = [b for b in range(64) if free >> b & 1]
        for mask in _key_masks(bits, min(len(bits), 2 * (distance + 1)), distance):
            keys = prints & np.uint64(mask)
            order = np.argsort(keys, kind="stable")
            edges = np.flatnonzero(np.diff(keys[order])) + 1
            for group in np.split(order, edges):
                if len(group) > 1:
                    found.append(group[bucket_links(prints[group], distance, free & ~mask)])
        links = np.concatenate(found) if found else np.empty((0, 2), np.int64)
    else:
        found = []
        for i in range(0, size - 1, DIRECT):
            near = np.bitwise_count(prints[i:i + DIRECT, None] ^ prints[None, i:]) <= distance
            a, b = np.nonzero(near)
            found.append(np.stack([a + i, b + i], axis=1)[a < b])
        links = np.concatenate(found) if found else np.empty((0, 2), np.int64)
    root = _roots(size, links)
    linked = np.flatnonzero(root != np.arange(size))
    return np.stack([root[linked], linked], axis=1)


def close_links(prints: DataFrame, distance: int = 3, blocks: int = BLOCKS) -> DataFrame:
    """Links (a, b) between distinct fingerprints; their connected components are those of all close pairs.

    `prints` has distinct values in its only column, fingerprint.
    """
    masks = _key_masks(list(range(64)), blocks, distance)
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    entry = F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in signed]))
    entries = (prints.select("fingerprint", entry.alias("mask", "bits"))
               .repartition("mask", "bits").sortWithinPartitions("mask", "bits"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = np.stack([batch.column(c).to_numpy() for c in ("mask", "bits", "fingerprint")], axis=1)
            held = rows if held is None else np.concatenate([held, rows])
            last = np.flatnonzero((held[:, :2] != held[-1, :2]).any(axis=1))
            done = last[-1] + 1 if len(last) else 0  # the last bucket may go on in the next batch
            yield links_of(held[:done])
            held = held[done:]
        if held is not None:
            yield links_of(held)

    def links_of(rows: np.ndarray) -> pa.RecordBatch:
        edges = np.flatnonzero((np.diff(rows[:, :2], axis=0) != 0).any(axis=1)) + 1
        starts, ends = np.r_[0, edges], np.r_[edges, len(rows)]
        found = [np.empty((0, 2), np.int64)]
        for i in np.flatnonzero(ends - starts > 1):
            bucket = np.ascontiguousarray(rows[starts[i]:ends[i], 2])
            free = ~masks[rows[starts[i], 0]] & (1 << 64) - 1
            found.append(bucket[bucket_links(bucket.view(np.uint64), distance, free)])
        links = np.concatenate(found)
        return pa.record_batch({"a": pa.array(links[:, 0]), "b": pa.array(links[:, 1])})

    return entries.select("mask", "bits", "fingerprint").mapInArrow(run, "a BIGINT, b BIGINT")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 3,
                    distance: int = 3) -> DataFrame:
    """key, fingerprint (BIGINT) and component_id, the smallest key reachable over fingerprints at most `distance` apart.

    Texts are lower-cased (A-Z) and cut into shingles of `words` words; shorter
    ones count as one shingle, and all empty or null texts share fingerprint 0.
    One row per input row; rows with a null key get components like others, but
    never name one. Other columns are ignored.
    """
    printed = saved(fingerprints(docs, key, text, words), "fingerprints")
    distinct = saved(printed.groupBy("fingerprint").agg(F.min(key).alias("first")), "distinct-fingerprints")
    roots = connected_components(close_links(distinct.select("fingerprint"), distance))
    grouped = (distinct.join(roots, distinct["fingerprint"] == roots["node"], "left")
               .select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")))
    named = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    names = grouped.join(named, "root").select(F.col("fingerprint").alias("print"), "component_id")
    names = saved(names, "components")
    return (printed.join(names, printed["fingerprint"] == names["print"])
            .select(key, "fingerprint", "component_id"))


def hex_fingerprints(groups: DataFrame) -> DataFrame:
    """`groups` with its fingerprint as 16 lower-case hexadecimal digits."""
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
