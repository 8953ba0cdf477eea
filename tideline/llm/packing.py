"""Packing tokenised documents into rows of equal length.

Documents longer than a row are cut into pieces, so nothing is lost. Pieces are
packed by best-fit decreasing: longest first, each into the fullest row that
still has room. A segment tree over room sizes finds that row.
"""

from __future__ import annotations

import base64
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tideline.llm.common import keyed_text, text_slices

# Tokens per row.
ROW_TOKENS = 2048

# Text bytes packed together by a task.
SLICE_BYTES = 16_000_000

# How the vocabularies of rank files split text into words.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


# White space so long that the tokeniser's pattern would run out of stack on it.
LONG_GAP = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{5000,}")


class Tokens:
    """Encoder for the contents of a rank file: a base64 token and its rank on each line.

    Ids come as little-endian numbers of 16 bits where the vocabulary allows, else of 32.
    """

    def __init__(self, ranks: bytes) -> None:
        merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        encoding = tiktoken.Encoding("ranks", pat_str=WORDS, mergeable_ranks=merges, special_tokens={})
        self._encode, self._encode_piece = encoding.encode_ordinary, encoding._encode_single_piece
        self.dtype, self._code = ("<u2", "H") if max(merges.values()) < 1 << 16 else ("<u4", "I")

    def _ids(self, text: str) -> bytes:
        ids, at = array(self._code), 0
        for gap in LONG_GAP.finditer(text):
            # The pattern takes white space as one piece, but for the last character before a word.
            end = gap.end() - (gap.end() < len(text))
            ids.extend(self._encode(text[at:gap.start()]))
            ids.extend(self._encode_piece(text[gap.start():end]))
            at = end
        ids.extend(self._encode(text[at:]))
        return ids.tobytes()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of whole texts. A piece of text between single spaces is encoded once for all of them."""
        pieces: set[str] = set()
        for text in texts:
            pieces.update(text.split(" ")[1:])
        # After a space that follows another white space character a word may begin elsewhere.
        known = {p: self._ids(" " + p) for p in pieces if p and not p[0].isspace()}
        return [np.frombuffer(self._joined(text, known), self.dtype) for text in texts]

    def _joined(self, text: str, known: dict[str, bytes]) -> bytes:
        first, *rest = text.split(" ")
        try:
            return self._ids(first) + b"".join(map(known.__getitem__, rest))
        except KeyError:
            return self._ids(text)


@lru_cache(maxsize=1)
def loaded(ranks: bytes) -> Tokens:
    """The encoder of this Python worker, kept from task to task."""
    return Tokens(ranks)


class RoomTree:
    """Counts of rows by the room they have left, as a segment tree that finds the smallest room of at least a size."""

    def __init__(self, largest: int) -> None:
        self.leaves = 1 << largest.bit_length()
        self.counts = [0] * (2 * self.leaves)

    def add(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.counts[node] += change
            node >>= 1

    def smallest(self, size: int) -> int | None:
        """Smallest room >= size that some row has."""
        node = size + self.leaves
        if self.counts[node]:
            return size
        while node > 1 and (node & 1 or not self.counts[node + 1]):
            node >>= 1
        if node <= 1:
            return None
        node += 1
        while node < self.leaves:
            node *= 2
            if not self.counts[node]:
                node += 1
        return node - self.leaves


def best_fit_decreasing(sizes: list[int], capacity: int) -> list[list[int]]:
    """Rows of item numbers whose sizes (1 to capacity) add up to at most `capacity`."""
    rooms, rows = RoomTree(capacity), []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    for item in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        room = rooms.smallest(sizes[item])
        if room is None:
            room, row = capacity, len(rows)
            rows.append([])
        else:
            row = by_room[room].pop()
            rooms.add(room, -1)
        rows[row].append(item)
        left = room - sizes[item]
        if left:
            by_room[left].append(row)
            rooms.add(left, 1)
    return rows


PACKED = pa.schema([
    ("input_ids", pa.binary()), ("n_tokens", pa.int32()), ("cu_seqlens", pa.list_(pa.int32())),
    ("position_ids", pa.binary()), ("documents", pa.list_(pa.int64())), ("offsets", pa.list_(pa.int64()))])


def pack_documents(docs: DataFrame, tokenizer: str, row_tokens: int = ROW_TOKENS, padding: int = 0,
                   key: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows of `row_tokens` tokens, packed among the documents that a task reads together.

    `tokenizer` is the path of a rank file on the driver.

    - input_ids: the row's token ids, padded at its end with `padding`; little-endian unsigned 16-bit numbers if
      the vocabulary has at most 65,536 entries, else 32-bit ones. The rows stacked are the id matrix.
    - n_tokens: tokens before the padding. cu_seqlens: where segments begin, and at last n_tokens.
    - position_ids: position of each token in its segment, in 32 bits; starts again at 0 with every segment and
      counts on from 0 through the padding.
    - documents, offsets: each segment's document (a whole number), and where in its tokens the segment begins. Sorted by offset,
      a document's segments are all of its tokens.

    Null and empty texts have no tokens and so no segment. Repeated rows are packed each.
    """
    keyed = keyed_text(docs, key, text).withColumn("key", F.col("key").cast("bigint"))
    with open(tokenizer, "rb") as file:  # a megabyte or so
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = loaded(ranks.value)
        for part in text_slices(batches, limit=SLICE_BYTES):
            tokens = encoder.encode(part.column("text").to_pylist())
            pieces = [(i, at) for i, ids in enumerate(tokens) for at in range(0, len(ids), row_tokens)]
            sizes = [min(row_tokens, len(tokens[i]) - at) for i, at in pieces]
            keys = part.column("key").to_pylist()
            rows = {name: [] for name in PACKED.names}
            for row in best_fit_decreasing(sizes, row_tokens):
                lengths = [sizes[p] for p in row]
                filled = sum(lengths)
                rest = row_tokens - filled
                ids = [tokens[pieces[p][0]][pieces[p][1]:pieces[p][1] + sizes[p]] for p in row]
                rows["input_ids"].append(np.concatenate([*ids, np.full(rest, padding)]).astype(encoder.dtype).tobytes())
                rows["n_tokens"].append(filled)
                rows["cu_seqlens"].append([0, *np.cumsum(lengths).tolist()])
                rows["position_ids"].append(np.concatenate([np.arange(n) for n in (*lengths, rest)])
                                            .astype("<u4").tobytes())
                rows["offsets"].append([pieces[p][1] for p in row])
                rows["documents"].append([keys[pieces[p][0]] for p in row])
            if rows["n_tokens"]:
                yield pa.record_batch(rows, schema=PACKED)

    return keyed.mapInArrow(run, from_arrow_schema(PACKED))
