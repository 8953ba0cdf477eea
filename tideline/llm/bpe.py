"""Byte-level BPE encoding by trie traversal, and decoding.

The last token of a BPE encoding depends only on the text before it, so an
encoding can be built prefix by prefix. The distinct words of a slice of texts
go into a trie, which is held as its sorted word list: a word's longest common
prefix with its predecessor is the path that both share. Walking the list is
the depth-first traversal, and a stack carries the last token of every prefix
on the current path, so the encoding of a shared prefix is computed once.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain
from operator import itemgetter

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import pre_tokenizers

from tideline.llm.common import key_schema, keyed_text, text_slices

# Token pairs whose border a Python worker remembers; the memory is emptied when full and filled anew.
REMEMBERED_PAIRS = 500_000

# Text bytes encoded together. Larger slices share more words, and take about ten times their size in memory.
SLICE_BYTES = 10_000_000


def _char_class(chars: Iterable[str]) -> str:
    """Body of a regular expression class that holds exactly `chars`."""
    ranges: list[list[int]] = []
    for code in sorted(map(ord, chars)):
        if ranges and ranges[-1][1] == code - 1:
            ranges[-1][1] = code
        else:
            ranges.append([code, code])
    return "".join(f"\\U{a:08x}-\\U{b:08x}" for a, b in ranges)


def split_pattern() -> str:
    """Pattern that cuts text into words as the installed tokenizers library does.

    Letters and numbers follow Python's Unicode tables; characters too new for
    those are classed by asking the library whether it joins them to one.
    """
    joined = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True).pre_tokenize_str
    every = [chr(code) for code in range(0x110000) if not 0xD800 <= code < 0xE000]
    letters = [c for c in every if unicodedata.category(c)[0] == "L"]
    numbers = [c for c in every if unicodedata.category(c)[0] == "N"]
    unknown = "".join(c for c in every if unicodedata.category(c) == "Cn")
    for c in regex.findall(r"[\p{L}\p{N}]", unknown):
        if len(joined("a" + c)) == 1:
            letters.append(c)
        elif len(joined("1" + c)) == 1:
            numbers.append(c)
    space = _char_class(regex.findall(r"\s", "".join(every)))
    letter, number = _char_class(letters), _char_class(numbers)
    return (rf" ?[{letter}]+|'(?:[stmd]|re|ve|ll)| ?[{number}]+| ?[^{space}{letter}{number}]+"
            rf"|[{space}]+(?![^{space}])|[{space}]+")


def _byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies, mapped back to the byte."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def common_prefix(a: bytes, b: bytes) -> int:
    """Number of bytes with which both begin."""
    size = min(len(a), len(b))
    differing = int.from_bytes(a[:size]) ^ int.from_bytes(b[:size])
    return size - (differing.bit_length() + 7) // 8


class ByteBpe:
    """Encoder and decoder for the contents of a byte-level BPE tokenizer file.

    Token ids travel as bytes of little-endian unsigned 32-bit integers. Special
    tokens written out in a text become their ids, as in the tokenizers library.
    """

    def __init__(self, model_json: str, pattern: str) -> None:
        spec = json.loads(model_json)
        model, splitter = spec["model"], spec["pre_tokenizer"]
        if (model["type"], splitter["type"], splitter["add_prefix_space"], spec["normalizer"]) != \
                ("BPE", "ByteLevel", False, None) or model.get("ignore_merges"):
            raise ValueError("only byte-level BPE without normalizer or prefix space is supported")
        byte_of = _byte_letters()
        ids = model["vocab"]
        spelled = {i: bytes(byte_of[c] for c in token) for token, i in ids.items()}
        self._merged: dict[tuple[int, int], int] = {}
        self._made_of: dict[int, tuple[int, int, int]] = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            self._merged[ids[left], ids[right]] = rank
            self._made_of[ids[left + right]] = (rank, ids[left], ids[right])
        # A token is used only where merging its own bytes gives that token back.
        usable = {i for i in spelled if i not in self._made_of}
        for i, (rank, left, right) in sorted(self._made_of.items(), key=lambda item: item[1]):
            if left in usable and right in usable and self._stays_split(left, right, rank):
                usable.add(i)
        self._tokens = {spelled[i]: i for i in usable}
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._special = {text: i.to_bytes(4, "little") for text, i in added.items()}
        self._spelled = spelled | {i: text.encode() for text, i in added.items()}
        self._cut = re.compile("|".join(map(re.escape, sorted(added, key=len, reverse=True))) or r"(?!)")
        self._word = re.compile(pattern)
        self._packed = {i: i.to_bytes(4, "little") for i in usable}
        self._pairs: dict[int, bool] = {}
        self._recent: dict[str | tuple[str], bytes] = {}  # pieces of the slice before

    def _stays_split(self, left: int, right: int, before: float = float("inf")) -> bool:
        """True if BPE leaves the border between two tokens alone, looking only at merges ranked below `before`.

        Both tokens are taken apart again, latest merge first (of equal ranks the
        right one, since merging runs from left to right); at each step a merge
        across the border would have had to come earlier than the one undone.
        """
        while True:
            if self._merged.get((left, right), before) < before:
                return False
            a, b = self._made_of.get(left), self._made_of.get(right)
            if a is None and b is None:
                return True
            if b is None or (a is not None and a[0] > b[0]):
                before, left = a[0], a[2]
            else:
                before, right = b[0] + 1, b[1]

    def encode_words(self, words: Iterable[str]) -> dict[str, bytes]:
        """Token ids of each distinct word."""
        spelled = sorted({word: word.encode() for word in words}.items(), key=itemgetter(1))
        size = max((len(word) for _, word in spelled), default=0) + 1
        last, start = [0] * size, [0] * size  # of each prefix on the path: its last token, and where that begins
        token_of, packed, fits = self._tokens.get, self._packed, self._fits
        if len(self._pairs) > REMEMBERED_PAIRS:
            self._pairs.clear()
        out, previous = {}, b""
        for text, word in spelled:
            depth = common_prefix(previous, word)
            while depth < len(word):
                # Exactly one token fits behind the encoding of what precedes it. The likeliest
                # is the last one grown by a byte; then come the suffixes, shortest first.
                at, depth = start[depth], depth + 1
                token = token_of(word[at:depth])
                if token is None or at and not fits(last[at], token):
                    at = depth - 1
                    token = token_of(word[at:depth])
                    while token is None or at and not fits(last[at], token):
                        at -= 1
                        token = token_of(word[at:depth])
                last[depth], start[depth] = token, at
            ids = []
            while depth:
                ids.append(packed[last[depth]])
                depth = start[depth]
            ids.reverse()
            out[text] = b"".join(ids)
            previous = word
        return out

    def _fits(self, left: int, right: int) -> bool:
        """_stays_split, remembered."""
        pair = left << 32 | right
        known = self._pairs.get(pair)
        if known is None:
            known = self._pairs[pair] = self._stays_split(left, right)
        return known

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of whole texts."""
        # A single space between other characters always starts a word, so texts are cut there
        # first and every distinct piece is matched once. Pieces that follow a space are keyed
        # without it, the first piece of a run as a tuple.
        runs = [self._cut.split(text) for text in texts]
        pieces: set = set()
        for run in chain.from_iterable(runs):
            first, *rest = run.split(" ")
            pieces.add((first,))
            pieces.update(rest)
        known, words, letters = {}, {}, []
        for piece in pieces:
            if piece in self._recent:
                known[piece] = self._recent[piece]
            elif isinstance(piece, tuple):
                words[piece] = self._word.findall(piece[0])
            elif piece.isalpha():
                letters.append(piece)
            elif piece and not piece[0].isspace():
                words[piece] = self._word.findall(" " + piece)
        ids = self.encode_words(chain(map(" ".__add__, letters), chain.from_iterable(words.values())))
        known.update((piece, ids[" " + piece]) for piece in letters)
        known.update((piece, b"".join(map(ids.__getitem__, found))) for piece, found in words.items())
        self._recent = known
        return [self._joined(text, parts, known) for text, parts in zip(texts, runs)]

    def forget(self) -> None:
        """Give back the memory that grows with the texts."""
        self._recent = {}

    def _joined(self, text: str, runs: list[str], known: dict) -> bytes:
        encoded = []
        for run in runs:
            first, *rest = run.split(" ")
            try:
                encoded.append(known[first,] + b"".join(map(known.__getitem__, rest)))
            except KeyError:  # a space beside other white space doesn't always start a word
                words = self._word.findall(run)
                encoded.append(b"".join(map(self.encode_words(words).__getitem__, words)))
        marks = [self._special[mark] for mark in self._cut.findall(text)]
        return b"".join(chain.from_iterable(zip(encoded, [*marks, b""])))

    def decode(self, ids: bytes) -> str:
        """Text of token ids; bytes that aren't UTF-8 become replacement characters."""
        return b"".join(map(self._spelled.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def loaded(model_json: str, pattern: str) -> ByteBpe:
    """The tokenizer of this Python worker, kept from task to task."""
    return ByteBpe(model_json, pattern)


@lru_cache(maxsize=4)
def read_tokenizer(path: str) -> tuple[str, str]:
    """What ByteBpe needs, read on the driver: the file's contents (a megabyte or two) and the split pattern."""
    with open(path, encoding="utf-8") as file:
        return file.read(), split_pattern()


def encode_documents(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every whole text and decode it again: key, n_tokens, ids (BINARY, little-endian u32), decoded.

    One row per input row, repeated rows included; a null text counts as empty
    and gives no tokens; other columns are ignored. `tokenizer` is the path of a
    tokenizers JSON file on the driver.
    """
    keyed = keyed_text(docs, key, text)
    spec = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = loaded(*spec.value)
        for part in text_slices(batches, limit=SLICE_BYTES):
            ids = bpe.encode(part.column("text").to_pylist())
            yield pa.record_batch({
                "key": part.column("key"), "n_tokens": pa.array([len(x) // 4 for x in ids], pa.int64()),
                "ids": pa.array(ids, pa.binary()), "decoded": pa.array(map(bpe.decode, ids), pa.string())})
        bpe.forget()  # the worker may go on to other jobs

    return keyed.mapInArrow(run, key_schema(keyed, "n_tokens BIGINT, ids BINARY, decoded STRING")) \
        .withColumnRenamed("key", key)


def token_digests(encoded: DataFrame) -> DataFrame:
    """Fingerprints of an encoding, to compare two runs or two tokenizers without keeping the tokens."""
    return encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
