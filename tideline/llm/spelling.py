"""Spelling variants: words one edit apart, and the common form behind each.

A replaced letter changes the letter counts of a word by two in all, an added or
missing one by one. So the words near a given one lie in a small box around its
letter counts. A k-d tree for each word length, built from a bounded sample,
cuts the vocabulary into cells; every word visits the cells that its box reaches
in its own length and the next. A tree inside the cell finds the few candidates
there, whose letter order is then compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import count
from math import ceil, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.llm.common import saved

# What lies between runs of letters, once A-Z are lower-cased.
BETWEEN = r"[^a-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Words sampled to place the cells, and the fewest of them that make a cell.
SAMPLE, CELL_SAMPLE = 100_000, 25

# Words that a cell is meant to hold, and the most that a task holds at a time.
CELL_WORDS, HELD_WORDS = 50_000, 200_000

# Words of a cell's own tree that are compared directly.
LEAF = 128

# A word is held by its cell, visits it, and visits others.
HELD, OWN, OTHER = range(3)


def words_of(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """key and word, one row per run of letters of each text, with only A-Z lower-cased; a null text has none."""
    lowered = F.translate(docs[text].cast("string"), UPPER, LOWER)
    # The plain explode would split each text once more, to filter those without words.
    return docs.select(docs[key].alias(key), F.explode_outer(F.split(lowered, BETWEEN)).alias("word")).where("word != ''")


def letters(words: list[str]) -> np.ndarray:
    """Code points of words of one length, one row each."""
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1)


def letter_counts(codes: np.ndarray) -> np.ndarray:
    """How often each of 32 groups of letters (down) occurs in each row of `codes` (across); a to z have a group each."""
    cells = (codes & 31).astype(np.int64) * len(codes) + np.arange(len(codes))[:, None]
    return np.bincount(cells.ravel(), minlength=32 * len(codes)).reshape(32, -1).astype(np.int32)


@dataclass
class Node:
    """A part of a k-d tree: words with at most `cut` letters of group `axis` lie left, the others right.

    All of them have `low` to `high` letters of that group.
    """
    axis: int
    cut: int
    low: int
    high: int
    left: Node | np.ndarray | int
    right: Node | np.ndarray | int


def plant(counts: np.ndarray, size: int, rows: np.ndarray | None = None, low: tuple[int, ...] = (0,) * 32,
          high: tuple[int, ...] = (1 << 30,) * 32) -> Node | np.ndarray:
    """k-d tree over `rows` of `counts`, halved until a leaf has at most `size` rows; its leaves cover every possible word.

    Rows with equal counts can't be parted and stay in one leaf.
    """
    rows = np.arange(counts.shape[1]) if rows is None else rows
    held = counts[:, rows]
    if len(rows) <= size or not held.std(1).any():
        return rows
    # The group that comes closest to halving the rows.
    middle = np.minimum(np.median(held, axis=1).astype(int), held.max(1) - 1)
    below = (held <= middle[:, None]).sum(1)
    middle = np.where(below == 0, held.min(1), middle)
    below = np.where(below == 0, (held <= middle[:, None]).sum(1), below)
    axis = int(np.argmin(np.abs(2 * below - len(rows))))
    cut = int(middle[axis])
    under = held[axis] <= cut
    return Node(axis, cut, low[axis], high[axis],
                plant(counts, size, rows[under], low, (*high[:axis], cut, *high[axis + 1:])),
                plant(counts, size, rows[~under], (*low[:axis], cut + 1, *low[axis + 1:]), high))


def reach(node: Node | np.ndarray | int, counts: np.ndarray, rows: np.ndarray,
          radius: np.ndarray) -> Iterator[tuple[np.ndarray | int, np.ndarray]]:
    """For every leaf, its content and those `rows` of `counts` whose L1 distance to its box is at most their `radius`."""
    if not isinstance(node, Node):
        yield node, rows
        return
    own = counts[node.axis, rows]
    over = np.maximum(own - node.cut, 0) - np.maximum(own - node.high, 0)
    under = np.maximum(node.cut + 1 - own, 0) - np.maximum(node.low - own, 0)
    for child, further in ((node.left, over), (node.right, under)):
        near = further <= radius
        if near.any():
            yield from reach(child, counts, rows[near], (radius - further)[near])


def numbered(node: Node | np.ndarray, numbers: Iterator[int]) -> Node | int:
    """The tree with a number in place of each leaf's rows."""
    if isinstance(node, Node):
        return replace(node, left=numbered(node.left, numbers), right=numbered(node.right, numbers))
    return next(numbers)


def one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether each row of `a` becomes that of `b` by one replaced letter, or by one added if `b` is a letter longer."""
    size = a.shape[1]
    if b.shape[1] == size:
        return (a != b).sum(1) == 1
    start = np.cumprod(a == b[:, :size], axis=1).sum(1)
    end = np.cumprod((a == b[:, 1:])[:, ::-1], axis=1).sum(1)
    return start + end >= size


class Cell:
    """Words of one length, with a tree to find those near others."""

    def __init__(self, batches: list[pa.RecordBatch]):
        self.rows = pa.Table.from_batches(batches).combine_chunks()
        self.codes = letters(self.rows["word"].to_pylist())
        counts = letter_counts(self.codes)
        self.marks = self.mark(counts)
        self.tree = plant(counts, LEAF)

    @staticmethod
    def mark(counts: np.ndarray) -> np.ndarray:
        """64 bits per word: which groups of letters it has once and twice. They differ in no more bits than letters."""
        bits = np.uint64(1) << np.arange(64, dtype=np.uint64)
        return np.where(np.concatenate([counts >= 1, counts >= 2]), bits[:, None], np.uint64(0)).sum(0, dtype=np.uint64)

    def near(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Places of all `words` (of one length) and rows of the cell that are one edit apart."""
        codes = letters(words)
        counts = letter_counts(codes)
        marks = self.mark(counts)
        radius = 2 if codes.shape[1] == self.codes.shape[1] else 1
        found = [np.empty((2, 0), np.int64)]
        for leaf, rows in reach(self.tree, counts, np.arange(len(words)), np.full(len(words), radius)):
            for some in np.array_split(leaf, len(leaf) // 1024 + 1):
                a, b = np.nonzero(np.bitwise_count(marks[rows, None] ^ self.marks[some]) <= radius)
                found.append(np.stack([rows[a], some[b]]))
        a, b = np.concatenate(found, axis=1)
        right = one_edit(codes[a], self.codes[b])
        return a[right], b[right]


def _by_length(words: list[str]) -> Iterator[tuple[int, np.ndarray]]:
    """Each word length and the places of its words."""
    lengths = np.array([len(w) for w in words])
    for length in np.unique(lengths):
        yield int(length), np.flatnonzero(lengths == length)


def _cells(vocabulary: DataFrame, total: int) -> dict[int, Node | int]:
    """A tree of numbered cells for each word length, from a sample of about SAMPLE words."""
    every = total // SAMPLE + 1
    sample = vocabulary.where(F.pmod(F.xxhash64("word"), F.lit(every)) == 0).select("word").limit(2 * SAMPLE)
    words = [row.word for row in sample.collect()]
    size = max(CELL_SAMPLE, CELL_WORDS // every)
    return {length: numbered(plant(letter_counts(letters([words[i] for i in places])), size), count())
            for length, places in _by_length(words)}


def near_pairs(vocabulary: DataFrame) -> DataFrame:
    """Pairs (a, a_n, b, b_n) of words of `vocabulary` (distinct word, n) that are one edit apart, each pair once."""
    trees = _cells(vocabulary, vocabulary.count())

    def route(batches: Iterator[pa.RecordBatch], visiting: bool) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column("word").to_pylist()
            for length, places in _by_length(words):
                counts, rows = letter_counts(letters([words[i] for i in places])), np.arange(len(places))
                home = np.zeros(len(places), np.int32)
                for cell, held in reach(trees.get(length, 0), counts, rows, np.zeros(len(rows), int)):
                    home[held] = cell
                if not visiting:
                    yield entries(batch, places, length, home, HELD)
                    continue
                # Two cells of one length meet once: the words of the lower one visit the higher.
                for cell, near in reach(trees.get(length, 0), counts, rows, np.full(len(rows), 2)):
                    near = near[home[near] <= cell]
                    yield entries(batch, places[near], length, np.full(len(near), cell),
                                  np.where(home[near] == cell, OWN, OTHER))
                for cell, near in reach(trees.get(length + 1, 0), counts, rows, np.full(len(rows), 1)):
                    yield entries(batch, places[near], length + 1, np.full(len(near), cell), OTHER)

    def entries(batch: pa.RecordBatch, places: np.ndarray, length: int, cell: np.ndarray, role) -> pa.RecordBatch:
        part = batch.take(pa.array(places))
        whole = np.broadcast_to(role, len(places)).astype(np.int32)
        return pa.record_batch({"length": pa.array(np.full(len(places), length, np.int32)),
                                "cell": pa.array(cell.astype(np.int32)), "role": pa.array(whole),
                                "word": part.column("word"), "n": part.column("n")})

    routed = "length INT, cell INT, role INT, word STRING, n BIGINT"
    words = vocabulary.select("word", "n")
    homes = saved(words.mapInArrow(lambda batches: route(batches, False), routed), "homes")
    # A cell of too many words is held in parts, and its visitors see each part.
    sizes = (homes.groupBy(F.col("length").alias("l"), F.col("cell").alias("c")).agg(F.count("word").alias("held"))
             .select("l", "c", F.ceil(F.col("held") / HELD_WORDS).cast("int").alias("parts")))
    own = F.array(F.pmod(F.xxhash64("word"), F.col("parts")).cast("int"))
    part = F.when(F.col("role") == HELD, own).otherwise(F.sequence(F.lit(0), F.col("parts") - 1))
    place = ["length", "cell", "part"]
    return (homes.union(words.mapInArrow(lambda batches: route(batches, True), routed))
            .join(F.broadcast(sizes), (F.col("length") == F.col("l")) & (F.col("cell") == F.col("c")))
            .select("length", "cell", F.explode(part).alias("part"), "role", "word", "n")
            .repartition(*place).sortWithinPartitions(*place, "role")
            .mapInArrow(_meet, "a STRING, a_n BIGINT, b STRING, b_n BIGINT"))


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of visitors and words of a cell that are one edit apart. The words held come before the visitors."""
    place, held, cell = None, [], None
    for batch in batches:
        keys = np.stack([batch.column(c).to_numpy() for c in ("length", "cell", "part", "role")], axis=1)
        edges = np.r_[0, np.flatnonzero((np.diff(keys, axis=0) != 0).any(1)) + 1, len(keys)]
        for start, end in zip(edges[:-1], edges[1:]):
            *here, role = keys[start].tolist()
            rows = batch.slice(start, end - start)
            if here != place:
                place, held, cell = here, [], None
            if role == HELD:
                held.append(rows)
                continue
            if held and cell is None:
                cell = Cell(held)
            words = rows.column("word").to_pylist() if held else []
            for _, places in _by_length(words):
                a, b = cell.near([words[i] for i in places])
                left, right = rows.take(pa.array(places[a])), cell.rows.take(pa.array(b))
                pairs = pa.table({"a": left["word"], "a_n": left["n"], "b": right["word"], "b_n": right["n"]})
                # Two words of one cell find each other twice.
                yield from (pairs.filter(pc.less(pairs["a"], pairs["b"])) if role == OWN else pairs).to_batches()


def spelling_variants(words: DataFrame, word: str = "word", min_length: int = 7, min_count: int = 2,
                      ratio: int = 10) -> DataFrame:
    """word, form, root, n, n_near and form_n of every word of at least `min_length` letters and `min_count` occurrences.

    `words` has one row per occurrence; nulls and other columns are ignored. A
    word's form is the most frequent word one edit away (ties: the first in code
    point order) if it occurs at least `ratio` times as often, else null. The root
    is where following forms ends.
    """
    vocabulary = saved(words.select(words[word].alias("word")).where(F.length("word") >= min_length)
                       .groupBy("word").agg(F.count("word").alias("n")).where(F.col("n") >= min_count), "vocabulary")
    pairs = near_pairs(vocabulary)
    sides = F.explode(F.array(F.struct(F.col("a").alias("of"), F.col("b").alias("near"), F.col("b_n").alias("near_n")),
                              F.struct(F.col("b").alias("of"), F.col("a").alias("near"), F.col("a_n").alias("near_n"))))
    best = (pairs.select(sides.alias("side")).select("side.*").groupBy("of")
            .agg(F.count("near").alias("n_near"), F.min(F.struct(-F.col("near_n"), F.col("near"))).alias("best")))
    common = -F.col("best.col1") >= ratio * F.col("n")
    formed = saved(vocabulary.join(best, F.col("word") == F.col("of"), "left")
                   .select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                           F.when(common, F.col("best.near")).alias("form"),
                           F.when(common, -F.col("best.col1")).alias("form_n")), "forms")
    # Each form is `ratio` times as frequent as the last, so few steps lead to any root; a round doubles them.
    top = formed.agg(F.max("n")).first()[0] or min_count
    links = formed.where("form IS NOT NULL").select(F.col("word").alias("of"), F.col("form").alias("root"))
    for _ in range(ceil(log(max(log(top / min_count, ratio), 1), 2))):
        links = saved(links, "roots")
        onward = links.select(F.col("of").alias("at"), F.col("root").alias("next"))
        links = links.join(onward, F.col("root") == F.col("at"), "left").select("of", F.coalesce("next", "root").alias("root"))
    return (formed.join(links, F.col("word") == F.col("of"), "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
