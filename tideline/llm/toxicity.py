"""Toxicity scores from a weighted lexicon.

Texts are folded first: lower case, look-alike letters of other alphabets to
Latin, digits and signs that stand in for letters to those letters. One
Aho-Corasick pass then finds the lexicon's words and word beginnings, and the
phrases in which they are harmless. The weights found, per length of the text,
give the score. Lexicon, exceptions and calibration are learned from labelled
documents.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate
from math import exp, log, log1p

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.llm.common import key_schema, keyed_text, saved, text_slices
from tideline.llm.logistic import fit_logistic

# Cyrillic and Greek letters and the Latin ones that they look like.
HOMOGLYPHS = dict(zip("авгеіјкмнорѕтухьαβγεικνορτυχ", "abreijkmhopstyxbabyeiknoptux"))

# Digits and signs written in place of letters.
SUBSTITUTES = dict(zip("013457@$", "oieastas"))

# Labelled documents learned from: three quarters give the lexicon, the others exceptions and calibration.
TRAINING_DOCUMENTS = 15_000

# Lengths of the word beginnings that can be lexicon entries, beside whole words.
BEGINNINGS = range(3, 9)

# Toxic documents that an entry must occur in, and how many times likelier it must be in toxic ones.
MIN_DOCUMENTS = 5
MIN_RATIO = 8.0

# Most entries kept, highest evidence first.
LEXICON_ENTRIES = 5000


class _Folding(dict):
    """Translation table that drops marks and invisible characters, and turns whatever else isn't a letter into a space."""

    def __missing__(self, code: int) -> int | str | None:
        hidden = unicodedata.category(chr(code)) in ("Mn", "Me", "Cf")
        self[code] = None if hidden else code if chr(code).isalpha() else " "
        return self[code]


_FOLDED = _Folding({ord(a): b for a, b in (HOMOGLYPHS | SUBSTITUTES).items()})


def fold(text: str) -> str:
    """`text` as lower-case words between single or repeated spaces, with stand-ins for letters undone."""
    return f" {unicodedata.normalize('NFKC', text).lower().translate(_FOLDED)} "


@dataclass(frozen=True)
class Lexicon:
    """Weighted entries (each begins with a space; a whole word also ends with one), exceptions and calibration."""

    weights: tuple[tuple[str, float], ...]
    exceptions: tuple[str, ...] = ()
    slope: float = 1.0
    offset: float = 0.0

    def matcher(self) -> Matcher:
        return _matcher(self)


class Matcher:
    """Finds a lexicon's entries in folded texts."""

    def __init__(self, lexicon: Lexicon) -> None:
        self.lexicon = lexicon
        self.automaton = ahocorasick.Automaton()
        for entry, weight in lexicon.weights:
            self.automaton.add_word(entry, (len(entry), weight))
        for phrase in lexicon.exceptions:
            self.automaton.add_word(phrase, (len(phrase), None))
        self.automaton.make_automaton()

    def found(self, folded: str) -> dict[int, float]:
        """Start and weight of each word that matches, outside exceptions; of several entries the heaviest counts."""
        words: dict[int, float] = {}
        harmless: list[tuple[int, int]] = []
        if len(self.automaton):
            for end, (size, weight) in self.automaton.iter(folded):
                start = end - size + 1
                if weight is None:
                    harmless.append((start, end))
                elif weight > words.get(start, 0.0):
                    words[start] = weight
        harmless.sort()
        starts, ends = [a for a, _ in harmless], list(accumulate((b for _, b in harmless), max))

        def spared(at: int) -> bool:
            before = bisect_right(starts, at)
            return before > 0 and at < ends[before - 1]

        return {at: w for at, w in words.items() if not spared(at)}

    def density(self, text: str) -> float:
        """Logarithm of the weight found per thousand characters."""
        return log1p(1000 * sum(self.found(fold(text)).values()) / max(len(text), 1))

    def score(self, text: str) -> float:
        """Probability that `text` is toxic."""
        logit = self.lexicon.offset + self.lexicon.slope * self.density(text)
        return 1 / (1 + exp(-max(-30.0, min(30.0, logit))))


@lru_cache(maxsize=2)
def _matcher(lexicon: Lexicon) -> Matcher:
    return Matcher(lexicon)


def terms(text: str) -> set[str]:
    """Possible lexicon entries of a text: its words and their beginnings."""
    words = set(fold(text).split())
    return {f" {w} " for w in words} | {f" {w[:n]}" for w in words for n in BEGINNINGS if len(w) >= n}


def phrases(text: str, matcher: Matcher) -> set[str]:
    """The words found in a text with the word before them, and with the word after them."""
    folded, out = fold(text), set()
    words = [m.span() for m in re.finditer(r"\S+", folded)]
    for at in matcher.found(folded):
        i = bisect_left(words, (at,))
        for pair in (words[max(i - 1, 0):i + 1], words[i:i + 2]):
            if len(pair) == 2:
                out.add(" ".join(["", *(folded[a:b] for a, b in pair), ""]))
    return out


def _counted(docs: DataFrame, find: Callable[[str], Iterable[str]]) -> DataFrame:
    """term, toxic and clean: in how many documents of either label `find` gives a term."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            counts = {0: Counter(), 1: Counter()}
            for text, label in zip(part.column("text").to_pylist(), part.column("toxic").to_pylist()):
                counts[label].update(find(text))
            every = list(counts[0] | counts[1])
            yield pa.record_batch({"term": pa.array(every, pa.string()),
                                   "toxic": pa.array([counts[1][t] for t in every], pa.int64()),
                                   "clean": pa.array([counts[0][t] for t in every], pa.int64())})

    return docs.mapInArrow(run, "term STRING, toxic BIGINT, clean BIGINT") \
        .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def is_held_out(key: Column) -> Column:
    """The fifth of all documents that is never learned from."""
    return F.crc32(key.cast("string")) % 5 == 0


def learn_lexicon(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                  toxic: str = "toxic", entries: int = LEXICON_ENTRIES) -> Lexicon:
    """Learn entries, exceptions and calibration from at most TRAINING_DOCUMENTS labelled documents.

    Rows with a null key or label are left out. At most `entries` entries and as
    many exceptions are kept. With too few examples of either label to find an
    entry, the lexicon is empty and scores are zero.
    """
    marked = labels.select(labels[key].alias("id"), labels[toxic].cast("int").alias("toxic")) \
        .where(F.col("toxic").isin(0, 1) & ~is_held_out(F.col("id"))).groupBy("id").agg(F.max("toxic").alias("toxic"))
    chosen = marked.orderBy(F.xxhash64("id"), "id").limit(TRAINING_DOCUMENTS)
    sample = saved(keyed_text(docs, key, text).join(F.broadcast(chosen), F.col("key") == F.col("id"))
                   .select("text", "toxic", (F.pmod(F.xxhash64(F.lit(1), "id"), F.lit(4)) > 0).alias("first")),
                   "labelled")
    sample = sample.repartition(sample.sparkSession.sparkContext.defaultParallelism)
    learning, rest = sample.where("first"), sample.where("not first")
    totals = {r["toxic"]: r["count"] for r in learning.groupBy("toxic").count().collect()}
    if len(totals) < 2:
        return Lexicon((), (), 0.0, -30.0)
    ratio = (F.col("toxic") + 0.5) / (totals[1] + 1) * (totals[0] + 1) / (F.col("clean") + 0.5)
    rows = (_counted(learning.select("text", "toxic"), terms).withColumn("ratio", ratio)
            .where((F.col("toxic") >= MIN_DOCUMENTS) & (F.col("ratio") >= MIN_RATIO))
            .orderBy(F.desc(F.col("toxic") * F.log("ratio")), "term").limit(entries).collect())
    if not rows:
        return Lexicon((), (), 0.0, -30.0)
    lexicon = Lexicon(tuple((r["term"], log(r["ratio"])) for r in rows))
    harmless = (_counted(rest.select("text", "toxic"), lambda t: phrases(t, lexicon.matcher()))
                .where((F.col("clean") >= MIN_DOCUMENTS) & (F.col("clean") > 9 * F.col("toxic")))
                .orderBy(F.desc("clean"), "term").limit(entries).collect())
    lexicon = Lexicon(lexicon.weights, tuple(r["term"] for r in harmless))
    points = _densities(rest, lexicon)
    if len(np.unique(points[:, 1])) < 2:  # too few rows to spare some of them for calibration
        points = _densities(sample, lexicon)
    weights = fit_logistic(points[:, :1], points[:, 1])
    return Lexicon(lexicon.weights, lexicon.exceptions, float(weights[1]), float(weights[0]))


def _densities(sample: DataFrame, lexicon: Lexicon) -> np.ndarray:
    """density and label of each document of a bounded sample."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            values = map(lexicon.matcher().density, part.column("text").to_pylist())
            yield pa.record_batch({"density": pa.array(values, pa.float64()), "toxic": part.column("toxic")})

    got = sample.select("text", "toxic").mapInArrow(run, "density DOUBLE, toxic INT").toArrow()
    return np.stack([got["density"].to_numpy(), got["toxic"].to_numpy()], axis=1)


def score_toxicity(docs: DataFrame, lexicon: Lexicon, key: str = "doc_id", text: str = "text") -> DataFrame:
    """key, score and predicted (1 from a score of 0.5) of every row, from its whole text alone.

    A null text counts as empty and gets the score of a text without matches.
    """
    keyed = keyed_text(docs, key, text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            scores = map(lexicon.matcher().score, part.column("text").to_pylist())
            yield pa.record_batch({"key": part.column("key"), "score": pa.array(scores, pa.float64())})

    return keyed.mapInArrow(run, key_schema(keyed, "score DOUBLE")).withColumnRenamed("key", key) \
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
