"""Quality classifier by co-training.

Two classifiers see different things: one the text, the other the page's
metadata. In every round each labels the documents it is confident about, and
the other learns from them. Both are then calibrated on labelled documents that
neither has learned from, and combined into one score.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import astuple, dataclass
from math import log
from operator import eq
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tideline.llm.common import saved, text_slices
from tideline.llm.logistic import fit_logistic, sigmoid

# Documents that the classifiers are fitted on, about: labelled ones, and unlabelled ones for pseudo-labels.
LABELLED = 20_000
UNLABELLED = 20_000

# Rounds of exchange, the probability that counts as confident, and the share of its documents passed on a round.
ROUNDS = 4
CONFIDENT = 0.9
PASSED_ON = 0.2

# L2 penalty on the coefficients of a view; high, as words are many and pseudo-labels sometimes wrong.
PENALTY = 100.0

# Cells that sources and languages are hashed into, and those for the words and the runs of four bytes of a text.
SOURCE_CELLS = 16
LANG_CELLS = 8
WORD_CELLS = 192
GRAM_CELLS = 64

# Bytes whose runs are counted at a time.
PIECE = 1_000_000

UPPER = bytes(range(ord("A"), ord("Z") + 1))
DIGITS = b"0123456789"
SIGNS = bytes(c for c in range(33, 127) if not chr(c).isalnum())


def hashed_grams(raw: bytes) -> np.ndarray:
    """How many runs of four bytes fall into each of GRAM_CELLS cells."""
    counts = np.zeros(GRAM_CELLS)
    for start in range(0, len(raw) - 3, PIECE):
        piece = np.frombuffer(raw, np.uint8, min(PIECE + 3, len(raw) - start), start).astype(np.uint32)
        grams = piece[:-3] | piece[1:-2] << 8 | piece[2:-1] << 16 | piece[3:] << 24
        # Multiplying by a large odd number spreads similar runs over the upper bits.
        counts += np.bincount((grams * np.uint32(2654435761) >> 16) % GRAM_CELLS, minlength=GRAM_CELLS)
    return counts


def text_features(text: str) -> np.ndarray:
    """What a text says and looks like: its words and short runs by hashed cell, its length, signs and repetition.

    Cells hold the root of their share, so that a word counts by whether it occurs more than by how often.
    """
    raw = text.encode()
    lowered = raw.lower()
    words = lowered.split()
    size, count, distinct = max(len(raw), 1), max(len(words), 1), len(set(words))
    cells = np.bincount(np.fromiter(map(crc32, words), np.int64, len(words)) % WORD_CELLS, minlength=WORD_CELLS)
    shares = [(len(raw) - len(raw.translate(None, kind))) / size for kind in (UPPER, DIGITS, SIGNS)]
    looks = [log(size), *shares, size / count if count < size else 0.0, distinct / count,
             log(max(distinct, 1)) / log(count + 1), sum(map(eq, words, words[1:])) / count]
    return np.concatenate([looks, np.sqrt(cells / count), np.sqrt(hashed_grams(lowered) / size)])


@dataclass(frozen=True)
class Fields:
    """Names of the columns that hold a document's id, text and metadata."""

    key: str = "doc_id"
    text: str = "text"
    source: str = "source"
    lang: str = "lang"
    size: str = "n_chars"


def metadata_features(docs: DataFrame, fields: Fields) -> Column:
    """What is known about a page without reading it: source, language and length; null is a value of its own."""
    def cells(column: str, count: int) -> list[Column]:
        cell = F.pmod(F.xxhash64(F.coalesce(docs[column].cast("string"), F.lit("\0"))), F.lit(count))
        return [(cell == i).cast("double") for i in range(count)]

    length = F.log1p(F.greatest(F.coalesce(docs[fields.size].cast("double"), F.lit(0.0)), F.lit(0.0)))
    return F.array(length, length * length / 10, *cells(fields.source, SOURCE_CELLS),
                   *cells(fields.lang, LANG_CELLS))


@dataclass(frozen=True)
class View:
    """A linear classifier over one view: standardised features, intercept first among the coefficients."""

    mean: np.ndarray
    spread: np.ndarray
    beta: np.ndarray

    def logits(self, features: np.ndarray) -> np.ndarray:
        return self.beta[0] + (features - self.mean) / self.spread @ self.beta[1:]


def fit_view(features: np.ndarray, labels: np.ndarray) -> View:
    mean, spread = features.mean(axis=0, dtype=float), features.std(axis=0, dtype=float)
    spread = np.where(spread > 1e-9, spread, 1.0)
    scaled = features - mean
    scaled /= spread
    return View(mean, spread, fit_logistic(scaled, labels, penalty=PENALTY))


def fit_calibration(logits: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Offset and slope that turn a view's logits into those of honest probabilities.

    As Platt proposed, either class counts as if one more example had gone the
    other way, so a few examples never prove near certainty.
    """
    good = labels == 1
    wanted = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    return fit_logistic(logits[:, None], wanted, penalty=0.01)


def co_train(labelled: list[np.ndarray], labels: np.ndarray, unlabelled: list[np.ndarray], held: list[np.ndarray],
             held_labels: np.ndarray, rounds: int = ROUNDS) -> tuple[View, View]:
    """Both views' classifiers after exchanging confident pseudo-labels; arguments hold one matrix per view.

    How confident a view may be is measured on `held`, examples that neither view
    learns from. So a view that knows nothing passes nothing on.
    """
    given = [np.full(len(unlabelled[0]), -1) for _ in range(2)]  # pseudo-labels that each view has received
    views = [fit_view(x, labels) for x in labelled]
    for _ in range(rounds):
        for teacher, pupil in ((0, 1), (1, 0)):
            a, b = fit_calibration(views[teacher].logits(held[teacher]), held_labels)
            p = sigmoid(a + b * views[teacher].logits(unlabelled[teacher]))
            sure = np.flatnonzero((np.maximum(p, 1 - p) >= CONFIDENT) & (given[pupil] < 0))
            # The surest of either class, in the proportion of the labelled examples, or the pupil would lean to one.
            sides = [sure[p[sure] > 0.5], sure[p[sure] <= 0.5]]
            shares = [labels.mean(), 1 - labels.mean()]
            size = PASSED_ON * min(len(side) / share for side, share in zip(sides, shares))
            for side, share in zip(sides, shares):
                first = side[np.argsort(-np.abs(p[side] - 0.5), kind="stable")][:int(size * share)]
                given[pupil][first] = (p[first] > 0.5).astype(int)
        for i in range(2):
            extra = given[i] >= 0
            views[i] = fit_view(np.concatenate([labelled[i], unlabelled[i][extra]]),
                                np.concatenate([labels, given[i][extra]]))
    return views[0], views[1]


@dataclass(frozen=True)
class QualityModel:
    """Two classifiers, how each one's logits are calibrated, and how the calibrated logits are combined."""

    views: tuple[View, View]
    scales: tuple[np.ndarray, np.ndarray]
    joint: np.ndarray

    def probabilities(self, content: np.ndarray, metadata: np.ndarray) -> list[np.ndarray]:
        """Probability of good quality by text, by metadata and by both."""
        own = [a + b * view.logits(x) for view, (a, b), x in zip(self.views, self.scales, (content, metadata))]
        return [sigmoid(x) for x in (*own, self.joint[0] + self.joint[1] * own[0] + self.joint[2] * own[1])]


def fit_quality(docs: DataFrame, labels: DataFrame, fields: Fields = Fields(), label: str = "quality") -> QualityModel | None:
    """Co-train on at most LABELLED labelled documents and about UNLABELLED others.

    Labels other than 0 and 1 are ignored; of several for one document the lowest
    counts. None if there aren't examples of both.
    """
    marks = labels.select(labels[fields.key].alias("id"), labels[label].cast("int").alias("label")) \
        .where(F.col("id").isNotNull() & F.col("label").isin(0, 1)).groupBy("id").agg(F.min("label").alias("label"))
    known = marks.orderBy(F.xxhash64("id"), "id").limit(LABELLED)
    part = docs.count() // UNLABELLED + 1
    others = docs.select(docs[fields.key].alias("id")).where(F.pmod(F.xxhash64("id", F.lit(3)), F.lit(part)) == 0) \
        .join(marks, "id", "left_anti").distinct().limit(UNLABELLED).withColumn("label", F.lit(-1))
    chosen = saved(known.union(others), "chosen")
    # Only the columns that are read, since others may have the same names as those added here.
    read = docs.select(*[docs[c].alias(f"read {c}") for c in dict.fromkeys(astuple(fields))])
    sample = read.join(F.broadcast(chosen), read[f"read {fields.key}"] == F.col("id")).drop("id")
    rows = _judged(sample, Fields(*[f"read {c}" for c in astuple(fields)]), ["label"], "content ARRAY<FLOAT>, metadata ARRAY<FLOAT>",
                   lambda content, metadata: [pa.array(list(x.astype(np.float32))) for x in (content, metadata)])
    # In an order that says nothing about the documents, since equally sure ones are passed on in it.
    rows = rows.orderBy(F.xxhash64("content", "metadata"), "content", "metadata", "label").toArrow()
    marked = rows["label"].to_numpy()
    features = [rows[c].combine_chunks().flatten().to_numpy().reshape(len(marked), -1) if len(marked)
                else np.empty((0, 0)) for c in ("content", "metadata")]
    del rows
    known, unknown = np.flatnonzero(marked >= 0), np.flatnonzero(marked < 0)
    if len(np.unique(marked[known])) < 2:
        return None
    held = known[np.arange(len(known)) % 4 == 0]  # for calibration
    learned = np.setdiff1d(known, held)
    if min(len(np.unique(marked[part])) for part in (held, learned)) < 2:
        held = learned = known
    views = co_train([x[learned] for x in features], marked[learned], [x[unknown] for x in features],
                     [x[held] for x in features], marked[held])
    logits = [view.logits(x[held]) for view, x in zip(views, features)]
    scales = [fit_calibration(x, marked[held]) for x in logits]
    own = np.column_stack([a + b * x for (a, b), x in zip(scales, logits)])
    return QualityModel(views, tuple(scales), fit_logistic(own, marked[held], penalty=0.01))


def _judged(docs: DataFrame, fields: Fields, carried: list[str], columns: str,
            judge: Callable[[np.ndarray, np.ndarray], list[pa.Array]]) -> DataFrame:
    """The columns `carried` of every row beside what `judge` makes of the two matrices of features."""
    rows = docs.select(*[docs[c] for c in carried], F.coalesce(docs[fields.text], F.lit("")).alias("read text"),
                       metadata_features(docs, fields).alias("known metadata"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "read text"):
            content = np.array([text_features(t) for t in part.column("read text").to_pylist()])
            metadata = part.column("known metadata").flatten().to_numpy().reshape(len(content), -1)
            yield pa.record_batch([*part.columns[:len(carried)], *judge(content, metadata)], names=schema.names)

    schema = T.StructType([*rows.schema.fields[:len(carried)], *T.StructType.fromDDL(columns).fields])
    return rows.mapInArrow(run, schema)


def score_quality(docs: DataFrame, model: QualityModel | None, fields: Fields = Fields(),
                  carried: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns `carried`, text_score, metadata_score and score: probabilities of good quality.

    One row per row of `docs`, in one pass without a shuffle. A null text counts
    as empty; null metadata are values of their own. Without a model all scores are 1.
    """
    def judge(content: np.ndarray, metadata: np.ndarray) -> list[pa.Array]:
        scores = model.probabilities(content, metadata) if model else [np.ones(len(content))] * 3
        return [pa.array(x) for x in scores]

    return _judged(docs, fields, list(carried), "text_score DOUBLE, metadata_score DOUBLE, score DOUBLE", judge)
