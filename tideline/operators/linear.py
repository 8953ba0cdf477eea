"""Online one-vs-rest linear classifiers: hinge-loss SGD and passive-aggressive PA-I.

Both rules are sequential, so training is distributed by iterative parameter
mixing (McDonald, Hall and Mann 2010): each row goes to shard
`(h div 100) mod S`, every shard runs the rule over its rows in `(h, key)`
order from the stored start state, and the shard results are averaged per
class, weighted by shard size. `S` is a model parameter, not the partition
count, so results do not depend on the cluster; `S = 1` is the plain
sequential algorithm. One shuffle deals whole shards evenly to the tasks and
feeds both models. A task reads the rows of all its shards in `(h, key)` order
and advances the shards in lockstep: one NumPy step takes the next row of each, and
weights are moved once for every few rows.
Arrow batches are streamed through, so a shard never has to fit in memory.

SGD (Bottou 2012), t = steps already taken:
    eta = 1 / (alpha * (t0 + t)); w = w * (1 - eta * alpha);
    if y * (w.x + b) <= 1 (margin taken before the decay): w += eta * y * x, b += eta * y
PA-I (Crammer et al. 2006), skipping rows with x.x = 0:
    tau = min(C, max(0, 1 - y * (w.x + b)) / x.x); w += tau * y * x; b += tau * y

Classes may weigh more or less than 1 (`class_weights` among the hyperparameters, by
label): a weight multiplies eta in what SGD adds, not in the decay, and C in PA-I.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.presets import Hyper

SHARD_OUTPUT = "model STRING, shard INT, slot INT, rows BIGINT, vec ARRAY<DOUBLE>, bias DOUBLE"
LINEAR_MODELS = ("sgd", "pac")

# Rows that are prepared together.
ROWS_AT_ONCE = 20_000

# Rows of a shard whose inner products are worked out together.
BLOCK = 16


@dataclass
class LinearModel:
    """Weights (K x d), intercepts (K) and steps taken of one linear model."""

    weights: np.ndarray
    bias: np.ndarray
    steps: int = 0
    slots: list[int] = field(default_factory=list)

    @classmethod
    def zeros(cls, classes: int, dims: int) -> "LinearModel":
        return cls(np.zeros((classes, dims)), np.zeros(classes), 0, list(range(classes)))

    @classmethod
    def from_rows(cls, rows) -> "LinearModel":
        """Build from (slot, n, vec, bias) rows of a stored version."""
        rows = sorted(rows, key=lambda r: r["slot"])
        steps = max((r["n"] for r in rows), default=0)
        return cls(np.array([list(r["vec"]) for r in rows], dtype=float),
                   np.array([r["bias"] if r["bias"] is not None else np.nan for r in rows], dtype=float),
                   int(steps), [r["slot"] for r in rows])

    def rows(self, model: str) -> list[tuple]:
        return [(model, slot, int(self.steps), [float(v) for v in w], float(b))
                for slot, w, b in zip(self.slots, self.weights.tolist(), self.bias.tolist())]


class Shards:
    """The states of one model in all shards of a task, advanced one row per shard at a time.

    Weights only shrink and gain multiples of rows. So the margins of the next BLOCK rows
    of every shard follow from its weights before them, the inner products among these
    rows and the multiples taken so far, and the weights are moved once per block.
    """

    def __init__(self, start: LinearModel, model: str, hyper: dict):
        self.start, self.slots, self.hyper = start, np.asarray(start.slots), hyper
        self.prepare, self.step = STEPS[model]
        self.weights = np.empty((0, *start.weights.shape))
        self.bias = np.empty((0, len(start.bias)))
        self.steps = np.empty(0, np.int64)

    def add(self, count: int) -> None:
        """`count` more shards at the start state."""
        self.weights = np.concatenate([self.weights, np.repeat(self.start.weights[None], count, 0)])
        self.bias = np.concatenate([self.bias, np.repeat(self.start.bias[None], count, 0)])
        self.steps = np.concatenate([self.steps, np.full(count, self.start.steps)])

    def learn(self, at: np.ndarray, labels: np.ndarray, x: np.ndarray) -> None:
        """Learn rows in order; `at` tells where the state of each row's shard is."""
        turn = turns(at)
        order = np.argsort(turn, kind="stable")
        span = max(ROWS_AT_ONCE // len(self.steps) // BLOCK, 1) * BLOCK
        ends = np.searchsorted(turn[order], np.arange(0, turn.max() + span + 1, span))
        for some in (order[begin:end] for begin, end in zip(ends, ends[1:])):
            self._learn_turns(turn[some] % span, at[some], labels[some], x[some])

    def _learn_turns(self, turn: np.ndarray, at: np.ndarray, labels: np.ndarray, x: np.ndarray) -> None:
        """Learn a row for each `turn` and shard `at`; turns begin at 0."""
        blocks, shards = int(turn.max()) // BLOCK + 1, len(self.steps)
        signs = np.where(self.slots == labels[:, None], 1.0, -1.0)
        decay, *rates = self.prepare(self.hyper, x, labels, signs, self.steps[at] + turn)

        def placed(values: np.ndarray, rest: float = 0.0) -> np.ndarray:
            """`values` by block, turn and shard. Where a shard has no row, `rest` stands for one that changes nothing."""
            out = np.full((blocks * BLOCK, shards, *values.shape[1:]), rest)
            out[turn, at] = values
            return out.reshape(blocks, BLOCK, shards, *values.shape[1:])

        rows = placed(x).swapaxes(1, 2)
        kept = placed(decay, 1.0).cumprod(axis=1).swapaxes(1, 2)  # share of a block's first weights left after each row
        before = np.concatenate([np.ones((blocks, shards, 1)), kept[:, :, :-1]], axis=2)
        products = rows @ rows.swapaxes(2, 3) * (before[:, :, :, None] / kept[:, :, None, :]) + 1.0
        added = rows * (kept[:, :, -1:] / kept)[:, :, :, None]
        moves = np.empty((shards, BLOCK, len(self.slots)))
        past = [moves[:, :i] for i in range(BLOCK)]
        now = [moves[:, i] for i in range(BLOCK)]
        for block, (own, share, product, *each) in enumerate(zip(rows, before, products, placed(signs), *map(placed, rates))):
            margins = (own @ self.weights.swapaxes(1, 2) * share[:, :, None] + self.bias[:, None]).swapaxes(0, 1)
            for i, (margin, sign, *rate) in enumerate(zip(np.ascontiguousarray(margins), *each)):
                if i:
                    margin += (product[:, i, None, :i] @ past[i])[:, 0]
                margin *= sign
                self.step(margin, sign, *rate, now[i])
            self.weights = self.weights * kept[block, :, -1, None, None] + moves.swapaxes(1, 2) @ added[block]
            self.bias = self.bias + moves.sum(axis=1)
        self.steps = self.steps + np.bincount(at, minlength=shards)


def _row_weights(hyper: dict, labels: np.ndarray) -> np.ndarray | float:
    """Weight of each row, by its label."""
    weights = hyper.get("class_weights")
    return 1.0 if weights is None else np.asarray(weights, dtype=float)[labels][:, None]


def _sgd_rates(hyper: dict, x: np.ndarray, labels: np.ndarray, signs: np.ndarray, steps: np.ndarray) -> tuple:
    """What each row leaves of the weights, and what is added of it where its margin is too small."""
    eta = 1.0 / (hyper["alpha"] * (hyper["sgd_t0"] + steps))
    decay = 1.0 - eta * hyper["alpha"]
    # Shares of weights are divided by each other, so nothing may be left of them but not 0.
    return np.where(decay == 0.0, 1e-100, decay), eta[:, None] * _row_weights(hyper, labels) * signs


def _sgd_step(margins: np.ndarray, signs: np.ndarray, gain: np.ndarray, out: np.ndarray) -> None:
    """One SGD step of every shard, given by the multiple of the row that each class adds."""
    np.multiply(margins <= 1.0, gain, out=out)


def _pac_rates(hyper: dict, x: np.ndarray, labels: np.ndarray, signs: np.ndarray, steps: np.ndarray) -> tuple:
    """All weights are kept; 1 / x.x and the largest step of each row. A row of zeros changes nothing."""
    square = (x * x).sum(1)[:, None]
    some = square > 0.0
    return (np.ones(len(x)), 1.0 / np.where(some, square, 1.0),
            np.where(some, hyper["pa_c"] * _row_weights(hyper, labels), 0.0))


def _pac_step(margins: np.ndarray, signs: np.ndarray, inverse: np.ndarray, most: np.ndarray, out: np.ndarray) -> None:
    """One passive-aggressive step of every shard, given like an SGD step."""
    np.subtract(1.0, margins, out=margins)
    margins *= inverse
    np.maximum(margins, 0.0, out=margins)
    np.minimum(margins, most, out=margins)
    np.multiply(margins, signs, out=out)


STEPS = {"sgd": (_sgd_rates, _sgd_step), "pac": (_pac_rates, _pac_step)}


def turns(shards: np.ndarray) -> np.ndarray:
    """How many rows of the same shard come before each row."""
    order = np.argsort(shards, kind="stable")
    first = np.flatnonzero(np.diff(shards[order], prepend=-1))
    turn = np.empty(len(shards), np.int64)
    turn[order] = np.arange(len(shards)) - np.repeat(first, np.diff(np.r_[first, len(shards)]))
    return turn


def _shard_runner(start: dict[str, LinearModel], dims: int, hyper: dict, models: tuple[str, ...]):
    """The per-partition update loop shipped to the executors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        states = {m: Shards(start[m], m, hyper) for m in models}
        place = np.empty(0, np.int64)  # where the state of each shard is
        known, counts = [], np.empty(0, np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            shards, labels = (batch.column(c).to_numpy() for c in ("shard", "label"))
            x = batch.column("features").flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, dims)
            new = np.setdiff1d(shards, known)
            if len(new):
                place = np.concatenate([place, np.full(max(int(new.max()) + 1 - len(place), 0), -1)])
                place[new] = len(known) + np.arange(len(new))
                known += new.tolist()
                counts = np.concatenate([counts, np.zeros(len(new), np.int64)])
                for state in states.values():
                    state.add(len(new))
            at = place[shards]
            counts += np.bincount(at, minlength=len(known))
            for state in states.values():
                state.learn(at, labels, x)
        for i, shard in enumerate(known):
            for m, state in states.items():
                size = len(state.slots)
                yield pa.record_batch({
                    "model": pa.array([m] * size), "shard": pa.array([shard] * size, pa.int32()),
                    "slot": pa.array(state.slots, pa.int32()), "rows": pa.array([counts[i]] * size, pa.int64()),
                    "vec": pa.array(state.weights[i].tolist(), pa.list_(pa.float64())), "bias": pa.array(state.bias[i])})

    return run


def fit_arrays(start: LinearModel, model: str, shards: np.ndarray, labels: np.ndarray, x: np.ndarray,
               hyper: dict) -> LinearModel:
    """What `fit` gives for one model, from rows in `(h, key)` order that a task holds already."""
    known, at, counts = np.unique(shards, return_inverse=True, return_counts=True)
    state = Shards(start, model, hyper)
    state.add(len(known))
    state.learn(at, labels, x)
    weights, bias = np.zeros_like(start.weights), np.zeros_like(start.bias)
    for n, w, b in zip(counts, state.weights, state.bias):
        weights, bias = weights + n * w, bias + n * b
    return LinearModel(weights / counts.sum(), bias / counts.sum(), start.steps + int(counts.max()), start.slots)


def shard_states(rows: DataFrame, start: dict[str, LinearModel], dims: int, shards: int,
                 order_key: str, hyper: dict | None = None,
                 models: tuple[str, ...] = LINEAR_MODELS) -> DataFrame:
    """Per-shard results of the online pass; rows need label, features, h, shard and the key."""
    hyper = hyper or Hyper.as_dict()
    # One task per core: the more shards it has, the larger its steps.
    tasks = min(shards, rows.sparkSession.sparkContext.defaultParallelism)
    prepared = (rows.select("shard", "h", order_key, F.col("label").cast("int").alias("label"), "features")
                .repartitionById(tasks, (F.col("shard") % tasks).cast("int"))
                .sortWithinPartitions("h", order_key)
                .select(F.col("shard").cast("int").alias("shard"), "label", "features"))
    return prepared.mapInArrow(_shard_runner(start, dims, hyper, models), SHARD_OUTPUT)


def mix(shard_out: DataFrame, dims: int) -> DataFrame:
    """Size-weighted average of the shard results per model and class.

    The parts of a class are sorted by shard before summing, so the floating
    point result does not depend on task order. Output: model, slot, rows
    (largest shard), vec, bias.
    """
    parts = F.array_sort(F.collect_list(F.struct("shard", "rows", "vec", "bias")))
    g = shard_out.groupBy("model", "slot").agg(parts.alias("parts"), F.sum("rows").alias("total"),
                                               F.max("rows").alias("largest"))
    vec = F.transform(F.sequence(F.lit(0), F.lit(dims - 1)), lambda j: F.aggregate(
        "parts", F.lit(0.0), lambda acc, p: acc + p["rows"] * p["vec"][j]) / F.col("total"))
    bias = F.aggregate("parts", F.lit(0.0), lambda acc, p: acc + p["rows"] * p["bias"]) / F.col("total")
    return g.select("model", "slot", F.col("largest").alias("rows"), vec.alias("vec"), bias.alias("bias"))


def fit(rows: DataFrame, start: dict[str, LinearModel], dims: int, shards: int, order_key: str,
        hyper: dict | None = None, models: tuple[str, ...] = LINEAR_MODELS) -> dict[str, LinearModel]:
    """New models after one online pass over `rows`; the start models when there are none."""
    mixed = mix(shard_states(rows, start, dims, shards, order_key, hyper, models), dims).collect()
    out = {}
    for m in models:
        got = sorted((r for r in mixed if r["model"] == m), key=lambda r: r["slot"])
        if not got:
            out[m] = start[m]
            continue
        out[m] = LinearModel(np.array([list(r["vec"]) for r in got]), np.array([r["bias"] for r in got]),
                             start[m].steps + max(r["rows"] for r in got), [r["slot"] for r in got])
    return out
