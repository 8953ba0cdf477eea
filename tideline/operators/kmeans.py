"""Mini-batch k-means: seeded k-means++ initialisation, assignment and update.

Seeding follows Arthur and Vassilvitskii (2007) with seeded draws, so it is
repeatable: centre 1 is the point with the smallest `(h, key)`; in round r the
point minimising `-ln(u_r) / D2` among points with `D2 > 0` is chosen, where
`D2` is the squared distance to the nearest chosen centre and
`u_r = (h_r + 0.5) / 2^32` comes from the row hash with seed text `seed:r`.
That is an exponential race, so each round samples with probability
proportional to D2.

One pass over the cached points serves many rounds. D2 only shrinks as centres
are added, so a point's figure only grows: each task returns the few points that
lead each coming round, and a round is settled without another pass while its
best point, measured against all centres, stays below every point left out.

The update follows Sculley (2010): the whole batch is assigned to the old
centres, then `c = (n * c + sum(x)) / (n + count)` and `n += count`; a centre
without rows stays put. Assignment is a vectorised arg-min over Arrow
batches, and the per-centre sums are a partial aggregation, so a crowded
centre costs no more shuffle than an empty one.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tideline.functions.hashing import row_hash
from tideline.functions.vectors import element
from tideline.operators.nearest import finder

# Rounds that one pass over the points prepares, and the points kept for each of them over all tasks.
ROUNDS = 19
CANDIDATES = 400


@dataclass
class Centres:
    """Cluster centres with their running counts, ordered by slot."""

    slots: list[int] = field(default_factory=list)
    counts: list[int] = field(default_factory=list)
    vecs: list[list[float]] = field(default_factory=list)

    @classmethod
    def from_rows(cls, rows) -> "Centres":
        rows = sorted(rows, key=lambda r: r["slot"])
        return cls([r["slot"] for r in rows], [int(r["n"]) for r in rows], [list(r["vec"]) for r in rows])

    def __len__(self) -> int:
        return len(self.slots)

    def rows(self) -> list[tuple]:
        return [(s, int(n), [float(v) for v in c]) for s, n, c in zip(self.slots, self.counts, self.vecs)]


def _candidates(centres: list[list[float]], dims: int, rounds: list[int], keep: int, key_is_text: bool):
    """Per-partition function: the `keep` points of the partition that lead each of the coming rounds.

    Self-contained, so executors need only NumPy and Arrow. `more` marks the
    last point kept of a round when others were left out behind it.
    """
    chosen, nearest = np.array(centres, dtype=float).reshape(-1, dims), finder()

    def run(batches):
        import pyarrow as pa

        leading, seen = {r: [] for r in rounds}, 0
        for rb in batches:
            n = rb.num_rows
            if n == 0:
                continue
            x = rb.column(1).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(n, dims)
            d2 = np.ones(n)
            if len(chosen):
                d2 = nearest(x, chosen)[1]
            new = np.flatnonzero(d2 > 0)
            if not len(new):
                continue
            seen += len(new)
            keys = rb.column(0)
            for j, r in enumerate(rounds):
                draw = rb.column(2 + j).to_numpy(zero_copy_only=False).astype(float)[new]
                if len(chosen):
                    draw = -np.log((draw + 0.5) / 4294967296.0)
                score = draw / d2[new]
                last = np.partition(score, keep - 1)[keep - 1] if len(score) > keep else np.inf
                found = [(float(score[i]), keys[int(new[i])].as_py(), float(draw[i]), x[new[i]].tolist())
                         for i in np.flatnonzero(score <= last)]
                leading[r] = sorted(leading[r] + found, key=lambda c: c[:2])[:keep]
        rows = [(r, *c, seen > keep and i == keep - 1) for r in rounds for i, c in enumerate(leading[r])]
        if rows:
            types = [pa.int32(), pa.float64(), pa.string() if key_is_text else pa.int64(), pa.float64(),
                     pa.list_(pa.float64()), pa.bool_()]
            yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(zip(*rows), types)],
                                             names=["r", "o", "k", "draw", "x", "more"])

    return run


def _winner(candidates: list, chosen: list[list[float]]):
    """The candidate that wins its round against all chosen centres, None if a point left out might beat it."""
    if not candidates:
        return None
    d2 = np.ones(len(candidates))
    if chosen:
        diff = np.array([c["x"] for c in candidates])[:, None, :] - np.array(chosen)[None, :, :]
        d2 = (diff * diff).sum(axis=2).min(axis=1)
    scores = [(c["draw"] / d, c["k"], i) for i, (c, d) in enumerate(zip(candidates, d2.tolist())) if d > 0]
    best = min(scores, default=None)
    limit = min(((c["o"], c["k"]) for c in candidates if c["more"]), default=None)
    if best is None or (limit is not None and best[:2] > limit):
        return None
    return candidates[best[2]]


def seed(points: DataFrame, k: int, key: str, seed_text: str = "0", features: str = "features",
         existing: Centres | None = None) -> tuple[Centres, list]:
    """Add centres by seeded k-means++ until there are k or no point is new.

    Round numbers continue from the existing centres. Returns the centres (new
    ones with count 0) and the keys of the chosen points.
    """
    centres = Centres(list(existing.slots), list(existing.counts), [list(v) for v in existing.vecs]) \
        if existing else Centres()
    keys = []
    key_is_text = isinstance(points.schema[key].dataType, T.StringType)
    key_col = F.col(key) if key_is_text else F.col(key).cast("bigint")
    dims = len(centres.vecs[0]) if centres.vecs else (points.select(F.size(features)).first() or [0])[0]
    keep = max(2, CANDIDATES // points.sparkSession.sparkContext.defaultParallelism)
    schema = f"r INT, o DOUBLE, k {'STRING' if key_is_text else 'BIGINT'}, draw DOUBLE, x ARRAY<DOUBLE>, more BOOLEAN"
    while dims and len(centres) < k:
        first = len(centres) + 1
        rounds = [1] if first == 1 else list(range(first, min(k, first + ROUNDS - 1) + 1))
        draws = [row_hash(key, seed_text if r == 1 else f"{seed_text}:{r}").alias(f"h{r}") for r in rounds]
        found = (points.select(key_col.alias("k"), F.col(features).alias("x"), *draws)
                 .mapInArrow(_candidates(centres.vecs, dims, rounds, keep, key_is_text), schema).collect())
        if not found:
            break
        for r in rounds:
            pick = _winner([c for c in found if c["r"] == r], centres.vecs)
            if pick is None:
                break
            centres.slots.append(r - 1)
            centres.counts.append(0)
            centres.vecs.append(list(pick["x"]))
            keys.append(pick["k"])
    return centres, keys


def batch_sums(rows: DataFrame, centres: Centres, dims: int, features: str = "features") -> DataFrame:
    """cluster, count and per-feature sums of the rows assigned to each old centre."""
    from types import SimpleNamespace

    from tideline.operators.scoring import score
    bundle = SimpleNamespace(nb=None, sgd=None, pac=None, mbk=centres)
    assigned = score(rows.select(features), bundle, ["mbk"], features, valid=None, dims=dims) \
        .select(F.col("mbk").alias("cluster"), features)
    aggs = [F.count(F.lit(1)).alias("count")] + [F.sum(element(features, j)).alias(f"s{j}") for j in range(dims)]
    return assigned.groupBy("cluster").agg(*aggs)


def update(centres: Centres, rows: DataFrame, dims: int, features: str = "features") -> Centres:
    """Centres after one mini-batch step over all `rows`."""
    if not centres.slots:
        return centres
    sums = {r["cluster"]: (r["count"], [r[f"s{j}"] for j in range(dims)])
            for r in batch_sums(rows, centres, dims, features).collect()}
    return moved(centres, sums)


def moved(centres: Centres, sums: dict[int, tuple[int, list[float]]]) -> Centres:
    """Centres moved by the count and per-feature sums of the rows assigned to each slot."""
    counts, vecs = [], []
    for slot, n, c in zip(centres.slots, centres.counts, centres.vecs):
        k, total = sums.get(slot, (0, None))
        counts.append(n + k)
        vecs.append([(n * cj + t) / (n + k) for cj, t in zip(c, total)] if k else list(c))
    return Centres(list(centres.slots), counts, vecs)


def update_arrays(centres: Centres, x: np.ndarray) -> Centres:
    """What `update` gives, from rows that a task holds already."""
    if not centres.slots or not len(x):
        return centres
    at = finder()(x, np.array(centres.vecs, dtype=float))[0]
    counts = np.bincount(at, minlength=len(centres))
    sums = np.stack([np.bincount(at, weights=column, minlength=len(centres)) for column in x.T], axis=1)
    return moved(centres, {slot: (int(n), total) for slot, n, total in zip(centres.slots, counts, sums.tolist())})
