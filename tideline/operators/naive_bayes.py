"""Incremental Gaussian naive Bayes.

The state is one row per class: `slot, n, vec (means), m2 (sums of squared
deviations)`. A batch is summarised by one `groupBy(label)` whose partial
aggregation runs map-side, so only one small row per class and partition is
shuffled however skewed the labels are. States of disjoint batches merge
exactly (Chan, Golub and LeVeque), so the model never depends on batching or
row order.

Prediction: var_cj = m2_cj / n_c + eps, where eps = var_smoothing times the
largest per-feature population variance of every row the state summarises,
floored at eps_floor, and

    score(c) = ln(n_c / N) - 0.5 * sum_j( ln(2 pi var_cj) + (x_j - mean_cj)^2 / var_cj )

The class with the highest score wins, the lowest code on ties; classes
without a state row are never predicted. Scoring itself lives in
tideline.operators.scoring.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.functions.vectors import element
from tideline.presets import Hyper

STATE_SCHEMA = "slot INT, n BIGINT, vec ARRAY<DOUBLE>, m2 ARRAY<DOUBLE>"

def summarise(rows: DataFrame, d: int, label: str = "label", features: str = "features",
              by: list[str] = ()) -> DataFrame:
    """Per-class (n, mean, m2) of training rows (per `by` group too); rows must be valid."""
    x = [element(features, j) for j in range(d)]
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.avg(x[j]).alias(f"mean{j}") for j in range(d)]
    aggs += [F.var_pop(x[j]).alias(f"var{j}") for j in range(d)]
    g = rows.groupBy(*by, F.col(label).cast("int").alias("slot")).agg(*aggs)
    return g.select(
        *by, "slot", F.col("n").cast("bigint").alias("n"),
        F.array(*[F.col(f"mean{j}") for j in range(d)]).alias("vec"),
        F.array(*[F.col(f"var{j}") * F.col("n") for j in range(d)]).alias("m2"))


def merge(old: DataFrame, new: DataFrame) -> DataFrame:
    """Element-wise merge of two class states; a class on one side keeps its values."""
    a = old.select("slot", F.col("n").alias("na"), F.col("vec").alias("va"), F.col("m2").alias("sa"))
    b = new.select("slot", F.col("n").alias("nb"), F.col("vec").alias("vb"), F.col("m2").alias("sb"))
    j = a.join(b, "slot", "full_outer")
    na, nb = F.col("na"), F.col("nb")
    n = na + nb
    vec = F.zip_with("va", "vb", lambda ma, mb: ma + (mb - ma) * nb / n)
    m2 = F.transform("sa", lambda s, i: s + F.col("sb")[i]
                     + (F.col("vb")[i] - F.col("va")[i]) * (F.col("vb")[i] - F.col("va")[i]) * na * nb / n)
    return j.select(
        "slot",
        F.when(na.isNull(), nb).when(nb.isNull(), na).otherwise(n).alias("n"),
        F.when(na.isNull(), F.col("vb")).when(nb.isNull(), F.col("va")).otherwise(vec).alias("vec"),
        F.when(na.isNull(), F.col("sb")).when(nb.isNull(), F.col("sa")).otherwise(m2).alias("m2"))


def merge_all(states: DataFrame, d: int) -> DataFrame:
    """Merge any number of class states (slot, n, vec, m2) in Spark.

    The pairwise merge is associative, so the merge of many states is
    n = sum n_b, mean = sum(n_b mean_b) / n and
    m2 = sum(m2_b + n_b (mean_b - mean)^2): two small aggregations by slot,
    however many states there are.
    """
    j = range(d)
    first = states.groupBy("slot").agg(
        F.sum("n").alias("tn"), *[F.sum(F.col("n") * F.col("vec")[i]).alias(f"sx{i}") for i in j])
    means = first.select("slot", "tn", *[(F.col(f"sx{i}") / F.col("tn")).alias(f"mu{i}") for i in j])
    second = states.join(means, "slot").groupBy("slot").agg(
        F.first("tn").alias("n"), *[F.first(f"mu{i}").alias(f"mu{i}") for i in j],
        *[F.sum(F.col("m2")[i] + F.col("n") * (F.col("vec")[i] - F.col(f"mu{i}"))
                * (F.col("vec")[i] - F.col(f"mu{i}"))).alias(f"s{i}") for i in j])
    return second.select("slot", F.col("n").cast("bigint").alias("n"),
                         F.array(*[F.col(f"mu{i}") for i in j]).alias("vec"),
                         F.array(*[F.col(f"s{i}") for i in j]).alias("m2"))


def update(old: DataFrame | None, rows: DataFrame, d: int, **cols) -> DataFrame:
    """State after learning `rows` on top of `old` (None for an empty model)."""
    batch = summarise(rows, d, **cols)
    return batch if old is None else merge(old, batch)


@dataclass
class NaiveBayesModel:
    """A collected class state; tideline.operators.scoring evaluates it over Arrow batches."""

    slots: list[int]
    counts: list[int]
    means: list[list[float]]
    m2: list[list[float]]
    var_smoothing: float = Hyper.var_smoothing
    eps_floor: float = Hyper.eps_floor

    @classmethod
    def from_state(cls, state: DataFrame, **kw) -> "NaiveBayesModel":
        """Collect a class state (one row per class, bounded by the class count)."""
        rows = sorted(state.select("slot", "n", "vec", "m2").collect(), key=lambda r: r["slot"])
        return cls([r["slot"] for r in rows], [r["n"] for r in rows],
                   [list(r["vec"]) for r in rows], [list(r["m2"]) for r in rows], **kw)

    @classmethod
    def from_arrays(cls, labels: np.ndarray, x: np.ndarray, **kw) -> "NaiveBayesModel":
        """The class state of rows that a task holds already."""
        slots, at, counts = np.unique(labels, return_inverse=True, return_counts=True)

        def sums(values: np.ndarray) -> np.ndarray:
            return np.stack([np.bincount(at, weights=v, minlength=len(slots)) for v in values.T], axis=1)

        means = sums(x) / counts[:, None]
        return cls(slots.tolist(), counts.tolist(), means.tolist(), sums((x - means[at]) ** 2).tolist(), **kw)

    def weighted(self, weights: list[float]) -> "NaiveBayesModel":
        """The model in which a row of class c counts as weights[c] rows."""
        own = [weights[s] for s in self.slots]
        return replace(self, counts=[n * w for n, w in zip(self.counts, own)],
                       m2=[[v * w for v in m2] for m2, w in zip(self.m2, own)])

    @property
    def total(self) -> int:
        return sum(self.counts)

    @property
    def dims(self) -> int:
        return len(self.means[0]) if self.means else 0

    def eps(self) -> float:
        """var_smoothing times the largest pooled population variance, floored."""
        n_all = self.total
        if n_all == 0:
            return self.eps_floor
        best = 0.0
        for j in range(self.dims):
            grand = sum(n * mu[j] for n, mu in zip(self.counts, self.means)) / n_all
            ss = sum(s[j] for s in self.m2 if s is not None) + sum(
                n * (mu[j] - grand) * (mu[j] - grand) for n, mu in zip(self.counts, self.means))
            best = max(best, ss / n_all)
        return max(self.var_smoothing * best, self.eps_floor)

    def variances(self) -> list[list[float] | None]:
        """Per-class variances; None for a class stored without its sums of squares."""
        eps = self.eps()
        return [None if m2 is None else [s / n + eps for s in m2] for n, m2 in zip(self.counts, self.m2)]

def state_with_priors(state: DataFrame, model: NaiveBayesModel) -> DataFrame:
    """The state with `prior = n / N` and the shared `eps` of the model."""
    return state.select("slot", "n", "vec", "m2",
                        (F.col("n") / F.lit(model.total)).alias("prior"),
                        F.lit(model.eps()).alias("eps"))
