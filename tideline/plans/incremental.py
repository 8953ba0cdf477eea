"""Batch-by-batch training of the four models, shared by every training job.

`learn` takes the cached training rows of one batch and returns the new
state. Each learner touches the rows with one distributed pass (naive Bayes
and the k-means update are partial aggregations, the linear models one sorted
shuffle into the shard loop); only model-sized results come back to the
driver, where they become the start state of the next batch.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline import presets
from tideline.operators import kmeans, linear, metrics
from tideline.operators import naive_bayes as nbm
from tideline.operators.features import with_shard
from tideline.operators.kmeans import Centres
from tideline.operators.linear import LinearModel
from tideline.operators.naive_bayes import NaiveBayesModel
from tideline.sources.model_store import STATE_SCHEMA, Models

ALL_MODELS = ("nb", "sgd", "pac", "mbk")


def merge_nb(a: NaiveBayesModel | None, b: NaiveBayesModel) -> NaiveBayesModel:
    """Exact merge of two collected class states (the same rule as naive_bayes.merge)."""
    if a is None or not a.slots:
        return b
    old = {s: (n, mu, m2) for s, n, mu, m2 in zip(a.slots, a.counts, a.means, a.m2)}
    new = {s: (n, mu, m2) for s, n, mu, m2 in zip(b.slots, b.counts, b.means, b.m2)}
    slots, counts, means, m2s = [], [], [], []
    for s in sorted(set(old) | set(new)):
        if s not in new:
            n, mu, m2 = old[s]
        elif s not in old:
            n, mu, m2 = new[s]
        else:
            na, ma, sa = old[s]
            nb, mb, sb = new[s]
            n = na + nb
            mu = [x + (y - x) * nb / n for x, y in zip(ma, mb)]
            m2 = [p + q + (y - x) * (y - x) * na * nb / n for p, q, x, y in zip(sa, sb, ma, mb)]
        slots.append(s)
        counts.append(n)
        means.append(list(mu))
        m2s.append(list(m2))
    return NaiveBayesModel(slots, counts, means, m2s, a.var_smoothing, a.eps_floor)


@dataclass
class TrainingState:
    """The four models between batches."""

    dims: int
    classes: int
    nb: NaiveBayesModel | None = None
    sgd: LinearModel | None = None
    pac: LinearModel | None = None
    mbk: Centres = field(default_factory=Centres)

    @classmethod
    def empty(cls, dims: int, classes: int) -> "TrainingState":
        return cls(dims, classes, NaiveBayesModel([], [], [], []),
                   LinearModel.zeros(classes, dims), LinearModel.zeros(classes, dims), Centres())

    @classmethod
    def from_models(cls, models: Models, dims: int, classes: int) -> "TrainingState":
        return cls(dims, classes, models.nb, models.sgd, models.pac, models.mbk)

    def models(self, version: int | None = None) -> Models:
        return Models(self.nb, self.sgd, self.pac, self.mbk, version)

    def rows(self) -> list[tuple]:
        out = []
        if self.nb is not None:
            out += [("nb", s, int(n), [float(v) for v in mu], [float(v) for v in m2], None)
                    for s, n, mu, m2 in zip(self.nb.slots, self.nb.counts, self.nb.means, self.nb.m2)]
        for name, model in (("sgd", self.sgd), ("pac", self.pac)):
            if model is not None:
                out += [(m, slot, n, vec, None, bias) for m, slot, n, vec, bias in model.rows(name)]
        out += [("mbk", s, n, vec, None, None) for s, n, vec in self.mbk.rows()]
        return out

    def frame(self, spark: SparkSession) -> DataFrame:
        """The state in the model-store layout (model, slot, n, vec, m2, bias)."""
        return spark.createDataFrame(self.rows(), STATE_SCHEMA)


def learn(state: TrainingState, rows: DataFrame, key: str, models=ALL_MODELS,
          hyper: dict | None = None, seed_text: str = presets.Hyper.seed) -> TrainingState:
    """State after one batch of training rows (label, features, h, key); rows should be cached.

    The three learners only read the batch and their own previous state, so
    their Spark jobs are submitted concurrently from driver threads.
    """
    hyper = hyper or presets.Hyper.as_dict()
    d, k = state.dims, state.classes
    out = TrainingState(d, k, state.nb, state.sgd, state.pac, state.mbk)
    lin = tuple(m for m in ("sgd", "pac") if m in models)

    def fit_nb():
        batch = NaiveBayesModel.from_state(nbm.summarise(rows, d), var_smoothing=hyper["var_smoothing"],
                                           eps_floor=hyper["eps_floor"])
        out.nb = merge_nb(state.nb, batch)

    def fit_linear():
        start = {m: getattr(state, m) or LinearModel.zeros(k, d) for m in lin}
        fitted = linear.fit(with_shard(rows, hyper["shards"]), start, d, hyper["shards"], key, hyper, lin)
        for m in lin:
            setattr(out, m, fitted[m])

    def fit_kmeans():
        centres = state.mbk
        if len(centres) < hyper["clusters"]:
            centres, _ = kmeans.seed(rows, hyper["clusters"], key, seed_text, existing=centres)
        out.mbk = kmeans.update(centres, rows, d)

    tasks = ([fit_nb] if "nb" in models else []) + ([fit_linear] if lin else []) \
        + ([fit_kmeans] if "mbk" in models else [])
    if len(tasks) == 1:
        tasks[0]()
    elif tasks:
        with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
            for f in [pool.submit(t) for t in tasks]:
                f.result()
    return out


def batch_confusion(models: Models, holdout: DataFrame, names=ALL_MODELS) -> list[tuple]:
    """(model, label, pred, rows) of held-out rows, in one pass; at most classes x classes entries a model."""
    scored = models.score(holdout.select("label", "features"), names, valid=None)
    counts = metrics.confusion(metrics.stack_predictions(scored, list(names)))
    return [(r["model"], r["label"], r["pred"], r["rows"]) for r in counts.collect()]


def batch_accuracy(models: Models, holdout: DataFrame, names=ALL_MODELS) -> dict:
    """Share of held-out rows predicted correctly per model, in one pass."""
    scored = models.score(holdout.select("label", "features"), names, valid=None)
    aggs = [F.count(F.lit(1)).alias("rows")]
    aggs += [F.sum(F.when(F.col(m) == F.col("label"), 1).otherwise(0)).alias(m) for m in names]
    r = scored.agg(*aggs).first()
    n = r["rows"]
    return {"rows": n, "correct": {m: int(r[m] or 0) for m in names},
            "accuracy": {m: (r[m] / n if n else None) for m in names}}
