"""Jobs that compare ways to train the incident classifiers: smoothing, feature scaling, class balance and years ahead."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.functions.vectors import double_array
from tideline.operators import naive_bayes as nbm
from tideline.operators.naive_bayes import NaiveBayesModel
from tideline.operators.scoring import score
from tideline.plans import batches as bt
from tideline.plans import common
from tideline.plans.incremental import TrainingState, batch_accuracy, batch_confusion, learn
from tideline.presets import Hyper
from tideline.session import run_dir
from tideline.sources import model_store as ms

CLASSIFIERS = ("nb", "sgd", "pac")
YEAR = common.DIMS - 1


def nb_variance_smoothing(spark: SparkSession, folder: str,
                          values=(1e-9, 1e-6, 1e-4, 0.01, 1.0)) -> DataFrame:
    """Holdout accuracy of naive Bayes for several values of variance smoothing.

    Smoothing only enters at prediction, so one fitted state serves all values,
    and one pass over the held-out rows scores each of them under every value.
    """
    rows = common.labelled(spark, folder).where("valid")
    fitted = NaiveBayesModel.from_state(nbm.summarise(rows.where(~F.col("held_out")), common.DIMS))
    models = {i: ms.Models(replace(fitted, var_smoothing=v), None, None, None) for i, v in enumerate(values)}
    choices = F.explode(F.array(*[F.lit(i) for i in models])).alias("choice")
    hold = rows.where("held_out").select("label", "features", choices)
    scored = score(hold, models, ["nb"], valid=None, key="choice", dims=common.DIMS)
    counts = {r["choice"]: r for r in scored.groupBy("choice").agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col("nb") == F.col("label"), 1)).alias("correct")).collect()}
    out = []
    for i, v in enumerate(values):
        n, correct = (counts[i]["rows"], counts[i]["correct"]) if i in counts else (0, 0)
        out.append((float(v), n, correct, correct / n if n else None))
    return spark.createDataFrame(out, "var_smoothing DOUBLE, holdout_rows BIGINT, correct BIGINT, accuracy DOUBLE")


def standardised(rows: DataFrame, train: DataFrame, dims: int) -> DataFrame:
    """`rows` with each feature less its mean in `train`, divided by its population standard deviation there.

    A feature that is constant in `train` becomes 0.
    """
    x = [F.col("features")[j] for j in range(dims)]
    s = train.agg(*[f(x[j]).alias(f"{name}{j}") for j in range(dims) for name, f in (
        ("mean", F.avg), ("sd", F.stddev_pop), ("least", F.min), ("most", F.max))]).first()
    scaled = [F.lit(0.0) if s[f"least{j}"] == s[f"most{j}"] else (x[j] - s[f"mean{j}"]) / s[f"sd{j}"]
              for j in range(dims)]
    return rows.withColumn("features", double_array(scaled))


def feature_scaling_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Holdout accuracy of the three classifiers with raw and with standardised features."""
    rows = common.labelled(spark, folder).where("valid").persist()
    out = []
    try:
        for scaling in ("none", "standard"):
            used = rows if scaling == "none" else standardised(rows, rows.where(~F.col("held_out")), common.DIMS)
            train = used.where(~F.col("held_out")).select("row_id", "label", "features", "h").persist()
            try:
                state = learn(TrainingState.empty(common.DIMS, common.CLASSES), train, "row_id", CLASSIFIERS)
            finally:
                train.unpersist()
            acc = batch_accuracy(state.models(), used.where("held_out"), CLASSIFIERS)
            out.append((scaling, acc["rows"], *[acc["accuracy"][m] for m in CLASSIFIERS]))
    finally:
        rows.unpersist()
    return spark.createDataFrame(out, "scaling STRING, holdout_rows BIGINT, nb DOUBLE, sgd DOUBLE, pac DOUBLE")


def balanced_weights(counts: dict[int, int], classes: int) -> list[float]:
    """A weight for each class, so that all classes with rows weigh the same and all rows together as much as before."""
    total, present = sum(counts.values()), len(counts)
    return [total / (present * counts[c]) if c in counts else 0.0 for c in range(classes)]


def averaged_figures(confusion: list[tuple], classes: int) -> tuple[float | None, float | None, float | None]:
    """Accuracy, mean recall of the classes that occur, and mean F1 of all classes, from (label, pred, rows)."""
    support, predicted, hits = ([0] * classes for _ in range(3))
    for label, pred, n in confusion:
        support[label] += n
        if pred is not None:
            predicted[pred] += n
            hits[label] += n * (label == pred)
    if not sum(support):
        return None, None, None
    recalls = [h / s for h, s in zip(hits, support) if s]
    f1 = [2 * h / (p + s) if p + s else 0.0 for h, p, s in zip(hits, predicted, support)]
    return sum(hits) / sum(support), sum(recalls) / len(recalls), sum(f1) / classes


def class_balance_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Holdout figures of the three classifiers with every incident weighing the same, and with every category.

    A few categories hold most incidents. Balanced weights trade accuracy for
    finding the rare ones, which mean recall and macro F1 show. Features are standardised.
    """
    rows = common.labelled(spark, folder).where("valid").persist()
    used = standardised(rows, rows.where(~F.col("held_out")), common.DIMS)
    train = used.where(~F.col("held_out")).select("row_id", "label", "features", "h").persist()
    out = []
    try:
        # At most one count for each category.
        counts = {r["label"]: r["count"] for r in train.groupBy("label").count().collect()}
        for weighting, weights in (("none", None), ("balanced", balanced_weights(counts, common.CLASSES))):
            state = learn(TrainingState.empty(common.DIMS, common.CLASSES), train, "row_id", CLASSIFIERS,
                          Hyper.as_dict() | {"class_weights": weights})
            if weights:
                state.nb = state.nb.weighted(weights)
            confusion = batch_confusion(state.models(), used.where("held_out"), CLASSIFIERS)
            out += [(weighting, m, *averaged_figures([c[1:] for c in confusion if c[0] == m], common.CLASSES))
                    for m in CLASSIFIERS]
    finally:
        train.unpersist()
        rows.unpersist()
    return spark.createDataFrame(out, "weighting STRING, model STRING, accuracy DOUBLE, mean_recall DOUBLE, "
                                      "macro_f1 DOUBLE")


def yearly_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each year's incidents that classifiers trained on all earlier years predict correctly.

    `baseline` is the share that the most frequent earlier category would get.
    Rows are written once by year, so each step reads its own year only.
    """
    rows = common.labelled(spark, folder).where("valid")
    staged = bt.stage_batches(rows.select(F.col("features")[YEAR].cast("int").alias("batch_id"), "row_id", "label",
                                          "features", "h"), f"{run_dir(spark, 'yearly-backtest')}/rows")
    labels: dict[int, dict[int, int]] = {}
    for r in staged.groupBy("batch_id", "label").count().collect():
        labels.setdefault(r["batch_id"], {})[r["label"]] = r["count"]
    state, seen, out = TrainingState.empty(common.DIMS, common.CLASSES), dict.fromkeys(range(common.CLASSES), 0), []
    years = sorted(labels)
    for year in years:
        part = staged.where(F.col("batch_id") == year).select("row_id", "label", "features", "h").persist()
        try:
            if year != years[0]:
                test_rows = sum(labels[year].values())
                top = max(seen, key=lambda c: (seen[c], -c))
                acc = batch_accuracy(state.models(), part, CLASSIFIERS)["accuracy"]
                out.append((year, sum(seen.values()), test_rows, labels[year].get(top, 0) / test_rows,
                            *[acc[m] for m in CLASSIFIERS]))
            if year != years[-1]:
                state = learn(state, part, "row_id", CLASSIFIERS)
        finally:
            part.unpersist()
        for label, n in labels[year].items():
            seen[label] += n
    return spark.createDataFrame(out, "year INT, train_rows BIGINT, test_rows BIGINT, baseline DOUBLE, "
                                      "nb DOUBLE, sgd DOUBLE, pac DOUBLE")
