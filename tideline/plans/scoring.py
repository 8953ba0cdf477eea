"""Scoring jobs: predictions of stored models for open incidents.

A model version is at most a few hundred rows, so it is collected once and sent
with the tasks, which score all four models in a single pass over Arrow batches
of the open incidents: no join and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tideline.functions.encoding import decode
from tideline.operators.scoring import score
from tideline.plans import common
from tideline.session import run_dir
from tideline.sources import model_store as ms

MODELS = ["nb", "sgd", "pac", "mbk"]


def coded_predictions(models: ms.Models, feats: DataFrame, id_col: str = "id") -> DataFrame:
    """id and the four predicted codes (null when the features are invalid)."""
    return models.score(feats, MODELS).select(id_col, *MODELS)


def named_predictions(models: ms.Models, feats: DataFrame, names: list[str], id_col: str = "id",
                      keep: list[str] = ()) -> DataFrame:
    """id and the four predictions decoded as category names."""
    return models.score(feats, MODELS).select(*keep, id_col, *[decode(m, names).alias(m) for m in MODELS])


def nb_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Naive Bayes code of each open incident under the newest committed version."""
    models = common.newest_models(spark, folder)
    return models.score(common.open_features(spark, folder), ["nb"]).select("id", F.col("nb").alias("pred"))


def nb_class_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Naive Bayes probability of every category for each open incident, null when its features are invalid."""
    models = common.newest_models(spark, folder)
    return score(common.open_features(spark, folder), models, ["probs"], dims=common.DIMS,
                 classes=common.CLASSES).select("id", "probs")


def linear_predict(spark: SparkSession, folder: str) -> DataFrame:
    """SGD and passive-aggressive codes of each open incident."""
    models = common.newest_models(spark, folder)
    return models.score(common.open_features(spark, folder), ["sgd", "pac"]).select("id", "sgd", "pac")


def kmeans_assign(spark: SparkSession, folder: str) -> DataFrame:
    """Nearest stored centre and its squared distance for each open incident."""
    models = common.newest_models(spark, folder)
    return models.score(common.open_features(spark, folder), ["mbk", "dist2"]).select(
        "id", F.col("mbk").alias("cluster"), "dist2")


def multi_model_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """The four predicted codes of each open incident, side by side."""
    return coded_predictions(common.newest_models(spark, folder), common.open_features(spark, folder))


def _score_and_write(spark: SparkSession, folder: str, models: ms.Models, job: str) -> DataFrame:
    voc = common.vocab(spark, folder)
    out = named_predictions(models, common.open_features(spark, folder, voc), voc["category"])
    path = f"{run_dir(spark, job)}/predictions"
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def batch_score(spark: SparkSession, folder: str) -> DataFrame:
    """Write the decoded predictions of every open incident with the newest committed version."""
    return _score_and_write(spark, folder, common.newest_models(spark, folder), "batch-score")


def score_version(spark: SparkSession, folder: str, version: int) -> DataFrame:
    """As batch_score with a named version; fails unless it exists and is committed."""
    table = common.model_table(spark, folder)
    ms.require_committed(table, version)
    return _score_and_write(spark, folder, ms.load_models(table, version), f"score-v{version}")


def score_pinned_version(spark: SparkSession, folder: str) -> DataFrame:
    """Open incidents scored with version 3 instead of the newest."""
    return score_version(spark, folder, 3)


def model_load(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the newest committed version; fails when none is committed."""
    table = common.model_table(spark, folder)
    v = ms.newest_committed(table)
    if v is None:
        raise ms.NoCommittedVersion("no committed model version")
    return ms.version_rows(table, v)


def model_version_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Commit state and per-model slot counts of every stored version."""
    t = common.model_table(spark, folder)
    cnt = {m: F.count(F.when(F.col("model") == m, 1)).alias(f"{m}_slots") for m in MODELS}
    out = t.groupBy("version").agg(
        F.max("committed_at").alias("committed_at"), *cnt.values(),
        F.sum(F.when(F.col("model") == "nb", F.col("n")).otherwise(0)).alias("nb_rows"))
    complete = F.col("nb_slots") > 0
    for m in MODELS[1:]:
        complete = complete & (F.col(f"{m}_slots") > 0)
    return out.select(
        "version", F.col("committed_at").isNotNull().alias("committed"), "committed_at",
        *[F.col(f"{m}_slots").cast("bigint").alias(f"{m}_slots") for m in MODELS],
        F.coalesce("nb_rows", F.lit(0)).cast("bigint").alias("nb_rows"), complete.alias("complete"))


def prediction_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """How often each model predicts each name over all open incidents."""
    voc = common.vocab(spark, folder)
    models = common.newest_models(spark, folder)
    named = named_predictions(models, common.open_features(spark, folder, voc), voc["category"])
    pairs = F.array(*[F.struct(F.lit(m).alias("model"), F.col(m).alias("name")) for m in MODELS])
    counts = named.select(F.inline(pairs)).groupBy("model", "name").agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy("model"))
    return counts.select("model", "name", F.col("rows").cast("bigint"),
                         (F.col("rows") / total).alias("share"))


def prediction_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """How often each pair of classifiers agrees on valid open incidents."""
    models = common.newest_models(spark, folder)
    feats = common.open_features(spark, folder).where("valid")
    coded = coded_predictions(models, feats)
    pairs = [("nb", "sgd"), ("nb", "pac"), ("sgd", "pac")]
    aggs = [F.count(F.lit(1)).alias("rows")] + [
        F.sum(F.when(F.col(a) == F.col(b), 1).otherwise(0)).alias(f"{a}_{b}") for a, b in pairs]
    one = coded.agg(*aggs)
    stacked = F.array(*[F.struct(F.lit(a).alias("model_a"), F.lit(b).alias("model_b"),
                                 F.col("rows").alias("rows"), F.coalesce(F.col(f"{a}_{b}"), F.lit(0)).alias("agree"))
                        for a, b in pairs])
    return one.select(F.inline(stacked)).select(
        "model_a", "model_b", F.col("rows").cast("bigint"), F.col("agree").cast("bigint"),
        F.try_divide(F.col("agree").cast("double"), F.col("rows")).alias("share"))
