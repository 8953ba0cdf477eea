"""Holdout evaluation of stored models on the labelled incidents.

Held-out rows are valid incidents that the seeded split holds out. All four
models score them in one projection, the predictions are stacked to
`(model, label, pred)` and counted once; every report below is derived from
that confusion table or from one more partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.functions.encoding import decode
from tideline.operators import metrics
from tideline.operators import naive_bayes as nbm
from tideline.operators.naive_bayes import NaiveBayesModel
from tideline.plans import common
from tideline.sources import model_store as ms

MODELS = ["nb", "sgd", "pac", "mbk"]


def holdout_predictions(spark: SparkSession, folder: str, keep: list[str] = (),
                        models: ms.Models | None = None, voc=None) -> DataFrame:
    """Held-out incidents with the four predicted codes of the newest committed version."""
    voc = voc or common.vocab(spark, folder)
    models = models or common.newest_models(spark, folder)
    df = common.labelled(spark, folder, voc, keep).where(F.col("valid") & F.col("held_out"))
    return models.score(df.select("row_id", "label", "features", *keep), MODELS, valid=None)


def confusion_table(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out rows per (model, label, pred) under the newest committed version."""
    return metrics.confusion(metrics.stack_predictions(holdout_predictions(spark, folder), MODELS))


def accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """rows, correct and accuracy of each stored model on the held-out incidents."""
    return metrics.accuracy_all_models(spark, confusion_table(spark, folder), MODELS)


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out rows per model and occurring (label, pred) pair."""
    return confusion_table(spark, folder).select("model", "label", "pred", F.col("rows").cast("bigint"))


def class_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per-class precision, recall, F1 and support, plus micro, macro and weighted rows."""
    return metrics.class_report(spark, confusion_table(spark, folder), common.CLASSES, MODELS)


def top_confusions(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most frequent wrong predictions of each classifier."""
    voc = common.vocab(spark, folder)
    top = metrics.top_confusions(confusion_table(spark, folder), ["nb", "sgd", "pac"], 10)
    return top.select("model", F.col("rank").cast("int"), decode("label", voc["category"]).alias("label_name"),
                      decode("pred", voc["category"]).alias("pred_name"), F.col("rows").cast("bigint"))


def accuracy_by_district(spark: SparkSession, folder: str) -> DataFrame:
    """Holdout accuracy of each model per district."""
    voc = common.vocab(spark, folder)
    p = holdout_predictions(spark, folder, voc=voc).withColumn("code", F.col("features")[1].cast("int"))
    conf = metrics.confusion(metrics.stack_predictions(p, MODELS, keep=["code"]), by=["code"])
    acc = metrics.accuracy(conf, MODELS, by=["code"])
    return acc.select("model", decode("code", voc["district"]).alias("district"), "rows", "correct", "accuracy")


def misclassified_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out incidents the stored naive Bayes model gets wrong, with raw district and address."""
    voc = common.vocab(spark, folder)
    p = holdout_predictions(spark, folder, keep=["district", "address"], voc=voc)
    names = voc["category"]
    return p.where(F.col("nb") != F.col("label")).select(
        "row_id", decode("label", names).alias("label_name"), decode("nb", names).alias("pred_name"),
        "district", "address")


def cluster_rows(spark: SparkSession, folder: str, voc=None) -> tuple[DataFrame, ms.Models]:
    """Every valid incident with its nearest centre of the newest committed mbk model."""
    voc = voc or common.vocab(spark, folder)
    models = common.newest_models(spark, folder)
    df = common.labelled(spark, folder, voc).where("valid").select("label", "features")
    return models.score(df, ["mbk"], valid=None).withColumnRenamed("mbk", "cluster"), models


def cluster_label_mapping(spark: SparkSession, folder: str) -> DataFrame:
    """The most frequent category of each stored cluster among labelled incidents."""
    voc = common.vocab(spark, folder)
    rows, _ = cluster_rows(spark, folder, voc)
    per = rows.groupBy("cluster", "label").agg(F.count(F.lit(1)).alias("c"))
    best = per.groupBy("cluster").agg(
        F.min(F.struct((-F.col("c")).alias("neg"), F.col("label").alias("label"))).alias("m"),
        F.sum("c").alias("rows"))
    return best.select(
        F.col("cluster").cast("int"), F.col("m.label").cast("int").alias("label"),
        decode("m.label", voc["category"]).alias("name"), F.col("rows").cast("bigint"),
        (-F.col("m.neg") / F.col("rows")).alias("share"))


def cluster_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Size, mean features and distinct categories of the incidents in each stored cluster."""
    rows, models = cluster_rows(spark, folder)
    d = common.DIMS
    agg = rows.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("label").alias("distinct_categories"),
        *[F.avg(F.col("features")[j]).alias(f"m{j}") for j in range(d)])
    centres = spark.createDataFrame(models.mbk.rows(), "cluster INT, n BIGINT, centre ARRAY<DOUBLE>")
    out = centres.join(agg, "cluster", "left")
    return out.select(
        "cluster", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.when(F.col("rows").isNotNull(), F.array(*[F.col(f"m{j}") for j in range(d)])).alias("mean_features"),
        "centre", F.coalesce("distinct_categories", F.lit(0)).cast("bigint").alias("distinct_categories"))


def mapped_cluster_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Each open incident's cluster, named by the cluster's majority category."""
    voc = common.vocab(spark, folder)
    mapping = {r["cluster"]: r["name"] for r in cluster_label_mapping(spark, folder).collect()}
    models = common.newest_models(spark, folder)
    feats = models.score(common.open_features(spark, folder, voc), ["mbk"])
    cluster = F.col("mbk")
    mapped = F.try_element_at(F.create_map(*[x for c, n in sorted(mapping.items())
                                             for x in (F.lit(c), F.lit(n))]), cluster) if mapping else F.lit(None)
    return feats.select("id", cluster.alias("cluster"),
                        F.when(cluster.isNotNull(), F.coalesce(mapped, decode(cluster, voc["category"])))
                        .alias("mbk_name"))


def nb_holdout_report(spark: SparkSession, folder: str) -> DataFrame:
    """Class report of naive Bayes trained on the training split, on the held-out split."""
    voc = common.vocab(spark, folder)
    df = common.labelled(spark, folder, voc).where("valid")
    model = NaiveBayesModel.from_state(nbm.summarise(df.where(~F.col("held_out")), common.DIMS))
    hold = ms.Models(model, None, None, None).score(df.where("held_out").select("label", "features"), ["nb"],
                                                      valid=None)
    hold = hold.select(F.lit("nb").alias("model"), F.col("label").cast("int"), F.col("nb").alias("pred"))
    return metrics.class_report(spark, metrics.confusion(hold), common.CLASSES, ["nb"])
