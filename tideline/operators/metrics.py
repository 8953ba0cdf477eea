"""Holdout metrics derived from one confusion table.

Predictions of every model are counted once by `(model, label, pred)` with a
partial aggregation; accuracy, the class report and the top confusions are all
computed from that small table, so the held-out rows are scanned once however
many metrics are reported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

REPORT_SCHEMA = "model STRING, label STRING, precision DOUBLE, recall DOUBLE, f1 DOUBLE, support BIGINT"


def stack_predictions(df: DataFrame, models: list[str], label: str = "label", keep: list[str] = ()) -> DataFrame:
    """Long form (model, label, pred) of a wide table with one prediction column per model."""
    pairs = F.array(*[F.struct(F.lit(m).alias("model"), F.col(m).cast("int").alias("pred")) for m in models])
    return df.select(*keep, F.col(label).cast("int").alias("label"), F.inline(pairs))


def confusion(long: DataFrame, by: list[str] = ()) -> DataFrame:
    """rows per (by..., model, label, pred) pair that occurs."""
    return long.groupBy(*by, "model", "label", "pred").agg(F.count(F.lit(1)).alias("rows"))


def accuracy(conf: DataFrame, models: list[str], by: list[str] = ()) -> DataFrame:
    """rows, correct and accuracy per model (and grouping columns)."""
    out = conf.groupBy(*by, "model").agg(
        F.sum("rows").alias("rows"),
        F.sum(F.when(F.col("label") == F.col("pred"), F.col("rows")).otherwise(0)).alias("correct"))
    out = out.select(*by, "model", F.col("rows").cast("bigint").alias("rows"),
                     F.col("correct").cast("bigint").alias("correct"),
                     F.try_divide(F.col("correct").cast("double"), F.col("rows")).alias("accuracy"))
    return out


def accuracy_all_models(spark: SparkSession, conf: DataFrame, models: list[str]) -> DataFrame:
    """accuracy, with a row (0 rows, null accuracy) for models without held-out rows."""
    names = spark.createDataFrame([(m,) for m in models], "model STRING")
    acc = accuracy(conf, models)
    return names.join(acc, "model", "left").select(
        "model", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("correct", F.lit(0)).cast("bigint").alias("correct"), "accuracy")


def class_report(spark: SparkSession, conf: DataFrame, classes: int, models: list[str],
                 by: list[str] = ()) -> DataFrame:
    """Precision, recall, F1 and support per declared class, then micro, macro and weighted rows.

    The class domain is every code 0..classes-1 for every model (and group)
    that has held-out rows, so absent classes report zeros.
    """
    # Every confusion row counts once for its label and once for its prediction, so one pass gives all figures.
    none, rows = F.lit(0).cast("bigint"), F.col("rows").cast("bigint")
    hit = F.when(F.col("label") == F.col("pred"), rows).otherwise(none)
    sides = conf.select(*by, "model", F.inline(F.array(
        F.struct(F.col("label").cast("int").alias("c"), rows.alias("support"), none.alias("predicted"),
                 hit.alias("tp")),
        F.struct(F.col("pred").cast("int").alias("c"), none.alias("support"), rows.alias("predicted"),
                 none.alias("tp")))))
    counts = sides.groupBy(*by, "model", "c").agg(*[F.sum(x).alias(x) for x in ("support", "predicted", "tp")])
    groups = counts.groupBy(*by, "model").agg(
        F.sum("support").alias("total"), F.sum("tp").alias("hits"),
        F.map_from_entries(F.collect_list(F.when(F.col("c").isNotNull(), F.struct(
            "c", F.struct("support", "predicted", "tp"))))).alias("counts"))

    def figures(c):
        got = F.try_element_at("counts", c)
        support, predicted, tp = (F.coalesce(got[x], none) for x in ("support", "predicted", "tp"))
        ratios = ((tp, predicted), (tp, support), (2 * tp, predicted + support))
        return F.struct(c.cast("string").alias("label"), *[
            F.coalesce(F.try_divide(x.cast("double"), y), F.lit(0.0)).alias(name)
            for name, (x, y) in zip(("precision", "recall", "f1"), ratios)], support.alias("support"))

    per = groups.withColumn("classes", F.transform(F.sequence(F.lit(0), F.lit(classes - 1)), figures))

    def average(label, value):
        return F.struct(F.lit(label).alias("label"), *[value(x).alias(x) for x in ("precision", "recall", "f1")],
                        F.col("total").alias("support"))

    def total(name, weight):
        return F.aggregate("classes", F.lit(0.0), lambda sofar, c: sofar + c[name] * weight(c))

    averages = F.array(
        average("micro", lambda _: F.try_divide(F.col("hits").cast("double"), "total")),
        average("macro", lambda x: total(x, lambda c: F.lit(1.0)) / classes),
        average("weighted", lambda x: F.try_divide(total(x, lambda c: c["support"]), "total")))
    return per.select(*by, "model", F.inline(F.concat("classes", averages)))


def top_confusions(conf: DataFrame, models: list[str], top: int = 10) -> DataFrame:
    """The `top` most frequent wrong (label, pred) pairs per model, ties to lower codes."""
    wrong = conf.where(F.col("model").isin(models) & (F.col("label") != F.col("pred")))
    w = Window.partitionBy("model").orderBy(F.desc("rows"), F.asc("label"), F.asc("pred"))
    return wrong.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
