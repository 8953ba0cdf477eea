"""Repair of labelled incidents that training would drop, or that would distort it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.functions.encoding import encode
from tideline.functions.timestamps import parse_occurred
from tideline.functions.vectors import double_array
from tideline.operators.features import with_features, with_split
from tideline.plans import common
from tideline.plans.areas import located
from tideline.plans.incremental import TrainingState, batch_accuracy, learn
from tideline.session import run_dir

CALENDAR = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
CLASSIFIERS = ("nb", "sgd", "pac")

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def code_in_any_case(value: str | Column, names: list[str]) -> Column:
    """Code of a name, whatever its outer spaces and its case of A to Z; names that differ in case alone match exactly."""
    value = F.trim(value)
    lowered = [n.translate(str.maketrans(UPPER, LOWER)) for n in names]
    if len(set(lowered)) < len(names):
        return encode(value, names)
    return encode(F.translate(value, UPPER, LOWER), lowered)


def read_occurred(text: str) -> Column:
    """The time of an incident, also as yyyy/MM/dd HH:mm or MM/dd/yyyy HH:mm."""
    text = F.trim(text)
    text = F.regexp_replace(text, r"^([0-9]{4})/([0-9]{2})/([0-9]{2}) ([0-9]{2}:[0-9]{2})$", "$1-$2-$3 $4")
    text = F.regexp_replace(text, r"^([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}:[0-9]{2})$", "$3-$1-$2 $4")
    return parse_occurred(text)


def distinct_incidents(incidents: DataFrame) -> DataFrame:
    """One row, that with the smallest row_id, of incidents that are equal in every other column."""
    others = [c for c in incidents.columns if c != "row_id"]
    return incidents.groupBy(*others).agg(F.min("row_id").alias("row_id"))


def with_places(rows: DataFrame) -> DataFrame:
    """Rows whose point isn't on the map get the mean point of their address, else of their district, else null.

    Only such rows are joined. A mean is one row for each address, so a common
    address makes one side of the join uneven at most, which Spark splits.
    """
    good = rows.where(located())
    means = [F.avg("x").alias("mean_x"), F.avg("y").alias("mean_y")]
    by_address = good.groupBy("address").agg(*means)
    by_district = good.groupBy("district_code").agg(*[m.alias(n) for m, n in zip(means, ("far_x", "far_y"))])
    # There are no more district means than names in the vocabulary, so they are always small.
    placed = (rows.where(~located()).join(by_address, "address", "left")
              .join(F.broadcast(by_district), "district_code", "left")
              .withColumn("x", F.coalesce("mean_x", "far_x")).withColumn("y", F.coalesce("mean_y", "far_y")))
    return good.unionByName(placed.select(*good.columns))


def repair(incidents: DataFrame, voc: dict[str, list[str]], path: str) -> DataFrame:
    """Every incident once, with what could be repaired: row_id, address, occurred, label, features, repaired, complete.

    Names are read in any case, times in two more formats, a missing weekday is
    taken from the date, and points off the map are replaced. `repaired` tells
    whether label or features differ from those of the incident as it came.
    `complete` is false if the label or a feature is still missing. `path` is a
    new folder for the rows before their points are replaced.
    """
    as_read = with_features(distinct_incidents(incidents), voc).withColumn("occurred", read_occurred("occurred_at"))
    date_weekday = F.get(F.array(*map(F.lit, CALENDAR)), F.weekday("occurred"))
    as_read.select(
        "row_id", "address", "x", "y", "occurred", F.col("label").alias("old_label"), F.col("features").alias("old"),
        code_in_any_case("category", voc["category"]).alias("label"),
        code_in_any_case("district", voc["district"]).alias("district_code"),
        F.coalesce(code_in_any_case("weekday", voc["weekday"]), encode(date_weekday, voc["weekday"])).alias("weekday_code"),
    ).write.parquet(path)
    rows = with_places(incidents.sparkSession.read.parquet(path))
    features = double_array(["weekday_code", "district_code", "x", "y",
                             F.hour("occurred"), F.month("occurred"), F.year("occurred")])
    out = rows.withColumn("features", features)
    same = F.col("label").eqNullSafe(F.col("old_label")) & F.col("features").eqNullSafe(F.col("old"))
    complete = F.col("label").isNotNull() & F.forall("features", lambda v: v.isNotNull())
    return out.select("row_id", "address", "occurred", "label", "features", (~same).alias("repaired"),
                      complete.alias("complete"))


def repaired_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """row_id, address, occurred, label, features and repaired, written as a table; those beyond repair get their own."""
    root = run_dir(spark, "incident-repair")
    rows = repair(common.incidents(spark, folder), common.vocab(spark, folder), f"{root}/read")
    rows.where(~F.col("complete")).drop("complete").write.parquet(f"{root}/set-aside")
    rows.where("complete").drop("complete").write.parquet(f"{root}/repaired")
    return spark.read.parquet(f"{root}/repaired")


def incident_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Every incident that can train a model after repair."""
    return repaired_incidents(spark, folder).drop("address")


def repaired_training_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy on repaired held-out incidents of classifiers trained on raw and on repaired incidents."""
    voc = common.vocab(spark, folder)
    repaired = with_split(repaired_incidents(spark, folder), "row_id")
    hold = repaired.where("held_out").select("label", "features").persist()
    trainings = {"raw": common.training_rows(spark, folder, voc), "repaired": repaired.where(~F.col("held_out"))}
    out = []
    for name, rows in trainings.items():
        rows = rows.select("row_id", "label", "features", "h").persist()
        state = learn(TrainingState.empty(common.DIMS, common.CLASSES), rows, "row_id", CLASSIFIERS)
        got, count = batch_accuracy(state.models(), hold, CLASSIFIERS), rows.count()
        out += [(name, m, count, got["rows"], got["accuracy"][m]) for m in CLASSIFIERS]
        rows.unpersist()
    hold.unpersist()
    return spark.createDataFrame(out, "training STRING, model STRING, train_rows BIGINT, holdout_rows BIGINT, "
                                      "accuracy DOUBLE")
