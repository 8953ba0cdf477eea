"""Preprocessing jobs over the labelled incident table.

Encoders, timestamp parsing, feature assembly and the split are all
projections: one scan, no shuffle and no Python on the executors. The two
reports on raw values are one partial aggregation each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tideline.functions.encoding import decode, encode, with_code
from tideline.functions.hashing import is_held_out, row_hash
from tideline.functions.timestamps import parse_occurred
from tideline.plans import common


def encode_label(spark: SparkSession, folder: str) -> DataFrame:
    """row_id and the fixed code 0..38 of each incident's category (null when unmatched)."""
    voc = common.vocab(spark, folder)
    return with_code(common.incidents(spark, folder), "category", voc["category"], "label").select("row_id", "label")


def encode_category_feature(spark: SparkSession, folder: str) -> DataFrame:
    """row_id and the district code 0..9 (null when unmatched)."""
    voc = common.vocab(spark, folder)
    return with_code(common.incidents(spark, folder), "district", voc["district"], "district_code").select("row_id", "district_code")


def encode_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """row_id and the weekday code 0..6 of the filed weekday name."""
    voc = common.vocab(spark, folder)
    return with_code(common.incidents(spark, folder), "weekday", voc["weekday"], "weekday_code").select("row_id", "weekday_code")


def encode_keep_unknown(spark: SparkSession, folder: str) -> DataFrame:
    """Codes as text, with unmatched values passed through unchanged."""
    voc = common.vocab(spark, folder)
    return common.incidents(spark, folder).select(
        "row_id",
        encode("category", voc["category"], "keep").alias("category"),
        encode("district", voc["district"], "keep").alias("district"),
        encode("weekday", voc["weekday"], "keep").alias("weekday"))


def encode_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Codes under the 'error' policy: the job fails on the first unmatched value."""
    voc = common.vocab(spark, folder)
    return common.incidents(spark, folder).select(
        "row_id",
        encode("category", voc["category"], "error").alias("label"),
        encode("district", voc["district"], "error").alias("district_code"),
        encode("weekday", voc["weekday"], "error").alias("weekday_code"))


def decode_label(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored slot decoded as a category name, out-of-range codes as decimal text."""
    voc = common.vocab(spark, folder)
    t = common.model_table(spark, folder)
    return t.select("version", "model", "slot", decode("slot", voc["category"]).alias("name"))


def parse_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """row_id and the TIMESTAMP_NTZ of the occurrence text, null when not accepted."""
    return common.incidents(spark, folder).select("row_id", parse_occurred("occurred_at").alias("occurred"))


def date_parts(spark: SparkSession, folder: str) -> DataFrame:
    """row_id, hour, month and year of the parsed occurrence time."""
    ts = parse_occurred("occurred_at")
    return common.incidents(spark, folder).select(
        "row_id", F.hour(ts).alias("hour"), F.month(ts).alias("month"), F.year(ts).alias("year"))


def feature_vector(spark: SparkSession, folder: str) -> DataFrame:
    """row_id, label, the seven ordered features and whether the row can train."""
    return common.labelled(spark, folder).select("row_id", "label", "features", "valid")


def scoring_features(spark: SparkSession, folder: str) -> DataFrame:
    """id, the seven ordered features and validity of each open incident."""
    return common.open_features(spark, folder)


def holdout_split(spark: SparkSession, folder: str) -> DataFrame:
    """row_id, seeded hash h and the held_out flag (about 20% true)."""
    h = row_hash("row_id")
    return common.incidents(spark, folder).select("row_id", h.alias("h"), is_held_out(h).alias("held_out"))


def batch_preview(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 preprocessed rows with the smallest row_id, for a person to read.

    `orderBy(...).limit(20)` plans as a top-k: every partition keeps 20 rows
    and only those are merged.
    """
    return feature_vector(spark, folder).select("row_id", "label", "features").orderBy("row_id").limit(20)


def category_counts(spark: SparkSession, folder: str) -> DataFrame:
    """rows, valid rows and share per declared category, absent ones included."""
    voc = common.vocab(spark, folder)
    df = common.labelled(spark, folder, voc)
    counts = df.where(F.col("label").isNotNull()).groupBy("label").agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col("valid"), 1)).alias("valid_rows"))
    names = voc["category"]
    domain = spark.range(len(names)).select(F.col("id").cast("int").alias("label"))
    out = domain.join(counts, "label", "left").fillna(0, ["rows", "valid_rows"])
    total = F.sum("rows").over(Window.partitionBy())
    return out.select(
        "label", decode("label", names).alias("name"), F.col("rows").cast("bigint").alias("rows"),
        F.col("valid_rows").cast("bigint").alias("valid_rows"),
        F.try_divide(F.col("rows").cast("double"), total).alias("share"))


def unknown_value_report(spark: SparkSession, folder: str) -> DataFrame:
    """Raw values per field that encoding or parsing will turn into null, with counts."""
    voc = common.vocab(spark, folder)
    inc = common.incidents(spark, folder)
    checks = F.array(
        F.struct(F.lit("category").alias("field"), F.col("category").alias("value"),
                 encode("category", voc["category"]).isNull().alias("bad")),
        F.struct(F.lit("weekday").alias("field"), F.col("weekday").alias("value"),
                 encode("weekday", voc["weekday"]).isNull().alias("bad")),
        F.struct(F.lit("district").alias("field"), F.col("district").alias("value"),
                 encode("district", voc["district"]).isNull().alias("bad")),
        F.struct(F.lit("occurred_at").alias("field"), F.col("occurred_at").alias("value"),
                 parse_occurred("occurred_at").isNull().alias("bad")))
    long = inc.select(F.inline(checks)).where("bad")
    return long.groupBy("field", "value").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))


