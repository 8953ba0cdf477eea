"""Shared inputs of the incident jobs: tables, vocabularies, features and models.

Every job takes the folder that holds the tables, so the same code runs on any
copy of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline import presets
from tideline.operators.features import incident_features, scoring_features
from tideline.session import tune
from tideline.sources import model_store as ms
from tideline.sources.tables import read_table, vocabularies

DIMS = len(presets.FEATURE_NAMES)
CLASSES = len(presets.CATEGORY_NAMES)


def vocab(spark: SparkSession, folder: str) -> dict[str, list[str]]:
    """Vocabularies of the folder's vocab_entries table (and the session settings jobs rely on)."""
    tune(spark)
    return vocabularies(spark, folder)


def incidents(spark: SparkSession, folder: str) -> DataFrame:
    """The labelled incident table."""
    return read_table(spark, folder, "incidents")


def labelled(spark: SparkSession, folder: str, voc: dict | None = None, keep: list[str] = ()) -> DataFrame:
    """row_id, label, features, valid, h, held_out (and `keep` raw columns) of every incident."""
    voc = voc or vocab(spark, folder)
    return incident_features(incidents(spark, folder), voc, keep)


def training_rows(spark: SparkSession, folder: str, voc: dict | None = None) -> DataFrame:
    """Valid incidents that the split keeps for training."""
    df = labelled(spark, folder, voc)
    return df.where(F.col("valid") & ~F.col("held_out"))


def holdout_rows(spark: SparkSession, folder: str, voc: dict | None = None) -> DataFrame:
    """Valid incidents that the split holds out."""
    df = labelled(spark, folder, voc)
    return df.where(F.col("valid") & F.col("held_out"))


def open_features(spark: SparkSession, folder: str, voc: dict | None = None) -> DataFrame:
    """id, features, valid of every open incident."""
    voc = voc or vocab(spark, folder)
    return scoring_features(read_table(spark, folder, "open_incidents"), voc)


def model_table(spark: SparkSession, folder: str) -> DataFrame:
    """The stored model versions, in the standard layout."""
    tune(spark)
    return ms.conform(read_table(spark, folder, "model_store"))


def newest_models(spark: SparkSession, folder: str) -> ms.Models:
    """The four models of the newest committed version, collected for scoring."""
    return ms.load_newest(model_table(spark, folder))


def class_names(voc: dict) -> list[str]:
    """Category names in code order."""
    return voc["category"]
