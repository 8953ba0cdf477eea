"""Versioned model store.

All four learners share one row layout, one row per model slot:
`model, slot, n, vec, m2, bias`. A store folder holds

    versions/version=N/   the rows of version N (Parquet)
    commits/              the commit log (`sources/commit_log.py`)

A version becomes visible only when the log has a row for it: its commit time and
its feature order, vocabularies and hyperparameters as JSON. That row is a single
file written after the data job has finished, so a reader sees either no version N
or all of it. One job at a time may commit to a store. A store can sit on top of a read-only base
table of older versions that carries its own `committed_at` column. Versions
are never modified once committed.
"""

from __future__ import annotations

import json

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tideline import presets
from tideline.operators.kmeans import Centres
from tideline.operators.linear import LinearModel
from tideline.operators.naive_bayes import NaiveBayesModel
from tideline.sources.commit_log import CommitLog
from tideline.sources.tables import write_parts

ROW_COLUMNS = ["version", "model", "slot", "n", "vec", "m2", "bias"]
TABLE_SCHEMA = ("version BIGINT, model STRING, slot INT, n BIGINT, vec ARRAY<DOUBLE>, "
                "m2 ARRAY<DOUBLE>, bias DOUBLE, committed_at TIMESTAMP_NTZ")
STATE_SCHEMA = "model STRING, slot INT, n BIGINT, vec ARRAY<DOUBLE>, m2 ARRAY<DOUBLE>, bias DOUBLE"

# A model version with more rows than this is not collected for scoring.
MODEL_ROW_LIMIT = 100_000


class NoCommittedVersion(RuntimeError):
    """Raised when scoring finds no committed model version."""


def conform(df: DataFrame) -> DataFrame:
    """A model table in the standard column order and types."""
    return df.select(
        F.col("version").cast("bigint"), F.col("model").cast("string"), F.col("slot").cast("int"),
        F.col("n").cast("bigint"), F.col("vec").cast("array<double>"), F.col("m2").cast("array<double>"),
        F.col("bias").cast("double"), F.col("committed_at").cast("timestamp_ntz"))


def newest_committed(table: DataFrame, below: int | None = None) -> int | None:
    """Highest version with a non-null committed_at (optionally below a bound)."""
    t = table.where(F.col("committed_at").isNotNull())
    if below is not None:
        t = t.where(F.col("version") < below)
    return t.agg(F.max("version")).first()[0]


def version_rows(table: DataFrame, version: int) -> DataFrame:
    """Rows of one version, without committed_at, one per (model, slot)."""
    return (table.where(F.col("version") == version).select(*ROW_COLUMNS)
            .dropDuplicates(["model", "slot"]))


def require_committed(table: DataFrame, version: int) -> None:
    """Fail clearly unless `version` exists and is committed."""
    got = table.where(F.col("version") == version).agg(
        F.count(F.lit(1)).alias("rows"), F.max("committed_at").alias("at")).first()
    if not got["rows"]:
        raise NoCommittedVersion(f"model version {version} does not exist")
    if got["at"] is None:
        raise NoCommittedVersion(f"model version {version} is not committed")


class ModelStore:
    """A folder of model versions, optionally on top of a read-only base table."""

    def __init__(self, spark: SparkSession, root: str | None = None, base: DataFrame | None = None):
        self.spark = spark
        self.root = root.rstrip("/") if root else None
        self.base = conform(base) if base is not None else None
        self.log = CommitLog(spark, f"{self.root}/commits") if root else None
        self._base_top: tuple[int | None, int | None] | None = None

    def _base_versions(self) -> tuple[int | None, int | None]:
        """Newest committed and highest version of the base table, which never changes."""
        if self._base_top is None:
            self._base_top = (None, None) if self.base is None else \
                (newest_committed(self.base), self.base.agg(F.max("version")).first()[0])
        return self._base_top

    def _commits(self) -> DataFrame | None:
        return None if self.log is None else self.log.rows()

    def _data(self) -> DataFrame | None:
        if self.root is None:
            return None
        try:
            return self.spark.read.parquet(f"{self.root}/versions")
        except AnalysisException as exc:
            if exc.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                raise
            return None

    def table(self) -> DataFrame:
        """Every stored row with its version and commit time (null when uncommitted)."""
        parts = [] if self.base is None else [self.base]
        data, commits = self._data(), self._commits()
        if data is not None:
            if commits is not None:
                c = commits.groupBy("version").agg(F.max("committed_at").alias("committed_at"))
                data = data.withColumn("version", F.col("version").cast("bigint")).join(c, "version", "left")
            else:
                data = data.withColumn("committed_at", F.lit(None).cast("timestamp_ntz"))
            parts.append(conform(data))
        if not parts:
            return self.spark.createDataFrame([], TABLE_SCHEMA)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def newest_committed(self, below: int | None = None) -> int | None:
        """Highest committed version, optionally below a bound."""
        known = [self._base_versions()[0] if below is None or self.base is None else newest_committed(self.base, below)]
        commits = self._commits()
        if commits is not None:
            known.append(newest_committed(commits, below))
        return max((v for v in known if v is not None), default=None)

    def newest_before(self, epoch: int) -> int | None:
        """Newest version that was committed before the micro-batch `epoch`, also when that is replayed."""
        known = [self._base_versions()[0]]
        commits = self._commits()
        if commits is not None:
            before = F.col("epoch").isNull() | (F.col("epoch") < epoch)
            known.append(newest_committed(commits.where(before)))
        return max((v for v in known if v is not None), default=None)

    def next_to_commit(self) -> int:
        """One above every committed version and all of the base table; an unfinished version here is written again."""
        known = [0, self._base_versions()[1]]
        commits = self._commits()
        if commits is not None:
            known.append(newest_committed(commits))
        return max(v for v in known if v is not None) + 1

    def next_version(self) -> int:
        """One above the highest stored version, committed or not."""
        top = self.table().agg(F.max("version")).first()[0]
        return 1 if top is None else int(top) + 1

    def rows(self, version: int) -> DataFrame:
        """Rows of one version, read from its own folder if it was written here."""
        path = f"{self.root}/versions/version={version}"
        if self.log is not None and self.log.exists(path):
            own = self.spark.read.schema(STATE_SCHEMA).parquet(path).withColumn("version", F.lit(version).cast("bigint"))
            return version_rows(own, version)
        return version_rows(self.base if self.base is not None else self.table(), version)

    def committed_batches(self, epoch: int) -> set[int]:
        """Batches that the micro-batch `epoch` has committed, read from the commit log alone."""
        commits = self._commits()
        if commits is None:
            return set()
        return {r["batch_id"] for r in commits.where(F.col("epoch") == epoch).select("batch_id").distinct().collect()}

    def save(self, state: DataFrame, version: int, meta: dict | None = None) -> None:
        """Write `state` (model, slot, n, vec, m2, bias) as `version`, then commit it."""
        self.write_rows(state, version)
        self.commit(version, meta)

    def write_rows(self, state: DataFrame, version: int) -> None:
        """Write the rows of an uncommitted version (invisible to readers until committed)."""
        if self.root is None:
            raise ValueError("this store has no folder to write to")
        rows = state.select(F.col("model").cast("string"), F.col("slot").cast("int"),
                            F.col("n").cast("bigint"), F.col("vec").cast("array<double>"),
                            F.col("m2").cast("array<double>"), F.col("bias").cast("double"))
        rows.coalesce(1).write.mode("overwrite").parquet(f"{self.root}/versions/version={version}")

    def commit(self, version: int, meta: dict | None = None) -> None:
        """Make a written version visible: one small file with its commit time and metadata."""
        if self.root is None:
            raise ValueError("this store has no folder to write to")
        meta = meta if meta is not None else default_meta()
        self.log.add(version, json.dumps(meta, sort_keys=True), meta.get("epoch"), meta.get("batch_id"))

    def write_many(self, states: DataFrame, count: int) -> None:
        """Write `count` uncommitted versions in one job: `states` has the rows of all, with their column `version`."""
        if self.root is None:
            raise ValueError("this store has no folder to write to")
        columns = [f.name for f in T.StructType.fromDDL(STATE_SCHEMA)]
        write_parts(states.select("version", *columns), f"{self.root}/versions", ["version"], count)

    def commit_many(self, metas: dict[int, dict]) -> None:
        """Make written versions visible all at once, each with its metadata."""
        self.log.add_all([(version, json.dumps(meta, sort_keys=True), meta.get("epoch"), meta.get("batch_id"))
                          for version, meta in metas.items()])

    def meta(self, version: int) -> dict:
        """Feature order, vocabularies and hyperparameters stored with a committed version."""
        return json.loads(self.log.meta(version))


def default_meta(vocab: dict | None = None) -> dict:
    """Feature order, vocabularies and hyperparameters stored with a version."""
    return {"features": presets.FEATURE_NAMES,
            "vocabularies": vocab or presets.DEFAULT_VOCABULARIES,
            "hyperparameters": presets.Hyper.as_dict()}


class Models:
    """The four learners of one version, collected for scoring."""

    def __init__(self, nb: NaiveBayesModel, sgd: LinearModel, pac: LinearModel, mbk: Centres,
                 version: int | None = None):
        self.nb, self.sgd, self.pac, self.mbk, self.version = nb, sgd, pac, mbk, version

    @classmethod
    def from_rows(cls, rows: list, version: int | None = None) -> "Models":
        by = {m: [r for r in rows if r["model"] == m] for m in presets.MODEL_NAMES}
        nb_rows = sorted(by["nb"], key=lambda r: r["slot"])
        nb = NaiveBayesModel([r["slot"] for r in nb_rows], [int(r["n"]) for r in nb_rows],
                             [list(r["vec"]) for r in nb_rows],
                             [None if r["m2"] is None else list(r["m2"]) for r in nb_rows])
        return cls(nb, LinearModel.from_rows(by["sgd"]), LinearModel.from_rows(by["pac"]),
                   Centres.from_rows(by["mbk"]), version)

    @classmethod
    def from_frame(cls, rows: DataFrame, version: int | None = None) -> "Models":
        n = rows.count()
        if n > MODEL_ROW_LIMIT:
            raise ValueError(f"model version has {n} rows, more than {MODEL_ROW_LIMIT}")
        return cls.from_rows(rows.collect(), version)

    def score(self, df: DataFrame, outputs=("nb", "sgd", "pac", "mbk"), features: str = "features",
              valid: str | None = "valid") -> DataFrame:
        """`df` with the predicted codes of the requested models (null unless `valid`)."""
        from tideline.operators.scoring import score
        return score(df, self, outputs, features, valid)


def load_models(table: DataFrame, version: int) -> Models:
    """The four models of one stored version."""
    return Models.from_frame(version_rows(table, version), version)


def load_newest(table: DataFrame) -> Models:
    """The four models of the newest committed version; fails when none is committed."""
    v = newest_committed(table)
    if v is None:
        raise NoCommittedVersion("no committed model version to score with")
    return load_models(table, v)
