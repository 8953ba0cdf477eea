"""An append-only log of committed model versions that stays cheap to read.

    part-K/summary/    rows of all commits before part K; written before the part is used
    part-K/version-N/  the commit of version N, and of others committed with it: a row each, one file

Every `PART`-th commit starts a new part, whose summary takes in the one before.
Reading the log takes the newest part alone, so the thousandth commit reads no
more files than the fiftieth. One writer at a time may add to a log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.sources.tables import file_system, highest, path_exists

COMMIT_SCHEMA = "version BIGINT, committed_at TIMESTAMP_NTZ, epoch BIGINT, batch_id BIGINT"
MARKER_SCHEMA = COMMIT_SCHEMA + ", meta STRING"

# Commits per part.
PART = 50


class CommitLog:
    """The commit log below `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.part = 0  # the newest part seen; parts only grow in number

    def exists(self, path: str) -> bool:
        """Whether `path` exists in the file system that it names."""
        return path_exists(self.spark, path)

    def _markers(self, part: int) -> list[str]:
        """Paths of the commits in a part that are completely written."""
        files, target = file_system(self.spark, f"{self.root}/part-{part}")
        found = [f.getPath().toString() for f in files.listStatus(target)] if files.exists(target) else []
        return [f for f in found if "/version-" in f and self.exists(f"{f}/_SUCCESS")]

    def _newest(self) -> int:
        """Number of the newest part, which is the last one with a complete summary."""
        self.part = highest(lambda part: self.exists(f"{self.root}/part-{part}/summary/_SUCCESS"), self.part)
        return self.part

    def rows(self) -> DataFrame | None:
        """version, committed_at, epoch and batch_id of every commit; None without any."""
        part = self._newest()
        paths = self._markers(part) + ([f"{self.root}/part-{part}/summary"] if part else [])
        return self.spark.read.schema(COMMIT_SCHEMA).parquet(*paths) if paths else None

    def add(self, version: int, meta: str, epoch: int | None = None, batch_id: int | None = None) -> None:
        """Commit `version` now."""
        self.add_all([(version, meta, epoch, batch_id)])

    def add_all(self, commits: list[tuple[int, str, int | None, int | None]]) -> None:
        """Commit several versions at once: version, meta, epoch and batch_id of each."""
        part = self._newest()
        if len(self._markers(part)) >= PART:
            self.rows().coalesce(1).write.mode("overwrite").parquet(f"{self.root}/part-{part + 1}/summary")
            part += 1
        (self.spark.createDataFrame(commits, "version BIGINT, meta STRING, epoch BIGINT, batch_id BIGINT")
         .select("version", F.localtimestamp().alias("committed_at"), "epoch", "batch_id", "meta")
         .coalesce(1).write.mode("overwrite").parquet(f"{self.root}/part-{part}/version-{commits[0][0]}"))

    def meta(self, version: int) -> str:
        """The text stored with a committed version, looked for from the newest part back."""
        for part in range(self._newest(), -1, -1):
            paths = self._markers(part)
            found = self.spark.read.schema(MARKER_SCHEMA).parquet(*paths).where(F.col("version") == version).first() \
                if paths else None
            if found:
                return found["meta"]
        raise KeyError(f"version {version} is not committed")
