"""Predictions of a scoring stream whose small files are merged into a few large ones for each clock hour.

    fresh/after=M/batch_id=B/epoch=E/  what micro-batch E predicted for batch B since merge M
    merged/merge=M/hour=H/             all predictions of hour H, as of merge M
    live/merge=M/                      for every hour, the merge that holds it; written last

A merge counts once its `live` table is complete. From then on readers take the
hours from there and no longer look at older fresh parts, so they see every row
exactly once before, during and after a merge, also if it breaks off. A fresh
part hides the merged rows of the same batch and micro-batch: that is how a replay
replaces its own rows alone. Replaced files stay, so readers that have begun can
finish. Writing and merging take turns; reading is possible at any time.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline import presets
from tideline.sources.tables import highest, path_exists
from tideline.streaming.scoring import MODELS, ScoringSink

# Rows for which an hour gets one more file.
FILE_ROWS = 1_000_000

ROW_SCHEMA = ("batch_id BIGINT, epoch BIGINT, line_id BIGINT, pos INT, id STRING, version BIGINT, "
              + ", ".join(f"{m} STRING" for m in MODELS))


def hour_of(batch_id: str = "batch_id") -> Column:
    """Hours from 1970 to the start of a batch; batches without arrival time count as hour -1."""
    seconds = F.col(batch_id) * presets.Hyper.batch_seconds
    return F.coalesce(F.floor(seconds / 3600), F.lit(-1)).cast("bigint")


class MergingSink(ScoringSink):
    """A scoring sink that can merge what it has written."""

    @property
    def spark(self):
        return self.store.spark

    def merges(self) -> int:
        """Number of the newest complete merge, 0 before the first."""
        return highest(lambda m: path_exists(self.spark, f"{self.root}/live/merge={m}/_SUCCESS"))

    @property
    def output(self) -> str:
        return f"{self.root}/fresh/after={self.merges()}"

    def _live(self, merge: int) -> dict[int, int]:
        """The merge that holds each merged hour, as of `merge`: one entry for each hour."""
        if not merge:
            return {}
        return {r["hour"]: r["held"] for r in self.spark.read.parquet(f"{self.root}/live/merge={merge}").collect()}

    def _fresh(self, merge: int) -> DataFrame | None:
        try:
            rows = self.spark.read.parquet(f"{self.root}/fresh/after={merge}")
        except AnalysisException as exc:
            if exc.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                raise
            return None
        return self._typed(rows)

    @staticmethod
    def _typed(rows: DataFrame) -> DataFrame:
        names = [c.split() for c in ROW_SCHEMA.split(", ")]
        return rows.select(*[F.col(n).cast(t).alias(n) for n, t in names], F.input_file_name().alias("file"))

    def _rows(self, merge: int, live: dict[int, int], fresh: DataFrame | None) -> DataFrame:
        """The table as of `merge` with its fresh parts, limited to the hours in `live` and `fresh`."""
        rows = None
        if live:
            paths = [f"{self.root}/merged/merge={held}/hour={hour}" for hour, held in live.items()]
            rows = self._typed(self.spark.read.schema(ROW_SCHEMA).parquet(*paths))
        if fresh is None:
            return rows if rows is not None else self.spark.createDataFrame([], f"{ROW_SCHEMA}, file STRING")
        if rows is None:
            return fresh
        again = fresh.select(F.col("batch_id").alias("b"), F.col("epoch").alias("e")).distinct()
        kept = rows.join(again, F.col("batch_id").eqNullSafe(F.col("b")) & (F.col("epoch") == F.col("e")), "left_anti")
        return kept.unionByName(fresh)

    def table(self) -> DataFrame:
        """Every prediction once, with the batch, micro-batch and model version it comes from and the file that holds it."""
        merge = self.merges()
        return self._rows(merge, self._live(merge), self._fresh(merge))

    def merge(self) -> bool:
        """Merge the files of every hour with fresh parts; False if there are none.

        An hour of n rows gets at most 1 + n / FILE_ROWS files, however many batches it has.
        """
        merge = self.merges()
        fresh = self._fresh(merge)
        hours = [] if fresh is None else [r[0] for r in fresh.select(hour_of()).distinct().collect()]
        if not hours:
            return False
        live = self._live(merge)
        rows = self._rows(merge, {h: live[h] for h in hours if h in live}, fresh).drop("file").withColumn("hour", hour_of())
        files = rows.groupBy("hour").agg(F.expr(f"1 + count(1) div {FILE_ROWS}").alias("files"))
        (rows.join(files, "hour").withColumn("part", F.pmod(F.xxhash64("line_id", "pos"), "files"))
         .repartition("hour", "part").drop("files", "part")
         .write.mode("overwrite").partitionBy("hour").parquet(f"{self.root}/merged/merge={merge + 1}"))
        live |= dict.fromkeys(hours, merge + 1)
        (self.spark.createDataFrame(sorted(live.items()), "hour BIGINT, held BIGINT").coalesce(1)
         .write.mode("overwrite").parquet(f"{self.root}/live/merge={merge + 1}"))
        return True
