"""Where jobs write their tables and checkpoints.

Everything a job writes goes below the shared folder that the cluster names in
`spark.checkpoint.dir`, in a fresh folder per run, so runs never overwrite
each other and nothing is deleted. Only a local session without the setting
gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_DIRS: dict[int, str] = {}


def work_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session."""
    sc = spark.sparkContext
    d = sc.getConf().get("spark.checkpoint.dir", None)
    if not d:
        try:
            d = spark.conf.get("spark.checkpoint.dir", None)
        except Exception:
            d = None
    if not d:
        d = _LOCAL_DIRS.get(id(sc))
    if not d:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
        d = tempfile.mkdtemp(prefix="tideline-")
        _LOCAL_DIRS[id(sc)] = d
    return d.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of `job`."""
    return f"{work_dir(spark)}/tideline/{job}-{uuid.uuid4().hex[:12]}"


# Spark's documented advice for HotSpot: keep generated methods under the
# JIT's 8000-byte limit. Scoring inlines whole models, and an over-long
# generated method would otherwise run in the bytecode interpreter.
HUGE_METHOD_LIMIT = "8000"


def tune(spark: SparkSession) -> None:
    """Apply settings the jobs rely on, unless the session already chose its own."""
    if spark.conf.get("spark.sql.codegen.hugeMethodLimit", "65535") == "65535":
        spark.conf.set("spark.sql.codegen.hugeMethodLimit", HUGE_METHOD_LIMIT)
