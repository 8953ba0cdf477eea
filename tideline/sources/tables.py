"""Reading named Parquet tables from a folder, and the vocabulary table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline import presets

# A vocabulary table larger than this is not collected to the driver.
VOCAB_COLLECT_LIMIT = 100_000


def file_system(spark: SparkSession, path: str) -> tuple:
    """The file system that `path` names, and the path in its terms."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), target


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether `path` exists in the file system that it names."""
    files, target = file_system(spark, path)
    return files.exists(target)


def highest(there: Callable[[int], bool], known: int = 0) -> int:
    """The last number from `known` on for which `there` holds, when it holds for all up to that one.

    Steps double, then halve, so that any number of them takes few look-ups.
    """
    step = 1
    while step:
        if there(known + step):
            known += step
            step *= 2
        else:
            step //= 2
    return known


def table_path(folder: str, name: str) -> str:
    """Path of table `name` in `folder`."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table `name` stored in `folder`, spread over the cluster when its scan is narrow."""
    return spread(spark.read.parquet(table_path(folder, name)))


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a scan that yields fewer partitions than the cluster's default parallelism.

    A table stored as a few large row groups is otherwise featurized and scored
    by a few tasks; a large input has many splits and is returned unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def write_parts(df: DataFrame, path: str, by: list[str], count: int) -> None:
    """Write `df` below `path` in about `count` folders by the columns `by`, one file each, replacing only those folders."""
    tasks = min(count // 50 + 1, df.sparkSession.sparkContext.defaultParallelism)
    (df.repartition(tasks, *by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*by).parquet(path))


def load_vocabularies(vocab: DataFrame) -> dict[str, list[str]]:
    """Names of each vocabulary of a (vocab, code, value) table, ordered by code.

    Codes must be 0..n-1 within a vocabulary. The table is small by design and
    its size is checked before it reaches the driver.
    """
    got = vocab.select("vocab", "code", "value").limit(VOCAB_COLLECT_LIMIT + 1).collect()
    if len(got) > VOCAB_COLLECT_LIMIT:
        raise ValueError(f"vocabulary table has more than {VOCAB_COLLECT_LIMIT} rows; use encode_by_join")
    out: dict[str, dict[int, str]] = {}
    for r in got:
        codes = out.setdefault(r["vocab"], {})
        if r["code"] in codes and codes[r["code"]] != r["value"]:
            raise ValueError(f"vocabulary {r['vocab']} has two names for code {r['code']}")
        codes[r["code"]] = r["value"]
    names = {}
    for vocab_name, codes in out.items():
        if sorted(codes) != list(range(len(codes))):
            raise ValueError(f"vocabulary {vocab_name} codes are not 0..{len(codes) - 1}")
        names[vocab_name] = [codes[i] for i in range(len(codes))]
    return names


def vocabularies(spark: SparkSession, folder: str) -> dict[str, list[str]]:
    """Vocabularies from the folder's vocab_entries table."""
    return load_vocabularies(read_table(spark, folder, "vocab_entries"))


def vocab_frame(spark: SparkSession, vocab: dict[str, list[str]] | None = None) -> DataFrame:
    """A (vocab, code, value) table of the given or the default vocabularies."""
    vocab = vocab or presets.DEFAULT_VOCABULARIES
    rows = [(name, i, v) for name, values in vocab.items() for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "vocab STRING, code INT, value STRING").withColumn(
        "code", F.col("code").cast("int"))
