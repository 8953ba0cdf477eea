"""Helpers shared by the text operators: bounded Arrow slices, saved intermediates, output schemas."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tideline.session import run_dir

# Text bytes that a Python worker handles at a time; a longer text is handled alone and whole.
SLICE_BYTES = 4_000_000


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of `batches` in order, cut so that a slice holds about `limit` bytes of `column`."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
        start = held = 0
        for i, size in enumerate(sizes):
            if held and held + size > limit:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += size
        if start < len(sizes):
            yield batch.slice(start)


def keyed_text(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Only `key` and the text (null: empty) of `docs`, under the names key and text."""
    return docs.select(docs[key].alias("key"), F.coalesce(docs[text].cast("string"), F.lit("")).alias("text"))


def key_schema(keyed: DataFrame, columns: str) -> T.StructType:
    """Schema of a result that carries the key of `keyed` beside `columns` (DDL)."""
    return T.StructType([keyed.schema["key"], *T.StructType.fromDDL(columns).fields])


def saved(df: DataFrame, name: str) -> DataFrame:
    """`df` written to the shared run folder and read back, so that later steps never recompute it.

    The files outlive lost executors, unlike cached blocks.
    """
    path = f"{run_dir(df.sparkSession, name)}/{name}.parquet"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
