"""Dictionary encoders and decoders for categorical text.

Codes are fixed zero-based positions in a vocabulary, so they never depend on
which values a batch happens to contain. Small vocabularies become one map
literal that Catalyst folds into the projection; larger ones are encoded by a
join, which Spark broadcasts or shuffles depending on its size.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Above this many names a vocabulary is encoded by a join instead of a literal.
LITERAL_LIMIT = 512

POLICIES = ("null", "keep", "error")


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def code_map(names: list[str]) -> Column:
    """Map literal from each name to its position."""
    return F.create_map(*chain.from_iterable((F.lit(n), F.lit(i)) for i, n in enumerate(names)))


def encode(value, names: list[str], on_unknown: str = "null") -> Column:
    """Code of `value` in `names`, matched by exact text.

    on_unknown decides what an unmatched non-null value gives: "null" (an
    INT null), "keep" (a STRING column holding the code in decimal or the
    original text) or "error" (the task fails on the first such value).
    """
    if on_unknown not in POLICIES:
        raise ValueError(f"on_unknown must be one of {POLICIES}, not {on_unknown!r}")
    if len(names) > LITERAL_LIMIT:
        raise ValueError(f"a vocabulary of {len(names)} names needs a join: use with_code")
    value = _as_col(value)
    return _or_unknown(value, F.try_element_at(code_map(names), value), on_unknown)


def _or_unknown(value: Column, code: Column, on_unknown: str) -> Column:
    """`code`, with unmatched values handled as `encode` explains."""
    if on_unknown == "keep":
        return F.coalesce(code.cast("string"), value)
    if on_unknown == "error":
        return F.when(value.isNotNull() & code.isNull(),
                      F.raise_error(F.concat(F.lit("value outside the vocabulary: "), value))
                      ).otherwise(code)
    return code


def with_code(df: DataFrame, value: str, names: list[str], out: str, on_unknown: str = "null") -> DataFrame:
    """`df` with column `out`, the code of column `value` as `encode` gives it, for a vocabulary of any size."""
    if len(names) <= LITERAL_LIMIT:
        return df.withColumn(out, encode(value, names, on_unknown))
    if on_unknown not in POLICIES:
        raise ValueError(f"on_unknown must be one of {POLICIES}, not {on_unknown!r}")
    vocab = df.sparkSession.createDataFrame([(n, i) for i, n in enumerate(names)], "value STRING, code INT")
    coded = encode_by_join(df, value, vocab, "__code")
    return coded.withColumn(out, _or_unknown(F.col(value), F.col("__code"), on_unknown)).drop("__code")


def encode_by_join(df: DataFrame, value: str, vocab: DataFrame, out: str) -> DataFrame:
    """Encode column `value` of `df` through a (value, code) table of any size.

    The vocabulary side is deduplicated by value; Spark picks a broadcast
    join when it is small and a shuffle join otherwise.
    """
    table = (vocab.select(F.col("value").alias("__v"), F.col("code").cast("int").alias(out))
             .groupBy("__v").agg(F.min(out).alias(out)))
    return df.join(table, df[value] == table["__v"], "left").drop("__v")


def decode(code, names: list[str]) -> Column:
    """Name at position `code`, or the code in decimal when it is out of range."""
    code = _as_col(code)
    return F.coalesce(F.get(F.array(*[F.lit(n) for n in names]), code.cast("int")),
                      code.cast("string"))
