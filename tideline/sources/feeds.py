"""Feeds of JSON envelope lines.

A feed is a table or stream of `line_id, received_at, value` rows. Each value
is one JSON object whose values are records; its keys carry no meaning beyond
their text. Lines can be delivered more than once: a line counts once, at its
earliest delivery.

Envelopes are parsed once with `from_json` into a map of typed record
structs. The map keeps document order and repeated keys, so `posexplode`
yields one row per record in order. Records are bound by field name: a missing
field or JSON null gives null, an extra field is ignored, a JSON number in a
text field keeps its digits, and a quoted number in a double field gives null.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tideline import presets
from tideline.functions.timestamps import strip


def dedup_lines(feed: DataFrame) -> DataFrame:
    """One row per line_id: earliest received_at, its value and the delivery count."""
    return feed.groupBy("line_id").agg(
        F.min("received_at").alias("received_at"),
        F.min_by("value", "received_at").alias("value"),
        F.count(F.lit(1)).alias("deliveries"))


def _numbers_unquoted(value: Column, record: T.StructType) -> Column:
    """`value` with null for quoted NaN and infinity in number fields, which the JSON parser would take for numbers."""
    names = "|".join(f.name for f in record.fields if isinstance(f.dataType, T.DoubleType))
    if not names:
        return value
    quoted = rf'("(?:{names})"\s*:\s*)"[+-]?(?:NaN|INF|Infinity)"'
    maybe = value.contains('NaN"') | value.contains('INF"') | value.contains('Infinity"')
    return F.when(maybe, F.regexp_replace(value, quoted, "$1null")).otherwise(value)


def envelope(value, record: T.StructType) -> Column:
    """The envelope as MAP<STRING, record>, null when it is not exactly one JSON object.

    A value that is no record gives a null record under its key.
    """
    value = _numbers_unquoted(F.col(value) if isinstance(value, str) else value, record)
    # Lines can be long. A lambda's argument is worked out once, however often the lambda names it.
    return _once(value, lambda text: F.when(_is_braced(text), _once(
        # Inside brackets, whatever follows the object is an error or a second element instead of being ignored.
        F.concat(F.lit("["), text, F.lit("]")), lambda listed: _parsed(listed, record))))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with `value` computed a single time."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _is_braced(text: Column) -> Column:
    """Whether text starts with { and ends with }, white space around it aside; only a text that has some is searched."""
    return ((text.startswith("{") | text.rlike(r"^\s*\{"))
            & (text.endswith("}") | text.rlike(r"\}\s*\z")))


def _parsed(listed: Column, record: T.StructType) -> Column:
    """The map in `listed`, a JSON array, if it has no other element."""
    typed = F.from_json(listed, T.ArrayType(T.MapType(T.StringType(), record)))
    texts = F.from_json(listed, T.ArrayType(T.MapType(T.StringType(), T.StringType())))
    loose = F.transform_values(F.get(texts, F.lit(0)), lambda _, v: F.from_json(v, record))
    return _once(typed, lambda typed: F.when(F.size(typed) == 1, F.coalesce(F.get(typed, F.lit(0)), loose))
                 .when(typed.isNull() & (F.size(texts) == 1), loose))


def envelope_status(value, parsed) -> Column:
    """'null', 'blank', 'malformed', 'empty' or 'ok' for a line's value."""
    value = F.col(value) if isinstance(value, str) else value
    parsed = F.col(parsed) if isinstance(parsed, str) else parsed
    return (F.when(value.isNull(), F.lit("null"))
            .when(strip(value) == "", F.lit("blank"))
            .when(parsed.isNull(), F.lit("malformed"))
            .when(F.size(parsed) == 0, F.lit("empty"))
            .otherwise(F.lit("ok")))


def line_audit(lines: DataFrame, record: T.StructType) -> DataFrame:
    """status and records of deduplicated lines (line_id, received_at, value, deliveries)."""
    parsed = lines.withColumn("__env", envelope("value", record))
    status = envelope_status("value", "__env")
    return parsed.select(
        "line_id", "deliveries", F.col("received_at").alias("first_received_at"),
        status.alias("status"),
        F.when(status == "ok", F.size("__env")).otherwise(F.lit(0)).cast("bigint").alias("records"))


def explode_records(lines: DataFrame, record: T.StructType, keep: list[str] = ()) -> DataFrame:
    """One row per record of every parsable line: keep..., line_id, pos, record_key, record."""
    return lines.select(*keep, "line_id", F.posexplode(envelope("value", record)).alias(
        "pos", "record_key", "record"))


def bind(exploded: DataFrame, fields, keep: list[str] = ()) -> DataFrame:
    """Record fields as named columns (wire name -> table name)."""
    return exploded.select(*keep, "line_id", "pos",
                           *[F.col(f"record.{wire}").alias(name) for wire, name, _ in fields])


def labelled_records(lines: DataFrame, keep: list[str] = ()) -> DataFrame:
    """Labelled records of deduplicated lines, bound to the nine-field schema."""
    return bind(explode_records(lines, presets.LABELLED_RECORD, keep), presets.LABELLED_FIELDS, keep)


def unlabelled_records(lines: DataFrame, keep: list[str] = ()) -> DataFrame:
    """Unlabelled records of deduplicated lines, bound to the seven-field schema."""
    return bind(explode_records(lines, presets.UNLABELLED_RECORD, keep), presets.UNLABELLED_FIELDS, keep)


def record_key(digest, pos) -> Column:
    """Key of a feed record for the split and shard order: md5 of the line text (`digest`), ':', pos."""
    digest = F.col(digest) if isinstance(digest, str) else digest
    pos = F.col(pos) if isinstance(pos, str) else pos
    return F.concat(digest, F.lit(":"), pos.cast("string"))


def batch_of(received_at, seconds: int = presets.Hyper.batch_seconds) -> Column:
    """Arrival batch: floor(epoch seconds / batch length), of wall-clock times in any session time zone."""
    ts = (F.col(received_at) if isinstance(received_at, str) else received_at).cast("timestamp_ntz")
    clock = F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)
    return F.floor((F.unix_date(ts.cast("date")).cast("bigint") * 86_400 + clock) / F.lit(seconds)).cast("bigint")


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """A stored feed table: line_id, received_at, value."""
    return spark.read.parquet(path).select("line_id", "received_at", "value")
