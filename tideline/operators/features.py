"""Feature assembly and the holdout split.

Features are `[weekday code, district code, x, y, hour, month, year]` as
doubles, codes used as plain numbers. A missing component stays a null
element and makes the row invalid; invalid rows never train a model and score
to null predictions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline import presets
from tideline.functions.encoding import encode
from tideline.functions.hashing import is_held_out, row_hash, shard_of
from tideline.functions.timestamps import parse_occurred
from tideline.functions.vectors import double_array, finite


def feature_components(vocab: dict[str, list[str]], weekday="weekday", district="district",
                       x="x", y="y", ts="__ts") -> list[Column]:
    """The seven feature components of an incident, in model order."""
    return [encode(weekday, vocab["weekday"]), encode(district, vocab["district"]),
            F.col(x), F.col(y), F.hour(ts), F.month(ts), F.year(ts)]


def with_features(df: DataFrame, vocab: dict[str, list[str]], labelled: bool = True,
                  category="category", occurred="occurred_at", **names) -> DataFrame:
    """Add `features` (and `label` when labelled) and `valid` to incident rows.

    The timestamp is parsed once in its own projection; validity checks the
    components directly, so the whole projection stays in generated code.
    """
    comps = feature_components(vocab, **names)
    x_col, y_col = names.get("x", "x"), names.get("y", "y")
    ok = finite(x_col) & finite(y_col)
    for c in comps:
        ok = ok & c.isNotNull()
    out = df.withColumn("__ts", parse_occurred(occurred))
    cols = [double_array(comps).alias("features")]
    if labelled:
        label = encode(category, vocab["category"])
        ok = ok & label.isNotNull()
        cols.append(label.alias("label"))
    return out.select("*", *cols, ok.alias("valid")).drop("__ts")


def with_split(df: DataFrame, key: str, seed: str = presets.Hyper.seed,
               percent: int = presets.Hyper.holdout_percent) -> DataFrame:
    """Add the row hash `h` of `key` and the `held_out` flag."""
    return df.withColumn("h", row_hash(key, seed)).withColumn("held_out", is_held_out("h", percent))


def with_shard(df: DataFrame, shards: int) -> DataFrame:
    """Add the parameter-mixing shard of each row, derived from its hash `h`."""
    return df.withColumn("shard", shard_of("h", shards))


def incident_features(incidents: DataFrame, vocab: dict[str, list[str]], keep: list[str] = ()) -> DataFrame:
    """row_id, label, features, valid, h, held_out (and `keep` columns) of every incidents row."""
    cols = ["row_id", "occurred_at", "category", "weekday", "district", "x", "y"]
    extra = [c for c in keep if c not in cols]
    df = with_features(incidents.select(*cols, *extra), vocab, labelled=True)
    return with_split(df, "row_id").select("row_id", "label", "features", "valid", "h", "held_out", *keep)


def scoring_features(df: DataFrame, vocab: dict[str, list[str]], id_col: str = "id",
                     keep: list[str] = ()) -> DataFrame:
    """id, features and valid (and `keep` columns) of unlabelled rows."""
    cols = [id_col, "occurred_at", "weekday", "district", "x", "y"]
    extra = [c for c in keep if c not in cols]
    return with_features(df.select(*cols, *extra), vocab, labelled=False).select(
        *keep, id_col, "features", "valid")
