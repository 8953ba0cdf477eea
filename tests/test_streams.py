"""Streaming jobs: a restarted training stream equals an uninterrupted one, scoring writes each record once."""

from __future__ import annotations

from tideline import presets
from tideline.sources import model_store as ms


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _split_feed(spark, source, target, feed, parts=3):
    """A copy of the tables in which `feed` is a folder of several files, in order of arrival."""
    for table in ("vocab_entries", "model_store"):
        spark.read.parquet(f"{source}/{table}.parquet").write.parquet(f"{target}/{table}.parquet")
    rows = sorted(spark.read.parquet(f"{source}/{feed}.parquet").collect(), key=lambda r: r["received_at"])
    size = -(-len(rows) // parts)
    for i in range(parts):
        spark.createDataFrame(rows[i * size:(i + 1) * size], presets.FEED_SCHEMA).coalesce(1) \
            .write.mode("append").parquet(f"{target}/{feed}.parquet")
    return str(target)


def test_scoring_needs_a_committed_version(spark):
    empty = spark.createDataFrame([], ms.TABLE_SCHEMA)
    try:
        ms.load_newest(empty)
    except ms.NoCommittedVersion:
        return
    raise AssertionError("scoring without a committed version must fail")


def test_pinned_version_must_be_committed(spark, sf001):
    import pytest

    from tideline.plans import scoring

    for version in (6, 99):
        with pytest.raises(ms.NoCommittedVersion):
            scoring.score_version(spark, sf001, version)
    assert scoring.score_version(spark, sf001, 3).count() > 0


def _labelled_lines(count: int) -> list[tuple]:
    """Made-up labelled lines of 20 records, two lines to an arrival batch."""
    import datetime
    import json

    start = datetime.datetime(2026, 3, 2, 6, 0, 0)
    names = ["ASSAULT", "ROBBERY", "WARRANTS"]
    return [(i, start + datetime.timedelta(seconds=3 * (i // 2)), json.dumps({
        str(r): {"feature0": f"2015-05-{r % 28 + 1:02d} 23:53:00", "feature1": names[(i + r) % 3], "feature3": "Monday",
                 "feature4": "PARK", "feature7": -122.4 + r / 100 + i / 1000, "feature8": 37.7 + r / 200}
        for r in range(20)})) for i in range(count)]
