"""Envelope parsing, record binding, encoders and timestamp rules on rows built here."""

from __future__ import annotations

import datetime
import hashlib

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tideline import presets
from tideline.functions.encoding import decode, encode, with_code
from tideline.functions.timestamps import parse_occurred
from tideline.operators.features import scoring_features, with_features
from tideline.plans import feeds
from tideline.sources import feeds as fd

# Made-up incident records in the wire layout, for these tests only.
LABELLED = ('{"0":{"feature0":"2015-05-13 23:53:00","feature1":"WARRANTS","feature2":"sample",'
            '"feature3":"Wednesday","feature4":"NORTHERN","feature5":"NONE","feature6":"1 EXAMPLE ST",'
            '"feature7":-122.42,"feature8":37.77},"1":{"feature0":"2014-12-28 00:05:00","feature1":"BURGLARY",'
            '"feature2":"sample","feature3":"Sunday","feature4":"MISSION","feature5":"NONE",'
            '"feature6":"2 EXAMPLE ST","feature7":-122.41,"feature8":37.76}}')
UNLABELLED = ('{"0":{"feature0":17,"feature1":"2003-01-06 08:30:00","feature2":"Monday","feature3":"PARK",'
              '"feature4":"3 EXAMPLE ST","feature5":-122.45,"feature6":37.77}}')
VOCAB = presets.DEFAULT_VOCABULARIES
T0 = datetime.datetime(2026, 3, 2, 6, 0, 0)


def _feed(spark, values):
    rows = [(i, T0 + datetime.timedelta(seconds=i), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, presets.FEED_SCHEMA)


def test_audit_statuses(spark):
    values = [LABELLED, "{}", "", "   ", None, '{"0":{"feature0":"2012', '[1, 2]', '{"a":{}} trailing']
    lines = fd.dedup_lines(_feed(spark, values))
    got = {r["line_id"]: (r["status"], r["records"]) for r in fd.line_audit(lines, presets.LABELLED_RECORD).collect()}
    assert got == {0: ("ok", 2), 1: ("empty", 0), 2: ("blank", 0), 3: ("blank", 0), 4: ("null", 0),
                   5: ("malformed", 0), 6: ("malformed", 0), 7: ("malformed", 0)}


def test_labelled_fixture_features(spark):
    recs = fd.labelled_records(fd.dedup_lines(_feed(spark, [LABELLED])))
    rows = with_features(recs, VOCAB).orderBy("pos").collect()
    assert [r["label"] for r in rows] == [9, 38]
    assert rows[0]["features"] == [0.0, 9.0, -122.42, 37.77, 23.0, 5.0, 2015.0]
    assert rows[1]["features"] == [6.0, 0.0, -122.41, 37.76, 0.0, 12.0, 2014.0]
    assert all(r["valid"] for r in rows)


def test_unlabelled_fixture_features(spark):
    recs = fd.unlabelled_records(fd.dedup_lines(_feed(spark, [UNLABELLED])))
    row = scoring_features(recs, VOCAB).collect()[0]
    assert row["id"] == "17" and row["valid"]
    assert row["features"] == [5.0, 6.0, -122.45, 37.77, 8.0, 1.0, 2003.0]


def test_binding_by_field_name(spark):
    # Made-up records: repeated key, extra field, quoted number, integer and NaN coordinates.
    value = ('{"7":{"feature0":17,"feature7":"-122.4","feature9":"x"},"7":{"feature7":NaN,"feature8":-5},'
             '"8":null}')
    recs = fd.labelled_records(fd.dedup_lines(_feed(spark, [value]))).orderBy("pos").collect()
    assert [r["pos"] for r in recs] == [0, 1, 2]
    assert recs[0]["occurred_at"] == "17" and recs[0]["x"] is None
    assert recs[1]["x"] != recs[1]["x"] and recs[1]["y"] == -5.0
    assert recs[2]["occurred_at"] is None


def test_redelivery_keeps_earliest(spark):
    t = T0
    rows = [(5, t + datetime.timedelta(seconds=9), "{}"), (5, t, "{}"), (5, t, "{}"), (6, t, None)]
    got = {r["line_id"]: r for r in fd.dedup_lines(spark.createDataFrame(rows, presets.FEED_SCHEMA)).collect()}
    assert got[5]["received_at"] == t and got[5]["deliveries"] == 3 and got[6]["value"] is None


def test_vocabularies_of_any_size_give_the_same_codes(spark):
    names = [f"name {i}" for i in range(513)]
    df = spark.createDataFrame([(1, "name 3"), (2, "name 511"), (3, "other"), (4, None), (5, "name 3")], "i INT, v STRING")
    for policy, want in (("null", [3, 511, None, None, 3]), ("keep", ["3", "511", "other", None, "3"])):
        for size in (512, 513):
            got = with_code(df, "v", names[:size], "v", policy).orderBy("i").collect()
            assert [r["v"] for r in got] == want
    for size in (512, 513):
        with pytest.raises(Exception, match="outside the vocabulary"):
            with_code(df, "v", names[:size], "code", "error").collect()


def test_encoder_policies_and_decode(spark):
    df = spark.createDataFrame([("MISSION",), ("mission",), (" PARK",), (None,)], "d STRING")
    rows = df.select(encode("d", VOCAB["district"]).alias("c"),
                     encode("d", VOCAB["district"], "keep").alias("k")).collect()
    assert [r["c"] for r in rows] == [0, None, None, None]
    assert [r["k"] for r in rows] == ["0", "mission", " PARK", None]
    with pytest.raises(SparkRuntimeException, match="value outside the vocabulary"):
        df.select(encode("d", VOCAB["district"], "error")).collect()
    codes = spark.range(-1, 41).select(F.col("id").cast("int").alias("c"))
    names = {r["c"]: r["n"] for r in codes.select("c", decode("c", VOCAB["category"]).alias("n")).collect()}
    assert names[0] == "FRAUD" and names[38] == "BURGLARY" and names[39] == "39" and names[-1] == "-1"
    back = spark.createDataFrame([(n,) for n in VOCAB["category"]], "n STRING").select(
        decode(encode("n", VOCAB["category"]), VOCAB["category"]).alias("x"), "n").collect()
    assert all(r["x"] == r["n"] for r in back)


def test_timestamp_rules(spark):
    texts = ["2015-05-13 23:53:00", "2015-05-13", "2015-05-13T23:53", "  2011-02-21 11:24:00 ",
             "2014-03-20 19:04:00.000", "Dates", "2014/01/20 13:34", "04/29/2017 03:48.000", "2015-5-13",
             "2015", "2015-03-08 02:30:00", None]
    df = spark.createDataFrame([(t,) for t in texts], "t STRING")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = [r["ts"] for r in df.select(parse_occurred("t").alias("ts")).collect()]
    finally:
        spark.conf.unset("spark.sql.session.timeZone")
    assert got[0] == datetime.datetime(2015, 5, 13, 23, 53)
    assert got[1] == datetime.datetime(2015, 5, 13) and got[2] == datetime.datetime(2015, 5, 13, 23, 53)
    assert got[3] == datetime.datetime(2011, 2, 21, 11, 24) and got[4] == datetime.datetime(2014, 3, 20, 19, 4)
    assert got[5:10] == [None] * 5
    assert got[10].hour == 2 and got[11] is None


def test_model_store_commits_last(spark, tmp_path):
    from tideline.plans.incremental import TrainingState
    from tideline.sources import model_store as ms

    store = ms.ModelStore(spark, str(tmp_path / "models"))
    assert store.newest_committed() is None
    state = TrainingState.empty(7, 39).frame(spark)
    state.write.parquet(str(tmp_path / "models" / "versions" / "version=3"))  # data without a commit
    assert store.newest_committed() is None and store.next_version() == 4
    store.save(state, 4)
    assert store.newest_committed() == 4 and store.newest_committed(below=4) is None
    assert store.meta(4)["features"] == presets.FEATURE_NAMES
    assert store.rows(4).count() == state.count()


def test_only_one_json_object_is_an_envelope(spark):
    from tideline import presets
    from tideline.sources import feeds as fd

    # Made-up lines.
    record = '{"feature1":"ASSAULT","feature7":NaN}'
    values = {f'{{"a":{record}}}{{"b":{record}}}': None, f'{{"a":{record}}} junk}}': None,
              f'{{"a":5,"b":{record}}}': ["a", "b"], f'{{"a":{record},"a":{record}}}': ["a", "a"], "{}": [],
              f' {{"a":{record}}} ': ["a"], '{"a":{"feature1":"ASS': None}
    lines = spark.createDataFrame([(v,) for v in values], "value STRING")
    got = lines.select("value", fd.envelope("value", presets.LABELLED_RECORD).alias("e")) \
        .selectExpr("value", "map_keys(e) AS keys", "map_values(e).feature1 AS names").collect()
    assert {r["value"]: r["keys"] for r in got} == values
    mixed = next(r for r in got if '"a":5' in r["value"])
    assert mixed["names"] == [None, "ASSAULT"]


def test_quoted_numbers_are_text(spark):
    # A made-up envelope: bare NaN is a number, quoted ones are not, and text fields keep theirs.
    line = ('{"0":{"feature7":NaN,"feature8":"NaN"},"1":{"feature7":"-Infinity","feature8" : "INF"},'
            '"2":{"feature4":"NaN","feature7":"1.5","feature8":2}}')
    lines = spark.createDataFrame([(1, line)], "line_id BIGINT, value STRING")
    got = fd.labelled_records(lines).orderBy("pos").collect()
    assert got[0].x != got[0].x and got[0].y is None
    assert (got[1].x, got[1].y) == (None, None)
    assert (got[2].district, got[2].x, got[2].y) == ("NaN", None, 2.0)


def test_reading_the_commit_log_does_not_grow(spark, tmp_path, monkeypatch):
    from tideline.sources import commit_log

    monkeypatch.setattr(commit_log, "PART", 3)
    log = commit_log.CommitLog(spark, str(tmp_path / "commits"))
    assert log.rows() is None
    for version in range(1, 18):
        log.add(version, f"meta {version}", epoch=version // 2, batch_id=version)
        fresh = commit_log.CommitLog(spark, str(tmp_path / "commits"))
        assert len(fresh.rows().inputFiles()) <= 4
    assert sorted((r.version, r.epoch, r.batch_id) for r in fresh.rows().collect()) == [(v, v // 2, v) for v in range(1, 18)]
    assert fresh.part == 5 and (fresh.meta(2), fresh.meta(17)) == ("meta 2", "meta 17")
    # A summary that was not finished doesn't count.
    (tmp_path / "commits" / "part-6" / "summary").mkdir(parents=True)
    assert commit_log.CommitLog(spark, str(tmp_path / "commits")).rows().count() == 17


def test_line_text_is_not_copied_to_its_records(spark):
    lines = fd.dedup_lines(_feed(spark, [LABELLED]))
    rows = feeds.feed_training_rows(lines, VOCAB)
    digest = hashlib.md5(LABELLED.encode()).hexdigest()
    assert sorted(r["key"] for r in rows.collect()) == [f"{digest}:0", f"{digest}:1"]
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    after_explode = plan[:plan.index("Generate")]
    assert "md5(cast(value" not in after_explode and "value#" not in after_explode


def test_line_text_is_searched_once(spark):
    records = fd.labelled_records(_feed(spark, [LABELLED]))
    plan = records._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Contains(") == 3 and records.count() == 2  # once for each of three marks


def test_naive_bayes_over_batches_reads_each_line_once(spark, sf0001, monkeypatch):
    read = spark.sparkContext.accumulator(0)
    lines = _feed(spark, [LABELLED.replace("EXAMPLE", f"EXAMPLE {i}") for i in range(40)])

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    monkeypatch.setattr(feeds, "feed_lines", lambda *_: lines.mapInArrow(counted, lines.schema))
    state = {r["slot"]: r["n"] for r in feeds.nb_multi_batch(spark, sf0001).collect()}
    assert set(state) == {9, 38} and read.value == 40


def test_many_arrival_batches_are_staged_in_few_files(spark, sf0001, monkeypatch):
    lines = _feed(spark, [LABELLED] * 300)
    monkeypatch.setattr(feeds, "feed_lines", lambda *_: lines)
    staged = feeds.staged_feed(spark, sf0001, VOCAB, "few-files")
    assert staged.select("batch_id").distinct().count() == 100
    assert staged.count() == 600 and len(staged.inputFiles()) <= 8
