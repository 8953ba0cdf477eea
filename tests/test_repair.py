"""Repair of incidents, on made-up rows that are wrong on purpose."""

from __future__ import annotations

import datetime

from tideline import presets
from tideline.plans import repair

SCHEMA = ("row_id BIGINT, incident_num BIGINT, occurred_at STRING, category STRING, weekday STRING, district STRING, "
          "address STRING, x DOUBLE, y DOUBLE")


def _repaired(spark, rows, path):
    got = repair.repair(spark.createDataFrame(rows, SCHEMA), presets.DEFAULT_VOCABULARIES, str(path)).collect()
    return {r["row_id"]: r for r in got}


def test_names_times_and_points(spark, tmp_path):
    good = (7, "2018-01-02 03:04:00", "ARSON", "Tuesday", "PARK", "1 A ST", -122.0, 37.0)
    got = _repaired(spark, [
        (2, *good), (1, *good),                                                              # the same incident twice
        (3, 8, "01/02/2018 03:04", " arson", None, "park ", "1 A ST", -120.5, 90.0),         # all of it repairable
        (4, 9, "2018/01/02 03:04", "ARSON", "Tue", "PARK", None, None, 37.5),                # point of the district
        (5, 10, "2018-01-02", "ARSON", "Friday", "PARK", "2 B ST", -122.5, 37.5),            # a wrong weekday stays
        (6, 11, "2018-01-02", "ARSON", "Friday", "BAYVIEW", "3 C ST", float("nan"), 37.5),   # nothing to take a point from
        (8, 12, "yesterday", "ARSON", "Friday", "PARK", "1 A ST", -122.0, 37.0),
        (9, 13, "2018-01-02", "LITTERING", "Friday", "PARK", "1 A ST", -122.0, 37.0),
    ], tmp_path / "read")
    assert set(got) == {1, 3, 4, 5, 6, 8, 9}
    assert {i for i, r in got.items() if not r["complete"]} == {6, 8, 9}
    want = [1.0, 6.0, -122.0, 37.0, 3.0, 1.0, 2018.0]
    assert got[1]["features"] == want and not got[1]["repaired"]
    assert got[3]["features"] == want and got[3]["repaired"] and got[3]["label"] == presets.CATEGORY_NAMES.index("ARSON")
    assert got[3]["occurred"] == datetime.datetime(2018, 1, 2, 3, 4)
    # The mean of the district's good points: rows 1, 5, 8 and 9.
    assert got[4]["features"][:4] == [1.0, 6.0, -122.125, 37.125]
    assert got[5]["features"][0] == 2.0 and not got[5]["repaired"]


def test_no_incidents(spark, tmp_path):
    assert _repaired(spark, [], tmp_path / "read") == {}


def test_both_trainings_are_judged_on_the_same_rows(spark, sf0001):
    rows = repair.repaired_training_comparison(spark, sf0001).collect()
    assert len({(r["training"], r["model"]) for r in rows}) == 6 and len({r["holdout_rows"] for r in rows}) == 1
    trained = {r["training"]: r["train_rows"] for r in rows}
    assert trained["repaired"] != trained["raw"] > 0 and all(0 <= r["accuracy"] <= 1 for r in rows)
