"""Physical plans: featurization stays in the JVM and scoring adds one Arrow pass, neither shuffles by key.

The only exchange allowed is the round-robin spread of a scan that has fewer
partitions than the session's default parallelism.
"""

from __future__ import annotations

import re

from tideline.plans import common
from tideline.plans.scoring import coded_predictions


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _keyed_shuffles(plan: str) -> list[str]:
    return re.findall(r"(hashpartitioning|rangepartitioning|SinglePartition)", plan)


def test_featurization_has_no_keyed_shuffle_and_no_python(spark, sf001):
    plan = _plan(common.labelled(spark, sf001))
    assert not _keyed_shuffles(plan)
    assert plan.count("Exchange") <= 1 and ("Exchange" not in plan or "RoundRobinPartitioning" in plan)
    assert "Python" not in plan and "ArrowEval" not in plan and "MapInArrow" not in plan


def test_scoring_is_one_pass_without_keyed_shuffle(spark, sf001):
    models = common.newest_models(spark, sf001)
    plan = _plan(coded_predictions(models, common.open_features(spark, sf001)))
    assert not _keyed_shuffles(plan)
    assert plan.count("MapInArrow") == 1


def test_scan_reads_only_needed_columns(spark, sf001):
    df = common.labelled(spark, sf001).select("row_id", "label")
    text = df._jdf.queryExecution().executedPlan().toString()
    for unused in ("description", "resolution", "incident_num"):
        assert unused not in text


def test_class_report_scores_once(spark, sf001):
    from tideline.plans import evaluation

    assert _plan(evaluation.class_report(spark, sf001)).count("MapInArrow") == 1
