"""Balanced classes: weights in each learner, and the comparison job."""

import random

import numpy as np
import pytest

from tideline.operators import linear
from tideline.operators import naive_bayes as nbm
from tideline.operators.naive_bayes import NaiveBayesModel
from tideline.plans import comparisons
from tideline.presets import Hyper

WEIGHTS = [0.5, 3.0, 2.0]


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(4)
    return [(i, draw.choice([0, 0, 0, 1, 2]), [draw.gauss(0, 1), draw.gauss(1, 2)], draw.randrange(10 ** 6))
            for i in range(120)]


def test_linear_weights_equal_a_plain_loop(spark, rows):
    hyper = Hyper.as_dict() | {"class_weights": WEIGHTS}
    start = {m: linear.LinearModel.zeros(3, 2) for m in linear.LINEAR_MODELS}
    table = spark.createDataFrame([(*r, 0) for r in rows], "key INT, label INT, features ARRAY<DOUBLE>, h BIGINT, shard INT")
    got = linear.fit(table, start, 2, 1, "key", hyper)
    sgd, pac = np.zeros((3, 3)), np.zeros((3, 3))  # weights and, last, the intercept
    for t, (_, label, x, _) in enumerate(sorted(rows, key=lambda r: (r[3], r[0]))):
        x1, v = np.array([*x, 1.0]), WEIGHTS[label]
        eta = 1 / (hyper["alpha"] * (hyper["sgd_t0"] + t))
        for c in range(3):
            y = 1 if c == label else -1
            miss = y * (sgd[c] @ x1) <= 1
            sgd[c, :2] *= 1 - eta * hyper["alpha"]
            sgd[c] += eta * v * y * x1 * miss
            loss = max(0.0, 1 - y * (pac[c] @ x1))
            pac[c] += min(v * hyper["pa_c"], loss / (x1[:2] @ x1[:2])) * y * x1
    for name, wanted in (("sgd", sgd), ("pac", pac)):
        assert np.allclose(np.column_stack([got[name].weights, got[name].bias]), wanted)


def test_whole_weights_equal_repeated_rows(spark, rows):
    times = [1, 3, 2]
    schema = "key INT, label INT, features ARRAY<DOUBLE>, h BIGINT"
    once = NaiveBayesModel.from_state(nbm.summarise(spark.createDataFrame(rows, schema), 2)).weighted(times)
    repeated = [r for r in rows for _ in range(times[r[1]])]
    often = NaiveBayesModel.from_state(nbm.summarise(spark.createDataFrame(repeated, schema), 2))
    assert once.counts == often.counts and np.isclose(once.eps(), often.eps())
    assert np.allclose(once.means, often.means) and np.allclose(once.variances(), often.variances())


def test_averages_by_class():
    truth, guess = [0, 0, 0, 1, 1, 2], [0, 0, 1, 1, 0, 0]
    accuracy, recall, f1 = comparisons.averaged_figures([(a, b, 1) for a, b in zip(truth, guess)], 4)
    assert (accuracy, round(recall, 6), round(f1, 6)) == (0.5, round((2 / 3 + 1 / 2) / 3, 6), 0.267857)
    assert comparisons.averaged_figures([], 4) == (None, None, None)


def test_comparison_of_weightings(spark, sf0001):
    got = {(r.weighting, r.model): r for r in comparisons.class_balance_comparison(spark, sf0001).collect()}
    scaled = comparisons.feature_scaling_comparison(spark, sf0001).where("scaling = 'standard'").first()
    assert len(got) == 6
    for model in comparisons.CLASSIFIERS:
        assert got["none", model].accuracy == pytest.approx(scaled[model])
    assert got["balanced", "nb"].mean_recall != got["none", "nb"].mean_recall
