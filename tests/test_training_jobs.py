"""Training jobs against plain loops over their rows and against each other."""

from __future__ import annotations

import math
from threading import Barrier

import numpy as np
import pytest
from tideline.operators import linear
from tideline.plans import common, comparisons, evaluation, feeds, learning, scoring

MODELS = ("nb", "sgd", "pac", "mbk")
SHARDS, CLASSES, DIMS = 16, 39, 7


def _by(df, *keys):
    return {tuple(r[k] for k in keys): r for r in df.collect()}


def plain_mixed_pass(rows, weights, bias, steps, model):
    """One online pass over (h, key, label, x) rows in 16 shards from the same start, averaged by shard size."""
    shards = {}
    for h, key, label, x in sorted(rows, key=lambda r: (r[0], r[1])):
        shards.setdefault(h // 100 % SHARDS, []).append((label, np.array(x)))
    parts = []
    for part in shards.values():
        w, b = weights.copy(), bias.copy()
        for i, (label, x) in enumerate(part):
            for c in range(CLASSES):
                y = 1.0 if c == label else -1.0
                margin = y * (w[c] @ x + b[c])
                if model == "sgd":
                    eta = 1.0 / (1e-4 * (1000.0 + steps + i))
                    w[c] *= 1.0 - eta * 1e-4
                    move = eta * y if margin <= 1.0 else 0.0
                else:
                    move = y * min(1.0, max(0.0, 1.0 - margin) / (x @ x))
                w[c] += move * x
                b[c] += move
        parts.append((len(part), w, b))
    total = sum(n for n, _, _ in parts)
    return (sum(n * w for n, w, _ in parts) / total, sum(n * b for n, _, b in parts) / total,
            steps + max(n for n, _, _ in parts))


@pytest.mark.parametrize("job,model", [(learning.sgd_update, "sgd"), (learning.pa_update, "pac")])
def test_linear_updates_equal_a_plain_loop(spark, sf0001, job, model):
    rows = [(r["h"], r["row_id"], r["label"], r["features"]) for r in common.training_rows(spark, sf0001).collect()]
    w, b, steps = plain_mixed_pass(rows, np.zeros((CLASSES, DIMS)), np.zeros(CLASSES), 0, model)
    got = sorted(job(spark, sf0001).collect(), key=lambda r: r["slot"])
    assert {r["n"] for r in got} == {steps}
    assert np.allclose([r["vec"] for r in got], w, rtol=1e-8) and np.allclose([r["bias"] for r in got], b, rtol=1e-8)


def test_linear_models_carry_over_from_batch_to_batch(spark, sf0001):
    voc = common.vocab(spark, sf0001)
    rows = feeds.staged_rows(spark, sf0001, voc).where("valid AND NOT held_out").collect()
    got = _by(feeds.linear_multi_batch(spark, sf0001), "model", "slot")
    for model in ("sgd", "pac"):
        w, b, steps = np.zeros((CLASSES, DIMS)), np.zeros(CLASSES), 0
        for batch in sorted({r["batch_id"] for r in rows}):
            part = [(r["h"], r["key"], r["label"], r["features"]) for r in rows if r["batch_id"] == batch]
            w, b, steps = plain_mixed_pass(part, w, b, steps, model)
        assert {got[model, c]["n"] for c in range(CLASSES)} == {steps}
        assert np.allclose([got[model, c]["vec"] for c in range(CLASSES)], w, rtol=1e-7)
        assert np.allclose([got[model, c]["bias"] for c in range(CLASSES)], b, rtol=1e-7)


def test_trained_state_is_committed(spark, sf0001):
    trained = _by(learning.batch_train(spark, sf0001), "model", "slot")
    saved = _by(learning.model_save(spark, sf0001), "model", "slot")
    assert trained.keys() == saved.keys() and {m for m, _ in trained} == set(MODELS)
    # The stored versions end with an unfinished one, whose number is not used again.
    assert {r["version"] for r in saved.values()} == {7}
    for r in learning.nb_update(spark, sf0001).collect():
        stored = trained["nb", r["slot"]]
        assert stored["n"] == r["n"] and np.allclose(stored["m2"], r["m2"]) and np.allclose(stored["vec"], r["vec"])


def test_kmeans_counts_every_training_row(spark, sf0001):
    voc = common.vocab(spark, sf0001)
    rows = feeds.staged_rows(spark, sf0001, voc).where("valid AND NOT held_out").count()
    centres = feeds.kmeans_multi_batch(spark, sf0001).collect()
    assert len(centres) == 39 and sum(r["n"] for r in centres) == rows
    assert sum(r["n"] for r in learning.embeddings_kmeans(spark, sf0001).collect()) == \
        learning.wide_rows(spark, sf0001)[0].where("features IS NOT NULL").count()


def test_classifiers_learn_a_label_that_features_determine(spark, sf001):
    got = _by(learning.separable_learning_check(spark, sf001), "model")
    assert got["nb",]["accuracy"] > 0.9 > got["nb",]["baseline"]


def test_comparisons_agree_on_the_same_models(spark, sf001):
    accuracy = {m: r["accuracy"] for (m,), r in _by(learning.model_holdout_comparison(spark, sf001), "model").items()}
    smoothing = _by(comparisons.nb_variance_smoothing(spark, sf001), "var_smoothing")
    assert len(smoothing) == 5 and smoothing[1e-4,]["accuracy"] == accuracy["nb"]
    scaling = _by(comparisons.feature_scaling_comparison(spark, sf001), "scaling")
    for m in comparisons.CLASSIFIERS:
        assert scaling["none",][m] == accuracy[m]
    sizes = _by(feeds.batch_size_comparison(spark, sf001), "batch_size", "model")
    assert {sizes[n, "nb"]["accuracy"] for n in (10_000, 50_000, 100_000)} == {accuracy["nb"]}
    replay = feeds.incidents_replay_train(spark, sf001).collect()
    assert len(replay) == 1 and replay[0]["nb"] == accuracy["nb"]
    sweep = _by(learning.linear_shard_sweep(spark, sf001, shards=(16,)), "model")
    assert sweep["sgd",]["accuracy"] == accuracy["sgd"] and sweep["pac",]["accuracy"] == accuracy["pac"]


def test_standardised_features(spark):
    rows = spark.createDataFrame([([1.0, 5.0],), ([3.0, 5.0],)], "features ARRAY<DOUBLE>")
    other = spark.createDataFrame([([4.0, 9.0],)], "features ARRAY<DOUBLE>")
    assert comparisons.standardised(other, rows, 2).first()["features"] == [2.0, 0.0]
    assert comparisons.standardised(other, rows.limit(0), 2).first()["features"] == [0.0, 0.0]


def test_backtest_learns_from_earlier_years_only(spark, sf0001):
    rows = [(int(r["features"][6]), r["label"]) for r in common.labelled(spark, sf0001).where("valid").collect()]
    years = sorted({y for y, _ in rows})
    got = {y: r for (y,), r in _by(comparisons.yearly_backtest(spark, sf0001), "year").items()}
    assert sorted(got) == years[1:]
    for year, r in got.items():
        before, now = [c for y, c in rows if y < year], [c for y, c in rows if y == year]
        top = min(set(before), key=lambda c: (-before.count(c), c))
        assert (r["train_rows"], r["test_rows"]) == (len(before), len(now))
        assert math.isclose(r["baseline"], now.count(top) / len(now))
        assert all(0 <= r[m] <= 1 for m in comparisons.CLASSIFIERS)


def test_class_probabilities(spark, sf001):
    codes = {r["id"]: r["pred"] for r in scoring.nb_predict(spark, sf001).collect()}
    got = scoring.nb_class_probabilities(spark, sf001).collect()
    assert len(got) == len(codes)
    for r in got:
        if codes[r["id"]] is None:
            assert r["probs"] is None
        else:
            assert len(r["probs"]) == CLASSES and math.isclose(sum(r["probs"]), 1, abs_tol=1e-9)
            assert min(r["probs"]) >= 0 and r["probs"][codes[r["id"]]] == max(r["probs"])


def test_accuracy_is_the_micro_average(spark, sf0001):
    micro = _by(evaluation.class_report(spark, sf0001).where("label = 'micro'"), "model")
    for (m,), r in _by(evaluation.accuracy(spark, sf0001), "model").items():
        assert math.isclose(micro[m,]["precision"], r["accuracy"]) and micro[m,]["support"] == r["rows"]


def _feed_batches(spark, count, size, rest=0):
    """Made-up training rows: `count` batches of `size` rows, and a last one of `rest`."""
    rng = np.random.default_rng(5)
    rows = [(b, b * 1000 + i, int(rng.integers(CLASSES)), rng.normal(size=DIMS).tolist(), True, int(rng.integers(2 ** 32)), i % 5 == 0)
            for b in range(count + 1) for i in range(size if b < count else rest)]
    return spark.createDataFrame(rows, "batch_id BIGINT, key BIGINT, label INT, features ARRAY<DOUBLE>, valid BOOLEAN, "
                                       "h BIGINT, held_out BOOLEAN").repartition(3)


def test_replays_of_different_batch_sizes_run_side_by_side(spark, sf0001, monkeypatch):
    replay, together = feeds.replay_incidents, Barrier(3, timeout=60)

    def waiting(*args, **kwargs):
        together.wait()
        return replay(*args, **kwargs)

    monkeypatch.setattr(feeds, "replay_incidents", waiting)
    assert feeds.batch_size_comparison(spark, sf0001).count() == 12


def test_trainings_with_different_shard_counts_run_side_by_side(spark, sf0001, monkeypatch):
    fit, together = linear.fit, Barrier(4, timeout=60)

    def waiting(*args, **kwargs):
        together.wait()
        return fit(*args, **kwargs)

    monkeypatch.setattr(linear, "fit", waiting)
    assert [r["shards"] for r in learning.linear_shard_sweep(spark, sf0001).collect()] == [4, 4, 16, 16, 64, 64, 256, 256]
