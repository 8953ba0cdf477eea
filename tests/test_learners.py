"""Worked examples and properties of the learners, on small rows the tests build."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tideline import presets
from tideline.functions.hashing import is_held_out, row_hash
from tideline.operators import kmeans, linear, metrics
from tideline.operators import naive_bayes as nbm
from tideline.operators.kmeans import Centres
from tideline.operators.linear import LinearModel
from tideline.operators.naive_bayes import NaiveBayesModel
from tideline.plans.incremental import merge_nb
from tideline.sources.model_store import Models


def test_split_hash_examples(spark):
    rows = spark.range(3).select(F.col("id"), row_hash("id").alias("h")).select(
        "id", "h", is_held_out("h").alias("held")).orderBy("id").collect()
    assert [r["h"] for r in rows] == [1051467580, 2177472128, 3494744900]
    assert [r["held"] for r in rows] == [False, False, True]


def _rows(spark, pairs):
    return spark.createDataFrame([(lab, [float(x)]) for lab, x in pairs], "label INT, features ARRAY<DOUBLE>")


def test_naive_bayes_example_and_batching(spark):
    one = NaiveBayesModel.from_state(nbm.summarise(_rows(spark, [(0, 1), (1, 5), (0, 3), (1, 9)]), 1))
    assert one.counts == [2, 2] and one.means == [[2.0], [7.0]] and one.m2 == [[2.0], [8.0]]
    assert math.isclose(one.eps(), 0.000875, rel_tol=1e-12)
    a = NaiveBayesModel.from_state(nbm.summarise(_rows(spark, [(0, 1), (1, 5)]), 1))
    b = NaiveBayesModel.from_state(nbm.summarise(_rows(spark, [(0, 3), (1, 9)]), 1))
    merged = merge_nb(a, b)
    assert merged.counts == one.counts and merged.means == one.means and merged.m2 == one.m2
    spark_merged = nbm.merge(nbm.summarise(_rows(spark, [(0, 1), (1, 5)]), 1),
                             nbm.summarise(_rows(spark, [(0, 3), (1, 9)]), 1)).orderBy("slot").collect()
    assert [list(r["m2"]) for r in spark_merged] == [[2.0], [8.0]]
    pts = spark.createDataFrame([(x, [float(x)]) for x in (2, 4, 7)], "x INT, features ARRAY<DOUBLE>")
    got = Models(one, None, None, None).score(pts, ["nb"], valid=None).orderBy("x").collect()
    assert [r["nb"] for r in got] == [0, 1, 1]
    scores = {c: [one_score(one, c, x) for x in (2, 4, 7)] for c in (0, 1)}
    assert [round(s, 6) for s in scores[0]] == [-1.612523, -3.610775, -14.101595]
    assert [round(s, 6) for s in scores[1]] == [-5.429659, -3.430096, -2.305342]


def one_score(model, c, x):
    var = model.variances()[c][0]
    return math.log(model.counts[c] / model.total) - 0.5 * (math.log(2 * math.pi * var)
                                                           + (x - model.means[c][0]) ** 2 / var)


def _linear_rows(spark):
    return spark.createDataFrame([(0, 0, 0, 0, [1.0, 2.0]), (1, 1, 0, 1, [2.0, 0.0])],
                                 "key INT, h BIGINT, shard INT, label INT, features ARRAY<DOUBLE>")


def test_linear_examples(spark):
    start = {m: LinearModel.zeros(1, 2) for m in ("sgd", "pac")}
    out = linear.fit(_linear_rows(spark), start, 2, 1, "key")
    assert np.allclose(out["sgd"].weights[0], [-9.990010, 19.980020], atol=1e-6)
    assert math.isclose(out["sgd"].bias[0], 0.009990, abs_tol=1e-6)
    assert np.allclose(out["pac"].weights[0], [-0.6, 0.4]) and math.isclose(out["pac"].bias[0], -0.2)
    assert out["sgd"].steps == 2


def sequential_sgd(rows, classes, dims, alpha=1e-4, t0=1000.0):
    w = [[0.0] * dims for _ in range(classes)]
    b = [0.0] * classes
    for t, (label, x) in enumerate(rows):
        eta = 1.0 / (alpha * (t0 + t))
        for c in range(classes):
            y = 1.0 if label == c else -1.0
            m = y * (sum(wi * xi for wi, xi in zip(w[c], x)) + b[c])
            w[c] = [wi * (1.0 - eta * alpha) for wi in w[c]]
            if m <= 1.0:
                w[c] = [wi + eta * y * xi for wi, xi in zip(w[c], x)]
                b[c] += eta * y
    return np.array(w), np.array(b)


def test_one_shard_is_the_sequential_loop(spark):
    rng = np.random.default_rng(7)
    data = [(int(rng.integers(0, 3)), [float(v) for v in rng.normal(size=2)]) for _ in range(60)]
    df = spark.createDataFrame([(i, i, 0, lab, x) for i, (lab, x) in enumerate(data)],
                               "key INT, h BIGINT, shard INT, label INT, features ARRAY<DOUBLE>")
    out = linear.fit(df.repartition(4), {m: LinearModel.zeros(3, 2) for m in ("sgd", "pac")}, 2, 1, "key")
    w, b = sequential_sgd(data, 3, 2)
    assert np.allclose(out["sgd"].weights, w, rtol=1e-10) and np.allclose(out["sgd"].bias, b, rtol=1e-10)


def test_shards_do_not_depend_on_partitioning(spark):
    rng = np.random.default_rng(3)
    rows = [(i, int(rng.integers(0, 2**32)), int(rng.integers(0, 4)), int(rng.integers(0, 3)),
             [float(v) for v in rng.normal(size=3)]) for i in range(200)]
    df = spark.createDataFrame(rows, "key INT, h BIGINT, shard INT, label INT, features ARRAY<DOUBLE>")
    start = {m: LinearModel.zeros(3, 3) for m in ("sgd", "pac")}
    a = linear.fit(df.repartition(1), start, 3, 4, "key")
    b = linear.fit(df.repartition(7), start, 3, 4, "key")
    for m in ("sgd", "pac"):
        assert np.allclose(a[m].weights, b[m].weights, rtol=1e-12) and a[m].steps == b[m].steps


def test_kmeans_update_example(spark):
    old = Centres([0, 1, 2], [2, 1, 1], [[0.0], [10.0], [100.0]])
    batch = spark.createDataFrame([([1.0],), ([5.0],), ([12.0],)], "features ARRAY<DOUBLE>")
    new = kmeans.update(old, batch, 1)
    assert new.vecs == [[1.5], [11.0], [100.0]] and new.counts == [4, 2, 1]


def test_kmeans_seed_is_repeatable_and_stops_early(spark):
    pts = spark.createDataFrame([(i, [float(i % 3), 0.0]) for i in range(30)], "key INT, features ARRAY<DOUBLE>")
    a, ka = kmeans.seed(pts, 5, "key")
    b, kb = kmeans.seed(pts.repartition(5), 5, "key")
    assert ka == kb and len(a) == 3
    assert sorted(v[0] for v in a.vecs) == [0.0, 1.0, 2.0]


def test_class_report_example(spark):
    truth, pred = [0, 0, 0, 1, 1, 2], [0, 0, 1, 1, 0, 0]
    long = spark.createDataFrame([("m", t, p) for t, p in zip(truth, pred)], "model STRING, label INT, pred INT")
    rep = {r["label"]: r for r in metrics.class_report(spark, metrics.confusion(long), 4, ["m"]).collect()}
    assert [round(rep["0"][k], 6) for k in ("precision", "recall", "f1")] == [0.5, 0.666667, 0.571429]
    assert rep["3"]["support"] == 0 and rep["3"]["f1"] == 0.0
    assert round(rep["macro"]["f1"], 6) == 0.267857 and round(rep["weighted"]["f1"], 6) == 0.452381
    assert rep["micro"]["precision"] == 0.5 and rep["micro"]["support"] == 6


@pytest.mark.parametrize("values", [[5, 1, 9, 3], list(range(1000, 0, -7))])
def test_exact_ranks(spark, values):
    from tideline.operators.ranking import with_rank
    df = spark.createDataFrame([(v,) for v in values], "row_id BIGINT").repartition(3)
    ranked, cached = with_rank(df, "row_id")
    got = {r["row_id"]: r["rank"] for r in ranked.collect()}
    cached.unpersist()
    assert got == {v: i + 1 for i, v in enumerate(sorted(values))}


def _h(seed, key):
    import hashlib
    return int(hashlib.md5(f"{seed}:{key}".encode()).hexdigest()[:8], 16)


def brute_force_seed(points, k):
    """Plain-Python seeded k-means++ over (key, vector) pairs."""
    chosen, keys = [], []
    first = min(points, key=lambda p: (_h("0", p[0]), p[0]))
    chosen.append(first[1])
    keys.append(first[0])
    for r in range(2, k + 1):
        best = None
        for key, x in points:
            d2 = min(sum((a - b) ** 2 for a, b in zip(x, c)) for c in chosen)
            if d2 <= 0:
                continue
            score = -math.log((_h(f"0:{r}", key) + 0.5) / 2 ** 32) / d2
            if best is None or (score, key) < best[:2]:
                best = (score, key, x)
        if best is None:
            break
        chosen.append(best[2])
        keys.append(best[1])
    return keys, chosen


def test_seed_matches_brute_force(spark):
    rng = np.random.default_rng(11)
    pts = [(int(i), [float(v) for v in rng.normal(size=3).round(2)]) for i in rng.permutation(300)[:120]]
    pts += [(1000 + i, list(pts[i][1])) for i in range(5)]  # repeated points
    df = spark.createDataFrame(pts, "row_id BIGINT, features ARRAY<DOUBLE>").repartition(4)
    centres, keys = kmeans.seed(df, 8, "row_id")
    want_keys, want_vecs = brute_force_seed(pts, 8)
    assert keys == want_keys and centres.vecs == want_vecs


def test_merge_all_equals_one_fit(spark):
    rows = [(b, lab, [float(x), float(x * x % 7)]) for b, (lab, x) in
            enumerate([(0, 1), (1, 5), (0, 3), (1, 9), (0, 4), (2, 2), (1, 1)])]
    df = spark.createDataFrame(rows, "b INT, label INT, features ARRAY<DOUBLE>")
    one = {r["slot"]: r for r in nbm.summarise(df, 2).collect()}
    many = {r["slot"]: r for r in nbm.merge_all(nbm.summarise(df, 2, by=["b"]), 2).collect()}
    assert set(one) == set(many)
    for s in one:
        assert one[s]["n"] == many[s]["n"]
        assert np.allclose(one[s]["vec"], many[s]["vec"]) and np.allclose(one[s]["m2"], many[s]["m2"])


def test_many_shards_in_few_tasks_equal_plain_loops(spark):
    draw = np.random.default_rng(5)
    shards, dims, classes = 90, 3, 4
    rows = [(i, int(draw.integers(classes)), int(h), int(h) // 100 % shards, draw.normal(size=dims).tolist())
            for i, h in enumerate(draw.integers(0, 1 << 32, 4000))]
    rows[7] = (*rows[7][:4], [0.0] * dims)
    df = spark.createDataFrame(rows, "key BIGINT, label INT, h BIGINT, shard BIGINT, features ARRAY<DOUBLE>")
    start = {m: LinearModel(draw.normal(size=(classes, dims)), draw.normal(size=classes), 5, list(range(classes)))
             for m in ("sgd", "pac")}
    hyper = presets.Hyper.as_dict()
    got = {(r.model, r.shard, r.slot): r for r in linear.shard_states(df, start, dims, shards, "key").collect()}
    assert len(got) == 2 * shards * classes
    for shard in range(shards):
        own = sorted((h, key, label, x) for key, label, h, s, x in rows if s == shard)
        for c in range(classes):
            for m in start:
                w, b = start[m].weights[c].copy(), start[m].bias[c]
                for t, (_, _, label, x) in enumerate(own):
                    x, y = np.array(x), 1.0 if label == c else -1.0
                    margin = y * (w @ x + b)
                    if m == "sgd":
                        eta = 1 / (hyper["alpha"] * (hyper["sgd_t0"] + 5 + t))
                        w *= 1 - eta * hyper["alpha"]
                        step = eta * y if margin <= 1 else 0.0
                    else:
                        step = min(hyper["pa_c"], max(0.0, 1 - margin) / (x @ x)) * y if x @ x > 0 else 0.0
                    w, b = w + step * x, b + step
                r = got[m, shard, c]
                assert r.rows == len(own) and np.allclose([*r.vec, r.bias], [*w, b], rtol=1e-9, atol=1e-9)
