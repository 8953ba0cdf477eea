"""The quality classifier's views: what they see, and what they teach each other."""

import numpy as np
import pytest

from tideline.llm import quality


def accuracy(views, features, labels):
    return np.array([((view.logits(x) > 0) == (labels == 1)).mean() for view, x in zip(views, features)])


def exchanged(features, labels, few, rounds):
    """Both views' accuracy on the last third, from `few` labelled examples, a quarter of them held for calibration."""
    held, known = np.arange(0, few, 4), np.setdiff1d(np.arange(few), np.arange(0, few, 4))
    rest, test = np.arange(few, 4000), np.arange(4000, 6000)
    views = quality.co_train([x[known] for x in features], labels[known], [x[rest] for x in features],
                             [x[held] for x in features], labels[held], rounds)
    return accuracy(views, [x[test] for x in features], labels[test])


@pytest.fixture(scope="module", params=range(3))
def examples(request):
    """Made-up examples: many weak signs in one view, and a group that nearly always tells in the other."""
    draw = np.random.default_rng(request.param)
    labels = (draw.random(6000) < 0.5).astype(int)
    signs = draw.normal(size=(6000, 200)) + np.outer(2 * labels - 1, draw.normal(size=200) * 0.15)
    groups = np.where(draw.random(6000) < 0.98, labels * 5 + draw.integers(0, 5, 6000), draw.integers(0, 10, 6000))
    return signs, np.eye(10)[groups], labels


def test_views_learn_from_each_other(examples):
    signs, groups, labels = examples
    alone, together = (exchanged([signs, groups], labels, 280, rounds) for rounds in (0, 4))
    assert together[0] > alone[0] + 0.004 and together[1] >= alone[1] - 0.002


def test_a_view_that_knows_nothing_teaches_nothing(examples):
    signs, _, labels = examples
    noise = np.eye(10)[np.random.default_rng(9).integers(0, 10, 6000)]
    alone, beside = (exchanged([signs, noise], labels, 280, rounds) for rounds in (0, 4))
    assert beside[0] == alone[0]


def test_runs_of_bytes_are_counted_across_pieces(monkeypatch):
    raw = bytes(np.random.default_rng(3).integers(97, 123, 1000, np.uint8))
    whole = quality.hashed_grams(raw)
    assert whole.sum() == len(raw) - 3 and quality.hashed_grams(b"abc").sum() == 0
    monkeypatch.setattr(quality, "PIECE", 7)
    assert (quality.hashed_grams(raw) == whole).all()


def test_words_alone_tell_quality(spark):
    # Made-up texts of equal length and look, which differ in their words only.
    draw = np.random.default_rng(5)
    words = {1: ["river", "stone", "cloud", "grass"], 0: ["offer", "cheap", "click", "prize"], 2: ["house", "table", "chair"]}
    docs, labels = [], []
    for i in range(900):
        good = i % 2
        text = " ".join(draw.choice(words[good] if draw.random() < 0.3 else words[2]) for _ in range(30))
        docs.append((i, text, "en", "a", len(text)))
        labels.append((i, good))
    docs = spark.createDataFrame(docs, "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT")
    labels = spark.createDataFrame(labels, "doc_id BIGINT, quality INT")
    model = quality.fit_quality(docs, labels.where("doc_id < 600"))
    held = quality.score_quality(docs, model).where("doc_id >= 600").join(labels, "doc_id")
    assert held.where("(score >= 0.5) <> (quality = 1)").count() <= 6
