"""Search, mixing and learned operators on small made-up tables."""

from __future__ import annotations

import random

import numpy as np
import pytest
from tideline.llm import ball_tree, mixing, multi_index, quality, toxicity


@pytest.fixture(scope="module")
def vectors(spark):
    draw = np.random.default_rng(3)
    rows = [(i, v.tolist()) for i, v in enumerate(draw.normal(size=(900, 8)).astype(np.float32))]
    rows += [(900 + i, rows[7][1]) for i in range(60)]  # one very common vector
    odd = [(2000, None), (2020, [1.0, None]), (2040, [float("nan")] * 8), (2060, [float("inf")] * 8), (2080, []),
           (None, rows[0][1]), (2100, [0.0] * 8), rows[40]]
    return spark.createDataFrame(rows + odd, "vec_id BIGINT, embedding ARRAY<FLOAT>"), dict(rows)


def test_exact_search_equals_brute_force(vectors):
    table, rows = vectors
    rows = rows | {2100: [0.0] * 8}
    ids = np.array(sorted(rows))
    whole = np.floor(64 * np.array([rows[i] for i in ids.tolist()], float)).astype(np.int64)
    got = {}
    for r in ball_tree.exact_top_k(table, k=20, every=20).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert set(got) == {i for i in rows if i % 20 == 0}
    for query, found in got.items():
        scores = whole @ whole[ids == query][0]
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != query][:20]
        assert found == [(ids[i], scores[i]) for i in order]


def test_nearest_neighbours_reach_the_promised_recall(vectors):
    table, rows = vectors
    ids = np.array(sorted(rows))
    units = np.array([rows[i] for i in ids.tolist()], float)
    units /= np.linalg.norm(units, axis=1)[:, None]
    hits = total = 0
    for query in ids[ids % 50 == 0]:
        scores = units @ units[ids == query][0]
        hits += sum(sorted(scores[ids != query])[-5:])
    for r in multi_index.nearest_neighbours(table).collect():
        assert abs(r.score - units[ids == r.vec_id][0] @ units[ids == r.query_id][0]) < 1e-12
        total += r.score
    assert total >= 0.98 * hits
    first = [r.vec_id for r in multi_index.nearest_neighbours(table, share=1.0).where("query_id = 900")
             .orderBy("rank").collect()]
    assert first == [7, 901, 902, 903, 904]  # ties go to the smaller id


def test_pairs_come_by_rising_distance():
    draw = np.random.default_rng(4)
    left, right = draw.random(6), draw.random(5)
    pairs = multi_index.nearest_pairs(left, right, [1] * 30, 30)
    sums = [left[p // 5] + right[p % 5] for p in pairs]
    assert sorted(pairs) == list(range(30)) and sums == sorted(sums)


def test_search_of_an_empty_table(vectors):
    table, _ = vectors
    none = table.where("vec_id < 0")
    assert ball_tree.exact_top_k(none).count() == 0 and multi_index.nearest_neighbours(none).count() == 0


def test_targets_fill_up_and_are_met(spark):
    draw = random.Random(10)
    sizes = {"a": 3, "b": 400, "c": 900, None: 50}
    rows = [(i, s, "w " * draw.randint(0, 60)) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    rows += [(5000, "b", None), (5001, "b", ""), (5002, "c", rows[500][2])]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, source STRING, text STRING")
    got = mixing.mix_sources(docs).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, mixing.mix_sources(docs).collect()))
    source = {i: s for i, s, _ in rows}
    words = {i: len((t or "").split()) for i, _, t in rows}
    have = {s: sum(n for i, n in words.items() if source[i] == s) for s in sizes}
    # Weights in code point order, null last: a 5, b 2, c 1, null 5.
    weights, want, left = {"a": 5, "b": 2, "c": 1, None: 5}, {}, sum(have.values())
    while True:
        level = left / sum(weights.values())
        full = [s for s, w in weights.items() if level * w > 3 * have[s]]
        if not full:
            break
        for s in full:
            want[s] = 3 * have[s]
            left -= want[s]
            del weights[s]
    want |= {s: level * w for s, w in weights.items()}
    taken = dict.fromkeys(sizes, 0)
    for r in got:
        assert r.size == words[r.doc_id] and r.source_size == have[source[r.doc_id]]
        assert abs(r.target - want[source[r.doc_id]]) < 1e-6 and 0 <= r.taken <= 3 * r.size
        taken[source[r.doc_id]] += r.taken
    for s in sizes:
        assert abs(taken[s] - want[s]) <= 4 * 2 * mixing.BLOCK_WORDS
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def words_by_source(docs):
    """Words of every source in a table of documents."""
    words = {}
    for r in docs.select("source", "text").collect():
        words[r.source] = words.get(r.source, 0) + len(r.text.split())
    return words


def test_quotas_equal_handing_out_blocks_one_by_one(spark):
    draw = random.Random(11)
    rows = [(s, f"s{i}", 10 ** 6, float(draw.randint(1, 4000))) for s in range(6) for i in range(9)]
    claims = spark.createDataFrame(rows, "shard INT, source STRING, words BIGINT, claim DOUBLE")
    got = {(r.shard, r.source): r.quota for r in mixing.shard_quotas(claims).collect()}
    for shard in range(6):
        own = {source: claim for s, source, _, claim in rows if s == shard}
        seats = dict.fromkeys(own, 0)
        for _ in range(int(sum(own.values()) / mixing.BLOCK_WORDS + 0.5)):
            seats[max(sorted(own), key=lambda s: own[s] / (2 * seats[s] + 1))] += 1
        assert {s: got.get((shard, s), 0) for s in own} == seats


@pytest.fixture(scope="module")
def labelled(spark):
    # Made-up documents: an invented insult marks toxic ones, rows of signs mark bad ones.
    draw = random.Random(12)
    words = [a + b for a in ("ba", "lo", "mi", "tu", "re") for b in ("n", "s", "ra", "li", "ko")]
    docs, labels = [(9000, None, None, None, None), (9001, "", "en", "a", 0)], [(9000, None, None), (None, 1, 1)]
    for i in range(600):
        text, toxic, good = draw.choices(words, k=draw.randint(20, 200)), i % 4 == 0, i % 3 > 0
        if toxic:
            text[draw.randrange(len(text))] = draw.choice(["grobnik", "GR0BNIK!", "grоbnik"])  # the last o is Cyrillic
        if not good:
            text = [w + "###" for w in text]
        docs.append((i, " ".join(text), "en", draw.choice("ab"), len(" ".join(text))))
        labels.append((i, int(good), int(toxic)))
    return (spark.createDataFrame(docs, "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"),
            spark.createDataFrame(labels, "doc_id BIGINT, quality INT, toxic INT"))


def test_toxicity_on_held_out_documents(labelled):
    docs, labels = labelled
    scored = toxicity.score_toxicity(docs, toxicity.learn_lexicon(docs, labels))
    assert scored.count() == docs.count()
    held = scored.join(labels.where("toxic IS NOT NULL"), "doc_id").where(toxicity.is_held_out(scored["doc_id"]))
    assert held.count() > 80 and held.where("predicted <> toxic").count() == 0
    assert toxicity.learn_lexicon(docs, labels.limit(0)).weights == ()


def test_exceptions_silence_a_word():
    lexicon = toxicity.Lexicon(((" trash", 2.0),), (" trash can ",), 1.0, -2.0)
    matcher = lexicon.matcher()
    assert matcher.density("Trash can") == 0 and matcher.density("trа5h") > 0  # the a is Cyrillic


def test_quality_separates_and_scores_all(labelled):
    docs, labels = labelled
    scored = quality.score_quality(docs, quality.fit_quality(docs, labels))
    assert scored.count() == docs.count() and scored.where("score IS NULL").count() == 0
    wrong = scored.join(labels, "doc_id").where("(score >= 0.5) <> (quality = 1)").count()
    assert wrong <= 6
    assert quality.fit_quality(docs, labels.limit(0)) is None
    assert quality.score_quality(docs, None).where("score = 1").count() == docs.count()
