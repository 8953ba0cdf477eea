"""License statements, spelling variants and the prefix trie, against brute force on small made-up rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from tideline.llm import licenses, prefix_trie, spelling

DOCS = "doc_id BIGINT, text STRING, label STRING, content INT, key INT"  # the last three clash with names used inside


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "x", 1, 2) for i, t in rows], DOCS)


def test_license_names_are_found_wherever_their_words_stand(spark):
    draw = random.Random(1)
    parts = ["MIT", "license", "License,", "apache", "general", "public", "gnu", "ÀMIT", "mit-license", "the", "—", "\n"]
    rows = [(i, " ".join(draw.choices(parts, k=draw.randint(0, 60)))) for i in range(400)]
    rows += [(400, None), (401, ""), (None, "MIT license"), (None, "MIT license"), (7, "apache license"), rows[3],
             (402, "word " * 400_000 + "mit license")]
    got = licenses.license_report(frame(spark, rows)).collect()
    want = []
    for doc, text in rows:
        lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        places = [(i, label) for name, label in licenses.NAMES.items() for i in range(len(words))
                  if words[i:i + len(name.split())] == name.split()]
        starts = [i for i, _ in places]
        want.append((doc, len(words), len(places), min(starts, default=None), max(starts, default=None),
                     ",".join(sorted({label for _, label in places}))))
    assert Counter(tuple(r)[:6] for r in got) == Counter(want)


def test_changed_notices_are_found_and_other_texts_left_alone(spark):
    notice = licenses.NOTICES["mit"].split()
    inserted = notice[:15] + ["kindly"] + notice[15:]
    halves = notice[:18] + ["unrelated"] * 40 + notice[18:]
    texts = [" ".join(notice), "intro " + " ".join(inserted).upper(), " ".join(halves), " ".join(reversed(notice)),
             "to deal in the software without restriction"]
    spans = {r.doc_id: r for r in licenses.license_spans(frame(spark, enumerate(texts))).collect()}
    assert sorted(spans) == [0, 1] and {s.label for s in spans.values()} == {"mit"}
    assert (spans[0].first_word, spans[0].last_word, spans[0].similarity) == (0, len(notice), 1.0)
    assert spans[1].first_word == 1 and 0.8 <= spans[1].similarity < 1


def test_word_hashes_do_not_depend_on_blocks(monkeypatch):
    text = np.frombuffer("One two-three ÜBER  four".encode() * 30, np.uint8)
    whole = licenses.word_hashes(text)
    monkeypatch.setattr(licenses, "BLOCK", 7)
    for a, b in zip(whole, licenses.word_hashes(text)):
        assert (a == b).all()


def edits(a, b):
    """Whether b is a with one letter replaced or added."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def check_variants(spark, counts):
    words = spark.createDataFrame([(w, 1) for w, n in counts.items() for _ in range(n)] + [(None, 1)], "word STRING, n INT")
    known = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    near = {w: [v for v in known if edits(w, v) or edits(v, w)] for w in known}
    form = {}
    for w, n in known.items():
        best = min(near[w], key=lambda v: (-known[v], v), default=None)
        if best and known[best] >= 10 * n:
            form[w] = best

    def root(w):
        return root(form[w]) if w in form else w

    want = {(w, form.get(w), root(w), n, len(near[w]), known.get(form.get(w))) for w, n in known.items()}
    got = spelling.spelling_variants(words).collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want
    return form


def made_up_words(size):
    draw = random.Random(2)
    counts = Counter()
    for _ in range(size):
        word = "".join(draw.choices("aabcé", k=draw.randint(6, 9)))
        counts[word] += draw.choice([1, 2, 3, 40, 900])
    counts["z" * 3000] = counts["z" * 2999] = 2
    return counts


def test_variants_equal_brute_force(spark):
    assert len(check_variants(spark, made_up_words(400))) > 5


def test_variants_do_not_depend_on_cells(spark, monkeypatch):
    for name, value in {"SAMPLE": 200, "CELL_SAMPLE": 5, "CELL_WORDS": 20, "HELD_WORDS": 9, "LEAF": 4}.items():
        monkeypatch.setattr(spelling, name, value)
    check_variants(spark, made_up_words(300))


def test_words_of_texts(spark):
    docs = frame(spark, [(1, "ÀB'Éa X1y  "), (2, None), (3, ""), (None, "12 b")])
    assert sorted(map(tuple, spelling.words_of(docs).collect()), key=str) == \
        sorted([(1, "Àb"), (1, "Éa"), (1, "x"), (1, "y"), (None, "b")], key=str)
    none = spelling.spelling_variants(spelling.words_of(docs))
    assert none.count() == 0


def brute_trie(conversations):
    members, ends = defaultdict(list), defaultdict(list)
    for conv in sorted(conversations):
        turns = tuple(conversations[conv])
        ends[turns].append(str(conv))
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(convs) - 1) * len(node[-1][1].encode()) if node else 0
    return {(m[0], len(n), members[n[:-1]][0] if n else None, len(m), children[n], leaves[n], saved[n],
             hashlib.sha256(",".join(ends[n]).encode()).hexdigest()) for n, m in members.items()}


def check_trie(spark):
    draw = random.Random(3)
    # Chat turns made up for the test: few distinct ones, so that many beginnings are shared.
    said = [("user", "hé"), ("user", "hello"), ("assistant", "hello"), ("", ""), ("u", "serhello")]
    talks = {c: draw.choices(said, k=draw.choice([1, 2, 5, 9])) for c in range(-3, 250)}
    talks |= {c: said[:3] for c in range(300, 420)}  # one very common conversation
    talks[500] = said * 12
    rows = [(c, t, role or None, text or None, "x") for c, turns in talks.items() for t, (role, text) in enumerate(turns)]
    rows.append((None, 1, "user", "lost", "x"))
    turns = spark.createDataFrame(rows, "conv_id BIGINT, turn INT, role STRING, text STRING, node STRING")
    ids = spark.createDataFrame([(c,) for c in [*talks, 600, 601]], "conv_id BIGINT")
    got = prefix_trie.prefix_trie(turns, ids).collect()
    want = brute_trie(talks | {600: [], 601: []})
    assert len(got) == len(want) and set(map(tuple, got)) == want
    assert prefix_trie.prefix_trie(turns.where("conv_id > 1000")).count() == 0


def test_trie_equals_brute_force(spark):
    check_trie(spark)


def test_trie_does_not_depend_on_the_sketch(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "CHUNK", 64)
    monkeypatch.setattr(prefix_trie, "MOST_COUNTERS", 256)
    monkeypatch.setattr(prefix_trie, "PIECE", 7)
    check_trie(spark)


def test_digest_of_many_ids_in_pieces(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "PIECE", 10)
    ends = spark.range(500).select(F.lit(b"n").alias("node"), F.col("id").alias("conv_id"))
    row = prefix_trie._end_digests(ends).collect()
    assert [r.ends_sha256 for r in row] == [hashlib.sha256(",".join(map(str, range(500))).encode()).hexdigest()]
