"""Hard negatives, quality rules and importance resampling against plain versions, on small made-up rows."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowcase.llm import hard_negatives as mining
from flowcase.llm.hard_negatives import Side, angles, hard_negatives, score_bounds
from flowcase.llm.importance import crossing_features, draw, feature_gains, line_features, line_words, weigh
from flowcase.llm.quality_rules import Rule, apply_rules

VECTORS = "vec_id long, embedding array<double>, label int, rank int"


def negatives_by_sorting(rows, k_positive=5, k_negative=10):
    whole = [(i, np.floor(256 * np.array(v)).astype(int), label) for i, v, label in rows]
    for i, anchor, label in whole:
        if i % 20:
            continue
        scored = sorted((-int(anchor @ v), j, other) for j, v, other in whole if j != i and len(v) == len(anchor))
        for p, positive, _ in [s for s in scored if s[2] == label][:k_positive]:
            fit = [(-s, j) for s, j, other in scored if other != label and -30 * p <= -100 * s <= -90 * p][:k_negative]
            yield from ((i, positive, rank, j, -p, s) for rank, (s, j) in enumerate(fit, 1))


@pytest.mark.parametrize("spread", [0.05, 1.0])
def test_hard_negatives_equal_sorting_all_scores(spark, monkeypatch, spread):
    monkeypatch.setattr(mining, "ANCHORS", 7)
    monkeypatch.setattr(mining, "VECTORS", 90)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(4, 8))
    rows = [(i, [float(x) for x in centres[i % 4] + spread * rng.normal(size=8)], i % 5) for i in range(300)]
    rows += [(i, rows[40][1], i % 2) for i in range(300, 340)] + [(400, [0.0] * 8, 1), (420, [1.0, 2.0], 1), (421, [2.0, 2.0], 1), (422, [1.0, 1.0], 2)]
    odd = [(500, None, 1), (501, [1.0, None] * 4, 1), (502, [math.nan] * 8, 1), (503, [math.inf] * 8, 1), (504, rows[0][1], None), (None, rows[0][1], 1)]
    table = spark.createDataFrame([(*r, 9) for r in rows + odd + rows[:30]], VECTORS).repartition(4)
    got = sorted(map(tuple, hard_negatives(table, F.col("vec_id") % 20 == 0).collect()))
    assert got == sorted(negatives_by_sorting(rows)) and got


def test_hard_negatives_of_no_rows(spark):
    none = spark.createDataFrame([], VECTORS)
    assert hard_negatives(none, F.lit(True)).collect() == []
    one = spark.createDataFrame([(1, [1.0], 1, 0)], VECTORS)
    assert hard_negatives(one, F.lit(True)).collect() == [] == hard_negatives(one, F.lit(False)).collect()


def test_stored_angles_bound_every_score_and_rule_out_far_clusters():
    rng = np.random.default_rng(8)
    centres = np.linalg.qr(rng.normal(size=(16, 16)))[0][:6]
    vectors = np.floor(256 * (np.repeat(centres, 100, axis=0) + 0.02 * rng.normal(size=(600, 16)))).astype(int)
    ids = np.arange(600)
    side = Side(ids, ids, ids // 100, vectors, *angles(vectors, centres))
    low, high = score_bounds(side, side)
    scores = vectors @ vectors.T
    assert (low <= scores).all() and (scores <= high).all()
    near = np.equal.outer(side.label, side.label)
    assert ((high >= 0.5 * scores.max()) == near).mean() > 0.99


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    covered = {i + k for i in range(len(words) - 4) if runs[tuple(words[i : i + 5])] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_quality_counts_and_rules(spark):
    rng = random.Random(5)
    texts = [None, "", " \n\t\n", "a", "a a a a a a a", "a b c d e", "a b c d e a b c d e", "x\x0by\x1cz\xa0w\x85v", "the cat\n the cat\nthe cat\r\nthe cat"]
    texts += [" ".join(rng.choice(["the", "of", "é", "$x", "🙂", "a\n", "\n"]) for _ in range(rng.randrange(60))) for _ in range(200)]
    texts += ["long word " * 30_000, "clean words of a text that the rules should leave alone as it is in order"]
    rows = [(i, t, True, "x") for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, kept boolean, _words string")
    judged = {r.doc_id: r for r in apply_rules(table).collect()}
    for i, text in enumerate(texts):
        r = judged[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain_counts(text), text
        assert ("few words" in r.broken_rules) == (r.n_words < 10)
        assert ("repeated words" in r.broken_rules) == (100 * r.n_repeat_words > 20 * r.n_words)
        assert r.kept == (not r.broken_rules) and (r.text, r._words) == (text, "x")
    assert judged[len(texts) - 1].kept and not judged[len(texts) - 2].kept
    assert apply_rules(table.where("false")).collect() == []
    own = apply_rules(table, rules=[Rule("short", "n_words", most=1)])
    assert own.where("kept").count() == sum(plain_counts(t)[0] <= 1 for t in texts)


def test_rules_name_what_is_wrong(spark):
    plain = "the rain of the night and the wind in the trees kept all of us awake for a long time".split()
    made_up = {"symbols": [w + "###" for w in plain], "capitals": [w.upper() for w in plain], "exclamations": [w + "!!" for w in plain],
               "doubled words": [w for w in plain for _ in "12"], "stop words": [f"zq{i}" for i in range(60)]}
    rows = spark.createDataFrame([(name, " ".join(words)) for name, words in made_up.items()], "name string, text string")
    assert all(r.name in r.broken_rules for r in apply_rules(rows).collect())


def plain_features(text, longest):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


@pytest.mark.parametrize("longest", [1, 3])
def test_resampling_equals_counting_every_text(spark, longest):
    rng = random.Random(longest)
    line = lambda: " ".join(rng.choice(["The", "cat", "É9", "x-y", "", "Å", "b_c"]) for _ in range(rng.randrange(9)))
    lines = [line() for _ in range(30)]
    texts = [None, "", "--", "\n\n"] + ["\n".join(rng.choice(lines) for _ in range(rng.randrange(8))) for _ in range(150)]
    target = [None, "the cat Å\ncat the", "É9 x"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, weight int").repartition(3)
    gains = feature_gains(docs, spark.createDataFrame([(t,) for t in target], "text string"), buckets=50, longest=longest)

    bucket = lambda feature: zlib.crc32(feature.encode()) % 50
    s, t = (Counter(bucket(f) for text in side for f in plain_features(text, longest)[1]) for side in (texts, target))
    want = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 50) / ((s[b] + 1) * (t.total() + 50)))) for b in range(50)]
    assert gains.tolist() == want

    drawn = {r.doc_id: r for r in draw(weigh(docs, gains, longest=longest), percent=30, least_words=5, seed=7).collect()}
    scores = {}
    for i, text in enumerate(texts):
        n_words, features = plain_features(text, longest)
        weight = sum(want[bucket(f)] for f in features) // max(len(features), 1)
        noise = (int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        score = weight + math.floor(-1000 * math.log(-math.log(noise)))
        assert (drawn[i].n_words, drawn[i].n_features, drawn[i].weight, drawn[i].score) == (n_words, len(features), weight, score)
        if n_words >= 5:
            scores[i] = score
    best = sorted(scores, key=lambda i: (-scores[i], i))[: 30 * len(scores) // 100]
    assert {i: r["rank"] for i, r in drawn.items() if r["rank"]} == {i: place for place, i in enumerate(best, 1)}


def test_resampling_of_no_rows_and_odd_ids(spark):
    docs = spark.createDataFrame([(None, "a b"), (1, "a"), (1, "a")], "doc_id long, text string")
    gains = feature_gains(docs.where("false"), docs.where("false"), buckets=9)
    assert gains.tolist() == [0] * 9
    assert draw(weigh(docs.where("false"), gains)).collect() == []
    got = sorted((r.doc_id or 0, r["rank"]) for r in draw(weigh(docs, gains), percent=100, least_words=1).collect())
    assert got == [(0, 3), (1, 1), (1, 2)]


def test_features_split_by_line_are_those_of_the_whole_text():
    lines = [line_words(line) for line in "a b c\n\nd\ne f".split("\n")]
    split = [f for line in lines for f in line_features(line, 4)] + crossing_features(lines, 4)
    assert sorted(split) == sorted(line_features([w for line in lines for w in line], 4))
