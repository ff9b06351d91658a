"""Near-duplicate groups against comparing all pairs, on small made-up documents."""

import random

import pytest

from flowcase.llm.components import components
from flowcase.llm.near_duplicates import near_duplicates


def expected(rows, size, percent):
    """{row: (shingles, component)} by comparing every pair."""
    sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        k = min(size, len(words))
        sets.append({tuple(words[i:i + k]) for i in range(len(words) - k + 1)} if k else set())
    group = list(range(len(rows)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                group[root(i)] = root(j)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        least[root(i)] = min(doc_id, least.get(root(i), doc_id))
    return sorted((doc_id, len(sets[i]), least[root(i)]) for i, (doc_id, _) in enumerate(rows))


def copies(seed, families, members, length, edits):
    """Families of texts that differ in a few words, so that many pairs lie near the limit."""
    rng = random.Random(seed)
    texts = []
    for f in range(families):
        base = [f"w{f}x{rng.randrange(10**6)}" for _ in range(length)]
        for _ in range(members):
            words = list(base)
            for _ in range(rng.randrange(edits)):
                words[rng.randrange(length)] = f"e{rng.randrange(10**6)}"
            texts.append(" ".join(words))
    rng.shuffle(texts)
    return list(enumerate(texts, 100))


@pytest.mark.parametrize(("size", "percent"), [(3, 85), (5, 80)])
def test_matches_all_pairs(spark, size, percent):
    rows = copies(size, 6, 40, 120, 9)
    rows += [(1, ""), (2, None), (3, " \t\n"), (4, "One"), (5, "one "), (6, "one two"), (7, "ONE\ftwo"), (8, "a " * 60_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = near_duplicates(docs, shingle_words=size, percent=percent).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got) == expected(rows, size, percent)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_odd_rows(spark):
    rows = [(None, "same text here again"), (None, None), (3, "same text here again"), (3, "same text here again"), (2, "alone")]
    docs = spark.createDataFrame([(t, i, 0) for i, t in rows], "text string, key long, n_shingles int")
    got = near_duplicates(docs, "key")
    assert got.columns == ["key", "n_shingles", "component_id", "kept"]
    assert sorted(map(repr, (tuple(r)[:1] + tuple(r)[2:] for r in got.collect()))) == sorted(map(repr, [
        (None, 3, False), (None, None, True), (3, 3, True), (3, 3, True), (2, 2, True)]))
    assert near_duplicates(docs.where("false"), "key").collect() == []


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 200).selectExpr("id as a", "id + 1 as b").union(spark.createDataFrame([(900, 901), (901, 901)], "a long, b long"))
    got = {r.id: r.component for r in components(links).collect()}
    assert got == {**dict.fromkeys(range(1, 201), 1), 900: 900, 901: 900}
