"""Line deduplication against a plain Python version, on small made-up documents."""

import re

from flowcase.llm.line_dedup import dedup_lines

LONG = "This line is made up for the test and is long enough to count."
ACCENTS = "é" * 40


def expected(rows, min_chars=40, min_docs=5):
    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), re.sub(r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$", "", line))
    holders = {}
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(key(line)) >= min_chars:
                holders.setdefault(key(line), set()).add(doc_id)
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if doc_id is None or len(holders.get(key(x), ())) < min_docs or max(holders[key(x)]) == doc_id]
        out.append((doc_id, None if text is None else "\n".join(kept), len(lines), len(lines) - len(kept)))
    return out


def order(rows):
    return sorted(rows, key=repr)


def test_matches_plain_version(spark):
    rows = [(i, f"own line {i}\n{LONG}\n\n  {LONG.upper()}\t\nend") for i in range(6)]
    rows += [(10 + i, f"{ACCENTS}\n{LONG[:39]}") for i in range(5)]
    rows += [(20 + i, "É" * 40) for i in range(4)] + [(30, None), (31, ""), (32, "\n"), (None, LONG), (None, None)]
    rows += [(3, f"own line 3\n{LONG}\n\n  {LONG.upper()}\t\nend"), (40, "word " * 50_000 + "\n" + LONG)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = dedup_lines(docs)
    assert got.columns == ["doc_id", "text", "n_lines", "n_dropped"]
    assert order(tuple(r) for r in got.collect()) == order(expected(rows))


def test_repeated_rows_are_one_document(spark):
    docs = spark.createDataFrame([(1, LONG)] * 9, "doc_id long, text string")
    assert {r.n_dropped for r in dedup_lines(docs).collect()} == {0}


def test_clashing_columns_and_empty_table(spark):
    docs = spark.createDataFrame([(i, "x", LONG, i) for i in range(5)], "id long, key string, text string, n_lines int")
    got = dedup_lines(docs, "id")
    assert got.columns == ["id", "key", "text", "n_lines", "n_dropped"]
    assert sorted((r.id, r.text, r.n_lines) for r in got.collect()) == [(i, "", 1) for i in range(4)] + [(4, LONG, 1)]
    assert dedup_lines(docs.where("false"), "id").collect() == []
