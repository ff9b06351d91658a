"""Held-out accuracy and odd inputs of the language, quality and URL models; all texts and URLs are made up."""

import random

from flowcase.llm.language import codewords, fit_languages, identify_languages
from flowcase.llm.quality import FactorisationMachine, fit_quality, score_quality
from flowcase.llm.queries import document_quality
from flowcase.llm.url_filter import Rule, fit_urls, judge_urls, matching_rule, host_and_path
import numpy as np
from pyspark.sql import functions as F

WORDS = {"xx": ["bado", "kile", "mosa", "tulo"], "yy": ["strensch", "grulf", "hitzt", "knorp"], "zz": ["eaux", "ouille", "çienne", "été"]}


def texts(rng, lang, n):
    return " ".join(rng.choice(WORDS[lang]) + rng.choice(WORDS[lang]) for _ in range(n))


def test_codewords_differ():
    for classes in (2, 3, 7, 8, 40):
        code = codewords(classes)
        assert len({tuple(row) for row in code}) == classes and (np.abs(code.sum(axis=0)) < classes).all()


def test_languages_of_held_out_texts(spark):
    rng = random.Random(1)
    rows = [(lang, texts(rng, lang, rng.randrange(1, 40))) for lang in WORDS for _ in range(60)]
    train = spark.createDataFrame(rows + [(None, "kile"), ("xx", None), ("qq", "123 ...")], "lang string, text string")
    model = fit_languages(train)
    assert model.languages == ["xx", "yy", "zz"]
    held = [(lang, texts(rng, lang, 5), "x") for lang in WORDS for _ in range(20)]
    odd = [("und", None, "x"), ("und", "", "x"), ("und", " 12 !_", "x"), ("xx", "bado " * 50_000, "x")]
    got = identify_languages(spark.createDataFrame(held + odd, "lang string, text string, lang_score string"), model)
    assert got.columns == ["lang", "text", "lang_score", "lang_pred", "lang_ambiguous"]
    rows = got.collect()
    assert all(r.lang == r.lang_pred and 0 <= r.lang_score <= 1 for r in rows)
    assert sum(r.lang_ambiguous for r in rows) == 3


def test_without_labels_no_language_is_known(spark):
    empty = spark.createDataFrame([], "lang string, text string")
    assert [r.lang_pred for r in identify_languages(spark.createDataFrame([("bado",)], "text string"), fit_languages(empty)).collect()] == ["und"]


def test_quality_of_held_out_texts(spark):
    rng = random.Random(2)
    def text(good):
        words = texts(rng, "xx", rng.randrange(10, 80))
        return words if good else words.upper().replace(" ", "!! ")
    rows = [(i, text(i % 3 > 0), i % 3 > 0) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality boolean")
    labels = docs.where("doc_id < 300").selectExpr("doc_id", "int(quality) as quality").union(spark.createDataFrame([(350, None), (None, 1)], "doc_id long, quality int"))
    machine = fit_quality(docs, labels, sample_rows=250)
    held = score_quality(docs.where("doc_id >= 300"), machine).collect()
    assert sum((r.quality_score > 0.5) == r.quality for r in held) >= 97
    odd = spark.createDataFrame([(None, 1), ("", None), ("a " * 90_000, 3)], "text string, quality_score int")
    assert all(0 <= r.quality_score <= 1 for r in score_quality(odd, machine).collect())
    none = score_quality(odd, fit_quality(docs, labels.where("false"))).collect()
    assert all(abs(r.quality_score - 0.5) < 0.05 for r in none)


def test_pair_sum_equals_all_pairs():
    rng = np.random.default_rng(1)
    machine = FactorisationMachine(0.3, rng.normal(size=9), rng.normal(size=(9, 4)))
    index, value = np.array([0, 3, 8, 2, 5]), rng.normal(size=5)
    got, _ = machine.margins(index, value, np.array([0, 3]))
    for k, part in enumerate((slice(0, 3), slice(3, 5))):
        i, v = index[part], value[part]
        pairs = sum(v[a] * v[b] * machine.factors[i[a]] @ machine.factors[i[b]] for a in range(len(i)) for b in range(a))
        assert np.isclose(got[k], 0.3 + machine.linear[i] @ v + pairs)


RULES = [Rule("org/", "allow"), Rule("site.org/bad", "block"), Rule("com/", "block")]


def test_rules_and_trees(spark):
    urls = ["http://Site.ORG/bad/1?x#y", "https://a.site.org/good", "ftp://mysite.org/bad", "http://org", "x.org/", None, "",
            "http://b.com/a://c.org/", "http://c.net#://d.org/", "a\n://e.org/bad"]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id int, url string, host string")
    labelled = spark.createDataFrame([(f"http://w{i}.{'net' if i % 2 else 'info'}/p?a={i}",) for i in range(200)] + [(None,)], "url string").withColumn(
        "verdict", F.when(F.col("url").contains(".net"), "block").when(F.col("url").isNotNull(), "allow"))
    got = {r.page_id: r for r in judge_urls(pages, RULES, fit_urls(labelled)).collect()}
    assert [(got[i].host, got[i].path, got[i].rule) for i in range(len(urls))] == [
        ("site.org", "/bad/1", "site.org/bad"), ("a.site.org", "/good", "org/"), ("mysite.org", "/bad", "org/"), ("org", "", None),
        ("", "", None), ("", "", None), ("", "", None), ("b.com", "/a://c.org/", "com/"), ("c.net", "", None), ("e.org", "/bad", "org/")]
    assert got[0].verdict == "block" and got[1].verdict == "allow" and got[8].verdict == "block"
    assert {r.verdict for r in got.values()} <= {"allow", "block"}
    held = spark.createDataFrame([(f"http://v{i}.{'net' if i % 3 else 'info'}/q?a={i}",) for i in range(60)], "url string")
    assert judge_urls(held, [], fit_urls(labelled)).where("(verdict = 'block') != contains(url, '.net')").count() == 0
    assert {r.verdict for r in judge_urls(held, [], fit_urls(labelled.where("false"))).collect()} == {"allow"}


def test_document_quality_uses_the_stated_length(spark, tmp_path):
    # Made-up lengths: the texts are equal, so nothing else tells good from bad.
    docs = spark.range(200).selectExpr("id AS doc_id", "'the same text' AS text", "IF(id % 2 = 0, 5L, 100000L) AS n_chars")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    docs.selectExpr("doc_id", "CAST(doc_id % 2 AS int) AS quality").write.parquet(f"{tmp_path}/labels.parquet")
    scores = {r.doc_id: r.score for r in document_quality(spark, str(tmp_path)).collect()}
    assert max(scores[i] for i in range(0, 200, 2)) < min(scores[i] for i in range(1, 200, 2))


def test_digits_and_signs_are_not_letters():
    from flowcase.llm.language import gram_counts
    assert all(gram_counts(text) is None for text in (None, "", "12 ...", "½ ² ①", "_"))
    assert gram_counts("½ a") is not None
