"""The corpus pipeline over made-up documents."""

import os

import pytest

import corpus_pipeline


def test_stages_take_effect(spark, tmp_path):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    line = "This made-up line stands in many of the documents of this test."
    rows = [(i, f"{' '.join(f'word{i}x{k} the' for k in range(90))}\n{line}\nmail a{i}@example.org", "en", "s", 1) for i in range(8)]
    rows += [(20, rows[0][1] + " more", "en", "s", 1), (30, "123 456", None, None, None), (31, None, "en", None, None), (None, "No id here", "en", "s", 10)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    columns, sizes = docs.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == columns
        sizes.append(docs.count())
    assert sizes == [10, 10, 9, 9]
    left = docs.collect()
    assert sum(line in r.text for r in left) <= 1 and not any(f"a{i}@example.org" in r.text for i in range(8) for r in left)
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert len(packed) == 9 and len({r.sequence_id for r in packed}) == -(-sum(r.length for r in packed) // 4096)


def test_one_copy_stays_whatever_the_ids_are(spark):
    texts = [" ".join(f"word{i}x{k}" for k in range(30)) for i in range(3)]
    rows = [(1, texts[0]), (1, texts[0]), (2, texts[1]), (None, texts[1]), (None, texts[2]), (None, texts[2]), (3, None), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    left = corpus_pipeline.one_of_each_group(spark, docs, "").collect()
    assert sorted(r.text or "" for r in left) == ["", "", *texts]
