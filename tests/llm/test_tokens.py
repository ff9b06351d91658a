"""SentencePiece codec and packing against the tokenizer libraries, on small made-up texts."""

import os

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from flowcase.llm.packing import best_fit, pack, token_pieces
from flowcase.llm.piece_codec import decode_pieces, encode_pieces

TEXTS = ["", None, " ", "  ", "a", " a", "a ", "a  b   c  ", "Tabs\tand\nlines\r\n", "▁marked ▁▁ text", "don't I'LL it's",
         "é é ﬁ ① İstanbul ΟΔΟΣ ΣΑΣ.", "漢字かな 한국어 नमस्ते 🙂👍🏽", "<s> </s> <unk> <|endoftext|> x<|startoftext|>y",
         "nul\x00 and\x1cunit\x85next line　wide", "x" * 5000, "long words " * 3000, "1234 5.6e7 --- !!! a_b"]


@pytest.fixture(scope="module")
def folder():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([*enumerate(TEXTS), (None, "no id")], "doc_id long, text string")


def test_pieces_equal_those_of_the_whole_text(docs, folder):
    path = os.path.join(folder, "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    for row in decode_pieces(encode_pieces(docs, path), path).collect():
        ids = model.encode(row.text or "", add_bos=True, add_eos=True)
        assert np.frombuffer(row.token_ids, "<u4").tolist() == ids, row.text
        assert row.decoded == model.decode(ids)
    assert encode_pieces(docs.where("false"), path).collect() == []


def test_token_pieces_join_to_the_whole_text(docs, folder):
    path = os.path.join(folder, "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = token_pieces(docs, path, max_tokens=100).collect()
    for doc_id, text in [*enumerate(TEXTS), (None, "no id")]:
        own = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.piece)
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert np.frombuffer(b"".join(r.token_ids for r in own), "<u4").tolist() == ids, text
        assert [(r.start, r.length) for r in own] == [(i, min(100, len(ids) - i)) for i in range(0, len(ids), 100)]


def test_packing_keeps_every_limit(spark):
    lengths = [int(x) for x in np.random.default_rng(3).integers(1, 101, 600)] + [100] * 5 + [0, None]
    pieces = spark.createDataFrame([(i % 7, n, "made up") for i, n in enumerate(lengths)], "offset int, length int, number string")
    limits = {"max_tokens": 100, "max_docs": 3, "max_attention": 8000}
    rows = pack(pieces, **limits).collect()
    assert len(rows) == len(lengths) and rows[0].asDict().keys() == {"offset", "length", "number", "sequence_id"}
    by = {}
    for r in rows:
        by.setdefault(r.sequence_id, []).append((r.offset, r.length or 0))
    for places in by.values():
        places.sort()
        assert [at for at, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= 100 and len(places) <= 3
        assert len(places) == 1 or sum(n * n for _, n in places) <= 8000
    assert pack(pieces.where("false")).collect() == []
    with pytest.raises(Exception, match="longer than a sequence"):
        pack(pieces, max_tokens=50).collect()


def test_short_pieces_fill_all_sequences_but_the_last(spark):
    for length, count in ((1, 60_000), (20, 60_000)):
        packed = pack(spark.range(count).withColumn("length", F.lit(length)), max_tokens=4096, max_docs=4096, max_attention=4096**2)
        sizes = [r["count"] for r in packed.groupBy("sequence_id").count().collect()]
        assert sum(sizes) == count and len(sizes) == -(-count // (4096 // length))
        assert packed.select("sequence_id", "offset").distinct().count() == count


def test_best_fit_is_near_the_bound():
    lengths = np.random.default_rng(5).integers(1, 2000, 3000)
    sequence, _ = best_fit(lengths, np.array([4096, np.inf, np.inf]))
    assert len(set(sequence)) <= 1.005 * lengths.sum() / 4096 + 1
