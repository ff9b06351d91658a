"""The corpus operators over the tables of a folder; each query takes (spark, folder)."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowcase.llm.fingerprints import compare_with_edits
from flowcase.llm.hard_negatives import hard_negatives
from flowcase.llm.importance import draw, feature_gains, weigh
from flowcase.llm.language import fit_languages, identify_languages
from flowcase.llm.line_dedup import dedup_lines
from flowcase.llm.near_duplicates import near_duplicates
from flowcase.llm.packing import pack, token_pieces
from flowcase.llm.piece_codec import decode_pieces, encode_pieces
from flowcase.llm.quality import fit_quality, score_quality
from flowcase.llm.quality_rules import apply_rules
from flowcase.llm.surrogates import with_surrogates
from flowcase.llm.top_k import top_k
from flowcase.llm.url_filter import ALLOW, BLOCK, Rule, fit_urls, host_and_path, judge_urls, matching_rule

URL_RULES = [Rule("org/", ALLOW), Rule("example.org/es/", BLOCK), Rule("example.org/en/1", BLOCK),
             Rule("com/fr/", ALLOW), Rule("com/de/", BLOCK)]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _part(id_col: str, parts: int) -> Column:
    """A fixed part number from 0 for each id, to hold rows out of a fit."""
    return F.pmod(F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")), F.lit(parts))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Per page: host, path, the rule that fits its URL, and the verdict, from trees where no rule fits.

    The trees learn from the URLs that a rule decides.
    """
    pages = _table(spark, folder, "pages").select("page_id", "url")
    labelled = pages.withColumn("verdict", matching_rule(*host_and_path(F.col("url")), URL_RULES, "verdict"))
    return judge_urls(pages, URL_RULES, fit_urls(labelled)).drop("url")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors with the greatest integer inner product for every fiftieth vector."""
    return top_k(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5, scale=256)


def edited_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: fingerprints of its text and of an edited one, and their likeness."""
    compared = compare_with_edits(_table(spark, folder, "documents"))
    return compared.select("doc_id", "n_chars", F.sha2(F.col("edited_text").cast("binary"), 256).alias("edited_sha256"),
                           "fingerprint", "edited_fingerprint", "near_edited", "near_next")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the language that its text is predicted to have; a quarter is held out of the fit."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = fit_languages(docs.where(_part("doc_id", 4) != 2))
    return identify_languages(docs.drop("lang"), model).select(
        "doc_id", (_part("doc_id", 4) == 2).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"), "lang_ambiguous")


def surrogate_key() -> str:
    """The secret in SURROGATE_KEY, or a new one that nobody knows.

    Set it where several runs must give a value the same surrogate.
    """
    return os.environ.get("SURROGATE_KEY") or secrets.token_hex(32)


def without_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with personal data replaced by surrogates."""
    return with_surrogates(_table(spark, folder, "documents"), surrogate_key())


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: probability that it is of good quality; a fifth is held out of the fit."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "n_chars")
    machine = fit_quality(docs, _table(spark, folder, "labels").where(_part("doc_id", 5) != 0), metadata_cols=["n_chars"])
    return score_quality(docs, machine, metadata_cols=["n_chars"]).select(
        "doc_id", (_part("doc_id", 5) == 0).alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.3).cast("int").alias("predicted"))


def _tokenizer(name: str, folder: str | None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def pack_documents(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Per document piece: its place in a training sequence of at most 4096 tokens, and the checksum of its ids."""
    pieces = token_pieces(docs, _tokenizer("word_bpe_49k.json", tokenizers), max_tokens=4096)
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("token_ids").alias("ids_crc32"))
    return pack(digests, max_tokens=4096, max_docs=4096, max_attention=4096**2)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Places of all documents' pieces in training sequences."""
    return pack_documents(_table(spark, folder, "documents"))


def piece_round_trip(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Per document: number and digest of its SentencePiece ids, and digest of the text they decode to."""
    model = _tokenizer("piece_bpe_32k.model", tokenizers)
    coded = decode_pieces(encode_pieces(_table(spark, folder, "documents").select("doc_id", "text"), model), model)
    return coded.select("doc_id", (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("token_ids", 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its lines, how many repeat elsewhere and were dropped, and the digest of the rest."""
    return dedup_lines(_table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: size of its set of three-word shingles and its group at a similarity of 0.85."""
    return near_duplicates(_table(spark, folder, "documents"), shingle_words=3, percent=85)


def training_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every hundredth vector and each of its five positives; a seventh of the labels is shifted."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", "embedding", "label")
    shifted = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    found = hard_negatives(vectors.withColumn("label", shifted), F.col("vec_id") % 100 == 0)
    return found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def ruled_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the counts that quality rules compare, and whether it is kept."""
    judged = apply_rules(_table(spark, folder, "documents").select("doc_id", "text"))
    base = F.arrays_overlap("broken_rules", F.array(F.lit("few words"), F.lit("repeated words")))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         base.alias("base_failed"), "kept", "broken_rules")


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its weight towards the benchmark's texts, and its rank in a draw of a tenth of the corpus."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    gains = feature_gains(docs, _table(spark, folder, "benchmark").select("text"))
    return draw(weigh(docs, gains).drop("text")).select("doc_id", "n_features", "weight", "score", "rank")
