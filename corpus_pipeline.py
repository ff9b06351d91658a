"""Preparation of a document corpus for training, from raw documents to packed sequences.

``STAGES`` lists the steps in order.  Each takes (spark, docs, folder) and
returns the documents that it keeps, with the same columns; the last returns the
place of every document piece in a training sequence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowcase.llm.frames import ROW, nested, stored, unnested
from flowcase.llm.language import UNKNOWN, fit_languages, identify_languages
from flowcase.llm.line_dedup import dedup_lines
from flowcase.llm.near_duplicates import near_duplicates
from flowcase.llm.queries import pack_documents, surrogate_key
from flowcase.llm.surrogates import with_surrogates


def _as_documents(changed: DataFrame, columns: list[str]) -> DataFrame:
    """The columns of documents, with the length of the text as it is now."""
    return changed.withColumn("n_chars", F.length("text").cast("long")).select(columns)


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose text is clearly in one of the languages that the corpus names."""
    found = identify_languages(docs, fit_languages(docs))
    return found.where((F.col("lang_pred") != UNKNOWN) & ~F.col("lang_ambiguous")).select(docs.columns)


def own_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that many of them repeat."""
    return _as_documents(dedup_lines(docs), docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each group of near-duplicates, whatever the rows' ids are."""
    # Stored, so that every row has the same number each time it is read.
    rows = stored(nested(docs).withColumn("number", F.monotonically_increasing_id()))
    texts = rows.select("number", F.col(ROW).getField("text").alias("text"))
    repeated = near_duplicates(texts, "number").where("not kept").select("number")
    return unnested(rows.join(repeated, "number", "left_anti"), docs.columns, {})


def personal_data_replaced(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with surrogates in place of personal data."""
    return _as_documents(with_surrogates(docs, surrogate_key()), docs.columns)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Places of all document pieces in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("language identification", known_language),
    ("line deduplication", own_lines),
    ("near-duplicate removal", one_of_each_group),
    ("personal data", personal_data_replaced),
    ("best-fit packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder, each stored before the next one reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
