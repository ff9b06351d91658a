"""SentencePiece encoding and decoding of whole texts."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowcase.llm.token_table import marked_word_tokenizer


def encode_pieces(docs: DataFrame, model_path: str, text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
    """``docs`` with the SentencePiece ids of the text, begin and end ids included.

    Ids are binary, little-endian unsigned 32-bit, and equal those of encoding
    the text as a whole.  A null text counts as empty and gives the begin and end
    ids.  An input column named ``ids_col`` is replaced.  Executors read the
    model from ``model_path``.
    """
    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        to_ids, _ = marked_word_tokenizer(model_path)
        return texts.map(to_ids, na_action=None)

    return docs.withColumn(ids_col, encode(F.col(f"`{text_col}`")))


def decode_pieces(docs: DataFrame, model_path: str, ids_col: str = "token_ids", text_col: str = "decoded") -> DataFrame:
    """``docs`` with the text that the ids stand for; null ids give a null text."""
    @F.pandas_udf("string")
    def decode(ids: pd.Series) -> pd.Series:
        _, model = marked_word_tokenizer(model_path)
        return ids.map(lambda x: None if x is None else model.decode(np.frombuffer(x, "<u4").tolist()), na_action=None)

    return docs.withColumn(text_col, decode(F.col(f"`{ids_col}`")))
