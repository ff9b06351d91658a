"""Removal of lines that many documents repeat.

Lines are hashed where their documents lie.  Only (document, hash) pairs are
shuffled to count the documents of each hash, partly summed before they move,
and only the hashes to drop come back to their documents.
"""

from __future__ import annotations

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowcase.llm.frames import ROW, id_and_text, join_summary, map_texts, nested, unnested


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """Hash of a line without outer ASCII white space and case; None if it has too few characters."""
    line = line.strip().lower()
    if len(line) < min_chars or not line.isascii() and len(line.decode()) < min_chars:
        return None
    return xxhash.xxh3_128_digest(line)


def _long_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """(id, key): the distinct keys of each row's lines."""
    def explode(texts: list[str]) -> tuple[list[int], list[pa.Array]]:
        keys = [{line_key(line, min_chars) for line in text.encode().split(b"\n")} - {None} for text in texts]
        return [i for i, found in enumerate(keys) for _ in found], [pa.array([x for k in keys for x in k], pa.binary())]

    return map_texts(docs.where("id is not null and text is not null"), "key binary", lambda: explode)


def dedup_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, min_chars: int = 40,
                min_docs: int = 5) -> DataFrame:
    """``docs`` with repeated lines taken out of the text, plus ``n_lines`` and ``n_dropped``.

    A line's key is the line without ASCII white space at its ends, A-Z
    lower-cased.  Keys of ``min_chars`` characters or more that ``min_docs``
    documents or more hold lose all their lines, except in the document with the
    greatest id.  The other lines keep their order.  ``n_lines`` counts the
    lines before, ``n_dropped`` the dropped ones.

    A null text stays null and counts as one empty line.  Rows with the same id
    count as one document.  Rows with a null id are neither counted nor changed.
    Input columns named ``n_lines`` or ``n_dropped`` are replaced.
    """
    lines = _long_lines(id_and_text(docs, id_col, text_col), min_chars)
    common = lines.groupBy("key").agg(F.count_distinct("id").alias("n_docs"), F.max("id").alias("keeper"))
    dropped = (join_summary(lines, common.where(F.col("n_docs") >= min_docs), "key").where("id != keeper")
               .groupBy("id").agg(F.collect_set("key").alias("keys")))

    @F.pandas_udf("text string, n_dropped long")
    def without(texts: pd.Series, keys: pd.Series) -> pd.DataFrame:
        kept, counts = [], []
        for text, gone in zip(texts, keys):
            if text is not None and gone is not None:
                gone = {bytes(key) for key in gone}
                lines = text.encode().split(b"\n")
                stay = [line for line in lines if line_key(line, min_chars) not in gone]
                text = b"\n".join(stay).decode()
                counts.append(len(lines) - len(stay))
            else:
                counts.append(0)
            kept.append(text)
        return pd.DataFrame({"text": kept, "n_dropped": counts})

    text = F.col(ROW).getField(text_col)
    joined = nested(docs, id=id_col).join(dropped, "id", "left").withColumn("_kept", without(text, F.col("keys")))
    return unnested(joined, docs.columns, {
        text_col: F.col("_kept.text"),
        "n_lines": F.coalesce(F.length(text) - F.length(F.replace(text, F.lit("\n"))) + 1, F.lit(1)).cast("long"),
        "n_dropped": F.col("_kept.n_dropped"),
    })
