"""Packing of documents into training sequences by vector best fit.

Every document piece asks for tokens, for one document slot and for attention
cost, the square of its length.  It goes to the open sequence that has room in
all three and is left with the smallest weighted residual.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowcase.llm.frames import cut, id_and_text, map_texts, nested, unnested
from flowcase.llm.token_table import id_bytes, word_tokenizer

#: Pieces that are packed together; each such group leaves about one sequence part-filled.
GROUP = 5_000
#: Groups whose part-filled sequences are packed again together.
JOINED = 64


def token_pieces(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text", *,
                 end_id: int = 1, max_tokens: int = 4096) -> DataFrame:
    """(id, piece, start, length, token_ids): each text's ids and ``end_id``, cut where they exceed ``max_tokens``.

    ``token_ids`` is binary, little-endian unsigned 32-bit.  Null and empty
    texts give one piece that holds the end id alone.
    """
    size = 4 * max_tokens

    def start():
        encode, end = word_tokenizer(tokenizer_path), id_bytes([end_id])

        def cut_up(texts: list[str | None]) -> tuple[list[int], list[pa.Array]]:
            rows = [(i, at // size, at // 4, len(ids[at : at + size]) // 4, ids[at : at + size])
                    for i, text in enumerate(texts) for ids in [encode(text) + end] for at in range(0, len(ids), size)]
            index, *columns = zip(*rows) if rows else [()] * 5
            return index, [pa.array(c, kind) for c, kind in zip(columns, (pa.int32(), pa.int64(), pa.int64(), pa.binary()))]

        return cut_up

    return map_texts(id_and_text(docs, id_col, text_col), "piece int, start long, length long, token_ids binary",
                     start).withColumnRenamed("id", id_col)


def best_fit(lengths: np.ndarray, capacities: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(sequence, offset) of every piece, longest pieces first.

    Residuals count as shares of the capacities, weighted by how much of each
    capacity the pieces ask for on average.
    """
    demands = np.stack([lengths, np.ones(len(lengths)), lengths.astype(float) ** 2], axis=1) / capacities
    weights = demands.mean(axis=0)
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    left, number = np.empty((3, 0)), np.empty(0, np.int64)
    used: list[int] = []
    slack = 1e-9
    shortest = lengths.min(initial=0) / capacities[0]
    for k, item in enumerate(np.argsort(-lengths, kind="stable")):
        if k % 256 == 0:
            still = left[0] >= shortest - slack
            left, number = left[:, still], number[still]
        rest = left - demands[item][:, None]
        fits = np.flatnonzero((rest >= -slack).all(axis=0))
        if len(fits):
            at = fits[np.argmin(weights @ rest[:, fits] ** 2)]
            left[:, at] = rest[:, at]
        else:
            at = len(number)
            left = np.concatenate([left, 1 - demands[item][:, None]], axis=1)
            number = np.append(number, len(used))
            used.append(0)
        sequence[item], offset[item] = number[at], used[number[at]]
        used[number[at]] += int(lengths[item])
    return sequence, offset


def pack(pieces: DataFrame, length_col: str = "length", *, max_tokens: int = 4096, max_docs: int | None = None,
         max_attention: int | None = None) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, the piece's place in its sequence.

    No sequence holds more than ``max_tokens`` tokens, ``max_docs`` pieces or
    ``max_attention`` cost, the sum of squared lengths; the last two have no
    effect unless given.  A piece that exceeds the attention limit by itself
    gets a sequence of its own; one longer than ``max_tokens`` is an error.
    Null lengths count as 0.  Pieces are dealt out evenly into groups of about
    ``GROUP``, whatever their documents are; equal rows keep places of their own.
    The emptiest sequences of ``JOINED`` groups at a time are then packed again
    as one group, until a single group is left.
    """
    capacities = np.array([max_tokens, max_docs or np.inf, max_attention or np.inf])
    rows = cut(nested(pieces, length=length_col).withColumn("number", F.monotonically_increasing_id()))
    groups = max(1, math.ceil(rows.count() / GROUP))

    def place(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("number")
        lengths = frame["length"].to_numpy()
        if lengths.max(initial=0) > max_tokens:
            raise ValueError(f"a piece of {lengths.max()} tokens is longer than a sequence")
        sequence, offset = best_fit(lengths, capacities)
        used = [np.bincount(sequence, weights) for weights in (lengths, None, lengths.astype(float) ** 2)]
        emptiest = np.argmin((np.stack(used, axis=1) / capacities).max(axis=1))
        return frame.assign(sequence_id=frame["part"] * 2**32 + sequence, offset=offset, emptiest=sequence == emptiest)

    def placed(light: DataFrame) -> DataFrame:
        return cut(light.groupBy("part").applyInPandas(
            place, "number long, length long, part long, sequence_id long, offset long, emptiest boolean"))

    last = placed(rows.select("number", F.coalesce("length", F.lit(0)).cast("long").alias("length"),
                              F.pmod(F.xxhash64("number"), F.lit(groups)).alias("part")))
    places, first = last, 0
    while groups > 1:
        first, groups = first + groups, math.ceil(groups / JOINED)
        last = placed(last.where("emptiest").select("number", "length", (F.pmod("part", F.lit(groups)) + first).alias("part")))
        places = places.where("not emptiest").unionByName(last)
    places = places.select("number", "sequence_id", "offset")
    return unnested(rows.join(places, "number"), pieces.columns, {"sequence_id": F.col("sequence_id"), "offset": F.col("offset")})
