"""Exact top-k search over integer vectors with a uniform threshold.

A task holds a block of vectors and, for each slice of the dimensions, the list
of partial scores of every query.

1. Every block adds up the scores of each list's best k entries and reports the
   k-th best.  The greatest of these reports is a safe cutoff: k vectors reach it.
2. The cutoff goes to all tasks.  A vector can only reach it if one of its
   partial scores reaches an even share of it, so just those entries are collected.
3. Their full scores are computed, and the best k at or above the cutoff go on.

Queries are handled in blocks of bounded size, each against all rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowcase.llm.frames import cut

#: Queries in a block, rows scored at a time, and slices of the dimensions.
QUERIES, ROWS, SLICES = 1_000, 2_048, 4
#: Stands for "no score"; far below every score, yet safe to negate and divide.
NONE = -(2**62)
SCORED = "query_id long, vec_id long, score long"


def partial_scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """(slices, queries, vectors): integer inner products over each slice of the dimensions."""
    # Below 2**53, floating-point products of integers are exact and much faster.
    reach = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * max(queries.shape[1], 1)
    kind = np.float64 if reach < 2**53 else np.int64
    parts = np.array_split(np.arange(queries.shape[1]), SLICES)
    return np.stack([queries[:, p].astype(kind) @ vectors[:, p].astype(kind).T for p in parts]).astype(np.int64)


def local_cutoffs(partial: np.ndarray, own: np.ndarray, k: int) -> np.ndarray:
    """Per query, the k-th best full score among the best k entries of each list; NONE if there are fewer.

    Only these entries' partial scores are added up.
    """
    if partial.shape[2] < k:
        return np.full(partial.shape[1], NONE)
    lists = [np.argpartition(-np.where(own, NONE, part), k - 1, axis=1)[:, :k] for part in partial]
    entries = np.sort(np.concatenate(lists, axis=1), axis=1)
    scores = sum(np.take_along_axis(part, entries, 1) for part in partial)
    again = np.diff(entries, axis=1, prepend=-1) == 0  # an entry may stand in several lists
    scores[again | np.take_along_axis(own, entries, 1)] = NONE
    return np.partition(scores, -k, axis=1)[:, -k]


def sufficient(partial: np.ndarray, own: np.ndarray, cutoffs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, vector, full score) of the entries whose full score reaches the query's cutoff."""
    share = -(-cutoffs // len(partial))  # one partial score must reach an even share, rounded up
    query, vector = np.nonzero((partial >= share[None, :, None]).any(axis=0) & ~own)
    score = partial[:, query, vector].sum(axis=0)
    enough = score >= cutoffs[query]
    return query[enough], vector[enough], score[enough]


def _blocks(frames: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for frame in frames:
        for start in range(0, len(frame), ROWS):
            part = frame.iloc[start : start + ROWS]
            yield part["id"].to_numpy(np.int64), np.stack(part["vector"].to_list()).astype(np.int64)


def integer_vectors(rows: DataFrame, id_col: str, vector_col: str, scale: int, *more: Column) -> DataFrame:
    """(id, vector, more...) with components floor(scale * x), of the rows whose id and vector are whole and finite."""
    wide = F.col(f"`{vector_col}`").cast("array<double>")
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return rows.select(F.col(f"`{id_col}`").cast("long").alias("id"), wide.alias("vector"), *more).where(
        F.col("id").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", bad)).withColumn(
        "vector", F.transform("vector", lambda x: F.floor(x * scale)))


def top_k(rows: DataFrame, is_query: Column, id_col: str = "vec_id", vector_col: str = "embedding", *, k: int = 5,
          scale: int = 256) -> DataFrame:
    """(query_id, rank, vec_id, score): the k rows with the greatest inner product for every query row.

    Components are scaled and floored to integers.  Ties go to the smaller id.
    A query is compared with every row but those of its own id; with fewer than
    k of them, all are returned.  Vectors that are null or hold null or
    non-finite components take no part.  Vectors of different lengths are not
    compared.
    """
    whole = integer_vectors(rows, id_col, vector_col, scale)
    queries = cut(integer_vectors(rows.where(is_query), id_col, vector_col, scale).distinct())
    found = []
    for length, count in sorted(tuple(r) for r in queries.groupBy(F.size("vector")).count().collect()):
        alike = whole.where(F.size("vector") == length)
        same = queries.where(F.size("vector") == length)
        blocks = -(-count // QUERIES)
        for block in range(blocks):
            part = same.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toPandas()
            if len(part):
                found.append(_search(alike, part["id"].to_numpy(np.int64), np.stack(part["vector"].to_list()).astype(np.int64), k))
    if not found:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    scored = found[0]
    for more in found[1:]:
        scored = scored.unionByName(more)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _search(vectors: DataFrame, ids: np.ndarray, queries: np.ndarray, k: int) -> DataFrame:
    context = vectors.sparkSession.sparkContext
    shared = context.broadcast((ids, queries))

    def report(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        asked, matrix = shared.value
        best = np.full(len(asked), NONE)
        for own, block in _blocks(frames):
            best = np.maximum(best, local_cutoffs(partial_scores(matrix, block), asked[:, None] == own, k))
        yield pd.DataFrame({"place": np.arange(len(asked)), "cutoff": best})

    reports = vectors.mapInPandas(report, "place long, cutoff long").groupBy("place").agg(F.max("cutoff").alias("cutoff")).toPandas()
    cutoffs = np.full(len(ids), NONE)
    cutoffs[reports["place"]] = reports["cutoff"]
    limits = context.broadcast(cutoffs)

    def collect(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        asked, matrix = shared.value
        best = pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype=np.int64)
        for own, block in _blocks(frames):
            query, vector, score = sufficient(partial_scores(matrix, block), asked[:, None] == own, limits.value)
            best = pd.concat([best, pd.DataFrame({"query_id": asked[query], "vec_id": own[vector], "score": score})])
            best = best.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True]).groupby("query_id").head(k)
        yield best

    return vectors.mapInPandas(collect, SCORED)
