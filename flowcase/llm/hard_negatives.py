"""Hard negatives for contrastive training, found by angular triangle filtering.

Every vector is stored with the cosines and sines of its angles to a few
reference directions.  By the triangle inequality on the sphere, the angle
between two vectors lies between the difference and the sum of their angles to
any reference.  The cosines of these limits, times both lengths, bound the inner
product.  An integer score is computed only where the bounds overlap the window
of scores that can still count.

Anchors and vectors meet in cells of bounded size, each a block of anchors and a
block of vectors, so one plan serves any number of either.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowcase.llm.frames import cut
from flowcase.llm.top_k import integer_vectors

#: Anchors and vectors in a cell, and anchors bounded at a time.
ANCHORS, VECTORS, STEP = 2_000, 10_000, 64
#: Reference directions, and rows that they are taken from.
REFERENCES, SAMPLE = 8, 10_000
#: Room for rounding in a bound on a cosine; double precision errs by less than a tenth of it.
SLACK = 1e-6
ORDER = [("id", "ascending"), ("number", "ascending")]
SIDE = "number long, anchor boolean, id long, label string, vector array<long>, size double, cosines array<double>, sines array<double>"


class Side(NamedTuple):
    """Vectors of one cell, by ascending id."""

    number: np.ndarray
    id: np.ndarray
    label: np.ndarray
    vector: np.ndarray
    size: np.ndarray
    cosines: np.ndarray
    sines: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> Side:
        table = table.sort_by(ORDER).combine_chunks()
        wide = lambda name: table[name].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
        return cls(*(table[c].to_numpy() for c in ("number", "id", "label")), wide("vector"), table["size"].to_numpy(),
                   wide("cosines"), wide("sines"))

    def at(self, rows: slice) -> Side:
        return Side(*(column[rows] for column in self))


def angles(vectors: np.ndarray, references: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Length of each vector, and cosines and sines of its angles to the references."""
    wide = vectors.astype(float)
    size = np.sqrt((wide * wide).sum(axis=1))
    cosines = np.clip(wide @ references.T / np.where(size > 0, size, 1)[:, None], -1, 1)
    return size, cosines, np.sqrt(1 - cosines * cosines)


def score_bounds(anchors: Side, rows: Side) -> tuple[np.ndarray, np.ndarray]:
    """(anchors, rows): least and greatest inner product that the stored angles allow."""
    low, high = np.full((2, len(anchors.id), len(rows.id)), -1.0)
    high[:] = 1
    for k in range(rows.cosines.shape[1]):
        middle = np.multiply.outer(anchors.cosines[:, k], rows.cosines[:, k])
        reach = np.multiply.outer(anchors.sines[:, k], rows.sines[:, k])
        np.maximum(low, middle - reach, out=low)
        np.minimum(high, middle + reach, out=high)
    sizes = np.multiply.outer(anchors.size, rows.size)
    return np.floor((low - SLACK) * sizes), np.ceil((high + SLACK) * sizes)


def _kth(values: np.ndarray, usable: np.ndarray, k: int) -> np.ndarray:
    """The k-th greatest usable value of each row; minus infinity if there are fewer."""
    if values.shape[1] < k:
        return np.full(len(values), -np.inf)
    return np.partition(np.where(usable, values, -np.inf), -k, axis=1)[:, -k]


def _scored(anchor: np.ndarray, rows: Side, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(places, scores) of the wanted rows, the highest scores first and ties by id."""
    places = np.nonzero(wanted)[0]
    scores = rows.vector[places] @ anchor
    order = np.argsort(-scores, kind="stable")
    return places[order], scores[order]


def best_alike(anchors: Side, rows: Side, k: int) -> Iterator[tuple]:
    """(anchor's number, id, score) of each anchor's k best rows of its own label."""
    for start in range(0, len(anchors.id), STEP):
        part = anchors.at(slice(start, start + STEP))
        low, high = score_bounds(part, rows)
        alike = (part.label[:, None] == rows.label) & (part.id[:, None] != rows.id)
        wanted = alike & (high >= _kth(low, alike, k)[:, None])
        for i, number in enumerate(part.number):
            places, scores = _scored(part.vector[i], rows, wanted[i])
            yield from ((number, rows.id[p], score) for p, score in zip(places[:k], scores[:k]))


def best_in_windows(anchors: Side, positives: list[list[dict]], rows: Side, k: int, window: tuple[int, int]) -> Iterator[tuple]:
    """(anchor's number, positive's rank, id, score) of the k best rows of other labels in each positive's window."""
    for start in range(0, len(anchors.id), STEP):
        part, found = anchors.at(slice(start, start + STEP)), positives[start : start + STEP]
        low, high = score_bounds(part, rows)
        other = (part.label[:, None] != rows.label) & (part.id[:, None] != rows.id)
        for i, number in enumerate(part.number):
            # Least and greatest score that count, from the percentages of the positive's.
            spans = [(-(-window[0] * p["score"] // 100), window[1] * p["score"] // 100, p["rank"]) for p in found[i]]
            wanted = np.zeros(len(rows.id), bool)
            for least, most, _ in spans:  # a negative positive has an empty window
                inside = other[i] & (low[i] >= least) & (high[i] <= most)
                enough = max(least, _kth(low[i : i + 1], inside[None], k)[0])
                wanted |= other[i] & (high[i] >= enough) & (low[i] <= most)
            places, scores = _scored(part.vector[i], rows, wanted)
            for least, most, rank in spans:
                fit = np.nonzero((scores >= least) & (scores <= most))[0][:k]
                yield from ((number, rank, rows.id[places[at]], scores[at]) for at in fit)


def _table(rows: Iterator[tuple], names: list[str]) -> pa.Table:
    columns = list(zip(*rows)) or [[]] * len(names)
    return pa.table({name: pa.array(np.array(column, np.int64)) for name, column in zip(names, columns)})


def _references(rows: DataFrame) -> dict[int, np.ndarray]:
    """Per vector length: mean directions of the commonest labels in a fixed sample of rows.

    They decide how much is filtered, never what is found.
    """
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("label", "vector").toPandas()
    found = {}
    for length, group in sample.groupby(sample["vector"].map(len)):
        common = group["label"].value_counts().index[:REFERENCES]
        means = np.stack([np.stack(group["vector"][group["label"] == label].to_list()).mean(axis=0) for label in common])
        sizes = np.linalg.norm(means, axis=1, keepdims=True)
        found[length] = (means / np.where(sizes > 0, sizes, 1))[sizes[:, 0] > 0]
    return found


def _with_angles(rows: DataFrame) -> DataFrame:
    references = rows.sparkSession.sparkContext.broadcast(_references(rows))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, found = batch.column("vector"), [None] * len(batch)
            lengths = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
            for length in np.unique(lengths).tolist():
                places = np.nonzero(lengths == length)[0]
                alike = vectors.take(pa.array(places)).flatten().to_numpy().reshape(len(places), length)
                for place, *values in zip(places, *angles(alike, references.value.get(length, np.zeros((0, length))))):
                    found[place] = values
            kinds = pa.float64(), pa.list_(pa.float64()), pa.list_(pa.float64())
            more = [pa.array([row[k] for row in found], kind) for k, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *more], names=[*batch.schema.names, "size", "cosines", "sines"])

    return rows.withColumn("number", F.monotonically_increasing_id()).select(
        "number", "anchor", "id", "label", "vector").mapInArrow(run, SIDE)


def hard_negatives(rows: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label", *, positives: int = 5, negatives: int = 10, window: tuple[int, int] = (30, 90),
                   scale: int = 256) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for every anchor row.

    A score is the inner product with the anchor, of components scaled and
    floored to integers.  An anchor's positives are the ``positives`` best other
    rows of its label.  For each, the ``negatives`` best rows of other labels are
    returned whose score lies in ``window``, in per cent of the positive's.
    Ties go to the smaller id; fewer rows are returned where there are fewer.

    Rows with a null id or label, or a null vector, or a null or non-finite
    component take no part.  Exact repeats of a row count once, and an anchor is
    never compared with rows of its own id.  Vectors of different lengths are not
    compared.  Scores must fit 64 bits.
    """
    labelled = integer_vectors(rows, id_col, vector_col, scale, F.col(f"`{label_col}`").cast("string").alias("label"),
                               F.coalesce(is_anchor, F.lit(False)).alias("anchor"))
    sides = cut(_with_angles(cut(labelled.where("label is not null").distinct())))
    anchors = sides.where("anchor")
    n_anchors, n_rows = anchors.count(), sides.count()
    across, down = max(-(-n_anchors // ANCHORS), 1), max(-(-n_rows // VECTORS), 1)
    block = lambda n: F.pmod(F.xxhash64("number"), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<long>"))
    key = ["length", "column", "row"]
    vectors = sides.select("*", F.size("vector").alias("length"), every(across).alias("column"), block(down).alias("row"))

    def cells(side: DataFrame):
        return side.select("*", F.size("vector").alias("length"), block(across).alias("column"), every(down).alias("row")).groupBy(*key)

    def alike(left: pa.Table, right: pa.Table) -> pa.Table:
        found = best_alike(Side.of(left), Side.of(right), positives) if len(left) and len(right) else iter(())
        return _table(found, ["number", "id", "score"])

    def apart(left: pa.Table, right: pa.Table) -> pa.Table:
        found = iter(())
        if len(left) and len(right):
            left = left.sort_by(ORDER)
            found = best_in_windows(Side.of(left), left["positives"].to_pylist(), Side.of(right), negatives, window)
        return _table(found, ["number", "positive_rank", "id", "score"])

    best = lambda *by: Window.partitionBy(*by).orderBy(F.desc("score"), "id")
    near = cells(anchors).cogroup(vectors.groupBy(*key)).applyInArrow(alike, "number long, id long, score long")
    near = near.withColumn("rank", F.row_number().over(best("number"))).where(F.col("rank") <= positives)
    known = cut(anchors.join(near.groupBy("number").agg(F.collect_list(F.struct("rank", "id", "score")).alias("positives")), "number"))
    far = cells(known).cogroup(vectors.groupBy(*key)).applyInArrow(apart, "number long, positive_rank long, id long, score long")
    far = far.withColumn("rank", F.row_number().over(best("number", "positive_rank"))).where(F.col("rank") <= negatives)
    pairs = known.select("number", F.col("id").alias("anchor_id"), F.inline("positives").alias("positive_rank", "positive_id", "positive_score"))
    return far.join(pairs, ["number", "positive_rank"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
