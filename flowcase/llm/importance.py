"""Resampling of documents towards a target distribution, with lines counted once.

Texts are compared by hashed n-gram features.  A feature's gain is the log of how
much likelier it is in the target texts; a document weighs as much as its mean
gain, and weight plus Gumbel noise makes a weighted draw without replacement.

Line ends cut texts into lines, and many documents share lines.  So the features
of each distinct line are counted once and multiplied by the line's occurrences;
n-grams that cross a line end are added separately.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowcase.llm.frames import ROW, cut, nested, unnested
from flowcase.operators.ranking import with_positions

#: A-Z become lower case; all other ASCII but a-z and 0-9 becomes a blank.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or 48 <= c <= 57 or c >= 128 else 32 for c in range(256))
#: Features and bytes of lines that a task remembers before it starts afresh.
REMEMBERED, REMEMBERED_BYTES = 200_000, 16_000_000


class Buckets(dict):
    """Bucket of each feature, computed once while it is remembered."""

    def __init__(self, buckets: int):
        self.buckets = buckets

    def __missing__(self, feature: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        value = self[feature] = zlib.crc32(feature) % self.buckets
        return value

    def of(self, features: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, features), np.int64, len(features))


def line_words(line: str) -> list[bytes]:
    """Lower-cased runs of letters, digits and characters beyond ASCII."""
    return line.encode().translate(FOLD).split()


def line_features(words: list[bytes], longest: int) -> list[bytes]:
    """All runs of 1 to ``longest`` words of one line."""
    runs = list(words)
    for size in range(2, longest + 1):
        runs += map(b" ".join, zip(*(words[k:] for k in range(size))))
    return runs


def crossing_features(lines: list[list[bytes]], longest: int) -> list[bytes]:
    """All runs of 2 to ``longest`` words of a text that do not lie in one line."""
    words = [word for line in lines for word in line]
    runs, end = [], 0
    for line in lines[:-1]:
        end += len(line)
        if line:  # runs whose first word is in this line and whose last word is in a later one
            for start in range(max(end - longest + 1, end - len(line)), end):
                runs += (b" ".join(words[start : start + size]) for size in range(end - start + 1, min(longest, len(words) - start) + 1))
    return runs


def bucket_counts(texts: DataFrame, text_col: str, *, buckets: int, longest: int) -> DataFrame:
    """(bucket, count) of the features of all texts; null texts have none."""
    text = F.col(f"`{text_col}`")

    def counted(batches: Iterator[pa.RecordBatch], runs_of) -> Iterator[pa.RecordBatch]:
        table, total = Buckets(buckets), np.zeros(buckets, np.int64)
        for batch in batches:
            for value, times in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                np.add.at(total, table.of(runs_of(value)), times)
        held = np.nonzero(total)[0]
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], names=["bucket", "count"])

    lines = texts.select(F.explode(F.split(text, "\n")).alias("line")).groupBy("line").agg(F.count("*").alias("times"))
    found = lines.mapInArrow(lambda b: counted(b, lambda line: line_features(line_words(line), longest)), "bucket long, count long")
    if longest > 1:
        across = texts.where(text.isNotNull()).select(text, F.lit(1).cast("long"))
        found = found.unionByName(across.mapInArrow(
            lambda b: counted(b, lambda t: crossing_features([line_words(x) for x in t.split("\n")], longest)), "bucket long, count long"))
    return found.groupBy("bucket").agg(F.sum("count").alias("count"))


def feature_gains(source: DataFrame, target: DataFrame, text_col: str = "text", *, buckets: int = 10_000,
                  longest: int = 1) -> np.ndarray:
    """Gain of each bucket: 1000 times the log of its smoothed share in ``target`` over that in ``source``, floored."""
    counts = np.zeros((2, buckets), np.int64)
    for row, texts in enumerate((source, target)):
        for bucket, count in bucket_counts(texts, text_col, buckets=buckets, longest=longest).collect():  # one row per bucket
            counts[row, bucket] = count
    (s, t), (all_s, all_t) = counts.astype(float), counts.sum(axis=1).astype(float)
    return np.floor(1000 * np.log((t + 1) * (all_s + buckets) / ((s + 1) * (all_t + buckets)))).astype(np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, text_col: str = "text", *, longest: int = 1) -> DataFrame:
    """Every row of ``docs`` with ``n_words``, ``n_features`` and ``weight``, the floored mean gain of its features.

    Texts without features, null ones included, weigh 0.  Input columns with the
    name of an added column are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gain, table, lines, held = shared.value, Buckets(len(shared.value)), {}, 0
        for batch in batches:
            found = []
            for text in batch.column(ROW).field(text_col).to_pylist():
                total, words = np.zeros(3, np.int64), []
                for line in (text or "").split("\n"):
                    known = lines.get(line)
                    if known is None or longest > 1:
                        words.append(line_words(line))
                    if known is None:
                        if held > REMEMBERED_BYTES:
                            lines, held = {}, 0
                        runs = line_features(words[-1], longest)
                        known = lines[line] = np.array([len(words[-1]), len(runs), gain[table.of(runs)].sum()])
                        held += len(line) + 300
                    total += known
                if longest > 1:
                    runs = crossing_features(words, longest)
                    total += (0, len(runs), gain[table.of(runs)].sum())
                found.append(total)
            n_words, n_features, gained = np.array(found, np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(ROW), pa.array(n_words), pa.array(n_features), pa.array(gained // np.maximum(n_features, 1))],
                names=[ROW, "n_words", "n_features", "weight"])

    rows = nested(docs)
    kind = rows.schema[ROW].dataType.simpleString()
    weighed = rows.mapInArrow(run, f"{ROW} {kind}, n_words long, n_features long, weight long")
    return unnested(weighed, docs.columns, {name: F.col(name) for name in ("n_words", "n_features", "weight")})


def gumbel(key: Column, seed: int) -> Column:
    """Floored noise of 1000 times a standard Gumbel variable, fixed by the key and the seed."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), key.cast("string")).cast("binary"), 256)
    even = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(even)))


def draw(weighed: DataFrame, id_col: str = "doc_id", *, percent: int = 10, least_words: int = 20, seed: int = 2024) -> DataFrame:
    """Every row of ``weighed`` with ``score`` and ``rank``; ``rank`` counts the drawn rows from 1 and is null for the rest.

    Of the rows with at least ``least_words`` words, ``percent`` % are drawn, the
    highest scores first and ties by the smaller id.  Rows are ranked by a
    distributed sort, never in one task; pass only the columns that are needed.
    Rows with a null id have a null score and are drawn last.
    """
    scored = weighed.withColumn("score", F.col("weight") + gumbel(F.col(f"`{id_col}`"), seed))
    scored = cut(scored.withColumn("_fit", F.col("n_words") >= least_words))  # a sort by range reads its input twice
    placed = with_positions(scored, [F.desc("_fit"), F.desc_nulls_last("score"), F.asc(f"`{id_col}`")], "rank")
    drawn = percent * scored.where("_fit").count() // 100
    return placed.withColumn("rank", F.when(F.col("_fit") & (F.col("rank") <= drawn), F.col("rank"))).drop("_fit")
