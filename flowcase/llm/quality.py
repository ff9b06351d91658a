"""Text quality scores from a factorisation machine.

The features of a text are its hashed words, statistics of its structure and
numeric metadata.  The machine adds to a linear score the interaction of every
pair of features, as the product of two low-rank vectors.  The sum over all
pairs equals half of (sum of vectors) squared minus the sum of squared vectors,
so a text is scored in time linear in its features.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowcase.llm.frames import ROW, nested, unnested
from flowcase.llm.words import WordHashes

#: Hash buckets of the words, rank of the interactions.
WORDS, RANK = 1 << 14, 8
#: Kinds of UTF-8 bytes: 1 lower-case letters and all beyond ASCII, 2 upper-case letters, 3 digits, 4 white space,
#: 5 common punctuation, 0 other marks.
KINDS = np.zeros(256, np.uint8)
for _kind, _bytes in enumerate((bytes(range(97, 123)) + bytes(range(128, 256)), bytes(range(65, 91)), b"0123456789", b" \t\r\n", b".,'-"), 1):
    KINDS[list(_bytes)] = _kind
N_STATISTICS = 12


def statistics(data: bytes, words: list[bytes], counts: Counter) -> list[float]:
    """Structure of a text, each value roughly between 0 and 1."""
    kinds = np.bincount(KINDS[np.frombuffer(data, np.uint8)], minlength=6) / max(len(data), 1)
    n, lines = max(len(words), 1), data.split(b"\n")
    return [
        np.log1p(len(data)) / 12, kinds[0] * 4, kinds[2] / max(kinds[1] + kinds[2], 0.01), kinds[3] * 4, kinds[5] * 4,
        len(counts) / n, sum(map(bytes.__eq__, words, words[1:])) / n, max(counts.values(), default=0) / n,
        min(len(data) / n / 20, 2), np.log1p(len(lines)) / 8, 1 - len(set(lines)) / len(lines),
        min(sum(len(w) == 1 and not w.isalnum() for w in words) / n * 2, 1),
    ]


def features(text: str | None, metadata: Sequence[float | None], table: WordHashes) -> tuple[np.ndarray, np.ndarray]:
    """(feature numbers, values) of a text."""
    data = (text or "").encode()
    words = data.split()
    counts = Counter(words)
    times = np.log1p(np.fromiter(counts.values(), float, len(counts)))
    hashed = (table.of(list(counts)) % np.uint64(WORDS)).astype(np.int64)
    rest = statistics(data, words, counts) + [np.log1p(max(x or 0.0, 0.0)) / 12 for x in metadata]
    return (np.concatenate([hashed, WORDS + np.arange(len(rest))]),
            np.concatenate([times / max(np.sqrt(times @ times), 1e-9), rest]))


@dataclass
class FactorisationMachine:
    bias: float
    linear: np.ndarray  # (features,)
    factors: np.ndarray  # (features, RANK)

    def margins(self, index: np.ndarray, value: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Scores before the logistic function, and the summed vectors, of texts that begin at ``starts``."""
        vectors = self.factors[index] * value[:, None]
        sums = np.add.reduceat(vectors, starts)
        pairs = (sums**2 - np.add.reduceat(vectors**2, starts)).sum(axis=1) / 2
        return self.bias + np.add.reduceat(self.linear[index] * value, starts) + pairs, sums

    def score(self, rows: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """Probability of label 1 for each text's features."""
        if not rows:
            return np.zeros(0)
        starts = np.cumsum([0, *(len(i) for i, _ in rows[:-1])])
        margins, _ = self.margins(np.concatenate([i for i, _ in rows]), np.concatenate([v for _, v in rows]), starts)
        return 1 / (1 + np.exp(-np.clip(margins, -30, 30)))


def fit(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, n_features: int, *, epochs: int = 12,
        batch: int = 50, rate: float = 0.1, decay: float = 1e-5) -> FactorisationMachine:
    """Adaptive gradient descent on the logistic loss; without rows, every score is 0.5."""
    random = np.random.default_rng(23)
    machine = FactorisationMachine(0.0, np.zeros(n_features), random.normal(0, 0.02, (n_features, RANK)))
    seen = np.full((n_features, RANK + 1), 1e-4)
    for _ in range(epochs if len(rows) else 0):
        for chosen in np.array_split(random.permutation(len(rows)), -(-len(rows) // batch)):
            index, value = (np.concatenate([rows[k][part] for k in chosen]) for part in (0, 1))
            sizes = np.array([len(rows[k][0]) for k in chosen])
            margins, sums = machine.margins(index, value, np.cumsum(sizes) - sizes)
            error = (1 / (1 + np.exp(-np.clip(margins, -30, 30))) - labels[chosen]) / len(chosen)
            machine.bias -= rate * error.sum()
            own, pull = np.repeat(np.arange(len(chosen)), sizes), np.repeat(error, sizes) * value
            steps = np.column_stack([pull, pull[:, None] * (sums[own] - machine.factors[index] * value[:, None])])
            used, place = np.unique(index, return_inverse=True)
            total = np.zeros((len(used), RANK + 1))
            np.add.at(total, place, steps)
            total += decay * np.column_stack([machine.linear[used], machine.factors[used]])
            seen[used] += total**2
            total *= rate / np.sqrt(seen[used])
            machine.linear[used] -= total[:, 0]
            machine.factors[used] -= total[:, 1:]
    return machine


def _metadata(columns: Sequence[str], source: str | None = None) -> Column:
    values = [F.col(source).getField(c) if source else F.col(f"`{c}`") for c in columns]
    return F.array(*(v.cast("double") for v in values)) if values else F.array().cast("array<double>")


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "quality", metadata_cols: Sequence[str] = (), *, sample_rows: int = 10_000) -> FactorisationMachine:
    """Learn from at most ``sample_rows`` labelled documents, chosen by the hash of their ids.

    ``labels`` holds ids and labels of 0 or 1; null labels are left out.  The
    sample is chosen from the labels alone, so no other text is moved.
    """
    chosen = labels.where(F.col(label_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("id"), "label").limit(sample_rows)
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"), _metadata(metadata_cols).alias("metadata"))

    @F.pandas_udf("index array<int>, value array<float>")
    def read(texts: pd.Series, metadata: pd.Series) -> pd.DataFrame:
        table = WordHashes()
        found = [features(t, m, table) for t, m in zip(texts, metadata)]
        return pd.DataFrame({"index": [i.astype(np.int32) for i, _ in found], "value": [v.astype(np.float32) for _, v in found]})

    sample = rows.join(F.broadcast(chosen), "id").select("id", "label", read("text", "metadata").alias("found")).select(
        "label", "found.index", "found.value", "id").toPandas().sort_values(["id", "label"])
    pairs = [(np.asarray(i, np.int64), np.asarray(v, float)) for i, v in zip(sample["index"], sample["value"])]
    return fit(pairs, sample["label"].to_numpy(float), WORDS + N_STATISTICS + len(metadata_cols))


def score_quality(docs: DataFrame, machine: FactorisationMachine, text_col: str = "text",
                  metadata_cols: Sequence[str] = ()) -> DataFrame:
    """``docs`` with ``quality_score``, the probability of label 1.

    Null texts count as empty, null metadata as 0; an input column named
    ``quality_score`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(machine)

    @F.pandas_udf("double")
    def score(texts: pd.Series, metadata: pd.Series) -> pd.Series:
        table, scores = WordHashes(), []
        for start in range(0, len(texts), 256):
            part = zip(texts[start : start + 256], metadata[start : start + 256])
            scores.append(shared.value.score([features(t, m, table) for t, m in part]))
        return pd.Series(np.concatenate(scores) if scores else np.zeros(0))

    scored = nested(docs).withColumn("_score", score(F.col(ROW).getField(text_col), _metadata(metadata_cols, ROW)))
    return unnested(scored, docs.columns, {"quality_score": F.col("_score")})
