"""Language identification with error-correcting output codes.

Each language has a codeword of +1 and -1.  One binary n-gram classifier per
code bit tells the languages with +1 from those with -1; decoding takes the
codeword that the weighted losses of all bits put nearest.  The classifiers
follow from the n-gram counts of each language, which Spark sums over all
labelled texts.
"""

from __future__ import annotations

import itertools
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowcase.llm.frames import ROW, id_and_text, nested, unnested

#: Hash buckets of the n-grams.
BUCKETS = 1 << 14
UNKNOWN = "und"
NOT_LETTERS = re.compile(r"[\W\d_]+")


def gram_counts(text: str | None) -> np.ndarray | None:
    """Counts of the hashed three-byte runs of the text's words; None if it has no letters."""
    words = NOT_LETTERS.sub(" ", (text or "").lower()).strip()
    if not any(map(str.isalpha, words)):
        return None
    data = np.frombuffer(f" {words} ".encode(), np.uint8).astype(np.uint32)
    grams = (data[:-2] << np.uint32(16)) | (data[1:-1] << np.uint32(8)) | data[2:]
    return np.bincount((grams * np.uint32(2654435761)) >> np.uint32(18), minlength=BUCKETS)


def codewords(classes: int) -> np.ndarray:
    """A (classes, bits) matrix of +1 and -1 whose rows lie far apart.

    Up to seven classes get every possible split, more get the best of many
    random codes; each bit splits the classes in two.
    """
    if classes < 2:
        return np.ones((classes, 0))
    if classes <= 7:
        rest = itertools.product((1, -1), repeat=classes - 1)
        return np.array([(1, *bits) for bits in rest if -1 in bits], float).T
    random, best = np.random.default_rng(11), (-1, None)
    for _ in range(200):
        code = random.choice([1.0, -1.0], (classes, int(np.ceil(10 * np.log2(classes)))))
        code = code[:, np.abs(code.sum(axis=0)) < classes]
        nearest = (code.shape[1] - (code @ code.T - 2 * code.shape[1] * np.eye(classes)).max()) / 2
        best = max(best, (nearest, code), key=lambda x: x[0])
    return best[1]


@dataclass
class LanguageModel:
    languages: list[str]
    code: np.ndarray  # (languages, bits)
    weights: np.ndarray  # (BUCKETS, bits): log-odds of each n-gram
    trust: np.ndarray  # (languages, bits): share of each bit in a language's loss

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and a score from 0 to 1; at 0.5 and below, the others together are as near."""
        counts = gram_counts(text)
        if counts is None or not self.languages:
            return UNKNOWN, 0.0
        margins = np.clip(counts @ self.weights, -30, 30)
        losses = (self.trust * np.logaddexp(0, -self.code * margins)).sum(axis=1)
        best = int(losses.argmin())
        return self.languages[best], float(1 / np.exp(losses[best] - losses).sum())


def _model(totals: dict[str, np.ndarray]) -> LanguageModel:
    languages = sorted(totals)
    code = codewords(len(languages))
    shares = np.array([(totals[x] + 0.5) / (totals[x].sum() + 0.5 * BUCKETS) for x in languages]).reshape(-1, BUCKETS)
    mean = lambda side: (side.T @ shares) / np.maximum(side.sum(axis=0), 1)[:, None]
    weights = (np.log(mean(code > 0)) - np.log(mean(code < 0))).T if code.size else np.zeros((BUCKETS, 0))
    # A bit counts for a language as much as it tells the language's own texts from the other side.
    clear = np.maximum(code * (shares @ weights), 1e-9)
    return LanguageModel(languages, code, weights, clear / clear.sum(axis=1, keepdims=True) if code.size else clear)


def fit_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learn from every row that has a language and letters.

    Each task sums its texts' n-grams per language, so the shuffle and the
    driver get one count per language and hash bucket, however many texts there
    are.  Without any such row the model knows no language.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(lambda: np.zeros(BUCKETS, np.int64))
        for batch in batches:
            for lang, text in zip(batch.column("id").to_pylist(), batch.column("text").to_pylist()):
                if (counts := gram_counts(text)) is not None:
                    totals[lang] += counts
        for lang, counts in totals.items():
            found = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(found), pa.string()), pa.array(found, pa.int64()),
                                              pa.array(counts[found], pa.int64())], names=["lang", "gram", "n"])

    rows = id_and_text(labelled, lang_col, text_col).where("id is not null and text is not null")
    sums = rows.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    totals: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(BUCKETS))
    for lang, part in sums.toPandas().groupby("lang"):
        totals[lang][part["gram"]] = part["n"]
    return _model(totals)


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text", *, clear: float = 0.5) -> DataFrame:
    """``docs`` with ``lang_pred``, ``lang_score`` (0 to 1) and ``lang_ambiguous``.

    Texts that are null or have no letters get ``und`` with a score of 0.  A
    score below ``clear`` marks a text as ambiguous.  Input columns of these
    names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(text) for text in texts], columns=["lang", "score"])

    found = nested(docs).withColumn("_found", predict(F.col(ROW).getField(text_col)))
    return unnested(found, docs.columns, {"lang_pred": F.col("_found.lang"), "lang_score": F.col("_found.score"),
                                          "lang_ambiguous": F.col("_found.score") < clear})
