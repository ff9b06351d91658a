"""URL filter: rules first, gradient-boosted trees on lexical features for the rest."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowcase.llm.frames import ROW, cut, nested, unnested

ALLOW, BLOCK = "allow", "block"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """``address`` is a host and the start of a path, such as ``example.org/en/``."""
    address: str
    verdict: str


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with A-Z lower-cased, and path; both empty for null or without ``://``."""
    part = lambda k: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", k), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def matching_rule(host: Column, path: Column, rules: Sequence[Rule], value: str = "address") -> Column:
    """Address or verdict of the longest rule for the host or a parent domain of it whose path begins the path."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.address)):
        name, slash, rest = rule.address.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        found = F.when(fits, F.lit(getattr(rule, value))).otherwise(found)
    return found


def lexical_features(url: str | None) -> list[float]:
    """Length, host length, depth, digit ratio, entropy, parameters, hyphens and host labels of a URL."""
    url = url or ""
    address, _, query = url.partition("?")
    host, _, path = address.partition("://")[2].partition("/")
    n = max(len(url), 1)
    entropy = -sum(c / n * math.log2(c / n) for c in Counter(url).values())
    return [len(url), len(host), path.count("/"), sum(c.isdigit() for c in url) / n, entropy,
            query.count("=") + query.count("&"), host.count("-"), host.count("."), float(url.startswith("https"))]


@dataclass
class UrlModel:
    """Trees and, per last host label, the smoothed share of blocked URLs; without trees, ``constant`` holds."""
    suffixes: dict[str, float]
    share: float
    trees: GBTClassificationModel | None
    constant: str


def _features(url: Column, suffixes: dict[str, float], share: float) -> Column:
    @F.pandas_udf("array<double>")
    def lexical(urls: pd.Series) -> pd.Series:
        return urls.map(lexical_features, na_action=None)

    host, _ = host_and_path(url)
    rate = F.lit(share)
    if suffixes:
        known = F.create_map(*(F.lit(x) for pair in suffixes.items() for x in pair))
        rate = F.coalesce(F.try_element_at(known, F.substring_index(host, ".", -1)), rate)
    return array_to_vector(F.concat(lexical(url), F.array(rate)))


def fit_urls(labelled: DataFrame, url_col: str = "url", verdict_col: str = "verdict", *, sample_rows: int = 20_000,
             most_suffixes: int = 500) -> UrlModel:
    """Learn from at most ``sample_rows`` labelled URLs, chosen by hash.

    Suffix statistics cover the whole sample's ``most_suffixes`` most frequent
    last host labels.  Null verdicts are left out.  With labels of one kind only
    the model gives that verdict, without labels it allows.
    """
    sample = cut(labelled.where(F.col(verdict_col).isNotNull()).select(
        F.col(url_col).alias("url"), (F.col(verdict_col) == BLOCK).cast("double").alias("label"))
        .orderBy(F.xxhash64("url"), "label").limit(sample_rows))
    rows, blocked = sample.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    share = blocked / rows if rows else 0.0
    if not 0 < share < 1:
        return UrlModel({}, share, None, BLOCK if share else ALLOW)
    suffix = F.substring_index(host_and_path(F.col("url"))[0], ".", -1)
    counts = sample.groupBy(suffix.alias("suffix")).agg(F.count("*").alias("n"), F.sum("label").alias("blocked"))
    suffixes = {r.suffix: (r.blocked + 10 * share) / (r.n + 10) for r in counts.orderBy(F.desc("n"), "suffix").limit(most_suffixes).collect()}
    trees = GBTClassifier(maxIter=10, maxDepth=4, seed=1).fit(
        sample.select("label", _features(F.col("url"), suffixes, share).alias("features")))
    return UrlModel(suffixes, share, trees, ALLOW)


def judge_urls(pages: DataFrame, rules: Sequence[Rule], model: UrlModel, url_col: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    The longest rule that fits decides; ``rule`` is null where none does, and
    the trees decide.  Null URLs have an empty host and path.  Input columns of
    these names are replaced.
    """
    url = F.col(ROW).getField(url_col)
    rows = nested(pages)
    predicted = F.lit(model.constant)
    if model.trees:
        rows = model.trees.setFeaturesCol("_features").setPredictionCol("_prediction").transform(
            rows.withColumn("_features", _features(url, model.suffixes, model.share)))
        predicted = F.when(F.col("_prediction") == 1, F.lit(BLOCK)).otherwise(F.lit(ALLOW))
    host, path = host_and_path(url)
    return unnested(rows, pages.columns, {
        "host": host, "path": path, "rule": matching_rule(host, path, rules),
        "verdict": F.coalesce(matching_rule(host, path, rules, "verdict"), predicted)})
