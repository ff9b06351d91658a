"""Generic relational helpers: projection, renaming, previews, top-k, routing, SQL over views."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def project(df: DataFrame, *columns: str | Column) -> DataFrame:
    """Keep and reorder columns."""
    return df.select(*columns)


def rename_columns(df: DataFrame, names: Sequence[str] | Mapping[str, str]) -> DataFrame:
    """Name all columns by position (a sequence), or rename some (a mapping old → new)."""
    if isinstance(names, Mapping):
        for old, new in names.items():
            df = df.withColumnRenamed(old, new)
        return df
    return df.toDF(*names)


def count_rows(df: DataFrame, alias: str = "n") -> DataFrame:
    """One row holding the number of rows of ``df`` (filtered or whole)."""
    return df.agg(F.count(F.lit(1)).alias(alias))


def first_n(df: DataFrame, n: int, order: Sequence[Column] | None = None) -> DataFrame:
    """Any ``n`` rows (no defined order), or the first ``n`` by ``order`` when given."""
    return (df.orderBy(*order) if order else df).limit(n)


def sort_key(c: str | Column, descending: bool = False) -> Column:
    """Sort key with nulls after all values, in either direction."""
    col = F.col(c) if isinstance(c, str) else c
    return col.desc_nulls_last() if descending else col.asc_nulls_last()


def top_k(df: DataFrame, k: int, keys: Sequence[tuple[str | Column, bool]]) -> DataFrame:
    """First ``k`` rows by ``keys`` (each (column, descending)); planned as a top-k, not a full sort."""
    return df.orderBy(*[sort_key(c, d) for c, d in keys]).limit(k)


def split_by(df: DataFrame, predicate: Column) -> tuple[DataFrame, DataFrame]:
    """Route rows where ``predicate`` is true to the first output and all others
    (false or null) to the second."""
    p = F.coalesce(predicate, F.lit(False))
    return df.where(p), df.where(~p)


def tagged_union(parts: Sequence[tuple[str, DataFrame]], tag_column: str = "source") -> DataFrame:
    """Bag union of same-shaped frames, each tagged with its label."""
    tagged = [part.select(F.lit(tag).alias(tag_column), "*") for tag, part in parts]
    out = tagged[0]
    for t in tagged[1:]:
        out = out.unionByName(t)
    return out


def run_sql_over_views(spark: SparkSession, tables: Mapping[str, DataFrame], sql: str,
                       result_name: str | None = None, args: dict | None = None) -> DataFrame:
    """Register ``tables`` as views under their names, run ``sql`` with its named ``args`` over them, and
    register the result as ``result_name`` when given."""
    for name, frame in tables.items():
        frame.createOrReplaceTempView(name)
    result = spark.sql(sql, args=args)
    if result_name:
        result.createOrReplaceTempView(result_name)
    return result
