"""Small lookup datasets given as literal values."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def from_rows(spark: SparkSession, rows: Iterable[tuple] | Mapping, schema: T.StructType) -> DataFrame:
    """Make a DataFrame from literal rows, or from a mapping of key to value."""
    if isinstance(rows, Mapping):
        rows = list(rows.items())
    return spark.createDataFrame(list(rows), schema)
