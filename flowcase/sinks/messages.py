"""Message outputs: rows encoded as message keys and values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def to_messages(df: DataFrame, value: Column | str = "value", key: Column | str | None = None) -> DataFrame:
    """Frame with binary ``value`` (and ``key`` when given) as a topic sink expects."""
    v = F.col(value) if isinstance(value, str) else value
    cols = [F.encode(v.cast("string"), "UTF-8").alias("value")]
    if key is not None:
        k = F.col(key) if isinstance(key, str) else key
        cols.insert(0, F.encode(k.cast("string"), "UTF-8").alias("key"))
    return df.select(*cols)
