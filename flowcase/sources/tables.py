"""Typed Parquet tables, read in batch or as a stream of newly landed files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from flowcase.schemas import TABLE_SCHEMAS


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` below folder ``base`` (``<base>/<name>.parquet``)."""
    return os.path.join(base, f"{name}.parquet")


def _schema(name: str, schema: T.StructType | None) -> T.StructType:
    if schema is not None:
        return schema
    if name not in TABLE_SCHEMAS:
        raise KeyError(f"no declared schema for table {name!r}; pass one")
    return TABLE_SCHEMAS[name]


def read_table(spark: SparkSession, base: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read table ``name`` with its declared schema.

    The schema is passed to the reader, so columns bind by name and type
    without sampling; Parquet pushes filters and prunes columns below it.
    """
    return spark.read.schema(_schema(name, schema)).parquet(table_path(base, name))


def read_table_stream(spark: SparkSession, folder: str, name: str | None = None,
                      schema: T.StructType | None = None,
                      max_files_per_trigger: int | None = None,
                      glob: str | None = None) -> DataFrame:
    """Watch ``folder`` and stream the rows of each new Parquet file that lands there.

    ``name`` picks the declared schema; ``glob`` restricts which file names are
    taken (for a folder holding several tables).
    """
    reader = spark.readStream.schema(_schema(name or "", schema))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(folder)


def register_tables(spark: SparkSession, base: str, names: list[str] | None = None) -> dict[str, DataFrame]:
    """Register the tables below ``base`` as temporary views under their names, for SQL."""
    frames = {}
    for name in names or list(TABLE_SCHEMAS):
        frames[name] = read_table(spark, base, name)
        frames[name].createOrReplaceTempView(name)
    return frames
