"""CSV files read with a declared, positional schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType, *,
                   header: bool = True, quote: str = '"', mode: str = "FAILFAST",
                   sep: str = ",") -> DataFrame:
    """Read CSV binding columns by position to ``schema``.

    The header line, if any, is skipped rather than used for names, quotes
    around fields are removed (``quote=''`` keeps them), and a row that does not
    fit the schema fails the read (``mode='PERMISSIVE'`` nulls it instead).
    """
    return (spark.read.schema(schema)
            .option("header", str(header).lower())
            .option("enforceSchema", "true")
            .option("quote", quote)
            .option("sep", sep)
            .option("mode", mode)
            .csv(path))


def register_csv_table(spark: SparkSession, name: str, path: str, schema: T.StructType,
                       **options) -> DataFrame:
    """Read a CSV file as a named table and return a scan of it."""
    read_csv_typed(spark, path, schema, **options).createOrReplaceTempView(name)
    return spark.table(name)
