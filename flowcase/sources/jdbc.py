"""Read the result of a SQL query from a database over JDBC."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession


def read_jdbc_query(spark: SparkSession, url: str, query: str | None = None, *,
                    table: str | None = None, properties: dict[str, str] | None = None,
                    partition_column: str | None = None, lower_bound: int | None = None,
                    upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Read rows from a database.

    Give ``query`` for an arbitrary SELECT (one reading task), or ``table`` with
    ``partition_column`` and bounds to split the read into ``num_partitions``
    range queries that run in parallel.  Connection settings (user, password,
    driver) come in ``properties``; none are built in.
    """
    reader = spark.read.format("jdbc").option("url", url)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if query is not None:
        return reader.option("query", query).load()
    if table is None:
        raise ValueError("give either query or table")
    reader = reader.option("dbtable", table)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound))
                  .option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions or 8)))
    return reader.load()


def range_starts_query(table: str, column: str, parts: int) -> str:
    """SQL for the first value of each of ``parts`` equally large ranges of ``column``."""
    return (f"SELECT MIN({column}) AS start_value FROM (SELECT {column}, NTILE({parts}) OVER (ORDER BY {column}) AS part "
            f"FROM {table} WHERE {column} IS NOT NULL) ranges GROUP BY part")


def range_conditions(column: str, starts: Iterable[int]) -> list[str]:
    """One WHERE condition per range; every row, also one without a value, fits exactly one of them."""
    cuts = sorted(set(starts))[1:]
    if not cuts:
        return ["1 = 1"]
    between = [f"{column} >= {low} AND {column} < {high}" for low, high in zip(cuts, cuts[1:])]
    return [f"{column} < {cuts[0]} OR {column} IS NULL", *between, f"{column} >= {cuts[-1]}"]


def read_jdbc_ranges(spark: SparkSession, url: str, table: str, column: str, *, parts: int = 8,
                     properties: dict[str, str] | None = None) -> DataFrame:
    """Read a table in parallel, by ranges of a whole-number column that hold about as many rows each.

    The database names the ranges, so gaps and clusters of ids don't leave one
    connection with most of the rows.
    """
    starts = read_jdbc_query(spark, url, range_starts_query(table, column, parts), properties=properties).collect()
    return spark.read.jdbc(url, table, predicates=range_conditions(column, [int(row[0]) for row in starts]), properties=properties)
