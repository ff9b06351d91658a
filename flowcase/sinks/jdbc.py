"""Append rows to a database table over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_jdbc(df: DataFrame, url: str, table: str, *, mode: str = "append",
               properties: dict[str, str] | None = None, column_types: str | None = None,
               batch_size: int = 10_000, num_partitions: int | None = None) -> None:
    """Write ``df`` to ``table``; earlier rows stay in append mode.

    Columns match the target by name.  ``column_types`` sets DDL types when the
    table is created (for example ``"customer VARCHAR(1024)"``);
    ``num_partitions`` bounds the number of concurrent connections.
    """
    writer = df.write.format("jdbc").mode(mode).option("url", url).option("dbtable", table)
    writer = writer.option("batchsize", str(batch_size))
    if num_partitions:
        writer = writer.option("numPartitions", str(num_partitions))
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()


def append_run_statement(table: str, staging: str, keys: list[str], values: list[str]) -> str:
    """SQL that appends a run's rows from ``staging`` unless the run is in ``table`` already.

    Both parameters are the run's id.  A task that ran twice has staged its rows
    twice; each key is taken once.
    """
    columns = ", ".join([*keys, *values])
    taken = ", ".join([*keys, *(f"MAX({value})" for value in values)])
    return (f"INSERT INTO {table} ({columns}, run_id) SELECT {taken}, run_id FROM {staging} "
            f"WHERE run_id = ? AND NOT EXISTS (SELECT 1 FROM {table} earlier WHERE earlier.run_id = ?) "
            f"GROUP BY {', '.join([*keys, 'run_id'])}")


def append_run(df: DataFrame, url: str, table: str, staging: str, keys: list[str], run_id: str, *,
               properties: dict[str, str] | None = None) -> None:
    """Append the rows of ``df`` to ``table`` under ``run_id``, once however often the run is repeated.

    Tasks write to ``staging`` in parallel; one statement, and so one transaction,
    moves the run's rows on.  Both tables have a text column ``run_id``.
    """
    write_jdbc(df.withColumn("run_id", F.lit(run_id)), url, staging, properties=properties)
    jvm = df.sparkSession._jvm
    settings = jvm.java.util.Properties()
    for name, value in (properties or {}).items():
        settings.setProperty(name, value)
    connection = jvm.java.sql.DriverManager.getConnection(url, settings)
    try:
        statement = connection.prepareStatement(append_run_statement(table, staging, keys, [c for c in df.columns if c not in keys]))
        statement.setString(1, run_id)
        statement.setString(2, run_id)
        statement.executeUpdate()
    finally:
        connection.close()
