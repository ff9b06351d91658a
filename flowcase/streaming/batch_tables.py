"""Tables that micro-batches add to and that stay right however late a row lands.

A watermark must guess how late rows can be: rows beyond it are lost, one clock
running ahead closes windows early, and the last windows wait for later rows.
Here each micro-batch is aggregated by itself and stored under its batch id, and
the counts, sums, least and greatest values of all batches are merged on reading.
Every row counts as soon as its batch is stored, the engine keeps no state, and a
replayed batch replaces its own folder.  Windowed rows are stored by hour, and
small folders are merged (see ``window_store``).
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flowcase.streaming.window_store import LAST_BATCH, WindowStore, folders, hour_of

#: How each value column is merged across batches; all other columns of a table are its keys.
MERGES = {
    "event_count": F.sum, "change_sum": F.sum, "total_duration": F.sum,
    "min_ts_ms": F.min, "max_ts_ms": F.max, "first_arrival_ms": F.min, "first_arrived": F.min,
    "revision": F.max, "published_count": F.max, LAST_BATCH: F.max,
}


def batch_folder(table: str, batch_id: int) -> str:
    return os.path.join(table, f"batch={batch_id}")


def for_each_batch(rows: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str,
                   trigger: dict | None = None) -> StreamingQuery:
    """Start a stream that hands every micro-batch and its id to ``write``."""
    writer = rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return (writer.trigger(**trigger) if trigger else writer).start()


def merged(parts: DataFrame) -> DataFrame:
    """One row per key from the rows that batches stored for it."""
    keys = [c for c in parts.columns if c not in MERGES and c != "batch"]
    return parts.groupBy(*keys).agg(*(MERGES[c](c).alias(c) for c in parts.columns if c in MERGES))


def read_merged(spark: SparkSession, table: str) -> DataFrame:
    """The rows of a table written by ``start_table``, over all batches so far."""
    return WindowStore(table, merged).read(spark).drop(LAST_BATCH)


def start_table(rows: DataFrame, aggregate: Callable[[DataFrame], DataFrame], table: str, checkpoint: str, *,
                publish: Callable[[DataFrame, int], None] | None = None,
                merge: Callable[[DataFrame], DataFrame] = merged, merge_every: int = 50,
                trigger: dict | None = None) -> StreamingQuery:
    """Keep ``aggregate`` of a stream's rows, windowed by ``window_start``, in a table for ``read_merged``.

    ``publish`` gets, after each batch, the new totals of the windows and keys
    that the batch added to.  A window that later batches add to is published
    again, so its last message holds its total.
    """
    store = WindowStore(table, merge, merge_every)
    store.create(rows.sparkSession, aggregate(rows).schema)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        touched = store.add(aggregate(batch), batch_id)
        if publish:
            totals = store.read(batch.sparkSession, touched, batch_id)
            publish(totals.where(F.col(LAST_BATCH) == batch_id).drop(LAST_BATCH), batch_id)

    return for_each_batch(rows, write_batch, checkpoint, trigger)


def joined_sessions(parts: DataFrame, *within: Column) -> DataFrame:
    """Sessions of several batches, joined where they meet (and agree on ``within``).

    ``window_end`` is a session's last row plus the gap, so a session that starts
    no later than an earlier one ends goes on with it.
    """
    parts = parts.withColumn("within", F.struct(F.lit(0), *within))
    order = Window.partitionBy("user_name", "within").orderBy("window_start", "window_end", LAST_BATCH)
    reach = F.max("window_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = parts.withColumn("opens", F.when(F.col("window_start") <= reach, 0).otherwise(1))
    numbered = opens.withColumn("session", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("user_name", "within", "session").agg(
        F.min("window_start").alias("window_start"), F.max("window_end").alias("window_end"),
        *[MERGES[c](c).alias(c) for c in ("event_count", "min_ts_ms", "max_ts_ms", LAST_BATCH)]).select(
        [c for c in parts.columns if c != "within"])


def hourly_sessions(parts: DataFrame) -> DataFrame:
    """Sessions joined only with those that start in the same hour, so that each stays in its part of a store."""
    return joined_sessions(parts, hour_of("window_start"))


def read_sessions(spark: SparkSession, table: str) -> DataFrame:
    """Sessions of a table that stores each batch's own sessions, joined where batches and hours meet."""
    return joined_sessions(WindowStore(table, hourly_sessions).read(spark)).drop(LAST_BATCH)


# --- totals by key, with snapshots ------------------------------------------------------

def _last_snapshot(spark: SparkSession, table: str, before: int | None = None) -> int | None:
    """Number of the newest complete snapshot, older than batch ``before`` if given."""
    found = folders(spark, os.path.join(table, "snapshots", "upto=*", "_SUCCESS"))
    numbers = [int(path.split("/")[-2].split("=")[1]) for path in found]
    return max((n for n in numbers if before is None or n < before), default=None)


def _totals(spark: SparkSession, table: str, upto: int | None = None) -> DataFrame:
    base = _last_snapshot(spark, table, upto)
    parts = spark.read.parquet(os.path.join(table, "batches"))
    if upto is not None:
        parts = parts.where(F.col("batch") <= upto)
    if base is not None:
        snapshot = spark.read.parquet(os.path.join(table, "snapshots", f"upto={base}"))
        parts = parts.where(F.col("batch") > base).drop("batch").unionByName(snapshot)
    return merged(parts)


def read_totals(spark: SparkSession, table: str) -> DataFrame:
    """One row per key of a table written by ``start_totals``: its last snapshot and the batches since."""
    return _totals(spark, table)


def start_totals(rows: DataFrame, aggregate: Callable[[DataFrame], DataFrame], table: str, checkpoint: str, *,
                 snapshot_every: int = 100, trigger: dict | None = None) -> StreamingQuery:
    """Keep ``aggregate`` of a stream's rows by key in a table for ``read_totals``.

    After every ``snapshot_every`` batches the totals are stored as a snapshot,
    so reading takes the keys and the latest batches, not the whole history.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        aggregate(batch).write.mode("overwrite").parquet(batch_folder(os.path.join(table, "batches"), batch_id))
        if (batch_id + 1) % snapshot_every == 0:
            _totals(batch.sparkSession, table, batch_id).write.mode("overwrite").parquet(
                os.path.join(table, "snapshots", f"upto={batch_id}"))

    return for_each_batch(rows, write_batch, checkpoint, trigger)
