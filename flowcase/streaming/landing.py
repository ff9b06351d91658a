"""Landing a feed again in order of arrival, for jobs that depend on the order of rows.

Files can land out of order: a file held up on the way brings rows that are older
than those already processed.  This job lets every row wait until the feed has
gone on for a while, and then lands the rows that are due as one folder.  Reading
those folders as a stream gives the rows in order, whatever the order of the files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flowcase.streaming.batch_tables import batch_folder, for_each_batch


def _move_into_place(spark: SparkSession, made: str, place: str) -> None:
    """Show a finished folder to readers in one step, or not at all if it was shown before."""
    made, place = spark._jvm.org.apache.hadoop.fs.Path(made), spark._jvm.org.apache.hadoop.fs.Path(place)
    system = place.getFileSystem(spark._jsc.hadoopConfiguration())
    system.mkdirs(place.getParent())
    if not system.exists(place) and not system.rename(made, place):
        raise OSError(f"cannot move {made} to {place}")


def start_in_order(feed: DataFrame, out: str, checkpoint: str, hold: str = "1 hour",
                   trigger: dict | None = None) -> StreamingQuery:
    """Land the rows of ``feed`` in order of arrival; read them with ``ordered_folders(out)``.

    A row is landed once a row that arrived ``hold`` later has been received, so
    files may be late by up to ``hold``.  Rows that are later still are landed at
    once, out of order; none is lost.  The last rows wait until the feed goes on;
    a run with a ``hold`` of "0 seconds" lands them too.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark, waiting = batch.sparkSession, os.path.join(out, "waiting")
        if batch_id:
            batch = batch.unionByName(spark.read.schema(batch.schema).parquet(batch_folder(waiting, batch_id - 1)))
        # The latest row of all is always among these, as it waits too.
        clock = F.timestamp_micros(F.lit(batch.agg(F.max(F.unix_micros("arrival"))).first()[0]).cast("long"))
        due = F.coalesce(F.col("arrival") <= clock - F.expr(f"INTERVAL {hold}"), F.lit(True))
        batch.where(~due).write.mode("overwrite").parquet(batch_folder(waiting, batch_id))
        made = batch_folder(os.path.join(out, "made"), batch_id)
        batch.where(due).write.mode("overwrite").parquet(made)
        _move_into_place(spark, made, os.path.join(out, "landed", f"{batch_id:012d}"))

    return for_each_batch(feed, write_batch, checkpoint, trigger)


def ordered_folders(out: str) -> str:
    """Pattern of the folders to read as a stream, all new ones at a time."""
    return os.path.join(out, "landed", "*")
