"""Stored results of micro-batches, found by the hour of their windows.

Each micro-batch adds a folder with one part per hour of ``window_start``.  A late
row's batch then reads the hours that it touches, not all that came since.  Every
``merge_every`` batches, the hours touched since the last merge are merged, each
into one part that takes the place of its older ones.  So a read opens, for each
hour, one merged part and those of the last few batches, however many batches
there were.

A replayed batch replaces its own folder.  Parts that were merged stay where they
are and are no longer read.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Number of the last batch that added to a row.
LAST_BATCH = "last_batch"
PLACES = T.StructType().add("kind", "string").add("batch", "long").add("hour", "long")


def folders(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a pattern, on whatever file system holds them."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path) or []
    return [status.getPath().toString() for status in found]


def _number(path: str, name: str) -> int:
    return int(re.search(rf"{name}=(-?\d+)", path)[1])


def hour_of(time: str) -> Column:
    """Hours since the epoch."""
    return F.floor(F.unix_micros(time) / 3_600_000_000)


class WindowStore:
    """Rows with a ``window_start`` that batches add; ``merge`` brings the rows of several batches together.

    ``merge`` gets rows with ``LAST_BATCH`` and must keep that column, as the greatest
    of the rows it merges, and must keep rows in their hour.
    """

    def __init__(self, path: str, merge: Callable[[DataFrame], DataFrame], merge_every: int = 50):
        self.path, self.merge, self.merge_every = path.rstrip("/"), merge, merge_every

    def create(self, spark: SparkSession, schema: T.StructType) -> None:
        """Note the rows' schema, so that the store can be read before any row is in it."""
        spark.createDataFrame([], schema).write.mode("overwrite").parquet(f"{self.path}/schema")

    def add(self, rows: DataFrame, batch_id: int) -> list[int]:
        """Store the rows of a batch and return the hours they touch."""
        self._write(rows.withColumn(LAST_BATCH, F.lit(batch_id).cast("long")), "new", batch_id)
        touched = self._hours(rows.sparkSession, "new", batch_id)
        if (batch_id + 1) % self.merge_every == 0:
            self._merge(rows.sparkSession, batch_id)
        return touched

    def read(self, spark: SparkSession, hours: Collection[int] | None = None, upto: int | None = None) -> DataFrame:
        """All rows, or those of some hours, as batches up to ``upto`` left them."""
        return self.merge(self._parts(spark, hours, upto))

    def _write(self, rows: DataFrame, kind: str, batch_id: int) -> None:
        rows.withColumn("hour", hour_of("window_start")).hint("rebalance", "hour").write.mode("overwrite").partitionBy("hour").parquet(
            f"{self.path}/kind={kind}/batch={batch_id}")

    def _hours(self, spark: SparkSession, kind: str, batch_id: int) -> list[int]:
        return [_number(path, "hour") for path in folders(spark, f"{self.path}/kind={kind}/batch={batch_id}/hour=*")]

    def _batches(self, spark: SparkSession, kind: str, above: int, upto: int | None) -> list[int]:
        done = (_number(path, "batch") for path in folders(spark, f"{self.path}/kind={kind}/batch=*/_SUCCESS"))
        return sorted(n for n in done if n > above and (upto is None or n <= upto))

    def part_paths(self, spark: SparkSession, hours: Collection[int] | None = None, upto: int | None = None) -> list[str]:
        """The parts that hold the rows: the last merged one of each hour, and those of later batches."""
        # A batch that is replayed may have merged before; its merge holds it twice if taken now.
        merges = self._batches(spark, "merged", -1, None if upto is None else upto - 1)
        paths = {hour: n for n in merges for hour in self._hours(spark, "merged", n)}
        found = [("merged", n, hour) for hour, n in paths.items()]
        for n in self._batches(spark, "new", merges[-1] if merges else -1, upto):
            found += [("new", n, hour) for hour in self._hours(spark, "new", n)]
        return [f"{self.path}/kind={kind}/batch={n}/hour={hour}" for kind, n, hour in found if hours is None or hour in hours]

    def _parts(self, spark: SparkSession, hours: Collection[int] | None, upto: int | None) -> DataFrame:
        schema = T.StructType(spark.read.parquet(f"{self.path}/schema").schema.fields).add(LAST_BATCH, "long")
        paths = self.part_paths(spark, hours, upto)
        if not paths:
            return spark.createDataFrame([], schema)
        stored = spark.read.schema(T.StructType(schema.fields + PLACES.fields)).option("basePath", self.path).parquet(*paths)
        return stored.select(schema.names)

    def _merge(self, spark: SparkSession, batch_id: int) -> None:
        before = self._batches(spark, "merged", -1, batch_id - 1)
        since = self._batches(spark, "new", before[-1] if before else -1, batch_id)
        touched = {hour for n in since for hour in self._hours(spark, "new", n)}
        self._write(self.merge(self._parts(spark, touched, batch_id)), "merged", batch_id)
