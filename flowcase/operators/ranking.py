"""Exact positions in a global order, without sorting everything in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowcase.operators.sequence import share
from flowcase.session import checkpoint_root


def with_positions(df: DataFrame, order: Sequence[str | Column], out: str = "position") -> DataFrame:
    """Add each row's position, from 1, in the global ``order``.

    The rows are sorted by range, each range in its own task, and stored once in
    the shared checkpoint folder, so that every row keeps its place.  A row's
    position is its place in its range plus the sizes of the ranges before.
    Rows that tie on ``order`` share a range, so end it with a column that tells
    rows apart; pass only the columns that are needed.
    """
    checkpoint_root(df.sparkSession)  # the places below only hold for stored rows
    placed = share(df.orderBy(*order)).withColumn("_range", F.spark_partition_id()).withColumn(
        "_place", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # One row per range: as many as the sort has partitions.
    starts = placed.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows")).select(
        "_range", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    return placed.join(F.broadcast(starts), "_range").withColumn(
        out, F.col("_before") + F.col("_place") + 1).drop("_range", "_place", "_before")
