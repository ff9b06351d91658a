"""Helpers on DataFrames shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowcase.session import checkpoint_root

ROW = "_row"


def cut(frame: DataFrame) -> DataFrame:
    """Write ``frame`` once to the shared checkpoint folder and go on from there.

    Later steps read reliable storage, so a lost executor costs a re-read and
    not the whole lineage.
    """
    context = frame.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_root(frame.sparkSession))
    return frame.checkpoint(eager=True)


def stored(frame: DataFrame) -> DataFrame:
    """Write ``frame`` once as compressed Parquet below the shared checkpoint folder and go on from there.

    Takes less room than ``cut`` for whole texts.  The order of rows isn't kept,
    and the table stays in the folder until that is cleared.
    """
    spark = frame.sparkSession
    path = f"{checkpoint_root(spark)}/{spark.sparkContext.applicationId}/{uuid.uuid4().hex}"
    frame.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def nested(frame: DataFrame, **named: str) -> DataFrame:
    """The whole input row as one struct column, beside the named key columns.

    Columns that a step adds cannot clash with the caller's columns, whatever
    those are called.
    """
    return frame.select(*(F.col(f"`{column}`").alias(name) for name, column in named.items()),
                        F.struct(*(F.col(f"`{c}`") for c in frame.columns)).alias(ROW))


def unnested(frame: DataFrame, columns: list[str], changed: Mapping[str, Column]) -> DataFrame:
    """Input columns again, in their order, with ``changed`` replacing or following them."""
    kept = [changed[c].alias(c) if c in changed else F.col(ROW).getField(c).alias(c) for c in columns]
    return frame.select(*kept, *(value.alias(name) for name, value in changed.items() if name not in columns))


def join_summary(rows: DataFrame, summary: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join rows with a per-key summary of them, on ``key``.

    A summary is already dealt out by its key, so a plain join would put all
    rows of a hot key into the one task that holds its sum.  Joining on a second
    column derived from the key has both sides dealt out anew, and adaptive
    execution can then split the hot keys.
    """
    again = F.xxhash64(key).alias("_again")
    return rows.select("*", again).join(summary.select("*", again), [key, "_again"], how).drop("_again")


def id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))


def map_texts(docs: DataFrame, outputs: str,
              start: Callable[[], Callable[[list], tuple[Sequence[int] | None, list[pa.Array]]]]) -> DataFrame:
    """(id, outputs...) made from the texts of ``docs`` (id, text) in Arrow batches.

    ``start`` runs once per task and returns the function for the batches.  That
    gets the texts and returns the columns of ``outputs``, and for each output
    row the index of its text, or None for one row per text.  Ids pass through
    untouched, whatever their type, nulls included.
    """
    names = ["id", *(part.split()[0] for part in outputs.split(", "))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = start()
        for batch in batches:
            rows, arrays = step(batch.column("text").to_pylist())
            ids = batch.column("id") if rows is None else batch.column("id").take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([ids, *arrays], names=names)

    return docs.mapInArrow(run, f"id {docs.schema['id'].dataType.simpleString()}, {outputs}")
