"""Tumbling, sliding and session windows with flat window bounds.

Each builder takes a batch, or a micro-batch of a stream.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def window_agg(rows: DataFrame, time_col: str, size: str, aggs: Sequence[Column],
               keys: Sequence[str] = (), slide: str | None = None) -> DataFrame:
    """Aggregate per epoch-aligned window (tumbling, or sliding when ``slide`` is set) and keys.

    Windows are half-open [start, end); a row on a boundary belongs to the
    window that starts there; empty windows give no row.
    """
    w = F.window(time_col, size, slide) if slide else F.window(time_col, size)
    grouped = rows.groupBy(w.alias("w"), *keys).agg(*aggs)
    return grouped.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                          *keys, *[c for c in grouped.columns if c not in ("w", *keys)])


def session_agg(rows: DataFrame, time_col: str, gap: str, aggs: Sequence[Column],
                keys: Sequence[str] = ()) -> DataFrame:
    """Aggregate per key over sessions: a row within ``gap`` of the previous one
    (exactly ``gap`` included) joins its session.  window_end is the last row's
    time plus the gap.

    Meant for streams: with the session setting flowcase enables, sessions are
    merged within each partition before the shuffle.  A batch session window
    shuffles every row of a key to one task first, so batch plans number
    sessions with ``operators.sequence.session_numbers`` instead."""
    grouped = rows.groupBy(*keys, F.session_window(time_col, gap).alias("w")).agg(*aggs)
    return grouped.select(*keys, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                          *[c for c in grouped.columns if c not in ("w", *keys)])
