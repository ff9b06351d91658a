"""Per-key scans in arrival order that stay balanced when one key holds most rows.

A running total, a "previous row" or a session number per key is usually
written as a window partitioned by the key.  That sends every row of a key to
one task, so a key holding a third of the data becomes a third of the job in
one task.  Here each key's rows are cut into chunks by an epoch-aligned time
bucket of the leading order column:

1. one window over (key, chunk) computes every row's local value;
2. a second pass over the columns it needs sums up each chunk in one row, which
   is scanned per key to carry totals, the previous row or the session count
   across chunk borders;
3. the carry is joined back on (key, chunk), with no further shuffle of the rows.

For totals and previous rows the second pass reads the input again and sums it
up before the shuffle, so no copy of the rows is stored.  Segment numbers need
the first pass's result, which is stored once in the shared checkpoint folder;
pass only the columns that are needed.

The largest task holds one key's rows of one bucket, whatever the key's share
of the data.  Chunks are a pure function of the row, so a recomputed partition
lands in the same chunk.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHUNK = "_chunk"
# Default chunk length: one minute of the leading order column.
DEFAULT_CHUNK_US = 60 * 1_000_000


def _order_cols(order: Sequence[str | Column]) -> list[Column]:
    return [F.col(o) if isinstance(o, str) else o for o in order]


def _internal_keys(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Add non-null stand-ins for the key columns, so null keys form one group
    and joins on the keys stay plain equi-joins."""
    names = []
    for i, k in enumerate(keys):
        df = df.withColumn(f"_kn{i}", F.col(k).isNull()).withColumn(
            f"_kv{i}", F.coalesce(F.col(k).cast("string"), F.lit("")))
        names += [f"_kn{i}", f"_kv{i}"]
    return df, names


def _chunked(df: DataFrame, order: list[Column], chunk_us: int) -> DataFrame:
    # Rows without a time come first in the order, so theirs is the first chunk.
    return df.withColumn(CHUNK, F.coalesce(F.floor(F.unix_micros(order[0]) / F.lit(chunk_us)), F.lit(-2**63)))


def share(df: DataFrame) -> DataFrame:
    """Materialize ``df`` once for the two branches that read it.

    Written to the checkpoint folder the session names (reliable storage, so a
    lost executor does not force recomputing the input), and the result keeps
    the partitioning of ``df``.  Without a checkpoint folder, or on a stream,
    ``df`` is returned as is and each branch recomputes it.
    """
    if df.isStreaming:
        return df
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        root = df.sparkSession.conf.get("spark.checkpoint.dir", None)
        if not root:
            return df
        sc.setCheckpointDir(root)
    return df.checkpoint(eager=True)


def _carry(local: DataFrame, ikeys: list[str], summary: DataFrame) -> DataFrame:
    return local.join(summary, [*ikeys, CHUNK], "inner")


def running_sums(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                 values: dict[str, Column], chunk_us: int = DEFAULT_CHUNK_US) -> DataFrame:
    """Add, per key in ``order``, the running sum of each value up to and including the row.

    ``values`` maps output column names to the column summed; the leading
    order column must be a timestamp.  Rows tied on ``order`` are taken in
    either order.
    """
    order_cols = _order_cols(order)
    base, ikeys = _internal_keys(df, keys)
    for name, value in values.items():
        base = base.withColumn(f"_v_{name}", value)
    c = _chunked(base, order_cols, chunk_us)
    local_w = (Window.partitionBy(*ikeys, CHUNK).orderBy(*order_cols)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = c.select("*", *[F.sum(f"_v_{n}").over(local_w).alias(f"_loc_{n}") for n in values])
    totals = c.groupBy(*ikeys, CHUNK).agg(*[F.sum(f"_v_{n}").alias(f"_tot_{n}") for n in values])
    before_w = Window.partitionBy(*ikeys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*ikeys, CHUNK, *[
        F.coalesce(F.sum(f"_tot_{n}").over(before_w), F.lit(0)).alias(f"_off_{n}") for n in values])
    out = _carry(local, ikeys, offsets)
    for n in values:
        out = out.withColumn(n, F.col(f"_loc_{n}") + F.col(f"_off_{n}"))
        out = out.drop(f"_v_{n}", f"_loc_{n}", f"_off_{n}")
    return out.drop(*ikeys, CHUNK)


def previous_row(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                 carried: Sequence[str], out: str = "prev", chunk_us: int = DEFAULT_CHUNK_US) -> DataFrame:
    """Add struct column ``out`` holding the ``carried`` columns of the key's previous row.

    It is null on a key's first row.  Rows tied on ``order`` are exact copies
    in the feeds this serves, so either order gives the same rows.
    """
    order_cols = _order_cols(order)
    base, ikeys = _internal_keys(df, keys)
    c = _chunked(base, order_cols, chunk_us)
    carry = F.struct(*[F.col(x) for x in carried])
    local_w = Window.partitionBy(*ikeys, CHUNK).orderBy(*order_cols)
    local = c.withColumn("_prev_local", F.lag(carry).over(local_w))
    last = c.groupBy(*ikeys, CHUNK).agg(F.max_by(carry, F.struct(*order_cols)).alias("_last"))
    edge = last.select(*ikeys, CHUNK,
                       F.lag("_last").over(Window.partitionBy(*ikeys).orderBy(CHUNK)).alias("_prev_chunk"))
    joined = _carry(local, ikeys, edge)
    joined = joined.withColumn(out, F.coalesce(F.col("_prev_local"), F.col("_prev_chunk")))
    return joined.drop("_prev_local", "_prev_chunk", *ikeys, CHUNK)


def segment_numbers(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                    carried: dict[str, Column], starts: Callable[[Column, Column], Column],
                    out: str = "segment_no", chunk_us: int = DEFAULT_CHUNK_US) -> DataFrame:
    """Number each key's segments in ``order``, starting at 1.

    ``carried`` names the values a rule needs from a row; ``starts(prev, cur)``
    gets the previous and the current row's values as structs and says whether
    the current row opens a new segment.  A key's first row always does.
    """
    order_cols = _order_cols(order)
    base, ikeys = _internal_keys(df, keys)
    c = _chunked(base, order_cols, chunk_us).withColumn("_cur", F.struct(*[v.alias(k) for k, v in carried.items()]))
    w = Window.partitionBy(*ikeys, CHUNK).orderBy(*order_cols)
    prev = F.lag("_cur").over(w)
    inner_start = F.when(prev.isNotNull() & F.coalesce(starts(prev, F.col("_cur")), F.lit(False)), 1).otherwise(0)
    local = c.withColumn("_start", inner_start.cast("long"))
    local = share(local.withColumn(
        "_local_no", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    order_key = F.struct(*order_cols)
    summary = local.groupBy(*ikeys, CHUNK).agg(F.min_by("_cur", order_key).alias("_first"),
                                              F.max_by("_cur", order_key).alias("_last"),
                                              F.max("_local_no").alias("_n_local"))
    kw = Window.partitionBy(*ikeys).orderBy(CHUNK)
    prev_last = F.lag("_last").over(kw)
    first_starts = F.when(prev_last.isNull() | F.coalesce(starts(prev_last, F.col("_first")), F.lit(False)), 1)
    summary = summary.withColumn("_first_starts", first_starts.otherwise(0).cast("long"))
    before = kw.rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(*ikeys, CHUNK, "_first_starts", F.coalesce(
        F.sum(F.col("_first_starts") + F.col("_n_local")).over(before), F.lit(0)).alias("_base"))
    joined = _carry(local, ikeys, summary)
    joined = joined.withColumn(out, F.col("_base") + F.col("_first_starts") + F.col("_local_no"))
    return joined.drop("_cur", "_start", "_local_no", "_first_starts", "_base", *ikeys, CHUNK)


def session_numbers(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], gap_us: int,
                    out: str = "session_no", chunk_us: int = DEFAULT_CHUNK_US) -> DataFrame:
    """Number each key's sessions in ``order``: a row more than ``gap_us`` after the
    key's previous row (by the leading, timestamp order column) starts a new
    session; a row exactly ``gap_us`` after it stays in the session.  Numbers
    start at 1 per key."""
    lead = _order_cols(order)[0]
    return segment_numbers(df, keys, order, {"t": F.unix_micros(lead)},
                           lambda prev, cur: (cur["t"] - prev["t"]) > F.lit(gap_us), out, chunk_us)
