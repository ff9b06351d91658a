"""Per-key, per-record state over arrival order, in batch form.

These are the batch forms of the keyed stream operators in
``flowcase.streaming.stateful``: the same rows come out whether the input is
processed at once here or in micro-batches there.  They scan each key in
arrival order through ``flowcase.operators.sequence``, which keeps a hot key
spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowcase.operators.sequence import DEFAULT_CHUNK_US, previous_row, running_sums

ARRIVAL_ORDER = ("arrival", "msg_no")


def running_total(rows: DataFrame, value: str = "duration", key: str = "user_name",
                  out: str = "running_duration", order=ARRIVAL_ORDER,
                  chunk_us: int = DEFAULT_CHUNK_US) -> DataFrame:
    """msg_no, key, value and the key's running total of value up to each row."""
    summed = running_sums(rows.select("msg_no", "arrival", key, value), [key], list(order),
                          {out: F.col(value).cast("bigint")}, chunk_us)
    return summed.select("msg_no", key, value, out)


def retract_changelog(rows: DataFrame, value: str = "duration", key: str = "user_name",
                      order=ARRIVAL_ORDER, chunk_us: int = DEFAULT_CHUNK_US) -> DataFrame:
    """Changelog of a per-key count and total as retract and add messages.

    A key's first row adds (count 1, its value); each later row retracts the
    previous (count, total) and adds the new one.  ``seq`` is the msg_no of the
    row causing the change and ``step`` orders the two messages it causes.
    """
    summed = running_sums(rows.select("msg_no", "arrival", key, value), [key], list(order),
                          {"event_count": F.lit(1).cast("bigint"),
                           "total_duration": F.col(value).cast("bigint")}, chunk_us)
    n, total = F.col("event_count"), F.col("total_duration")
    prev_total = total - F.coalesce(F.col(value).cast("bigint"), F.lit(0))
    msgs = F.when(n == 1, F.array(F.struct(F.lit(1).alias("step"), F.lit(True).alias("keep"),
                                           n.alias("event_count"), total.alias("total_duration"))))
    msgs = msgs.otherwise(F.array(
        F.struct(F.lit(0).alias("step"), F.lit(False).alias("keep"),
                 (n - 1).alias("event_count"), prev_total.alias("total_duration")),
        F.struct(F.lit(1).alias("step"), F.lit(True).alias("keep"),
                 n.alias("event_count"), total.alias("total_duration"))))
    return (summed.select(F.col("msg_no").alias("seq"), key, F.explode(msgs).alias("m"))
            .select("seq", F.col("m.step").alias("step"), F.col("m.keep").alias("keep"), key,
                    F.col("m.event_count").alias("event_count"),
                    F.col("m.total_duration").alias("total_duration")))


def repeat_alerts(events: DataFrame, threshold_ms: int = 10_000, key: str = "user_name",
                  order=ARRIVAL_ORDER, chunk_us: int = DEFAULT_CHUNK_US) -> DataFrame:
    """(msg_no, key, gap_ms) for each event less than ``threshold_ms`` after the key's
    previous event.  The gap is signed, so an out-of-order event alerts too."""
    with_prev = previous_row(events.select("msg_no", "arrival", key, "ts_ms"), [key], list(order),
                             ["ts_ms"], out="prev", chunk_us=chunk_us)
    gap = F.col("ts_ms") - F.col("prev.ts_ms")
    return (with_prev.where(F.col("prev").isNotNull() & (gap < threshold_ms))
            .select("msg_no", key, gap.alias("gap_ms")))


def action_durations(events: DataFrame, key: str = "user_name", order=ARRIVAL_ORDER,
                     start_action: str = "Login", end_action: str = "Logout",
                     no_action: str = "None", chunk_us: int = DEFAULT_CHUNK_US) -> DataFrame:
    """For each event, the key's previous action and how long it lasted.

    The remembered state is the previous event's (action, time), cleared after
    an end action.  An empty state or a start action reports (``no_action``, 0).
    """
    with_prev = previous_row(events.select("msg_no", "arrival", key, "action", "ts_ms"), [key], list(order),
                             ["action", "ts_ms"], out="prev", chunk_us=chunk_us)
    reset = (F.col("prev").isNull() | (F.col("prev.action") == end_action) | (F.col("action") == start_action))
    return with_prev.select(
        "msg_no", key,
        F.when(reset, F.lit(no_action)).otherwise(F.col("prev.action")).alias("prev_action"),
        F.when(reset, F.lit(0).cast("bigint")).otherwise(F.col("ts_ms") - F.col("prev.ts_ms")).alias("duration_ms"))
