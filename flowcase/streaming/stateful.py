"""Per-record keyed state on streams, one state row per key.

Spark's streaming engine does not allow ordered window functions, and an
update-mode aggregation emits once per key per micro-batch rather than once per
record.  These operators keep a small state per key with
``applyInPandasWithState``: each micro-batch's rows of a key are sorted by
arrival, scanned with the state as the starting point, and the state is saved
for the next batch.  Across batches, order is that of landing; where files can
land out of order, put ``landing.start_in_order`` before these.  A key's rows of
one micro-batch are handled in one task, so the batch size (files or offsets
per trigger) bounds that task.

With ``forget_after`` (such as "30 days"), the state of a key is dropped once the
feed has gone on for that long without it, and its next row finds none.  Rows
that land later than that are dropped too, since their state may be gone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

# Records of a text file share its arrival time and have no receipt number; their own ids order them.
ORDER = ["arrival", "msg_no", "id"]


def _batch(pdfs: Iterator[pd.DataFrame]) -> pd.DataFrame:
    pdf = pd.concat(list(pdfs), ignore_index=True)
    return pdf.sort_values(ORDER, kind="mergesort", na_position="first").reset_index(drop=True)


def _keyed(rows: DataFrame, key: str, step: Callable, schema: T.StructType, state_schema: T.StructType,
           forget_after: str | None) -> DataFrame:
    """Run ``step`` over each key's rows and state."""
    if not forget_after:
        return rows.groupBy(key).applyInPandasWithState(step, schema, state_schema, "append", GroupStateTimeout.NoTimeout)

    def forgetful(k: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        pdfs = list(pdfs)
        yield from step(k, iter(pdfs), state)
        if state.exists:
            last = max(int(pdf["arrival"].max().timestamp() * 1000) for pdf in pdfs)
            state.setTimeoutTimestamp(max(last, state.getCurrentWatermarkMs()) + 1)

    return rows.withWatermark("arrival", forget_after).groupBy(key).applyInPandasWithState(
        forgetful, schema, state_schema, "append", GroupStateTimeout.EventTimeTimeout)


def running_total_stream(rows: DataFrame, value: str = "duration", key: str = "user_name",
                         out: str = "running_duration", forget_after: str | None = None) -> DataFrame:
    """Stream form of ``operators.stateful.running_total``."""
    schema = T.StructType([T.StructField("msg_no", T.LongType()), T.StructField(key, T.StringType()),
                           T.StructField(value, T.IntegerType()), T.StructField(out, T.LongType())])
    state_schema = T.StructType([T.StructField("total", T.LongType())])

    def step(k, pdfs, state: GroupState):
        pdf = _batch(pdfs)
        start = state.get[0] if state.exists else 0
        run = pdf[value].fillna(0).astype("int64").cumsum() + start
        state.update((int(run.iloc[-1]),))
        yield pd.DataFrame({"msg_no": pdf["msg_no"], key: pdf[key], value: pdf[value], out: run})

    return _keyed(rows.select(*ORDER, key, value), key, step, schema, state_schema, forget_after)


def retract_changelog_stream(rows: DataFrame, value: str = "duration", key: str = "user_name",
                             forget_after: str | None = None) -> DataFrame:
    """Stream form of ``operators.stateful.retract_changelog``."""
    schema = T.StructType([
        T.StructField("seq", T.LongType()), T.StructField("step", T.IntegerType()),
        T.StructField("keep", T.BooleanType()), T.StructField(key, T.StringType()),
        T.StructField("event_count", T.LongType()), T.StructField("total_duration", T.LongType())])
    state_schema = T.StructType([T.StructField("n", T.LongType()), T.StructField("total", T.LongType())])

    def step(k, pdfs, state: GroupState):
        pdf = _batch(pdfs)
        n0, t0 = state.get if state.exists else (0, 0)
        n = pd.Series(range(1, len(pdf) + 1), dtype="int64") + n0
        total = pdf[value].fillna(0).astype("int64").cumsum() + t0
        adds = pd.DataFrame({"seq": pdf["msg_no"], "step": 1, "keep": True, key: pdf[key],
                             "event_count": n, "total_duration": total})
        retracts = pd.DataFrame({"seq": pdf["msg_no"], "step": 0, "keep": False, key: pdf[key],
                                 "event_count": n - 1,
                                 "total_duration": total - pdf[value].fillna(0).astype("int64")})[n > 1]
        state.update((int(n.iloc[-1]), int(total.iloc[-1])))
        out = pd.concat([retracts, adds], ignore_index=True)
        out["step"] = out["step"].astype("int32")
        yield out

    return _keyed(rows.select(*ORDER, key, value), key, step, schema, state_schema, forget_after)


def repeat_alerts_stream(events: DataFrame, threshold_ms: int = 10_000, key: str = "user_name",
                         forget_after: str | None = None) -> DataFrame:
    """Stream form of ``operators.stateful.repeat_alerts``."""
    schema = T.StructType([T.StructField("msg_no", T.LongType()), T.StructField(key, T.StringType()),
                           T.StructField("gap_ms", T.LongType())])
    state_schema = T.StructType([T.StructField("last_ts", T.LongType())])

    def step(k, pdfs, state: GroupState):
        pdf = _batch(pdfs)
        ts = pdf["ts_ms"].astype("int64")
        prev = ts.shift(1)
        if state.exists:
            prev.iloc[0] = state.get[0]
        gap = ts - prev
        hit = prev.notna() & (gap < threshold_ms)
        state.update((int(ts.iloc[-1]),))
        yield pd.DataFrame({"msg_no": pdf["msg_no"][hit], key: pdf[key][hit],
                            "gap_ms": gap[hit].astype("int64")})

    return _keyed(events.select(*ORDER, key, "ts_ms"), key, step, schema, state_schema, forget_after)


def action_durations_stream(events: DataFrame, key: str = "user_name", start_action: str = "Login",
                            end_action: str = "Logout", no_action: str = "None",
                            forget_after: str | None = None) -> DataFrame:
    """Stream form of ``operators.stateful.action_durations``; an end action removes the state."""
    schema = T.StructType([T.StructField("msg_no", T.LongType()), T.StructField(key, T.StringType()),
                           T.StructField("prev_action", T.StringType()), T.StructField("duration_ms", T.LongType())])
    state_schema = T.StructType([T.StructField("action", T.StringType()), T.StructField("ts_ms", T.LongType())])

    def step(k, pdfs, state: GroupState):
        pdf = _batch(pdfs)
        prev_action = pdf["action"].shift(1).astype(object)
        prev_ts = pdf["ts_ms"].astype("int64").shift(1)
        if state.exists:
            prev_action.iloc[0], prev_ts.iloc[0] = state.get
        reset = prev_action.isna() | (prev_action == end_action) | (pdf["action"] == start_action)
        duration = (pdf["ts_ms"].astype("int64") - prev_ts).where(~reset, 0).fillna(0).astype("int64")
        last = pdf.iloc[-1]
        if last["action"] == end_action:
            state.remove()
        else:
            state.update((last["action"], int(last["ts_ms"])))
        yield pd.DataFrame({"msg_no": pdf["msg_no"], key: pdf[key],
                            "prev_action": prev_action.where(~reset, no_action), "duration_ms": duration})

    return _keyed(events.select(*ORDER, key, "action", "ts_ms"), key, step, schema, state_schema, forget_after)
