"""Received audit and clickstream feeds: decoding, quarantine, clocks and lateness."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowcase.functions import decode_csv_lines, epoch_ms_to_ts
from flowcase.schemas import AUDIT_RECORD_FIELDS, BROWSER_RECORD_FIELDS

AUDIT_COLUMNS = [name for name, _ in AUDIT_RECORD_FIELDS]
BROWSER_COLUMNS = [name for name, _ in BROWSER_RECORD_FIELDS]


def _decoded(feed: DataFrame, fields) -> DataFrame:
    return decode_csv_lines(feed, "line", fields, "_rec", "_valid")


def _keep(when: Column, value: Column) -> Column:
    # Rows are kept or dropped by a generator over a zero- or one-element
    # array rather than by a filter: a filter would be pushed below the
    # decoding projections and repeat the decoding inside its condition.
    return F.inline(F.when(when, F.array(value)))


def decode_audit(feed: DataFrame, keep_receipt: tuple[str, ...] = ("msg_no", "arrival", "channel")) -> DataFrame:
    """Valid audit lines as typed columns: the receipt columns, then the seven record fields.

    Works on a batch or a streaming feed.
    """
    d = _decoded(feed, AUDIT_RECORD_FIELDS)
    return d.select(*keep_receipt, _keep(F.col("_valid"), F.col("_rec")))


def bad_audit_lines(feed: DataFrame) -> DataFrame:
    """Feed rows whose line does not decode, with their receipt columns and the raw line."""
    d = _decoded(feed, AUDIT_RECORD_FIELDS)
    return d.select("msg_no", "arrival", "channel", _keep(~F.col("_valid"), F.struct("line")))


def with_decoded_audit(feed: DataFrame) -> DataFrame:
    """The feed with its lines decoded into ``_rec`` and flagged in ``_valid``; split it
    with ``split_audit_decode`` (persist it first to decode each line once)."""
    return _decoded(feed, AUDIT_RECORD_FIELDS)


def split_audit_decode(feed: DataFrame, decoded: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Return (audit rows, quarantined lines) of a feed, or of its ``with_decoded_audit`` frame."""
    d = decoded if decoded is not None else _decoded(feed, AUDIT_RECORD_FIELDS)
    good = d.select("msg_no", "arrival", "channel", _keep(F.col("_valid"), F.col("_rec")))
    bad = d.select("msg_no", "arrival", "channel", _keep(~F.col("_valid"), F.struct("line")))
    return good, bad


def with_decoded_browser(feed: DataFrame) -> DataFrame:
    """The clickstream feed with its lines decoded into ``_rec`` and flagged in ``_valid``."""
    return _decoded(feed, BROWSER_RECORD_FIELDS)


def split_browser_decode(decoded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clickstream rows, quarantined lines) of a ``with_decoded_browser`` frame."""
    good = decoded.select("msg_no", "arrival", _keep(F.col("_valid"), F.col("_rec")))
    bad = decoded.select("msg_no", "arrival", _keep(~F.col("_valid"), F.struct("line")))
    return good, bad


def decode_browser(feed: DataFrame) -> DataFrame:
    """Valid clickstream lines as msg_no, arrival, id, user_name, action, ts_ms."""
    d = _decoded(feed, BROWSER_RECORD_FIELDS)
    return d.select("msg_no", "arrival", _keep(F.col("_valid"), F.col("_rec")))


def bad_browser_lines(feed: DataFrame) -> DataFrame:
    """Clickstream rows whose line does not decode: msg_no, arrival and the raw line."""
    d = _decoded(feed, BROWSER_RECORD_FIELDS)
    return d.select("msg_no", "arrival", _keep(~F.col("_valid"), F.struct("line")))


def channel(rows: DataFrame, name: str) -> DataFrame:
    """Rows received on one channel ('file' or 'topic')."""
    return rows.where(F.col("channel") == name)


def with_processing_time(rows: DataFrame, column: str = "processing_time") -> DataFrame:
    """Stamp rows with the processing clock (one value per query or micro-batch)."""
    return rows.withColumn(column, F.current_timestamp())


def with_event_time(rows: DataFrame, delay: str | None = "2 seconds",
                    column: str = "event_time", ts_ms: str = "ts_ms") -> DataFrame:
    """Event time from epoch milliseconds, with a watermark ``delay`` behind the
    highest event time seen, so that windows close and later rows drop."""
    out = rows.withColumn(column, epoch_ms_to_ts(ts_ms))
    return out.withWatermark(column, delay) if delay else out


def event_window_end_ms(ts_ms: Column | str, window_ms: int) -> Column:
    """End of the epoch-aligned window of ``window_ms`` holding ``ts_ms``."""
    t = F.col(ts_ms) if isinstance(ts_ms, str) else ts_ms
    return F.try_add(F.try_subtract(t, F.pmod(t, F.lit(window_ms))), F.lit(window_ms).cast("bigint"))


def late_flag(ts_ms: str, arrival: str, window_ms: int, step_ms: int, buffer_ms: int) -> Column:
    """True when the row's event-time window had closed by the time it arrived.

    The clock-driven watermark is the arrival rounded down to a multiple of
    ``step_ms``, minus ``buffer_ms``; a window ending at or before it is closed.
    The flag needs no state, so a batch and a stream mark the same rows.
    """
    arrived = F.unix_millis(F.col(arrival))
    end = event_window_end_ms(ts_ms, window_ms)
    closed = arrived - F.pmod(arrived, F.lit(step_ms)) - F.lit(buffer_ms)
    # An event time too far ahead for its window to have an end is not late.
    return F.when(F.col(ts_ms).isNotNull() & end.isNull(), F.lit(False)).otherwise(end <= closed)
