"""Conversions between epoch milliseconds and timestamps, and epoch-aligned flooring."""

from pyspark.sql import Column
from pyspark.sql import functions as F


# From the first millisecond of year 1 to an hour before the end of year 9999,
# so that windows of up to an hour end within the years that Python can hold.
FIRST_MS, LAST_MS = -62_135_596_800_000, 253_402_297_199_999


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms_to_ts(ms: Column | str) -> Column:
    """Epoch milliseconds to a timestamp; null before year 1 and from the last hour of year 9999 on."""
    return F.when(_col(ms).between(FIRST_MS, LAST_MS), F.timestamp_millis(_col(ms)))


def ts_to_epoch_ms(ts: Column | str) -> Column:
    """Timestamp to epoch milliseconds, truncating sub-millisecond digits."""
    return F.unix_millis(_col(ts))


def floor_ts_us(ts: Column | str, step_us: int) -> Column:
    """Epoch microseconds of ``ts`` rounded down to a multiple of ``step_us``."""
    us = F.unix_micros(_col(ts))
    return us - F.pmod(us, F.lit(step_us))
