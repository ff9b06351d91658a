"""Column expressions shared by the operators: dates, tag lists, exact sums, CSV lines, time."""

from flowcase.functions.dates import parse_order_day
from flowcase.functions.tags import tag_list
from flowcase.functions.numbers import double_sum, double_mean, order_value, total_score
from flowcase.functions.csvline import decode_csv_lines
from flowcase.functions.timecols import epoch_ms_to_ts, floor_ts_us, ts_to_epoch_ms

__all__ = [
    "parse_order_day", "tag_list", "double_sum", "double_mean", "order_value", "total_score",
    "decode_csv_lines", "epoch_ms_to_ts", "floor_ts_us", "ts_to_epoch_ms",
]
