"""Values at the edge of what the tables may hold; all lines and amounts are made up for the test."""

import datetime as dt
import math

from flowcase.functions import double_mean, double_sum, tag_list
from flowcase.operators.feeds import bad_audit_lines, decode_audit, late_flag, with_event_time
from flowcase.operators.windows import window_agg
from pyspark.sql import functions as F


def test_sums_take_every_double(spark):
    def total(*values):
        return tuple(spark.createDataFrame([(v,) for v in values], "v double").agg(double_sum("v"), double_mean("v")).first())
    assert total(1e-12, 1e-12) == (2e-12, 1e-12)
    assert total(1e30, None) == (1e30, 1e30)
    assert total(1.0, math.inf) == (math.inf, math.inf)
    assert all(math.isnan(v) for v in total(1.0, math.nan))


def feed(spark, *lines):
    at = dt.datetime(2026, 3, 2)
    return spark.createDataFrame([(i, at, "file", None, line) for i, line in enumerate(lines)],
                                 "msg_no long, arrival timestamp, channel string, msg_key string, line string")


def test_quotes_and_newlines_in_lines(spark):
    rows = decode_audit(feed(spark, '"1","a ""b"" c","E","Create","5","1","0"', '"2","x, y\\","E","Create","5","1","0"',
                             '"3","ok","E","Create","5","1\n","0"', '4,ok,E,Create,5,1,0\n')).collect()
    assert {(r.id, r.user_name) for r in rows} == {(1, 'a "b" c'), (2, "x, y\\")}


def test_lines_with_very_many_fields_go_to_quarantine(spark):
    commas = "," * 30_000
    lines = [f'1,a"b,E,Create,5,1,0{commas}', f'"2","x{commas}","E","Create","5","1","0"', f'"3","x{commas}{commas}', f'"4","x""",{commas}"']
    rows = feed(spark, *lines)
    assert [(r.id, r.user_name) for r in decode_audit(rows).collect()] == [(2, "x" + commas)]
    assert sorted(r.line for r in bad_audit_lines(rows).collect()) == sorted(lines[:1] + lines[2:])


def test_tags_keep_a_colon_before_a_newline(spark):
    assert spark.createDataFrame([("a:\n",)], "t string").select(tag_list("t")).first()[0] == ["a", "\n"]


def test_event_times_far_ahead(spark):
    rows = decode_audit(feed(spark, "1,a,E,Create,1772409600000000000,1,0", "2,a,E,Create,1000,1,0", f"3,a,E,Create,{2**63 - 1},1,0"))
    got = with_event_time(rows, None).withColumn("late", late_flag("ts_ms", "arrival", 1000, 200, 2000)).orderBy("id").collect()
    assert [(r.event_time is None, r.late) for r in got] == [(True, False), (False, True), (True, False)]


def test_windows_end_in_years_that_python_can_hold(spark):
    last = 253_402_300_799_000  # the last second of year 9999
    rows = with_event_time(decode_audit(feed(spark, f"1,a,E,Create,{last},1,0", f"2,a,E,Create,{last - 3_600_000},1,0")), None)
    ends = window_agg(rows, "event_time", "1 hour", [F.count("*").alias("n")]).collect()
    assert [(r.window_end.isoformat(), r.n) for r in ends] == [("9999-12-31T23:00:00", 1)]
