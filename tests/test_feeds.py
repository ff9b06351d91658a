"""Feed decoding, lateness and windows on small hand-built inputs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from flowcase.operators import feeds
from flowcase.operators.windows import session_agg, window_agg
from flowcase.plans import audit as audit_plans
from flowcase.schemas import AUDIT_FEED, BROWSER_FEED

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


def feed(spark, lines, channel="file", start=T0, step_s=1.0):
    rows = [(i, start + dt.timedelta(seconds=i * step_s), channel, None, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, AUDIT_FEED)


def test_quoted_and_bare_lines_decode_alike_and_bad_lines_are_quarantined(spark):
    # Audit lines made up for the test, several of them deliberately broken.
    lines = ['"1","ann","Customer","Query","1772409707969","3","1"',
             '1,ann,Customer,Query,1772409707969,3,1',
             '"7","ann","Customer"',                     # too short
             '',                                         # empty
             'id,user,entity,operation,timestamp,duration,changes',  # header
             '1,ann,Customer,Query,17729x0415,3,1',      # non-numeric time
             '1,ann,Customer,Query,1772409707969,3,1,',  # eight fields
             '99999999999999999999,ann,Customer,Query,1,3,1',  # id too big
             '2,"ann ",,Delete,-5,99999999999,0',        # duration too big for int
             '3,"a,b","",Modify,-5,1,0',                 # quoted comma and quoted empty
             ' 4,ann,Customer,Query,1,1,1',              # blank before a number
             ]
    df = feed(spark, lines)
    good = feeds.decode_audit(df).orderBy("msg_no").collect()
    assert [r["msg_no"] for r in good] == [0, 1, 9]
    assert tuple(good[0])[3:] == tuple(good[1])[3:] == (1, "ann", "Customer", "Query", 1772409707969, 3, 1)
    assert (good[2]["user_name"], good[2]["entity"], good[2]["ts_ms"]) == ("a,b", None, -5)
    bad = feeds.bad_audit_lines(df).orderBy("msg_no").collect()
    assert [r["msg_no"] for r in bad] == [2, 3, 4, 5, 6, 7, 8, 10]
    assert bad[0]["line"] == lines[2]


def test_browser_lines_decode(spark):
    # Clickstream lines made up for the test; the last two are deliberately broken.
    rows = [(0, T0, '"1","ann","Login","100"'), (1, T0, '2,ann,Logout,-3'), (2, T0, '"3","ann","Login"'),
            (3, T0, '"4","","ViewLink","x"')]
    df = spark.createDataFrame(rows, BROWSER_FEED)
    got = [tuple(r)[2:] for r in feeds.decode_browser(df).orderBy("msg_no").collect()]
    assert got == [(1, "ann", "Login", 100), (2, "ann", "Logout", -3)]
    assert [r["msg_no"] for r in feeds.bad_browser_lines(df).collect()] == [2, 3]


def test_late_flag_boundary(spark):
    # Arrival 00:00:12.5 rounds down to 00:00:10; minus 2 s gives 00:00:08.
    arrival = T0 + dt.timedelta(seconds=12.5)
    base_ms = int(T0.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    ts = [base_ms + 7_000, base_ms + 7_001, base_ms + 6_999, base_ms + 8_000]
    rows = spark.createDataFrame([(i, arrival, t) for i, t in enumerate(ts)], "msg_no long, arrival timestamp, ts_ms long")
    got = [r["late"] for r in rows.select(feeds.late_flag("ts_ms", "arrival", 1000, 10_000, 2000).alias("late"), "msg_no")
           .orderBy("msg_no").collect()]
    # Windows end at 08.000 (late, equal), 08.000 (late), 07.000 (late), 09.000 (on time).
    assert got == [True, True, True, False]


def test_tumbling_and_sliding_windows_on_boundaries(spark):
    rows = spark.createDataFrame([(T0 + dt.timedelta(seconds=s),) for s in [0, 4.999, 5, 9.5, 10]], "t timestamp")
    tumble = {r["window_start"]: r["n"] for r in window_agg(rows, "t", "5 seconds", [F.count("*").alias("n")]).collect()}
    assert tumble == {T0: 2, T0 + dt.timedelta(seconds=5): 2, T0 + dt.timedelta(seconds=10): 1}
    slide = window_agg(rows, "t", "10 seconds", [F.count("*").alias("n")], slide="5 seconds").collect()
    assert sum(r["n"] for r in slide) == 10


def test_sessions_merge_at_exactly_one_gap(spark):
    rows = spark.createDataFrame([("u", T0 + dt.timedelta(milliseconds=ms)) for ms in [0, 5000, 10001]] +
                                 [("v", T0)], "user_name string, t timestamp")
    got = sorted((r["user_name"], r["n"], r["window_end"]) for r in
                 session_agg(rows, "t", "5 seconds", [F.count("*").alias("n")], keys=["user_name"]).collect())
    assert got == [("u", 1, T0 + dt.timedelta(milliseconds=15001)), ("u", 2, T0 + dt.timedelta(seconds=10)),
                   ("v", 1, T0 + dt.timedelta(seconds=5))]


def test_split_routes_null_and_other_entities_aside(spark):
    # Audit lines made up for the test.
    lines = ['1,ann,Customer,Query,1,1,1', '2,bob,customer,Query,1,1,1', '3,cat,,Query,1,1,1',
             '4,dan,Product,Query,1,1,1', '5,eve,Customer,Delete,1,1,1']
    rows = feeds.decode_audit(feed(spark, lines))
    main, side = audit_plans.split_customer(rows)
    assert sorted(r["user_name"] for r in main.collect()) == ["ann", "eve"]
    assert sorted(tuple(r) for r in side.collect()) == [("bob", 1), ("cat", 1), ("dan", 1)]
    merged = audit_plans.merge_split(rows).collect()
    assert len(merged) == 5 and sum(r["source"] == "Stream-1" for r in merged) == 2


def test_window_join_pairs_within_window_only(spark):
    # Two file and three topic rows of ann in one window give six pairs; a pair
    # across a window boundary gives nothing; a null user never pairs.
    f = [(0, T0, "file", None, "1,ann,Customer,Query,1,1,1"), (1, T0 + dt.timedelta(seconds=1), "file", None, "2,ann,Customer,Query,1,1,1"),
         (2, T0 + dt.timedelta(seconds=4.9), "file", None, "3,bob,Customer,Query,1,1,1"),
         (3, T0, "file", None, "4,,Customer,Query,1,1,1")]
    t = [(10, T0 + dt.timedelta(seconds=s), "topic", "1", "9,ann,Customer,Query,1,1,1") for s in (0.5, 2, 3)]
    t += [(20, T0 + dt.timedelta(seconds=5), "topic", "1", "9,bob,Customer,Query,1,1,1"),
          (21, T0, "topic", "1", "9,,Customer,Query,1,1,1")]
    rows = feeds.decode_audit(spark.createDataFrame(f + t, AUDIT_FEED))
    pairs = audit_plans.window_join(feeds.channel(rows, "file"), feeds.channel(rows, "topic")).collect()
    assert len(pairs) == 6 and {r["user_name"] for r in pairs} == {"ann"}
