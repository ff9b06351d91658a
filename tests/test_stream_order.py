"""Keyed stream jobs whose files land out of order or whose users fall silent.  All records are made up for the test."""

from __future__ import annotations

import os

import pandas as pd

from flowcase.operators import feeds
from flowcase.operators.stateful import running_total
from flowcase.schemas import AUDIT_FEED
from flowcase.sources import read_table_stream
from flowcase.streaming import jobs
from flowcase.streaming.landing import ordered_folders, start_in_order
from tests.compare import same_bag, spark_rows
from tests.streamkit import Landing

ONCE = {"availableNow": True}
START = pd.Timestamp("2026-03-02 10:00:00")


def records(*rows):
    return pd.DataFrame([(n, START + pd.Timedelta(seconds=at), "file", None, f"{n},{user},Customer,Query,{n},{duration},1")
                         for n, at, user, duration in rows], columns=AUDIT_FEED.names)


def test_a_file_landing_late_gives_the_rows_of_the_batch_form(spark, scratch):
    by_arrival = [records(*((10 * f + k, 60 * f + k, "ab"[k % 2], k + f) for k in range(6))) for f in range(5)]
    land, ordered, out = Landing(spark, scratch, AUDIT_FEED), os.path.join(scratch, "ordered"), os.path.join(scratch, "out")

    def run(hold):
        start_in_order(read_table_stream(spark, land.folder, "audit_feed", max_files_per_trigger=1), ordered,
                       os.path.join(scratch, "ck1"), hold, ONCE).awaitTermination()
        jobs.start_running_duration(read_table_stream(spark, ordered_folders(ordered), "audit_feed"), out,
                                    os.path.join(scratch, "ck2"), ONCE).awaitTermination()

    for f in (0, 2, 1):  # the second file lands one batch late
        land.drop(by_arrival[f])
    run("90 seconds")
    for f in (4, 3):
        land.drop(by_arrival[f])
    run("90 seconds")
    land.drop(records((99, 400, "end", 1)))
    run("0 seconds")
    rows = feeds.decode_audit(spark.createDataFrame(pd.concat([*by_arrival, records((99, 400, "end", 1))]), AUDIT_FEED))
    ok, message = same_bag(spark_rows(spark.read.parquet(out)), spark_rows(running_total(rows, "duration", "user_name", "running_duration")))
    assert ok, message


def test_state_of_silent_users_is_forgotten(spark, scratch):
    land = Landing(spark, scratch, AUDIT_FEED)
    for row in ((1, 0, "ann", 5), (2, 100, "bob", 1), (3, 103, "bob", 1), (4, 104, "ann", 2), (5, 105, "bob", 1)):
        land.drop(records(row))
    for forget_after, last in (("60 seconds", 2), (None, 7)):
        out = os.path.join(scratch, f"out-{last}")
        jobs.start_running_duration(read_table_stream(spark, land.folder, "audit_feed", max_files_per_trigger=1), out,
                                    os.path.join(scratch, f"ck-{last}"), ONCE, forget_after).awaitTermination()
        totals = {r.msg_no: r.running_duration for r in spark.read.parquet(out).collect()}
        assert totals == {1: 5, 2: 1, 3: 2, 4: last, 5: 3}
