"""Stored stream results: bounded reads, late rows, replays and windows that close.  All records are made up for the test."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
from pyspark.sql import functions as F

from flowcase.operators import feeds
from flowcase.plans import audit
from flowcase.schemas import AUDIT_FEED
from flowcase.sources import read_table_stream
from flowcase.streaming import jobs
from flowcase.streaming.batch_tables import merged
from flowcase.streaming.window_store import LAST_BATCH, WindowStore
from tests.compare import same_bag, spark_rows
from tests.streamkit import Landing

START = pd.Timestamp("2026-03-02 10:00:00")
ONCE = {"availableNow": True}


def hourly(spark, *counts):
    return spark.createDataFrame([(START.to_pydatetime() + dt.timedelta(hours=h), k, n) for h, k, n in counts],
                                 "window_start timestamp, user_name string, event_count long")


def test_reads_open_few_parts_after_many_batches(spark, scratch):
    store = WindowStore(os.path.join(scratch, "store"), merged, merge_every=8)
    store.create(spark, hourly(spark).schema)
    assert store.read(spark).collect() == []
    want = {}
    for batch in range(43):
        rows = [(0, "ann", 1), (batch // 20, "bob", 2)]
        assert set(store.add(merged(hourly(spark, *rows)), batch)) == {int(START.timestamp()) // 3600 + h for h, _, _ in rows}
        for h, user, n in rows:
            want[h, user] = want.get((h, user), 0) + n
    got = {((r.window_start - START.to_pydatetime()).seconds // 3600, r.user_name): r.event_count for r in store.read(spark).collect()}
    assert got == want
    assert len(store.part_paths(spark)) <= 3 + 2 * 8
    hour = int(START.timestamp()) // 3600
    assert all(f"hour={hour + 1}" in path for path in store.part_paths(spark, [hour + 1]))


def test_a_replayed_batch_replaces_itself_also_when_it_merged(spark, scratch):
    store = WindowStore(os.path.join(scratch, "store"), merged, merge_every=2)
    store.create(spark, hourly(spark).schema)
    for batch in (0, 1, 1, 2, 3, 3):
        store.add(hourly(spark, (0, "ann", 1)), batch)
        assert [tuple(r)[1:] for r in store.read(spark, upto=batch).collect()] == [("ann", batch + 1, batch)]
    assert store.read(spark).drop(LAST_BATCH).first().event_count == 4


def record(number, arrived, happened, user="ann"):
    ms = int((START + pd.Timedelta(seconds=happened)).timestamp() * 1000)
    return (number, START + pd.Timedelta(seconds=arrived), "topic", None, f"{number},{user},Customer,Query,{ms},1,1")


def drop(land, *records):
    land.drop(pd.DataFrame(records, columns=AUDIT_FEED.names))


def revisions(spark, out):
    return spark.read.parquet(os.path.join(out, "revisions")).drop("batch")


def test_windows_are_published_when_they_close_and_revised_for_late_records(spark, scratch):
    land, out = Landing(spark, scratch, AUDIT_FEED), os.path.join(scratch, "out")
    files = [[record(1, 0.5, 0), record(2, 1, 0.5), record(3, 1, 3600, "eve"), record(2, 1, 0.5)],  # eve's clock is an hour ahead
             [record(4, 3, 1), record(2, 1, 0.5), record(5, 9, 8, "bob")], [record(6, 12, 2), record(7, 21, 2)],
             [record(8, 4000, 4, "bob"), record(9, 4000.5, 1)], [record(10, 9000, 9000, "end")]]

    def run():
        jobs.start_window_revisions(read_table_stream(spark, land.folder, "audit_feed", max_files_per_trigger=1), out,
                                    os.path.join(scratch, "ck"), message_format="parquet", trigger=ONCE).awaitTermination()

    for file in files[:3]:
        drop(land, *file)
    run()
    closed = {(r.user_name, r.revision, r.event_count) for r in revisions(spark, out).collect()}
    assert closed == {("ann", 0, 3), ("ann", 1, 4), ("bob", 0, 1)}  # what closed by the last arrival, and nothing of eve's
    for file in files[3:]:
        drop(land, *file)
    run()
    everything = spark.createDataFrame(pd.DataFrame([r for f in files for r in f], columns=AUDIT_FEED.names), AUDIT_FEED)
    final = audit.numbered_revisions(audit.publishing_ticks(feeds.decode_audit(everything))).where("user_name != 'end'")
    ok, message = same_bag(spark_rows(revisions(spark, out)), spark_rows(final))
    assert ok, message
    keys = [r.key for r in spark.read.parquet(os.path.join(out, "messages")).select(F.col("key").cast("string")).collect()]
    assert len(keys) == len(set(keys)) == final.count()


def test_a_record_landing_after_its_tick_goes_to_the_next_one(spark, scratch):
    land, out = Landing(spark, scratch, AUDIT_FEED), os.path.join(scratch, "out")
    for file in ([record(1, 1, 0), record(2, 31, 30)], [record(3, 2, 0)], [record(4, 100, 100)]):
        drop(land, *file)
    jobs.start_window_revisions(read_table_stream(spark, land.folder, "audit_feed", max_files_per_trigger=1), out,
                                os.path.join(scratch, "ck"), message_format="parquet", trigger=ONCE).awaitTermination()
    first = sorted((r.revision, (r.published_at - START.to_pydatetime()).seconds, r.event_count)
                   for r in revisions(spark, out).where(F.col("window_start") == F.lit(START.to_pydatetime())).collect())
    assert first == [(0, 10, 1), (1, 35, 2)]
