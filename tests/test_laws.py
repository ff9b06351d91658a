"""Laws the queries keep on the whole tables, and checks of the queries without reference SQL."""

from __future__ import annotations

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from flowcase.plans import audit, orders
from flowcase.sources import read_table


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "sf0.01")


def test_decoded_plus_quarantined_is_the_feed(spark, base):
    feed = read_table(spark, base, "audit_feed").count()
    assert audit.decode_audit(spark, base).count() + audit.bad_audit_lines(spark, base).count() == feed
    from flowcase.plans import browser
    clicks = read_table(spark, base, "browser_feed").count()
    assert browser.decode_browser(spark, base).count() + browser.bad_browser_lines(spark, base).count() == clicks


def test_late_plus_counted_is_the_file_input(spark, base):
    n_file = audit.file_rows(spark, base).count()
    late = audit.late_audit_events(spark, base).count()
    counted = audit.audit_event_time_counts_to_topic(spark, base).agg(F.sum("event_count")).first()[0]
    assert late + counted == n_file
    per_user = audit.late_audit_counts_by_user(spark, base).agg(F.sum("event_count"), F.sum("late_count")).first()
    assert (per_user[0], per_user[1]) == (n_file, late)


def test_window_counts_sum_to_the_input(spark, base):
    n_file = audit.file_rows(spark, base).count()
    n_topic = audit.topic_rows(spark, base).count()
    assert audit.tumble_count_labelled(spark, base).agg(F.sum("event_count")).first()[0] == n_file
    assert audit.audit_sliding_summary(spark, base).agg(F.sum("event_count")).first()[0] == 2 * n_topic
    split = audit.split_window_counts(spark, base).toPandas()
    wide = split.pivot_table(index="window_start", columns="label", values="event_count", fill_value=0)
    assert (wide["customer"] + wide["other"] == wide["all"]).all()


def test_split_and_merge_keep_every_row(spark, base):
    rows = audit.file_rows(spark, base)
    main, side = audit.split_customer(rows)
    assert main.count() + side.count() == rows.count()
    merged = audit.audit_split_merge(spark, base)
    assert merged.count() == rows.count()
    assert merged.where("source = 'Stream-1'").count() == audit.split_customer_audit(spark, base).count()


def test_pair_counts_match_the_window_join(spark, base):
    pairs = audit.audit_stream_window_join(spark, base).count()
    assert audit.audit_window_join_counts(spark, base).agg(F.sum("pair_count")).first()[0] == pairs


def test_changelog_folds_to_the_totals(spark, base):
    log = audit.customer_audit_changelog(spark, base)
    totals = audit.customer_audit_totals(spark, base)
    inputs = audit.customer_rows(audit.topic_rows(spark, base)).count()
    assert log.count() == 2 * inputs - totals.count()
    last = (log.where("keep").groupBy("user_name")
            .agg(F.max_by(F.struct("event_count", "total_duration"), F.struct("event_count")).alias("r"))
            .select("user_name", "r.event_count", "r.total_duration"))
    assert last.exceptAll(totals).count() == 0 and totals.exceptAll(last).count() == 0


def test_running_totals_end_at_the_user_totals(spark, base):
    run = audit.audit_running_duration(spark, base)
    ends = run.groupBy("user_name").agg(F.max("running_duration").alias("m"))
    sums = (audit.file_rows(spark, base).where("user_name IS NOT NULL").groupBy("user_name")
            .agg(F.sum("duration").cast("bigint").alias("m")))
    assert ends.exceptAll(sums).count() == 0


def test_first_n_orders_is_a_sub_bag(spark, base):
    from collections import Counter
    from tests.compare import spark_rows
    got = Counter(spark_rows(orders.first_n_orders(spark, base)))
    table = Counter(spark_rows(read_table(spark, base, "sales_orders")))
    assert sum(got.values()) == min(5, sum(table.values()))
    assert all(table[row] >= n for row, n in got.items())


def test_sort_fetch_matches_a_full_sort(spark, base):
    got = orders.sort_fetch(spark, base).toPandas()
    table = read_table(spark, base, "sales_orders").toPandas()
    table["qkey"] = -table["quantity"].astype("float")
    full = table.sort_values(["customer", "product", "qkey"], na_position="last", kind="mergesort")
    want = full.head(5)[["customer", "product", "quantity"]].reset_index(drop=True)
    got = got[["customer", "product", "quantity"]].reset_index(drop=True)
    got["quantity"] = got["quantity"].astype("float")
    want["quantity"] = want["quantity"].astype("float")
    pd.testing.assert_frame_equal(got, want)


def test_processing_time_and_watermark_columns(spark, base):
    stamped = audit.add_processing_time(spark, base)
    assert stamped.count() == audit.decode_audit(spark, base).count()
    assert stamped.select("processing_time").distinct().count() == 1
    timed = audit.event_time_watermark(spark, base)
    assert timed.where(F.unix_millis("event_time") != F.col("ts_ms")).count() == 0
    # On a stream the watermark is part of the plan (a batch plan drops it).
    from flowcase.operators import feeds
    from flowcase.sources import read_table_stream
    stream = read_table_stream(spark, base, "audit_feed", glob="audit_feed.parquet")
    watched = feeds.with_event_time(feeds.decode_audit(stream), "2 seconds")
    assert "EventTimeWatermark" in watched._jdf.queryExecution().analyzed().toString()
