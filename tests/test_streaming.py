"""Stream jobs produce the batch plans' rows, across micro-batches and restarts."""

from __future__ import annotations

import os
from collections import Counter

import pandas as pd
import pytest

from flowcase.plans import audit, browser
from flowcase.schemas import AUDIT_FEED, BROWSER_FEED
from flowcase.sources import read_table, read_table_stream
from flowcase.streaming import jobs
from flowcase.streaming.batch_tables import read_merged, read_sessions, read_totals
from tests.compare import same_bag, spark_rows
from tests.streamkit import Landing

ONCE = {"availableNow": True}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def base(data_root, request):
    folder = os.path.join(data_root, request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"no {request.param} tables")
    return folder


def run(q):
    for query in (q.values() if isinstance(q, dict) else [q]):
        query.awaitTermination()


def audit_landing(spark, base, scratch, parts=3):
    """The audit feed in files of which the latest lands first."""
    land = Landing(spark, scratch, AUDIT_FEED)
    land.drop_feed(read_table(spark, base, "audit_feed"), parts, late_first=True)
    return land


def stream_of(spark, land, name="audit_feed"):
    return read_table_stream(spark, land.folder, name, max_files_per_trigger=1)


def check(got, want):
    ok, msg = same_bag(got, want)
    assert ok, msg


def last_lines(spark, folder, window):
    """The last line of each window, of all that were published."""
    return sorted({window(r.value): r.value for r in spark.read.text(folder).orderBy("batch").collect()}.values())


def test_window_counts_to_files_resume_after_stop(spark, base, scratch):
    land = Landing(spark, scratch, AUDIT_FEED)
    feed = read_table(spark, base, "audit_feed").toPandas().sort_values(["arrival", "msg_no"])
    half = len(feed) // 2
    land.drop(feed.iloc[:half])
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    run(jobs.start_window_counts_to_files(stream_of(spark, land), out, ck, ONCE))
    land.drop(feed.iloc[half:])
    run(jobs.start_window_counts_to_files(stream_of(spark, land), out, ck, ONCE))
    got = last_lines(spark, os.path.join(out, "lines"), lambda line: int(line[1:].split(",")[0]) // 5000)
    assert got == sorted(r.value for r in audit.count_lines(audit.audit_window_counts_to_files(spark, base)).collect())
    check(spark_rows(read_merged(spark, os.path.join(out, "labelled"))), spark_rows(audit.tumble_count_labelled(spark, base)))


def test_user_window_counts_and_sessions(spark, base, scratch):
    land = audit_landing(spark, base, scratch)
    out = os.path.join(scratch, "out")
    run(jobs.start_user_window_counts(stream_of(spark, land), os.path.join(out, "counts"),
                                      os.path.join(scratch, "ck1"), ONCE))
    run(jobs.start_sliding_summary(stream_of(spark, land), out, os.path.join(scratch, "ck2"), ONCE))
    check(spark_rows(read_merged(spark, os.path.join(out, "counts"))), spark_rows(audit.audit_user_window_counts(spark, base)))
    check(spark_rows(read_merged(spark, os.path.join(out, "sliding"))), spark_rows(audit.audit_sliding_summary(spark, base)))
    check(spark_rows(read_sessions(spark, os.path.join(out, "sessions"))), spark_rows(audit.audit_user_sessions(spark, base)))


def test_window_sums_published_as_messages(spark, base, scratch):
    land = audit_landing(spark, base, scratch)
    out = os.path.join(scratch, "out")
    run(jobs.start_window_sums_to_topic(stream_of(spark, land), out, os.path.join(scratch, "ck"),
                                        message_format="parquet", trigger=ONCE))
    check(spark_rows(read_merged(spark, os.path.join(out, "sliding"))), spark_rows(audit.audit_window_sums_to_topic(spark, base)))
    sent = Counter(bytes(r.value).decode() for r in spark.read.parquet(os.path.join(out, "messages")).collect())
    final = Counter(r.value for r in audit.window_sum_messages(audit.audit_window_sums_to_topic(spark, base)).collect())
    assert final <= sent
    check(spark_rows(read_merged(spark, os.path.join(out, "tumbling"))), spark_rows(audit.tumble_user_sum(spark, base)))


def test_event_time_jobs_route_late_rows_and_count_the_rest(spark, base, scratch):
    land = audit_landing(spark, base, scratch)
    out = os.path.join(scratch, "out")
    run(jobs.start_event_time_counts(stream_of(spark, land), out, os.path.join(scratch, "ck"),
                                     message_format="parquet", trigger=ONCE))
    late = spark_rows(spark.read.parquet(os.path.join(out, "late")))
    check(late, spark_rows(audit.late_audit_events(spark, base)))
    counts = spark_rows(audit.with_first_time(read_merged(spark, os.path.join(out, "counts"))))
    check(counts, spark_rows(audit.audit_event_time_counts_to_topic(spark, base)))
    assert len(late) + sum(r[3] for r in counts) == audit.file_rows(spark, base).count()
    run(jobs.start_event_time_user_counts(stream_of(spark, land), os.path.join(out, "users"),
                                          os.path.join(scratch, "ck2"), ONCE))
    check(spark_rows(read_merged(spark, os.path.join(out, "users"))), spark_rows(audit.audit_event_time_user_counts(spark, base)))


def test_split_merge_and_window_join(spark, base, scratch):
    land = audit_landing(spark, base, scratch)
    out = os.path.join(scratch, "out")
    run(jobs.start_split_merge(stream_of(spark, land), out, os.path.join(scratch, "ck"), ONCE))
    check(spark_rows(spark.read.parquet(os.path.join(out, "merged"))), spark_rows(audit.audit_split_merge(spark, base)))
    check(spark_rows(read_merged(spark, os.path.join(out, "counts"))), spark_rows(audit.split_window_counts(spark, base)))
    run(jobs.start_window_join(stream_of(spark, land), stream_of(spark, land), os.path.join(out, "join"),
                               os.path.join(scratch, "ck2"), ONCE))
    check(spark_rows(spark.read.parquet(os.path.join(out, "join", "pairs")).drop("batch")),
          spark_rows(audit.audit_stream_window_join(spark, base)))


def test_rows_landing_late_or_after_a_clock_ahead_are_counted(spark, scratch):
    """Made-up records: one lands a minute out of order, one is stamped an hour ahead."""
    start = pd.Timestamp("2024-05-01 10:00:00")
    land = Landing(spark, scratch, AUDIT_FEED)
    stamps = [(0, 0), (100, 3700), (101, 101), (30, 30)]
    for number, (arrival, event) in enumerate(stamps):
        ms = int((start + pd.Timedelta(seconds=event)).timestamp() * 1000)
        land.drop(pd.DataFrame([(number, start + pd.Timedelta(seconds=arrival), "file", None, f"{number},ann,Customer,Query,{ms},1,1")],
                               columns=["msg_no", "arrival", "channel", "msg_key", "line"]))
    out = os.path.join(scratch, "out")
    run(jobs.start_window_counts_to_files(stream_of(spark, land), out, os.path.join(scratch, "ck1"), ONCE))
    windows = {r.window_start: r.event_count for r in read_merged(spark, os.path.join(out, "labelled")).collect()}
    assert windows == {(start + pd.Timedelta(seconds=s)).to_pydatetime(): n for s, n in ((0, 1), (30, 1), (100, 2))}
    run(jobs.start_event_time_counts(stream_of(spark, land), os.path.join(out, "events"), os.path.join(scratch, "ck2"),
                                     message_format="parquet", trigger=ONCE))
    counted = read_merged(spark, os.path.join(out, "events", "counts")).collect()
    assert sorted(r.first_arrived.msg_no for r in counted) == [0, 1, 2, 3]


def test_text_files_of_one_batch_keep_their_order(spark, scratch):
    """Made-up Deletes: 100 s apart over two files, then 5 s apart within the second."""
    folder, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    os.makedirs(folder)
    for name, written, lines in (("b.csv", 1000, ["1,ann,Customer,Delete,100000,7,1"]),
                                 ("a.csv", 2000, ["2,ann,Customer,Delete,200000,5,1", "3,ann,Customer,Delete,205000,1,1"])):
        path = os.path.join(folder, name)
        with open(path, "w") as file:
            file.write("\n".join(lines))
        os.utime(path, (written, written))
    from flowcase.streaming.__main__ import main as stream_cli
    for job in ("delete-alerts", "running-duration"):
        stream_cli([job, "--text", "--landing", folder, "--out", os.path.join(out, job),
                    "--checkpoint", os.path.join(scratch, "ck", job), "--once"])
    assert [r.gap_ms for r in spark.read.parquet(os.path.join(out, "delete-alerts")).collect()] == [5000]
    totals = spark.read.parquet(os.path.join(out, "running-duration")).collect()
    assert sorted((r.duration, r.running_duration) for r in totals) == [(1, 13), (5, 12), (7, 7)]


def test_keyed_state_survives_restart(spark, base, scratch):
    land = Landing(spark, scratch, AUDIT_FEED)
    feed = read_table(spark, base, "audit_feed").toPandas().sort_values(["arrival", "msg_no"])
    third = len(feed) // 3
    land.drop(feed.iloc[:third])
    land.drop(feed.iloc[third:2 * third])
    out = os.path.join(scratch, "out")
    starts = {
        "running": jobs.start_running_duration,
        "changelog": jobs.start_customer_changelog,
        "alerts": jobs.start_delete_alerts,
    }
    for name, start in starts.items():
        run(start(stream_of(spark, land), os.path.join(out, name), os.path.join(scratch, "ck", name), ONCE))
    land.drop(feed.iloc[2 * third:])
    for name, start in starts.items():
        run(start(stream_of(spark, land), os.path.join(out, name), os.path.join(scratch, "ck", name), ONCE))
    check(spark_rows(spark.read.parquet(os.path.join(out, "running"))),
          spark_rows(audit.audit_running_duration(spark, base)))
    check(spark_rows(spark.read.parquet(os.path.join(out, "changelog"))),
          spark_rows(audit.customer_audit_changelog(spark, base)))
    check(spark_rows(spark.read.parquet(os.path.join(out, "alerts"))),
          spark_rows(audit.delete_repeat_alerts(spark, base)))


def test_customer_totals_have_one_row_per_user_after_snapshots_and_a_restart(spark, base, scratch):
    land = audit_landing(spark, base, scratch)
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    run(jobs.start_customer_totals(stream_of(spark, land), out, ck, ONCE, snapshot_every=2))
    check(spark_rows(read_totals(spark, out)), spark_rows(audit.customer_audit_totals(spark, base)))
    land.drop_feed(read_table(spark, base, "audit_feed"), 2)
    run(jobs.start_customer_totals(stream_of(spark, land), out, ck, ONCE, snapshot_every=2))
    assert len(os.listdir(os.path.join(out, "snapshots"))) == 2
    twice = [(user, 2 * n, None if total is None else 2 * total)
             for user, n, total in spark_rows(audit.customer_audit_totals(spark, base))]
    check(spark_rows(read_totals(spark, out)), twice)


def test_decode_writes_rows_and_quarantine(spark, base, scratch):
    land = audit_landing(spark, base, scratch)
    out = os.path.join(scratch, "out")
    run(jobs.start_decode_audit(stream_of(spark, land), out, os.path.join(scratch, "ck"), ONCE))
    rows = spark.read.parquet(os.path.join(out, "rows")).drop("batch")
    bad = spark.read.parquet(os.path.join(out, "bad")).drop("batch")
    check(spark_rows(rows), spark_rows(audit.decode_audit(spark, base)))
    check(spark_rows(bad), spark_rows(audit.bad_audit_lines(spark, base)))


def test_browser_decode_stream_quarantines_bad_lines(spark, base, scratch):
    land = Landing(spark, scratch, BROWSER_FEED)
    land.drop_feed(read_table(spark, base, "browser_feed"), 2)
    out = os.path.join(scratch, "out")
    run(jobs.start_decode_browser(stream_of(spark, land, "browser_feed"), out, os.path.join(scratch, "ck"), ONCE))
    check(spark_rows(spark.read.parquet(os.path.join(out, "rows")).drop("batch")),
          spark_rows(browser.decode_browser(spark, base)))
    check(spark_rows(spark.read.parquet(os.path.join(out, "bad")).drop("batch")),
          spark_rows(browser.bad_browser_lines(spark, base)))


def test_browser_durations_across_batches(spark, base, scratch):
    land = Landing(spark, scratch, BROWSER_FEED)
    land.drop_feed(read_table(spark, base, "browser_feed"), 4)
    out = os.path.join(scratch, "out")
    run(jobs.start_browser_jobs(stream_of(spark, land, "browser_feed"), out, os.path.join(scratch, "ck"), ONCE))
    durations = spark_rows(spark.read.parquet(os.path.join(out, "durations")))
    check(durations, spark_rows(browser.browser_action_durations(spark, base)))
    counts = spark_rows(read_merged(spark, os.path.join(out, "counts")))
    check(counts, spark_rows(browser.browser_user_action_counts(spark, base)))


def test_stream_command_line_runs_a_job_once(spark, base, scratch):
    from flowcase.streaming.__main__ import main as stream_cli
    land = Landing(spark, scratch, AUDIT_FEED)
    land.drop_feed(read_table(spark, base, "audit_feed"), 2)
    out = os.path.join(scratch, "out")
    stream_cli(["delete-alerts", "--landing", land.folder, "--out", out,
                "--checkpoint", os.path.join(scratch, "ck"), "--once", "--max-files", "1"])
    check(spark_rows(spark.read.parquet(out)), spark_rows(audit.delete_repeat_alerts(spark, base)))


def test_browser_durations_resume_after_stop(spark, base, scratch):
    land = Landing(spark, scratch, BROWSER_FEED)
    feed = read_table(spark, base, "browser_feed").toPandas().sort_values(["arrival", "msg_no"])
    half = len(feed) // 2
    land.drop(feed.iloc[:half])
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    run(jobs.start_browser_jobs(stream_of(spark, land, "browser_feed"), out, ck, ONCE))
    land.drop(feed.iloc[half:])
    run(jobs.start_browser_jobs(stream_of(spark, land, "browser_feed"), out, ck, ONCE))
    check(spark_rows(spark.read.parquet(os.path.join(out, "durations"))),
          spark_rows(browser.browser_action_durations(spark, base)))
