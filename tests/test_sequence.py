"""Chunked per-key scans agree with a brute-force scan, whatever the chunking."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from flowcase.operators import stateful
from flowcase.operators.sequence import previous_row, running_sums, session_numbers

T0 = dt.datetime(2026, 3, 2)


def make_rows(n=400, seed=7):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        # One hot user holds half of the rows; a few rows have no user.
        user = "hot" if rng.random() < 0.5 else rng.choice(["a", "b", "c", None])
        arrival = T0 + dt.timedelta(seconds=rng.randint(0, 600), microseconds=rng.randint(0, 999_999))
        rows.append((i, arrival, user, rng.choice(["Login", "ViewVideo", "ViewLink", "Logout"]),
                     rng.randint(-5, 10), rng.randint(0, 10**6)))
    # Exact copies share every column.
    rows += [rows[3], rows[3], rows[10]]
    return rows


SCHEMA = "msg_no long, arrival timestamp, user_name string, action string, duration int, ts_ms long"


def brute(rows):
    ordered = sorted(rows, key=lambda r: (r[2] is None, r[2] or "", r[1], r[0]))
    running, prev, out = {}, {}, {}
    for r in ordered:
        k = r[2]
        running[k] = running.get(k, 0) + r[4]
        out.setdefault("sum", []).append((r[0], k, running[k]))
        out.setdefault("prev", []).append((r[0], k, prev.get(k)))
        prev[k] = (r[3], r[5])
    return out


@pytest.mark.parametrize("chunk_us", [1_000_000, 30_000_000, 3_600_000_000])
def test_running_sums_match_brute_force(spark, chunk_us):
    rows = make_rows()
    df = spark.createDataFrame(rows, SCHEMA)
    got = running_sums(df, ["user_name"], ["arrival", "msg_no"], {"run": df["duration"].cast("bigint")},
                       chunk_us=chunk_us)
    assert sorted(((r["msg_no"], r["user_name"], r["run"]) for r in got.collect()),
                  key=str) == sorted(brute(rows)["sum"], key=str)


@pytest.mark.parametrize("chunk_us", [1_000_000, 3_600_000_000])
def test_previous_row_matches_brute_force(spark, chunk_us):
    rows = make_rows()
    df = spark.createDataFrame(rows, SCHEMA)
    got = previous_row(df, ["user_name"], ["arrival", "msg_no"], ["action", "ts_ms"], chunk_us=chunk_us)
    norm = sorted(((r["msg_no"], r["user_name"], None if r["prev"] is None else tuple(r["prev"]))
                   for r in got.collect()), key=str)
    assert norm == sorted(brute(rows)["prev"], key=str)


def test_changelog_folds_to_totals(spark):
    rows = [(i, T0 + dt.timedelta(seconds=i), "u", "x", d, 0) for i, d in enumerate([3, 4, 5])]
    rows.append((9, T0, "v", "x", 7, 0))
    df = spark.createDataFrame(rows, SCHEMA)
    log = stateful.retract_changelog(df, "duration", "user_name").collect()
    u = sorted((r["seq"], r["step"], r["keep"], r["event_count"], r["total_duration"]) for r in log if r["user_name"] == "u")
    assert u == [(0, 1, True, 1, 3), (1, 0, False, 1, 3), (1, 1, True, 2, 7), (2, 0, False, 2, 7), (2, 1, True, 3, 12)]
    assert len(log) == 2 * len(rows) - 2


def test_repeat_alerts_are_signed_and_strict(spark):
    times = [0, 9_999, 19_999, 19_998, 40_000]
    rows = [(i, T0 + dt.timedelta(seconds=i), "u", "Delete", 0, t) for i, t in enumerate(times)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = sorted((r["msg_no"], r["gap_ms"]) for r in stateful.repeat_alerts(df, 10_000).collect())
    assert got == [(1, 9_999), (3, -1)]


def test_action_durations_follow_login_logout_rules(spark):
    acts = [("Login", 0), ("Login", 10), ("ViewVideo", 30), ("Logout", 100), ("Logout", 150), ("ViewLink", 160),
            ("ViewReview", 200)]
    rows = [(i, T0 + dt.timedelta(seconds=i), "u", a, 0, t) for i, (a, t) in enumerate(acts)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = [(r["prev_action"], r["duration_ms"]) for r in stateful.action_durations(df).orderBy("msg_no").collect()]
    assert got == [("None", 0), ("None", 0), ("Login", 20), ("ViewVideo", 70), ("None", 0), ("None", 0),
                   ("ViewLink", 40)]


def brute_sessions(rows, gap_us):
    ordered = sorted(rows, key=lambda r: (r[2] is None, r[2] or "", r[1], r[0]))
    last, number, out = {}, {}, []
    for r in ordered:
        k = r[2]
        if k not in last or (r[1] - last[k]).total_seconds() * 1e6 > gap_us:
            number[k] = number.get(k, 0) + 1
        last[k] = r[1]
        out.append((r[0], k, number[k]))
    return out


@pytest.mark.parametrize("chunk_us", [1_000_000, 7_000_000, 3_600_000_000])
@pytest.mark.parametrize("gap_us", [5_000_000, 20_000_000])
def test_session_numbers_match_brute_force(spark, chunk_us, gap_us):
    from flowcase.operators.sequence import session_numbers
    rows = make_rows(300, seed=11)
    # Rows exactly one gap apart stay in one session.
    rows += [(9001, T0 + dt.timedelta(seconds=1000), "edge", "x", 1, 0),
             (9002, T0 + dt.timedelta(seconds=1000, microseconds=gap_us), "edge", "x", 1, 0),
             (9003, T0 + dt.timedelta(seconds=1000, microseconds=2 * gap_us + 1), "edge", "x", 1, 0)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = session_numbers(df, ["user_name"], ["arrival", "msg_no"], gap_us, chunk_us=chunk_us)
    norm = sorted(((r["msg_no"], r["user_name"], r["session_no"]) for r in got.collect()), key=str)
    assert norm == sorted(brute_sessions(rows, gap_us), key=str)


@pytest.mark.parametrize("chunk_us", [1_000_000, 3_600_000_000])
def test_visits_open_at_login_and_after_logout(spark, chunk_us):
    from flowcase.plans.browser import visits
    acts = ["ViewVideo", "Login", "ViewLink", "Logout", "ViewReview", "Login", "Login", "Logout", "Logout"]
    rows = [(i, T0 + dt.timedelta(seconds=2 * i), "u", a, 0, 1000 * i) for i, a in enumerate(acts)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = sorted((r["visit_no"], r["event_count"], r["ended_by_logout"]) for r in visits(df).collect())
    # Visits: [ViewVideo], [Login ViewLink Logout], [ViewReview], [Login], [Login Logout], [Logout]
    assert got == [(1, 1, False), (2, 3, True), (3, 1, False), (4, 1, False), (5, 2, True), (6, 1, True)]


def test_rows_without_a_time_come_first(spark):
    t = dt.datetime(2024, 5, 1, 10)
    rows = spark.createDataFrame([("ann", None, 1, 5), ("ann", t, 2, 7), ("ann", t + dt.timedelta(hours=1), 3, 1)],
                                 "user_name string, arrival timestamp, msg_no long, v long")
    sums = running_sums(rows, ["user_name"], ["arrival", "msg_no"], {"total": F.col("v")}).collect()
    assert sorted((r.msg_no, r.total) for r in sums) == [(1, 5), (2, 12), (3, 13)]
    before = previous_row(rows, ["user_name"], ["arrival", "msg_no"], ["msg_no"]).collect()
    assert sorted((r.msg_no, r.prev and r.prev.msg_no) for r in before) == [(1, None), (2, 1), (3, 2)]
    sessions = session_numbers(rows, ["user_name"], ["arrival", "msg_no"], 5_000_000).collect()
    assert sorted(r.msg_no for r in sessions) == [1, 2, 3]


def test_totals_and_previous_rows_store_no_copy(spark):
    rows = spark.range(10).selectExpr("id", "id % 2 as k", "timestamp_seconds(id) as t")
    for scanned in (running_sums(rows, ["k"], ["t"], {"total": F.col("id")}), previous_row(rows, ["k"], ["t"], ["id"])):
        assert "ExistingRDD" not in scanned._jdf.queryExecution().toString()
