"""Score operators on small hand-built inputs."""

from __future__ import annotations

import pytest

from flowcase.operators import scores as ops
from flowcase.schemas import STUDENT_SCORES


def scores_df(spark, rows):
    return spark.createDataFrame(rows, STUDENT_SCORES)


def test_totals_and_filters_are_exact(spark):
    df = scores_df(spark, [("Bob", "Physics", 1.0, 2.0), ("bob", "Physics", 1.0, 1.0),
                           ("Bob", "physics", 2.0, 2.0), ("Bob", " Physics", 1.0, None)])
    assert sorted(tuple(r) for r in ops.scores_for_subject(df, "Physics").collect()) == [("Bob", 3.0), ("bob", 2.0)]
    got = sorted((r[0], r[1]) for r in ops.scores_for_student(df, "Bob").collect())
    assert got == [(" Physics", None), ("Physics", 3.0), ("physics", 4.0)]


def test_top_student_breaks_ties_by_greatest_name(spark):
    df = scores_df(spark, [("Ann", "Math", 2.0, 2.0), ("Zoë", "Math", 1.0, 3.0), ("Bob", "Math", 3.0, 1.0),
                           ("Cid", "Art", None, 5.0), ("Dee", "Art", 1.0, 1.0), ("Eve", "Bio", None, 1.0)])
    got = {r["subject"]: (r["student"], r["total_score"]) for r in ops.top_student_by_subject(df).collect()}
    assert got == {"Math": ("Zoë", 4.0), "Art": ("Dee", 2.0)}


def test_means_skip_null_totals(spark):
    df = scores_df(spark, [("Ann", "Math", 2.0, 2.0), ("Ann", "Art", None, 2.0), ("Ann", "Math", 2.0, 2.0),
                           ("Bob", "Art", None, None)])
    means = {r["student"]: r["avg_score"] for r in ops.student_avg_score(df).collect()}
    assert means == {"Ann": pytest.approx(4.0), "Bob": None}
    stats = {r["subject"]: tuple(r)[1:] for r in ops.subject_score_stats(df).collect()}
    assert stats["Math"] == (pytest.approx(4.0), 4.0, 4.0)
    assert stats["Art"] == (None, None, None)
