"""Grade-book analytics: totals, per-subject and per-student views, means and the top student."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowcase.functions import double_mean, total_score


def with_total_score(scores: DataFrame) -> DataFrame:
    """student, subject and total_score = class score + test score."""
    return scores.select("student", "subject", total_score().alias("total_score"))


def scores_for_subject(scores: DataFrame, subject: str) -> DataFrame:
    """(student, total_score) for rows of exactly ``subject`` (case and blanks matter)."""
    return scores.where(F.col("subject") == subject).select("student", total_score().alias("total_score"))


def scores_for_student(scores: DataFrame, student: str | Column) -> DataFrame:
    """(subject, total_score) for rows of exactly ``student``."""
    return scores.where(F.col("student") == student).select("subject", total_score().alias("total_score"))


def student_avg_score(scores: DataFrame) -> DataFrame:
    """Per student: mean total over rows where both scores are present."""
    return scores.groupBy("student").agg(double_mean(total_score()).alias("avg_score"))


def top_student_by_subject(scores: DataFrame) -> DataFrame:
    """Per subject: the student with the highest total; ties go to the greatest name.

    One aggregation with a max over (total, student) pairs, so it is a partial
    aggregate before the shuffle instead of a sort of each subject.
    """
    t = total_score()
    best = (scores.where(t.isNotNull())
            .groupBy("subject")
            .agg(F.max(F.struct(t.alias("total"), F.col("student").alias("student"))).alias("best")))
    return best.select("subject", F.col("best.student").alias("student"),
                       F.col("best.total").alias("total_score"))


def subject_score_stats(scores: DataFrame) -> DataFrame:
    """Per subject: mean, least and greatest total."""
    t = total_score()
    return scores.groupBy("subject").agg(
        double_mean(t).alias("avg_total"), F.min(t).alias("min_total"), F.max(t).alias("max_total"))


def subject_ranks(scores: DataFrame) -> DataFrame:
    """Per student and subject: total score, its rank in the subject and the number of students ranked.

    Equal totals share a rank, and the ranks after them are skipped.  Copies of a
    row count once; rows without one of the scores don't count.  Ranks come from
    the counts of the distinct totals, so no task holds all students of a subject.
    """
    total = F.round(F.col("class_score") + F.col("test_score"), 2)
    ranked = scores.where("class_score is not null and test_score is not null").groupBy("student", "subject").agg(
        F.max(total).alias("total_score"))
    counts = ranked.groupBy("subject", "total_score").agg(F.count(F.lit(1)).alias("n"))
    subject = Window.partitionBy("subject")
    better = subject.orderBy(F.desc("total_score")).rowsBetween(Window.unboundedPreceding, -1)
    places = counts.select("subject", "total_score", (F.coalesce(F.sum("n").over(better), F.lit(0)) + 1).alias("subject_rank"),
                           F.sum("n").over(subject).alias("student_count"))
    return ranked.join(places, ["subject", "total_score"]).select("student", "subject", "total_score", "subject_rank", "student_count")
