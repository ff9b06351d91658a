"""Score jobs over ``student_scores``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowcase.operators import scores as ops
from flowcase.operators.relational import run_sql_over_views
from flowcase.sources import read_table

# Subject whose totals the score analysis lists.
REPORT_SUBJECT = "Physics"


def _scores(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "student_scores")


def total_score(spark: SparkSession, base: str) -> DataFrame:
    """Total score per student and subject row."""
    return ops.with_total_score(_scores(spark, base))


def scores_for_subject(spark: SparkSession, base: str, subject: str = REPORT_SUBJECT) -> DataFrame:
    """Student and total for each row of one subject."""
    return ops.scores_for_subject(_scores(spark, base), subject)


def default_student(scores: DataFrame) -> str | None:
    """The least student name, used when no student is named."""
    row = scores.agg(F.min("student").alias("s")).first()
    return row["s"] if row else None


def scores_for_student(spark: SparkSession, base: str, student: str | None = None) -> DataFrame:
    """Subject and total for each row of one student (the least name when none is given)."""
    scores = _scores(spark, base)
    return ops.scores_for_student(scores, student if student is not None else scores.agg(F.min("student")).scalar())


def student_avg_score(spark: SparkSession, base: str) -> DataFrame:
    """Mean total per student."""
    return ops.student_avg_score(_scores(spark, base))


def student_score_report(spark: SparkSession, base: str) -> DataFrame:
    """Top student of every subject."""
    return ops.top_student_by_subject(_scores(spark, base))


def student_subject_ranks(spark: SparkSession, base: str) -> DataFrame:
    """Every student's rank within each subject by total score."""
    return ops.subject_ranks(_scores(spark, base))


# Per-subject statistics as Spark SQL over the registered score table.
SUBJECT_STATS_SPARK_SQL = """
SELECT subject,
       AVG(class_score + test_score) AS avg_total,
       MIN(class_score + test_score) AS min_total,
       MAX(class_score + test_score) AS max_total
FROM student_scores
GROUP BY subject
"""


def subject_score_report(spark: SparkSession, base: str, use_sql: bool = True) -> DataFrame:
    """Mean, least and greatest total per subject, by SQL over the named table or by columns."""
    scores = _scores(spark, base)
    if use_sql:
        return run_sql_over_views(spark, {"student_scores": scores}, SUBJECT_STATS_SPARK_SQL)
    return ops.subject_score_stats(scores)

