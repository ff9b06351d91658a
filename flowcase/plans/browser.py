"""Clickstream jobs over the received ``browser_feed``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowcase.operators import feeds, stateful
from flowcase.operators.windows import window_agg
from flowcase.operators.sequence import DEFAULT_CHUNK_US, segment_numbers
from flowcase.sources import read_table

ACTION_WINDOW = "10 seconds"


def browser_feed(spark: SparkSession, base: str) -> DataFrame:
    """The received feed."""
    return read_table(spark, base, "browser_feed")


def decode_browser(spark: SparkSession, base: str) -> DataFrame:
    """Valid clickstream lines as user, action and event time, with the receipt columns."""
    return feeds.decode_browser(browser_feed(spark, base))


def bad_browser_lines(spark: SparkSession, base: str) -> DataFrame:
    """Clickstream lines that do not decode."""
    return feeds.bad_browser_lines(browser_feed(spark, base))


def user_action_counts(rows: DataFrame) -> DataFrame:
    return window_agg(rows, "arrival", ACTION_WINDOW, [F.count(F.lit(1)).alias("event_count")],
                      keys=["user_name", "action"])


def browser_user_action_counts(spark: SparkSession, base: str) -> DataFrame:
    """Events per user and action in 10 s arrival windows."""
    return user_action_counts(decode_browser(spark, base))


def durations(rows: DataFrame) -> DataFrame:
    rows = rows.where(F.col("user_name").isNotNull() & F.col("action").isNotNull())
    return stateful.action_durations(rows)


def browser_action_durations(spark: SparkSession, base: str) -> DataFrame:
    """For every event, the user's previous action and how long it lasted."""
    return durations(decode_browser(spark, base))


def browser_time_by_user_action(spark: SparkSession, base: str) -> DataFrame:
    """Time per user and action, summed from the action durations."""
    d = browser_action_durations(spark, base).where(F.col("prev_action") != "None")
    return d.groupBy("user_name", "prev_action").agg(
        F.count(F.lit(1)).alias("action_count"), F.sum("duration_ms").cast("bigint").alias("total_ms"),
        F.max("duration_ms").alias("max_ms"))


def visits(rows: DataFrame, chunk_us: int = DEFAULT_CHUNK_US) -> DataFrame:
    """Per user visit: a visit opens at a user's first event, at a Login, or at the first
    event after a Logout.  Reports the visit's first and last arrival, events, event-time
    span and whether a Logout closed it."""
    rows = rows.where(F.col("user_name").isNotNull() & F.col("action").isNotNull())
    numbered = segment_numbers(
        rows.select("msg_no", "arrival", "user_name", "action", "ts_ms"), ["user_name"], ["arrival", "msg_no"],
        {"action": F.col("action")},
        lambda prev, cur: (prev["action"] == "Logout") | (cur["action"] == "Login"), out="visit_no", chunk_us=chunk_us)
    order_key = F.struct("arrival", "msg_no")
    return numbered.groupBy("user_name", "visit_no").agg(
        F.min("arrival").alias("visit_start"), F.max("arrival").alias("visit_end"),
        F.count(F.lit(1)).alias("event_count"),
        (F.max("ts_ms") - F.min("ts_ms")).alias("span_ms"),
        F.max_by(F.col("action") == "Logout", order_key).alias("ended_by_logout"))


def browser_visit_summary(spark: SparkSession, base: str) -> DataFrame:
    """Clickstream visits per user, Login to Logout or the end of activity."""
    return visits(decode_browser(spark, base))
