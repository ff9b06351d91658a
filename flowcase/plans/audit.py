"""Audit-trail jobs over the received ``audit_feed``.

Processing-time windows use the recorded ``arrival`` clock, event-time windows
the records' ``ts_ms``.  Each job's operators also run on a streaming feed; see
``flowcase.streaming.jobs`` for the continuously running forms.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowcase.functions import epoch_ms_to_ts, ts_to_epoch_ms
from flowcase.functions.timecols import FIRST_MS, floor_ts_us
from flowcase.operators import feeds, stateful
from flowcase.operators.sequence import DEFAULT_CHUNK_US, session_numbers
from flowcase.operators.relational import split_by, tagged_union
from flowcase.operators.windows import window_agg
from flowcase.sources import read_table

# Window and clock settings of the audit jobs.
TUMBLE = "5 seconds"
SLIDE_SIZE, SLIDE_STEP = "10 seconds", "5 seconds"
SESSION_GAP_US = 5_000_000
LATE_WINDOW_MS, LATE_STEP_MS, LATE_BUFFER_MS = 1_000, 10_000, 2_000
USER_EVENT_WINDOW_MS, USER_EVENT_STEP_MS = 5_000, 5_000
DELETE_REPEAT_MS = 10_000
TICK_US = 5_000_000
# Event times of the years 1 to 9998, whose windows can close within the years that Python can hold.
EVENT_YEARS_MS = (FIRST_MS, 253_370_764_799_999)
COUNT_LABEL = "audit"


def audit_feed(spark: SparkSession, base: str) -> DataFrame:
    """The received feed."""
    return read_table(spark, base, "audit_feed")


def audit_rows(spark: SparkSession, base: str) -> DataFrame:
    """Decoded audit rows of both channels."""
    return feeds.decode_audit(audit_feed(spark, base))


def file_rows(spark: SparkSession, base: str) -> DataFrame:
    return feeds.channel(audit_rows(spark, base), "file")


def topic_rows(spark: SparkSession, base: str) -> DataFrame:
    return feeds.channel(audit_rows(spark, base), "topic")


# --- decoding ----------------------------------------------------------------------

def decode_audit(spark: SparkSession, base: str) -> DataFrame:
    """Valid audit lines as typed columns, with their receipt columns."""
    return audit_rows(spark, base)


def bad_audit_lines(spark: SparkSession, base: str) -> DataFrame:
    """Audit lines that do not decode."""
    return feeds.bad_audit_lines(audit_feed(spark, base))


def add_processing_time(spark: SparkSession, base: str) -> DataFrame:
    """Audit rows stamped with the processing clock."""
    return feeds.with_processing_time(audit_rows(spark, base))


def event_time_watermark(spark: SparkSession, base: str) -> DataFrame:
    """Audit rows with event time from ts_ms and a watermark two seconds behind."""
    return feeds.with_event_time(audit_rows(spark, base), "2 seconds")


# --- processing-time windows ---------------------------------------------------------

def tumble_count_labelled(spark: SparkSession, base: str, label: str = COUNT_LABEL) -> DataFrame:
    """File records per 5 s arrival window under a fixed label."""
    return labelled_counts(file_rows(spark, base), label)


def window_first_arrival_counts(rows: DataFrame) -> DataFrame:
    """Per 5 s arrival window: the first arrival (epoch ms) and the record count."""
    return window_agg(rows, "arrival", TUMBLE, [
        ts_to_epoch_ms(F.min("arrival")).alias("first_arrival_ms"),
        F.count(F.lit(1)).alias("event_count")])


def audit_window_counts_to_files(spark: SparkSession, base: str) -> DataFrame:
    """Per 5 s window of file records: first arrival time and count (the text lines' content)."""
    return window_first_arrival_counts(file_rows(spark, base))


def count_lines(counts: DataFrame) -> DataFrame:
    """'(first_arrival_ms,count)' text lines of window counts."""
    return counts.select(F.format_string("(%d,%d)", "first_arrival_ms", "event_count").alias("value"))


def user_window_sums(rows: DataFrame) -> DataFrame:
    return window_agg(rows, "arrival", TUMBLE, [F.sum("change_count").cast("bigint").alias("change_sum")],
                      keys=["user_name"])


def tumble_user_sum(spark: SparkSession, base: str) -> DataFrame:
    """Change-count sum per user and 5 s window of topic records."""
    return user_window_sums(topic_rows(spark, base))


def user_window_counts(rows: DataFrame) -> DataFrame:
    return window_agg(rows, "arrival", TUMBLE, [F.count(F.lit(1)).alias("event_count")], keys=["user_name"])


def audit_user_window_counts(spark: SparkSession, base: str) -> DataFrame:
    """Topic records per user and 5 s window."""
    return user_window_counts(topic_rows(spark, base))


def sliding_summary(rows: DataFrame) -> DataFrame:
    return window_agg(rows, "arrival", SLIDE_SIZE, [
        F.count(F.lit(1)).alias("event_count"),
        F.min("ts_ms").alias("min_ts_ms"), F.max("ts_ms").alias("max_ts_ms")], slide=SLIDE_STEP)


def audit_sliding_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per 10 s window sliding by 5 s: count and event-time range of topic records."""
    return sliding_summary(topic_rows(spark, base))


def sliding_user_sums(rows: DataFrame) -> DataFrame:
    return window_agg(rows, "arrival", SLIDE_SIZE, [F.sum("change_count").cast("bigint").alias("change_sum")],
                      keys=["user_name"], slide=SLIDE_STEP)


def audit_window_sums_to_topic(spark: SparkSession, base: str) -> DataFrame:
    """Change-count sums per user over 10 s windows sliding by 5 s (the published rows)."""
    return sliding_user_sums(topic_rows(spark, base))


def window_sum_messages(sums: DataFrame) -> DataFrame:
    """One 'start,end,user,sum' message per window row, times as 'yyyy-MM-dd HH:mm:ss.S' UTC."""
    return sums.select(F.to_csv(F.struct("window_start", "window_end", "user_name", "change_sum"),
                                {"timestampFormat": "yyyy-MM-dd HH:mm:ss.S", "timeZone": "UTC"}).alias("value"))


def user_sessions(rows: DataFrame, chunk_us: int = DEFAULT_CHUNK_US) -> DataFrame:
    """Per-user sessions with a 5 s arrival gap: count and event-time range.

    Sessions are numbered by a chunked scan per user and then aggregated, so a
    busy user's rows are spread over many tasks and reach the final aggregate
    pre-summed.  ``chunk_us`` is the span of one user's rows that a task numbers.
    """
    named = rows.where(F.col("user_name").isNotNull())
    aggs = [F.count(F.lit(1)).alias("event_count"), F.min("ts_ms").alias("min_ts_ms"),
            F.max("ts_ms").alias("max_ts_ms")]
    numbered = session_numbers(named.select("msg_no", "arrival", "user_name", "ts_ms"), ["user_name"],
                               ["arrival", "msg_no"], SESSION_GAP_US, chunk_us=chunk_us)
    sessions = numbered.groupBy("user_name", "session_no").agg(
        F.min("arrival").alias("window_start"), F.max("arrival").alias("_last"), *aggs)
    return sessions.select("user_name", "window_start",
                           (F.col("_last") + F.expr(f"INTERVAL {SESSION_GAP_US} MICROSECONDS")).alias("window_end"),
                           "event_count", "min_ts_ms", "max_ts_ms")


def audit_user_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Per-user sessions of topic records with a 5 s gap."""
    return user_sessions(topic_rows(spark, base))


def labelled_split_counts(rows: DataFrame) -> DataFrame:
    """5 s arrival-window counts of all records ('all') and of their Customer ('customer')
    and other ('other') parts, one row per label and window with records.

    One aggregation counts all three parts; zero counts are not reported.
    """
    is_customer = F.coalesce(F.col("entity") == "Customer", F.lit(False))
    counts = window_agg(rows, "arrival", TUMBLE, [
        F.count(F.lit(1)).alias("all"),
        F.count_if(is_customer).cast("bigint").alias("customer"),
        F.count_if(~is_customer).cast("bigint").alias("other")])
    long = counts.select("window_start", "window_end", F.explode(F.array(
        *[F.struct(F.lit(lbl).alias("label"), F.col(lbl).alias("event_count"))
          for lbl in ("all", "customer", "other")])).alias("p"))
    return (long.where(F.col("p.event_count") > 0)
            .select(F.col("p.label").alias("label"), "window_start", "window_end",
                    F.col("p.event_count").alias("event_count")))


def split_window_counts(spark: SparkSession, base: str) -> DataFrame:
    """5 s window counts of all file records and of their Customer and other parts."""
    return labelled_split_counts(file_rows(spark, base))


def labelled_counts(rows: DataFrame, label: str = COUNT_LABEL) -> DataFrame:
    """Records per 5 s arrival window under a fixed label."""
    counts = window_agg(rows, "arrival", TUMBLE, [F.count(F.lit(1)).alias("event_count")])
    return counts.select(F.lit(label).alias("label"), "window_start", "window_end", "event_count")


def split_customer(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(Customer records whole, every other record as (user_name, 1))."""
    main, rest = split_by(rows, F.col("entity") == "Customer")
    return main, rest.select("user_name", F.lit(1).alias("marker"))


def split_customer_audit(spark: SparkSession, base: str) -> DataFrame:
    """Main output of the entity split: Customer file records, all columns."""
    return split_customer(file_rows(spark, base))[0]


def merge_split(rows: DataFrame) -> DataFrame:
    main, side = split_customer(rows)
    return tagged_union([("Stream-1", main.select("user_name", F.lit(1).alias("marker"))),
                         ("Stream-2", side)], "source")


def audit_split_merge(spark: SparkSession, base: str) -> DataFrame:
    """Both parts of the entity split merged as (source, user_name, 1)."""
    return merge_split(file_rows(spark, base))


# --- window join ---------------------------------------------------------------------

def window_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Pairs of left and right records of the same user in the same 5 s arrival window."""
    def side(rows, name):
        return rows.where(F.col("user_name").isNotNull()).select(
            F.window("arrival", TUMBLE).alias("w"), "user_name", F.col("msg_no").alias(name))
    pairs = side(left, "file_msg_no").join(side(right, "topic_msg_no"), ["w", "user_name"], "inner")
    return pairs.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                        "user_name", "file_msg_no", "topic_msg_no")


def audit_stream_window_join(spark: SparkSession, base: str) -> DataFrame:
    """File and topic records of the same user in the same 5 s window, paired."""
    rows = audit_rows(spark, base)
    return window_join(feeds.channel(rows, "file"), feeds.channel(rows, "topic"))


def audit_window_join_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per user and 5 s window: file and topic records and the pairs they make, without pairing."""
    is_file = F.col("channel") == "file"
    is_topic = F.col("channel") == "topic"
    counts = window_agg(audit_rows(spark, base).where(F.col("user_name").isNotNull()), "arrival", TUMBLE, [
        F.count_if(is_file).cast("bigint").alias("file_count"),
        F.count_if(is_topic).cast("bigint").alias("topic_count")], keys=["user_name"])
    return (counts.where((F.col("file_count") > 0) & (F.col("topic_count") > 0))
            .withColumn("pair_count", F.col("file_count") * F.col("topic_count")))


# --- event time and lateness ------------------------------------------------------------

def with_late_flag(rows: DataFrame, window_ms: int, step_ms: int) -> DataFrame:
    return rows.withColumn("is_late", feeds.late_flag("ts_ms", "arrival", window_ms, step_ms, LATE_BUFFER_MS))


def late_events(rows: DataFrame) -> DataFrame:
    flagged = with_late_flag(rows, LATE_WINDOW_MS, LATE_STEP_MS)
    return flagged.where("is_late").select(
        "msg_no", "user_name", "ts_ms", "arrival",
        epoch_ms_to_ts(feeds.event_window_end_ms("ts_ms", LATE_WINDOW_MS)).alias("window_end"))


def late_audit_events(spark: SparkSession, base: str) -> DataFrame:
    """File records whose 1 s event-time window had closed when they arrived."""
    return late_events(file_rows(spark, base))


def late_audit_counts_by_user(spark: SparkSession, base: str) -> DataFrame:
    """Per user: file records and how many of them arrived late."""
    flagged = with_late_flag(file_rows(spark, base), LATE_WINDOW_MS, LATE_STEP_MS)
    return flagged.groupBy("user_name").agg(F.count(F.lit(1)).alias("event_count"),
                                            F.count_if("is_late").cast("bigint").alias("late_count"))


def on_time_event_parts(rows: DataFrame) -> DataFrame:
    """Per 1 s event-time window of on-time rows: the first-arrived row's receipt and ts_ms, and the count."""
    on_time = with_late_flag(rows, LATE_WINDOW_MS, LATE_STEP_MS).where(~F.col("is_late"))
    on_time = on_time.withColumn("event_time", epoch_ms_to_ts("ts_ms"))
    return window_agg(on_time, "event_time", "1 second", [
        F.min(F.struct("arrival", "msg_no", "ts_ms")).alias("first_arrived"),
        F.count(F.lit(1)).alias("event_count")])


def with_first_time(parts: DataFrame) -> DataFrame:
    """The windows of ``on_time_event_parts`` labelled with the first-arrived row's ts_ms."""
    return parts.select("window_start", "window_end", F.col("first_arrived.ts_ms").alias("first_ts_ms"), "event_count")


def on_time_event_counts(rows: DataFrame) -> DataFrame:
    """Per 1 s event-time window of on-time rows: the first-arrived row's ts_ms and the count."""
    return with_first_time(on_time_event_parts(rows))


def audit_event_time_counts_to_topic(spark: SparkSession, base: str) -> DataFrame:
    """On-time file records per 1 s event-time window, labelled with the first arrival's time."""
    return on_time_event_counts(file_rows(spark, base))


def event_count_messages(counts: DataFrame) -> DataFrame:
    """Keyless '<first_ts_ms> = <count>' messages."""
    return counts.select(F.concat_ws(" = ", F.col("first_ts_ms").cast("string"),
                                     F.col("event_count").cast("string")).alias("value"))


def publishing_ticks(rows: DataFrame) -> DataFrame:
    """Per user, 5 s event-time window and tick: how many records are published at that tick.

    Ticks are the multiples of 5 s.  A window closes at the first tick at least
    two seconds after its end.  A record is published at the first tick after its
    arrival, but not before its window closes.  Copies (same msg_no) count once.
    """
    step = F.lit(TICK_US)
    timed = rows.where(F.col("ts_ms").between(*EVENT_YEARS_MS)).withColumn("w", F.window(epoch_ms_to_ts("ts_ms"), TUMBLE))
    closes = F.ceil((F.unix_micros("w.end") + LATE_BUFFER_MS * 1000) / step) * step
    tick = F.greatest(closes, floor_ts_us("arrival", TICK_US) + step)
    return timed.groupBy(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "user_name",
                         F.timestamp_micros(tick).alias("published_at")).agg(F.count_distinct("msg_no").alias("added_count"))


def numbered_revisions(ticks: DataFrame) -> DataFrame:
    """Each tick of a window as a revision, from 0, with the window's records published so far."""
    order = Window.partitionBy("window_start", "user_name").orderBy("published_at")
    return ticks.select("window_start", "window_end", "user_name", (F.row_number().over(order) - 1).cast("bigint").alias("revision"),
                        "published_at", "added_count", F.sum("added_count").over(order).alias("event_count"))


def audit_window_revisions(spark: SparkSession, base: str) -> DataFrame:
    """Topic records per user and 5 s event-time window: the count when the window closes, then a revision
    for every tick at which late records change it."""
    return numbered_revisions(publishing_ticks(topic_rows(spark, base)))


def on_time_user_counts(rows: DataFrame) -> DataFrame:
    on_time = with_late_flag(rows, USER_EVENT_WINDOW_MS, USER_EVENT_STEP_MS).where(~F.col("is_late"))
    on_time = on_time.withColumn("event_time", epoch_ms_to_ts("ts_ms"))
    return window_agg(on_time, "event_time", TUMBLE, [F.count(F.lit(1)).alias("event_count")],
                      keys=["user_name"])


def audit_event_time_user_counts(spark: SparkSession, base: str) -> DataFrame:
    """On-time topic records per user and 5 s event-time window; late records drop."""
    return on_time_user_counts(topic_rows(spark, base))


# --- keyed state ---------------------------------------------------------------------------

def audit_running_duration(spark: SparkSession, base: str) -> DataFrame:
    """Running total of duration per user, one row per file record."""
    rows = file_rows(spark, base).where(F.col("user_name").isNotNull())
    return stateful.running_total(rows, "duration", "user_name", "running_duration")


def customer_rows(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("entity") == "Customer")


def customer_totals(rows: DataFrame) -> DataFrame:
    return customer_rows(rows).groupBy("user_name").agg(
        F.count(F.lit(1)).alias("event_count"), F.sum("duration").cast("bigint").alias("total_duration"))


def customer_audit_totals(spark: SparkSession, base: str) -> DataFrame:
    """Count and total duration per user of Customer topic records."""
    return customer_totals(topic_rows(spark, base))


def customer_audit_changelog(spark: SparkSession, base: str) -> DataFrame:
    """The Customer totals as a retract-and-add changelog in arrival order."""
    return stateful.retract_changelog(customer_rows(topic_rows(spark, base)), "duration", "user_name")


def delete_rows(rows: DataFrame) -> DataFrame:
    return rows.where((F.col("operation") == "Delete") & F.col("user_name").isNotNull())


def delete_repeat_alerts(spark: SparkSession, base: str) -> DataFrame:
    """A user's Delete less than ten seconds after their previous Delete."""
    return stateful.repeat_alerts(delete_rows(file_rows(spark, base)), DELETE_REPEAT_MS)


def delete_alert_counts_by_user(spark: SparkSession, base: str) -> DataFrame:
    """Per user: repeated-Delete alerts and the smallest gap."""
    alerts = delete_repeat_alerts(spark, base)
    return alerts.groupBy("user_name").agg(F.count(F.lit(1)).alias("alert_count"),
                                           F.min("gap_ms").alias("min_gap_ms"))


def audit_user_activity_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per user over both channels: records, Deletes, duration and changes, first and last event time."""
    return audit_rows(spark, base).groupBy("user_name").agg(
        F.count(F.lit(1)).alias("event_count"),
        F.count_if(F.col("operation") == "Delete").cast("bigint").alias("delete_count"),
        F.sum("duration").cast("bigint").alias("total_duration"),
        F.sum("change_count").cast("bigint").alias("total_changes"),
        F.min("ts_ms").alias("first_ts_ms"), F.max("ts_ms").alias("last_ts_ms"))


def trail_records(rows: DataFrame) -> DataFrame:
    """Each record once, with its first and last arrival and how many messages brought it."""
    return rows.groupBy(*feeds.AUDIT_COLUMNS).agg(
        F.min("arrival").alias("first_arrival"), F.max("arrival").alias("last_arrival"),
        F.count_distinct("msg_no").alias("receipt_count"))


def audit_trail_table(spark: SparkSession, base: str) -> DataFrame:
    """The audit trail of both channels, each record once however often it was sent or received."""
    return trail_records(audit_rows(spark, base))


# --- added reports ---------------------------------------------------------------------------

def hourly_active_users(spark: SparkSession, base: str) -> DataFrame:
    """Distinct users (null users not counted) and records per hour of event time, both channels."""
    rows = audit_rows(spark, base).withColumn("event_time", epoch_ms_to_ts("ts_ms"))
    return window_agg(rows, "event_time", "1 hour", [
        F.count_distinct("user_name").alias("active_users"),
        F.count(F.lit(1)).alias("event_count")])


def audit_session_length_by_user(spark: SparkSession, base: str) -> DataFrame:
    """Per user: number of 5 s arrival sessions of topic records, the longest session
    (last arrival minus first arrival, in ms) and the most records in one session."""
    sessions = user_sessions(topic_rows(spark, base))
    length_ms = (F.unix_micros("window_end") - F.unix_micros("window_start")) / 1000 - SESSION_GAP_US // 1000
    return sessions.groupBy("user_name").agg(
        F.count(F.lit(1)).alias("session_count"),
        F.max(length_ms.cast("bigint")).alias("longest_session_ms"),
        F.max("event_count").alias("largest_session_events"))


def late_audit_share_by_hour(spark: SparkSession, base: str) -> DataFrame:
    """Per hour of arrival: file records, how many arrived late for their 1 s event-time
    window, and the late share, to watch the feed's delivery delay over time."""
    flagged = with_late_flag(file_rows(spark, base), LATE_WINDOW_MS, LATE_STEP_MS)
    hourly = window_agg(flagged, "arrival", "1 hour", [
        F.count(F.lit(1)).alias("event_count"),
        F.count_if("is_late").cast("bigint").alias("late_count")])
    return hourly.withColumn("late_share", F.col("late_count") / F.col("event_count"))
