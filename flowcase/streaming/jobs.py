"""Continuously running audit and clickstream jobs.

Each ``start_*`` function takes a streaming feed (from a watched folder, see
``flowcase.sources.read_table_stream`` / ``read_text_directory_stream``, or a
topic, see ``read_topic_stream``), builds the job from the same operators as
the batch plans, and starts one or more queries that write to ``out`` with
checkpoints below ``checkpoint``.  Restarting a job with the same checkpoint
resumes it without losing or repeating output.

Windowed results are kept in tables that each micro-batch adds to; read them
with ``read_merged``.  No row is lost for landing late, and no window waits for
later rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flowcase.operators import feeds
from flowcase.operators.relational import rename_columns
from flowcase.plans import audit as audit_plans
from flowcase.plans import browser as browser_plans
from flowcase.sinks.messages import to_messages
from flowcase.streaming import stateful
from flowcase.streaming.batch_tables import batch_folder, for_each_batch, hourly_sessions, merged, start_table, start_totals
from flowcase.streaming.window_store import LAST_BATCH, WindowStore, hour_of


def _write(df: DataFrame, out: str, checkpoint: str, *, fmt: str = "parquet", mode: str = "append",
           trigger: dict | None = None, options: dict[str, str] | None = None,
           name: str | None = None) -> StreamingQuery:
    writer = df.writeStream.format(fmt).outputMode(mode).option("checkpointLocation", checkpoint)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    if trigger:
        writer = writer.trigger(**trigger)
    if name:
        writer = writer.queryName(name)
    if fmt in ("kafka", "memory", "console", "foreach"):
        return writer.start()
    return writer.start(out)


def _ckpt(checkpoint: str, part: str) -> str:
    return os.path.join(checkpoint, part)


def _out(out: str, part: str) -> str:
    return os.path.join(out, part)


def _file_rows(feed: DataFrame) -> DataFrame:
    return feeds.channel(feeds.decode_audit(feed), "file")


def _topic_rows(feed: DataFrame) -> DataFrame:
    return feeds.channel(feeds.decode_audit(feed), "topic")


def start_decode_audit(feed: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Decode each micro-batch once; write audit rows to ``out/rows`` and bad lines to ``out/bad``.

    The batch id names each written batch folder, so a batch replayed after a
    failure overwrites its own output instead of adding it twice.  The decoded
    batch is kept for its two writes, so each line is decoded once.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        decoded = feeds.with_decoded_audit(batch).persist()
        try:
            good, bad = feeds.split_audit_decode(batch, decoded)
            good.write.mode("overwrite").parquet(os.path.join(out, "rows", f"batch={batch_id}"))
            bad.write.mode("overwrite").parquet(os.path.join(out, "bad", f"batch={batch_id}"))
        finally:
            decoded.unpersist()

    writer = feed.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def start_decode_browser(feed: DataFrame, out: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Decode each clickstream micro-batch once; write rows to ``out/rows`` and bad lines
    (msg_no, arrival, line) to ``out/bad``, one folder per batch id."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        decoded = feeds.with_decoded_browser(batch).persist()
        try:
            good, bad = feeds.split_browser_decode(decoded)
            good.write.mode("overwrite").parquet(os.path.join(out, "rows", f"batch={batch_id}"))
            bad.write.mode("overwrite").parquet(os.path.join(out, "bad", f"batch={batch_id}"))
        finally:
            decoded.unpersist()

    writer = feed.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def _publisher(out: str, fmt: str, topic: str | None = None, bootstrap_servers: str | None = None):
    """Writer of a batch's messages: to a topic, or to a folder per batch below ``out``."""
    def publish(messages: DataFrame, batch_id: int) -> None:
        if fmt == "kafka":
            messages.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).option(
                "topic", topic).save()
        else:
            messages.write.mode("overwrite").format(fmt).save(batch_folder(out, batch_id))
    return publish


def start_window_counts_to_files(feed: DataFrame, out: str, checkpoint: str,
                                 trigger: dict | None = None) -> dict[str, StreamingQuery]:
    """Directory job: per 5 s arrival window of file records, write '(first_arrival_ms,count)'
    text lines to ``out/lines``, and keep the counts in ``out/counts`` and, labelled, in ``out/labelled``."""
    rows, write = _file_rows(feed), _publisher(_out(out, "lines"), "text")
    return {
        "lines": start_table(rows, audit_plans.window_first_arrival_counts, _out(out, "counts"),
                             _ckpt(checkpoint, "lines"), trigger=trigger,
                             publish=lambda totals, batch_id: write(audit_plans.count_lines(totals), batch_id)),
        "labelled": start_table(rows, audit_plans.labelled_counts, _out(out, "labelled"),
                                _ckpt(checkpoint, "labelled"), trigger=trigger),
    }


def start_user_window_counts(feed: DataFrame, out: str, checkpoint: str,
                             trigger: dict | None = None) -> StreamingQuery:
    """Topic job: records per user and 5 s arrival window."""
    return start_table(_topic_rows(feed), audit_plans.user_window_counts, out, checkpoint, trigger=trigger)


def start_sliding_summary(feed: DataFrame, out: str, checkpoint: str,
                          trigger: dict | None = None) -> dict[str, StreamingQuery]:
    """Topic windowing job: sliding summaries in ``out/sliding`` and user sessions in
    ``out/sessions`` (see ``read_sessions``)."""
    rows = _topic_rows(feed)
    return {
        "sliding": start_table(rows, audit_plans.sliding_summary, _out(out, "sliding"),
                               _ckpt(checkpoint, "sliding"), trigger=trigger),
        "sessions": start_table(rows, audit_plans.user_sessions, _out(out, "sessions"),
                                _ckpt(checkpoint, "sessions"), merge=hourly_sessions, trigger=trigger),
    }


def start_window_sums_to_topic(feed: DataFrame, out: str, checkpoint: str, *, topic: str | None = None,
                               bootstrap_servers: str | None = None, message_format: str = "kafka",
                               trigger: dict | None = None) -> dict[str, StreamingQuery]:
    """Topic table job: sliding change-count sums kept in ``out/sliding`` and published as CSV messages
    (to ``out/messages`` when not publishing to a topic), and 5 s sums kept in ``out/tumbling``."""
    rows, write = _topic_rows(feed), _publisher(_out(out, "messages"), message_format, topic, bootstrap_servers)
    return {
        "messages": start_table(
            rows, audit_plans.sliding_user_sums, _out(out, "sliding"), _ckpt(checkpoint, "messages"), trigger=trigger,
            publish=lambda totals, batch_id: write(to_messages(audit_plans.window_sum_messages(totals)), batch_id)),
        "tumbling": start_table(rows, audit_plans.user_window_sums, _out(out, "tumbling"),
                                _ckpt(checkpoint, "tumbling"), trigger=trigger),
    }


def start_event_time_counts(feed: DataFrame, out: str, checkpoint: str, *, topic: str | None = None,
                            bootstrap_servers: str | None = None, message_format: str = "kafka",
                            trigger: dict | None = None) -> dict[str, StreamingQuery]:
    """Event-time job: late file records to a side output (``out/late``); on-time records counted per
    1 s event-time window in ``out/counts`` and published as '<first_ts_ms> = <count>' messages."""
    rows, write = _file_rows(feed), _publisher(_out(out, "messages"), message_format, topic, bootstrap_servers)

    def publish(totals: DataFrame, batch_id: int) -> None:
        write(to_messages(audit_plans.event_count_messages(audit_plans.with_first_time(totals))), batch_id)

    return {
        "late": _write(audit_plans.late_events(rows), _out(out, "late"), _ckpt(checkpoint, "late"), trigger=trigger),
        "counts": start_table(rows, audit_plans.on_time_event_parts, _out(out, "counts"),
                              _ckpt(checkpoint, "counts"), publish=publish, trigger=trigger),
    }


def start_window_revisions(feed: DataFrame, out: str, checkpoint: str, *, topic: str | None = None,
                           bootstrap_servers: str | None = None, message_format: str = "kafka",
                           trigger: dict | None = None) -> StreamingQuery:
    """Correcting event-time job: each user's 5 s window count once when the window closes, then a numbered
    revision for every tick at which late records change it (see ``audit_window_revisions``).

    The clock is the latest arrival received, so an event time that is ahead
    closes no window early, and the last windows are published when the feed goes
    on.  Records that land after their tick was published go to the next one.
    Rows go to ``out/revisions`` and, keyed by window, user and revision, to the
    topic (or ``out/messages``); a replayed batch gives the same rows again.
    """
    rows = _topic_rows(feed).select("msg_no", "arrival", "user_name", "ts_ms").dropDuplicates(["msg_no"])
    store = WindowStore(_out(out, "published"), merged)
    last = ["window_start", "user_name", "revision", F.col("event_count").alias("published_count")]
    ticks = audit_plans.publishing_ticks(rows).schema
    store.create(rows.sparkSession, audit_plans.numbered_revisions(rows.sparkSession.createDataFrame([], ticks)).select(last).schema)
    write = _publisher(_out(out, "messages"), message_format, topic, bootstrap_servers)
    step, folder = F.lit(audit_plans.TICK_US), lambda part, batch_id: batch_folder(_out(out, part), batch_id)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()  # read twice, and each read would remove copies anew
        try:
            publish_due(batch, batch_id)
        finally:
            batch.unpersist()

    def publish_due(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        landed, before, waiting = audit_plans.publishing_ticks(batch), 0, spark.createDataFrame([], ticks)
        if batch_id:
            before = spark.read.parquet(folder("clock", batch_id - 1)).first()[0]
            waiting = spark.read.parquet(folder("waiting", batch_id - 1))
        clock = max(before, batch.agg(F.max(F.unix_micros("arrival"))).first()[0] or 0)
        spark.createDataFrame([(clock,)], "clock_us long").write.mode("overwrite").parquet(folder("clock", batch_id))
        next_tick = F.timestamp_micros(F.floor(F.lit(before) / step) * step + step)
        landed = landed.withColumn("published_at", F.greatest("published_at", next_tick))
        keys = [c for c in landed.columns if c != "added_count"]
        waiting = waiting.unionByName(landed).groupBy(keys).agg(F.sum("added_count").alias("added_count"))
        due = F.unix_micros("published_at") <= clock
        waiting.where(~due).write.mode("overwrite").parquet(folder("waiting", batch_id))

        ready = waiting.where(due)
        hours = [row[0] for row in ready.select(hour_of("window_start")).distinct().collect()]
        known = store.read(spark, hours, batch_id - 1).select(
            F.col("window_start").alias("w"), F.col("user_name").alias("u"), (F.col("revision") + 1).alias("r"),
            F.col("published_count").alias("n"))
        new = audit_plans.numbered_revisions(ready)
        same = (F.col("window_start") == F.col("w")) & F.col("user_name").eqNullSafe(F.col("u"))
        revised = new.join(known, same, "left").withColumn("revision", F.col("revision") + F.coalesce("r", F.lit(0))).withColumn(
            "event_count", F.col("event_count") + F.coalesce("n", F.lit(0))).select(new.columns)
        revised.write.mode("overwrite").parquet(folder("revisions", batch_id))
        revised = spark.read.schema(revised.schema).parquet(folder("revisions", batch_id))
        store.add(merged(revised.select(*last)), batch_id)
        write(to_messages(revised, F.to_json(F.struct(*new.columns)), F.to_json(F.struct("window_start", "user_name", "revision"))), batch_id)

    return for_each_batch(rows, write_batch, checkpoint, trigger)


def start_event_time_user_counts(feed: DataFrame, out: str, checkpoint: str,
                                 trigger: dict | None = None, view: str = "audit_topic_events") -> StreamingQuery:
    """Topic event-time job: on-time records per user and 5 s event-time window; late records drop."""
    # The decoded stream is registered under a name with its columns named, as
    # a table other queries of the session can read.
    columns = ["msg_no", "arrival", "user_name", "ts_ms"]
    rename_columns(_topic_rows(feed).select(columns), columns).createOrReplaceTempView(view)
    return start_table(feed.sparkSession.table(view), audit_plans.on_time_user_counts, out, checkpoint, trigger=trigger)


def start_split_merge(feed: DataFrame, out: str, checkpoint: str,
                      trigger: dict | None = None) -> dict[str, StreamingQuery]:
    """Split-and-combine job: the merged (source, user, 1) stream, the split's side output, and
    labelled 5 s counts of the whole stream and of each part."""
    rows = _file_rows(feed)
    _, side = audit_plans.split_customer(rows)
    return {
        "merged": _write(audit_plans.merge_split(rows), _out(out, "merged"), _ckpt(checkpoint, "merged"),
                         trigger=trigger),
        "side": _write(side, _out(out, "side"), _ckpt(checkpoint, "side"), trigger=trigger),
        "counts": start_table(rows, audit_plans.labelled_split_counts, _out(out, "counts"),
                              _ckpt(checkpoint, "counts"), trigger=trigger),
    }


def start_window_join(file_feed: DataFrame, topic_feed: DataFrame, out: str, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Window join job: pairs of file and topic records of one user in one 5 s arrival window.

    The records are kept in ``out/records`` by the hour of their window.  Those of
    a batch are joined with the ones of the same hours, whenever they landed; the
    new pairs go to ``out/pairs``.
    """
    columns = ["channel", "arrival", "user_name", "msg_no"]
    rows = _file_rows(file_feed).select(columns).unionByName(_topic_rows(topic_feed).select(columns))
    rows = rows.withColumn("window_start", F.window("arrival", audit_plans.TUMBLE).start)
    store = WindowStore(_out(out, "records"), merge=lambda records: records)
    store.create(rows.sparkSession, rows.schema)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        kept = store.read(batch.sparkSession, store.add(batch, batch_id), batch_id)
        new, old = kept.where(F.col(LAST_BATCH) == batch_id), kept.where(F.col(LAST_BATCH) < batch_id)
        pairs = audit_plans.window_join(feeds.channel(new, "file"), feeds.channel(kept, "topic")).unionByName(
            audit_plans.window_join(feeds.channel(old, "file"), feeds.channel(new, "topic")))
        pairs.write.mode("overwrite").parquet(batch_folder(_out(out, "pairs"), batch_id))

    return for_each_batch(rows, write_batch, checkpoint, trigger)


def start_running_duration(feed: DataFrame, out: str, checkpoint: str,
                           trigger: dict | None = None,
                           forget_after: str | None = None) -> StreamingQuery:
    """Keyed job: running duration per user, one row per file record, across batches."""
    rows = _file_rows(feed).where(F.col("user_name").isNotNull())
    return _write(stateful.running_total_stream(rows, forget_after=forget_after), out, checkpoint, trigger=trigger)


def start_customer_changelog(feed: DataFrame, out: str, checkpoint: str,
                             trigger: dict | None = None,
                           forget_after: str | None = None) -> StreamingQuery:
    """Continuous-aggregate job: per-user Customer count and duration as retract and add rows."""
    rows = audit_plans.customer_rows(_topic_rows(feed))
    return _write(stateful.retract_changelog_stream(rows, forget_after=forget_after), out, checkpoint, trigger=trigger)


def start_customer_totals(feed: DataFrame, out: str, checkpoint: str, trigger: dict | None = None,
                          snapshot_every: int = 100) -> StreamingQuery:
    """Continuously updated Customer totals, one row per user (see ``read_totals``)."""
    return start_totals(_topic_rows(feed), audit_plans.customer_totals, out, checkpoint,
                        snapshot_every=snapshot_every, trigger=trigger)


def start_delete_alerts(feed: DataFrame, out: str, checkpoint: str,
                        trigger: dict | None = None,
                        forget_after: str | None = None) -> StreamingQuery:
    """Alert job: a user's Delete less than 10 s after their previous Delete."""
    deletes = audit_plans.delete_rows(_file_rows(feed))
    return _write(stateful.repeat_alerts_stream(deletes, audit_plans.DELETE_REPEAT_MS, forget_after=forget_after), out, checkpoint,
                  trigger=trigger)


def start_browser_jobs(feed: DataFrame, out: str, checkpoint: str,
                       trigger: dict | None = None,
                       forget_after: str | None = None) -> dict[str, StreamingQuery]:
    """Clickstream job: action durations per event (``out/durations``) and per-user action counts
    in 10 s windows (``out/counts``)."""
    rows = feeds.decode_browser(feed)
    durations = stateful.action_durations_stream(
        rows.where(F.col("user_name").isNotNull() & F.col("action").isNotNull()), forget_after=forget_after)
    return {
        "durations": _write(durations, _out(out, "durations"), _ckpt(checkpoint, "durations"), trigger=trigger),
        "counts": start_table(rows, browser_plans.user_action_counts, _out(out, "counts"),
                              _ckpt(checkpoint, "counts"), trigger=trigger),
    }
