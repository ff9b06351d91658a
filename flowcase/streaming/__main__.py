"""Command line for the stream jobs: ``python -m flowcase.streaming <job> [options]``.

The job watches ``--landing`` for new files, either Parquet files of a received
feed (``audit_feed`` or ``browser_feed`` rows) or, with ``--text``, text files of
record lines; with ``--from-topic`` it reads record lines from a topic instead.
The window join takes both: files on one side, the topic on the other.  It writes
below ``--out`` and keeps its progress below ``--checkpoint``; rerunning with the
same checkpoint resumes.
``--once`` processes what has landed and stops; otherwise the job runs until
stopped.

Jobs: decode-audit, decode-browser, window-counts-to-files, user-window-counts,
sliding-summary, window-sums, event-time-counts, event-time-user-counts,
window-revisions,
split-merge, window-join, running-duration, customer-changelog,
customer-totals, delete-alerts, browser.
"""

from __future__ import annotations

import argparse

from pyspark.sql import functions as F

from flowcase.session import build_session
from flowcase.sources import read_table_stream
from flowcase.sources.streams import read_text_directory_stream, read_topic_stream
from flowcase.streaming import jobs

AUDIT_JOBS = {
    "decode-audit": jobs.start_decode_audit,
    "window-counts-to-files": jobs.start_window_counts_to_files,
    "user-window-counts": jobs.start_user_window_counts,
    "sliding-summary": jobs.start_sliding_summary,
    "event-time-user-counts": jobs.start_event_time_user_counts,
    "split-merge": jobs.start_split_merge,
    "running-duration": jobs.start_running_duration,
    "customer-changelog": jobs.start_customer_changelog,
    "customer-totals": jobs.start_customer_totals,
    "delete-alerts": jobs.start_delete_alerts,
}
MESSAGE_JOBS = {
    "window-sums": jobs.start_window_sums_to_topic,
    "event-time-counts": jobs.start_event_time_counts,
    "window-revisions": jobs.start_window_revisions,
}
BROWSER_JOBS = {
    "decode-browser": jobs.start_decode_browser,
    "browser": jobs.start_browser_jobs,
}
# Jobs over the records received on the topic channel; the other audit jobs take the file channel.
TOPIC_JOBS = {"user-window-counts", "sliding-summary", "event-time-user-counts", "customer-changelog",
              "customer-totals", "window-sums", "window-revisions"}


def start(spark, args) -> list:
    trigger = {"availableNow": True} if args.once else (
        {"processingTime": args.interval} if args.interval else None)
    table = "browser_feed" if args.job in BROWSER_JOBS else "audit_feed"

    channel = "topic" if args.job in TOPIC_JOBS else "file"

    def landed():
        if args.text:
            return read_text_directory_stream(spark, args.landing, channel=channel, max_files_per_trigger=args.max_files)
        return read_table_stream(spark, args.landing, table, max_files_per_trigger=args.max_files)

    def received(as_channel: str):
        messages = read_topic_stream(spark, args.bootstrap_servers, args.from_topic, starting_offsets=args.from_offset)
        return messages.withColumn("channel", F.lit(as_channel))

    def feed():
        return received(channel) if args.from_topic else landed()

    if args.job in AUDIT_JOBS:
        started = AUDIT_JOBS[args.job](feed(), args.out, args.checkpoint, trigger=trigger)
    elif args.job in BROWSER_JOBS:
        started = BROWSER_JOBS[args.job](feed(), args.out, args.checkpoint, trigger=trigger)
    elif args.job in MESSAGE_JOBS:
        fmt = "kafka" if args.topic else "parquet"
        started = MESSAGE_JOBS[args.job](feed(), args.out, args.checkpoint, topic=args.topic,
                                         bootstrap_servers=args.bootstrap_servers, message_format=fmt,
                                         trigger=trigger)
    else:
        started = jobs.start_window_join(landed(), received("topic") if args.from_topic else landed(), args.out, args.checkpoint, trigger=trigger)
    return list(started.values()) if isinstance(started, dict) else [started]


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m flowcase.streaming")
    parser.add_argument("job", choices=sorted([*AUDIT_JOBS, *MESSAGE_JOBS, *BROWSER_JOBS, "window-join"]))
    parser.add_argument("--landing", help="folder the feed's files land in")
    parser.add_argument("--text", action="store_true", help="the landing folder holds text files of record lines")
    parser.add_argument("--from-topic", help="read record lines from this topic")
    parser.add_argument("--from-offset", default="latest",
                        help="where a new job starts in the topic: latest, earliest or JSON offsets by partition")
    parser.add_argument("--out", required=True)
    parser.add_argument("--checkpoint", required=True)
    parser.add_argument("--max-files", type=int, default=100, help="files per micro-batch")
    parser.add_argument("--interval", help="trigger interval, for example '1 second'")
    parser.add_argument("--once", action="store_true", help="process what has landed, then stop")
    parser.add_argument("--topic", help="publish messages to this topic instead of out/messages")
    parser.add_argument("--bootstrap-servers")
    parser.add_argument("--master")
    args = parser.parse_args(argv)
    if not args.landing and (args.job == "window-join" or not args.from_topic):
        parser.error("--landing is required")
    if (args.topic or args.from_topic) and not args.bootstrap_servers:
        parser.error("--bootstrap-servers is required with a topic")
    if args.job == "window-join" and args.text and not args.from_topic:
        parser.error("the window join of text files needs --from-topic for its other side")
    spark = build_session(f"flowcase-stream-{args.job}", master=args.master)
    for query in start(spark, args):
        query.awaitTermination()


if __name__ == "__main__":
    main()
