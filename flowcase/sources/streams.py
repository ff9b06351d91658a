"""Live inputs: text files landing in a watched folder, and message topics.

Both are turned into the received-feed shape (``msg_no, arrival, channel,
msg_key, line``) that the audit and clickstream decoders take, so a job runs the
same on a live source and on a recorded feed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_text_directory_stream(spark: SparkSession, folder: str, *, channel: str = "file",
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the lines of new text files dropped into ``folder``.

    Each line becomes one feed row.  ``arrival`` is the time the file was last
    written, so files taken in one micro-batch keep their order; ``msg_no`` is
    null, since a raw file carries no receipt number (the records' own ids then
    order a file's lines).  How often the folder is polled is the trigger
    interval of the query that reads it.
    """
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    raw = reader.load(folder)
    return raw.select(
        F.lit(None).cast("bigint").alias("msg_no"),
        F.col("_metadata.file_modification_time").alias("arrival"),
        F.lit(channel).alias("channel"),
        F.lit(None).cast("string").alias("msg_key"),
        F.col("value").alias("line"),
    )


def topic_frame_to_feed(frame: DataFrame, channel: str = "topic",
                        arrival: Column | None = None) -> DataFrame:
    """Map a message frame (binary ``key``/``value``, ``offset``, ``timestamp``) to feed rows.

    The key and value are decoded as UTF-8 text; the message offset becomes the
    receipt number and the broker timestamp the arrival time, unless
    ``arrival`` gives another clock (such as ``F.current_timestamp()``).
    """
    return frame.select(
        F.col("offset").cast("bigint").alias("msg_no"),
        (arrival if arrival is not None else F.col("timestamp")).alias("arrival"),
        F.lit(channel).alias("channel"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("line"),
    )


def read_topic_stream(spark: SparkSession, bootstrap_servers: str, topic: str, *,
                      starting_offsets: str = "latest",
                      options: dict[str, str] | None = None) -> DataFrame:
    """Subscribe to ``topic`` from ``starting_offsets`` and return feed rows.

    Needs the Kafka connector on the classpath; connection settings are
    parameters.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return topic_frame_to_feed(reader.load())
