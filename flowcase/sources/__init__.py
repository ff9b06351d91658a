"""Readers: typed Parquet tables, CSV files, JDBC queries, directory and topic streams."""

from flowcase.sources.tables import read_table, read_table_stream, register_tables, table_path
from flowcase.sources.csv import read_csv_typed, register_csv_table
from flowcase.sources.literal import from_rows
from flowcase.sources.jdbc import read_jdbc_query, read_jdbc_ranges
from flowcase.sources.streams import read_text_directory_stream, read_topic_stream, topic_frame_to_feed

__all__ = [
    "read_table", "read_table_stream", "register_tables", "table_path", "read_csv_typed", "register_csv_table",
    "from_rows", "read_jdbc_query", "read_jdbc_ranges", "read_text_directory_stream", "read_topic_stream",
    "topic_frame_to_feed",
]
