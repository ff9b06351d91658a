"""Writers: text and CSV folders, JDBC tables, and message-shaped stream outputs."""

from flowcase.sinks.files import write_csv, write_text
from flowcase.sinks.jdbc import append_run, write_jdbc
from flowcase.sinks.messages import to_messages

__all__ = ["write_csv", "write_text", "append_run", "write_jdbc", "to_messages"]
