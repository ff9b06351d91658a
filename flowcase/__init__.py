"""flowcase: order, score, audit-trail and clickstream analytics on Spark.

The library is a set of functions from DataFrame to DataFrame.  Sources read
typed tables and streams, operators compose Spark SQL expressions, plans wire
operators into the jobs a data team runs, and streaming runs the same plans on
Structured Streaming with checkpoints.
"""

__all__ = ["session", "schemas"]
