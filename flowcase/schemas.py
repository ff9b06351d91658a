"""Declared schemas of the order, score and feed tables and of decoded records.

Columns always bind by these schemas, never by sampling the data.
"""

from pyspark.sql import types as T

SALES_ORDERS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("customer", T.StringType()),
    T.StructField("product", T.StringType()),
    T.StructField("order_date", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("rate", T.DoubleType()),
    T.StructField("tags", T.StringType()),
])

PRODUCT_VENDOR = T.StructType([
    T.StructField("product", T.StringType()),
    T.StructField("vendor", T.StringType()),
])

PRODUCT_DISCOUNTS = T.StructType([
    T.StructField("product", T.StringType()),
    T.StructField("discount", T.DoubleType()),
])

STUDENT_SCORES = T.StructType([
    T.StructField("student", T.StringType()),
    T.StructField("subject", T.StringType()),
    T.StructField("class_score", T.DoubleType()),
    T.StructField("test_score", T.DoubleType()),
])

# Received audit records: one row per received CSV line, file or topic.
AUDIT_FEED = T.StructType([
    T.StructField("msg_no", T.LongType()),
    T.StructField("arrival", T.TimestampType()),
    T.StructField("channel", T.StringType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("line", T.StringType()),
])

# Received clickstream lines.
BROWSER_FEED = T.StructType([
    T.StructField("msg_no", T.LongType()),
    T.StructField("arrival", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

# Fields of one audit CSV record, in line order, and their types.
AUDIT_RECORD_FIELDS = [
    ("id", T.LongType()),
    ("user_name", T.StringType()),
    ("entity", T.StringType()),
    ("operation", T.StringType()),
    ("ts_ms", T.LongType()),
    ("duration", T.IntegerType()),
    ("change_count", T.IntegerType()),
]

# Fields of one clickstream CSV record, in line order, and their types.
BROWSER_RECORD_FIELDS = [
    ("id", T.LongType()),
    ("user_name", T.StringType()),
    ("action", T.StringType()),
    ("ts_ms", T.LongType()),
]

TABLE_SCHEMAS = {
    "sales_orders": SALES_ORDERS,
    "product_vendor": PRODUCT_VENDOR,
    "product_discounts": PRODUCT_DISCOUNTS,
    "student_scores": STUDENT_SCORES,
    "audit_feed": AUDIT_FEED,
    "browser_feed": BROWSER_FEED,
}
