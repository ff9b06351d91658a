"""Batch jobs that read from paths and write tables or files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowcase.operators import feeds
from flowcase.operators import orders as order_ops
from flowcase.plans import orders as order_plans
from flowcase.schemas import AUDIT_FEED, PRODUCT_DISCOUNTS, SALES_ORDERS, STUDENT_SCORES
from flowcase.sinks import write_csv, write_text
from flowcase.sources import read_csv_typed


def _read(spark: SparkSession, path: str, schema, fmt: str) -> DataFrame:
    if fmt == "csv":
        return read_csv_typed(spark, path, schema, header=True)
    return spark.read.schema(schema).parquet(path)


def load_sales_orders(spark: SparkSession, input_path: str, output_path: str, quarantine_path: str,
                      input_format: str = "parquet") -> dict[str, int]:
    """Type the order export and write it, then write the rows that fail validation to quarantine.

    The quarantine is read back from the written table (a filter on ``valid``
    that Parquet pushes down), so the export is parsed once.  Returns row counts.
    """
    typed = order_ops.typed_orders(_read(spark, input_path, SALES_ORDERS, input_format))
    typed.write.mode("overwrite").parquet(output_path)
    written = spark.read.parquet(output_path)
    written.where(~F.col("valid")).select(*order_ops.ORDER_COLUMNS).write.mode("overwrite").parquet(quarantine_path)
    counts = written.agg(F.count(F.lit(1)).alias("rows"), F.count_if(~F.col("valid")).alias("bad")).first()
    return {"rows": counts["rows"], "quarantined": counts["bad"]}


def export_mouse_orders(spark: SparkSession, input_path: str, output_path: str,
                        input_format: str = "parquet", n_files: int | None = None) -> int:
    """Select mouse orders through the named order table and overwrite a headerless CSV output."""
    orders = _read(spark, input_path, SALES_ORDERS, input_format)
    rows = order_plans.mouse_orders(spark, orders, use_sql=True)
    write_csv(rows, output_path, header=False, mode="overwrite", n_files=n_files)
    return spark.read.text(output_path).count()


def export_product_names(spark: SparkSession, input_path: str, output_path: str) -> int:
    """Write the catalog's product names, one per line; return the number of lines written."""
    names = spark.read.schema(PRODUCT_DISCOUNTS).parquet(input_path).select(F.col("product").alias("value"))
    return write_text(names, output_path)


def decode_audit_feed(spark: SparkSession, input_path: str, output_path: str, quarantine_path: str,
                      partition_by_day: bool = True) -> dict[str, int]:
    """Decode a recorded audit feed into typed rows, and quarantine lines that fail.

    The rows are written partitioned by arrival day, so later jobs that read a
    few days prune the rest.  A rebalance before the write lets adaptive
    execution split a busy day over several files and merge small ones,
    instead of one task per day.
    """
    feed = spark.read.schema(AUDIT_FEED).parquet(input_path)
    # Rows and quarantine are written by two passes over the feed; decoding
    # twice costs less than keeping the whole decoded feed between the writes.
    good, bad = feeds.split_audit_decode(feed)
    writer = good
    if partition_by_day:
        writer = good.withColumn("arrival_day", F.to_date("arrival")).hint("rebalance", "arrival_day")
        writer.write.mode("overwrite").partitionBy("arrival_day").parquet(output_path)
    else:
        writer.write.mode("overwrite").parquet(output_path)
    bad.write.mode("overwrite").parquet(quarantine_path)
    return {"rows": spark.read.parquet(output_path).count(), "quarantined": spark.read.parquet(quarantine_path).count()}


def order_transform_report(spark: SparkSession, input_path: str, output_path: str,
                           input_format: str = "parquet") -> dict:
    """The order transformation job: values, tags, the date-range count and global totals are
    computed from one typed read; the per-product report is written to ``output_path``."""
    orders = _read(spark, input_path, SALES_ORDERS, input_format)
    order_ops.product_summary(orders).write.mode("overwrite").parquet(os.path.join(output_path, "per_product"))
    order_ops.customer_tag_counts(orders).write.mode("overwrite").parquet(os.path.join(output_path, "customer_tags"))
    # Global totals and the date-range count come from one aggregation pass.
    totals = order_ops.order_totals(orders).columns
    in_range = order_ops.count_in_range(orders, *order_plans.DATE_RANGE).columns
    both = order_ops.order_totals_with_range(orders, *order_plans.DATE_RANGE).first().asDict()
    return {k: both[k] for k in [*totals, *in_range]}


def student_score_report(spark: SparkSession, input_path: str, output_path: str,
                         input_format: str = "parquet", subject: str = "Physics") -> dict[str, int]:
    """The score analysis job: per-row totals, one subject's totals, mean per student and the
    top student of every subject, each written below ``output_path``."""
    from flowcase.operators import scores as score_ops
    scores = _read(spark, input_path, STUDENT_SCORES, input_format)
    parts = {
        "totals": score_ops.with_total_score(scores),
        "subject_totals": score_ops.scores_for_subject(scores, subject),
        "student_means": score_ops.student_avg_score(scores),
        "top_students": score_ops.top_student_by_subject(scores),
    }
    for name, frame in parts.items():
        frame.write.mode("overwrite").parquet(os.path.join(output_path, name))
    return {name: spark.read.parquet(os.path.join(output_path, name)).count() for name in parts}


def subject_score_report(spark: SparkSession, input_path: str, output_path: str,
                         input_format: str = "parquet", student: str | None = None) -> dict[str, int]:
    """The course report job: the scores are registered as a named table; one student's
    subjects and the per-subject statistics are computed in SQL and written."""
    from flowcase.operators.relational import run_sql_over_views
    from flowcase.plans.scores import SUBJECT_STATS_SPARK_SQL, default_student
    scores = _read(spark, input_path, STUDENT_SCORES, input_format)
    name = student if student is not None else default_student(scores)
    run_sql_over_views(spark, {"student_scores": scores}, SUBJECT_STATS_SPARK_SQL, "subject_stats") \
        .write.mode("overwrite").parquet(os.path.join(output_path, "subject_stats"))
    spark.sql("SELECT subject, class_score + test_score AS total_score FROM student_scores "
              "WHERE student = :name", args={"name": name}) \
        .write.mode("overwrite").parquet(os.path.join(output_path, "student_subjects"))
    return {part: spark.read.parquet(os.path.join(output_path, part)).count()
            for part in ("subject_stats", "student_subjects")}
