"""Sources, sinks and the standalone jobs: round trips through files and frames."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from flowcase.jobs import batch
from flowcase.jobs.__main__ import main as cli
from flowcase.operators import feeds
from flowcase.operators.relational import run_sql_over_views
from flowcase.plans import audit, orders
from flowcase.schemas import PRODUCT_VENDOR, SALES_ORDERS, STUDENT_SCORES
from flowcase.sinks import to_messages, write_csv
from flowcase.sources import from_rows, read_csv_typed, register_csv_table, topic_frame_to_feed


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "sf0.001")


def test_csv_source_binds_by_position_and_strips_quotes(spark, scratch):
    path = os.path.join(scratch, "orders.csv")
    # An order export made up for the test: CRLF line ends, a quoted header, quoted fields.
    text = ('"Order ID",Customer,Product,Date,Quantity,Rate,Tags\r\n'
            '1,Apple,Mouse,2019/11/01,3,25.5,"Discount:Urgent"\r\n'
            '2,"Google, Inc",Keyboard,2019/11/5,1,10.0,""\r\n'
            '3,Apple,Mouse,2019/11/9,5,30.0,Pickup')
    with open(path, "w", newline="") as fh:
        fh.write(text)
    rows = read_csv_typed(spark, path, SALES_ORDERS).orderBy("id").collect()
    assert [tuple(r) for r in rows][0] == (1, "Apple", "Mouse", "2019/11/01", 3, 25.5, "Discount:Urgent")
    assert rows[1]["customer"] == "Google, Inc" and rows[1]["tags"] in ("", None)
    assert rows[2]["tags"] == "Pickup"
    table = register_csv_table(spark, "orders_csv", path, SALES_ORDERS)
    assert spark.table("orders_csv").count() == table.count() == 3


def test_scores_csv_with_quoted_header(spark, scratch):
    # A grade book made up for the test.
    path = os.path.join(scratch, "scores.csv")
    with open(path, "w", newline="") as fh:
        fh.write('Student,Subject,"Class Score","Test Score"\r\nBob,Physics,1.5,2.32\r\nLisa,Math,2,3\r\n')
    rows = read_csv_typed(spark, path, STUDENT_SCORES).orderBy("student").collect()
    assert [tuple(r) for r in rows] == [("Bob", "Physics", 1.5, 2.32), ("Lisa", "Math", 2.0, 3.0)]


def test_literal_lookup(spark):
    df = from_rows(spark, {"Mouse": "Logitech", "Webcam": "Microsoft"}, PRODUCT_VENDOR)
    assert sorted(tuple(r) for r in df.collect()) == [("Mouse", "Logitech"), ("Webcam", "Microsoft")]


def test_load_orders_job_writes_typed_table_and_quarantine(spark, base, scratch):
    out, quarantine = os.path.join(scratch, "typed"), os.path.join(scratch, "quarantine")
    counts = batch.load_sales_orders(spark, os.path.join(base, "sales_orders.parquet"), out, quarantine)
    typed = spark.read.parquet(out)
    source = orders.load_sales_orders(spark, base)
    assert typed.count() == source.count() == counts["rows"]
    bad = spark.read.parquet(quarantine)
    assert bad.count() == counts["quarantined"] == source.where(~F.col("valid")).count()
    assert bad.columns == ["id", "customer", "product", "order_date", "quantity", "rate", "tags"]
    assert bad.exceptAll(source.where(~F.col("valid")).select(*bad.columns)).count() == 0


def test_mouse_export_csv_matches_query_and_keeps_decimal_points(spark, base, scratch):
    out = os.path.join(scratch, "mouse")
    n = batch.export_mouse_orders(spark, os.path.join(base, "sales_orders.parquet"), out, n_files=1)
    lines = [r.value for r in spark.read.text(out).collect()]
    rows = orders.mouse_orders_export(spark, base).collect()
    assert n == len(lines) == len(rows)
    assert all(len(line.rsplit(",", 2)) == 3 and "." in line.rsplit(",", 1)[1] for line in lines)
    column_form = orders.mouse_orders(spark, orders._orders(spark, base), use_sql=False)
    assert column_form.exceptAll(orders.mouse_orders_export(spark, base)).count() == 0
    # Running again replaces the output instead of adding to it.
    batch.export_mouse_orders(spark, os.path.join(base, "sales_orders.parquet"), out, n_files=1)
    assert spark.read.text(out).count() == n


def test_product_names_export_reports_lines(spark, base, scratch):
    out = os.path.join(scratch, "names")
    n = batch.export_product_names(spark, os.path.join(base, "product_discounts.parquet"), out)
    assert n == orders.product_names_text_export(spark, base).count()
    assert sorted(r.value for r in spark.read.text(out).collect()) == sorted(
        r.value for r in orders.product_names_text_export(spark, base).collect())


def test_cli_runs_a_job(spark, base, scratch, capsys):
    cli(["decode-audit", "--input", os.path.join(base, "audit_feed.parquet"),
         "--output", os.path.join(scratch, "rows"), "--quarantine", os.path.join(scratch, "bad")])
    out = capsys.readouterr().out
    assert '"rows":' in out
    assert spark.read.parquet(os.path.join(scratch, "rows")).count() == audit.decode_audit(spark, base).count()


def test_csv_sink_round_trip(spark, scratch):
    df = spark.createDataFrame([("a", 1, 30.0), ("b, c", 2, 2.5)], "x string, y int, z double")
    out = os.path.join(scratch, "csv")
    write_csv(df, out)
    back = spark.read.schema("x string, y int, z double").csv(out)
    assert sorted(tuple(r) for r in back.collect()) == [("a", 1, 30.0), ("b, c", 2, 2.5)]


def test_topic_frames_decode_like_files(spark):
    # Message frames shaped like a topic source's rows; the records are made up for the test.
    t = dt.datetime(2026, 3, 2)
    frame = spark.createDataFrame(
        [(b"1772409711081", b"66,svc,Customer,Create,1772409711081,6,1", 5, t)],
        "key binary, value binary, offset long, timestamp timestamp")
    rows = feeds.decode_audit(topic_frame_to_feed(frame)).collect()
    assert [(r["msg_no"], r["channel"], r["user_name"], r["ts_ms"]) for r in rows] == [(5, "topic", "svc", 1772409711081)]
    msgs = to_messages(audit.event_count_messages(
        spark.createDataFrame([(1772409711081, 3)], "first_ts_ms long, event_count long"))).collect()
    assert bytes(msgs[0].value).decode() == "1772409711081 = 3"


def test_window_sum_message_format(spark):
    t = dt.datetime(2026, 3, 2, 0, 0, 5)
    df = spark.createDataFrame([(t, t + dt.timedelta(seconds=10), "ann", 7)],
                               "window_start timestamp, window_end timestamp, user_name string, change_sum long")
    assert audit.window_sum_messages(df).first().value == "2026-03-02 00:00:05.0,2026-03-02 00:00:15.0,ann,7"
    # The message times stay in UTC whatever the session's time zone.
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        shifted = spark.createDataFrame([(1772409605000, 1772409615000, "ann", 7)],
                                        "s long, e long, user_name string, change_sum long").select(
            F.timestamp_millis("s").alias("window_start"), F.timestamp_millis("e").alias("window_end"),
            "user_name", "change_sum")
        assert audit.window_sum_messages(shifted).first().value == "2026-03-02 00:00:05.0,2026-03-02 00:00:15.0,ann,7"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_sql_over_views_registers_result(spark, base):
    result = orders.sql_over_view(spark, base)
    assert spark.table("vendor_activity").count() == result.count() > 0
    again = run_sql_over_views(spark, {}, "SELECT SUM(order_count) AS n FROM vendor_activity")
    assert again.first()["n"] == orders.order_vendor_pairs(spark, base).count()


def test_customer_report_sql_and_column_forms_agree(spark, base):
    from flowcase.operators import orders as ops
    sql_form = orders.customer_product_report(spark, base)
    col_form = ops.customer_product_report(orders._orders(spark, base))
    assert sql_form.exceptAll(col_form).count() == 0 and col_form.exceptAll(sql_form).count() == 0
    assert spark.table("sales_orders_valued").columns[-1] == "order_value"
    from flowcase.plans import scores
    assert scores.subject_score_report(spark, base, True).exceptAll(
        scores.subject_score_report(spark, base, False)).count() == 0
    assert orders.product_vendor_totals_sql(spark, base).exceptAll(
        orders.product_vendor_totals(spark, base)).count() == 0


def test_score_jobs_read_csv_with_header(spark, scratch):
    path = os.path.join(scratch, "scores.csv")
    with open(path, "w", newline="") as fh:
        fh.write('Student,Subject,"Class Score","Test Score"\r\n'
                 'Bob,Physics,1.5,2.3\r\nLisa,Physics,2,3\r\nBob,Math,1,1\r\nLisa,math,4,1')
    counts = batch.student_score_report(spark, path, os.path.join(scratch, "out"), input_format="csv")
    assert counts == {"totals": 4, "subject_totals": 2, "student_means": 2, "top_students": 3}
    top = {r["subject"]: r["student"] for r in spark.read.parquet(os.path.join(scratch, "out", "top_students")).collect()}
    assert top == {"Physics": "Lisa", "Math": "Bob", "math": "Lisa"}
    counts = batch.subject_score_report(spark, path, os.path.join(scratch, "course"), input_format="csv",
                                        student="Bob")
    assert counts == {"subject_stats": 3, "student_subjects": 2}


def test_text_directory_stream_decodes_dropped_files(spark, scratch):
    from flowcase.sources import read_text_directory_stream
    folder = os.path.join(scratch, "drop")
    os.makedirs(folder)
    # Audit lines made up for the test, one file per record as a directory feed receives them.
    lines = ['"1","ann","Customer","Query","1772409707969","3","1"', '"2","bob","SalesRep","Delete","1772409708969","2","4"',
             'junk']
    for i, line in enumerate(lines):
        with open(os.path.join(folder, f"audit_{i}.csv"), "w") as fh:
            fh.write(line + "\n")
    feed = read_text_directory_stream(spark, folder)
    rows = feeds.decode_audit(feed)
    q = (rows.writeStream.format("memory").queryName("dropped_audit")
         .option("checkpointLocation", os.path.join(scratch, "ck")).trigger(availableNow=True).start())
    q.awaitTermination()
    got = sorted((r["id"], r["user_name"], r["channel"]) for r in spark.table("dropped_audit").collect())
    assert got == [(1, "ann", "file"), (2, "bob", "file")]


def test_order_report_job_totals_match_the_queries(spark, base, scratch):
    result = batch.order_transform_report(spark, os.path.join(base, "sales_orders.parquet"),
                                          os.path.join(scratch, "report"))
    totals = orders.order_totals(spark, base).first().asDict()
    in_range = orders.order_count_in_range(spark, base).first().asDict()
    assert result == {**totals, **in_range}
    per_product = spark.read.parquet(os.path.join(scratch, "report", "per_product"))
    assert per_product.exceptAll(orders.order_transform_report(spark, base)).count() == 0


@pytest.mark.parametrize("job,table,extra", [
    ("load-orders", "sales_orders", ["--quarantine", "Q"]),
    ("mouse-export", "sales_orders", ["--files", "1"]),
    ("product-names", "product_discounts", []),
    ("decode-audit", "audit_feed", ["--quarantine", "Q"]),
    ("order-report", "sales_orders", []),
    ("score-report", "student_scores", []),
    ("course-report", "student_scores", []),
])
def test_every_batch_job_runs_from_the_command_line(spark, base, scratch, capsys, job, table, extra):
    import json
    args = [job, "--input", os.path.join(base, f"{table}.parquet"), "--output", os.path.join(scratch, "out")]
    args += [os.path.join(scratch, "quarantine") if a == "Q" else a for a in extra]
    cli(args)
    result = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert result and all(v is not None for v in result.values())


def test_decoding_a_feed_moves_no_rows(spark, tmp_path):
    from flowcase.plans.audit import decode_audit
    from flowcase.schemas import TABLE_SCHEMAS
    spark.createDataFrame([], TABLE_SCHEMAS["audit_feed"]).write.parquet(f"{tmp_path}/audit_feed.parquet")
    assert "Exchange" not in decode_audit(spark, str(tmp_path))._jdf.queryExecution().toString()
