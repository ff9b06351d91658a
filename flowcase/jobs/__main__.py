"""Command line: ``python -m flowcase.jobs <job> [options]``.

Jobs:
  load-orders       --input P --output P --quarantine P [--format parquet|csv]
  mouse-export      --input P --output P [--format parquet|csv] [--files N]
  product-names     --input P --output P
  decode-audit      --input P --output P --quarantine P
  order-report      --input P --output P [--format parquet|csv]
  score-report      --input P --output P [--format parquet|csv]
  course-report     --input P --output P [--format parquet|csv] [--student NAME]
  customer-value-to-db  --url U --input TABLE --output TABLE --run-id ID [--property NAME=VALUE ...]
                    (reads and appends database tables; the output table's staging table is <output>_staging)
"""

from __future__ import annotations

import argparse
import json

from flowcase.jobs import batch
from flowcase.plans.orders import run_customer_value_to_db
from flowcase.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m flowcase.jobs")
    parser.add_argument("job", choices=["load-orders", "mouse-export", "product-names", "decode-audit",
                                        "order-report", "score-report", "course-report", "customer-value-to-db"])
    parser.add_argument("--input", required=True)
    parser.add_argument("--output", required=True)
    parser.add_argument("--quarantine")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--files", type=int)
    parser.add_argument("--student")
    parser.add_argument("--url", help="database address, as jdbc:...")
    parser.add_argument("--run-id", help="a repeated run with the same id adds no rows")
    parser.add_argument("--property", action="append", default=[], help="connection setting, such as user=NAME or driver=CLASS")
    parser.add_argument("--master")
    args = parser.parse_args(argv)
    if args.job == "customer-value-to-db" and not (args.url and args.run_id):
        parser.error("--url and --run-id are required")
    spark = build_session(f"flowcase-{args.job}", master=args.master)
    if args.job == "load-orders":
        result = batch.load_sales_orders(spark, args.input, args.output, args.quarantine, args.format)
    elif args.job == "mouse-export":
        result = {"rows": batch.export_mouse_orders(spark, args.input, args.output, args.format, args.files)}
    elif args.job == "product-names":
        result = {"lines": batch.export_product_names(spark, args.input, args.output)}
    elif args.job == "decode-audit":
        result = batch.decode_audit_feed(spark, args.input, args.output, args.quarantine)
    elif args.job == "score-report":
        result = batch.student_score_report(spark, args.input, args.output, args.format)
    elif args.job == "course-report":
        result = batch.subject_score_report(spark, args.input, args.output, args.format, args.student)
    elif args.job == "customer-value-to-db":
        run_customer_value_to_db(spark, args.url, args.input, args.output, args.run_id,
                                 properties=dict(setting.split("=", 1) for setting in args.property))
        result = {"run_id": args.run_id}
    else:
        result = batch.order_transform_report(spark, args.input, args.output, args.format)
    print(json.dumps(result, default=str))


if __name__ == "__main__":
    main()
