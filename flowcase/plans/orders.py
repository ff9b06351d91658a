"""Order jobs over ``sales_orders``, ``product_vendor`` and ``product_discounts``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowcase.operators import baskets
from flowcase.operators import orders as ops
from flowcase.operators.relational import first_n, rename_columns, run_sql_over_views
from flowcase.sources import read_table

# Default order-day range of the date filter: [2025/11/01, 2025/11/11).
DATE_RANGE = (dt.date(2025, 11, 1), dt.date(2025, 11, 11))
# Product word and exclusive quantity bound of the mouse-order export.
MOUSE_WORD, MOUSE_MIN_QUANTITY = "Mouse", 3


def _orders(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "sales_orders")


def _vendors(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "product_vendor")


def _discounts(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "product_discounts")


def load_sales_orders(spark: SparkSession, base: str) -> DataFrame:
    """Typed orders: the export's columns plus order_day, tag_list and valid."""
    return ops.typed_orders(_orders(spark, base))


def order_value(spark: SparkSession, base: str) -> DataFrame:
    """Each order with its value, quantity × rate."""
    return ops.with_order_value(_orders(spark, base))


def explode_tags(spark: SparkSession, base: str) -> DataFrame:
    """One (customer, tag) row per tag of each order."""
    return ops.explode_tags(_orders(spark, base))


def filter_date_range(spark: SparkSession, base: str) -> DataFrame:
    """Orders with an order day in the default range; bad dates drop."""
    return ops.in_date_range(_orders(spark, base), *DATE_RANGE)


def order_count_in_range(spark: SparkSession, base: str) -> DataFrame:
    """All orders and the orders in the default range."""
    return ops.count_in_range(_orders(spark, base), *DATE_RANGE)


def order_totals(spark: SparkSession, base: str) -> DataFrame:
    """Total quantity, total value and mean items per order."""
    return ops.order_totals(_orders(spark, base))


def order_transform_report(spark: SparkSession, base: str) -> DataFrame:
    """Order count, total and mean value per product."""
    return ops.product_summary(_orders(spark, base))


def first_n_orders(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    """A preview of ``n`` order rows, in no defined order."""
    return first_n(_orders(spark, base), n)


def sort_fetch(spark: SparkSession, base: str) -> DataFrame:
    """Top five orders by customer, product and quantity descending."""
    return ops.sort_fetch(_orders(spark, base), 5)


def customer_product_report(spark: SparkSession, base: str) -> DataFrame:
    """Per customer and product: total quantity and mean, least and greatest rate (SQL form)."""
    return customer_product_report_sql(spark, _orders(spark, base))


# The customer-product report as Spark SQL over the registered order table.
CUSTOMER_PRODUCT_REPORT_SPARK_SQL = """
SELECT customer, product,
       CAST(SUM(quantity) AS BIGINT) AS total_quantity,
       AVG(rate) AS avg_rate,
       MIN(rate) AS min_rate,
       MAX(rate) AS max_rate
FROM sales_orders
GROUP BY customer, product
"""


def customer_product_report_sql(spark: SparkSession, orders: DataFrame) -> DataFrame:
    """Register the orders and their values as named tables and report in SQL."""
    ops.with_order_value(orders).createOrReplaceTempView("sales_orders_valued")
    return run_sql_over_views(spark, {"sales_orders": orders}, CUSTOMER_PRODUCT_REPORT_SPARK_SQL)


def aggregate_sort_limit(spark: SparkSession, base: str) -> DataFrame:
    """Top five rows of the customer-product report by customer, then total quantity."""
    return ops.aggregate_sort_limit(_orders(spark, base), 5)


def quantity_rate_summary(spark: SparkSession, base: str) -> DataFrame:
    """Total quantity and mean rate per customer, from positionally named columns."""
    named = rename_columns(_orders(spark, base).select("customer", "quantity", "rate"),
                           ["customer", "quantity", "rate"])
    return ops.quantity_rate_summary(named, "customer")


def tag_order_value(spark: SparkSession, base: str) -> DataFrame:
    """Order pieces and total value per tag."""
    return ops.tag_order_value(_orders(spark, base))


def customer_tag_counts(spark: SparkSession, base: str) -> DataFrame:
    """How often each customer's orders carry each tag."""
    return ops.customer_tag_counts(_orders(spark, base))


def daily_order_value(spark: SparkSession, base: str) -> DataFrame:
    """Orders, items and value per order day."""
    return ops.daily_order_value(_orders(spark, base))


# Mouse orders as Spark SQL over the registered order table.
MOUSE_ORDERS_SPARK_SQL = """
SELECT customer, product, quantity, rate
FROM sales_orders
WHERE instr(product, :word) > 0 AND quantity > :bound
"""


def mouse_orders(spark: SparkSession, orders: DataFrame, use_sql: bool = True) -> DataFrame:
    """Mouse orders with quantity above three, through the named table (SQL) or columns."""
    if use_sql:
        return run_sql_over_views(spark, {"sales_orders": orders},
                                  MOUSE_ORDERS_SPARK_SQL, args={"word": MOUSE_WORD, "bound": MOUSE_MIN_QUANTITY})
    return ops.product_orders(orders, MOUSE_WORD, MOUSE_MIN_QUANTITY)


def mouse_orders_export(spark: SparkSession, base: str) -> DataFrame:
    """Rows the mouse-order export writes (see ``flowcase.sinks.write_csv`` for the file)."""
    return mouse_orders(spark, _orders(spark, base))


def product_names(spark: SparkSession, base: str) -> DataFrame:
    """Catalog product names as a single ``value`` column, one row per catalog row."""
    return _discounts(spark, base).select(F.col("product").alias("value"))


def product_names_text_export(spark: SparkSession, base: str) -> DataFrame:
    """Rows the product-name text export writes."""
    return product_names(spark, base)


def order_vendor_pairs(spark: SparkSession, base: str) -> DataFrame:
    """(id, vendor, quantity) per order and vendor of its product."""
    return ops.order_vendor_pairs(_orders(spark, base), _vendors(spark, base))


def vendor_item_total(spark: SparkSession, base: str) -> DataFrame:
    """Total quantity per vendor over the order-vendor join."""
    return ops.vendor_item_total(_orders(spark, base), _vendors(spark, base))


def vendor_product_count(spark: SparkSession, base: str) -> DataFrame:
    """Rows per vendor in the vendor table."""
    return ops.vendor_product_count(_vendors(spark, base))


# Product-vendor totals as Spark SQL: a comma join with the match in WHERE,
# which the optimizer plans as an equi-join.
PRODUCT_VENDOR_TOTALS_SPARK_SQL = """
SELECT o.product, v.vendor, CAST(SUM(o.quantity) AS BIGINT) AS total_quantity
FROM sales_orders o, product_vendor v
WHERE o.product = v.product
GROUP BY o.product, v.vendor
"""


def product_vendor_totals(spark: SparkSession, base: str) -> DataFrame:
    """Total quantity per product and vendor (column form; the SQL form gives the same rows)."""
    return ops.product_vendor_totals(_orders(spark, base), _vendors(spark, base))


def product_vendor_totals_sql(spark: SparkSession, base: str) -> DataFrame:
    """Total quantity per product and vendor, in SQL over the registered tables."""
    return run_sql_over_views(spark, {"sales_orders": _orders(spark, base),
                                      "product_vendor": _vendors(spark, base)},
                              PRODUCT_VENDOR_TOTALS_SPARK_SQL)


def order_discount_net(spark: SparkSession, base: str) -> DataFrame:
    """(id, net_value) after the product discount; a product without a discount fails the job."""
    return ops.order_discount_net(_orders(spark, base), _discounts(spark, base))


def vendor_net_value(spark: SparkSession, base: str) -> DataFrame:
    """Net order value per vendor."""
    return ops.vendor_net_value(_orders(spark, base), _vendors(spark, base), _discounts(spark, base))


def products_bought_together(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of products that the same customers bought, and how far that exceeds chance."""
    return baskets.products_bought_together(_orders(spark, base))


# A user's query over the registered tables: orders and quantity per vendor,
# with the number of distinct customers served.
VENDOR_ACTIVITY_SPARK_SQL = """
SELECT v.vendor,
       COUNT(*) AS order_count,
       CAST(SUM(o.quantity) AS BIGINT) AS total_quantity,
       COUNT(DISTINCT o.customer) AS customers
FROM sales_orders o JOIN product_vendor v ON o.product = v.product
GROUP BY v.vendor
"""


def sql_over_view(spark: SparkSession, base: str, sql: str = VENDOR_ACTIVITY_SPARK_SQL,
                  result_name: str = "vendor_activity") -> DataFrame:
    """Run SQL text over the registered order, vendor, score and audit tables and
    register the result under ``result_name``."""
    from flowcase.sources import register_tables
    tables = register_tables(spark, base, ["sales_orders", "product_vendor", "student_scores", "audit_feed"])
    return run_sql_over_views(spark, tables, sql, result_name)


def customer_value(spark: SparkSession, base: str) -> DataFrame:
    """Total order value per customer."""
    return ops.customer_value(_orders(spark, base))


def customer_value_to_db(spark: SparkSession, base: str) -> DataFrame:
    """Total order value per customer (the rows the database job appends).

    ``run_customer_value_to_db`` reads the orders from a database and appends
    these rows to a table; here the orders come from the table folder.
    """
    return customer_value(spark, base)


def run_customer_value_to_db(spark: SparkSession, url: str, source_table: str, target_table: str, run_id: str, *,
                             staging_table: str | None = None, parts: int = 8,
                             properties: dict[str, str] | None = None) -> None:
    """Read orders from a database in parallel, total the value per customer, and append the totals once per ``run_id``."""
    from flowcase.sinks import append_run
    from flowcase.sources import read_jdbc_ranges
    orders = read_jdbc_ranges(spark, url, source_table, "id", parts=parts, properties=properties)
    totals = ops.customer_value(orders.select("customer", "quantity", "rate")).select("customer", "total_value")
    append_run(totals, url, target_table, staging_table or f"{target_table}_staging", ["customer"], run_id, properties=properties)


def vendor_daily_value(spark: SparkSession, base: str) -> DataFrame:
    """Order value per vendor and parsed order day over the order-vendor join.

    Orders are first summed per (product, day), so the vendor join sees one
    row per product and day.
    """
    from flowcase.functions import double_sum, order_value as value_expr, parse_order_day
    per_day = (_orders(spark, base)
               .select("product", parse_order_day("order_date").alias("order_day"), value_expr().alias("v"))
               .where(F.col("order_day").isNotNull() & F.col("product").isNotNull())
               .groupBy("product", "order_day")
               .agg(F.count(F.lit(1)).alias("n"), F.sum("v").alias("s")))
    vendors = _vendors(spark, base).select("product", "vendor")
    return (per_day.join(vendors, "product", "inner").groupBy("vendor", "order_day")
            .agg(F.sum("n").cast("bigint").alias("order_count"),
                 F.sum("s").cast("double").alias("total_value")))


def customer_tag_value_by_month(spark: SparkSession, base: str) -> DataFrame:
    """Per customer, tag and order month: tag pieces and their order value (orders whose
    date does not parse are left out)."""
    from flowcase.functions import double_sum, order_value as value_expr, parse_order_day, tag_list
    pieces = (_orders(spark, base)
              .select("customer", F.trunc(parse_order_day("order_date"), "month").alias("order_month"),
                      value_expr().alias("v"), F.explode(tag_list("tags")).alias("tag"))
              .where(F.col("order_month").isNotNull()))
    return pieces.groupBy("customer", "tag", "order_month").agg(
        F.count(F.lit(1)).alias("order_count"), double_sum("v").alias("total_value"))
