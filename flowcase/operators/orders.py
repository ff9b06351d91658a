"""Order analytics: typing, values, tags, date ranges, summaries and the vendor and discount lookups."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowcase.functions import double_mean, double_sum, order_value, parse_order_day, tag_list
from flowcase.operators.relational import top_k

ORDER_COLUMNS = ["id", "customer", "product", "order_date", "quantity", "rate", "tags"]


def typed_orders(orders: DataFrame) -> DataFrame:
    """Orders with the parsed order day, the tag list and a validity flag.

    A row is valid when customer, product, order day, quantity and rate are all
    present and quantity is not negative.
    """
    day = parse_order_day("order_date")
    return orders.select(
        *ORDER_COLUMNS,
        day.alias("order_day"),
        tag_list("tags").alias("tag_list"),
    ).withColumn("valid", F.coalesce(
        F.col("customer").isNotNull() & F.col("product").isNotNull() & F.col("order_day").isNotNull()
        & F.col("quantity").isNotNull() & F.col("rate").isNotNull() & (F.col("quantity") >= 0),
        F.lit(False)))


def with_order_value(orders: DataFrame) -> DataFrame:
    """id, customer, product, quantity, rate and order_value = quantity × rate."""
    return orders.select("id", "customer", "product", "quantity", "rate",
                         order_value().alias("order_value"))


def explode_tags(orders: DataFrame) -> DataFrame:
    """One (customer, tag) row per tag piece of each order."""
    return orders.select("customer", F.explode(tag_list("tags")).alias("tag"))


def _month_prefixes(lo: dt.date, last: dt.date, limit: int = 24) -> list[str] | None:
    """Text prefixes that every order date of a day in [lo, last] starts with: per month
    both the unpadded and the zero-padded form ('2025/1/', '2025/01/').  None past
    ``limit`` months, where a prefix test would no longer be cheap."""
    prefixes, y, m = [], lo.year, lo.month
    while (y, m) <= (last.year, last.month):
        prefixes += sorted({f"{y:04d}/{m}/", f"{y:04d}/{m:02d}/"})
        if len(prefixes) > 2 * limit:
            return None
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return prefixes


def _prefix_match(lo: dt.date, hi: dt.date):
    """A cheap text condition every date in [lo, hi) meets, or None.

    It is a plain disjunction of prefix tests on the stored column, so the
    Parquet scan can use it to skip row groups, and the date parse then runs
    only on rows that pass it.
    """
    prefixes = _month_prefixes(lo, hi - dt.timedelta(days=1))
    if not prefixes:
        return None
    cond = F.col("order_date").startswith(prefixes[0])
    for p in prefixes[1:]:
        cond = cond | F.col("order_date").startswith(p)
    return cond


def _day_in_range(lo: dt.date, hi: dt.date):
    # Days are whole, so [lo, hi) is lo ≤ d ≤ hi − 1 day.
    in_range = F.coalesce(parse_order_day("order_date").between(F.lit(lo), F.lit(hi - dt.timedelta(days=1))),
                          F.lit(False))
    prefix = _prefix_match(lo, hi)
    return in_range if prefix is None else (F.coalesce(prefix, F.lit(False)) & in_range)


def in_date_range(orders: DataFrame, lo: dt.date, hi: dt.date) -> DataFrame:
    """Orders whose parsed order day d satisfies lo ≤ d < hi; bad dates drop."""
    prefix = _prefix_match(lo, hi)
    kept = orders.where(prefix) if prefix is not None else orders
    return kept.where(_day_in_range(lo, hi))


def count_in_range(orders: DataFrame, lo: dt.date, hi: dt.date) -> DataFrame:
    """One row: all orders and the orders inside [lo, hi), in one pass."""
    return orders.agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.count_if(_day_in_range(lo, hi)).cast("bigint").alias("n_in_range"))


def order_totals(orders: DataFrame) -> DataFrame:
    """One row: total quantity, total value and mean items per order."""
    return orders.agg(
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        double_sum(order_value()).alias("total_value"),
        F.avg("quantity").cast("double").alias("mean_items"))


def order_totals_with_range(orders: DataFrame, lo: dt.date, hi: dt.date) -> DataFrame:
    """One row with the columns of ``order_totals`` and ``count_in_range``, in one pass."""
    return orders.agg(
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        double_sum(order_value()).alias("total_value"),
        F.avg("quantity").cast("double").alias("mean_items"),
        F.count(F.lit(1)).alias("n_orders"),
        F.count_if(_day_in_range(lo, hi)).cast("bigint").alias("n_in_range"))


def product_summary(orders: DataFrame) -> DataFrame:
    """Per product: order rows, total value and mean value per valued order."""
    v = order_value()
    return orders.groupBy("product").agg(
        F.count(F.lit(1)).alias("order_count"),
        double_sum(v).alias("total_value"),
        double_mean(v).alias("avg_value"))


def customer_value(orders: DataFrame) -> DataFrame:
    """Per customer: total order value."""
    return orders.groupBy("customer").agg(double_sum(order_value()).alias("total_value"))


def customer_product_report(orders: DataFrame) -> DataFrame:
    """Per (customer, product): total quantity and mean, least and greatest rate."""
    return orders.groupBy("customer", "product").agg(
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        double_mean("rate").alias("avg_rate"),
        F.min("rate").alias("min_rate"),
        F.max("rate").alias("max_rate"))


def quantity_rate_summary(orders: DataFrame, key: str = "customer") -> DataFrame:
    """Per ``key``: total quantity and mean rate."""
    return orders.groupBy(key).agg(
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        double_mean("rate").alias("avg_rate"))


def tag_order_value(orders: DataFrame) -> DataFrame:
    """Per tag: (order, tag) pieces and their total order value."""
    pieces = orders.select(F.explode(tag_list("tags")).alias("tag"), order_value().alias("v"))
    return pieces.groupBy("tag").agg(F.count(F.lit(1)).alias("order_count"),
                                     double_sum("v").alias("total_value"))


def customer_tag_counts(orders: DataFrame) -> DataFrame:
    """Per (customer, tag): how many tag pieces the customer's orders carry."""
    return explode_tags(orders).groupBy("customer", "tag").agg(F.count(F.lit(1)).alias("tag_count"))


def daily_order_value(orders: DataFrame) -> DataFrame:
    """Per parsed order day: orders, items and value; unparseable dates drop."""
    day = parse_order_day("order_date")
    return (orders.select(day.alias("order_day"), "quantity", order_value().alias("v"))
            .where(F.col("order_day").isNotNull())
            .groupBy("order_day").agg(
                F.count(F.lit(1)).alias("order_count"),
                F.sum("quantity").cast("bigint").alias("total_quantity"),
                double_sum("v").alias("total_value")))


def sort_fetch(orders: DataFrame, n: int = 5) -> DataFrame:
    """First ``n`` orders by customer, product ascending and quantity descending."""
    return top_k(orders.select("customer", "product", "quantity", "rate"), n,
                 [("customer", False), ("product", False), ("quantity", True)])


def aggregate_sort_limit(orders: DataFrame, n: int = 5) -> DataFrame:
    """Customer-product report ordered by customer, then total quantity descending, then product."""
    return top_k(customer_product_report(orders), n,
                 [("customer", False), ("total_quantity", True), ("product", False)])


def product_orders(orders: DataFrame, word: str, min_quantity_exclusive: int) -> DataFrame:
    """customer, product, quantity, rate of orders whose product contains ``word``
    (case-sensitive) with quantity above the bound."""
    return (orders.where(F.col("product").contains(word) & (F.col("quantity") > min_quantity_exclusive))
            .select("customer", "product", "quantity", "rate"))


# --- lookups --------------------------------------------------------------------------

def order_vendor_pairs(orders: DataFrame, vendors: DataFrame) -> DataFrame:
    """(id, vendor, quantity) for each order and each vendor of its product."""
    v = vendors.select("product", "vendor")
    return orders.select("id", "product", "quantity").join(v, "product", "inner").select(
        "id", "vendor", "quantity")


def _quantity_per_product(orders: DataFrame) -> DataFrame:
    # Orders are summed per product before meeting the vendor table: the join
    # then sees one row per product instead of one per order.
    return (orders.where(F.col("product").isNotNull())
            .groupBy("product").agg(F.sum("quantity").alias("q")))


def vendor_item_total(orders: DataFrame, vendors: DataFrame) -> DataFrame:
    """Per vendor: total quantity over the order-vendor pairs."""
    v = vendors.select("product", "vendor")
    return (_quantity_per_product(orders).join(v, "product", "inner")
            .groupBy("vendor").agg(F.sum("q").cast("bigint").alias("total_quantity")))


def product_vendor_totals(orders: DataFrame, vendors: DataFrame) -> DataFrame:
    """Per (product, vendor) with matching orders: total ordered quantity."""
    v = vendors.select("product", "vendor")
    return (_quantity_per_product(orders).join(v, "product", "inner")
            .groupBy("product", "vendor").agg(F.sum("q").cast("bigint").alias("total_quantity")))


def vendor_product_count(vendors: DataFrame) -> DataFrame:
    """Per vendor: number of its rows in the vendor table."""
    return vendors.groupBy("vendor").agg(F.count(F.lit(1)).alias("product_count"))


def _require_discount(discount):
    return F.when(discount.isNull(), F.raise_error(F.lit(
        "order product without a discount row; refusing to drop it")))


def order_discount_net(orders: DataFrame, discounts: DataFrame) -> DataFrame:
    """(id, net_value) with net_value = quantity × rate × (1 − discount).

    The discount table is shipped whole to every task.  An order whose product
    has no discount row fails the job instead of being dropped.
    """
    d = F.broadcast(discounts.select("product", "discount"))
    joined = orders.select("id", "product", "quantity", "rate").join(d, "product", "left")
    disc = F.col("discount")
    net = F.coalesce(_require_discount(disc), order_value() * (F.lit(1.0) - disc))
    return joined.select("id", net.alias("net_value"))


def vendor_net_value(orders: DataFrame, vendors: DataFrame, discounts: DataFrame) -> DataFrame:
    """Per vendor: order-vendor pairs and the sum of the orders' net values."""
    d = F.broadcast(discounts.select("product", "discount"))
    disc = F.col("discount")
    per_order = (orders.select("product", "quantity", "rate").join(d, "product", "left")
                 .select("product", F.coalesce(_require_discount(disc),
                                               order_value() * (F.lit(1.0) - disc)).alias("net")))
    # Net values are first summed per product, so the vendor join
    # sees one row per product.
    per_product = per_order.groupBy("product").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("net").alias("net_sum"))
    # A null-safe join keeps the optimizer from inferring "product is not null"
    # and pruning null-product orders before their missing discount fails the job.
    vv = vendors.where(F.col("product").isNotNull()).select(F.col("product").alias("v_product"), "vendor")
    joined = per_product.join(vv, per_product["product"].eqNullSafe(vv["v_product"]), "inner")
    return (joined.groupBy("vendor").agg(
        F.sum("n").cast("bigint").alias("order_count"),
        F.sum("net_sum").cast("double").alias("net_value")))
