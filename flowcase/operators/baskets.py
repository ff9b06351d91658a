"""Products that the same customers buy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def products_bought_together(orders: DataFrame) -> DataFrame:
    """Per pair of products that a customer bought both of: customers of each and of both, and the lift.

    The lift is how many times more customers bought both than if they chose each
    on its own.  Names equal but for outer blanks and case are one customer.
    Orders without a customer, a product or a quantity above 0 don't count.

    Only distinct (customer, product) rows are shuffled.  A customer's pairs are
    counted where they arise, so what moves on is at most one row per pair of
    products from each task, however many products a customer bought.
    """
    customer = F.lower(F.trim("customer"))
    bought = orders.where("customer is not null and product is not null and quantity > 0").select(
        customer.alias("customer"), "product").distinct()
    buyers = bought.groupBy("product").agg(F.count(F.lit(1)).alias("customers"))
    everyone = bought.agg(F.count_distinct("customer").alias("n"))
    a, b = bought.alias("a"), bought.alias("b")
    pairs = a.join(b, (F.col("a.customer") == F.col("b.customer")) & (F.col("a.product") < F.col("b.product"))).groupBy(
        F.col("a.product").alias("product_a"), F.col("b.product").alias("product_b")).agg(F.count(F.lit(1)).alias("customers_both"))
    for side in ("a", "b"):
        pairs = pairs.join(buyers.select(F.col("product").alias(f"product_{side}"), F.col("customers").alias(f"customers_{side}")), f"product_{side}")
    n = everyone.select(F.col("n").cast("double")).scalar()
    return pairs.select("product_a", "product_b", "customers_a", "customers_b", "customers_both",
                        (F.col("customers_both") * n / (F.col("customers_a") * F.col("customers_b"))).alias("lift"))
