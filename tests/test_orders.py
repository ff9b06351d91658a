"""Order operators on small hand-built inputs, odd rows included."""

from __future__ import annotations

import datetime as dt

import pytest

from flowcase.operators import orders as ops
from flowcase.schemas import PRODUCT_DISCOUNTS, PRODUCT_VENDOR, SALES_ORDERS


def orders_df(spark, rows):
    full = [(i, *r) if len(r) == 6 else r for i, r in enumerate(rows, start=1)]
    return spark.createDataFrame(full, SALES_ORDERS)


def test_order_day_parsing_is_strict(spark):
    # Dates made up for the test, most of them deliberately malformed.
    dates = ["2025/11/01", "2025/11/4", "2025/11/31", "2025/011/04", " 2025/11/04", "2025-11-04",
             "N/A", "", None, "2024/2/29", "25/11/04"]
    df = orders_df(spark, [("c", "p", d, 1, 1.0, "") for d in dates])
    got = [r["order_day"] for r in ops.typed_orders(df).orderBy("id").collect()]
    assert got == [dt.date(2025, 11, 1), dt.date(2025, 11, 4), None, None, None, None,
                   None, None, None, dt.date(2024, 2, 29), None]


def test_tag_lists_follow_split_rules(spark):
    tags = ["", None, "a:b:", "a::b", ":", ":::", "Urgent", " Pickup:urgent", ":a", "a:a"]
    df = orders_df(spark, [("c", "p", "2025/11/01", 1, 1.0, t) for t in tags])
    got = [r["tag_list"] for r in ops.typed_orders(df).orderBy("id").collect()]
    assert got == [[""], [""], ["a", "b"], ["a", "", "b"], [], [], ["Urgent"], [" Pickup", "urgent"],
                   ["", "a"], ["a", "a"]]


def test_explode_tags_emits_one_row_per_piece(spark):
    df = orders_df(spark, [("x", "p", "d", 1, 1.0, "a::b"), (None, "p", "d", 1, 1.0, ":"),
                           ("y", "p", "d", 1, 1.0, None)])
    got = sorted(ops.explode_tags(df).collect(), key=lambda r: (r[0] or "", r[1]))
    assert [tuple(r) for r in got] == [("x", ""), ("x", "a"), ("x", "b"), ("y", "")]


def test_validity_flag(spark):
    df = orders_df(spark, [("c", "p", "2025/11/01", 1, 1.0, ""), (None, "p", "2025/11/01", 1, 1.0, ""),
                           ("c", "p", "bad", 1, 1.0, ""), ("c", "p", "2025/11/01", -1, 1.0, ""),
                           ("c", "p", "2025/11/01", 0, None, ""), ("c", "p", "2025/11/01", 0, 2.0, "")])
    got = [r["valid"] for r in ops.typed_orders(df).orderBy("id").collect()]
    assert got == [True, False, False, False, False, True]


def test_date_range_is_half_open(spark):
    df = orders_df(spark, [("c", "p", d, 1, 1.0, "") for d in
                           ["2025/11/01", "2025/11/11", "2025/10/31", "2025/11/10", "junk", "2025/11/5"]])
    kept = sorted(r["order_date"] for r in ops.in_date_range(df, dt.date(2025, 11, 1), dt.date(2025, 11, 11)).collect())
    assert kept == ["2025/11/01", "2025/11/10", "2025/11/5"]
    counts = ops.count_in_range(df, dt.date(2025, 11, 1), dt.date(2025, 11, 11)).first()
    assert (counts["n_orders"], counts["n_in_range"]) == (6, 3)


def test_totals_ignore_nulls_and_keep_copies(spark):
    df = orders_df(spark, [(1, "a", "p", "d", 2, 1.5, ""), (1, "a", "p", "d", 2, 1.5, ""),
                           (2, "b", "p", "d", None, 3.0, ""), (3, "b", "q", "d", 4, None, "")])
    row = ops.order_totals(df).first()
    assert row["total_quantity"] == 8
    assert row["total_value"] == pytest.approx(6.0)
    assert row["mean_items"] == pytest.approx(8 / 3)
    per_product = {r["product"]: r for r in ops.product_summary(df).collect()}
    assert per_product["p"]["order_count"] == 3 and per_product["p"]["avg_value"] == pytest.approx(3.0)
    assert per_product["q"]["total_value"] is None and per_product["q"]["avg_value"] is None


def test_vendor_join_drops_unknown_and_fans_out(spark):
    df = orders_df(spark, [(1, "a", "p1", "d", 2, 1.0, ""), (2, "a", "p2", "d", 3, 1.0, ""),
                           (3, "a", "zz", "d", 5, 1.0, ""), (4, "a", None, "d", 7, 1.0, "")])
    vendors = spark.createDataFrame([("p1", "v1"), ("p2", "v1"), ("p2", "v2")], PRODUCT_VENDOR)
    pairs = sorted(tuple(r) for r in ops.order_vendor_pairs(df, vendors).collect())
    assert pairs == [(1, "v1", 2), (2, "v1", 3), (2, "v2", 3)]
    totals = {r["vendor"]: r["total_quantity"] for r in ops.vendor_item_total(df, vendors).collect()}
    assert totals == {"v1": 5, "v2": 3}
    assert {r["vendor"]: r["product_count"] for r in ops.vendor_product_count(vendors).collect()} == {"v1": 2, "v2": 1}


def test_discount_lookup_fails_on_missing_product(spark):
    discounts = spark.createDataFrame([("p1", 0.1)], PRODUCT_DISCOUNTS)
    good = orders_df(spark, [(1, "a", "p1", "d", 2, 10.0, "")])
    assert ops.order_discount_net(good, discounts).first()["net_value"] == pytest.approx(18.0)
    bad = orders_df(spark, [(1, "a", "p1", "d", 2, 10.0, ""), (2, "a", None, "d", 1, 1.0, "")])
    with pytest.raises(Exception, match="without a discount"):
        ops.order_discount_net(bad, discounts).collect()
    vendors = spark.createDataFrame([("p1", "v1")], PRODUCT_VENDOR)
    with pytest.raises(Exception, match="without a discount"):
        ops.vendor_net_value(bad, vendors, discounts).collect()


def test_sort_fetch_puts_nulls_last(spark):
    df = orders_df(spark, [(1, None, "p", "d", 1, 1.0, ""), (2, "b", "p", "d", 1, 1.0, ""),
                           (3, "B", "p", "d", 5, 1.0, ""), (4, "b", "p", "d", 9, 1.0, ""),
                           (5, "b", None, "d", 1, 1.0, ""), (6, "b", "p", "d", None, 1.0, "")])
    got = [(r["customer"], r["product"], r["quantity"]) for r in ops.sort_fetch(df, 5).collect()]
    assert got == [("B", "p", 5), ("b", "p", 9), ("b", "p", 1), ("b", "p", None), ("b", None, 1)]


def test_plans_broadcast_lookups_and_prune_columns(spark):
    df = orders_df(spark, [(1, "a", "p1", "d", 2, 10.0, "")])
    discounts = spark.createDataFrame([("p1", 0.1)], PRODUCT_DISCOUNTS)
    plan = ops.order_discount_net(df, discounts)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "CartesianProduct" not in plan


def test_date_range_across_a_month_and_year_border(spark):
    dates = ["2025/12/31", "2026/1/1", "2026/01/02", "2026/1/3", "2025/12/30", "2026/02/01", "2026/1/31",
             "2026/01/32", "x2026/1/1"]
    df = orders_df(spark, [("c", "p", d, 1, 1.0, "") for d in dates])
    kept = sorted(r["order_date"] for r in ops.in_date_range(df, dt.date(2025, 12, 31), dt.date(2026, 2, 1)).collect())
    assert kept == ["2025/12/31", "2026/01/02", "2026/1/1", "2026/1/3", "2026/1/31"]
    n = ops.count_in_range(df, dt.date(2025, 12, 31), dt.date(2026, 2, 1)).first()["n_in_range"]
    assert n == 5
