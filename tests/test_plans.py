"""Physical plans: no Python in batch plans, no pair-wise joins, no single-task windows,
top-k for sorted previews, broadcast lookups, and filters that reach the scan."""

from __future__ import annotations

import inspect
import os

import pytest

from flowcase.plans import audit, browser, orders, scores

PLAN_MODULES = [orders, scores, audit, browser]


def registered_plans():
    out = []
    for module in PLAN_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "base"]:
                out.append((name, fn))
    return out


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "sf0.001")


def executed(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
             "CartesianProduct", "BroadcastNestedLoopJoin"]


def single_partition_feeds(plan: str) -> list[str]:
    """What each single-partition exchange gathers; only partial aggregates are allowed."""
    lines = plan.split("\n")
    return [lines[i + 1] for i, line in enumerate(lines) if "Exchange SinglePartition" in line]


@pytest.mark.parametrize("name,fn", registered_plans(), ids=[n for n, _ in registered_plans()])
def test_batch_plan_stays_in_the_jvm_and_partitioned(spark, base, name, fn):
    plan = executed(fn(spark, base))
    for marker in FORBIDDEN:
        assert marker not in plan, f"{name}: {marker}"
    for fed in single_partition_feeds(plan):
        assert "partial_" in fed, f"{name}: single-partition exchange feeds {fed.strip()[:80]}"


def test_sorted_previews_are_top_k(spark, base):
    for fn in (orders.sort_fetch, orders.aggregate_sort_limit):
        plan = fn(spark, base)._jdf.queryExecution().executedPlan().toString()
        assert "TakeOrderedAndProject" in plan


def test_lookups_are_broadcast(spark, base):
    for fn in (orders.order_discount_net, orders.order_vendor_pairs, orders.vendor_net_value,
               orders.vendor_item_total):
        plan = executed(fn(spark, base))
        assert "BroadcastHashJoin" in plan


def test_channel_filter_and_columns_reach_the_scan(spark, base):
    plan = audit.customer_audit_totals(spark, base)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(channel), EqualTo(channel,topic)]" in plan
    assert "msg_key" not in plan


def test_feed_is_decoded_once_per_branch(spark, base):
    plan = executed(audit.tumble_user_sum(spark, base))
    assert plan.count("regexp_replace(line") == 1
