"""Every query with reference SQL returns the same bag of rows as DuckDB does."""

from __future__ import annotations

import os

import pytest

from flowcase.plans import audit, browser, orders, scores
from flowcase.plans.reference_sql import reference_sql
from tests.compare import duck, duck_rows, same_bag, spark_rows

PLAN_MODULES = [orders, scores, audit, browser]
# Queries that must fail on the odd tables: some orders there have no discount row.
FAIL_ON_ODD = {"order_discount_net", "vendor_net_value"}


def plan(name):
    for module in PLAN_MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_matches_reference(spark, data_root, folder, name):
    base = os.path.join(data_root, folder)
    if not os.path.isdir(base):
        pytest.skip(f"no {folder} tables")
    query = plan(name)
    if folder == "odd" and name in FAIL_ON_ODD:
        with pytest.raises(Exception, match="without a discount"):
            query(spark, base).collect()
        return
    got = spark_rows(query(spark, base))
    want = duck_rows(duck(base), reference_sql()[name])
    ok, msg = same_bag(got, want)
    assert ok, msg
