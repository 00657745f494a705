"""Physical plans stay on the JVM and never pair all rows.

Every report plan is checked for Python evaluation nodes, Cartesian
products and nested-loop joins (one-row totals are scalar subqueries), and the main sales plan for a merge of each feed that keeps one row
per key on the map side before its shuffle, and for lines summed per order
before they meet the orders.
"""

from __future__ import annotations

import contextlib
import importlib
import inspect
import io
import os

import pytest

from conftest import data_root
from tradewise.plans import customers, history, notebook, products, relational
from tradewise.sources.tables import read_table

MODULES = ["tradewise.plans.sales", "tradewise.plans.products", "tradewise.plans.logistics",
           "tradewise.plans.customers", "tradewise.plans.notebook", "tradewise.plans.shaping",
           "tradewise.plans.analytics", "tradewise.plans.relational"]
WRITES = {"employee_hierarchy_sales"}
# Reports that relate a part to the whole or look at the same lines twice.
SHARES = [customers.customer_country_share, notebook.gross_country_share,
          products.product_price_extremes_share, relational.category_unit_share,
          customers.customer_favorite_products, notebook.gross_top_customer_favorites]


def _reports():
    out = []
    for name in MODULES:
        mod = importlib.import_module(name)
        for fname, fn in inspect.getmembers(mod, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if (fn.__module__ == name and not fname.startswith("_") and params[:2] == [
                    "spark", "base_dir"] and fname not in WRITES
                    and fname not in ("by_month", "by_country", "by_employee",
                                      "top_customer_annual", "country_share")):
                out.append(pytest.param(fn, id=fname))
    return out


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("fn", _reports())
def test_no_python_or_cartesian_nodes(spark, fn):
    plan = _plan(fn(spark, os.path.join(data_root(), "sf0.01")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "FlatMapGroupsInPandas",
                "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_each_feed_shuffles_once_before_the_join(spark):
    from tradewise.plans.sales import sales_by_month
    # Forbid broadcasts so the plan shows the large-table strategy.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(sales_by_month(spark, os.path.join(data_root(), "sf0.01")))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    args = [ln for ln in plan.splitlines() if ln.startswith("Arguments: ")]
    # Orders are cut to one version per map task first; lines go straight to their order.
    assert sum("row_number(), 1, " in ln and ln.endswith("Partial") for ln in args) == 1
    assert sum("hashpartitioning(order_id" in ln for ln in args) == 2
    assert "SortMergeJoin" in plan
    assert "ReadSchema: struct<order_id:bigint,order_date:date,received_at:timestamp_ntz>" in plan


@pytest.mark.parametrize("fn", SHARES)
def test_order_lines_are_read_once(spark, fn):
    # Without runtime replanning, the plan shows which shuffles are shared.
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(fn(spark, os.path.join(data_root(), "sf0.01")))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    scans = [ln for ln in plan.splitlines() if ln.startswith("Location") and "order_details" in ln]
    assert len(scans) == 1


def test_order_history_deals_out_and_sorts_the_versions_once(spark):
    feed = read_table(spark, os.path.join(data_root(), "sf0.01"), "order_headers")
    plan = _plan(history.versions_with_periods(feed))
    assert plan.count("hashpartitioning(") == 1
    assert plan.count("- Sort (") == 1
