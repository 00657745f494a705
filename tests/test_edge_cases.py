"""Hand-written cases for quirks, ties, nulls and thresholds of the reports.

Every table here is made up for the test.
"""

from __future__ import annotations

import math

import pytest

from builders import D, TS, line, order, write_tables
from tradewise.plans import (analytics, cleaning, customers, logistics, notebook, products,
                             quality, sales, shaping)

CATS = [dict(category_id=1, category_name="Cereals"), dict(category_id=2, category_name="Fish")]
SHIPPERS = [dict(shipper_id=1, company_name="Swift"), dict(shipper_id=2, company_name="Idle"),
            dict(shipper_id=3, company_name="Punctual")]


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


@pytest.fixture
def freight_case(spark, tmp_dir):
    # One order with freight 6 and two lines: gross 100, net 80.
    return write_tables(
        spark, tmp_dir,
        order_details=[line(1, 10, 10.0, 2, 0.0), line(1, 20, 20.0, 4, 0.25)],
        order_headers=[order(1, "QUVEX", freight=6.0, ship_via=1)],
        customers=[dict(customer_id="QUVEX", company_name="Quvex Foods", country="Germany")],
        products=[dict(product_id=10, product_name="Oats", category_id=1, unit_price=10.0,
                       discontinued=0),
                  dict(product_id=20, product_name="Herring", category_id=2, unit_price=20.0,
                       discontinued=0)],
        categories=CATS, shippers=SHIPPERS)


def test_totals_income_and_shares(spark, freight_case):
    assert one(sales.sales_total(spark, freight_case))[0] == 100.0
    assert one(sales.sales_net(spark, freight_case))[0] == 80.0
    assert one(sales.sales_discount_ratio(spark, freight_case))[0] == pytest.approx(0.2)
    income = one(sales.sales_net_income(spark, freight_case))
    assert (income.net_income, income.net_income_freight_once) == (68.0, 74.0)
    ship = one(logistics.logistics_shipper_sales(spark, freight_case))
    assert (ship.order_count, ship.distinct_order_count) == (2, 1)
    share = one(customers.customer_country_share(spark, freight_case))
    assert share.sales_percentage == pytest.approx(125.0)
    assert share.net_sales_percentage == pytest.approx(100.0)


def test_delivery_status_boundaries(spark, tmp_dir):
    due = D(2024, 2, 1)
    base = write_tables(spark, tmp_dir, order_headers=[
        order(1, required_date=due, shipped_date=due),
        order(2, required_date=due, shipped_date=D(2024, 2, 2)),
        order(3, required_date=due),
        order(4, shipped_date=D(2024, 2, 2)),  # shipped, no due date: in no bucket
    ])
    s = one(logistics.logistics_delivery_status(spark, base))
    assert tuple(s) == (4, 1, 1, 1)


def test_quarterly_growth_skips_missing_quarter_and_zero(spark, tmp_dir):
    base = write_tables(
        spark, tmp_dir,
        order_details=[line(1, 1, 100.0, 1), line(2, 1, 150.0, 1), line(3, 1, 0.0, 1),
                       line(4, 1, 50.0, 1)],
        order_headers=[order(1, order_date=D(2023, 2, 1)), order(2, order_date=D(2023, 8, 1)),
                       order(3, order_date=D(2024, 1, 5)), order(4, order_date=D(2024, 5, 5))])
    rows = sales.sales_quarterly_growth(spark, base).collect()
    assert [(r.year, r.quarter) for r in rows] == [(2023, "Q1"), (2023, "Q3"), (2024, "Q1"),
                                                  (2024, "Q2")]
    assert [r.quarterlygrowthpercentage for r in rows] == [None, 50.0, None, None]


def test_stock_bands(spark, tmp_dir):
    stock = [101, 100, 51, 50, 1, 0, -1, None]
    base = write_tables(spark, tmp_dir, products=[
        dict(product_id=i, product_name=f"P{i}", unit_in_stock=s, discontinued=0)
        for i, s in enumerate(stock)])
    rows = logistics.logistics_stock_status(spark, base).collect()
    bands = {r.product_id: r.availability for r in rows}
    assert [bands[i] for i in range(8)] == ["high", "moderate", "moderate", "low", "low",
                                            "none", None, None]
    assert rows[0].unit_in_stock is None  # nulls first in the descending sort


@pytest.fixture
def tie_case(spark, tmp_dir):
    # Two categories tie on units in one month and for one shipper; one customer's
    # two products tie on units.
    return write_tables(
        spark, tmp_dir,
        order_details=[line(1, 10, 1.0, 5), line(1, 20, 1.0, 5)],
        order_headers=[order(1, "QUVEX", ship_via=1)],
        customers=[dict(customer_id="QUVEX", company_name="Quvex Foods", country="Germany")],
        products=[dict(product_id=10, product_name="Oats", category_id=1, discontinued=0),
                  dict(product_id=20, product_name="Herring", category_id=2, discontinued=0)],
        categories=CATS, shippers=SHIPPERS)


def test_ties_are_kept_per_month_and_shipper(spark, tie_case):
    month = products.product_best_category_by_month(spark, tie_case).collect()
    assert sorted(r.category_name for r in month) == ["Cereals", "Fish"]
    ship = logistics.logistics_shipper_top_category(spark, tie_case).collect()
    assert sorted(r.category for r in ship) == ["Cereals", "Fish"]


def test_favorite_tie_goes_to_lower_product_id(spark, tie_case):
    fav = one(products.product_top_customer_favorites(spark, tie_case))
    assert fav.product_name == "Oats"


def test_delivery_extremes_lists_both_sides(spark, tmp_dir):
    base = write_tables(
        spark, tmp_dir,
        order_headers=[order(i, c, order_date=D(2024, 1, 1), shipped_date=D(2024, 1, 1 + i))
                       for i, c in enumerate(["AAAAA", "BBBBB", "CCCCC"], start=1)],
        customers=[dict(customer_id=c, company_name=c) for c in ["AAAAA", "BBBBB", "CCCCC"]])
    rows = customers.customer_delivery_extremes(spark, base).collect()
    assert [r.customer_id for r in rows] == ["AAAAA", "BBBBB", "CCCCC", "CCCCC", "BBBBB", "AAAAA"]
    split = customers.customer_delivery_extremes_split(spark, base).collect()
    assert sorted({r.speed_group for r in split}) == ["fastest", "slowest"]
    assert len(split) == 6


def test_gross_and_net_rank_customers_differently(spark, tmp_dir):
    # Customers C1..C6; C6 has the 5th largest gross but the 6th largest net.
    gross = {"C1": 1000, "C2": 900, "C3": 800, "C4": 700, "C6": 650, "C5": 600}
    disc = {"C6": 0.5}
    ids = sorted(gross)
    base = write_tables(
        spark, tmp_dir,
        order_details=[line(i, 10, float(gross[c]), 1, disc.get(c, 0.0))
                       for i, c in enumerate(ids, start=1)],
        order_headers=[order(i, c) for i, c in enumerate(ids, start=1)],
        customers=[dict(customer_id=c, company_name=c) for c in ids],
        products=[dict(product_id=10, product_name="Oats", category_id=1, discontinued=0)],
        categories=CATS)
    by_gross = {r.customer_id for r in notebook.gross_top_customer_favorites(spark, base).collect()}
    by_net = {r.customer_id for r in products.product_top_customer_favorites(spark, base).collect()}
    assert "C6" in by_gross and "C6" not in by_net
    assert "C5" in by_net and "C5" not in by_gross


def test_customer_without_orders(spark, tmp_dir):
    base = write_tables(
        spark, tmp_dir, order_details=[line(1, 10, 5.0, 1)], order_headers=[order(1, "AAAAA")],
        customers=[dict(customer_id="AAAAA", company_name="A", country="X"),
                   dict(customer_id="BBBBB", company_name="B", country="Y")])
    assert one(customers.customer_count(spark, base))[0] == 2
    assert [r.country for r in customers.customer_country_share(spark, base).collect()] == ["X"]


def test_idle_and_punctual_shippers(spark, tmp_dir):
    due = D(2024, 2, 1)
    base = write_tables(spark, tmp_dir, shippers=SHIPPERS, order_headers=[
        order(1, ship_via=1, required_date=due, shipped_date=D(2024, 2, 5), freight=1.0),
        order(2, ship_via=3, required_date=due, shipped_date=due, freight=2.0)])
    delays = logistics.logistics_shipper_delays(spark, base).collect()
    assert [(r.shipping_company, r.average_delay_days, r.delayed_orders) for r in delays] == [
        ("Swift", 4.0, 1)]
    freight = {r.shipping_company for r in logistics.logistics_shipper_freight(spark, base)
               .collect()}
    assert freight == {"Swift", "Punctual"}


def test_unsold_dearest_product(spark, tmp_dir):
    base = write_tables(
        spark, tmp_dir, categories=CATS,
        order_details=[line(1, 10, 3.0, 1, 0.1), line(1, 20, 5.0, 1)],
        products=[dict(product_id=10, product_name="Oats", category_id=1, unit_price=3.0,
                       discontinued=0),
                  dict(product_id=20, product_name="Herring", category_id=2, unit_price=5.0,
                       discontinued=0),
                  dict(product_id=30, product_name="Caviar", category_id=2, unit_price=500.0,
                       discontinued=0)])
    assert products.product_price_ranking(spark, base).first().product == "Caviar"
    ext = [r.product_name for r in products.product_price_extremes_share(spark, base).collect()]
    assert "Caviar" not in ext and len(ext) == 4
    cov = one(products.product_discount_coverage(spark, base))
    assert tuple(cov) == (1, 2)


def test_supplier_diversity_threshold(spark, tmp_dir):
    prods = ([dict(product_id=i, product_name=f"A{i}", supplier_id=1, category_id=c,
                   discontinued=0) for i, c in [(1, 1), (2, 2)]]
             + [dict(product_id=i, product_name=f"B{i}", supplier_id=2, category_id=c,
                     discontinued=0) for i, c in [(3, 1), (4, 2), (5, 3)]])
    cats = CATS + [dict(category_id=3, category_name="Sweets")]
    base = write_tables(
        spark, tmp_dir, products=prods, categories=cats,
        order_details=[line(1, 1, 1.0, 4)],
        suppliers=[dict(supplier_id=1, company_name="Two"), dict(supplier_id=2,
                                                                  company_name="Three")])
    rows = logistics.logistics_supplier_diversity(spark, base).collect()
    assert [(r.supplier_id, r.category_count, r.total_quantity) for r in rows] == [(2, 3, 0)]


def test_namesakes_merge_by_name_but_not_per_customer(spark, tmp_dir):
    base = write_tables(
        spark, tmp_dir, categories=CATS,
        order_details=[line(1, 10, 1.0, 3), line(1, 11, 1.0, 4), line(1, 20, 1.0, 6)],
        order_headers=[order(1, "AAAAA")],
        customers=[dict(customer_id="AAAAA", company_name="A")],
        products=[dict(product_id=10, product_name="Oats", category_id=1, discontinued=0),
                  dict(product_id=11, product_name="Oats", category_id=1, discontinued=0),
                  dict(product_id=20, product_name="Herring", category_id=2, discontinued=0)])
    top = products.product_top_by_quantity(spark, base).first()
    assert (top.product_name, top.total_quantity) == ("Oats", 7)
    fav = one(products.product_top_customer_favorites(spark, base))
    assert (fav.product_name, fav.total_quantity) == ("Herring", 6)


def test_region_rule(spark, tmp_dir):
    rows = [("A", "Mexico", None), ("B", "Argentina", None), ("C", "UK", None),
            ("D", "Japan", None), ("E", None, None), ("F", "Mexico", "Yucatan"),
            ("G", "mexico", None)]
    base = write_tables(spark, tmp_dir, customers=[
        dict(customer_id=c, company_name=c, country=k, region=r) for c, k, r in rows])
    out = {r.customer_id: r.region for r in cleaning.clean_customer_region(spark, base).collect()}
    assert out == {"A": "MX", "B": "AR", "C": "London", "D": "EU", "E": "EU", "F": "Yucatan",
                   "G": "EU"}
    twice = cleaning.clean_customers(cleaning.clean_customers(
        spark.read.parquet(f"{base}/customers.parquet")))
    assert {r.customer_id: r.region for r in twice.collect()} == out


def test_column_rule_audit(spark, tmp_dir):
    base = write_tables(spark, tmp_dir, customers=[
        dict(customer_id="AAAAA", company_name=None),
        dict(customer_id="BBBBB", company_name="x" * 41),
        dict(customer_id="CCCCC", company_name="é" * 40)])  # 40 characters, 80 bytes
    rows = {(r.table_name, r.column_name, r.rule): r.violations
            for r in quality.audit_column_constraints(spark, base).collect()}
    assert rows[("customers", "company_name", "not_null")] == 1
    assert rows[("customers", "company_name", "max_length")] == 1
    assert rows[("products", "product_name", "not_null")] == 0


def test_key_audit_counts_repeats_and_nulls(spark, tmp_dir):
    base = write_tables(spark, tmp_dir, order_details=[
        line(1, 1, 1.0, 1), line(1, 1, 1.0, 1), line(1, 2, 1.0, 1),
        line(2, 1, 1.0, 1, received_at=TS(2024, 1, 1)), line(2, 1, 1.0, 2, received_at=TS(2024, 2, 1)),
        dict(order_id=None, product_id=5, unit_price=1.0, quantity=1, discount=0.0)])
    rows = {r.table_name: (r.duplicate_keys, r.null_keys)
            for r in quality.audit_primary_keys(spark, base).collect()}
    assert rows["order_details"] == (2, 1)
    assert rows["shippers"] == (0, 0)


def test_empty_tables(spark, tmp_dir):
    base = write_tables(spark, tmp_dir)
    assert one(sales.sales_total(spark, base))[0] is None
    assert one(sales.sales_order_count(spark, base))[0] == 0
    assert one(customers.customer_count(spark, base))[0] == 0
    assert tuple(one(products.product_discount_coverage(spark, base))) == (None, None)
    assert tuple(one(logistics.logistics_delivery_status(spark, base))) == (0, None, None, None)
    assert one(logistics.logistics_average_freight(spark, base))[0] is None
    assert sales.sales_by_country(spark, base).count() == 0
    assert products.product_best_category_by_month(spark, base).count() == 0


def test_latest_version_wins_and_copies_collapse(spark, tmp_dir):
    base = write_tables(spark, tmp_dir, order_details=[
        line(1, 1, 10.0, 1, received_at=TS(2024, 1, 1)),
        line(1, 1, 10.0, 3, received_at=TS(2024, 1, 5)),   # correction
        line(1, 1, 10.0, 3, received_at=TS(2024, 1, 5)),   # exact repeat
        line(1, 1, 10.0, 9, received_at=TS(2023, 12, 1)),  # late but older
    ], order_headers=[order(1)])
    assert one(sales.sales_quantity(spark, base))[0] == 3


def test_float_prices_are_used_as_stored(spark, tmp_dir):
    base = write_tables(spark, tmp_dir, order_details=[line(1, 1, 9.8, 1)])
    assert one(sales.sales_total(spark, base))[0] == pytest.approx(9.800000190734863, abs=0)


def test_hierarchy_loops_and_dangling_chains(spark, tmp_dir):
    emps = [(1, None), (2, 1), (3, 2), (4, 2), (5, 6), (6, 5), (7, 99), (8, 7)]
    base = write_tables(
        spark, tmp_dir,
        employees=[dict(employee_id=e, first_name="F", last_name="L", reports_to=r)
                   for e, r in emps],
        order_details=[line(i, 1, 10.0 * i, 1) for i in range(1, 9)],
        order_headers=[order(i, employee_id=i) for i in range(1, 9)] + [order(9, employee_id=42)])
    rows = {r.employee_id: r for r in analytics.employee_hierarchy_sales(spark, base).collect()}
    assert rows[1].team_size == 4 and rows[1].team_net_sales == 100.0 and rows[1].depth == 0
    assert rows[2].team_size == 3 and rows[2].team_net_sales == 90.0 and rows[2].depth == 1
    assert rows[3].depth == 2 and rows[3].team_size == 1 and rows[3].own_net_sales == 30.0
    assert rows[5].depth is None and rows[5].team_size == 2 and rows[5].team_net_sales == 110.0
    assert rows[7].depth is None and rows[8].depth is None and rows[7].team_size == 2
    assert sum(r.own_net_sales for r in rows.values()) == 360.0


def test_approx_orders_within_five_percent(spark, tmp_dir):
    n = 3000
    countries = ["A", "B", "C"]
    base = write_tables(
        spark, tmp_dir,
        order_details=[line(i, 1, 1.0, 1) for i in range(n)],
        order_headers=[order(i, f"C{i % 7}") for i in range(n)],
        customers=[dict(customer_id=f"C{k}", company_name="x", country=countries[k % 3])
                   for k in range(7)])
    rows = analytics.approx_orders_by_country(spark, base).collect()
    exact = {c: sum(1 for i in range(n) if countries[(i % 7) % 3] == c) for c in countries}
    for r in rows:
        assert math.isclose(r.approx_orders, exact[r.country], rel_tol=0.05)
        assert r.net_sales == float(exact[r.country])


def test_labels_of_missing_figures_are_null(spark, tmp_dir):
    # The only sale is worth nothing, so its country has no share of the total.
    base = write_tables(
        spark, tmp_dir, order_details=[line(1, 10, 0.0, 2)], order_headers=[order(1)],
        customers=[dict(customer_id="QUVEX", company_name="Quvex Foods", country="Germany")])
    labels = {(r.report, r.item): r.label for r in shaping.shape_value_labels(spark, base).collect()}
    assert labels[("country", "Germany")] is None
