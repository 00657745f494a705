"""Reports on one small shop, with every figure worked out by hand.

The shop is made up. One order line was corrected after it first arrived, one order has
nothing filled in, and one product was never sold.
"""

from __future__ import annotations

import pytest

from builders import D, TS, line, order, write_tables
from conftest import rows_match
from tradewise.plans import cleaning, customers, logistics, notebook, products, relational, sales, shaping

JAN, FEB, MAY = D(2024, 1, 10), D(2024, 2, 5), D(2024, 5, 1)

# Line: units x price less discount. 1/10: 2 x 10. 1/30: 4 x 5 less half. 2/20: 3 x 20. 3/10: 1 x 8 less a quarter.
# Gross is 20 + 20 + 60 + 8 = 108, net is 20 + 10 + 60 + 6 = 96.
SHOP = dict(
    order_details=[line(1, 10, 10.0, 99), line(1, 10, 10.0, 2, received_at=TS(2024, 2, 1)), line(1, 30, 5.0, 4, 0.5),
                   line(2, 20, 20.0, 3), line(2, 20, 20.0, 3), line(3, 10, 8.0, 1, 0.25)],
    order_headers=[
        order(1, "AAAAA", JAN, employee_id=1, required_date=D(2024, 1, 20), shipped_date=D(2024, 1, 15), ship_via=1,
              freight=60.0, ship_country="UK"),
        order(2, "BBBBB", FEB, employee_id=2, required_date=D(2024, 2, 10), shipped_date=D(2024, 2, 15), ship_via=2,
              freight=80.0, ship_country="Mexico", ship_region="North"),
        order(3, "AAAAA", MAY, employee_id=2, required_date=D(2024, 5, 10), ship_via=1, freight=10.0,
              ship_country="Mexico"),
        order(4, "CCCCC", None)],
    products=[dict(product_id=i, product_name=n, category_id=c, supplier_id=s, unit_price=p, unit_in_stock=k,
                   discontinued=0) for i, n, c, s, p, k in [
                       (10, "Herring", 1, 1, 10.0, 5), (20, "Cod", 1, 2, 20.0, -2), (30, "Oolong", 2, 1, 5.0, 7),
                       (40, "Sencha", 2, 2, None, None)]],
    categories=[dict(category_id=1, category_name="Fish"), dict(category_id=2, category_name="Tea")],
    suppliers=[dict(supplier_id=1, company_name="Mill", city="Lima", country="Peru"),
               dict(supplier_id=2, company_name="Bay", city="Oslo", country="Norway")],
    customers=[dict(customer_id=i, company_name=n, country=c) for i, n, c in [
        ("AAAAA", "Alda", "Peru"), ("BBBBB", "Boro", "Chile"), ("CCCCC", "Cita", "Peru")]],
    employees=[dict(employee_id=1, first_name="Ann", last_name="Gray", title="Manager", country="UK", city="Hull"),
               dict(employee_id=2, first_name="Bob", last_name="Hill", title="Seller", country="UK", city="Leeds")],
    shippers=[dict(shipper_id=1, company_name="Swift"), dict(shipper_id=2, company_name="Slow")],
    dump_lines=[dict(line_no=1, line="INSERT INTO territories VALUES ('07', 'Westboro', 3);"),
                dict(line_no=2, line="INSERT INTO territories VALUES ('08', 'Eastboro', 'x');")],
)

ANN, BOB = ("UK", 1, "Ann Gray", "Manager", "Hull"), ("UK", 2, "Bob Hill", "Seller", "Leeds")
FAVOURITES = [("AAAAA", "Alda", "Oolong", "Tea", 4), ("BBBBB", "Boro", "Cod", "Fish", 3)]

WORKED = [
    (cleaning.clean_ship_region, {}, [(1, "UK", "London"), (2, "Mexico", "North"), (3, "Mexico", "MX"), (4, None, "EU")]),
    (sales.sales_top_products, {}, [("Cod", "Fish", 1, 60.0), ("Herring", "Fish", 2, 26.0), ("Oolong", "Tea", 1, 10.0)]),
    (sales.sales_top_customers, {}, [("BBBBB", "Boro", 1, 60.0), ("AAAAA", "Alda", 2, 36.0)]),
    (sales.sales_by_employee, {}, [(*BOB, 66.0), (*ANN, 30.0)]),
    (products.product_total_quantity, {}, [(10,)]),
    (products.product_category_sales, {}, [("Fish", 6, 86.0), ("Tea", 4, 10.0)]),
    (products.product_average_price, {}, [(35 / 3,)]),
    (products.product_top_discounted, {"k": 2}, [("Oolong", "Tea", 10.0), ("Herring", "Fish", 2.0)]),
    # Sales at the list price, the percentage of sales at the price on the line.
    (products.product_discount_share, {}, [("Oolong", "Tea", 10.0, 20.0, 50.0), ("Herring", "Fish", 2.0, 10.0, 25.0)]),
    (products.product_top_supplier_products, {}, [
        ("Mill", "Oolong", "Tea", 4), ("Mill", "Herring", "Fish", 3), ("Bay", "Cod", "Fish", 3)]),
    (products.product_top_supplier_products, {"k": 1}, [("Mill", "Oolong", "Tea", 4), ("Mill", "Herring", "Fish", 3)]),
    (logistics.logistics_on_time_count, {}, [(1,)]),
    (logistics.logistics_late_count, {}, [(1,)]),
    (logistics.logistics_undelivered_count, {}, [(2,)]),
    (logistics.logistics_average_delivery_time, {}, [(7.5,)]),
    (logistics.logistics_shipper_monthly_orders, {}, [(2024, 1, "Swift", 1), (2024, 2, "Slow", 1), (2024, 5, "Swift", 1)]),
    (logistics.logistics_shipper_delivery_time, {}, [("Swift", 5.0), ("Slow", 10.0)]),
    (logistics.logistics_stock_by_category, {}, [(1, "Fish", 5), (2, "Tea", 7)]),
    (logistics.logistics_top_suppliers, {}, [(1, "Mill", "Lima", 7), (2, "Bay", "Oslo", 3)]),
    (customers.customer_top_annual_sales, {}, [(2024, "Boro", 1, 1, 60.0), (2024, "Alda", 3, 2, 36.0)]),
    (customers.customer_favorite_products, {}, FAVOURITES),
    (notebook.gross_by_month, {}, [(2024, "Q1", 1, 40.0), (2024, "Q1", 2, 60.0), (2024, "Q2", 5, 8.0)]),
    (notebook.gross_quarter_monthly_mean, {}, [(2024, "Q1", 50.0, 100.0), (2024, "Q2", 8.0, 8.0)]),
    (notebook.gross_by_country, {}, [("Chile", 1, 60.0), ("Peru", 2, 48.0)]),
    (notebook.gross_by_employee, {}, [(*BOB, 68.0), (*ANN, 40.0)]),
    (notebook.gross_country_share, {}, [("Chile", 1, 60.0, 6000 / 108), ("Peru", 1, 48.0, 4800 / 108)]),
    (notebook.gross_top_customer_annual_sales, {}, [(2024, "Boro", 1, 1, 60.0), (2024, "Alda", 3, 2, 48.0)]),
    (shaping.shape_coerce_types, {}, [(1, "07", "Westboro", 3), (2, "08", "Eastboro", None)]),
    (shaping.shape_product_label, {}, [(*f, f"{f[2]} ({f[3]})") for f in FAVOURITES]),
    (relational.project_products, {}, [("Herring", 10.0, 1), ("Cod", 20.0, 1), ("Oolong", 5.0, 2), ("Sencha", None, 2)]),
    (relational.late_costly_orders, {}, [(2, D(2024, 2, 15), D(2024, 2, 10), 80.0)]),
    (relational.unshipped_orders, {}, [(3, MAY, D(2024, 5, 10)), (4, None, None)]),
    (relational.first_quarter_orders, {}, [(1, JAN), (2, FEB)]),
    (relational.order_flag_logic, {}, [(1, False, True), (2, True, True), (3, False, None), (4, None, None)]),
    (relational.freight_bands, {}, [(1, "medium"), (2, "medium"), (3, "low"), (4, None)]),
    (relational.orders_above_average_freight, {}, [(1, 60.0), (2, 80.0)]),
    (relational.line_product_categories, {}, [
        (1, 10, "Herring", "Fish", 2), (1, 30, "Oolong", "Tea", 4), (2, 20, "Cod", "Fish", 3), (3, 10, "Herring", "Fish", 1)]),
    (relational.dearest_products_per_category, {}, [(1, 20, "Cod", 20.0), (2, 30, "Oolong", 5.0)]),
    (relational.category_unit_share, {}, [(1, 6, 60.0), (2, 4, 40.0)]),
    (relational.latest_orders_per_customer, {}, [(3, "AAAAA", MAY), (2, "BBBBB", FEB)]),
    (relational.line_totals, {}, [(10, 108.0)]),
    (relational.average_freight, {}, [(50.0,)]),
    (relational.latest_order_date_per_customer, {}, [("AAAAA", MAY), ("BBBBB", FEB), ("CCCCC", None)]),
    (relational.country_distinct_counts, {}, [("Peru", 2, 3, 70.0), ("Chile", 1, 1, 80.0)]),
    (relational.units_by_year_month, {}, [(2024, 1, 6), (2024, 2, 3), (2024, 5, 1)]),
    (relational.supplier_category_pairs, {}, [(1, 1), (2, 1), (1, 2), (2, 2)]),
    (relational.busy_countries, {"min_orders": 2}, [("Peru", 2, 3)]),
    (relational.monthly_units_change, {}, [(2024, 1, 6, None), (2024, 2, 3, 6), (2024, 5, 1, 3)]),
    # Herring and Cod both sold three units; the smaller id wins.
    (relational.top_product_per_category, {}, [(1, 10, 3), (2, 30, 4)]),
    (relational.all_party_countries, {}, [("Peru", "customer"), ("Chile", "customer"), ("Peru", "customer"),
                                          ("Peru", "supplier"), ("Norway", "supplier")]),
    (relational.order_date_parts, {}, [(1, 2024, 1), (2, 2024, 2), (3, 2024, 5), (4, None, None)]),
    (relational.order_quarters, {}, [(1, "Q1"), (2, "Q1"), (3, "Q2"), (4, "Q4")]),
    (relational.order_delivery_days, {}, [(1, 5), (2, 10), (3, None), (4, None)]),
    (relational.line_amounts, {}, [(1, 10, 20.0, 20.0, 0.0), (1, 30, 20.0, 10.0, 0.5), (2, 20, 60.0, 60.0, 0.0),
                                   (3, 10, 8.0, 6.0, 0.25)]),
]


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("shop")), **SHOP)


@pytest.mark.parametrize("report, options, expected", WORKED, ids=lambda x: getattr(x, "__name__", ""))
def test_figures_worked_out_by_hand(spark, shop, report, options, expected):
    ok, why = rows_match(report(spark, shop, **options).collect(), expected)
    assert ok, why
