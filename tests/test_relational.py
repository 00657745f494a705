"""Order-sensitive and edge-case checks of the relational operator queries.

The tables are made up for the tests: null prices and categories, a product
never sold, an employee with no first name and an order with no shipped date.
"""

from __future__ import annotations

import datetime as dt

from builders import TS, line, write_tables
from tradewise.plans import relational as R


def _products():
    return [
        {"product_id": 1, "product_name": "a", "category_id": 1, "unit_price": 5.0,
         "discontinued": 0},
        {"product_id": 2, "product_name": "b", "category_id": 1, "unit_price": None,
         "discontinued": 0},
        {"product_id": 3, "product_name": "c", "category_id": 1, "unit_price": 9.0,
         "discontinued": 0},
        {"product_id": 4, "product_name": "d", "category_id": None, "unit_price": 1.0,
         "discontinued": 0},
        {"product_id": 5, "product_name": "e", "category_id": 2, "unit_price": 1.0,
         "discontinued": 0},
    ]


def test_sort_keeps_null_placement_and_direction(spark, tmp_dir):
    base = write_tables(spark, f"{tmp_dir}/in", products=_products())
    got = [r.product_id for r in R.products_sorted(spark, base).collect()]
    # Category ascending with nulls last; price descending with nulls first.
    assert got == [2, 3, 1, 5, 4]


def test_top_k_breaks_price_ties_by_id_and_puts_nulls_last(spark, tmp_dir):
    base = write_tables(spark, f"{tmp_dir}/in", products=_products())
    got = [r.product_id for r in R.cheapest_products(spark, base, k=5).collect()]
    assert got == [4, 5, 1, 3, 2]


def test_left_join_and_coalesce_keep_unsold_products(spark, tmp_dir):
    base = write_tables(spark, f"{tmp_dir}/in", products=_products(), order_details=[
        line(10, 1, 5.0, 3, received_at=TS(2024, 1, 1)),
        line(10, 1, 5.0, 4, received_at=TS(2024, 1, 2)),
        line(11, 3, 9.0, 2, discount=0.5, received_at=TS(2024, 1, 1))])
    raw = {r.product_id: r.total_quantity for r in R.products_with_units_sold(spark, base).collect()}
    assert raw == {1: 4, 2: None, 3: 2, 4: None, 5: None}
    filled = {r.product_id: r.total_quantity for r in R.product_units_or_zero(spark, base).collect()}
    assert filled == {1: 4, 2: 0, 3: 2, 4: 0, 5: 0}
    counts = {r.product_id: r.discounted_lines
              for r in R.discounted_line_counts(spark, base).collect()}
    assert counts == {1: 0, 2: 0, 3: 1, 4: 0, 5: 0}


def test_concat_is_null_when_a_part_is_null(spark, tmp_dir):
    base = write_tables(spark, f"{tmp_dir}/in", employees=[
        {"employee_id": 1, "first_name": "Ann", "last_name": "Lee"},
        {"employee_id": 2, "first_name": None, "last_name": "Kim"}])
    got = {r.employee_id: r.employee_name for r in R.employee_full_names(spark, base).collect()}
    assert got == {1: "Ann Lee", 2: None}


def test_conditional_sum_is_null_and_count_is_zero_without_matches(spark, tmp_dir):
    base = write_tables(spark, f"{tmp_dir}/in", order_headers=[
        {"order_id": 1, "ship_via": 1, "order_date": dt.date(2024, 1, 1),
         "required_date": dt.date(2024, 1, 5), "shipped_date": dt.date(2024, 1, 9),
         "received_at": TS(2024, 1, 1)},
        {"order_id": 2, "ship_via": 2, "order_date": dt.date(2024, 1, 1),
         "required_date": dt.date(2024, 1, 5), "shipped_date": None,
         "received_at": TS(2024, 1, 1)}])
    got = {r.ship_via: (r.late_orders_sum, r.late_orders_count)
           for r in R.shipper_late_counts(spark, base).collect()}
    assert got == {1: (1, 1), 2: (None, 0)}
    counts = R.order_counts(spark, base).first()
    assert (counts.orders, counts.shipped_orders) == (2, 1)
