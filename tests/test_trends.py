"""Trend, mart and profile reports: cases worked out by hand, and rules over whole tables."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from builders import D, TS, line, order, write_tables
from conftest import data_root, duck_for
from tradewise import schemas
from tradewise.plans import logistics, mart, profile, sales, trends


def test_restated_month_counts_what_had_arrived(spark, tmp_dir):
    base = write_tables(
        spark, tmp_dir + "/in",
        order_headers=[order(1, received_at=TS(2024, 1, 10)),
                       order(2, order_date=D(2024, 1, 31), received_at=TS(2024, 2, 1)),
                       order(3, received_at=TS(2024, 1, 11)),
                       order(3, order_date=D(2024, 2, 2), received_at=TS(2024, 2, 3))],
        order_details=[line(1, 7, 2.0, 5, received_at=TS(2024, 1, 10)),
                       line(1, 7, 2.0, 4, received_at=TS(2024, 2, 9)),
                       line(2, 7, 2.0, 1, received_at=TS(2024, 2, 1)),
                       line(3, 7, 2.0, 3, received_at=TS(2024, 1, 11))])
    # Order 2 arrives as the month closes, and order 3 moves to February afterwards.
    assert [tuple(r) for r in trends.restate_closed_months(spark, base).collect()] == [
        (D(2024, 1, 1), 2, 16.0, 2, 10.0), (D(2024, 2, 1), 1, 6.0, 1, 6.0)]


@pytest.mark.parametrize("report", [trends.basket_affinity, trends.restate_closed_months], ids=lambda r: r.__name__)
def test_longer_feeds_are_dealt_into_more_parts(spark, tmp_dir, monkeypatch, report):
    monkeypatch.setattr(trends, "LINES_PER_PART", 10)
    base = write_tables(spark, tmp_dir, order_headers=[order(i) for i in range(200)],
                        order_details=[line(i, p, 1.0, 1) for i in range(200) for p in (1, 2)])
    assert ", 40), REPARTITION_BY_NUM" in report(spark, base)._jdf.queryExecution().toString()


def test_cohorts_keep_quiet_quarters(spark, tmp_dir):
    base = write_tables(
        spark, tmp_dir + "/in", customers=[{"customer_id": "QUVEX"}, {"customer_id": "ZORBA"}],
        order_headers=[order(1), order(2, "ZORBA", D(2024, 2, 1)), order(3, order_date=D(2024, 8, 1)),
                       order(4, "NOONE", D(2025, 1, 1)), order(5, order_date=None)],
        order_details=[line(1, 7, 2.0, 5)])
    assert [tuple(r) for r in trends.retention_cohorts(spark, base).collect()] == [
        (D(2024, 1, 1), 0, 2, 2, 1.0, 10.0), (D(2024, 1, 1), 1, 2, 0, 0.0, 0.0),
        (D(2024, 1, 1), 2, 2, 1, 0.5, 0.0)]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_forecast_is_no_worse_than_last_years_mean(spark, scale):
    base = os.path.join(data_root(), scale)
    rows = trends.forecast_category_sales(spark, base).collect()
    tested = [r for r in rows if r.actual_net_sales is not None]
    assert len(rows) == 2 * len(tested) == 12 * spark.read.parquet(f"{base}/categories.parquet").count()
    first = min(r.month_start for r in rows)
    means = dict(duck_for(base).execute(trends.C.CURRENT_STATE_SQL + """
        SELECT category_id, sum(net) / 12 FROM ln JOIN co USING (order_id) JOIN products USING (product_id)
        WHERE order_date < $1 AND order_date >= $1 - INTERVAL 1 YEAR GROUP BY 1""", [first]).fetchall())
    error = sum(abs(r.forecast_net_sales - r.actual_net_sales) for r in tested)
    plain = sum(abs(means.get(r.category_id, 0) - r.actual_net_sales) for r in tested)
    assert error <= 1.2 * plain, error / plain


def test_forecast_reads_nothing_of_the_tested_half_year(spark, tmp_dir):
    months = [D(2023 + m // 12, m % 12 + 1, 5) for m in range(24)]

    def forecasts(folder, late_quantity):
        base = write_tables(
            spark, f"{tmp_dir}/{folder}", categories=[{"category_id": 1}, {"category_id": 2}],
            products=[{"product_id": 7, "category_id": 1}],
            order_headers=[order(i, order_date=d) for i, d in enumerate(months)],
            order_details=[line(i, 7, 1.0, 10 if i < 18 else late_quantity) for i in range(24)])
        return [r.forecast_net_sales for r in trends.forecast_category_sales(spark, base).collect()]
    one, other = forecasts("a", 10), forecasts("b", 99)
    assert one[:6] == other[:6] and one[6:12] != other[6:12]
    assert one[12:] == [0.0] * 12


def test_price_response_of_three_products(spark, tmp_dir):
    # Product 1 sells a unit more for each 2 less in price; 2 has one price; 3 does not lie on a line.
    base = write_tables(spark, tmp_dir, order_details=[
        line(1, 1, 10.0, 1), line(2, 1, 8.0, 2), line(3, 1, 12.0, 3, discount=0.5), line(4, 1, 1.0, 0),
        line(5, 1, 1.0, 9, discount=1.5), line(1, 2, 5.0, 4), line(2, 2, 5.0, 6),
        line(1, 3, 1.0, 1), line(2, 3, 2.0, 3), line(3, 3, 3.0, 2)])
    got = {r.product_id: tuple(r)[1:] for r in trends.price_response(spark, base).collect()}
    assert got[1] == pytest.approx((3, 8.0, 2.0, -0.5, 0.0, -2.0), abs=1e-7)
    assert got[2] == (2, 5.0, 5.0, None, None, None)
    assert got[3] == pytest.approx((3, 2.0, 2.0, 0.5, 0.75 ** 0.5, 0.5))


def test_empty_tables_give_no_trends(spark, tmp_dir):
    base = write_tables(spark, tmp_dir + "/in", categories=[{"category_id": 1}])
    for report in (trends.restate_closed_months, trends.retention_cohorts, trends.basket_affinity,
                   trends.price_response,
                   trends.forecast_category_sales, mart.build_sales_mart):
        assert report(spark, base).count() == 0


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_mart_agrees_with_reports_and_keys_find_one_row(spark, tmp_dir, dataset):
    base = os.path.join(data_root(), dataset)
    facts = mart.build_sales_mart(spark, base, tmp_dir + "/mart")
    totals = facts.selectExpr("sum(gross_sales)", "sum(discount_amount)", "sum(net_sales)",
                              "sum(freight_share)").first()
    reports = (sales.sales_total, sales.sales_discount, sales.sales_net, logistics.logistics_total_freight)
    assert list(totals) == pytest.approx([r(spark, base).first()[0] for r in reports])
    for table, own, key in (("customers", "customer_id", "customer_key"),
                            ("employees", "employee_id", "employee_key"),
                            ("products", "product_id", "product_key"),
                            ("shippers", "shipper_id", "shipper_key")):
        rows = spark.read.parquet(f"{tmp_dir}/mart/{table}.parquet").withColumnRenamed(own, key)
        keyed = facts.where(f"{key} is not null").select(key)
        assert keyed.join(rows, key).count() == keyed.count()


def test_profile_matches_exact_counts(spark):
    base = os.path.join(data_root(), "odd")
    got = {(r.table_name, r.column_name): r for r in profile.profile_tables(spark, base).collect()}
    assert set(got) == {(t, c) for t in schemas.ALL_TABLES for c in schemas.column_names(t)}
    con = duck_for(base)
    for (table, column), r in got.items():
        rows, filled, different = con.execute(
            f"SELECT count(*), count({column}), count(DISTINCT {column}) FROM {table}").fetchone()
        assert (r.row_count, r.null_count) == (rows, rows - filled)
        assert abs(r.distinct_count - different) <= max(1, 0.05 * different), (table, column)


def test_profile_of_odd_values(spark):
    df = spark.createDataFrame([("", float("nan"), dt.date(2024, 1, 2)), ("né", 2.0, None), (None, 4.0, None)],
                               "s string, x double, d date")
    s, x, d = profile.table_profile(df, "made").collect()
    assert (s.null_count, s.distinct_count, s.max_length, s.min_value) == (1, 2, 2, None)
    assert (x.distinct_count, x.min_value, x.mean_value, x.max_value) == (3, 2.0, 3.0, 4.0)
    assert d.first_date == d.last_date == dt.date(2024, 1, 2) and d.max_length is None
