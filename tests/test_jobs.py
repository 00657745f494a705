"""Whole-table jobs: typed snapshot, cleaned snapshot, BI export, dump parsing.

Inputs are either the small dirty test copy or rows made up here.
"""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from builders import TS, line, order, write_tables
from conftest import data_root, rows_match
from tradewise import schemas
from tradewise.plans import cleaning, feeds, logistics, products, quality, sales, snapshot
from tradewise.plans.common import orders_with_totals, product_totals, shared_feed_state
from tradewise.plans.products import product_price_ranking
from tradewise.plans.sales import sales_by_country
from tradewise.sources import dump
from tradewise.sources.sinks import read_csv_report
from tradewise.sources.tables import SchemaMismatch, Tables, read_table


@pytest.fixture(scope="module")
def odd_dir():
    return os.path.join(data_root(), "odd")


def test_typed_snapshot_round_trip(spark, odd_dir, tmp_dir):
    counts = {r.table_name: r.row_count
              for r in snapshot.load_typed_snapshot(spark, odd_dir, tmp_dir).collect()}
    assert set(counts) == set(schemas.ALL_TABLES)
    for name in schemas.ALL_TABLES:
        a = read_table(spark, odd_dir, name)
        b = read_table(spark, tmp_dir, name)
        assert counts[name] == a.count()
        assert a.schema == b.schema
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_snapshot_never_overwrites_its_input(spark, odd_dir):
    with pytest.raises(ValueError):
        snapshot.load_typed_snapshot(spark, odd_dir, odd_dir)


def test_schema_mismatch_is_an_error(spark, tmp_dir):
    base = write_tables(spark, tmp_dir)
    # A shippers table whose id is stored as text (made up for the test).
    pq.write_table(pa.table({"shipper_id": pa.array(["1"]), "company_name": pa.array(["x"]),
                             "phone": pa.array([None], pa.string())}),
                   f"{base}/shippers.parquet")
    with pytest.raises(SchemaMismatch):
        read_table(spark, base, "shippers")
    pq.write_table(pa.table({"shipper_id": pa.array([1], pa.int64())}),
                   f"{base}/shippers.parquet")
    with pytest.raises(SchemaMismatch, match="missing column company_name"):
        snapshot.load_typed_snapshot(spark, base, f"{tmp_dir}/out")
    pq.write_table(pa.table({"shipper_id": pa.array([1], pa.int64()), "company_name": pa.array(["x"]),
                             "phone": pa.array([None], pa.string()), "fleet": pa.array([3])}),
                   f"{base}/shippers.parquet")
    with pytest.raises(SchemaMismatch, match="undeclared column fleet"):
        snapshot.load_typed_snapshot(spark, base, f"{tmp_dir}/out")


def test_clean_snapshot_accounts_for_every_row(spark, odd_dir, tmp_dir):
    rows = {r.table_name: r for r in
            snapshot.build_clean_snapshot(spark, odd_dir, tmp_dir).collect()}
    assert set(rows) == set(schemas.TRADE_TABLES)
    lines = feeds.merge_order_line_changes(spark, odd_dir, f"{tmp_dir}/m1").count()
    orders = feeds.merge_order_changes(spark, odd_dir, f"{tmp_dir}/m2").count()
    od, oh = rows["order_details"], rows["order_headers"]
    assert od.rows_out + od.rows_quarantined == lines
    assert oh.rows_out + oh.rows_quarantined == orders
    assert rows["customers"].rows_in == rows["customers"].rows_out
    cleaned = spark.read.parquet(f"{tmp_dir}/order_headers.parquet")
    assert cleaned.filter("ship_region IS NULL").count() == 0
    assert cleaned.filter("order_date IS NULL").count() == 0
    again = snapshot.build_clean_snapshot(spark, odd_dir, f"{tmp_dir}/again")
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, rows.values()))


def test_quarantine_reasons_follow_rule_order(spark, tmp_dir):
    base = write_tables(
        spark, tmp_dir,
        order_details=[line(1, 1, 1.0, 1), line(9, 1, 1.0, 0), line(1, 7, 1.0, 0),
                       line(1, 2, 1.0, 0), line(1, 3, 1.0, 1, 1.5), line(1, 4, 0.0, 1)],
        order_headers=[order(1)],
        products=[dict(product_id=i, product_name="p", discontinued=0) for i in range(1, 5)])
    got = {(r.order_id, r.product_id): r.reason
           for r in quality.quarantine_invalid_lines(spark, base, f"{tmp_dir}/q").collect()}
    assert got == {(9, 1): "unknown_order", (1, 7): "unknown_product", (1, 2): "bad_quantity",
                   (1, 3): "bad_discount", (1, 4): "bad_price"}
    valid = spark.read.parquet(f"{tmp_dir}/q/order_details").collect()
    assert [(r.order_id, r.product_id) for r in valid] == [(1, 1)]


def test_cleaning_writes_all_columns(spark, odd_dir, tmp_dir):
    cleaning.clean_employee_region(spark, odd_dir, tmp_dir)
    written = spark.read.parquet(tmp_dir)
    assert written.columns == schemas.column_names("employees")
    assert written.filter("region IS NULL").count() == 0


def test_export_writes_one_csv_per_report(spark, odd_dir, tmp_dir):
    reports = snapshot.BI_REPORTS[:4] + [sales_by_country]
    rows = {r.report_name: r.rows_written for r in snapshot.export_reports_for_bi(
        spark, odd_dir, tmp_dir, reports=reports, parallel=3).collect()}
    assert set(rows) == {r.__name__ for r in reports}
    for r in reports:
        assert rows[r.__name__] == r(spark, odd_dir).count()
        folder = f"{tmp_dir}/reports/{r.__name__}"
        first = sorted(p for p in os.listdir(folder) if p.endswith(".csv"))[0]
        with open(os.path.join(folder, first)) as f:
            assert f.readline().strip().split(",") == r(spark, odd_dir).columns


def test_export_counts_rows_whatever_their_text_holds(spark, tmp_dir):
    # Made-up product names with every character that CSV treats in its own way.
    names = ['plain', 'comma, and backslash\\', 'a "quoted" word', 'two\nlines', '\\"', "O'Hare"]
    base = write_tables(spark, f"{tmp_dir}/in", categories=[dict(category_id=1, category_name="Oils, fats\\")],
                        products=[dict(product_id=i, product_name=n, category_id=1, unit_price=1.0 + i,
                                       discontinued=0) for i, n in enumerate(names)])
    got = snapshot.export_reports_for_bi(spark, base, f"{tmp_dir}/out", reports=[product_price_ranking])
    assert [tuple(r) for r in got.collect()] == [("product_price_ranking", len(names))]
    report = product_price_ranking(spark, base)
    back = read_csv_report(spark, f"{tmp_dir}/out/reports/product_price_ranking", report.schema)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, report.collect()))


def test_export_snapshot_keeps_every_row_and_fills_regions(spark, odd_dir, tmp_dir):
    snapshot.export_reports_for_bi(spark, odd_dir, tmp_dir, reports=[sales_by_country])
    for name in schemas.TRADE_TABLES:
        given, kept = read_table(spark, odd_dir, name), read_table(spark, f"{tmp_dir}/snapshot", name)
        filled = {"region", "ship_region"} & set(given.columns)
        assert given.drop(*filled).exceptAll(kept.drop(*filled)).isEmpty() and given.count() == kept.count()
        assert name == "suppliers" or all(kept.where(f"{c} is null").isEmpty() for c in filled)


def test_shared_feed_state_gives_same_results(spark, odd_dir):
    plain = [tuple(r) for r in sales_by_country(spark, odd_dir).collect()]
    with shared_feed_state(spark, odd_dir):
        shared = [tuple(r) for r in sales_by_country(spark, odd_dir).collect()]
    ok, why = rows_match(plain, shared, ordered=True)
    assert ok, why


def test_shared_orders_come_with_their_totals(spark, odd_dir):
    def totals():
        return orders_with_totals(Tables(spark, odd_dir), ["customer_id"], "net", "gross", line_count=True)
    plain = totals().collect()
    with shared_feed_state(spark, odd_dir, without=["received_at", "ship_name"]):
        shared = totals()
        assert shared._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 1
        ok, why = rows_match(plain, shared.collect())
    assert ok, why


SUMMED_ONCE = [
    sales.sales_order_count, sales.sales_top_products, products.product_category_sales,
    products.product_price_extremes_share, products.product_top_by_quantity, products.product_top_discounted,
    products.product_discount_share, products.product_top_supplier_products,
    logistics.logistics_supplier_diversity, logistics.logistics_top_suppliers]


def test_reports_take_kept_sums_and_orders(spark, tmp_dir):
    # With missing ids and values, a line without an order, a corrected line and copies.
    base = write_tables(
        spark, tmp_dir, suppliers=[dict(supplier_id=1, company_name="Mill")],
        categories=[dict(category_id=i, category_name=f"c{i}") for i in range(1, 4)],
        products=[dict(product_id=i, product_name=f"p{i}", category_id=i, supplier_id=1, unit_price=2.0 * i,
                       discontinued=0) for i in range(1, 4)],
        order_headers=[order(1), order(1), order(2, received_at=TS(2024, 1, 2)), order(2), order(None)],
        order_details=[line(1, 1, 2.0, 3, 0.5), line(1, 1, 2.0, 3, 0.5), line(1, 2, 3.0, None), line(2, None, 5.0, 7),
                       line(2, 3, 4.0, 1), line(2, 3, 4.0, 6, 0.25, received_at=TS(2024, 1, 2)), line(9, 1, 1.0, 1)])
    plain = {r.__name__: r(spark, base).collect() for r in SUMMED_ONCE}
    assert plain["sales_order_count"] == [(2,)]
    with shared_feed_state(spark, base):
        for report in SUMMED_ONCE:
            ok, why = rows_match(plain[report.__name__], report(spark, base).collect(), ordered=True)
            assert ok, (report.__name__, why)
        counted, summed = (df._jdf.queryExecution().optimizedPlan().toString().split("InMemoryRelation")
                           for df in (sales.sales_order_count(spark, base), product_totals(Tables(spark, base), "q")))
        # The orders are counted from the kept ones, and the sums per product are read as they are.
        assert len(counted) > 1 and len(summed) > 1 and "Aggregate" not in summed[0]


def test_dump_literals(spark, tmp_dir):
    # Made-up dump lines: odd literals, a cut-off record and a wrong field count.
    lines = [
        "-- comment",
        "",
        "SET client_encoding = 'UTF8';",
        "INSERT INTO territories VALUES ('7', 'O''Hare, (Süd)', NULL);",
        "INSERT INTO territories VALUES ('8', 'NULL', 'a\\b');",
        "INSERT INTO territories VALUES ('9', '', 3);",
        "INSERT INTO territories VALUES ('10', 'Cut",
        "INSERT INTO territories VALUES ('11', 3);",
        "INSERT INTO employee_territories VALUES (2, '10');",
        "INSERT INTO territories VALUES ('12', 'x', 4)",
        "INSERT INTO territories VALUES ('13', 'x', 2.5);",
    ]
    base = write_tables(spark, tmp_dir, dump_lines=[
        dict(line_no=i, line=s) for i, s in enumerate(lines, start=1)])
    got = {r.line_no: (r.table_name, r.fields)
           for r in dump.ingest_sql_dump(spark, base, f"{tmp_dir}/out").collect()}
    assert got == {
        4: ("territories", ["7", "O'Hare, (Süd)", None]),
        5: ("territories", ["8", "NULL", "a\\b"]),
        6: ("territories", ["9", "", "3"]),
        9: ("employee_territories", ["2", "10"]),
        11: ("territories", ["13", "x", "2.5"]),
    }
    bad = {r.line_no: r.problem for r in spark.read.parquet(f"{tmp_dir}/out/quarantine").collect()}
    assert bad == {7: "malformed", 8: "wrong_field_count", 10: "malformed"}
    typed = {r.line_no: r.region_id for r in spark.read.parquet(f"{tmp_dir}/out/territories")
             .collect()}
    assert typed == {4: None, 5: None, 6: 3, 11: None}


def test_seven_value_record_splits_correctly(spark, tmp_dir):
    # The value list mixes commas in quotes, empty binary, doubled quotes and a float.
    text = "INSERT INTO sample VALUES (7, 'O''Hare, (Süd)', NULL, 'NULL', 9.80000019, '\\x', '');"
    base = write_tables(spark, tmp_dir, dump_lines=[dict(line_no=1, line=text)])
    row = dump.classify_lines(spark.read.parquet(f"{base}/dump_lines.parquet")).first()
    assert row.fields == ["7", "O'Hare, (Süd)", None, "NULL", "9.80000019", "\\x", ""]
    assert row.problem is None


def test_records_of_any_table_count(spark, tmp_dir):
    # Made-up records: a table without typed rows, numbers in every notation, a broken one.
    lines = ["INSERT INTO region VALUES (1, 'East');", "INSERT INTO rates VALUES (1e3, -.5, +2.);",
             "INSERT INTO region VALUES (1, 'East';"]
    base = write_tables(spark, tmp_dir, dump_lines=[dict(line_no=i, line=x) for i, x in enumerate(lines)])
    got = {r.line_no: (r.table_name, r.fields) for r in dump.ingest_sql_dump(
        spark, base, f"{tmp_dir}/out").collect()}
    assert got == {0: ("region", ["1", "East"]), 1: ("rates", ["1e3", "-.5", "+2."])}
