"""Hand-worked cases for prices, backlog, history, cube, purchasing, duplicates and forecasts.

Every table here is made up for the test.
"""

from __future__ import annotations

import os
import random

import pytest

from builders import D, TS, line, order, write_tables
from conftest import data_root
from tradewise.plans import cube, duplicates, history, prediction, purchasing, timelines
from tradewise.sources.tables import read_table

JOBS = [timelines.price_before_sale, timelines.open_order_backlog, history.build_order_history,
        cube.build_sales_cube, purchasing.plan_replenishment, duplicates.find_duplicate_customers,
        prediction.predict_customer_orders]


def rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_empty_tables_give_no_rows(spark, tmp_dir, job):
    assert rows(job(spark, write_tables(spark, tmp_dir))) == []


def test_price_before_sale_crosses_days_and_gaps(spark, tmp_dir):
    base = write_tables(
        spark, tmp_dir,
        order_headers=[order(3, order_date=D(2024, 1, 1)), order(1, order_date=D(2024, 1, 2)),
                       order(2, order_date=D(2024, 1, 2)), order(4, order_date=D(2025, 6, 1)), order(5, order_date=None)],
        order_details=[line(3, 7, 4.0, 1), line(1, 7, 5.0, -1), line(2, 7, 0.0, 1), line(4, 7, 3.0, 1), line(5, 7, 9.0, 1)])
    assert rows(timelines.price_before_sale(spark, base)) == [
        (1, 7, D(2024, 1, 2), 5.0, D(2024, 1, 1), 4.0, 0.25), (2, 7, D(2024, 1, 2), 0.0, D(2024, 1, 2), 5.0, -1.0),
        (3, 7, D(2024, 1, 1), 4.0, None, None, None), (4, 7, D(2025, 6, 1), 3.0, D(2024, 1, 2), 0.0, None)]


def test_backlog_counts_each_day(spark, tmp_dir):
    day = [D(2024, 3, i) for i in range(1, 7)]
    base = write_tables(
        spark, tmp_dir,
        order_headers=[order(1, order_date=day[0], required_date=day[1], shipped_date=day[3]),
                       order(2, order_date=day[1], required_date=None, shipped_date=day[2]),
                       order(3, order_date=day[2], required_date=day[0], shipped_date=day[4]),
                       order(4, order_date=day[5], shipped_date=day[5])],
        order_details=[line(1, 1, 0.1, 1), line(1, 2, 0.2, 1), line(3, 1, 1e6, 3)])
    got = [(r.day.day, r.open_orders, r.overdue_orders, round(r.open_net_sales, 6))
           for r in timelines.open_order_backlog(spark, base).orderBy("day").collect()]
    assert got == [(1, 1, 0, 0.3), (2, 2, 0, 0.3), (3, 2, 2, 3000000.3), (4, 1, 1, 3000000.0), (5, 0, 0, 0.0),
                   (6, 0, 0, 0.0)]


def test_history_is_the_same_however_the_feed_arrives(spark, tmp_dir):
    rnd = random.Random(5)
    feed = [order(o, freight=float(rnd.randrange(2)), received_at=TS(2024, 1, 1 + d))
            for o in range(12) for d in range(rnd.randrange(1, 9))]
    whole = rows(history.build_order_history(spark, write_tables(spark, f"{tmp_dir}/all", order_headers=feed)))
    rnd.shuffle(feed)
    first = write_tables(spark, f"{tmp_dir}/first", order_headers=feed[:20])
    history.build_order_history(spark, first, f"{tmp_dir}/h0")
    for i, part in enumerate([feed[15:40], feed[40:], feed[40:], feed[:5]]):
        batch = read_table(spark, write_tables(spark, f"{tmp_dir}/b{i}", order_headers=part), "order_headers")
        stored = history.add_versions(spark, f"{tmp_dir}/h{i}", batch, f"{tmp_dir}/h{i + 1}")
    assert rows(history.periods(stored)) == whole
    for day in (1, 4, 30):
        latest = {r["order_id"]: r["freight"] for r in sorted(feed, key=lambda r: r["received_at"])
                  if r["received_at"] <= TS(2024, 1, day)}
        known = history.orders_as_of(stored, TS(2024, 1, day)).collect()
        assert len(known) == len(latest) and {r.order_id: r.freight for r in known} == latest


def test_late_version_splits_a_period(spark, tmp_dir):
    base = write_tables(spark, f"{tmp_dir}/in", order_headers=[
        order(1, freight=1.0, received_at=TS(2024, 1, 1)), order(1, freight=1.0, received_at=TS(2024, 1, 3))])
    history.build_order_history(spark, base, f"{tmp_dir}/h")
    late = read_table(spark, write_tables(spark, f"{tmp_dir}/late", order_headers=[
        order(1, freight=2.0, received_at=TS(2024, 1, 2))]), "order_headers")
    stored = history.add_versions(spark, f"{tmp_dir}/h", late, f"{tmp_dir}/h2")
    got = [(r.freight, r.valid_from.day, r.valid_to and r.valid_to.day)
           for r in history.periods(stored).orderBy("valid_from").collect()]
    assert got == [(1.0, 1, 2), (2.0, 2, 3), (1.0, 3, None)]


def test_copies_and_versions_without_a_time_are_stored_once(spark, tmp_dir):
    one = order(1, freight=1.0, received_at=TS(2024, 1, 1))
    feed = [one, one, order(1, freight=5.0, received_at=None), order(1, freight=2.0, received_at=TS(2024, 1, 2)),
            order(2, received_at=None), order(2, received_at=None), one | dict(order_id=None), one | dict(order_id=None)]
    base = write_tables(spark, f"{tmp_dir}/in", order_headers=feed)
    got = [(r.order_id, r.freight, r.valid_from.day, r.valid_to and r.valid_to.day)
           for r in history.build_order_history(spark, base, f"{tmp_dir}/h").orderBy("order_id", "valid_from").collect()]
    assert got == [(None, 1.0, 1, None), (1, 1.0, 1, 2), (1, 2.0, 2, None)]
    assert spark.read.parquet(f"{tmp_dir}/h").count() == 5


def test_cube_counts_an_order_once_per_subtotal(spark, tmp_dir):
    base = write_tables(
        spark, tmp_dir, customers=[dict(customer_id="QUVEX", company_name="Quvex", country="Peru")],
        categories=[dict(category_id=1, category_name="Fish"), dict(category_id=2, category_name="Tea")],
        products=[dict(product_id=i, product_name="p", category_id=i, discontinued=0) for i in (1, 2)],
        order_headers=[order(1, order_date=D(2024, 5, 9)), order(2, "OTHER", order_date=None)],
        order_details=[line(1, 1, 1.0, 2), line(1, 2, 1.0, 3), line(2, 1, 1.0, 4)])
    cells = {tuple(r)[:6]: tuple(r)[6:] for r in cube.build_sales_cube(spark, base).collect()}
    quarter = D(2024, 4, 1)
    assert cells[(None, None, None, True, True, True)] == (2, 9, 9.0)
    assert cells[("Peru", None, None, False, True, True)] == (1, 5, 5.0)
    assert cells[(None, "Fish", None, True, False, True)] == (2, 6, 6.0)
    assert cells[(None, None, None, False, True, False)] == (1, 4, 4.0)
    assert cells[("Peru", "Tea", quarter, False, False, False)] == (1, 3, 3.0)


def test_replenishment_covers_recent_sales(spark, tmp_dir):
    def product(i, **kw):
        return dict(product_id=i, product_name=f"p{i}", supplier_id=1, discontinued=0, **kw)
    base = write_tables(
        spark, tmp_dir, suppliers=[dict(supplier_id=1, company_name="Mill")],
        products=[product(1, unit_in_stock=2, unit_on_order=1, reorder_level=5), product(2), product(3, unit_in_stock=9),
                  product(4, unit_in_stock=-4) | dict(supplier_id=8)],
        order_headers=[order(1, order_date=D(2024, 4, 1)), order(2, order_date=D(2024, 1, 3)),
                       order(3, order_date=D(2024, 1, 2))],
        order_details=[line(1, 1, 1.0, 10), line(2, 1, 1.0, 20), line(3, 1, 1.0, 40), line(1, 2, 1.0, -3)])
    assert rows(purchasing.plan_replenishment(spark, base)) == [
        (1, "Mill", 1, "p1", 3, 5, 30, 32), (8, None, 4, "p4", -4, 0, 0, 4)]


def test_duplicate_names_ignore_case_and_punctuation(spark, tmp_dir):
    names = [("A", "Müller & Co.", "Peru"), ("B", "MÜLLERCO", " peru "), ("C", "Muller & Co", "Peru"),
             ("D", "Müller & Co.", "Chile"), ("E", "Müller Cor", "Peru"), ("F", "ab", "Peru"), ("G", "AB", "Peru"),
             ("H", None, "Peru"), ("I", "Müller & Co.", None)]
    base = write_tables(spark, tmp_dir, customers=[
        dict(customer_id=i, company_name=n, country=c) for i, n, c in names])
    # "müllerco" and "müllercor" share 6 of 7 sequences.
    assert rows(duplicates.find_duplicate_customers(spark, base)) == [
        ("A", "B", 1.0), ("A", "E", 6 / 7), ("B", "E", 6 / 7)]


@pytest.mark.parametrize("least", [0.6, 0.25])
def test_similar_names_are_those_of_comparing_all(spark, tmp_dir, monkeypatch, least):
    monkeypatch.setattr(duplicates, "BLOCK", 3)
    rnd = random.Random(3)
    names = ["aaa", "aaaa", "aaab", "aab", "𝒳éñ", "𝒳éñ𝒳"] + [
        "".join(rnd.choices(["ka", "lo", "mi", "é", "x", "trading"], k=rnd.randrange(2, 7))) for _ in range(150)]
    ids = {f"C{i:03}": n for i, n in enumerate(names) if len(n) > 2}
    base = write_tables(spark, tmp_dir, customers=[
        dict(customer_id=i, company_name=n, country="Peru") for i, n in ids.items()])
    held = {i: {n[k:k + 3] for k in range(len(n) - 2)} for i, n in ids.items()}
    pairs = {(a, b): len(held[a] & held[b]) / len(held[a] | held[b]) for a in ids for b in ids if a < b}
    assert rows(duplicates.find_duplicate_customers(spark, base, least)) == [
        (a, b, s) for (a, b), s in sorted(pairs.items()) if s >= least]


def test_names_are_compared_in_many_tasks(spark, tmp_dir, monkeypatch):
    monkeypatch.setattr(duplicates, "NAMES_PER_PART", 10)
    base = write_tables(spark, tmp_dir, customers=[
        dict(customer_id=f"C{i}", company_name=f"Trading {i}", country="Peru") for i in range(400)])
    found = duplicates.find_duplicate_customers(spark, base)
    assert found.rdd.getNumPartitions() >= 40


@pytest.mark.parametrize("scale, most", [("sf0.01", 1.1), ("sf0.1", 0.97)])
def test_forecast_beats_one_chance_for_all(spark, scale, most):
    """``most``: the allowed error, as a share of the error of the customers' mean chance."""
    seen = prediction.predict_customer_orders(spark, os.path.join(data_root(), scale)).where("ordered is not null")
    outcome = "cast(ordered as double)"
    mean = seen.selectExpr(f"avg({outcome})").first()[0]
    ours, plain = seen.selectExpr(f"avg(power(test_probability - {outcome}, 2))", f"avg(power({mean} - {outcome}, 2))").first()
    assert ours <= most * plain


def test_forecast_test_does_not_see_the_orders_it_predicts(spark, tmp_dir):
    early = [order(i, f"C{i % 7}", D(2024, 1 + i % 5, 1 + i % 28)) for i in range(60)]
    names = [dict(customer_id=f"C{i}", company_name="x") for i in range(8)]
    last = order(100, "C7", D(2024, 7, 30))
    found = []
    for i, more in enumerate([[last], [last, *(order(200 + i, f"C{i}", D(2024, 7, 5 + i)) for i in range(4))]]):
        base = write_tables(spark, f"{tmp_dir}/{i}", customers=names, order_headers=[*early, *more])
        found.append({r.customer_id: (r.test_probability, r.ordered) for r in
                      prediction.predict_customer_orders(spark, base).collect()})
    assert {c: p for c, (p, _) in found[0].items()} == {c: p for c, (p, _) in found[1].items()}
    assert found[0]["C7"] == (None, None) and found[0]["C1"][1] is False and found[1]["C1"][1] is True
