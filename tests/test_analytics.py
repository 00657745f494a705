"""Analytics jobs without fixed SQL, checked against brute-force pandas versions.

The brute force reads the small dirty test copy (nulls, repeats, repeated keys)
with pandas, merges the feeds by sorting, and applies the documented rules row
by row.  Buyer quartiles use the lower empirical quantile, which Spark's
percentile_approx returns exactly for a few hundred values; the anomaly job's
high percentiles are checked to lie within the summary's rank bound and are
then reused by the brute force.
"""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest

from conftest import data_root
from tradewise.plans import analytics, sales
from tradewise.plans import common as C
from tradewise.sources.tables import Tables


@pytest.fixture(scope="module")
def odd_dir():
    return os.path.join(data_root(), "odd")


def _frame(base, name):
    return pd.read_parquet(f"{base}/{name}.parquet")


def _current(df, keys):
    return df.sort_values("received_at").drop_duplicates(keys, keep="last")


def _per_order(base):
    lines = _current(_frame(base, "order_details"), ["order_id", "product_id"])
    lines = lines.assign(net=lines.unit_price.astype("float64") * lines.quantity
                         * (1 - lines.discount.astype("float64")))
    orders = _current(_frame(base, "order_headers"), ["order_id"])
    for c in ("order_date", "required_date", "shipped_date"):
        orders[c] = pd.to_datetime(orders[c])
    per = lines.groupby("order_id").agg(net=("net", "sum"), units=("quantity", "sum"),
                                        max_q=("quantity", "max"), min_q=("quantity", "min"))
    return lines, orders, per


def _lower_quantile(values, p):
    v = np.sort(np.asarray([x for x in values if x is not None and not pd.isna(x)]))
    return v[max(0, math.ceil(p * len(v)) - 1)]


def test_segmentation_matches_brute_force(spark, odd_dir):
    _, orders, per = _per_order(odd_dir)
    customers = _frame(odd_dir, "customers")
    joined = per.join(orders.set_index("order_id")[["customer_id", "order_date"]], how="inner")
    ref = joined.order_date.dropna().max()
    known = set(customers.customer_id)
    buyers = (joined[joined.customer_id.isin(known)].groupby("customer_id")
              .agg(orders=("net", "size"), net_sales=("net", "sum"),
                   last=("order_date", "max")))
    buyers["recency"] = [None if pd.isna(d) else (ref - d).days for d in buyers["last"]]
    cuts = {c: [_lower_quantile(buyers[c], p) for p in (0.25, 0.5, 0.75)]
            for c in ("recency", "orders", "net_sales")}

    def score(v, qs, higher=True):
        if v is None or pd.isna(v):
            return None
        above = sum(v > q for q in qs)
        return 1 + above if higher else 4 - above

    got = {r.customer_id: r for r in analytics.customer_segmentation(spark, odd_dir).collect()}
    assert set(got) == set(customers.customer_id)
    for cid, b in buyers.iterrows():
        r = got[cid]
        assert r.orders == b.orders
        assert r.net_sales == pytest.approx(b.net_sales, rel=1e-9)
        assert r.r_score == score(b.recency, cuts["recency"], higher=False)
        assert r.f_score == score(b.orders, cuts["orders"])
        assert r.m_score == score(b.net_sales, cuts["net_sales"])
    for cid in known - set(buyers.index):
        assert got[cid].segment == "prospect" and got[cid].orders == 0


def _rank_bounded(values, p, got, accuracy=10_000):
    v = np.sort(np.asarray([x for x in values if not pd.isna(x)], dtype="float64"))
    slack = math.ceil(len(v) / accuracy) + 1
    rank = math.ceil(p * len(v)) - 1
    return v[max(0, rank - slack)] <= got <= v[min(len(v) - 1, rank + slack)]


def test_anomaly_flags_match_brute_force(spark, odd_dir):
    lines, orders, per = _per_order(odd_dir)
    bad_disc = lines[(lines.discount < 0) | (lines.discount > 1)].order_id.unique()
    t = Tables(spark, odd_dir)
    cuts = analytics.anomaly_cuts(C.lines(t), C.orders(t), 0.99)
    freight_cut, qty_cut = spark.range(1).select(*cuts).first()
    assert _rank_bounded(orders.freight, 0.99, freight_cut)
    assert _rank_bounded(lines.quantity, 0.99, qty_cut)
    want = {}
    for o in orders.itertuples():
        p = per.loc[o.order_id] if o.order_id in per.index else None
        delay = (None if pd.isna(o.shipped_date) or pd.isna(o.required_date)
                 else (o.shipped_date - o.required_date).days)
        flags = [name for name, hit in [
            ("negative_freight", not pd.isna(o.freight) and o.freight < 0),
            ("high_freight", not pd.isna(o.freight) and float(o.freight) > freight_cut),
            ("ship_before_order", not pd.isna(o.shipped_date) and not pd.isna(o.order_date)
             and o.shipped_date < o.order_date),
            ("long_delay", delay is not None and delay > 30),
            ("bad_quantity", p is not None and p.min_q <= 0),
            ("bulk_quantity", p is not None and p.max_q > qty_cut),
            ("bad_discount", o.order_id in set(bad_disc)),
            ("no_lines", p is None),
        ] if hit]
        if flags:
            want[o.order_id] = flags
    got = {r.order_id: r.flags for r in analytics.order_anomaly_flags(spark, odd_dir).collect()}
    assert got == want


def test_approx_orders_close_to_exact(spark):
    base = os.path.join(data_root(), "sf0.01")
    exact = {r.country: (r.total_orders, r.net_sales)
             for r in sales.sales_by_country(spark, base).collect()}
    got = analytics.approx_orders_by_country(spark, base).collect()
    assert {r.country for r in got} == set(exact)
    for r in got:
        n, net = exact[r.country]
        assert abs(r.approx_orders - n) <= 0.05 * n
        assert r.net_sales == pytest.approx(net, rel=1e-9)
