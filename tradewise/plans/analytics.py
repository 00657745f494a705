"""Analytics over the trade data: hierarchy rollups, approximate counts,
customer segments and order anomalies.

Thresholds that depend on the data (quartiles, high percentiles) come from
one distributed ``percentile_approx`` aggregation, a single row that is then
broadcast, so no per-customer or per-order data ever reaches the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewise.functions import measures as M
from tradewise.operators.hierarchy import ancestor_pairs
from tradewise.plans import common as C
from tradewise.session import ensure_checkpoint_dir
from tradewise.sources.tables import Tables


def employee_hierarchy_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each employee's own net sales and those of everyone reporting up to them.

    ``depth`` is the number of reports_to steps to the top (0 at the top),
    null when the chain loops or leaves the employee table.
    """
    t = Tables(spark, base_dir)
    emps = t.employees.select("employee_id", "reports_to")
    pairs = ancestor_pairs(emps, "employee_id", "reports_to")
    per_order = C.orders_with_totals(t, ["employee_id"], "net")
    own = (per_order.groupBy("employee_id").agg(F.sum("net").alias("own"))
           .join(emps.select("employee_id"), "employee_id"))
    own_all = emps.select("employee_id").join(own, "employee_id", "left").select(
        "employee_id", F.coalesce("own", F.lit(0.0)).alias("own"))
    members = (pairs.filter(F.col("node") != F.col("ancestor"))
               .select(F.col("ancestor").alias("employee_id"), F.col("node").alias("member"))
               .join(own_all.withColumnRenamed("employee_id", "member")
                     .withColumnRenamed("own", "member_own"), "member"))
    team = members.groupBy("employee_id").agg(F.sum("member_own").alias("below"),
                                              F.count(F.lit(1)).alias("below_n"))
    roots = emps.filter(F.col("reports_to").isNull()).select(
        F.col("employee_id").alias("ancestor"))
    to_root = (pairs.join(roots, "ancestor").groupBy("node")
               .agg(F.min("distance").alias("distance"))
               .withColumnRenamed("node", "employee_id"))
    depth = (F.when(F.col("reports_to").isNull(), F.lit(0))
             .otherwise(F.col("distance")).cast("int"))
    return (emps.join(own_all, "employee_id").join(team, "employee_id", "left")
            .join(to_root, "employee_id", "left")
            .select("employee_id", F.col("own").alias("own_net_sales"),
                    (F.col("own") + F.coalesce("below", F.lit(0.0))).alias("team_net_sales"),
                    (F.lit(1) + F.coalesce("below_n", F.lit(0))).cast("long").alias("team_size"),
                    depth.alias("depth"))
            .orderBy("employee_id"))


def approx_orders_by_country(spark: SparkSession, base_dir: str, lg_config_k: int = 14
                             ) -> DataFrame:
    """Per customer country: estimated distinct orders and exact net sales.

    Orders are summarised per customer as mergeable HLL sketches (the hot
    customer is one sketch after the partial aggregation), the sketches are
    joined to customers, and unioned per country.  ``lg_config_k`` = 14 gives
    a relative standard error near 0.8%.
    """
    t = Tables(spark, base_dir)
    per_order = C.orders_with_totals(t, ["customer_id"], "net")
    per_customer = per_order.groupBy("customer_id").agg(
        F.hll_sketch_agg("order_id", lg_config_k).alias("sketch"), F.sum("net").alias("net"))
    c = t.customers.select("customer_id", "country")
    return (per_customer.join(c, "customer_id").groupBy("country")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_orders"),
                 F.sum("net").alias("net_sales"))
            .orderBy(F.col("net_sales").desc(), F.col("country").asc_nulls_last()))


def _score(value: str, q: Column, higher_is_better: bool = True):
    """1-4 by the quartile cut points in the array ``q``."""
    v = F.col(value)
    above = (F.when(v > q[0], 1).otherwise(0) + F.when(v > q[1], 1).otherwise(0)
             + F.when(v > q[2], 1).otherwise(0))
    score = (F.lit(1) + above) if higher_is_better else (F.lit(4) - above)
    return F.when(v.isNotNull(), score)


def customer_segmentation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recency-frequency-monetary segments for every customer.

    Scores 1-4 come from the quartiles of recency (days since the last order,
    measured to the latest order date in the data), order count and net
    sales among buying customers; a null recency has no score.  Segments,
    first match wins: ``prospect`` (never ordered), ``champion`` (all scores
    >= 3), ``at_risk`` (recency <= 2 but frequency or spend >= 3), ``lost``
    (recency 1), ``new`` (recency 4, one order), ``promising`` (recency >= 3),
    else ``needs_attention``.

    The sums per customer are checkpointed: the latest date, the quartiles and
    the scores all read them, and the feeds merge once.
    """
    t = Tables(spark, base_dir)
    per_order = C.orders_with_totals(t, ["customer_id", "order_date"], "net")
    c = t.customers.select("customer_id", "company_name", "country")
    ensure_checkpoint_dir(spark)
    per_customer = per_order.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("net").alias("net_sales"),
        F.max("order_date").alias("last_order_date")).checkpoint()
    ref = per_customer.agg(F.max("last_order_date")).scalar()
    buyers = (per_customer.join(c.select("customer_id"), "customer_id", "left_semi")
              .withColumn("recency_days", F.datediff(ref, "last_order_date")))
    cuts = buyers.agg(F.struct(
        F.percentile_approx("recency_days", [0.25, 0.5, 0.75]).alias("r"),
        F.percentile_approx("orders", [0.25, 0.5, 0.75]).alias("f"),
        F.percentile_approx("net_sales", [0.25, 0.5, 0.75]).alias("m"))).scalar()
    # One reference to the cut points, so they are computed once.
    scored = buyers.withColumn("_cuts", cuts).select(
        "customer_id", "orders", "net_sales", "last_order_date", "recency_days",
        _score("recency_days", F.col("_cuts.r"), higher_is_better=False).alias("r_score"),
        _score("orders", F.col("_cuts.f")).alias("f_score"),
        _score("net_sales", F.col("_cuts.m")).alias("m_score"))
    out = c.join(scored, "customer_id", "left")
    r, f, m = F.col("r_score"), F.col("f_score"), F.col("m_score")
    segment = (F.when(F.col("orders").isNull(), "prospect")
               .when((r >= 3) & (f >= 3) & (m >= 3), "champion")
               .when((r <= 2) & ((f >= 3) | (m >= 3)), "at_risk")
               .when(r == 1, "lost")
               .when((r == 4) & (F.col("orders") == 1), "new")
               .when(r >= 3, "promising")
               .otherwise("needs_attention"))
    return out.select("customer_id", "company_name", "country",
                      F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
                      "net_sales", "last_order_date", "recency_days",
                      "r_score", "f_score", "m_score", segment.alias("segment"))


def anomaly_cuts(lines: DataFrame, orders: DataFrame,
                 high_quantile: float) -> tuple[Column, Column]:
    """The ``high_quantile`` of order freight and of line quantity, as scalar subqueries.

    ``percentile_approx`` keeps a bounded summary per partition (rank error
    at most count / 10000), so each cut costs one pass at any scale.
    """
    freight = orders.agg(F.percentile_approx(F.col("freight").cast("double"), high_quantile))
    qty = lines.agg(F.percentile_approx("quantity", high_quantile))
    return freight.scalar(), qty.scalar()


def order_anomaly_flags(spark: SparkSession, base_dir: str, high_quantile: float = 0.99,
                        max_delay_days: int = 30) -> DataFrame:
    """Current orders with at least one anomaly flag, for review.

    Flags: ``negative_freight``; ``high_freight`` (above the ``high_quantile``
    of freight); ``ship_before_order``; ``long_delay`` (shipped more than
    ``max_delay_days`` after the due date); ``bad_quantity`` (a line with
    quantity <= 0); ``bulk_quantity`` (a line above the ``high_quantile`` of
    line quantities); ``bad_discount`` (a discount outside [0, 1]);
    ``no_lines`` (an order with no current line).
    """
    t = Tables(spark, base_dir)
    lines = C.lines(t)
    per_order = lines.groupBy("order_id").agg(
        F.sum(F.col("quantity").cast("long")).alias("order_units"),
        F.max("quantity").alias("max_line_quantity"),
        F.min("quantity").alias("min_line_quantity"),
        F.count_if((F.col("discount") < 0) | (F.col("discount") > 1)).alias("bad_discounts"),
        F.sum(M.net()).alias("net_sales"))
    o = C.orders(t).select("order_id", "customer_id", "order_date", "required_date",
                           "shipped_date", F.col("freight").cast("double").alias("freight"))
    freight_cut, qty_cut = anomaly_cuts(lines, o, high_quantile)
    joined = (o.join(per_order, "order_id", "left")
              .withColumn("_freight_cut", freight_cut).withColumn("_qty_cut", qty_cut)
              .withColumn("delay_days", M.days_between("shipped_date", "required_date")))
    checks = [
        ("negative_freight", F.col("freight") < 0),
        ("high_freight", F.col("freight") > F.col("_freight_cut")),
        ("ship_before_order", F.col("shipped_date") < F.col("order_date")),
        ("long_delay", F.col("delay_days") > max_delay_days),
        ("bad_quantity", F.col("min_line_quantity") <= 0),
        ("bulk_quantity", F.col("max_line_quantity") > F.col("_qty_cut")),
        ("bad_discount", F.col("bad_discounts") > 0),
        ("no_lines", F.col("order_units").isNull()),
    ]
    flags = F.filter(F.array(*[F.when(c, F.lit(n)) for n, c in checks]),
                     lambda x: x.isNotNull())
    return (joined.withColumn("flags", flags)
            .filter(F.size("flags") > 0)
            .select("order_id", "customer_id", "order_date", "freight", "order_units",
                    "max_line_quantity", "delay_days", "net_sales", "flags",
                    F.size("flags").alias("flag_count")))


EMPLOYEE_HIERARCHY_SALES_SQL = C.CURRENT_STATE_SQL + """
, emp AS (SELECT employee_id, reports_to FROM employees),
own AS (
    SELECT e.employee_id, coalesce(sum(ln.net), 0) AS own
    FROM emp e LEFT JOIN co ON co.employee_id = e.employee_id
               LEFT JOIN ln ON ln.order_id = co.order_id
    GROUP BY 1
),
anc AS (
    WITH RECURSIVE a(node, ancestor) AS (
        SELECT employee_id, reports_to FROM emp WHERE reports_to IS NOT NULL
        UNION
        SELECT a.node, emp.reports_to FROM a JOIN emp ON a.ancestor = emp.employee_id
        WHERE emp.reports_to IS NOT NULL
    ) SELECT * FROM a
),
walk AS (
    WITH RECURSIVE w(node, ancestor, d) AS (
        SELECT employee_id, reports_to, 1 FROM emp WHERE reports_to IS NOT NULL
        UNION ALL
        SELECT w.node, emp.reports_to, w.d + 1 FROM w JOIN emp ON w.ancestor = emp.employee_id
        WHERE emp.reports_to IS NOT NULL AND w.d <= (SELECT count(*) FROM emp)
    ) SELECT * FROM w
),
depth AS (
    SELECT w.node AS employee_id, min(w.d) AS d FROM walk w
    JOIN emp r ON w.ancestor = r.employee_id AND r.reports_to IS NULL GROUP BY 1
),
team AS (
    SELECT anc.ancestor AS employee_id, sum(own.own) AS below, count(*) AS n
    FROM anc JOIN own ON own.employee_id = anc.node
    WHERE anc.node <> anc.ancestor GROUP BY 1
)
SELECT e.employee_id, own.own AS own_net_sales,
       own.own + coalesce(team.below, 0) AS team_net_sales,
       CAST(1 + coalesce(team.n, 0) AS BIGINT) AS team_size,
       CAST(CASE WHEN e.reports_to IS NULL THEN 0 ELSE depth.d END AS INTEGER) AS depth
FROM emp e JOIN own ON own.employee_id = e.employee_id
           LEFT JOIN team ON team.employee_id = e.employee_id
           LEFT JOIN depth ON depth.employee_id = e.employee_id
ORDER BY e.employee_id"""
