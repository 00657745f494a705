"""Logistics reports: freight, delivery status and speed, shippers, stock, suppliers.

Shippers are a fixed table of a handful of carriers, so it is broadcast;
per-shipper figures are therefore map-side lookups followed by one small
aggregation.  Supplier figures sum lines per product before joining products.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewise.functions import measures as M
from tradewise.operators.ranking import best_per_group, top_k
from tradewise.plans import common as C
from tradewise.sources.tables import Tables


def _qty() -> F.Column:
    return F.col("quantity").cast("long")


def _freight() -> F.Column:
    return F.col("freight").cast("double")


def _shippers(t: Tables) -> DataFrame:
    return F.broadcast(t.shippers.select(F.col("shipper_id").alias("ship_via"),
                                         F.col("company_name").alias("shipping_company")))


def logistics_total_freight(spark: SparkSession, base_dir: str) -> DataFrame:
    """Freight over current orders, each order once."""
    t = Tables(spark, base_dir)
    return C.orders(t).agg(F.sum(_freight()).alias("total_freight_cost"))


def logistics_average_freight(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean freight over current orders with a freight value."""
    t = Tables(spark, base_dir)
    return C.orders(t).agg(F.avg(_freight()).alias("average_freight"))


def logistics_on_time_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current orders shipped on or before their due date."""
    t = Tables(spark, base_dir)
    return C.orders(t).filter(M.on_time()).agg(F.count(F.lit(1)).alias("on_time_delivery_count"))


def logistics_late_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current orders shipped after their due date."""
    t = Tables(spark, base_dir)
    return C.orders(t).filter(M.late()).agg(F.count(F.lit(1)).alias("late_delivery_count"))


def logistics_undelivered_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current orders not shipped."""
    t = Tables(spark, base_dir)
    return C.orders(t).filter(M.unshipped()).agg(F.count(F.lit(1)).alias("not_delivered_count"))


def delivery_status(orders: DataFrame) -> DataFrame:
    """All, on-time, late and unshipped counts of an order table, in one row.

    Conditional sums, so the three status counts are null on an empty table.
    """
    def flag(c):
        return F.sum(F.when(c, 1).otherwise(0)).cast("long")
    return orders.agg(F.count(F.lit(1)).alias("total_order_number"),
                      flag(M.on_time()).alias("on_time_delivery_count"),
                      flag(M.late()).alias("late_delivery_count"),
                      flag(M.unshipped()).alias("not_delivered_count"))


def logistics_delivery_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of all, on-time, late and unshipped current orders."""
    return delivery_status(C.orders(Tables(spark, base_dir)))


def logistics_average_delivery_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean days from order to shipment, over orders with both dates."""
    t = Tables(spark, base_dir)
    return C.orders(t).agg(
        F.avg(M.days_between("shipped_date", "order_date")).alias("average_delivery_time"))


def logistics_shipper_monthly_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current orders per order month and shipping company."""
    t = Tables(spark, base_dir)
    return (C.orders(t).join(_shippers(t), "ship_via")
            .groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month"),
                     "shipping_company")
            .agg(F.count(F.lit(1)).alias("order_count"))
            .orderBy(F.col("year").asc_nulls_last(), F.col("month").asc_nulls_last(),
                     "shipping_company"))


def logistics_shipper_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line count, distinct orders and net sales per shipping company.

    ``order_count`` counts lines, as the original report does.
    """
    t = Tables(spark, base_dir)
    per_order = C.orders_with_totals(t, ["ship_via"], "net", line_count=True)
    return (per_order.join(_shippers(t), "ship_via")
            .groupBy("shipping_company")
            .agg(F.sum("lines").alias("order_count"),
                 F.count(F.lit(1)).alias("distinct_order_count"),
                 F.sum("net").alias("net_sales"))
            .orderBy(F.col("order_count").desc(), "shipping_company"))


def logistics_shipper_delivery_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean days to ship per shipping company, over shipped orders."""
    t = Tables(spark, base_dir)
    return (C.orders(t).filter(F.col("shipped_date").isNotNull())
            .join(_shippers(t), "ship_via")
            .groupBy("shipping_company")
            .agg(F.avg(M.days_between("shipped_date", "order_date"))
                 .alias("average_delivery_days"))
            .orderBy(F.col("average_delivery_days").asc_nulls_last(), "shipping_company"))


def logistics_stock_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Positive stock per category."""
    t = Tables(spark, base_dir)
    c = F.broadcast(t.categories.select("category_id", F.col("category_name").alias("category")))
    return (t.products.filter(F.col("unit_in_stock") > 0).join(c, "category_id")
            .groupBy("category_id", "category")
            .agg(F.sum(F.col("unit_in_stock").cast("long")).alias("total_units_in_stock"))
            .orderBy(F.col("total_units_in_stock").desc(), "category_id"))


def logistics_supplier_diversity(spark: SparkSession, base_dir: str,
                                 min_categories: int = 3) -> DataFrame:
    """Suppliers whose products span at least ``min_categories`` categories.

    Units sold cover all the supplier's products (0 when none sold).
    """
    t = Tables(spark, base_dir)
    p = t.products.select("product_id", "supplier_id", "category_id")
    cats = F.broadcast(t.categories.select("category_id"))
    diverse = (p.join(cats, "category_id").groupBy("supplier_id")
               .agg(F.count_distinct("category_id").alias("category_count"))
               .filter(F.col("category_count") >= min_categories))
    units = (C.product_totals(t, "q").join(p, "product_id")
             .groupBy("supplier_id").agg(F.sum("q").alias("units")))
    s = t.suppliers.select("supplier_id", "company_name")
    return (diverse.join(s, "supplier_id").join(units, "supplier_id", "left")
            .select("supplier_id", "company_name", "category_count",
                    F.coalesce("units", F.lit(0).cast("long")).alias("total_quantity"))
            .orderBy(F.col("category_count").desc(), "supplier_id"))


def logistics_top_suppliers(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The k suppliers with the most units sold."""
    t = Tables(spark, base_dir)
    p = t.products.select("product_id", "supplier_id")
    per_sup = (C.product_totals(t, "q").join(p, "product_id")
               .groupBy("supplier_id").agg(F.sum("q").alias("total_quantity_supplied")))
    s = t.suppliers.select("supplier_id", "company_name", "city")
    ranked = per_sup.join(s, "supplier_id").select(
        "supplier_id", "company_name", "city", "total_quantity_supplied")
    return top_k(ranked, "total_quantity_supplied", ["supplier_id"], k)


def logistics_shipper_delays(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean delay days and late-order count per shipper that was ever late."""
    t = Tables(spark, base_dir)
    return (C.orders(t).filter(M.late()).join(_shippers(t), "ship_via")
            .groupBy("shipping_company")
            .agg(F.avg(M.days_between("shipped_date", "required_date"))
                 .alias("average_delay_days"),
                 F.count(F.lit(1)).alias("delayed_orders"))
            .orderBy(F.col("average_delay_days").desc(), "shipping_company"))


def logistics_shipper_freight(spark: SparkSession, base_dir: str) -> DataFrame:
    """Freight per shipping company."""
    t = Tables(spark, base_dir)
    return (C.orders(t).join(_shippers(t), "ship_via")
            .groupBy("shipping_company").agg(F.sum(_freight()).alias("total_freight_cost"))
            .orderBy(F.col("total_freight_cost").desc_nulls_first(), "shipping_company"))


def logistics_shipper_top_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per shipper, every category whose units equal the shipper's maximum.

    Lines meet order carriers in one join on order_id and are summed per
    (carrier, product) before products and categories are joined.
    """
    t = Tables(spark, base_dir)
    o = C.orders(t).select("order_id", "ship_via")
    per = (C.lines(t).join(o, "order_id").groupBy("ship_via", "product_id")
           .agg(F.sum(_qty()).alias("q")))
    cat = (per.join(C.products_named(t), "product_id").join(_shippers(t), "ship_via")
           .groupBy(F.col("shipping_company").alias("shipper"),
                    F.col("category_name").alias("category"))
           .agg(F.sum("q").alias("total_quantity")))
    return (best_per_group(cat, ["shipper"], "total_quantity")
            .orderBy("shipper", F.col("total_quantity").desc(), "category"))


def logistics_stock_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every product with a stock band; negative or null stock has no band."""
    t = Tables(spark, base_dir)
    s = F.col("unit_in_stock")
    band = (F.when(s > 100, "high").when(s > 50, "moderate").when(s > 0, "low")
            .when(s == 0, "none"))
    return (t.products.select("product_id", "product_name", "unit_in_stock",
                              band.alias("availability"))
            .orderBy(s.desc_nulls_first(), "product_id"))


_CO = """
WITH co AS (
    SELECT * FROM order_headers
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY received_at DESC) = 1
)"""
_SH = " JOIN shippers sh ON co.ship_via = sh.shipper_id"

LOGISTICS_TOTAL_FREIGHT_SQL = _CO + """
SELECT sum(CAST(freight AS DOUBLE)) AS total_freight_cost FROM co"""

LOGISTICS_AVERAGE_FREIGHT_SQL = _CO + """
SELECT avg(CAST(freight AS DOUBLE)) AS average_freight FROM co"""

LOGISTICS_ON_TIME_COUNT_SQL = _CO + """
SELECT count(*) AS on_time_delivery_count FROM co WHERE shipped_date <= required_date"""

LOGISTICS_LATE_COUNT_SQL = _CO + """
SELECT count(*) AS late_delivery_count FROM co WHERE shipped_date > required_date"""

LOGISTICS_UNDELIVERED_COUNT_SQL = _CO + """
SELECT count(*) AS not_delivered_count FROM co WHERE shipped_date IS NULL"""

LOGISTICS_DELIVERY_STATUS_SQL = _CO + """
SELECT count(*) AS total_order_number,
       CAST(sum(CASE WHEN shipped_date <= required_date THEN 1 ELSE 0 END) AS BIGINT)
           AS on_time_delivery_count,
       CAST(sum(CASE WHEN shipped_date > required_date THEN 1 ELSE 0 END) AS BIGINT)
           AS late_delivery_count,
       CAST(sum(CASE WHEN shipped_date IS NULL THEN 1 ELSE 0 END) AS BIGINT)
           AS not_delivered_count
FROM co"""

LOGISTICS_AVERAGE_DELIVERY_TIME_SQL = _CO + """
SELECT avg(date_diff('day', order_date, shipped_date)) AS average_delivery_time FROM co"""

LOGISTICS_SHIPPER_MONTHLY_ORDERS_SQL = _CO + """
SELECT CAST(year(co.order_date) AS INTEGER) AS year,
       CAST(month(co.order_date) AS INTEGER) AS month,
       sh.company_name AS shipping_company, count(*) AS order_count
FROM co""" + _SH + """
GROUP BY 1, 2, 3 ORDER BY 1, 2, 3"""

LOGISTICS_SHIPPER_SALES_SQL = C.CURRENT_STATE_SQL + """
SELECT sh.company_name AS shipping_company, count(*) AS order_count,
       count(DISTINCT co.order_id) AS distinct_order_count, sum(ln.net) AS net_sales
FROM co""" + _SH + """ JOIN ln ON ln.order_id = co.order_id
GROUP BY 1 ORDER BY order_count DESC"""

LOGISTICS_SHIPPER_DELIVERY_TIME_SQL = _CO + """
SELECT sh.company_name AS shipping_company,
       avg(date_diff('day', co.order_date, co.shipped_date)) AS average_delivery_days
FROM co""" + _SH + """
WHERE co.shipped_date IS NOT NULL
GROUP BY 1 ORDER BY 2"""

LOGISTICS_STOCK_BY_CATEGORY_SQL = """
SELECT c.category_id, c.category_name AS category,
       CAST(sum(p.unit_in_stock) AS BIGINT) AS total_units_in_stock
FROM products p JOIN categories c ON p.category_id = c.category_id
WHERE p.unit_in_stock > 0
GROUP BY 1, 2 ORDER BY 3 DESC"""

LOGISTICS_SUPPLIER_DIVERSITY_SQL = C.CURRENT_STATE_SQL + """
, d AS (
    SELECT p.supplier_id, count(DISTINCT p.category_id) AS category_count
    FROM products p JOIN categories c ON p.category_id = c.category_id
    GROUP BY 1 HAVING count(DISTINCT p.category_id) >= 3
), u AS (
    SELECT p.supplier_id, sum(ln.quantity) AS units
    FROM ln JOIN products p ON ln.product_id = p.product_id GROUP BY 1
)
SELECT s.supplier_id, s.company_name, d.category_count,
       CAST(coalesce(u.units, 0) AS BIGINT) AS total_quantity
FROM d JOIN suppliers s ON d.supplier_id = s.supplier_id
       LEFT JOIN u ON u.supplier_id = d.supplier_id
ORDER BY category_count DESC"""

LOGISTICS_TOP_SUPPLIERS_SQL = C.CURRENT_STATE_SQL + """
SELECT s.supplier_id, s.company_name, s.city,
       CAST(sum(ln.quantity) AS BIGINT) AS total_quantity_supplied
FROM ln JOIN products p ON ln.product_id = p.product_id
        JOIN suppliers s ON p.supplier_id = s.supplier_id
GROUP BY 1, 2, 3 ORDER BY total_quantity_supplied DESC, supplier_id LIMIT 5"""

LOGISTICS_SHIPPER_DELAYS_SQL = _CO + """
SELECT sh.company_name AS shipping_company,
       avg(date_diff('day', co.required_date, co.shipped_date)) AS average_delay_days,
       count(*) AS delayed_orders
FROM co""" + _SH + """
WHERE co.shipped_date > co.required_date
GROUP BY 1 ORDER BY 2 DESC"""

LOGISTICS_SHIPPER_FREIGHT_SQL = _CO + """
SELECT sh.company_name AS shipping_company, sum(CAST(co.freight AS DOUBLE)) AS total_freight_cost
FROM co""" + _SH + """
GROUP BY 1 ORDER BY 2 DESC"""

LOGISTICS_SHIPPER_TOP_CATEGORY_SQL = C.CURRENT_STATE_SQL + """
, m AS (
    SELECT sh.company_name AS shipper, c.category_name AS category,
           CAST(sum(ln.quantity) AS BIGINT) AS total_quantity
    FROM co JOIN ln ON ln.order_id = co.order_id
            JOIN products p ON ln.product_id = p.product_id
            JOIN categories c ON p.category_id = c.category_id""" + _SH + """
    GROUP BY 1, 2
)
SELECT * FROM m
QUALIFY rank() OVER (PARTITION BY shipper ORDER BY total_quantity DESC) = 1
ORDER BY shipper, total_quantity DESC"""

LOGISTICS_STOCK_STATUS_SQL = """
SELECT product_id, product_name, unit_in_stock,
       CASE WHEN unit_in_stock > 100 THEN 'high' WHEN unit_in_stock > 50 THEN 'moderate'
            WHEN unit_in_stock > 0 THEN 'low' WHEN unit_in_stock = 0 THEN 'none' END
           AS availability
FROM products ORDER BY unit_in_stock DESC NULLS FIRST"""
