"""Customer reports: counts, top customers by year, country shares, delivery speed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradewise.functions import measures as M
from tradewise.operators.ranking import bottom_k, share_of, top_k
from tradewise.plans import common as C
from tradewise.plans.products import favorites_of_top_customers
from tradewise.plans.sales import top_customers
from tradewise.sources.tables import Tables


def customer_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct customer ids, including customers who never ordered."""
    t = Tables(spark, base_dir)
    return t.customers.agg(F.count_distinct("customer_id").alias("customer_count"))


def top_customer_annual(spark: SparkSession, base_dir: str, measure: str = "net",
                        out_col: str = "net_sales", k: int = 5) -> DataFrame:
    """Per (order year, company name) of the k best customers by ``measure``.

    ``order_count`` counts joined lines, as the original report does;
    ``distinct_order_count`` counts orders.  The k ids are broadcast and the
    orders of other customers are dropped by a semi join before aggregating.
    """
    t = Tables(spark, base_dir)
    top = top_customers(t, measure, k).select("customer_id", "company_name")
    per_order = C.orders_with_totals(t, ["customer_id", "order_date"], measure,
                                     line_count=True)
    rows = (per_order.join(F.broadcast(top), "customer_id")
            .groupBy(F.year("order_date").alias("year"),
                     F.col("company_name").alias("customer_name"))
            .agg(F.sum("lines").alias("order_count"),
                 F.count(F.lit(1)).alias("distinct_order_count"),
                 F.sum(measure).alias(out_col)))
    return rows.orderBy(F.col("year").asc_nulls_last(), F.col(out_col).desc_nulls_first(),
                        "customer_name")


def customer_top_annual_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly line counts and net sales of the five all-time best customers."""
    return top_customer_annual(spark, base_dir, "net", "net_sales")


def country_share(spark: SparkSession, base_dir: str, measure: str = "net") -> DataFrame:
    """Buying customers, sales and share of the all-lines total per country.

    With ``measure="net"`` the report keeps the original mixed share (country
    gross over total net, which can sum past 100) and adds the consistent
    ``net_sales_percentage``; with ``"gross"`` both sides use gross.

    Lines without a known order or customer count in the total only.  Left joins
    keep them as one more group, so the total comes from the country rows.
    """
    t = Tables(spark, base_dir)
    measures = ["net", "gross"] if measure == "net" else ["gross"]
    sums = [F.sum(m).alias(m) for m in measures]
    per_customer = (C.order_totals(t, *measures)
                    .join(C.orders(t).select("order_id", "customer_id"), "order_id", "left")
                    .groupBy("customer_id").agg(*sums))
    c = t.customers.select("customer_id", "country", F.lit(True).alias("_known"))
    joined = (per_customer.join(c, "customer_id", "left").groupBy("_known", "country")
              .agg(F.count(F.lit(1)).alias("customer_count"), *sums)
              .withColumn("_total", F.sum(measure).over(Window.partitionBy()))
              .filter("_known").withColumnRenamed("gross", "_gross"))
    if measure == "net":
        joined = joined.withColumnRenamed("net", "net_sales")
        out = joined.select("country", "customer_count", "net_sales",
                            share_of(F.col("_gross"), F.col("_total")).alias("sales_percentage"),
                            share_of(F.col("net_sales"), F.col("_total"))
                            .alias("net_sales_percentage"))
        by = "net_sales"
    else:
        out = joined.select("country", "customer_count", F.col("_gross").alias("total_sales"),
                            share_of(F.col("_gross"), F.col("_total"))
                            .alias("sales_percentage"))
        by = "total_sales"
    return out.orderBy(F.col(by).desc_nulls_first(), F.col("country").asc_nulls_last())


def customer_country_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Buying customers, net sales and sales share per customer country."""
    return country_share(spark, base_dir, "net")


def delivery_averages(t: Tables) -> DataFrame:
    """Mean delivery days per customer over shipped current orders.

    Orders are summed per customer_id first, so the hot customer is one row by
    the time it meets the customers table.
    """
    o = (C.orders(t).filter(F.col("shipped_date").isNotNull())
         .select("customer_id", M.days_between("shipped_date", "order_date").alias("d")))
    per = o.groupBy("customer_id").agg(F.sum("d").alias("s"), F.count("d").alias("n"))
    c = t.customers.select("customer_id", F.col("company_name").alias("customer_name"),
                           "country")
    return per.join(c, "customer_id").select(
        "customer_id", "customer_name", "country",
        F.try_divide(F.col("s").cast("double"), F.col("n")).alias("average_delivery_time"))


def delivery_extremes(t: Tables, k: int = 5) -> DataFrame:
    """The k fastest and k slowest customers, tagged with ``speed_group``."""
    avg = delivery_averages(t)
    fast = bottom_k(avg, "average_delivery_time", ["customer_id"], k)
    slow = top_k(avg, "average_delivery_time", ["customer_id"], k)
    return (fast.withColumn("speed_group", F.lit("fastest"))
            .unionByName(slow.withColumn("speed_group", F.lit("slowest"))))


def customer_delivery_extremes(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The fastest customers, then the slowest, by mean delivery days."""
    ext = delivery_extremes(Tables(spark, base_dir), k)
    d = F.col("average_delivery_time")
    order = F.when(F.col("speed_group") == "fastest", d).otherwise(-d)
    return (ext.orderBy("speed_group", order.asc_nulls_last(), "customer_id")
            .select("customer_id", "customer_name", "country", "average_delivery_time"))


def customer_delivery_extremes_split(spark: SparkSession, base_dir: str,
                                     k: int = 5) -> DataFrame:
    """The fastest and slowest customers, each row tagged with its side."""
    d = F.col("average_delivery_time")
    order = F.when(F.col("speed_group") == "fastest", d).otherwise(-d)
    return (delivery_extremes(Tables(spark, base_dir), k)
            .orderBy("speed_group", order.asc_nulls_last(), "customer_id"))


def customer_favorite_products(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The most-bought product of each of the k customers with the highest net sales."""
    return favorites_of_top_customers(Tables(spark, base_dir), "net", k)


_JOINED = """
FROM co JOIN customers cu ON co.customer_id = cu.customer_id
        JOIN ln ON ln.order_id = co.order_id"""

CUSTOMER_COUNT_SQL = """
SELECT count(DISTINCT customer_id) AS customer_count FROM customers"""

_TOP_ANNUAL_SQL = C.CURRENT_STATE_SQL + """
, top AS (
    SELECT cu.customer_id, sum(ln.{m}) AS v""" + _JOINED + """
    GROUP BY 1 ORDER BY v DESC, customer_id LIMIT 5
)
SELECT CAST(year(co.order_date) AS INTEGER) AS year, cu.company_name AS customer_name,
       count(*) AS order_count, count(DISTINCT co.order_id) AS distinct_order_count,
       sum(ln.{m}) AS {out}""" + _JOINED + """
WHERE cu.customer_id IN (SELECT customer_id FROM top)
GROUP BY 1, 2 ORDER BY year, {out} DESC"""

CUSTOMER_TOP_ANNUAL_SALES_SQL = _TOP_ANNUAL_SQL.replace("{m}", "net").replace(
    "{out}", "net_sales")

CUSTOMER_COUNTRY_SHARE_SQL = C.CURRENT_STATE_SQL + """
SELECT cu.country, count(DISTINCT cu.customer_id) AS customer_count,
       sum(ln.net) AS net_sales,
       sum(ln.gross) / NULLIF((SELECT sum(net) FROM ln), 0) * 100 AS sales_percentage,
       sum(ln.net) / NULLIF((SELECT sum(net) FROM ln), 0) * 100 AS net_sales_percentage
""" + _JOINED + """
GROUP BY 1 ORDER BY net_sales DESC"""

_DELIVERY_SQL = """
WITH co AS (
    SELECT * FROM order_headers
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY received_at DESC) = 1
), a AS (
    SELECT cu.customer_id, cu.company_name AS customer_name, cu.country,
           avg(date_diff('day', co.order_date, co.shipped_date)) AS average_delivery_time
    FROM co JOIN customers cu ON co.customer_id = cu.customer_id
    WHERE co.shipped_date IS NOT NULL
    GROUP BY 1, 2, 3
), f AS (
    SELECT *, 'fastest' AS speed_group FROM a
    ORDER BY average_delivery_time ASC NULLS LAST, customer_id LIMIT 5
), s AS (
    SELECT *, 'slowest' AS speed_group FROM a
    ORDER BY average_delivery_time DESC NULLS LAST, customer_id LIMIT 5
)"""

CUSTOMER_DELIVERY_EXTREMES_SQL = _DELIVERY_SQL + """
SELECT customer_id, customer_name, country, average_delivery_time
FROM (SELECT * FROM f UNION ALL SELECT * FROM s)"""

CUSTOMER_DELIVERY_EXTREMES_SPLIT_SQL = _DELIVERY_SQL + """
SELECT * FROM f UNION ALL SELECT * FROM s"""

CUSTOMER_FAVORITE_PRODUCTS_SQL = C.CURRENT_STATE_SQL + """
, top AS (
    SELECT cu.customer_id, cu.company_name, sum(ln.net) AS v""" + _JOINED + """
    GROUP BY 1, 2 ORDER BY v DESC, customer_id LIMIT 5
), per AS (
    SELECT top.customer_id, top.company_name, p.product_id, p.product_name, c.category_name,
           CAST(sum(ln.quantity) AS BIGINT) AS total_quantity
    FROM top JOIN co ON co.customer_id = top.customer_id
             JOIN ln ON ln.order_id = co.order_id
             JOIN products p ON ln.product_id = p.product_id
             JOIN categories c ON p.category_id = c.category_id
    GROUP BY 1, 2, 3, 4, 5
)
SELECT customer_id, company_name, product_name, category_name, total_quantity FROM per
QUALIFY row_number() OVER (PARTITION BY customer_id
                           ORDER BY total_quantity DESC, product_id) = 1
ORDER BY total_quantity DESC"""
