"""Sales reports: totals, ratios, time series, rankings and breakdowns.

Each public report takes ``(spark, base_dir)`` and returns a lazy DataFrame.
The ``*_by`` variants take a ``measure`` (``net`` or ``gross``); the notebook's
gross reports reuse them.  Sorting follows the SQL convention of the
reports: ascending puts nulls last, descending puts them first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradewise.functions import measures as M
from tradewise.operators.ranking import top_k
from tradewise.plans import common as C
from tradewise.sources.tables import Tables


def _one_row(t: Tables, **aggs: F.Column) -> DataFrame:
    return C.lines(t).agg(*[a.alias(n) for n, a in aggs.items()])


def sales_total(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gross sales over all current lines (null when there are none)."""
    return _one_row(Tables(spark, base_dir), total_sales=F.sum(M.gross()))


def sales_order_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct orders in the order feed, including orders without lines."""
    t = Tables(spark, base_dir)
    return C.order_ids(t).agg(F.count_distinct("order_id").alias("order_count"))


def sales_quantity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units over all current lines."""
    return _one_row(Tables(spark, base_dir),
                    total_quantity_sold=F.sum(F.col("quantity").cast("long")))


def sales_discount(spark: SparkSession, base_dir: str) -> DataFrame:
    """Discount given over all current lines."""
    return _one_row(Tables(spark, base_dir), total_discount=F.sum(M.discount_amount()))


def sales_net(spark: SparkSession, base_dir: str) -> DataFrame:
    """Net sales (after discount) over all current lines."""
    return _one_row(Tables(spark, base_dir), net_sales=F.sum(M.net()))


def sales_discount_ratio(spark: SparkSession, base_dir: str) -> DataFrame:
    """Discount over gross, as a fraction; one scan for both sums."""
    df = _one_row(Tables(spark, base_dir), d=F.sum(M.discount_amount()),
                  g=F.sum(M.gross()))
    return df.select(F.try_divide("d", "g").alias("discount_percentage"))


def sales_net_income(spark: SparkSession, base_dir: str) -> DataFrame:
    """Net sales less freight.

    ``net_income`` charges an order's freight once per joined line, as the
    original report does; ``net_income_freight_once`` charges it once per order.
    """
    t = Tables(spark, base_dir)
    per_order = C.orders_with_totals(t, ["freight"], "net", line_count=True)
    freight = F.col("freight").cast("double")
    return per_order.agg(
        (F.sum("net") - F.sum(freight * F.col("lines"))).alias("net_income"),
        (F.sum("net") - F.sum(freight)).alias("net_income_freight_once"))


def by_month(spark: SparkSession, base_dir: str, measure: str = "net",
             out_col: str = "net_sales") -> DataFrame:
    """``measure`` by year, quarter label and month of the order date."""
    t = Tables(spark, base_dir)
    df = C.orders_with_totals(t, ["order_date"], measure)
    return (df.groupBy(F.year("order_date").alias("year"),
                       M.quarter_label().alias("quarter"),
                       F.month("order_date").alias("month"))
            .agg(F.sum(measure).alias(out_col))
            .orderBy(F.col("year").asc_nulls_last(), "quarter",
                     F.col("month").asc_nulls_last()))


def sales_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Net sales by year, quarter and month of the order date."""
    return by_month(spark, base_dir, "net", "net_sales")


def sales_quarterly_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarter-on-quarter growth within each year, in percent.

    The previous quarter is the preceding quarter present in the same year; a
    missing quarter is skipped, and growth is null when the previous value is
    null or zero.
    """
    t = Tables(spark, base_dir)
    df = C.orders_with_totals(t, ["order_date"], "net")
    q = (df.groupBy(F.year("order_date").alias("year"), M.quarter_label().alias("quarter"))
         .agg(F.sum("net").alias("net_sales")))
    w = Window.partitionBy("year").orderBy("quarter")
    prev = F.lag("net_sales").over(w)
    return (q.withColumn("previous_quarter_sales", prev)
            .withColumn("quarterlygrowthpercentage",
                        F.try_divide(F.col("net_sales") - F.col("previous_quarter_sales"),
                                     F.col("previous_quarter_sales")) * F.lit(100.0))
            .orderBy(F.col("year").asc_nulls_last(), "quarter"))


def sales_top_products(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The k (product name, category name) pairs with the highest net sales.

    Lines are summed per product_id first (the hot product collapses in the
    partial aggregation), then namesakes in one category merge.
    """
    t = Tables(spark, base_dir)
    per_product = C.product_totals(t, "n", "net")
    named = per_product.join(C.products_named(t), "product_id")
    pairs = (named.groupBy(F.col("product_name").alias("product"),
                           F.col("category_name").alias("category"))
             .agg(F.sum("n").alias("total_orders"), F.sum("net").alias("net_sales")))
    return top_k(pairs, "net_sales", ["product", "category"], k)


def customer_totals(t: Tables, *measures: str) -> DataFrame:
    """Per customer with joined lines: distinct orders, line count and ``measures``.

    Orders are unique after merging, so summing per-order counts gives the
    distinct order count without a distinct aggregate.  The hot customer is
    collapsed by the partial aggregation before the join to customers.
    """
    per_order = C.orders_with_totals(t, ["customer_id"], *measures, line_count=True)
    per_customer = (per_order.groupBy("customer_id")
                    .agg(F.count(F.lit(1)).alias("orders"), F.sum("lines").alias("lines"),
                         *[F.sum(m).alias(m) for m in measures]))
    c = t.customers.select("customer_id", "company_name", "country")
    return per_customer.join(c, "customer_id")


def top_customers(t: Tables, measure: str, k: int = 5) -> DataFrame:
    """The k customer_ids with the largest ``measure``, ties by id."""
    return top_k(customer_totals(t, measure), measure, ["customer_id"], k)


def sales_top_customers(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The k customers with the highest net sales and their distinct orders."""
    t = Tables(spark, base_dir)
    return top_customers(t, "net", k).select(
        "customer_id", "company_name", F.col("orders").alias("total_orders"),
        F.col("net").alias("net_sales"))


def by_country(spark: SparkSession, base_dir: str, measure: str = "net",
               out_col: str = "net_sales") -> DataFrame:
    """Distinct orders and ``measure`` per customer country (null is a group)."""
    t = Tables(spark, base_dir)
    return (customer_totals(t, measure).groupBy("country")
            .agg(F.sum("orders").alias("total_orders"), F.sum(measure).alias(out_col))
            .orderBy(F.col(out_col).desc_nulls_first(), F.col("country").asc_nulls_last()))


def sales_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct orders and net sales per customer country."""
    return by_country(spark, base_dir, "net", "net_sales")


def by_employee(spark: SparkSession, base_dir: str, measure: str = "net",
                out_col: str = "net_sales") -> DataFrame:
    """``measure`` per employee with sales, with office and name."""
    t = Tables(spark, base_dir)
    per_order = C.orders_with_totals(t, ["employee_id"], measure)
    per_emp = per_order.groupBy("employee_id").agg(F.sum(measure).alias(out_col))
    e = t.employees.select(
        F.col("country").alias("office_country"), "employee_id",
        F.concat("first_name", F.lit(" "), "last_name").alias("employee_name"),
        F.col("title").alias("employee_title"), F.col("city").alias("office_city"))
    return (per_emp.join(e, "employee_id")
            .select("office_country", F.col("employee_id").alias("employeeid"),
                    "employee_name", "employee_title", "office_city", out_col)
            .orderBy(F.col(out_col).desc_nulls_first(), "employeeid"))


def sales_by_employee(spark: SparkSession, base_dir: str) -> DataFrame:
    """Net sales per employee, ranked."""
    return by_employee(spark, base_dir, "net", "net_sales")


SALES_TOTAL_SQL = C.CURRENT_STATE_SQL + """
SELECT sum(gross) AS total_sales FROM ln"""

SALES_ORDER_COUNT_SQL = """
SELECT count(DISTINCT order_id) AS order_count FROM order_headers"""

SALES_QUANTITY_SQL = C.CURRENT_STATE_SQL + """
SELECT CAST(sum(quantity) AS BIGINT) AS total_quantity_sold FROM ln"""

SALES_DISCOUNT_SQL = C.CURRENT_STATE_SQL + """
SELECT sum(disc) AS total_discount FROM ln"""

SALES_NET_SQL = C.CURRENT_STATE_SQL + """
SELECT sum(net) AS net_sales FROM ln"""

SALES_DISCOUNT_RATIO_SQL = C.CURRENT_STATE_SQL + """
SELECT sum(disc) / NULLIF(sum(gross), 0) AS discount_percentage FROM ln"""

SALES_NET_INCOME_SQL = C.CURRENT_STATE_SQL + """
, j AS (SELECT ln.order_id, ln.net, CAST(co.freight AS DOUBLE) AS freight
        FROM ln JOIN co ON ln.order_id = co.order_id)
SELECT sum(net) - sum(freight) AS net_income,
       sum(net) - (SELECT sum(freight) FROM co
                   WHERE order_id IN (SELECT order_id FROM j)) AS net_income_freight_once
FROM j"""

SALES_BY_MONTH_SQL = C.CURRENT_STATE_SQL + """
SELECT CAST(year(co.order_date) AS INTEGER) AS year,
       CASE WHEN month(co.order_date) <= 3 THEN 'Q1' WHEN month(co.order_date) <= 6 THEN 'Q2'
            WHEN month(co.order_date) <= 9 THEN 'Q3' ELSE 'Q4' END AS quarter,
       CAST(month(co.order_date) AS INTEGER) AS month,
       sum(ln.net) AS net_sales
FROM ln JOIN co ON ln.order_id = co.order_id
GROUP BY ALL ORDER BY 1, 2, 3"""

SALES_QUARTERLY_GROWTH_SQL = C.CURRENT_STATE_SQL + """
, q AS (
    SELECT CAST(year(co.order_date) AS INTEGER) AS year,
           CASE WHEN month(co.order_date) <= 3 THEN 'Q1' WHEN month(co.order_date) <= 6 THEN 'Q2'
                WHEN month(co.order_date) <= 9 THEN 'Q3' ELSE 'Q4' END AS quarter,
           sum(ln.net) AS net_sales
    FROM ln JOIN co ON ln.order_id = co.order_id GROUP BY ALL
), g AS (
    SELECT *, lag(net_sales) OVER (PARTITION BY year ORDER BY quarter) AS previous_quarter_sales
    FROM q
)
SELECT year, quarter, net_sales, previous_quarter_sales,
       (net_sales - previous_quarter_sales) / NULLIF(previous_quarter_sales, 0) * 100
           AS quarterlygrowthpercentage
FROM g ORDER BY year, quarter"""

SALES_TOP_PRODUCTS_SQL = C.CURRENT_STATE_SQL + """
SELECT p.product_name AS product, c.category_name AS category,
       count(*) AS total_orders, sum(ln.net) AS net_sales
FROM ln JOIN products p ON ln.product_id = p.product_id
        JOIN categories c ON p.category_id = c.category_id
GROUP BY 1, 2 ORDER BY net_sales DESC, product, category LIMIT 5"""

SALES_TOP_CUSTOMERS_SQL = C.CURRENT_STATE_SQL + """
SELECT cu.customer_id, cu.company_name, count(DISTINCT co.order_id) AS total_orders,
       sum(ln.net) AS net_sales
FROM co JOIN customers cu ON co.customer_id = cu.customer_id
        JOIN ln ON ln.order_id = co.order_id
GROUP BY 1, 2 ORDER BY net_sales DESC, customer_id LIMIT 5"""

SALES_BY_COUNTRY_SQL = C.CURRENT_STATE_SQL + """
SELECT cu.country, count(DISTINCT co.order_id) AS total_orders, sum(ln.net) AS net_sales
FROM co JOIN customers cu ON co.customer_id = cu.customer_id
        JOIN ln ON ln.order_id = co.order_id
GROUP BY 1 ORDER BY net_sales DESC"""

SALES_BY_EMPLOYEE_SQL = C.CURRENT_STATE_SQL + """
SELECT e.country AS office_country, e.employee_id AS employeeid,
       e.first_name || ' ' || e.last_name AS employee_name,
       e.title AS employee_title, e.city AS office_city, sum(ln.net) AS net_sales
FROM co JOIN employees e ON co.employee_id = e.employee_id
        JOIN ln ON ln.order_id = co.order_id
GROUP BY 1, 2, 3, 4, 5 ORDER BY net_sales DESC"""
