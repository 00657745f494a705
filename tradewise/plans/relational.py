"""Small queries that each isolate one relational operator of the report workload.

The reports are built from a few dozen relational operators: projections,
filters with three-valued logic, inner, composite, left, conditional-left and
semi joins, one-row totals, conditional and distinct aggregates, two-level
aggregates, ``lag`` and ``row_number`` windows, sorts, top-k, unions and
scalar functions on dates and strings.  Each query here exercises one of them
on the trade tables (the current versions of the feeds), so its semantics,
null handling in particular, can be checked on its own against plain SQL.
Every one is a Spark built-in; nothing here wraps a Python function.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradewise.functions import measures as M
from tradewise.operators.ranking import bottom_k, first_per_group, share_of
from tradewise.plans import common as C
from tradewise.sources.tables import Tables


def _units_per_product(t: Tables) -> DataFrame:
    return C.lines(t).groupBy("product_id").agg(F.sum("quantity").alias("total_quantity"))


def _units_by_month(t: Tables) -> DataFrame:
    per_order = C.lines(t).groupBy("order_id").agg(F.sum("quantity").alias("units"))
    o = C.orders(t).select("order_id", "order_date")
    return (per_order.join(o, "order_id")
            .groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month"))
            .agg(F.sum("units").alias("total_quantity")))


# Projections, filters and predicates

def project_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products with columns selected and renamed."""
    return Tables(spark, base_dir).products.select(
        F.col("product_name").alias("product"), F.col("unit_price").alias("price"),
        "category_id")


def late_costly_orders(spark: SparkSession, base_dir: str, min_freight: float = 50
                       ) -> DataFrame:
    """Current orders shipped late at ``min_freight`` or more; unknown dates and freight drop out."""
    return (C.orders(Tables(spark, base_dir))
            .filter((F.col("shipped_date") > F.col("required_date"))
                    & (F.col("freight") >= min_freight))
            .select("order_id", "shipped_date", "required_date", "freight"))


def unshipped_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current orders with no shipped date."""
    return (C.orders(Tables(spark, base_dir)).filter(F.col("shipped_date").isNull())
            .select("order_id", "order_date", "required_date"))


def first_quarter_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current orders placed in January, February or March of any year."""
    return (C.orders(Tables(spark, base_dir))
            .filter(F.month("order_date").isin(1, 2, 3)).select("order_id", "order_date"))


def order_flag_logic(spark: SparkSession, base_dir: str, costly: float = 50) -> DataFrame:
    """Per current order, ``late AND costly`` and ``late OR costly``; either can be unknown."""
    late = F.col("shipped_date") > F.col("required_date")
    is_costly = F.col("freight") > costly
    return C.orders(Tables(spark, base_dir)).select(
        "order_id", (late & is_costly).alias("late_and_costly"),
        (late | is_costly).alias("late_or_costly"))


def freight_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    """Freight band per current order; a negative or missing freight has no band."""
    f = F.col("freight")
    band = F.when(f > 100, "high").when(f > 20, "medium").when(f >= 0, "low")
    return C.orders(Tables(spark, base_dir)).select("order_id", band.alias("freight_band"))


def orders_above_average_freight(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current orders whose freight is above the mean freight (a reused named result)."""
    o = C.orders(Tables(spark, base_dir)).select(
        "order_id", F.col("freight").cast("double").alias("freight"))
    mean = o.agg(F.avg("freight")).scalar()
    return o.filter(F.col("freight") > mean)


# Joins

def line_product_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current lines with their product and category names (three-way inner join)."""
    t = Tables(spark, base_dir)
    p = t.products.select("product_id", "product_name", "category_id")
    cat = t.categories.select("category_id", "category_name")
    return (C.lines(t).select("order_id", "product_id", "quantity")
            .join(p, "product_id").join(cat, "category_id")
            .select("order_id", "product_id", "product_name", "category_name", "quantity"))


def dearest_products_per_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products priced at their category's top price: a join on (category, price)."""
    p = Tables(spark, base_dir).products.select(
        "category_id", "product_id", "product_name", "unit_price")
    top = p.groupBy("category_id").agg(F.max("unit_price").alias("unit_price"))
    return (p.join(top, ["category_id", "unit_price"])
            .select("category_id", "product_id", "product_name", "unit_price"))


def products_with_units_sold(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every product with its units sold; null for a product never sold."""
    t = Tables(spark, base_dir)
    return (t.products.select("product_id", "product_name")
            .join(_units_per_product(t), "product_id", "left")
            .select("product_id", "product_name", "total_quantity"))


def discounted_line_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per product, its discounted current lines, 0 if none.

    Lines are counted before the join, so a product on many lines is one row in it.
    """
    t = Tables(spark, base_dir)
    counted = (C.lines(t).filter(F.col("discount") > 0).groupBy("product_id")
               .agg(F.count(F.lit(1)).alias("n")))
    return t.products.join(counted, "product_id", "left").select(
        "product_id", "product_name", F.coalesce("n", F.lit(0)).alias("discounted_lines"))


def category_unit_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units per category and their percent of all units sold (a one-row total).

    Units of unknown products count in the total: a left join keeps them as one
    more group, so the total is taken over the category rows.
    """
    t = Tables(spark, base_dir)
    p = t.products.select("product_id", "category_id", F.lit(True).alias("_known"))
    per = (_units_per_product(t).join(p, "product_id", "left").groupBy("_known", "category_id")
           .agg(F.sum("total_quantity").alias("total_quantity"))
           .withColumn("_total", F.sum("total_quantity").over(Window.partitionBy())))
    return per.filter("_known").select(
        "category_id", "total_quantity",
        share_of(F.col("total_quantity"), F.col("_total")).alias("share_of_units"))


def latest_orders_per_customer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current orders on their customer's latest order date: a two-column semi join."""
    o = C.orders(Tables(spark, base_dir)).select("order_id", "customer_id", "order_date")
    latest = o.groupBy("customer_id").agg(F.max("order_date").alias("order_date"))
    return o.join(latest, ["customer_id", "order_date"], "left_semi").select(
        "order_id", "customer_id", "order_date")


# Aggregations

def line_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units and gross sales over all current lines."""
    return C.lines(Tables(spark, base_dir)).agg(
        F.sum("quantity").alias("total_quantity"), F.sum(M.gross()).alias("total_sales"))


def average_freight(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean freight of the current orders whose freight is known."""
    return C.orders(Tables(spark, base_dir)).agg(
        F.avg(F.col("freight").cast("double")).alias("average_freight"))


def latest_order_date_per_customer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest order date of each customer id (null id is a group)."""
    return (C.orders(Tables(spark, base_dir)).groupBy("customer_id")
            .agg(F.max("order_date").alias("last_order_date")))


def order_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current orders, and those with a shipped date (count of rows and of values)."""
    return C.orders(Tables(spark, base_dir)).agg(
        F.count(F.lit(1)).alias("orders"), F.count("shipped_date").alias("shipped_orders"))


def country_distinct_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per customer country: distinct customers and orders beside total freight."""
    t = Tables(spark, base_dir)
    o = C.orders(t).select("order_id", "customer_id", "freight")
    return (o.join(t.customers.select("customer_id", "country"), "customer_id")
            .groupBy("country").agg(F.count_distinct("customer_id").alias("customers"),
                                    F.count_distinct("order_id").alias("orders"),
                                    F.sum("freight").alias("total_freight")))


def shipper_late_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Late orders per shipper id as a conditional sum (null if none) and count (0)."""
    return (C.orders(Tables(spark, base_dir)).groupBy("ship_via")
            .agg(F.sum(F.when(M.late(), 1)).alias("late_orders_sum"),
                 F.count_if(M.late()).alias("late_orders_count")))


def units_by_year_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units sold grouped by expressions: year and month of the order date."""
    return _units_by_month(Tables(spark, base_dir))


def supplier_category_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct (supplier, category) pairs of the product list."""
    return Tables(spark, base_dir).products.select("supplier_id", "category_id").distinct()


def busy_countries(spark: SparkSession, base_dir: str, min_orders: int = 10) -> DataFrame:
    """Countries whose customers placed at least ``min_orders`` orders.

    Orders are counted per customer first, then summed per country, and the
    country totals are filtered.
    """
    t = Tables(spark, base_dir)
    per_customer = C.orders(t).groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders"))
    return (per_customer.join(t.customers.select("customer_id", "country"), "customer_id")
            .groupBy("country").agg(F.count(F.lit(1)).alias("buying_customers"),
                                    F.sum("orders").alias("orders"))
            .filter(F.col("orders") >= min_orders))


# Window functions

def monthly_units_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units per month beside the previous month's units of the same year."""
    w = Window.partitionBy("year").orderBy("month")
    return _units_by_month(Tables(spark, base_dir)).withColumn(
        "previous_month_units", F.lag("total_quantity").over(w))


def top_product_per_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """The one product with the most units in each category; ties by product id."""
    t = Tables(spark, base_dir)
    per = _units_per_product(t).join(t.products.select("product_id", "category_id"),
                                     "product_id")
    return first_per_group(per, ["category_id"], "total_quantity", ["product_id"]).select(
        "category_id", "product_id", "total_quantity")


# Sorts, limits and set operations

def products_sorted(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products by category (nulls last), then price descending (nulls first), then id."""
    return (Tables(spark, base_dir).products
            .select("product_id", "product_name", "category_id", "unit_price")
            .orderBy(F.col("category_id").asc_nulls_last(),
                     F.col("unit_price").desc_nulls_first(), F.col("product_id").asc_nulls_last()))


def cheapest_products(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The k cheapest products by list price (nulls last), ties by product id."""
    p = Tables(spark, base_dir).products.select("product_id", "product_name", "unit_price")
    return bottom_k(p, "unit_price", ["product_id"], k)


def all_party_countries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Countries of customers and suppliers, concatenated with duplicates kept."""
    t = Tables(spark, base_dir)
    return (t.customers.select("country", F.lit("customer").alias("party"))
            .unionByName(t.suppliers.select("country", F.lit("supplier").alias("party"))))


# Scalar functions

def employee_full_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """First and last name joined by a space; null if either is null."""
    return Tables(spark, base_dir).employees.select(
        "employee_id", F.concat("first_name", F.lit(" "), "last_name").alias("employee_name"))


def order_date_parts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Year and month of each current order's date."""
    return C.orders(Tables(spark, base_dir)).select(
        "order_id", F.year("order_date").alias("year"), F.month("order_date").alias("month"))


def order_quarters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarter label of each current order; a null date falls through to Q4."""
    return C.orders(Tables(spark, base_dir)).select(
        "order_id", M.quarter_label().alias("quarter"))


def order_delivery_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole days from order to shipment per current order (null if unshipped)."""
    return C.orders(Tables(spark, base_dir)).select(
        "order_id", M.days_between("shipped_date", "order_date").alias("delivery_days"))


def line_amounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gross, net and discount over gross per current line; the ratio is null at 0 gross."""
    return C.lines(Tables(spark, base_dir)).select(
        "order_id", "product_id", M.gross().alias("gross"), M.net().alias("net"),
        F.try_divide(M.discount_amount(), M.gross()).alias("discount_ratio"))


def product_units_or_zero(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every product with its units sold, 0 for a product never sold."""
    t = Tables(spark, base_dir)
    return (t.products.select("product_id", "product_name")
            .join(_units_per_product(t), "product_id", "left")
            .select("product_id", "product_name",
                    F.coalesce("total_quantity", F.lit(0)).alias("total_quantity")))


# DuckDB statements stating each query's result over the same tables.
_CL = """cl AS (
    SELECT * FROM order_details
    QUALIFY row_number() OVER (PARTITION BY order_id, product_id ORDER BY received_at DESC) = 1
)"""
_CO = """co AS (
    SELECT * FROM order_headers
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY received_at DESC) = 1
)"""
_UNITS = """units AS (SELECT product_id, sum(quantity) AS total_quantity FROM cl GROUP BY 1)"""
_BY_MONTH = """per_order AS (SELECT order_id, sum(quantity) AS units FROM cl GROUP BY 1),
by_month AS (
    SELECT year(co.order_date) AS year, month(co.order_date) AS month,
           sum(units) AS total_quantity
    FROM per_order JOIN co ON per_order.order_id = co.order_id GROUP BY 1, 2
)"""

PROJECT_PRODUCTS_SQL = """
SELECT product_name AS product, unit_price AS price, category_id FROM products"""

LATE_COSTLY_ORDERS_SQL = f"""WITH {_CO}
SELECT order_id, shipped_date, required_date, freight FROM co
WHERE shipped_date > required_date AND freight >= 50"""

UNSHIPPED_ORDERS_SQL = f"""WITH {_CO}
SELECT order_id, order_date, required_date FROM co WHERE shipped_date IS NULL"""

FIRST_QUARTER_ORDERS_SQL = f"""WITH {_CO}
SELECT order_id, order_date FROM co WHERE month(order_date) IN (1, 2, 3)"""

ORDER_FLAG_LOGIC_SQL = f"""WITH {_CO}
SELECT order_id, (shipped_date > required_date) AND (freight > 50) AS late_and_costly,
       (shipped_date > required_date) OR (freight > 50) AS late_or_costly
FROM co"""

FREIGHT_BANDS_SQL = f"""WITH {_CO}
SELECT order_id, CASE WHEN freight > 100 THEN 'high' WHEN freight > 20 THEN 'medium'
                      WHEN freight >= 0 THEN 'low' END AS freight_band
FROM co"""

ORDERS_ABOVE_AVERAGE_FREIGHT_SQL = f"""WITH {_CO},
f AS (SELECT order_id, CAST(freight AS DOUBLE) AS freight FROM co),
mean AS (SELECT avg(freight) AS mean_freight FROM f)
SELECT f.order_id, f.freight FROM f, mean WHERE f.freight > mean.mean_freight"""

LINE_PRODUCT_CATEGORIES_SQL = f"""WITH {_CL}
SELECT cl.order_id, cl.product_id, p.product_name, c.category_name, cl.quantity
FROM cl JOIN products p ON cl.product_id = p.product_id
JOIN categories c ON p.category_id = c.category_id"""

DEAREST_PRODUCTS_PER_CATEGORY_SQL = """
WITH top AS (SELECT category_id, max(unit_price) AS unit_price FROM products GROUP BY 1)
SELECT p.category_id, p.product_id, p.product_name, p.unit_price
FROM products p JOIN top ON p.category_id = top.category_id AND p.unit_price = top.unit_price"""

PRODUCTS_WITH_UNITS_SOLD_SQL = f"""WITH {_CL}, {_UNITS}
SELECT p.product_id, p.product_name, units.total_quantity
FROM products p LEFT JOIN units ON p.product_id = units.product_id"""

DISCOUNTED_LINE_COUNTS_SQL = f"""WITH {_CL}
SELECT p.product_id, p.product_name, count(cl.order_id) AS discounted_lines
FROM products p LEFT JOIN cl ON p.product_id = cl.product_id AND cl.discount > 0
GROUP BY p.product_id, p.product_name"""

CATEGORY_UNIT_SHARE_SQL = f"""WITH {_CL}, {_UNITS},
per AS (
    SELECT p.category_id, sum(units.total_quantity) AS total_quantity
    FROM units JOIN products p ON units.product_id = p.product_id GROUP BY 1
)
SELECT per.category_id, per.total_quantity,
       CAST(per.total_quantity AS DOUBLE) / NULLIF(t.total, 0) * 100 AS share_of_units
FROM per CROSS JOIN (SELECT sum(quantity) AS total FROM cl) t"""

LATEST_ORDERS_PER_CUSTOMER_SQL = f"""WITH {_CO}
SELECT order_id, customer_id, order_date FROM co
WHERE (customer_id, order_date) IN (SELECT customer_id, max(order_date) FROM co GROUP BY 1)"""

LINE_TOTALS_SQL = f"""WITH {_CL}
SELECT sum(quantity) AS total_quantity, sum(CAST(unit_price AS DOUBLE) * quantity) AS total_sales
FROM cl"""

AVERAGE_FREIGHT_SQL = f"""WITH {_CO}
SELECT avg(CAST(freight AS DOUBLE)) AS average_freight FROM co"""

LATEST_ORDER_DATE_PER_CUSTOMER_SQL = f"""WITH {_CO}
SELECT customer_id, max(order_date) AS last_order_date FROM co GROUP BY 1"""

ORDER_COUNTS_SQL = f"""WITH {_CO}
SELECT count(*) AS orders, count(shipped_date) AS shipped_orders FROM co"""

COUNTRY_DISTINCT_COUNTS_SQL = f"""WITH {_CO}
SELECT c.country, count(DISTINCT co.customer_id) AS customers,
       count(DISTINCT co.order_id) AS orders, sum(co.freight) AS total_freight
FROM co JOIN customers c ON co.customer_id = c.customer_id GROUP BY 1"""

SHIPPER_LATE_COUNTS_SQL = f"""WITH {_CO}
SELECT ship_via, sum(CASE WHEN shipped_date > required_date THEN 1 END) AS late_orders_sum,
       count(*) FILTER (WHERE shipped_date > required_date) AS late_orders_count
FROM co GROUP BY 1"""

UNITS_BY_YEAR_MONTH_SQL = f"""WITH {_CL}, {_CO}, {_BY_MONTH}
SELECT year, month, total_quantity FROM by_month"""

SUPPLIER_CATEGORY_PAIRS_SQL = """
SELECT DISTINCT supplier_id, category_id FROM products"""

BUSY_COUNTRIES_SQL = f"""WITH {_CO},
per_customer AS (SELECT customer_id, count(*) AS orders FROM co GROUP BY 1)
SELECT c.country, count(*) AS buying_customers, sum(pc.orders) AS orders
FROM per_customer pc JOIN customers c ON pc.customer_id = c.customer_id
GROUP BY 1 HAVING sum(pc.orders) >= 10"""

MONTHLY_UNITS_CHANGE_SQL = f"""WITH {_CL}, {_CO}, {_BY_MONTH}
SELECT year, month, total_quantity,
       lag(total_quantity) OVER (PARTITION BY year ORDER BY month) AS previous_month_units
FROM by_month"""

TOP_PRODUCT_PER_CATEGORY_SQL = f"""WITH {_CL}, {_UNITS}
SELECT category_id, product_id, total_quantity FROM (
    SELECT p.category_id, units.product_id, units.total_quantity,
           row_number() OVER (PARTITION BY p.category_id
                              ORDER BY units.total_quantity DESC NULLS LAST,
                                       units.product_id ASC NULLS LAST) AS rn
    FROM units JOIN products p ON units.product_id = p.product_id
) WHERE rn = 1"""

PRODUCTS_SORTED_SQL = """
SELECT product_id, product_name, category_id, unit_price FROM products
ORDER BY category_id ASC NULLS LAST, unit_price DESC NULLS FIRST, product_id ASC NULLS LAST"""

CHEAPEST_PRODUCTS_SQL = """
SELECT product_id, product_name, unit_price FROM products
ORDER BY unit_price ASC NULLS LAST, product_id ASC NULLS LAST LIMIT 5"""

ALL_PARTY_COUNTRIES_SQL = """
SELECT country, 'customer' AS party FROM customers
UNION ALL
SELECT country, 'supplier' AS party FROM suppliers"""

EMPLOYEE_FULL_NAMES_SQL = """
SELECT employee_id, first_name || ' ' || last_name AS employee_name FROM employees"""

ORDER_DATE_PARTS_SQL = f"""WITH {_CO}
SELECT order_id, year(order_date) AS year, month(order_date) AS month FROM co"""

ORDER_QUARTERS_SQL = f"""WITH {_CO}
SELECT order_id, CASE WHEN month(order_date) <= 3 THEN 'Q1' WHEN month(order_date) <= 6 THEN 'Q2'
                      WHEN month(order_date) <= 9 THEN 'Q3' ELSE 'Q4' END AS quarter
FROM co"""

ORDER_DELIVERY_DAYS_SQL = f"""WITH {_CO}
SELECT order_id, shipped_date - order_date AS delivery_days FROM co"""

LINE_AMOUNTS_SQL = f"""WITH {_CL},
g AS (
    SELECT order_id, product_id, CAST(unit_price AS DOUBLE) * quantity AS gross,
           CAST(discount AS DOUBLE) AS d
    FROM cl
)
SELECT order_id, product_id, gross, gross * (1 - d) AS net,
       CASE WHEN gross = 0 THEN NULL ELSE gross * d / gross END AS discount_ratio
FROM g"""

PRODUCT_UNITS_OR_ZERO_SQL = f"""WITH {_CL}, {_UNITS}
SELECT p.product_id, p.product_name, coalesce(units.total_quantity, 0) AS total_quantity
FROM products p LEFT JOIN units ON p.product_id = units.product_id"""
