"""Chart reports on gross sales.

The charts use gross sales where the SQL reports use net, so each reuses the
measure-parameterised builder of its net twin.  ``gross_quarter_monthly_mean``
is what a bar chart of monthly rows shows per quarter (the mean), with the sum
beside it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewise.plans import common as C
from tradewise.plans.customers import _TOP_ANNUAL_SQL, country_share, top_customer_annual
from tradewise.plans.products import _TOP_CUSTOMER_FAVORITES_SQL, favorites_of_top_customers
from tradewise.plans.sales import by_country, by_employee, by_month
from tradewise.sources.tables import Tables


def gross_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gross sales by year, quarter and month of the order date."""
    return by_month(spark, base_dir, "gross", "total_sales")


def gross_quarter_monthly_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per (year, quarter): mean of the monthly gross totals present, and their sum."""
    monthly = gross_by_month(spark, base_dir)
    return (monthly.groupBy("year", "quarter")
            .agg(F.avg("total_sales").alias("mean_monthly_sales"),
                 F.sum("total_sales").alias("total_sales"))
            .orderBy(F.col("year").asc_nulls_last(), "quarter"))


def gross_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct orders and gross sales per customer country."""
    return by_country(spark, base_dir, "gross", "total_sales")


def gross_by_employee(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gross sales per employee, ranked."""
    return by_employee(spark, base_dir, "gross", "total_sales")


def gross_country_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Buying customers, gross sales and gross share of all lines per country."""
    return country_share(spark, base_dir, "gross")


def gross_top_customer_annual_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly line counts and gross sales of the five best customers by gross."""
    return top_customer_annual(spark, base_dir, "gross", "total_sales")


def gross_top_customer_favorites(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The most-bought product of each of the k customers with the highest gross."""
    return favorites_of_top_customers(Tables(spark, base_dir), "gross", k)


GROSS_BY_MONTH_SQL = C.CURRENT_STATE_SQL + """
SELECT CAST(year(co.order_date) AS INTEGER) AS year,
       CASE WHEN month(co.order_date) <= 3 THEN 'Q1' WHEN month(co.order_date) <= 6 THEN 'Q2'
            WHEN month(co.order_date) <= 9 THEN 'Q3' ELSE 'Q4' END AS quarter,
       CAST(month(co.order_date) AS INTEGER) AS month,
       sum(ln.gross) AS total_sales
FROM ln JOIN co ON ln.order_id = co.order_id
GROUP BY ALL ORDER BY 1, 2, 3"""

GROSS_QUARTER_MONTHLY_MEAN_SQL = C.CURRENT_STATE_SQL + """
, m AS (
    SELECT CAST(year(co.order_date) AS INTEGER) AS year,
           CASE WHEN month(co.order_date) <= 3 THEN 'Q1' WHEN month(co.order_date) <= 6 THEN 'Q2'
                WHEN month(co.order_date) <= 9 THEN 'Q3' ELSE 'Q4' END AS quarter,
           month(co.order_date) AS month, sum(ln.gross) AS total_sales
    FROM ln JOIN co ON ln.order_id = co.order_id GROUP BY ALL
)
SELECT year, quarter, avg(total_sales) AS mean_monthly_sales, sum(total_sales) AS total_sales
FROM m GROUP BY 1, 2 ORDER BY 1, 2"""

GROSS_BY_COUNTRY_SQL = C.CURRENT_STATE_SQL + """
SELECT cu.country, count(DISTINCT co.order_id) AS total_orders, sum(ln.gross) AS total_sales
FROM co JOIN customers cu ON co.customer_id = cu.customer_id
        JOIN ln ON ln.order_id = co.order_id
GROUP BY 1 ORDER BY total_sales DESC"""

GROSS_BY_EMPLOYEE_SQL = C.CURRENT_STATE_SQL + """
SELECT e.country AS office_country, e.employee_id AS employeeid,
       e.first_name || ' ' || e.last_name AS employee_name,
       e.title AS employee_title, e.city AS office_city, sum(ln.gross) AS total_sales
FROM co JOIN employees e ON co.employee_id = e.employee_id
        JOIN ln ON ln.order_id = co.order_id
GROUP BY 1, 2, 3, 4, 5 ORDER BY total_sales DESC"""

GROSS_COUNTRY_SHARE_SQL = C.CURRENT_STATE_SQL + """
SELECT cu.country, count(DISTINCT cu.customer_id) AS customer_count,
       sum(ln.gross) AS total_sales,
       sum(ln.gross) / NULLIF((SELECT sum(gross) FROM ln), 0) * 100 AS sales_percentage
FROM co JOIN customers cu ON co.customer_id = cu.customer_id
        JOIN ln ON ln.order_id = co.order_id
GROUP BY 1 ORDER BY total_sales DESC"""

GROSS_TOP_CUSTOMER_ANNUAL_SALES_SQL = _TOP_ANNUAL_SQL.replace("{m}", "gross").replace(
    "{out}", "total_sales")

GROSS_TOP_CUSTOMER_FAVORITES_SQL = _TOP_CUSTOMER_FAVORITES_SQL.replace("{m}", "gross")
