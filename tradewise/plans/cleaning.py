"""Cleaning: fill missing regions, then persist the cleaned table.

Cleaning is a pure projection (no row is added, dropped or reordered), so it
is idempotent: a filled region is never null, and a present region is kept.
Each job writes the full cleaned table to a new folder and returns the
report columns read back from what it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradewise.functions.regions import EMPLOYEE_REGION, fill_region
from tradewise.operators.current import current_orders
from tradewise.session import work_dir
from tradewise.sources.sinks import write_table
from tradewise.sources.tables import Tables


def clean_customers(customers: DataFrame) -> DataFrame:
    """Customers with a null region filled from the country."""
    return customers.withColumn("region", fill_region("region", "country"))


def clean_employees(employees: DataFrame, region: str = EMPLOYEE_REGION) -> DataFrame:
    """Employees with a null region set to ``region`` (empty strings are kept)."""
    return employees.fillna({"region": region})


def clean_orders(orders: DataFrame) -> DataFrame:
    """Orders with a null ship_region filled from ship_country."""
    return orders.withColumn("ship_region", fill_region("ship_region", "ship_country"))


def _persist(spark: SparkSession, df: DataFrame, job: str, out_dir: str | None,
             base_dir: str) -> DataFrame:
    path = write_table(df, out_dir or work_dir(spark, job), reading_from=base_dir)
    return spark.read.parquet(path)


def clean_customer_region(spark: SparkSession, base_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Write cleaned customers; return customer_id, country and filled region."""
    t = Tables(spark, base_dir)
    out = _persist(spark, clean_customers(t.customers), "clean_customer_region",
                   out_dir, base_dir)
    return out.select("customer_id", "country", "region")


def clean_employee_region(spark: SparkSession, base_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Write cleaned employees; return employee_id and filled region."""
    t = Tables(spark, base_dir)
    out = _persist(spark, clean_employees(t.employees), "clean_employee_region",
                   out_dir, base_dir)
    return out.select("employee_id", "region")


def clean_ship_region(spark: SparkSession, base_dir: str,
                      out_dir: str | None = None) -> DataFrame:
    """Write cleaned current orders; return order_id, ship_country, filled ship_region."""
    t = Tables(spark, base_dir)
    out = _persist(spark, clean_orders(current_orders(t.order_headers)), "clean_ship_region",
                   out_dir, base_dir)
    return out.select("order_id", "ship_country", "ship_region")


_FILL = """CASE WHEN {c} = 'Mexico' THEN 'MX' WHEN {c} = 'Argentina' THEN 'AR'
                WHEN {c} = 'UK' THEN 'London' ELSE 'EU' END"""

CLEAN_CUSTOMER_REGION_SQL = """
SELECT customer_id, country, coalesce(region, """ + _FILL.format(c="country") + """) AS region
FROM customers"""

CLEAN_EMPLOYEE_REGION_SQL = """
SELECT employee_id, coalesce(region, 'London') AS region FROM employees"""

CLEAN_SHIP_REGION_SQL = """
WITH co AS (
    SELECT * FROM order_headers
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY received_at DESC) = 1
)
SELECT order_id, ship_country,
       coalesce(ship_region, """ + _FILL.format(c="ship_country") + """) AS ship_region
FROM co"""
