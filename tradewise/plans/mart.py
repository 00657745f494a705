"""The sales mart: one fact table of order lines with its customer, employee, product and shipper tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradewise.functions import measures as M
from tradewise.plans import common as C
from tradewise.plans.cleaning import clean_customers, clean_employees
from tradewise.session import work_dir
from tradewise.sources.sinks import write_table
from tradewise.sources.tables import Tables, table_path


def one_per_key(df: DataFrame, key: str) -> DataFrame:
    """One row for each non-null key, the smallest of repeated ones, so that reruns agree."""
    rest = F.struct(*(c for c in df.columns if c != key))
    return (df.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(rest).alias("_rest"))
            .select(*(key if c == key else f"_rest.{c}" for c in df.columns)))


def sales_facts(t: Tables) -> DataFrame:
    """One row per current line, and one per current order without lines.

    An order's lines are counted where the merge has put them, before the join to the
    orders, so sharing out the freight costs no further shuffle. Keys without a row in
    their table are null.
    """
    lines = C.lines(t).select(
        "order_id", "product_id", "quantity", M.gross().alias("gross_sales"),
        M.discount_amount().alias("discount_amount"),
        F.count(F.lit(1)).over(Window.partitionBy("order_id")).alias("_lines"))
    orders = C.orders(t).select(
        "order_id", "customer_id", "employee_id", "ship_via", "order_date", "freight",
        F.when(M.unshipped(), "not_delivered").when(M.on_time(), "on_time")
        .when(M.late(), "late").alias("delivery_status"))
    facts = orders.join(lines, "order_id", "full")
    for table, own, column, key in (
            ("customers", "customer_id", "customer_id", "customer_key"),
            ("employees", "employee_id", "employee_id", "employee_key"),
            ("shippers", "shipper_id", "ship_via", "shipper_key"),
            ("products", "product_id", "product_id", "product_key")):
        known = t.table(table).select(F.col(own).alias(key)).distinct()
        facts = facts.join(known, F.col(column) == F.col(key), "left")
    gross, discount = (F.coalesce(c, F.lit(0.0)) for c in ("gross_sales", "discount_amount"))
    return facts.select(
        "order_id", "product_id", "customer_key", "employee_key", "shipper_key", "product_key",
        "order_date", "delivery_status", F.coalesce("quantity", F.lit(0)).alias("quantity"),
        gross.alias("gross_sales"), discount.alias("discount_amount"),
        (gross - discount).alias("net_sales"),
        (F.col("freight").cast("double") / F.coalesce("_lines", F.lit(1))).alias("freight_share"))


def named_products(t: Tables) -> DataFrame:
    """Products with the names of their category and supplier, null where unknown."""
    categories = one_per_key(t.categories.select("category_id", "category_name"), "category_id")
    suppliers = one_per_key(t.suppliers.select(
        "supplier_id", F.col("company_name").alias("supplier_name")), "supplier_id")
    return (one_per_key(t.products, "product_id").join(categories, "category_id", "left")
            .join(suppliers, "supplier_id", "left"))


def build_sales_mart(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the fact table ``sales`` and the tables its keys lead to; return the facts.

    ``customers`` and ``employees`` have their missing regions filled, ``products`` carry
    category and supplier names. Every key in ``sales`` finds one row in its table.
    """
    t = Tables(spark, base_dir)
    out = out_dir or work_dir(spark, "sales_mart")
    tables = {
        "customers": one_per_key(clean_customers(t.customers), "customer_id"),
        "employees": one_per_key(clean_employees(t.employees), "employee_id"),
        "products": named_products(t),
        "shippers": one_per_key(t.shippers, "shipper_id"),
        "sales": sales_facts(t),
    }
    for name, df in tables.items():
        write_table(df, table_path(out, name), reading_from=table_path(base_dir, name))
    return spark.read.parquet(table_path(out, "sales"))


BUILD_SALES_MART_SQL = C.CURRENT_STATE_SQL + """
, sized AS (SELECT *, count(*) OVER (PARTITION BY order_id) AS n FROM ln)
SELECT coalesce(co.order_id, s.order_id) AS order_id, s.product_id,
       CASE WHEN customer_id IN (SELECT customer_id FROM customers) THEN customer_id END AS customer_key,
       CASE WHEN employee_id IN (SELECT employee_id FROM employees) THEN employee_id END AS employee_key,
       CASE WHEN ship_via IN (SELECT shipper_id FROM shippers) THEN ship_via END AS shipper_key,
       CASE WHEN s.product_id IN (SELECT product_id FROM products) THEN s.product_id END AS product_key,
       order_date,
       CASE WHEN co.order_id IS NULL THEN NULL WHEN shipped_date IS NULL THEN 'not_delivered'
            WHEN shipped_date <= required_date THEN 'on_time'
            WHEN shipped_date > required_date THEN 'late' END AS delivery_status,
       coalesce(quantity, 0) AS quantity, coalesce(gross, 0) AS gross_sales,
       coalesce(disc, 0) AS discount_amount, coalesce(gross - disc, 0) AS net_sales,
       CAST(freight AS DOUBLE) / coalesce(n, 1) AS freight_share
FROM co FULL JOIN sized s ON co.order_id = s.order_id"""
