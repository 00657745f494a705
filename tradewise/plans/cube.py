"""The sales cube behind drill-down dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewise.functions import measures as M
from tradewise.plans.common import CURRENT_STATE_SQL, lines, orders
from tradewise.session import work_dir
from tradewise.sources.sinks import write_table
from tradewise.sources.tables import Tables

SUMS = ("order_count", "quantity", "net_sales")


def build_sales_cube(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Orders, units and net sales by customer country, product category and quarter, with all subtotals.

    An order has one country and one quarter but may have several categories, so its count
    adds up along the first two only. Lines are therefore summed once per order and
    category, and once per order. All subtotals follow from the sums of these two, which are
    as small as the cube itself; no distinct count runs over the lines. The cube is written
    as a table.
    """
    t = Tables(spark, base_dir)
    categories = t.products.join(F.broadcast(t.categories), "category_id").select("product_id", "category_name")
    per_category = (lines(t).select("order_id", "product_id", "quantity", M.measure("net").alias("net"))
                    .join(categories, "product_id", "left").groupBy("order_id", "category_name")
                    .agg(F.sum("quantity").alias("quantity"), F.sum("net").alias("net_sales")))
    quarter = F.trunc("order_date", "quarter").alias("quarter_start")
    dated = orders(t).select("order_id", "customer_id", quarter)
    countries = t.customers.select("customer_id", "country")

    def cells(sums: DataFrame, *keys: str) -> DataFrame:
        """Sums per country and quarter; a customer's many orders are one row before the join."""
        by_customer = sums.join(dated, "order_id", "left").groupBy("customer_id", "quarter_start", *keys).agg(
            F.count("*").alias("order_count"), F.sum("quantity").alias("quantity"),
            F.sum("net_sales").alias("net_sales"))
        return by_customer.join(countries, "customer_id", "left").groupBy("country", "quarter_start", *keys).agg(
            *(F.sum(c).alias(c) for c in SUMS))

    def subtotals(table: DataFrame, *keys: str) -> DataFrame:
        sums = [F.sum(c).alias(c) for c in SUMS]
        cube = table.cube("country", "quarter_start", *keys).agg(
            F.grouping("country").cast("boolean").alias("all_countries"),
            F.grouping("quarter_start").cast("boolean").alias("all_quarters"),
            *(F.grouping(k).alias("without") for k in keys), *sums)
        return cube.where("without = 0").drop("without") if keys else cube

    per_order = per_category.groupBy("order_id").agg(
        F.sum("quantity").alias("quantity"), F.sum("net_sales").alias("net_sales"))
    with_category = subtotals(cells(per_category, "category_name"), "category_name")
    without = subtotals(cells(per_order)).withColumn("category_name", F.lit(None).cast("string"))
    cube = with_category.withColumn("all_categories", F.lit(False)).unionByName(
        without.withColumn("all_categories", F.lit(True))).select(
        "country", "category_name", "quarter_start", "all_countries", "all_categories", "all_quarters", *SUMS)
    return spark.read.parquet(write_table(cube, out_dir or work_dir(spark, "sales_cube"), reading_from=base_dir))


BUILD_SALES_CUBE_SQL = CURRENT_STATE_SQL + """
SELECT country, category_name, CAST(date_trunc('quarter', order_date) AS DATE) AS quarter_start,
       grouping(country) = 1 AS all_countries, grouping(category_name) = 1 AS all_categories,
       grouping(CAST(date_trunc('quarter', order_date) AS DATE)) = 1 AS all_quarters,
       count(DISTINCT order_id) AS order_count, sum(quantity) AS quantity, sum(net) AS net_sales
FROM ln LEFT JOIN co USING (order_id) LEFT JOIN customers USING (customer_id)
     LEFT JOIN products p USING (product_id) LEFT JOIN categories USING (category_id)
GROUP BY CUBE (country, category_name, CAST(date_trunc('quarter', order_date) AS DATE))
HAVING count(*) > 0"""
