"""Purchasing: what to reorder, and from whom."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewise.plans.common import CURRENT_STATE_SQL, lines, orders
from tradewise.session import work_dir
from tradewise.sources.sinks import write_table
from tradewise.sources.tables import Tables


def plan_replenishment(spark: SparkSession, base_dir: str, out_dir: str | None = None, days: int = 90) -> DataFrame:
    """Products that run low, with the units that cover the next ``days`` days and their supplier.

    Demand is what was sold in the last ``days`` days up to the latest order. The plan is
    written with each supplier's products together.
    """
    t = Tables(spark, base_dir)
    dated = orders(t).select("order_id", "order_date")
    latest = dated.agg(F.max("order_date").alias("day")).scalar()
    recent = dated.where(F.col("order_date") > F.date_sub(latest, days))
    sold = (lines(t).where("quantity > 0").join(recent, "order_id")
            .groupBy("product_id").agg(F.sum("quantity").alias("recent_units")))

    def units(name):
        return F.coalesce(F.col(name), F.lit(0))

    low = (t.products.where("discontinued = 0")
           .select("supplier_id", "product_id", "product_name",
                   (units("unit_in_stock").cast("long") + units("unit_on_order")).alias("available_units"),
                   units("reorder_level").alias("reorder_level"))
           .where("available_units <= reorder_level")
           .join(sold, "product_id", "left").withColumn("recent_units", units("recent_units"))
           .withColumn("order_quantity", F.expr("reorder_level + recent_units - available_units"))
           .where("order_quantity > 0"))
    names = t.suppliers.select("supplier_id", F.col("company_name").alias("supplier_name"))
    plan = low.join(names, "supplier_id", "left").select(
        "supplier_id", "supplier_name", "product_id", "product_name", "available_units", "reorder_level",
        "recent_units", "order_quantity")
    together = plan.repartitionByRange("supplier_id").sortWithinPartitions("supplier_id", "product_id")
    return spark.read.parquet(write_table(together, out_dir or work_dir(spark, "replenishment"), reading_from=base_dir))


PLAN_REPLENISHMENT_SQL = CURRENT_STATE_SQL + """
, sold AS (
    SELECT product_id, sum(quantity) AS units FROM cl JOIN co USING (order_id)
    WHERE quantity > 0 AND order_date >= (SELECT max(order_date) FROM co) - 89 GROUP BY product_id
), p AS (
    SELECT supplier_id, company_name AS supplier_name, product_id, product_name,
           CAST(coalesce(unit_in_stock, 0) AS BIGINT) + coalesce(unit_on_order, 0) AS available_units,
           coalesce(reorder_level, 0) AS reorder_level, coalesce(units, 0) AS recent_units
    FROM products LEFT JOIN suppliers USING (supplier_id) LEFT JOIN sold USING (product_id) WHERE discontinued = 0
)
SELECT *, reorder_level + recent_units - available_units AS order_quantity FROM p
WHERE available_units <= reorder_level AND reorder_level + recent_units - available_units > 0"""
