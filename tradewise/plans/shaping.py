"""Result shaping for charts: typed dump rows, product labels, value labels.

A label is null if any part of it is null: ``concat`` sees to that, and
``format_string``, which would print a null as text, is guarded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewise.plans.customers import (CUSTOMER_DELIVERY_EXTREMES_SPLIT_SQL,
                                       customer_delivery_extremes_split)
from tradewise.plans.notebook import (GROSS_BY_EMPLOYEE_SQL, GROSS_COUNTRY_SHARE_SQL,
                                      GROSS_TOP_CUSTOMER_FAVORITES_SQL, gross_by_employee,
                                      gross_country_share, gross_top_customer_favorites)
from tradewise.sources.dump import INGEST_SQL_DUMP_SQL, parsed_records, territories
from tradewise.sources.tables import Tables


def shape_coerce_types(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed territory rows from the dump; non-numeric region ids become null."""
    return territories(parsed_records(Tables(spark, base_dir).dump_lines))


def shape_product_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top gross customers' favourite products, labelled 'product (category)'."""
    fav = gross_top_customer_favorites(spark, base_dir)
    return fav.withColumn("product_category",
                          F.concat("product_name", F.lit(" ("), "category_name", F.lit(")")))


def _one_decimal(name: str, unit: str = "") -> Column:
    """The figure with one decimal and its unit; null if there is no figure."""
    return F.when(F.col(name).isNotNull(), F.format_string(f"%.1f{unit}", name))


def shape_value_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Display labels for employee sales, country shares and delivery days."""
    emp = gross_by_employee(spark, base_dir).select(
        F.lit("employee").alias("report"), F.col("employeeid").cast("string").alias("item"),
        F.concat("employee_title", F.lit(" ("), "office_country", F.lit(") - "),
                 F.format_number("total_sales", 2)).alias("label"))
    share = gross_country_share(spark, base_dir).select(
        F.lit("country").alias("report"), F.col("country").alias("item"),
        _one_decimal("sales_percentage", "%%").alias("label"))
    days = customer_delivery_extremes_split(spark, base_dir).select(
        F.lit("delivery").alias("report"),
        F.concat("customer_id", F.lit(":"), "speed_group").alias("item"),
        _one_decimal("average_delivery_time").alias("label"))
    return emp.unionByName(share).unionByName(days)


SHAPE_COERCE_TYPES_SQL = "WITH p AS (" + INGEST_SQL_DUMP_SQL + """
)
SELECT line_no, fields[1] AS territory_id, fields[2] AS territory_description,
       TRY_CAST(fields[3] AS INTEGER) AS region_id
FROM p WHERE table_name = 'territories'"""

SHAPE_PRODUCT_LABEL_SQL = "SELECT *, product_name || ' (' || category_name || ')' " \
    "AS product_category FROM (" + GROSS_TOP_CUSTOMER_FAVORITES_SQL + ")"

SHAPE_VALUE_LABELS_SQL = (
    "WITH emp AS (" + GROSS_BY_EMPLOYEE_SQL + "), share AS (" + GROSS_COUNTRY_SHARE_SQL
    + "), days AS (" + CUSTOMER_DELIVERY_EXTREMES_SPLIT_SQL + """)
SELECT 'employee' AS report, CAST(employeeid AS VARCHAR) AS item,
       employee_title || ' (' || office_country || ') - ' || format('{:,.2f}', total_sales)
           AS label
FROM emp
UNION ALL
SELECT 'country', country, format('{:.1f}', sales_percentage) || '%' FROM share
UNION ALL
SELECT 'delivery', customer_id || ':' || speed_group, format('{:.1f}', average_delivery_time)
FROM days""")
