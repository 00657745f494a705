"""Whole-table jobs: typed snapshot, cleaned snapshot, and the BI export.

Every job writes into a new folder that the caller names (or a fresh folder
under the shared checkpoint root), never over its input, and returns a small
summary DataFrame computed from what it wrote, so the summary doubles as a
read-back check.  Loops here run over the fixed list of tables or reports,
never over data.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewise import schemas
from tradewise.plans import analytics, customers, logistics, notebook, products, sales
from tradewise.plans.common import shared_feed_state
from tradewise.plans.cleaning import clean_customers, clean_employees, clean_orders
from tradewise.plans.quality import split_tagged, tag_lines, tag_orders
from tradewise.session import work_dir
from tradewise.sources.sinks import read_csv_report, write_csv_report, write_table
from tradewise.sources.tables import Tables, check_parts, read_table, table_path


def _count(df: DataFrame, **labels: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("n")).select(
        *[F.lit(v).alias(k) for k, v in labels.items()], "n")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _run_all(tasks, parallel: int) -> list:
    """Run independent job-submitting callables from ``parallel`` driver threads.

    Each callable submits its own Spark jobs; running several at once keeps
    the executors busy while small jobs wait on scheduling and commit.
    """
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        return list(pool.map(lambda task: task(), tasks))


def load_typed_snapshot(spark: SparkSession, base_dir: str,
                        out_dir: str | None = None, parallel: int = 4) -> DataFrame:
    """Read every table under its declared schema and write it, unchanged, to a snapshot.

    A table with a part file whose columns or types differ from the declaration raises
    :class:`~tradewise.sources.tables.SchemaMismatch`.  Returns one row per
    table with the number of rows in the snapshot.
    """
    out = out_dir or work_dir(spark, "typed_snapshot")

    def copy(name):
        def run():
            check_parts(spark, base_dir, name)
            write_table(read_table(spark, base_dir, name), table_path(out, name),
                        reading_from=table_path(base_dir, name))
        return run
    _run_all([copy(name) for name in schemas.ALL_TABLES], parallel)
    counts = [_count(spark.read.parquet(table_path(out, name)), table_name=name)
              for name in schemas.ALL_TABLES]
    return _union(counts).select("table_name", F.col("n").alias("row_count"))


def build_clean_snapshot(spark: SparkSession, base_dir: str,
                         out_dir: str | None = None, parallel: int = 4) -> DataFrame:
    """Merge the feeds, validate, fill regions and write a cleaned snapshot.

    Order lines and orders keep their current, valid rows (orders with their
    ship region filled); failing rows go to ``_quarantine/<table>`` with a
    reason.  Customers and employees get their regions filled; the other
    tables are copied.  Returns rows read, written and quarantined per table.
    """
    t = Tables(spark, base_dir)
    out = out_dir or work_dir(spark, "clean_snapshot")
    quarantine = f"{out}/_quarantine"
    cleaners = {"customers": clean_customers, "employees": clean_employees}

    def copy(name):
        return lambda: write_table(cleaners.get(name, lambda x: x)(t.table(name)),
                                   table_path(out, name), reading_from=table_path(base_dir, name))
    tasks = [
        lambda: split_tagged(spark, tag_lines(t), f"{quarantine}/order_details",
                             table_path(out, "order_details"), ["order_id", "product_id"]),
        lambda: split_tagged(spark, tag_orders(t), f"{quarantine}/order_headers",
                             table_path(out, "order_headers"), ["order_id"],
                             transform_valid=clean_orders),
    ] + [copy(name) for name in ["products", "customers", "employees", "suppliers",
                                  "categories", "shippers"]]
    _run_all(tasks, parallel)
    rows = []
    for name in schemas.TRADE_TABLES:
        counts = _count(t.table(name), table_name=name).withColumnRenamed("n", "rows_in").join(
            _count(spark.read.parquet(table_path(out, name)), table_name=name)
            .withColumnRenamed("n", "rows_out"), "table_name")
        if name in ("order_details", "order_headers"):
            q = _count(spark.read.parquet(f"{quarantine}/{name}"), table_name=name)
            counts = counts.join(q.withColumnRenamed("n", "rows_quarantined"), "table_name")
        else:
            counts = counts.withColumn("rows_quarantined", F.lit(0).cast("long"))
        rows.append(counts)
    return _union(rows).select("table_name", "rows_in", "rows_out", "rows_quarantined")


# The report set exported for BI tools.
BI_REPORTS = [
    sales.sales_total, sales.sales_order_count, sales.sales_quantity, sales.sales_discount,
    sales.sales_net, sales.sales_net_income, sales.sales_discount_ratio, sales.sales_by_month,
    sales.sales_quarterly_growth, sales.sales_top_products, sales.sales_top_customers,
    sales.sales_by_country, sales.sales_by_employee,
    products.product_category_sales, products.product_average_price,
    products.product_price_ranking, products.product_price_extremes_share,
    products.product_top_by_quantity, products.product_discount_coverage,
    products.product_top_discounted, products.product_discount_share,
    products.product_best_category_by_month, products.product_top_customer_favorites,
    products.product_top_supplier_products,
    logistics.logistics_total_freight, logistics.logistics_average_freight,
    logistics.logistics_delivery_status, logistics.logistics_average_delivery_time,
    logistics.logistics_shipper_monthly_orders, logistics.logistics_shipper_sales,
    logistics.logistics_shipper_delivery_time, logistics.logistics_stock_by_category,
    logistics.logistics_supplier_diversity, logistics.logistics_top_suppliers,
    logistics.logistics_shipper_delays, logistics.logistics_shipper_freight,
    logistics.logistics_shipper_top_category, logistics.logistics_stock_status,
    customers.customer_count, customers.customer_top_annual_sales,
    customers.customer_country_share, customers.customer_delivery_extremes,
    customers.customer_delivery_extremes_split, analytics.customer_segmentation,
    notebook.gross_by_month, notebook.gross_quarter_monthly_mean, notebook.gross_by_country,
    notebook.gross_by_employee, notebook.gross_country_share,
    notebook.gross_top_customer_annual_sales, notebook.gross_top_customer_favorites,
]

# Columns of the feeds that none of these reports reads.
UNREPORTED = ["received_at", "ship_name", "ship_address", "ship_city", "ship_region", "ship_postal_code", "ship_country"]


def export_reports_for_bi(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                          reports=None, parallel: int = 8) -> DataFrame:
    """Load, clean, run the report set on one snapshot, and export each as CSV.

    The tables are read under their declared schemas and written once, with missing
    regions filled and no row dropped.  Every report reads this one snapshot, so all
    figures are consistent with each other, and is written as a CSV folder with a header
    under ``reports/<name>``.  Returns the data rows each folder holds, read back from the
    CSV files.  Up to ``parallel`` reports run at once.
    """
    out = out_dir or work_dir(spark, "bi_export")
    snapshot = f"{out}/snapshot"
    cleaners = {"customers": clean_customers, "employees": clean_employees, "order_headers": clean_orders}

    def load(name):
        def run():
            check_parts(spark, base_dir, name)
            table = read_table(spark, base_dir, name)
            write_table(cleaners.get(name, lambda x: x)(table), table_path(snapshot, name),
                        reading_from=table_path(base_dir, name))
        return run

    def export(report):
        def run():
            df = report(spark, snapshot)
            path = write_csv_report(df, f"{out}/reports/{report.__name__}")
            return _count(read_csv_report(spark, path, df.schema), report_name=report.__name__)
        return run
    _run_all([load(name) for name in schemas.TRADE_TABLES], parallel)
    # The feeds are merged once for all reports.
    with shared_feed_state(spark, snapshot, without=[] if reports else UNREPORTED):
        counts = _run_all([export(r) for r in reports or BI_REPORTS], parallel)
    return _union(counts).select("report_name", F.col("n").alias("rows_written"))
