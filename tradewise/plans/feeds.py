"""Upsert the order and order-line feeds into their current state.

Merging is "latest version per key wins" over the union of the existing state
and the new rows.  Because rows equal in key and ``received_at`` are copies,
the result does not depend on the order or the batching of the input, and
applying a batch twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradewise.operators.current import LINE_KEYS, ORDER_KEYS, latest_per_key
from tradewise.session import work_dir
from tradewise.sources.sinks import write_table
from tradewise.sources.tables import Tables


def merge_changes(state: DataFrame | None, changes: DataFrame, keys: list[str]) -> DataFrame:
    """The current state after applying ``changes`` to ``state`` (None = empty)."""
    rows = changes if state is None else state.unionByName(changes)
    return latest_per_key(rows, keys)


def _merge_job(spark: SparkSession, base_dir: str, table: str, keys: list[str],
               out_dir: str | None, job: str) -> DataFrame:
    t = Tables(spark, base_dir)
    path = write_table(merge_changes(None, t.table(table), keys), out_dir or work_dir(spark, job),
                       reading_from=base_dir)
    return spark.read.parquet(path)


def merge_order_changes(spark: SparkSession, base_dir: str,
                        out_dir: str | None = None) -> DataFrame:
    """Write the current-order table from the order feed; return it."""
    return _merge_job(spark, base_dir, "order_headers", ORDER_KEYS, out_dir,
                      "merge_order_changes")


def merge_order_line_changes(spark: SparkSession, base_dir: str,
                             out_dir: str | None = None) -> DataFrame:
    """Write the current-line table from the line feed; return it."""
    return _merge_job(spark, base_dir, "order_details", LINE_KEYS, out_dir,
                      "merge_order_line_changes")


MERGE_ORDER_CHANGES_SQL = """
SELECT * FROM order_headers
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY received_at DESC) = 1"""

MERGE_ORDER_LINE_CHANGES_SQL = """
SELECT * FROM order_details
QUALIFY row_number() OVER (PARTITION BY order_id, product_id ORDER BY received_at DESC) = 1"""
