"""Streaming jobs: current order and line state, delivery status, monthly sales.

Each job streams the feed files of a base folder into a state folder and
returns the final result read from that state.  ``state_dir`` and
``checkpoint`` default to fresh folders under the shared checkpoint root;
pass the same ones again to resume a stopped job where it left off.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewise.functions import measures as M
from tradewise.session import work_dir
from tradewise.sources.tables import table_path
from tradewise.streaming.feeds import both_feeds, current_state, feed_stream, run_feed
from tradewise.streaming.incremental import (MONTHLY, STATUS_COUNTS, apply_month_deltas,
                                             apply_status_deltas, latest_version, month_deltas,
                                             status_deltas, store_changes)


def _dirs(spark: SparkSession, job: str, state_dir: str | None, checkpoint: str | None):
    base = work_dir(spark, job)
    return state_dir or f"{base}/state", checkpoint or f"{base}/checkpoint"


def stream_order_state(spark: SparkSession, base_dir: str, state_dir: str | None = None,
                       checkpoint: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the order feed into its current-order state; return that state."""
    state_dir, checkpoint = _dirs(spark, "stream_order_state", state_dir, checkpoint)
    run_feed(spark, table_path(base_dir, "order_headers"), "order_headers", state_dir,
             checkpoint, max_files_per_trigger).awaitTermination()
    return current_state(spark, state_dir, "order_headers")


def stream_order_line_state(spark: SparkSession, base_dir: str, state_dir: str | None = None,
                            checkpoint: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the line feed into its current-line state; return that state."""
    state_dir, checkpoint = _dirs(spark, "stream_order_line_state", state_dir, checkpoint)
    run_feed(spark, table_path(base_dir, "order_details"), "order_details", state_dir,
             checkpoint, max_files_per_trigger).awaitTermination()
    return current_state(spark, state_dir, "order_details")


def _run(stream: DataFrame, checkpoint: str, apply) -> None:
    (stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())


def _apply_batch(spark: SparkSession, deltas_of, write_table_version, state_dir: str,
                 tables: tuple[str, ...], compact_every: int | None):
    """The foreachBatch function: table version first, then the batch's change sets."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        deltas, kept = deltas_of(spark, batch, state_dir, batch_id)
        try:
            write_table_version(deltas, batch_id)
            store_changes(spark, batch, state_dir, batch_id, tables, compact_every)
        finally:
            for df in (*kept, batch):
                df.unpersist()
    return apply


def stream_delivery_status(spark: SparkSession, base_dir: str, state_dir: str | None = None,
                           checkpoint: str | None = None,
                           max_files_per_trigger: int | None = None,
                           compact_every: int | None = 20) -> DataFrame:
    """Stream the order feed; keep delivery-status counts of the current orders.

    A batch looks up the orders it touches in the order state as of the batch
    before, moves each of them from its old status to its new one (an order
    that ships moves from not delivered to on time or late), writes the counts
    under its batch id and then stores its rows in the order state.
    """
    state_dir, checkpoint = _dirs(spark, "stream_delivery_status", state_dir, checkpoint)
    path = f"{state_dir}/status"
    orders = feed_stream(spark, table_path(base_dir, "order_headers"), "order_headers",
                         max_files_per_trigger)
    _run(orders, checkpoint, _apply_batch(
        spark, status_deltas, lambda d, b: apply_status_deltas(spark, d, path, b),
        state_dir, ("order_headers",), compact_every))
    counts = latest_version(spark, path, STATUS_COUNTS)
    total = F.sum("orders")

    def count(status):
        n = F.coalesce(F.sum(F.when(F.col("status") == status, F.col("orders"))), F.lit(0))
        return F.when(total > 0, n).cast("long")
    return counts.agg(F.coalesce(total, F.lit(0)).cast("long").alias("total_order_number"),
                      count("on_time").alias("on_time_delivery_count"),
                      count("late").alias("late_delivery_count"),
                      count("not_delivered").alias("not_delivered_count"))


def stream_sales_by_month(spark: SparkSession, base_dir: str, state_dir: str | None = None,
                          checkpoint: str | None = None,
                          max_files_per_trigger: int | None = None,
                          compact_every: int | None = 20) -> DataFrame:
    """Stream both feeds; keep monthly net sales; write the monthly table after each batch.

    Lines and orders come in one stream, so they share batch ids.  A batch
    takes the lines and headers of the orders it touches from the feed state
    as of the batch before, retracts those orders' old month contributions and
    adds their new ones, so a correction replaces the earlier version of its
    line or order, and a line may arrive before or long after its order.
    """
    state_dir, checkpoint = _dirs(spark, "stream_sales_by_month", state_dir, checkpoint)
    path = f"{state_dir}/monthly"
    both = both_feeds(spark, table_path(base_dir, "order_details"),
                      table_path(base_dir, "order_headers"), max_files_per_trigger)
    _run(both, checkpoint, _apply_batch(
        spark, month_deltas, lambda d, b: apply_month_deltas(spark, d, path, b),
        state_dir, ("order_details", "order_headers"), compact_every))
    return (latest_version(spark, path, MONTHLY).select("year", "month", "net_sales")
            .orderBy(F.col("year").asc_nulls_last(), F.col("month").asc_nulls_last()))


_CO = """
SELECT * FROM order_headers
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY received_at DESC) = 1"""

STREAM_ORDER_STATE_SQL = _CO

STREAM_ORDER_LINE_STATE_SQL = """
SELECT * FROM order_details
QUALIFY row_number() OVER (PARTITION BY order_id, product_id ORDER BY received_at DESC) = 1"""

STREAM_DELIVERY_STATUS_SQL = "WITH co AS (" + _CO + """
)
SELECT count(*) AS total_order_number,
       CAST(sum(CASE WHEN shipped_date <= required_date THEN 1 ELSE 0 END) AS BIGINT)
           AS on_time_delivery_count,
       CAST(sum(CASE WHEN shipped_date > required_date THEN 1 ELSE 0 END) AS BIGINT)
           AS late_delivery_count,
       CAST(sum(CASE WHEN shipped_date IS NULL THEN 1 ELSE 0 END) AS BIGINT)
           AS not_delivered_count
FROM co"""

STREAM_SALES_BY_MONTH_SQL = """
WITH cl AS (
    SELECT * FROM order_details
    QUALIFY row_number() OVER (PARTITION BY order_id, product_id
                               ORDER BY received_at DESC) = 1
), co AS (""" + _CO + """
)
SELECT CAST(year(co.order_date) AS INTEGER) AS year, CAST(month(co.order_date) AS INTEGER) AS month,
       sum(CAST(cl.unit_price AS DOUBLE) * cl.quantity * (1 - CAST(cl.discount AS DOUBLE)))
           AS net_sales
FROM cl JOIN co ON cl.order_id = co.order_id
GROUP BY 1, 2 ORDER BY 1, 2"""
