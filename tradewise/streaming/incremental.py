"""Incremental streaming aggregates over the order feeds.

Every micro-batch is applied in ``foreachBatch`` with DataFrame operations
only.  The feeds' current state lives in the feed state folder (change sets
and periodic bases, see :mod:`tradewise.streaming.feeds`).  For the orders a
batch touches, the state as of the previous batch gives each order's old
contribution; the same rows unioned with the batch and reduced to the latest
version per key give its new one.  The batch emits ``new - old`` per group
(month or delivery status), and the running table is the previous batch's
table plus those changes, written under the batch id.  Then the batch's own
rows are stored as its change set.

Reading the state ``as_of`` the previous batch makes a replayed batch see the
same old state and emit the same changes, whether or not its change set or
table version were written before a stop.  No row is dropped for being late:
a row only wins if its ``received_at`` is later.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradewise import schemas
from tradewise.functions import measures as M
from tradewise.operators.current import LINE_KEYS, ORDER_KEYS, latest_per_key
from tradewise.sources.sinks import write_table
from tradewise.streaming.feeds import (_due, compact_state, current_state, finished_batches,
                                       write_changes)


def state_before(spark: SparkSession, state_dir: str, table: str, batch_id: int,
                 order_ids: DataFrame) -> DataFrame:
    """The current rows of ``order_ids`` in a feed as of the batch before ``batch_id``, persisted.

    Before the first batch there are none.  The filter shows that to the optimizer, which
    then leaves out all work on old rows.
    """
    if batch_id == 0 or not _exists(spark, f"{state_dir}/{table}/changes"):
        return spark.createDataFrame([], schemas.schema_of(table)).where(F.lit(False))
    return current_state(spark, state_dir, table, as_of=batch_id - 1, order_ids=order_ids).persist(
        StorageLevel.MEMORY_AND_DISK)


def order_contributions(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Per order with a header and at least one line: its month and its net sales."""
    per_order = lines.groupBy("order_id").agg(F.sum(M.net()).alias("net"))
    month = orders.select("order_id", F.year("order_date").alias("year"),
                          F.month("order_date").alias("month"))
    return per_order.join(month, "order_id").select("year", "month", "net")


def month_deltas(spark: SparkSession, batch: DataFrame, state_dir: str,
                 batch_id: int) -> tuple[DataFrame, list[DataFrame]]:
    """Changes of net sales and order count per (year, month) made by one batch.

    Returns the deltas and the frames persisted for them (to release after use).  The
    batch's merged lines are one of them: as long as they are kept, Spark also takes them
    for the change set, which is the same query.  They are counted to fill them, and the
    persisted batch below them, in one job; jobs that fill it side by side read files twice.
    """
    lines_b = latest_per_key(batch.filter(F.col("_feed") == "order_details").select(
        *schemas.column_names("order_details")), LINE_KEYS).persist(StorageLevel.MEMORY_AND_DISK)
    lines_b.count()
    orders_b = batch.filter(F.col("_feed") == "order_headers").select(
        *schemas.column_names("order_headers"))
    keys = batch.select("order_id").distinct()
    old_lines = state_before(spark, state_dir, "order_details", batch_id, keys)
    old_orders = state_before(spark, state_dir, "order_headers", batch_id, keys)
    new_lines = latest_per_key(old_lines.unionByName(lines_b), LINE_KEYS)
    new_orders = latest_per_key(old_orders.unionByName(orders_b), ORDER_KEYS)
    old = order_contributions(old_lines, old_orders).select(
        "year", "month", (-F.col("net")).alias("d_net"), F.lit(-1).alias("d_orders"))
    new = order_contributions(new_lines, new_orders).select(
        "year", "month", F.col("net").alias("d_net"), F.lit(1).alias("d_orders"))
    deltas = (old.unionByName(new).groupBy("year", "month")
              .agg(F.sum("d_net").alias("d_net"), F.sum("d_orders").alias("d_orders")))
    return deltas, [lines_b, old_lines, old_orders]


def delivery_status() -> Column:
    """Delivery status of an order row; shipped with no required date is ``other``."""
    return (F.when(M.unshipped(), "not_delivered").when(M.on_time(), "on_time")
            .when(M.late(), "late").otherwise("other"))


def status_deltas(spark: SparkSession, batch: DataFrame, state_dir: str,
                  batch_id: int) -> tuple[DataFrame, list[DataFrame]]:
    """Moves of orders between delivery-status counts made by one batch."""
    orders_b = batch.select(*schemas.column_names("order_headers"))
    keys = orders_b.select("order_id").distinct()
    old_orders = state_before(spark, state_dir, "order_headers", batch_id, keys)
    new_orders = latest_per_key(old_orders.unionByName(orders_b), ORDER_KEYS)
    old = old_orders.select(delivery_status().alias("status"),
                            F.lit(-1).alias("d_orders"))
    new = new_orders.select(delivery_status().alias("status"),
                            F.lit(1).alias("d_orders"))
    deltas = old.unionByName(new).groupBy("status").agg(F.sum("d_orders").alias("d_orders"))
    return deltas, [old_orders]


def store_changes(spark: SparkSession, batch: DataFrame, state_dir: str, batch_id: int,
                  tables: tuple[str, ...], compact_every: int | None) -> None:
    """Write the batch's change set of each feed, and a base when one is due."""
    for table in tables:
        rows = batch
        if "_feed" in batch.columns:
            rows = batch.filter(F.col("_feed") == table)
        write_changes(rows.select(*schemas.column_names(table)), state_dir, table, batch_id)
        if _due(batch_id, compact_every):
            compact_state(spark, state_dir, table, batch_id)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def latest_version(spark: SparkSession, path: str, schema: T.StructType,
                   before: int | None = None) -> DataFrame:
    """The table version of the latest batch, or of the latest one before batch ``before``.

    Only that version is read, however many there are.
    """
    versions = [b for b in finished_batches(spark, path) if before is None or b < before]
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{path}/batch_id={versions[-1]}")


MONTHLY = T.StructType([
    T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType()),
    T.StructField("net_sales", T.DoubleType()), T.StructField("orders", T.LongType())])
STATUS_COUNTS = T.StructType([
    T.StructField("status", T.StringType()), T.StructField("orders", T.LongType())])


def apply_month_deltas(spark: SparkSession, deltas: DataFrame, path: str,
                       batch_id: int) -> None:
    """Write the monthly table of ``batch_id``: previous version plus the batch's deltas."""
    d = deltas.groupBy("year", "month").agg(F.sum("d_net").alias("d_net"),
                                            F.sum("d_orders").alias("d_orders"))
    prev = latest_version(spark, path, MONTHLY, before=batch_id)
    on = prev["year"].eqNullSafe(d["year"]) & prev["month"].eqNullSafe(d["month"])
    merged = prev.join(d, on, "full").select(
        F.coalesce(prev["year"], d["year"]).alias("year"),
        F.coalesce(prev["month"], d["month"]).alias("month"),
        (F.coalesce(prev["net_sales"], F.lit(0.0)) + F.coalesce(d["d_net"], F.lit(0.0)))
        .alias("net_sales"),
        (F.coalesce(prev["orders"], F.lit(0)) + F.coalesce(d["d_orders"], F.lit(0)))
        .cast("long").alias("orders"))
    write_table(merged.filter(F.col("orders") > 0), f"{path}/batch_id={batch_id}")


def apply_status_deltas(spark: SparkSession, deltas: DataFrame, path: str,
                        batch_id: int) -> None:
    """Write the status counts of ``batch_id``: previous version plus the batch's moves."""
    d = deltas.groupBy("status").agg(F.sum("d_orders").alias("d_orders"))
    prev = latest_version(spark, path, STATUS_COUNTS, before=batch_id)
    merged = prev.join(d, "status", "full").select(
        "status", (F.coalesce("orders", F.lit(0)) + F.coalesce("d_orders", F.lit(0)))
        .cast("long").alias("orders"))
    write_table(merged, f"{path}/batch_id={batch_id}")

