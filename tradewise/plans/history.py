"""The history of orders: every state an order has had, with the time it was valid.

The stored table keeps all versions of an order, also those that change nothing: a
version that arrives late can fall between two equal ones and so make both count. Each
version that opens a period carries the period's bounds. Readers see the periods only.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradewise import schemas
from tradewise.session import work_dir
from tradewise.sources.sinks import write_table
from tradewise.sources.tables import Tables

VALUES = [c for c in schemas.column_names("order_headers") if c != "received_at"]


def versions_with_periods(versions: DataFrame) -> DataFrame:
    """Each (order, received_at) once, with ``valid_from`` and ``valid_to`` if it opens a period.

    Versions are dealt out by order once and sorted once, newest first: copies then lie side by
    side, and the start of the next period is a running value, however many versions an order has.
    """
    newest_first = Window.partitionBy("order_id").orderBy(F.col("received_at").desc())
    now = F.struct(*VALUES)
    same_time = F.lag("received_at").over(newest_first).eqNullSafe(F.col("received_at"))
    single = (versions.withColumn("copy", same_time & (F.row_number().over(newest_first) > 1))
              .where("not copy").drop("copy"))
    marked = single.withColumn("opens", ~F.lead(now).over(newest_first).eqNullSafe(now))
    following = F.min(F.when(F.col("opens"), F.col("received_at"))).over(
        newest_first.rowsBetween(Window.unboundedPreceding, -1))
    return marked.select(*VALUES, "received_at", F.when(F.col("opens"), F.col("received_at")).alias("valid_from"),
                         F.when(F.col("opens"), following).alias("valid_to"))


def periods(stored: DataFrame) -> DataFrame:
    """The history itself: one row per period in which an order kept the same values."""
    return stored.where("valid_from is not null").drop("received_at")


def orders_as_of(stored: DataFrame, moment: dt.datetime) -> DataFrame:
    """All orders known at a moment, one row each, with the values they had then."""
    at = F.lit(moment).cast("timestamp_ntz")
    return periods(stored).where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))


def add_versions(spark: SparkSession, history_dir: str, batch: DataFrame, out_dir: str) -> DataFrame:
    """Take a further batch of order versions into a stored history and write the result to a new folder.

    Late, repeated and reordered rows are welcome; applying a batch twice changes nothing.
    Only orders in the batch are worked out again, the others are copied as they are.
    """
    stored = spark.read.parquet(history_dir)
    touched = batch.select("order_id").distinct()
    again = stored.join(touched, "order_id", "left_semi").select(*VALUES, "received_at").unionByName(
        batch.select(*VALUES, "received_at"))
    result = stored.join(touched, "order_id", "left_anti").unionByName(versions_with_periods(again))
    return spark.read.parquet(write_table(result, out_dir, reading_from=history_dir))


def build_order_history(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the history of all orders and return its periods."""
    feed = Tables(spark, base_dir).order_headers
    path = write_table(versions_with_periods(feed), out_dir or work_dir(spark, "order_history"), reading_from=base_dir)
    return periods(spark.read.parquet(path))


BUILD_ORDER_HISTORY_SQL = """
WITH v AS (
    SELECT DISTINCT ON (order_id, received_at) * FROM order_headers
), c AS (
    SELECT *, row(""" + ", ".join(VALUES) + """)::VARCHAR AS state FROM v
), o AS (
    SELECT * FROM c QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY order_id ORDER BY received_at)
)
SELECT """ + ", ".join(VALUES) + """, received_at AS valid_from,
       lead(received_at) OVER (PARTITION BY order_id ORDER BY received_at) AS valid_to
FROM o"""
