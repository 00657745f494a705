"""Current state of a change feed: the latest version of every key.

The order and order-line feeds carry one row per version; a row with a later
``received_at`` supersedes earlier rows of the same key, and rows equal in key
and ``received_at`` are exact copies.  The latest version per key is a
``row_number`` window filtered to 1, which Spark plans as a group limit on both
sides of the window's own shuffle: every map task first keeps one row per key
of its input, so a key with millions of copies or versions sends at most one
row per map task across the network, and the reducer never sees the pile.

Lines are the exception: they are dealt out by ``order_id`` alone before the
window.  All versions of a line then still meet, and the same shuffle serves
the sums per order and the join to the orders.  It moves the superseded rows
too, a few percent of the feed, but saves moving all lines a second time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LINE_KEYS = ["order_id", "product_id"]
ORDER_KEYS = ["order_id"]


def latest_per_key(df: DataFrame, keys: Sequence[str],
                   order_col: str = "received_at") -> DataFrame:
    """Keep, per ``keys``, the row with the greatest ``order_col``."""
    w = Window.partitionBy(*keys).orderBy(F.col(order_col).desc())
    return (df.withColumn("_version_rank", F.row_number().over(w))
            .filter(F.col("_version_rank") == 1)
            .drop("_version_rank"))


def current_lines(order_details: DataFrame) -> DataFrame:
    """Latest version of every (order_id, product_id)."""
    return latest_per_key(order_details.repartition("order_id"), LINE_KEYS)


def current_orders(order_headers: DataFrame) -> DataFrame:
    """Latest version of every order_id."""
    return latest_per_key(order_headers, ORDER_KEYS)
