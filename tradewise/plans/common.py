"""Building blocks shared by the report plans.

The one large join in the workload is order lines to orders.  Where a report
needs no product column, lines are first summed per ``order_id``.  The
current-state operator has dealt out both feeds by ``order_id`` already, so
neither the sums nor the join move the lines again.  Aggregations on skewed
keys (a hot product, a hot customer) run before any join on that key, so
Spark's partial aggregation collapses the hot key on the map side and the
join then sees one row per key.
"""

from __future__ import annotations

import contextlib
import threading
from collections.abc import Iterable, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewise.functions import measures as M
from tradewise.operators.current import current_lines, current_orders
from tradewise.sources.tables import Tables


# Persisted current state of the feeds under a base folder, while a batch of
# reports over that folder runs (see shared_feed_state).
_SHARED: dict[tuple[int, str], dict[str, DataFrame]] = {}
_SHARED_LOCK = threading.Lock()
# Begins the names of the persisted orders' sums over their current lines; null without lines.
TOTALS = "_total_"
# Sums that reports take over the current lines of a product.
PRODUCT_SUMS = {"n": lambda: F.count(F.lit(1)), "q": lambda: F.sum(F.col("quantity").cast("long")),
                "gross": lambda: F.sum(M.gross()), "net": lambda: F.sum(M.net()),
                "d": lambda: F.sum(M.discount_by_share())}


def _shared(t: Tables, name: str) -> DataFrame | None:
    with _SHARED_LOCK:
        return _SHARED.get((id(t.spark), t.base_dir), {}).get(name)


@contextlib.contextmanager
def shared_feed_state(spark: SparkSession, base_dir: str, without: Sequence[str] = ()):
    """Merge the feeds under ``base_dir`` once for every report run inside the block.

    The current lines and orders are persisted (memory, spilling to disk) and
    keep their partitioning on the feed keys, so each report skips the scan,
    shuffle and sort of the merge; a lost executor's blocks are recomputed from the
    lineage.  Orders are kept with the totals of their lines, so the reports do not
    each sum and join the lines again, and the sums per product are kept beside them.  All
    are materialized before the block starts, so concurrent reports do not race to compute
    them; they are released when it ends.
    ``without`` names columns that no report in the block reads, to save their room.
    """
    t = Tables(spark, base_dir)
    current = current_lines(t.order_details).drop(*without).persist(StorageLevel.MEMORY_AND_DISK)
    orders_kept = current_orders(t.order_headers).drop(*without)
    state = {"lines": current,
             "products": _product_sums(current, PRODUCT_SUMS).persist(StorageLevel.MEMORY_AND_DISK),
             "orders": orders_kept.join(_totals(current, *M.MEASURES, line_count=True).select(
                 "order_id", *[F.col(n).alias(TOTALS + n) for n in (*M.MEASURES, "lines")]), "order_id", "left")
             .persist(StorageLevel.MEMORY_AND_DISK)}
    for df in state.values():
        df.count()
    key = (id(spark), base_dir)
    with _SHARED_LOCK:
        _SHARED[key] = state
    try:
        yield
    finally:
        with _SHARED_LOCK:
            _SHARED.pop(key, None)
        for df in state.values():
            df.unpersist()


def parts_for(table: DataFrame, rows_each: int) -> int:
    """How many parts to deal a stored table into, so that one holds about ``rows_each`` rows.

    For steps that need far more memory or time than their input has bytes: Spark sizes its
    tasks by the bytes they read. There is at least one part for every core.
    """
    return max(table.sparkSession.sparkContext.defaultParallelism, -(-table.count() // rows_each))


def lines(t: Tables) -> DataFrame:
    """Current order lines."""
    shared = _shared(t, "lines")
    return shared if shared is not None else current_lines(t.order_details)


def orders(t: Tables) -> DataFrame:
    """Current orders."""
    shared = _shared(t, "orders")
    return shared.select([c for c in shared.columns if not c.startswith(TOTALS)]) if shared is not None else current_orders(t.order_headers)


def order_ids(t: Tables) -> DataFrame:
    """The ``order_id`` of every order, repeated for its versions unless they are merged already."""
    shared = _shared(t, "orders")
    return (shared if shared is not None else t.order_headers).select("order_id")


def line_measures(t: Tables, *names: str) -> DataFrame:
    """Current lines with the named measures (``gross``, ``net``, ``discount``)."""
    df = lines(t)
    return df.select("*", *[M.measure(n).alias(n) for n in names])


def _totals(current: DataFrame, *names: str, line_count: bool = False) -> DataFrame:
    aggs = [F.sum(M.measure(n)).alias(n) for n in names]
    if line_count:
        aggs.append(F.count(F.lit(1)).alias("lines"))
    return current.groupBy("order_id").agg(*aggs)


def order_totals(t: Tables, *names: str, line_count: bool = False) -> DataFrame:
    """Per order_id with current lines: sums of the named measures.

    ``line_count`` adds ``lines``, the number of current lines of the order.
    """
    return _totals(lines(t), *names, line_count=line_count)


def orders_with_totals(t: Tables, order_cols: list[str], *names: str,
                       line_count: bool = False) -> DataFrame:
    """Current orders that have current lines, with their per-order totals."""
    shared = _shared(t, "orders")
    if shared is not None:
        totals = [*names, *(["lines"] if line_count else [])]
        return shared.where(F.col(TOTALS + "lines").isNotNull()).select(
            "order_id", *[F.col(TOTALS + n).alias(n) for n in totals], *order_cols)
    o = orders(t).select("order_id", *order_cols)
    return order_totals(t, *names, line_count=line_count).join(o, "order_id")


def _product_sums(current: DataFrame, names: Iterable[str]) -> DataFrame:
    return current.groupBy("product_id").agg(*[PRODUCT_SUMS[n]().alias(n) for n in names])


def product_totals(t: Tables, *names: str, only: F.Column | None = None) -> DataFrame:
    """Per product_id over current lines (optionally filtered): the named ``PRODUCT_SUMS``."""
    if only is not None:
        return _product_sums(lines(t).filter(only), names)
    shared = _shared(t, "products")
    return shared.select("product_id", *names) if shared is not None else _product_sums(lines(t), names)


def products_named(t: Tables, *extra: str) -> DataFrame:
    """Products joined to their category, with product_name and category_name.

    Categories are a fixed, tiny table, so they are broadcast.
    """
    p = t.products.select("product_id", "product_name", "category_id", *extra)
    c = t.categories.select("category_id", "category_name")
    return p.join(F.broadcast(c), "category_id")


# DuckDB SQL for the current state of both feeds and the line measures; the
# oracle statements of the reports start from these views.
CURRENT_STATE_SQL = """
WITH cl AS (
    SELECT * FROM order_details
    QUALIFY row_number() OVER (PARTITION BY order_id, product_id
                               ORDER BY received_at DESC) = 1
), co AS (
    SELECT * FROM order_headers
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY received_at DESC) = 1
), ln AS (
    SELECT *,
           CAST(unit_price AS DOUBLE) * quantity AS gross,
           CAST(unit_price AS DOUBLE) * quantity * (1 - CAST(discount AS DOUBLE)) AS net,
           CAST(unit_price AS DOUBLE) * quantity * CAST(discount AS DOUBLE) AS disc
    FROM cl
)"""
