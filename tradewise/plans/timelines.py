"""Reports that carry values along the calendar: earlier prices and waiting orders.

One product can be on a third of all lines, so no step sorts all sales of a product.
Sales are ordered within one day each; only one row per product and day, or per day, is
carried on to later days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradewise.plans.common import CURRENT_STATE_SQL, lines, order_totals, orders
from tradewise.sources.tables import Tables

# Money added and taken away again must cancel out exactly, which doubles do not.
EXACT = "decimal(38,12)"


def price_before_sale(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each sale's price beside the price of the same product's sale before it.

    Sales of a product follow each other by order date, then order id.
    """
    t = Tables(spark, base_dir)
    sales = (lines(t).select("order_id", "product_id", "unit_price")
             .join(orders(t).where("order_date is not null").select("order_id", "order_date"), "order_id")
             .repartition("product_id", "order_date"))
    # The last sale of a product's day is the one before the first sale of its next day.
    days = sales.groupBy("product_id", "order_date").agg(F.max_by("unit_price", "order_id").alias("last_price"))
    by_day = Window.partitionBy("product_id").orderBy("order_date")
    earlier = days.select("product_id", "order_date", F.lag("order_date").over(by_day).alias("earlier_date"),
                          F.lag("last_price").over(by_day).alias("earlier_price"))
    within = Window.partitionBy("product_id", "order_date").orderBy("order_id")
    first = F.col("place") == 1
    before = F.col("previous_price").cast("double")
    return (sales.withColumn("place", F.row_number().over(within))
            .withColumn("same_day_price", F.lag("unit_price").over(within))
            .join(earlier, ["product_id", "order_date"])
            .withColumn("previous_order_date", F.when(first, F.col("earlier_date")).otherwise(F.col("order_date")))
            .withColumn("previous_price", F.when(first, F.col("earlier_price")).otherwise(F.col("same_day_price")))
            .select("order_id", "product_id", "order_date", "unit_price", "previous_order_date", "previous_price",
                    (F.try_divide(F.col("unit_price").cast("double"), before) - 1).alias("price_change")))


def open_order_backlog(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every day: orders waiting to be shipped, how many are overdue, and their net sales.

    Each order adds to the day from which it waits and takes away on the day it is shipped.
    Running totals over the days, one row each, then give the state of every day.
    """
    t = Tables(spark, base_dir)
    waiting = (orders(t).where("order_date is not null and (shipped_date is null or shipped_date > order_date)")
               .select("order_id", "order_date", "required_date", "shipped_date")
               .join(order_totals(t, "net"), "order_id", "left")
               .withColumn("net", F.coalesce(F.col("net").cast(EXACT), F.lit(0).cast(EXACT))))
    late_from = F.greatest("order_date", F.date_add("required_date", 1))
    is_late = F.col("required_date").isNotNull() & (F.col("shipped_date").isNull() | (late_from < F.col("shipped_date")))

    def change(day, opened, overdue, sign):
        return F.struct(day.alias("day"), F.lit(opened).alias("opened"), F.lit(overdue).alias("overdue"),
                        (F.col("net") * abs(opened) * sign).cast(EXACT).alias("net"))

    changes = waiting.select(F.inline(F.array(
        change(F.col("order_date"), 1, 0, 1), change(F.col("shipped_date"), -1, 0, -1),
        change(F.when(is_late, late_from), 0, 1, 1),
        change(F.when(is_late, F.col("shipped_date")), 0, -1, 1)))).where("day is not null")
    span = orders(t).agg(F.min("order_date").alias("first"), F.max("order_date").alias("last"))
    days = span.select(F.explode(F.sequence("first", "last")).alias("day"))
    sums = changes.groupBy("day").agg(*(F.sum(c).alias(c) for c in ("opened", "overdue", "net")))
    until = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)

    def total(name):
        return F.coalesce(F.sum(name).over(until), F.lit(0))

    return days.join(sums, "day", "left").select(
        "day", total("opened").cast("long").alias("open_orders"), total("overdue").cast("long").alias("overdue_orders"),
        total("net").cast("double").alias("open_net_sales"))


PRICE_BEFORE_SALE_SQL = CURRENT_STATE_SQL + """
, s AS (
    SELECT order_id, product_id, order_date, unit_price,
           lag(order_date) OVER w AS previous_order_date, lag(unit_price) OVER w AS previous_price
    FROM cl JOIN co USING (order_id) WHERE order_date IS NOT NULL
    WINDOW w AS (PARTITION BY product_id ORDER BY order_date, order_id)
)
SELECT order_id, product_id, order_date, unit_price, previous_order_date, previous_price,
       CAST(unit_price AS DOUBLE) / nullif(CAST(previous_price AS DOUBLE), 0) - 1 AS price_change
FROM s"""

OPEN_ORDER_BACKLOG_SQL = CURRENT_STATE_SQL + """
, days AS (
    SELECT CAST(unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)) AS DATE) AS day FROM co
), worth AS (SELECT order_id, sum(net) AS net FROM ln GROUP BY order_id)
SELECT day, count(order_id) AS open_orders, count(order_id) FILTER (required_date < day) AS overdue_orders,
       coalesce(sum(net), 0) AS open_net_sales
FROM days LEFT JOIN (SELECT * FROM co LEFT JOIN worth USING (order_id)) o
     ON order_date <= day AND (shipped_date IS NULL OR shipped_date > day)
GROUP BY day"""
