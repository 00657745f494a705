"""Reports that follow sales over time, and products bought together.

Small intermediate tables (sales per month or quarter) are checkpointed where a
report reads them more than once, so that the feeds are merged once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradewise.functions import measures as M
from tradewise.plans import common as C
from tradewise.session import ensure_checkpoint_dir
from tradewise.sources.tables import Tables

# Order lines that one task takes where it holds several results for each.
LINES_PER_PART = 250_000


def _month(date: str) -> Column:
    return F.trunc(date, "month")


def restate_closed_months(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each month's orders and net sales as known at its close, beside those known now.

    A month closes at midnight on the first day of the next one. Every month that some
    version of an order names is looked at twice, at its close and now: the latest
    version received by then decides whether the order belongs to the month, and the
    latest versions of its lines what it sold.
    """
    t = Tables(spark, base_dir)
    parts = C.parts_for(t.order_details, LINES_PER_PART)
    versions = t.order_headers.select("order_id", "received_at", "order_date").repartition(parts, "order_id")
    close = F.add_months("month_start", 1).cast("timestamp_ntz")
    views = (versions.where(F.col("order_date").isNotNull())
             .select("order_id", _month("order_date").alias("month_start")).distinct()
             .select("*", F.explode(F.array(F.lit(True), F.lit(False))).alias("closed"))
             .withColumn("until", F.when(F.col("closed"), close)))
    received = F.col("until").isNull() | (F.col("received_at") < F.col("until"))
    view = ["order_id", "month_start", "closed"]
    members = (views.join(versions, "order_id").where(received).groupBy(*view, "until")
               .agg(F.max_by("order_date", "received_at").alias("order_date"))
               .where(_month("order_date") == F.col("month_start")).drop("order_date"))
    lines = t.order_details.select("order_id", "product_id", "received_at", M.net().alias("net")).repartition(
        parts, "order_id")
    per_order = (members.join(lines, "order_id").where(received).groupBy(*view, "product_id")
                 .agg(F.max_by("net", "received_at").alias("net"))
                 .groupBy(view).agg(F.sum("net").alias("net")))

    def sales(side: Column) -> Column:
        return F.coalesce(F.sum(F.when(side, F.col("net"))), F.lit(0.0))
    closed = F.col("closed")
    return per_order.groupBy("month_start").agg(
        F.count_if(closed).alias("closed_order_count"), sales(closed).alias("closed_net_sales"),
        F.count_if(~closed).alias("current_order_count"), sales(~closed).alias("current_net_sales"),
    ).orderBy("month_start")


def retention_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers grouped by the quarter of their first order, followed quarter by quarter.

    Orders without a date or of unknown customers do not count. Each cohort has a row for
    every quarter up to the latest one with an order, also where nobody of it ordered.
    """
    t = Tables(spark, base_dir)
    orders = C.orders(t).where(F.col("order_date").isNotNull()).select(
        "order_id", "customer_id", F.trunc("order_date", "quarter").alias("quarter"))
    active = (orders.join(C.order_totals(t, "net"), "order_id", "left")
              .groupBy("customer_id", "quarter").agg(F.sum("net").alias("net"))
              .join(t.customers.select("customer_id"), "customer_id", "left_semi"))
    first = F.min("quarter").over(Window.partitionBy("customer_id"))
    ensure_checkpoint_dir(spark)
    cells = (active.withColumn("cohort_start", first).groupBy("cohort_start", "quarter")
             .agg(F.count(F.lit(1)).alias("active"), F.sum("net").alias("net")).checkpoint())
    # Everybody orders in the first quarter of their cohort, so its active customers are its size.
    cohorts = (cells.where(F.col("quarter") == F.col("cohort_start"))
               .select("cohort_start", F.col("active").alias("cohort_size"))
               .withColumn("last", cells.agg(F.max("quarter")).scalar())
               .withColumn("quarter", F.explode(F.expr(
                   "sequence(cohort_start, last, interval 3 months)"))))
    count = F.coalesce("active", F.lit(0))
    return cohorts.join(cells, ["cohort_start", "quarter"], "left").select(
        "cohort_start",
        F.round(F.months_between("quarter", "cohort_start") / 3).cast("int").alias("quarters_since"),
        "cohort_size", count.alias("active_customers"),
        (count / F.col("cohort_size")).alias("retention"),
        F.coalesce("net", F.lit(0.0)).alias("net_sales")).orderBy("cohort_start", "quarters_since")


def forecast_category_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly net sales per category: a tested half year, and a forecast of the next one.

    Each half year is forecast from the months before it alone: the category's mean month
    over the last year, carried on at the yearly growth of the whole trade. Without sales
    two years back, growth is taken as none. No dated orders, no rows.
    """
    t = Tables(spark, base_dir)
    orders = C.orders(t).where(F.col("order_date").isNotNull()).select(
        "order_id", _month("order_date").alias("month"))
    lines = C.line_measures(t, "net").select("order_id", "product_id", "net")
    ensure_checkpoint_dir(spark)
    # Orders without lines stay in, as they too can be the latest.
    monthly = (orders.join(lines, "order_id", "left").groupBy("product_id", "month")
               .agg(F.sum("net").alias("net"))
               .join(t.products.select("product_id", "category_id"), "product_id", "left")
               .groupBy("category_id", "month").agg(F.sum("net").alias("net")).checkpoint())
    last = monthly.agg(F.max("month")).scalar()
    aged = monthly.where(F.col("category_id").isNotNull()).withColumn("last", last).withColumn(
        "age", F.round(F.months_between("last", "month")).cast("int"))

    def year(before: int) -> Column:
        """Sales of the twelve months up to the one ``before`` months ago."""
        return F.coalesce(F.sum(F.when(F.col("age").between(before, before + 11), F.col("net"))), F.lit(0.0))

    def growth(before: int) -> Column:
        now, then = year(before), year(before + 12)
        return F.when((now > 0) & (then > 0), now / then).otherwise(1.0)
    trade = aged.agg(F.struct(growth(6).alias("tested"), growth(0).alias("next"))).scalar()
    means = aged.groupBy("category_id").agg((year(6) / 12).alias("tested"), (year(0) / 12).alias("next"))
    actual = aged.select("category_id", F.col("month").alias("month_start"), "net")
    step = F.col("step")
    ahead = F.when(step > 0, step).otherwise(step + 6)

    def forecast(half: str) -> Column:
        # The mean month of a year lies 5.5 months before its last one.
        return F.coalesce(half, F.lit(0.0)) * F.pow(F.col(f"trade.{half}"), (ahead + 5.5) / 12)
    return (t.categories.select("category_id").withColumn("last", last).withColumn("trade", trade)
            .where(F.col("last").isNotNull())
            .withColumn("step", F.explode(F.sequence(F.lit(-5), F.lit(6))))
            .withColumn("month_start", F.add_months("last", step))
            .join(means, "category_id", "left").join(actual, ["category_id", "month_start"], "left")
            .select("category_id", "month_start",
                    F.when(step <= 0, F.coalesce("net", F.lit(0.0))).alias("actual_net_sales"),
                    F.when(step <= 0, forecast("tested")).otherwise(forecast("next"))
                    .alias("forecast_net_sales")).orderBy("category_id", "month_start"))


def basket_affinity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product pairs that share an order, and how much more often than chance (``lift``).

    An order's distinct products meet by ``order_id``, so the work grows with the square of
    one order's products, not of a product's orders.
    """
    t = Tables(spark, base_dir)
    parts = C.parts_for(t.order_details, LINES_PER_PART)
    items = t.order_details.select("order_id", "product_id").repartition(parts, "order_id").distinct()
    counts = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("baskets"))
    baskets = t.order_details.agg(F.count_distinct("order_id")).scalar()
    a, b = (items.withColumnRenamed("product_id", f"product_{side}") for side in "ab")
    pairs = (a.join(b, "order_id").where("product_a < product_b").groupBy("product_a", "product_b")
             .agg(F.count(F.lit(1)).alias("baskets_together")))
    for side in "ab":
        pairs = pairs.join(counts.select(F.col("product_id").alias(f"product_{side}"),
                                         F.col("baskets").alias(f"with_{side}")), f"product_{side}")
    both, with_a, with_b = (F.col(c).cast("double") for c in ("baskets_together", "with_a", "with_b"))
    return pairs.select("product_a", "product_b", "baskets_together",
                        (both / with_a).alias("confidence_a_to_b"),
                        (both / with_b).alias("confidence_b_to_a"),
                        (both * baskets / (with_a * with_b)).alias("lift"))


# Every month's close is taken as a state of both whole feeds.
def price_response(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the units on an order line change with the price paid, for each product sold.

    A least-squares line through the current lines' units and prices after discount gives
    ``units_per_price``, its standard error, and the elasticity at the mean price. All three are
    null for a product sold at one price only. Lines without units or with an impossible
    discount are left out. Tasks add up moments of their lines, so a product on a third of
    all lines moves as one row per task.
    """
    units, price = F.col("quantity").cast("double"), F.col("price")
    sold = (C.lines(Tables(spark, base_dir))
            .where("quantity > 0 and discount between 0 and 1 and unit_price is not null")
            .withColumn("price", F.col("unit_price").cast("double") * (1 - F.col("discount").cast("double"))))
    sums = sold.groupBy("product_id").agg(
        F.count("*").alias("lines"), F.avg(price).alias("mean_price"), F.avg(units).alias("mean_units"),
        (F.min(price) < F.max(price)).alias("varies"), F.regr_sxx(units, price).alias("sxx"),
        F.regr_sxy(units, price).alias("sxy"), F.regr_syy(units, price).alias("syy"))
    slope = F.when(F.col("varies"), F.col("sxy") / F.col("sxx"))
    unexplained = F.greatest(F.col("syy") - slope * F.col("sxy"), F.lit(0.0))
    error = F.when(F.col("varies") & (F.col("lines") > 2), F.sqrt(unexplained / (F.col("lines") - 2) / F.col("sxx")))
    return sums.select("product_id", "lines", "mean_price", "mean_units", slope.alias("units_per_price"),
                       error.alias("standard_error"),
                       (slope * F.col("mean_price") / F.col("mean_units")).alias("elasticity"))


RESTATE_CLOSED_MONTHS_SQL = """
WITH months AS (
    SELECT DISTINCT CAST(date_trunc('month', order_date) AS DATE) AS m
    FROM order_headers WHERE order_date IS NOT NULL
), states AS (
    SELECT m, true AS closed, m + INTERVAL 1 MONTH AS until FROM months
    UNION ALL SELECT m, false, TIMESTAMP '9999-01-01' FROM months
), o AS (
    SELECT m, closed, order_id, order_date
    FROM states JOIN order_headers ON received_at < until
    QUALIFY row_number() OVER (PARTITION BY m, closed, order_id ORDER BY received_at DESC) = 1
), l AS (
    SELECT m, closed, order_id,
           CAST(unit_price AS DOUBLE) * quantity * (1 - CAST(discount AS DOUBLE)) AS net
    FROM states JOIN order_details ON received_at < until
    QUALIFY row_number() OVER (PARTITION BY m, closed, order_id, product_id
                               ORDER BY received_at DESC) = 1
)
SELECT m AS month_start,
       count(DISTINCT order_id) FILTER (WHERE closed) AS closed_order_count,
       coalesce(sum(net) FILTER (WHERE closed), 0) AS closed_net_sales,
       count(DISTINCT order_id) FILTER (WHERE NOT closed) AS current_order_count,
       coalesce(sum(net) FILTER (WHERE NOT closed), 0) AS current_net_sales
FROM o JOIN l USING (m, closed, order_id)
WHERE date_trunc('month', order_date) = m
GROUP BY m ORDER BY m"""

RETENTION_COHORTS_SQL = C.CURRENT_STATE_SQL + """
, good AS (
    SELECT order_id, customer_id, CAST(date_trunc('quarter', order_date) AS DATE) AS q
    FROM co WHERE order_date IS NOT NULL AND customer_id IN (SELECT customer_id FROM customers)
), born AS (SELECT customer_id, min(q) AS c FROM good GROUP BY 1
), sizes AS (SELECT c, count(*) AS n FROM born GROUP BY 1
), grid AS (
    SELECT c, n, CAST(unnest(generate_series(c, (SELECT max(q) FROM good), INTERVAL 3 MONTH)) AS DATE) AS q
    FROM sizes
), cells AS (
    SELECT c, q, count(DISTINCT customer_id) AS active, sum(ln.net) AS net
    FROM good JOIN born USING (customer_id) LEFT JOIN ln USING (order_id) GROUP BY 1, 2
)
SELECT c AS cohort_start, CAST(date_diff('quarter', c, q) AS INTEGER) AS quarters_since,
       n AS cohort_size, coalesce(active, 0) AS active_customers,
       coalesce(active, 0) / n AS retention, coalesce(net, 0) AS net_sales
FROM grid LEFT JOIN cells USING (c, q) ORDER BY 1, 2"""

BASKET_AFFINITY_SQL = """
WITH i AS (SELECT DISTINCT order_id, product_id FROM order_details),
n AS (SELECT product_id, count(*) AS n FROM i GROUP BY 1),
p AS (SELECT a.product_id AS a, b.product_id AS b, count(*) AS c
      FROM i a JOIN i b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY 1, 2)
SELECT a AS product_a, b AS product_b, c AS baskets_together,
       c / na.n AS confidence_a_to_b, c / nb.n AS confidence_b_to_a,
       c * CAST((SELECT count(DISTINCT order_id) FROM i) AS DOUBLE) / (na.n * nb.n) AS lift
FROM p JOIN n na ON na.product_id = a JOIN n nb ON nb.product_id = b"""

PRICE_RESPONSE_SQL = C.CURRENT_STATE_SQL + """
, sold AS (
    SELECT product_id, CAST(quantity AS DOUBLE) AS units,
           CAST(unit_price AS DOUBLE) * (1 - CAST(discount AS DOUBLE)) AS price
    FROM cl WHERE quantity > 0 AND discount BETWEEN 0 AND 1 AND unit_price IS NOT NULL
), centred AS (
    SELECT *, avg(price) OVER w AS mean_price, avg(units) OVER w AS mean_units
    FROM sold WINDOW w AS (PARTITION BY product_id)
), sums AS (
    SELECT product_id, count(*) AS lines, any_value(mean_price) AS mean_price, any_value(mean_units) AS mean_units,
           CASE WHEN min(price) < max(price) THEN sum((price - mean_price) ** 2) END AS sxx,
           sum((price - mean_price) * (units - mean_units)) AS sxy, sum((units - mean_units) ** 2) AS syy
    FROM centred GROUP BY product_id
)
SELECT product_id, lines, mean_price, mean_units, sxy / sxx AS units_per_price,
       CASE WHEN lines > 2 AND sxx IS NOT NULL
            THEN sqrt(greatest(syy - sxy * sxy / sxx, 0) / (lines - 2) / sxx) END AS standard_error,
       sxy / sxx * mean_price / mean_units AS elasticity
FROM sums"""
