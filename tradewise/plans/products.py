"""Product reports: category sales, prices, best sellers, discounts.

Lines are summed per ``product_id`` before any join to products, so the hot
product (about a tenth of all lines) is collapsed by the partial aggregation
on the map side and the join sees one row per product.  Name-level groups are
formed after that join, so namesakes merge exactly as the reports require.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewise.operators.ranking import best_per_group, bottom_k, share_of, top_k
from tradewise.plans import common as C
from tradewise.sources.tables import Tables


def _qty() -> F.Column:
    return F.col("quantity").cast("long")


def _named_pairs(t: Tables, **merged: str) -> DataFrame:
    """Per (product_name, category_name): new names for the named sums per product, added up."""
    per_product = C.product_totals(t, *merged.values())
    named = per_product.join(C.products_named(t), "product_id")
    return named.groupBy("product_name", "category_name").agg(
        *[F.sum(n).alias(new) for new, n in merged.items()])


def product_total_quantity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units over all current lines."""
    t = Tables(spark, base_dir)
    return C.lines(t).agg(F.sum(_qty()).alias("total_quantity"))


def product_category_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units and net sales per category name, units descending."""
    t = Tables(spark, base_dir)
    per_product = C.product_totals(t, "q", "net")
    named = per_product.join(C.products_named(t), "product_id")
    return (named.groupBy("category_name")
            .agg(F.sum("q").alias("total_quantity"), F.sum("net").alias("net_sales"))
            .orderBy(F.col("total_quantity").desc_nulls_first(), "category_name"))


def product_average_price(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unweighted mean list price over products with a price."""
    t = Tables(spark, base_dir)
    return t.products.agg(F.avg(F.col("unit_price").cast("double")).alias("average_price"))


def product_price_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every product with a known category, list price descending, nulls first."""
    t = Tables(spark, base_dir)
    return (C.products_named(t, "unit_price")
            .select(F.col("product_name").alias("product"), F.col("unit_price").alias("price"),
                    F.col("category_name").alias("category"))
            .orderBy(F.col("price").desc_nulls_first(), "product", "category"))


def product_price_extremes_share(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The k dearest and k cheapest sold products, with their share of all net sales.

    The share's denominator is the net of every current line, joined or not.
    Unknown products form one group, which sorts last and leaves after the limit,
    so that both ends and the total read the same sums and the lines merge once.
    """
    t = Tables(spark, base_dir)
    per_product = C.product_totals(t, "net")
    p = C.products_named(t, "unit_price").withColumn("_known", F.lit(True))
    groups = (per_product.join(p, "product_id", "left")
              .groupBy("product_name", "category_name", "unit_price", "_known")
              .agg(F.sum("net").alias("per_product_net_sales")))
    ties = ["product_name", "category_name"]
    both = top_k(groups, "unit_price", [*ties, "_known"], k).unionByName(
        bottom_k(groups, "unit_price", [*ties, "_known"], k)).filter("_known")
    total = groups.agg(F.sum("per_product_net_sales")).scalar()
    return (both
            .select("product_name", "category_name", "unit_price", "per_product_net_sales",
                    share_of(F.col("per_product_net_sales"), total)
                    .alias("share_total_sales"))
            .orderBy(F.col("unit_price").desc_nulls_first(), *ties))


def product_top_by_quantity(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The k (product name, category) pairs with the most units, with net sales."""
    t = Tables(spark, base_dir)
    pairs = _named_pairs(t, total_quantity="q", net_sales="net")
    return top_k(pairs, "total_quantity", ["product_name", "category_name"], k)


def product_discount_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products ever sold at a discount, and the rest (unsold ones included).

    The discount filter runs before the join, on the lines; the right side is
    one row per discounted product id, so the left join keeps products unique.
    """
    t = Tables(spark, base_dir)
    discounted = (C.lines(t).filter(F.col("discount") > 0).select("product_id")
                  .distinct().withColumn("_hit", F.lit(1)))
    p = t.products.select("product_id").join(discounted, "product_id", "left")
    hit = F.col("_hit").isNotNull()
    return p.agg(F.sum(F.when(hit, 1).otherwise(0)).cast("long").alias("products_with_discount"),
                 F.sum(F.when(hit, 0).otherwise(1)).cast("long")
                 .alias("products_without_discount"))


def product_top_discounted(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The k (product name, category) pairs with the largest total discount."""
    t = Tables(spark, base_dir)
    pairs = _named_pairs(t, total_discount="d")
    return top_k(pairs, "total_discount", ["product_name", "category_name"], k)


def product_discount_share(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The k most-discounted pairs on discounted lines only.

    ``per_product_total_sales`` is valued at the list price, while the
    percentage divides by the line-price value, as the original report does.
    Units are summed per product first; the list price is constant per product.
    """
    t = Tables(spark, base_dir)
    per_product = C.product_totals(t, "d", "q", "gross", only=F.col("discount") > 0)
    named = per_product.join(C.products_named(t, "unit_price"), "product_id")
    pairs = (named.groupBy("product_name", "category_name")
             .agg(F.sum("d").alias("total_discount"),
                  F.sum(F.col("q") * F.col("unit_price").cast("double"))
                  .alias("per_product_total_sales"),
                  F.sum("gross").alias("_v")))
    pairs = pairs.withColumn("discount_percentage_totalsales",
                             share_of(F.col("total_discount"), F.col("_v"))).drop("_v")
    return top_k(pairs, "total_discount", ["product_name", "category_name"], k)


def product_best_category_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per order month, every category whose units equal the month's maximum.

    Lines meet the order months in one join on order_id, are summed per
    (product, month) and only then joined to products.
    """
    t = Tables(spark, base_dir)
    o = (C.orders(t).filter(F.col("order_date").isNotNull())
         .select("order_id", F.year("order_date").alias("year"),
                 F.month("order_date").alias("month")))
    per = (C.lines(t).join(o, "order_id")
           .groupBy("product_id", "year", "month").agg(F.sum(_qty()).alias("q")))
    cat = (per.join(C.products_named(t), "product_id")
           .groupBy("year", "month", "category_name")
           .agg(F.sum("q").alias("total_quantity_sold")))
    return (best_per_group(cat, ["year", "month"], "total_quantity_sold")
            .orderBy("year", "month", "category_name"))


def favorites_of_top_customers(t: Tables, measure: str, k: int = 5) -> DataFrame:
    """The most-bought product (by units, ties to the lower id) of each top customer.

    One pass sums units and sales per customer and product.  Per customer, that
    gives both the rank among customers and the favourite, which is chosen among
    the products with a known category.
    """
    per = (C.line_measures(t, measure).join(C.orders(t).select("order_id", "customer_id"), "order_id")
           .groupBy("customer_id", "product_id")
           .agg(F.sum(_qty()).alias("total_quantity"), F.sum(measure).alias("_sales")))
    p = C.products_named(t).withColumn("_known", F.lit(True))
    by_units = F.when(F.col("_known"), F.struct("total_quantity", -F.col("product_id")))
    buyers = (per.join(p, "product_id", "left").groupBy("customer_id")
              .agg(F.sum("_sales").alias("_sales"),
                   F.max_by(F.struct("product_name", "category_name", "total_quantity"),
                            by_units).alias("best"))
              .join(t.customers.select("customer_id", "company_name"), "customer_id"))
    return (top_k(buyers, "_sales", ["customer_id"], k).filter(F.col("best").isNotNull())
            .select("customer_id", "company_name", "best.*")
            .orderBy(F.col("total_quantity").desc_nulls_first(), "customer_id"))


def product_top_customer_favorites(spark: SparkSession, base_dir: str,
                                   k: int = 5) -> DataFrame:
    """The most-bought product of each of the k customers with the highest net sales."""
    return favorites_of_top_customers(Tables(spark, base_dir), "net", k)


def product_top_supplier_products(spark: SparkSession, base_dir: str,
                                  k: int = 5) -> DataFrame:
    """Every sold (product name, category) of the k suppliers with the most units."""
    t = Tables(spark, base_dir)
    per_product = C.product_totals(t, "q")
    p = t.products.select("product_id", "product_name", "supplier_id", "category_id")
    sup = t.suppliers.select("supplier_id", F.col("company_name").alias("supplier"))
    with_sup = per_product.join(p, "product_id")
    sup_totals = (with_sup.groupBy("supplier_id").agg(F.sum("q").alias("_supplier_total"))
                  .join(sup, "supplier_id"))
    top = top_k(sup_totals, "_supplier_total", ["supplier_id"], k)
    cat = t.categories.select("category_id", "category_name")
    rows = (with_sup.join(F.broadcast(top), "supplier_id")
            .join(F.broadcast(cat), "category_id")
            .groupBy("supplier_id", "supplier", "_supplier_total", "product_name",
                     "category_name")
            .agg(F.sum("q").alias("totalsold")))
    return (rows.orderBy(F.col("_supplier_total").desc(), "supplier_id",
                         F.col("totalsold").desc(), "product_name", "category_name")
            .select("supplier", F.col("product_name").alias("product"),
                    F.col("category_name").alias("category"), "totalsold"))


_PNC = """
FROM ln JOIN products p ON ln.product_id = p.product_id
        JOIN categories c ON p.category_id = c.category_id"""

PRODUCT_TOTAL_QUANTITY_SQL = C.CURRENT_STATE_SQL + """
SELECT CAST(sum(quantity) AS BIGINT) AS total_quantity FROM ln"""

PRODUCT_CATEGORY_SALES_SQL = C.CURRENT_STATE_SQL + """
SELECT c.category_name, CAST(sum(ln.quantity) AS BIGINT) AS total_quantity,
       sum(ln.net) AS net_sales""" + _PNC + """
GROUP BY 1 ORDER BY total_quantity DESC"""

PRODUCT_AVERAGE_PRICE_SQL = """
SELECT avg(CAST(unit_price AS DOUBLE)) AS average_price FROM products"""

PRODUCT_PRICE_RANKING_SQL = """
SELECT p.product_name AS product, p.unit_price AS price, c.category_name AS category
FROM products p JOIN categories c ON p.category_id = c.category_id
ORDER BY price DESC NULLS FIRST"""

PRODUCT_PRICE_EXTREMES_SHARE_SQL = C.CURRENT_STATE_SQL + """
, g AS (
    SELECT p.product_name, c.category_name, p.unit_price, sum(ln.net) AS per_product_net_sales
    """ + _PNC + """
    GROUP BY 1, 2, 3
), both_ends AS (
    (SELECT * FROM g ORDER BY unit_price DESC NULLS LAST, product_name, category_name LIMIT 5)
    UNION ALL
    (SELECT * FROM g ORDER BY unit_price ASC NULLS LAST, product_name, category_name LIMIT 5)
)
SELECT b.*, b.per_product_net_sales / NULLIF((SELECT sum(net) FROM ln), 0) * 100
       AS share_total_sales
FROM both_ends b ORDER BY unit_price DESC"""

PRODUCT_TOP_BY_QUANTITY_SQL = C.CURRENT_STATE_SQL + """
SELECT p.product_name, c.category_name, CAST(sum(ln.quantity) AS BIGINT) AS total_quantity,
       sum(ln.net) AS net_sales""" + _PNC + """
GROUP BY 1, 2 ORDER BY total_quantity DESC, product_name, category_name LIMIT 5"""

PRODUCT_DISCOUNT_COVERAGE_SQL = C.CURRENT_STATE_SQL + """
, d AS (SELECT DISTINCT product_id FROM ln WHERE discount > 0)
SELECT CAST(sum(CASE WHEN d.product_id IS NOT NULL THEN 1 ELSE 0 END) AS BIGINT)
           AS products_with_discount,
       CAST(sum(CASE WHEN d.product_id IS NULL THEN 1 ELSE 0 END) AS BIGINT)
           AS products_without_discount
FROM products p LEFT JOIN d ON p.product_id = d.product_id"""

PRODUCT_TOP_DISCOUNTED_SQL = C.CURRENT_STATE_SQL + """
SELECT p.product_name, c.category_name,
       sum(CAST(ln.discount AS DOUBLE) * ln.quantity * CAST(ln.unit_price AS DOUBLE))
           AS total_discount""" + _PNC + """
GROUP BY 1, 2 ORDER BY total_discount DESC, product_name, category_name LIMIT 5"""

PRODUCT_DISCOUNT_SHARE_SQL = C.CURRENT_STATE_SQL + """
SELECT p.product_name, c.category_name,
       sum(CAST(ln.discount AS DOUBLE) * ln.quantity * CAST(ln.unit_price AS DOUBLE))
           AS total_discount,
       sum(ln.quantity * CAST(p.unit_price AS DOUBLE)) AS per_product_total_sales,
       sum(CAST(ln.discount AS DOUBLE) * ln.quantity * CAST(ln.unit_price AS DOUBLE))
           / NULLIF(sum(ln.quantity * CAST(ln.unit_price AS DOUBLE)), 0) * 100
           AS discount_percentage_totalsales""" + _PNC + """
WHERE ln.discount > 0
GROUP BY 1, 2 ORDER BY total_discount DESC, product_name, category_name LIMIT 5"""

PRODUCT_BEST_CATEGORY_BY_MONTH_SQL = C.CURRENT_STATE_SQL + """
, m AS (
    SELECT CAST(year(co.order_date) AS INTEGER) AS year,
           CAST(month(co.order_date) AS INTEGER) AS month,
           c.category_name, CAST(sum(ln.quantity) AS BIGINT) AS total_quantity_sold
    """ + _PNC + """
         JOIN co ON ln.order_id = co.order_id
    WHERE co.order_date IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT * FROM m
QUALIFY rank() OVER (PARTITION BY year, month ORDER BY total_quantity_sold DESC) = 1
ORDER BY year, month"""

_TOP_CUSTOMER_FAVORITES_SQL = C.CURRENT_STATE_SQL + """
, top AS (
    SELECT cu.customer_id, cu.company_name, sum(ln.{m}) AS v
    FROM co JOIN customers cu ON co.customer_id = cu.customer_id
            JOIN ln ON ln.order_id = co.order_id
    GROUP BY 1, 2 ORDER BY v DESC, customer_id LIMIT 5
), per AS (
    SELECT top.customer_id, top.company_name, p.product_id, p.product_name, c.category_name,
           CAST(sum(ln.quantity) AS BIGINT) AS total_quantity
    FROM top JOIN co ON co.customer_id = top.customer_id
             JOIN ln ON ln.order_id = co.order_id
             JOIN products p ON ln.product_id = p.product_id
             JOIN categories c ON p.category_id = c.category_id
    GROUP BY 1, 2, 3, 4, 5
)
SELECT customer_id, company_name, product_name, category_name, total_quantity FROM per
QUALIFY row_number() OVER (PARTITION BY customer_id
                           ORDER BY total_quantity DESC, product_id) = 1
ORDER BY total_quantity DESC"""

PRODUCT_TOP_CUSTOMER_FAVORITES_SQL = _TOP_CUSTOMER_FAVORITES_SQL.replace("{m}", "net")

PRODUCT_TOP_SUPPLIER_PRODUCTS_SQL = C.CURRENT_STATE_SQL + """
, top AS (
    SELECT s.supplier_id, s.company_name, sum(ln.quantity) AS st
    FROM ln JOIN products p ON ln.product_id = p.product_id
            JOIN suppliers s ON p.supplier_id = s.supplier_id
    GROUP BY 1, 2 ORDER BY st DESC, supplier_id LIMIT 5
)
SELECT top.company_name AS supplier, p.product_name AS product, c.category_name AS category,
       CAST(sum(ln.quantity) AS BIGINT) AS totalsold
FROM top JOIN products p ON p.supplier_id = top.supplier_id
         JOIN ln ON ln.product_id = p.product_id
         JOIN categories c ON p.category_id = c.category_id
GROUP BY top.supplier_id, top.st, 1, 2, 3
ORDER BY top.st DESC, totalsold DESC"""
