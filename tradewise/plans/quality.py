"""Data quality: key audits, declared-rule audits and validation quarantines.

Audits run one aggregation per table (all rules of a table in a single scan)
and stack the results into rows.  Validation tags every current row with the
first rule it fails; the tagged rows are checkpointed to the shared folder
once, then split into the quarantine and the validated table, so the feed is
merged only once and a lost executor does not recompute it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewise import schemas
from tradewise.plans import common as C
from tradewise.session import ensure_checkpoint_dir, work_dir
from tradewise.sources.sinks import write_table
from tradewise.sources.tables import Tables


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def key_audit(df: DataFrame, table: str, keys: list[str]) -> DataFrame:
    """One row: distinct non-null keys seen more than once, and rows with a null key."""
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(
        F.coalesce(F.sum(F.when(~any_null & (F.col("n") > 1), 1)), F.lit(0))
        .cast("long").alias("duplicate_keys"),
        F.coalesce(F.sum(F.when(any_null, F.col("n"))), F.lit(0))
        .cast("long").alias("null_keys"),
    ).select(F.lit(table).alias("table_name"), "duplicate_keys", "null_keys")


def audit_primary_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Duplicate and null primary-key values of each raw table."""
    t = Tables(spark, base_dir)
    return _union([key_audit(t.table(name), name, keys)
                   for name, keys in schemas.PRIMARY_KEYS.items()])


def rule_audit(df: DataFrame, table: str) -> DataFrame:
    """Violations of every declared rule of ``table``, one row per rule."""
    rules = schemas.declared_rules(table)
    aggs = []
    for i, (col, rule, limit) in enumerate(rules):
        bad = F.col(col).isNull() if rule == "not_null" else F.length(col) > limit
        aggs.append(F.count_if(bad).alias(f"v{i}"))
    one = df.agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(col).alias("column_name"), F.lit(rule).alias("rule"),
                 F.col(f"v{i}").alias("violations"))
        for i, (col, rule, _) in enumerate(rules)]))
    return one.select(stacked.alias("r")).select(
        F.lit(table).alias("table_name"), "r.column_name", "r.rule",
        F.col("r.violations").cast("long").alias("violations"))


def audit_column_constraints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows breaking each declared not-null and text-length rule, per table."""
    t = Tables(spark, base_dir)
    return _union([rule_audit(t.table(name), name) for name in schemas.TRADE_TABLES])


def _first_failure(checks: list[tuple[str, Column]]) -> Column:
    expr = None
    for reason, failed in checks:
        expr = F.when(failed, reason) if expr is None else expr.when(failed, reason)
    return expr


def _known(ids: DataFrame, col: str, flag: str) -> DataFrame:
    return ids.select(col).where(F.col(col).isNotNull()).distinct().withColumn(flag, F.lit(True))


def tag_lines(t: Tables) -> DataFrame:
    """Current lines with ``reason``: the first validity rule they fail, or null."""
    lines = C.lines(t)
    tagged = (lines.join(_known(t.order_headers, "order_id", "_order"), "order_id", "left")
              .join(_known(t.products, "product_id", "_product"), "product_id", "left"))
    reason = _first_failure([
        ("unknown_order", F.col("_order").isNull()),
        ("unknown_product", F.col("_product").isNull()),
        ("bad_quantity", F.col("quantity") <= 0),
        ("bad_discount", (F.col("discount") < 0) | (F.col("discount") > 1)),
        ("bad_price", F.col("unit_price") <= 0),
    ])
    cols = schemas.column_names("order_details")
    return tagged.select(*cols, reason.alias("reason"))


def tag_orders(t: Tables) -> DataFrame:
    """Current orders with ``reason``: the first validity rule they fail, or null."""
    o = C.orders(t)
    c = _known(t.customers, "customer_id", "_customer")
    e = _known(t.employees, "employee_id", "_employee")
    s = _known(t.shippers.withColumnRenamed("shipper_id", "ship_via"), "ship_via", "_shipper")
    tagged = (o.join(c, "customer_id", "left").join(e, "employee_id", "left")
              .join(F.broadcast(s), "ship_via", "left"))
    reason = _first_failure([
        ("missing_order_date", F.col("order_date").isNull()),
        ("unknown_customer", F.col("customer_id").isNotNull() & F.col("_customer").isNull()),
        ("unknown_employee", F.col("employee_id").isNotNull() & F.col("_employee").isNull()),
        ("unknown_shipper", F.col("ship_via").isNotNull() & F.col("_shipper").isNull()),
        ("ship_before_order", F.col("shipped_date") < F.col("order_date")),
        ("negative_freight", F.col("freight") < 0),
    ])
    cols = schemas.column_names("order_headers")
    return tagged.select(*cols, reason.alias("reason"))


def split_tagged(spark: SparkSession, tagged: DataFrame, quarantine_path: str,
                 valid_path: str, key_cols: list[str],
                 transform_valid=None) -> tuple[DataFrame, DataFrame]:
    """Write failing rows (keys and reason) and passing rows; return both read back."""
    ensure_checkpoint_dir(spark)
    tagged = tagged.checkpoint()
    bad = tagged.filter(F.col("reason").isNotNull()).select(*key_cols, "reason")
    good = tagged.filter(F.col("reason").isNull()).drop("reason")
    if transform_valid is not None:
        good = transform_valid(good)
    write_table(bad, quarantine_path)
    write_table(good, valid_path)
    return spark.read.parquet(quarantine_path), spark.read.parquet(valid_path)


def quarantine_invalid_lines(spark: SparkSession, base_dir: str,
                             out_dir: str | None = None) -> DataFrame:
    """Set aside current lines failing a validity rule; write the validated lines."""
    out = out_dir or work_dir(spark, "quarantine_invalid_lines")
    bad, _ = split_tagged(spark, tag_lines(Tables(spark, base_dir)),
                          f"{out}/quarantine/order_details", f"{out}/order_details",
                          ["order_id", "product_id"])
    return bad


def quarantine_invalid_orders(spark: SparkSession, base_dir: str,
                              out_dir: str | None = None) -> DataFrame:
    """Set aside current orders failing a validity rule; write the validated orders."""
    out = out_dir or work_dir(spark, "quarantine_invalid_orders")
    bad, _ = split_tagged(spark, tag_orders(Tables(spark, base_dir)),
                          f"{out}/quarantine/order_headers", f"{out}/order_headers",
                          ["order_id"])
    return bad


def _sql_union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


def _pk_sql(table: str, keys: list[str]) -> str:
    k = ", ".join(keys)
    any_null = " OR ".join(f"{c} IS NULL" for c in keys)
    return (f"SELECT '{table}' AS table_name, "
            f"CAST(coalesce(sum(CASE WHEN NOT ({any_null}) AND n > 1 THEN 1 END), 0) AS BIGINT) "
            f"AS duplicate_keys, "
            f"CAST(coalesce(sum(CASE WHEN {any_null} THEN n END), 0) AS BIGINT) AS null_keys "
            f"FROM (SELECT {k}, count(*) AS n FROM {table} GROUP BY {k})")


def _rule_sql(table: str) -> list[str]:
    out = []
    for col, rule, limit in schemas.declared_rules(table):
        cond = f"{col} IS NULL" if rule == "not_null" else f"length({col}) > {limit}"
        out.append(f"SELECT '{table}' AS table_name, '{col}' AS column_name, '{rule}' AS rule, "
                   f"CAST(count(*) FILTER (WHERE {cond}) AS BIGINT) AS violations FROM {table}")
    return out


# The audits' DuckDB statements are generated from the declared schemas, one
# SELECT per table or rule, so they always cover every declared key and rule.
AUDIT_PRIMARY_KEYS_SQL = _sql_union([_pk_sql(t, k) for t, k in schemas.PRIMARY_KEYS.items()])

AUDIT_COLUMN_CONSTRAINTS_SQL = _sql_union(
    [q for t in schemas.TRADE_TABLES for q in _rule_sql(t)])

QUARANTINE_INVALID_LINES_SQL = """
WITH cl AS (
    SELECT * FROM order_details
    QUALIFY row_number() OVER (PARTITION BY order_id, product_id
                               ORDER BY received_at DESC) = 1
)
SELECT * FROM (
    SELECT order_id, product_id,
           CASE WHEN order_id NOT IN (SELECT order_id FROM order_headers) THEN 'unknown_order'
                WHEN product_id NOT IN (SELECT product_id FROM products) THEN 'unknown_product'
                WHEN quantity <= 0 THEN 'bad_quantity'
                WHEN discount < 0 OR discount > 1 THEN 'bad_discount'
                WHEN unit_price <= 0 THEN 'bad_price' END AS reason
    FROM cl
) WHERE reason IS NOT NULL"""

QUARANTINE_INVALID_ORDERS_SQL = """
WITH co AS (
    SELECT * FROM order_headers
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY received_at DESC) = 1
)
SELECT * FROM (
    SELECT order_id,
           CASE WHEN order_date IS NULL THEN 'missing_order_date'
                WHEN customer_id IS NOT NULL
                     AND customer_id NOT IN (SELECT customer_id FROM customers
                                             WHERE customer_id IS NOT NULL)
                    THEN 'unknown_customer'
                WHEN employee_id IS NOT NULL
                     AND employee_id NOT IN (SELECT employee_id FROM employees
                                             WHERE employee_id IS NOT NULL)
                    THEN 'unknown_employee'
                WHEN ship_via IS NOT NULL
                     AND ship_via NOT IN (SELECT shipper_id FROM shippers
                                          WHERE shipper_id IS NOT NULL)
                    THEN 'unknown_shipper'
                WHEN shipped_date < order_date THEN 'ship_before_order'
                WHEN freight < 0 THEN 'negative_freight' END AS reason
    FROM co
) WHERE reason IS NOT NULL"""
