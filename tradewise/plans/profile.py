"""A first look at a delivery: nulls, distinct values and ranges of every column."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradewise import schemas
from tradewise.sources.tables import Tables

# A sketch of 2^14 cells errs by about 0.8 %, and counts a few hundred values exactly.
SKETCH = 14


def column_profile(field: T.StructField) -> Column:
    """All measures of one column as a struct; those that its type does not have are null."""
    value, kind = F.col(f"`{field.name}`"), field.dataType
    number = value.cast("double") if isinstance(kind, T.NumericType) else F.lit(None).cast("double")
    if isinstance(kind, (T.FloatType, T.DoubleType)):
        number = F.when(~F.isnan(value), number)
    dated = isinstance(kind, (T.DateType, T.TimestampType, T.TimestampNTZType))
    day = value.cast("date") if dated else F.lit(None).cast("date")
    length = F.length(value) if isinstance(kind, T.StringType) else F.lit(None).cast("int")
    # Hashed, as the sketch takes no floats or dates and passes over empty texts.
    different = F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), SKETCH)
    return F.struct(
        F.lit(field.name).alias("column_name"), F.count(F.lit(1)).alias("row_count"),
        F.count_if(value.isNull()).alias("null_count"),
        F.hll_sketch_estimate(different).alias("distinct_count"),
        F.min(number).alias("min_value"), F.avg(number).alias("mean_value"),
        F.percentile_approx(number, 0.5).alias("median_value"), F.max(number).alias("max_value"),
        F.min(day).alias("first_date"), F.max(day).alias("last_date"), F.max(length).alias("max_length"))


def table_profile(df: DataFrame, table: str) -> DataFrame:
    """One row per column, all from a single pass over the table."""
    names = [f"c{i}" for i in range(len(df.columns))]
    one = df.agg(*(column_profile(f).alias(n) for f, n in zip(df.schema, names)))
    return one.select(F.explode(F.array(*names)).alias("c")).select(F.lit(table).alias("table_name"), "c.*")


def profile_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profile every column of every table as it arrives, repeated rows included.

    ``distinct_count`` is an estimate within about 2 %, ``median_value`` a value within
    0.01 % of the middle rank; the rest is exact. NaN counts as a value, but not in the
    ranges.
    """
    t = Tables(spark, base_dir)
    return reduce(DataFrame.unionByName, [table_profile(t.table(n), n) for n in schemas.ALL_TABLES])
