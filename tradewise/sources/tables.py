"""Typed reads of the trade tables.

A table lives at ``<base_dir>/<name>.parquet`` (a file or a folder of part
files).  Reads check the Parquet schema against the declaration and fail on a
missing or undeclared column and on a type mismatch instead of casting or
dropping silently; the check only reads file footers, so it costs nothing at scale.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewise import schemas


class SchemaMismatch(ValueError):
    """A stored table does not match its declared schema."""


def table_path(base_dir: str, table: str) -> str:
    return f"{base_dir.rstrip('/')}/{table}.parquet"


def check_schema(df: DataFrame, table: str) -> None:
    stored = {f.name: f.dataType for f in df.schema.fields}
    undeclared = sorted(set(stored) - set(schemas.column_names(table)))
    problems = [f"undeclared column {name}" for name in undeclared]
    for c in schemas.TABLE_COLUMNS[table]:
        if c.name not in stored:
            problems.append(f"missing column {c.name}")
        elif stored[c.name] != c.dtype:
            problems.append(
                f"column {c.name} is {stored[c.name].simpleString()}, "
                f"declared {c.dtype.simpleString()}")
    if problems:
        raise SchemaMismatch(f"table {table}: " + "; ".join(problems))


def read_table(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """Read one table under its declared schema (columns in declared order)."""
    df = spark.read.parquet(table_path(base_dir, table))
    check_schema(df, table)
    return df.select(*schemas.column_names(table))


def check_parts(spark: SparkSession, base_dir: str, table: str) -> None:
    """Fail if any part file of a table differs from its declared schema.

    Spark takes a table's schema from one part. Merging all footers, which runs on the
    executors, shows other types and undeclared columns. A part that lacks a column has
    no value in it, so only the footers of such parts are looked at one by one.
    """
    path = table_path(base_dir, table)
    if len(spark.read.parquet(path).inputFiles()) < 2:
        return
    merged = spark.read.option("mergeSchema", True).parquet(path)
    check_schema(merged, table)
    filled = [F.count(c) for c in schemas.column_names(table)]
    suspects = (merged.groupBy("_metadata.file_path").agg(F.least(*filled).alias("filled"))
                .where("filled = 0").select("file_path"))
    for row in suspects.toLocalIterator():
        check_schema(spark.read.parquet(unquote(row.file_path)), table)


class Tables:
    """Lazy bundle of the tables under one folder.

    Attributes are DataFrames read on first use, so a report that needs three
    tables never touches the others.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        self._cache: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base_dir, name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.TABLE_COLUMNS:
            return self.table(name)
        raise AttributeError(name)
