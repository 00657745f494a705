"""Writers for cleaned tables and report exports.

Outputs always go to a folder the caller names (never the folder being read)
and are written whole with ``overwrite``, so rerunning a job after a failure
replaces its partial output with the same files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def _would_replace(path: str, source: str) -> bool:
    """Whether writing over ``path`` would delete ``source``: the same folder or one above it."""
    a, b = os.path.normpath(path.rstrip("/")), os.path.normpath(source.rstrip("/"))
    return a == b or b.startswith(a + "/")


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                reading_from: str | None = None) -> str:
    """Write ``df`` as Parquet at ``path``, refusing to overwrite its own input or a folder above it."""
    if reading_from is not None and _would_replace(path, reading_from):
        raise ValueError(f"refusing to write over the input folder {path}")
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


# Values stay as they are: spaces at either end are kept and a quote is doubled. A null is
# an empty field, an empty text a quoted one.
CSV_FORMAT = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False,
              "ignoreTrailingWhiteSpace": False}


def write_csv_report(df: DataFrame, path: str) -> str:
    """Write a report as CSV with a header row, for BI tools."""
    df.write.mode("overwrite").options(**CSV_FORMAT).csv(path)
    return path


def read_csv_report(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read back a report folder written by :func:`write_csv_report`, value for value.

    Any ``nullValue`` but the default makes Spark tell empty fields from quoted ones.
    """
    return (spark.read.options(**CSV_FORMAT, multiLine=True, nullValue="\u0000")
            .schema(schema).csv(path))
