"""Ranking patterns shared by the reports.

``top_k`` and ``bottom_k`` sort and limit, which Spark runs as a per-partition
top-k followed by one merge of k rows per partition, never a full sort.  The
per-group patterns are windows that Spark limits per group before the sort
completes.  Every ordering ends with tie-breaking keys, so results never depend
on partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _asc(cols: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in cols]


def top_k(df: DataFrame, by: str, tie_keys: Sequence[str], k: int = 5) -> DataFrame:
    """The k rows with the largest ``by`` (nulls last), ties by ``tie_keys``."""
    return df.orderBy(F.col(by).desc_nulls_last(), *_asc(tie_keys)).limit(k)


def bottom_k(df: DataFrame, by: str, tie_keys: Sequence[str], k: int = 5) -> DataFrame:
    """The k rows with the smallest ``by`` (nulls last), ties by ``tie_keys``."""
    return df.orderBy(F.col(by).asc_nulls_last(), *_asc(tie_keys)).limit(k)


def best_per_group(df: DataFrame, group: Sequence[str], by: str) -> DataFrame:
    """Every row whose ``by`` equals its group's maximum (ties all kept)."""
    w = Window.partitionBy(*group).orderBy(F.col(by).desc())
    return (df.withColumn("_rank", F.rank().over(w))
            .filter(F.col("_rank") == 1).drop("_rank"))


def first_per_group(df: DataFrame, group: Sequence[str], by: str,
                    tie_keys: Sequence[str]) -> DataFrame:
    """Exactly one row per group: largest ``by``, ties by ``tie_keys`` ascending."""
    w = Window.partitionBy(*group).orderBy(F.col(by).desc_nulls_last(), *_asc(tie_keys))
    return (df.withColumn("_row", F.row_number().over(w))
            .filter(F.col("_row") == 1).drop("_row"))


def share_of(value: Column, total: Column) -> Column:
    """value / total × 100, null when the total is null or zero."""
    return F.try_divide(value, total) * F.lit(100.0)
