"""Read the result of a SQL query run on an external relational database.

A plain query is read by one task, which is right for small results.  For a
large result, name a numeric or date ``partition_column`` with its bounds:
the query is then wrapped as a derived table and Spark issues
``num_partitions`` range queries in parallel, one per task.  Credentials come
from the caller (or the cluster's secret store), never from code.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def jdbc_options(url: str, query: str, partition_column: str | None = None,
                 lower_bound=None, upper_bound=None, num_partitions: int | None = None,
                 fetch_size: int = 10_000,
                 properties: Mapping[str, str] | None = None) -> dict[str, str]:
    """The reader options for ``query``; partitioned when a column is given."""
    opts = {"url": url, "fetchsize": str(fetch_size), **(properties or {})}
    if partition_column is None:
        opts["query"] = query
        return opts
    if lower_bound is None or upper_bound is None or not num_partitions:
        raise ValueError("a partitioned read needs lower_bound, upper_bound and num_partitions")
    opts.update({
        "dbtable": f"({query}) AS source_query",
        "partitionColumn": partition_column,
        "lowerBound": str(lower_bound),
        "upperBound": str(upper_bound),
        "numPartitions": str(num_partitions),
    })
    return opts


def read_database_query(spark: SparkSession, url: str, query: str,
                        partition_column: str | None = None, lower_bound=None,
                        upper_bound=None, num_partitions: int | None = None,
                        fetch_size: int = 10_000,
                        properties: Mapping[str, str] | None = None) -> DataFrame:
    """A DataFrame over the rows ``query`` returns on the database at ``url``.

    ``properties`` carries driver settings such as ``user``, ``password`` and
    ``driver``; the JDBC driver jar must be on the cluster's classpath.
    """
    opts = jdbc_options(url, query, partition_column, lower_bound, upper_bound,
                        num_partitions, fetch_size, properties)
    return spark.read.format("jdbc").options(**opts).load()
