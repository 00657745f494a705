"""Source helpers that need no external system."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from builders import arrow_schema
from tradewise.sources.jdbc import jdbc_options
from tradewise.sources.tables import SchemaMismatch, check_parts


def test_plain_query_is_one_read():
    opts = jdbc_options("jdbc:postgresql://db/trade", "SELECT * FROM orders",
                        properties={"user": "reader"})
    assert opts["query"] == "SELECT * FROM orders"
    assert "dbtable" not in opts and opts["user"] == "reader"


def test_partitioned_query_becomes_a_derived_table():
    opts = jdbc_options("jdbc:postgresql://db/trade", "SELECT * FROM orders", "order_id",
                        1, 1_000_000, 64)
    assert opts["dbtable"] == "(SELECT * FROM orders) AS source_query"
    assert (opts["partitionColumn"], opts["numPartitions"]) == ("order_id", "64")
    assert "query" not in opts


def test_partitioned_query_needs_bounds():
    with pytest.raises(ValueError):
        jdbc_options("jdbc:postgresql://db/trade", "SELECT 1", "id")


@pytest.mark.parametrize("change, problem", [
    (lambda part: part.drop(["phone"]), "missing column phone"),
    (lambda part: part.append_column("fax", part["phone"]), "undeclared column fax"),
    (lambda part: part, None)])
def test_every_part_file_must_match(spark, tmp_dir, change, problem):
    part = pa.table({"shipper_id": [1], "company_name": ["Made-up Carrier"], "phone": [None]},
                    schema=arrow_schema("shippers"))
    folder = f"{tmp_dir}/a folder/shippers.parquet"
    os.makedirs(folder)
    pq.write_table(part, f"{folder}/part-0.parquet")
    pq.write_table(change(part), f"{folder}/part-1.parquet")
    if problem is None:
        return check_parts(spark, f"{tmp_dir}/a folder", "shippers")
    with pytest.raises(SchemaMismatch, match=problem):
        check_parts(spark, f"{tmp_dir}/a folder", "shippers")
