"""Build small trade tables for tests, written as Parquet under the declared schemas.

All rows are made up for the tests.  Columns left out of a row are null, and
tables left out are written empty, so each test states only what it checks.
"""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import types as T

from tradewise import schemas

D = dt.date
TS = dt.datetime


_ARROW = {T.LongType(): pa.int64(), T.IntegerType(): pa.int32(), T.FloatType(): pa.float32(),
          T.StringType(): pa.string(), T.DateType(): pa.date32(),
          T.TimestampNTZType(): pa.timestamp("us"), T.BinaryType(): pa.binary()}


def arrow_schema(table: str) -> pa.Schema:
    return pa.schema([(c.name, _ARROW[c.dtype]) for c in schemas.TABLE_COLUMNS[table]])


def write_tables(spark, base_dir: str, **tables: list[dict]) -> str:
    """Write every declared table under ``base_dir``; unnamed tables are empty."""
    os.makedirs(base_dir, exist_ok=True)
    for name in schemas.ALL_TABLES:
        schema = arrow_schema(name)
        rows = tables.get(name, [])
        cols = {f.name: pa.array([r.get(f.name) for r in rows], type=f.type) for f in schema}
        pq.write_table(pa.table(cols, schema=schema), f"{base_dir}/{name}.parquet")
    return base_dir


def line(order_id, product_id, unit_price, quantity, discount=0.0,
         received_at=TS(2024, 1, 1)) -> dict:
    return dict(order_id=order_id, product_id=product_id, unit_price=unit_price,
                quantity=quantity, discount=discount, received_at=received_at)


def order(order_id, customer_id="QUVEX", order_date=D(2024, 1, 10), received_at=TS(2024, 1, 1),
          **kw) -> dict:
    return dict(order_id=order_id, customer_id=customer_id, order_date=order_date,
                received_at=received_at, **kw)
