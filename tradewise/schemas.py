"""Declared schemas of the trade tables.

Each column carries its declared rules as field metadata: ``required`` for a
NOT NULL column and ``max_length`` for a text length limit.  The audits read
these rules from here, so a schema change updates every check.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class Col:
    name: str
    dtype: T.DataType
    required: bool = False
    max_length: int | None = None


def _s(name, n=None, required=False):
    return Col(name, T.StringType(), required, n)


def _l(name, required=False):
    return Col(name, T.LongType(), required)


def _i(name, required=False):
    return Col(name, T.IntegerType(), required)


def _f(name, required=False):
    return Col(name, T.FloatType(), required)


def _d(name):
    return Col(name, T.DateType())


TABLE_COLUMNS: dict[str, list[Col]] = {
    "order_details": [
        _l("order_id", True), _l("product_id", True), _f("unit_price", True),
        _i("quantity", True), _f("discount", True),
        Col("received_at", T.TimestampNTZType()),
    ],
    "order_headers": [
        _l("order_id", True), _s("customer_id"), _l("employee_id"), _d("order_date"),
        _d("required_date"), _d("shipped_date"), _l("ship_via"), _f("freight"),
        _s("ship_name", 40), _s("ship_address", 60), _s("ship_city", 15),
        _s("ship_region", 15), _s("ship_postal_code", 10), _s("ship_country", 15),
        Col("received_at", T.TimestampNTZType()),
    ],
    "products": [
        _l("product_id", True), _s("product_name", 40, True), _l("supplier_id"),
        _l("category_id"), _s("quantity_per_unit", 20), _f("unit_price"),
        _i("unit_in_stock"), _i("unit_on_order"), _i("reorder_level"),
        _i("discontinued", True),
    ],
    "customers": [
        _s("customer_id", required=True), _s("company_name", 40, True),
        _s("contact_name", 30), _s("contact_title", 30), _s("address", 60),
        _s("city", 15), _s("region", 15), _s("postal_code", 10), _s("country", 15),
        _s("phone", 24), _s("fax", 24),
    ],
    "employees": [
        _l("employee_id", True), _s("last_name", 20, True), _s("first_name", 10, True),
        _s("title", 30), _s("title_of_courtesy", 25), _d("birth_date"), _d("hire_date"),
        _s("address", 60), _s("city", 15), _s("region", 15), _s("postal_code", 10),
        _s("country", 15), _s("homephone", 24), _s("extension", 4),
        Col("photo", T.BinaryType()), _s("notes"), _l("reports_to"),
        _s("photo_path", 255),
    ],
    "suppliers": [
        _l("supplier_id", True), _s("company_name", 40, True), _s("contact_name", 30),
        _s("contact_title", 30), _s("address", 60), _s("city", 15), _s("region", 15),
        _s("postal_code", 10), _s("country", 15), _s("phone", 24), _s("fax", 24),
        _s("home_page"),
    ],
    "categories": [
        _l("category_id", True), _s("category_name", 15, True), _s("description"),
        Col("picture", T.BinaryType()),
    ],
    "shippers": [
        _l("shipper_id", True), _s("company_name", 40, True), _s("phone", 24),
    ],
    "dump_lines": [
        _l("line_no"), _s("line"),
    ],
}

# Primary keys of the tables that have one.
PRIMARY_KEYS: dict[str, list[str]] = {
    "categories": ["category_id"],
    "shippers": ["shipper_id"],
    "suppliers": ["supplier_id"],
    "products": ["product_id"],
    "customers": ["customer_id"],
    "employees": ["employee_id"],
    "order_headers": ["order_id"],
    "order_details": ["order_id", "product_id"],
}

# The eight tables of the trade database proper (the dump is a separate input).
TRADE_TABLES = ["order_details", "order_headers", "products", "customers",
                "employees", "suppliers", "categories", "shippers"]
ALL_TABLES = TRADE_TABLES + ["dump_lines"]


def schema_of(table: str) -> T.StructType:
    """The declared StructType of ``table``, rules kept as field metadata."""
    fields = []
    for c in TABLE_COLUMNS[table]:
        meta = {}
        if c.required:
            meta["required"] = True
        if c.max_length is not None:
            meta["max_length"] = c.max_length
        fields.append(T.StructField(c.name, c.dtype, not c.required, meta))
    return T.StructType(fields)


def column_names(table: str) -> list[str]:
    return [c.name for c in TABLE_COLUMNS[table]]


def declared_rules(table: str) -> list[tuple[str, str, int | None]]:
    """(column, rule, limit) for every declared rule of ``table``.

    Key columns are always ``not_null``; ``max_length`` carries its limit.
    """
    keys = set(PRIMARY_KEYS.get(table, []))
    rules = []
    for c in TABLE_COLUMNS[table]:
        if c.required or c.name in keys:
            rules.append((c.name, "not_null", None))
        if c.max_length is not None:
            rules.append((c.name, "max_length", c.max_length))
    return rules
