"""Parse one-line ``INSERT INTO name VALUES (...);`` records of a text dump.

The dump is a table of (line_no, line).  Parsing is a distributed text job:
one regular expression validates a whole record and another splits its value
list, both evaluated by Spark on each line, so no line passes through Python
and the work spreads over all partitions of the dump.

A value is ``NULL``, a number, or a single-quoted literal in which ``''``
stands for one quote; backslashes are literal.  Possessive quantifiers keep
the patterns linear-time on long or malformed lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradewise.session import work_dir
from tradewise.sources.sinks import write_table
from tradewise.sources.tables import Tables

# One value of a record, and a full well-formed record (table name in group 1,
# value list in group 2).
VALUE = r"(?:NULL|[-+]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][-+]?\d++)?|'(?:[^']++|'')*+')"
RECORD = (r"^INSERT INTO (\w+) VALUES \((\s*+" + VALUE + r"(?:\s*+,\s*+" + VALUE
          + r")*+\s*+)\);$")
# Splits a valid value list into its values (quoted literals or bare tokens).
TOKEN = r"'(?:[^']++|'')*+'|[^,\s]++"

# Number of values of the tables that get typed rows; records of others may have any.
ARITY = {"territories": 3, "employee_territories": 2}

TERRITORIES = T.StructType([
    T.StructField("line_no", T.LongType()), T.StructField("territory_id", T.StringType()),
    T.StructField("territory_description", T.StringType()),
    T.StructField("region_id", T.IntegerType())])
EMPLOYEE_TERRITORIES = T.StructType([
    T.StructField("line_no", T.LongType()), T.StructField("employee_id", T.LongType()),
    T.StructField("territory_id", T.StringType())])


def _unquote(v: Column) -> Column:
    """A raw value as text: quotes removed and '' made ', bare NULL as null."""
    quoted = v.startswith("'")
    inner = F.regexp_replace(F.substring(v, 2, F.length(v) - 2), "''", "'")
    return F.when(v == "NULL", F.lit(None)).when(quoted, inner).otherwise(v)


def classify_lines(dump: DataFrame) -> DataFrame:
    """Every INSERT line with ``table_name``, ``fields`` and ``problem``.

    ``problem`` is null for a well-formed record, else ``malformed`` (not a
    valid record) or ``wrong_field_count``.
    """
    inserts = dump.filter(F.col("line").startswith("INSERT INTO"))
    valid = F.col("line").rlike(RECORD)
    table = F.regexp_extract("line", RECORD, 1)
    values = F.regexp_extract("line", RECORD, 2)
    raw = F.regexp_extract_all(values, F.lit(TOKEN), 0)
    arity = F.create_map(*[x for k, n in ARITY.items() for x in (F.lit(k), F.lit(n))])
    expected = arity[table]
    problem = F.when(~valid, "malformed").when(F.size(raw) != expected, "wrong_field_count")
    return inserts.select(
        "line_no", F.when(valid, table).alias("table_name"),
        F.when(valid, F.transform(raw, _unquote)).alias("fields"),
        problem.alias("problem"), "line")


def parsed_records(dump: DataFrame) -> DataFrame:
    """Well-formed records: line_no, table_name, fields (array of text)."""
    return (classify_lines(dump).filter(F.col("problem").isNull())
            .select("line_no", "table_name", "fields"))


def territories(records: DataFrame) -> DataFrame:
    """Typed territory rows; a region_id that is not a whole number becomes null."""
    f = F.col("fields")
    return records.filter(F.col("table_name") == "territories").select(
        "line_no", f[0].alias("territory_id"), f[1].alias("territory_description"),
        F.expr("try_cast(fields[2] AS INT)").alias("region_id"))


def employee_territories(records: DataFrame) -> DataFrame:
    """Typed employee-territory rows."""
    f = F.col("fields")
    return records.filter(F.col("table_name") == "employee_territories").select(
        "line_no", F.expr("try_cast(fields[0] AS BIGINT)").alias("employee_id"),
        f[1].alias("territory_id"))


def ingest_sql_dump(spark: SparkSession, base_dir: str,
                    out_dir: str | None = None) -> DataFrame:
    """Parse the dump's INSERT records; quarantine malformed ones; write typed tables.

    Writes ``records``, ``quarantine`` (line_no, problem, line), and the typed
    ``territories`` and ``employee_territories`` tables; returns the records.
    """
    t = Tables(spark, base_dir)
    out = out_dir or work_dir(spark, "ingest_sql_dump")
    classified = classify_lines(t.dump_lines).checkpoint()
    records = (classified.filter(F.col("problem").isNull())
               .select("line_no", "table_name", "fields"))
    write_table(classified.filter(F.col("problem").isNotNull())
                .select("line_no", "problem", "line"), f"{out}/quarantine")
    write_table(records, f"{out}/records")
    written = spark.read.parquet(f"{out}/records")
    write_table(territories(written), f"{out}/territories")
    write_table(employee_territories(written), f"{out}/employee_territories")
    return written


# DuckDB statement for the parsed records; RE2 has no possessive quantifiers
# and needs none, since it never backtracks.
_VALUE_RE2 = r"(?:NULL|[-+]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][-+]?\d+)?|'(?:[^']|'')*')"
_RECORD_RE2 = (r"^INSERT INTO (\w+) VALUES \((\s*" + _VALUE_RE2 + r"(?:\s*,\s*" + _VALUE_RE2
               + r")*\s*)\);$")
_TOKEN_RE2 = r"'(?:[^']|'')*'|[^,\s]+"

INGEST_SQL_DUMP_SQL = f"""
WITH r AS (
    SELECT line_no, regexp_extract(line, '{_RECORD_RE2.replace("'", "''")}', 1) AS table_name,
           regexp_extract_all(regexp_extract(line, '{_RECORD_RE2.replace("'", "''")}', 2),
                              '{_TOKEN_RE2.replace("'", "''")}') AS raw
    FROM dump_lines
    WHERE starts_with(line, 'INSERT INTO')
      AND regexp_full_match(line, '{_RECORD_RE2.replace("'", "''")}')
)
SELECT line_no, table_name,
       list_transform(raw, lambda v: CASE WHEN v = 'NULL' THEN NULL
                                     WHEN starts_with(v, '''')
                                         THEN replace(v[2:-2], '''''', '''')
                                     ELSE v END) AS fields
FROM r
WHERE len(raw) = CASE table_name WHEN 'territories' THEN 3 WHEN 'employee_territories' THEN 2
                 ELSE len(raw) END"""
