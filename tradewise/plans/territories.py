"""Sales territories of each employee, from the records of a text dump.

The dump holds two small relations the reports never read on their own:
territories (id, description, region) and the territories assigned to each
employee.  Coverage joins them to the employee table: how many territories
and regions each employee covers, and how many assigned territory ids have no
territory record.  Repeated dump records count once.

Everything is a distributed job: the dump is parsed on the executors (see
``sources.dump``), assignments are reduced to distinct pairs before the join,
and counts are exact distinct aggregates per employee.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewise.sources.dump import (INGEST_SQL_DUMP_SQL, employee_territories,
                                    parsed_records, territories)
from tradewise.sources.tables import Tables


def employee_territory_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per employee: territories and regions covered, and unknown territory ids.

    Every employee appears, with zero counts when no territory is assigned.
    ``region_count`` counts distinct non-null regions of the assigned
    territories that have a record; ``unknown_territories`` counts assigned
    ids with no territory record.  Assignments to ids missing from the
    employee table are left out.
    """
    t = Tables(spark, base_dir)
    records = parsed_records(t.dump_lines)
    assigned = (employee_territories(records)
                .where(F.col("employee_id").isNotNull() & F.col("territory_id").isNotNull())
                .select("employee_id", "territory_id").distinct())
    regions = (territories(records).where(F.col("territory_id").isNotNull())
               .select("territory_id", "region_id").distinct()
               .withColumn("_known", F.lit(True)))
    joined = assigned.join(regions, "territory_id", "left")
    per_employee = joined.groupBy("employee_id").agg(
        F.count_distinct("territory_id").alias("territory_count"),
        F.count_distinct("region_id").alias("region_count"),
        F.count_distinct(F.when(F.col("_known").isNull(), F.col("territory_id")))
        .alias("unknown_territories"))
    e = t.employees.select(
        "employee_id",
        F.concat("first_name", F.lit(" "), "last_name").alias("employee_name"))
    counts = ["territory_count", "region_count", "unknown_territories"]
    return (e.join(per_employee, "employee_id", "left")
            .select("employee_id", "employee_name",
                    *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts])
            .orderBy("employee_id"))


EMPLOYEE_TERRITORY_COVERAGE_SQL = "WITH rec AS (" + INGEST_SQL_DUMP_SQL + """
), et AS (
    SELECT DISTINCT TRY_CAST(fields[1] AS BIGINT) AS employee_id, fields[2] AS territory_id
    FROM rec WHERE table_name = 'employee_territories'
), tr AS (
    SELECT DISTINCT fields[1] AS territory_id, TRY_CAST(fields[3] AS INTEGER) AS region_id
    FROM rec WHERE table_name = 'territories' AND fields[1] IS NOT NULL
), per AS (
    SELECT et.employee_id,
           count(DISTINCT et.territory_id) AS territory_count,
           count(DISTINCT tr.region_id) AS region_count,
           count(DISTINCT CASE WHEN NOT EXISTS (
                   SELECT 1 FROM tr k WHERE k.territory_id = et.territory_id)
               THEN et.territory_id END) AS unknown_territories
    FROM et LEFT JOIN tr ON et.territory_id = tr.territory_id
    WHERE et.employee_id IS NOT NULL AND et.territory_id IS NOT NULL
    GROUP BY et.employee_id
)
SELECT e.employee_id, e.first_name || ' ' || e.last_name AS employee_name,
       CAST(coalesce(per.territory_count, 0) AS BIGINT) AS territory_count,
       CAST(coalesce(per.region_count, 0) AS BIGINT) AS region_count,
       CAST(coalesce(per.unknown_territories, 0) AS BIGINT) AS unknown_territories
FROM employees e LEFT JOIN per ON e.employee_id = per.employee_id
ORDER BY e.employee_id"""
