"""Employee territory coverage on a hand-written dump.

The dump lines and employees are made up for the test: a repeated record, an
assigned territory with no record, a territory without a region, an
assignment to an unknown employee, a malformed line and an employee with no
territory at all.
"""

from __future__ import annotations

from builders import write_tables
from tradewise.plans.territories import employee_territory_coverage

DUMP = [
    "-- territories",
    "INSERT INTO territories VALUES ('T-10', 'Harrowgate', 1);",
    "INSERT INTO territories VALUES ('T-20', 'Millbrook, East', 1);",
    "INSERT INTO territories VALUES ('T-30', 'Saltmere', 2);",
    "INSERT INTO territories VALUES ('T-40', 'Ostwick', NULL);",
    "INSERT INTO employee_territories VALUES (1, 'T-10');",
    "INSERT INTO employee_territories VALUES (1, 'T-10');",
    "INSERT INTO employee_territories VALUES (1, 'T-20');",
    "INSERT INTO employee_territories VALUES (1, 'T-30');",
    "INSERT INTO employee_territories VALUES (2, 'T-40');",
    "INSERT INTO employee_territories VALUES (2, 'T-99');",
    "INSERT INTO employee_territories VALUES (7, 'T-10');",
    "INSERT INTO employee_territories VALUES (2, 'T-20'",
]


def test_coverage_counts_each_territory_once(spark, tmp_dir):
    base = write_tables(
        spark, tmp_dir,
        dump_lines=[{"line_no": i, "line": ln} for i, ln in enumerate(DUMP)],
        employees=[{"employee_id": 1, "first_name": "Ann", "last_name": "Lee"},
                   {"employee_id": 2, "first_name": "Bo", "last_name": "Kim"},
                   {"employee_id": 3, "first_name": "Cy", "last_name": "Ng"}])
    got = [tuple(r) for r in employee_territory_coverage(spark, base).collect()]
    assert got == [(1, "Ann Lee", 3, 2, 0), (2, "Bo Kim", 2, 0, 1), (3, "Cy Ng", 0, 0, 0)]
