"""Every report with reference SQL matches DuckDB on the same tables.

A module constant ``NAME_SQL`` is the DuckDB statement for the report function
``name`` in the same module.  Both run on the sf0.01 tables and on the small
dirty copy (nulls, repeated rows, repeated keys).
"""

from __future__ import annotations

import importlib
import os

import pytest

from conftest import data_root, duck_for, rows_match

MODULES = ["tradewise.plans.sales", "tradewise.plans.products", "tradewise.plans.logistics",
           "tradewise.plans.customers", "tradewise.plans.notebook",
           "tradewise.plans.cleaning", "tradewise.plans.quality",
           "tradewise.plans.shaping", "tradewise.plans.analytics", "tradewise.plans.territories",
           "tradewise.sources.dump", "tradewise.plans.feeds", "tradewise.streaming.jobs",
           "tradewise.plans.relational", "tradewise.plans.trends", "tradewise.plans.mart",
           "tradewise.plans.timelines", "tradewise.plans.cube", "tradewise.plans.purchasing",
           "tradewise.plans.history", "tradewise.plans.duplicates", "tradewise.streaming.alerts"]
SKIP = {"CURRENT_STATE_SQL"}


def _pairs():
    out = []
    for mod_name in MODULES:
        mod = importlib.import_module(mod_name)
        for attr in sorted(dir(mod)):
            if attr.endswith("_SQL") and attr not in SKIP:
                fn = getattr(mod, attr[:-4].lower(), None)
                if fn is not None:
                    out.append(pytest.param(fn, getattr(mod, attr), id=attr[:-4].lower()))
    return out


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", _pairs())
def test_matches_duckdb(spark, fn, sql, dataset):
    base = os.path.join(data_root(), dataset)
    got = fn(spark, base)
    con = duck_for(base)
    want = con.execute(sql).fetchall()
    ok, why = rows_match([tuple(r) for r in got.collect()], want)
    assert ok, why
    cols = [d[0] for d in con.execute(sql).description]
    assert got.columns == cols
