"""The region-filling rules of the cleaning step."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Region given to a customer or an order with no region, by its country
# (compared exactly); any other country, or none, gets DEFAULT_REGION.
COUNTRY_REGIONS = {"Mexico": "MX", "Argentina": "AR", "UK": "London"}
DEFAULT_REGION = "EU"
# Region given to an employee with no region, whatever the country.
EMPLOYEE_REGION = "London"


def region_from_country(country_col: str, mapping: Mapping[str, str] = COUNTRY_REGIONS,
                        default: str = DEFAULT_REGION) -> Column:
    """The mapped region of a country, ``default`` for other or null countries."""
    expr = None
    for country, region in mapping.items():
        cond = F.col(country_col) == F.lit(country)
        expr = F.when(cond, region) if expr is None else expr.when(cond, region)
    return F.lit(default) if expr is None else expr.otherwise(default)


def fill_region(region_col: str, country_col: str,
                mapping: Mapping[str, str] = COUNTRY_REGIONS,
                default: str = DEFAULT_REGION) -> Column:
    """Keep a present region; fill a null one from the country."""
    return F.coalesce(F.col(region_col), region_from_country(country_col, mapping, default))
