"""Column expressions for the business measures, defined once.

Prices and discounts are stored as 4-byte floats and are used exactly as
stored (9.8 reads as 9.800000190734863): each is widened to double before any
arithmetic, so sums are computed in double precision.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _price(col: str = "unit_price") -> Column:
    return F.col(col).cast("double")


def gross(price_col: str = "unit_price") -> Column:
    """unit_price × quantity at the price on the order line."""
    return _price(price_col) * F.col("quantity")


def discount_amount() -> Column:
    """unit_price × quantity × discount."""
    return gross() * F.col("discount").cast("double")


def net() -> Column:
    """gross × (1 − discount)."""
    return gross() * (F.lit(1.0) - F.col("discount").cast("double"))


def discount_by_share() -> Column:
    """discount × quantity × unit_price, the product order the discount reports state."""
    return F.col("discount").cast("double") * F.col("quantity") * _price()


MEASURES = {"gross": gross, "net": net, "discount": discount_amount}


def measure(name: str) -> Column:
    """One of ``gross``, ``net`` or ``discount`` as a Column."""
    return MEASURES[name]()


def quarter_label(date_col: str = "order_date") -> Column:
    """'Q1'..'Q4' from the month; a null date falls through to 'Q4'."""
    m = F.month(date_col)
    return (F.when(m <= 3, "Q1").when(m <= 6, "Q2").when(m <= 9, "Q3")
            .otherwise("Q4"))


def days_between(end_col: str, start_col: str) -> Column:
    """Whole days from ``start_col`` to ``end_col``; negative if end is earlier."""
    return F.datediff(F.col(end_col), F.col(start_col))


def on_time() -> Column:
    return F.col("shipped_date") <= F.col("required_date")


def late() -> Column:
    return F.col("shipped_date") > F.col("required_date")


def unshipped() -> Column:
    return F.col("shipped_date").isNull()
