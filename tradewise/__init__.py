"""Wholesale trade analytics on Spark.

Reports, cleaning, validation and feed-merging jobs over a trade database of
order lines, orders, products, customers, employees, suppliers, categories and
shippers.  Every job is a function that builds a lazy Spark DataFrame from
tables stored as Parquet, so Catalyst plans the work and nothing passes through
the Spark driver.
"""

from tradewise.session import get_session

__all__ = ["get_session"]
