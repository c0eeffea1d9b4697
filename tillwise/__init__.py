"""Retail and marketing analytics on Apache Spark.

Every report is a function ``report(spark, data, ...)`` that returns a DataFrame. ``data`` is the directory
containing the shop's raw tables, or a :class:`Shop` for custom locations, DataFrames or reporting periods.
"""

from tillwise.period import Period
from tillwise.session import build_session
from tillwise.shop import Shop

__all__ = ["Period", "Shop", "build_session"]
