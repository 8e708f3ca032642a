"""Parameter handling: dates given by the caller or derived by Spark.

A parameter left as ``None`` becomes a column computed from the tables (for
example the latest valid sale date) as a scalar subquery, so the default is
resolved inside the same plan without collecting anything to the driver.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, functions as F


def as_date(value, default: Column | None = None) -> Column:
    """A date parameter as a column: ``None`` -> ``default``."""
    if value is None:
        return default
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = date.fromisoformat(value)
    return F.lit(value)


def month_start(value, default: Column | None = None) -> Column:
    return F.trunc(as_date(value, default), "month")


def as_text(value, default: Column | None = None) -> Column:
    if value is None:
        return default
    if isinstance(value, Column):
        return value
    return F.lit(str(value).strip(" \t\r\n"))
