"""Gap filling: complete series of months or days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def month_grid(first: Column, last: Column, name: str = "month") -> Column:
    """Exploded first-of-month dates from ``first`` to ``last`` (inclusive)."""
    return F.explode(F.sequence(F.trunc(first, "month"), F.trunc(last, "month"),
                                F.expr("interval 1 month"))).alias(name)


def day_grid(first: Column, last: Column, name: str = "d") -> Column:
    """Exploded dates from ``first`` to ``last`` (inclusive); none when last < first."""
    return F.explode(F.when(last >= first, F.sequence(first, last, F.expr("interval 1 day")))
                     .otherwise(F.array().cast("array<date>"))).alias(name)


def single_row(df: DataFrame) -> DataFrame:
    """One-row frame with no columns, for building grids with ``select``."""
    return df.sparkSession.range(1).drop("id")
