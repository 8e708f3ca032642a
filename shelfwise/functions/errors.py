"""Forecast error terms (per row); aggregate them with avg / sum."""

from pyspark.sql import Column, functions as F


def abs_pct_error(actual: Column, predicted: Column) -> Column:
    """|a - p| / a * 100 for a > 0, else null (MAPE term)."""
    return F.when(actual > 0, F.abs(actual - predicted) / actual * 100)


def sym_pct_error(actual: Column, predicted: Column) -> Column:
    """2|a - p| / (|a| + |p|) * 100 when the denominator is > 0 (sMAPE term)."""
    den = F.abs(actual) + F.abs(predicted)
    return F.when(den > 0, 2 * F.abs(actual - predicted) / den * 100)
