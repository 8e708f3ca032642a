"""Exact money arithmetic.

Amounts are doubles at rest. Sums of doubles depend on the order of the
terms, which a distributed aggregation does not fix, so measures are summed as
decimals (exact, order-free) and rounded half-up before they leave the job as
doubles.
"""

from pyspark.sql import Column, functions as F

# Decimal used for summing measures: 14 integer digits, 4 decimals per term;
# Spark widens the sum by 10 digits, so totals do not overflow.
SUM_TYPE = "decimal(18,4)"


def _c(c):
    return F.col(c) if isinstance(c, str) else c


def money(c: Column | str) -> Column:
    """A measure as an exact decimal term."""
    return _c(c).cast(SUM_TYPE)


def dsum(c: Column | str) -> Column:
    """Exact sum of a double measure (null terms skipped, null when all null)."""
    return F.sum(money(c))


def resum(c: Column | str) -> Column:
    """Sum of sums made by ``dsum``, with their type."""
    return F.sum(_c(c)).cast("decimal(28,4)")


def r(c: Column | str, digits: int = 2) -> Column:
    """Round half-up to ``digits`` and return a double."""
    return F.round(_c(c), digits).cast("double")


def safe_div(num: Column, den: Column) -> Column:
    """num / den, null when den is 0 or null."""
    return F.try_divide(num, den)
