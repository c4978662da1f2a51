"""Small column helpers shared by the typing and report functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(c: str | Column) -> Column:
    """A Column for a column name or an existing Column."""
    return F.col(c) if isinstance(c, str) else c


def sum0(c: str | Column, type_name: str | None = None) -> Column:
    """Sum that skips nulls and gives 0 when nothing was summed."""
    total = F.coalesce(F.sum(as_column(c)), F.lit(0))
    return total.cast(type_name) if type_name else total


def safe_ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator as a double, 0 when the divisor is 0 or null."""
    n = as_column(numerator).cast("double")
    d = as_column(denominator).cast("double")
    return F.coalesce(F.try_divide(n, d), F.lit(0.0))


def money_sum(c: str | Column) -> Column:
    """sum0 of a decimal(12,2) column, as decimal(22,2)."""
    return sum0(c, "decimal(22,2)")
