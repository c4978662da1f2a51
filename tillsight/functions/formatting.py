"""Report label expressions: currency text and time labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillsight.functions.columns import as_column


def dollars_whole(c: str | Column) -> Column:
    """``$1,234``: whole dollars, halves to even, comma thousands; null as ``$0``."""
    c = as_column(c)
    return F.concat(F.lit("$"), F.format_number(F.coalesce(c, F.lit(0)), 0))


def dollars_cents(c: str | Column) -> Column:
    """``$1,234.50``: two decimals and comma thousands; null as empty text."""
    c = as_column(c)
    return F.when(c.isNull(), F.lit("")).otherwise(F.concat(F.lit("$"), F.format_number(c, 2)))


def minute_label(c: str | Column) -> Column:
    """``yyyy-MM-dd HH:mm`` on a 24-hour clock; null stays null."""
    # The timestamp's own text: formatting functions go through the session's time zone.
    return F.substring(as_column(c).cast("string"), 1, 16)


def plain_fixed(c: str | Column, digits: int) -> Column:
    """Fixed decimals, halves rounded up, no thousands separators."""
    rounded = F.round(as_column(c).cast("decimal(38,10)"), digits)
    return rounded.cast(f"decimal(38,{digits})").cast("string")
