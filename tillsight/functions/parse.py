"""Column expressions that type raw export text.

Every export column arrives as text. These helpers turn that text into
typed values with built-in Spark expressions only, so they stay inside
whole-stage code generation and never raise: text that does not follow
the rule becomes null. They are the building blocks of every typed view
in the library.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillsight.functions.columns import as_column

# Text that the exports use for "no value". Matched case-sensitively and
# exactly; these are the usual CSV reader defaults. "NONE" is not one of them.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Leading and trailing white space, Unicode-aware (tabs, newlines, NBSP...).
_OUTER_SPACE = r"(?U)^\s+|\s+$"
_DECIMAL_TEXT = r"^-?[0-9]+(\.[0-9]+)?$"
_WHOLE_TEXT = r"^-?[0-9]+(\.0+)?$"
_INTEGER_PART = r"^(-?[0-9]+)"
# M/d/yy h:mm a and M/d/yyyy h:mm a, e.g. "2/9/25 11:23 AM".
_US_STAMP = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}|[0-9]{2}) ([0-9]{1,2}):([0-9]{2}) ([AaPp][Mm])$"
# yyyy-MM-dd HH:mm:ss
_ISO_STAMP = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})$"
_DURATION = r"^(-?[0-9]+):(-?[0-9]+):(-?[0-9]+)$"


def nullify(c: str | Column) -> Column:
    """The text itself, or null when it is one of NULL_TOKENS."""
    c = as_column(c)
    return F.when(~c.isin(*NULL_TOKENS), c)


def strip_space(c: str | Column) -> Column:
    """Text without leading and trailing white space."""
    return F.regexp_replace(as_column(c), _OUTER_SPACE, "")


def to_decimal(c: str | Column, precision: int = 12, scale: int = 2) -> Column:
    """Exact decimal from text such as ``-3.00`` or ``57.855``.

    After stripping outer white space the text must be an optional minus
    sign, digits, and optionally a point and digits. Extra decimals round
    half up; thousands commas, currency signs, null tokens and values
    that do not fit give null.
    """
    t = strip_space(c)
    return F.when(t.rlike(_DECIMAL_TEXT), t.try_cast(f"decimal({precision},{scale})"))


def to_money(c: str | Column) -> Column:
    """Money text as decimal(12,2)."""
    return to_decimal(c, 12, 2)


def to_quantity(c: str | Column) -> Column:
    """Quantity or hours text as decimal(10,2)."""
    return to_decimal(c, 10, 2)


def to_whole(c: str | Column) -> Column:
    """Whole-number text as int: ``2`` and ``2.0`` give 2, ``2.5`` and ``4, 9`` null."""
    t = strip_space(c)
    return F.when(
        t.rlike(_WHOLE_TEXT), F.regexp_extract(t, _INTEGER_PART, 1).try_cast("int")
    )


def to_wallclock(c: str | Column) -> Column:
    """Wall-clock timestamp without zone from export time text.

    Accepts ``M/d/yy h:mm a`` (two-digit years are 20yy), ``M/d/yyyy h:mm a``
    and ISO ``yyyy-MM-dd HH:mm:ss``. The value is assembled from its
    fields, so the session time zone never shifts it and times inside a
    daylight-saving gap stay as written. Impossible dates give null.
    """
    t = strip_space(c)

    def us(i: int) -> Column:
        return F.regexp_extract(t, _US_STAMP, i)

    def iso(i: int) -> Column:
        return F.regexp_extract(t, _ISO_STAMP, i)

    year_text = us(3)
    year = F.when(F.length(year_text) == 2, F.lit(2000) + year_text.try_cast("int")).otherwise(
        year_text.try_cast("int")
    )
    hour12 = us(4).try_cast("int")
    pm = F.upper(us(6)) == "PM"
    hour = F.when(hour12.between(1, 12), (hour12 % 12) + F.when(pm, 12).otherwise(0))
    us_stamp = F.try_make_timestamp_ntz(
        year, us(1).try_cast("int"), us(2).try_cast("int"), hour, us(5).try_cast("int"), F.lit(0)
    )
    iso_stamp = F.try_make_timestamp_ntz(
        iso(1).try_cast("int"),
        iso(2).try_cast("int"),
        iso(3).try_cast("int"),
        iso(4).try_cast("int"),
        iso(5).try_cast("int"),
        # Second 60 would roll over into the next minute.
        F.when(iso(6).try_cast("int") < 60, iso(6).try_cast("int")),
    )
    return F.when(t.rlike(_US_STAMP), us_stamp).when(t.rlike(_ISO_STAMP), iso_stamp)


def to_flag(c: str | Column) -> Column:
    """Boolean from text: only ``true`` and ``false`` count, ignoring case and outer space."""
    t = F.lower(strip_space(c))
    return F.when(t == "true", F.lit(True)).when(t == "false", F.lit(False))


def to_seconds(c: str | Column) -> Column:
    """Seconds from ``H:M:S`` text with exactly three integer parts, no range check."""
    t = strip_space(c)

    def part(i: int) -> Column:
        return F.regexp_extract(t, _DURATION, i).try_cast("bigint")

    total = F.try_add(
        F.try_add(F.try_multiply(part(1), F.lit(3600)), F.try_multiply(part(2), F.lit(60))),
        part(3),
    )
    return F.when(t.rlike(_DURATION), total.try_cast("int"))


def to_business_date(c: str | Column) -> Column:
    """The date of a ``yyyyMMdd`` day-folder name."""
    return F.try_to_date(as_column(c), "yyyyMMdd")


def decimal_text(c: str | Column) -> Column:
    """A numeric id written as plain decimal text; null stays null."""
    return as_column(c).cast("string")


def count_entries(c: str | Column) -> Column:
    """Number of comma-separated entries in a list field, null for null."""
    c = as_column(c)
    return F.when(c.isNotNull(), F.size(F.split(c, ",")))
