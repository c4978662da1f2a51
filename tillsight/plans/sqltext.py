"""SQL text fragments for the SQL statements that sit beside the jobs.

Several jobs carry a plain SQL statement of what they compute, written
for DuckDB over the same tables registered as views under their names.
The tests run both and compare. These helpers spell out the typing rules
once, in SQL, so that each statement stays short and readable.
"""

from __future__ import annotations

from tillsight.functions.parse import NULL_TOKENS

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)


def nz(c: str) -> str:
    """The text, or NULL for a null token."""
    return f"(CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END)"


def strip(c: str) -> str:
    return f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"


def dec(c: str, p: int = 12, s: int = 2) -> str:
    t = strip(c)
    return (
        f"(CASE WHEN regexp_full_match({t}, '-?[0-9]+(\\.[0-9]+)?') "
        f"THEN TRY_CAST({t} AS DECIMAL({p},{s})) END)"
    )


def money(c: str) -> str:
    return dec(c, 12, 2)


def qty(c: str) -> str:
    return dec(c, 10, 2)


def whole(c: str) -> str:
    t = strip(c)
    return (
        f"(CASE WHEN regexp_full_match({t}, '-?[0-9]+(\\.0+)?') "
        f"THEN TRY_CAST(regexp_extract({t}, '^(-?[0-9]+)', 1) AS INTEGER) END)"
    )


def stamp(c: str) -> str:
    t = strip(c)
    return (
        f"COALESCE(try_strptime({t}, '%m/%d/%y %I:%M %p'), "
        f"try_strptime({t}, '%m/%d/%Y %I:%M %p'), try_strptime({t}, '%Y-%m-%d %H:%M:%S'))"
    )


def flag(c: str) -> str:
    t = f"lower({strip(c)})"
    return f"(CASE {t} WHEN 'true' THEN true WHEN 'false' THEN false END)"


def seconds(c: str) -> str:
    t = strip(c)
    parts = [f"TRY_CAST(split_part({t}, ':', {i}) AS BIGINT)" for i in (1, 2, 3)]
    return (
        f"(CASE WHEN regexp_full_match({t}, '-?[0-9]+:-?[0-9]+:-?[0-9]+') "
        f"THEN TRY_CAST({parts[0]} * 3600 + {parts[1]} * 60 + {parts[2]} AS INTEGER) END)"
    )


def day(c: str = "business_day") -> str:
    return f"CAST(strptime({c}, '%Y%m%d') AS DATE)"


def sum0(expr: str, type_name: str = "DECIMAL(22,2)") -> str:
    return f"CAST(COALESCE(SUM({expr}), 0) AS {type_name})"


def ratio(n: str, d: str) -> str:
    return f"COALESCE(CAST({n} AS DOUBLE) / NULLIF(CAST({d} AS DOUBLE), 0), 0.0)"
