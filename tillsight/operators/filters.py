"""Row filters: store, day lists, relative date presets and searches."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.parse import nullify, to_business_date

# Days counted back from a store's newest folder, the cutoff included.
# "latest" keeps the newest day only; "all" and unknown names keep everything.
PRESET_DAYS = {"latest": 0, "day": 1, "week": 7, "quarter": 90, "year": 365}


def filter_location(df: DataFrame, location_id: str | None) -> DataFrame:
    """Rows of one store; ``None`` keeps every store."""
    if location_id is None:
        return df
    return df.where(F.col("location_id") == F.lit(location_id))


def filter_business_days(df: DataFrame, days: Iterable[str]) -> DataFrame:
    """Rows whose ``business_day`` folder name is in ``days``; unknown days match nothing."""
    return df.where(F.col("business_day").isin(list(days)))


def newest_days(*exports: DataFrame) -> DataFrame:
    """Each store's newest business date over any of the given export tables."""
    days = None
    for df in exports:
        part = df.select("location_id", "business_day")
        days = part if days is None else days.unionByName(part)
    return days.groupBy("location_id").agg(
        to_business_date(F.max("business_day")).alias("newest_date")
    )


def filter_date_preset(df: DataFrame, newest: DataFrame, preset: str) -> DataFrame:
    """Rows of the period ``preset`` counted back from each store's newest day.

    ``newest`` has one row per store (see ``newest_days``); it is a
    per-store table, so the join is against a small, store-sized side.
    """
    back = PRESET_DAYS.get(preset)
    if back is None:
        return df
    cutoff = newest.select(
        "location_id", F.date_sub("newest_date", back).alias("_cutoff")
    )
    return (
        df.join(cutoff, "location_id", "inner")
        .where(to_business_date("business_day") >= F.col("_cutoff"))
        .select(*df.columns)
    )


def search_orders(
    df: DataFrame,
    pattern: str,
    columns: Iterable[str] = ("server", "dining_options", "order_source"),
    literal: bool = False,
) -> DataFrame:
    """Rows where any of ``columns`` matches ``pattern`` anywhere, ignoring case.

    The pattern is a Java regular expression unless ``literal``. Null
    values, null tokens included, never match. An empty pattern keeps
    every row.
    """
    if not pattern:
        return df
    if literal:
        import re

        pattern = re.escape(pattern)
    regex = "(?iu)" + pattern
    present = [c for c in columns if c in df.columns]
    cond = F.lit(False)
    for c in present:
        cond = cond | F.coalesce(nullify(c).rlike(regex), F.lit(False))
    return df.where(cond)


def search_customers(customers: DataFrame, query: str) -> DataFrame:
    """Customers whose full name or email contains ``query`` ignoring case, or whose phone contains it.

    The match is a literal substring test. A null name part counts as
    empty text; a null email or phone never matches.
    """
    q = query.lower()
    full_name = F.lower(
        F.concat(
            F.coalesce(F.col("first_name"), F.lit("")),
            F.lit(" "),
            F.coalesce(F.col("last_name"), F.lit("")),
        )
    )
    cond = (
        full_name.contains(q)
        | F.coalesce(F.lower(F.col("email")).contains(q), F.lit(False))
        | F.coalesce(F.col("phone").contains(query), F.lit(False))
    )
    return customers.where(cond)
