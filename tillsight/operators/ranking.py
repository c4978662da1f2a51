"""Ordering helpers: ranks within groups and top-k.

Ranks are always total: every ordering ends with its key columns so ties
have one answer. ``top_k`` filters ``row_number() <= k`` over a window,
which Spark plans as a partial ``WindowGroupLimit`` before the shuffle:
each map task keeps at most ``k`` rows per group, so a hot group never
ships more than ``k`` rows per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_within(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column],
    k: int | None = None,
    name: str = "rank",
) -> DataFrame:
    """Add a 1-based position ``name`` per group ``by``; keep positions <= k when given.

    With no grouping columns and a ``k`` the rows are first cut to the top
    ``k`` with a sort-and-limit, so only ``k`` rows ever meet in one task.
    """
    if not by:
        if k is None:
            raise ValueError("a global rank needs a limit k")
        top = df.orderBy(*order).limit(k)
        return top.withColumn(name, F.row_number().over(Window.orderBy(*order)))
    w = Window.partitionBy(*by).orderBy(*order)
    out = df.withColumn(name, F.row_number().over(w))
    return out.where(F.col(name) <= k) if k is not None else out
