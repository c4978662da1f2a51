"""Connected components of a link table, by repeated joins.

Each round rewires links towards the smallest id in reach (alternating large-star
and small-star steps), until every member of a component links to its smallest id
and nothing else changes. Only sums come to the caller. A round's links are
written to the shared checkpoint folder, so a lost executor costs one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.rows import staged


def _rewire(links: DataFrame, small: bool) -> DataFrame:
    """One star step over links (a, b) with a > b."""
    both = links if small else links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    moved = both.join(least, "a")
    if small:
        # Neighbours below a node, and the node itself, link to the least of them.
        moved = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", F.col("least").alias("b")))
    else:
        # Neighbours above a node link to the least it knows.
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in the links (a, b); component is the smallest id in reach.

    Links may repeat, point either way or join an id with itself. No links give
    no rows.
    """
    current = staged(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct())
    summary = None
    while True:
        counted = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if counted == summary or counted[0] == 0:
            break
        summary = counted
        current = staged(_rewire(_rewire(current, small=False), small=True))
    roots = current.select(F.col("b").alias("id")).distinct()
    return current.select(F.col("a").alias("id"), F.col("b").alias("component")).union(roots.select("id", F.col("id").alias("component")))
