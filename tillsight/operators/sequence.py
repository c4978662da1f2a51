"""Positions and running sums within ordered groups, safe for hot groups.

A plain ``row_number().over(Window.partitionBy(key).orderBy(...))`` sends
every row of a key to one task. When one customer or store holds a large
share of all rows that task does most of the work alone. ``number_rows``
spreads such a key over many tasks instead:

1. ``repartitionByRange`` on (key, order) cuts the data into ranges of
   similar size from a sample, splitting a hot key across partitions;
   rows are sorted inside each partition and take an id that increases
   by one per row (``monotonically_increasing_id``).
2. A small aggregate per (partition, key) block gives each block its
   first id, row count and value sum; a window over those blocks, at
   most one per partition and key, turns them into offsets.
   The ranged rows are checkpointed, so the sample is taken once.
3. Each row's position is its block offset plus its distance from the
   block's first id; a running sum adds a window over the block only,
   whose size is bounded by the partition size.

Ties in the order must be between identical rows only, so that the result
does not depend on which copy comes first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.session import ensure_checkpoint_dir


def number_rows(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str | Column],
    value: str | Column | None = None,
    name: str = "seq",
    preceding_sum: str = "preceding_sum",
    partitions: int | None = None,
    number_type: str = "int",
) -> DataFrame:
    """Add a 1-based position ``name`` within ``key`` following ``order``.

    With ``value`` also add ``preceding_sum``: the sum of ``value`` over the
    rows before this one in the same key (0 for the first row). Ask for
    ``number_type="long"`` where one key can hold more than two billion rows.
    """
    key = list(key)
    sort_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    staged = df
    if value is not None:
        staged = staged.withColumn("_value", F.col(value) if isinstance(value, str) else value)
    ordered = (
        staged.repartitionByRange(n, *[F.col(c) for c in key], *sort_cols)
        .sortWithinPartitions(*[F.col(c) for c in key], *sort_cols)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_rid", F.monotonically_increasing_id())
    )
    # Both branches below must see the same ranges and ids. The range bounds
    # come from a sample whose outcome depends on the order rows arrive in,
    # so the ranged rows are checkpointed once to shared storage; that also
    # keeps the ids stable when a lost executor forces a recomputation.
    ensure_checkpoint_dir(df.sparkSession)
    ordered = ordered.checkpoint(eager=True)
    aggs = [F.min("_rid").alias("_first"), F.count(F.lit(1)).alias("_rows")]
    if value is not None:
        aggs.append(F.coalesce(F.sum("_value"), F.lit(0)).alias("_block_sum"))
    blocks = ordered.groupBy("_pid", *key).agg(*aggs)
    before = Window.partitionBy(*key).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = [
        "_pid",
        *key,
        "_first",
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_rows_before"),
    ]
    if value is not None:
        offsets.append(F.coalesce(F.sum("_block_sum").over(before), F.lit(0)).alias("_sum_before"))
    blocks = blocks.select(*offsets)
    joined = ordered.join(blocks, ["_pid", *key], "inner")
    out = joined.withColumn(
        name, (F.col("_rows_before") + F.col("_rid") - F.col("_first") + 1).cast(number_type)
    )
    if value is not None:
        in_block = Window.partitionBy("_pid", *key).orderBy("_rid").rowsBetween(
            Window.unboundedPreceding, -1
        )
        out = out.withColumn(
            preceding_sum,
            F.col("_sum_before") + F.coalesce(F.sum("_value").over(in_block), F.lit(0)),
        )
    return out.drop("_pid", "_rid", "_first", "_rows_before", "_sum_before", "_value")
