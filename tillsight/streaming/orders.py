"""Streaming jobs over order export rows arriving as files.

Both jobs read a folder of Parquet files holding order export rows, in any
order and over many micro-batches, with Structured Streaming, and keep a
Parquet table current through ``foreachBatch``. The streaming checkpoint
records which files each batch took; the table writes are idempotent, so a
batch that is replayed after a stop changes nothing. Restarting a job with
the same checkpoint folder continues where it stopped.

* ``start_order_upsert``: the order fact kept current by key. A batch's
  rows are typed like the order fact, reduced to the latest version per
  order, and merged with the stored rows: the greater (business day, store,
  line) version wins, so a late-arriving older version never replaces a
  newer one and the result does not depend on arrival order. The table is
  partitioned by a hash bucket of the order id; keys never change bucket,
  so a batch rewrites only the buckets its keys fall in.
* ``start_daily_sales``: gross sales and row counts per store and business
  day, kept in Spark's state store (no watermark: a row belongs to its
  folder's day however late it arrives, and none is dropped). Each batch
  upserts the groups it changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillsight.functions.columns import money_sum
from tillsight.functions.parse import to_business_date, to_money
from tillsight.operators import model
from tillsight.sources import warehouse

VERSION = ("business_day", "location_id", "line_no")


def _source(spark: SparkSession, source_dir: str, schema: StructType, max_files: int) -> DataFrame:
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files)
        .parquet(source_dir)
    )


def order_versions(rows: DataFrame, buckets: int) -> DataFrame:
    """Order export rows typed like the order fact, with their version and bucket."""
    fact_rows = model.fact_order_lines(rows)
    return fact_rows.withColumn(
        "bucket", F.pmod(F.xxhash64("order_id"), F.lit(buckets)).cast("int")
    )


def start_order_upsert(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    table_path: str,
    checkpoint: str,
    buckets: int = 64,
    max_files_per_trigger: int = 1,
) -> StreamingQuery:
    """Start the order upsert stream; it stops once the files present are processed."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        newest = model.latest_version(order_versions(batch, buckets), ["order_id"], VERSION)
        latest, folder = warehouse.written_once(newest, table_path)
        warehouse.merge_latest(
            spark,
            table_path,
            latest,
            ["order_id"],
            VERSION,
            "bucket",
            staging=f"{table_path}_staging/{batch_id}",
        )
        warehouse.remove_own_folder(spark, f"{table_path}_staging/{batch_id}")
        warehouse.remove_own_folder(spark, folder)

    return (
        _source(spark, source_dir, schema, max_files_per_trigger)
        .writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def order_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The order table the upsert stream keeps, without its bookkeeping columns."""
    return spark.read.parquet(table_path).drop("bucket", "business_day", "line_no")


def start_daily_sales(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    table_path: str,
    checkpoint: str,
    max_files_per_trigger: int = 1,
) -> StreamingQuery:
    """Start the per-store, per-day sales stream; it stops once the files present are processed."""
    rows = _source(spark, source_dir, schema, max_files_per_trigger)
    totals = rows.groupBy(
        "location_id", to_business_date("business_day").alias("business_date")
    ).agg(
        money_sum(to_money("amount")).alias("gross"),
        F.count(F.lit(1)).alias("order_rows"),
    )

    def apply(batch: DataFrame, batch_id: int) -> None:
        staging = f"{table_path}_staging/{batch_id}"
        # One row per store and day: partitions by month stay few and large,
        # and a key never changes month, so a batch rewrites only its months.
        monthly = batch.withColumn("business_month", F.trunc("business_date", "month"))
        rows, folder = warehouse.written_once(monthly, table_path)
        warehouse.upsert_by_key(
            spark, table_path, rows, ["location_id", "business_date"], "business_month", staging
        )
        warehouse.remove_own_folder(spark, staging)
        warehouse.remove_own_folder(spark, folder)

    return (
        totals.writeStream.outputMode("update")
        .foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def daily_sales_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The per-store, per-day sales table the stream keeps."""
    return spark.read.parquet(table_path).select("location_id", "business_date", "gross", "order_rows")
