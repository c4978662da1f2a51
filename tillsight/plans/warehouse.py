"""Warehouse jobs: load, run log, key upserts, round trips and schema creation.

These jobs write. Each call works in a fresh folder under the session's
checkpoint root (``spark.checkpoint.dir``, shared storage on a cluster) and
returns what it wrote, read back.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.operators import model
from tillsight.plans import load
from tillsight.plans import model as model_sql
from tillsight.schemas import TABLES
from tillsight.session import checkpoint_root
from tillsight.sources import warehouse
from tillsight.sources.tables import Tables

# Day split of the upsert examples: the target holds the days up to the
# cutoff, the batch every later day.
SPLIT_DAY = "20241231"


def fresh_warehouse(spark: SparkSession) -> str:
    """A new, empty warehouse folder under the checkpoint root."""
    return f"{checkpoint_root(spark)}/tillsight-warehouse-{uuid.uuid4().hex}"


def _exports(spark: SparkSession, root: str) -> model.Exports:
    return model.Exports.from_tables(Tables(spark, root))


def load_business_days(spark: SparkSession, root: str) -> DataFrame:
    """Load every loadable day into a new warehouse; rows per table afterwards."""
    return load.load_business_days(spark, _exports(spark, root), fresh_warehouse(spark))


def etl_run_log(spark: SparkSession, root: str) -> DataFrame:
    """The run log a full load appends: one row per loaded store-day."""
    target = fresh_warehouse(spark)
    load.load_business_days(spark, _exports(spark, root), target)
    return load.run_log(spark, target).select(
        "location_id", "business_date", "source_folder", "status", "row_counts"
    )


def upsert_by_key(spark: SparkSession, root: str) -> DataFrame:
    """Apply later days' orders to an order fact of the earlier days, by key.

    The target is the order fact of the days up to the split day, each row
    stamped with the date that first inserted it; the batch is the order
    fact of the later days. Keys in the batch take the batch row whole,
    nulls included, but keep their first insert date; other keys stay.
    """
    ex = _exports(spark, root)
    orders = ex.orders
    early = model.Exports(orders.where(F.col("business_day") <= SPLIT_DAY), *list(ex.named().values())[1:])
    late = model.Exports(orders.where(F.col("business_day") > SPLIT_DAY), *list(ex.named().values())[1:])

    def stamped(exports: model.Exports) -> DataFrame:
        # Applied in day order, a key is first inserted by its earliest row.
        first = exports.orders.groupBy("order_id").agg(
            F.to_date(F.min("business_day"), "yyyyMMdd").alias("first_business_date")
        )
        return model.fact_order(exports).join(first, "order_id")

    path = f"{fresh_warehouse(spark)}/core/fact_order"
    stored, _ = warehouse.written_once(stamped(early), path)
    warehouse.write_table(stored, path, "business_date", cluster_by=["order_id"])
    batch, _ = warehouse.written_once(stamped(late), path)
    warehouse.upsert_by_key(
        spark,
        path,
        batch,
        ["order_id"],
        "business_date",
        staging=f"{path}_staging_{uuid.uuid4().hex}",
        insert_columns=["first_business_date"],
    )
    stored = spark.read.schema(batch.schema).parquet(path)
    return stored.select("order_id", "business_date", "first_business_date", "tip", "total")


def insert_if_absent(spark: SparkSession, root: str) -> DataFrame:
    """Insert unseen (store, business date) pairs into a table of earlier pairs."""
    orders = Tables(spark, root).order_exports
    pairs = orders.select(
        "location_id", F.to_date("business_day", "yyyyMMdd").alias("business_date")
    )
    path = f"{fresh_warehouse(spark)}/meta/store_days"
    target = pairs.where(F.col("business_date") <= F.lit("2024-12-31").cast("date")).distinct()
    warehouse.insert_if_absent(
        spark, path, target.withColumn("inserted_by_batch", F.lit(False)), ["location_id", "business_date"]
    )
    warehouse.insert_if_absent(
        spark, path, pairs.withColumn("inserted_by_batch", F.lit(True)), ["location_id", "business_date"]
    )
    return spark.read.parquet(path).select("location_id", "business_date", "inserted_by_batch")


def warehouse_io(spark: SparkSession, root: str) -> DataFrame:
    """Write the order fact as a date-partitioned table (twice) and read it back."""
    fact = model.fact_order(_exports(spark, root))
    target = fresh_warehouse(spark)
    path = warehouse.table_path(target, "fact_order")
    for _ in range(2):
        warehouse.write_table(fact, path, "business_date", cluster_by=["order_id"])
    return warehouse.read_table(spark, target, "fact_order").select(*fact.columns)


def create_star_schema(spark: SparkSession, root: str) -> DataFrame:
    """Create the warehouse schemas and tables (twice: it is idempotent), load them, describe them."""
    target = fresh_warehouse(spark)
    prefix = "ts" + hashlib.sha1(target.encode()).hexdigest()[:8] + "_"
    warehouse.create_star_schema(spark, target, prefix)
    listing = warehouse.create_star_schema(spark, target, prefix)
    load.load_business_days(spark, _exports(spark, root), target)
    warehouse.register_partitions(spark, target, prefix)
    counts = None
    for spec in TABLES.values():
        rows = spark.table(f"{prefix}{spec.schema}.{spec.name}").agg(F.count(F.lit(1)).alias("row_count"))
        rows = rows.select(F.lit(spec.name).alias("table_name"), "row_count")
        counts = rows if counts is None else counts.unionByName(rows)
    return listing.join(counts, "table_name", "left").select(
        "schema_name",
        "table_name",
        "primary_key",
        "partitioned_by",
        "defaults",
        "n_columns",
        "row_count",
    )


# ---------------------------------------------------------------------------
# SQL statements (DuckDB, tables registered as views) of what the jobs
# above compute, used by the tests.

ETL_RUN_LOG_SQL = model_sql.ETL_RUN_LOG_SQL

UPSERT_BY_KEY_SQL = f"""
WITH f AS ({model_sql.FACT_ORDER_SQL})
SELECT f.order_id, f.business_date, m.first_business_date, f.tip, f.total
FROM f JOIN (SELECT order_id, MIN(CAST(strptime(business_day, '%Y%m%d') AS DATE)) AS first_business_date
             FROM order_exports GROUP BY order_id) m ON f.order_id = m.order_id"""

INSERT_IF_ABSENT_SQL = """
SELECT DISTINCT location_id, CAST(strptime(business_day, '%Y%m%d') AS DATE) AS business_date,
       CAST(strptime(business_day, '%Y%m%d') AS DATE) > DATE '2024-12-31' AS inserted_by_batch
FROM order_exports"""

WAREHOUSE_IO_SQL = model_sql.FACT_ORDER_SQL

LOAD_BUSINESS_DAYS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, COUNT(*) AS row_count FROM ({getattr(model_sql, sql)})"
    for name, sql in (
        ("dim_location", "DIM_LOCATION_SQL"),
        ("dim_revenue_center", "DIM_REVENUE_CENTER_SQL"),
        ("dim_menu_item", "DIM_MENU_ITEM_SQL"),
        ("dim_modifier", "DIM_MODIFIER_SQL"),
        ("dim_employee", "DIM_EMPLOYEE_SQL"),
        ("fact_order", "FACT_ORDER_SQL"),
        ("fact_check", "FACT_CHECK_SQL"),
        ("fact_payment", "FACT_PAYMENT_SQL"),
        ("fact_order_item", "FACT_ORDER_ITEM_SQL"),
        ("fact_order_item_modifier", "FACT_ITEM_MODIFIER_SQL"),
        ("fact_cash_drawer", "FACT_CASH_DRAWER_SQL"),
        ("fact_time_entry", "FACT_TIME_ENTRY_SQL"),
    )
)

