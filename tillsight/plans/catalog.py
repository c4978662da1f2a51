"""What the export tree holds: stores, days and exports, and unions of chosen days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillsight.functions.parse import to_business_date
from tillsight.operators import sales
from tillsight.operators.ranking import rank_within
from tillsight.sources.tables import EXPORT_FILES, Tables

NEWEST_ORDER_DAYS = 8


def export_catalog(spark: SparkSession, root: str) -> DataFrame:
    """One row per store, business date and export file with its row count.

    ``newest_rank`` orders a store's business dates newest first (dense, over
    all exports). The per-store window runs over (date, export) counts, at
    most six rows per calendar day, so no store's group grows with its orders.
    """
    t = Tables(spark, root)
    counted = None
    for table, export in EXPORT_FILES.items():
        part = (
            getattr(t, table)
            .groupBy("location_id", "business_day")
            .agg(F.count(F.lit(1)).alias("row_count"))
            .withColumn("export", F.lit(export))
        )
        counted = part if counted is None else counted.unionByName(part)
    newest = Window.partitionBy("location_id").orderBy(F.desc("business_date"))
    return counted.select(
        "location_id",
        to_business_date("business_day").alias("business_date"),
        "export",
        "row_count",
    ).withColumn("newest_rank", F.dense_rank().over(newest).cast("int"))


def chosen_order_days(orders: DataFrame, k: int = NEWEST_ORDER_DAYS) -> DataFrame:
    """Each store's ``k`` newest business days that have order rows."""
    days = orders.select("location_id", "business_day").distinct()
    return rank_within(days, ["location_id"], [F.desc("business_day")], k, "_n").drop("_n")


def union_days(spark: SparkSession, root: str) -> DataFrame:
    """Orders, payments and items of each store's chosen days, aligned by column name.

    Columns a table lacks are null; every row is kept, repeats included.
    """
    t = Tables(spark, root)
    days = chosen_order_days(t.order_exports)
    common = ["location_id", "business_day", "line_no", "order_id"]
    orders = t.order_exports.select(*common, "amount", "tip").withColumn("export", F.lit("orders"))
    payments = t.payment_exports.select(
        *common, "check_id", "payment_id", "amount", "tip"
    ).withColumn("export", F.lit("payments"))
    items = t.item_exports.select(*common, "check_id", "item_selection_id").withColumn(
        "export", F.lit("items")
    )
    union = orders.unionByName(payments, allowMissingColumns=True).unionByName(
        items, allowMissingColumns=True
    )
    chosen = union.join(days, ["location_id", "business_day"], "left_semi")
    return chosen.select(
        "export",
        "location_id",
        "business_day",
        "line_no",
        "order_id",
        "check_id",
        "payment_id",
        "item_selection_id",
        "amount",
        "tip",
    )


def export_previews(spark: SparkSession, root: str) -> DataFrame:
    """The first payment and item lines of each store-day, as exported."""
    t = Tables(spark, root)
    return sales.preview_lines(t.payment_exports, "payments").unionByName(sales.preview_lines(t.item_exports, "items"))


# ---------------------------------------------------------------------------
# SQL statements (DuckDB, tables registered as views) of what the jobs
# above compute, used by the tests.

_COUNTS = " UNION ALL ".join(
    f"SELECT location_id, business_day, '{export}' AS export, COUNT(*) AS row_count "
    f"FROM {table} GROUP BY location_id, business_day"
    for table, export in EXPORT_FILES.items()
)

EXPORT_CATALOG_SQL = f"""
SELECT location_id, CAST(strptime(business_day, '%Y%m%d') AS DATE) AS business_date, export, row_count,
       CAST(dense_rank() OVER (PARTITION BY location_id ORDER BY business_day DESC) AS INTEGER) AS newest_rank
FROM ({_COUNTS})"""

UNION_DAYS_SQL = f"""
WITH days AS (
  SELECT location_id, business_day FROM (SELECT DISTINCT location_id, business_day FROM order_exports)
  QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY business_day DESC) <= {NEWEST_ORDER_DAYS})
SELECT * FROM (
  SELECT 'orders' AS export, location_id, business_day, line_no, order_id, CAST(NULL AS BIGINT) AS check_id,
         CAST(NULL AS BIGINT) AS payment_id, CAST(NULL AS BIGINT) AS item_selection_id, amount, tip
  FROM order_exports
  UNION ALL
  SELECT 'payments', location_id, business_day, line_no, order_id, check_id, payment_id, NULL, amount, tip
  FROM payment_exports
  UNION ALL
  SELECT 'items', location_id, business_day, line_no, order_id, check_id, NULL, item_selection_id, NULL, NULL
  FROM item_exports) u
SEMI JOIN days d ON u.location_id = d.location_id AND u.business_day = d.business_day"""
