"""Stored sums of sales, so that reports over years need not read the raw export lines.

``update_sums`` writes the sums of orders per store, day folder, date of opening, dining
option and order source, and those of payments per store, day and payment type. Money is
summed as exact decimals, so sums of sums equal sums of lines. After a load, or after a
day was corrected, the same call with those days brings the sums up to date: it reads
and replaces the months they lie in.

The columns have the names of the typed export lines. The mixes and the daily and monthly
revenue of ``tillsight.operators.sales`` therefore take a table of sums as they take lines;
``summary_of_sums`` stands for ``sales_summary``, which counts lines.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions.columns import money_sum, safe_ratio, sum0
from tillsight.operators.model import Exports
from tillsight.operators.sales import STORE
from tillsight.operators.typing import order_lines, payment_lines
from tillsight.plans import sales
from tillsight.session import checkpoint_root
from tillsight.sources.tables import Tables
from tillsight.sources.warehouse import write_table

MONTH = "substring(business_day, 1, 6)"


def order_sums(orders: DataFrame) -> DataFrame:
    """Sums of typed order lines; ``net`` leaves out lines without an amount."""
    day = F.to_date("opened_at").alias("opened_at")
    return orders.groupBy("location_id", "business_day", day, "dining_option", "order_source").agg(
        money_sum("amount").alias("amount"),
        money_sum(F.col("amount") - F.coalesce("discount_amount", F.lit(0))).alias("net"),
        sum0("guest_count", "bigint").alias("guest_count"),
        F.count(F.lit(1)).alias("lines"),
    )


def payment_sums(payments: DataFrame) -> DataFrame:
    """Sums of typed payment lines."""
    return payments.groupBy("location_id", "business_day", "payment_type").agg(
        money_sum("total").alias("total"), money_sum("tip").alias("tip"), F.count(F.lit(1)).alias("lines")
    )


def _in_months(months: Sequence[str]) -> Column:
    """Whether a day lies in one of these months, as ranges that reach the Parquet reader."""
    found = F.lit(False)
    for month in months:
        found = found | F.col("business_day").between(f"{month}00", f"{month}99")
    return found


def update_sums(spark: SparkSession, exports: Exports, store: str, days: DataFrame | None = None) -> None:
    """Write the sums under ``store``: all of them, or those of the months that ``days`` lie in.

    ``days`` has a column business_day. A month whose lines are all gone is emptied.
    """
    months = None if days is None else sorted(r[0] for r in days.where("business_day IS NOT NULL").select(F.expr(MONTH)).distinct().collect())
    for name, lines, sums in (("orders", exports.orders, lambda x: order_sums(order_lines(x))), ("payments", exports.payments, lambda x: payment_sums(payment_lines(x)))):
        found = sums(lines if months is None else lines.where(_in_months(months)))
        if months:
            # A row without lines replaces what a month held, even if nothing else does.
            emptied = spark.createDataFrame([(f"{m}00", 0) for m in months], "business_day string, lines bigint")
            found = found.unionByName(emptied, allowMissingColumns=True)
        if months != []:
            write_table(found.withColumn("month", F.expr(MONTH)), f"{store}/{name}", "month")


def stored_sums(spark: SparkSession, store: str) -> tuple[DataFrame, DataFrame]:
    """The sums of orders and of payments."""
    return tuple(spark.read.parquet(f"{store}/{name}").where("lines > 0").drop("month") for name in ("orders", "payments"))


def summary_of_sums(orders: DataFrame, by: Sequence[str] = STORE) -> DataFrame:
    """Gross and net sales, guests, orders, average check and sales per guest from sums of orders."""
    summary = orders.groupBy(*by).agg(
        money_sum("amount").alias("gross"),
        money_sum("net").alias("net"),
        sum0("guest_count", "bigint").alias("guests"),
        F.sum("lines").alias("orders"),
    )
    return summary.select("*", safe_ratio("net", "orders").alias("avg_check"), safe_ratio("net", "guests").alias("per_guest"))


def stored_sales_summary(spark: SparkSession, root: str) -> DataFrame:
    """Store the sums of all exports in the shared folder and answer the sales summary from them."""
    store = f"{checkpoint_root(spark)}/sales-sums-{uuid.uuid4().hex}"
    update_sums(spark, Exports.from_tables(Tables(spark, root)), store)
    return summary_of_sums(stored_sums(spark, store)[0])


STORED_SALES_SUMMARY_SQL = sales.SALES_SUMMARY_SQL
