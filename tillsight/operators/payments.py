"""Payment reports from the warehouse facts: reconciliation with orders, and refunds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.columns import money_sum, sum0

# Payment statuses in which money was taken from the guest.
TAKEN = ("AUTHORIZED", "CAPTURED")


def payment_reconciliation(orders: DataFrame, checks: DataFrame, payments: DataFrame) -> DataFrame:
    """Every order's total against the money its payments took.

    ``orders`` has order_id, location_id and total, ``checks`` check_id and
    order_id, both one row per id. Payments of checks without an order are
    summed per store, in rows with a null order_id and a total of 0. Payments
    are summed per check before the first join, so a check paid in many parts
    meets its order as one row. Both joins merge sorted rows: ids compress so well
    that Spark would take them for a small table and pass them through the caller.
    """
    refund = F.coalesce("refund_amount", F.lit(0)) + F.coalesce("refund_tip_amount", F.lit(0))
    per_check = (
        payments.where(F.col("status").isin(*TAKEN))
        .groupBy("check_id", "location_id")
        .agg(
            F.count(F.lit(1)).alias("payments"),
            money_sum("total").alias("paid"),
            sum0(refund, "decimal(22,2)").alias("refunded"),
        )
        .join(checks.select("check_id", "order_id").hint("merge"), "check_id", "left")
    )
    sums = [sum0("payments", "bigint").alias("payments"), money_sum("paid").alias("paid"), money_sum("refunded").alias("refunded")]
    per_order = per_check.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(*sums)
    matched = orders.select(
        "location_id", "order_id", F.coalesce("total", F.lit(0)).cast("decimal(22,2)").alias("order_total")
    ).join(per_order.hint("merge"), "order_id", "left")
    unmatched = per_check.where(F.col("order_id").isNull()).groupBy("location_id", "order_id").agg(*sums)
    both = matched.unionByName(unmatched.withColumn("order_total", F.lit(0).cast("decimal(22,2)")))

    def zero(c: str, type_name: str):
        return F.coalesce(c, F.lit(0)).cast(type_name)

    return both.select(
        "location_id",
        "order_id",
        "order_total",
        zero("payments", "bigint").alias("payments"),
        zero("paid", "decimal(22,2)").alias("paid"),
        zero("refunded", "decimal(22,2)").alias("refunded"),
        (F.col("order_total") - zero("paid", "decimal(22,2)")).cast("decimal(22,2)").alias("difference"),
    )


def refund_summary(payments: DataFrame) -> DataFrame:
    """Payments, refunded payments and refunded money per store and business day."""

    def refunded(c: str):
        return money_sum(F.when(F.col("refunded"), F.col(c))).alias(c)

    return payments.groupBy("location_id", "business_date").agg(
        F.count(F.lit(1)).alias("payments"),
        F.count_if("refunded").alias("refunded_payments"),
        refunded("refund_amount"),
        refunded("refund_tip_amount"),
    )
