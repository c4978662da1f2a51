"""Store sales reports over typed export rows.

Every function takes typed rows (see ``tillsight.operators.typing``) and
returns one row per group. The default grouping is per store, so one job
answers for the whole chain where a dashboard would answer for one store.
All aggregates are plain ``groupBy`` aggregates: Spark combines them
partially on the map side, so a store or item holding a large share of
the rows costs one pre-aggregated row per task in the shuffle.
Sums skip nulls and give 0 when nothing was summed; null group keys are
left out of the mixes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.columns import money_sum, safe_ratio, sum0
from tillsight.operators.ranking import rank_within

STORE = ("location_id",)


def sales_summary(
    orders: DataFrame, by: Sequence[str] = STORE, null_discount: str = "zero"
) -> DataFrame:
    """Gross and net sales, guests, order count, average check and sales per guest.

    gross = sum of amount; net = sum of amount minus discount. With
    ``null_discount="zero"`` a missing discount counts as 0; with ``"skip"``
    the row adds nothing to net. The discount is subtracted from an amount
    that the exports already give after discounts, which is how the
    dashboards define net sales.
    """
    if null_discount == "zero":
        net_line = F.col("amount") - F.coalesce(F.col("discount_amount"), F.lit(0))
    elif null_discount == "skip":
        net_line = F.col("amount") - F.col("discount_amount")
    else:
        raise ValueError(f"null_discount must be 'zero' or 'skip', not {null_discount!r}")
    summary = orders.groupBy(*by).agg(
        money_sum("amount").alias("gross"),
        sum0(net_line, "decimal(22,2)").alias("net"),
        sum0("guest_count", "bigint").alias("guests"),
        F.count(F.lit(1)).alias("orders"),
    )
    return summary.select(
        *by,
        "gross",
        "net",
        "guests",
        "orders",
        safe_ratio("net", "orders").alias("avg_check"),
        safe_ratio("net", "guests").alias("per_guest"),
    )


def amount_mix(
    orders: DataFrame, key: str, by: Sequence[str] = STORE, value: str = "amount"
) -> DataFrame:
    """Sum of ``value`` per group and ``key``, ranked by sales descending then key."""
    mix = (
        orders.where(F.col(key).isNotNull())
        .groupBy(*by, key)
        .agg(money_sum(value).alias("sales"))
    )
    return rank_within(mix, by, [F.desc("sales"), F.asc(key)]).select(
        *by, key, "sales", F.col("rank").cast("int")
    )


def dining_option_mix(orders: DataFrame, by: Sequence[str] = STORE) -> DataFrame:
    """Order sales per dining option, ranked within the store."""
    return amount_mix(orders, "dining_option", by)


def order_source_mix(orders: DataFrame, by: Sequence[str] = STORE) -> DataFrame:
    """Order sales per order source, ranked within the store."""
    return amount_mix(orders, "order_source", by)


def payment_mix(payments: DataFrame, by: Sequence[str] = STORE) -> DataFrame:
    """Payment totals and tips per payment type, ranked by total; every status counts."""
    mix = (
        payments.where(F.col("payment_type").isNotNull())
        .groupBy(*by, "payment_type")
        .agg(money_sum("total").alias("total"), money_sum("tip").alias("tip"))
    )
    return rank_within(mix, by, [F.desc("total"), F.asc("payment_type")]).select(
        *by, "payment_type", "total", "tip", F.col("rank").cast("int")
    )


def daily_revenue(orders: DataFrame, by: Sequence[str] = STORE) -> DataFrame:
    """Order sales per calendar date of the open time (not the day folder)."""
    return (
        orders.where(F.col("opened_at").isNotNull())
        .groupBy(*by, F.to_date("opened_at").alias("order_date"))
        .agg(money_sum("amount").alias("revenue"))
    )


def monthly_revenue(orders: DataFrame, by: Sequence[str] = STORE) -> DataFrame:
    """Order sales per year and month of the open time, with the month's first day."""
    monthly = (
        orders.where(F.col("opened_at").isNotNull())
        .groupBy(
            *by,
            F.year("opened_at").alias("year"),
            F.month("opened_at").alias("month"),
        )
        .agg(money_sum("amount").alias("revenue"))
    )
    return monthly.select(
        *by,
        "year",
        "month",
        F.make_date("year", "month", F.lit(1)).alias("month_start"),
        "revenue",
    )


def server_performance(orders: DataFrame, by: Sequence[str] = STORE) -> DataFrame:
    """Sales and counted orders (those with an amount) per server, ranked by sales."""
    perf = (
        orders.where(F.col("server").isNotNull())
        .groupBy(*by, "server")
        .agg(money_sum("amount").alias("revenue"), F.count("amount").alias("orders"))
    )
    return rank_within(perf, by, [F.desc("revenue"), F.asc("server")]).select(
        *by, "server", "revenue", "orders", F.col("rank").cast("int")
    )


def item_sales(items: DataFrame, by: Sequence[str] = STORE) -> DataFrame:
    """Net sales and quantity per item name (the exported text, compared exactly)."""
    return items.groupBy(*by, "menu_item").agg(
        money_sum("net_price").alias("sales"),
        sum0("qty", "decimal(20,2)").alias("qty"),
    )


def top_items_ranked(items: DataFrame, k: int = 10, by: Sequence[str] = STORE) -> DataFrame:
    """The ``k`` best-selling item names by net sales, ranked 1..k without shared ranks."""
    ranked = rank_within(
        item_sales(items, by), by, [F.desc("sales"), F.asc("menu_item")], k
    )
    return ranked.select(*by, F.col("rank").cast("int"), "menu_item", "sales")


def top_items_with_qty(items: DataFrame, k: int = 10, by: Sequence[str] = STORE) -> DataFrame:
    """The ``k`` best-selling item names by net sales, with the quantity sold."""
    ranked = rank_within(
        item_sales(items, by), by, [F.desc("sales"), F.asc("menu_item")], k
    )
    return ranked.select(*by, "menu_item", "sales", "qty")


def menu_leaders(
    item_fact: DataFrame,
    order_fact: DataFrame,
    menu_dim: DataFrame,
    as_of,
    lookback_days: int = 7,
    k: int = 5,
    location_id: str | None = None,
) -> DataFrame:
    """Warehouse top items per store by quantity, then sales, over a lookback window.

    Item facts dated on or after ``as_of - max(lookback_days, 1)`` (no upper
    bound) join their order for the store; names come from the menu
    dimension, ``Unknown Item`` when missing. Sums stay null when every
    value is null, as a SQL SUM does.
    """
    start = F.date_sub(F.lit(as_of).cast("date"), max(int(lookback_days), 1))
    items = item_fact.where(F.col("business_date") >= start).select(
        "order_id", "menu_item_id", "qty", "net_price"
    )
    orders = order_fact.select("order_id", "location_id")
    if location_id is not None:
        orders = orders.where(F.col("location_id") == location_id)
    names = menu_dim.select("menu_item_id", "menu_item_name")
    # Summed per item before names join: one dish may hold a tenth of all rows.
    per_item = (
        items.join(orders, "order_id", "inner")
        .groupBy("location_id", "menu_item_id")
        .agg(F.sum("qty").alias("qty"), F.sum("net_price").alias("net_price"))
    )
    joined = per_item.join(names, "menu_item_id", "left")
    label = F.coalesce(F.col("menu_item_name"), F.lit("Unknown Item")).alias("label")
    per_label = joined.groupBy("location_id", label).agg(
        F.sum("qty").cast("decimal(20,2)").alias("quantity"),
        F.sum("net_price").cast("decimal(22,2)").alias("sales"),
    )
    ranked = rank_within(
        per_label,
        ["location_id"],
        [F.desc_nulls_last("quantity"), F.desc_nulls_last("sales"), F.asc("label")],
        k,
    )
    return ranked.select(
        "location_id", F.col("rank").cast("int"), "label", "quantity", "sales"
    )


def preview_rows(raw_orders: DataFrame, k: int = 5) -> DataFrame:
    """The first ``k`` lines of each store-day's order export in file order."""
    ranked = rank_within(
        raw_orders, ["location_id", "business_day"], [F.asc("line_no")], k, name="position"
    )
    return ranked.select(
        "location_id",
        "business_day",
        F.col("position").cast("int"),
        "line_no",
        "order_id",
        "opened",
        "amount",
    )


def preview_lines(raw: DataFrame, export: str, k: int = 5) -> DataFrame:
    """The first ``k`` lines of each store-day of any export, every value as exported.

    ``fields`` maps the names of the remaining columns to their text; a repeated
    line takes a position of its own.
    """
    day = ["location_id", "business_day"]
    ranked = rank_within(raw, day, [F.asc("line_no")], k, name="position")
    fields = [x for c in raw.columns if c not in (*day, "line_no") for x in (F.lit(c), F.col(c).cast("string"))]
    return ranked.select(
        F.lit(export).alias("export"), *day, F.col("position").cast("int"), "line_no", F.create_map(*fields).alias("fields")
    )
