"""Guest and loyalty analytics over the customer, order and store tables.

Inputs are the typed guest tables: ``customers`` (one row per customer),
``orders`` (one row per loyalty order; identical repeats count again) and
``stores`` (one row per store). Per-customer figures for every customer
come from one ``groupBy`` over the orders, not from a scan per customer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.columns import money_sum, safe_ratio
from tillsight.operators.filters import search_customers
from tillsight.operators.ranking import rank_within
from tillsight.operators.sequence import number_rows

def _oldest_first() -> list[Column]:
    """A customer's order list order: oldest date first, order id on ties."""
    return [F.asc("order_date"), F.asc("order_id")]


def _full_name() -> Column:
    return F.concat(
        F.coalesce(F.col("first_name"), F.lit("")),
        F.lit(" "),
        F.coalesce(F.col("last_name"), F.lit("")),
    )


def _known(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders whose customer exists."""
    return orders.join(customers.select("customer_id"), "customer_id", "left_semi")


def _people_of(top: DataFrame, people: DataFrame) -> DataFrame:
    """The customer rows of the ids in ``top``, a table cut to a fixed number of rows.

    Both broadcasts carry at most as many rows as ``top`` holds, since
    customer ids are unique.
    """
    return people.join(F.broadcast(top.select("customer_id")), "customer_id", "left_semi")


def order_kpis(orders: DataFrame) -> DataFrame:
    """Revenue, order count, average order value, tips and the plain mean tip percent."""
    kpis = orders.agg(
        money_sum("amount").alias("revenue"),
        F.count(F.lit(1)).alias("orders"),
        money_sum("tip").alias("total_tips"),
        F.coalesce(F.avg("tip_percent").cast("double"), F.lit(0.0)).alias("avg_tip_percent"),
    )
    return kpis.select(
        "revenue",
        "orders",
        safe_ratio("revenue", "orders").alias("avg_order_value"),
        "total_tips",
        "avg_tip_percent",
    )


def customer_counts(customers: DataFrame) -> DataFrame:
    """Customers, and members whose loyalty status is exactly ``active``."""
    return customers.agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.coalesce(F.col("loyalty_status") == "active", F.lit(False))).alias(
            "members"
        ),
    )


def channel_order_counts(orders: DataFrame) -> DataFrame:
    """Orders per order type."""
    return orders.groupBy("order_type").agg(F.count(F.lit(1)).alias("orders"))


def _order_stats(orders: DataFrame) -> DataFrame:
    return orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        money_sum("amount").alias("lifetime_spend"),
        F.avg("tip_percent").cast("double").alias("_tip_mean"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )


def customer_metrics(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Order count, lifetime and average spend, mean tip percent, first and last dates.

    Every customer gets a row; one without orders gets zeros and null dates.
    """
    stats = _order_stats(orders)
    joined = customers.select("customer_id").join(stats, "customer_id", "left")
    return joined.select(
        "customer_id",
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("lifetime_spend", F.lit(0)).cast("decimal(22,2)").alias("lifetime_spend"),
        safe_ratio("lifetime_spend", "orders").alias("avg_spend"),
        F.coalesce("_tip_mean", F.lit(0.0)).alias("avg_tip_percent"),
        "first_order_date",
        "last_order_date",
    )


def customer_recency(metrics: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Days since the last order and whole 30-day periods since the first, at ``as_of``.

    Only customers with orders appear. Periods are 30 days, not months.
    """
    as_of_col = F.lit(str(as_of)).cast("date")
    return metrics.where(F.col("last_order_date").isNotNull()).select(
        "customer_id",
        F.datediff(as_of_col, "last_order_date").cast("int").alias("days_since_last"),
        F.floor(F.datediff(as_of_col, "first_order_date") / 30).cast("int").alias(
            "periods_since_first"
        ),
    )


def customer_channel_share(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Per customer and order type: orders and their whole-number share, halves rounded up."""
    counts = (
        _known(orders, customers)
        .groupBy("customer_id", "order_type")
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    total = F.sum("orders").over(Window.partitionBy("customer_id"))
    share = (F.col("orders") * 100).cast("decimal(38,0)") / total.cast("decimal(38,0)")
    return counts.select(
        "customer_id",
        "order_type",
        "orders",
        F.round(share, 0).cast("int").alias("percentage"),
    )


def loyalty_ledger(
    customers: DataFrame, orders: DataFrame, stores: DataFrame, newest_first: bool = False
) -> DataFrame:
    """Each customer's orders with points (floor of amount) and a running balance.

    The balance starts from the customer's current points and subtracts
    the points of every earlier row in the list, so it may go negative.
    The list is oldest first by default, as the dashboard shows it.
    """
    order = (
        [F.desc("order_date"), F.desc("order_id")] if newest_first else _oldest_first()
    )
    rows = orders.join(
        customers.select("customer_id", "loyalty_points"), "customer_id", "inner"
    ).withColumn("points", F.floor("amount").cast("bigint"))
    numbered = number_rows(rows, ["customer_id"], order, value="points")
    names = stores.select("location_id", F.col("name").alias("location_name"))
    return numbered.join(names, "location_id", "left").select(
        "customer_id",
        "seq",
        "order_id",
        "order_date",
        "points",
        (F.col("loyalty_points") - F.col("preceding_sum")).cast("bigint").alias("balance"),
        "location_name",
    )


def customer_activity(customers: DataFrame, orders: DataFrame, k: int = 4) -> DataFrame:
    """The first ``k`` orders of each customer's list (oldest first)."""
    ranked = rank_within(_known(orders, customers), ["customer_id"], _oldest_first(), k, "seq")
    return ranked.select(
        "customer_id",
        F.col("seq").cast("int"),
        "order_id",
        "order_date",
        "order_type",
        "amount",
    )


def _item_counts(orders: DataFrame, by: list[str]) -> DataFrame:
    return (
        orders.select(*by, F.explode("items").alias("item"))
        .groupBy(*by, "item")
        .agg(F.count(F.lit(1)).alias("times"))
    )


def customer_top_items(customers: DataFrame, orders: DataFrame, k: int = 3) -> DataFrame:
    """Each customer's ``k`` most often ordered item names (array occurrences)."""
    counts = _item_counts(_known(orders, customers), ["customer_id"])
    ranked = rank_within(counts, ["customer_id"], [F.desc("times"), F.asc("item")], k)
    return ranked.select("customer_id", F.col("rank").cast("int"), "item", "times")


def location_performance(orders: DataFrame, stores: DataFrame) -> DataFrame:
    """Revenue and order count per store name; stores sharing a name are combined.

    Orders are summed per store before the join, so only one row per store
    meets the store table.
    """
    per_store = orders.groupBy("location_id").agg(
        money_sum("amount").alias("revenue"), F.count(F.lit(1)).alias("orders")
    )
    joined = per_store.join(stores.select("location_id", "name"), "location_id", "inner")
    return joined.groupBy("name").agg(
        money_sum("revenue").alias("revenue"), F.sum("orders").cast("bigint").alias("orders")
    )


def customer_directory(
    customers: DataFrame,
    orders: DataFrame,
    stores: DataFrame,
    location_id: str | None,
    query: str,
) -> DataFrame:
    """Matching customers with initials, contacts, loyalty, order totals and home store."""
    pool = customers if location_id is None else customers.where(
        F.col("location_id") == F.lit(location_id)
    )
    matches = search_customers(pool, query)
    stats = _order_stats(orders.join(matches.select("customer_id"), "customer_id", "left_semi"))
    homes = stores.select("location_id", F.col("name").alias("home_location"))
    match_count = matches.select(F.count(F.lit(1))).scalar()
    initials = F.concat(
        F.coalesce(F.substring("first_name", 1, 1), F.lit("")),
        F.coalesce(F.substring("last_name", 1, 1), F.lit("")),
    )
    return (
        matches.join(stats, "customer_id", "left")
        .join(homes, "location_id", "left")
        .select(
            "customer_id",
            initials.alias("initials"),
            _full_name().alias("full_name"),
            "email",
            "phone",
            F.coalesce(F.col("loyalty_status") == "active", F.lit(False)).alias(
                "loyalty_member"
            ),
            "loyalty_points",
            F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
            F.coalesce("lifetime_spend", F.lit(0)).cast("decimal(22,2)").alias(
                "lifetime_spend"
            ),
            "home_location",
            match_count.alias("match_count"),
        )
    )


def customer_order_history(
    customers: DataFrame, orders: DataFrame, stores: DataFrame
) -> DataFrame:
    """Every order of each customer, oldest first, with the store's address."""
    numbered = number_rows(_known(orders, customers), ["customer_id"], _oldest_first())
    addresses = stores.select("location_id", "address")
    return numbered.join(addresses, "location_id", "left").select(
        "customer_id",
        "seq",
        "order_id",
        "order_type",
        "address",
        "server",
        "amount",
        "tip_percent",
        "order_date",
    )


def top_items_by_frequency(orders: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` item names that occur most often across all item lists."""
    counts = _item_counts(orders, [])
    ranked = rank_within(counts, [], [F.desc("times"), F.asc("item")], k)
    return ranked.select(F.col("rank").cast("int"), "item", "times")


def top_item_share(top_items: DataFrame) -> DataFrame:
    """Each top item's percentage of the top items' combined count (not of all items)."""
    total = F.sum("times").over(Window.partitionBy())
    return top_items.select(
        "rank", "item", "times", (F.col("times") * 100.0 / total).cast("double").alias("share")
    )


def top_customers(orders: DataFrame, customers: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` highest-spending customer ids with order count, name and email.

    Ids that match no customer keep their row with null name and email.
    """
    spend = orders.groupBy("customer_id").agg(
        money_sum("amount").alias("spend"), F.count(F.lit(1)).alias("orders")
    )
    # One pass: per-customer totals meet the customer table (one row per
    # customer on each side), then the top k are cut.
    people = customers.select("customer_id", "first_name", "last_name", "email")
    named = spend.join(people, "customer_id", "left")
    top = rank_within(named, [], [F.desc("spend"), F.asc("customer_id")], k)
    return top.select(
        F.col("rank").cast("int"),
        "customer_id",
        "spend",
        "orders",
        "first_name",
        "last_name",
        "email",
    )


def recent_orders(orders: DataFrame, customers: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` newest orders with the customer's name, or ``N/A`` when unknown."""
    newest = rank_within(
        orders, [], [F.desc("order_date"), F.asc("order_id")], k, "position"
    )
    names = _people_of(newest, customers.select("customer_id", _full_name().alias("customer_name")))
    return newest.join(F.broadcast(names), "customer_id", "left").select(
        F.col("position").cast("int"),
        "order_id",
        "order_date",
        "order_type",
        "amount",
        F.coalesce("customer_name", F.lit("N/A")).alias("customer_name"),
    )


def customer_profile(
    customers: DataFrame, orders: DataFrame, as_of: dt.date | str, k: int = 3
) -> DataFrame:
    """One row per customer: order metrics, recency, favourite items and loyalty state."""
    metrics = customer_metrics(customers, orders)
    recency = customer_recency(metrics, as_of)
    favourites = (
        customer_top_items(customers, orders, k)
        .groupBy("customer_id")
        .agg(F.sort_array(F.collect_list(F.struct("rank", "item"))).alias("_fav"))
        .select("customer_id", F.transform("_fav", lambda s: s["item"]).alias("top_items"))
    )
    return (
        metrics.join(recency, "customer_id", "left")
        .join(favourites, "customer_id", "left")
        .join(customers.select("customer_id", "loyalty_status", "loyalty_points"), "customer_id")
        .select(
            "customer_id",
            "orders",
            "lifetime_spend",
            "avg_spend",
            "avg_tip_percent",
            "first_order_date",
            "last_order_date",
            "days_since_last",
            "periods_since_first",
            F.coalesce("top_items", F.array().cast("array<string>")).alias("top_items"),
            "loyalty_status",
            "loyalty_points",
        )
    )


def guest_retention(customers: DataFrame, orders: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Per month of first order and later 30-day period: the share of guests who ordered again.

    A period counts a guest only once its last day lies before ``as_of``.
    """
    as_of_col = F.lit(str(as_of)).cast("date")
    # One row per guest and day, so a guest's window is bounded by the calendar.
    days = _known(orders, customers).where(F.col("order_date") < as_of_col).select("customer_id", "order_date").distinct()
    first = F.min("order_date").over(Window.partitionBy("customer_id"))
    visits = days.withColumn("_first", first).select(
        "customer_id",
        F.trunc("_first", "MM").alias("cohort_month"),
        F.floor(F.datediff("order_date", "_first") / 30).cast("int").alias("period"),
        F.floor(F.datediff(as_of_col, "_first") / 30).cast("int").alias("_complete"),
    ).where(F.col("period") < F.col("_complete")).distinct()
    # Every guest orders in period 0, whose rows therefore count the guests.
    sizes = visits.where(F.col("period") == 0).groupBy("cohort_month", "_complete").agg(F.count(F.lit(1)).alias("customers"))
    due = sizes.select(
        "cohort_month", F.explode(F.sequence(F.lit(0), F.col("_complete") - 1)).alias("period"), "customers"
    ).groupBy("cohort_month", "period").agg(F.sum("customers").alias("customers"))
    back = visits.groupBy("cohort_month", "period").agg(F.count(F.lit(1)).alias("returning"))
    returning = F.coalesce("returning", F.lit(0)).cast("bigint")
    return due.join(back, ["cohort_month", "period"], "left").select(
        "cohort_month", "period", "customers", returning.alias("returning"), (returning / F.col("customers")).alias("retention")
    )


def guest_detail_pages(customers: DataFrame, orders: DataFrame, stores: DataFrame, k: int = 4) -> DataFrame:
    """One row per customer with everything their page shows, as arrays.

    ``channels`` lists the busiest first; ``activity`` (the first ``k`` orders),
    ``order_history`` and ``ledger`` run from the oldest order. A customer
    without orders has empty arrays. The order list is numbered once for all three.
    """
    channels = customer_channel_share(customers, orders).groupBy("customer_id").agg(
        F.sort_array(F.collect_list(F.struct((-F.col("orders")).alias("_rank"), "order_type", "orders", "percentage"))).alias("_channels")
    )
    rows = orders.join(customers.select("customer_id", "loyalty_points"), "customer_id").withColumn(
        "points", F.floor("amount").cast("bigint")
    )
    places = stores.select("location_id", "address", F.col("name").alias("location_name"))
    listed = number_rows(rows, ["customer_id"], _oldest_first(), value="points").join(places, "location_id", "left")
    balance = (F.col("loyalty_points") - F.col("preceding_sum")).cast("bigint").alias("balance")
    details = ["order_id", "order_date", "order_type", "amount", "address", "server", "tip_percent", "points", balance, "location_name"]
    lists = listed.groupBy("customer_id").agg(F.sort_array(F.collect_list(F.struct("seq", *details))).alias("_orders"))

    def part(source: str | Column, *names: str) -> Column:
        entries = F.transform(source, lambda e: F.struct(*[e[n].alias(n) for n in names]))
        return F.coalesce(entries, F.array())

    return (
        customers.select("customer_id", "member_number", "loyalty_status", "loyalty_points")
        .join(channels, "customer_id", "left")
        .join(lists, "customer_id", "left")
        .select(
            "customer_id",
            "member_number",
            "loyalty_status",
            "loyalty_points",
            part("_channels", "order_type", "orders", "percentage").alias("channels"),
            part(F.slice("_orders", 1, k), "order_id", "order_date", "order_type", "amount").alias("activity"),
            part("_orders", "order_id", "order_type", "address", "server", "amount", "tip_percent", "order_date").alias("order_history"),
            part("_orders", "order_id", "order_date", "points", "balance", "location_name").alias("ledger"),
        )
    )
