"""The star-schema model: dimensions, facts and check rollups from the exports.

All builders are set-based over every store and day at once; the rules
that a one-day loader applies per folder are expressed with the day,
``(location_id, business_day)``, as part of every grouping and join key.

Row versions. A key can appear on several days (late corrections are
exported again in a later folder) and repeated lines are exact copies.
Days are applied in ascending ``business_day`` then ``location_id`` and,
within a file, in line order, so the version that wins is the one with
the greatest ``(business_day, location_id, line_no)``. Dimensions take the
first row of a day (smallest ``line_no``) and the latest day across days.
Both rules are ``max_by`` aggregates, which sort their rows. Rows are dealt out
before that, so what a task sorts does not depend on the size of the files. Fact
keys repeat a few times, so facts are dealt by key and shuffled once. Dimension
keys are few and common, so their rows are dealt by key and day, and each task
passes on one row per key.

Loadable days. A store-day loads only when its order export has rows;
every other export of a day without orders is ignored.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.columns import money_sum
from tillsight.functions.parse import nullify, to_business_date
from tillsight.operators.typing import (
    cash_lines,
    item_lines,
    modifier_lines,
    order_lines,
    payment_lines,
    time_lines,
)

DAY = ["location_id", "business_day"]
# Order in which row versions are applied; the greatest wins.
APPLY_ORDER = ("business_day", "location_id", "line_no")


@dataclass(frozen=True)
class Exports:
    """The six raw export tables."""

    orders: DataFrame
    items: DataFrame
    payments: DataFrame
    modifiers: DataFrame
    times: DataFrame
    cash: DataFrame

    @classmethod
    def from_tables(cls, tables) -> "Exports":
        return cls(
            tables.order_exports,
            tables.item_exports,
            tables.payment_exports,
            tables.modifier_exports,
            tables.time_exports,
            tables.cash_exports,
        )

    def order_days(self) -> DataFrame:
        """Store-days that have order rows: the loadable days."""
        return self.orders.select(*DAY).distinct()

    def loadable(self) -> "Exports":
        """The same exports restricted to loadable days."""
        days = self.order_days()

        def keep(df: DataFrame) -> DataFrame:
            return df.join(days, DAY, "left_semi")

        return Exports(
            self.orders,
            keep(self.items),
            keep(self.payments),
            keep(self.modifiers),
            keep(self.times),
            keep(self.cash),
        )

    def named(self) -> dict[str, DataFrame]:
        return {
            "order_exports": self.orders,
            "item_exports": self.items,
            "payment_exports": self.payments,
            "modifier_exports": self.modifiers,
            "time_exports": self.times,
            "cash_exports": self.cash,
        }


def items_since(exports: Exports, start: dt.date) -> Exports:
    """The same exports without item rows of days before ``start``.

    The newest version of a row wins, so an item fact dated from ``start`` on is the same
    whether or not older rows are there, and the scan need not read them.
    """
    return replace(exports, items=exports.items.where(F.col("business_day") >= start.strftime("%Y%m%d")))


def latest_version(
    df: DataFrame, key: Sequence[str], order: Sequence[str | Column] = APPLY_ORDER, spread_by: Sequence[str] = ()
) -> DataFrame:
    """One row per ``key``: the whole row with the greatest ``order`` value.

    ``spread_by`` names columns that deal the rows of a common key to several tasks.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    winner = F.max_by(F.struct(*[F.col(c) for c in df.columns]), F.struct(*cols))
    dealt = df.repartition(*key, *spread_by)
    return dealt.groupBy(*key).agg(winner.alias("_row")).select("_row.*")


def first_row_latest_day(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """One row per ``key``: first line of the latest day, greatest store on ties."""
    return latest_version(df, key, ("business_day", "location_id", -F.col("line_no")), spread_by=DAY)


def latest_facts(typed: DataFrame, key: str, columns: Sequence[str] = ()) -> DataFrame:
    """The latest version of every ``key``, with all fact columns or only ``columns``.

    The same row wins whichever columns are carried; a report that names the
    few it needs reads only those from the export.
    """
    keep = [key, *[c for c in columns or typed.columns if c not in (key, "business_day", "line_no")]]
    version = [c for c in APPLY_ORDER if c not in keep]
    return latest_version(typed.select(*keep, *version), [key]).select(*keep)


# ---------------------------------------------------------------------------
# Loadable days


def loadable_days(exports: Exports) -> DataFrame:
    """Every store-day present in any export, whether it loads, and what it skips."""
    tagged = None
    for name, df in exports.named().items():
        part = df.select(*DAY, F.lit(name == "order_exports").alias("_is_order"))
        tagged = part if tagged is None else tagged.unionByName(part)
    per_day = tagged.groupBy(*DAY).agg(
        F.max("_is_order").alias("loadable"),
        F.count_if(~F.col("_is_order")).alias("_other_rows"),
    )
    return per_day.select(
        "location_id",
        to_business_date("business_day").alias("business_date"),
        "loadable",
        F.when(F.col("loadable"), F.lit(0)).otherwise(F.col("_other_rows")).cast("bigint").alias(
            "skipped_rows"
        ),
    )


# ---------------------------------------------------------------------------
# Facts


def fact_order(exports: Exports, columns: Sequence[str] = ()) -> DataFrame:
    """One typed row per order; the latest exported version wins."""
    return latest_facts(fact_order_lines(exports.orders), "order_id", columns)


def order_stores(exports: Exports) -> DataFrame:
    """The store of every order, from its latest version: (order_id, location_id).

    Equal to those two columns of the order fact, but the version pick runs
    over three narrow columns instead of whole typed rows, so reports that
    only need an order's store do not read the whole order export.
    """
    rows = exports.orders.select("order_id", "location_id", "business_day", "line_no")
    return latest_version(rows, ["order_id"]).select("order_id", "location_id")


def fact_order_lines(orders: DataFrame) -> DataFrame:
    """Every order export row typed as the order fact, with its version columns."""
    lines = order_lines(orders)
    center = F.coalesce(F.col("revenue_center_name"), F.lit("Unspecified"))
    typed = lines.select(
        "order_id",
        "location_id",
        F.concat_ws(":", F.col("location_id"), center).alias("revenue_center_id"),
        "opened_at",
        "paid_at",
        "closed_at",
        "guest_count",
        "check_count",
        "n_checks",
        "dining_area",
        "dining_option",
        "order_source",
        "service_period",
        "tab_name",
        "discount_amount",
        "amount",
        "tax",
        "tip",
        "gratuity",
        "total",
        "voided",
        "duration_seconds",
        "business_date",
        "business_day",
        "line_no",
    )
    return typed


def fact_payment(exports: Exports, columns: Sequence[str] = ()) -> DataFrame:
    """One typed row per payment on loadable days; refunds flagged from the refund amount."""
    lines = payment_lines(exports.loadable().payments)
    typed = lines.select(
        "payment_id",
        "check_id",
        "payment_type",
        "card_type",
        "house_account_number",
        "amount",
        "tip",
        "gratuity",
        "total",
        "swiped_amount",
        "keyed_amount",
        "refunded",
        "refunded_at",
        "refund_amount",
        "refund_tip_amount",
        "status",
        "source",
        "email",
        "phone",
        "card_last4",
        "gift_card_last4",
        "gift_card_first5",
        "location_id",
        "business_date",
        "business_day",
        "line_no",
    )
    return latest_facts(typed, "payment_id", columns)


ORDER_ITEM_COLUMNS = (
    "item_selection_id",
    "order_id",
    "check_id",
    "menu_item_id",
    "menu_item_name",
    "sales_category",
    "gross_price",
    "discount",
    "net_price",
    "qty",
    "tax",
    "voided",
    "deferred",
    "tax_exempt",
    "tax_mode",
    "dining_option_tax",
    "location_id",
    "business_date",
)


def fact_order_item(exports: Exports, columns: Sequence[str] = ORDER_ITEM_COLUMNS) -> DataFrame:
    """One typed row per item selection on loadable days.

    ``columns`` narrows the fact to what a report needs; the latest version
    is the same row whichever columns are carried, and the version pick then
    reads only those columns from the export.
    """
    lines = item_lines(exports.loadable().items)
    keep = ["item_selection_id", *[c for c in columns if c != "item_selection_id"]]
    version = [c for c in APPLY_ORDER if c not in keep]
    typed = lines.select(*keep, *version)
    return latest_version(typed, ["item_selection_id"]).select(*keep)


def modifiers_with_items(exports: Exports) -> DataFrame:
    """Modifier rows of loadable days whose item selection exists that day.

    A day without any item rows keeps all its modifier rows. Written as a
    semi-join on (day, item selection) plus an anti-join on the item days,
    so no modifier row is compared with more than its own day's keys.
    """
    loadable = exports.loadable()
    mods = loadable.modifiers
    # Nearly all differ, so making them distinct first would only take memory.
    item_keys = loadable.items.select(*DAY, "item_selection_id")
    item_days = loadable.items.select(*DAY).distinct()
    with_item = mods.join(item_keys, [*DAY, "item_selection_id"], "left_semi")
    day_without_items = mods.join(item_days, DAY, "left_anti")
    return with_item.unionByName(day_without_items)


def kept_modifier_lines(exports: Exports) -> DataFrame:
    """Typed modifier rows that the modifier fact keeps (both selection ids present)."""
    kept = modifiers_with_items(exports).where(
        F.col("item_selection_id").isNotNull() & F.col("modifier_id").isNotNull()
    )
    return modifier_lines(kept)


def fact_item_modifier(exports: Exports) -> DataFrame:
    """One row per (item selection, modifier selection)."""
    typed = kept_modifier_lines(exports).select(
        "item_selection_id",
        "modifier_selection_id",
        "modifier_id",
        "modifier_name",
        "option_group_name",
        "price_delta",
        "qty",
        "voided",
        "location_id",
        "business_date",
        "business_day",
        "line_no",
    )
    return latest_version(typed, ["item_selection_id", "modifier_selection_id"]).drop(
        "business_day", "line_no"
    )


def fact_cash_drawer(exports: Exports) -> DataFrame:
    """One typed row per cash-drawer action on loadable days."""
    typed = cash_lines(exports.loadable().cash).select(
        "cash_entry_id",
        "location_id",
        "drawer_name",
        "entry_type",
        "entry_ts",
        "amount",
        "note",
        "business_date",
        "business_day",
        "line_no",
    )
    return latest_version(typed, ["cash_entry_id"]).drop("business_day", "line_no")


def fact_time_entry(exports: Exports) -> DataFrame:
    """One typed row per shift on loadable days, with payable hours."""
    typed = time_lines(exports.loadable().times).select(
        "time_entry_id",
        "employee_id",
        "payroll_category",
        "clock_in",
        "clock_out",
        "hours_worked",
        "business_date",
        "location_id",
        "business_day",
        "line_no",
    )
    return latest_version(typed, ["time_entry_id"]).drop("business_day", "line_no")


# ---------------------------------------------------------------------------
# Checks


def checks_from_payments(payments: DataFrame) -> DataFrame:
    """Per (day, check): maxima of descriptive fields and summed money of all payments.

    Every status counts, so a voided attempt adds to the sums and, being
    the larger text, names the check's status.
    """
    lines = payment_lines(payments)
    return lines.groupBy(*DAY, "check_id").agg(
        F.max("order_id").alias("order_id"),
        F.max("check_number").alias("check_number"),
        F.max("tab_name").alias("tab_name"),
        F.max("dining_option").alias("dining_option"),
        F.max("status").alias("status"),
        F.max("paid_at").alias("paid_at"),
        F.max("paid_at").alias("closed_at"),
        money_sum("amount").alias("amount"),
        money_sum("tip").alias("tip"),
        money_sum("gratuity").alias("gratuity"),
        money_sum("total").alias("total"),
    )


def checks_from_items(items: DataFrame) -> DataFrame:
    """Per (day, check): the first item row's order, order number and labels."""
    lines = item_lines(items)
    first = F.min_by(
        F.struct(
            F.col("order_id"),
            F.col("order_number").alias("check_number"),
            F.col("tab_name"),
            F.col("dining_option"),
        ),
        F.col("line_no"),
    )
    return lines.groupBy(*DAY, "check_id").agg(first.alias("_first")).select(
        *DAY, "check_id", "_first.*"
    )


def _day_orders(exports: Exports) -> DataFrame:
    # As many rows as orders, which compress so well that Spark would send them all to every task.
    return exports.orders.select(*DAY, "order_id").distinct().withColumn("_matched", F.lit(True)).hint("merge")


def null_orphan_orders(exports: Exports) -> DataFrame:
    """Per (day, check) in payments: the largest order id, nulled when not a same-day order."""
    checks = (
        exports.loadable()
        .payments.groupBy(*DAY, "check_id")
        .agg(F.max("order_id").alias("_order_id"))
    )
    matched = checks.join(
        _day_orders(exports).withColumnRenamed("order_id", "_order_id").hint("merge"),
        [*DAY, "_order_id"],
        "left",
    )
    is_matched = F.coalesce(F.col("_matched"), F.lit(False))
    return matched.select(
        *DAY,
        "check_id",
        F.when(is_matched, F.col("_order_id")).alias("order_id"),
        (F.col("_order_id").isNotNull() & ~is_matched).alias("orphaned"),
    )


def day_checks(exports: Exports) -> DataFrame:
    """Per (day, check): payment rollup and first item fully joined, orphan orders nulled."""
    loadable = exports.loadable()
    p = checks_from_payments(loadable.payments).alias("p")
    i = checks_from_items(loadable.items).alias("i")
    joined = p.join(i, [*DAY, "check_id"], "full")

    def pick(c: str) -> Column:
        return F.coalesce(F.col(f"p.{c}"), F.col(f"i.{c}")).alias(c)

    merged = joined.select(
        *DAY,
        "check_id",
        pick("order_id"),
        pick("check_number"),
        pick("tab_name"),
        pick("dining_option"),
        F.col("p.status").alias("status"),
        F.col("p.paid_at").alias("paid_at"),
        F.col("p.closed_at").alias("closed_at"),
        F.col("p.amount").try_cast("decimal(12,2)").alias("amount"),
        F.col("p.tip").try_cast("decimal(12,2)").alias("tip"),
        F.col("p.gratuity").try_cast("decimal(12,2)").alias("gratuity"),
    )
    checked = merged.join(_day_orders(exports), [*DAY, "order_id"], "left")
    return checked.withColumn(
        "order_id", F.when(F.col("_matched"), F.col("order_id"))
    ).drop("_matched")


def fact_check(exports: Exports) -> DataFrame:
    """One row per check: the latest day's version, greatest store on ties."""
    checks = day_checks(exports).select(
        "check_id",
        "order_id",
        F.col("check_number").cast("int").alias("check_number"),
        "tab_name",
        "status",
        "dining_option",
        F.lit(None).cast("string").alias("server_id"),
        "paid_at",
        "closed_at",
        "amount",
        F.lit(None).cast("decimal(12,2)").alias("tax"),
        "tip",
        "gratuity",
        F.lit(None).cast("int").alias("guest_count"),
        to_business_date("business_day").alias("business_date"),
        "business_day",
        "location_id",
    )
    return latest_version(checks, ["check_id"], ("business_day", "location_id")).drop(
        "business_day", "location_id"
    )


def check_orders(exports: Exports) -> DataFrame:
    """The order of every check: those two columns of the check fact, from fewer export columns."""
    checks = day_checks(exports).select("check_id", "order_id", "business_day", "location_id")
    return latest_version(checks, ["check_id"], ("business_day", "location_id")).select("check_id", "order_id")


# ---------------------------------------------------------------------------
# Dimensions


def dim_location(exports: Exports) -> DataFrame:
    """One row per store: the name of its latest day that names it (first named row)."""
    lines = exports.orders.select(
        "location_id", "business_day", "line_no", nullify("location").alias("name")
    )
    named_order = F.when(
        F.col("name").isNotNull(), F.struct("business_day", -F.col("line_no"))
    )
    return lines.groupBy("location_id").agg(
        F.max_by("name", named_order).alias("location_name"),
        F.lit(None).cast("string").alias("timezone"),
        to_business_date(F.max(F.when(F.col("name").isNotNull(), F.col("business_day")))).alias("source_date"),
    )


def revenue_center_rows(exports: Exports) -> DataFrame:
    """Order rows with the revenue-center key and attributes."""
    center = F.coalesce(nullify("revenue_center"), F.lit("Unspecified"))
    return exports.orders.select(
        *DAY,
        "line_no",
        F.concat_ws(":", F.col("location_id"), center).alias("center_id"),
        center.alias("center_name"),
        nullify("dining_area").alias("dining_area"),
        nullify("service").alias("service_period"),
    )


def dim_revenue_center(exports: Exports) -> DataFrame:
    """One row per store and center; the triple that first appears last wins, latest day wins."""
    triples = (
        revenue_center_rows(exports)
        .groupBy(*DAY, "center_id", "center_name", "dining_area", "service_period")
        .agg(F.min("line_no").alias("first_line"))
    )
    winner = F.max_by(
        F.struct("center_name", "dining_area", "service_period"),
        F.struct("business_day", "location_id", "first_line"),
    )
    source_date = to_business_date(F.max("business_day")).alias("source_date")
    return triples.groupBy("center_id").agg(winner.alias("_w"), source_date).select("center_id", "_w.*", "source_date")


def dim_menu_item(exports: Exports) -> DataFrame:
    """One row per menu item id (a null id is one key): first row of its latest day."""
    lines = item_lines(exports.loadable().items).select(
        "menu_item_id",
        "menu_item_name",
        "menu_group",
        "menu_subgroup",
        "menu_name",
        "sales_category",
        *APPLY_ORDER,
    )
    first = first_row_latest_day(lines, ["menu_item_id"])
    return first.select(
        "menu_item_id",
        F.lit(None).cast("string").alias("sku"),
        F.lit(None).cast("string").alias("plu"),
        "menu_item_name",
        "menu_group",
        "menu_subgroup",
        "menu_name",
        "sales_category",
        F.lit(True).alias("is_active"),
        F.lit(None).cast("date").alias("effective_from"),
        F.lit(None).cast("date").alias("effective_to"),
        to_business_date("business_day").alias("source_date"),
    )


def dim_modifier(exports: Exports) -> DataFrame:
    """One row per modifier (master id) among the rows the modifier fact keeps."""
    lines = kept_modifier_lines(exports).where(F.col("modifier_id").isNotNull()).select(
        "modifier_id",
        "option_group_id",
        "option_group_name",
        "modifier_name",
        "sales_category",
        *APPLY_ORDER,
    )
    return first_row_latest_day(lines, ["modifier_id"]).select(
        "modifier_id",
        "option_group_id",
        "option_group_name",
        "modifier_name",
        "sales_category",
        to_business_date("business_day").alias("source_date"),
    )


def dim_employee(exports: Exports) -> DataFrame:
    """One row per employee id from loadable time entries: name and job title."""
    lines = time_lines(exports.loadable().times).where(F.col("employee_id").isNotNull()).select(
        "employee_id",
        "display_name",
        F.col("payroll_category").alias("role"),
        *APPLY_ORDER,
    )
    return first_row_latest_day(lines, ["employee_id"]).select(
        "employee_id",
        "display_name",
        "role",
        F.lit(True).alias("active"),
        to_business_date("business_day").alias("source_date"),
    )


# ---------------------------------------------------------------------------
# The whole warehouse and its per-day submission counts

WAREHOUSE_TABLES = {
    "dim_location": dim_location,
    "dim_revenue_center": dim_revenue_center,
    "dim_menu_item": dim_menu_item,
    "dim_modifier": dim_modifier,
    "dim_employee": dim_employee,
    "fact_order": fact_order,
    "fact_check": fact_check,
    "fact_payment": fact_payment,
    "fact_order_item": fact_order_item,
    "fact_order_item_modifier": fact_item_modifier,
    "fact_cash_drawer": fact_cash_drawer,
    "fact_time_entry": fact_time_entry,
}


def build_warehouse(exports: Exports) -> dict[str, DataFrame]:
    """All twelve warehouse tables as lazy DataFrames."""
    return {name: build(exports) for name, build in WAREHOUSE_TABLES.items()}


def submitted_counts(exports: Exports) -> DataFrame:
    """Per loadable day, the rows it submits to each warehouse table.

    Counts are rows submitted, not rows changed: fact exports count their
    lines (repeats included), dimensions count the day's distinct keys and
    the check fact the day's distinct check ids. Rows and keys of all tables
    are counted in one shuffle, so no task has to join eleven counts.
    """
    loadable = exports.loadable()

    def rows(df: DataFrame, name: str) -> DataFrame:
        return distinct_keys(df, F.lit(None), name)

    def distinct_keys(df: DataFrame, key: Column, name: str) -> DataFrame:
        # Rows without a store or a day count for no day.
        return df.dropna(subset=DAY).select(*DAY, F.lit(name).alias("_table"), key.cast("string").alias("_key"))

    kept_mods = kept_modifier_lines(exports)
    check_ids = loadable.payments.select(*DAY, "check_id").unionByName(
        loadable.items.select(*DAY, "check_id")
    )
    parts = [
        rows(exports.orders, "fact_order"),
        rows(loadable.payments, "fact_payment"),
        rows(loadable.items, "fact_order_item"),
        rows(loadable.cash, "fact_cash_drawer"),
        rows(loadable.times, "fact_time_entry"),
        rows(kept_mods, "fact_order_item_modifier"),
        distinct_keys(check_ids, F.col("check_id"), "fact_check"),
        distinct_keys(revenue_center_rows(exports), F.col("center_id"), "dim_revenue_center"),
        distinct_keys(loadable.items, F.col("item_id"), "dim_menu_item"),
        distinct_keys(
            kept_mods.where(F.col("modifier_id").isNotNull()), F.col("modifier_id"), "dim_modifier"
        ),
        distinct_keys(
            loadable.times.where(F.col("employee_id").isNotNull()),
            F.col("employee_id"),
            "dim_employee",
        ),
    ]
    submitted = exports.orders.select(*DAY, F.lit("dim_location").alias("_table"), F.lit(None).cast("string").alias("_key"))
    for part in parts:
        submitted = submitted.unionByName(part)
    per_key = submitted.groupBy(*DAY, "_table", "_key").agg(F.count(F.lit(1)).alias("_rows"))

    def count(name: str) -> Column:
        by_row = name.startswith("fact_") and name != "fact_check"
        counted = F.when(F.col("_table") == name, F.col("_rows") if by_row else F.lit(1).cast("bigint"))
        return F.coalesce(F.sum(counted), F.lit(0).cast("bigint")).alias(name)

    per_day = per_key.groupBy(*DAY).agg(*[count(name) for name in WAREHOUSE_TABLES])
    entries = [column for name in WAREHOUSE_TABLES for column in (F.lit(name), F.col(name))]
    return per_day.select(*DAY, F.create_map(*entries).alias("row_counts"))


def etl_run_log_rows(exports: Exports) -> DataFrame:
    """The run-log rows for every loadable day: folder, status and submitted counts."""
    return submitted_counts(exports).select(
        "location_id",
        to_business_date("business_day").alias("business_date"),
        F.concat_ws("/", "location_id", "business_day").alias("source_folder"),
        F.lit("loaded").alias("status"),
        "row_counts",
    )
