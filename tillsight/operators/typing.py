"""Typed views of the raw exports, and the table-level typing jobs.

Each ``*_lines`` function takes an export table exactly as exported (all
text) and returns one row per input row with canonical column names and
typed values. They are pure projections: Catalyst prunes the columns a
report does not use, so building the whole view costs nothing extra.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.formatting import dollars_cents, dollars_whole, minute_label
from tillsight.functions.parse import (
    count_entries,
    decimal_text,
    nullify,
    to_business_date,
    to_flag,
    to_money,
    to_quantity,
    to_seconds,
    to_wallclock,
    to_whole,
)

ROW_ID = ("location_id", "business_day", "line_no")


def _row_id() -> list:
    return [F.col(c) for c in ROW_ID]


def order_lines(raw: DataFrame) -> DataFrame:
    """One typed row per order export line."""
    return raw.select(
        *_row_id(),
        to_business_date("business_day").alias("business_date"),
        F.col("order_id"),
        nullify("location").alias("location_name"),
        nullify("order_no").alias("order_no"),
        nullify("checks").alias("checks"),
        to_whole("checks").alias("check_count"),
        count_entries(nullify("checks")).alias("n_checks"),
        to_wallclock("opened").alias("opened_at"),
        to_whole("guests").alias("guest_count"),
        nullify("tab_names").alias("tab_name"),
        nullify("server").alias("server"),
        nullify("revenue_center").alias("revenue_center_name"),
        nullify("dining_area").alias("dining_area"),
        nullify("service").alias("service_period"),
        nullify("dining_options").alias("dining_option"),
        to_money("discount_amount").alias("discount_amount"),
        to_money("amount").alias("amount"),
        to_money("tax").alias("tax"),
        to_money("tip").alias("tip"),
        to_money("gratuity").alias("gratuity"),
        to_money("total").alias("total"),
        to_flag("voided").alias("voided"),
        to_wallclock("paid").alias("paid_at"),
        to_wallclock("closed").alias("closed_at"),
        to_seconds("duration").alias("duration_seconds"),
        nullify("order_source").alias("order_source"),
    )


def item_lines(raw: DataFrame) -> DataFrame:
    """One typed row per item export line."""
    return raw.select(
        *_row_id(),
        to_business_date("business_day").alias("business_date"),
        "item_selection_id",
        "order_id",
        to_whole("order_no").alias("order_number"),
        "check_id",
        decimal_text("item_id").alias("menu_item_id"),
        F.col("menu_item"),
        nullify("menu_item").alias("menu_item_name"),
        nullify("menu_subgroups").alias("menu_subgroup"),
        nullify("menu_group").alias("menu_group"),
        nullify("menu").alias("menu_name"),
        nullify("sales_category").alias("sales_category"),
        nullify("dining_option").alias("dining_option"),
        nullify("tab_name").alias("tab_name"),
        to_money("gross_price").alias("gross_price"),
        to_money("discount").alias("discount"),
        to_money("net_price").alias("net_price"),
        to_quantity("qty").alias("qty"),
        to_money("tax").alias("tax"),
        to_flag("void_flag").alias("voided"),
        to_flag("deferred").alias("deferred"),
        to_flag("tax_exempt").alias("tax_exempt"),
        nullify("tax_inclusion").alias("tax_mode"),
        nullify("dining_option_tax").alias("dining_option_tax"),
    )


def payment_lines(raw: DataFrame) -> DataFrame:
    """One typed row per payment export line."""
    refund_amount = to_money("refund_amount")
    return raw.select(
        *_row_id(),
        to_business_date("business_day").alias("business_date"),
        "payment_id",
        "order_id",
        "check_id",
        to_whole("check_no").alias("check_number"),
        to_wallclock("paid_date").alias("paid_at"),
        nullify("tab_name").alias("tab_name"),
        nullify("server").alias("server_name"),
        nullify("dining_option").alias("dining_option"),
        nullify("house_acct").alias("house_account_number"),
        to_money("amount").alias("amount"),
        to_money("tip").alias("tip"),
        to_money("gratuity").alias("gratuity"),
        to_money("total").alias("total"),
        to_money("swiped_amount").alias("swiped_amount"),
        to_money("keyed_amount").alias("keyed_amount"),
        (F.coalesce(refund_amount, F.lit(0)) > 0).alias("refunded"),
        to_wallclock("refund_date").alias("refunded_at"),
        refund_amount.alias("refund_amount"),
        to_money("refund_tip_amount").alias("refund_tip_amount"),
        nullify("status").alias("status"),
        nullify("payment_type").alias("payment_type"),
        nullify("card_type").alias("card_type"),
        nullify("email").alias("email"),
        nullify("phone").alias("phone"),
        nullify("card_last4").alias("card_last4"),
        nullify("source").alias("source"),
        nullify("gift_last4").alias("gift_card_last4"),
        nullify("gift_first5").alias("gift_card_first5"),
    )


def modifier_lines(raw: DataFrame) -> DataFrame:
    """One typed row per modifier export line.

    ``modifier_id`` in the export is the selection id of one application
    of a modifier; ``master_id`` identifies the modifier itself.
    """
    return raw.select(
        *_row_id(),
        to_business_date("business_day").alias("business_date"),
        "order_id",
        "check_id",
        "item_selection_id",
        F.col("modifier_id").alias("modifier_selection_id"),
        decimal_text("master_id").alias("modifier_id"),
        nullify("modifier").alias("modifier_name"),
        decimal_text("option_group_id").alias("option_group_id"),
        nullify("option_group_name").alias("option_group_name"),
        nullify("sales_category").alias("sales_category"),
        to_money("net_price").alias("price_delta"),
        to_quantity("qty").alias("qty"),
        to_flag("void_flag").alias("voided"),
    )


def time_lines(raw: DataFrame) -> DataFrame:
    """One typed row per time-entry export line (one shift)."""
    return raw.select(
        *_row_id(),
        to_business_date("business_day").alias("business_date"),
        F.col("entry_id").alias("time_entry_id"),
        decimal_text("employee_id").alias("employee_id"),
        nullify("employee").alias("display_name"),
        nullify("job_title").alias("payroll_category"),
        to_wallclock("in_date").alias("clock_in"),
        to_wallclock("out_date").alias("clock_out"),
        to_quantity("payable_hours").alias("hours_worked"),
    )


def cash_lines(raw: DataFrame) -> DataFrame:
    """One typed row per cash-drawer export line."""
    return raw.select(
        *_row_id(),
        to_business_date("business_day").alias("business_date"),
        F.col("entry_id").alias("cash_entry_id"),
        nullify("cash_drawer").alias("drawer_name"),
        nullify("action").alias("entry_type"),
        to_wallclock("created_date").alias("entry_ts"),
        to_money("amount").alias("amount"),
        nullify("comment").alias("note"),
    )


# ---------------------------------------------------------------------------
# Table-level typing jobs over the order and item exports.


def normalize_export(orders: DataFrame) -> DataFrame:
    """Canonical names for order export columns; values stay text, null tokens become null."""
    text = {
        "location_name": "location",
        "checks": "checks",
        "opened": "opened",
        "guest_count": "guests",
        "tab_name": "tab_names",
        "server": "server",
        "revenue_center_name": "revenue_center",
        "dining_area": "dining_area",
        "service_period": "service",
        "dining_option": "dining_options",
        "discount_amount": "discount_amount",
        "amount": "amount",
        "tax": "tax",
        "tip": "tip",
        "gratuity": "gratuity",
        "total": "total",
        "voided": "voided",
        "paid_at": "paid",
        "closed_at": "closed",
        "duration_text": "duration",
        "order_source": "order_source",
    }
    cols = [
        F.col("location_id"),
        to_business_date("business_day").alias("business_date"),
        F.col("line_no"),
    ]
    for name, source in text.items():
        cols.append(nullify(source).alias(name))
        if name == "location_name":
            cols.append(F.col("order_id"))
    return orders.select(*cols)


def coerce_numeric(orders: DataFrame) -> DataFrame:
    """Money columns as decimal(12,2) and counts as int; bad text becomes null."""
    money = ("discount_amount", "amount", "tax", "tip", "gratuity", "total")
    return orders.select(
        *_row_id(),
        *[to_money(c).alias(c) for c in money],
        to_whole("guests").alias("guest_count"),
        to_whole("checks").alias("check_count"),
    )


def coerce_timestamps(orders: DataFrame) -> DataFrame:
    """Open, paid and closed times as zone-free wall-clock timestamps."""
    return orders.select(
        *_row_id(),
        to_wallclock("opened").alias("opened_at"),
        to_wallclock("paid").alias("paid_at"),
        to_wallclock("closed").alias("closed_at"),
    )


def coerce_booleans(items: DataFrame) -> DataFrame:
    """Void, deferred and tax-exempt flags of item rows as booleans."""
    return items.select(
        *_row_id(),
        to_flag("void_flag").alias("voided"),
        to_flag("deferred").alias("deferred"),
        to_flag("tax_exempt").alias("tax_exempt"),
    )


def order_durations(orders: DataFrame) -> DataFrame:
    """Opened-to-paid duration text as whole seconds."""
    return orders.select(*_row_id(), to_seconds("duration").alias("duration_seconds"))


def format_report(orders: DataFrame) -> DataFrame:
    """Whole-dollar and cent amount labels and a minute-precision open time."""
    amount = to_money("amount")
    return orders.select(
        *_row_id(),
        dollars_whole(amount).alias("amount_whole"),
        dollars_cents(amount).alias("amount_cents"),
        minute_label(to_wallclock("opened")).alias("opened_label"),
    )


def order_listing(orders: DataFrame) -> DataFrame:
    """Orders listed for a guest report: who served, how, how much, when."""
    return orders.select(
        *_row_id(),
        nullify("server").alias("server"),
        nullify("dining_options").alias("dining_option"),
        nullify("order_source").alias("order_source"),
        dollars_cents(to_money("amount")).alias("amount_label"),
        to_whole("guests").alias("guests"),
        minute_label(to_wallclock("opened")).alias("opened_label"),
    )
