"""Warehouse table definitions: columns, keys, partitioning and defaults.

The warehouse has three schemas: ``staging`` (scratch space of a load),
``core`` (dimensions and facts) and ``meta`` (the run log). Facts are
partitioned by ``business_date``. Parquet tables do not enforce keys, so
the keys listed here are checked by the integrity audit instead.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

SCHEMAS = ("staging", "core", "meta")

MONEY = "DECIMAL(12,2)"
QTY = "DECIMAL(10,2)"
TS = "TIMESTAMP_NTZ"
# Every dimension row names the business day it was taken from and when it was first loaded.
LOADED = f"source_date DATE, created_at {TS}"
LOADED_DIMENSION = {"inserted_at": "created_at", "versioned_by": "source_date"}


@dataclass(frozen=True)
class TableSpec:
    schema: str
    name: str
    columns: tuple[tuple[str, str], ...]
    key: tuple[str, ...]
    partition_by: str | None = None
    defaults: dict[str, str] = field(default_factory=dict)
    required: tuple[str, ...] = ()
    # Holds when a row was first loaded; later updates leave it.
    inserted_at: str | None = None
    # Dates a row's version: a load never replaces a row with one of an earlier date.
    versioned_by: str | None = None

    def ddl_columns(self) -> str:
        parts = []
        for name, type_name in self.columns:
            text = f"{name} {type_name}"
            if name in self.defaults:
                text += f" DEFAULT {self.defaults[name]}"
            parts.append(text)
        return ", ".join(parts)

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]


def _cols(text: str) -> tuple[tuple[str, str], ...]:
    out = []
    for part in re.split(r",(?![^(<]*[)>])", text):
        name, _, type_name = part.strip().partition(" ")
        out.append((name, type_name.strip() or "STRING"))
    return tuple(out)


TABLES = {
    t.name: t
    for t in (
        TableSpec(
            "core",
            "dim_location",
            _cols(f"location_id, location_name, timezone, {LOADED}"),
            ("location_id",),
            **LOADED_DIMENSION,
            required=("location_name",),
        ),
        TableSpec(
            "core",
            "dim_employee",
            _cols(f"employee_id, display_name, role, active BOOLEAN, {LOADED}"),
            ("employee_id",),
            **LOADED_DIMENSION,
            defaults={"active": "true"},
            required=("display_name",),
        ),
        TableSpec(
            "core",
            "dim_revenue_center",
            _cols(f"center_id, center_name, dining_area, service_period, {LOADED}"),
            ("center_id",),
            **LOADED_DIMENSION,
            required=("center_name",),
        ),
        TableSpec(
            "core",
            "dim_menu_item",
            _cols(
                "menu_item_id, sku, plu, menu_item_name, menu_group, menu_subgroup, menu_name, "
                f"sales_category, is_active BOOLEAN, effective_from DATE, effective_to DATE, {LOADED}"
            ),
            ("menu_item_id",),
            **LOADED_DIMENSION,
            defaults={"is_active": "true"},
            required=("menu_item_name",),
        ),
        TableSpec(
            "core",
            "dim_modifier",
            _cols(f"modifier_id, option_group_id, option_group_name, modifier_name, sales_category, {LOADED}"),
            ("modifier_id",),
            **LOADED_DIMENSION,
            required=("modifier_name",),
        ),
        TableSpec(
            "core",
            "fact_order",
            _cols(
                f"order_id BIGINT, location_id, revenue_center_id, opened_at {TS}, paid_at {TS}, "
                f"closed_at {TS}, guest_count INT, check_count INT, n_checks INT, dining_area, "
                f"dining_option, order_source, service_period, tab_name, discount_amount {MONEY}, "
                f"amount {MONEY}, tax {MONEY}, tip {MONEY}, gratuity {MONEY}, total {MONEY}, "
                f"voided BOOLEAN, duration_seconds INT, last_loaded_at {TS}, business_date DATE"
            ),
            ("order_id",),
            "business_date",
            inserted_at="last_loaded_at",
        ),
        TableSpec(
            "core",
            "fact_check",
            _cols(
                f"check_id BIGINT, order_id BIGINT, check_number INT, tab_name, status, "
                f"dining_option, server_id, paid_at {TS}, closed_at {TS}, amount {MONEY}, "
                f"tax {MONEY}, tip {MONEY}, gratuity {MONEY}, guest_count INT, business_date DATE"
            ),
            ("check_id",),
            "business_date",
        ),
        TableSpec(
            "core",
            "fact_payment",
            _cols(
                f"payment_id BIGINT, check_id BIGINT, payment_type, card_type, house_account_number, "
                f"amount {MONEY}, tip {MONEY}, gratuity {MONEY}, total {MONEY}, "
                f"swiped_amount {MONEY}, keyed_amount {MONEY}, refunded BOOLEAN, refunded_at {TS}, "
                f"refund_amount {MONEY}, refund_tip_amount {MONEY}, status, source, email, phone, "
                f"card_last4, gift_card_last4, gift_card_first5, location_id, business_date DATE"
            ),
            ("payment_id",),
            "business_date",
            defaults={"refunded": "false"},
        ),
        TableSpec(
            "core",
            "fact_order_item",
            _cols(
                f"item_selection_id BIGINT, order_id BIGINT, check_id BIGINT, menu_item_id, "
                f"menu_item_name, sales_category, gross_price {MONEY}, discount {MONEY}, "
                f"net_price {MONEY}, qty {QTY}, tax {MONEY}, voided BOOLEAN, deferred BOOLEAN, "
                f"tax_exempt BOOLEAN, tax_mode, dining_option_tax, location_id, business_date DATE"
            ),
            ("item_selection_id",),
            "business_date",
            defaults={"voided": "false"},
        ),
        TableSpec(
            "core",
            "fact_order_item_modifier",
            _cols(
                f"item_selection_id BIGINT, modifier_selection_id BIGINT, modifier_id, "
                f"modifier_name, option_group_name, price_delta {MONEY}, qty {QTY}, voided BOOLEAN, "
                f"location_id, business_date DATE"
            ),
            ("item_selection_id", "modifier_selection_id"),
            "business_date",
            defaults={"voided": "false"},
        ),
        TableSpec(
            "core",
            "fact_kitchen_timing",
            _cols(
                f"kitchen_event_id BIGINT, order_id BIGINT, item_selection_id BIGINT, station_name, "
                f"fired_at {TS}, bumped_at {TS}, duration_seconds INT, business_date DATE"
            ),
            ("kitchen_event_id",),
            "business_date",
        ),
        TableSpec(
            "core",
            "fact_house_account_txn",
            _cols(
                f"txn_id BIGINT, account_number, payment_id BIGINT, amount {MONEY}, "
                f"balance_after {MONEY}, created_at TIMESTAMP, business_date DATE"
            ),
            ("txn_id",),
            "business_date",
            defaults={"created_at": "current_timestamp()"},
            required=("account_number",),
        ),
        TableSpec(
            "core",
            "fact_cash_drawer",
            _cols(
                f"cash_entry_id BIGINT, location_id, drawer_name, entry_type, entry_ts {TS}, "
                f"amount {MONEY}, note, business_date DATE"
            ),
            ("cash_entry_id",),
            "business_date",
        ),
        TableSpec(
            "core",
            "fact_time_entry",
            _cols(
                f"time_entry_id BIGINT, employee_id, payroll_category, clock_in {TS}, "
                f"clock_out {TS}, hours_worked {QTY}, business_date DATE, location_id"
            ),
            ("time_entry_id",),
            "business_date",
        ),
        TableSpec(
            "meta",
            "etl_run_log",
            _cols(
                "run_id, location_id, business_date DATE, source_folder, status, "
                "row_counts MAP<STRING,BIGINT>, started_at TIMESTAMP, finished_at TIMESTAMP"
            ),
            ("run_id", "location_id", "business_date"),
            defaults={"started_at": "current_timestamp()"},
            required=("business_date", "source_folder", "status"),
        ),
    )
}

# Tables the loader writes, parents before children.
LOAD_ORDER = (
    "dim_location",
    "dim_revenue_center",
    "dim_menu_item",
    "dim_modifier",
    "dim_employee",
    "fact_order",
    "fact_check",
    "fact_payment",
    "fact_order_item",
    "fact_order_item_modifier",
    "fact_cash_drawer",
    "fact_time_entry",
)
