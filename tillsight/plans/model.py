"""Warehouse model jobs: each builds one table or rollup from the export tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tillsight.operators import audit, model, sales
from tillsight.plans import sqltext as s
from tillsight.sources.tables import Tables

# The warehouse menu report looks back from a fixed as-of date so that its
# result is reproducible; a dashboard would pass today's date.
MENU_AS_OF = dt.date(2025, 12, 31)
MENU_LOOKBACK_DAYS = 365


def exports(spark: SparkSession, root: str) -> model.Exports:
    return model.Exports.from_tables(Tables(spark, root))


def loadable_days(spark: SparkSession, root: str) -> DataFrame:
    """Every store-day in any export: whether it loads and how many rows it skips."""
    return model.loadable_days(exports(spark, root))


def fact_order(spark: SparkSession, root: str) -> DataFrame:
    """The order fact."""
    return model.fact_order(exports(spark, root))


def fact_payment(spark: SparkSession, root: str) -> DataFrame:
    """The payment fact."""
    return model.fact_payment(exports(spark, root))


def fact_order_item(spark: SparkSession, root: str) -> DataFrame:
    """The item fact."""
    return model.fact_order_item(exports(spark, root))


def fact_item_modifier(spark: SparkSession, root: str) -> DataFrame:
    """The modifier fact, keyed by item and modifier selection."""
    return model.fact_item_modifier(exports(spark, root))


def fact_cash_drawer(spark: SparkSession, root: str) -> DataFrame:
    """The cash-drawer fact."""
    return model.fact_cash_drawer(exports(spark, root))


def fact_time_entry(spark: SparkSession, root: str) -> DataFrame:
    """The labour fact."""
    return model.fact_time_entry(exports(spark, root))


def fact_check(spark: SparkSession, root: str) -> DataFrame:
    """The check fact."""
    return model.fact_check(exports(spark, root))


def null_orphan_orders(spark: SparkSession, root: str) -> DataFrame:
    """Per payment check and day: its order id, nulled when not one of the day's orders."""
    return model.null_orphan_orders(exports(spark, root))


def modifiers_with_items(spark: SparkSession, root: str) -> DataFrame:
    """Modifier rows whose item exists that day (all rows on days without items)."""
    return model.modifiers_with_items(exports(spark, root)).select(
        "location_id", "business_day", "line_no", "item_selection_id", "modifier_id", "master_id"
    )


def checks_from_payments(spark: SparkSession, root: str) -> DataFrame:
    """Payments rolled up per check and day."""
    return model.checks_from_payments(Tables(spark, root).payment_exports)


def checks_from_items(spark: SparkSession, root: str) -> DataFrame:
    """Each check's first item row per day."""
    return model.checks_from_items(Tables(spark, root).item_exports)


def dim_location(spark: SparkSession, root: str) -> DataFrame:
    """The store dimension."""
    return model.dim_location(exports(spark, root)).drop("source_date")


def dim_revenue_center(spark: SparkSession, root: str) -> DataFrame:
    """The revenue-center dimension."""
    return model.dim_revenue_center(exports(spark, root)).drop("source_date")


def dim_menu_item(spark: SparkSession, root: str) -> DataFrame:
    """The menu-item dimension."""
    return model.dim_menu_item(exports(spark, root)).drop("source_date")


def dim_modifier(spark: SparkSession, root: str) -> DataFrame:
    """The modifier dimension."""
    return model.dim_modifier(exports(spark, root)).drop("source_date")


def dim_employee(spark: SparkSession, root: str) -> DataFrame:
    """The employee dimension."""
    return model.dim_employee(exports(spark, root)).drop("source_date")


def etl_run_log(spark: SparkSession, root: str) -> DataFrame:
    """The run-log rows a full load writes: one per loadable day with submitted counts."""
    return model.etl_run_log_rows(exports(spark, root))


def constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    """Key, not-null and foreign-key violations of the twelve warehouse tables."""
    ex = exports(spark, root)
    tables = model.build_warehouse(ex)
    # The large facts are built from the few export columns that the rules need.
    for build in (model.fact_order, model.fact_payment, model.fact_order_item):
        tables[build.__name__] = build(ex, audit.columns_checked(build.__name__))
    return audit.constraint_violations(tables)


def menu_leaders(spark: SparkSession, root: str) -> DataFrame:
    """Each store's top five menu items by quantity then sales over the past year."""
    ex = exports(spark, root)
    recent = model.items_since(ex, MENU_AS_OF - dt.timedelta(days=max(MENU_LOOKBACK_DAYS, 1)))
    items = model.fact_order_item(recent, ("order_id", "menu_item_id", "qty", "net_price", "business_date"))
    return sales.menu_leaders(
        items,
        model.order_stores(ex),
        model.dim_menu_item(ex),
        as_of=MENU_AS_OF,
        lookback_days=MENU_LOOKBACK_DAYS,
    )


# ---------------------------------------------------------------------------
# SQL statements (DuckDB, tables registered as views) of what the jobs
# above compute, used by the tests.

_LATEST = "ORDER BY business_day DESC, location_id DESC, line_no DESC) = 1"
_FIRST_OF_LATEST_DAY = "ORDER BY business_day DESC, location_id DESC, line_no ASC) = 1"


def _loadable(table: str) -> str:
    return (
        f"(SELECT t.* FROM {table} t SEMI JOIN order_exports o "
        f"ON t.location_id = o.location_id AND t.business_day = o.business_day)"
    )


_CENTER = f"COALESCE({s.nz('revenue_center')}, 'Unspecified')"

FACT_ORDER_SQL = f"""
SELECT order_id, location_id, location_id || ':' || {_CENTER} AS revenue_center_id,
       {s.stamp('opened')} AS opened_at, {s.stamp('paid')} AS paid_at, {s.stamp('closed')} AS closed_at,
       {s.whole('guests')} AS guest_count, {s.whole('checks')} AS check_count,
       CAST(len(string_split({s.nz('checks')}, ',')) AS INTEGER) AS n_checks,
       {s.nz('dining_area')} AS dining_area, {s.nz('dining_options')} AS dining_option,
       {s.nz('order_source')} AS order_source, {s.nz('service')} AS service_period,
       {s.nz('tab_names')} AS tab_name, {s.money('discount_amount')} AS discount_amount,
       {s.money('amount')} AS amount, {s.money('tax')} AS tax, {s.money('tip')} AS tip,
       {s.money('gratuity')} AS gratuity, {s.money('total')} AS total, {s.flag('voided')} AS voided,
       {s.seconds('duration')} AS duration_seconds, {s.day()} AS business_date
FROM order_exports
QUALIFY row_number() OVER (PARTITION BY order_id {_LATEST}"""

FACT_PAYMENT_SQL = f"""
SELECT payment_id, check_id, {s.nz('payment_type')} AS payment_type, {s.nz('card_type')} AS card_type,
       {s.nz('house_acct')} AS house_account_number, {s.money('amount')} AS amount, {s.money('tip')} AS tip,
       {s.money('gratuity')} AS gratuity, {s.money('total')} AS total,
       {s.money('swiped_amount')} AS swiped_amount, {s.money('keyed_amount')} AS keyed_amount,
       COALESCE({s.money('refund_amount')}, 0) > 0 AS refunded, {s.stamp('refund_date')} AS refunded_at,
       {s.money('refund_amount')} AS refund_amount, {s.money('refund_tip_amount')} AS refund_tip_amount,
       {s.nz('status')} AS status, {s.nz('source')} AS source, {s.nz('email')} AS email,
       {s.nz('phone')} AS phone, {s.nz('card_last4')} AS card_last4,
       {s.nz('gift_last4')} AS gift_card_last4, {s.nz('gift_first5')} AS gift_card_first5,
       location_id, {s.day()} AS business_date
FROM {_loadable('payment_exports')}
QUALIFY row_number() OVER (PARTITION BY payment_id {_LATEST}"""

FACT_ORDER_ITEM_SQL = f"""
SELECT item_selection_id, order_id, check_id, CAST(item_id AS VARCHAR) AS menu_item_id,
       {s.nz('menu_item')} AS menu_item_name, {s.nz('sales_category')} AS sales_category,
       {s.money('gross_price')} AS gross_price, {s.money('discount')} AS discount,
       {s.money('net_price')} AS net_price, {s.qty('qty')} AS qty, {s.money('tax')} AS tax,
       {s.flag('void_flag')} AS voided, {s.flag('deferred')} AS deferred, {s.flag('tax_exempt')} AS tax_exempt,
       {s.nz('tax_inclusion')} AS tax_mode, {s.nz('dining_option_tax')} AS dining_option_tax,
       location_id, {s.day()} AS business_date
FROM {_loadable('item_exports')}
QUALIFY row_number() OVER (PARTITION BY item_selection_id {_LATEST}"""

_KEPT_MODIFIERS_SQL = f"""
SELECT m.* FROM {_loadable('modifier_exports')} m
WHERE m.item_selection_id IN (
        SELECT i.item_selection_id FROM item_exports i
        WHERE i.location_id = m.location_id AND i.business_day = m.business_day)
   OR NOT EXISTS (
        SELECT 1 FROM item_exports i
        WHERE i.location_id = m.location_id AND i.business_day = m.business_day)"""

MODIFIERS_WITH_ITEMS_SQL = f"""
SELECT location_id, business_day, line_no, item_selection_id, modifier_id, master_id
FROM ({_KEPT_MODIFIERS_SQL})"""

_FACT_MODIFIER_ROWS_SQL = f"""
SELECT * FROM ({_KEPT_MODIFIERS_SQL}) WHERE item_selection_id IS NOT NULL AND modifier_id IS NOT NULL"""

FACT_ITEM_MODIFIER_SQL = f"""
SELECT item_selection_id, modifier_id AS modifier_selection_id, CAST(master_id AS VARCHAR) AS modifier_id,
       {s.nz('modifier')} AS modifier_name, {s.nz('option_group_name')} AS option_group_name,
       {s.money('net_price')} AS price_delta, {s.qty('qty')} AS qty, {s.flag('void_flag')} AS voided,
       location_id, {s.day()} AS business_date
FROM ({_FACT_MODIFIER_ROWS_SQL})
QUALIFY row_number() OVER (PARTITION BY item_selection_id, modifier_id {_LATEST}"""

FACT_CASH_DRAWER_SQL = f"""
SELECT entry_id AS cash_entry_id, location_id, {s.nz('cash_drawer')} AS drawer_name,
       {s.nz('action')} AS entry_type, {s.stamp('created_date')} AS entry_ts,
       {s.money('amount')} AS amount, {s.nz('comment')} AS note, {s.day()} AS business_date
FROM {_loadable('cash_exports')}
QUALIFY row_number() OVER (PARTITION BY entry_id {_LATEST}"""

FACT_TIME_ENTRY_SQL = f"""
SELECT entry_id AS time_entry_id, CAST(employee_id AS VARCHAR) AS employee_id,
       {s.nz('job_title')} AS payroll_category, {s.stamp('in_date')} AS clock_in,
       {s.stamp('out_date')} AS clock_out, {s.qty('payable_hours')} AS hours_worked,
       {s.day()} AS business_date, location_id
FROM {_loadable('time_exports')}
QUALIFY row_number() OVER (PARTITION BY entry_id {_LATEST}"""


def _checks_from_payments_sql(source: str) -> str:
    return f"""
SELECT location_id, business_day, check_id, MAX(order_id) AS order_id,
       MAX({s.whole('check_no')}) AS check_number, MAX({s.nz('tab_name')}) AS tab_name,
       MAX({s.nz('dining_option')}) AS dining_option, MAX({s.nz('status')}) AS status,
       MAX({s.stamp('paid_date')}) AS paid_at, MAX({s.stamp('paid_date')}) AS closed_at,
       {s.sum0(s.money('amount'))} AS amount, {s.sum0(s.money('tip'))} AS tip,
       {s.sum0(s.money('gratuity'))} AS gratuity, {s.sum0(s.money('total'))} AS total
FROM {source} GROUP BY location_id, business_day, check_id"""


def _checks_from_items_sql(source: str) -> str:
    return f"""
SELECT location_id, business_day, check_id, order_id, {s.whole('order_no')} AS check_number,
       {s.nz('tab_name')} AS tab_name, {s.nz('dining_option')} AS dining_option
FROM {source}
QUALIFY row_number() OVER (PARTITION BY location_id, business_day, check_id ORDER BY line_no) = 1"""


CHECKS_FROM_PAYMENTS_SQL = _checks_from_payments_sql("payment_exports")
CHECKS_FROM_ITEMS_SQL = _checks_from_items_sql("item_exports")

_DAY_ORDER = (
    "EXISTS (SELECT 1 FROM order_exports o WHERE o.location_id = {t}.location_id "
    "AND o.business_day = {t}.business_day AND o.order_id = {t}.{c})"
)

NULL_ORPHAN_ORDERS_SQL = f"""
SELECT location_id, business_day, check_id,
       CASE WHEN {_DAY_ORDER.format(t='p', c='oid')} THEN oid END AS order_id,
       oid IS NOT NULL AND NOT {_DAY_ORDER.format(t='p', c='oid')} AS orphaned
FROM (SELECT location_id, business_day, check_id, MAX(order_id) AS oid
      FROM {_loadable('payment_exports')} GROUP BY ALL) p"""

FACT_CHECK_SQL = f"""
WITH p AS ({_checks_from_payments_sql(_loadable('payment_exports'))}),
     i AS ({_checks_from_items_sql(_loadable('item_exports'))}),
     j AS (
  SELECT COALESCE(p.location_id, i.location_id) AS location_id,
         COALESCE(p.business_day, i.business_day) AS business_day,
         COALESCE(p.check_id, i.check_id) AS check_id,
         COALESCE(p.order_id, i.order_id) AS order_id,
         COALESCE(p.check_number, i.check_number) AS check_number,
         COALESCE(p.tab_name, i.tab_name) AS tab_name,
         p.status, COALESCE(p.dining_option, i.dining_option) AS dining_option,
         p.paid_at, p.closed_at, CAST(p.amount AS DECIMAL(12,2)) AS amount,
         CAST(p.tip AS DECIMAL(12,2)) AS tip, CAST(p.gratuity AS DECIMAL(12,2)) AS gratuity
  FROM p FULL OUTER JOIN i
    ON p.location_id = i.location_id AND p.business_day = i.business_day AND p.check_id = i.check_id)
SELECT check_id, CASE WHEN {_DAY_ORDER.format(t='j', c='order_id')} THEN order_id END AS order_id,
       check_number, tab_name, status, dining_option, CAST(NULL AS VARCHAR) AS server_id, paid_at,
       closed_at, amount, CAST(NULL AS DECIMAL(12,2)) AS tax, tip, gratuity,
       CAST(NULL AS INTEGER) AS guest_count, {s.day()} AS business_date
FROM j
QUALIFY row_number() OVER (PARTITION BY check_id ORDER BY business_day DESC, location_id DESC) = 1"""

DIM_LOCATION_SQL = f"""
SELECT l.location_id, n.name AS location_name, CAST(NULL AS VARCHAR) AS timezone
FROM (SELECT DISTINCT location_id FROM order_exports) l
LEFT JOIN (SELECT location_id, {s.nz('location')} AS name FROM order_exports
           WHERE {s.nz('location')} IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY business_day DESC, line_no) = 1) n
  ON l.location_id = n.location_id"""

DIM_REVENUE_CENTER_SQL = f"""
SELECT center_id, center_name, dining_area, service_period FROM (
  SELECT location_id, business_day, location_id || ':' || {_CENTER} AS center_id, {_CENTER} AS center_name,
         {s.nz('dining_area')} AS dining_area, {s.nz('service')} AS service_period,
         MIN(line_no) AS first_line
  FROM order_exports GROUP BY ALL)
QUALIFY row_number() OVER (PARTITION BY center_id
                           ORDER BY business_day DESC, location_id DESC, first_line DESC) = 1"""

DIM_MENU_ITEM_SQL = f"""
SELECT CAST(item_id AS VARCHAR) AS menu_item_id, CAST(NULL AS VARCHAR) AS sku, CAST(NULL AS VARCHAR) AS plu,
       {s.nz('menu_item')} AS menu_item_name, {s.nz('menu_group')} AS menu_group,
       {s.nz('menu_subgroups')} AS menu_subgroup, {s.nz('menu')} AS menu_name,
       {s.nz('sales_category')} AS sales_category, true AS is_active,
       CAST(NULL AS DATE) AS effective_from, CAST(NULL AS DATE) AS effective_to
FROM {_loadable('item_exports')}
QUALIFY row_number() OVER (PARTITION BY item_id {_FIRST_OF_LATEST_DAY}"""

DIM_MODIFIER_SQL = f"""
SELECT CAST(master_id AS VARCHAR) AS modifier_id, CAST(option_group_id AS VARCHAR) AS option_group_id,
       {s.nz('option_group_name')} AS option_group_name, {s.nz('modifier')} AS modifier_name,
       {s.nz('sales_category')} AS sales_category
FROM ({_FACT_MODIFIER_ROWS_SQL}) WHERE master_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY master_id {_FIRST_OF_LATEST_DAY}"""

DIM_EMPLOYEE_SQL = f"""
SELECT CAST(employee_id AS VARCHAR) AS employee_id, {s.nz('employee')} AS display_name,
       {s.nz('job_title')} AS role, true AS active
FROM {_loadable('time_exports')} WHERE employee_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY employee_id {_FIRST_OF_LATEST_DAY}"""

LOADABLE_DAYS_SQL = f"""
SELECT location_id, {s.day()} AS business_date, bool_or(is_order) AS loadable,
       CAST(CASE WHEN bool_or(is_order) THEN 0 ELSE COUNT(*) FILTER (WHERE NOT is_order) END AS BIGINT)
         AS skipped_rows
FROM (SELECT location_id, business_day, true AS is_order FROM order_exports
      UNION ALL SELECT location_id, business_day, false FROM item_exports
      UNION ALL SELECT location_id, business_day, false FROM payment_exports
      UNION ALL SELECT location_id, business_day, false FROM modifier_exports
      UNION ALL SELECT location_id, business_day, false FROM time_exports
      UNION ALL SELECT location_id, business_day, false FROM cash_exports)
GROUP BY location_id, business_day"""


def _per_day(expr: str, table: str, where: str = "true") -> str:
    return (
        f"(SELECT CAST({expr} AS BIGINT) FROM {table} x WHERE x.location_id = d.location_id "
        f"AND x.business_day = d.business_day AND {where})"
    )


_RUN_COUNTS = {
    "dim_location": "CAST(1 AS BIGINT)",
    "dim_revenue_center": _per_day(
        "COUNT(DISTINCT x.location_id || ':' || COALESCE("
        + s.nz("x.revenue_center") + ", 'Unspecified'))", "order_exports"
    ),
    "dim_menu_item": _per_day(
        "COUNT(DISTINCT item_id) + MAX(CASE WHEN item_id IS NULL THEN 1 ELSE 0 END)", "item_exports"
    ),
    "dim_modifier": _per_day("COUNT(DISTINCT master_id)", f"({_FACT_MODIFIER_ROWS_SQL})"),
    "dim_employee": _per_day("COUNT(DISTINCT employee_id)", "time_exports"),
    "fact_order": _per_day("COUNT(*)", "order_exports"),
    "fact_check": _per_day(
        "COUNT(DISTINCT check_id)",
        "(SELECT location_id, business_day, check_id FROM payment_exports "
        "UNION ALL SELECT location_id, business_day, check_id FROM item_exports)",
    ),
    "fact_payment": _per_day("COUNT(*)", "payment_exports"),
    "fact_order_item": _per_day("COUNT(*)", "item_exports"),
    "fact_order_item_modifier": _per_day("COUNT(*)", f"({_FACT_MODIFIER_ROWS_SQL})"),
    "fact_cash_drawer": _per_day("COUNT(*)", "cash_exports"),
    "fact_time_entry": _per_day("COUNT(*)", "time_exports"),
}

ETL_RUN_LOG_SQL = f"""
SELECT location_id, {s.day('d.business_day')} AS business_date,
       location_id || '/' || business_day AS source_folder, 'loaded' AS status,
       MAP([{", ".join(f"'{k}'" for k in _RUN_COUNTS)}],
           [{", ".join(f"COALESCE({v}, 0)" for v in _RUN_COUNTS.values())}]) AS row_counts
FROM (SELECT DISTINCT location_id, business_day FROM order_exports) d"""

MENU_LEADERS_SQL = f"""
WITH fo AS ({FACT_ORDER_SQL}), fi AS ({FACT_ORDER_ITEM_SQL}), dm AS ({DIM_MENU_ITEM_SQL})
SELECT location_id, CAST(rank AS INTEGER) AS rank, label, quantity, sales FROM (
  SELECT *, row_number() OVER (PARTITION BY location_id
                               ORDER BY quantity DESC NULLS LAST, sales DESC NULLS LAST, label) AS rank
  FROM (SELECT fo.location_id, COALESCE(dm.menu_item_name, 'Unknown Item') AS label,
               CAST(SUM(fi.qty) AS DECIMAL(20,2)) AS quantity, CAST(SUM(fi.net_price) AS DECIMAL(22,2)) AS sales
        FROM fi JOIN fo ON fi.order_id = fo.order_id LEFT JOIN dm ON fi.menu_item_id = dm.menu_item_id
        WHERE fi.business_date >= DATE '{MENU_AS_OF}' - {max(MENU_LOOKBACK_DAYS, 1)}
        GROUP BY ALL))
WHERE rank <= 5"""
