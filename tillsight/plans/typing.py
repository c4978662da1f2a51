"""Typing, formatting and filtering jobs over the raw exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.operators import filters, typing
from tillsight.plans import sales as sales_sql
from tillsight.plans import sqltext as s
from tillsight.sources.tables import Tables


def normalize_export(spark: SparkSession, root: str) -> DataFrame:
    """Order export columns under canonical names, null tokens as null."""
    return typing.normalize_export(Tables(spark, root).order_exports)


def coerce_numeric(spark: SparkSession, root: str) -> DataFrame:
    """Order money and count columns typed."""
    return typing.coerce_numeric(Tables(spark, root).order_exports)


def coerce_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Order open, paid and closed times as wall-clock timestamps."""
    return typing.coerce_timestamps(Tables(spark, root).order_exports)


def coerce_booleans(spark: SparkSession, root: str) -> DataFrame:
    """Item flags typed as booleans."""
    return typing.coerce_booleans(Tables(spark, root).item_exports)


def order_durations(spark: SparkSession, root: str) -> DataFrame:
    """Order durations in seconds."""
    return typing.order_durations(Tables(spark, root).order_exports)


def format_report(spark: SparkSession, root: str) -> DataFrame:
    """Currency and time labels of every order line."""
    return typing.format_report(Tables(spark, root).order_exports)


def order_listing(spark: SparkSession, root: str) -> DataFrame:
    """Order lines listed for a guest report."""
    return typing.order_listing(Tables(spark, root).order_exports)


def first_store(t: Tables):
    """The smallest store id as a scalar subquery, the default store of single-store reports."""
    return t.store_locations.select(F.min("location_id")).scalar()


def filter_location(spark: SparkSession, root: str) -> DataFrame:
    """Order lines of the first store."""
    t = Tables(spark, root)
    return t.order_exports.where(F.col("location_id") == first_store(t))


def filter_business_days(spark: SparkSession, root: str) -> DataFrame:
    """Order lines of every store on the first store's three newest days.

    A day that does not exist (``20991231``) is part of the list and is
    simply ignored. The list has at most four entries, so it is broadcast.
    """
    t = Tables(spark, root)
    newest = (
        t.order_exports.where(F.col("location_id") == first_store(t))
        .select("business_day")
        .distinct()
        .orderBy(F.desc("business_day"))
        .limit(3)
    )
    days = newest.union(spark.createDataFrame([("20991231",)], "business_day string"))
    orders = t.order_exports
    return orders.join(F.broadcast(days), "business_day", "left_semi").select(*orders.columns)


def filter_date_preset(spark: SparkSession, root: str) -> DataFrame:
    """Each store's order lines of the past week from its newest folder in any export."""
    t = Tables(spark, root)
    newest = filters.newest_days(*t.exports().values())
    return filters.filter_date_preset(t.order_exports, newest, "week")


def search_orders(spark: SparkSession, root: str) -> DataFrame:
    """Order lines whose server, dining option or source matches ``dine in|kiosk``."""
    hits = filters.search_orders(Tables(spark, root).order_exports, "dine in|kiosk")
    return hits.select(
        "location_id",
        "business_day",
        "line_no",
        "order_id",
        "server",
        "dining_options",
        "order_source",
    )


def search_customers(spark: SparkSession, root: str) -> DataFrame:
    """The first store's loyalty customers matching ``an``."""
    t = Tables(spark, root)
    pool = t.guest_customers.where(F.col("location_id") == first_store(t))
    return filters.search_customers(pool, "an").select(
        "customer_id", "first_name", "last_name", "email", "phone"
    )


# ---------------------------------------------------------------------------
# SQL statements (DuckDB, tables registered as views) of what the jobs
# above compute, used by the tests.

_ROW_ID = "location_id, business_day, line_no"
_MONEY = ("discount_amount", "amount", "tax", "tip", "gratuity", "total")

COERCE_NUMERIC_SQL = f"""
SELECT {_ROW_ID}, {", ".join(f"{s.money(c)} AS {c}" for c in _MONEY)},
       {s.whole('guests')} AS guest_count, {s.whole('checks')} AS check_count
FROM order_exports"""

COERCE_TIMESTAMPS_SQL = f"""
SELECT {_ROW_ID}, {s.stamp('opened')} AS opened_at, {s.stamp('paid')} AS paid_at,
       {s.stamp('closed')} AS closed_at
FROM order_exports"""

COERCE_BOOLEANS_SQL = f"""
SELECT {_ROW_ID}, {s.flag('void_flag')} AS voided, {s.flag('deferred')} AS deferred,
       {s.flag('tax_exempt')} AS tax_exempt
FROM item_exports"""

ORDER_DURATIONS_SQL = f"""
SELECT {_ROW_ID}, {s.seconds('duration')} AS duration_seconds FROM order_exports"""

_NORMALIZED = (
    ("location_name", "location"),
    ("order_id", None),
    ("checks", "checks"),
    ("opened", "opened"),
    ("guest_count", "guests"),
    ("tab_name", "tab_names"),
    ("server", "server"),
    ("revenue_center_name", "revenue_center"),
    ("dining_area", "dining_area"),
    ("service_period", "service"),
    ("dining_option", "dining_options"),
    ("discount_amount", "discount_amount"),
    ("amount", "amount"),
    ("tax", "tax"),
    ("tip", "tip"),
    ("gratuity", "gratuity"),
    ("total", "total"),
    ("voided", "voided"),
    ("paid_at", "paid"),
    ("closed_at", "closed"),
    ("duration_text", "duration"),
    ("order_source", "order_source"),
)

NORMALIZE_EXPORT_SQL = f"""
SELECT location_id, {s.day()} AS business_date, line_no,
       {", ".join(("order_id" if src is None else f"{s.nz(src)} AS {name}") for name, src in _NORMALIZED)}
FROM order_exports"""

_CENTS = f"""(CASE WHEN {s.money('amount')} IS NULL THEN ''
   ELSE '$' || format('{{:,.2f}}', CAST({s.money('amount')} AS DOUBLE)) END)"""
_OPENED_LABEL = f"strftime({s.stamp('opened')}, '%Y-%m-%d %H:%M')"

FORMAT_REPORT_SQL = f"""
SELECT {_ROW_ID},
       '$' || format('{{:,.0f}}', CAST(COALESCE({s.money('amount')}, 0) AS DOUBLE)) AS amount_whole,
       {_CENTS} AS amount_cents, {_OPENED_LABEL} AS opened_label
FROM order_exports"""

ORDER_LISTING_SQL = f"""
SELECT {_ROW_ID}, {s.nz('server')} AS server, {s.nz('dining_options')} AS dining_option,
       {s.nz('order_source')} AS order_source, {_CENTS} AS amount_label,
       {s.whole('guests')} AS guests, {_OPENED_LABEL} AS opened_label
FROM order_exports"""

_FIRST_STORE = "(SELECT MIN(location_id) FROM store_locations)"

FILTER_LOCATION_SQL = f"SELECT * FROM order_exports WHERE location_id = {_FIRST_STORE}"

FILTER_BUSINESS_DAYS_SQL = f"""
SELECT * FROM order_exports WHERE business_day IN (
  SELECT business_day FROM (
    SELECT DISTINCT business_day FROM order_exports WHERE location_id = {_FIRST_STORE}
    ORDER BY business_day DESC LIMIT 3)
  UNION ALL SELECT '20991231')"""

FILTER_DATE_PRESET_SQL = sales_sql.WEEK_ORDERS_SQL

SEARCH_ORDERS_SQL = f"""
SELECT location_id, business_day, line_no, order_id, server, dining_options, order_source
FROM order_exports
WHERE COALESCE(regexp_matches({s.nz('server')}, '(?i)dine in|kiosk'), false)
   OR COALESCE(regexp_matches({s.nz('dining_options')}, '(?i)dine in|kiosk'), false)
   OR COALESCE(regexp_matches({s.nz('order_source')}, '(?i)dine in|kiosk'), false)"""

SEARCH_CUSTOMERS_SQL = f"""
SELECT customer_id, first_name, last_name, email, phone FROM guest_customers
WHERE location_id = {_FIRST_STORE}
  AND (contains(lower(COALESCE(first_name, '') || ' ' || COALESCE(last_name, '')), 'an')
       OR COALESCE(contains(lower(email), 'an'), false)
       OR COALESCE(contains(phone, 'an'), false))"""
