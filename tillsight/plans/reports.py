"""Report jobs: store insight texts, the loyalty digest and the dashboards."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.operators import filters, guests, model, reports, sales
from tillsight.operators.typing import item_lines, order_lines, order_listing, payment_lines
from tillsight.plans import guests as guest_plans
from tillsight.plans import sqltext as s
from tillsight.plans.typing import first_store
from tillsight.sources.tables import Tables

# The performance report's period: every day exported so far.
REPORT_PRESET = "all"
SEARCH_PATTERN = "dine in|kiosk"
DASHBOARD_LOOKBACK_DAYS = 7


def insight_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per store: the insight text from its sales summary, top item and leading source."""
    t = Tables(spark, root)
    orders = order_lines(t.order_exports)
    return reports.insight_summary(
        sales.sales_summary(orders),
        sales.top_items_ranked(item_lines(t.item_exports)),
        sales.order_source_mix(orders),
    )


def business_digest(spark: SparkSession, root: str) -> DataFrame:
    """The one-row loyalty digest with its text."""
    t = Tables(spark, root)
    return reports.business_digest(
        guests.order_kpis(t.guest_orders),
        guests.customer_counts(t.guest_customers),
        guests.top_items_by_frequency(t.guest_orders),
    )


def performance_report(spark: SparkSession, root: str, preset: str = REPORT_PRESET) -> DataFrame:
    """Every store's performance over a date preset: KPIs, trends, mixes, top items, insight.

    The preset is counted back from each store's newest export folder; the
    orders, payments and items of that period feed all sections.
    """
    t = Tables(spark, root)
    newest = filters.newest_days(*t.exports().values())
    orders = order_lines(filters.filter_date_preset(t.order_exports, newest, preset))
    payments = payment_lines(filters.filter_date_preset(t.payment_exports, newest, preset))
    items = item_lines(filters.filter_date_preset(t.item_exports, newest, preset))
    summary = sales.sales_summary(orders)
    top = sales.top_items_ranked(items)
    sources = sales.order_source_mix(orders)
    return reports.as_sections(
        {
            "kpis": summary,
            "daily_revenue": sales.daily_revenue(orders),
            "monthly_revenue": sales.monthly_revenue(orders),
            "dining_option_mix": sales.dining_option_mix(orders),
            "order_source_mix": sources,
            "payment_mix": sales.payment_mix(payments),
            "top_items": top,
            "insight": reports.insight_summary(summary, top, sources),
        },
        {"dining_option_mix": "rank", "order_source_mix": "rank", "payment_mix": "rank", "top_items": "rank"},
    )


def single_day_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """Each store's most recent day: KPIs, mixes, top items, a raw preview and menu leaders.

    The menu leaders come from the warehouse model over the week before the
    store's newest day, as the dashboard's warehouse panel shows them.
    """
    t = Tables(spark, root)
    newest = filters.newest_days(*t.exports().values())
    raw_orders = filters.filter_date_preset(t.order_exports, newest, "latest")
    orders = order_lines(raw_orders)
    payments = payment_lines(filters.filter_date_preset(t.payment_exports, newest, "latest"))
    items = item_lines(filters.filter_date_preset(t.item_exports, newest, "latest"))
    ex = model.Exports.from_tables(t)
    order_fact = model.order_stores(ex)
    # No store's week begins before that of the store whose newest day is the oldest.
    oldest = newest.agg(F.min("newest_date")).first()[0]
    recent = model.items_since(ex, oldest - dt.timedelta(days=DASHBOARD_LOOKBACK_DAYS)) if oldest else ex
    item_fact = model.fact_order_item(
        recent, ("order_id", "menu_item_id", "qty", "net_price", "business_date")
    )
    # Per store: item facts from the week before its newest day, no upper bound.
    window = newest.select(
        "location_id", F.date_sub("newest_date", DASHBOARD_LOOKBACK_DAYS).alias("_start")
    )
    store_items = (
        item_fact.join(order_fact.select("order_id", F.col("location_id").alias("_store")), "order_id")
        .join(window.withColumnRenamed("location_id", "_store"), "_store")
        .where(F.col("business_date") >= F.col("_start"))
        .drop("_store", "_start")
    )
    leaders = sales.menu_leaders(
        store_items, order_fact, model.dim_menu_item(ex), as_of="1900-01-01", lookback_days=1
    )
    return reports.as_sections(
        {
            "kpis": sales.sales_summary(orders),
            "dining_option_mix": sales.dining_option_mix(orders),
            "order_source_mix": sales.order_source_mix(orders),
            "payment_mix": sales.payment_mix(payments),
            "top_items": sales.top_items_with_qty(items),
            "preview": sales.preview_rows(raw_orders),
            "menu_leaders": leaders,
        },
        {
            "dining_option_mix": "rank",
            "order_source_mix": "rank",
            "payment_mix": "rank",
            "preview": "position",
            "menu_leaders": "rank",
        },
    )


def guest_search_report(spark: SparkSession, root: str, pattern: str = SEARCH_PATTERN) -> DataFrame:
    """Orders matching a search, listed, and the servers of those orders ranked by sales."""
    orders = Tables(spark, root).order_exports
    hits = filters.search_orders(orders, pattern)
    return reports.as_sections(
        {
            "matches": order_listing(hits),
            "servers": sales.server_performance(order_lines(hits)),
        },
        {"servers": "rank", "matches": "line_no"},
    )


def guest_loyalty_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """The loyalty dashboard: chain KPIs, stores, top items and customers, directory, customer pages."""
    t = Tables(spark, root)
    customers, orders, stores = t.guest_customers, t.guest_orders, t.store_locations
    top_items = guests.top_items_by_frequency(orders)
    home = customers.where(F.col("location_id") == first_store(t))
    return reports.as_sections(
        {
            "kpis": guests.order_kpis(orders),
            "customer_counts": guests.customer_counts(customers),
            "channels": guests.channel_order_counts(orders),
            "store_performance": guests.location_performance(orders, stores),
            "top_items": guests.top_item_share(top_items),
            "top_customers": guests.top_customers(orders, customers),
            "recent_orders": guests.recent_orders(orders, customers),
            "directory": guests.customer_directory(
                home, orders, stores, None, guest_plans.DIRECTORY_QUERY
            ),
            "profiles": guests.customer_profile(customers, orders, guest_plans.RECENCY_AS_OF),
            "customer_pages": guests.guest_detail_pages(customers, orders, stores),
        },
        {"top_items": "rank", "top_customers": "rank", "recent_orders": "position"},
    )


# ---------------------------------------------------------------------------
# SQL statements (DuckDB, tables registered as views) of what the jobs
# above compute, used by the tests.

_SUMMARY = f"""
SELECT location_id, {s.sum0('a')} AS gross, {s.sum0('a - COALESCE(d, 0)')} AS net, COUNT(*) AS orders,
       CAST(COALESCE(SUM(g), 0) AS BIGINT) AS guests
FROM (SELECT location_id, {s.money('amount')} AS a, {s.money('discount_amount')} AS d,
             {s.whole('guests')} AS g FROM order_exports)
GROUP BY location_id"""

_TOP = f"""
SELECT location_id, menu_item AS top_item FROM (
  SELECT location_id, menu_item, {s.sum0(s.money('net_price'))} AS sales FROM item_exports GROUP BY ALL)
QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY sales DESC, menu_item) = 1"""

_CHANNEL = f"""
SELECT location_id, src AS channel FROM (
  SELECT location_id, {s.nz('order_source')} AS src, {s.sum0(s.money('amount'))} AS sales
  FROM order_exports WHERE {s.nz('order_source')} IS NOT NULL GROUP BY ALL)
QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY sales DESC, src) = 1"""

INSIGHT_SUMMARY_SQL = f"""
WITH m AS ({_SUMMARY}), t AS ({_TOP}), c AS ({_CHANNEL})
SELECT m.location_id, t.top_item, c.channel,
       concat_ws(chr(10),
         'Revenue $' || format('{{:,.0f}}', CAST(m.gross AS DOUBLE)) || ' across ' || m.orders
           || ' orders; net $' || format('{{:,.0f}}', CAST(m.net AS DOUBLE)) || '.',
         'Avg check $' || format('{{:,.2f}}', {s.ratio('m.net', 'm.orders')})
           || '; per guest $' || format('{{:,.2f}}', {s.ratio('m.net', 'm.guests')}) || '.',
         CASE WHEN t.top_item IS NOT NULL THEN 'Top item: ' || t.top_item || '.' END,
         CASE WHEN c.channel IS NOT NULL THEN 'Leading channel: ' || c.channel || '.' END,
         'Question: {reports.DEFAULT_QUESTION}',
         '{reports.ACTIONS}') AS insight
FROM m LEFT JOIN t ON m.location_id = t.location_id LEFT JOIN c ON m.location_id = c.location_id"""


def _fixed(expr: str, digits: int) -> str:
    return f"CAST(CAST(CAST({expr} AS DECIMAL(38,10)) AS DECIMAL(38,{digits})) AS VARCHAR)"


BUSINESS_DIGEST_SQL = f"""
WITH k AS ({guest_plans.ORDER_KPIS_SQL}), c AS ({guest_plans.CUSTOMER_COUNTS_SQL}),
     t AS (SELECT string_agg(item || ' (' || times || ')', ', ' ORDER BY rank) AS top_items
           FROM ({guest_plans.TOP_ITEMS_BY_FREQUENCY_SQL}))
SELECT k.revenue, k.orders, k.avg_order_value, c.customers, c.members, k.avg_tip_percent,
       COALESCE(t.top_items, '') AS top_items,
       concat_ws(chr(10),
         '- Total Revenue: $' || {_fixed('k.revenue', 2)},
         '- Total Orders: ' || k.orders,
         '- Average Order Value: $' || {_fixed('k.avg_order_value', 2)},
         '- Total Customers: ' || c.customers,
         '- Loyalty Members: ' || c.members,
         '- Average Tip: ' || {_fixed('k.avg_tip_percent', 1)} || '%',
         '',
         'Top selling items: ' || COALESCE(t.top_items, '')) AS digest
FROM k, c, t"""
