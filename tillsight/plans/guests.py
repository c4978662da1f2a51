"""Guest and loyalty jobs over a table directory."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.operators import guests
from tillsight.plans.typing import first_store
from tillsight.sources.tables import Tables

# Reports that depend on "today" take a fixed as-of date so that results
# are reproducible.
RECENCY_AS_OF = dt.date(2026, 1, 1)
DIRECTORY_QUERY = "an"


def _guest_tables(spark: SparkSession, root: str):
    t = Tables(spark, root)
    return t, t.guest_customers, t.guest_orders, t.store_locations


def order_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Chain loyalty-order revenue, orders, average order value, tips and mean tip percent."""
    return guests.order_kpis(Tables(spark, root).guest_orders)


def customer_counts(spark: SparkSession, root: str) -> DataFrame:
    """Loyalty customers and active members."""
    return guests.customer_counts(Tables(spark, root).guest_customers)


def channel_order_counts(spark: SparkSession, root: str) -> DataFrame:
    """Loyalty orders per order type."""
    return guests.channel_order_counts(Tables(spark, root).guest_orders)


def customer_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per-customer order count, spend, tip percent and first and last order dates."""
    _, customers, orders, _ = _guest_tables(spark, root)
    return guests.customer_metrics(customers, orders)


def customer_recency(spark: SparkSession, root: str) -> DataFrame:
    """Days since the last order and 30-day periods since the first, per customer."""
    _, customers, orders, _ = _guest_tables(spark, root)
    return guests.customer_recency(guests.customer_metrics(customers, orders), RECENCY_AS_OF)


def customer_channel_share(spark: SparkSession, root: str) -> DataFrame:
    """Per customer and order type: orders and percentage of the customer's orders."""
    _, customers, orders, _ = _guest_tables(spark, root)
    return guests.customer_channel_share(customers, orders)


def loyalty_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Per customer order list with points earned and running balance."""
    _, customers, orders, stores = _guest_tables(spark, root)
    return guests.loyalty_ledger(customers, orders, stores)


def customer_activity(spark: SparkSession, root: str) -> DataFrame:
    """The first four orders of each customer's list."""
    _, customers, orders, _ = _guest_tables(spark, root)
    return guests.customer_activity(customers, orders)


def customer_top_items(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's three most often ordered items."""
    _, customers, orders, _ = _guest_tables(spark, root)
    return guests.customer_top_items(customers, orders)


def location_performance(spark: SparkSession, root: str) -> DataFrame:
    """Loyalty revenue and orders per store name."""
    _, _, orders, stores = _guest_tables(spark, root)
    return guests.location_performance(orders, stores)


def customer_directory(spark: SparkSession, root: str) -> DataFrame:
    """The first store's customers matching the directory search, with their totals."""
    t, customers, orders, stores = _guest_tables(spark, root)
    pool = customers.where(F.col("location_id") == first_store(t))
    return guests.customer_directory(pool, orders, stores, None, DIRECTORY_QUERY)


def customer_order_history(spark: SparkSession, root: str) -> DataFrame:
    """Every customer's orders oldest first with store address."""
    _, customers, orders, stores = _guest_tables(spark, root)
    return guests.customer_order_history(customers, orders, stores)


def top_items_by_frequency(spark: SparkSession, root: str) -> DataFrame:
    """The five most frequent item names across loyalty orders."""
    return guests.top_items_by_frequency(Tables(spark, root).guest_orders)


def top_item_share(spark: SparkSession, root: str) -> DataFrame:
    """Each top-five item's share of the top five's combined count."""
    return guests.top_item_share(guests.top_items_by_frequency(Tables(spark, root).guest_orders))


def top_customers(spark: SparkSession, root: str) -> DataFrame:
    """The five highest-spending customers."""
    _, customers, orders, _ = _guest_tables(spark, root)
    return guests.top_customers(orders, customers)


def recent_orders(spark: SparkSession, root: str) -> DataFrame:
    """The ten newest loyalty orders with customer names."""
    _, customers, orders, _ = _guest_tables(spark, root)
    return guests.recent_orders(orders, customers)


def customer_profile(spark: SparkSession, root: str) -> DataFrame:
    """One profile row per customer: metrics, recency, favourite items, loyalty state."""
    _, customers, orders, _ = _guest_tables(spark, root)
    return guests.customer_profile(customers, orders, RECENCY_AS_OF)


def guest_retention(spark: SparkSession, root: str) -> DataFrame:
    """Share of each month's new guests who ordered again in each later 30-day period."""
    _, customers, orders, _ = _guest_tables(spark, root)
    return guests.guest_retention(customers, orders, RECENCY_AS_OF)


def guest_detail_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every customer's detail page: channels, first orders, order history and points ledger."""
    _, customers, orders, stores = _guest_tables(spark, root)
    return guests.guest_detail_pages(customers, orders, stores)


# ---------------------------------------------------------------------------
# SQL statements (DuckDB, tables registered as views) of what the jobs
# above compute, used by the tests.

_FULL_NAME = "COALESCE(first_name, '') || ' ' || COALESCE(last_name, '')"

ORDER_KPIS_SQL = """
SELECT CAST(COALESCE(SUM(amount), 0) AS DECIMAL(22,2)) AS revenue, COUNT(*) AS orders,
       COALESCE(CAST(SUM(amount) AS DOUBLE) / NULLIF(COUNT(*), 0), 0.0) AS avg_order_value,
       CAST(COALESCE(SUM(tip), 0) AS DECIMAL(22,2)) AS total_tips,
       COALESCE(AVG(tip_percent), 0.0) AS avg_tip_percent
FROM guest_orders"""

CUSTOMER_COUNTS_SQL = """
SELECT COUNT(*) AS customers, COUNT(*) FILTER (WHERE loyalty_status = 'active') AS members
FROM guest_customers"""

CHANNEL_ORDER_COUNTS_SQL = "SELECT order_type, COUNT(*) AS orders FROM guest_orders GROUP BY order_type"

_METRICS_SQL = """
SELECT c.customer_id, COUNT(o.customer_id) AS orders,
       CAST(COALESCE(SUM(o.amount), 0) AS DECIMAL(22,2)) AS lifetime_spend,
       COALESCE(CAST(SUM(o.amount) AS DOUBLE) / NULLIF(COUNT(o.customer_id), 0), 0.0) AS avg_spend,
       COALESCE(AVG(o.tip_percent), 0.0) AS avg_tip_percent,
       MIN(o.order_date) AS first_order_date, MAX(o.order_date) AS last_order_date
FROM guest_customers c LEFT JOIN guest_orders o ON o.customer_id = c.customer_id
GROUP BY c.customer_id"""

CUSTOMER_METRICS_SQL = _METRICS_SQL

_RECENCY_SQL = f"""
SELECT customer_id,
       CAST(DATE '{RECENCY_AS_OF}' - last_order_date AS INTEGER) AS days_since_last,
       CAST(floor((DATE '{RECENCY_AS_OF}' - first_order_date) / 30) AS INTEGER) AS periods_since_first
FROM ({_METRICS_SQL}) WHERE last_order_date IS NOT NULL"""

CUSTOMER_RECENCY_SQL = _RECENCY_SQL

CUSTOMER_CHANNEL_SHARE_SQL = """
SELECT customer_id, order_type, orders,
       CAST(round(CAST(orders * 100 AS DECIMAL(38,6)) / SUM(orders) OVER (PARTITION BY customer_id), 0) AS INTEGER) AS percentage
FROM (SELECT o.customer_id, o.order_type, COUNT(*) AS orders
      FROM guest_orders o SEMI JOIN guest_customers c ON o.customer_id = c.customer_id
      GROUP BY ALL)"""

_ORDER_LIST_SQL = """
SELECT o.*, c.loyalty_points,
       CAST(row_number() OVER (PARTITION BY o.customer_id ORDER BY o.order_date, o.order_id) AS INTEGER) AS seq
FROM guest_orders o JOIN guest_customers c ON o.customer_id = c.customer_id"""

LOYALTY_LEDGER_SQL = f"""
SELECT l.customer_id, l.seq, l.order_id, l.order_date, CAST(floor(l.amount) AS BIGINT) AS points,
       CAST(l.loyalty_points - COALESCE(SUM(CAST(floor(l.amount) AS BIGINT)) OVER (
           PARTITION BY l.customer_id ORDER BY l.seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
            AS BIGINT) AS balance,
       s.name AS location_name
FROM ({_ORDER_LIST_SQL}) l LEFT JOIN store_locations s ON l.location_id = s.location_id"""

CUSTOMER_ACTIVITY_SQL = f"""
SELECT customer_id, seq, order_id, order_date, order_type, amount FROM ({_ORDER_LIST_SQL}) WHERE seq <= 4"""

CUSTOMER_ORDER_HISTORY_SQL = f"""
SELECT l.customer_id, l.seq, l.order_id, l.order_type, s.address, l.server, l.amount, l.tip_percent,
       l.order_date
FROM ({_ORDER_LIST_SQL}) l LEFT JOIN store_locations s ON l.location_id = s.location_id"""

_CUSTOMER_ITEMS_SQL = """
SELECT customer_id, item, times,
       CAST(row_number() OVER (PARTITION BY customer_id ORDER BY times DESC, item) AS INTEGER) AS rank
FROM (SELECT o.customer_id, unnest(o.items) AS item, 1 AS one
      FROM guest_orders o SEMI JOIN guest_customers c ON o.customer_id = c.customer_id)
GROUP BY customer_id, item
QUALIFY rank <= 3""".replace("times,", "COUNT(*) AS times,", 1).replace(
    "ORDER BY times DESC", "ORDER BY COUNT(*) DESC"
)

CUSTOMER_TOP_ITEMS_SQL = f"SELECT customer_id, rank, item, times FROM ({_CUSTOMER_ITEMS_SQL})"

LOCATION_PERFORMANCE_SQL = """
SELECT s.name, CAST(SUM(o.amount) AS DECIMAL(22,2)) AS revenue, COUNT(*) AS orders
FROM guest_orders o JOIN store_locations s ON o.location_id = s.location_id GROUP BY s.name"""

CUSTOMER_DIRECTORY_SQL = f"""
WITH m AS (
  SELECT * FROM guest_customers
  WHERE location_id = (SELECT MIN(location_id) FROM store_locations)
    AND (contains(lower({_FULL_NAME}), 'an') OR COALESCE(contains(lower(email), 'an'), false)
         OR COALESCE(contains(phone, 'an'), false)))
SELECT m.customer_id,
       COALESCE(substring(first_name, 1, 1), '') || COALESCE(substring(last_name, 1, 1), '') AS initials,
       {_FULL_NAME} AS full_name, email, phone,
       COALESCE(loyalty_status = 'active', false) AS loyalty_member, loyalty_points,
       (SELECT COUNT(*) FROM guest_orders o WHERE o.customer_id = m.customer_id) AS orders,
       CAST((SELECT COALESCE(SUM(amount), 0) FROM guest_orders o WHERE o.customer_id = m.customer_id)
            AS DECIMAL(22,2)) AS lifetime_spend,
       s.name AS home_location,
       (SELECT COUNT(*) FROM m) AS match_count
FROM m LEFT JOIN store_locations s ON m.location_id = s.location_id"""

_TOP_ITEMS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY COUNT(*) DESC, item) AS INTEGER) AS rank, item, COUNT(*) AS times
FROM (SELECT unnest(items) AS item FROM guest_orders) GROUP BY item
QUALIFY rank <= 5"""

TOP_ITEMS_BY_FREQUENCY_SQL = _TOP_ITEMS_SQL

TOP_ITEM_SHARE_SQL = f"""
SELECT rank, item, times, CAST(times * 100.0 / SUM(times) OVER () AS DOUBLE) AS share FROM ({_TOP_ITEMS_SQL})"""

TOP_CUSTOMERS_SQL = """
SELECT CAST(rank AS INTEGER) AS rank, t.customer_id, spend, orders, c.first_name, c.last_name, c.email
FROM (SELECT customer_id, CAST(SUM(amount) AS DECIMAL(22,2)) AS spend, COUNT(*) AS orders,
             row_number() OVER (ORDER BY SUM(amount) DESC, customer_id) AS rank
      FROM guest_orders GROUP BY customer_id QUALIFY rank <= 5) t
LEFT JOIN guest_customers c ON t.customer_id = c.customer_id"""

RECENT_ORDERS_SQL = f"""
SELECT CAST(position AS INTEGER) AS position, order_id, order_date, order_type, amount,
       COALESCE((SELECT {_FULL_NAME} FROM guest_customers c WHERE c.customer_id = r.customer_id), 'N/A')
         AS customer_name
FROM (SELECT *, row_number() OVER (ORDER BY order_date DESC, order_id) AS position
      FROM guest_orders QUALIFY position <= 10) r"""

CUSTOMER_PROFILE_SQL = f"""
SELECT m.customer_id, m.orders, m.lifetime_spend, m.avg_spend, m.avg_tip_percent, m.first_order_date,
       m.last_order_date, r.days_since_last, r.periods_since_first,
       COALESCE((SELECT list(item ORDER BY rank) FROM ({_CUSTOMER_ITEMS_SQL}) t
                 WHERE t.customer_id = m.customer_id), []::VARCHAR[]) AS top_items,
       c.loyalty_status, c.loyalty_points
FROM ({_METRICS_SQL}) m LEFT JOIN ({_RECENCY_SQL}) r ON m.customer_id = r.customer_id
JOIN guest_customers c ON m.customer_id = c.customer_id"""

GUEST_RETENTION_SQL = f"""
WITH o AS (SELECT DISTINCT customer_id, order_date FROM guest_orders SEMI JOIN guest_customers USING (customer_id)
           WHERE order_date < DATE '{RECENCY_AS_OF}'),
     f AS (SELECT customer_id, MIN(order_date) AS first FROM o GROUP BY customer_id),
     due AS (SELECT customer_id, first, CAST(unnest(range((DATE '{RECENCY_AS_OF}' - first) // 30)) AS INTEGER) AS period FROM f)
SELECT CAST(date_trunc('month', first) AS DATE) AS cohort_month, period, COUNT(*) AS customers,
       COUNT(*) FILTER (WHERE again) AS returning, COUNT(*) FILTER (WHERE again) / COUNT(*) AS retention
FROM (SELECT *, EXISTS (SELECT 1 FROM o WHERE o.customer_id = due.customer_id
                        AND (o.order_date - due.first) // 30 = due.period) AS again FROM due)
GROUP BY ALL"""
