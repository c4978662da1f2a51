"""Store sales jobs over a table directory.

Each job takes a SparkSession and the directory holding the tables and
returns a lazy DataFrame; nothing runs until the caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from tillsight.functions.columns import safe_ratio, sum0
from tillsight.operators import filters, model, sales
from tillsight.operators.typing import item_lines, order_lines, payment_lines
from tillsight.plans import sqltext as s
from tillsight.sources.tables import Tables


def sales_summary(spark: SparkSession, root: str) -> DataFrame:
    """Gross and net sales, guests, orders, average check and per-guest sales per store."""
    return sales.sales_summary(order_lines(Tables(spark, root).order_exports))


def weekly_sales_by_location(spark: SparkSession, root: str) -> DataFrame:
    """The sales summary per store over the week ending at its newest export folder."""
    t = Tables(spark, root)
    newest = filters.newest_days(*t.exports().values())
    week = filters.filter_date_preset(t.order_exports, newest, "week")
    return sales.sales_summary(order_lines(week))


def daily_store_kpis(spark: SparkSession, root: str) -> DataFrame:
    """The sales summary per store and business day (the folder's day)."""
    return sales.sales_summary(
        order_lines(Tables(spark, root).order_exports), by=("location_id", "business_date")
    )


def dining_option_mix(spark: SparkSession, root: str) -> DataFrame:
    """Order sales per store and dining option, ranked."""
    return sales.dining_option_mix(order_lines(Tables(spark, root).order_exports))


def order_source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Order sales per store and order source, ranked."""
    return sales.order_source_mix(order_lines(Tables(spark, root).order_exports))


def payment_mix(spark: SparkSession, root: str) -> DataFrame:
    """Payment totals and tips per store and payment type, ranked."""
    return sales.payment_mix(payment_lines(Tables(spark, root).payment_exports))


def daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Order sales per store and calendar date of the open time."""
    return sales.daily_revenue(order_lines(Tables(spark, root).order_exports))


def monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Order sales per store, year and month of the open time."""
    return sales.monthly_revenue(order_lines(Tables(spark, root).order_exports))


def server_performance(spark: SparkSession, root: str) -> DataFrame:
    """Servers ranked per store by the sales of their orders."""
    return sales.server_performance(order_lines(Tables(spark, root).order_exports))


def top_items_ranked(spark: SparkSession, root: str) -> DataFrame:
    """Each store's ten best-selling item names, ranked."""
    return sales.top_items_ranked(item_lines(Tables(spark, root).item_exports))


def top_items_with_qty(spark: SparkSession, root: str) -> DataFrame:
    """Each store's ten best-selling item names with quantity sold."""
    return sales.top_items_with_qty(item_lines(Tables(spark, root).item_exports))


def preview_rows(spark: SparkSession, root: str) -> DataFrame:
    """The first five order lines of every store-day in file order."""
    return sales.preview_rows(Tables(spark, root).order_exports)


def sales_per_labor_hour(spark: SparkSession, root: str) -> DataFrame:
    """Net sales per payable labour hour, per store and business day.

    Net sales come from the day's order lines; hours are the payable hours
    of the labour fact's shifts of that store-day (0 when none, and then the
    ratio is 0). Days without order rows do not load and do not appear.
    """
    t = Tables(spark, root)
    day_sales = sales.sales_summary(
        order_lines(t.order_exports), by=("location_id", "business_date")
    ).select("location_id", "business_date", "net")
    hours = (
        model.fact_time_entry(model.Exports.from_tables(t))
        .groupBy("location_id", "business_date")
        .agg(sum0("hours_worked", "decimal(20,2)").alias("labor_hours"))
    )
    joined = day_sales.join(hours, ["location_id", "business_date"], "left")
    return joined.select(
        "location_id",
        "business_date",
        "net",
        F.coalesce("labor_hours", F.lit(0)).cast("decimal(20,2)").alias("labor_hours"),
        safe_ratio("net", "labor_hours").alias("sales_per_labor_hour"),
    )


# ---------------------------------------------------------------------------
# SQL statements (DuckDB, tables registered as views) of what the jobs
# above compute, used by the tests.

def _summary_sql(source: str, by: str, by_expr: str) -> str:
    return f"""
SELECT {by}, gross, net, guests, orders,
       {s.ratio('net', 'orders')} AS avg_check, {s.ratio('net', 'guests')} AS per_guest
FROM (
  SELECT {by_expr},
         {s.sum0('amount_v')} AS gross,
         {s.sum0('amount_v - COALESCE(discount_v, 0)')} AS net,
         CAST(COALESCE(SUM(guests_v), 0) AS BIGINT) AS guests,
         COUNT(*) AS orders
  FROM (SELECT *, {s.money('amount')} AS amount_v, {s.money('discount_amount')} AS discount_v,
               {s.whole('guests')} AS guests_v FROM {source}) src
  GROUP BY ALL
)"""


_NEWEST_SQL = """newest AS (
  SELECT location_id, MAX(business_day) AS newest_day FROM (
    SELECT location_id, business_day FROM order_exports UNION ALL
    SELECT location_id, business_day FROM item_exports UNION ALL
    SELECT location_id, business_day FROM payment_exports UNION ALL
    SELECT location_id, business_day FROM modifier_exports UNION ALL
    SELECT location_id, business_day FROM time_exports UNION ALL
    SELECT location_id, business_day FROM cash_exports)
  GROUP BY location_id)"""

WEEK_ORDERS_SQL = f"""WITH {_NEWEST_SQL}
SELECT o.* FROM order_exports o JOIN newest n ON o.location_id = n.location_id
WHERE {s.day('o.business_day')} >= {s.day('n.newest_day')} - 7"""

SALES_SUMMARY_SQL = _summary_sql("order_exports", "location_id", "location_id")

DAILY_STORE_KPIS_SQL = _summary_sql(
    "order_exports",
    "location_id, business_date",
    f"location_id, {s.day('business_day')} AS business_date",
)

WEEKLY_SALES_BY_LOCATION_SQL = _summary_sql(
    f"({WEEK_ORDERS_SQL})", "location_id", "location_id"
)


def _mix_sql(table: str, raw: str, key: str, value: str = "amount") -> str:
    return f"""
SELECT location_id, {key}, sales,
       CAST(row_number() OVER (PARTITION BY location_id ORDER BY sales DESC, {key}) AS INTEGER) AS rank
FROM (
  SELECT location_id, {s.nz(raw)} AS {key}, {s.sum0(s.money(value))} AS sales
  FROM {table} WHERE {s.nz(raw)} IS NOT NULL GROUP BY ALL
)"""


DINING_OPTION_MIX_SQL = _mix_sql("order_exports", "dining_options", "dining_option")
ORDER_SOURCE_MIX_SQL = _mix_sql("order_exports", "order_source", "order_source")

PAYMENT_MIX_SQL = f"""
SELECT location_id, payment_type, total, tip,
       CAST(row_number() OVER (PARTITION BY location_id ORDER BY total DESC, payment_type) AS INTEGER) AS rank
FROM (
  SELECT location_id, {s.nz('payment_type')} AS payment_type,
         {s.sum0(s.money('total'))} AS total, {s.sum0(s.money('tip'))} AS tip
  FROM payment_exports WHERE {s.nz('payment_type')} IS NOT NULL GROUP BY ALL
)"""

DAILY_REVENUE_SQL = f"""
SELECT location_id, CAST({s.stamp('opened')} AS DATE) AS order_date,
       {s.sum0(s.money('amount'))} AS revenue
FROM order_exports WHERE {s.stamp('opened')} IS NOT NULL GROUP BY ALL"""

MONTHLY_REVENUE_SQL = f"""
SELECT location_id, year, month, make_date(year, month, 1) AS month_start, revenue FROM (
  SELECT location_id, CAST(year({s.stamp('opened')}) AS INTEGER) AS year,
         CAST(month({s.stamp('opened')}) AS INTEGER) AS month,
         {s.sum0(s.money('amount'))} AS revenue
  FROM order_exports WHERE {s.stamp('opened')} IS NOT NULL GROUP BY ALL)"""

SERVER_PERFORMANCE_SQL = f"""
SELECT location_id, server, revenue, orders,
       CAST(row_number() OVER (PARTITION BY location_id ORDER BY revenue DESC, server) AS INTEGER) AS rank
FROM (
  SELECT location_id, {s.nz('server')} AS server, {s.sum0(s.money('amount'))} AS revenue,
         COUNT({s.money('amount')}) AS orders
  FROM order_exports WHERE {s.nz('server')} IS NOT NULL GROUP BY ALL)"""

_ITEM_SALES_SQL = f"""
  SELECT location_id, menu_item, {s.sum0(s.money('net_price'))} AS sales,
         {s.sum0(s.qty('qty'), 'DECIMAL(20,2)')} AS qty,
         row_number() OVER (PARTITION BY location_id ORDER BY {s.sum0(s.money('net_price'))} DESC, menu_item) AS rank
  FROM item_exports GROUP BY location_id, menu_item"""

TOP_ITEMS_RANKED_SQL = f"""
SELECT location_id, CAST(rank AS INTEGER) AS rank, menu_item, sales FROM ({_ITEM_SALES_SQL}) WHERE rank <= 10"""

TOP_ITEMS_WITH_QTY_SQL = f"""
SELECT location_id, menu_item, sales, qty FROM ({_ITEM_SALES_SQL}) WHERE rank <= 10"""

PREVIEW_ROWS_SQL = """
SELECT location_id, business_day, CAST(position AS INTEGER) AS position, line_no, order_id, opened, amount FROM (
  SELECT *, row_number() OVER (PARTITION BY location_id, business_day ORDER BY line_no) AS position
  FROM order_exports) WHERE position <= 5"""


def _time_fact_sql() -> str:
    from tillsight.plans.model import FACT_TIME_ENTRY_SQL

    return FACT_TIME_ENTRY_SQL


SALES_PER_LABOR_HOUR_SQL = f"""
WITH d AS (
  SELECT location_id, {s.day()} AS business_date,
         {s.sum0(f"{s.money('amount')} - COALESCE({s.money('discount_amount')}, 0)")} AS net
  FROM order_exports GROUP BY location_id, business_day),
h AS (
  SELECT location_id, business_date, CAST(COALESCE(SUM(hours_worked), 0) AS DECIMAL(20,2)) AS labor_hours
  FROM ({_time_fact_sql()}) GROUP BY ALL)
SELECT d.location_id, d.business_date, d.net, CAST(COALESCE(h.labor_hours, 0) AS DECIMAL(20,2)) AS labor_hours,
       {s.ratio('d.net', 'h.labor_hours')} AS sales_per_labor_hour
FROM d LEFT JOIN h ON d.location_id = h.location_id AND d.business_date = h.business_date"""
