"""Jobs for running the restaurants: payments, staffing, forecasts and menu analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.operators import menu, model, payments, sales, staffing
from tillsight.operators.typing import order_lines
from tillsight.plans import model as m
from tillsight.plans import sqltext as s
from tillsight.plans.sales import DAILY_STORE_KPIS_SQL
from tillsight.sources.tables import Tables


def payment_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Every order's total against its payments, and payments without an order per store."""
    ex = m.exports(spark, root)
    paid = ("check_id", "location_id", "status", "total", "refund_amount", "refund_tip_amount")
    return payments.payment_reconciliation(
        model.fact_order(ex, ("location_id", "total")), model.check_orders(ex), model.fact_payment(ex, paid)
    )


def refund_summary(spark: SparkSession, root: str) -> DataFrame:
    """Refunded payments and refunded money per store and business day."""
    columns = ("location_id", "business_date", "refunded", "refund_amount", "refund_tip_amount")
    return payments.refund_summary(model.fact_payment(m.exports(spark, root), columns))


def hourly_staffing(spark: SparkSession, root: str) -> DataFrame:
    """Staff on the clock against orders and sales, per store and hour."""
    ex = m.exports(spark, root)
    return staffing.hourly_staffing(model.fact_time_entry(ex), model.fact_order(ex, ("location_id", "opened_at", "amount")))


def sales_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Gross sales expected in the coming week, and the same forecast on withheld days."""
    orders = order_lines(Tables(spark, root).order_exports)
    return staffing.sales_forecast(sales.sales_summary(orders, by=("location_id", "business_date")))


def menu_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Dishes ordered together, with support and lift."""
    return menu.menu_pairs(model.fact_order_item(m.exports(spark, root), ("order_id", "menu_item_id")))


def menu_item_history(spark: SparkSession, root: str) -> DataFrame:
    """Each dish's names with their validity dates."""
    return menu.menu_item_history(m.exports(spark, root).loadable().items)


def modifier_attach_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per dish: the share of selections with a modifier, and the modifiers' revenue."""
    ex = m.exports(spark, root)
    items = model.fact_order_item(ex, ("menu_item_id", "location_id", "business_date"))
    return menu.modifier_attach_rate(items, ex.modifiers, model.dim_menu_item(ex))


# ---------------------------------------------------------------------------
# SQL statements (DuckDB, tables registered as views) of what the jobs
# above compute, used by the tests.

PAYMENT_RECONCILIATION_SQL = f"""
WITH o AS ({m.FACT_ORDER_SQL}), c AS ({m.FACT_CHECK_SQL}), p AS ({m.FACT_PAYMENT_SQL}),
     t AS (SELECT p.location_id, p.total, c.order_id,
                  COALESCE(p.refund_amount, 0) + COALESCE(p.refund_tip_amount, 0) AS refund
           FROM p LEFT JOIN c ON p.check_id = c.check_id WHERE p.status IN ('AUTHORIZED', 'CAPTURED')),
     r AS (
  SELECT o.location_id, o.order_id, COALESCE(MAX(o.total), 0) AS order_total, COUNT(t.order_id) AS payments,
         COALESCE(SUM(t.total), 0) AS paid, COALESCE(SUM(t.refund), 0) AS refunded
  FROM o LEFT JOIN t ON o.order_id = t.order_id GROUP BY o.location_id, o.order_id
  UNION ALL
  SELECT location_id, NULL, 0, COUNT(*), COALESCE(SUM(total), 0), SUM(refund)
  FROM t WHERE order_id IS NULL GROUP BY location_id)
SELECT *, order_total - paid AS difference FROM r"""

REFUND_SUMMARY_SQL = f"""
SELECT location_id, business_date, COUNT(*) AS payments, COUNT(*) FILTER (WHERE refunded) AS refunded_payments,
       COALESCE(SUM(refund_amount) FILTER (WHERE refunded), 0) AS refund_amount,
       COALESCE(SUM(refund_tip_amount) FILTER (WHERE refunded), 0) AS refund_tip_amount
FROM ({m.FACT_PAYMENT_SQL}) GROUP BY location_id, business_date"""

HOURLY_STAFFING_SQL = f"""
WITH shifts AS (
  SELECT location_id, clock_in, clock_out,
         unnest(generate_series(date_trunc('hour', clock_in), clock_out - INTERVAL 1 SECOND, INTERVAL 1 HOUR)) AS hour
  FROM ({m.FACT_TIME_ENTRY_SQL}) WHERE clock_out > clock_in),
     staff AS (
  SELECT location_id, hour,
         SUM(date_diff('second', greatest(clock_in, hour), least(clock_out, hour + INTERVAL 1 HOUR))) / 3600.0 AS staff_hours
  FROM shifts GROUP BY ALL),
     opened AS (
  SELECT location_id, date_trunc('hour', opened_at) AS hour, COUNT(*) AS orders, SUM(amount) AS sales
  FROM ({m.FACT_ORDER_SQL}) WHERE opened_at IS NOT NULL GROUP BY ALL)
SELECT location_id, hour, COALESCE(staff_hours, 0) AS staff_hours, COALESCE(orders, 0) AS orders,
       COALESCE(sales, 0) AS sales, CAST(COALESCE(sales, 0) AS DOUBLE) / staff_hours AS sales_per_staff_hour
FROM staff FULL JOIN opened USING (location_id, hour)"""

SALES_FORECAST_SQL = f"""
WITH d AS (
  SELECT location_id, business_date, gross,
         row_number() OVER (PARTITION BY location_id ORDER BY business_date DESC)
           <= COUNT(*) OVER (PARTITION BY location_id) // {staffing.WITHHELD_SHARE} AS withheld
  FROM ({DAILY_STORE_KPIS_SQL})),
     asked AS (
  SELECT location_id, business_date, gross AS actual, false AS coming FROM d WHERE withheld
  UNION ALL
  SELECT location_id, MAX(business_date) + CAST(n AS INTEGER), NULL, true
  FROM d, range(1, {staffing.FORECAST_DAYS} + 1) days(n) GROUP BY location_id, n)
SELECT a.location_id, a.business_date, ANY_VALUE(a.actual) AS actual,
       greatest(0, (COALESCE(SUM(d.gross) FILTER (WHERE dayofweek(d.business_date) = dayofweek(a.business_date)), 0)
                    + {staffing.PRIOR_DAYS} * AVG(d.gross))
         / (COUNT(*) FILTER (WHERE dayofweek(d.business_date) = dayofweek(a.business_date)) + {staffing.PRIOR_DAYS})) AS forecast
FROM asked a JOIN d ON a.location_id = d.location_id AND (a.coming OR NOT d.withheld)
GROUP BY a.location_id, a.business_date"""

MENU_PAIRS_SQL = f"""
WITH b AS (SELECT DISTINCT order_id, menu_item_id AS item FROM ({m.FACT_ORDER_ITEM_SQL}) WHERE menu_item_id IS NOT NULL),
     n AS (SELECT item, COUNT(*) AS orders FROM b GROUP BY item),
     p AS (SELECT x.item AS item_a, y.item AS item_b, COUNT(*) AS orders_together
           FROM b x JOIN b y ON x.order_id = y.order_id AND x.item < y.item GROUP BY ALL),
     t AS (SELECT CAST(COUNT(DISTINCT order_id) AS DOUBLE) AS total FROM b)
SELECT item_a, item_b, orders_together, na.orders AS orders_a, nb.orders AS orders_b,
       orders_together / total AS support, orders_together * total / (na.orders * nb.orders) AS lift
FROM p JOIN n na ON item_a = na.item JOIN n nb ON item_b = nb.item, t"""

MENU_ITEM_HISTORY_SQL = f"""
WITH named AS (
  SELECT CAST(item_id AS VARCHAR) AS menu_item_id, {s.day('i.business_day')} AS day, {s.nz('menu_item')} AS name
  FROM item_exports i SEMI JOIN order_exports o ON i.location_id = o.location_id AND i.business_day = o.business_day
  WHERE item_id IS NOT NULL AND {s.nz('menu_item')} IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY item_id, i.business_day ORDER BY i.location_id DESC, line_no) = 1),
     changed AS (
  SELECT * FROM named
  QUALIFY name IS DISTINCT FROM lag(name) OVER (PARTITION BY menu_item_id ORDER BY day))
SELECT menu_item_id, row_number() OVER w AS version, name AS menu_item_name, day AS effective_from,
       lead(day) OVER w - 1 AS effective_to
FROM changed WINDOW w AS (PARTITION BY menu_item_id ORDER BY day)"""

MODIFIER_ATTACH_RATE_SQL = f"""
WITH f AS ({m.FACT_ORDER_ITEM_SQL}), d AS ({m.DIM_MENU_ITEM_SQL}),
     mods AS (SELECT item_selection_id, location_id, {s.day()} AS business_date, SUM({s.money('net_price')}) AS revenue
              FROM (SELECT DISTINCT * FROM modifier_exports) GROUP BY ALL)
SELECT f.menu_item_id, ANY_VALUE(d.menu_item_name) AS menu_item_name, COUNT(*) AS selections,
       COUNT(x.item_selection_id) AS with_modifier, COUNT(x.item_selection_id) / COUNT(*) AS attach_rate,
       COALESCE(SUM(x.revenue), 0) AS modifier_revenue
FROM f LEFT JOIN mods x USING (item_selection_id, location_id, business_date)
LEFT JOIN d ON f.menu_item_id IS NOT DISTINCT FROM d.menu_item_id
GROUP BY f.menu_item_id"""
