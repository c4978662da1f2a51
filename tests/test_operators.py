"""Operator rules on small hand-made tables, each against a brute-force answer."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from tillsight.operators import filters, guests, model, sales
from tillsight.operators.payments import payment_reconciliation
from tillsight.operators.sequence import number_rows
from tillsight.operators.typing import order_lines
from tillsight.sources.csv_tree import EXPORTS, export_schema

ORDER_COLUMNS = (
    "order_id bigint, location_id string, business_day string, line_no int, location string, "
    "order_no string, checks string, opened string, guests string, tab_names string, server string, "
    "table_label string, revenue_center string, dining_area string, service string, "
    "dining_options string, discount_amount string, amount string, tax string, tip string, "
    "gratuity string, total string, voided string, paid string, closed string, duration string, "
    "order_source string"
)


def _orders(spark, rows):
    names = [c.split()[0] for c in ORDER_COLUMNS.split(", ")]
    full = [tuple(r.get(n) for n in names) for r in rows]
    return spark.createDataFrame(full, ORDER_COLUMNS)


def _order(i, **kw):
    base = {"order_id": i, "location_id": "7", "business_day": "20250301", "line_no": i, "opened": "3/1/25 11:00 AM"}
    base.update(kw)
    return base


def test_net_sales_with_missing_discounts(spark):
    rows = [
        _order(1, amount="10", discount_amount="1", guests="2"),
        _order(2, amount="20", discount_amount=None, guests="0"),
    ]
    typed = order_lines(_orders(spark, rows))
    zero = sales.sales_summary(typed).first()
    skip = sales.sales_summary(typed, null_discount="skip").first()
    assert (zero.gross, zero.net, skip.net) == (Decimal("30.00"), Decimal("29.00"), Decimal("9.00"))
    assert (zero.orders, zero.guests, zero.avg_check, zero.per_guest) == (2, 2, 14.5, 14.5)


def test_empty_summary_has_no_rows(spark):
    typed = order_lines(_orders(spark, []))
    assert sales.sales_summary(typed).count() == 0


def test_mix_drops_null_keys_and_sums_nulls_to_zero(spark):
    rows = [_order(1, dining_options=None, amount="5"), _order(2, dining_options="A", amount=None)]
    mix = sales.dining_option_mix(order_lines(_orders(spark, rows))).collect()
    assert [(r.dining_option, r.sales, r.rank) for r in mix] == [("A", Decimal("0.00"), 1)]


def test_revenue_counts_on_the_open_date(spark):
    rows = [_order(1, business_day="20250301", opened="3/2/25 12:10 AM", amount="8")]
    out = sales.daily_revenue(order_lines(_orders(spark, rows))).first()
    assert out.order_date == dt.date(2025, 3, 2)


def test_week_preset_spans_eight_dates(spark):
    rows = [_order(d, business_day=f"202503{d:02d}") for d in range(1, 11)]
    orders = _orders(spark, rows)
    kept = filters.filter_date_preset(orders, filters.newest_days(orders), "week")
    assert sorted(r.business_day for r in kept.collect()) == [f"202503{d:02d}" for d in range(3, 11)]
    assert filters.filter_date_preset(orders, filters.newest_days(orders), "nonsense").count() == 10


def test_search_never_matches_null(spark):
    rows = [_order(1, server=None), _order(2, server="nan"), _order(3, server="Nancy")]
    hits = filters.search_orders(_orders(spark, rows), "nan")
    assert sorted(r.order_id for r in hits.collect()) == [3]
    assert filters.search_orders(_orders(spark, rows), "").count() == 3


def test_search_ignores_unicode_case(spark):
    rows = [_order(1, server="ÉLODIE"), _order(2, server="elodie")]
    hits = filters.search_orders(_orders(spark, rows), "élodie")
    assert sorted(r.order_id for r in hits.collect()) == [1]


def test_ledger_balance_counts_back_from_points(spark):
    customers = spark.createDataFrame([("c1", 50)], "customer_id string, loyalty_points int")
    orders = spark.createDataFrame(
        [
            ("o1", "c1", Decimal("30.90"), dt.date(2025, 1, 1), "7"),
            ("o2", "c1", Decimal("25.10"), dt.date(2025, 1, 2), "7"),
            ("o3", "c1", Decimal("10.00"), dt.date(2025, 1, 3), "7"),
        ],
        "order_id string, customer_id string, amount decimal(12,2), order_date date, location_id string",
    )
    stores = spark.createDataFrame([("7", "Main")], "location_id string, name string")
    oldest = guests.loyalty_ledger(customers, orders, stores).orderBy("seq").collect()
    assert [r.balance for r in oldest] == [50, 20, -5]
    newest = guests.loyalty_ledger(customers, orders, stores, newest_first=True).orderBy("seq").collect()
    assert [r.balance for r in newest] == [50, 40, 15]


def test_number_rows_matches_a_plain_window_on_a_hot_key(spark):
    rng = random.Random(7)
    # One customer holds about a third of all rows; repeats are exact copies.
    rows = []
    for i in range(3000):
        cust = "hot" if i % 3 == 0 else f"c{rng.randrange(200)}"
        day = dt.date(2025, 1, 1) + dt.timedelta(days=rng.randrange(60))
        rows.append((cust, day, f"o{i:05d}", rng.randrange(100)))
    rows += rows[:50]
    df = spark.createDataFrame(rows, "customer_id string, order_date date, order_id string, pts int")
    got = number_rows(df, ["customer_id"], ["order_date", "order_id"], value="pts", partitions=16)
    w = Window.partitionBy("customer_id").orderBy("order_date", "order_id")
    want = df.select(
        "*",
        F.row_number().over(w).alias("seq"),
        F.coalesce(F.sum("pts").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias(
            "preceding_sum"
        ),
    )
    cols = ["customer_id", "order_date", "order_id", "pts", "seq", "preceding_sum"]
    assert got.select(*cols).exceptAll(want.select(*cols)).count() == 0
    assert want.select(*cols).exceptAll(got.select(*cols)).count() == 0


def test_top_items_share_is_of_the_top_five(spark):
    orders = spark.createDataFrame(
        [(["a", "a", "b"],), (["c", "d", "e", "f"],), ([],)], "items array<string>"
    )
    top = guests.top_items_by_frequency(orders)
    rows = guests.top_item_share(top).orderBy("rank").collect()
    assert [(r.item, r.times) for r in rows] == [("a", 2), ("b", 1), ("c", 1), ("d", 1), ("e", 1)]
    assert abs(sum(r.share for r in rows) - 100.0) < 1e-9


def test_reconciliation_sends_no_table_of_ids_to_every_task(spark):
    """However small sorted ids compress, orders and checks are merged where they lie."""
    orders = spark.range(50).selectExpr("id AS order_id", "'7' AS location_id", "CAST(2 AS DECIMAL(12,2)) AS total")
    checks = spark.range(50).selectExpr("id AS check_id", "id AS order_id")
    paid = spark.range(60).selectExpr(
        "id AS check_id", "'7' AS location_id", "'CAPTURED' AS status", "CAST(2 AS DECIMAL(12,2)) AS total",
        "CAST(0 AS DECIMAL(12,2)) AS refund_amount", "CAST(0 AS DECIMAL(12,2)) AS refund_tip_amount",
    )
    found = payment_reconciliation(orders, checks, paid)
    assert sorted((r["order_id"] is None, r["payments"], int(r["difference"])) for r in found.collect()) == [(False, 1, 0)] * 50 + [(True, 10, -20)]
    assert "BroadcastHashJoin" not in found._jdf.queryExecution().executedPlan().toString()


def test_row_versions_are_not_sorted_by_the_tasks_that_read_files(spark):
    rows = [_order(n % 50, line_no=n, business_day=f"202503{1 + n % 7:02d}", tip=str(n)) for n in range(300)]
    orders = _orders(spark, rows)
    for found in (model.latest_version(orders, ["order_id"]), model.first_row_latest_day(orders, ["order_id"])):
        reading = found._jdf.queryExecution().executedPlan().toString().rsplit("Exchange", 1)[1]
        assert "Sort" not in reading
        assert found.count() == 50
    newest = {r["order_id"]: r["tip"] for r in model.latest_version(orders, ["order_id"]).collect()}
    for order_id, tip in newest.items():
        versions = [r for r in rows if r["order_id"] == order_id]
        assert tip == max(versions, key=lambda r: (r["business_day"], r["line_no"]))["tip"]


def test_submitted_rows_are_counted_in_one_shuffle(spark):
    def table(export, *rows):
        schema = export_schema(EXPORTS[export][1])
        return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)

    day = {"location_id": "7", "business_day": "20250301"}
    exports = model.Exports(
        table("OrderDetails", {**day, "order_id": 1}, {**day, "order_id": 1}, {"location_id": "7", "order_id": 2}),
        table("ItemSelectionDetails", {**day, "item_id": 5, "check_id": 9}, {**day, "check_id": 9}, {**day, "business_day": "20250302"}),
        table("PaymentDetails", {**day, "check_id": 9}, {**day, "check_id": 8}),
        table("ModifiersSelectionDetails"),
        table("TimeEntries", {**day, "employee_id": 3}, {**day, "employee_id": 3}, day),
        table("CashEntries"),
    )
    counts = model.submitted_counts(exports)
    assert "LeftOuter" not in counts._jdf.queryExecution().executedPlan().toString()
    found = {r["business_day"]: {k: n for k, n in r["row_counts"].items() if n} for r in counts.collect()}
    assert found == {
        "20250301": {
            "dim_location": 1, "dim_revenue_center": 1, "dim_menu_item": 2, "dim_employee": 1,
            "fact_order": 2, "fact_check": 2, "fact_payment": 2, "fact_order_item": 2, "fact_time_entry": 3,
        },
        None: {"dim_location": 1},
    }
