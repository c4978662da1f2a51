"""Jobs without an SQL statement: the integrity audit, schema creation and dashboards."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from compare import table_dir
from tillsight.operators import audit, model, sales
from tillsight.operators.typing import order_lines
from tillsight.plans import guests as guest_plans
from tillsight.plans import model as model_plans
from tillsight.plans import reports
from tillsight.plans import warehouse as warehouse_jobs


def test_loaded_rows_are_found_by_table_name(spark):
    root = table_dir("odd")
    rows = {r.table_name: r.row_count for r in warehouse_jobs.create_star_schema(spark, root).collect()}
    orders = spark.read.parquet(f"{root}/order_exports.parquet")
    assert rows["fact_order"] == orders.select("order_id").distinct().count()
    assert rows["dim_location"] == orders.select("location_id").distinct().count()
    assert rows["fact_kitchen_timing"] == 0


def test_performance_report_sections_match_their_jobs(spark):
    root = table_dir("sf0.001")
    report = reports.performance_report(spark, root, preset="all")
    sections = {r.section for r in report.select("section").distinct().collect()}
    assert sections == {
        "kpis", "daily_revenue", "monthly_revenue", "dining_option_mix", "order_source_mix",
        "payment_mix", "top_items", "insight",
    }
    kpis = [json.loads(r.row) for r in report.where(F.col("section") == "kpis").collect()]
    orders = order_lines(spark.read.parquet(f"{root}/order_exports.parquet"))
    want = {r.location_id: r.orders for r in sales.sales_summary(orders).collect()}
    assert {k["location_id"]: k["orders"] for k in kpis} == want


def test_guest_dashboard_holds_every_section(spark):
    root = table_dir("sf0.001")
    board = reports.guest_loyalty_dashboard(spark, root)
    counts = {r.section: r["count"] for r in board.groupBy("section").count().collect()}
    customers = guest_plans.customer_counts(spark, root).first().customers
    assert counts["kpis"] == 1 and counts["customer_counts"] == 1
    assert counts["profiles"] == counts["customer_pages"] == customers
    assert counts["top_items"] <= 5 and counts["recent_orders"] <= 10


@pytest.mark.parametrize("job", [model_plans.menu_leaders, reports.single_day_dashboard])
def test_leaving_older_items_unread_changes_no_result(spark, monkeypatch, job):
    root = table_dir("odd")
    found = sorted(map(str, job(spark, root).collect()))
    monkeypatch.setattr(model, "items_since", lambda exports, start: exports)
    assert found and found == sorted(map(str, job(spark, root).collect()))
