"""Properties of the load and the reports that must hold on any input."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import functions as F

from compare import table_dir
from tillsight.operators import sales
from tillsight.operators.model import Exports
from tillsight.operators.typing import order_lines


LOADED_AT = dt.datetime(2026, 1, 1)


def test_a_mix_sums_to_gross_sales_minus_its_null_key_rows(spark):
    orders = order_lines(spark.read.parquet(f"{table_dir('odd')}/order_exports.parquet"))
    gross = {r.location_id: r.gross for r in sales.sales_summary(orders).collect()}
    for key, mix in (("dining_option", sales.dining_option_mix), ("order_source", sales.order_source_mix)):
        keyed = {r.location_id: r.s for r in mix(orders).groupBy("location_id").agg(F.sum("sales").alias("s")).collect()}
        null_rows = {
            r.location_id: r.s
            for r in orders.where(F.col(key).isNull())
            .groupBy("location_id")
            .agg(F.coalesce(F.sum("amount"), F.lit(0)).alias("s"))
            .collect()
        }
        for store, total in gross.items():
            assert keyed.get(store, 0) + null_rows.get(store, 0) == total, (key, store)


def test_results_do_not_depend_on_partitioning(spark):
    raw = spark.read.parquet(f"{table_dir('odd')}/order_exports.parquet")
    once = sales.server_performance(order_lines(raw))
    spread = sales.server_performance(order_lines(raw.repartition(13, "order_id")))
    assert once.exceptAll(spread).count() == 0 and spread.exceptAll(once).count() == 0
