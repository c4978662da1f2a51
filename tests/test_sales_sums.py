"""Reports from stored sums equal those from the lines, also after corrections."""

from __future__ import annotations

from dataclasses import replace

from compare import as_multiset, table_dir
from pyspark.sql import functions as F

from tillsight.operators import sales
from tillsight.operators.model import Exports
from tillsight.operators.typing import order_lines, payment_lines
from tillsight.plans import sales_sums
from tillsight.sources.tables import Tables


def assert_reports_agree(spark, exports, store):
    orders, payments = sales_sums.stored_sums(spark, store)
    lines = order_lines(exports.orders)
    pairs = [(sales_sums.summary_of_sums(orders), sales.sales_summary(lines)), (sales.payment_mix(payments), sales.payment_mix(payment_lines(exports.payments)))]
    pairs += [(report(orders), report(lines)) for report in (sales.dining_option_mix, sales.order_source_mix, sales.daily_revenue, sales.monthly_revenue)]
    for found, wanted in pairs:
        assert found.columns == wanted.columns
        assert as_multiset(found.collect()) == as_multiset(wanted.collect())


def test_reports_agree_before_and_after_a_correction(spark, scratch):
    exports = Exports.from_tables(Tables(spark, table_dir("odd")))
    sales_sums.update_sums(spark, exports, scratch)
    assert_reports_agree(spark, exports, scratch)

    days = [r[0] for r in exports.orders.where("business_day IS NOT NULL").select("business_day").distinct().orderBy("business_day").collect()]
    gone, changed = days[0][:6], days[-1]
    # Made-up correction: one day's amounts change, and the first month has no orders any more.
    amount = F.when(F.col("business_day") == changed, "7.25").otherwise(F.col("amount"))
    corrected = replace(exports, orders=exports.orders.where(~F.col("business_day").startswith(gone)).withColumn("amount", amount))
    sales_sums.update_sums(spark, corrected, scratch, spark.createDataFrame([(days[0],), (changed,)], "business_day string"))
    assert_reports_agree(spark, corrected, scratch)
