"""Planning aids: staff on the clock per hour, and next week's expected sales."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.columns import money_sum, sum0

FORECAST_DAYS = 7
# One in this many of a store's days, the newest ones, tests its forecast.
WITHHELD_SHARE = 5
# A weekday's mean counts as if the store's overall mean had been seen on this many more such days.
PRIOR_DAYS = 2


def _hour_number(ts: str) -> Column:
    """Whole hours since 1970 on the wall clock, whatever the session's zone."""
    return F.datediff(ts, F.lit("1970-01-01").cast("date")).cast("long") * 24 + F.hour(ts)


def _second_number(ts: str) -> Column:
    return _hour_number(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def hourly_staffing(shifts: DataFrame, orders: DataFrame) -> DataFrame:
    """Staff hours, orders and sales per store and clock hour.

    A shift adds to each hour the part of it that it covers. Shifts without
    both times, or that end before they begin, add nothing; orders without an
    opening time are left out.
    """
    first, last = F.floor(F.col("_in") / 3600), F.floor((F.col("_out") - 1) / 3600)
    worked = (
        shifts.select("location_id", _second_number("clock_in").alias("_in"), _second_number("clock_out").alias("_out"))
        .where(F.col("_out") > F.col("_in"))
        .select("location_id", "_in", "_out", F.explode(F.sequence(first, last)).alias("_hour"))
    )
    covered = F.least("_out", (F.col("_hour") + 1) * 3600) - F.greatest("_in", F.col("_hour") * 3600)
    nothing = F.lit(None).cast("decimal(12,2)")
    staff = worked.select("location_id", "_hour", covered.alias("_seconds"), F.lit(0).alias("_order"), nothing.alias("amount"))
    opened = orders.where(F.col("opened_at").isNotNull()).select(
        "location_id", _hour_number("opened_at").alias("_hour"), F.lit(0).alias("_seconds"), F.lit(1).alias("_order"), "amount"
    )
    per_hour = staff.unionByName(opened).groupBy("location_id", "_hour").agg(
        (F.sum("_seconds") / 3600.0).cast("double").alias("staff_hours"),
        sum0("_order", "bigint").alias("orders"),
        money_sum("amount").alias("sales"),
    )
    start = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return per_hour.select(
        "location_id",
        (start + F.make_dt_interval(F.lit(0), F.col("_hour").cast("int"))).alias("hour"),
        "staff_hours",
        "orders",
        "sales",
        F.try_divide(F.col("sales").cast("double"), F.col("staff_hours")).alias("sales_per_staff_hour"),
    )


def sales_forecast(daily: DataFrame, horizon: int = FORECAST_DAYS) -> DataFrame:
    """Each store's expected gross sales for the coming days, and for withheld past days.

    ``daily`` has one row per location_id and business_date with its gross. The
    forecast of a date is the store's mean for that weekday, drawn towards its
    mean over all days where few such weekdays are known. The newest fifth of
    a store's days is forecast from the days before them and returned with the
    actual gross, so that the error can be measured; coming days have a null
    ``actual`` and learn from every day.
    """
    store = Window.partitionBy("location_id")
    days = daily.select(
        "location_id",
        "business_date",
        "gross",
        (
            F.row_number().over(store.orderBy(F.desc("business_date")))
            <= F.floor(F.count(F.lit(1)).over(store) / WITHHELD_SHARE)
        ).alias("_withheld"),
    )
    weekday = F.weekday("business_date").alias("_weekday")
    # Two forecasts per store: of coming days from all days, of withheld days from the rest.
    known = days.select("location_id", "gross", weekday, F.explode(
        F.when(F.col("_withheld"), F.array(F.lit(True))).otherwise(F.array(F.lit(True), F.lit(False)))
    ).alias("_coming"))
    means = known.groupBy("location_id", "_coming").agg(F.avg(F.col("gross").cast("double")).alias("_mean"))
    weekdays = known.groupBy("location_id", "_coming", "_weekday").agg(
        F.sum("gross").cast("double").alias("_sum"), F.count(F.lit(1)).alias("_days")
    )
    newest = daily.groupBy("location_id").agg(F.max("business_date").alias("_newest"))
    coming = newest.select(
        "location_id",
        F.explode(F.sequence(F.date_add("_newest", 1), F.date_add("_newest", horizon))).alias("business_date"),
        F.lit(None).cast("decimal(22,2)").alias("actual"),
        F.lit(True).alias("_coming"),
    )
    withheld = days.where("_withheld").select(
        "location_id", "business_date", F.col("gross").cast("decimal(22,2)").alias("actual"), F.lit(False).alias("_coming")
    )
    expected = (F.coalesce("_sum", F.lit(0.0)) + PRIOR_DAYS * F.col("_mean")) / (F.coalesce("_days", F.lit(0)) + PRIOR_DAYS)
    return (
        coming.unionByName(withheld)
        .withColumn("_weekday", F.weekday("business_date"))
        .join(means, ["location_id", "_coming"])
        .join(weekdays, ["location_id", "_coming", "_weekday"], "left")
        .select("location_id", "business_date", "actual", F.greatest(expected, F.lit(0.0)).alias("forecast"))
    )
