"""Typing and formatting rules on small hand-made rows, odd values included."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillsight.functions.formatting import dollars_cents, dollars_whole, minute_label, plain_fixed
from tillsight.functions.parse import (
    count_entries,
    nullify,
    to_flag,
    to_money,
    to_seconds,
    to_wallclock,
    to_whole,
)


def _one_column(spark, values, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_money_rule(spark):
    values = ["57.85", " -3.00 ", "1,204.50", "N/A", "", None, "$4.00", "1.005", "-1.005", "12", "abc", "9" * 12]
    got = _one_column(spark, values, to_money)
    assert got == [
        Decimal("57.85"),
        Decimal("-3.00"),
        None,
        None,
        None,
        None,
        None,
        Decimal("1.01"),
        Decimal("-1.01"),
        Decimal("12.00"),
        None,
        None,
    ]


def test_whole_numbers(spark):
    got = _one_column(spark, ["2", "2.0", "2.5", "4, 9", " 7 ", "-1", "", "99999999999"], to_whole)
    assert got == [2, 2, None, None, 7, -1, None, None]


def test_wall_clock_times_ignore_the_session_zone(spark):
    # The session runs in America/Los_Angeles, where 2025-03-09 02:30 does not exist.
    values = [
        "3/9/25 2:30 AM",
        "1/13/2025 3:27 PM",
        "2/30/25 1:00 PM",
        "12/31/24 12:05 AM",
        "12/31/24 12:05 PM",
        "2025-02-09 11:23:00",
        " 2/9/25 11:23 AM ",
        "13/1/25 1:00 PM",
        "2/9/25 13:00 PM",
        "None",
        None,
    ]
    got = _one_column(spark, values, to_wallclock)
    assert got == [
        dt.datetime(2025, 3, 9, 2, 30),
        dt.datetime(2025, 1, 13, 15, 27),
        None,
        dt.datetime(2024, 12, 31, 0, 5),
        dt.datetime(2024, 12, 31, 12, 5),
        dt.datetime(2025, 2, 9, 11, 23),
        dt.datetime(2025, 2, 9, 11, 23),
        None,
        None,
        None,
        None,
    ]


def test_flags(spark):
    values = [" TRUE ", "\ttrue", "false ", "FALSE", "yes", "1", "", None, "Yes"]
    assert _one_column(spark, values, to_flag) == [True, True, False, False, None, None, None, None, None]


def test_durations(spark):
    values = ["00:43:33", "25:61:00", "1:02", "NONE", "", "1:2:3:4", "a:b:c", "-1:00:00", None]
    assert _one_column(spark, values, to_seconds) == [2613, 93660, None, None, None, None, None, -3600, None]


def test_null_tokens_are_exact(spark):
    values = ["None", "NONE", "nan", "NaN", "", " ", "#N/A", "null", "Null"]
    assert _one_column(spark, values, nullify) == [None, "NONE", None, None, None, " ", None, None, "Null"]


def test_check_lists(spark):
    got = _one_column(spark, ["3", "4, 9", "12, 512, 7", None], count_entries)
    assert got == [1, 2, 3, None]


def test_currency_labels(spark):
    df = spark.createDataFrame(
        [(1, Decimal("2.50")), (2, Decimal("-1234.50")), (3, None), (4, Decimal("1234567.49")), (5, Decimal("3.50"))],
        "i int, v decimal(12,2)",
    )
    rows = df.orderBy("i").select(dollars_whole("v"), dollars_cents("v")).collect()
    assert [r[0] for r in rows] == ["$2", "$-1,234", "$0", "$1,234,567", "$4"]
    assert [r[1] for r in rows] == ["$2.50", "$-1,234.50", "", "$1,234,567.49", "$3.50"]


def test_fixed_decimals_round_half_up(spark):
    df = spark.createDataFrame([(12.25,), (0.5,), (15.612,), (None,)], "v double")
    assert [r[0] for r in df.select(plain_fixed("v", 1)).collect()] == ["12.3", "0.5", "15.6", None]


def test_minute_label(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 2, 9, 15, 7),), (None,)], "v timestamp_ntz")
    assert [r[0] for r in df.select(minute_label("v")).collect()] == ["2025-02-09 15:07", None]


@pytest.mark.parametrize("text", ["02/09/25 11:23 AM", "2/9/2025 11:23 am"])
def test_time_variants(spark, text):
    assert _one_column(spark, [text], to_wallclock) == [dt.datetime(2025, 2, 9, 11, 23)]


def test_wall_clock_text_keeps_its_minute_in_any_zone(spark):
    # The session's zone skips from 2:00 to 3:00 on this night.
    rows = spark.createDataFrame([("3/9/25 2:30 AM",), ("2025-01-01 10:00:59",), ("2025-01-01 10:00:60",)], "t string")
    assert [r[0] for r in rows.select(minute_label(to_wallclock("t"))).collect()] == ["2025-03-09 02:30", "2025-01-01 10:00", None]
