"""The 4-4-5 calendar and split weeks, checked on hand-worked dates."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from plandesk.functions.fiscal import fiscal_fields, fiscal_period_name, split_week_fields
from plandesk.operators.calendar import assign_fiscal_period, fiscal_calendar


def _fields(spark, day, week53="reference"):
    df = spark.createDataFrame([(dt.date.fromisoformat(day),)], "d DATE")
    f = fiscal_fields(F.col("d"), week53)
    row = df.select(
        fiscal_period_name(f).alias("label"),
        f["fiscal_weeks_in_month"].alias("weeks"),
        f["fiscal_fallback"].alias("fallback"),
    ).first()
    return row["label"], row["weeks"], row["fallback"]


@pytest.mark.parametrize(
    "day,label",
    [
        ("2024-02-05", "FY2024-Q1-P01-W01"),
        ("2024-02-04", "FY2023-Q4-P12-W52"),
        ("2024-04-29", "FY2024-Q1-P03-W13"),
        ("2024-05-06", "FY2024-Q2-P04-W14"),
        ("2022-01-31", "FY2022-Q1-P01-W01"),
        ("2022-02-01", "FY2022-Q1-P02-W01"),
    ],
)
def test_reference_labels(spark, day, label):
    assert _fields(spark, day)[0] == label


def test_445_pattern(spark):
    assert _fields(spark, "2024-04-29")[1] == 5
    assert _fields(spark, "2024-05-06")[1] == 4


@pytest.mark.parametrize("day", ["2022-01-31", "2022-02-01"])
def test_week_53_extend(spark, day):
    label, weeks, fallback = _fields(spark, day, "extend")
    assert label == "FY2021-Q4-P12-W53"
    assert weeks == 6 and fallback is False


def test_week_53_reference_falls_back(spark):
    assert _fields(spark, "2022-01-31")[2] is True
    assert _fields(spark, "2024-02-05")[2] is False


def test_bad_mode_rejected(spark):
    with pytest.raises(ValueError):
        fiscal_fields(F.col("d"), "other")


@pytest.mark.parametrize("day", ["2024-04-29", "2024-12-30", "2024-05-01"])
def test_split_week(spark, day):
    df = spark.createDataFrame([(dt.date.fromisoformat(day),)], "d DATE")
    s = split_week_fields(F.col("d"))
    row = df.select(
        s["prior_month_days"].alias("p"),
        s["current_month_days"].alias("c"),
        s["proration_factor"].alias("f"),
        s["is_partial_week"].alias("partial"),
    ).first()
    assert (row.p, row.c, row.f, row.partial) == (2, 5, 0.714286, True)


def test_whole_week(spark):
    df = spark.createDataFrame([(dt.date(2024, 5, 6),)], "d DATE")
    s = split_week_fields(F.col("d"))
    row = df.select(s["prior_month_days"], s["current_month_days"], s["proration_factor"]).first()
    assert tuple(row) == (0, 7, 1.0)


def test_null_date_gives_null_fields(spark):
    df = spark.createDataFrame([("p1", None)], "promotion_id STRING, start_date DATE")
    row = assign_fiscal_period(df, "start_date").first()
    assert row.fiscal_year is None and row.fiscal_week is None


def test_calendar_covers_every_day_once(spark):
    cal = fiscal_calendar(spark, "2019-01-01", "2026-12-31")
    assert cal.count() == 2922
    assert cal.select("date_id").distinct().count() == 2922
    row = cal.where(F.col("date_id") == F.lit("2024-04-29").cast("date")).first()
    assert row.fiscal_period_name == "FY2024-Q1-P03-W13"
    assert row.fiscal_445_pattern == "5"
    assert row.partial_week_proration_factor == 0.714286
    fallback = cal.where(F.col("date_id") == F.lit("2022-01-31").cast("date")).first()
    assert fallback.partial_week_proration_factor == 1.0
    assert fallback.is_partial_week is False


def test_extended_years_have_52_or_53_weeks(spark):
    cal = fiscal_calendar(spark, "2019-02-04", "2026-02-01", week53="extend")
    days = {r.fiscal_year: r.n for r in cal.groupBy("fiscal_year").agg(F.count("*").alias("n")).collect()}
    assert set(days) == set(range(2019, 2026))
    assert set(days.values()) <= {364, 371}
    assert days[2021] == 371
