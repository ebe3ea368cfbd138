"""Hand-worked cases of the planning-cycle jobs."""

import datetime as dt

import pytest

from plandesk.operators import cycle, derive
from plandesk.plans import cycle as jobs
from plandesk.sources import tables
from tests.builders import skus, table

PLAN = {"sku_id": "S1", "key_account_id": "A1", "version_id": "LATEST_EST"}


@pytest.mark.parametrize(
    "column,text,value",
    [
        ("fiscal_month", " +07 ", 7),
        ("fiscal_month", "7.0", None),
        ("fiscal_year", "9" * 30, None),
        ("sell_in_units", "1.2e3", 1200.0),
        ("sell_in_units", "5d", None),
        ("sell_in_units", "NaN", None),
        ("sell_in_units", "1e999", None),
        ("loaded_at", "2026-06-31 06:00:00 UTC", None),
        ("loaded_at", "2026-07-14 06:00:00", None),
    ],
)
def test_text_reads_only_when_plainly_written(spark, column, text, value):
    names = [f.name for f in tables.schema("fact_financial_plan").fields]
    row = {"record_id": "r", column: text}
    raw = spark.createDataFrame([[row.get(n, "") for n in names]], ", ".join(f"{n} STRING" for n in names))
    got = tables.classify_rows(raw, "fact_financial_plan").first()
    assert (got["reason"], got[column]) == (None if value else "bad_value", value)
    assert got["raw"][column] == text


def test_overlapping_promotions_add_their_share_of_the_month(spark):
    plan = table(spark, "fact_financial_plan", [
        {**PLAN, "record_id": "a", "fiscal_year": 2026, "fiscal_month": 6, "stat_forecast_units": 300.0},
        {**PLAN, "record_id": "b", "fiscal_year": 2026, "fiscal_month": 7, "manual_override_units": 5.0},
    ])
    promotion = {"sku_id": "S1", "key_account_id": "A1", "expected_lift_pct": 0.2}
    promotions = table(spark, "dim_promotion", [
        {**promotion, "promotion_id": "half", "start_date": dt.date(2026, 6, 16), "end_date": dt.date(2026, 6, 30)},
        {**promotion, "promotion_id": "endless", "start_date": dt.date(2026, 6, 1), "end_date": dt.date(9999, 1, 1)},
        {**promotion, "promotion_id": "reversed", "start_date": dt.date(2026, 6, 9), "end_date": dt.date(2026, 6, 1)},
        {**promotion, "promotion_id": "open", "start_date": dt.date(2026, 6, 9)},
    ])
    a, b = cycle.apply_promotions(plan, promotions, skus(spark, "S1")).orderBy("record_id").collect()
    assert (a.promotions, a.promo_uplift_units, a.total_forecast_units) == (2, pytest.approx(90), pytest.approx(390))
    assert a.total_forecast_dollars == pytest.approx(975)
    assert (b.promotions, b.promo_uplift_units, b.total_forecast_units) == (1, None, None)


def test_promotions_on_an_empty_plan(spark):
    empty = table(spark, "fact_financial_plan", [])
    assert cycle.apply_promotions(empty, table(spark, "dim_promotion", []), skus(spark, "S1")).count() == 0


def test_forecasts_miss_events_outside_the_launch_year(spark):
    actuals = table(spark, "fact_financial_plan", [
        {**PLAN, "fiscal_year": 2023, "fiscal_month": month, "sell_in_units": 200.0} for month in (1, 2, 3)
    ])
    events = spark.createDataFrame(
        [(1, "S1", 2023, 1, 2.5, ["A1"]), (2, "S1", 2023, 2, 2.0, ["A1"])],
        "priority INT, sku_id STRING, year INT, month INT, multiplier DOUBLE, accounts ARRAY<STRING>",
    )

    def forecasts(launch):
        rows = derive.lag_snapshots(actuals, skus(spark, "S1", launch_date=launch), lags=1, events=events)
        return [round(r.forecast_units) for r in rows.orderBy("fiscal_month").collect()]

    assert forecasts(dt.date(2020, 1, 1)) == [90, 200, 200]
    assert forecasts(dt.date(2023, 1, 1)) == [240, 240, 240]


def test_freezing_again_replaces_only_its_date(spark, root, scratch):
    may, june = dt.date(2026, 5, 1), dt.date(2026, 6, 1)
    rows = jobs.freeze_latest_estimate(spark, root, may, scratch).count()
    for _ in range(2):
        jobs.freeze_latest_estimate(spark, root, june, scratch)
    stored = tables.read_written(spark, scratch, "fact_forecast_snapshot")
    assert stored.where(stored.snapshot_date == may).count() == rows > 0
    assert stored.count() == stored.select("record_id").distinct().count() > rows


def test_audit_names_all_problems_in_order(spark):
    sku = table(spark, "dim_sku", [
        {"sku_id": "S1", "sku_name": "Red  Cup", "division_id": "D1", "brand_id": "B1", "category_id": "C1",
         "major_category_id": "M1", "unit_price": 1.0, "launch_date": dt.date(2020, 1, 1), "is_new_sku": False},
        {"sku_id": "S2", "sku_name": " red\tcup ", "division_id": "D9", "brand_id": "B1", "category_id": "C1",
         "major_category_id": "M1", "unit_price": 0.0, "launch_date": dt.date(2020, 1, 1), "is_new_sku": False},
    ])
    found = cycle.audit_sku_master(
        sku,
        table(spark, "dim_division", [{"division_id": "D1"}]),
        table(spark, "dim_brand", [{"brand_id": "B1", "division_id": "D1"}]),
        table(spark, "dim_category", [{"category_id": "C1", "major_category_id": "M1"}]),
    )
    assert [tuple(r) for r in found.orderBy("sku_id").collect()] == [
        ("S1", "", None),
        ("S2", "unknown_division, brand_division, missing_price, duplicate_name", "S1"),
    ]
