"""Plan derivations on hand-worked rows."""

import datetime as dt

from pyspark.sql import functions as F

from plandesk.operators import derive
from tests.builders import skus, table


def _plan(spark, rows):
    base = {"sku_id": "S1", "key_account_id": "A1", "fiscal_year": 2024, "fiscal_month": 4, "version_id": "LATEST_EST"}
    return table(spark, "fact_financial_plan", [{**base, **r} for r in rows])


def test_compose_forecast(spark):
    df = _plan(
        spark,
        [
            {"record_id": "a", "stat_forecast_units": 100.0, "manual_override_units": -15.0, "promo_uplift_units": 0.0},
            {"record_id": "b", "stat_forecast_units": 10.0, "manual_override_units": -15.0},
            {"record_id": "c", "stat_forecast_units": None, "manual_override_units": 5.0},
        ],
    )
    out = {r.record_id: r for r in derive.compose_forecast(df, skus(spark, "S1", unit_price=2.5)).collect()}
    assert (out["a"].total_forecast_units, out["a"].total_forecast_dollars) == (85.0, 212.5)
    assert out["b"].total_forecast_units == 0.0
    assert out["c"].total_forecast_units is None


def test_weeks_of_supply(spark):
    plan = _plan(
        spark,
        [
            {"record_id": "m1", "inventory_on_hand_units": 150.0, "sell_in_units": 100.0},
            {"record_id": "m2", "inventory_on_hand_units": 3.0, "sell_in_units": 2.0},
            {"record_id": "m3", "inventory_on_hand_units": 3.0, "sell_in_units": None},
        ],
    )
    pos = table(spark, "fact_pos_weekly", [{"record_id": "w1", "inventory_on_hand_units": 5.0, "pos_units": 0.0}])
    got = {(r.grain, r.record_id): r.weeks_of_supply for r in derive.weeks_of_supply(plan, pos).collect()}
    assert got == {("monthly", "m1"): 6.0, ("monthly", "m2"): 3.0, ("monthly", "m3"): None, ("weekly", "w1"): 50.0}


def test_monthly_to_weekly_april_2024(spark):
    df = _plan(spark, [{"sell_in_units": 430.0}])
    rows = derive.monthly_to_weekly(df, skus(spark, "S1")).collect()
    assert [r.units for r in rows] == [100.0] * 5
    assert sorted(r.date_id for r in rows)[0] == dt.date(2024, 4, 1)
    assert [r.is_partial_week for r in sorted(rows, key=lambda r: r.date_id)] == [False] * 4 + [True]


def test_monthly_to_weekly_starts_at_launch(spark):
    df = _plan(spark, [{"sell_in_units": 43.0}])
    rows = derive.monthly_to_weekly(df, skus(spark, "S1", launch_date=dt.date(2024, 4, 16))).collect()
    assert sorted(r.date_id.day for r in rows) == [22, 29]


def test_lag_snapshot_dates_and_launch_bias(spark):
    df = _plan(spark, [{"fiscal_year": 2024, "fiscal_month": 2, "sell_in_units": 10.0}])
    out = derive.lag_snapshots(df, skus(spark, "S1", launch_date=dt.date(2024, 1, 1)))
    lag3 = out.where(F.col("version_id") == "LAG3").first()
    assert lag3.snapshot_date == dt.date(2023, 11, 1) and lag3.forecast_units == 12.0
    assert out.count() == 10


def test_seed_versions_budget_bias(spark):
    df = _plan(spark, [{"fiscal_year": 2024, "sell_in_units": 100.0}, {"fiscal_year": 2023, "sell_in_units": 0.0}])
    out = {r.version_id: r.stat_forecast_units
           for r in derive.seed_plan_versions(df, skus(spark, "S1", launch_date=dt.date(2024, 3, 1))).collect()}
    assert out["BUDGET"] == 120.0 and out["LE1"] == 100.0 and len(out) == 6


def test_lifecycle_curves(spark):
    grid = spark.createDataFrame(
        [("S1", 2023, 12), ("S1", 2024, 1), ("S1", 2025, 1), ("S1", 2029, 1), ("S2", 2029, 1)],
        "sku_id STRING, fiscal_year BIGINT, fiscal_month BIGINT",
    )
    sku = skus(spark, "S1", "S2", launch_date=dt.date(2024, 1, 1))
    scale = spark.createDataFrame([("S1", 0.45), ("S2", 0.80)], "sku_id STRING, scale DOUBLE")
    out = derive.lifecycle_ramp(grid, sku, {"DIV-01": "launch_decay"}, scale).collect()
    got = {(r.sku_id, r.fiscal_year): round(r.multiplier, 6) for r in out}
    assert got == {("S1", 2023): 0.0, ("S1", 2024): 1.8, ("S1", 2025): 0.692, ("S1", 2029): 0.35, ("S2", 2029): 0.7}


def test_volume_tier_first_match(spark):
    rules = [(2, "prefix", "TDL-", 0.8), (1, "exact", "TDL-0000001", 1.0), (3, "substring", "00001", 0.6)]
    sku = skus(spark, "TDL-0000001", "TDL-0000009", "ABC-0000012", "tdl-0000003")
    got = {r.sku_id: (r.scale, r.priority) for r in derive.volume_tier(sku, rules).collect()}
    assert got == {
        "TDL-0000001": (1.0, 1),
        "TDL-0000009": (0.8, 2),
        "ABC-0000012": (0.6, 3),
        "tdl-0000003": (0.45, None),
    }


def test_event_uplift_priority(spark):
    grid = spark.createDataFrame(
        [("S1", "KA-001", 2023, 11), ("S1", "KA-003", 2023, 11), ("S1", "KA-009", 2023, 11)],
        "sku_id STRING, key_account_id STRING, fiscal_year BIGINT, fiscal_month BIGINT",
    )
    events = spark.createDataFrame(
        [(1, "S1", 2023, 11, 2.5, ["KA-001", "KA-002"]), (2, "S1", 2023, 11, 1.5, ["KA-001", "KA-003"])],
        "priority INT, sku_id STRING, year INT, month INT, multiplier DOUBLE, accounts ARRAY<STRING>",
    )
    got = {r.key_account_id: r.multiplier for r in derive.event_uplift(grid, events).collect()}
    assert got == {"KA-001": 2.5, "KA-003": 1.5, "KA-009": 1.0}


def test_expand_promotions_dates_and_ids(spark):
    templates = spark.createDataFrame(
        [(1, "Winter", "TPR", "KA-1", 1, 2, 0.2), (2, "Holiday", "Feature", "KA-2", 11, 12, 0.3)],
        "template_order INT, name STRING, promotion_type STRING, key_account_id STRING, "
        "start_month INT, end_month INT, expected_lift_pct DOUBLE",
    )
    template_skus = spark.createDataFrame(
        [(1, 1, "A"), (1, 2, "B"), (2, 1, "A")], "template_order INT, sku_order INT, sku_id STRING"
    )
    out = {r.promotion_id: r for r in derive.expand_promotions(templates, template_skus, [2024, 2025]).collect()}
    assert sorted(out) == [f"PROMO-{i:04d}" for i in range(1, 7)]
    assert out["PROMO-0001"].end_date == dt.date(2024, 2, 28) and out["PROMO-0002"].sku_id == "B"
    assert out["PROMO-0003"].end_date == dt.date(2024, 12, 30)
    assert out["PROMO-0004"].promotion_name == "Winter 2025"


def test_channel_availability(spark):
    df = _plan(
        spark,
        [
            {"record_id": "before", "fiscal_year": 2022, "fiscal_month": 6, "total_forecast_units": 9.0},
            {"record_id": "after", "fiscal_year": 2022, "fiscal_month": 7, "total_forecast_units": 9.0},
        ],
    )
    sku = skus(spark, "S1", division_id="DIV-04")
    acct = table(spark, "dim_key_account", [{"key_account_id": "A1", "key_account_name": "a", "customer_group_id": "g", "channel_type_id": "CHN-02"}])
    out = {r.record_id: (r.is_open, r.gated_units) for r in derive.channel_availability(df, sku, acct, [("DIV-04", "CHN-02", "2022-07-01")]).collect()}
    assert out == {"before": (False, 0.0), "after": (True, 9.0)}


def test_assortment_rules(spark):
    sku = skus(spark, "S1", division_id="D1").unionByName(skus(spark, "S2", division_id="D2"))
    acct = table(
        spark,
        "dim_key_account",
        [
            {"key_account_id": "A1", "key_account_name": "a", "customer_group_id": "g", "channel_type_id": "C1"},
            {"key_account_id": "A2", "key_account_name": "b", "customer_group_id": "g", "channel_type_id": "C1"},
            {"key_account_id": "A3", "key_account_name": "c", "customer_group_id": "g", "channel_type_id": "C2"},
        ],
    )
    rules = derive.assortment_rules(spark, [("D1", "C1", None), ("D1", None, "A1"), ("D2", None, "A3")])
    got = sorted(tuple(r) for r in derive.build_assortment(sku, acct, rules).collect())
    assert got == [("S1", "A1"), ("S1", "A2"), ("S2", "A3")]


def test_demand_baseline_drivers(spark):
    pairs = spark.createDataFrame([("S1", "A1")], "sku_id STRING, key_account_id STRING")
    sku = skus(spark, "S1", launch_date=dt.date(2022, 3, 1), category_id="C1", division_id="D1")
    acct = table(spark, "dim_key_account", [{"key_account_id": "A1", "key_account_name": "a", "customer_group_id": "g", "channel_type_id": "CH"}])
    base = spark.createDataFrame([("A1", 100.0)], "key_account_id STRING, base_units DOUBLE")
    season = spark.createDataFrame([("C1", [1.0, 1.0, 1.5])], "category_id STRING, month_multipliers ARRAY<DOUBLE>")
    growth = spark.createDataFrame([("D1", 0.1)], "division_id STRING, growth_rate DOUBLE")
    events = spark.createDataFrame(
        [(1, "S1", 2022, 4, 2.0, ["A1"])],
        "priority INT, sku_id STRING, year INT, month INT, multiplier DOUBLE, accounts ARRAY<STRING>",
    )
    out = derive.demand_baseline(
        pairs, sku, (2022, 2), (2022, 5), account=acct, account_base=base, seasonality=season,
        division_growth=growth, events=events, openings=[("D1", "CH", "2022-05-01")],
    )
    got = {r.fiscal_month: round(r.baseline_units, 6) for r in out.collect()}
    # 100 x 1.1^2 growth from 2020; before launch 0; channel closed until May.
    assert got == {2: 0.0, 3: 0.0, 4: 0.0, 5: 121.0}
    open_now = derive.demand_baseline(
        pairs, sku, (2022, 3), (2022, 4), account_base=base, seasonality=season,
        division_growth=growth, events=events,
    )
    got = {r.fiscal_month: round(r.baseline_units, 6) for r in open_now.collect()}
    assert got == {3: 181.5, 4: 242.0}
