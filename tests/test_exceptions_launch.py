"""Exception flags and new-product stocking on hand-worked rows."""

import datetime as dt

from plandesk.operators import exceptions, launch
from tests.builders import skus, table


def _plan(spark, rows):
    base = {"fiscal_year": 2024, "fiscal_month": 1, "version_id": "LATEST_EST", "key_account_id": "A1"}
    return table(spark, "fact_financial_plan", [{**base, **r} for r in rows])


def test_override_and_stock_risk_flags(spark):
    cases = [(100.0, 110.0, 0), (100.0, 111.0, 1), (100.0, 89.0, 1), (0.0, 50.0, 0), (None, 50.0, 0)]
    df = _plan(
        spark,
        [{"sku_id": f"S{i}", "stat_forecast_units": s, "total_forecast_units": t, "weeks_of_supply": 10.0}
         for i, (s, t, _) in enumerate(cases)],
    )
    sku = skus(spark, *[f"S{i}" for i in range(len(cases))], is_new_sku=True)
    got = {r.sku_id: r.override_flag for r in exceptions.plan_exceptions(df, sku, 2024).collect()}
    assert got == {f"S{i}": flag for i, (_, _, flag) in enumerate(cases)}


def test_stock_risk_any_account_and_average(spark):
    df = _plan(
        spark,
        [
            {"sku_id": "S1", "key_account_id": "A1", "weeks_of_supply": 3.0},
            {"sku_id": "S1", "key_account_id": "A2", "weeks_of_supply": 9.0},
            {"sku_id": "S2", "weeks_of_supply": 4.0},
            {"sku_id": "S3", "weeks_of_supply": 3.99},
            {"sku_id": "S4", "weeks_of_supply": None},
        ],
    )
    out = {r.sku_id: r for r in exceptions.plan_exceptions(df, skus(spark, "S1", "S2", "S3", "S4"), 2024).collect()}
    assert set(out) == {"S1", "S3"}
    assert out["S1"].stock_risk_flag == 1 and out["S1"].avg_wos == 6.0


def test_row_flags_band_and_high_error_never_false(spark):
    totals = [120.0, 121.0, 80.0, 79.0]
    df = _plan(
        spark,
        [{"sku_id": "S1", "fiscal_month": i + 1, "stat_forecast_units": 100.0, "total_forecast_units": t}
         for i, t in enumerate(totals)],
    )
    high = table(spark, "dim_sku", [{"sku_id": "OTHER"}]).select("sku_id")
    out = sorted(exceptions.exception_detail(df, skus(spark, "S1"), high).collect(), key=lambda r: r.fiscal_month)
    assert [r.manual_override_flag for r in out] == [False, True, False, True]
    assert all(r.high_error_flag is None for r in out)
    flagged = exceptions.exception_detail(df, skus(spark, "S1"), high.unionByName(skus(spark, "S1").select("sku_id")))
    assert all(r.high_error_flag is True for r in flagged.collect())


def test_flagged_total_counts_before_the_cut(spark):
    df = _plan(
        spark,
        [{"sku_id": f"S{i:02d}", "weeks_of_supply": 1.0} for i in range(25)]
        + [{"sku_id": "NEW", "weeks_of_supply": 10.0}],
    )
    sku = skus(spark, *[f"S{i:02d}" for i in range(25)]).unionByName(skus(spark, "NEW", is_new_sku=True))
    out = exceptions.flagged_exceptions(exceptions.plan_exceptions(df, sku, 2024), 20).collect()
    assert len(out) == 20 and {r.flagged_total for r in out} == {25}
    assert [r.position for r in sorted(out, key=lambda r: r.position)] == list(range(1, 21))


def _averages(spark, values):
    return spark.createDataFrame(list(values.items()), "sku_id STRING, avg_monthly_units DOUBLE")


def test_recommendation_max_and_median(spark):
    sku = (
        skus(spark, "E1", "E2", "E3", subcategory_id="SUB-A")
        .unionByName(skus(spark, "N1", subcategory_id="SUB-A", is_new_sku=True))
        .unionByName(skus(spark, "N2", subcategory_id="SUB-B", is_new_sku=True))
    )
    avgs = _averages(spark, {"E1": 10.0, "E2": 20.0, "E3": 90.0})
    best = {r.sku_id: (r.comparables, r.recommended_units) for r in launch.stocking_recommendation(sku, avgs).collect()}
    mid = {r.sku_id: r.recommended_units for r in launch.stocking_recommendation(sku, avgs, "median").collect()}
    assert best == {"N1": (3, 90.0), "N2": (0, None)}
    assert mid == {"N1": 20.0, "N2": None}
    even = launch.stocking_recommendation(sku, _averages(spark, {"E1": 10.0, "E2": 20.0}), "median")
    assert {r.sku_id: r.recommended_units for r in even.collect()}["N1"] == 15.0


def test_zero_recommendation_is_none(spark):
    sku = skus(spark, "E1").unionByName(skus(spark, "N1", is_new_sku=True))
    out = launch.stocking_recommendation(sku, _averages(spark, {"E1": 0.0})).first()
    assert out.recommended_units is None and out.comparables == 1


def test_supply_risk_uses_last_month_accounts(spark):
    coverage = spark.createDataFrame(
        [("N1", 1, 300.0, 5), ("N1", 2, 300.0, 2), ("N2", 1, 500.0, 3)],
        "sku_id STRING, fiscal_month BIGINT, forecast_units DOUBLE, account_count BIGINT",
    )
    got = {r.sku_id: r.at_risk for r in launch.supply_risk(coverage).collect()}
    assert got == {"N1": True, "N2": False}


def test_top_comparables_per_new_sku(spark):
    existing = [f"E{i}" for i in range(8)]
    sku = skus(spark, *existing).unionByName(skus(spark, "N1", is_new_sku=True))
    avgs = _averages(spark, {e: float(i) for i, e in enumerate(existing)})
    out = launch.comparables_per_new_sku(sku, avgs, k=5).collect()
    assert [(r.comparable_sku_id, r.rank) for r in sorted(out, key=lambda r: r.rank)] == [
        ("E7", 1), ("E6", 2), ("E5", 3), ("E4", 4), ("E3", 5)
    ]


def test_unknown_new_flag_is_neither(spark):
    sku = skus(spark, "E1").unionByName(skus(spark, "U1", is_new_sku=None, launch_date=dt.date(2024, 1, 1)))
    assert launch.new_skus(sku).count() == 0
    assert [r.sku_id for r in launch.comparable_pool(sku, _averages(spark, {"E1": 1.0, "U1": 2.0})).collect()] == ["E1"]


def test_exact_median_matches_brute_force(spark):
    import random
    import statistics

    rng = random.Random(7)
    sizes = {"big": 60000, "even": 10, "odd": 7, "one": 1, "ties": 999}
    rows = [
        (g, float(rng.randint(0, 20)) if g == "ties" else rng.random() * 1000)
        for g, n in sizes.items()
        for _ in range(n)
    ]
    df = spark.createDataFrame(rows, "g STRING, v DOUBLE")
    got = {r.g: r._median for r in launch._exact_median(df, "g", "v").collect()}
    for g in sizes:
        assert abs(got[g] - statistics.median(v for gg, v in rows if gg == g)) < 1e-9, g
