"""Plan summaries, rankings and version reconciliation on hand-worked cases."""

from plandesk.operators import plan, reconcile
from plandesk.sources.warehouse import Warehouse
from tests.builders import accounts, skus, table, versions


def _rows(spark, rows):
    base = {"key_account_id": "A1", "fiscal_year": 2024, "fiscal_month": 1}
    return table(spark, "fact_financial_plan", [{**base, **r} for r in rows])


def test_waterfall_uses_previous_present_version(spark):
    df = _rows(
        spark,
        [
            {"sku_id": "S1", "version_id": "BUDGET", "total_forecast_units": 100.0},
            {"sku_id": "S1", "version_id": "LE1", "total_forecast_units": 90.0},
            {"sku_id": "S1", "version_id": "LATEST_EST", "total_forecast_units": 120.0},
            {"sku_id": "S1", "version_id": "LE2", "total_forecast_units": None},
        ],
    )
    out = reconcile.version_waterfall(df, skus(spark, "S1"), versions(spark), 2024).collect()
    got = [(r.version_id, r.total_units, r.delta_units, r.base_units) for r in out]
    assert got == [
        ("BUDGET", 100.0, 0.0, 0.0),
        ("LE1", 90.0, -10.0, 100.0),
        ("LE2", 0.0, -90.0, 90.0),
        ("LATEST_EST", 120.0, 120.0, 0.0),
    ]
    assert sum(r.delta_units for r in out) == out[-1].total_units - out[0].total_units


def test_version_compare_pairs_months(spark):
    df = _rows(
        spark,
        [
            {"sku_id": "S1", "fiscal_month": 1, "version_id": "BUDGET", "total_forecast_units": 0.0},
            {"sku_id": "S1", "fiscal_month": 1, "version_id": "LATEST_EST", "total_forecast_units": 5.0},
            {"sku_id": "S1", "fiscal_month": 2, "version_id": "BUDGET", "total_forecast_units": 100.0},
            {"sku_id": "S1", "fiscal_month": 2, "version_id": "LATEST_EST", "total_forecast_units": 110.0},
            {"sku_id": "S1", "fiscal_month": 3, "version_id": "BUDGET", "total_forecast_units": 7.0},
        ],
    )
    out = reconcile.version_compare(df, skus(spark, "S1"), "BUDGET", "LATEST_EST", 2024)
    got = sorted((r.fiscal_month, r.delta_units, r.delta_pct) for r in out.collect())
    assert got == [(1, 5.0, None), (2, 10.0, 0.1)]


def test_kpis_against_budget_and_missing_prior_year(spark):
    df = _rows(
        spark,
        [
            {"sku_id": "S1", "version_id": "LATEST_EST", "total_forecast_units": 110.0},
            {"sku_id": "S1", "version_id": "BUDGET", "total_forecast_units": 100.0},
        ],
    )
    row = plan.plan_kpis(df, skus(spark, "S1"), accounts(spark, "A1"), 2024).first()
    assert abs(row.vs_budget_pct - 0.1) < 1e-12
    assert row.vs_prior_year_pct is None and row.prior_units == 0.0


def test_trend_and_matrix_fill_twelve_months(spark):
    df = _rows(
        spark,
        [{"sku_id": "S1", "fiscal_month": 3, "version_id": "LATEST_EST", "sell_in_units": 4.0,
          "total_forecast_units": 4.0}],
    )
    trend = plan.monthly_trend(df, skus(spark, "S1"), accounts(spark, "A1"), 2024).collect()
    assert [r.fiscal_month for r in sorted(trend)] == list(range(1, 13))
    assert sum(r.current_units for r in trend) == 4.0
    matrix = reconcile.version_month_matrix(df, skus(spark, "S1"), 2024).collect()
    assert len(matrix) == 12
    assert {r.fiscal_month: r.LATEST_EST for r in matrix}[3] == 4.0
    assert sum(r.BUDGET for r in matrix) == 0.0


def test_top_skus_understate_spread_skus(spark):
    df = _rows(
        spark,
        [
            {"sku_id": "X", "key_account_id": "A1", "version_id": "LATEST_EST", "total_forecast_units": 10.0},
            {"sku_id": "Y", "key_account_id": "A1", "version_id": "LATEST_EST", "total_forecast_units": 9.0},
            {"sku_id": "Y", "key_account_id": "A2", "version_id": "LATEST_EST", "total_forecast_units": 8.0},
        ],
    )
    filtered = plan.filter_plan(df, skus(spark, "X", "Y"), accounts(spark, "A1", "A2"))
    capped = plan.top_skus(plan.ranked_top(plan.pair_totals(filtered), plan._pair_order(), 2), k=1)
    assert [(r.sku_id, r.forecast_units) for r in capped.collect()] == [("X", 10.0)]
    exact = plan.top_skus(plan.pair_totals(filtered), k=1)
    assert [(r.sku_id, r.forecast_units) for r in exact.collect()] == [("Y", 17.0)]


def test_heat_bands(spark):
    cells = [100.0, 75.0, 50.0, 25.0, 0.0]
    df = _rows(
        spark,
        [
            {"sku_id": f"S{i}", "key_account_id": "A1", "version_id": "LATEST_EST", "total_forecast_units": u}
            for i, u in enumerate(cells)
        ],
    )
    filtered = plan.filter_plan(df, skus(spark, *[f"S{i}" for i in range(5)]), accounts(spark, "A1"))
    grid = plan.sku_account_matrix(plan.top_sku_accounts(filtered), skus=15, accounts=8)
    bands = {r.sku_id: r.band for r in grid.collect()}
    assert bands == {"S0": 4, "S1": 3, "S2": 2, "S3": 1, "S4": 0}


def test_filters_are_exact_and_empty_means_none(spark):
    df = _rows(spark, [{"sku_id": "S1", "version_id": "LATEST_EST"}, {"sku_id": "S2", "version_id": "BUDGET"}])
    sku = skus(spark, "S1").unionByName(skus(spark, "S2", division_id="div-01"))
    acct = accounts(spark, "A1")
    assert plan.filter_plan(df, sku, acct, division="DIV-01").count() == 1
    assert plan.filter_plan(df, sku, acct, division="", version_id=None).count() == 2
    assert plan.filter_plan(df, sku, acct, version_id="latest_est").count() == 0


def _bridge_rows(spark):
    def row(sku, version, units, dollars, **extra):
        return {"sku_id": sku, "version_id": version, "total_forecast_units": units,
                "total_forecast_dollars": dollars, **extra}

    return _rows(
        spark,
        [
            row("S1", "BUDGET", 100.0, 1000.0),
            row("S1", "LATEST_EST", 60.0, 660.0),
            row("S1", "LATEST_EST", 60.0, 660.0, fiscal_month=2),
            row("S2", "BUDGET", 100.0, 500.0),
            row("S2", "LATEST_EST", 80.0, 400.0),
            row("S3", "LATEST_EST", 10.0, 300.0),
            row("S4", "BUDGET", 50.0, 250.0),
            row("S1", "LE1", 999.0, 9999.0),
            row("S1", "BUDGET", 999.0, 9999.0, fiscal_year=2023),
        ],
    )


def test_price_volume_mix_bridge(spark):
    out = reconcile.price_volume_mix(_bridge_rows(spark), skus(spark, "S1", "S2", "S3", "S4"), 2024).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.division_id, r.base_version, r.compare_version) == ("DIV-01", "BUDGET", "LATEST_EST")
    assert (r.base_dollars, r.compare_dollars) == (1750.0, 2020.0)
    # Common SKUs S1 and S2: 200 units either way at a base mean price of 7.5.
    assert r.volume_effect == 0.0
    assert abs(r.mix_effect - 100.0) < 1e-9  # 120 * 10 + 80 * 5 - 200 * 7.5
    assert abs(r.price_effect - 120.0) < 1e-9  # S1 rose from 10 to 11
    assert (r.new_sku_effect, r.lost_sku_effect) == (300.0, -250.0)


def test_price_volume_mix_adds_up_on_real_rows(spark, root):
    wh = Warehouse(spark, root)
    rows = reconcile.price_volume_mix(wh.current_plan, wh.sku, 2024).collect()
    assert rows
    for r in rows:
        effects = r.volume_effect + r.mix_effect + r.price_effect + r.new_sku_effect + r.lost_sku_effect
        assert abs(effects - (r.compare_dollars - r.base_dollars)) <= 1e-6 * max(1.0, abs(r.base_dollars))
