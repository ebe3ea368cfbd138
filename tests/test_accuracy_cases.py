"""Forecast error scoring and accuracy aggregates on hand-worked rows."""

from plandesk.operators import accuracy
from tests.builders import skus, table, versions


def _snaps(spark, rows):
    base = {"sku_id": "S1", "key_account_id": "A1", "fiscal_year": 2024, "fiscal_month": 1, "version_id": "LAG1"}
    return table(spark, "fact_forecast_snapshot", [{**base, **r} for r in rows])


def test_scoring_rules(spark):
    df = _snaps(
        spark,
        [
            {"record_id": "a", "actual_units": 100.0, "forecast_units": 120.0},
            {"record_id": "b", "actual_units": 100.0, "forecast_units": 90.0},
            {"record_id": "c", "actual_units": 0.5, "forecast_units": 1.0},
            {"record_id": "d", "actual_units": 0.0, "forecast_units": 5.0},
            {"record_id": "e", "actual_units": None, "forecast_units": 5.0},
        ],
    )
    got = {r.record_id: r.error_pct for r in accuracy.score_snapshots(df).collect()}
    assert got == {"a": -0.2, "b": 0.1, "c": -0.5, "d": None, "e": None}


def test_accuracy_counts_differ_on_missing_errors(spark):
    df = _snaps(
        spark,
        [
            {"record_id": "a", "actual_units": 100.0, "forecast_error_pct": -0.2},
            {"record_id": "b", "actual_units": 100.0, "forecast_error_pct": 0.1},
            {"record_id": "c", "actual_units": 100.0, "forecast_error_pct": None},
        ],
    )
    sku, version = skus(spark, "S1"), versions(spark)
    by_lag = accuracy.forecast_accuracy(accuracy.scored_rows(df, version, sku, 2024)).first()
    assert by_lag.snapshots == 2
    assert abs(by_lag.mape - 0.15) < 1e-12 and abs(by_lag.mean_bias + 0.05) < 1e-12
    assert by_lag.mape >= abs(by_lag.mean_bias)
    seg = accuracy.accuracy_by_segment(df, version, sku).first()
    assert seg.snapshots == 3 and abs(seg.mape - 0.15) < 1e-12


def test_high_error_threshold_is_strict(spark):
    df = _snaps(
        spark,
        [
            {"record_id": "a", "sku_id": "S1", "forecast_error_pct": 0.2},
            {"record_id": "b", "sku_id": "S2", "forecast_error_pct": -0.3},
            {"record_id": "c", "sku_id": "S3", "forecast_error_pct": None},
            {"record_id": "d", "sku_id": "S4", "version_id": "LAG4", "forecast_error_pct": 0.9},
        ],
    )
    assert [r.sku_id for r in accuracy.high_error_skus(df).collect()] == ["S2"]


def test_rolling_window_is_row_weighted(spark):
    rows = []
    for month, errs in {1: [0.1], 2: [0.3, 0.3, 0.3], 4: [0.5]}.items():
        for i, e in enumerate(errs):
            rows.append({"record_id": f"{month}-{i}", "fiscal_month": month, "actual_units": 1.0,
                         "forecast_error_pct": e})
    out = {r.fiscal_month: r for r in accuracy.rolling_mape_by_lag(_snaps(spark, rows)).collect()}
    assert abs(out[2].rolling_mape - 0.25) < 1e-12
    assert abs(out[4].rolling_mape - 0.35) < 1e-12
    assert abs(out[4].month_mape - 0.5) < 1e-12


def test_quantiles_are_within_rank_bound(spark):
    rows = [
        {"record_id": str(i), "actual_units": 1.0, "forecast_error_pct": (i % 100) / 100.0}
        for i in range(1000)
    ]
    row = accuracy.error_quantiles_by_lag(_snaps(spark, rows)).first()
    values = sorted((i % 100) / 100.0 for i in range(1000))
    import bisect
    for q, got in ((0.5, row.p50), (0.9, row.p90)):
        target = -(-q * 1000 // 1)
        lo, hi = bisect.bisect_left(values, got) + 1, bisect.bisect_right(values, got)
        assert lo - 10 <= target <= hi + 10


def test_accuracy_by_account(spark):
    df = _snaps(
        spark,
        [
            {"record_id": "a", "actual_units": 100.0, "forecast_units": 120.0, "forecast_error_pct": -0.2},
            # An exact copy of a counts once.
            {"record_id": "a", "actual_units": 100.0, "forecast_units": 120.0, "forecast_error_pct": -0.2},
            {"record_id": "b", "fiscal_month": 2, "actual_units": 50.0, "forecast_units": 45.0,
             "forecast_error_pct": 0.1},
            # No forecast: counted, but left out of the volume-weighted error.
            {"record_id": "c", "fiscal_month": 3, "actual_units": 30.0, "forecast_units": None,
             "forecast_error_pct": 0.5},
            {"record_id": "d", "fiscal_month": 4, "actual_units": 0.0, "forecast_units": 5.0},
            {"record_id": "e", "sku_id": "UNKNOWN", "actual_units": 10.0, "forecast_units": 1.0,
             "forecast_error_pct": 0.9},
            {"record_id": "f", "key_account_id": None, "actual_units": 10.0, "forecast_units": 8.0,
             "forecast_error_pct": 0.2},
            {"record_id": "g", "fiscal_year": 2023, "actual_units": 10.0, "forecast_units": 1.0,
             "forecast_error_pct": 0.9},
            {"record_id": "h", "version_id": "LATEST_EST", "actual_units": 10.0, "forecast_units": 1.0,
             "forecast_error_pct": 0.9},
        ],
    )
    out = {
        (r.key_account_id, r.version_id): r
        for r in accuracy.accuracy_by_account(df, versions(spark), skus(spark, "S1"), 2024).collect()
    }
    assert set(out) == {("A1", "LAG1"), (None, "LAG1")}
    a1 = out[("A1", "LAG1")]
    assert (a1.snapshots, a1.lag_months, a1.total_actual_units, a1.total_forecast_units) == (3, 1, 180.0, 165.0)
    assert abs(a1.wape - 25.0 / 150.0) < 1e-12
    assert abs(a1.mape - 0.8 / 3) < 1e-12 and abs(a1.mean_bias - 0.4 / 3) < 1e-12
    unknown = out[(None, "LAG1")]
    assert unknown.snapshots == 1 and abs(unknown.wape - 0.2) < 1e-12
