"""Smoothed levels against a plain loop; the statistical forecast on held-out months."""

import os

from pyspark.sql import functions as F

from plandesk.operators import derive, forecasting
from plandesk.sources.warehouse import Warehouse


def test_smoothing_matches_the_recursion(spark, root):
    actuals = derive.monthly_actuals(Warehouse(spark, root).current_plan)
    out = forecasting.smoothed_demand_level(actuals).collect()
    series = {}
    for r in sorted(out, key=lambda r: (r.sku_id, r.key_account_id, r.fiscal_year, r.fiscal_month)):
        series.setdefault((r.sku_id, r.key_account_id), []).append(r)
    assert series
    for rows in series.values():
        level = None
        for r in rows:
            level = r.sell_in_units if level is None else 0.3 * r.sell_in_units + 0.7 * level
            assert abs(r.level - level) <= 1e-9 * max(1.0, abs(level))


def test_smoothing_long_history(spark):
    rows = [("S", "A", 2000 + m // 12, m % 12 + 1, float(m % 7)) for m in range(600)]
    df = spark.createDataFrame(rows, "sku_id STRING, key_account_id STRING, fiscal_year BIGINT, fiscal_month BIGINT, sell_in_units DOUBLE")
    got = [r.level for r in forecasting.smoothed_demand_level(df).orderBy("fiscal_year", "fiscal_month").collect()]
    level = None
    for (_, _, _, _, x), g in zip(rows, got):
        level = x if level is None else 0.3 * x + 0.7 * level
        assert abs(g - level) < 1e-6


def _wape(spark, root):
    wh = Warehouse(spark, root)
    actuals = derive.monthly_actuals(wh.current_plan).where(F.col("key_account_id").isNotNull())
    forecast = forecasting.stat_forecast(actuals, wh.sku, (2025, 12), (2026, 1), (2026, 5))
    keys = ["sku_id", "key_account_id", "fiscal_year", "fiscal_month"]
    joined = forecast.join(actuals.select(*keys, F.col("sell_in_units").alias("actual")), keys)
    joined = forecasting.seasonal_naive(actuals, joined)
    row = joined.agg(
        (F.sum(F.abs(F.col("actual") - F.col("forecast_units"))) / F.sum("actual")).alias("model"),
        (F.sum(F.abs(F.col("actual") - F.col("naive_units"))) / F.sum("actual")).alias("naive"),
        F.count("*").alias("n"),
    ).first()
    assert forecast.where(F.col("forecast_units").isNull() | (F.col("forecast_units") < 0)).count() == 0
    return row


def test_forecast_beats_seasonal_naive_on_held_out_months(spark, data_dir):
    for scale in ("sf0.01", "sf0.1", "odd"):
        row = _wape(spark, os.path.join(data_dir, scale))
        assert row.n > 0 and row.model <= row.naive, (scale, row)


def _history(spark, series):
    rows = []
    for (sku, account), values in series.items():
        for i, (units, uplift) in enumerate(values):
            rows.append((sku, account, 2024, i + 1, units, uplift, units))
    return spark.createDataFrame(
        rows,
        "sku_id STRING, key_account_id STRING, fiscal_year BIGINT, fiscal_month BIGINT, "
        "sell_in_units DOUBLE, promo_uplift_units DOUBLE, corrected_history_units DOUBLE",
    )


def test_corrected_history_removes_lift_and_clips_outliers(spark):
    df = _history(
        spark,
        {
            # Month 2 carried 5 units of promotion lift; month 6 is a spike.
            ("S1", "A1"): [(10.0, 0.0), (15.0, 5.0), (12.0, None), (11.0, 0.0), (9.0, 0.0), (100.0, 0.0), (10.0, 0.0)],
            # Too short for bounds: nothing is clipped.
            ("S2", "A1"): [(1.0, 0.0), (50.0, 0.0), (2.0, 0.0)],
            # Flat with one spike: the MAD is 0, so no bounds either.
            ("S3", "A1"): [(5.0, 0.0)] * 6 + [(50.0, 0.0)],
            # Lift above the sale: the baseline stops at 0.
            ("S4", "A1"): [(3.0, 4.0)],
            ("S5", None): [(7.0, 0.0)] * 7,
        },
    )
    out = {(r.sku_id, r.fiscal_month): r for r in forecasting.corrected_history(df).collect()}
    assert {k[0] for k in out} == {"S1", "S2", "S3", "S4"}

    # S1 baselines 10 10 12 11 9 100 10: median 10, MAD 1.
    spread = 3.0 * 1.4826
    s1 = [out[("S1", m)] for m in range(1, 8)]
    assert s1[1].baseline_units == 10.0
    assert all(abs(r.upper_bound - (10 + spread)) < 1e-12 for r in s1)
    assert all(abs(r.lower_bound - (10 - spread)) < 1e-12 for r in s1)
    assert abs(s1[5].corrected_units - (10 + spread)) < 1e-12 and s1[5].outlier_flag
    assert [r.corrected_units for i, r in enumerate(s1) if i != 5] == [10.0, 10.0, 12.0, 11.0, 9.0, 10.0]
    assert not any(r.outlier_flag for i, r in enumerate(s1) if i != 5)

    for sku in ("S2", "S3"):
        rows = [r for k, r in out.items() if k[0] == sku]
        assert all(r.lower_bound is None and r.upper_bound is None for r in rows)
        assert all(r.corrected_units == r.sell_in_units and not r.outlier_flag for r in rows)
    assert out[("S4", 1)].baseline_units == 0.0


def test_corrected_history_never_adds_or_drops_months(spark, root):
    actuals = derive.monthly_actuals(Warehouse(spark, root).current_plan).where(
        F.col("key_account_id").isNotNull()
    )
    out = forecasting.corrected_history(actuals)
    assert out.count() == actuals.count()
    assert out.where(F.col("corrected_units") < 0).count() == 0
    clipped = out.where("outlier_flag")
    assert clipped.where(
        (F.col("corrected_units") != F.col("lower_bound")) & (F.col("corrected_units") != F.col("upper_bound"))
    ).count() == 0


def test_cleaned_fit_ignores_the_forecast_months(spark, root):
    actuals = derive.monthly_actuals(Warehouse(spark, root).current_plan).where(
        F.col("key_account_id").isNotNull()
    )
    # Inflate every actual after the training end: a fit that looked at them would move.
    inflated = actuals.withColumn(
        "sell_in_units",
        F.when(F.col("fiscal_year") >= 2026, F.col("sell_in_units") * 1000).otherwise(F.col("sell_in_units")),
    )
    keys = ["sku_id", "key_account_id", "fiscal_year", "fiscal_month"]
    sku = Warehouse(spark, root).sku
    a = forecasting.stat_forecast(actuals, sku, (2025, 12), (2026, 1), (2026, 5))
    b = forecasting.stat_forecast(inflated, sku, (2025, 12), (2026, 1), (2026, 5))
    joined = a.join(b.withColumnRenamed("forecast_units", "other"), keys, "full")
    assert joined.count() == a.count() > 0
    assert joined.where(F.abs(F.col("forecast_units") - F.col("other")) > 1e-9).count() == 0
