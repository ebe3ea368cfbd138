"""ABC and XYZ classes on hand-worked monthly sell-in."""

import math

from pyspark.sql import functions as F

from plandesk.operators import segments
from plandesk.sources.warehouse import Warehouse
from tests.builders import table


def _plan(spark, rows):
    base = {"key_account_id": "A1", "fiscal_year": 2025, "version_id": "LATEST_EST"}
    return table(spark, "fact_financial_plan", [{**base, **r} for r in rows])


def test_abc_xyz_classes(spark):
    rows = []
    for m in range(1, 13):
        # S1 sells 100 a month, split over two accounts: steady demand.
        rows.append({"sku_id": "S1", "fiscal_month": m, "sell_in_units": 60.0})
        rows.append({"sku_id": "S1", "key_account_id": "A2", "fiscal_month": m, "sell_in_units": 40.0})
    for m in range(1, 7):
        rows.append({"sku_id": "S3", "fiscal_month": m, "sell_in_units": 50.0})
    rows += [
        {"sku_id": "S2", "fiscal_month": 7, "sell_in_units": 300.0},
        {"sku_id": "S4", "fiscal_year": 2024, "fiscal_month": 7, "sell_in_units": 500.0},
        {"sku_id": "S5", "fiscal_month": 1, "sell_in_units": 10.0},
        {"sku_id": "S5", "fiscal_month": 2, "sell_in_units": 999.0, "version_id": "BUDGET"},
        {"sku_id": "S5", "fiscal_month": 3, "sell_in_units": None},
        {"sku_id": "S6", "fiscal_month": 4, "sell_in_units": 0.0},
    ]
    out = {r.sku_id: r for r in segments.abc_xyz_segments(_plan(spark, rows), (2025, 12)).collect()}
    assert set(out) == {"S1", "S2", "S3", "S5"}
    total = 1810.0
    assert [out[s].rank for s in ("S1", "S2", "S3", "S5")] == [1, 2, 3, 4]
    assert [out[s].units for s in ("S1", "S2", "S3", "S5")] == [1200.0, 300.0, 300.0, 10.0]
    assert abs(out["S2"].cumulative_share - 1500.0 / total) < 1e-12
    assert abs(out["S5"].cumulative_share - 1.0) < 1e-12
    assert abs(out["S3"].share - 300.0 / total) < 1e-12
    # Shares before each SKU: 0, 0.663, 0.829, 0.994.
    assert [out[s].abc_class for s in ("S1", "S2", "S3", "S5")] == ["A", "A", "B", "C"]
    assert out["S1"].cv == 0.0 and out["S1"].xyz_class == "X"
    assert out["S3"].cv == 1.0 and out["S3"].xyz_class == "Y"
    assert abs(out["S2"].cv - math.sqrt(300.0**2 / 12 - 25.0**2) / 25.0) < 1e-12
    assert out["S2"].xyz_class == "Z"


def test_shares_sum_to_one_on_real_rows(spark, root):
    out = segments.abc_xyz_segments(Warehouse(spark, root).current_plan, (2025, 12))
    row = out.agg(F.sum("share"), F.max("cumulative_share"), F.count("*"), F.max("rank")).first()
    assert abs(row[0] - 1.0) < 1e-9 and abs(row[1] - 1.0) < 1e-9
    assert row[2] == row[3] > 0
    assert out.where(F.col("abc_class") == "A").count() > 0
