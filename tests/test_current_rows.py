"""Merging loads into current rows."""

import datetime as dt

from plandesk.operators.current import current_rows, distinct_records
from plandesk.sources.schemas import PLAN_GRAIN
from tests.builders import table

T1 = dt.datetime(2026, 1, 1)
T2 = dt.datetime(2026, 2, 1)


def _plan(spark, rows):
    base = {"sku_id": "S1", "key_account_id": "A1", "fiscal_year": 2024, "fiscal_month": 1, "version_id": "LATEST_EST"}
    return table(spark, "fact_financial_plan", [{**base, **r} for r in rows])


def test_latest_load_wins_and_copies_collapse(spark):
    df = _plan(
        spark,
        [
            {"record_id": "a", "loaded_at": T1, "total_forecast_units": 1.0},
            {"record_id": "a", "loaded_at": T1, "total_forecast_units": 1.0},
            {"record_id": "b", "loaded_at": T2, "total_forecast_units": 2.0},
        ],
    )
    rows = current_rows(df, PLAN_GRAIN).collect()
    assert [(r.record_id, r.total_forecast_units) for r in rows] == [("b", 2.0)]


def test_tie_on_load_time_goes_to_largest_record(spark):
    df = _plan(spark, [{"record_id": "a", "loaded_at": T2}, {"record_id": "c", "loaded_at": T2}])
    assert [r.record_id for r in current_rows(df, PLAN_GRAIN).collect()] == ["c"]


def test_null_account_is_one_grain(spark):
    df = _plan(
        spark,
        [
            {"record_id": "a", "key_account_id": None, "loaded_at": T1},
            {"record_id": "b", "key_account_id": None, "loaded_at": T2},
            {"record_id": "c", "key_account_id": "A1", "loaded_at": T1},
        ],
    )
    assert sorted(r.record_id for r in current_rows(df, PLAN_GRAIN).collect()) == ["b", "c"]


def test_result_ignores_order_and_partitioning(spark, root):
    from plandesk.sources.warehouse import Warehouse

    plan = Warehouse(spark, root).plan
    once = current_rows(plan, PLAN_GRAIN)
    shuffled = current_rows(plan.repartition(13).unionByName(plan.repartition(3)), PLAN_GRAIN)
    assert once.exceptAll(shuffled).count() == 0 and shuffled.exceptAll(once).count() == 0
    assert once.count() == once.select("record_id").distinct().count()


def test_distinct_records(spark):
    df = _plan(spark, [{"record_id": "a"}, {"record_id": "a"}, {"record_id": "b"}])
    assert distinct_records(df).count() == 2
