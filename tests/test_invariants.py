"""Invariants across reports: partition count, joins that add no rows, flags in use."""

import pytest
from pyspark.sql import functions as F

from plandesk.operators import plan as plan_ops
from plandesk.plans import accuracy, current_state, exceptions, pos, reconciliation
from plandesk.sources.warehouse import Warehouse

REPORTS = [
    current_state.plan_summary,
    current_state.top_sku_accounts,
    reconciliation.version_waterfall,
    accuracy.accuracy_detail,
    exceptions.plan_exceptions,
    pos.pos_monthly_by_day,
]


@pytest.mark.parametrize("report", REPORTS, ids=lambda f: f.__name__)
def test_results_do_not_depend_on_partition_count(spark, root, report):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = report(spark, root).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        many = report(spark, root).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)

    def key(r):
        return tuple((v is None, round(v, 6) if isinstance(v, float) else v) for v in r)

    a, b = sorted(one, key=key), sorted(many, key=key)
    assert len(a) == len(b)
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            assert (u == v) or (isinstance(u, float) and abs(u - v) <= 1e-9 * max(1.0, abs(u)))


def test_dimension_joins_add_no_rows(spark, root):
    wh = Warehouse(spark, root)
    known = wh.current_plan.join(wh.sku.select("sku_id"), "sku_id", "left_semi").join(
        wh.account.select("key_account_id"), "key_account_id", "left_semi"
    )
    assert plan_ops.filter_plan(wh.current_plan, wh.sku, wh.account).count() == known.count()


def test_flags_take_both_values(spark, root):
    detail = exceptions.exception_detail(spark, root)
    for flag in ("manual_override_flag", "stock_risk_flag", "ma_flag"):
        assert {r[0] for r in detail.select(flag).distinct().collect()} == {True, False}, flag
    flags = exceptions.plan_exceptions(spark, root)
    assert {r[0] for r in flags.select("stock_risk_flag").distinct().collect()} == {0, 1}


def test_mape_is_at_least_absolute_bias(spark, root):
    rows = accuracy.forecast_accuracy(spark, root).collect()
    assert rows and all(r.mape >= abs(r.mean_bias) - 1e-12 for r in rows)


def test_waterfall_deltas_sum_to_last_minus_first(spark, root):
    rows = reconciliation.version_waterfall(spark, root).collect()
    assert abs(sum(r.delta_units for r in rows) - (rows[-1].total_units - rows[0].total_units)) < 1e-6


def test_pos_weekly_stays_in_range(spark, root):
    rows = pos.pos_weekly(spark, root).select(F.min("fiscal_week"), F.max("fiscal_week")).first()
    assert rows[0] >= 10 and rows[1] <= 20
