"""Physical plans: no Python in the hot path, filters reach the scan, pruned reads."""

import importlib
import inspect

import pytest

from plandesk.operators import plan as plan_ops
from plandesk.sources.warehouse import Warehouse

REPORT_MODULES = ("accuracy", "acquisition", "current_state", "derivation", "exceptions", "history", "pos", "reconciliation")


def _plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _reports():
    for name in REPORT_MODULES:
        module = importlib.import_module(f"plandesk.plans.{name}")
        for attr, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not attr.startswith("_"):
                params = list(inspect.signature(fn).parameters)
                if params[:2] == ["spark", "root"]:
                    yield name, attr


def test_year_and_version_filters_reach_the_scan(spark, root):
    wh = Warehouse(spark, root)
    rows = plan_ops.filter_plan(wh.current_plan, wh.sku, wh.account, fiscal_year=2024, version_id="LATEST_EST")
    text = _plan_text(plan_ops.plan_summary(rows))
    scan = [line for line in text.splitlines() if "fact_financial_plan" in line][0]
    assert "PushedFilters" in scan and "fiscal_year" in scan and "version_id" in scan
    assert "sell_through_units" not in scan


def test_small_dimensions_are_broadcast_by_their_size(spark, root):
    wh = Warehouse(spark, root)
    rows = plan_ops.filter_plan(wh.current_plan, wh.sku, wh.account)
    assert "BroadcastHashJoin" in _plan_text(rows)


def test_dimensions_above_the_threshold_are_not_forced_into_a_broadcast(spark, root):
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")
    saved = {k: spark.conf.get(k) for k in keys}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        wh = Warehouse(spark, root)
        rows = plan_ops.filter_plan(wh.current_plan, wh.sku, wh.account)
        text = _plan_text(rows)
        assert "BroadcastHashJoin" not in text and "SortMergeJoin" in text
        assert rows.count() > 0
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)


# A column only that fact has marks its scan (the location text may be cut short).
FACT_COLUMN = {"fact_pos_weekly": "date_id#", "fact_financial_plan": "sell_in_units#"}


@pytest.mark.parametrize(
    "name,fact",
    [
        ("sell_through_by_account", "fact_pos_weekly"),
        ("inventory_projection", "fact_pos_weekly"),
        ("sell_through_by_account", "fact_financial_plan"),
        ("inventory_projection", "fact_financial_plan"),
    ],
)
def test_reports_read_each_fact_once(spark, root, name, fact):
    df = getattr(importlib.import_module("plandesk.plans.pos"), name)(spark, root)
    scans = [
        line
        for line in _plan_text(df).splitlines()
        if "FileScan" in line and FACT_COLUMN[fact] in line
    ]
    assert len(scans) == 1, scans
