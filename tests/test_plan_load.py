"""Loads into the stored plan: the summary follows, and repeats change nothing."""


from pyspark.sql import functions as F

from plandesk.plans import cycle
from plandesk.sources import plan_load, tables
from plandesk.sources.schemas import schema
from plandesk.sources.warehouse import Warehouse
from tests.builders import accounts, skus, table

ROW = {"sku_id": "S1", "key_account_id": "A1", "fiscal_year": 2026, "fiscal_month": 1, "version_id": "LE1"}


def raw_lines(spark, rows):
    """Plan lines as text, the way a feed delivers them."""
    names = schema(plan_load.TABLE).fieldNames()
    data = [(i, *[str(row.get(name, "")) for name in names]) for i, row in enumerate(rows)]
    return spark.createDataFrame(data, ", ".join(["line_id long", *[f"{name} string" for name in names]]))


def test_later_loads_replace_rows_whole(spark, scratch):
    sku, account = skus(spark, "S1"), accounts(spark, "A1")
    stored = [{**ROW, "record_id": "b", "total_forecast_units": 5.0, "sell_in_units": 3.0},
              {**ROW, "record_id": "c", "fiscal_year": 2025, "total_forecast_units": 7.0}]
    plan_load.start_plan(table(spark, plan_load.TABLE, stored), sku, account, scratch)
    same = {"loaded_at": "2026-06-16 00:00:00 UTC"}
    lines = [
        {**ROW, **same, "record_id": "a", "total_forecast_units": 1.0},
        {**ROW, **same, "record_id": "b", "total_forecast_units": 8.0},
        {**ROW, **same, "record_id": "b", "total_forecast_units": 9.0},
        {**ROW, **same, "record_id": "d", "fiscal_month": 2, "total_forecast_units": 4.0},
        {**ROW, **same, "record_id": "e", "sku_id": ""},
        {**ROW, **same, "record_id": "f", "fiscal_month": "Jul"},
    ]
    for previous in ({1: 5.0, 2: None}, {1: 9.0, 2: 4.0}):
        found = plan_load.apply_load(raw_lines(spark, lines), sku, account, scratch, "x").collect()
        # The loaded row wins the tie, and its missing sell-in replaces the stored one.
        got = {(r.fiscal_year, r.fiscal_month): (r.total_forecast_units, r.total_sell_in_units, r.previous_forecast_units) for r in found}
        assert got == {(2025, 1): (7.0, None, 7.0), (2026, 1): (9.0, None, previous[1]), (2026, 2): (4.0, None, previous[2])}
    rejected = spark.read.parquet(f"{scratch}/quarantine").collect()
    assert {(r.record_id, r.reason) for r in rejected} == {("e", "missing_field"), ("f", "bad_value")}


def test_the_same_feed_twice(spark, root, scratch):
    wh = Warehouse(spark, root)
    plan_load.start_plan(wh.current_plan, wh.sku, wh.account, scratch)
    cycle.apply_plan_load(spark, root, scratch)
    plan = tables.read_written(spark, f"{scratch}/plan", plan_load.TABLE)
    state = plan.agg(F.count("*"), F.sum(F.xxhash64(*plan.columns).cast("decimal(38,0)")))
    before = state.first()
    again = cycle.apply_plan_load(spark, root, scratch)
    changed = ~F.col("total_forecast_units").eqNullSafe(F.col("previous_forecast_units"))
    assert again.where(changed & (F.abs(F.col("total_forecast_units") - F.col("previous_forecast_units")) > 1e-6)).count() == 0
    plan = tables.read_written(spark, f"{scratch}/plan", plan_load.TABLE)
    assert plan.agg(F.count("*"), F.sum(F.xxhash64(*plan.columns).cast("decimal(38,0)"))).first() == before
