"""Hand-worked budgets, and the laws that hold for any plan."""

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from plandesk.operators import budget
from plandesk.plans import budget as jobs
from plandesk.sources import tables
from tests.builders import skus, table

ROW = {"sku_id": "S1", "key_account_id": "A1", "fiscal_year": 2026, "fiscal_month": 1}


def test_missing_tenths_go_to_the_smallest_record_ids(spark):
    rows = [{**ROW, "record_id": r, "version_id": "LATEST_EST", "total_forecast_units": 5.0} for r in "cab"]
    rows.append({**ROW, "record_id": "d", "version_id": "BUDGET", "total_forecast_units": 1.0})
    spread = budget.spread_budget(table(spark, "fact_financial_plan", rows), skus(spark, "S1"))
    assert {r.record_id: r.spread_units for r in spread.collect()} == {"a": 0.4, "b": 0.3, "c": 0.3}


def test_every_group_sums_to_its_budget(spark):
    draw, rows = random.Random(3), []
    master = skus(spark, "S1", "S2").unionByName(skus(spark, "S3", division_id=None))
    for i in range(3000):
        # One SKU, and so one division, holds most rows; some years lack a budget.
        version = draw.choice(["BUDGET", "LATEST_EST", "LATEST_EST", "LE1"])
        year = draw.choice([2025, 2026]) if version == "BUDGET" else draw.choice([2024, 2025, 2026])
        units = draw.choice([None, -3.0, 0.0, round(draw.random() * 10 ** draw.randint(0, 6), 1)])
        rows.append({"sku_id": draw.choice(["S1"] * 8 + ["S2", "S3"]), "key_account_id": None, "fiscal_year": year,
                     "fiscal_month": 1, "version_id": version, "total_forecast_units": units})
    plan = table(spark, "fact_financial_plan", rows)
    spread, budgets = defaultdict(int), defaultdict(int)
    for r in budget.spread_budget(plan, master).collect():
        spread[r.division_id, r.fiscal_year] += round(r.spread_units * 10)
    division = {r.sku_id: r.division_id for r in master.collect()}
    for r in rows:
        if r["version_id"] == "BUDGET":
            budgets[division[r["sku_id"]], r["fiscal_year"]] += round(10 * max(0, r["total_forecast_units"] or 0))
    assert len(budgets) == 4 and spread == budgets


def test_next_budget_replaces_only_itself(spark, root, scratch):
    def stored():
        rows = tables.read_written(spark, f"{scratch}/plan", "fact_financial_plan")
        return rows.groupBy("fiscal_year", "version_id").agg(F.count("*"), F.sum("total_forecast_units")).collect()

    def build(scale):
        return jobs.next_year_budget(spark, root, [(1, "prefix", "", scale)], {}, target=f"{scratch}/plan")

    first = build(1.0).agg(F.sum("total_forecast_units")).first()[0]
    before = {(r[0], r[1]): r[2:] for r in stored()}
    assert first > 0 and (2027, "BUDGET") in before
    assert build(2.0).agg(F.sum("total_forecast_units")).first()[0] == pytest.approx(2 * first, rel=1e-3)
    after = {(r[0], r[1]): r[2:] for r in stored()}
    assert before.pop((2027, "BUDGET"))[0] == after.pop((2027, "BUDGET"))[0]
    assert before == after
    assert build(0.0).count() == 0


def test_budget_of_a_launch_year(spark):
    baseline = spark.createDataFrame(
        [("S1", "A1", 2027, 1, 0.0), ("S1", "A1", 2027, 2, 10.04), ("S2", "A1", 2027, 2, 10.0)],
        "sku_id string, key_account_id string, fiscal_year long, fiscal_month long, baseline_units double",
    )
    master = skus(spark, "S1", launch_date=dt.date(2027, 2, 1)).unionByName(skus(spark, "S2", unit_price=None))
    rows = budget.budget_from_baseline(baseline, master.withColumn("unit_price", F.when(F.col("sku_id") == "S1", 2.5)))
    got = {(r.sku_id, r.fiscal_month): (r.total_forecast_units, r.total_forecast_dollars) for r in rows.collect()}
    assert got == {("S1", 2): (12.0, 30.12), ("S2", 2): (10.5, None)}
