"""The new-SKU forecast: no worse than the recommendation, and blind to new SKUs' own figures."""

import os

import pytest
from pyspark.sql import functions as F

from plandesk.operators import new_demand
from plandesk.plans import acquisition
from plandesk.sources.warehouse import Warehouse
from tests.builders import skus, table

KEY = ["sku_id", "key_account_id", "fiscal_year", "fiscal_month"]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_no_worse_than_the_recommendation(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    forecast = acquisition.new_sku_demand_forecast(spark, root)
    advice = acquisition.stocking_recommendation(spark, root).where("recommended_units is not null")
    sold = Warehouse(spark, root).current_plan.where("version_id = 'LATEST_EST' and sell_in_units is not null")
    both = sold.select(*KEY, "sell_in_units").join(forecast, KEY).join(advice, "sku_id")
    own, simple = both.agg(
        F.sum(F.abs(F.col("sell_in_units") - F.col("forecast_units"))),
        F.sum(F.abs(F.col("sell_in_units") - F.col("recommended_units"))),
    ).first()
    assert own <= simple


def test_figures_of_new_skus_change_nothing(spark, root):
    wh = Warehouse(spark, root)
    plan = wh.current_plan.where("version_id = 'LATEST_EST'")
    new = F.col("sku_id").isin([r[0] for r in wh.sku.where("is_new_sku").select("sku_id").collect()])
    changed = plan.withColumn("sell_in_units", F.when(new, F.rand(1) * 1e6).otherwise(F.col("sell_in_units")))
    first, second = ({tuple(r[:4]): r[4] for r in new_demand.new_sku_forecast(p, wh.sku).collect()} for p in (plan, changed))
    assert first == pytest.approx(second, abs=0.11) and len(first) > 0


def test_skus_without_comparables_or_master_data(spark):
    row = {"key_account_id": "A", "version_id": "LATEST_EST", "fiscal_year": 2025}
    sold = [{**row, "sku_id": "old", "fiscal_month": m, "sell_in_units": 10.0} for m in range(1, 13)]
    new = {**row, "sku_id": "new", "fiscal_month": 3}
    bare = dict.fromkeys(["division_id", "category_id", "subcategory_id", "unit_price", "launch_date"])
    master = skus(spark, "old").unionByName(skus(spark, "new", **bare, is_new_sku=True))
    found = new_demand.new_sku_forecast(table(spark, "fact_financial_plan", [*sold, new]), master).collect()
    assert [(r.sku_id, r.forecast_units) for r in found] == [("new", pytest.approx(10, abs=0.2))]
    found = new_demand.new_sku_forecast(table(spark, "fact_financial_plan", [new]), master).collect()
    assert [r.forecast_units for r in found] == [0.0]
