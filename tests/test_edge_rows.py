"""Rows at the edge of what reports expect: zero forecasts, missing categories, odd months and text."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from plandesk.operators import exceptions, forecasting
from plandesk.plans import derivation, streams
from plandesk.sources import csv_io, refresh
from plandesk.sources.schemas import DIMENSIONS, FACTS
from plandesk.sources.warehouse import read_table
from tests.builders import skus, table


def test_zero_and_missing_forecasts_are_no_override(spark):
    rows = [
        {"sku_id": "S1", "fiscal_year": 2024, "fiscal_month": m, "stat_forecast_units": stat,
         "total_forecast_units": 10.0, "key_account_id": "A", "version_id": "LATEST_EST"}
        for m, stat in enumerate([0.0, None, 10.0, 5.0], 1)
    ]
    plan = table(spark, "fact_financial_plan", rows)
    none = spark.createDataFrame([], "sku_id string")
    detail = exceptions.exception_detail(plan, skus(spark, "S1"), none).collect()
    assert {r.fiscal_month: r.manual_override_flag for r in detail} == {1: False, 2: False, 3: False, 4: True}


def test_shares_of_skus_without_category_sum_to_one(spark):
    actuals = spark.createDataFrame(
        [("S1", "A", 2024, 1, 30.0), ("S1", "A", 2024, 2, 10.0)],
        "sku_id string, key_account_id string, fiscal_year long, fiscal_month long, sell_in_units double",
    )
    sku = spark.createDataFrame([("S1", None)], "sku_id string, category_id string")
    shares = forecasting.seasonal_profile_by_category(actuals, sku, 2024, 2024).collect()
    assert {r.month: r.share for r in shares if r.share} == {1: 0.75, 2: 0.25}
    assert len(shares) == 12


def test_calendar_passes_over_months_outside_the_year(spark, root, scratch):
    plan = read_table(spark, root, "fact_financial_plan").limit(5)
    plan.unionByName(plan.limit(1).withColumn("fiscal_month", F.lit(13).cast("long"))).write.parquet(
        f"{scratch}/fact_financial_plan.parquet"
    )
    read_table(spark, root, "fact_pos_weekly").limit(5).write.parquet(f"{scratch}/fact_pos_weekly.parquet")
    assert derivation.fiscal_calendar(spark, scratch).count() > 0


def test_stream_source_matches_its_table_alone(spark, root, scratch):
    pos = read_table(spark, root, "fact_pos_weekly")
    pos.limit(7).write.parquet(f"{scratch}/fact_pos_weekly.parquet")
    pos.limit(9).write.parquet(f"{scratch}/fact_pos_weekly.parquet_old")
    assert spark.read.parquet(streams.stream_source(scratch, "fact_pos_weekly")).count() == 7


def test_csv_keeps_instants_and_empty_text(spark, scratch):
    zone = spark.conf.get("spark.sql.session.timeZone")
    # The second falls into the hour that New York skips in spring.
    times = [dt.datetime(2024, 1, 5, tzinfo=dt.UTC), dt.datetime(2024, 3, 10, 2, 30, 0, 250, dt.UTC)]
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        rows = [{"key_account_id": a, "loaded_at": t} for a, t in zip(["", None], times)]
        pos = table(spark, "fact_pos_weekly", rows)
        csv_io.write_csv(pos, f"{scratch}/csv")
        back = csv_io.load_fact_csv(spark, f"{scratch}/csv", "fact_pos_weekly")
        instant = F.unix_micros("loaded_at").alias("t")
        assert sorted(back.select("key_account_id", instant).collect(), key=lambda r: r.t) == sorted(
            pos.select("key_account_id", instant).collect(), key=lambda r: r.t
        )
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_csv_refuses_line_breaks(spark, scratch):
    with pytest.raises(Exception, match="line break"):
        csv_io.write_csv(table(spark, "dim_brand", [{"brand_id": "B", "brand_name": "two\nlines"}]), f"{scratch}/csv")


def test_views_that_need_no_broken_table_are_published(spark, root, scratch):
    def source(name):
        return read_table(spark, root, name).drop("brand_name" if name == "dim_brand" else "")

    status = refresh.refresh_warehouse(spark, source, scratch, DIMENSIONS + FACTS, views=False).collect()
    assert {r.table_name for r in status if r.status != "ok"} == {"dim_brand"}
    published = refresh.publish_views(spark, scratch)
    assert len(published) == 7 and "demand_summary_named" not in published
