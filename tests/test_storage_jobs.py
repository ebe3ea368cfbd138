"""CSV round trips, partitioned writes, merges, validation and the warehouse refresh."""

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from plandesk.operators import audit
from plandesk.sources import csv_io, refresh, tables
from plandesk.sources.schemas import POS_GRAIN
from plandesk.sources.warehouse import read_table
from tests.builders import skus, table


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_pos_csv_round_trip_in_any_session_zone(spark, data_dir, scratch):
    pos = read_table(spark, os.path.join(data_dir, "odd"), "fact_pos_weekly")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        csv_io.write_csv(pos, f"{scratch}/pos")
        back = csv_io.load_fact_csv(spark, f"{scratch}/pos", "fact_pos_weekly")
        assert _same(pos, back)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    text = open(sorted(glob.glob(f"{scratch}/pos/*.csv"))[0], "rb").read()
    assert b"\r\n" in text and b" UTC" in text and (b",True," in text or b",False," in text)


def test_dimension_csv_keeps_text_and_empty_strings(spark, scratch):
    # Made-up names with quotes, commas and stray spaces, for the test.
    sku = skus(spark, "S1", "S2").withColumn(
        "sku_name", F.when(F.col("sku_id") == "S1", F.lit(' Big "Deluxe", Box  ')).otherwise(F.lit(None))
    )
    csv_io.write_csv(sku, f"{scratch}/sku")
    back = {r.sku_id: r for r in csv_io.load_dimension_csv(spark, f"{scratch}/sku").collect()}
    assert back["S1"].sku_name == ' Big "Deluxe", Box  '
    assert back["S2"].sku_name == "" and back["S2"].unit_cost == ""
    assert back["S1"].is_new_sku == "False" and back["S1"].unit_price == "2.5"


def test_bad_fact_line_is_not_kept(spark, scratch):
    # Made-up lines for the test; the second one carries a deliberately broken date.
    os.makedirs(f"{scratch}/bad")
    with open(f"{scratch}/bad/part.csv", "w") as f:
        f.write("record_id,sku_id,key_account_id,date_id,fiscal_year,fiscal_week,is_partial_week,"
                "pos_units,pos_dollars,inventory_on_hand_units,weeks_of_supply,loaded_at\r\n")
        f.write("r1,S1,A1,2024-01-01,2023,48,False,1.5,,,,2024-01-09 00:00:00 UTC\r\n")
        f.write("r2,S1,A1,not-a-date,2023,48,False,1.5,,,,2024-01-09 00:00:00 UTC\r\n")
    with pytest.raises(Exception):
        csv_io.load_fact_csv(spark, f"{scratch}/bad", "fact_pos_weekly").collect()
    kept = csv_io.load_fact_csv(spark, f"{scratch}/bad", "fact_pos_weekly", on_bad_line="keep_aside").cache()
    assert kept.where(F.col("_bad_line").isNotNull()).count() == 1
    good = kept.where(F.col("_bad_line").isNull()).first()
    assert good.pos_dollars is None and good.loaded_at == dt.datetime(2024, 1, 9)


def test_empty_export_writes_nothing(spark, scratch):
    empty = table(spark, "fact_financial_plan", [])
    assert csv_io.write_csv(empty, f"{scratch}/none", split_by="fiscal_year") is False
    assert not os.path.exists(f"{scratch}/none")


def test_year_replace_keeps_other_years(spark, root, scratch):
    plan = read_table(spark, root, "fact_financial_plan")
    tables.write_table(plan, f"{scratch}/plan", "fact_financial_plan")
    y2024 = plan.where(F.col("fiscal_year") == 2024)
    for _ in range(2):
        tables.replace_years(y2024, f"{scratch}/plan", "fact_financial_plan")
    back = tables.read_written(spark, f"{scratch}/plan", "fact_financial_plan")
    assert back.dtypes == plan.dtypes
    assert _same(plan, back)


def test_upsert_is_idempotent_and_order_free(spark, root, scratch):
    pos = read_table(spark, root, "fact_pos_weekly")
    early = pos.where(F.col("loaded_at") < F.lit("2023-01-01").cast("timestamp"))
    late = pos.where(F.col("loaded_at") >= F.lit("2023-01-01").cast("timestamp"))
    one = tables.upsert_current(spark, f"{scratch}/a", pos, "fact_pos_weekly", POS_GRAIN, range_column="date_id")
    tables.upsert_current(spark, f"{scratch}/b", late, "fact_pos_weekly", POS_GRAIN, range_column="date_id")
    two = tables.upsert_current(spark, f"{scratch}/b", early, "fact_pos_weekly", POS_GRAIN)
    assert _same(one, two)
    # Each returned frame reads the table as of its merge; compare before merging again.
    again = tables.upsert_current(spark, f"{scratch}/b", late, "fact_pos_weekly", POS_GRAIN)
    assert _same(one, again)


def test_conform_classifies_every_record_once(spark, root):
    from plandesk.sources.warehouse import Warehouse

    wh = Warehouse(spark, root)
    classified = audit.classify_plan_rows(wh.plan, wh.sku, wh.account, wh.version)
    assert classified.count() == wh.plan.select("record_id").distinct().count()
    reasons = {r.reason for r in classified.select("reason").distinct().collect()}
    assert reasons <= set(audit.PLAN_REJECT_REASONS) | {None}


def test_conform_table_splits_bad_values(spark):
    raw = spark.createDataFrame(
        [("1", "S1", "2024-01-01"), ("", "S2", "2024-01-01"), ("3", "S3", "soon")],
        "promotion_id STRING, sku_id STRING, start_date STRING",
    ).select(
        "promotion_id", F.lit("n").alias("promotion_name"), F.lit("t").alias("promotion_type"),
        "start_date", F.lit("").alias("end_date"), "sku_id", F.lit("A1").alias("key_account_id"),
        F.lit("0.1").alias("expected_lift_pct"),
    )
    accepted, rejected = tables.conform_table(raw, "dim_promotion")
    assert [r.promotion_id for r in accepted.collect()] == ["1"]
    assert accepted.first().end_date is None
    assert sorted(r.reason for r in rejected.collect()) == ["bad_value", "missing_promotion_id"]


def test_refresh_survives_a_bad_table_and_restarts(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    target = f"{scratch}/wh"
    first = {r.table_name: r for r in refresh.refresh_warehouse(
        spark, lambda n: read_table(spark, root, n), target, run_id="r1").collect()}
    assert {r.status for r in first.values()} == {"ok"} and len(first) == 12

    def broken(name):
        df = read_table(spark, root, name)
        return df.drop("sku_name") if name == "dim_sku" else df

    second = {r.table_name: r for r in refresh.refresh_warehouse(spark, broken, target, run_id="r2").collect()}
    assert second["dim_sku"].status == "failed" and second["dim_sku"].rows_written == 0
    assert second["fact_financial_plan"].status == "ok"
    kept = refresh.read_current(spark, target, "dim_sku")
    assert kept.count() == read_table(spark, root, "dim_sku").count()
    assert spark.table("v_demand_plan_summary").count() > 0
    # A restart of run r2 reuses what r2 already wrote.
    again = refresh.refresh_warehouse(spark, broken, target, run_id="r2", views=False)
    assert {r.table_name: r.rows_written for r in again.collect()}["fact_pos_weekly"] == second["fact_pos_weekly"].rows_written


def test_integrity_report_has_every_check(spark, root):
    from plandesk.sources.warehouse import Warehouse

    wh = Warehouse(spark, root)
    facts = {n: read_table(spark, root, n) for n in audit.UNITS_COLUMN}
    out = audit.plan_integrity_report(facts, wh.sku, wh.account).collect()
    assert len(out) == 18 and all(r.rows >= 0 for r in out)
    copies = {r.table_name: r.rows for r in out if r.check == "copy"}
    plan = facts["fact_financial_plan"]
    assert copies["fact_financial_plan"] == plan.count() - plan.select("record_id").distinct().count()


def test_conform_writes_disjoint_accepted_and_quarantine(spark, data_dir, scratch):
    from plandesk.plans import storage

    root = os.path.join(data_dir, "odd")
    rejected = storage.conform_plan_rows(spark, root, target=f"{scratch}/conform")
    accepted = tables.read_written(spark, f"{scratch}/conform/accepted", "fact_financial_plan")
    plan = read_table(spark, root, "fact_financial_plan")
    assert accepted.dtypes == plan.dtypes
    ids_ok = accepted.select("record_id")
    ids_bad = rejected.select("record_id")
    assert ids_ok.intersect(ids_bad).count() == 0
    assert ids_ok.count() == ids_ok.distinct().count()
    assert ids_ok.unionByName(ids_bad).distinct().count() == plan.select("record_id").distinct().count()
    assert rejected.count() > 0


def test_upsert_moves_a_restated_row_between_partitions(spark, scratch):
    # Made-up rows: a resend that carries a different (wrong) fiscal year.
    base = {"sku_id": "S1", "key_account_id": "A1", "date_id": dt.date(2024, 1, 1), "fiscal_week": 48,
            "is_partial_week": False}
    first = table(spark, "fact_pos_weekly", [{**base, "record_id": "a", "fiscal_year": 2023,
                                              "pos_units": 1.0, "loaded_at": dt.datetime(2024, 1, 9)}])
    resend = table(spark, "fact_pos_weekly", [{**base, "record_id": "b", "fiscal_year": 2024,
                                               "pos_units": 2.0, "loaded_at": dt.datetime(2024, 1, 20)}])
    path = f"{scratch}/moves"
    tables.upsert_current(spark, path, first, "fact_pos_weekly", POS_GRAIN, range_column="date_id")
    out = tables.upsert_current(spark, path, resend, "fact_pos_weekly", POS_GRAIN, range_column="date_id")
    assert [(r.record_id, r.pos_units) for r in out.collect()] == [("b", 2.0)]
