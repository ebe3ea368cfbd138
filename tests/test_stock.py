"""Stock positions from a stream, moves between accounts, and forecasts in force."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from plandesk.operators import stock
from plandesk.streaming import stock_stream
from tests.builders import table

DAY = dt.date(2025, 12, 1)


def positions(rows):
    return {(r.sku_id, r.key_account_id): tuple(r[2:]) for r in rows.collect()}


def test_positions_do_not_depend_on_order_cuts_or_restarts(spark, root, scratch):
    pos = spark.read.parquet(f"{root}/fact_pos_weekly.parquet")
    expected = pos.groupBy("sku_id", "key_account_id").agg(
        F.max_by(
            F.struct("date_id", "pos_units", "inventory_on_hand_units", "weeks_of_supply"),
            F.struct("date_id", "loaded_at", "record_id"),
        ).alias("n")
    )
    risk = F.coalesce(F.col("n.weeks_of_supply") < 4, F.lit(False))
    expected = positions(expected.select("sku_id", "key_account_id", "n.*", risk))
    for seed, halves in ((1, 1), (2, 2)):
        feed, state = f"{scratch}/feed{seed}", f"{scratch}/state{seed}"
        for half in range(halves):
            # Weeks arrive in random order; the second half only after a stop.
            part = pos.where(F.pmod(F.hash("record_id"), F.lit(halves)) == half)
            part.orderBy(F.rand(seed)).repartition(3).write.mode("append").parquet(feed)
            stream = stock_stream.start_stock_position_stream(spark, feed, state, max_files_per_trigger=seed)
            stream.awaitTermination()
        assert positions(stock_stream.read_positions(spark, state)) == expected


def test_a_resent_week_replaces_values_even_with_nulls(spark, scratch):
    row = {"sku_id": "S", "key_account_id": None, "fiscal_year": 2025, "fiscal_week": 1, "is_partial_week": False}
    rows = [
        {**row, "date_id": DAY, "weeks_of_supply": 2.0, "loaded_at": dt.datetime(2025, 12, 9)},
        {**row, "date_id": DAY, "weeks_of_supply": None, "loaded_at": dt.datetime(2025, 12, 10)},
        {**row, "date_id": DAY - dt.timedelta(7), "weeks_of_supply": 1.0, "loaded_at": dt.datetime(2025, 12, 30)},
    ]
    newest = stock_stream.newest_positions(table(spark, "fact_pos_weekly", rows)).first().newest
    assert (newest.date_id, newest.weeks_of_supply) == (DAY, None)


def moves(spark, rows):
    made = spark.createDataFrame(
        rows, "sku_id string, key_account_id string, date_id date, pos_units double, inventory_on_hand_units double"
    )
    found = stock.rebalance_stock(made, F.lit(DAY)).collect()
    return {(r.sku_id, r.from_account_id, r.to_account_id): r.units for r in found}


def test_surplus_covers_need_largest_first(spark):
    rows = [("S", "A", DAY, 0.0, 50.0), ("S", "B", DAY, 0.0, 30.0), ("S", "C", DAY, 15.0, 0.0), ("S", "D", DAY, 10.0, 0.0)]
    rows += [("S", "old", DAY - dt.timedelta(29), 0.0, 99.0), ("S", None, DAY, 0.0, 99.0), ("S", "x", DAY, None, 9.0)]
    assert moves(spark, rows) == {("S", "A", "C"): 50.0, ("S", "B", "C"): 10.0, ("S", "B", "D"): 20.0}
    assert moves(spark, rows[:2]) == {}


def test_no_account_gives_or_gets_too_much(spark):
    draw = random.Random(8)
    rows = [(f"S{i % 20}", f"A{i:03}", DAY, float(draw.randint(0, 9)), float(draw.randint(0, 60))) for i in range(400)]
    gaps = {(s, a): stock_ - 4 * sold for s, a, _, sold, stock_ in rows}
    given, got, total = {}, {}, {}
    for (s, a, b), units in moves(spark, rows).items():
        given[s, a], got[s, b] = given.get((s, a), 0) + units, got.get((s, b), 0) + units
        total[s] = total.get(s, 0) + units
    assert all(units <= gaps[key] for key, units in given.items())
    assert all(units <= -gaps[key] for key, units in got.items())
    for s in {s for s, _ in gaps}:
        own = [gap for (sku, _), gap in gaps.items() if sku == s]
        assert total.get(s, 0) == min(sum(g for g in own if g > 0), -sum(g for g in own if g < 0))


def test_a_split_week_uses_both_months_forecasts(spark):
    pair = {"sku_id": "S", "key_account_id": "A"}
    pos = table(spark, "fact_pos_weekly", [{**pair, "date_id": dt.date(2024, 4, 29), "pos_units": 60.0}])
    made = dt.date(2023, 12, 1)
    snaps = [
        {**pair, "fiscal_year": 2024, "fiscal_month": 4, "version_id": "LAG4", "snapshot_date": made, "forecast_units": 300.0},
        {**pair, "fiscal_year": 2024, "fiscal_month": 5, "version_id": "LAG5", "snapshot_date": made, "forecast_units": 310.0},
        {**pair, "fiscal_year": 2024, "fiscal_month": 5, "version_id": "LAG4", "snapshot_date": dt.date(2024, 1, 1), "forecast_units": 9.0},
    ]
    row = stock.forecast_when_ordered(pos, table(spark, "fact_forecast_snapshot", snaps)).first()
    assert (row.order_date, row.snapshot_date, row.expected_units) == (dt.date(2023, 12, 31), made, pytest.approx(70))
    row = stock.forecast_when_ordered(pos, table(spark, "fact_forecast_snapshot", snaps[:1])).first()
    assert (row.snapshot_date, row.expected_units) == (made, None)
