"""Weekly POS to months: the three modes on hand-worked weeks."""

import datetime as dt

from pyspark.sql import functions as F

from plandesk.operators import pos
from tests.builders import table


def _pos(spark, rows):
    base = {"sku_id": "S1", "key_account_id": "A1", "fiscal_year": 2024, "fiscal_week": 1, "is_partial_week": False}
    return table(spark, "fact_pos_weekly", [{**base, **r} for r in rows])


def test_reference_proration_drops_the_earlier_share(spark):
    df = _pos(spark, [{"date_id": dt.date(2024, 4, 29), "pos_units": 70.0, "pos_dollars": 7.0}])
    rows = pos.pos_monthly(df).collect()
    assert len(rows) == 1
    row = rows[0]
    assert (row.calendar_month, row.calendar_month_name) == (4, "April")
    assert abs(row.pos_units_monthly - 50.00002) < 1e-9


def test_week_53_counts_whole(spark):
    df = _pos(spark, [{"date_id": dt.date(2022, 1, 31), "pos_units": 70.0}])
    assert pos.pos_monthly(df).first().pos_units_monthly == 70.0


def test_by_day_keeps_totals(spark):
    df = _pos(
        spark,
        [
            {"date_id": dt.date(2024, 4, 29), "pos_units": 70.0, "inventory_on_hand_units": 10.0},
            {"date_id": dt.date(2024, 5, 6), "pos_units": 7.0, "inventory_on_hand_units": 20.0},
        ],
    )
    out = {r.calendar_month: r for r in pos.pos_monthly_by_day(df).collect()}
    assert abs(out[4].pos_units - 20.0) < 1e-9 and abs(out[5].pos_units - 57.0) < 1e-9
    assert out[5].avg_inventory == 15.0 and out[4].avg_inventory == 10.0


def test_by_day_law_on_real_rows(spark, root):
    from plandesk.sources.warehouse import Warehouse

    current = Warehouse(spark, root).current_pos
    monthly = pos.pos_monthly_by_day(current).agg(F.sum("pos_units")).first()[0]
    weekly = current.agg(F.sum("pos_units")).first()[0]
    assert abs(monthly - weekly) < 1e-6 * abs(weekly)


def test_fiscal_months_and_month_names(spark):
    df = _pos(
        spark,
        [
            {"date_id": dt.date(2024, 7, 29), "pos_units": 1.0},
            {"date_id": dt.date(2024, 8, 5), "pos_units": 1.0},
            {"date_id": dt.date(2024, 9, 30), "pos_units": 1.0},
            {"date_id": dt.date(2024, 10, 7), "pos_units": 1.0},
        ],
    )
    got = sorted((r.fiscal_month, r.gregorian_month_name) for r in pos.pos_monthly_fiscal(df).collect())
    assert got == [(6, "July"), (7, "August"), (9, "October"), (9, "September")]


def test_pos_vs_sell_in_keeps_null_accounts_and_one_sided_keys(spark):
    by_month = spark.createDataFrame(
        [("S1", None, 2024, 4, 10.0), ("S1", "A1", 2024, 5, 6.0)],
        "sku_id STRING, key_account_id STRING, calendar_year BIGINT, calendar_month BIGINT, pos_units DOUBLE",
    )
    plan = table(
        spark,
        "fact_financial_plan",
        [
            {"sku_id": "S1", "key_account_id": None, "fiscal_year": 2024, "fiscal_month": 4,
             "version_id": "LATEST_EST", "sell_in_units": 20.0},
            {"sku_id": "S1", "key_account_id": "A1", "fiscal_year": 2024, "fiscal_month": 6,
             "version_id": "LATEST_EST", "sell_in_units": 3.0},
        ],
    )
    got = sorted((r.month, r.pos_units, r.sell_in_units, r.ratio) for r in pos.pos_vs_sell_in(by_month, plan).collect())
    assert got == [(4, 10.0, 20.0, 0.5), (5, 6.0, 0.0, None), (6, 0.0, 3.0, 0.0)]


def test_late_arrival_counts(spark):
    week = dt.date(2024, 1, 1)
    df = _pos(
        spark,
        [
            {"record_id": "a", "date_id": week, "loaded_at": dt.datetime(2024, 1, 9, 23, 0)},
            {"record_id": "a", "date_id": week, "loaded_at": dt.datetime(2024, 1, 9, 23, 0)},
            {"record_id": "b", "date_id": week, "loaded_at": dt.datetime(2024, 2, 20, 1, 0)},
            {"record_id": "c", "date_id": week, "key_account_id": None, "loaded_at": dt.datetime(2024, 1, 10)},
        ],
    )
    row = pos.pos_late_arrival_report(df).first()
    assert (row.rows, row.late_rows, row.resent_rows, row.max_delay_days) == (3, 1, 1, 50)


def test_promotion_lift(spark):
    promo = table(
        spark,
        "dim_promotion",
        [
            {"promotion_id": "P1", "promotion_name": "p", "promotion_type": "TPR", "sku_id": "S1",
             "key_account_id": "A1", "start_date": dt.date(2024, 3, 4), "end_date": dt.date(2024, 3, 17),
             "expected_lift_pct": 0.2},
            {"promotion_id": "P2", "promotion_name": "q", "promotion_type": "TPR", "sku_id": "S1",
             "key_account_id": "A1", "start_date": dt.date(2024, 3, 4), "end_date": dt.date(2024, 3, 1)},
        ],
    )
    weeks = [dt.date(2024, 1, 8) + dt.timedelta(days=7 * i) for i in range(10)]
    df = _pos(spark, [{"date_id": d, "pos_units": 20.0 if d >= dt.date(2024, 3, 4) else 10.0} for d in weeks])
    out = pos.promotion_lift_actual(promo, df).collect()
    assert len(out) == 1
    row = out[0]
    assert (row.promo_weeks, row.base_weeks, row.observed_lift) == (2, 8, 1.0)


def test_sell_through_by_account_quarters(spark):
    weeks = _pos(
        spark,
        [
            {"date_id": dt.date(2024, 3, 25), "pos_units": 70.0, "inventory_on_hand_units": 100.0},
            # Two days in April and five in May: all of it stays in the second quarter.
            {"date_id": dt.date(2024, 4, 29), "pos_units": 70.0, "inventory_on_hand_units": 40.0},
            # The last week reports no inventory, so the week before it counts.
            {"date_id": dt.date(2024, 6, 24), "pos_units": 14.0},
            # One day in September, six in October; its inventory belongs to its Monday's quarter.
            {"sku_id": "S2", "date_id": dt.date(2024, 9, 30), "pos_units": 70.0, "inventory_on_hand_units": 7.0},
            {"sku_id": "S3", "key_account_id": None, "date_id": dt.date(2024, 1, 1), "pos_units": 7.0,
             "inventory_on_hand_units": 5.0},
        ],
    )
    plan_base = {"sku_id": "S1", "key_account_id": "A1", "fiscal_year": 2024, "version_id": "LATEST_EST"}
    plan = table(
        spark,
        "fact_financial_plan",
        [
            {**plan_base, "fiscal_month": 5, "sell_in_units": 100.0},
            {**plan_base, "fiscal_month": 6, "sell_in_units": 50.0},
            {**plan_base, "fiscal_month": 4, "sell_in_units": 999.0, "version_id": "BUDGET"},
            {**plan_base, "fiscal_month": 4, "sell_in_units": None},
            {**plan_base, "sku_id": "S4", "fiscal_month": 2, "sell_in_units": 30.0},
        ],
    )
    out = {(r.key_account_id, r.quarter): r for r in pos.sell_through_by_account(weeks, plan).collect()}
    assert set(out) == {("A1", 1), ("A1", 2), ("A1", 3), ("A1", 4), (None, 1)}

    q1 = out[("A1", 1)]
    assert (q1.year, q1.skus, q1.pos_units, q1.sell_in_units) == (2024, 2, 70.0, 30.0)
    assert abs(q1.sell_through_rate - 70.0 / 30.0) < 1e-12
    assert q1.end_inventory_units == 100.0
    assert abs(q1.weeks_of_supply - 100.0 / (70.0 / 13.0)) < 1e-9  # 91 days in 2024's first quarter

    q2 = out[("A1", 2)]
    assert (q2.skus, q2.end_inventory_units) == (1, 40.0)
    assert abs(q2.pos_units - 84.0) < 1e-9 and q2.sell_in_units == 150.0
    assert abs(q2.sell_through_rate - 0.56) < 1e-12

    q3, q4 = out[("A1", 3)], out[("A1", 4)]
    assert abs(q3.pos_units - 10.0) < 1e-9 and q3.sell_in_units == 0.0 and q3.sell_through_rate is None
    assert abs(q3.weeks_of_supply - 9.2) < 1e-9  # 7 units over 10 sold in 92 / 7 weeks
    assert abs(q4.pos_units - 60.0) < 1e-9
    assert q4.end_inventory_units is None and q4.weeks_of_supply is None

    unknown = out[(None, 1)]
    assert (unknown.skus, unknown.pos_units, unknown.end_inventory_units) == (1, 7.0, 5.0)


def test_demand_spikes_and_drops(spark):
    start = dt.date(2024, 1, 1)
    rows = []
    for i, units in enumerate([10.0, 12.0, 10.0, None, 12.0, 10.0, 12.0, 10.0, 12.0, 100.0]):
        rows.append({"date_id": start + dt.timedelta(weeks=i), "pos_units": units})
    for i, units in enumerate([100.0, 102.0, 100.0, 102.0, 100.0, 102.0, 0.0]):
        rows.append({"sku_id": "S2", "date_id": start + dt.timedelta(weeks=i), "pos_units": units})
    # Flat demand has no spread to measure against, and three weeks are too few.
    for i, units in enumerate([5.0] * 6 + [50.0]):
        rows.append({"sku_id": "S3", "date_id": start + dt.timedelta(weeks=i), "pos_units": units})
    for i, units in enumerate([1.0, 2.0, 1.0, 90.0]):
        rows.append({"sku_id": "S4", "date_id": start + dt.timedelta(weeks=i), "pos_units": units})
    out = {r.sku_id: r for r in pos.pos_demand_spikes(_pos(spark, rows)).collect()}
    assert set(out) == {"S1", "S2"}
    spike = out["S1"]
    # The null week is skipped: the eight weeks before are 10, 12 alternating.
    assert (spike.date_id, spike.prior_weeks, spike.direction) == (dt.date(2024, 3, 4), 8, "spike")
    assert spike.trailing_mean == 11.0 and abs(spike.trailing_std - (8 / 7) ** 0.5) < 1e-12
    assert abs(spike.z_score - 89.0 / (8 / 7) ** 0.5) < 1e-9
    drop = out["S2"]
    assert (drop.prior_weeks, drop.direction) == (6, "drop")
    assert abs(drop.z_score + 101.0 / (6 / 5) ** 0.5) < 1e-9


def test_inventory_projection(spark):
    weeks = _pos(
        spark,
        [
            {"date_id": dt.date(2024, 1, 1), "pos_units": 10.0, "inventory_on_hand_units": 100.0},
            {"date_id": dt.date(2024, 1, 8), "pos_units": 20.0, "inventory_on_hand_units": 90.0},
            # Later weeks without inventory neither start the projection nor set its rate.
            {"date_id": dt.date(2024, 1, 15), "pos_units": 30.0},
            {"date_id": dt.date(2024, 1, 22)},
            {"sku_id": "S2", "date_id": dt.date(2024, 1, 1), "pos_units": 50.0, "inventory_on_hand_units": 20.0},
            {"sku_id": "S3", "key_account_id": None, "date_id": dt.date(2024, 1, 1), "pos_units": 5.0,
             "inventory_on_hand_units": 5.0},
            {"sku_id": "S4", "date_id": dt.date(2024, 1, 1), "inventory_on_hand_units": 7.0},
        ],
    )
    base = {"sku_id": "S1", "key_account_id": "A1", "fiscal_year": 2024, "version_id": "LATEST_EST"}
    plan = table(
        spark,
        "fact_financial_plan",
        [
            {**base, "fiscal_month": 1, "sell_in_units": 31.0, "total_forecast_units": 999.0},
            # No sell-in yet: the forecast is the planned receipt (29 days in February 2024).
            {**base, "fiscal_month": 2, "sell_in_units": None, "total_forecast_units": 290.0},
            {**base, "fiscal_month": 2, "version_id": "BUDGET", "sell_in_units": 9999.0},
        ],
    )
    out = pos.inventory_projection(weeks, plan, weeks_ahead=5).collect()
    by_pair = {}
    for r in out:
        by_pair.setdefault(r.sku_id, []).append(r)
    assert set(by_pair) == {"S1", "S2", "S4"}
    s1 = sorted(by_pair["S1"], key=lambda r: r.week_index)
    assert [r.week_start for r in s1] == [dt.date(2024, 1, 15) + dt.timedelta(weeks=i) for i in range(5)]
    assert all(r.start_date == dt.date(2024, 1, 8) and r.expected_pos_units == 15.0 for r in s1)
    receipts = [7.0, 7.0, 43.0, 70.0, 70.0]  # the third week has three January and four February days
    assert all(abs(r.receipts_units - x) < 1e-9 for r, x in zip(s1, receipts))
    assert all(abs(r.projected_on_hand - x) < 1e-9 for r, x in zip(s1, [82.0, 74.0, 102.0, 157.0, 212.0]))
    assert not any(r.stockout for r in s1)
    s2 = sorted(by_pair["S2"], key=lambda r: r.week_index)
    assert [r.projected_on_hand for r in s2] == [-30.0, -80.0, -130.0, -180.0, -230.0]
    assert all(r.stockout and r.receipts_units == 0.0 for r in s2)
    assert all(r.expected_pos_units == 0.0 and r.projected_on_hand == 7.0 for r in by_pair["S4"])


def test_promotion_overlap(spark):
    def promo(pid, start, end, sku="S1", account="A1"):
        return {"promotion_id": pid, "sku_id": sku, "key_account_id": account,
                "start_date": start, "end_date": end}

    d = dt.date
    promos = table(
        spark,
        "dim_promotion",
        [
            promo("P1", d(2024, 3, 1), d(2024, 3, 10)),
            promo("P1", d(2024, 3, 1), d(2024, 3, 10)),  # a repeated row counts once
            promo("P2", d(2024, 3, 8), d(2024, 3, 20)),
            promo("P3", d(2024, 3, 9), d(2024, 3, 9)),
            promo("P4", d(2024, 3, 1), d(2024, 3, 31), account="A2"),  # another account
            promo("P5", d(2024, 12, 20), d(2099, 1, 1)),  # runs for decades
            promo("P8", d(2101, 2, 1), d(2101, 2, 10)),  # both after any plan
            promo("P9", d(2101, 2, 6), d(2101, 2, 20)),
            promo("P6", d(2024, 3, 5), d(2024, 3, 1)),  # ends before it starts
            promo("P7", d(2024, 3, 5), d(2024, 3, 6), account=None),
        ],
    )
    out = {r.promotion_id: r for r in pos.promotion_overlap(promos).collect()}
    assert set(out) == {"P1", "P2", "P3", "P4", "P5", "P8", "P9"}
    # P1 and P2 share 8-10 March; P3 adds a third promotion on the 9th.
    assert (out["P1"].days, out["P1"].overlap_days, out["P1"].active_at_start) == (10, 3, 1)
    assert (out["P2"].days, out["P2"].overlap_days, out["P2"].active_at_start) == (13, 3, 2)
    assert (out["P3"].days, out["P3"].overlap_days, out["P3"].active_at_start) == (1, 1, 3)
    assert (out["P4"].days, out["P4"].overlap_days, out["P4"].active_at_start) == (31, 0, 1)
    assert (out["P5"].days, out["P5"].overlap_days) == ((d(2099, 1, 1) - d(2024, 12, 20)).days + 1, 0)
    assert (out["P8"].days, out["P8"].overlap_days) == (10, 5)
    assert (out["P9"].days, out["P9"].overlap_days, out["P9"].active_at_start) == (15, 5, 2)
