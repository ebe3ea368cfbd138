"""Demand periods against every possible cut, and on small hand-made histories."""

from itertools import combinations

import numpy as np
import pytest

from plandesk.operators.level_shifts import demand_level_shifts, period_ends
from plandesk.plans import history


def _cheapest(values, least, penalty):
    found = []
    for cuts in range(len(values) // least):
        for inner in combinations(range(1, len(values)), cuts):
            edges = [0, *inner, len(values)]
            parts = [values[a:b] for a, b in zip(edges, edges[1:])]
            if min(map(len, parts)) >= least:
                cost = sum(((part - part.mean()) ** 2).sum() + penalty for part in parts)
                found.append((round(cost, 9), len(parts), edges[1:]))
    return min(found)[2]


@pytest.mark.parametrize("seed", range(30))
def test_cut_is_the_cheapest_of_all(seed):
    draw = np.random.default_rng(seed)
    values = draw.normal(0, 0.3, draw.integers(6, 18))
    values[len(values) // 2 :] += draw.choice([0.0, 0.7, -1.2])
    assert period_ends(values, 3, 0.5) == _cheapest(values, 3, 0.5)


def test_ties_go_to_fewer_periods_then_earlier_cuts():
    assert period_ends(np.zeros(24), 6, 0.0) == [24]
    # The value between both levels costs the same on either side.
    assert period_ends(np.array([0.0] * 6 + [1.0] + [2.0] * 6), 6, 0.5) == [6, 13]


def _periods(spark, series):
    rows = [
        (sku, "A", 2020 + month // 12, month % 12 + 1, units)
        for sku, values in series.items()
        for month, units in enumerate(values)
    ]
    actuals = spark.createDataFrame(
        rows, "sku_id string, key_account_id string, fiscal_year bigint, fiscal_month bigint, sell_in_units double"
    )
    sku = spark.createDataFrame([(name, None) for name in series], "sku_id string, category_id string")
    # December has twice the sales of other months.
    shares = [(None, month, (2 if month == 12 else 1) / 13) for month in range(1, 13)]
    profile = spark.createDataFrame(shares, "category_id string, month bigint, share double")
    found = {}
    for row in demand_level_shifts(actuals, sku, profile).orderBy("sku_id", "period_no").collect():
        found.setdefault(row.sku_id, []).append(row)
    return found


def test_finds_lasting_shifts_only(spark):
    season = [200.0 if month % 12 == 11 else 100.0 for month in range(24)]
    found = _periods(
        spark,
        {
            "doubled": [units * (1 + (month >= 12)) for month, units in enumerate(season)],
            "one month": [units * (1 + (month == 9)) for month, units in enumerate(season)],
            "short": [1.0] * 5 + [900.0] * 6,
            "gaps": [None, 0.0, -3.0, float("nan"), 50.0],
        },
    )
    first, second = found["doubled"]
    assert (first.months, second.months, first.change) == (12, 12, None)
    assert str(second.first_month) == "2021-01-01" and str(second.last_month) == "2021-12-01"
    assert second.change == pytest.approx(1.0) and first.level_units == pytest.approx(100 * 13 / 12)
    assert [len(found[name]) for name in ("one month", "short", "gaps")] == [1, 1, 1]
    assert found["gaps"][0].months == 1


def test_report_covers_every_month_once(spark, root):
    rows = history.demand_level_shifts(spark, root).collect()
    assert rows and len({(r.sku_id, r.key_account_id, r.period_no) for r in rows}) == len(rows)
    assert all(r.months >= 6 for r in rows if r.period_no > 1)
    assert all((r.change is None) == (r.period_no == 1) for r in rows)
