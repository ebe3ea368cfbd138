"""Lasting shifts of demand: a pair's history cut into periods of one level each."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plandesk.operators.forecasting import PAIR


def period_ends(values: np.ndarray, least: int, penalty: float) -> list[int]:
    """Where the periods of the cheapest cut of ``values`` end (exclusive).

    A cut costs the squared differences from each period's mean, plus ``penalty``
    per period.  Periods have ``least`` values or more; fewer than twice that many
    values stay whole.  Ties go to fewer periods, then to earlier cuts.
    """
    if len(values) < 2 * least:
        return [len(values)]
    values = values - values.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (values, values**2))
    # Cost, number of periods and their ends for the values before each place.
    best: dict[int, tuple[float, int, tuple[int, ...]]] = {0: (0.0, 0, ())}
    for end in range(least, len(values) + 1):
        starts = np.array([0, *range(least, end - least + 1)])
        spread = squares[end] - squares[starts] - (sums[end] - sums[starts]) ** 2 / (end - starts)
        costs = np.array([best[start][0] for start in starts.tolist()]) + spread + penalty
        lowest = float(costs.min())
        equal = starts[costs <= lowest + 1e-9].tolist()
        best[end] = min((lowest, best[start][1] + 1, (*best[start][2], end)) for start in equal)
    return list(best[len(values)][2])


def demand_level_shifts(
    actuals: DataFrame, sku: DataFrame, profile: DataFrame, least_months: int = 6, penalty: float = 0.5
) -> DataFrame:
    """One row per SKU-account pair and period of steady demand, in order of time.

    Sell-in is divided by twelve times the category's share of its calendar month
    (``profile``: ``category_id``, ``month``, ``share``), so that season is no shift,
    and compared by logarithms, so that doubling counts alike at every size.  Months
    without sales or without a share above 0 are skipped.  See :func:`period_ends` for
    the cut.  ``change`` is null for a pair's first period.

    Only one short array per pair, a value per month, reaches Python.
    """

    @F.pandas_udf("array<int>")
    def cut(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(lambda values: period_ends(np.asarray(values, dtype=float), least_months, penalty))

    units = F.col("sell_in_units")
    sold = actuals.where(F.col("key_account_id").isNotNull() & (units > 0) & (units < float("inf")))
    # Twelve rows per category.
    shares = F.broadcast(
        profile.where("share > 0").select(F.col("category_id").alias("_category"), "month", "share")
    )
    same = F.col("category_id").eqNullSafe(F.col("_category")) & (F.col("fiscal_month") == F.col("month"))
    points = (
        sold.join(sku.select("sku_id", "category_id"), "sku_id")
        .join(shares, same)
        .select(
            *PAIR,
            F.struct(
                F.make_date(F.col("fiscal_year").cast("int"), F.col("fiscal_month").cast("int"), F.lit(1)).alias("month"),
                F.ln(units / (12 * F.col("share"))).alias("value"),
            ).alias("point"),
        )
    )
    series = points.groupBy(*PAIR).agg(F.sort_array(F.collect_list("point")).alias("points"))
    ends = series.withColumn("ends", cut(F.col("points.value")))

    def period(end, number):
        start = F.coalesce(F.get("ends", number - 1), F.lit(0))
        part = F.slice("points", start + 1, end - start)
        total = F.aggregate(part, F.lit(0.0), lambda sum_, point: sum_ + point["value"])
        return F.struct(
            F.element_at(part, 1)["month"].alias("first_month"),
            F.element_at(part, -1)["month"].alias("last_month"),
            (end - start).cast("bigint").alias("months"),
            F.exp(total / (end - start)).alias("level_units"),
        )

    periods = ends.select(*PAIR, F.transform("ends", period).alias("periods"))
    before = F.get("periods", F.col("pos") - 1)["level_units"]
    return periods.select(*PAIR, "periods", F.posexplode("periods").alias("pos", "p")).select(
        *PAIR,
        (F.col("pos") + 1).cast("bigint").alias("period_no"),
        "p.*",
        (F.col("p.level_units") / before - 1).alias("change"),
    )
