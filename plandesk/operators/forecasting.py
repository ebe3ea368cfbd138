"""Demand history: seasonal profiles, smoothed levels, cleaned history, forecasts.

All of them work on monthly actuals per SKU-account pair (see
:func:`plandesk.operators.derive.monthly_actuals`) and stay in built-in
expressions: a pair's history is never gathered into one Python object.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plandesk.functions.numeric import month_index

PAIR = ("sku_id", "key_account_id")


def seasonal_profile_by_category(
    actuals: DataFrame, sku: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Share of each category's sell-in falling in each calendar month.

    Categories with a positive total over the years get all twelve months,
    with 0 for a month without sales; shares of a category sum to 1.
    """
    rows = actuals.where(
        F.col("key_account_id").isNotNull() & F.col("fiscal_year").between(first_year, last_year)
    ).join(sku.select("sku_id", "category_id"), "sku_id")
    by_month = rows.groupBy("category_id", F.col("fiscal_month").alias("month")).agg(
        F.sum("sell_in_units").alias("_units")
    )
    totals = by_month.groupBy("category_id").agg(F.sum("_units").alias("_total")).where(
        F.col("_total") > 0
    )
    grid = totals.select(
        "category_id", "_total", F.explode(F.sequence(F.lit(1).cast("bigint"), F.lit(12).cast("bigint"))).alias("month")
    )
    units = F.coalesce(F.col("_units"), F.lit(0.0))
    # One row per category and month: bounded by the category dimension.
    of = by_month.select(F.col("category_id").alias("_category"), F.col("month").alias("_month"), "_units")
    same = F.col("category_id").eqNullSafe(F.col("_category")) & (F.col("month") == F.col("_month"))
    return grid.join(F.broadcast(of), same, "left").select(
        "category_id", "month", units.alias("units"), (units / F.col("_total")).alias("share")
    )


def smoothed_demand_level(actuals: DataFrame, alpha: float = 0.3) -> DataFrame:
    """Exponentially smoothed level per pair through its months in order.

    The recursion level_1 = x_1, level_n = alpha x_n + (1 - alpha) level_(n-1)
    unrolls to level_n = b^n * sum_i w_i x_i b^-i with b = 1 - alpha,
    w_1 = 1 and w_i = alpha after that, so one running-sum window per pair
    computes every level without a sequential loop.  Doubles keep this exact
    to rounding for histories up to about 1,900 months at alpha = 0.3.
    """
    beta = 1.0 - alpha
    ordered = Window.partitionBy(*PAIR).orderBy("fiscal_year", "fiscal_month")
    rows = actuals.where(F.col("key_account_id").isNotNull()).select(
        *PAIR, "fiscal_year", "fiscal_month", "sell_in_units"
    )
    n = F.row_number().over(ordered)
    with_n = rows.withColumn("_n", n)
    weight = F.when(F.col("_n") == 1, F.lit(1.0)).otherwise(F.lit(alpha))
    term = weight * F.col("sell_in_units") * F.pow(F.lit(beta), -F.col("_n"))
    running = F.sum(term).over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return with_n.select(
        *PAIR,
        "fiscal_year",
        "fiscal_month",
        "sell_in_units",
        (F.pow(F.lit(beta), F.col("_n")) * running).alias("level"),
    )


def category_season_index(
    history: DataFrame, sku: DataFrame, end: int, years: int = 4
) -> DataFrame:
    """Seasonal index per category and calendar month over the last ``years`` years.

    A month's index is its sell-in over the category's mean month, so the
    twelve indices of a category average 1.  Pooling a whole category gives
    a far steadier seasonal shape than any single pair's history.
    """
    recent = history.where(F.col("t") > end - 12 * years).join(
        sku.select("sku_id", "category_id"), "sku_id"
    )
    by_month = recent.groupBy(
        "category_id", (((F.col("t") - 1) % 12) + 1).alias("month")
    ).agg(F.sum("x").alias("_units"))
    mean_month = by_month.groupBy("category_id").agg((F.sum("_units") / 12).alias("_mean"))
    return by_month.join(mean_month, "category_id").where(F.col("_mean") > 0).select(
        "category_id", "month", (F.col("_units") / F.col("_mean")).alias("season_index")
    )


def stat_forecast(
    actuals: DataFrame,
    sku: DataFrame,
    train_end: tuple[int, int],
    first_target: tuple[int, int],
    last_target: tuple[int, int],
    min_history: int = 12,
    index_years: int = 4,
    clean_history: bool = True,
) -> DataFrame:
    """Level times seasonal index: a forecast per pair for the target months.

    The pair's level is its mean sell-in over the last twelve training
    months (all its training months when none is recent).  The month's
    shape comes from :func:`category_season_index` of the SKU's category
    (1 for a SKU without one).  Unlike the seasonal naive forecast, which
    copies one noisy month from a year earlier, both parts average many
    months.  Forecasts are never negative.  Pairs need ``min_history``
    training months.

    With ``clean_history`` the model is fitted on :func:`corrected_history`
    of the training months alone (promotion lift removed, outliers clipped),
    so nothing from the forecast months leaks into the bounds.
    """
    end = train_end[0] * 12 + train_end[1]
    lo = first_target[0] * 12 + first_target[1]
    hi = last_target[0] * 12 + last_target[1]
    t = month_index(F.col("fiscal_year"), F.col("fiscal_month"))
    training = actuals.where(
        F.col("key_account_id").isNotNull() & F.col("sell_in_units").isNotNull() & (t <= end)
    )
    units = F.col("sell_in_units")
    if clean_history:
        uplift = (
            F.col("promo_uplift_units") if "promo_uplift_units" in training.columns else F.lit(None)
        )
        training = corrected_history(
            training.select(
                *PAIR,
                "fiscal_year",
                "fiscal_month",
                "sell_in_units",
                uplift.cast("double").alias("promo_uplift_units"),
                F.lit(None).cast("double").alias("corrected_history_units"),
            )
        )
        units = F.col("corrected_units")
    history = training.select(*PAIR, t.alias("t"), units.alias("x"))
    stats = history.groupBy(*PAIR).agg(
        F.count("*").alias("_months"),
        F.avg(F.when(F.col("t") > end - 12, F.col("x"))).alias("_recent"),
        F.avg("x").alias("_all"),
    )
    pairs = (
        stats.where(F.col("_months") >= min_history)
        .select(*PAIR, F.coalesce("_recent", "_all").alias("_level"))
        .join(sku.select("sku_id", "category_id"), "sku_id", "left")
    )
    targets = pairs.select(
        "*", F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("t")
    ).withColumn("month", ((F.col("t") - 1) % 12) + 1)
    # One row per category and month: bounded by the category dimension.
    index = category_season_index(history, sku, end, index_years)
    shaped = targets.join(F.broadcast(index), ["category_id", "month"], "left")
    forecast = F.greatest(
        F.lit(0.0), F.col("_level") * F.coalesce(F.col("season_index"), F.lit(1.0))
    )
    return shaped.select(
        *PAIR,
        F.floor((F.col("t") - 1) / 12).cast("bigint").alias("fiscal_year"),
        F.col("month").cast("bigint").alias("fiscal_month"),
        forecast.alias("forecast_units"),
    )


def seasonal_naive(actuals: DataFrame, targets: DataFrame) -> DataFrame:
    """The same pair's actual twelve months earlier, 0 when absent (a benchmark)."""
    t = month_index(F.col("fiscal_year"), F.col("fiscal_month"))
    year_ago = actuals.select(*PAIR, (t + 12).alias("_t"), F.col("sell_in_units").alias("_x"))
    return targets.withColumn("_t", t).join(year_ago, [*PAIR, "_t"], "left").select(
        *targets.columns, F.coalesce("_x", F.lit(0.0)).alias("naive_units")
    )


def corrected_history(
    actuals: DataFrame, mad_multiplier: float = 3.0, min_months: int = 6
) -> DataFrame:
    """Sell-in history cleaned of promotion lift and outliers, per pair and month.

    The cleaning a planner applies before fitting a statistical forecast:

    * ``baseline_units`` -- sell-in less the recorded promotion uplift
      (``promo_uplift_units``, NULL read as 0), never below 0;
    * ``lower_bound`` / ``upper_bound`` -- the pair's median baseline plus or
      minus ``mad_multiplier`` times the scaled median absolute deviation
      (1.4826 MAD, which estimates a standard deviation), the lower bound
      floored at 0.  Pairs with fewer than ``min_months`` months, or a MAD of
      0 (flat or mostly-zero series, where any other month would count as an
      outlier), get no bounds;
    * ``corrected_units`` -- the baseline clipped to the bounds, and
      ``outlier_flag`` when clipping changed it;
    * ``stored_corrected_units`` -- the table's own corrected history, beside
      it for comparison.

    ``actuals`` holds one row per pair and month, so the median windows over
    a pair see at most one row per month of its history: their size is set
    by the calendar, not by the volume of the facts.  Both windows share one
    partitioning, so the report shuffles once.
    """
    rows = actuals.where(F.col("key_account_id").isNotNull()).select(
        *PAIR,
        "fiscal_year",
        "fiscal_month",
        "sell_in_units",
        "promo_uplift_units",
        F.greatest(
            F.col("sell_in_units") - F.coalesce(F.col("promo_uplift_units"), F.lit(0.0)),
            F.lit(0.0),
        ).alias("baseline_units"),
        F.col("corrected_history_units").alias("stored_corrected_units"),
    )
    pair = Window.partitionBy(*PAIR)
    with_median = rows.withColumn("_median", F.median("baseline_units").over(pair)).withColumn(
        "_months", F.count("*").over(pair)
    )
    with_mad = with_median.withColumn(
        "_mad", F.median(F.abs(F.col("baseline_units") - F.col("_median"))).over(pair)
    )
    bounded = (F.col("_months") >= min_months) & (F.col("_mad") > 0)
    spread = F.lit(mad_multiplier * 1.4826) * F.col("_mad")
    lower = F.when(bounded, F.greatest(F.col("_median") - spread, F.lit(0.0)))
    upper = F.when(bounded, F.col("_median") + spread)
    out = with_mad.select(
        *PAIR,
        "fiscal_year",
        "fiscal_month",
        "sell_in_units",
        "promo_uplift_units",
        "baseline_units",
        lower.alias("lower_bound"),
        upper.alias("upper_bound"),
        "stored_corrected_units",
    )
    corrected = F.when(
        F.col("lower_bound").isNotNull(),
        F.least(F.greatest(F.col("baseline_units"), F.col("lower_bound")), F.col("upper_bound")),
    ).otherwise(F.col("baseline_units"))
    return out.select(
        *PAIR,
        "fiscal_year",
        "fiscal_month",
        "sell_in_units",
        "promo_uplift_units",
        "baseline_units",
        "lower_bound",
        "upper_bound",
        corrected.alias("corrected_units"),
        (corrected != F.col("baseline_units")).alias("outlier_flag"),
        "stored_corrected_units",
    )
