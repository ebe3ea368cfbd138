"""Exceptions: plan rows and SKU-months that need a planner's attention.

Two override rules exist side by side, each with its own operator:

* SKU-month flags (:func:`plan_exceptions`, :func:`sku_exception_flags`):
  an override is large when |total - stat| / stat exceeds a tolerance
  (10 %), and stock is at risk when weeks of supply fall below a minimum (4).
* Row flags (:func:`exception_detail`): an override is outside a band when
  total / stat is strictly below 0.8 or above 1.2.

Both compare the total with the statistical forecast, so promotional uplift
alone can trip them.  A zero or missing statistical forecast never counts as
an override, and a missing weeks-of-supply never counts as a stock risk.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plandesk.operators._common import ranked_top, where_equal



def _stat():
    return F.col("stat_forecast_units")


def _total():
    return F.col("total_forecast_units")


def _wos():
    return F.col("weeks_of_supply")


def stock_risk(min_wos: float = 4) -> Column:
    return F.coalesce(_wos() < min_wos, F.lit(False))


def large_override(tolerance: float = 0.10) -> Column:
    return F.coalesce((_stat() > 0) & (F.try_divide(F.abs(_total() - _stat()), _stat()) > tolerance), F.lit(False))


def _any(condition: Column) -> Column:
    return F.max(F.when(condition, 1).otherwise(0)).cast("int")


def plan_exceptions(
    plan: DataFrame,
    sku: DataFrame,
    fiscal_year: int,
    fiscal_month: int | None = None,
    division: str | None = None,
    version_id: str = "LATEST_EST",
    min_wos: float = 4,
    tolerance: float = 0.10,
    limit: int | None = None,
) -> DataFrame:
    """SKU-months of one version with a stock-risk or override flag, or a new SKU.

    Flags are 1 if any account's row meets the rule.  ``avg_wos`` is the mean
    of known weeks of supply and ``total_forecast_units`` the summed total.
    With ``limit``, stock risks come first, then overrides, then SKU and month.
    """
    rows = where_equal(
        plan, version_id=version_id, fiscal_year=fiscal_year, fiscal_month=fiscal_month
    ).join(
        where_equal(sku, division_id=division).select(
            "sku_id", "sku_name", "division_id", "is_new_sku"
        ),
        "sku_id",
    )
    flagged = rows.groupBy(
        "sku_id", "sku_name", "division_id", "is_new_sku", "fiscal_year", "fiscal_month"
    ).agg(
        _any(stock_risk(min_wos)).alias("stock_risk_flag"),
        _any(large_override(tolerance)).alias("override_flag"),
        F.avg(_wos()).alias("avg_wos"),
        F.sum(_total()).alias("total_forecast_units"),
    )
    kept = flagged.where(
        (F.col("stock_risk_flag") == 1)
        | (F.col("override_flag") == 1)
        | F.coalesce(F.col("is_new_sku"), F.lit(False))
    )
    if limit is not None:
        kept = kept.orderBy(
            F.col("stock_risk_flag").desc(), F.col("override_flag").desc(), "sku_id", "fiscal_month"
        ).limit(limit)
    return kept


def sku_exception_flags(
    plan: DataFrame, sku: DataFrame, min_wos: float = 4, tolerance: float = 0.10
) -> DataFrame:
    """One row per planned SKU with lifetime stock-risk, override and new-SKU flags."""
    rows = plan.join(sku.select("sku_id", "sku_name", "division_id", "is_new_sku"), "sku_id")
    return rows.groupBy("sku_id", "sku_name", "division_id", "is_new_sku").agg(
        _any(large_override(tolerance)).alias("override_flag"),
        _any(stock_risk(min_wos)).alias("stock_risk_flag"),
        F.col("is_new_sku").cast("int").alias("new_sku_flag"),
    )


def exception_detail(
    plan: DataFrame,
    sku: DataFrame,
    high_error: DataFrame,
    band: tuple[float, float] = (0.8, 1.2),
    min_wos: float = 4,
) -> DataFrame:
    """Per plan row: override-outside-band, stock-risk, new-SKU and high-error booleans.

    ``high_error`` lists SKUs with a history of high forecast error; their
    rows get TRUE and every other row NULL, never FALSE.  That list has one
    row per SKU, so the left join adds no rows.
    """
    low, high = band
    ratio = F.try_divide(_total(), _stat())
    rows = plan.join(sku.select("sku_id", "sku_name", "is_new_sku"), "sku_id").join(
        high_error.select("sku_id", F.lit(True).alias("high_error_flag")), "sku_id", "left"
    )
    return rows.select(
        "sku_id",
        "key_account_id",
        "fiscal_year",
        "fiscal_month",
        "version_id",
        "sku_name",
        "is_new_sku",
        "total_forecast_units",
        "stat_forecast_units",
        "weeks_of_supply",
        F.coalesce((_stat() > 0) & ((ratio < low) | (ratio > high)), F.lit(False)).alias(
            "manual_override_flag"
        ),
        stock_risk(min_wos).alias("stock_risk_flag"),
        F.coalesce(F.col("is_new_sku"), F.lit(False)).alias("ma_flag"),
        "high_error_flag",
    )


def flagged_exceptions(exceptions: DataFrame, limit: int = 20) -> DataFrame:
    """The leading flagged SKU-months with the number flagged before the cut.

    Rows kept only for being new drop out.  The count is a scalar subquery,
    evaluated once and attached to the at most ``limit`` rows.
    """
    flagged = exceptions.where((F.col("stock_risk_flag") == 1) | (F.col("override_flag") == 1))
    order = [
        F.col("stock_risk_flag").desc(),
        F.col("override_flag").desc(),
        F.col("sku_id"),
        F.col("fiscal_month"),
    ]
    top = ranked_top(flagged, order, limit, rank="position")
    total = flagged.agg(F.count("*")).scalar()
    return top.withColumn("flagged_total", total).select(
        "sku_id",
        "fiscal_month",
        "stock_risk_flag",
        "override_flag",
        "avg_wos",
        "total_forecast_units",
        "position",
        "flagged_total",
    )


def stock_risk_watchlist(
    exceptions: DataFrame,
    short_lag_mape: DataFrame,
    as_of_month: tuple[int, int] | None = None,
    horizon: int = 3,
    limit: int = 9,
) -> DataFrame:
    """The leading stock-risk SKU-months with weeks of supply and forecast accuracy.

    ``accuracy`` is 1 minus the SKU's short-lag MAPE (NULL without
    snapshots).  With ``as_of_month`` = (year, month) only SKU-months from
    that month to ``horizon - 1`` months later are kept.
    """
    rows = exceptions.where(F.col("stock_risk_flag") == 1)
    if as_of_month is not None:
        start = as_of_month[0] * 12 + as_of_month[1]
        t = F.col("fiscal_year") * 12 + F.col("fiscal_month")
        rows = rows.where((t >= start) & (t < start + horizon))
    order = [F.col("override_flag").desc(), F.col("sku_id"), F.col("fiscal_month")]
    top = ranked_top(rows, order, limit, rank="position")
    return top.join(short_lag_mape, "sku_id", "left").select(
        "sku_id",
        "fiscal_month",
        "avg_wos",
        "override_flag",
        (1 - F.col("mape")).alias("accuracy"),
        "position",
    )


def override_ranking(
    plan: DataFrame,
    sku: DataFrame,
    fiscal_year: int,
    version_id: str = "LATEST_EST",
    tolerance: float = 0.10,
    limit: int = 20,
) -> DataFrame:
    """SKU-months with a large override, largest absolute override quantity first."""
    rows = where_equal(plan, version_id=version_id, fiscal_year=fiscal_year).join(
        sku.select("sku_id"), "sku_id"
    )
    per_month = rows.groupBy("sku_id", "fiscal_month").agg(
        _any(large_override(tolerance)).alias("override_flag"),
        F.sum(_stat()).alias("stat_units"),
        F.sum("manual_override_units").alias("override_qty"),
        F.sum(_total()).alias("final_units"),
    )
    order = [F.abs(F.col("override_qty")).desc(), F.col("sku_id"), F.col("fiscal_month")]
    top = ranked_top(per_month.where(F.col("override_flag") == 1), order, limit, rank="position")
    return top.select("sku_id", "fiscal_month", "stat_units", "override_qty", "final_units", "position")
