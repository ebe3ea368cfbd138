"""Forecast accuracy: lagged forecast snapshots scored against actuals.

A snapshot is the forecast for a target month made ``k`` months earlier
(version ``LAGk``).  ``forecast_error_units`` is actual minus forecast, so a
positive error means the month was *under*-forecast, and
``forecast_error_pct`` is that error as a fraction of the actual.  MAPE is the
unweighted mean of the absolute fraction; bias is its signed mean.

Operators take snapshot rows as loaded and count exact copies (same
``record_id``) once.  Each removes copies only after its own filters and
column selection (:func:`_once`), so the year and version filters still
reach the Parquet scan and only the columns in use are shuffled.  Per-SKU
means are computed with a grouped aggregate and joined back rather than with
a window over the SKU, so a SKU holding a large share of the rows is
combined map-side instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plandesk.functions.numeric import month_index, ratio_or_null, round_half_up
from plandesk.operators._common import where_equal
from plandesk.operators.current import distinct_records
from plandesk.sources.schemas import FINANCIAL_VERSIONS

SHORT_LAGS = ("LAG1", "LAG2", "LAG3")


def _err():
    return F.col("forecast_error_pct")


def _once(snapshots: DataFrame, *columns: str) -> DataFrame:
    """The given columns of each snapshot, copies counted once.

    Copies share every value, so keeping distinct (record_id, columns...)
    rows keeps exactly one row per record.
    """
    return distinct_records(snapshots.select("record_id", *columns))


def forecast_errors() -> tuple[Column, Column]:
    """A snapshot's error in units and as a fraction of the actual.

    The first is round(actual - forecast, 1); the second is that over
    max(actual, 1), rounded to 4 places, and NULL unless actual > 0.
    """
    actual = F.col("actual_units")
    error_units = round_half_up(actual - F.col("forecast_units"), 1)
    return error_units, F.when(
        actual > 0, round_half_up(error_units / F.greatest(actual, F.lit(1.0)), 4)
    )


def score_snapshots(snapshots: DataFrame) -> DataFrame:
    """Recompute each snapshot's ``error_units`` and ``error_pct``."""
    error_units, error_pct = forecast_errors()
    rows = _once(snapshots, "actual_units", "forecast_units")
    return rows.select("record_id", error_units.alias("error_units"), error_pct.alias("error_pct"))


def scored_rows(
    snapshots: DataFrame,
    version: DataFrame,
    sku: DataFrame,
    fiscal_year: int | None = None,
    division: str | None = None,
    lag_versions: Sequence[str] | None = None,
) -> DataFrame:
    """Snapshots that can be scored: a known version and SKU, actual > 0, an error.

    Without ``lag_versions`` only versions of type ``ForecastAccuracy`` count;
    a given list replaces that filter.
    """
    rows = _once(
        where_equal(snapshots, fiscal_year=fiscal_year).where(
            (F.col("actual_units") > 0) & _err().isNotNull()
        ),
        "sku_id", "version_id", "fiscal_year", "fiscal_month", "actual_units", "forecast_error_pct",
    )
    versions = version.select("version_id", "version_type", "lag_months")
    if lag_versions is None:
        versions = versions.where(F.col("version_type") == "ForecastAccuracy")
    else:
        versions = versions.where(F.col("version_id").isin(*lag_versions))
    skus = where_equal(sku, division_id=division).select("sku_id", "division_id", "category_id")
    return rows.join(versions, "version_id").join(skus, "sku_id")


def forecast_accuracy(scored: DataFrame) -> DataFrame:
    """Count, MAPE, mean bias and total actuals per version and lag."""
    return scored.groupBy("version_id", "lag_months").agg(
        F.count("*").alias("snapshots"),
        F.avg(F.abs(_err())).alias("mape"),
        F.avg(_err()).alias("mean_bias"),
        F.sum("actual_units").alias("total_actual_units"),
    )


def bias_by_division(scored: DataFrame) -> DataFrame:
    """Mean signed error per division; positive means under-forecast."""
    return scored.groupBy("division_id").agg(
        F.count("*").alias("snapshots"),
        F.avg(_err()).alias("mean_bias"),
        F.avg(F.abs(_err())).alias("mape"),
    )


def accuracy_by_segment(snapshots: DataFrame, version: DataFrame, sku: DataFrame) -> DataFrame:
    """Accuracy by target month, version, lag, division and category.

    Every snapshot with a positive actual counts in ``snapshots``, including
    those without an error; the means skip missing errors.
    """
    rows = (
        _once(
            snapshots.where(F.col("actual_units") > 0),
            "sku_id", "version_id", "fiscal_year", "fiscal_month", "actual_units",
            "forecast_error_pct",
        )
        .join(version.select("version_id", "lag_months"), "version_id")
        .join(sku.select("sku_id", "division_id", "category_id"), "sku_id")
    )
    return rows.groupBy(
        "fiscal_year", "fiscal_month", "version_id", "lag_months", "division_id", "category_id"
    ).agg(
        F.count("*").alias("snapshots"),
        F.avg(F.abs(_err())).alias("mape"),
        F.avg(_err()).alias("mean_bias"),
        F.avg("actual_units").alias("avg_actual_units"),
    )


def sku_mape(snapshots: DataFrame, lags: Sequence[str] = SHORT_LAGS) -> DataFrame:
    """Mean absolute error fraction per SKU over the given lag versions, all years."""
    rows = _once(snapshots.where(F.col("version_id").isin(*lags)), "sku_id", "forecast_error_pct")
    return (
        rows.groupBy("sku_id")
        .agg(F.avg(F.abs(_err())).alias("mape"))
    )


def high_error_skus(
    snapshots: DataFrame, lags: Sequence[str] = SHORT_LAGS, threshold: float = 0.20
) -> DataFrame:
    """SKUs whose short-lag MAPE is strictly above ``threshold``."""
    return sku_mape(snapshots, lags).where(F.col("mape") > threshold)


def busiest_target(snapshots: DataFrame, version: DataFrame) -> DataFrame:
    """The SKU and target month with the most accuracy snapshots (one row).

    Ties go to the smallest SKU, then the latest year and month.
    """
    lagged = version.where(F.col("version_type") == "ForecastAccuracy").select("version_id")
    rows = _once(snapshots, "sku_id", "version_id", "fiscal_year", "fiscal_month")
    return (
        rows.join(lagged, "version_id")
        .groupBy("sku_id", "fiscal_year", "fiscal_month")
        .agg(F.count("*").alias("rows"))
        .orderBy(
            F.col("rows").desc(), "sku_id", F.col("fiscal_year").desc(), F.col("fiscal_month").desc()
        )
        .limit(1)
        .drop("rows")
    )


def lag_compare(
    snapshots: DataFrame,
    version: DataFrame,
    sku_id: str | None = None,
    fiscal_year: int | None = None,
    fiscal_month: int | None = None,
    target: DataFrame | None = None,
) -> DataFrame:
    """Every lagged forecast of one SKU for one target month, longest lag first.

    The target is given by ``sku_id``/``fiscal_year``/``fiscal_month`` or by a
    one-row ``target`` DataFrame with those columns.
    """
    if target is not None:
        rows = snapshots.join(target, ["sku_id", "fiscal_year", "fiscal_month"], "left_semi")
    else:
        rows = snapshots.where(
            (F.col("sku_id") == sku_id)
            & (F.col("fiscal_year") == fiscal_year)
            & (F.col("fiscal_month") == fiscal_month)
        )
    rows = _once(
        rows, "key_account_id", "version_id", "snapshot_date", "forecast_units", "actual_units",
        "forecast_error_units", "forecast_error_pct",
    )
    lagged = version.where(F.col("version_type") == "ForecastAccuracy").select(
        "version_id", "lag_months"
    )
    return (
        rows.join(lagged, "version_id")
        .select(
            "key_account_id",
            "version_id",
            "lag_months",
            "snapshot_date",
            "forecast_units",
            "actual_units",
            "forecast_error_units",
            "forecast_error_pct",
        )
        .orderBy(F.col("lag_months").desc(), "key_account_id")
    )


def accuracy_detail(
    snapshots: DataFrame,
    sku: DataFrame,
    division: DataFrame,
    account: DataFrame,
    version: DataFrame,
) -> DataFrame:
    """Every snapshot with names and lag, plus its SKU-version MAPE over all rows."""
    once = _once(
        snapshots, "sku_id", "key_account_id", "fiscal_year", "fiscal_month", "version_id",
        "forecast_units", "actual_units", "forecast_error_units", "forecast_error_pct",
    )
    rows = (
        once.join(sku.select("sku_id", "sku_name", "division_id"), "sku_id")
        .join(division.select("division_id", "division_name"), "division_id")
        .join(account.select("key_account_id", "key_account_name"), "key_account_id")
        .join(version.select("version_id", "lag_months"), "version_id")
    )
    mape = rows.groupBy("sku_id", "version_id").agg(F.avg(F.abs(_err())).alias("mape"))
    return rows.join(mape, ["sku_id", "version_id"]).select(
        "record_id",
        "sku_id",
        "key_account_id",
        "fiscal_year",
        "fiscal_month",
        "version_id",
        "forecast_units",
        "actual_units",
        "forecast_error_units",
        "forecast_error_pct",
        "sku_name",
        "division_name",
        "key_account_name",
        "lag_months",
        "mape",
    )


def _scorable(snapshots: DataFrame) -> DataFrame:
    rows = snapshots.where((F.col("actual_units") > 0) & _err().isNotNull())
    return _once(rows, "version_id", "fiscal_year", "fiscal_month", "forecast_error_pct")


def rolling_mape_by_lag(snapshots: DataFrame, months: int = 3) -> DataFrame:
    """Per version and target month: MAPE and a trailing ``months``-month MAPE.

    The trailing figure is row-weighted over months t-(months-1)..t; missing
    months contribute nothing.  The window runs over monthly partial sums,
    one row per version and month, never over the snapshots themselves.
    """
    t = month_index(F.col("fiscal_year"), F.col("fiscal_month"))
    monthly = (
        _scorable(snapshots)
        .groupBy("version_id", "fiscal_year", "fiscal_month")
        .agg(F.count("*").alias("snapshots"), F.sum(F.abs(_err())).alias("_abs_sum"))
        .withColumn("_t", t)
    )
    trailing = Window.partitionBy("version_id").orderBy("_t").rangeBetween(-(months - 1), 0)
    return monthly.select(
        "version_id",
        "fiscal_year",
        "fiscal_month",
        "snapshots",
        (F.col("_abs_sum") / F.col("snapshots")).alias("month_mape"),
        (F.sum("_abs_sum").over(trailing) / F.sum("snapshots").over(trailing)).alias(
            "rolling_mape"
        ),
    )


def error_quantiles_by_lag(
    snapshots: DataFrame, quantiles: Sequence[float] = (0.5, 0.9), accuracy: int = 10000
) -> DataFrame:
    """Approximate quantiles of the absolute error fraction per version.

    ``percentile_approx`` keeps a bounded sketch per group, merged map-side,
    so a large version costs memory proportional to ``accuracy`` only.  Its
    rank error is at most n / accuracy.
    """
    q = F.percentile_approx(F.abs(_err()), list(quantiles), accuracy)
    names = [f"p{round(p * 100)}" for p in quantiles]
    return (
        _scorable(snapshots)
        .groupBy("version_id")
        .agg(F.count("*").alias("snapshots"), q.alias("_q"))
        .select("version_id", "snapshots", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
    )


def lag_forecast_matrix(snapshots: DataFrame, lags: int = 10) -> DataFrame:
    """Per SKU, account and target month: the forecast of each lag beside the actual."""
    rows = _once(
        snapshots, "sku_id", "key_account_id", "fiscal_year", "fiscal_month", "version_id",
        "forecast_units", "actual_units",
    )
    return rows.groupBy("sku_id", "key_account_id", "fiscal_year", "fiscal_month").agg(
        F.max("actual_units").alias("actual_units"),
        *[
            F.max(F.when(F.col("version_id") == f"LAG{k}", F.col("forecast_units"))).alias(
                f"lag{k}"
            )
            for k in range(1, lags + 1)
        ],
    )


def monthly_actuals(plan: DataFrame, version_id: str = "LATEST_EST", with_account: bool = True):
    """Sell-in per SKU, account and calendar month from the plan's actuals.

    Actuals repeat in every version, so one version (the latest estimate)
    supplies them.  Rows without sell-in, and without an account when
    ``with_account``, are left out.
    """
    rows = plan.where((F.col("version_id") == version_id) & F.col("sell_in_units").isNotNull())
    if with_account:
        rows = rows.where(F.col("key_account_id").isNotNull())
    return rows


def snapshot_actual_mismatch(
    snapshots: DataFrame, plan: DataFrame, tolerance: float = 0.05
) -> DataFrame:
    """Snapshots whose actual differs from the plan's sell-in, or that have none.

    An equi-join on SKU, account, year and month; the plan side has one row
    per key (its current rows of one version).
    """
    actuals = monthly_actuals(plan).select(
        "sku_id",
        "key_account_id",
        "fiscal_year",
        "fiscal_month",
        F.col("sell_in_units").alias("plan_sell_in"),
    )
    keys = ["sku_id", "key_account_id", "fiscal_year", "fiscal_month"]
    rows = _once(snapshots.where(F.col("actual_units").isNotNull()), *keys, "version_id", "actual_units")
    joined = rows.join(actuals, keys, "left")
    return joined.where(
        F.col("plan_sell_in").isNull()
        | (F.abs(F.col("actual_units") - F.col("plan_sell_in")) > tolerance)
    ).select(
        "record_id",
        "sku_id",
        "key_account_id",
        "fiscal_year",
        "fiscal_month",
        "version_id",
        "actual_units",
        "plan_sell_in",
    )


def forecast_value_added(plan: DataFrame, sku: DataFrame, version_id: str = "LATEST_EST"):
    """Did overrides beat the statistical forecast?  Per division and month.

    WAPE is the summed absolute error over summed actuals; ``value_added`` is
    the statistical forecast's WAPE minus the final forecast's, so a positive
    figure means the overrides helped.
    """
    actual = F.col("sell_in_units")
    rows = plan.where(
        (F.col("version_id") == version_id)
        & (actual > 0)
        & F.col("stat_forecast_units").isNotNull()
        & F.col("total_forecast_units").isNotNull()
    ).join(sku.select("sku_id", "division_id"), "sku_id")
    sums = rows.groupBy("division_id", "fiscal_year", "fiscal_month").agg(
        F.count("*").alias("rows"),
        F.sum(actual).alias("actual_units"),
        F.sum(F.abs(actual - F.col("stat_forecast_units"))).alias("stat_abs_error"),
        F.sum(F.abs(actual - F.col("total_forecast_units"))).alias("final_abs_error"),
    )
    stat_wape = F.col("stat_abs_error") / F.col("actual_units")
    final_wape = F.col("final_abs_error") / F.col("actual_units")
    return sums.select(
        "*",
        stat_wape.alias("stat_wape"),
        final_wape.alias("final_wape"),
        (stat_wape - final_wape).alias("value_added"),
    )


def version_accuracy(plan: DataFrame, versions=None) -> DataFrame:
    """How close each financial version came to actual sell-in, per year.

    Over plan rows with a positive actual (sell-in) and a total forecast:
    ``wape`` is the summed absolute error over summed actuals, and ``bias``
    is (actual - forecast) / actual in total, so a positive bias means the
    version under-forecast, as with the snapshots.
    """
    actual = F.col("sell_in_units")
    forecast = F.col("total_forecast_units")
    rows = plan.where(
        F.col("version_id").isin(*(versions or FINANCIAL_VERSIONS))
        & (actual > 0)
        & forecast.isNotNull()
    )
    sums = rows.groupBy("version_id", "fiscal_year").agg(
        F.count("*").alias("rows"),
        F.sum(actual).alias("actual_units"),
        F.sum(forecast).alias("forecast_units"),
        F.sum(F.abs(actual - forecast)).alias("abs_error"),
    )
    return sums.select(
        "*",
        (F.col("abs_error") / F.col("actual_units")).alias("wape"),
        ((F.col("actual_units") - F.col("forecast_units")) / F.col("actual_units")).alias("bias"),
    )


def forecast_bias_trend(scored: DataFrame, quarters: int = 4) -> DataFrame:
    """Signed error per lag version, division and fiscal quarter, with a trailing trend.

    ``scored`` is :func:`scored_rows` output.  ``rolling_bias`` is the
    row-weighted mean error over the trailing ``quarters`` quarters of the
    same version and division, so a bias that keeps its sign there is
    persistent rather than noise.  The window runs over quarterly partial
    sums only.
    """
    quarter = ((F.col("fiscal_month") - 1) / 3).cast("int") + 1
    q_index = F.col("fiscal_year") * 4 + F.col("quarter")
    sums = (
        scored.withColumn("quarter", quarter.cast("bigint"))
        .groupBy("version_id", "lag_months", "division_id", "fiscal_year", "quarter")
        .agg(F.count("*").alias("snapshots"), F.sum(_err()).alias("_error_sum"))
        .withColumn("_q", q_index)
    )
    trailing = (
        Window.partitionBy("version_id", "division_id").orderBy("_q").rangeBetween(-(quarters - 1), 0)
    )
    return sums.select(
        "version_id",
        "lag_months",
        "division_id",
        "fiscal_year",
        "quarter",
        "snapshots",
        (F.col("_error_sum") / F.col("snapshots")).alias("mean_bias"),
        (F.sum("_error_sum").over(trailing) / F.sum("snapshots").over(trailing)).alias(
            "rolling_bias"
        ),
    )


def accuracy_by_account(
    snapshots: DataFrame, version: DataFrame, sku: DataFrame, fiscal_year: int | None = None
) -> DataFrame:
    """Forecast accuracy per key account and lag, for the account teams.

    Scorable snapshots as :func:`scored_rows` (copies once, a known lag
    version and SKU, actual > 0, an error), grouped by account (NULL is a
    group), version and lag: ``snapshots``; ``wape``, the volume-weighted
    error sum |actual - forecast| / sum actual over the rows with a
    forecast; ``mape`` and ``mean_bias`` from the recorded error fractions;
    and the total actual and forecast units.  One grouped aggregation,
    combined map-side, so an account holding a large share of the rows
    costs no more than the others.
    """
    rows = _once(
        where_equal(snapshots, fiscal_year=fiscal_year).where(
            (F.col("actual_units") > 0) & _err().isNotNull()
        ),
        "sku_id", "key_account_id", "version_id", "actual_units", "forecast_units",
        "forecast_error_pct",
    )
    versions = version.where(F.col("version_type") == "ForecastAccuracy").select(
        "version_id", "lag_months"
    )
    scored = rows.join(versions, "version_id").join(sku.select("sku_id"), "sku_id")
    has_forecast = F.col("forecast_units").isNotNull()
    sums = scored.groupBy("key_account_id", "version_id", "lag_months").agg(
        F.count("*").alias("snapshots"),
        F.sum(F.abs(F.col("actual_units") - F.col("forecast_units"))).alias("_abs_error"),
        F.sum(F.when(has_forecast, F.col("actual_units"))).alias("_actual_with_forecast"),
        F.avg(F.abs(_err())).alias("mape"),
        F.avg(_err()).alias("mean_bias"),
        F.sum("actual_units").alias("total_actual_units"),
        F.sum("forecast_units").alias("total_forecast_units"),
    )
    return sums.select(
        "key_account_id",
        "version_id",
        "lag_months",
        "snapshots",
        ratio_or_null(F.col("_abs_error"), F.col("_actual_with_forecast")).alias("wape"),
        "mape",
        "mean_bias",
        "total_actual_units",
        "total_forecast_units",
    )
