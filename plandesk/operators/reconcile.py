"""Reconcile plan versions: budget, operating plan and the latest estimates.

All operators take plan rows (normally current rows) and join ``dim_sku``
only to filter or group by division; accounts are not joined, so a row with
a null account still counts.  Two versions are compared with one
conditional aggregation rather than a self-join: one scan and one shuffle
instead of two.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plandesk.functions.numeric import ratio_or_null
from plandesk.operators._common import month_spine, sum_when, where_equal
from plandesk.sources.schemas import FINANCIAL_VERSIONS


def _version_rows(
    plan: DataFrame,
    sku: DataFrame,
    fiscal_year: int | None,
    versions: Sequence[str],
    division: str | None,
) -> DataFrame:
    rows = where_equal(plan, fiscal_year=fiscal_year).where(F.col("version_id").isin(*versions))
    skus = where_equal(sku, division_id=division).select("sku_id", "division_id")
    return rows.join(skus, "sku_id")


def version_compare(
    plan: DataFrame,
    sku: DataFrame,
    version_a: str,
    version_b: str,
    fiscal_year: int,
    division: str | None = None,
) -> DataFrame:
    """Two versions month by month, in units and dollars, with the difference.

    ``delta_units`` is b - a and ``delta_pct`` is delta / a (NULL when a is
    0).  A month present in only one version is left out.
    """
    rows = _version_rows(plan, sku, fiscal_year, (version_a, version_b), division)
    is_a = F.col("version_id") == version_a
    is_b = F.col("version_id") == version_b
    by_month = rows.groupBy("fiscal_month").agg(
        F.count(F.when(is_a, 1)).alias("a_rows"),
        F.count(F.when(is_b, 1)).alias("b_rows"),
        sum_when(is_a, F.col("total_forecast_units")).alias("version_a_units"),
        sum_when(is_b, F.col("total_forecast_units")).alias("version_b_units"),
        sum_when(is_a, F.col("total_forecast_dollars")).alias("version_a_dollars"),
        sum_when(is_b, F.col("total_forecast_dollars")).alias("version_b_dollars"),
    )
    delta = F.col("version_b_units") - F.col("version_a_units")
    return by_month.where((F.col("a_rows") > 0) & (F.col("b_rows") > 0)).select(
        "fiscal_month",
        "version_a_units",
        "version_b_units",
        delta.alias("delta_units"),
        F.when(F.col("version_a_units") != 0, delta / F.col("version_a_units")).alias("delta_pct"),
        "version_a_dollars",
        "version_b_dollars",
    )


def division_gap(
    plan: DataFrame,
    sku: DataFrame,
    fiscal_year: int,
    base: str = "BUDGET",
    other: str = "LATEST_EST",
    division: str | None = None,
) -> DataFrame:
    """Forecast units per division for two versions, 0 for a missing side, and the gap."""
    rows = _version_rows(plan, sku, fiscal_year, (base, other), division)
    units = F.col("total_forecast_units")
    by_division = rows.groupBy("division_id").agg(
        F.coalesce(sum_when(F.col("version_id") == base, units), F.lit(0.0)).alias("base_units"),
        F.coalesce(sum_when(F.col("version_id") == other, units), F.lit(0.0)).alias("other_units"),
    )
    return by_division.withColumn("gap_units", F.col("other_units") - F.col("base_units"))


def reconciliation_monthly(
    plan: DataFrame,
    sku: DataFrame,
    version: DataFrame,
    fiscal_year: int,
    division: str | None = None,
    versions: Sequence[str] = FINANCIAL_VERSIONS,
) -> DataFrame:
    """Forecast units, dollars and sell-in by financial version and month."""
    rows = _version_rows(plan, sku, fiscal_year, versions, division).join(
        version.select("version_id", "version_order"), "version_id"
    )
    return rows.groupBy("version_id", "version_order", "fiscal_month").agg(
        F.sum("total_forecast_units").alias("forecast_units"),
        F.sum("total_forecast_dollars").alias("forecast_dollars"),
        F.sum("sell_in_units").alias("sell_in_units"),
    )


def version_month_matrix(
    plan: DataFrame,
    sku: DataFrame,
    fiscal_year: int,
    division: str | None = None,
    versions: Sequence[str] = FINANCIAL_VERSIONS,
) -> DataFrame:
    """Twelve month rows by one forecast-units column per version, 0 for gaps."""
    rows = _version_rows(plan, sku, fiscal_year, versions, division)
    by_month = rows.groupBy("fiscal_month").agg(
        *[
            sum_when(F.col("version_id") == v, F.col("total_forecast_units")).alias(v)
            for v in versions
        ]
    )
    # At most one row per month, so broadcasting it is always safe.
    return (
        month_spine(plan)
        .join(F.broadcast(by_month), "fiscal_month", "left")
        .select("fiscal_month", *[F.coalesce(F.col(v), F.lit(0.0)).alias(v) for v in versions])
    )


def version_waterfall(
    plan: DataFrame,
    sku: DataFrame,
    version: DataFrame,
    fiscal_year: int,
    division: str | None = None,
    versions: Sequence[str] = FINANCIAL_VERSIONS,
) -> DataFrame:
    """Annual forecast units per version in version order, with step changes.

    ``delta_units`` is the change from the previous version *present*, 0 for
    the first; ``base_units`` is that previous total, 0 for the first.  The
    deltas therefore sum to the last total minus the first.  The window runs
    over the per-version totals only, one row per version.
    """
    rows = _version_rows(plan, sku, fiscal_year, versions, division).join(
        version.select("version_id", "version_order"), "version_id"
    )
    totals = rows.groupBy("version_id", "version_order").agg(
        F.sum(F.coalesce(F.col("total_forecast_units"), F.lit(0.0))).alias("total_units")
    )
    previous = F.lag("total_units").over(Window.orderBy("version_order", "version_id"))
    return (
        totals.withColumn("_previous", previous)
        .select(
            "version_id",
            "version_order",
            "total_units",
            F.when(F.col("_previous").isNull(), F.lit(0.0))
            .otherwise(F.col("total_units") - F.col("_previous"))
            .alias("delta_units"),
            F.coalesce(F.col("_previous"), F.lit(0.0)).alias("base_units"),
        )
        .orderBy("version_order")
    )


def plan_version_movement(
    plan: DataFrame, versions: Sequence[str] = FINANCIAL_VERSIONS
) -> DataFrame:
    """Per SKU and year, forecast units of each financial version and the revision.

    ``revision`` is the last version's units minus the first's (latest
    estimate minus budget), NULL when either is missing.
    """
    rows = plan.where(F.col("version_id").isin(*versions))
    names = [f"{v.lower()}_units" if v != "LATEST_EST" else "latest_units" for v in versions]
    per_sku = rows.groupBy("sku_id", "fiscal_year").agg(
        *[
            sum_when(F.col("version_id") == v, F.col("total_forecast_units")).alias(name)
            for v, name in zip(versions, names)
        ]
    )
    return per_sku.withColumn("revision", F.col(names[-1]) - F.col(names[0]))


def yoy_growth_by_division(
    plan: DataFrame, sku: DataFrame, version_id: str = "LATEST_EST"
) -> DataFrame:
    """Forecast units per division and year with growth over the year before.

    ``prior_units`` is the same division's total of the calendar-previous
    year (a range frame, so a gap year gives NULL rather than an older year).
    """
    rows = plan.where(F.col("version_id") == version_id).join(
        sku.select("sku_id", "division_id"), "sku_id"
    )
    per_year = rows.groupBy("division_id", "fiscal_year").agg(
        F.sum("total_forecast_units").alias("forecast_units"),
        F.sum("sell_in_units").alias("sell_in_units"),
    )
    year_before = (
        Window.partitionBy("division_id").orderBy("fiscal_year").rangeBetween(-1, -1)
    )
    with_prior = per_year.withColumn(
        "prior_units",
        F.when(
            F.count("forecast_units").over(year_before) > 0,
            F.sum("forecast_units").over(year_before),
        ),
    )
    return with_prior.withColumn(
        "growth", ratio_or_null(F.col("forecast_units"), F.col("prior_units")) - 1
    )


def price_volume_mix(
    plan: DataFrame,
    sku: DataFrame,
    fiscal_year: int,
    base_version: str = "BUDGET",
    compare_version: str = "LATEST_EST",
    division: str | None = None,
) -> DataFrame:
    """Bridge of forecast dollars from one version to another per division.

    Per SKU and version, units and dollars are the year's sums of
    ``total_forecast_units`` and ``total_forecast_dollars`` (NULL read as 0)
    and the price is dollars over units; a SKU is *in* a version when its
    units are positive.  Over the SKUs in both versions, with base units u_a
    at price p_a, compared units u_b at price p_b, and the base mean price
    P = sum(u_a p_a) / sum(u_a):

    * ``volume_effect`` = (sum u_b - sum u_a) * P -- more or fewer units;
    * ``mix_effect`` = sum(u_b p_a) - sum(u_b) * P -- units shifting to
      dearer or cheaper SKUs;
    * ``price_effect`` = sum(u_b (p_b - p_a)) -- price changes;
    * ``new_sku_effect`` -- the dollar change of SKUs without base units
      (their compared dollars, as a rule);
    * ``lost_sku_effect`` -- the dollar change of SKUs with base units but
      none compared (minus their base dollars, as a rule).

    The five effects add up to ``compare_dollars - base_dollars``.  Versions
    are compared with a conditional aggregation per SKU (one shuffle of the
    plan), then summed per division.
    """
    rows = _version_rows(plan, sku, fiscal_year, [base_version, compare_version], division)
    units = F.coalesce(F.col("total_forecast_units"), F.lit(0.0))
    dollars = F.coalesce(F.col("total_forecast_dollars"), F.lit(0.0))
    is_base = F.col("version_id") == base_version
    is_compare = F.col("version_id") == compare_version
    per_sku = rows.groupBy("division_id", "sku_id").agg(
        F.coalesce(sum_when(is_base, units), F.lit(0.0)).alias("_ua"),
        F.coalesce(sum_when(is_base, dollars), F.lit(0.0)).alias("_da"),
        F.coalesce(sum_when(is_compare, units), F.lit(0.0)).alias("_ub"),
        F.coalesce(sum_when(is_compare, dollars), F.lit(0.0)).alias("_db"),
    )
    in_a = F.col("_ua") > 0
    in_b = F.col("_ub") > 0
    both = in_a & in_b
    price_a = F.col("_da") / F.col("_ua")
    price_b = F.col("_db") / F.col("_ub")
    sums = per_sku.groupBy("division_id").agg(
        F.sum("_da").alias("base_dollars"),
        F.sum("_db").alias("compare_dollars"),
        F.coalesce(sum_when(both, F.col("_ua")), F.lit(0.0)).alias("_common_ua"),
        F.coalesce(sum_when(both, F.col("_ub")), F.lit(0.0)).alias("_common_ub"),
        F.coalesce(sum_when(both, F.col("_da")), F.lit(0.0)).alias("_common_da"),
        F.coalesce(sum_when(both, F.col("_ub") * price_a), F.lit(0.0)).alias("_ub_at_pa"),
        F.coalesce(sum_when(both, F.col("_ub") * (price_b - price_a)), F.lit(0.0)).alias("price_effect"),
        F.coalesce(sum_when(~in_a, F.col("_db") - F.col("_da")), F.lit(0.0)).alias("new_sku_effect"),
        F.coalesce(sum_when(in_a & ~in_b, F.col("_db") - F.col("_da")), F.lit(0.0)).alias(
            "lost_sku_effect"
        ),
    )
    mean_price = F.when(
        F.col("_common_ua") > 0, F.col("_common_da") / F.col("_common_ua")
    ).otherwise(F.lit(0.0))
    return sums.select(
        "division_id",
        F.lit(base_version).alias("base_version"),
        F.lit(compare_version).alias("compare_version"),
        "base_dollars",
        "compare_dollars",
        ((F.col("_common_ub") - F.col("_common_ua")) * mean_price).alias("volume_effect"),
        (F.col("_ub_at_pa") - F.col("_common_ub") * mean_price).alias("mix_effect"),
        "price_effect",
        "new_sku_effect",
        "lost_sku_effect",
    )
