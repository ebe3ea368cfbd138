"""Stocking new products (SKUs without history) from comparable existing ones.

A SKU is *new* when ``is_new_sku`` is true and *existing* when it is false;
an unknown flag is neither.  An existing SKU's ``avg_monthly_units`` is the
mean sell-in over its plan rows of one version (the latest estimate), all
years and accounts: a per account-month mean.  Comparables of a new SKU are
existing SKUs of the same subcategory with a known average.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plandesk.operators._common import ranked_top

NEW_SKU_COLUMNS = (
    "sku_id",
    "sku_name",
    "division_id",
    "brand_id",
    "category_id",
    "subcategory_id",
    "unit_price",
    "unit_cost",
    "launch_date",
)


def is_new() -> F.Column:
    return F.col("is_new_sku") == F.lit(True)


def is_existing() -> F.Column:
    return F.col("is_new_sku") == F.lit(False)


def new_skus(sku: DataFrame) -> DataFrame:
    """New SKUs with hierarchy, price, cost and launch date."""
    return sku.where(is_new()).select(*NEW_SKU_COLUMNS)


def average_sell_in(plan: DataFrame, version_id: str = "LATEST_EST") -> DataFrame:
    """Mean sell-in per SKU over one version's plan rows (NULL when all are null)."""
    return (
        plan.where(F.col("version_id") == version_id)
        .groupBy("sku_id")
        .agg(F.avg("sell_in_units").alias("avg_monthly_units"))
    )


def comparable_pool(sku: DataFrame, averages: DataFrame) -> DataFrame:
    """Existing SKUs with a known average, with their category and subcategory."""
    return (
        sku.where(is_existing())
        .select("sku_id", "sku_name", "category_id", "subcategory_id")
        .join(averages.where(F.col("avg_monthly_units").isNotNull()), "sku_id")
    )


def comparable_skus(sku: DataFrame, averages: DataFrame, limit: int | None = 50) -> DataFrame:
    """The best-selling existing SKUs in categories that hold a new SKU, ranked."""
    new_categories = sku.where(is_new()).select("category_id")
    pool = comparable_pool(sku, averages).join(new_categories, "category_id", "left_semi")
    order = [F.col("avg_monthly_units").desc(), F.col("sku_id")]
    return ranked_top(pool, order, limit).select(
        "sku_id", "sku_name", "category_id", "subcategory_id", "avg_monthly_units", "rank"
    )


def _exact_median(values: DataFrame, group: str, value: str, accuracy: int = 100_000) -> DataFrame:
    """Exact median of ``value`` per ``group``: the middle value, or the mean of two.

    No group is sorted whole in one task.  A mergeable quantile sketch
    (``percentile_approx``, rank error at most n / ``accuracy``) brackets the
    middle ranks between two values; rows below the bracket are only
    counted, and only rows inside it (about 4n / ``accuracy`` of a group,
    plus ties) are numbered by a window to find the exact middle ranks.
    """
    margin = 2.0 / accuracy
    stats = values.where(F.col(value).isNotNull()).groupBy(group).agg(
        F.count("*").alias("_n"),
        F.percentile_approx(value, [max(0.0, 0.5 - margin), min(1.0, 0.5 + margin)], accuracy).alias("_b"),
    )
    marked = values.where(F.col(value).isNotNull()).join(
        stats.select(group, "_n", F.col("_b")[0].alias("_lo"), F.col("_b")[1].alias("_hi")), group
    )
    below = (
        marked.groupBy(group)
        .agg(F.count(F.when(F.col(value) < F.col("_lo"), 1)).alias("_below"))
    )
    inside = marked.where(F.col(value).between(F.col("_lo"), F.col("_hi"))).withColumn(
        "_pos", F.row_number().over(Window.partitionBy(group).orderBy(value))
    )
    ranked = inside.join(below, group).withColumn("_rank", F.col("_below") + F.col("_pos"))
    lower = F.floor((F.col("_n") + 1) / 2)
    upper = F.floor((F.col("_n") + 2) / 2)
    return (
        ranked.where((F.col("_rank") == lower) | (F.col("_rank") == upper))
        .groupBy(group)
        .agg(F.avg(value).alias("_median"))
    )


def stocking_recommendation(
    sku: DataFrame, averages: DataFrame, method: str = "max"
) -> DataFrame:
    """Recommended monthly units per new SKU from its subcategory's comparables.

    ``method="max"`` takes the best comparable, ``"median"`` the exact median.
    No comparables, or a result of 0, gives no recommendation (NULL).
    """
    if method not in ("max", "median"):
        raise ValueError("method must be 'max' or 'median'")
    pool = comparable_pool(sku, averages)
    per_sub = pool.groupBy("subcategory_id").agg(
        F.count("*").alias("comparables"), F.max("avg_monthly_units").alias("_max")
    )
    if method == "median":
        per_sub = per_sub.join(
            _exact_median(pool.select("subcategory_id", "avg_monthly_units"), "subcategory_id", "avg_monthly_units"),
            "subcategory_id",
        )
    pick = F.col("_max") if method == "max" else F.col("_median")
    return (
        sku.where(is_new())
        .select("sku_id", "subcategory_id")
        .join(per_sub, "subcategory_id", "left")
        .select(
            "sku_id",
            "subcategory_id",
            F.coalesce(F.col("comparables"), F.lit(0)).cast("bigint").alias("comparables"),
            F.when(pick != 0, pick).alias("recommended_units"),
        )
    )


def comparables_per_new_sku(
    sku: DataFrame, averages: DataFrame, k: int = 5, sku_id: str | None = None
) -> DataFrame:
    """For every new SKU (or only ``sku_id``), the ``k`` best-selling comparables of its subcategory.

    The top ``k`` per subcategory are cut before the join (a per-group
    limit that Spark applies map-side), so each new SKU meets at most ``k``
    rows.
    """
    ranked = comparable_pool(sku, averages).withColumn(
        "rank",
        F.row_number().over(
            Window.partitionBy("subcategory_id").orderBy(
                F.col("avg_monthly_units").desc(), F.col("sku_id")
            )
        ),
    )
    best = ranked.where(F.col("rank") <= k).select(
        "subcategory_id",
        F.col("sku_id").alias("comparable_sku_id"),
        "avg_monthly_units",
        F.col("rank").cast("bigint").alias("rank"),
    )
    new = sku.where(is_new())
    if sku_id is not None:
        new = new.where(F.col("sku_id") == sku_id)
    return (
        new.select(F.col("sku_id").alias("new_sku_id"), "subcategory_id")
        .join(best, "subcategory_id")
        .select("new_sku_id", "comparable_sku_id", "avg_monthly_units", "rank")
    )


def new_sku_coverage(
    plan: DataFrame,
    sku: DataFrame,
    fiscal_year: int,
    version_id: str = "LATEST_EST",
    limit: int | None = None,
) -> DataFrame:
    """Forecast units and distinct accounts per new SKU and month of a year.

    With ``limit``, the first rows by month and SKU are kept.
    """
    rows = plan.where(
        (F.col("version_id") == version_id) & (F.col("fiscal_year") == fiscal_year)
    ).join(sku.where(is_new()).select("sku_id", "sku_name"), "sku_id")
    out = rows.groupBy("sku_id", "sku_name", "fiscal_year", "fiscal_month").agg(
        F.sum("total_forecast_units").alias("forecast_units"),
        F.count_distinct("key_account_id").alias("account_count"),
    )
    if limit is not None:
        out = out.orderBy("fiscal_month", "sku_id").limit(limit)
    return out


def supply_risk(
    coverage: DataFrame, min_units: float = 500, min_accounts: int = 3, limit: int | None = None
) -> DataFrame:
    """New SKUs at supply risk: few units in the year, or few accounts in the last month.

    ``last_month_accounts`` is the account count of the SKU's latest month.
    With ``limit``, the first SKUs by first month and id are kept.
    """
    per_sku = coverage.groupBy("sku_id").agg(
        F.min("fiscal_month").alias("first_month"),
        F.sum(F.coalesce(F.col("forecast_units"), F.lit(0.0))).alias("total_units"),
        F.max_by("account_count", "fiscal_month").alias("last_month_accounts"),
    )
    out = per_sku.withColumn(
        "at_risk",
        (F.col("total_units") < min_units) | (F.col("last_month_accounts") < min_accounts),
    )
    if limit is not None:
        out = out.orderBy("first_month", "sku_id").limit(limit)
    return out


def acquisition_overview(sku: DataFrame, risk: DataFrame) -> DataFrame:
    """One row: new SKUs, their distinct divisions, and SKUs at supply risk."""
    at_risk = risk.agg(F.count(F.when(F.col("at_risk"), 1))).scalar()
    return (
        sku.where(is_new())
        .agg(
            F.count("*").alias("new_skus"),
            F.count_distinct("division_id").alias("divisions"),
        )
        .select("new_skus", "divisions", at_risk.cast("bigint").alias("at_risk_skus"))
    )


def comparable_launch_curves(
    plan: DataFrame, sku: DataFrame, months: int = 12, version_id: str = "LATEST_EST"
) -> DataFrame:
    """Sell-in of each existing SKU by month of age since launch, ages 0..months-1."""
    skus = sku.where(is_existing() & F.col("launch_date").isNotNull()).select(
        "sku_id", "subcategory_id", "launch_date"
    )
    age = (F.col("fiscal_year") * 12 + F.col("fiscal_month")) - (
        F.year("launch_date") * 12 + F.month("launch_date")
    )
    rows = (
        plan.where(F.col("version_id") == version_id)
        .join(skus, "sku_id")
        .withColumn("age", age.cast("bigint"))
        .where((F.col("age") >= 0) & (F.col("age") < months))
    )
    return rows.groupBy("sku_id", "subcategory_id", "age").agg(
        F.sum("sell_in_units").alias("units"),
        F.count_distinct(
            F.when(F.col("sell_in_units").isNotNull(), F.col("key_account_id"))
        ).alias("accounts"),
    )


def new_sku_counts(sku: DataFrame) -> DataFrame:
    """SKUs, new SKUs and active SKUs per division and category."""
    return sku.groupBy("division_id", "category_id").agg(
        F.count("*").alias("skus"),
        F.count(F.when(F.col("is_new_sku"), 1)).alias("new_skus"),
        F.count(F.when(F.col("is_active"), 1)).alias("active_skus"),
    )


def recommendation_backtest(
    recommendations: DataFrame, plan: DataFrame, version_id: str = "LATEST_EST"
) -> DataFrame:
    """Compare each new SKU's recommended units with what it then sold.

    ``actual_avg_units`` is the new SKU's mean sell-in per account-month over
    its plan rows with known sell-in (the same grain as the comparables'
    averages); ``error_pct`` is (actual - recommended) / recommended, NULL
    without a positive recommendation.
    """
    sold = (
        plan.where((F.col("version_id") == version_id) & F.col("sell_in_units").isNotNull())
        .groupBy("sku_id")
        .agg(
            F.avg("sell_in_units").alias("actual_avg_units"),
            F.count("*").alias("actual_rows"),
        )
    )
    out = recommendations.select("sku_id", "subcategory_id", "recommended_units").join(
        sold, "sku_id", "left"
    )
    return out.select(
        "sku_id",
        "subcategory_id",
        "recommended_units",
        "actual_avg_units",
        F.coalesce(F.col("actual_rows"), F.lit(0)).cast("bigint").alias("actual_rows"),
        F.when(
            F.col("recommended_units") > 0,
            (F.col("actual_avg_units") - F.col("recommended_units")) / F.col("recommended_units"),
        ).alias("error_pct"),
    )


def launch_curve_benchmark(
    plan: DataFrame, sku: DataFrame, months: int = 12, version_id: str = "LATEST_EST"
) -> DataFrame:
    """Each new SKU's sell-in by month of age beside its comparables' curves.

    ``comparable_units`` is the mean, over existing SKUs of the same
    subcategory that sold at that age, of their sell-in at that age (from
    :func:`comparable_launch_curves`); ``ratio`` is the new SKU's units over
    it, NULL unless it is above 0.  The comparables' curves are aggregated to
    one row per subcategory and age before the join.
    """
    new = sku.where(is_new() & F.col("launch_date").isNotNull()).select(
        "sku_id", "subcategory_id", "launch_date"
    )
    age = (F.col("fiscal_year") * 12 + F.col("fiscal_month")) - (
        F.year("launch_date") * 12 + F.month("launch_date")
    )
    own = (
        plan.where(F.col("version_id") == version_id)
        .join(new, "sku_id")
        .withColumn("age", age.cast("bigint"))
        .where((F.col("age") >= 0) & (F.col("age") < months))
        .groupBy("sku_id", "subcategory_id", "age")
        .agg(F.sum("sell_in_units").alias("units"))
    )
    curves = (
        comparable_launch_curves(plan, sku, months, version_id)
        .where(F.col("units").isNotNull())
        .groupBy("subcategory_id", "age")
        .agg(F.avg("units").alias("comparable_units"), F.count("*").alias("comparables"))
    )
    return own.join(curves, ["subcategory_id", "age"], "left").select(
        "sku_id",
        "subcategory_id",
        "age",
        "units",
        "comparable_units",
        F.coalesce(F.col("comparables"), F.lit(0)).cast("bigint").alias("comparables"),
        F.when(F.col("comparable_units") > 0, F.col("units") / F.col("comparable_units")).alias(
            "ratio"
        ),
    )
