"""The current plan by product, customer and month.

Operators here read the plan fact (normally its current rows, see
:mod:`plandesk.operators.current`) with the SKU and account dimensions.  The
product hierarchy ids always come from ``dim_sku`` and the channel from
``dim_key_account``.  Joins are inner, so facts that name an unknown SKU or
account drop out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plandesk.functions.numeric import ratio_or_null
from plandesk.operators._common import given, month_spine, ranked_top, sum_when, where_equal

SKU_HIERARCHY = ("division_id", "brand_id", "category_id")
SUMMARY_MEASURES = (
    "sell_in_units",
    "sell_in_dollars",
    "total_forecast_units",
    "total_forecast_dollars",
    "inventory_on_hand_units",
)


def with_hierarchy(plan: DataFrame, sku: DataFrame, account: DataFrame | None = None) -> DataFrame:
    """Add the SKU's division, brand and category ids and, with ``account``, its channel."""
    df = plan.join(sku.select("sku_id", *SKU_HIERARCHY), "sku_id")
    if account is not None:
        df = df.join(account.select("key_account_id", "channel_type_id"), "key_account_id")
    return df


def filter_plan(
    plan: DataFrame,
    sku: DataFrame,
    account: DataFrame,
    division: str | None = None,
    brand: str | None = None,
    category: str | None = None,
    channel_type: str | None = None,
    key_account: str | None = None,
    fiscal_year: int | None = None,
    version_id: str | None = None,
) -> DataFrame:
    """Plan rows matching every given filter, with hierarchy ids attached.

    Each filter is an exact, case-sensitive equality; None or "" means no
    filter.  Division, brand and category test the SKU, channel type tests
    the account, and the rest test the fact.  The result has every plan
    column plus ``division_id``, ``brand_id``, ``category_id`` and
    ``channel_type_id``.
    """
    rows = where_equal(
        plan, key_account_id=key_account, fiscal_year=fiscal_year, version_id=version_id
    )
    sku = where_equal(sku, division_id=division, brand_id=brand, category_id=category)
    account = where_equal(account, channel_type_id=channel_type)
    return with_hierarchy(rows, sku, account).select(
        *plan.columns, *SKU_HIERARCHY, "channel_type_id"
    )


def sku_detail(
    plan: DataFrame,
    sku_id: str | DataFrame,
    key_account_id: str | None = None,
    fiscal_year: int | None = None,
    version_id: str | None = None,
) -> DataFrame:
    """One SKU's plan rows with forecast components, ordered by year, month, version.

    ``sku_id`` is an id, or a DataFrame with a ``sku_id`` column naming the
    SKU(s) to show (a semi-join, so a SKU chosen by another query needs no
    round trip through the driver).
    """
    if isinstance(sku_id, DataFrame):
        plan = plan.join(sku_id.select("sku_id"), "sku_id", "left_semi")
    elif not given(sku_id):
        raise ValueError("sku_id is required")
    else:
        plan = where_equal(plan, sku_id=sku_id)
    rows = where_equal(
        plan, key_account_id=key_account_id, fiscal_year=fiscal_year, version_id=version_id
    )
    return rows.select(
        "sku_id",
        "key_account_id",
        "fiscal_year",
        "fiscal_month",
        "version_id",
        "sell_in_units",
        "sell_in_dollars",
        "stat_forecast_units",
        "manual_override_units",
        "promo_uplift_units",
        "total_forecast_units",
        "total_forecast_dollars",
        "inventory_on_hand_units",
        "weeks_of_supply",
    ).orderBy("fiscal_year", "fiscal_month", "version_id", "key_account_id")


def plan_summary(filtered: DataFrame, limit: int | None = None) -> DataFrame:
    """Sum the :func:`filter_plan` rows by year, month, version and SKU hierarchy.

    With ``limit``, the first rows by year, month, version and hierarchy ids
    are kept; without it the result is unordered and whole.
    """
    keys = ("fiscal_year", "fiscal_month", "version_id", *SKU_HIERARCHY)
    out = filtered.groupBy(*keys).agg(*[F.sum(m).alias(m) for m in SUMMARY_MEASURES])
    if limit is not None:
        out = out.orderBy(*keys).limit(limit)
    return out


def demand_summary(plan: DataFrame, sku: DataFrame, account: DataFrame) -> DataFrame:
    """Plan totals by division, brand, category, channel, year, month and version."""
    return (
        with_hierarchy(plan, sku, account)
        .groupBy(
            *SKU_HIERARCHY, "channel_type_id", "fiscal_year", "fiscal_month", "version_id"
        )
        .agg(
            F.sum("sell_in_units").alias("total_sell_in_units"),
            F.sum("sell_in_dollars").alias("total_sell_in_dollars"),
            F.sum("total_forecast_units").alias("total_forecast_units"),
            F.sum("total_forecast_dollars").alias("total_forecast_dollars"),
        )
    )


def demand_summary_named(
    plan: DataFrame,
    sku: DataFrame,
    account: DataFrame,
    division: DataFrame,
    brand: DataFrame,
    category: DataFrame,
    channel_type: DataFrame,
) -> DataFrame:
    """Plan and sell-through totals by hierarchy *names*, year, month and version.

    Members that share a name merge into one group; names are used exactly as
    stored.  The plan is first summed by hierarchy ids, so the name lookups
    join a small aggregate rather than the fact.
    """
    measures = (
        "sell_in_units",
        "sell_in_dollars",
        "total_forecast_units",
        "total_forecast_dollars",
        "sell_through_units",
        "sell_through_dollars",
    )
    by_ids = (
        with_hierarchy(plan, sku, account)
        .groupBy(*SKU_HIERARCHY, "channel_type_id", "fiscal_year", "fiscal_month", "version_id")
        .agg(*[F.sum(m).alias(m) for m in measures])
    )
    named = (
        by_ids.join(division.select("division_id", "division_name"), "division_id")
        .join(brand.select("brand_id", "brand_name"), "brand_id")
        .join(category.select("category_id", "category_name"), "category_id")
        .join(channel_type.select("channel_type_id", "channel_type_name"), "channel_type_id")
    )
    return named.groupBy(
        "division_name",
        "brand_name",
        "category_name",
        "channel_type_name",
        "fiscal_year",
        "fiscal_month",
        "version_id",
    ).agg(*[F.sum(m).alias(m) for m in measures])


def plan_kpis(
    plan: DataFrame,
    sku: DataFrame,
    account: DataFrame,
    fiscal_year: int,
    version_id: str = "LATEST_EST",
    division: str | None = None,
    channel_type: str | None = None,
    budget_version: str = "BUDGET",
) -> DataFrame:
    """One row of headline units and dollars with change against budget and prior year.

    A single scan feeds four conditional sums, so the current, budget and
    prior-year figures cost one aggregation.  A change is NULL unless its
    base is above 0.
    """
    rows = filter_plan(plan, sku, account, division=division, channel_type=channel_type).where(
        F.col("fiscal_year").isin(fiscal_year, fiscal_year - 1)
        & F.col("version_id").isin(version_id, budget_version)
    )
    this_year = F.col("fiscal_year") == fiscal_year
    units = F.col("total_forecast_units")
    sums = rows.agg(
        F.coalesce(sum_when(this_year & (F.col("version_id") == version_id), units), F.lit(0.0)).alias(
            "forecast_units"
        ),
        F.coalesce(
            sum_when(this_year & (F.col("version_id") == version_id), F.col("total_forecast_dollars")),
            F.lit(0.0),
        ).alias("forecast_dollars"),
        F.coalesce(
            sum_when(this_year & (F.col("version_id") == budget_version), units), F.lit(0.0)
        ).alias("budget_units"),
        F.coalesce(
            sum_when(
                (F.col("fiscal_year") == fiscal_year - 1) & (F.col("version_id") == version_id),
                units,
            ),
            F.lit(0.0),
        ).alias("prior_units"),
    )
    return sums.select(
        "forecast_units",
        "forecast_dollars",
        "budget_units",
        "prior_units",
        ratio_or_null(F.col("forecast_units") - F.col("budget_units"), F.col("budget_units")).alias(
            "vs_budget_pct"
        ),
        ratio_or_null(F.col("forecast_units") - F.col("prior_units"), F.col("prior_units")).alias(
            "vs_prior_year_pct"
        ),
    )


def fiscal_years(plan: DataFrame) -> DataFrame:
    """The distinct plan years, ascending."""
    return plan.select("fiscal_year").distinct().orderBy("fiscal_year")


def monthly_trend(
    plan: DataFrame,
    sku: DataFrame,
    account: DataFrame,
    fiscal_year: int,
    version_id: str = "LATEST_EST",
    division: str | None = None,
    channel_type: str | None = None,
) -> DataFrame:
    """Sell-in per month of ``fiscal_year`` beside the year before: always 12 rows."""
    rows = filter_plan(
        plan, sku, account, division=division, channel_type=channel_type, version_id=version_id
    ).where(F.col("fiscal_year").isin(fiscal_year, fiscal_year - 1))
    by_month = rows.groupBy("fiscal_month").agg(
        sum_when(F.col("fiscal_year") == fiscal_year, F.col("sell_in_units")).alias("current_units"),
        sum_when(F.col("fiscal_year") == fiscal_year - 1, F.col("sell_in_units")).alias(
            "prior_units"
        ),
    )
    # At most one row per month, so broadcasting it is always safe.
    return (
        month_spine(plan)
        .join(F.broadcast(by_month), "fiscal_month", "left")
        .select(
            "fiscal_month",
            F.coalesce("current_units", F.lit(0.0)).alias("current_units"),
            F.coalesce("prior_units", F.lit(0.0)).alias("prior_units"),
        )
    )


def pair_totals(filtered: DataFrame) -> DataFrame:
    """Forecast units per SKU-account pair of :func:`filter_plan` rows."""
    return filtered.groupBy("sku_id", "key_account_id").agg(
        F.sum("total_forecast_units").alias("forecast_units")
    )


def _pair_order():
    return [F.col("forecast_units").desc(), F.col("sku_id"), F.col("key_account_id")]


def top_sku_accounts(filtered: DataFrame, limit: int | None = 15) -> DataFrame:
    """The leading SKU-account pairs by forecast units: ``limit * 10`` of them.

    Ties go to the smaller SKU, then account, so the cut is stable.  The rows
    carry a 1-based ``rank``.  ``limit=None`` ranks every pair.
    """
    pair_limit = None if limit is None else limit * 10
    return ranked_top(pair_totals(filtered), _pair_order(), pair_limit)


def top_skus(top_pairs: DataFrame, k: int = 10) -> DataFrame:
    """SKUs ranked by units summed over the given pairs (normally the leading ones).

    Summing only the leading pairs understates a SKU spread over many small
    pairs; pass every pair for exact SKU totals.
    """
    per_sku = top_pairs.groupBy("sku_id").agg(F.sum("forecast_units").alias("forecast_units"))
    return ranked_top(per_sku, [F.col("forecast_units").desc(), F.col("sku_id")], k)


def sku_account_matrix(top_pairs: DataFrame, skus: int = 15, accounts: int = 8) -> DataFrame:
    """Grid of the leading SKUs by the leading accounts, with a four-step heat band.

    Accounts rank by their first appearance in pair order (their largest
    pair).  Each leading SKU expands into ``accounts`` numbered slots, which
    join the ranked accounts on their slot; cells then come from the pairs.
    ``intensity`` is units over max(largest cell, 1); band 0 is an empty
    cell and bands 1-4 split at 0.25, 0.5 and 0.75.
    """
    lead_skus = top_skus(top_pairs, skus).select("sku_id")
    lead_accounts = ranked_top(
        top_pairs.groupBy("key_account_id").agg(F.min("rank").alias("first_rank")),
        [F.col("first_rank")],
        accounts,
        rank="slot",
    ).select("key_account_id", F.col("slot").cast("int").alias("slot"))
    grid = lead_skus.select(
        "sku_id", F.explode(F.sequence(F.lit(1), F.lit(accounts))).alias("slot")
    ).join(lead_accounts, "slot")
    cells = grid.join(
        top_pairs.select("sku_id", "key_account_id", "forecast_units"),
        ["sku_id", "key_account_id"],
        "left",
    ).select("sku_id", "key_account_id", F.coalesce("forecast_units", F.lit(0.0)).alias("units"))
    # The grid holds at most skus * accounts cells, so one window sees it whole.
    largest = F.max("units").over(Window.partitionBy())
    intensity = F.col("units") / F.greatest(F.col("largest"), F.lit(1.0))
    return cells.withColumn("largest", largest).select(
        "sku_id",
        "key_account_id",
        "units",
        intensity.alias("intensity"),
        F.when(F.col("units") == 0, 0)
        .when(intensity <= 0.25, 1)
        .when(intensity <= 0.5, 2)
        .when(intensity <= 0.75, 3)
        .otherwise(4)
        .cast("bigint")
        .alias("band"),
    )


def dimension_members(
    division: DataFrame,
    brand: DataFrame,
    category: DataFrame,
    channel_type: DataFrame,
    market: DataFrame,
    account: DataFrame,
    version: DataFrame,
    version_type: str | None = None,
) -> DataFrame:
    """Members of the planning dimensions for filter choices, one row each.

    Each member has its dimension label, stored id and name, and parent id
    (NULL where the dimension has none); versions add their type and order.
    ``version_type`` restricts the versions listed.
    """

    def members(df, label, id_col, name_col, parent_col=None):
        parent = F.col(parent_col) if parent_col else F.lit(None).cast("string")
        return df.select(
            F.lit(label).alias("dimension"),
            F.col(id_col).alias("member_id"),
            F.col(name_col).alias("member_name"),
            parent.alias("parent_id"),
            F.lit(None).cast("string").alias("version_type"),
            F.lit(None).cast("bigint").alias("version_order"),
        )

    versions = where_equal(version, version_type=version_type).select(
        F.lit("version").alias("dimension"),
        F.col("version_id").alias("member_id"),
        F.col("version_name").alias("member_name"),
        F.lit(None).cast("string").alias("parent_id"),
        "version_type",
        F.col("version_order").cast("bigint").alias("version_order"),
    )
    parts = [
        members(division, "division", "division_id", "division_name"),
        members(brand, "brand", "brand_id", "brand_name", "division_id"),
        members(category, "category", "category_id", "category_name", "major_category_id"),
        members(channel_type, "channel_type", "channel_type_id", "channel_type_name"),
        members(market, "market", "market_id", "market_name", "channel_type_id"),
        members(account, "key_account", "key_account_id", "key_account_name", "channel_type_id"),
        versions,
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
