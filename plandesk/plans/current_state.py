"""Reports on the current plan: filters, summaries, KPIs and rankings.

Each report is a function of ``(spark, root)`` that reads the warehouse under
``root``, merges the plan to its current rows and applies the standard
parameters (year 2024, the latest estimate).  Keyword arguments override them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plandesk.operators import plan as ops
from plandesk.operators import segments
from plandesk.operators.current import current_rows
from plandesk.plans._sql import CURRENT_PLAN
from plandesk.sources.schemas import GRAINS
from plandesk.sources.warehouse import Warehouse

FILTER_PLAN_COLUMNS = (
    "record_id",
    "sku_id",
    "key_account_id",
    "fiscal_year",
    "fiscal_month",
    "version_id",
    "division_id",
    "brand_id",
    "category_id",
    "channel_type_id",
    "sell_in_units",
    "total_forecast_units",
    "total_forecast_dollars",
    "inventory_on_hand_units",
)


def filter_plan(
    spark: SparkSession,
    root: str,
    fiscal_year: int | None = 2024,
    version_id: str | None = "LATEST_EST",
    division: str | None = "DIV-01",
    brand: str | None = None,
    category: str | None = None,
    channel_type: str | None = None,
    key_account: str | None = None,
) -> DataFrame:
    """Current plan rows of one division, year and version with hierarchy ids."""
    wh = Warehouse(spark, root)
    rows = ops.filter_plan(
        wh.current_plan,
        wh.sku,
        wh.account,
        division=division,
        brand=brand,
        category=category,
        channel_type=channel_type,
        key_account=key_account,
        fiscal_year=fiscal_year,
        version_id=version_id,
    )
    return rows.select(*FILTER_PLAN_COLUMNS)


FILTER_PLAN_SQL = f"""WITH {CURRENT_PLAN}
SELECT p.record_id, p.sku_id, p.key_account_id, p.fiscal_year, p.fiscal_month, p.version_id,
       s.division_id, s.brand_id, s.category_id, a.channel_type_id,
       p.sell_in_units, p.total_forecast_units, p.total_forecast_dollars,
       p.inventory_on_hand_units
FROM current_plan p
JOIN dim_sku s ON p.sku_id = s.sku_id
JOIN dim_key_account a ON p.key_account_id = a.key_account_id
WHERE p.fiscal_year = 2024 AND p.version_id = 'LATEST_EST' AND s.division_id = 'DIV-01'
"""


def largest_sku(plan: DataFrame, grain=GRAINS["fact_financial_plan"]) -> DataFrame:
    """The SKU with the most current rows, ties to the smallest id (one row).

    A SKU has one current row per grain, so counting its distinct grains in
    the loaded plan gives the same number without merging the loads first:
    two partial aggregates instead of a sort of the whole plan.
    """
    return (
        plan.select(*grain)
        .distinct()
        .groupBy("sku_id")
        .agg(F.count("*").alias("rows"))
        .orderBy(F.col("rows").desc(), "sku_id")
        .limit(1)
    )


def sku_detail(spark: SparkSession, root: str, sku_id: str | None = None) -> DataFrame:
    """One SKU's current plan rows; by default the SKU with the most rows."""
    wh = Warehouse(spark, root)
    if sku_id is not None:
        return ops.sku_detail(wh.current_plan, sku_id=sku_id)
    # The SKU is a grain column, so keeping only its rows before the merge is
    # the same as after it, and the merge then sorts one SKU, not the plan.
    chosen = largest_sku(wh.plan).select("sku_id")
    rows = current_rows(wh.plan.join(F.broadcast(chosen), "sku_id", "left_semi"), GRAINS["fact_financial_plan"])
    return ops.sku_detail(rows, sku_id=chosen)


SKU_DETAIL_SQL = f"""WITH {CURRENT_PLAN},
chosen AS (
  SELECT sku_id FROM current_plan GROUP BY sku_id ORDER BY count(*) DESC, sku_id LIMIT 1)
SELECT sku_id, key_account_id, fiscal_year, fiscal_month, version_id, sell_in_units,
       sell_in_dollars, stat_forecast_units, manual_override_units, promo_uplift_units,
       total_forecast_units, total_forecast_dollars, inventory_on_hand_units, weeks_of_supply
FROM current_plan WHERE sku_id IN (SELECT sku_id FROM chosen)
"""


def plan_summary(
    spark: SparkSession,
    root: str,
    fiscal_year: int | None = 2024,
    version_id: str | None = "LATEST_EST",
    division: str | None = None,
    brand: str | None = None,
    category: str | None = None,
    channel_type: str | None = None,
    key_account: str | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Filtered current plan summed by year, month, version and SKU hierarchy."""
    wh = Warehouse(spark, root)
    rows = ops.filter_plan(
        wh.current_plan,
        wh.sku,
        wh.account,
        division=division,
        brand=brand,
        category=category,
        channel_type=channel_type,
        key_account=key_account,
        fiscal_year=fiscal_year,
        version_id=version_id,
    )
    return ops.plan_summary(rows, limit=limit)


PLAN_SUMMARY_SQL = f"""WITH {CURRENT_PLAN}
SELECT p.fiscal_year, p.fiscal_month, p.version_id, s.division_id, s.brand_id, s.category_id,
       sum(p.sell_in_units) AS sell_in_units, sum(p.sell_in_dollars) AS sell_in_dollars,
       sum(p.total_forecast_units) AS total_forecast_units,
       sum(p.total_forecast_dollars) AS total_forecast_dollars,
       sum(p.inventory_on_hand_units) AS inventory_on_hand_units
FROM current_plan p
JOIN dim_sku s ON p.sku_id = s.sku_id
JOIN dim_key_account a ON p.key_account_id = a.key_account_id
WHERE p.fiscal_year = 2024 AND p.version_id = 'LATEST_EST'
GROUP BY ALL
"""


def demand_summary(spark: SparkSession, root: str) -> DataFrame:
    """Whole-plan totals by division, brand, category, channel, year, month, version."""
    wh = Warehouse(spark, root)
    return ops.demand_summary(wh.current_plan, wh.sku, wh.account)


DEMAND_SUMMARY_SQL = f"""WITH {CURRENT_PLAN}
SELECT s.division_id, s.brand_id, s.category_id, a.channel_type_id,
       p.fiscal_year, p.fiscal_month, p.version_id,
       sum(p.sell_in_units) AS total_sell_in_units,
       sum(p.sell_in_dollars) AS total_sell_in_dollars,
       sum(p.total_forecast_units) AS total_forecast_units,
       sum(p.total_forecast_dollars) AS total_forecast_dollars
FROM current_plan p
JOIN dim_sku s ON p.sku_id = s.sku_id
JOIN dim_key_account a ON p.key_account_id = a.key_account_id
GROUP BY ALL
"""


def demand_summary_named(spark: SparkSession, root: str) -> DataFrame:
    """Whole-plan and sell-through totals by hierarchy names, year, month, version."""
    wh = Warehouse(spark, root)
    return ops.demand_summary_named(
        wh.current_plan, wh.sku, wh.account, wh.division, wh.brand, wh.category, wh.channel_type
    )


DEMAND_SUMMARY_NAMED_SQL = f"""WITH {CURRENT_PLAN}
SELECT d.division_name, b.brand_name, c.category_name, ct.channel_type_name,
       p.fiscal_year, p.fiscal_month, p.version_id,
       sum(p.sell_in_units) AS sell_in_units, sum(p.sell_in_dollars) AS sell_in_dollars,
       sum(p.total_forecast_units) AS total_forecast_units,
       sum(p.total_forecast_dollars) AS total_forecast_dollars,
       sum(p.sell_through_units) AS sell_through_units,
       sum(p.sell_through_dollars) AS sell_through_dollars
FROM current_plan p
JOIN dim_sku s ON p.sku_id = s.sku_id
JOIN dim_key_account a ON p.key_account_id = a.key_account_id
JOIN dim_division d ON s.division_id = d.division_id
JOIN dim_brand b ON s.brand_id = b.brand_id
JOIN dim_category c ON s.category_id = c.category_id
JOIN dim_channel_type ct ON a.channel_type_id = ct.channel_type_id
GROUP BY ALL
"""


def sku_abc_xyz(
    spark: SparkSession, root: str, as_of: tuple[int, int] = (2025, 12), months: int = 12
) -> DataFrame:
    """ABC class by volume share and XYZ class by demand variability for each SKU, 2025."""
    return segments.abc_xyz_segments(Warehouse(spark, root).current_plan, as_of, months)


SKU_ABC_XYZ_SQL = f"""WITH {CURRENT_PLAN},
m AS (
  SELECT sku_id, fiscal_year, fiscal_month, sum(sell_in_units) AS u FROM current_plan
  WHERE version_id = 'LATEST_EST' AND sell_in_units IS NOT NULL AND fiscal_month BETWEEN 1 AND 12
    AND fiscal_year * 12 + fiscal_month BETWEEN 2025 * 12 + 1 AND 2025 * 12 + 12
  GROUP BY ALL),
s AS (SELECT sku_id, sum(u) AS units, sum(u * u) AS sq FROM m GROUP BY sku_id HAVING sum(u) > 0),
c AS (
  SELECT sku_id, units,
         sqrt(greatest(sq / 12.0 - (units / 12.0) * (units / 12.0), 0)) / (units / 12.0) AS cv
  FROM s),
r AS (
  SELECT *, units / sum(units) OVER () AS share,
         row_number() OVER (ORDER BY units DESC, sku_id) AS rank,
         sum(units) OVER (ORDER BY units DESC, sku_id ROWS UNBOUNDED PRECEDING)
           / sum(units) OVER () AS cumulative_share
  FROM c)
SELECT sku_id, units, share, rank, cumulative_share,
       CASE WHEN cumulative_share - share < 0.8 THEN 'A'
            WHEN cumulative_share - share < 0.95 THEN 'B' ELSE 'C' END AS abc_class,
       cv,
       CASE WHEN cv <= 0.5 THEN 'X' WHEN cv <= 1.0 THEN 'Y' ELSE 'Z' END AS xyz_class
FROM r
"""


def plan_kpis(
    spark: SparkSession,
    root: str,
    fiscal_year: int = 2024,
    version_id: str = "LATEST_EST",
    division: str | None = None,
    channel_type: str | None = None,
) -> DataFrame:
    """Headline units and dollars with change against budget and the prior year."""
    wh = Warehouse(spark, root)
    return ops.plan_kpis(
        wh.current_plan,
        wh.sku,
        wh.account,
        fiscal_year=fiscal_year,
        version_id=version_id,
        division=division,
        channel_type=channel_type,
    )


PLAN_KPIS_SQL = f"""WITH {CURRENT_PLAN},
rows AS (
  SELECT p.* FROM current_plan p
  JOIN dim_sku s ON p.sku_id = s.sku_id
  JOIN dim_key_account a ON p.key_account_id = a.key_account_id),
t AS (
  SELECT
    coalesce(sum(total_forecast_units) FILTER (
      WHERE fiscal_year = 2024 AND version_id = 'LATEST_EST'), 0) AS forecast_units,
    coalesce(sum(total_forecast_dollars) FILTER (
      WHERE fiscal_year = 2024 AND version_id = 'LATEST_EST'), 0) AS forecast_dollars,
    coalesce(sum(total_forecast_units) FILTER (
      WHERE fiscal_year = 2024 AND version_id = 'BUDGET'), 0) AS budget_units,
    coalesce(sum(total_forecast_units) FILTER (
      WHERE fiscal_year = 2023 AND version_id = 'LATEST_EST'), 0) AS prior_units
  FROM rows)
SELECT forecast_units, forecast_dollars, budget_units, prior_units,
       CASE WHEN budget_units > 0 THEN (forecast_units - budget_units) / budget_units END
         AS vs_budget_pct,
       CASE WHEN prior_units > 0 THEN (forecast_units - prior_units) / prior_units END
         AS vs_prior_year_pct
FROM t
"""


def fiscal_years(spark: SparkSession, root: str) -> DataFrame:
    """The years present in the plan, ascending (copies and restatements included)."""
    return ops.fiscal_years(Warehouse(spark, root).plan)


FISCAL_YEARS_SQL = "SELECT DISTINCT fiscal_year FROM fact_financial_plan ORDER BY 1"


def monthly_trend(
    spark: SparkSession,
    root: str,
    fiscal_year: int = 2024,
    version_id: str = "LATEST_EST",
    division: str | None = None,
    channel_type: str | None = None,
) -> DataFrame:
    """Twelve months of sell-in for a year beside the year before."""
    wh = Warehouse(spark, root)
    return ops.monthly_trend(
        wh.current_plan,
        wh.sku,
        wh.account,
        fiscal_year=fiscal_year,
        version_id=version_id,
        division=division,
        channel_type=channel_type,
    )


MONTHLY_TREND_SQL = f"""WITH {CURRENT_PLAN},
rows AS (
  SELECT p.* FROM current_plan p
  JOIN dim_sku s ON p.sku_id = s.sku_id
  JOIN dim_key_account a ON p.key_account_id = a.key_account_id
  WHERE p.version_id = 'LATEST_EST')
SELECT m.fiscal_month,
  coalesce((SELECT sum(sell_in_units) FROM rows
            WHERE fiscal_year = 2024 AND fiscal_month = m.fiscal_month), 0) AS current_units,
  coalesce((SELECT sum(sell_in_units) FROM rows
            WHERE fiscal_year = 2023 AND fiscal_month = m.fiscal_month), 0) AS prior_units
FROM (SELECT range::BIGINT AS fiscal_month FROM range(1, 13)) m
"""


def _filtered(wh: Warehouse, fiscal_year, version_id, division, channel_type) -> DataFrame:
    return ops.filter_plan(
        wh.current_plan,
        wh.sku,
        wh.account,
        division=division,
        channel_type=channel_type,
        fiscal_year=fiscal_year,
        version_id=version_id,
    )


def top_sku_accounts(
    spark: SparkSession,
    root: str,
    fiscal_year: int | None = 2024,
    version_id: str | None = "LATEST_EST",
    division: str | None = None,
    channel_type: str | None = None,
    limit: int = 15,
) -> DataFrame:
    """The leading ``limit * 10`` SKU-account pairs by forecast units, ranked."""
    wh = Warehouse(spark, root)
    return ops.top_sku_accounts(
        _filtered(wh, fiscal_year, version_id, division, channel_type), limit=limit
    )


TOP_PAIRS_SQL = f"""WITH {CURRENT_PLAN},
pairs AS (
  SELECT p.sku_id, p.key_account_id, sum(p.total_forecast_units) AS forecast_units
  FROM current_plan p
  JOIN dim_sku s ON p.sku_id = s.sku_id
  JOIN dim_key_account a ON p.key_account_id = a.key_account_id
  WHERE p.fiscal_year = 2024 AND p.version_id = 'LATEST_EST'
  GROUP BY ALL),
top_pairs AS (
  SELECT *, row_number() OVER (
    ORDER BY forecast_units DESC NULLS LAST, sku_id, key_account_id) AS rank
  FROM pairs QUALIFY rank <= 150)"""

TOP_SKU_ACCOUNTS_SQL = f"""WITH {TOP_PAIRS_SQL.removeprefix("WITH ")}
SELECT sku_id, key_account_id, forecast_units, rank FROM top_pairs
"""


def top_skus(
    spark: SparkSession,
    root: str,
    fiscal_year: int | None = 2024,
    version_id: str | None = "LATEST_EST",
    division: str | None = None,
    channel_type: str | None = None,
    k: int = 10,
    pair_limit: int | None = 15,
) -> DataFrame:
    """SKUs ranked by units over the leading pairs, as the current-state ranking shows them."""
    wh = Warehouse(spark, root)
    filtered = _filtered(wh, fiscal_year, version_id, division, channel_type)
    pairs = ops.top_sku_accounts(filtered, limit=pair_limit) if pair_limit else ops.pair_totals(filtered)
    return ops.top_skus(pairs, k=k)


TOP_SKUS_SQL = f"""WITH {TOP_PAIRS_SQL.removeprefix("WITH ")},
per_sku AS (SELECT sku_id, sum(forecast_units) AS forecast_units FROM top_pairs GROUP BY sku_id)
SELECT sku_id, forecast_units,
       row_number() OVER (ORDER BY forecast_units DESC NULLS LAST, sku_id) AS rank
FROM per_sku QUALIFY rank <= 10
"""


def sku_account_matrix(
    spark: SparkSession,
    root: str,
    fiscal_year: int | None = 2024,
    version_id: str | None = "LATEST_EST",
    division: str | None = None,
    channel_type: str | None = None,
    skus: int = 15,
    accounts: int = 8,
    pair_limit: int = 15,
) -> DataFrame:
    """Heat grid of the leading SKUs by the leading accounts."""
    wh = Warehouse(spark, root)
    filtered = _filtered(wh, fiscal_year, version_id, division, channel_type)
    pairs = ops.top_sku_accounts(filtered, limit=pair_limit)
    return ops.sku_account_matrix(pairs, skus=skus, accounts=accounts)


SKU_ACCOUNT_MATRIX_SQL = f"""WITH {TOP_PAIRS_SQL.removeprefix("WITH ")},
lead_skus AS (
  SELECT sku_id FROM top_pairs GROUP BY sku_id
  ORDER BY sum(forecast_units) DESC NULLS LAST, sku_id LIMIT 15),
lead_accounts AS (
  SELECT key_account_id FROM top_pairs GROUP BY key_account_id
  ORDER BY min(rank) LIMIT 8),
cells AS (
  SELECT s.sku_id, a.key_account_id, coalesce(p.forecast_units, 0) AS units
  FROM lead_skus s CROSS JOIN lead_accounts a
  LEFT JOIN top_pairs p ON p.sku_id = s.sku_id AND p.key_account_id = a.key_account_id),
scaled AS (
  SELECT *, units / greatest(max(units) OVER (), 1) AS intensity FROM cells)
SELECT sku_id, key_account_id, units, intensity,
       CASE WHEN units = 0 THEN 0 WHEN intensity <= 0.25 THEN 1 WHEN intensity <= 0.5 THEN 2
            WHEN intensity <= 0.75 THEN 3 ELSE 4 END::BIGINT AS band
FROM scaled
"""


def dimension_members(spark: SparkSession, root: str, version_type: str | None = None) -> DataFrame:
    """Members of the seven planning dimensions for filter choices."""
    wh = Warehouse(spark, root)
    return ops.dimension_members(
        wh.division, wh.brand, wh.category, wh.channel_type, wh.market, wh.account, wh.version,
        version_type=version_type,
    )


DIMENSION_MEMBERS_SQL = """
SELECT 'division' AS dimension, division_id AS member_id, division_name AS member_name,
       NULL::VARCHAR AS parent_id, NULL::VARCHAR AS version_type, NULL::BIGINT AS version_order
FROM dim_division
UNION ALL SELECT 'brand', brand_id, brand_name, division_id, NULL, NULL FROM dim_brand
UNION ALL SELECT 'category', category_id, category_name, major_category_id, NULL, NULL
  FROM dim_category
UNION ALL SELECT 'channel_type', channel_type_id, channel_type_name, NULL, NULL, NULL
  FROM dim_channel_type
UNION ALL SELECT 'market', market_id, market_name, channel_type_id, NULL, NULL FROM dim_market
UNION ALL SELECT 'key_account', key_account_id, key_account_name, channel_type_id, NULL, NULL
  FROM dim_key_account
UNION ALL SELECT 'version', version_id, version_name, NULL, version_type, version_order
  FROM dim_version
"""
