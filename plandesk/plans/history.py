"""Demand-history reports: seasonal profiles, smoothed levels and the statistical forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plandesk.operators import derive, forecasting, level_shifts
from plandesk.plans._sql import CURRENT_PLAN
from plandesk.sources.warehouse import Warehouse


def _actuals(wh: Warehouse) -> DataFrame:
    return derive.monthly_actuals(wh.current_plan)


def seasonal_profile_by_category(
    spark: SparkSession, root: str, first_year: int = 2020, last_year: int = 2025
) -> DataFrame:
    """Monthly share of each category's sell-in over the full years 2020-2025."""
    wh = Warehouse(spark, root)
    return forecasting.seasonal_profile_by_category(_actuals(wh), wh.sku, first_year, last_year)


SEASONAL_PROFILE_BY_CATEGORY_SQL = f"""WITH {CURRENT_PLAN},
m AS (
  SELECT s.category_id, p.fiscal_month AS month, sum(sell_in_units) AS units
  FROM current_plan p JOIN dim_sku s ON p.sku_id = s.sku_id
  WHERE p.version_id = 'LATEST_EST' AND sell_in_units IS NOT NULL
    AND key_account_id IS NOT NULL AND p.fiscal_year BETWEEN 2020 AND 2025
  GROUP BY ALL),
t AS (SELECT category_id, sum(units) AS total FROM m GROUP BY ALL HAVING sum(units) > 0),
g AS (SELECT category_id, total, range::BIGINT AS month FROM t, range(1, 13))
SELECT g.category_id, g.month, coalesce(m.units, 0) AS units, coalesce(m.units, 0) / g.total AS share
FROM g LEFT JOIN m ON g.category_id = m.category_id AND g.month = m.month
"""


def smoothed_demand_level(spark: SparkSession, root: str, alpha: float = 0.3) -> DataFrame:
    """Exponentially smoothed sell-in level per SKU-account pair, month by month."""
    return forecasting.smoothed_demand_level(_actuals(Warehouse(spark, root)), alpha)


SMOOTHED_DEMAND_LEVEL_SQL = f"""WITH RECURSIVE {CURRENT_PLAN.strip()},
a AS (
  SELECT sku_id, key_account_id, fiscal_year, fiscal_month, sell_in_units,
    row_number() OVER (PARTITION BY sku_id, key_account_id ORDER BY fiscal_year, fiscal_month) AS n
  FROM current_plan WHERE version_id = 'LATEST_EST' AND sell_in_units IS NOT NULL
    AND key_account_id IS NOT NULL),
r AS (
  SELECT sku_id, key_account_id, n, sell_in_units AS level FROM a WHERE n = 1
  UNION ALL
  SELECT a.sku_id, a.key_account_id, a.n, 0.3 * a.sell_in_units + 0.7 * r.level
  FROM r JOIN a ON a.sku_id = r.sku_id AND a.key_account_id = r.key_account_id AND a.n = r.n + 1)
SELECT a.sku_id, a.key_account_id, a.fiscal_year, a.fiscal_month, a.sell_in_units, r.level
FROM a JOIN r USING (sku_id, key_account_id, n)
"""


def demand_level_shifts(spark: SparkSession, root: str) -> DataFrame:
    """Periods of steady demand per SKU-account pair, apart from season and one-off months."""
    wh = Warehouse(spark, root)
    return level_shifts.demand_level_shifts(_actuals(wh), wh.sku, seasonal_profile_by_category(spark, root))


def stat_forecast_fit(
    spark: SparkSession,
    root: str,
    train_end: tuple[int, int] = (2025, 12),
    first_target: tuple[int, int] = (2026, 1),
    last_target: tuple[int, int] = (2026, 5),
) -> DataFrame:
    """Statistical forecast of 2026-01 to 2026-05 per pair, trained through 2025-12."""
    wh = Warehouse(spark, root)
    return forecasting.stat_forecast(_actuals(wh), wh.sku, train_end, first_target, last_target)


def corrected_history(
    spark: SparkSession, root: str, mad_multiplier: float = 3.0, min_months: int = 6
) -> DataFrame:
    """Sell-in history per pair and month without promotion lift, outliers clipped."""
    return forecasting.corrected_history(
        _actuals(Warehouse(spark, root)), mad_multiplier, min_months
    )


CORRECTED_HISTORY_SQL = f"""WITH {CURRENT_PLAN},
a AS (
  SELECT sku_id, key_account_id, fiscal_year, fiscal_month, sell_in_units, promo_uplift_units,
         greatest(sell_in_units - coalesce(promo_uplift_units, 0), 0) AS baseline_units,
         corrected_history_units AS stored_corrected_units
  FROM current_plan WHERE version_id = 'LATEST_EST' AND sell_in_units IS NOT NULL
    AND key_account_id IS NOT NULL),
m AS (
  SELECT *, median(baseline_units) OVER (PARTITION BY sku_id, key_account_id) AS med,
         count(*) OVER (PARTITION BY sku_id, key_account_id) AS months
  FROM a),
d AS (
  SELECT *, median(abs(baseline_units - med)) OVER (PARTITION BY sku_id, key_account_id) AS mad
  FROM m),
b AS (
  SELECT *,
    CASE WHEN months >= 6 AND mad > 0 THEN greatest(med - 3.0 * 1.4826 * mad, 0) END AS lower_bound,
    CASE WHEN months >= 6 AND mad > 0 THEN med + 3.0 * 1.4826 * mad END AS upper_bound
  FROM d),
c AS (
  SELECT *, CASE WHEN lower_bound IS NOT NULL
                 THEN least(greatest(baseline_units, lower_bound), upper_bound)
                 ELSE baseline_units END AS corrected_units
  FROM b)
SELECT sku_id, key_account_id, fiscal_year, fiscal_month, sell_in_units, promo_uplift_units,
       baseline_units, lower_bound, upper_bound, corrected_units,
       corrected_units <> baseline_units AS outlier_flag, stored_corrected_units
FROM c
"""


def demand_baseline(
    spark: SparkSession,
    root: str,
    first_month: tuple[int, int] = (2020, 1),
    last_month: tuple[int, int] = (2026, 12),
) -> DataFrame:
    """Monthly baseline of every pair in the latest estimate, from the planners' demand drivers."""
    wh = Warehouse(spark, root)
    # Merging loads changes no pair, so the plan is read as stored.
    latest = wh.plan.where((F.col("version_id") == "LATEST_EST") & F.col("key_account_id").isNotNull())
    pairs = latest.select("sku_id", "key_account_id").distinct()
    return derive.demand_baseline(pairs, wh.sku, first_month, last_month, *wh.demand_drivers)


DEMAND_BASELINE_SQL = """WITH
pairs AS (
  SELECT DISTINCT sku_id, key_account_id FROM fact_financial_plan
  WHERE version_id = 'LATEST_EST' AND key_account_id IS NOT NULL)
SELECT p.sku_id, p.key_account_id, ((t.range - 1) // 12)::BIGINT AS fiscal_year,
  ((t.range - 1) % 12 + 1)::BIGINT AS fiscal_month,
  CASE WHEN s.launch_date IS NULL OR t.range >= year(s.launch_date) * 12 + month(s.launch_date)
    THEN greatest(0, coalesce(b.base_units, 200.0)
      * coalesce(n.month_multipliers[((t.range - 1) % 12 + 1)::INT], 1.0)
      * pow(1 + coalesce(g.growth_rate, 0.09), (t.range - 1) // 12 - 2020))
    ELSE 0 END AS baseline_units
FROM pairs p JOIN dim_sku s ON p.sku_id = s.sku_id
LEFT JOIN account_base b ON p.key_account_id = b.key_account_id
LEFT JOIN seasonality n ON s.category_id = n.category_id
LEFT JOIN division_growth g ON s.division_id = g.division_id
CROSS JOIN range(2020 * 12 + 1, 2026 * 12 + 13) t
"""
