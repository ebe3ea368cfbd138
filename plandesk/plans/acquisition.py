"""New-product (acquisition) reports: comparables, recommendations, coverage, risk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plandesk.operators import launch as ops
from plandesk.operators import new_demand
from plandesk.plans._sql import CURRENT_PLAN
from plandesk.sources.warehouse import Warehouse


def _averages(wh: Warehouse) -> DataFrame:
    return ops.average_sell_in(wh.current_plan)


def new_skus(spark: SparkSession, root: str) -> DataFrame:
    """The new SKUs with hierarchy, price, cost and launch date."""
    return ops.new_skus(Warehouse(spark, root).sku)


NEW_SKUS_SQL = """
SELECT sku_id, sku_name, division_id, brand_id, category_id, subcategory_id, unit_price,
       unit_cost, launch_date
FROM dim_sku WHERE is_new_sku
"""

_AVERAGES = f"""{CURRENT_PLAN},
av AS (
  SELECT sku_id, avg(sell_in_units) AS avg_monthly_units FROM current_plan
  WHERE version_id = 'LATEST_EST' GROUP BY sku_id),
pool AS (
  SELECT s.sku_id, s.sku_name, s.category_id, s.subcategory_id, av.avg_monthly_units
  FROM dim_sku s JOIN av ON s.sku_id = av.sku_id
  WHERE s.is_new_sku = false AND av.avg_monthly_units IS NOT NULL)"""


def comparable_skus(spark: SparkSession, root: str, limit: int | None = 50) -> DataFrame:
    """The 50 best-selling existing SKUs in categories that contain a new SKU."""
    wh = Warehouse(spark, root)
    return ops.comparable_skus(wh.sku, _averages(wh), limit)


COMPARABLE_SKUS_SQL = f"""WITH {_AVERAGES}
SELECT sku_id, sku_name, category_id, subcategory_id, avg_monthly_units,
       row_number() OVER (ORDER BY avg_monthly_units DESC, sku_id) AS rank
FROM pool WHERE category_id IN (SELECT category_id FROM dim_sku WHERE is_new_sku)
QUALIFY rank <= 50
"""


def stocking_recommendation(spark: SparkSession, root: str) -> DataFrame:
    """Recommended units per new SKU: its subcategory's best comparable."""
    wh = Warehouse(spark, root)
    return ops.stocking_recommendation(wh.sku, _averages(wh), "max")


STOCKING_RECOMMENDATION_SQL = f"""WITH {_AVERAGES},
sub AS (
  SELECT subcategory_id, count(*) AS comparables, max(avg_monthly_units) AS best
  FROM pool GROUP BY subcategory_id)
SELECT n.sku_id, n.subcategory_id, coalesce(sub.comparables, 0) AS comparables,
       nullif(sub.best, 0) AS recommended_units
FROM dim_sku n LEFT JOIN sub ON n.subcategory_id = sub.subcategory_id
WHERE n.is_new_sku
"""


def stocking_recommendation_median(spark: SparkSession, root: str) -> DataFrame:
    """Recommended units per new SKU: the median of its subcategory's comparables."""
    wh = Warehouse(spark, root)
    return ops.stocking_recommendation(wh.sku, _averages(wh), "median")


STOCKING_RECOMMENDATION_MEDIAN_SQL = f"""WITH {_AVERAGES},
sub AS (
  SELECT subcategory_id, count(*) AS comparables, median(avg_monthly_units) AS mid
  FROM pool GROUP BY subcategory_id)
SELECT n.sku_id, n.subcategory_id, coalesce(sub.comparables, 0) AS comparables,
       nullif(sub.mid, 0) AS recommended_units
FROM dim_sku n LEFT JOIN sub ON n.subcategory_id = sub.subcategory_id
WHERE n.is_new_sku
"""


def comparables_per_new_sku(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The five best comparables of every new SKU."""
    wh = Warehouse(spark, root)
    return ops.comparables_per_new_sku(wh.sku, _averages(wh), k)


COMPARABLES_PER_NEW_SKU_SQL = f"""WITH {_AVERAGES},
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY subcategory_id ORDER BY avg_monthly_units DESC, sku_id) AS rank
  FROM pool QUALIFY rank <= 5)
SELECT n.sku_id AS new_sku_id, r.sku_id AS comparable_sku_id, r.avg_monthly_units, r.rank
FROM dim_sku n JOIN ranked r ON n.subcategory_id = r.subcategory_id
WHERE n.is_new_sku
"""


def _coverage(wh: Warehouse, fiscal_year: int) -> DataFrame:
    return ops.new_sku_coverage(wh.current_plan, wh.sku, fiscal_year)


def new_sku_coverage(spark: SparkSession, root: str, fiscal_year: int = 2024) -> DataFrame:
    """Units and distinct accounts per new SKU and month of 2024."""
    return _coverage(Warehouse(spark, root), fiscal_year)


_COVERAGE = f"""{CURRENT_PLAN},
cov AS (
  SELECT p.sku_id, s.sku_name, p.fiscal_year, p.fiscal_month,
         sum(total_forecast_units) AS forecast_units,
         count(DISTINCT key_account_id) AS account_count
  FROM current_plan p JOIN dim_sku s ON p.sku_id = s.sku_id
  WHERE s.is_new_sku AND p.version_id = 'LATEST_EST' AND p.fiscal_year = 2024
  GROUP BY ALL)"""

NEW_SKU_COVERAGE_SQL = f"""WITH {_COVERAGE}
SELECT * FROM cov
"""


def supply_risk(spark: SparkSession, root: str, fiscal_year: int = 2024) -> DataFrame:
    """New SKUs flagged at supply risk in 2024, all of them."""
    return ops.supply_risk(_coverage(Warehouse(spark, root), fiscal_year))


_RISK = f"""{_COVERAGE},
risk AS (
  SELECT sku_id, min(fiscal_month) AS first_month,
         sum(coalesce(forecast_units, 0)) AS total_units,
         arg_max(account_count, fiscal_month) AS last_month_accounts
  FROM cov GROUP BY sku_id)"""

SUPPLY_RISK_SQL = f"""WITH {_RISK}
SELECT *, total_units < 500 OR last_month_accounts < 3 AS at_risk FROM risk
"""


def acquisition_overview(spark: SparkSession, root: str, fiscal_year: int = 2024) -> DataFrame:
    """One row: new SKUs, their divisions and those at supply risk."""
    wh = Warehouse(spark, root)
    return ops.acquisition_overview(wh.sku, ops.supply_risk(_coverage(wh, fiscal_year)))


ACQUISITION_OVERVIEW_SQL = f"""WITH {_RISK}
SELECT count(*) AS new_skus, count(DISTINCT division_id) AS divisions,
       (SELECT count(*) FROM risk WHERE total_units < 500 OR last_month_accounts < 3)
         AS at_risk_skus
FROM dim_sku WHERE is_new_sku
"""


def comparable_launch_curves(spark: SparkSession, root: str) -> DataFrame:
    """First-year sell-in curve of each existing SKU from its launch month."""
    wh = Warehouse(spark, root)
    return ops.comparable_launch_curves(wh.current_plan, wh.sku)


COMPARABLE_LAUNCH_CURVES_SQL = f"""WITH {CURRENT_PLAN},
r AS (
  SELECT p.sku_id, s.subcategory_id,
    (p.fiscal_year * 12 + p.fiscal_month) - (year(s.launch_date) * 12 + month(s.launch_date))
      AS age, p.sell_in_units, p.key_account_id
  FROM current_plan p JOIN dim_sku s ON p.sku_id = s.sku_id
  WHERE s.is_new_sku = false AND s.launch_date IS NOT NULL AND p.version_id = 'LATEST_EST')
SELECT sku_id, subcategory_id, age::BIGINT AS age, sum(sell_in_units) AS units,
       count(DISTINCT key_account_id) FILTER (WHERE sell_in_units IS NOT NULL) AS accounts
FROM r WHERE age BETWEEN 0 AND 11 GROUP BY ALL
"""


def new_sku_counts(spark: SparkSession, root: str) -> DataFrame:
    """SKUs, new SKUs and active SKUs per division and category."""
    return ops.new_sku_counts(Warehouse(spark, root).sku)


NEW_SKU_COUNTS_SQL = """
SELECT division_id, category_id, count(*) AS skus, count(*) FILTER (WHERE is_new_sku) AS new_skus,
       count(*) FILTER (WHERE is_active) AS active_skus
FROM dim_sku GROUP BY ALL
"""


def recommendation_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Each new SKU's recommended units beside what it actually sold per account-month."""
    wh = Warehouse(spark, root)
    recommendations = ops.stocking_recommendation(wh.sku, _averages(wh), "max")
    return ops.recommendation_backtest(recommendations, wh.current_plan)


RECOMMENDATION_BACKTEST_SQL = f"""WITH {_AVERAGES},
sub AS (
  SELECT subcategory_id, max(avg_monthly_units) AS best FROM pool GROUP BY subcategory_id),
rec AS (
  SELECT n.sku_id, n.subcategory_id, nullif(sub.best, 0) AS recommended_units
  FROM dim_sku n LEFT JOIN sub ON n.subcategory_id = sub.subcategory_id WHERE n.is_new_sku),
sold AS (
  SELECT sku_id, avg(sell_in_units) AS actual_avg_units, count(*) AS actual_rows
  FROM current_plan WHERE version_id = 'LATEST_EST' AND sell_in_units IS NOT NULL
  GROUP BY sku_id)
SELECT rec.sku_id, rec.subcategory_id, rec.recommended_units, sold.actual_avg_units,
       coalesce(sold.actual_rows, 0) AS actual_rows,
       CASE WHEN rec.recommended_units > 0
            THEN (sold.actual_avg_units - rec.recommended_units) / rec.recommended_units END
         AS error_pct
FROM rec LEFT JOIN sold ON rec.sku_id = sold.sku_id
"""


def launch_curve_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """New SKUs' first-year sell-in by age beside their comparables' launch curves."""
    wh = Warehouse(spark, root)
    return ops.launch_curve_benchmark(wh.current_plan, wh.sku)


LAUNCH_CURVE_BENCHMARK_SQL = f"""WITH {CURRENT_PLAN},
aged AS (
  SELECT p.sku_id, s.subcategory_id, s.is_new_sku, p.sell_in_units, p.key_account_id,
    ((p.fiscal_year * 12 + p.fiscal_month) - (year(s.launch_date) * 12 + month(s.launch_date)))::BIGINT
      AS age
  FROM current_plan p JOIN dim_sku s ON p.sku_id = s.sku_id
  WHERE p.version_id = 'LATEST_EST' AND s.launch_date IS NOT NULL),
own AS (
  SELECT sku_id, subcategory_id, age, sum(sell_in_units) AS units FROM aged
  WHERE is_new_sku AND age BETWEEN 0 AND 11 GROUP BY ALL),
per_sku AS (
  SELECT sku_id, subcategory_id, age, sum(sell_in_units) AS units FROM aged
  WHERE is_new_sku = false AND age BETWEEN 0 AND 11 GROUP BY ALL),
curves AS (
  SELECT subcategory_id, age, avg(units) AS comparable_units, count(*) AS comparables
  FROM per_sku WHERE units IS NOT NULL GROUP BY ALL)
SELECT o.sku_id, o.subcategory_id, o.age, o.units, c.comparable_units,
       coalesce(c.comparables, 0) AS comparables,
       CASE WHEN c.comparable_units > 0 THEN o.units / c.comparable_units END AS ratio
FROM own o LEFT JOIN curves c ON o.subcategory_id = c.subcategory_id AND o.age = c.age
"""


def new_sku_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Units per account and month of every new SKU in the latest estimate, learned from existing ones."""
    wh = Warehouse(spark, root)
    latest = wh.current_plan.where(F.col("version_id") == "LATEST_EST")
    return new_demand.new_sku_forecast(latest, wh.sku)
