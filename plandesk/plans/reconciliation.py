"""Reports that reconcile plan versions for a year (standard year 2024)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plandesk.operators import reconcile as ops
from plandesk.plans._sql import CURRENT_PLAN
from plandesk.sources.warehouse import Warehouse


def version_compare(
    spark: SparkSession,
    root: str,
    version_a: str = "BUDGET",
    version_b: str = "LATEST_EST",
    fiscal_year: int = 2024,
    division: str | None = None,
) -> DataFrame:
    """Budget against the latest estimate, month by month."""
    wh = Warehouse(spark, root)
    return ops.version_compare(wh.current_plan, wh.sku, version_a, version_b, fiscal_year, division)


VERSION_COMPARE_SQL = f"""WITH {CURRENT_PLAN},
m AS (
  SELECT p.fiscal_month, p.version_id, sum(total_forecast_units) AS u,
         sum(total_forecast_dollars) AS d
  FROM current_plan p JOIN dim_sku s ON p.sku_id = s.sku_id
  WHERE p.fiscal_year = 2024 AND p.version_id IN ('BUDGET', 'LATEST_EST')
  GROUP BY ALL)
SELECT a.fiscal_month, a.u AS version_a_units, b.u AS version_b_units,
       b.u - a.u AS delta_units, CASE WHEN a.u <> 0 THEN (b.u - a.u) / a.u END AS delta_pct,
       a.d AS version_a_dollars, b.d AS version_b_dollars
FROM m a JOIN m b ON a.fiscal_month = b.fiscal_month
WHERE a.version_id = 'BUDGET' AND b.version_id = 'LATEST_EST'
"""


def division_gap(
    spark: SparkSession,
    root: str,
    fiscal_year: int = 2024,
    base: str = "BUDGET",
    other: str = "LATEST_EST",
    division: str | None = None,
) -> DataFrame:
    """Budget and latest-estimate units per division with the gap."""
    wh = Warehouse(spark, root)
    return ops.division_gap(wh.current_plan, wh.sku, fiscal_year, base, other, division)


DIVISION_GAP_SQL = f"""WITH {CURRENT_PLAN},
g AS (
  SELECT s.division_id,
    coalesce(sum(total_forecast_units) FILTER (WHERE version_id = 'BUDGET'), 0) AS base_units,
    coalesce(sum(total_forecast_units) FILTER (WHERE version_id = 'LATEST_EST'), 0)
      AS other_units
  FROM current_plan p JOIN dim_sku s ON p.sku_id = s.sku_id
  WHERE p.fiscal_year = 2024 AND p.version_id IN ('BUDGET', 'LATEST_EST')
  GROUP BY s.division_id)
SELECT division_id, base_units, other_units, other_units - base_units AS gap_units FROM g
"""


def reconciliation_monthly(
    spark: SparkSession, root: str, fiscal_year: int = 2024, division: str | None = None
) -> DataFrame:
    """Units, dollars and sell-in by financial version and month."""
    wh = Warehouse(spark, root)
    out = ops.reconciliation_monthly(wh.current_plan, wh.sku, wh.version, fiscal_year, division)
    return out.orderBy("version_order", "fiscal_month")


RECONCILIATION_MONTHLY_SQL = f"""WITH {CURRENT_PLAN}
SELECT p.version_id, v.version_order, p.fiscal_month,
       sum(total_forecast_units) AS forecast_units,
       sum(total_forecast_dollars) AS forecast_dollars,
       sum(sell_in_units) AS sell_in_units
FROM current_plan p
JOIN dim_sku s ON p.sku_id = s.sku_id
JOIN dim_version v ON p.version_id = v.version_id
WHERE p.fiscal_year = 2024
  AND p.version_id IN ('BUDGET', 'OP_PLAN', 'LE1', 'LE2', 'LE3', 'LATEST_EST')
GROUP BY ALL
"""


def version_month_matrix(
    spark: SparkSession, root: str, fiscal_year: int = 2024, division: str | None = None
) -> DataFrame:
    """Twelve months by six versions of forecast units."""
    wh = Warehouse(spark, root)
    return ops.version_month_matrix(wh.current_plan, wh.sku, fiscal_year, division)


VERSION_MONTH_MATRIX_SQL = f"""WITH {CURRENT_PLAN},
r AS (
  SELECT p.* FROM current_plan p JOIN dim_sku s ON p.sku_id = s.sku_id
  WHERE p.fiscal_year = 2024)
SELECT m.fiscal_month,
  coalesce(sum(total_forecast_units) FILTER (WHERE version_id = 'BUDGET'), 0) AS "BUDGET",
  coalesce(sum(total_forecast_units) FILTER (WHERE version_id = 'OP_PLAN'), 0) AS "OP_PLAN",
  coalesce(sum(total_forecast_units) FILTER (WHERE version_id = 'LE1'), 0) AS "LE1",
  coalesce(sum(total_forecast_units) FILTER (WHERE version_id = 'LE2'), 0) AS "LE2",
  coalesce(sum(total_forecast_units) FILTER (WHERE version_id = 'LE3'), 0) AS "LE3",
  coalesce(sum(total_forecast_units) FILTER (WHERE version_id = 'LATEST_EST'), 0)
    AS "LATEST_EST"
FROM (SELECT range::BIGINT AS fiscal_month FROM range(1, 13)) m
LEFT JOIN r ON r.fiscal_month = m.fiscal_month
GROUP BY m.fiscal_month
"""


def version_waterfall(
    spark: SparkSession, root: str, fiscal_year: int = 2024, division: str | None = None
) -> DataFrame:
    """Annual units per financial version with each step's change."""
    wh = Warehouse(spark, root)
    return ops.version_waterfall(wh.current_plan, wh.sku, wh.version, fiscal_year, division)


VERSION_WATERFALL_SQL = f"""WITH {CURRENT_PLAN},
t AS (
  SELECT p.version_id, v.version_order, sum(coalesce(total_forecast_units, 0)) AS total_units
  FROM current_plan p
  JOIN dim_sku s ON p.sku_id = s.sku_id
  JOIN dim_version v ON p.version_id = v.version_id
  WHERE p.fiscal_year = 2024
    AND p.version_id IN ('BUDGET', 'OP_PLAN', 'LE1', 'LE2', 'LE3', 'LATEST_EST')
  GROUP BY ALL)
SELECT version_id, version_order, total_units,
       coalesce(total_units - lag(total_units) OVER (ORDER BY version_order), 0) AS delta_units,
       coalesce(lag(total_units) OVER (ORDER BY version_order), 0) AS base_units
FROM t
"""


def plan_version_movement(spark: SparkSession, root: str) -> DataFrame:
    """Per SKU and year, units of each financial version and the total revision."""
    return ops.plan_version_movement(Warehouse(spark, root).current_plan)


PLAN_VERSION_MOVEMENT_SQL = f"""WITH {CURRENT_PLAN}
SELECT sku_id, fiscal_year,
  sum(total_forecast_units) FILTER (WHERE version_id = 'BUDGET') AS budget_units,
  sum(total_forecast_units) FILTER (WHERE version_id = 'OP_PLAN') AS op_plan_units,
  sum(total_forecast_units) FILTER (WHERE version_id = 'LE1') AS le1_units,
  sum(total_forecast_units) FILTER (WHERE version_id = 'LE2') AS le2_units,
  sum(total_forecast_units) FILTER (WHERE version_id = 'LE3') AS le3_units,
  sum(total_forecast_units) FILTER (WHERE version_id = 'LATEST_EST') AS latest_units,
  latest_units - budget_units AS revision
FROM current_plan
WHERE version_id IN ('BUDGET', 'OP_PLAN', 'LE1', 'LE2', 'LE3', 'LATEST_EST')
GROUP BY sku_id, fiscal_year
"""


def yoy_growth_by_division(spark: SparkSession, root: str) -> DataFrame:
    """Latest-estimate units per division and year with growth on the year before."""
    wh = Warehouse(spark, root)
    return ops.yoy_growth_by_division(wh.current_plan, wh.sku)


YOY_GROWTH_BY_DIVISION_SQL = f"""WITH {CURRENT_PLAN},
y AS (
  SELECT s.division_id, p.fiscal_year, sum(total_forecast_units) AS forecast_units,
         sum(sell_in_units) AS sell_in_units
  FROM current_plan p JOIN dim_sku s ON p.sku_id = s.sku_id
  WHERE p.version_id = 'LATEST_EST'
  GROUP BY ALL)
SELECT a.division_id, a.fiscal_year, a.forecast_units, a.sell_in_units,
       b.forecast_units AS prior_units,
       CASE WHEN b.forecast_units > 0 THEN a.forecast_units / b.forecast_units - 1 END AS growth
FROM y a LEFT JOIN y b
  ON a.division_id IS NOT DISTINCT FROM b.division_id AND b.fiscal_year = a.fiscal_year - 1
"""


def price_volume_mix(
    spark: SparkSession,
    root: str,
    fiscal_year: int = 2024,
    base_version: str = "BUDGET",
    compare_version: str = "LATEST_EST",
    division: str | None = None,
) -> DataFrame:
    """Budget-to-latest-estimate dollar bridge per division: volume, mix, price, new, lost."""
    wh = Warehouse(spark, root)
    return ops.price_volume_mix(
        wh.current_plan, wh.sku, fiscal_year, base_version, compare_version, division
    )


PRICE_VOLUME_MIX_SQL = f"""WITH {CURRENT_PLAN},
k AS (
  SELECT s.division_id, p.sku_id,
    coalesce(sum(coalesce(total_forecast_units, 0)) FILTER (WHERE version_id = 'BUDGET'), 0) AS ua,
    coalesce(sum(coalesce(total_forecast_dollars, 0)) FILTER (WHERE version_id = 'BUDGET'), 0) AS da,
    coalesce(sum(coalesce(total_forecast_units, 0)) FILTER (WHERE version_id = 'LATEST_EST'), 0) AS ub,
    coalesce(sum(coalesce(total_forecast_dollars, 0)) FILTER (WHERE version_id = 'LATEST_EST'), 0) AS db
  FROM current_plan p JOIN dim_sku s ON p.sku_id = s.sku_id
  WHERE p.fiscal_year = 2024 AND p.version_id IN ('BUDGET', 'LATEST_EST')
  GROUP BY s.division_id, p.sku_id),
d AS (
  SELECT division_id, sum(da) AS base_dollars, sum(db) AS compare_dollars,
    coalesce(sum(ua) FILTER (WHERE ua > 0 AND ub > 0), 0) AS cua,
    coalesce(sum(ub) FILTER (WHERE ua > 0 AND ub > 0), 0) AS cub,
    coalesce(sum(da) FILTER (WHERE ua > 0 AND ub > 0), 0) AS cda,
    coalesce(sum(ub * da / ua) FILTER (WHERE ua > 0 AND ub > 0), 0) AS ub_at_pa,
    coalesce(sum(ub * (db / ub - da / ua)) FILTER (WHERE ua > 0 AND ub > 0), 0) AS price_effect,
    coalesce(sum(db - da) FILTER (WHERE NOT ua > 0), 0) AS new_sku_effect,
    coalesce(sum(db - da) FILTER (WHERE ua > 0 AND NOT ub > 0), 0) AS lost_sku_effect
  FROM k GROUP BY division_id),
m AS (SELECT *, CASE WHEN cua > 0 THEN cda / cua ELSE 0 END AS mean_price FROM d)
SELECT division_id, 'BUDGET' AS base_version, 'LATEST_EST' AS compare_version,
       base_dollars, compare_dollars, (cub - cua) * mean_price AS volume_effect,
       ub_at_pa - cub * mean_price AS mix_effect, price_effect, new_sku_effect, lost_sku_effect
FROM m
"""
