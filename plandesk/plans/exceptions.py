"""Exception reports: what needs attention in the latest estimate of a year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plandesk.operators import accuracy as accuracy_ops
from plandesk.operators import exceptions as ops
from plandesk.plans._sql import CURRENT_PLAN, DISTINCT_SNAPSHOTS
from plandesk.sources.warehouse import Warehouse

EXCEPTION_COLUMNS = (
    "sku_id",
    "sku_name",
    "division_id",
    "is_new_sku",
    "fiscal_year",
    "fiscal_month",
    "stock_risk_flag",
    "override_flag",
    "avg_wos",
    "total_forecast_units",
)


def _exceptions(wh: Warehouse, fiscal_year: int, division=None) -> DataFrame:
    return ops.plan_exceptions(wh.current_plan, wh.sku, fiscal_year, division=division)


def plan_exceptions(
    spark: SparkSession, root: str, fiscal_year: int = 2024, division: str | None = None
) -> DataFrame:
    """Latest-estimate SKU-months with stock risk, a large override, or a new SKU."""
    return _exceptions(Warehouse(spark, root), fiscal_year, division).select(*EXCEPTION_COLUMNS)


_EXCEPTIONS = f"""{CURRENT_PLAN},
exc AS (
  SELECT p.sku_id, s.sku_name, s.division_id, s.is_new_sku, p.fiscal_year, p.fiscal_month,
    max(CASE WHEN weeks_of_supply < 4 THEN 1 ELSE 0 END)::INT AS stock_risk_flag,
    max(CASE WHEN stat_forecast_units > 0 AND
             abs(total_forecast_units - stat_forecast_units) / stat_forecast_units > 0.10
        THEN 1 ELSE 0 END)::INT AS override_flag,
    avg(weeks_of_supply) AS avg_wos, sum(total_forecast_units) AS total_forecast_units
  FROM current_plan p JOIN dim_sku s ON p.sku_id = s.sku_id
  WHERE p.version_id = 'LATEST_EST' AND p.fiscal_year = 2024
  GROUP BY ALL)"""

PLAN_EXCEPTIONS_SQL = f"""WITH {_EXCEPTIONS}
SELECT * FROM exc WHERE stock_risk_flag = 1 OR override_flag = 1 OR is_new_sku
"""


def sku_exception_flags(spark: SparkSession, root: str) -> DataFrame:
    """Lifetime flags per planned SKU over all versions and periods."""
    wh = Warehouse(spark, root)
    return ops.sku_exception_flags(wh.current_plan, wh.sku)


SKU_EXCEPTION_FLAGS_SQL = f"""WITH {CURRENT_PLAN}
SELECT p.sku_id, s.sku_name, s.division_id, s.is_new_sku,
  max(CASE WHEN stat_forecast_units > 0 AND
           abs(total_forecast_units - stat_forecast_units) / stat_forecast_units > 0.10
      THEN 1 ELSE 0 END)::INT AS override_flag,
  max(CASE WHEN weeks_of_supply < 4 THEN 1 ELSE 0 END)::INT AS stock_risk_flag,
  s.is_new_sku::INT AS new_sku_flag
FROM current_plan p JOIN dim_sku s ON p.sku_id = s.sku_id
GROUP BY ALL
"""


def exception_detail(spark: SparkSession, root: str) -> DataFrame:
    """Row-level override, stock-risk, new-SKU and high-error flags, all versions."""
    wh = Warehouse(spark, root)
    high_error = accuracy_ops.high_error_skus(wh.snapshots)
    return ops.exception_detail(wh.current_plan, wh.sku, high_error)


EXCEPTION_DETAIL_SQL = f"""WITH {CURRENT_PLAN}, {DISTINCT_SNAPSHOTS},
he AS (
  SELECT sku_id FROM snap WHERE version_id IN ('LAG1', 'LAG2', 'LAG3')
  GROUP BY sku_id HAVING avg(abs(forecast_error_pct)) > 0.20)
SELECT p.sku_id, p.key_account_id, p.fiscal_year, p.fiscal_month, p.version_id, s.sku_name,
  s.is_new_sku, p.total_forecast_units, p.stat_forecast_units, p.weeks_of_supply,
  coalesce(p.stat_forecast_units > 0 AND (
    p.total_forecast_units / p.stat_forecast_units < 0.8
    OR p.total_forecast_units / p.stat_forecast_units > 1.2), false) AS manual_override_flag,
  coalesce(p.weeks_of_supply < 4, false) AS stock_risk_flag,
  coalesce(s.is_new_sku, false) AS ma_flag,
  CASE WHEN he.sku_id IS NOT NULL THEN true END AS high_error_flag
FROM current_plan p JOIN dim_sku s ON p.sku_id = s.sku_id
LEFT JOIN he ON p.sku_id = he.sku_id
"""


def flagged_exceptions(
    spark: SparkSession, root: str, fiscal_year: int = 2024, limit: int = 20
) -> DataFrame:
    """The first flagged SKU-months for the attention list, with the flagged total."""
    return ops.flagged_exceptions(_exceptions(Warehouse(spark, root), fiscal_year), limit)


FLAGGED_EXCEPTIONS_SQL = f"""WITH {_EXCEPTIONS},
f AS (SELECT * FROM exc WHERE stock_risk_flag = 1 OR override_flag = 1)
SELECT sku_id, fiscal_month, stock_risk_flag, override_flag, avg_wos, total_forecast_units,
  row_number() OVER (ORDER BY stock_risk_flag DESC, override_flag DESC, sku_id, fiscal_month)
    AS position,
  (SELECT count(*) FROM f) AS flagged_total
FROM f QUALIFY position <= 20
"""


def stock_risk_watchlist(
    spark: SparkSession, root: str, fiscal_year: int = 2024, as_of_month=None, limit: int = 9
) -> DataFrame:
    """The first stock-risk SKU-months with weeks of supply and short-lag accuracy."""
    wh = Warehouse(spark, root)
    mape = accuracy_ops.sku_mape(wh.snapshots)
    return ops.stock_risk_watchlist(
        _exceptions(wh, fiscal_year), mape, as_of_month=as_of_month, limit=limit
    )


STOCK_RISK_WATCHLIST_SQL = f"""WITH {_EXCEPTIONS}, {DISTINCT_SNAPSHOTS},
m AS (
  SELECT sku_id, avg(abs(forecast_error_pct)) AS mape FROM snap
  WHERE version_id IN ('LAG1', 'LAG2', 'LAG3') GROUP BY sku_id),
f AS (
  SELECT *, row_number() OVER (ORDER BY override_flag DESC, sku_id, fiscal_month) AS position
  FROM exc WHERE stock_risk_flag = 1 QUALIFY position <= 9)
SELECT f.sku_id, f.fiscal_month, f.avg_wos, f.override_flag, 1 - m.mape AS accuracy, f.position
FROM f LEFT JOIN m ON f.sku_id = m.sku_id
"""


def override_ranking(
    spark: SparkSession, root: str, fiscal_year: int = 2024, limit: int = 20
) -> DataFrame:
    """SKU-months with a large override, largest absolute override first."""
    wh = Warehouse(spark, root)
    return ops.override_ranking(wh.current_plan, wh.sku, fiscal_year, limit=limit)


OVERRIDE_RANKING_SQL = f"""WITH {CURRENT_PLAN},
g AS (
  SELECT p.sku_id, p.fiscal_month,
    max(CASE WHEN stat_forecast_units > 0 AND
             abs(total_forecast_units - stat_forecast_units) / stat_forecast_units > 0.10
        THEN 1 ELSE 0 END) AS override_flag,
    sum(stat_forecast_units) AS stat_units, sum(manual_override_units) AS override_qty,
    sum(total_forecast_units) AS final_units
  FROM current_plan p JOIN dim_sku s ON p.sku_id = s.sku_id
  WHERE p.version_id = 'LATEST_EST' AND p.fiscal_year = 2024
  GROUP BY ALL)
SELECT sku_id, fiscal_month, stat_units, override_qty, final_units,
  row_number() OVER (ORDER BY abs(override_qty) DESC NULLS LAST, sku_id, fiscal_month)
    AS position
FROM g WHERE override_flag = 1 QUALIFY position <= 20
"""
