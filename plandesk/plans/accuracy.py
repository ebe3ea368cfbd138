"""Forecast accuracy reports over the lagged forecast snapshots.

Snapshot rows count once per ``record_id``.  Standard parameters: year 2024,
lag versions of type ``ForecastAccuracy``, short lags LAG1-LAG3 and a 0.20
MAPE threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plandesk.operators import accuracy as ops
from plandesk.plans._sql import CURRENT_PLAN, DISTINCT_SNAPSHOTS
from plandesk.sources.warehouse import Warehouse


def score_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Each snapshot's error recomputed in units and as a fraction."""
    return ops.score_snapshots(Warehouse(spark, root).snapshots)


SCORE_SNAPSHOTS_SQL = f"""WITH {DISTINCT_SNAPSHOTS}
SELECT record_id,
       round(actual_units - forecast_units, 1) AS error_units,
       CASE WHEN actual_units > 0 THEN
         round(error_units / greatest(actual_units, 1), 4) END
         AS error_pct
FROM snap
"""


def forecast_accuracy(
    spark: SparkSession,
    root: str,
    fiscal_year: int = 2024,
    division: str | None = None,
    lag_versions=None,
) -> DataFrame:
    """Accuracy and bias by lag for one year."""
    wh = Warehouse(spark, root)
    scored = ops.scored_rows(
        wh.snapshots, wh.version, wh.sku, fiscal_year, division, lag_versions
    )
    return ops.forecast_accuracy(scored).orderBy("lag_months")


_SCORED = f"""{DISTINCT_SNAPSHOTS},
scored AS (
  SELECT snap.*, v.lag_months, s.division_id, s.category_id FROM snap
  JOIN dim_version v ON snap.version_id = v.version_id
  JOIN dim_sku s ON snap.sku_id = s.sku_id
  WHERE v.version_type = 'ForecastAccuracy' AND snap.fiscal_year = 2024
    AND snap.actual_units > 0 AND snap.forecast_error_pct IS NOT NULL)"""

FORECAST_ACCURACY_SQL = f"""WITH {_SCORED}
SELECT version_id, lag_months, count(*) AS snapshots,
       avg(abs(forecast_error_pct)) AS mape, avg(forecast_error_pct) AS mean_bias,
       sum(actual_units) AS total_actual_units
FROM scored GROUP BY version_id, lag_months
"""


def accuracy_by_account(spark: SparkSession, root: str, fiscal_year: int = 2024) -> DataFrame:
    """Forecast accuracy per key account and lag for one year."""
    wh = Warehouse(spark, root)
    return ops.accuracy_by_account(wh.snapshots, wh.version, wh.sku, fiscal_year)


ACCURACY_BY_ACCOUNT_SQL = f"""WITH {DISTINCT_SNAPSHOTS},
scored AS (
  SELECT snap.*, v.lag_months FROM snap
  JOIN dim_version v ON snap.version_id = v.version_id
  JOIN dim_sku s ON snap.sku_id = s.sku_id
  WHERE v.version_type = 'ForecastAccuracy' AND snap.fiscal_year = 2024
    AND snap.actual_units > 0 AND snap.forecast_error_pct IS NOT NULL)
SELECT key_account_id, version_id, lag_months, count(*) AS snapshots,
       CASE WHEN sum(actual_units) FILTER (WHERE forecast_units IS NOT NULL) > 0
            THEN sum(abs(actual_units - forecast_units))
                 / sum(actual_units) FILTER (WHERE forecast_units IS NOT NULL) END AS wape,
       avg(abs(forecast_error_pct)) AS mape, avg(forecast_error_pct) AS mean_bias,
       sum(actual_units) AS total_actual_units, sum(forecast_units) AS total_forecast_units
FROM scored GROUP BY key_account_id, version_id, lag_months
"""


def bias_by_division(
    spark: SparkSession, root: str, fiscal_year: int = 2024, division: str | None = None
) -> DataFrame:
    """Mean signed error per division for one year."""
    wh = Warehouse(spark, root)
    scored = ops.scored_rows(wh.snapshots, wh.version, wh.sku, fiscal_year, division)
    return ops.bias_by_division(scored)


BIAS_BY_DIVISION_SQL = f"""WITH {_SCORED}
SELECT division_id, count(*) AS snapshots, avg(forecast_error_pct) AS mean_bias,
       avg(abs(forecast_error_pct)) AS mape
FROM scored GROUP BY division_id
"""


def accuracy_by_segment(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy by target month, lag, division and category, all years."""
    wh = Warehouse(spark, root)
    return ops.accuracy_by_segment(wh.snapshots, wh.version, wh.sku)


ACCURACY_BY_SEGMENT_SQL = f"""WITH {DISTINCT_SNAPSHOTS}
SELECT snap.fiscal_year, snap.fiscal_month, snap.version_id, v.lag_months, s.division_id,
       s.category_id, count(*) AS snapshots, avg(abs(forecast_error_pct)) AS mape,
       avg(forecast_error_pct) AS mean_bias, avg(actual_units) AS avg_actual_units
FROM snap
JOIN dim_version v ON snap.version_id = v.version_id
JOIN dim_sku s ON snap.sku_id = s.sku_id
WHERE snap.actual_units > 0
GROUP BY ALL
"""


def high_error_skus(
    spark: SparkSession, root: str, lags=ops.SHORT_LAGS, threshold: float = 0.20
) -> DataFrame:
    """SKUs whose short-lag MAPE exceeds the threshold."""
    return ops.high_error_skus(Warehouse(spark, root).snapshots, lags, threshold)


HIGH_ERROR_SKUS_SQL = f"""WITH {DISTINCT_SNAPSHOTS}
SELECT sku_id, avg(abs(forecast_error_pct)) AS mape FROM snap
WHERE version_id IN ('LAG1', 'LAG2', 'LAG3')
GROUP BY sku_id HAVING avg(abs(forecast_error_pct)) > 0.20
"""


def lag_compare(
    spark: SparkSession,
    root: str,
    sku_id: str | None = None,
    fiscal_year: int | None = None,
    fiscal_month: int | None = None,
) -> DataFrame:
    """All lagged forecasts of one SKU-month; by default the busiest one."""
    wh = Warehouse(spark, root)
    snaps = wh.snapshots
    if sku_id is None:
        return ops.lag_compare(snaps, wh.version, target=ops.busiest_target(snaps, wh.version))
    return ops.lag_compare(snaps, wh.version, sku_id, fiscal_year, fiscal_month)


LAG_COMPARE_SQL = f"""WITH {DISTINCT_SNAPSHOTS},
lagged AS (
  SELECT snap.*, v.lag_months FROM snap JOIN dim_version v ON snap.version_id = v.version_id
  WHERE v.version_type = 'ForecastAccuracy'),
target AS (
  SELECT sku_id, fiscal_year, fiscal_month FROM lagged
  GROUP BY ALL ORDER BY count(*) DESC, sku_id, fiscal_year DESC, fiscal_month DESC LIMIT 1)
SELECT key_account_id, version_id, lag_months, snapshot_date, forecast_units, actual_units,
       forecast_error_units, forecast_error_pct
FROM lagged JOIN target USING (sku_id, fiscal_year, fiscal_month)
"""


def accuracy_detail(spark: SparkSession, root: str) -> DataFrame:
    """Every snapshot with names, lag and its SKU-version MAPE."""
    wh = Warehouse(spark, root)
    return ops.accuracy_detail(wh.snapshots, wh.sku, wh.division, wh.account, wh.version)


ACCURACY_DETAIL_SQL = f"""WITH {DISTINCT_SNAPSHOTS},
j AS (
  SELECT snap.record_id, snap.sku_id, snap.key_account_id, snap.fiscal_year, snap.fiscal_month,
         snap.version_id, snap.forecast_units, snap.actual_units, snap.forecast_error_units,
         snap.forecast_error_pct, s.sku_name, d.division_name, a.key_account_name, v.lag_months
  FROM snap
  JOIN dim_sku s ON snap.sku_id = s.sku_id
  JOIN dim_division d ON s.division_id = d.division_id
  JOIN dim_key_account a ON snap.key_account_id = a.key_account_id
  JOIN dim_version v ON snap.version_id = v.version_id)
SELECT *, avg(abs(forecast_error_pct)) OVER (PARTITION BY sku_id, version_id) AS mape FROM j
"""


def rolling_mape_by_lag(spark: SparkSession, root: str) -> DataFrame:
    """Monthly and trailing three-month MAPE per version."""
    return ops.rolling_mape_by_lag(Warehouse(spark, root).snapshots)


ROLLING_MAPE_BY_LAG_SQL = f"""WITH {DISTINCT_SNAPSHOTS},
m AS (
  SELECT version_id, fiscal_year, fiscal_month, fiscal_year * 12 + fiscal_month AS t,
         count(*) AS snapshots, sum(abs(forecast_error_pct)) AS abs_sum
  FROM snap WHERE actual_units > 0 AND forecast_error_pct IS NOT NULL
  GROUP BY ALL)
SELECT a.version_id, a.fiscal_year, a.fiscal_month, a.snapshots,
       a.abs_sum / a.snapshots AS month_mape,
       (SELECT sum(b.abs_sum) / sum(b.snapshots) FROM m b
        WHERE b.version_id = a.version_id AND b.t BETWEEN a.t - 2 AND a.t) AS rolling_mape
FROM m a
"""


def error_quantiles_by_lag(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of absolute error per version."""
    return ops.error_quantiles_by_lag(Warehouse(spark, root).snapshots)


def lag_forecast_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Forecasts of every lag beside the actual, per SKU, account and target month."""
    return ops.lag_forecast_matrix(Warehouse(spark, root).snapshots)


LAG_FORECAST_MATRIX_SQL = f"""WITH {DISTINCT_SNAPSHOTS}
SELECT sku_id, key_account_id, fiscal_year, fiscal_month, max(actual_units) AS actual_units,
  {", ".join(f"max(forecast_units) FILTER (WHERE version_id = 'LAG{k}') AS lag{k}" for k in range(1, 11))}
FROM snap GROUP BY ALL
"""


def snapshot_actual_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Snapshots whose actual disagrees with the plan's sell-in."""
    wh = Warehouse(spark, root)
    return ops.snapshot_actual_mismatch(wh.snapshots, wh.current_plan)


SNAPSHOT_ACTUAL_MISMATCH_SQL = f"""WITH {DISTINCT_SNAPSHOTS}, {CURRENT_PLAN},
act AS (
  SELECT sku_id, key_account_id, fiscal_year, fiscal_month, sell_in_units AS plan_sell_in
  FROM current_plan WHERE version_id = 'LATEST_EST' AND sell_in_units IS NOT NULL
    AND key_account_id IS NOT NULL)
SELECT record_id, sku_id, key_account_id, fiscal_year, fiscal_month, version_id, actual_units,
       plan_sell_in
FROM snap LEFT JOIN act USING (sku_id, key_account_id, fiscal_year, fiscal_month)
WHERE actual_units IS NOT NULL
  AND (plan_sell_in IS NULL OR abs(actual_units - plan_sell_in) > 0.05)
"""


def forecast_value_added(spark: SparkSession, root: str) -> DataFrame:
    """Statistical against final forecast WAPE per division and month."""
    wh = Warehouse(spark, root)
    return ops.forecast_value_added(wh.current_plan, wh.sku)


FORECAST_VALUE_ADDED_SQL = f"""WITH {CURRENT_PLAN},
g AS (
  SELECT s.division_id, p.fiscal_year, p.fiscal_month, count(*) AS rows,
         sum(sell_in_units) AS actual_units,
         sum(abs(sell_in_units - stat_forecast_units)) AS stat_abs_error,
         sum(abs(sell_in_units - total_forecast_units)) AS final_abs_error
  FROM current_plan p JOIN dim_sku s ON p.sku_id = s.sku_id
  WHERE p.version_id = 'LATEST_EST' AND sell_in_units > 0
    AND stat_forecast_units IS NOT NULL AND total_forecast_units IS NOT NULL
  GROUP BY ALL)
SELECT *, stat_abs_error / actual_units AS stat_wape, final_abs_error / actual_units AS final_wape,
       stat_abs_error / actual_units - final_abs_error / actual_units AS value_added
FROM g
"""


def version_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """WAPE and bias of each financial version against actual sell-in, per year."""
    return ops.version_accuracy(Warehouse(spark, root).current_plan)


VERSION_ACCURACY_SQL = f"""WITH {CURRENT_PLAN},
g AS (
  SELECT version_id, fiscal_year, count(*) AS rows, sum(sell_in_units) AS actual_units,
         sum(total_forecast_units) AS forecast_units,
         sum(abs(sell_in_units - total_forecast_units)) AS abs_error
  FROM current_plan
  WHERE version_id IN ('BUDGET', 'OP_PLAN', 'LE1', 'LE2', 'LE3', 'LATEST_EST')
    AND sell_in_units > 0 AND total_forecast_units IS NOT NULL
  GROUP BY ALL)
SELECT *, abs_error / actual_units AS wape, (actual_units - forecast_units) / actual_units AS bias
FROM g
"""


def forecast_bias_trend(spark: SparkSession, root: str, quarters: int = 4) -> DataFrame:
    """Signed error per lag, division and fiscal quarter, with a trailing four-quarter bias."""
    wh = Warehouse(spark, root)
    scored = ops.scored_rows(wh.snapshots, wh.version, wh.sku)
    return ops.forecast_bias_trend(scored, quarters)


FORECAST_BIAS_TREND_SQL = f"""WITH {DISTINCT_SNAPSHOTS},
q AS (
  SELECT snap.version_id, v.lag_months, s.division_id, snap.fiscal_year,
         ((snap.fiscal_month - 1) // 3 + 1)::BIGINT AS quarter, count(*) AS snapshots,
         sum(forecast_error_pct) AS error_sum
  FROM snap JOIN dim_version v ON snap.version_id = v.version_id
  JOIN dim_sku s ON snap.sku_id = s.sku_id
  WHERE v.version_type = 'ForecastAccuracy' AND snap.actual_units > 0
    AND snap.forecast_error_pct IS NOT NULL
  GROUP BY ALL)
SELECT a.version_id, a.lag_months, a.division_id, a.fiscal_year, a.quarter, a.snapshots,
  a.error_sum / a.snapshots AS mean_bias,
  (SELECT sum(b.error_sum) / sum(b.snapshots) FROM q b
   WHERE b.version_id = a.version_id AND b.division_id IS NOT DISTINCT FROM a.division_id
     AND b.fiscal_year * 4 + b.quarter BETWEEN a.fiscal_year * 4 + a.quarter - 3
                                            AND a.fiscal_year * 4 + a.quarter) AS rolling_bias
FROM q a
"""
