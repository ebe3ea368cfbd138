"""Derivation reports: fiscal periods, seeded versions, recomposed measures,
weekly spreading and lagged snapshots, computed from the warehouse's own rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plandesk.operators import calendar, derive
from plandesk.plans._sql import CURRENT_PLAN, CURRENT_POS
from plandesk.sources.warehouse import Warehouse


def assign_fiscal_period(spark: SparkSession, root: str, week53: str = "reference") -> DataFrame:
    """4-4-5 fiscal year, quarter, month and week of every promotion's start date."""
    promotions = Warehouse(spark, root).promotion.select("promotion_id", "start_date")
    return calendar.assign_fiscal_period(promotions, "start_date", week53=week53)


ASSIGN_FISCAL_PERIOD_SQL = """WITH fy AS (
  SELECT promotion_id, start_date AS d, year(start_date) AS cy,
    CASE WHEN start_date >= make_date(year(start_date), 2, 1)
                            + ((8 - isodow(make_date(year(start_date), 2, 1))) % 7)::INT
         THEN year(start_date) ELSE year(start_date) - 1 END AS fy
  FROM dim_promotion),
fw AS (
  SELECT *, (d - (make_date(fy, 2, 1) + ((8 - isodow(make_date(fy, 2, 1))) % 7)::INT)) // 7 + 1
    AS w FROM fy)
SELECT promotion_id, d AS start_date,
  CASE WHEN w > 52 THEN cy ELSE fy END::BIGINT AS fiscal_year,
  CASE WHEN w > 52 THEN quarter(d) ELSE (w - 1) // 13 + 1 END::BIGINT AS fiscal_quarter,
  CASE WHEN w > 52 THEN month(d)
       ELSE 3 * ((w - 1) // 13) + least(((w - 1) % 13) // 4, 2) + 1 END::BIGINT AS fiscal_month,
  CASE WHEN w > 52 THEN 1 ELSE w END::BIGINT AS fiscal_week
FROM fw
"""


def _actuals(wh: Warehouse) -> DataFrame:
    return derive.monthly_actuals(wh.current_plan)


def seed_plan_versions(spark: SparkSession, root: str) -> DataFrame:
    """Six financial versions seeded from non-zero monthly actuals with budget bias."""
    wh = Warehouse(spark, root)
    return derive.seed_plan_versions(_actuals(wh), wh.sku)


_ACTUALS = f"""{CURRENT_PLAN},
act AS (
  SELECT * FROM current_plan WHERE version_id = 'LATEST_EST' AND sell_in_units IS NOT NULL)"""

SEED_PLAN_VERSIONS_SQL = f"""WITH {_ACTUALS},
v(version_id) AS (VALUES ('BUDGET'), ('OP_PLAN'), ('LE1'), ('LE2'), ('LE3'), ('LATEST_EST'))
SELECT a.sku_id, a.key_account_id, a.fiscal_year, a.fiscal_month, v.version_id,
  greatest(0, a.sell_in_units * CASE
    WHEN v.version_id = 'BUDGET' AND a.fiscal_year = year(s.launch_date) THEN 1.20
    WHEN v.version_id = 'BUDGET' THEN 1.05 ELSE 1.0 END) AS stat_forecast_units
FROM act a JOIN dim_sku s ON a.sku_id = s.sku_id CROSS JOIN v
WHERE a.sell_in_units <> 0
"""


def compose_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Total units and dollar measures recomputed from components and price."""
    wh = Warehouse(spark, root)
    return derive.compose_forecast(wh.current_plan, wh.sku)


COMPOSE_FORECAST_SQL = f"""WITH {CURRENT_PLAN},
t AS (
  SELECT p.*, s.unit_price AS price,
    CASE WHEN stat_forecast_units IS NOT NULL THEN greatest(0, stat_forecast_units
      + coalesce(manual_override_units, 0) + coalesce(promo_uplift_units, 0)) END AS t
  FROM current_plan p JOIN dim_sku s ON p.sku_id = s.sku_id)
SELECT record_id, round(t, 1) AS total_forecast_units,
       round(t * price, 2) AS total_forecast_dollars,
       round(round(sell_in_units, 1) * price, 2) AS sell_in_dollars,
       round(round(sell_through_units, 1) * price, 2) AS sell_through_dollars
FROM t
"""


def weeks_of_supply(spark: SparkSession, root: str) -> DataFrame:
    """Weeks of supply recomputed for current plan and POS rows."""
    wh = Warehouse(spark, root)
    return derive.weeks_of_supply(wh.current_plan, wh.current_pos)


WEEKS_OF_SUPPLY_SQL = f"""WITH {CURRENT_PLAN}, {CURRENT_POS}
SELECT 'monthly' AS grain, record_id,
  CASE WHEN sell_in_units IS NOT NULL THEN
    round(inventory_on_hand_units / greatest(sell_in_units / 4, 1), 2) END AS weeks_of_supply
FROM current_plan
UNION ALL
SELECT 'weekly', record_id, CASE WHEN pos_units IS NOT NULL THEN
    round(inventory_on_hand_units / greatest(pos_units, 0.1), 2) END
FROM current_pos
"""


def monthly_to_weekly(spark: SparkSession, root: str) -> DataFrame:
    """Monthly actuals spread over the Mondays of each month from launch on."""
    wh = Warehouse(spark, root)
    return derive.monthly_to_weekly(_actuals(wh), wh.sku)


MONTHLY_TO_WEEKLY_SQL = f"""WITH {_ACTUALS},
wk AS (
  SELECT a.sku_id, a.key_account_id, a.sell_in_units, s.unit_price, s.launch_date,
         unnest(generate_series(make_date(a.fiscal_year, a.fiscal_month, 1),
                                last_day(make_date(a.fiscal_year, a.fiscal_month, 1)),
                                INTERVAL 1 DAY))::DATE AS d
  FROM act a JOIN dim_sku s ON a.sku_id = s.sku_id),
mon AS (
  SELECT *, year(d) AS cy,
    CASE WHEN d >= make_date(year(d), 2, 1) + ((8 - isodow(make_date(year(d), 2, 1))) % 7)::INT
         THEN year(d) ELSE year(d) - 1 END AS fy
  FROM wk WHERE isodow(d) = 1 AND (launch_date IS NULL OR d >= launch_date)),
fw AS (
  SELECT *, (d - (make_date(fy, 2, 1) + ((8 - isodow(make_date(fy, 2, 1))) % 7)::INT)) // 7 + 1
    AS w FROM mon)
SELECT sku_id, key_account_id, d AS date_id,
       round(sell_in_units / 4.3, 1) AS units,
       round(units * unit_price, 2) AS dollars,
       CASE WHEN w > 52 THEN cy ELSE fy END::BIGINT AS fiscal_year,
       CASE WHEN w > 52 THEN 1 ELSE w END::BIGINT AS fiscal_week,
       month(d + 6) <> month(d) AS is_partial_week
FROM fw
"""


def lag_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Lag-1 to lag-10 snapshots for each non-zero actual month of 2020-2025."""
    wh = Warehouse(spark, root)
    return derive.lag_snapshots(
        _actuals(wh), wh.sku, first_month=(2020, 1), last_month=(2025, 12)
    )


LAG_SNAPSHOTS_SQL = f"""WITH {_ACTUALS},
k AS (SELECT range AS k FROM range(1, 11))
SELECT a.sku_id, a.key_account_id, a.fiscal_year, a.fiscal_month, 'LAG' || k.k AS version_id,
  (make_date(a.fiscal_year, a.fiscal_month, 1) - to_months(k.k::INT))::DATE AS snapshot_date,
  a.sell_in_units AS actual_units,
  a.sell_in_units * CASE WHEN a.fiscal_year = year(s.launch_date) THEN 1.20 ELSE 1.0 END
    AS forecast_units
FROM act a JOIN dim_sku s ON a.sku_id = s.sku_id CROSS JOIN k
WHERE a.sell_in_units <> 0
  AND a.fiscal_year * 12 + a.fiscal_month BETWEEN 2020 * 12 + 1 AND 2025 * 12 + 12
  AND (s.launch_date IS NULL OR make_date(a.fiscal_year, a.fiscal_month, 1) >= s.launch_date)
"""


def fiscal_calendar(spark: SparkSession, root: str, week53: str = "reference") -> DataFrame:
    """The day calendar (calendar and 4-4-5 fields, split weeks) over the facts' dates.

    The span runs from the first day of the earliest plan month or POS week
    to the last day of the latest one; the two bounds are one aggregate each.
    """
    wh = Warehouse(spark, root)
    plan_span = wh.plan.agg(
        F.min(derive.month_start(F.col("fiscal_year"), F.col("fiscal_month"))),
        F.max(F.last_day(derive.month_start(F.col("fiscal_year"), F.col("fiscal_month")))),
    ).first()
    pos_span = wh.pos.agg(F.min("date_id"), F.max(F.date_add("date_id", 6))).first()
    starts = [d for d in (plan_span[0], pos_span[0]) if d is not None]
    ends = [d for d in (plan_span[1], pos_span[1]) if d is not None]
    return calendar.fiscal_calendar(spark, min(starts), max(ends), week53=week53)


FISCAL_CALENDAR_SQL = """WITH span AS (
  SELECT least((SELECT min(make_date(fiscal_year, fiscal_month, 1)) FROM fact_financial_plan),
               (SELECT min(date_id) FROM fact_pos_weekly)) AS lo,
         greatest((SELECT max(last_day(make_date(fiscal_year, fiscal_month, 1)))
                   FROM fact_financial_plan),
                  (SELECT max(date_id) + 6 FROM fact_pos_weekly)) AS hi),
days AS (
  SELECT unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS d FROM span),
fy AS (
  SELECT d, year(d) AS cy,
    CASE WHEN d >= make_date(year(d), 2, 1) + ((8 - isodow(make_date(year(d), 2, 1))) % 7)::INT
         THEN year(d) ELSE year(d) - 1 END AS fy
  FROM days),
fw AS (
  SELECT *, (d - (make_date(fy, 2, 1) + ((8 - isodow(make_date(fy, 2, 1))) % 7)::INT)) // 7 + 1
    AS w, least(day(d + (6 - (isodow(d) - 1))::INT), 7) AS cur FROM fy),
f AS (
  SELECT *, w > 52 AS fb,
    CASE WHEN w > 52 THEN cy ELSE fy END AS fiscal_year,
    CASE WHEN w > 52 THEN quarter(d) ELSE (w - 1) // 13 + 1 END AS fiscal_quarter,
    CASE WHEN w > 52 THEN month(d)
         ELSE 3 * ((w - 1) // 13) + least(((w - 1) % 13) // 4, 2) + 1 END AS fiscal_month,
    CASE WHEN w > 52 THEN 1 ELSE w END AS fiscal_week
  FROM fw)
SELECT d AS date_id, year(d)::BIGINT AS calendar_year, quarter(d)::BIGINT AS calendar_quarter,
  month(d)::BIGINT AS calendar_month, monthname(d) AS calendar_month_name,
  weekofyear(d)::BIGINT AS calendar_week_of_year, isodow(d)::BIGINT AS day_of_week,
  isodow(d) >= 6 AS is_weekend, fiscal_year::BIGINT AS fiscal_year,
  fiscal_quarter::BIGINT AS fiscal_quarter, fiscal_month::BIGINT AS fiscal_month,
  fiscal_week::BIGINT AS fiscal_week,
  printf('FY%d-Q%d-P%02d-W%02d', fiscal_year, fiscal_quarter, fiscal_month, fiscal_week)
    AS fiscal_period_name,
  CASE WHEN fb THEN NULL WHEN ((w - 1) % 13) // 4 >= 2 THEN '5' ELSE '4' END
    AS fiscal_445_pattern,
  NOT fb AND cur < 7 AS is_partial_week,
  CASE WHEN fb THEN 0 ELSE 7 - cur END::BIGINT AS partial_week_prior_month_days,
  CASE WHEN fb THEN 7 ELSE cur END::BIGINT AS partial_week_current_month_days,
  CASE WHEN fb THEN 1.0 ELSE round(cur / 7, 6) END AS partial_week_proration_factor
FROM f
"""
