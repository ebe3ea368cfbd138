"""Point-of-sale reports over the current weekly POS rows.

Current rows: copies count once, and a resent or late week replaces the
earlier load of the same SKU, account and week.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plandesk.operators import pos as ops
from plandesk.plans._sql import CURRENT_PLAN, CURRENT_POS
from plandesk.sources.warehouse import Warehouse

# 4-4-5 fields of each POS date in SQL: fiscal year start is the first Monday
# on or after 1 February; week 53 falls back to calendar fields (week 1).
_FISCAL_DATES = """
fy AS (
  SELECT d, year(d) AS cy,
    CASE WHEN d >= make_date(year(d), 2, 1) + ((8 - isodow(make_date(year(d), 2, 1))) % 7)::INT
         THEN year(d) ELSE year(d) - 1 END AS fy
  FROM (SELECT DISTINCT date_id AS d FROM current_pos)),
fw AS (
  SELECT d, cy, fy,
    (d - (make_date(fy, 2, 1) + ((8 - isodow(make_date(fy, 2, 1))) % 7)::INT)) // 7 + 1 AS w
  FROM fy),
fiscal AS (
  SELECT d AS date_id,
    CASE WHEN w > 52 THEN cy ELSE fy END::BIGINT AS fiscal_year,
    CASE WHEN w > 52 THEN month(d)
         ELSE 3 * ((w - 1) // 13) + least(((w - 1) % 13) // 4, 2) + 1 END::BIGINT AS fiscal_month,
    w > 52 AS fallback,
    CASE WHEN w > 52 THEN 1.0
         ELSE round(least(day(d + (6 - (isodow(d) - 1))::INT), 7) / 7, 6) END AS factor
  FROM fw)"""


def pos_weekly(
    spark: SparkSession,
    root: str,
    fiscal_year: int = 2024,
    fiscal_week_start: int | None = 10,
    fiscal_week_end: int | None = 20,
    sku_id: str | None = None,
    key_account_id: str | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Current POS rows of fiscal 2024, weeks 10 to 20."""
    return ops.pos_weekly(
        Warehouse(spark, root).current_pos,
        fiscal_year,
        sku_id,
        key_account_id,
        fiscal_week_start,
        fiscal_week_end,
        limit,
    )


POS_WEEKLY_SQL = f"""WITH {CURRENT_POS}
SELECT sku_id, key_account_id, date_id, fiscal_year, fiscal_week, pos_units, pos_dollars,
       inventory_on_hand_units, weeks_of_supply
FROM current_pos WHERE fiscal_year = 2024 AND fiscal_week BETWEEN 10 AND 20
"""


def split_weeks(spark: SparkSession, root: str) -> DataFrame:
    """How each POS week's days split between the prior and the current month."""
    return ops.split_weeks(Warehouse(spark, root).pos)


SPLIT_WEEKS_SQL = """
SELECT date_id, 7 - cur AS prior_month_days, cur AS current_month_days,
       round(cur / 7, 6) AS proration_factor, cur < 7 AS is_partial_week
FROM (SELECT DISTINCT date_id,
        least(day(date_id + (6 - (isodow(date_id) - 1))::INT), 7)::BIGINT AS cur
      FROM fact_pos_weekly)
"""


def pos_monthly(spark: SparkSession, root: str, year: int | None = None) -> DataFrame:
    """Monthly POS with the warehouse's week proration, all years."""
    return ops.pos_monthly(Warehouse(spark, root).current_pos, year=year)


POS_MONTHLY_SQL = f"""WITH {CURRENT_POS}, {_FISCAL_DATES}
SELECT sku_id, key_account_id, year(p.date_id)::BIGINT AS calendar_year,
       month(p.date_id)::BIGINT AS calendar_month, monthname(p.date_id) AS calendar_month_name,
       sum(pos_units * factor) AS pos_units_monthly, sum(pos_dollars * factor) AS pos_dollars_monthly,
       avg(inventory_on_hand_units) AS avg_inventory, avg(weeks_of_supply) AS avg_wos
FROM current_pos p JOIN fiscal f ON p.date_id = f.date_id
GROUP BY ALL
"""


def pos_monthly_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Monthly POS with weeks split by days, keeping totals."""
    return ops.pos_monthly_by_day(Warehouse(spark, root).current_pos)


_BY_DAY = f"""{CURRENT_POS},
shares AS (
  SELECT sku_id, key_account_id, date_id AS d, pos_units, pos_dollars, inventory_on_hand_units,
         weeks_of_supply, least(last_day(date_id) - date_id + 1, 7) AS first_days
  FROM current_pos),
exploded AS (
  SELECT sku_id, key_account_id, year(d) AS y, month(d) AS m, first_days AS days, pos_units,
         pos_dollars, inventory_on_hand_units, weeks_of_supply FROM shares
  UNION ALL
  SELECT sku_id, key_account_id, year(d + 6), month(d + 6), 7 - first_days, pos_units,
         pos_dollars, inventory_on_hand_units, weeks_of_supply FROM shares WHERE first_days < 7),
by_day AS (
  SELECT sku_id, key_account_id, y::BIGINT AS calendar_year, m::BIGINT AS calendar_month,
         sum(pos_units * days / 7) AS pos_units, sum(pos_dollars * days / 7) AS pos_dollars,
         avg(inventory_on_hand_units) AS avg_inventory, avg(weeks_of_supply) AS avg_wos
  FROM exploded GROUP BY ALL)"""

POS_MONTHLY_BY_DAY_SQL = f"""WITH {_BY_DAY}
SELECT * FROM by_day
"""


def pos_monthly_fiscal(spark: SparkSession, root: str) -> DataFrame:
    """POS by 4-4-5 fiscal month and the calendar month name of each Monday."""
    return ops.pos_monthly_fiscal(Warehouse(spark, root).current_pos)


POS_MONTHLY_FISCAL_SQL = f"""WITH {CURRENT_POS}, {_FISCAL_DATES}
SELECT sku_id, key_account_id, f.fiscal_year, f.fiscal_month,
       monthname(p.date_id) AS gregorian_month_name,
       sum(pos_units) AS pos_units, sum(pos_dollars) AS pos_dollars,
       avg(inventory_on_hand_units) AS avg_inventory, avg(weeks_of_supply) AS avg_wos
FROM current_pos p JOIN fiscal f ON p.date_id = f.date_id
GROUP BY ALL
"""


def pos_vs_sell_in(spark: SparkSession, root: str) -> DataFrame:
    """POS against sell-in per SKU, account and calendar month."""
    wh = Warehouse(spark, root)
    return ops.pos_vs_sell_in(ops.pos_monthly_by_day(wh.current_pos), wh.current_plan)


POS_VS_SELL_IN_SQL = f"""WITH {_BY_DAY}, {CURRENT_PLAN},
stacked AS (
  SELECT sku_id, key_account_id, calendar_year AS year, calendar_month AS month,
         pos_units AS pos, NULL::DOUBLE AS sell_in FROM by_day
  UNION ALL
  SELECT sku_id, key_account_id, fiscal_year, fiscal_month, NULL, sell_in_units
  FROM current_plan WHERE version_id = 'LATEST_EST' AND sell_in_units IS NOT NULL),
g AS (
  SELECT sku_id, key_account_id, year, month, coalesce(sum(pos), 0) AS pos_units,
         coalesce(sum(sell_in), 0) AS sell_in_units
  FROM stacked GROUP BY ALL)
SELECT *, CASE WHEN sell_in_units > 0 THEN pos_units / sell_in_units END AS ratio FROM g
"""


def sell_through_by_account(spark: SparkSession, root: str) -> DataFrame:
    """Sell-through rate and quarter-end weeks of supply per account and quarter."""
    wh = Warehouse(spark, root)
    return ops.sell_through_by_account(wh.current_pos, wh.current_plan)


SELL_THROUGH_BY_ACCOUNT_SQL = f"""WITH {_BY_DAY}, {CURRENT_PLAN},
stacked AS (
  SELECT sku_id, key_account_id, calendar_year AS year, (calendar_month - 1) // 3 + 1 AS quarter,
         pos_units AS pos, NULL::DOUBLE AS sell_in, NULL::DOUBLE AS inv FROM by_day
  UNION ALL
  SELECT sku_id, key_account_id, fiscal_year, (fiscal_month - 1) // 3 + 1, NULL, sell_in_units, NULL
  FROM current_plan
  WHERE version_id = 'LATEST_EST' AND sell_in_units IS NOT NULL AND fiscal_month BETWEEN 1 AND 12
  UNION ALL
  SELECT sku_id, key_account_id, year(date_id), quarter(date_id), NULL, NULL,
         arg_max(inventory_on_hand_units, date_id)
  FROM current_pos WHERE inventory_on_hand_units IS NOT NULL AND date_id IS NOT NULL
  GROUP BY sku_id, key_account_id, year(date_id), quarter(date_id)),
per_sku AS (
  SELECT sku_id, key_account_id, year, quarter, sum(pos) AS pos, sum(sell_in) AS sell_in,
         sum(inv) AS inv
  FROM stacked GROUP BY ALL),
per_account AS (
  SELECT key_account_id, year::BIGINT AS year, quarter::BIGINT AS quarter, count(*) AS skus,
         coalesce(sum(pos), 0) AS pos_units, coalesce(sum(sell_in), 0) AS sell_in_units,
         sum(inv) AS end_inventory_units
  FROM per_sku WHERE pos IS NOT NULL OR sell_in IS NOT NULL
  GROUP BY key_account_id, year, quarter)
SELECT key_account_id, year, quarter, skus, pos_units, sell_in_units,
       CASE WHEN sell_in_units > 0 THEN pos_units / sell_in_units END AS sell_through_rate,
       end_inventory_units,
       CASE WHEN pos_units > 0 THEN end_inventory_units / (pos_units / (
         ((make_date(year, quarter * 3 - 2, 1) + INTERVAL 3 MONTH)::DATE
          - make_date(year, quarter * 3 - 2, 1)) / 7.0)) END AS weeks_of_supply
FROM per_account
"""


def pos_demand_spikes(spark: SparkSession, root: str) -> DataFrame:
    """POS weeks more than three deviations from the pair's previous eight weeks."""
    return ops.pos_demand_spikes(Warehouse(spark, root).current_pos)


POS_DEMAND_SPIKES_SQL = f"""WITH {CURRENT_POS},
w AS (
  SELECT sku_id, key_account_id, date_id, pos_units,
    count(pos_units) OVER p AS prior_weeks,
    avg(pos_units) OVER p AS trailing_mean,
    stddev_samp(pos_units) OVER p AS trailing_std
  FROM current_pos WHERE pos_units IS NOT NULL AND date_id IS NOT NULL
  WINDOW p AS (PARTITION BY sku_id, key_account_id ORDER BY date_id
               ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING)),
z AS (
  SELECT *, (pos_units - trailing_mean) / trailing_std AS z_score FROM w
  WHERE prior_weeks >= 4 AND trailing_std > 0)
SELECT *, CASE WHEN z_score > 0 THEN 'spike' ELSE 'drop' END AS direction
FROM z WHERE abs(z_score) > 3
"""


def inventory_projection(spark: SparkSession, root: str) -> DataFrame:
    """Thirteen weeks of projected on-hand per SKU-account after its last inventory report."""
    wh = Warehouse(spark, root)
    return ops.inventory_projection(wh.current_pos, wh.current_plan)


INVENTORY_PROJECTION_SQL = f"""WITH {CURRENT_POS}, {CURRENT_PLAN},
known AS (
  SELECT * FROM current_pos
  WHERE sku_id IS NOT NULL AND key_account_id IS NOT NULL AND date_id IS NOT NULL),
st AS (
  SELECT sku_id, key_account_id, max(date_id) AS start_date,
         arg_max(inventory_on_hand_units, date_id) AS start_on_hand
  FROM known WHERE inventory_on_hand_units IS NOT NULL GROUP BY ALL),
lastw AS (
  SELECT k.sku_id, k.key_account_id, k.pos_units,
         row_number() OVER (PARTITION BY k.sku_id, k.key_account_id ORDER BY k.date_id DESC) AS rn
  FROM known k JOIN st USING (sku_id, key_account_id)
  WHERE k.pos_units IS NOT NULL AND k.date_id <= st.start_date),
rate AS (SELECT sku_id, key_account_id, avg(pos_units) AS r FROM lastw WHERE rn <= 8 GROUP BY ALL),
wk AS (
  SELECT st.*, coalesce(greatest(rate.r, 0), 0) AS expected_pos_units, h AS week_index,
         (st.start_date + (7 * h)::INT)::DATE AS week_start
  FROM st LEFT JOIN rate USING (sku_id, key_account_id), range(1, 14) t(h)),
sh AS (
  SELECT *, least(last_day(week_start) - week_start + 1, 7) AS first_days FROM wk),
parts AS (
  SELECT sku_id, key_account_id, week_index, year(week_start) AS y, month(week_start) AS m,
         first_days AS days FROM sh
  UNION ALL
  SELECT sku_id, key_account_id, week_index, year(week_start + 6), month(week_start + 6),
         7 - first_days FROM sh WHERE first_days < 7),
mp AS (
  SELECT sku_id, key_account_id, fiscal_year AS y, fiscal_month AS m,
         coalesce(sell_in_units, total_forecast_units, 0) AS units
  FROM current_plan WHERE version_id = 'LATEST_EST' AND fiscal_month BETWEEN 1 AND 12),
rc AS (
  SELECT p.sku_id, p.key_account_id, p.week_index,
         coalesce(sum(mp.units * p.days / day(last_day(make_date(p.y, p.m, 1)))), 0) AS receipts_units
  FROM parts p LEFT JOIN mp ON p.sku_id = mp.sku_id AND p.key_account_id = mp.key_account_id
    AND p.y = mp.y AND p.m = mp.m
  GROUP BY ALL),
j AS (
  SELECT wk.sku_id, wk.key_account_id, wk.start_date, wk.week_index::INT AS week_index,
         wk.week_start, rc.receipts_units, wk.expected_pos_units,
         wk.start_on_hand + sum(rc.receipts_units - wk.expected_pos_units) OVER (
           PARTITION BY wk.sku_id, wk.key_account_id ORDER BY wk.week_index
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS projected_on_hand
  FROM wk JOIN rc USING (sku_id, key_account_id, week_index))
SELECT *, projected_on_hand < 0 AS stockout FROM j
"""


def promotion_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Days each promotion shares with others of its SKU and account."""
    return ops.promotion_overlap(Warehouse(spark, root).promotion)


PROMOTION_OVERLAP_SQL = """WITH
days AS (
  SELECT DISTINCT promotion_id, sku_id, key_account_id,
         unnest(generate_series(start_date, end_date, INTERVAL 1 DAY))::DATE AS day
  FROM dim_promotion
  WHERE promotion_id IS NOT NULL AND sku_id IS NOT NULL AND key_account_id IS NOT NULL
    AND end_date >= start_date),
active AS (SELECT sku_id, key_account_id, day, count(*) AS n FROM days GROUP BY ALL)
SELECT d.promotion_id, d.sku_id, d.key_account_id, count(*) AS days,
       count(*) FILTER (WHERE a.n >= 2) AS overlap_days, min_by(a.n, d.day) AS active_at_start
FROM days d JOIN active a USING (sku_id, key_account_id, day)
GROUP BY ALL
"""


def pos_late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Per POS week: rows, late rows, resent rows and the longest delay."""
    return ops.pos_late_arrival_report(Warehouse(spark, root).pos)


POS_LATE_ARRIVAL_REPORT_SQL = """WITH r AS (
  SELECT DISTINCT ON (record_id) record_id, sku_id, key_account_id, date_id,
         (CAST(loaded_at AS DATE) - date_id) AS delay_days
  FROM fact_pos_weekly)
SELECT date_id, count(*) AS rows, count(*) FILTER (WHERE delay_days > 14) AS late_rows,
       count(*) - count(DISTINCT (sku_id, key_account_id)) AS resent_rows,
       max(delay_days)::BIGINT AS max_delay_days
FROM r GROUP BY date_id
"""


def active_pairs_by_month_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct selling pairs per calendar month."""
    return ops.active_pairs_by_month_approx(Warehouse(spark, root).current_pos)


def promotion_lift_actual(spark: SparkSession, root: str) -> DataFrame:
    """Observed POS lift of each promotion against the eight weeks before it."""
    wh = Warehouse(spark, root)
    return ops.promotion_lift_actual(wh.promotion, wh.current_pos)


PROMOTION_LIFT_ACTUAL_SQL = f"""WITH {CURRENT_POS},
pr AS (SELECT * FROM dim_promotion WHERE end_date IS NOT NULL AND end_date >= start_date),
g AS (
  SELECT pr.promotion_id, pr.expected_lift_pct,
    count(c.record_id) FILTER (WHERE c.date_id >= pr.start_date) AS promo_weeks,
    count(c.record_id) FILTER (WHERE c.date_id < pr.start_date) AS base_weeks,
    avg(c.pos_units) FILTER (WHERE c.date_id >= pr.start_date) AS promo_weekly,
    avg(c.pos_units) FILTER (WHERE c.date_id < pr.start_date) AS base_weekly
  FROM pr LEFT JOIN current_pos c
    ON c.sku_id = pr.sku_id AND c.key_account_id = pr.key_account_id
   AND c.date_id BETWEEN pr.start_date - 56 AND pr.end_date
  GROUP BY ALL)
SELECT *, CASE WHEN base_weekly > 0 THEN promo_weekly / base_weekly - 1 END AS observed_lift
FROM g
"""
