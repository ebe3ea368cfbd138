"""Stock jobs: balance stock between accounts, and look back at what buyers could know."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plandesk.operators import stock
from plandesk.plans._sql import CURRENT_POS
from plandesk.sources.warehouse import Warehouse
from plandesk.streaming.stock_stream import newest_positions


def rebalance_stock(spark: SparkSession, root: str) -> DataFrame:
    """Which accounts' surplus of each SKU should cover which accounts' need."""
    pos = Warehouse(spark, root).pos
    positions = newest_positions(pos).select("sku_id", "key_account_id", "newest.*")
    return stock.rebalance_stock(positions, pos.agg(F.max("date_id")).scalar())


REBALANCE_STOCK_SQL = """WITH n AS (
  SELECT *, row_number() OVER (PARTITION BY sku_id, key_account_id
    ORDER BY date_id DESC, loaded_at DESC, record_id DESC) AS place
  FROM fact_pos_weekly),
g AS (
  SELECT sku_id, key_account_id AS account, greatest(0, round(round(inventory_on_hand_units, 1) * 10))::BIGINT
    - 4 * greatest(0, round(round(pos_units, 1) * 10))::BIGINT AS gap
  FROM n WHERE place = 1 AND key_account_id IS NOT NULL AND pos_units IS NOT NULL
    AND inventory_on_hand_units IS NOT NULL AND date_id >= (SELECT max(date_id) FROM fact_pos_weekly) - 28),
e AS (
  SELECT *, sum(abs(gap)) OVER (PARTITION BY sku_id, gap > 0 ORDER BY abs(gap) DESC, account)::BIGINT AS stop
  FROM g WHERE gap <> 0)
SELECT s.sku_id, s.account AS from_account_id, n.account AS to_account_id,
  (least(s.stop, n.stop) - greatest(s.stop - s.gap, n.stop + n.gap)) / 10 AS units
FROM e s JOIN e n ON s.sku_id = n.sku_id AND s.gap > 0 AND n.gap < 0
  AND s.stop - s.gap < n.stop AND n.stop + n.gap < s.stop
"""


def forecast_when_ordered(spark: SparkSession, root: str) -> DataFrame:
    """Every current POS week beside the forecast in force 120 days before it."""
    wh = Warehouse(spark, root)
    return stock.forecast_when_ordered(wh.current_pos, wh.snapshots)


FORECAST_WHEN_ORDERED_SQL = f"""WITH {CURRENT_POS},
d AS (
  SELECT c.record_id, c.date_id + i.range::INT AS day, s.snapshot_date, s.forecast_units,
    row_number() OVER (PARTITION BY c.record_id, i.range
      ORDER BY s.snapshot_date DESC NULLS LAST, s.loaded_at DESC, s.record_id DESC) AS place, i.range AS n
  FROM current_pos c CROSS JOIN range(7) i LEFT JOIN fact_forecast_snapshot s
    ON s.sku_id = c.sku_id AND s.key_account_id = c.key_account_id
    AND s.fiscal_year = year(c.date_id + i.range::INT) AND s.fiscal_month = month(c.date_id + i.range::INT)
    AND s.snapshot_date <= c.date_id - 120),
u AS (
  SELECT record_id, max(snapshot_date) FILTER (WHERE n = 0) AS snapshot_date,
    CASE WHEN count(forecast_units) = 7 THEN sum(forecast_units / day(last_day(day))) END AS expected_units
  FROM d WHERE place = 1 GROUP BY record_id)
SELECT record_id, sku_id, key_account_id, date_id, pos_units, (date_id - 120)::DATE AS order_date,
  u.snapshot_date, u.expected_units
FROM current_pos JOIN u USING (record_id)
"""
