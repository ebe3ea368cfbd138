"""Streaming reports: the weekly POS feed and the snapshot feed read as streams.

Each report runs its stream over everything the table holds (an
``availableNow`` trigger) under a fresh location of the session's shared
folder, and returns the maintained result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plandesk.sources.warehouse import Warehouse, table_path
from plandesk.sources.workspace import new_location
from plandesk.streaming import accuracy_stream, pos_stream, stock_stream


def stream_source(root: str, table: str) -> str:
    """A streaming source path for ``table`` under ``root`` (file or folder).

    A stream takes a plain file only through a pattern, and this one matches the
    table's exact name alone.
    """
    path = table_path(root, table)
    return f"{path[:-1]}[{path[-1]}]"


def pos_monthly_stream(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Monthly POS totals maintained from the weekly feed as a stream."""
    location = location or new_location(spark, "pos_monthly_stream")
    query = pos_stream.start_pos_monthly_stream(
        spark, stream_source(root, "fact_pos_weekly"), location
    )
    query.awaitTermination()
    return pos_stream.read_monthly(spark, location)


POS_MONTHLY_STREAM_SQL = """WITH c AS (
  SELECT * EXCLUDE (load_rank) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY sku_id, key_account_id, date_id ORDER BY loaded_at DESC, record_id DESC)
      AS load_rank
    FROM fact_pos_weekly)
  WHERE load_rank = 1)
SELECT sku_id, key_account_id, year(date_id)::BIGINT AS calendar_year,
       month(date_id)::BIGINT AS calendar_month, sum(pos_units) AS pos_units,
       sum(pos_dollars) AS pos_dollars, count(*) AS weeks
FROM c GROUP BY ALL
"""


def snapshot_accuracy_stream(
    spark: SparkSession, root: str, location: str | None = None
) -> DataFrame:
    """Accuracy by lag maintained from the snapshot feed as a stream."""
    location = location or new_location(spark, "snapshot_accuracy_stream")
    version = Warehouse(spark, root).version
    query = accuracy_stream.start_snapshot_accuracy_stream(
        spark, stream_source(root, "fact_forecast_snapshot"), version, location
    )
    query.awaitTermination()
    return accuracy_stream.read_accuracy(spark, location)


SNAPSHOT_ACCURACY_STREAM_SQL = """WITH s AS (SELECT DISTINCT ON (record_id) * FROM fact_forecast_snapshot)
SELECT s.version_id, v.lag_months, count(*) AS snapshots,
       avg(abs(forecast_error_pct)) AS mape, avg(forecast_error_pct) AS mean_bias,
       sum(actual_units) AS total_actual_units
FROM s JOIN dim_version v ON s.version_id = v.version_id
WHERE v.version_type = 'ForecastAccuracy' AND actual_units > 0
  AND forecast_error_pct IS NOT NULL
GROUP BY ALL
"""


def stock_position_stream(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Newest stock position and risk of every SKU and account, from the weekly feed as a stream."""
    location = location or new_location(spark, "stock_position_stream")
    query = stock_stream.start_stock_position_stream(spark, stream_source(root, "fact_pos_weekly"), location)
    query.awaitTermination()
    return stock_stream.read_positions(spark, location)


STOCK_POSITION_STREAM_SQL = """WITH n AS (
  SELECT *, row_number() OVER (PARTITION BY sku_id, key_account_id
    ORDER BY date_id DESC, loaded_at DESC, record_id DESC) AS place
  FROM fact_pos_weekly)
SELECT sku_id, key_account_id, date_id, pos_units, inventory_on_hand_units, weeks_of_supply,
  coalesce(weeks_of_supply < 4, false) AS stock_risk
FROM n WHERE place = 1
"""
