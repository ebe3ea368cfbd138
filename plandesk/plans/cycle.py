"""Jobs of the monthly planning cycle, from the raw plan load to frozen forecasts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plandesk.operators import accuracy, cycle, derive
from plandesk.plans._sql import CURRENT_PLAN
from plandesk.sources import plan_load, tables
from plandesk.sources.schemas import schema
from plandesk.sources.warehouse import Warehouse, table_path
from plandesk.sources.workspace import ensure_checkpoint_dir, new_location


def _latest_estimate(wh: Warehouse) -> DataFrame:
    return wh.current_plan.where(F.col("version_id") == "LATEST_EST")


def conform_table(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Type the raw plan feed; write accepted lines as a plan table, others to quarantine.

    Returns every line with its ``reason`` or its typed values.
    """
    feed = spark.read.parquet(table_path(root, "raw_plan_feed"))
    target = target or new_location(spark, "conform_table")
    ensure_checkpoint_dir(spark)
    rows = tables.classify_rows(feed, "fact_financial_plan").checkpoint()
    accepted = rows.where(F.col("reason").isNull())
    tables.write_table(accepted, f"{target}/accepted", "fact_financial_plan")
    rejected = rows.where(F.col("reason").isNotNull()).select("line_id", "reason", "raw.*")
    rejected.write.parquet(f"{target}/quarantine")
    return rows.drop("raw")


def _read_sql(column: str, kind: str) -> str:
    """Reference SQL for one field of the feed."""
    if kind == "string":
        return f"nullif({column}, '')"
    pattern = {
        "bigint": "[+-]?[0-9]+",
        "double": "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?",
        "timestamp": "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})? UTC",
    }[kind]
    text = f"trim({column})"
    value = f"replace({text}, ' UTC', '')" if kind == "timestamp" else f"ltrim({text}, '+')"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN try_cast({value} AS {kind}) END"


_FEED = [(f.name, f.dataType.simpleString()) for f in schema("fact_financial_plan").fields]
_BAD = " OR ".join(
    f"(trim({c}) <> '' AND {_read_sql(c, kind)} IS NULL)" for c, kind in _FEED if kind != "string"
)
_VALUES = ", ".join(f"CASE WHEN reason IS NULL THEN {_read_sql(c, k)} END AS {c}" for c, k in _FEED)
CONFORM_TABLE_SQL = f"""WITH r AS (
  SELECT *, CASE WHEN coalesce(record_id, '') = '' THEN 'missing_key'
                 WHEN {_BAD} THEN 'bad_value' END AS reason
  FROM raw_plan_feed)
SELECT line_id, reason, {_VALUES} FROM r
"""


def apply_promotions(spark: SparkSession, root: str) -> DataFrame:
    """The latest estimate with its uplift taken from the promotion calendar."""
    wh = Warehouse(spark, root)
    return cycle.apply_promotions(_latest_estimate(wh), wh.promotion, wh.sku)


APPLY_PROMOTIONS_SQL = f"""WITH {CURRENT_PLAN},
p AS (
  SELECT *, make_date(fiscal_year, fiscal_month, 1) AS first,
    last_day(make_date(fiscal_year, fiscal_month, 1)) AS last
  FROM current_plan WHERE version_id = 'LATEST_EST'),
u AS (
  SELECT p.record_id, count(d.promotion_id) AS promotions,
    coalesce(sum(d.expected_lift_pct
      * (least(d.end_date, p.last) - greatest(d.start_date, p.first) + 1) / day(p.last)), 0) AS lift
  FROM p LEFT JOIN dim_promotion d ON d.sku_id = p.sku_id AND d.key_account_id = p.key_account_id
    AND d.start_date <= d.end_date AND d.expected_lift_pct IS NOT NULL
    AND d.start_date <= p.last AND d.end_date >= p.first
  GROUP BY p.record_id),
t AS (
  SELECT p.record_id, u.promotions, stat_forecast_units * lift AS uplift, s.unit_price,
    CASE WHEN stat_forecast_units IS NOT NULL THEN greatest(0, stat_forecast_units
      + coalesce(manual_override_units, 0) + stat_forecast_units * lift) END AS total
  FROM p JOIN u ON p.record_id = u.record_id LEFT JOIN dim_sku s ON p.sku_id = s.sku_id)
SELECT record_id, promotions, uplift AS promo_uplift_units, total AS total_forecast_units,
  total * unit_price AS total_forecast_dollars
FROM t
"""


def freeze_latest_estimate(
    spark: SparkSession,
    root: str,
    snapshot_date: dt.date = dt.date(2026, 6, 1),
    target: str | None = None,
) -> DataFrame:
    """Store the latest estimate of the coming ten months as that date's lag forecasts.

    The snapshot table at ``target`` is partitioned by date.  A rerun replaces
    its own date and leaves the others.
    """
    rows = cycle.freeze_forecasts(_latest_estimate(Warehouse(spark, root)), snapshot_date)
    target = target or new_location(spark, "freeze_latest_estimate")
    table = "fact_forecast_snapshot"
    key = F.concat_ws("/", "snapshot_date", "version_id", "sku_id", "key_account_id")
    stored = rows.withColumn("record_id", key).withColumn("loaded_at", F.current_timestamp())
    declared = schema(table)
    for field in declared.fields:
        if field.name not in stored.columns:
            stored = stored.withColumn(field.name, F.lit(None).cast(field.dataType))
    stored = stored.select(*[name for name in declared.fieldNames() if name != "snapshot_date"])
    stored.write.mode("overwrite").parquet(f"{target}/snapshot_date={snapshot_date}")
    written = tables.read_written(spark, target, table)
    return written.where(F.col("snapshot_date") == snapshot_date).select(*rows.columns)


FREEZE_LATEST_ESTIMATE_SQL = f"""WITH {CURRENT_PLAN},
k AS (
  SELECT *, fiscal_year * 12 + fiscal_month - (2026 * 12 + 6) AS k FROM current_plan
  WHERE version_id = 'LATEST_EST' AND key_account_id IS NOT NULL AND total_forecast_units IS NOT NULL)
SELECT sku_id, key_account_id, fiscal_year, fiscal_month, 'LAG' || k AS version_id,
  DATE '2026-06-01' AS snapshot_date, total_forecast_units AS forecast_units
FROM k WHERE k BETWEEN 1 AND 10
"""


def build_snapshot_fact(
    spark: SparkSession, root: str, events: DataFrame, target: str | None = None
) -> DataFrame:
    """Write scored snapshots of 2020-2025 actuals, with months of ``events`` that forecasts missed."""
    wh = Warehouse(spark, root)
    rows = derive.lag_snapshots(
        derive.monthly_actuals(wh.current_plan), wh.sku, first_month=(2020, 1), last_month=(2025, 12),
        events=events,
    )
    units, pct = accuracy.forecast_errors()
    key = F.concat_ws("/", "snapshot_date", "version_id", "sku_id", "key_account_id")
    rows = rows.select(
        "*",
        units.alias("forecast_error_units"),
        pct.alias("forecast_error_pct"),
        key.alias("record_id"),
        F.current_timestamp().alias("loaded_at"),
    )
    target = target or new_location(spark, "build_snapshot_fact")
    table = "fact_forecast_snapshot"
    tables.write_table(rows, target, table)
    return tables.read_written(spark, target, table).drop("record_id", "loaded_at")


def plan_load_history(spark: SparkSession, root: str) -> DataFrame:
    """Every load of each plan figure with the time it was valid."""
    return cycle.load_history(Warehouse(spark, root).plan)


PLAN_LOAD_HISTORY_SQL = """WITH r AS (
  SELECT DISTINCT record_id, sku_id, key_account_id, fiscal_year, fiscal_month, version_id,
    loaded_at, total_forecast_units FROM fact_financial_plan)
SELECT record_id, sku_id, key_account_id, fiscal_year, fiscal_month, version_id,
  row_number() OVER w AS load_no, loaded_at AS valid_from, lead(loaded_at) OVER w AS valid_to,
  lead(loaded_at) OVER w IS NULL AS is_current, total_forecast_units,
  total_forecast_units - lag(total_forecast_units) OVER w AS units_change
FROM r
WINDOW w AS (PARTITION BY sku_id, key_account_id, fiscal_year, fiscal_month, version_id
             ORDER BY loaded_at, record_id)
"""


def plan_drilldown(spark: SparkSession, root: str) -> DataFrame:
    """Totals of the latest estimate at every level of its three hierarchies."""
    wh = Warehouse(spark, root)
    return cycle.drilldown(_latest_estimate(wh), wh.sku, wh.account)


def _level_sql(hierarchy: str, columns: tuple[str, ...], level: int) -> str:
    path = [*columns[:level], *["NULL::VARCHAR"] * (cycle.DEPTH - level)]
    named = ", ".join(f"{c} AS level_{i}" for i, c in enumerate(path, 1))
    by = ", ".join(["fiscal_year", *columns[:level]])
    return f"""SELECT fiscal_year, '{hierarchy}' AS hierarchy, {level} AS level, {named},
  sum(total_forecast_units) AS forecast_units, sum(total_forecast_dollars) AS forecast_dollars
FROM j GROUP BY {by}"""


_LEVELS = " UNION ALL ".join(
    _level_sql(name, columns, level)
    for name, columns in cycle.HIERARCHIES.items()
    for level in range(len(columns) + 1)
)
_PARENT = " AND ".join(
    f"p.level_{i} IS NOT DISTINCT FROM CASE WHEN t.level > {i} THEN t.level_{i} END"
    for i in range(1, cycle.DEPTH + 1)
)
PLAN_DRILLDOWN_SQL = f"""WITH {CURRENT_PLAN},
j AS (
  SELECT p.*, s.* EXCLUDE (sku_id), a.channel_type_id, a.customer_group_id
  FROM current_plan p JOIN dim_sku s ON p.sku_id = s.sku_id
  LEFT JOIN dim_key_account a ON p.key_account_id = a.key_account_id
  WHERE p.version_id = 'LATEST_EST'),
t AS ({_LEVELS})
SELECT t.*, CASE WHEN p.forecast_units > 0 THEN t.forecast_units / p.forecast_units END AS share
FROM t LEFT JOIN t p ON p.fiscal_year = t.fiscal_year AND p.hierarchy = t.hierarchy
  AND p.level = t.level - 1 AND {_PARENT}
"""


def sku_master_audit(spark: SparkSession, root: str) -> DataFrame:
    """Problems of every SKU of the master that planning would trip over."""
    wh = Warehouse(spark, root)
    return cycle.audit_sku_master(wh.sku, wh.division, wh.brand, wh.category)


SKU_MASTER_AUDIT_SQL = r"""WITH s AS (
  SELECT *, nullif(lower(trim(regexp_replace(sku_name, '[ \t\r\n]+', ' ', 'g'))), '') AS name
  FROM dim_sku),
f AS (SELECT name, min(sku_id) AS first_sku FROM s WHERE name IS NOT NULL GROUP BY name)
SELECT s.sku_id, concat_ws(', ',
  CASE WHEN d.division_id IS NULL THEN 'unknown_division' END,
  CASE WHEN b.brand_id IS NULL THEN 'unknown_brand' END,
  CASE WHEN c.category_id IS NULL THEN 'unknown_category' END,
  CASE WHEN b.brand_id IS NOT NULL AND (s.division_id IS NULL
    OR s.division_id IS DISTINCT FROM b.division_id) THEN 'brand_division' END,
  CASE WHEN c.category_id IS NOT NULL AND (s.major_category_id IS NULL
    OR s.major_category_id IS DISTINCT FROM c.major_category_id) THEN 'category_major' END,
  CASE WHEN s.unit_price IS NULL OR s.unit_price <= 0 THEN 'missing_price' END,
  CASE WHEN s.launch_date IS NULL THEN 'missing_launch' END,
  CASE WHEN s.is_new_sku IS NULL THEN 'missing_new_flag' END,
  CASE WHEN f.first_sku < s.sku_id THEN 'duplicate_name' END) AS problems,
  CASE WHEN f.first_sku < s.sku_id THEN f.first_sku END AS duplicate_of
FROM s LEFT JOIN dim_division d ON s.division_id = d.division_id
LEFT JOIN dim_brand b ON s.brand_id = b.brand_id
LEFT JOIN dim_category c ON s.category_id = c.category_id
LEFT JOIN f ON s.name = f.name
"""


def apply_plan_load(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Take the raw plan feed into the stored plan; its summary with each total before and after.

    The stored plan starts as the current plan when ``location`` is not given.
    """
    wh = Warehouse(spark, root)
    if location is None:
        location = new_location(spark, "apply_plan_load")
        plan_load.start_plan(wh.current_plan, wh.sku, wh.account, location)
    feed = spark.read.parquet(table_path(root, "raw_plan_feed"))
    return plan_load.apply_load(feed, wh.sku, wh.account, location, "raw_plan_feed")


_GROUP = "division_id, brand_id, category_id, channel_type_id, fiscal_year, fiscal_month, version_id"
_NAMES = ", ".join(name for name, _ in _FEED)
APPLY_PLAN_LOAD_SQL = f"""WITH {CURRENT_PLAN},
c AS ({CONFORM_TABLE_SQL}),
w AS (SELECT {_NAMES}, -1 AS line_id FROM current_plan UNION ALL BY NAME
  SELECT {_NAMES}, line_id FROM c WHERE reason IS NULL AND sku_id IS NOT NULL AND fiscal_year IS NOT NULL
    AND fiscal_month IS NOT NULL AND version_id IS NOT NULL AND loaded_at IS NOT NULL),
m AS (
  SELECT *, row_number() OVER (PARTITION BY sku_id, key_account_id, fiscal_year, fiscal_month, version_id
    ORDER BY loaded_at DESC, record_id DESC, line_id DESC) AS place FROM w),
n AS (
  SELECT {_GROUP}, sum(sell_in_units) AS total_sell_in_units, sum(sell_in_dollars) AS total_sell_in_dollars,
    sum(total_forecast_units) AS total_forecast_units, sum(total_forecast_dollars) AS total_forecast_dollars
  FROM (SELECT * FROM m WHERE place = 1) JOIN dim_sku USING (sku_id) JOIN dim_key_account USING (key_account_id)
  GROUP BY ALL),
o AS (
  SELECT {_GROUP}, sum(total_forecast_units) AS previous FROM current_plan
  JOIN dim_sku USING (sku_id) JOIN dim_key_account USING (key_account_id) GROUP BY ALL)
SELECT n.*, o.previous AS previous_forecast_units FROM n LEFT JOIN o
ON {" AND ".join(f"n.{name} IS NOT DISTINCT FROM o.{name}" for name in _GROUP.split(", "))}
"""
