"""Storage jobs: validate, merge, write, export and reload warehouse tables.

Each job writes under a fresh folder of the session's shared location (see
:mod:`plandesk.sources.workspace`) unless given one, and returns a small
DataFrame describing what it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plandesk.operators import audit
from plandesk.sources import csv_io, refresh, tables
from plandesk.sources.schemas import FACTS, GRAINS
from plandesk.sources.warehouse import Warehouse, read_table
from plandesk.sources.workspace import ensure_checkpoint_dir, new_location


def conform_plan_rows(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Validate plan rows; write accepted and quarantined rows; return the rejects.

    The classification is checkpointed once, and both tables are written from
    that one result, so every record id lands in exactly one of them: the
    accepted rows as a typed plan table partitioned by year, the rejected
    rows with their reason.
    """
    wh = Warehouse(spark, root)
    target = target or new_location(spark, "conform_plan_rows")
    ensure_checkpoint_dir(spark)
    classified = audit.classify_plan_rows(wh.plan, wh.sku, wh.account, wh.version).checkpoint()
    accepted = classified.where(F.col("reason").isNull()).drop("reason")
    tables.write_table(accepted, f"{target}/accepted", "fact_financial_plan")
    classified.where(F.col("reason").isNotNull()).write.parquet(f"{target}/quarantine")
    return spark.read.parquet(f"{target}/quarantine").select("record_id", "reason")


CONFORM_PLAN_ROWS_SQL = """WITH r AS (
  SELECT DISTINCT ON (record_id) * FROM fact_financial_plan),
c AS (
  SELECT r.record_id, CASE
    WHEN s.sku_id IS NULL THEN 'unknown_sku'
    WHEN r.key_account_id IS NULL THEN 'missing_account'
    WHEN a.key_account_id IS NULL THEN 'unknown_account'
    WHEN v.version_id IS NULL THEN 'unknown_version'
    WHEN r.fiscal_year IS NULL OR r.fiscal_month IS NULL OR r.fiscal_month NOT BETWEEN 1 AND 12
      THEN 'bad_period' END AS reason
  FROM r
  LEFT JOIN dim_sku s ON r.sku_id = s.sku_id
  LEFT JOIN dim_key_account a ON r.key_account_id = a.key_account_id
  LEFT JOIN (SELECT * FROM dim_version WHERE version_type = 'Financial') v
    ON r.version_id = v.version_id)
SELECT record_id, reason FROM c WHERE reason IS NOT NULL
"""


def current_plan_rows(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Merge the plan's loads into a current table, twice, and return it.

    The second merge reapplies the same load and must change nothing.
    """
    load = Warehouse(spark, root).plan
    target = target or new_location(spark, "current_plan_rows")
    table = "fact_financial_plan"
    tables.upsert_current(spark, target, load, table, GRAINS[table])
    return tables.upsert_current(spark, target, load, table, GRAINS[table])


CURRENT_PLAN_ROWS_SQL = """
SELECT * EXCLUDE (load_rank) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY sku_id, key_account_id, fiscal_year, fiscal_month, version_id
    ORDER BY loaded_at DESC, record_id DESC) AS load_rank
  FROM fact_financial_plan)
WHERE load_rank = 1
"""


def current_pos_rows(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Merge POS loads, late and resent weeks included, into a current table."""
    load = Warehouse(spark, root).pos
    target = target or new_location(spark, "current_pos_rows")
    table = "fact_pos_weekly"
    grain = GRAINS[table]
    tables.upsert_current(spark, target, load, table, grain, range_column="date_id")
    return tables.upsert_current(spark, target, load, table, grain, range_column="date_id")


CURRENT_POS_ROWS_SQL = """
SELECT * EXCLUDE (load_rank) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY sku_id, key_account_id, date_id ORDER BY loaded_at DESC, record_id DESC)
    AS load_rank
  FROM fact_pos_weekly)
WHERE load_rank = 1
"""


def write_plan_by_year(
    spark: SparkSession, root: str, year: int = 2024, target: str | None = None
) -> DataFrame:
    """Write the plan partitioned by year, then replace one year twice; count per year."""
    plan = Warehouse(spark, root).plan
    target = target or new_location(spark, "write_plan_by_year")
    table = "fact_financial_plan"
    tables.write_table(plan, target, table)
    one_year = plan.where(F.col("fiscal_year") == year)
    tables.replace_years(one_year, target, table)
    tables.replace_years(one_year, target, table)
    return (
        tables.read_written(spark, target, table)
        .groupBy("fiscal_year")
        .agg(F.count("*").alias("rows"))
    )


WRITE_PLAN_BY_YEAR_SQL = """
SELECT fiscal_year, count(*) AS rows FROM fact_financial_plan GROUP BY fiscal_year
"""


def export_plan_csv(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Export the plan as dialect CSV, one file set per year; count lines per year's files."""
    plan = Warehouse(spark, root).plan
    target = target or new_location(spark, "export_plan_csv")
    if not csv_io.write_csv(plan, target, split_by="fiscal_year"):
        return spark.createDataFrame([], "fiscal_year BIGINT, rows BIGINT")
    back = csv_io.load_fact_csv(spark, target, "fact_financial_plan")
    return (
        back.groupBy(F.col("fiscal_year_part").cast("bigint").alias("fiscal_year"))
        .agg(F.count("*").alias("rows"))
    )


EXPORT_PLAN_CSV_SQL = WRITE_PLAN_BY_YEAR_SQL


def warehouse_refresh(
    spark: SparkSession, root: str, target: str | None = None, run_id: str | None = None
) -> DataFrame:
    """Reload all twelve tables into typed versioned tables and publish the views."""
    target = target or new_location(spark, "warehouse_refresh")
    return refresh.refresh_warehouse(
        spark, lambda name: read_table(spark, root, name), target, run_id=run_id
    )


def row_count_audit(spark: SparkSession, root: str) -> DataFrame:
    """Stored row counts of the loaded tables, for the post-load audit."""
    wh = Warehouse(spark, root)
    names = (
        "dim_sku",
        "dim_version",
        "dim_channel_type",
        "fact_financial_plan",
        "fact_pos_weekly",
        "fact_forecast_snapshot",
    )
    return audit.row_count_audit({n: read_table(spark, wh.root, n) for n in names})


ROW_COUNT_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS tbl, count(*) AS row_count FROM {t}"
    for t in (
        "dim_sku",
        "dim_version",
        "dim_channel_type",
        "fact_financial_plan",
        "fact_pos_weekly",
        "fact_forecast_snapshot",
    )
)


def plan_integrity_report(spark: SparkSession, root: str) -> DataFrame:
    """Copies, restatements, orphans, missing keys and negative units per fact."""
    wh = Warehouse(spark, root)
    facts = {name: read_table(spark, root, name) for name in FACTS}
    return audit.plan_integrity_report(facts, wh.sku, wh.account)


def _integrity_sql(table: str, grain: str, units: str) -> str:
    return f"""
SELECT '{table}' AS table_name, c.check, c.rows FROM (
  SELECT unnest([
    {{'check': 'copy', 'rows': (SELECT count(*) - count(DISTINCT record_id) FROM {table})}},
    {{'check': 'restated', 'rows': (
       SELECT coalesce(sum(n - 1), 0) FROM (
         SELECT count(*) AS n FROM (SELECT DISTINCT ON (record_id) * FROM {table})
         GROUP BY {grain}))}},
    {{'check': 'unknown_sku', 'rows': (
       SELECT count(DISTINCT record_id) FROM {table} f
       WHERE NOT EXISTS (SELECT 1 FROM dim_sku s WHERE s.sku_id = f.sku_id))}},
    {{'check': 'missing_account', 'rows': (
       SELECT count(*) FROM {table} WHERE key_account_id IS NULL)}},
    {{'check': 'unknown_account', 'rows': (
       SELECT count(*) FROM {table} f WHERE key_account_id IS NOT NULL
       AND NOT EXISTS (SELECT 1 FROM dim_key_account a WHERE a.key_account_id = f.key_account_id))}},
    {{'check': 'negative_units', 'rows': (SELECT count(*) FROM {table} WHERE {units} < 0)}}
  ], recursive := true)) c"""


PLAN_INTEGRITY_REPORT_SQL = " UNION ALL ".join(
    _integrity_sql(t, ", ".join(GRAINS[t]), audit.UNITS_COLUMN[t]) for t in FACTS
)


WAREHOUSE_REFRESH_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows_written, 'ok' AS status FROM {t}"
    for t in (
        "dim_division",
        "dim_brand",
        "dim_category",
        "dim_channel_type",
        "dim_market",
        "dim_key_account",
        "dim_version",
        "dim_sku",
        "dim_promotion",
        "fact_financial_plan",
        "fact_pos_weekly",
        "fact_forecast_snapshot",
    )
)
