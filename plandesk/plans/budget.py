"""Yearly budget jobs: build next year's budget, and spread budgets over the latest estimate."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plandesk.operators import budget, derive
from plandesk.plans._sql import CURRENT_PLAN
from plandesk.sources import tables
from plandesk.sources.schemas import schema
from plandesk.sources.warehouse import Warehouse
from plandesk.sources.workspace import new_location


def spread_budget(spark: SparkSession, root: str) -> DataFrame:
    """Each division's budget divided over the rows of its latest estimate, to the last tenth."""
    wh = Warehouse(spark, root)
    return budget.spread_budget(wh.current_plan, wh.sku)


SPREAD_BUDGET_SQL = f"""WITH {CURRENT_PLAN},
r AS (
  SELECT p.record_id, s.division_id, p.fiscal_year, p.version_id,
    coalesce(greatest(0, round(round(total_forecast_units, 1) * 10)), 0)::HUGEINT AS tenths
  FROM current_plan p JOIN dim_sku s ON p.sku_id = s.sku_id
  WHERE p.version_id IN ('BUDGET', 'LATEST_EST')),
t AS (
  SELECT division_id, fiscal_year, sum(tenths) FILTER (WHERE version_id = 'BUDGET')::HUGEINT AS budget,
    sum(tenths) FILTER (WHERE version_id = 'LATEST_EST')::HUGEINT AS estimate
  FROM r GROUP BY ALL HAVING budget IS NOT NULL AND estimate > 0),
c AS (
  SELECT r.*, t.budget, budget * tenths // estimate AS share, budget * tenths % estimate AS lost
  FROM r JOIN t ON r.division_id IS NOT DISTINCT FROM t.division_id AND r.fiscal_year = t.fiscal_year
  WHERE r.version_id = 'LATEST_EST'),
n AS (
  SELECT *, row_number() OVER (PARTITION BY division_id, fiscal_year ORDER BY lost DESC, record_id) AS place,
    budget - sum(share) OVER (PARTITION BY division_id, fiscal_year) AS missing
  FROM c)
SELECT record_id, division_id, fiscal_year, tenths::DOUBLE / 10 AS latest_units,
  (share + CASE WHEN place <= missing THEN 1 ELSE 0 END)::DOUBLE / 10 AS spread_units
FROM n
"""


def next_year_budget(
    spark: SparkSession,
    root: str,
    tiers: Sequence[tuple[int, str, str, float]],
    curves: dict[str, str],
    year: int = 2027,
    target: str | None = None,
) -> DataFrame:
    """Build the budget of ``year`` from the demand drivers and put it in the stored plan.

    ``tiers`` are volume rules on SKU ids and ``curves`` the divisions' life-cycle curves.
    The stored plan at ``target`` is partitioned by year and version; it starts as a copy
    of the plan when there is none.  A rerun replaces this budget and nothing else.
    """
    wh = Warehouse(spark, root)
    baseline = derive.demand_baseline(
        budget.pairs_on_sale(wh.plan, wh.sku, year - 1),
        wh.sku,
        (year, 1),
        (year, 12),
        *wh.demand_drivers,
        scale=derive.volume_tier(wh.sku, tiers),
        curves=curves,
    )
    rows = budget.budget_from_baseline(baseline, wh.sku)
    key = F.concat_ws("/", "version_id", "fiscal_year", "fiscal_month", "sku_id", "key_account_id")
    stored = rows.withColumn("record_id", key).withColumn("loaded_at", F.current_timestamp())
    table, target = "fact_financial_plan", target or new_location(spark, "next_year_budget")
    parts = ["fiscal_year", "version_id"]
    for field in schema(table).fields:
        if field.name not in stored.columns:
            stored = stored.withColumn(field.name, F.lit(None).cast(field.dataType))
    tables.write_table(wh.plan, target, table, mode="ignore", partition_by=parts)
    tables.replace_partition(stored, target, table, {"fiscal_year": year, "version_id": "BUDGET"})
    written = tables.read_written(spark, target, table)
    return written.where((F.col("fiscal_year") == year) & (F.col("version_id") == "BUDGET")).select(*rows.columns)
