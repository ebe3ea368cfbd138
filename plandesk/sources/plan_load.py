"""Take plan loads into a stored plan and keep its demand summary up to date.

Under one location lie the current ``plan``, its ``summary`` (both partitioned by
fiscal year) and a ``quarantine`` of rejected lines per load.  A load replaces only the
years it has lines for, first in the plan and then in the summary, which is computed
afresh from the plan's new partitions.  So the summary always equals one of the whole
plan, a repeated load changes nothing, and repeating a load that was stopped midway
completes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plandesk.operators.current import current_rows
from plandesk.operators.plan import SKU_HIERARCHY, demand_summary
from plandesk.sources import tables
from plandesk.sources.schemas import PLAN_GRAIN, schema
from plandesk.sources.workspace import ensure_checkpoint_dir

TABLE = "fact_financial_plan"
#: Without these an accepted line has no place in the plan.
NEEDED = ("sku_id", "fiscal_year", "fiscal_month", "version_id", "loaded_at")
GROUP = (*SKU_HIERARCHY, "channel_type_id", "fiscal_year", "fiscal_month", "version_id")
TOTALS = ("total_sell_in_units", "total_sell_in_dollars", "total_forecast_units", "total_forecast_dollars")


def start_plan(plan: DataFrame, sku: DataFrame, account: DataFrame, location: str) -> None:
    """Store ``plan`` (current rows) and its summary at ``location``."""
    tables.write_table(plan, f"{location}/plan", TABLE)
    stored = tables.read_written(plan.sparkSession, f"{location}/plan", TABLE)
    demand_summary(stored, sku, account).write.partitionBy("fiscal_year").parquet(f"{location}/summary")


def read_summary(spark: SparkSession, location: str) -> DataFrame:
    """The stored demand summary."""
    kinds = {"fiscal_year": "bigint", "fiscal_month": "bigint"} | dict.fromkeys(TOTALS, "double")
    columns = ", ".join(f"{name} {kinds.get(name, 'string')}" for name in (*GROUP, *TOTALS))
    return spark.read.schema(columns).parquet(f"{location}/summary").select(*GROUP, *TOTALS)


def apply_load(lines: DataFrame, sku: DataFrame, account: DataFrame, location: str, load: str) -> DataFrame:
    """Merge raw plan ``lines`` into the plan at ``location``; return the new summary.

    Of a grain's rows the latest ``loaded_at`` counts, ties to the largest record_id, then
    to a loaded row, then to the largest line_id.  Rejected lines go to the quarantine
    under the name of the ``load``, with their reason.  ``previous_forecast_units`` is
    each group's total before the load, null for a new group.
    """
    spark = lines.sparkSession
    ensure_checkpoint_dir(spark)
    rows = tables.classify_rows(lines, TABLE).checkpoint()
    placed = F.lit(True)
    for name in NEEDED:
        placed = placed & F.col(name).isNotNull()
    reason = F.coalesce("reason", F.when(~placed, "missing_field"))
    rejected = rows.withColumn("reason", reason).where(F.col("reason").isNotNull())
    rejected.select("line_id", "reason", "raw.*").write.mode("overwrite").parquet(f"{location}/quarantine/load={load}")

    names = schema(TABLE).fieldNames()
    loaded = rows.where(F.col("reason").isNull() & placed).select(*names, "line_id")
    years = sorted(row[0] for row in loaded.select("fiscal_year").distinct().collect())
    before = read_summary(spark, location).checkpoint()
    if years:
        stored = tables.read_written(spark, f"{location}/plan", TABLE).where(F.col("fiscal_year").isin(years))
        # A stored row has no line, and nulls rank below every line.
        both = stored.withColumn("line_id", F.lit(None).cast("bigint")).unionByName(loaded)
        merged = current_rows(both, PLAN_GRAIN, ("loaded_at", "record_id", "line_id")).drop("line_id").checkpoint()
        tables.replace_years(merged, f"{location}/plan", TABLE)
        summary = demand_summary(merged, sku, account).write.mode("overwrite")
        summary.option("partitionOverwriteMode", "dynamic").partitionBy("fiscal_year").parquet(f"{location}/summary")
    after = read_summary(spark, location)
    same = [F.col(f"a.{name}").eqNullSafe(F.col(f"b.{name}")) for name in GROUP]
    return after.alias("a").join(before.alias("b"), same, "left").select(
        "a.*", F.col("b.total_forecast_units").alias("previous_forecast_units")
    )
