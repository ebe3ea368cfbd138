"""Budgets: next year's from demand drivers, and a division's spread over its plan."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plandesk.functions.numeric import round_half_up
from plandesk.operators._common import ranked_top
from plandesk.sources.workspace import ensure_checkpoint_dir

#: Budgets are set above the baseline, and further above it for SKUs launched that year.
BUDGET_BIAS, LAUNCH_YEAR_BIAS = 1.05, 1.20


def pairs_on_sale(plan: DataFrame, sku: DataFrame, year: int) -> DataFrame:
    """SKU-account pairs planned in ``year`` whose SKU is active and has a launch date."""
    on_sale = sku.where(F.col("is_active") & F.col("launch_date").isNotNull())
    planned = plan.where((F.col("fiscal_year") == year) & F.col("key_account_id").isNotNull())
    # A few pairs in very many rows: reduce them before joining.
    return planned.select("sku_id", "key_account_id").distinct().join(on_sale, "sku_id", "left_semi")


def budget_from_baseline(baseline: DataFrame, sku: DataFrame) -> DataFrame:
    """Budget rows from ``baseline_units`` per pair and month; months without units drop out."""
    rows = baseline.join(sku.select("sku_id", "launch_date", "unit_price"), "sku_id")
    bias = F.when(F.year("launch_date") == F.col("fiscal_year"), LAUNCH_YEAR_BIAS).otherwise(BUDGET_BIAS)
    units = F.greatest(F.lit(0.0), F.col("baseline_units") * bias)
    return (
        rows.withColumn("units", units)
        .where(F.col("units") > 0)
        .select(
            "sku_id",
            "key_account_id",
            "fiscal_year",
            "fiscal_month",
            F.lit("BUDGET").alias("version_id"),
            round_half_up(F.col("units"), 1).alias("total_forecast_units"),
            round_half_up(F.col("units") * F.col("unit_price"), 2).alias("total_forecast_dollars"),
        )
    )


def _tenths(units: Column) -> Column:
    """Units as whole tenths; null and negative ones are 0."""
    return F.coalesce(F.greatest(F.lit(0), F.round(F.round(units, 1) * 10)), F.lit(0)).cast("decimal(18,0)")


def spread_budget(plan: DataFrame, sku: DataFrame) -> DataFrame:
    """Divide each division's yearly budget over the rows of its latest estimate.

    A row gets the share of its own units, cut down to whole tenths.  The tenths that
    are still missing go one each to the rows that lost the largest fraction, ties to
    the smallest record_id, so every group sums exactly to its budget.  Groups without
    a budget, or whose estimate is 0, are left out; a null division is a group.

    Fractions of a group share their denominator, so their whole remainders are
    compared.  Ranks come from one range-partitioned sort of all rows, minus the rank
    at which a group begins; no group is sorted in one task.
    """
    ensure_checkpoint_dir(plan.sparkSession)
    group = ["division_id", "fiscal_year"]
    versions = plan.where(F.col("version_id").isin("BUDGET", "LATEST_EST"))
    rows = (
        versions.join(sku.select("sku_id", "division_id"), "sku_id")
        .select("record_id", *group, "version_id", _tenths(F.col("total_forecast_units")).alias("tenths"))
        .checkpoint()
    )

    def total(version: str) -> Column:
        return F.sum(F.when(F.col("version_id") == version, F.col("tenths"))).cast("decimal(19,0)")

    totals = rows.groupBy(*group).agg(total("BUDGET").alias("budget"), total("LATEST_EST").alias("estimate"))
    totals = totals.where(F.col("budget").isNotNull() & (F.col("estimate") > 0))
    shares = (
        rows.where(F.col("version_id") == "LATEST_EST")
        .alias("r")
        .join(totals.alias("t"), [F.col(f"r.{name}").eqNullSafe(F.col(f"t.{name}")) for name in group])
        .select("record_id", *[f"r.{name}" for name in group], "tenths", "budget", "estimate")
        .withColumn("product", (F.col("budget") * F.col("tenths")).cast("decimal(38,0)"))
        .withColumn("share", F.expr("product div estimate"))
        .withColumn("lost", (F.col("product") % F.col("estimate")).cast("decimal(19,0)"))
    )
    order = [F.col(name).asc_nulls_first() for name in group] + [F.col("lost").desc(), F.col("record_id")]
    ranked = ranked_top(shares, order, None, "place")
    groups = ranked.groupBy(*group).agg(
        (F.min("place") + F.max("budget") - F.sum("share")).alias("first_without")
    )
    extra = F.when(F.col("place") < F.col("first_without"), 1).otherwise(0)
    return (
        ranked.alias("r")
        .join(groups.alias("g"), [F.col(f"r.{name}").eqNullSafe(F.col(f"g.{name}")) for name in group])
        .select(
            "record_id",
            *[f"r.{name}" for name in group],
            (F.col("tenths").cast("double") / 10).alias("latest_units"),
            ((F.col("share") + extra).cast("double") / 10).alias("spread_units"),
        )
    )
