"""Steps of the monthly planning cycle: promotions, frozen forecasts, load history, drill-down."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plandesk.functions.numeric import month_index, ratio_or_null
from plandesk.operators.current import distinct_records
from plandesk.operators.derive import month_start
from plandesk.sources.schemas import PLAN_GRAIN

#: Levels of each hierarchy, from the top.
HIERARCHIES = {
    "marketing": ("division_id", "brand_id", "product_line_id", "sub_product_line_id", "sku_id"),
    "product": ("major_category_id", "category_id", "subcategory_id", "sku_id"),
    "customer": ("channel_type_id", "customer_group_id", "key_account_id"),
}
DEPTH = 5


def apply_promotions(plan: DataFrame, promotion: DataFrame, sku: DataFrame) -> DataFrame:
    """Promotion uplift, new total and dollars of every row of ``plan``.

    A promotion adds its lift times the share of the month's days that it runs;
    overlapping ones add up.  Lifts are summed per SKU, account and month first,
    so the plan is joined once and gains no rows.  Promotions are spread over no
    more months than the plan has.
    """
    first = month_start(F.col("fiscal_year"), F.col("fiscal_month"))
    low, high = plan.agg(F.min(first), F.max(F.last_day(first))).first()
    start = F.greatest("start_date", F.lit(low).cast("date"))
    end = F.least("end_date", F.lit(high).cast("date"))
    month = F.col("month")
    days = F.datediff(F.least("end_date", F.last_day(month)), F.greatest("start_date", month)) + 1
    lifts = (
        promotion.where("start_date <= end_date AND expected_lift_pct IS NOT NULL")
        .where(start <= end)
        .withColumn("month", F.explode(F.sequence(F.trunc(start, "month"), end, F.expr("INTERVAL 1 MONTH"))))
        .groupBy("sku_id", "key_account_id", "month")
        .agg(
            F.count("*").alias("promotions"),
            F.sum(F.col("expected_lift_pct") * days / F.dayofmonth(F.last_day(month))).alias("lift"),
        )
    )
    stat = F.col("stat_forecast_units")
    uplift = stat * F.coalesce("lift", F.lit(0.0))
    total = stat + F.coalesce("manual_override_units", F.lit(0.0)) + uplift
    total = F.when(stat.isNotNull(), F.greatest(F.lit(0.0), total))
    return (
        plan.withColumn("month", first)
        .join(lifts, ["sku_id", "key_account_id", "month"], "left")
        .join(sku.select("sku_id", "unit_price"), "sku_id", "left")
        .select(
            "record_id",
            F.coalesce("promotions", F.lit(0)).cast("bigint").alias("promotions"),
            uplift.alias("promo_uplift_units"),
            total.alias("total_forecast_units"),
            (total * F.col("unit_price")).alias("total_forecast_dollars"),
        )
    )


def freeze_forecasts(plan: DataFrame, snapshot_date: dt.date, lags: int = 10) -> DataFrame:
    """The plan of the ``lags`` months after ``snapshot_date`` as lag forecasts."""
    lag = month_index(F.col("fiscal_year"), F.col("fiscal_month")) - (
        snapshot_date.year * 12 + snapshot_date.month
    )
    return plan.where(
        F.col("fiscal_month").between(1, 12)
        & lag.between(1, lags)
        & F.col("key_account_id").isNotNull()
        & F.col("total_forecast_units").isNotNull()
    ).select(
        "sku_id",
        "key_account_id",
        "fiscal_year",
        "fiscal_month",
        F.concat(F.lit("LAG"), lag.cast("string")).alias("version_id"),
        F.lit(snapshot_date).alias("snapshot_date"),
        F.col("total_forecast_units").alias("forecast_units"),
    )


def load_history(plan: DataFrame) -> DataFrame:
    """Every load of each plan figure with the span of time in which it was valid."""
    loads = distinct_records(
        plan.select("record_id", *PLAN_GRAIN, "loaded_at", "total_forecast_units")
    )
    order = Window.partitionBy(*PLAN_GRAIN).orderBy("loaded_at", "record_id")
    units = F.col("total_forecast_units")
    following = F.lead("loaded_at").over(order)
    return loads.select(
        "record_id",
        *PLAN_GRAIN,
        F.row_number().over(order).cast("bigint").alias("load_no"),
        F.col("loaded_at").alias("valid_from"),
        following.alias("valid_to"),
        following.isNull().alias("is_current"),
        "total_forecast_units",
        (units - F.lag(units).over(order)).alias("units_change"),
    )


def drilldown(plan: DataFrame, sku: DataFrame, account: DataFrame) -> DataFrame:
    """Totals of every member of every hierarchy level, with its share of its parent.

    The plan is summed per year, SKU and account once; only those sums are
    repeated for the levels above them.
    """
    sums = plan.groupBy("fiscal_year", "sku_id", "key_account_id").agg(
        F.sum("total_forecast_units").alias("forecast_units"),
        F.sum("total_forecast_dollars").alias("forecast_dollars"),
    )
    rows = sums.join(sku, "sku_id").join(account, "key_account_id", "left")
    paths = []
    for name, columns in HIERARCHIES.items():
        for level in range(len(columns) + 1):
            path = [F.col(c) for c in columns[:level]] + [F.lit(None).cast("string")] * (DEPTH - level)
            named = [c.alias(f"level_{i}") for i, c in enumerate(path, 1)]
            parent = F.to_json(F.array(*path[: max(level - 1, 0)])) if level > 1 else F.lit("")
            paths.append(
                F.struct(
                    F.lit(name).alias("hierarchy"),
                    F.lit(level).cast("bigint").alias("level"),
                    *named,
                    parent.alias("parent"),
                )
            )
    levels = [f"level_{i}" for i in range(1, DEPTH + 1)]
    keys = ["fiscal_year", "hierarchy", "level", *levels]
    totals = (
        rows.select("fiscal_year", "forecast_units", "forecast_dollars", F.explode(F.array(*paths)).alias("path"))
        .select("fiscal_year", "path.*", "forecast_units", "forecast_dollars")
        .groupBy(*keys, "parent")
        .agg(
            F.sum("forecast_units").alias("forecast_units"),
            F.sum("forecast_dollars").alias("forecast_dollars"),
        )
    )
    siblings = Window.partitionBy("fiscal_year", "hierarchy", "level", "parent")
    share = ratio_or_null(F.col("forecast_units"), F.sum("forecast_units").over(siblings))
    return totals.select(
        *keys, "forecast_units", "forecast_dollars", F.when(F.col("level") > 0, share).alias("share")
    )


def audit_sku_master(
    sku: DataFrame, division: DataFrame, brand: DataFrame, category: DataFrame
) -> DataFrame:
    """Problems of every SKU: broken hierarchy links, missing values and repeated names."""
    name = F.lower(F.trim(F.regexp_replace("sku_name", r"[ \t\r\n]+", " ")))
    rows = sku.withColumn("name", F.when(name != "", name))
    first = rows.where("name IS NOT NULL").groupBy("name").agg(F.min("sku_id").alias("first_sku"))
    rows = (
        rows.join(division.select("division_id", F.lit(True).alias("has_division")), "division_id", "left")
        .join(brand.select("brand_id", F.lit(True).alias("has_brand"), F.col("division_id").alias("brand_division")), "brand_id", "left")
        .join(category.select("category_id", F.lit(True).alias("has_category"), F.col("major_category_id").alias("category_major")), "category_id", "left")
        .join(first, "name", "left")
    )

    def differs(own: str, parent: str):
        return F.col(own).isNull() | ~F.col(own).eqNullSafe(F.col(parent))

    checks = {
        "unknown_division": F.col("has_division").isNull(),
        "unknown_brand": F.col("has_brand").isNull(),
        "unknown_category": F.col("has_category").isNull(),
        "brand_division": F.col("has_brand") & differs("division_id", "brand_division"),
        "category_major": F.col("has_category") & differs("major_category_id", "category_major"),
        "missing_price": ~F.coalesce(F.col("unit_price") > 0, F.lit(False)),
        "missing_launch": F.col("launch_date").isNull(),
        "missing_new_flag": F.col("is_new_sku").isNull(),
        "duplicate_name": F.col("first_sku") < F.col("sku_id"),
    }
    return rows.select(
        "sku_id",
        F.concat_ws(", ", *[F.when(found, F.lit(problem)) for problem, found in checks.items()]).alias("problems"),
        F.when(checks["duplicate_name"], F.col("first_sku")).alias("duplicate_of"),
    )
