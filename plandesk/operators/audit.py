"""Data-quality operators for loaded facts: validation, integrity and row counts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plandesk.operators.current import distinct_records
from plandesk.sources.schemas import GRAINS

PLAN_REJECT_REASONS = (
    "unknown_sku",
    "missing_account",
    "unknown_account",
    "unknown_version",
    "bad_period",
)


def classify_plan_rows(
    plan: DataFrame, sku: DataFrame, account: DataFrame, version: DataFrame
) -> DataFrame:
    """Every plan record once, with the first rule it breaks as ``reason`` (NULL if none).

    Rules in order: the SKU is known (exact id match), the account is
    present, the account is known, the version is a financial version, and
    the period is a month 1-12 of a known year.  Dimension keys are unique,
    so the lookups are left joins that add no rows.
    """
    rows = (
        distinct_records(plan)
        .join(sku.select("sku_id", F.lit(True).alias("_sku_ok")), "sku_id", "left")
        .join(account.select("key_account_id", F.lit(True).alias("_acct_ok")), "key_account_id", "left")
        .join(
            version.where(F.col("version_type") == "Financial").select(
                "version_id", F.lit(True).alias("_version_ok")
            ),
            "version_id",
            "left",
        )
    )
    reason = (
        F.when(F.col("_sku_ok").isNull(), "unknown_sku")
        .when(F.col("key_account_id").isNull(), "missing_account")
        .when(F.col("_acct_ok").isNull(), "unknown_account")
        .when(F.col("_version_ok").isNull(), "unknown_version")
        .when(
            F.col("fiscal_year").isNull()
            | F.col("fiscal_month").isNull()
            | ~F.col("fiscal_month").between(1, 12),
            "bad_period",
        )
    )
    return rows.select(*plan.columns, reason.alias("reason"))


INTEGRITY_CHECKS = (
    "copy",
    "restated",
    "unknown_sku",
    "missing_account",
    "unknown_account",
    "negative_units",
)
UNITS_COLUMN = {
    "fact_financial_plan": "sell_in_units",
    "fact_pos_weekly": "pos_units",
    "fact_forecast_snapshot": "actual_units",
}


def integrity_counts(
    table_name: str, fact: DataFrame, sku: DataFrame, account: DataFrame
) -> DataFrame:
    """Integrity problems of one fact as (table_name, check, rows), every check present.

    ``copy`` counts stored rows beyond the first per record id; ``restated``
    counts record ids beyond the first per grain; ``unknown_sku`` counts
    record ids whose SKU is not in the SKU dimension.  The account and unit
    checks count stored rows.

    Three chained aggregations do all of it in one job: per record (with its
    number of stored copies), per grain, and a final one-row total.  The SKU
    and account are part of every grain, so their flags are constant within
    a grain.
    """
    grain = list(GRAINS[table_name])
    units = UNITS_COLUMN[table_name]
    flagged = (
        fact.select("record_id", *grain, units)
        .join(sku.select("sku_id", F.lit(True).alias("_sku_ok")), "sku_id", "left")
        .join(account.select("key_account_id", F.lit(True).alias("_acct_ok")), "key_account_id", "left")
    )
    per_record = flagged.groupBy(*grain, "record_id").agg(
        F.count("*").alias("_stored"),
        F.max(F.col(units) < 0).alias("_negative"),
        F.max(F.col("_sku_ok").isNull()).alias("_unknown_sku"),
        F.max(F.col("key_account_id").isNotNull() & F.col("_acct_ok").isNull()).alias("_unknown_acct"),
    )
    def stored_where(cond):
        return F.sum(F.when(cond, F.col("_stored")).otherwise(0))

    per_grain = per_record.groupBy(*grain).agg(
        F.count("*").alias("_records"),
        F.sum(F.col("_stored") - 1).alias("_copies"),
        F.sum(F.col("_unknown_sku").cast("int")).alias("_unknown_sku"),
        stored_where(F.col("_negative")).alias("_negative"),
        stored_where(F.col("_unknown_acct")).alias("_unknown_acct"),
        F.sum("_stored").alias("_stored"),
    )
    total = per_grain.agg(
        F.sum("_copies").alias("copy"),
        F.sum(F.col("_records") - 1).alias("restated"),
        F.sum("_unknown_sku").alias("unknown_sku"),
        F.sum(F.when(F.col("key_account_id").isNull(), F.col("_stored"))).alias("missing_account"),
        F.sum("_unknown_acct").alias("unknown_account"),
        F.sum("_negative").alias("negative_units"),
    )
    stack = ", ".join(f"'{c}', CAST(coalesce(`{c}`, 0) AS BIGINT)" for c in INTEGRITY_CHECKS)
    return total.selectExpr(f"stack({len(INTEGRITY_CHECKS)}, {stack}) AS (check, rows)").select(
        F.lit(table_name).alias("table_name"), "check", "rows"
    )


def plan_integrity_report(
    facts: Mapping[str, DataFrame], sku: DataFrame, account: DataFrame
) -> DataFrame:
    """Integrity counts of every given fact, stacked into one table."""
    parts = [integrity_counts(name, df, sku, account) for name, df in facts.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def row_count_audit(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(tbl, row_count) for every given table, as stored."""
    parts = [
        df.agg(F.count("*").alias("row_count")).select(F.lit(name).alias("tbl"), "row_count")
        for name, df in tables.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
