"""Build small typed tables for hand-computed test cases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from plandesk.sources.schemas import schema

LOADED = dt.datetime(2026, 6, 16, 0, 0, 0)


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """A DataFrame of ``name``'s declared schema; missing columns are NULL."""
    declared = schema(name)
    data = []
    for i, row in enumerate(rows):
        filled = dict(row)
        if "record_id" in declared.fieldNames():
            filled.setdefault("record_id", f"r{i:04d}")
        if "loaded_at" in declared.fieldNames():
            filled.setdefault("loaded_at", LOADED)
        data.append(tuple(filled.get(f) for f in declared.fieldNames()))
    return spark.createDataFrame(data, declared)


def versions(spark: SparkSession) -> DataFrame:
    financial = ["BUDGET", "OP_PLAN", "LE1", "LE2", "LE3", "LATEST_EST"]
    rows = [
        {"version_id": v, "version_name": v, "version_type": "Financial", "version_order": i + 1}
        for i, v in enumerate(financial)
    ] + [
        {
            "version_id": f"LAG{k}",
            "version_name": f"Lag {k}",
            "version_type": "ForecastAccuracy",
            "version_order": 6 + k,
            "lag_months": k,
        }
        for k in range(1, 11)
    ]
    return table(spark, "dim_version", rows)


def skus(spark: SparkSession, *ids: str, **extra) -> DataFrame:
    rows = [
        {
            "sku_id": s,
            "sku_name": f"name {s}",
            "division_id": extra.get("division_id", "DIV-01"),
            "category_id": extra.get("category_id", "CAT-01"),
            "subcategory_id": extra.get("subcategory_id", "SCAT-01"),
            "unit_price": extra.get("unit_price", 2.5),
            "launch_date": extra.get("launch_date", dt.date(2019, 1, 1)),
            "is_new_sku": extra.get("is_new_sku", False),
            "is_active": True,
        }
        for s in ids
    ]
    return table(spark, "dim_sku", rows)


def accounts(spark: SparkSession, *ids: str, channel: str = "CHN-01") -> DataFrame:
    rows = [
        {"key_account_id": a, "key_account_name": a, "customer_group_id": "CG", "channel_type_id": channel}
        for a in ids
    ]
    return table(spark, "dim_key_account", rows)
