"""Declared schemas of the planning warehouse.

One typed schema per table.  The first column of every table is its required
key.  Facts carry ``loaded_at`` so that later loads can restate a grain.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TYPES = {
    "STRING": StringType(),
    "BIGINT": LongType(),
    "DOUBLE": DoubleType(),
    "BOOLEAN": BooleanType(),
    "DATE": DateType(),
    "TIMESTAMP": TimestampType(),
    "ARRAY<DOUBLE>": ArrayType(DoubleType()),
}

_DDL = {
    "dim_division": "division_id STRING, division_name STRING",
    "dim_brand": "brand_id STRING, brand_name STRING, division_id STRING",
    "dim_category": "category_id STRING, category_name STRING, major_category_id STRING",
    "dim_channel_type": "channel_type_id STRING, channel_type_name STRING",
    "dim_market": "market_id STRING, market_name STRING, channel_type_id STRING",
    "dim_key_account": (
        "key_account_id STRING, key_account_name STRING, customer_group_id STRING, "
        "channel_type_id STRING"
    ),
    "dim_version": (
        "version_id STRING, version_name STRING, version_type STRING, version_order BIGINT, "
        "lag_months BIGINT"
    ),
    "dim_sku": (
        "sku_id STRING, sku_name STRING, division_id STRING, brand_id STRING, "
        "product_line_id STRING, sub_product_line_id STRING, major_category_id STRING, "
        "category_id STRING, subcategory_id STRING, unit_cost DOUBLE, unit_price DOUBLE, "
        "launch_date DATE, is_active BOOLEAN, is_new_sku BOOLEAN"
    ),
    "dim_promotion": (
        "promotion_id STRING, promotion_name STRING, promotion_type STRING, start_date DATE, "
        "end_date DATE, sku_id STRING, key_account_id STRING, expected_lift_pct DOUBLE"
    ),
    "account_base": "key_account_id STRING, base_units DOUBLE",
    "seasonality": "category_id STRING, month_multipliers ARRAY<DOUBLE>",
    "division_growth": "division_id STRING, growth_rate DOUBLE",
    "fact_financial_plan": (
        "record_id STRING, sku_id STRING, key_account_id STRING, fiscal_year BIGINT, "
        "fiscal_month BIGINT, version_id STRING, sell_in_units DOUBLE, sell_in_dollars DOUBLE, "
        "sell_through_units DOUBLE, sell_through_dollars DOUBLE, corrected_history_units DOUBLE, "
        "stat_forecast_units DOUBLE, manual_override_units DOUBLE, promo_uplift_units DOUBLE, "
        "total_forecast_units DOUBLE, total_forecast_dollars DOUBLE, "
        "inventory_on_hand_units DOUBLE, weeks_of_supply DOUBLE, loaded_at TIMESTAMP"
    ),
    "fact_pos_weekly": (
        "record_id STRING, sku_id STRING, key_account_id STRING, date_id DATE, "
        "fiscal_year BIGINT, fiscal_week BIGINT, is_partial_week BOOLEAN, pos_units DOUBLE, "
        "pos_dollars DOUBLE, inventory_on_hand_units DOUBLE, weeks_of_supply DOUBLE, "
        "loaded_at TIMESTAMP"
    ),
    "fact_forecast_snapshot": (
        "record_id STRING, sku_id STRING, key_account_id STRING, fiscal_year BIGINT, "
        "fiscal_month BIGINT, version_id STRING, snapshot_date DATE, forecast_units DOUBLE, "
        "actual_units DOUBLE, forecast_error_units DOUBLE, forecast_error_pct DOUBLE, "
        "loaded_at TIMESTAMP"
    ),
}

DIMENSIONS = (
    "dim_division",
    "dim_brand",
    "dim_category",
    "dim_channel_type",
    "dim_market",
    "dim_key_account",
    "dim_version",
    "dim_sku",
    "dim_promotion",
)
DRIVERS = ("account_base", "seasonality", "division_growth")
FACTS = ("fact_financial_plan", "fact_pos_weekly", "fact_forecast_snapshot")
TABLES = DIMENSIONS + DRIVERS + FACTS

# Grain of each fact: the columns that identify one business row.  A later
# load of the same grain restates it.
PLAN_GRAIN = ("sku_id", "key_account_id", "fiscal_year", "fiscal_month", "version_id")
POS_GRAIN = ("sku_id", "key_account_id", "date_id")
SNAPSHOT_GRAIN = ("sku_id", "key_account_id", "fiscal_year", "fiscal_month", "version_id")
GRAINS = {
    "fact_financial_plan": PLAN_GRAIN,
    "fact_pos_weekly": POS_GRAIN,
    "fact_forecast_snapshot": SNAPSHOT_GRAIN,
}

# The six financial plan versions in their reconciliation order.
FINANCIAL_VERSIONS = ("BUDGET", "OP_PLAN", "LE1", "LE2", "LE3", "LATEST_EST")


def schema(table: str) -> StructType:
    """The declared ``StructType`` of ``table``."""
    try:
        text = _DDL[table]
    except KeyError:
        raise KeyError(f"unknown table {table!r}; known: {', '.join(TABLES)}") from None
    fields = []
    for i, item in enumerate(text.split(",")):
        name, type_name = item.split()
        fields.append(StructField(name, _TYPES[type_name], nullable=i > 0))
    return StructType(fields)


def ddl(table: str) -> str:
    """The declared schema of ``table`` as a DDL string."""
    return _DDL[table]
