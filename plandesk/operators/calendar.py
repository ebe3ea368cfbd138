"""Calendar tables and fiscal periods for fact tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plandesk.functions.fiscal import fiscal_fields, fiscal_period_name, split_week_fields


def assign_fiscal_period(
    df: DataFrame,
    date_col: str,
    week53: str = "reference",
    first_fiscal_year: int | None = None,
    prefix: str = "",
) -> DataFrame:
    """Add 4-4-5 ``fiscal_year``, ``fiscal_quarter``, ``fiscal_month``, ``fiscal_week``.

    Pure column expressions: no join to a calendar table, so the fields cost
    nothing beyond the projection and keep the input's partitioning.
    """
    fields = fiscal_fields(F.col(date_col), week53, first_fiscal_year)
    names = ("fiscal_year", "fiscal_quarter", "fiscal_month", "fiscal_week")
    return df.withColumns({prefix + n: fields[n] for n in names})


def fiscal_calendar(
    spark: SparkSession,
    start: dt.date | str,
    end: dt.date | str,
    week53: str = "reference",
    first_fiscal_year: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """One row per day from ``start`` to ``end`` with calendar and 4-4-5 fields.

    Columns follow the warehouse's day dimension: calendar year, quarter,
    month and month name, ISO week and weekday (Monday is 1), weekend flag,
    fiscal year, quarter, month and week, the period label (e.g.
    ``FY2024-Q1-P01-W03``), the fiscal month's week count as text (its
    4-4-5 pattern), and how the day's Monday-Sunday week splits between
    months.  Days are generated with ``spark.range``, so the table is
    distributed from the start.
    """
    start = dt.date.fromisoformat(start) if isinstance(start, str) else start
    end = dt.date.fromisoformat(end) if isinstance(end, str) else end
    days = (end - start).days + 1
    if days <= 0:
        raise ValueError("end must not be before start")
    ids = spark.range(0, days, numPartitions=num_partitions)
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    frame = ids.select(d.alias("date_id"))
    date = F.col("date_id")
    fiscal = fiscal_fields(date, week53, first_fiscal_year)
    split = split_week_fields(date)
    fallback = fiscal["fiscal_fallback"]
    return frame.select(
        "date_id",
        F.year(date).cast("bigint").alias("calendar_year"),
        F.quarter(date).cast("bigint").alias("calendar_quarter"),
        F.month(date).cast("bigint").alias("calendar_month"),
        F.date_format(date, "MMMM").alias("calendar_month_name"),
        F.weekofyear(date).cast("bigint").alias("calendar_week_of_year"),
        (F.weekday(date) + 1).cast("bigint").alias("day_of_week"),
        (F.weekday(date) >= 5).alias("is_weekend"),
        fiscal["fiscal_year"].alias("fiscal_year"),
        fiscal["fiscal_quarter"].alias("fiscal_quarter"),
        fiscal["fiscal_month"].alias("fiscal_month"),
        fiscal["fiscal_week"].alias("fiscal_week"),
        fiscal_period_name(fiscal).alias("fiscal_period_name"),
        fiscal["fiscal_weeks_in_month"].cast("string").alias("fiscal_445_pattern"),
        # Fallback days count as whole weeks.
        (~fallback & split["is_partial_week"]).alias("is_partial_week"),
        F.when(fallback, F.lit(0).cast("bigint"))
        .otherwise(split["prior_month_days"])
        .alias("partial_week_prior_month_days"),
        F.when(fallback, F.lit(7).cast("bigint"))
        .otherwise(split["current_month_days"])
        .alias("partial_week_current_month_days"),
        F.when(fallback, F.lit(1.0))
        .otherwise(split["proration_factor"])
        .alias("partial_week_proration_factor"),
    )
