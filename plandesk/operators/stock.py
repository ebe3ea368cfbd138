"""Move stock between accounts, and set sales beside the forecast that stock was ordered on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _tenths(units: Column) -> Column:
    """Units as whole tenths, negative ones as 0."""
    return F.greatest(F.lit(0), F.round(F.round(units, 1) * 10)).cast("bigint")


def rebalance_stock(
    positions: DataFrame, latest: Column, weeks: int = 4, fresh_days: int = 28
) -> DataFrame:
    """Units of each SKU that accounts with a surplus should pass to accounts in need.

    ``positions`` hold the newest date, sales and inventory per SKU and account; those
    older than ``fresh_days`` before ``latest``, or without an account or a figure, are
    left out.  Inventory above ``weeks`` of sales is surplus, a gap below it is need.
    Within a SKU both are laid end to end, largest first, and units move where a surplus
    and a need overlap, so no account gives or gets more than its own.

    Overlaps are read off the ends of all stretches in order: between two neighbouring
    ends lie one surplus and one need.  No pairs of accounts are formed.
    """
    gap = _tenths(F.col("inventory_on_hand_units")) - weeks * _tenths(F.col("pos_units"))
    known = positions.where(
        F.col("key_account_id").isNotNull()
        & F.col("pos_units").isNotNull()
        & F.col("inventory_on_hand_units").isNotNull()
        & (F.col("date_id") >= F.date_sub(latest, fresh_days))
    )
    sides = known.select("sku_id", "key_account_id", gap.alias("gap")).where(F.col("gap") != 0)
    largest_first = Window.partitionBy("sku_id", F.signum("gap")).orderBy(F.abs("gap").desc(), "key_account_id")
    ends = sides.withColumn("end", F.sum(F.abs("gap")).over(largest_first.rowsBetween(Window.unboundedPreceding, 0)))
    in_order = Window.partitionBy("sku_id").orderBy("end", "gap")
    from_here = in_order.rowsBetween(0, Window.unboundedFollowing)

    def next_account(side: Column) -> Column:
        return F.first(F.when(side, F.col("key_account_id")), ignorenulls=True).over(from_here)

    moved = ends.select(
        "sku_id",
        next_account(F.col("gap") > 0).alias("from_account_id"),
        next_account(F.col("gap") < 0).alias("to_account_id"),
        (F.col("end") - F.lag("end", 1, 0).over(in_order)).alias("tenths"),
    )
    both = F.col("from_account_id").isNotNull() & F.col("to_account_id").isNotNull()
    return moved.where(both & (F.col("tenths") > 0)).select(
        "sku_id", "from_account_id", "to_account_id", (F.col("tenths") / 10).alias("units")
    )


def forecast_when_ordered(pos: DataFrame, snapshots: DataFrame, lead_days: int = 120) -> DataFrame:
    """Each POS row beside the forecast in force when its stock was ordered.

    That is, for the one or two months of its week, the newest snapshot dated no later
    than ``lead_days`` before the week.  ``expected_units`` adds up the seven days at
    their month's daily rate, and is null when a month has no such snapshot.

    Snapshots and weeks of a month are sorted together by date, and every week takes the
    last snapshot before it, so weeks are never paired with all snapshots.
    """
    key = ["sku_id", "key_account_id", "fiscal_year", "fiscal_month"]
    kept = ["record_id", "sku_id", "key_account_id", "date_id", "pos_units"]
    last = F.date_add("date_id", 6)
    split = F.trunc("date_id", "month") != F.trunc(last, "month")
    in_second = F.when(split, F.dayofmonth(last)).otherwise(0)
    parts = F.array(
        F.struct(F.col("date_id").alias("day"), (7 - in_second).alias("days"), F.lit(True).alias("own")),
        F.struct(last.alias("day"), in_second.alias("days"), F.lit(False).alias("own")),
    )
    weeks = pos.select(*kept, F.inline(F.filter(parts, lambda part: part["days"] > 0)))
    asked = weeks.select(
        "sku_id",
        "key_account_id",
        F.year("day").cast("bigint").alias("fiscal_year"),
        F.month("day").cast("bigint").alias("fiscal_month"),
        F.date_sub("date_id", lead_days).alias("at"),
        F.struct("record_id", "date_id", "pos_units", "days", "own", F.dayofmonth(F.last_day("day")).alias("of")).alias("week"),
    )
    given = snapshots.select(
        *key, F.col("snapshot_date").alias("at"), F.struct("loaded_at", "record_id").alias("load"),
        F.struct("snapshot_date", "forecast_units").alias("forecast"),
    )
    # On the same day a snapshot comes before a week: nulls of ``week`` sort first.
    by_date = Window.partitionBy(*key).orderBy("at", F.col("week").isNotNull(), "load")
    in_force = F.last("forecast", ignorenulls=True).over(by_date.rowsBetween(Window.unboundedPreceding, 0))
    matched = (
        given.unionByName(asked, allowMissingColumns=True)
        .withColumn("forecast", in_force)
        .where(F.col("week").isNotNull())
        .select("sku_id", "key_account_id", "at", "week.*", "forecast.*")
    )
    units = F.col("forecast_units") * F.col("days") / F.col("of")
    return (
        matched.groupBy("record_id", "sku_id", "key_account_id", "date_id", "pos_units", "at")
        .agg(
            F.max(F.when(F.col("own"), F.col("snapshot_date"))).alias("snapshot_date"),
            F.when(F.count(units) == F.count("*"), F.sum(units)).alias("expected_units"),
        )
        .select(*kept, F.col("at").alias("order_date"), "snapshot_date", "expected_units")
    )
