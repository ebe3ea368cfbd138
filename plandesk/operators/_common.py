"""Small helpers shared by the operator modules."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plandesk.sources.workspace import ensure_checkpoint_dir


def given(value) -> bool:
    """A filter value counts as given unless it is None or the empty string."""
    return value is not None and value != ""


def where_equal(df: DataFrame, **filters) -> DataFrame:
    """AND an exact, case-sensitive equality for every given filter."""
    for column, value in filters.items():
        if given(value):
            df = df.where(F.col(column) == F.lit(value))
    return df


def month_spine(df: DataFrame, name: str = "fiscal_month") -> DataFrame:
    """The twelve months 1..12 as a one-column DataFrame."""
    return df.sparkSession.range(1, 13).select(F.col("id").alias(name))


def ranked_top(df: DataFrame, order: Iterable[Column], limit: int | None, rank: str = "rank"):
    """The first ``limit`` rows of ``df`` in ``order``, with a 1-based ``rank``.

    The cut is a distributed top-k (``TakeOrderedAndProject``); only the
    ``limit`` surviving rows are numbered, so no unbounded data meets the
    single-partition window.  ``limit=None`` numbers every row without
    leaving the JVM: Spark range-partitions the sort, the sorted partitions
    are checkpointed to the shared checkpoint folder (so every later read
    sees the same partitions), and a row's rank is the number of rows in
    the partitions before its own plus its index within its own.  Only the
    per-partition counts, one row per partition, are broadcast.
    """
    order = list(order)
    if limit is not None:
        df = df.orderBy(*order).limit(limit)
        return df.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("bigint"))
    tagged = _sorted_partitions(df, order)
    counts = tagged.groupBy("_part").agg(F.count("*").alias("_rows"))
    offsets = counts.select(
        "_part", (F.sum("_rows").over(Window.orderBy("_part")) - F.col("_rows")).alias("_offset")
    )
    return tagged.join(F.broadcast(offsets), "_part").select(
        *[F.col(c) for c in df.columns],
        (F.col("_offset") + F.col("_index") + 1).cast("bigint").alias(rank),
    )


def _sorted_partitions(df: DataFrame, order: list[Column]) -> DataFrame:
    """``df`` sorted across range partitions, with each row's partition and index in it.

    The sorted partitions are checkpointed to the shared checkpoint folder,
    so every later read of them sees the same rows in the same partitions.
    """
    ensure_checkpoint_dir(df.sparkSession)
    sorted_rows = df.orderBy(*order).checkpoint()
    return sorted_rows.select(
        "*",
        F.spark_partition_id().alias("_part"),
        # The id holds the partition in its upper bits and the row's index
        # within the partition in its lower 33 bits.
        (F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))).alias("_index"),
    )


def running_total(
    df: DataFrame,
    order: Iterable[Column],
    value: str,
    name: str = "running_total",
    rank: str = "rank",
    total: str | None = None,
) -> DataFrame:
    """``df`` with the sum of ``value`` over every row up to each one in ``order``, and its rank.

    ``order`` must be a total order (end it with a unique key).  NULL values
    add nothing.  A running sum over a single global window would pull every
    row into one task; here each range partition of the sorted rows sums its
    own rows with a window over that partition alone, and adds the totals of
    the partitions before it (one row per partition, broadcast).  With
    ``total``, the grand total over all rows is added as that column, from
    the same per-partition sums.
    """
    tagged = _sorted_partitions(df, list(order))
    per_part = tagged.groupBy("_part").agg(
        F.coalesce(F.sum(value), F.lit(0)).alias("_sum"), F.count("*").alias("_rows")
    )
    earlier = Window.orderBy("_part")
    offsets = per_part.select(
        "_part",
        (F.sum("_sum").over(earlier) - F.col("_sum")).alias("_before"),
        (F.sum("_rows").over(earlier) - F.col("_rows")).alias("_offset"),
        F.sum("_sum").over(Window.partitionBy()).alias("_all"),
    )
    within = (
        Window.partitionBy("_part")
        .orderBy("_index")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return tagged.join(F.broadcast(offsets), "_part").select(
        *[F.col(c) for c in df.columns],
        (F.col("_before") + F.coalesce(F.sum(value).over(within), F.lit(0))).alias(name),
        (F.col("_offset") + F.col("_index") + 1).cast("bigint").alias(rank),
        *([F.col("_all").alias(total)] if total else []),
    )


def sum_when(condition: Column, value: Column) -> Column:
    """Sum of ``value`` over rows meeting ``condition`` (NULL when none do)."""
    return F.sum(F.when(condition, value))
