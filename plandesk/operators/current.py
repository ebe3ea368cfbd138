"""Merge repeated loads of a fact into its current rows.

Facts arrive in loads.  A load can repeat a row exactly (same ``record_id``),
or restate a grain with a new ``record_id`` and a later ``loaded_at``.  The
current view keeps, per grain, the row of the latest load, with ties broken by
the largest ``record_id``.  The rule is a pure function of the rows, so
applying a load twice, or the loads in any order, gives the same result.

Both operators aggregate map-side before the shuffle: removing copies is a
partial hash aggregate, and the ``row_number() = 1`` filter becomes a partial
``WindowGroupLimit``.  A grain or record repeated millions of times is
therefore cut to one row per input partition before it is exchanged, so a hot
copy group cannot pile up in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def distinct_records(df: DataFrame) -> DataFrame:
    """Count exact copies once: one row per ``record_id``.

    Rows that share a ``record_id`` are exact copies, so removing duplicate
    rows is the same as keeping one row per id.  Written as ``distinct`` it
    is a hash aggregate on the row itself, and Catalyst can push a later
    filter on any column below it, into the Parquet scan.
    """
    return df.distinct()


def current_rows(
    df: DataFrame,
    grain: Sequence[str],
    order: Sequence[str] = ("loaded_at", "record_id"),
) -> DataFrame:
    """Keep one row per ``grain``: the largest by ``order`` (latest load first).

    NULL is an ordinary grain value here, so rows with a null key merge with
    each other.  Copies of one record collapse as a side effect.
    """
    latest_first = Window.partitionBy(*grain).orderBy(*[F.col(c).desc() for c in order])
    return (
        df.withColumn("_load_rank", F.row_number().over(latest_first))
        .where(F.col("_load_rank") == 1)
        .drop("_load_rank")
    )
