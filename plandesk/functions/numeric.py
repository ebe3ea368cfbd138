"""Numeric helpers that keep evaluation inside Spark's generated code."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_up(col: Column, places: int) -> Column:
    """Round halves away from zero, as the warehouse's reports do.

    Spark's ``round`` rounds the shortest decimal form of a double half up, so
    2.675 becomes 2.68.
    """
    return F.round(col, places)


def ratio_or_null(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` when the denominator is above zero, else NULL."""
    return F.when(denominator > 0, numerator / denominator)


def month_index(year: Column, month: Column) -> Column:
    """A month as a single integer, ``year * 12 + month``, for month arithmetic."""
    return year * 12 + month
