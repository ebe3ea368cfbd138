"""SKU segmentation: ABC by share of volume, XYZ by variability of monthly demand.

ABC ranks SKUs by sell-in over a trailing window and cuts the cumulative
share of volume: the few SKUs that carry most of the volume (A) get the
closest planning attention.  XYZ measures how steady each SKU's monthly
demand is (coefficient of variation): X is steady and forecastable, Z is
erratic.  Together they decide where statistical forecasts can be trusted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plandesk.functions.numeric import month_index
from plandesk.operators._common import running_total

# Class limits on cumulative volume share (ABC) and on the coefficient of
# variation of monthly demand (XYZ).
ABC_LIMITS = (0.80, 0.95)
XYZ_LIMITS = (0.5, 1.0)


def abc_xyz_segments(
    plan: DataFrame,
    as_of: tuple[int, int],
    months: int = 12,
    version_id: str = "LATEST_EST",
    abc_limits: tuple[float, float] = ABC_LIMITS,
    xyz_limits: tuple[float, float] = XYZ_LIMITS,
) -> DataFrame:
    """ABC and XYZ class of every SKU that sold in the ``months`` months to ``as_of``.

    ``plan`` holds current plan rows; sell-in of ``version_id`` counts over
    all accounts (NULL sell-in skipped), for the months ``as_of`` = (year,
    month) and the ``months - 1`` before it.  Per SKU with positive volume:

    * ``units`` and ``share`` of all such SKUs' volume; ``rank`` by units
      descending, then ``sku_id``; ``cumulative_share`` through the SKU;
    * ``abc_class``: 'A' while the share *before* the SKU is under the first
      limit, 'B' under the second, else 'C' (so the top SKU is always A);
    * ``cv``: population standard deviation over mean of the SKU's monthly
      sell-in across all ``months`` months, a month without sell-in counting
      as 0; ``xyz_class``: 'X' up to the first limit, 'Y' up to the second,
      else 'Z'.

    Sell-in is summed per SKU and month first (partial aggregates), then per
    SKU; the cumulative share is a distributed running total, so neither the
    catalogue nor one large SKU meets a single task.
    """
    end = as_of[0] * 12 + as_of[1]
    t = month_index(F.col("fiscal_year"), F.col("fiscal_month"))
    by_month = (
        plan.where(
            (F.col("version_id") == version_id)
            & F.col("sell_in_units").isNotNull()
            & F.col("fiscal_month").between(1, 12)
            & t.between(end - months + 1, end)
        )
        .groupBy("sku_id", "fiscal_year", "fiscal_month")
        .agg(F.sum("sell_in_units").alias("_units"))
    )
    per_sku = (
        by_month.groupBy("sku_id")
        .agg(F.sum("_units").alias("units"), F.sum(F.col("_units") * F.col("_units")).alias("_squares"))
        .where(F.col("units") > 0)
    )
    mean = F.col("units") / F.lit(float(months))
    variance = F.greatest(F.col("_squares") / F.lit(float(months)) - mean * mean, F.lit(0.0))
    with_cv = per_sku.select("sku_id", "units", (F.sqrt(variance) / mean).alias("cv"))
    ranked = running_total(
        with_cv,
        [F.col("units").desc(), F.col("sku_id")],
        "units",
        name="_through",
        rank="rank",
        total="_total",
    )
    share = F.col("units") / F.col("_total")
    cumulative = F.col("_through") / F.col("_total")
    before = cumulative - share
    abc = (
        F.when(before < abc_limits[0], F.lit("A"))
        .when(before < abc_limits[1], F.lit("B"))
        .otherwise(F.lit("C"))
    )
    xyz = (
        F.when(F.col("cv") <= xyz_limits[0], F.lit("X"))
        .when(F.col("cv") <= xyz_limits[1], F.lit("Y"))
        .otherwise(F.lit("Z"))
    )
    return ranked.select(
        "sku_id",
        "units",
        share.alias("share"),
        "rank",
        cumulative.alias("cumulative_share"),
        abc.alias("abc_class"),
        "cv",
        xyz.alias("xyz_class"),
    )
