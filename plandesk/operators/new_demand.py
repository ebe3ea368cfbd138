"""Forecast SKUs without history from how existing SKUs sell.

A forecast is a level times a shape.  The level is what the best comparable SKU sells
per account and month.  The shape, learned across all existing SKUs, says how account,
season, time since launch and yearly growth move sales around a SKU's own level.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plandesk.functions.numeric import month_index, round_half_up

KEY = ("sku_id", "key_account_id", "fiscal_year", "fiscal_month")
#: Groups that sell alike: seasons differ by category, and launches by division.
TRAITS = {
    "account": ["key_account_id"],
    "season": ["category_id", "fiscal_month"],
    "launch": ["division_id", "months_on_sale"],
}
#: Steps of the time on sale, by their first month; later months are alike.
STEPS = (0, 1, 3, 6, 12)


def describe(plan: DataFrame, sku: DataFrame) -> DataFrame:
    """Plan rows with the traits of their SKU, account and month; unknown values are traits too."""
    age = month_index(F.col("fiscal_year"), F.col("fiscal_month")) - month_index(
        F.year("launch_date"), F.month("launch_date")
    )
    step = F.when(age < 0, "before")
    for first in reversed(STEPS):
        step = step.when(age >= first, str(first))
    master = sku.select("sku_id", "category_id", "division_id", "launch_date")
    rows = plan.join(master, "sku_id").withColumn("months_on_sale", step)

    def trait(parts: list[str]) -> Column:
        return F.concat_ws("/", *[F.coalesce(F.col(part).cast("string"), F.lit("?")) for part in parts])

    return rows.select(
        *plan.columns,
        *[trait(parts).alias(name) for name, parts in TRAITS.items()],
        F.col("fiscal_year").cast("double").alias("year"),
    )


def comparable_level(new: DataFrame, old: DataFrame, averages: DataFrame) -> DataFrame:
    """``sku_id`` and ``level`` of new SKUs: the highest average of existing ones alike.

    Alike are SKUs of the subcategory; where there are none, the mean of the category,
    of the division or of all SKUs serves instead.
    """
    levels = old.join(averages, "sku_id")
    everyone = levels.agg(F.avg("average").alias("level_of_all"))
    found = new
    for group, best in (("subcategory_id", F.max), ("category_id", F.avg), ("division_id", F.avg)):
        own = levels.where(F.col(group).isNotNull() & (F.col("average") > 0)).groupBy(group)
        found = found.join(own.agg(best("average").alias(f"level_of_{group}")), group, "left")
    choices = ["level_of_subcategory_id", "level_of_category_id", "level_of_division_id"]
    return found.select("sku_id", F.coalesce(*choices, everyone.scalar(), F.lit(0.0)).alias("level"))


def new_sku_forecast(plan: DataFrame, sku: DataFrame, penalty: float = 0.01) -> DataFrame:
    """Units per account and month of every new SKU in ``plan``.

    New SKUs have ``is_new_sku`` true, existing ones false.  Only their master data, the
    account and the month are used of new SKUs, none of their figures.  The shape is a
    ridge regression of log units relative to the SKU's average, fitted in one pass;
    traits that no existing SKU has weigh nothing.  Without existing sales forecasts are 0.
    """
    plan = plan.where(F.col("key_account_id").isNotNull()).select(*KEY, "sell_in_units")
    old, new = sku.where(~F.col("is_new_sku")), sku.where("is_new_sku")
    sold = plan.where("sell_in_units is not null").join(old.select("sku_id"), "sku_id", "left_semi")
    averages = sold.groupBy("sku_id").agg(F.avg("sell_in_units").alias("average"))
    known = describe(sold.join(averages, "sku_id").where("sell_in_units > 0 and average > 0"), sku)
    known = known.withColumn("label", F.log(F.col("sell_in_units") / F.col("average")))
    wanted = plan.drop("sell_in_units").join(comparable_level(new, old, averages), "sku_id")
    if known.isEmpty():
        return wanted.select(*KEY, F.lit(0.0).alias("forecast_units"))
    traits = [*TRAITS]
    places, flags = ([f"{name}_{end}" for name in traits] for end in ("place", "flags"))
    steps = [
        StringIndexer(inputCols=traits, outputCols=places, handleInvalid="keep"),
        OneHotEncoder(inputCols=places, outputCols=flags, handleInvalid="keep"),
        VectorAssembler(inputCols=[*flags, "year"], outputCol="features"),
        LinearRegression(solver="normal", regParam=penalty),
    ]
    model = Pipeline(stages=steps).fit(known)
    units = F.col("level") * F.exp("prediction")
    return model.transform(describe(wanted, sku)).select(*KEY, round_half_up(units, 1).alias("forecast_units"))
