"""Forecast accuracy by lag kept current as snapshot rows arrive as a stream.

Copies are dropped by ``record_id`` with streaming deduplication, whose state
lives in the query's checkpoint, so a copy delivered again later (or a
batch replayed after a restart) is counted once.  The accuracy sums are a
streaming aggregation in complete mode; each micro-batch overwrites the
small per-version result table, from which the means are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plandesk.sources.schemas import schema

SUMS_SCHEMA = (
    "version_id STRING, lag_months BIGINT, snapshots BIGINT, abs_error_sum DOUBLE, "
    "error_sum DOUBLE, total_actual_units DOUBLE"
)


def accuracy_sums(snapshots: DataFrame, version: DataFrame) -> DataFrame:
    """Additive accuracy sums per lag version (works on a stream or a batch)."""
    lagged = version.where(F.col("version_type") == "ForecastAccuracy").select(
        "version_id", "lag_months"
    )
    err = F.col("forecast_error_pct")
    rows = snapshots.where((F.col("actual_units") > 0) & err.isNotNull()).join(lagged, "version_id")
    return rows.groupBy("version_id", "lag_months").agg(
        F.count("*").alias("snapshots"),
        F.sum(F.abs(err)).alias("abs_error_sum"),
        F.sum(err).alias("error_sum"),
        F.sum("actual_units").alias("total_actual_units"),
    )


def start_snapshot_accuracy_stream(
    spark: SparkSession,
    source: str,
    version: DataFrame,
    location: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start the stream from ``source``; progress and the result live under ``location``."""
    reader = spark.readStream.schema(schema("fact_forecast_snapshot"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source).dropDuplicates(["record_id"])
    sums = accuracy_sums(stream, version)
    result_path = f"{location}/sums"
    writer = (
        sums.writeStream.outputMode("complete")
        .foreachBatch(lambda batch, _epoch: batch.write.mode("overwrite").parquet(result_path))
        .option("checkpointLocation", f"{location}/checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_accuracy(spark: SparkSession, location: str) -> DataFrame:
    """Accuracy per lag version from the sums maintained under ``location``."""
    sums = spark.read.schema(SUMS_SCHEMA).parquet(f"{location}/sums")
    return sums.select(
        "version_id",
        "lag_months",
        "snapshots",
        (F.col("abs_error_sum") / F.col("snapshots")).alias("mape"),
        (F.col("error_sum") / F.col("snapshots")).alias("mean_bias"),
        "total_actual_units",
    )
