"""Newest stock position of every SKU and account, kept current from the weekly POS stream.

The stream's state holds one value per pair: its newest week with the figures of that
week.  The newest is a plain maximum (date, then load, then record), so arrival order,
batch cuts, copies and late weeks cannot change the outcome.  Each micro-batch writes
the pairs that changed to a folder of its own epoch; a batch that is replayed after a
restart writes that folder again.  Use the RocksDB state store where pairs are many.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plandesk.sources.schemas import schema

PAIR = ("sku_id", "key_account_id")
#: What makes a row the newest of its pair, in this order, and what is kept of it.
NEWNESS = ("date_id", "loaded_at", "record_id")
FIGURES = ("pos_units", "inventory_on_hand_units", "weeks_of_supply")
#: Below this many weeks of supply a pair risks running out.
RISK_WEEKS = 4


def newest_positions(pos: DataFrame) -> DataFrame:
    """One row per pair with its ``newest`` week (works on a stream or a batch)."""
    return pos.groupBy(*PAIR).agg(F.max(F.struct(*NEWNESS, *FIGURES)).alias("newest"))


def start_stock_position_stream(
    spark: SparkSession,
    source: str,
    location: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start the stream from ``source`` (POS files); progress and changes live under ``location``.

    Restarting with the same ``location`` resumes from the saved progress.
    """
    declared = schema("fact_pos_weekly")
    reader = spark.readStream.schema(declared)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    none = newest_positions(spark.createDataFrame([], declared))
    none.write.mode("ignore").parquet(f"{location}/changes/epoch=-1")
    writer = (
        newest_positions(reader.parquet(source))
        .writeStream.outputMode("update")
        .foreachBatch(
            lambda batch, epoch: batch.write.mode("overwrite").parquet(f"{location}/changes/epoch={epoch}")
        )
        .option("checkpointLocation", f"{location}/checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_positions(spark: SparkSession, location: str) -> DataFrame:
    """The newest position of every pair, and whether its stock is at risk."""
    changes = spark.read.parquet(f"{location}/changes")
    newest = changes.groupBy(*PAIR).agg(F.max("newest").alias("newest"))
    risk = F.coalesce(F.col("newest.weeks_of_supply") < RISK_WEEKS, F.lit(False))
    return newest.select(*PAIR, "newest.date_id", *[f"newest.{name}" for name in FIGURES], risk.alias("stock_risk"))
