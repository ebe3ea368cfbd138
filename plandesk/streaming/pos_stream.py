"""Monthly POS totals kept current from the weekly feed read as a stream.

Each micro-batch is merged into a *current POS* table by grain (SKU,
account, week), partitioned by fiscal year: the latest ``loaded_at`` wins,
ties to the largest ``record_id``.  A resent week therefore replaces its earlier value, and a
late week updates its own month.  The merge is idempotent, so a batch that
is replayed after a failure (Structured Streaming replays the last
uncommitted epoch from its checkpoint) changes nothing.

After the merge, the months of the calendar years the batch touched are
recomputed from the current table and replace those years in the *monthly*
table; the other years stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plandesk.sources import tables
from plandesk.sources.schemas import POS_GRAIN, schema

MONTHLY_SCHEMA = (
    "sku_id STRING, key_account_id STRING, calendar_year BIGINT, calendar_month BIGINT, "
    "pos_units DOUBLE, pos_dollars DOUBLE, weeks BIGINT"
)


def monthly_totals(current_pos: DataFrame) -> DataFrame:
    """Sums of current POS rows per SKU, account and calendar month of the Monday."""
    return current_pos.groupBy(
        "sku_id",
        "key_account_id",
        F.year("date_id").cast("bigint").alias("calendar_year"),
        F.month("date_id").cast("bigint").alias("calendar_month"),
    ).agg(
        F.sum("pos_units").alias("pos_units"),
        F.sum("pos_dollars").alias("pos_dollars"),
        F.count("*").alias("weeks"),
    )


def merge_batch(spark: SparkSession, batch: DataFrame, current_path: str, monthly_path: str):
    """Merge one micro-batch into the current table, then refresh the touched years."""
    if batch.isEmpty():
        return
    current = tables.upsert_current(
        spark,
        current_path,
        batch,
        "fact_pos_weekly",
        POS_GRAIN,
        partition_by="fiscal_year",
        range_column="date_id",
    )
    # The few calendar years the batch touches; the date range prunes files.
    years = sorted(r[0] for r in batch.select(F.year("date_id")).distinct().collect())
    span = F.col("date_id").between(
        F.lit(f"{years[0]}-01-01").cast("date"), F.lit(f"{years[-1]}-12-31").cast("date")
    )
    rows = current.where(span & F.year("date_id").isin(years))
    (
        monthly_totals(rows)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("calendar_year")
        .parquet(monthly_path)
    )


def start_pos_monthly_stream(
    spark: SparkSession,
    source: str,
    location: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start the stream from ``source`` (POS files); state and tables live under ``location``.

    ``location`` holds the checkpoint (progress), the current POS table and
    the monthly table.  With ``available_now`` the query processes what is
    there and stops; restarting with the same ``location`` resumes from the
    saved progress.
    """
    reader = spark.readStream.schema(schema("fact_pos_weekly"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source)
    current_path, monthly_path = f"{location}/current_pos", f"{location}/monthly"
    writer = stream.writeStream.foreachBatch(
        lambda batch, _epoch: merge_batch(spark, batch, current_path, monthly_path)
    ).option("checkpointLocation", f"{location}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_monthly(spark: SparkSession, location: str) -> DataFrame:
    """The monthly totals maintained by the stream under ``location``."""
    monthly = spark.read.schema(MONTHLY_SCHEMA).parquet(f"{location}/monthly")
    return monthly.select(
        "sku_id",
        "key_account_id",
        "calendar_year",
        "calendar_month",
        "pos_units",
        "pos_dollars",
        "weeks",
    )
