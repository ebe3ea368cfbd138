"""Small DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plandesk.sources.warehouse import table_path
from plandesk.sources.workspace import ensure_checkpoint_dir, new_location

#: Groups are numbered through this many hash buckets, so that a group holding
#: a third of all rows is spread over that many windows.
BUCKETS = 1024


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(root, table))


def kept(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, cut off from its lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as compressed Parquet in the shared folder, and read again."""
    path = new_location(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def joinable(df: DataFrame, limit: int = 50_000) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``limit`` (narrow) rows, else as it is."""
    return F.broadcast(df) if df.limit(limit + 1).count() <= limit else df


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` is called that in any case."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def number_rows(df: DataFrame, group: str, order: Sequence[Column], name: str) -> DataFrame:
    """Number the rows of each ``group`` from 0 without gaps.

    ``group`` must not be null.  A window per group would sort a large group in
    one task; here each group is cut into hash buckets of ``order``, a bucket
    starts where the ones before it end, and only buckets are sorted.
    """
    bucket = free_name(df, "_bucket")
    first = free_name(df, "_first")
    df = df.withColumn(bucket, F.pmod(F.xxhash64(*order), F.lit(BUCKETS)))
    rows = df.groupBy(group, bucket).agg(F.count("*").alias(first))
    before = Window.partitionBy(group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.withColumn(first, F.coalesce(F.sum(first).over(before), F.lit(0)))
    within = Window.partitionBy(group, bucket).orderBy(*order)
    return (
        df.join(starts, [group, bucket])
        .withColumn(name, (F.row_number().over(within) - 1 + F.col(first)).cast("long"))
        .drop(bucket, first)
    )
