"""Write planning tables: typed, partitioned, merged and versioned.

* :func:`write_table` writes a fact partitioned by ``fiscal_year`` (a
  dimension unpartitioned) in replace, append or create-if-absent mode.
* :func:`replace_years` rewrites only the years present in its input
  (dynamic partition overwrite), leaving every other year untouched.
* :func:`upsert_current` merges a load into a current table by grain: the
  latest load wins, so reapplying a load changes nothing.
* :func:`conform_table` types raw rows and splits off rows that fail.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, LongType, StringType, StructField, TimestampType
from pyspark.sql.utils import AnalysisException

from plandesk.operators.current import current_rows
from plandesk.sources.schemas import FACTS, schema
from plandesk.sources.workspace import ensure_checkpoint_dir


def write_table(
    df: DataFrame,
    path: str,
    table: str,
    mode: str = "overwrite",
    partition_by: str | Sequence[str] | None = "fiscal_year",
) -> None:
    """Write ``df`` as ``table`` in its declared column order and types.

    Facts are partitioned by ``partition_by``; ``mode`` is ``overwrite``,
    ``append`` or ``ignore`` (create only if absent).
    """
    typed = df.select(*[F.col(f.name).cast(f.dataType) for f in schema(table).fields])
    writer = typed.write.mode(mode)
    if table in FACTS and partition_by:
        writer = writer.partitionBy(*([partition_by] if isinstance(partition_by, str) else partition_by))
    writer.parquet(path)


def read_written(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a table written by :func:`write_table`, typed as declared."""
    declared = schema(table)
    return spark.read.schema(declared).parquet(path).select(*declared.fieldNames())


def replace_years(df: DataFrame, path: str, table: str, partition_by: str = "fiscal_year") -> None:
    """Replace only the partitions (years) that ``df`` holds; keep all others."""
    typed = df.select(*[F.col(f.name).cast(f.dataType) for f in schema(table).fields])
    (
        typed.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_by)
        .parquet(path)
    )


def replace_partition(df: DataFrame, path: str, table: str, values: dict[str, object]) -> None:
    """Replace the one partition of ``table`` with these ``values`` by ``df``, also when it is empty.

    ``values`` follow the order of the table's partition columns; rows of ``df`` with
    other values are an error in the caller and are left out.
    """
    for column, value in values.items():
        df = df.where(F.col(column) == value)
    typed = df.select(*[F.col(f.name).cast(f.dataType) for f in schema(table).fields if f.name not in values])
    folder = "/".join(f"{column}={value}" for column, value in values.items())
    typed.write.mode("overwrite").parquet(f"{path}/{folder}")


def _exists(spark: SparkSession, path: str, table: str) -> bool:
    try:
        read_written(spark, path, table).schema
        return True
    except AnalysisException:
        return False


def _partition_values(df: DataFrame, column: str) -> list:
    """The distinct values of a partition column (a handful, such as years)."""
    return sorted(r[0] for r in df.select(column).distinct().collect())


def upsert_current(
    spark: SparkSession,
    path: str,
    load: DataFrame,
    table: str,
    grain: Sequence[str],
    partition_by: str = "fiscal_year",
    range_column: str | None = None,
) -> DataFrame:
    """Merge ``load`` into the current table at ``path`` and return the table.

    A load row *wins* its grain when the table has no row for that grain or
    the load row is later (``loaded_at``, then ``record_id``).  Only the
    partitions holding a winning row, or the row it supersedes, are merged
    and replaced, so reapplying a load, or a load of copies, rewrites
    nothing.

    To find the rows a load competes with, the table is read only where the
    load could match: the load's partition values when the partition column
    is part of the grain, or else the load's [min, max] of ``range_column``
    (a grain column such as a week), which Parquet statistics prune.  The
    few partition values and bounds are collected to the driver.  The merged
    partitions are checkpointed to the shared checkpoint folder before the
    overwrite, so the write never reads the files it replaces.
    """
    if not _exists(spark, path, table):
        write_table(current_rows(load, grain), path, table, partition_by=partition_by)
        return read_written(spark, path, table)
    existing = read_written(spark, path, table)
    if partition_by in grain:
        scope = existing.where(F.col(partition_by).isin(_partition_values(load, partition_by)))
    elif range_column is not None:
        low, high = load.agg(F.min(range_column), F.max(range_column)).first()
        scope = existing.where(F.col(range_column).between(low, high))
    else:
        scope = existing
    held = scope.select(
        *[F.col(c).alias(f"_old_{c}") for c in grain],
        F.struct("loaded_at", "record_id").alias("_old_version"),
        F.col(partition_by).alias("_old_part"),
    )
    same_grain = [F.col(c).eqNullSafe(F.col(f"_old_{c}")) for c in grain]
    wins = current_rows(load, grain).join(held, same_grain, "left").where(
        F.col("_old_version").isNull()
        | (F.struct("loaded_at", "record_id") > F.col("_old_version"))
    )
    touched = sorted(
        {
            value
            for row in wins.select(partition_by, "_old_part").distinct().collect()
            for value in row
            if value is not None
        }
    )
    if not touched:
        return existing
    ensure_checkpoint_dir(spark)
    before = existing.where(F.col(partition_by).isin(touched))
    incoming = load.where(F.col(partition_by).isin(touched)).select(*existing.columns)
    merged = current_rows(before.unionByName(incoming), grain).checkpoint()
    replace_years(merged, path, table, partition_by)
    # A partition whose rows all moved elsewhere is not in ``merged``, so the
    # dynamic overwrite leaves it alone; empty it explicitly.
    for value in set(touched) - set(_partition_values(merged, partition_by)):
        empty = spark.createDataFrame([], schema(table)).drop(partition_by)
        empty.write.mode("overwrite").parquet(f"{path}/{partition_by}={value}")
    return read_written(spark, path, table)


_WHOLE_NUMBER = r"^[+-]?[0-9]+\z"
_DECIMAL = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"
_UTC_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})? UTC\z"


def read_text(text: Column, kind: DataType) -> Column:
    """``text`` as a value of ``kind``; NULL if it does not read as one.

    Numbers and times must be written plainly: casting alone would also accept
    ``5d``, ``NaN`` or ``7.0`` as a whole number, and times in the session's zone.
    """
    if isinstance(kind, LongType):
        return F.when(text.rlike(_WHOLE_NUMBER), text).try_cast(kind)
    if isinstance(kind, DoubleType):
        number = F.when(text.rlike(_DECIMAL), text).try_cast(kind)
        return F.when(F.abs(number) < float("inf"), number)
    if isinstance(kind, TimestampType):
        return F.when(text.rlike(_UTC_TIME), F.replace(text, F.lit(" UTC"), F.lit("Z"))).try_cast(kind)
    return text.try_cast(kind)


def classify_rows(df: DataFrame, table: str, no_key: str = "missing_key") -> DataFrame:
    """``df`` with its declared columns typed, a ``reason`` and the ``raw`` values as text.

    Text reads as NULL when it is ``""`` or, for other types than strings, only
    spaces.  ``reason`` is ``no_key`` without the required key, else
    ``bad_value`` when a value does not read as its declared type, else NULL.
    Rows with a reason have no typed values.  Other columns of ``df`` stay.
    """
    declared = schema(table)
    missing = [f.name for f in declared.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"{table} lacks declared columns: {', '.join(missing)}")
    names = declared.fieldNames()
    others = [c for c in df.columns if c not in names]
    raw, typed, reason = (_unused(df, name) for name in ("_raw", "_typed", "_reason"))

    def given(f: StructField) -> Column:
        """The value to read, without what counts as missing."""
        value = F.col(f.name)
        if not isinstance(df.schema[f.name].dataType, StringType):
            return value
        value = value if isinstance(f.dataType, StringType) else F.trim(value)
        return F.when(value != "", value)

    def read(f: StructField) -> Column:
        """The typed value, and whether there was one to read."""
        value = given(f)
        text = isinstance(df.schema[f.name].dataType, StringType)
        as_typed = read_text(value, f.dataType) if text else value.try_cast(f.dataType)
        return F.struct(as_typed.alias("value"), value.isNotNull().alias("given")).alias(f.name)

    # Each step names its results, so that every field is read once and not once per column.
    rows = df.select(
        *others,
        F.struct(*[F.col(name).cast("string").alias(name) for name in names]).alias(raw),
        F.struct(*[read(f) for f in declared.fields]).alias(typed),
    )
    fields = [F.col(typed)[name] for name in names]
    failed = F.exists(F.array(*[f["given"] & f["value"].isNull() for f in fields]), lambda bad: bad)
    rows = rows.withColumn(
        reason, F.when(fields[0]["value"].isNull(), no_key).when(failed, "bad_value")
    )
    return rows.select(
        *others,
        F.col(reason).alias("reason"),
        *[F.when(F.col(reason).isNull(), f["value"]).alias(name) for f, name in zip(fields, names)],
        F.col(raw).alias("raw"),
    )


def _unused(df: DataFrame, name: str) -> str:
    """``name``, lengthened until ``df`` has no such column."""
    while name in df.columns:
        name += "_"
    return name


def conform_table(df: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """Split raw rows into typed rows and rejected ones (see :func:`classify_rows`).

    Returns (accepted, rejected); rejected rows keep their raw values as text
    plus a ``reason``.
    """
    rows = classify_rows(df, table, f"missing_{schema(table).fieldNames()[0]}")
    accepted = rows.where(F.col("reason").isNull()).select(*schema(table).fieldNames())
    return accepted, rows.where(F.col("reason").isNotNull()).select("raw.*", "reason")
