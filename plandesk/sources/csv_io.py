"""The warehouse's CSV dialect: read and write planning tables as text files.

The dialect is UTF-8 with a header line, commas, CRLF line ends and quotes
doubled inside quoted values.  Booleans are ``True``/``False``, dates are ISO,
a missing value is an empty field, and timestamps are UTC wall times followed
by `` UTC`` (``2026-06-16 00:00:00 UTC``); a timestamp with fractional
seconds keeps them (``2026-06-16 00:00:00.250000 UTC``) so that files read
back to the same instants.

Readers never infer types: dimensions read every column as text, and facts
read with their declared schema.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plandesk.sources.schemas import schema

_DIALECT = {"header": "true", "sep": ",", "quote": '"', "escape": '"', "encoding": "UTF-8"}
TIMESTAMP_PATTERN = "yyyy-MM-dd HH:mm:ss[.SSSSSS] z"


def _utc_text(ts) -> F.Column:
    """A timestamp as its UTC wall time in the dialect's text form."""
    # Counting from a wall time without a zone skips no hour when clocks change.
    micros = F.unix_micros(ts)
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    whole = (epoch + F.make_dt_interval(secs=F.floor(micros / 1_000_000).cast("decimal(18,6)"))).cast("string")
    fraction = F.pmod(micros, F.lit(1_000_000))
    return F.concat(
        whole,
        F.when(fraction == 0, F.lit("")).otherwise(
            F.concat(F.lit("."), F.lpad(fraction.cast("string"), 6, "0"))
        ),
        F.lit(" UTC"),
    )


def to_dialect_text(df: DataFrame) -> DataFrame:
    """Render booleans and timestamps the way the dialect spells them."""
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, T.BooleanType):
            c = F.when(c, F.lit("True")).when(~c, F.lit("False"))
        elif isinstance(field.dataType, T.TimestampType):
            c = _utc_text(c)
        elif isinstance(field.dataType, T.StringType):
            broken = F.raise_error(F.lit(f"{field.name} holds a line break, which the dialect cannot write"))
            c = F.when(c.rlike(r"[\r\n]"), broken.cast("string")).otherwise(c)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def write_csv(
    df: DataFrame,
    path: str,
    split_by: str | None = None,
    mode: str = "errorifexists",
) -> bool:
    """Write ``df`` as dialect CSV under ``path``; one file set per ``split_by`` value.

    Every file has a header.  With ``split_by`` the rows go to one
    sub-folder per value, and the files still hold that column: Spark drops
    partition columns from the files, so a copy of it names the folders.
    An empty input writes nothing and returns False.
    """
    if df.isEmpty():
        return False
    text = to_dialect_text(df)
    writer_df = text
    writer = None
    if split_by is not None:
        writer_df = text.withColumn(f"{split_by}_part", F.col(split_by))
        writer = writer_df.write.partitionBy(f"{split_by}_part")
    else:
        writer = writer_df.write
    (
        writer.mode(mode)
        .options(**_DIALECT)
        .option("lineSep", "\r\n")
        .option("nullValue", "")
        .option("emptyValue", '""')
        # Spark trims values on write by default; the dialect keeps them exact.
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
    return True


def load_dimension_csv(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read dimension CSV the way the warehouse loads dimensions.

    Every column is text, named by the header; values keep their exact text
    (spaces, case, non-ASCII letters) and an empty field becomes the empty
    string, never NULL.
    """
    df = (
        spark.read.options(**_DIALECT)
        .option("inferSchema", "false")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(paths)
    )
    return df.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in df.columns])


def load_fact_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    table: str,
    on_bad_line: str = "fail",
) -> DataFrame:
    """Read fact CSV with the table's declared schema; empty fields become NULL.

    ``on_bad_line="fail"`` stops the job at the first line that does not fit
    the schema.  ``"keep_aside"`` instead returns the rows with an extra
    ``_bad_line`` column holding the raw text of a line that failed (NULL
    for good lines), for the caller to route to quarantine.
    """
    declared = schema(table)
    reader = (
        spark.read.options(**_DIALECT)
        .option("timestampFormat", TIMESTAMP_PATTERN)
        .option("dateFormat", "yyyy-MM-dd")
        # Only an unquoted empty field is missing; no field can hold this text.
        .option("nullValue", "\r\n")
    )
    if on_bad_line == "fail":
        return reader.option("mode", "FAILFAST").schema(declared).csv(paths)
    if on_bad_line == "keep_aside":
        with_bad = T.StructType([*declared.fields, T.StructField("_bad_line", T.StringType())])
        return (
            reader.option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", "_bad_line")
            .schema(with_bad)
            .csv(paths)
        )
    raise ValueError("on_bad_line must be 'fail' or 'keep_aside'")
