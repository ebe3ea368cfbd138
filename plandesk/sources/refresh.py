"""Reload the planning warehouse from raw tables into typed, versioned tables.

Each table is validated, then written to a new version folder
``{target}/{table}/run={run_id}``.  Only after the write completes is the
version recorded in the manifest (one small file set per record under
``{target}/_manifest``), and readers take
the latest recorded version, so a failed or interrupted load never replaces
a good copy.  A table that cannot be read or lacks a declared column is
recorded as failed and the run goes on with the rest.  Re-running with the
same ``run_id`` skips tables already recorded for that run, so a restart
after a stop reloads only what is missing.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from plandesk.operators import accuracy, exceptions, plan, pos
from plandesk.operators.current import current_rows
from plandesk.sources.schemas import DIMENSIONS, FACTS, GRAINS, schema
from plandesk.sources.tables import read_written, write_table

MANIFEST_SCHEMA = "table_name STRING, run_id STRING, rows_written BIGINT, status STRING, recorded_at TIMESTAMP"

logger = logging.getLogger(__name__)


def _manifest(spark: SparkSession, target: str) -> DataFrame | None:
    try:
        return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{target}/_manifest/*")
    except AnalysisException:
        return None


def _record(spark: SparkSession, target: str, table: str, run_id: str, rows: int, status: str):
    entry = spark.createDataFrame(
        [(table, run_id, rows, status, dt.datetime.now(dt.timezone.utc))], MANIFEST_SCHEMA
    )
    # One folder per record, so concurrent loads never share a commit folder.
    entry.coalesce(1).write.parquet(f"{target}/_manifest/{table}-{run_id}-{uuid.uuid4().hex[:8]}")


def current_versions(spark: SparkSession, target: str) -> dict[str, str]:
    """Folder of the latest good copy of every table under ``target``.

    One aggregate over the manifest; the result has one row per table.
    """
    manifest = _manifest(spark, target)
    if manifest is None:
        return {}
    latest = (
        manifest.where(F.col("status") == "ok")
        .groupBy("table_name")
        .agg(F.max_by("run_id", "recorded_at").alias("run_id"))
        .collect()
    )
    return {r["table_name"]: f"{target}/{r['table_name']}/run={r['run_id']}" for r in latest}


def current_version_path(spark: SparkSession, target: str, table: str) -> str | None:
    """Folder of the latest successfully written copy of ``table``, or None."""
    return current_versions(spark, target).get(table)


def read_current(
    spark: SparkSession, target: str, table: str, versions: dict[str, str] | None = None
) -> DataFrame:
    """The latest good copy of ``table`` under ``target``."""
    path = (versions if versions is not None else current_versions(spark, target)).get(table)
    if path is None:
        raise FileNotFoundError(f"no good copy of {table} under {target}")
    return read_written(spark, path, table)


def _validated(source: Callable[[str], DataFrame], table: str) -> DataFrame:
    df = source(table)
    missing = [n for n in schema(table).fieldNames() if n not in df.columns]
    if missing:
        raise ValueError(f"{table} lacks declared columns: {', '.join(missing)}")
    return df


def publish_views(spark: SparkSession, target: str) -> list[str]:
    """Register the standard views whose tables have loaded; return their names.

    The loaded definitions take the ``v_`` names; the declared variants take
    their operator names.  A view over a table that never loaded is left as it
    was, and named in a warning.
    """
    versions = current_versions(spark, target)

    def t(name: str) -> DataFrame:
        return read_current(spark, target, name, versions)

    def current(name: str) -> DataFrame:
        return current_rows(t(name), GRAINS[name])

    facts = "fact_financial_plan", "fact_pos_weekly", "fact_forecast_snapshot"
    views = {
        "v_demand_plan_summary": lambda: plan.demand_summary(
            current(facts[0]), t("dim_sku"), t("dim_key_account")
        ),
        "demand_summary_named": lambda: plan.demand_summary_named(
            current(facts[0]), t("dim_sku"), t("dim_key_account"), t("dim_division"),
            t("dim_brand"), t("dim_category"), t("dim_channel_type"),
        ),
        "v_forecast_accuracy": lambda: accuracy.accuracy_by_segment(
            t(facts[2]), t("dim_version"), t("dim_sku")
        ),
        "accuracy_detail": lambda: accuracy.accuracy_detail(
            t(facts[2]), t("dim_sku"), t("dim_division"), t("dim_key_account"), t("dim_version")
        ),
        "v_pos_monthly": lambda: pos.pos_monthly(current(facts[1])),
        "pos_monthly_fiscal": lambda: pos.pos_monthly_fiscal(current(facts[1])),
        "v_exception_flags": lambda: exceptions.sku_exception_flags(current(facts[0]), t("dim_sku")),
        "exception_detail": lambda: exceptions.exception_detail(
            current(facts[0]), t("dim_sku"), accuracy.high_error_skus(t(facts[2]))
        ),
    }
    published = []
    for name, define in views.items():
        try:
            define().createOrReplaceTempView(name)
            published.append(name)
        except FileNotFoundError as missing:
            logger.warning("view %s is not published: %s", name, missing)
    return published


def _load_one(
    spark: SparkSession, source: Callable[[str], DataFrame], target: str, table: str, run_id: str
) -> tuple[str, int, str]:
    """Validate, write and record one table; a failure is recorded, not raised."""
    try:
        df = _validated(source, table)
        path = f"{target}/{table}/run={run_id}"
        write_table(df, path, table, mode="overwrite")
        rows = read_written(spark, path, table).count()
        status = "ok"
    except Exception as err:
        # One bad table is recorded and the others still load.
        rows, status = 0, "failed"
        spark.sparkContext.setJobDescription(f"refresh {table} failed: {type(err).__name__}")
    _record(spark, target, table, run_id, rows, status)
    return table, rows, status


def refresh_warehouse(
    spark: SparkSession,
    source: Callable[[str], DataFrame],
    target: str,
    tables: Sequence[str] = DIMENSIONS + FACTS,
    run_id: str | None = None,
    views: bool = True,
    parallelism: int = 4,
) -> DataFrame:
    """Load every table from ``source(name)`` into ``target``; return per-table status.

    Dimensions load first, then facts, then the views; tables of one group
    load concurrently (``parallelism`` Spark jobs at a time).  Rows are
    written as read (copies and restatements kept).  Returns (table_name,
    rows_written, status) with status ``ok`` or ``failed``.
    """
    run_id = run_id or uuid.uuid4().hex[:12]
    manifest = _manifest(spark, target)
    done = {}
    if manifest is not None:
        for row in manifest.where(F.col("run_id") == run_id).collect():
            done[row["table_name"]] = (row["rows_written"], row["status"])
    results = {}
    for group in (DIMENSIONS, FACTS):
        todo = [t for t in tables if t in group]
        for t in todo:
            if t in done and done[t][1] == "ok":
                results[t] = (t, done[t][0], "ok")
        pending = [t for t in todo if t not in results]
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            for table, rows, status in pool.map(
                lambda t: _load_one(spark, source, target, t, run_id), pending
            ):
                results[table] = (table, rows, status)
    if views:
        publish_views(spark, target)
    ordered = [results[t] for t in tables if t in results]
    return spark.createDataFrame(ordered, "table_name STRING, rows_written BIGINT, status STRING")
