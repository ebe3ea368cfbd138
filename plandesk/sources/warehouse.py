"""Read the planning warehouse from a root location.

Each table lives at ``{root}/{table}.parquet`` (a file or a directory of
files, partitioned or not).  The reader is lazy: nothing is scanned until an
action runs, and Catalyst prunes columns and pushes filters into each scan.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from plandesk.operators.current import current_rows, distinct_records
from plandesk.sources.schemas import GRAINS, TABLES, schema


def table_path(root: str, table: str, path_format: str = "{root}/{table}.parquet") -> str:
    """Location of ``table`` under ``root``."""
    return path_format.format(root=root.rstrip("/"), table=table)


def read_table(
    spark: SparkSession, root: str, table: str, path_format: str = "{root}/{table}.parquet"
) -> DataFrame:
    """Read one warehouse table as stored, with its declared schema.

    Giving the schema up front spares Spark from opening file footers to
    infer it, which matters when a table has many thousands of files.
    """
    if table not in TABLES:
        raise KeyError(f"unknown table {table!r}")
    return spark.read.schema(schema(table)).parquet(table_path(root, table, path_format))


@dataclass(frozen=True)
class Warehouse:
    """The planning tables under one root, with their merged current views.

    No table carries a broadcast hint.  The optimizer broadcasts a dimension
    only when its estimated size (from the files, after column pruning) is
    under ``spark.sql.autoBroadcastJoinThreshold``, and adaptive execution
    re-checks the real size at run time; a dimension above the threshold is
    joined by a sort-merge join instead.  Hierarchy, account and version
    tables stay far below it, while ``dim_sku`` and ``dim_promotion``, which
    grow with the catalogue, fall back safely when they outgrow it.
    """

    spark: SparkSession
    root: str
    path_format: str = "{root}/{table}.parquet"

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name, self.path_format)

    # Facts as loaded.
    @cached_property
    def plan(self) -> DataFrame:
        return self.table("fact_financial_plan")

    @cached_property
    def pos(self) -> DataFrame:
        return self.table("fact_pos_weekly")

    @cached_property
    def snapshots(self) -> DataFrame:
        return self.table("fact_forecast_snapshot")

    # Facts merged to their current rows.
    @cached_property
    def current_plan(self) -> DataFrame:
        """One row per plan grain: the latest load, ties to the largest record_id."""
        return current_rows(self.plan, GRAINS["fact_financial_plan"])

    @cached_property
    def current_pos(self) -> DataFrame:
        """One row per SKU, account and week: the latest load."""
        return current_rows(self.pos, GRAINS["fact_pos_weekly"])

    @cached_property
    def distinct_snapshots(self) -> DataFrame:
        """Snapshot rows with exact copies (same record_id) counted once."""
        return distinct_records(self.snapshots)

    # Dimensions.
    @cached_property
    def sku(self) -> DataFrame:
        return self.table("dim_sku")

    @cached_property
    def account(self) -> DataFrame:
        return self.table("dim_key_account")

    @cached_property
    def version(self) -> DataFrame:
        return self.table("dim_version")

    @cached_property
    def division(self) -> DataFrame:
        return self.table("dim_division")

    @cached_property
    def brand(self) -> DataFrame:
        return self.table("dim_brand")

    @cached_property
    def category(self) -> DataFrame:
        return self.table("dim_category")

    @cached_property
    def channel_type(self) -> DataFrame:
        return self.table("dim_channel_type")

    @cached_property
    def market(self) -> DataFrame:
        return self.table("dim_market")

    @cached_property
    def promotion(self) -> DataFrame:
        return self.table("dim_promotion")

    # The planners' demand drivers.
    @cached_property
    def demand_drivers(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Monthly units by account, month multipliers by category and yearly growth by division."""
        return self.table("account_base"), self.table("seasonality"), self.table("division_growth")
