"""Streams: restart from saved progress, resent weeks and repeated copies."""

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from plandesk.operators.current import current_rows, distinct_records
from plandesk.sources.schemas import POS_GRAIN
from plandesk.sources.warehouse import read_table
from plandesk.streaming import accuracy_stream, pos_stream


def _same(a, b):
    cols = a.columns
    return a.exceptAll(b.select(*cols)).count() == 0 and b.select(*cols).exceptAll(a).count() == 0


def _write_in_load_order(df, folder, parts):
    """Split ``df`` into ``parts`` files by loaded_at, oldest first."""
    bucket = F.ntile(parts).over(Window.orderBy("loaded_at", "record_id"))
    numbered = df.withColumn("_part", bucket).cache()
    paths = []
    for i in range(1, parts + 1):
        path = f"{folder}/part{i}"
        numbered.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def test_pos_stream_restart_matches_batch(spark, data_dir, scratch):
    pos = read_table(spark, os.path.join(data_dir, "odd"), "fact_pos_weekly")
    staged = _write_in_load_order(pos, f"{scratch}/staged", 3)
    source = f"{scratch}/source"
    os.makedirs(source)
    location = f"{scratch}/stream"

    def deliver(path, name):
        for f in os.listdir(path):
            if f.endswith(".parquet"):
                os.link(os.path.join(path, f), os.path.join(source, f"{name}-{f}"))

    deliver(staged[0], "a")
    deliver(staged[1], "b")
    pos_stream.start_pos_monthly_stream(spark, source, location, max_files_per_trigger=1).awaitTermination()
    # Stop, then more of the feed arrives (late and resent weeks included).
    deliver(staged[2], "c")
    deliver(staged[2], "c-again")
    pos_stream.start_pos_monthly_stream(spark, source, location, max_files_per_trigger=1).awaitTermination()
    expected = pos_stream.monthly_totals(current_rows(pos, POS_GRAIN))
    assert _same(pos_stream.read_monthly(spark, location), expected)


def test_accuracy_stream_counts_copies_once(spark, data_dir, scratch):
    root = os.path.join(data_dir, "odd")
    snaps = read_table(spark, root, "fact_forecast_snapshot")
    version = read_table(spark, root, "dim_version")
    source = f"{scratch}/snap"
    snaps.write.parquet(f"{source}/first")
    snaps.limit(500).write.parquet(f"{source}/again")
    location = f"{scratch}/acc"
    accuracy_stream.start_snapshot_accuracy_stream(
        spark, f"{source}/*", version, location, max_files_per_trigger=2
    ).awaitTermination()
    got = accuracy_stream.read_accuracy(spark, location)
    sums = accuracy_stream.accuracy_sums(distinct_records(snaps), version)
    expected = sums.select(
        "version_id", "lag_months", "snapshots",
        (F.col("abs_error_sum") / F.col("snapshots")).alias("mape"),
        (F.col("error_sum") / F.col("snapshots")).alias("mean_bias"),
        "total_actual_units",
    )
    g = {r.version_id: r for r in got.collect()}
    e = {r.version_id: r for r in expected.collect()}
    assert g.keys() == e.keys()
    for k in e:
        assert g[k].snapshots == e[k].snapshots
        assert abs(g[k].mape - e[k].mape) < 1e-9
