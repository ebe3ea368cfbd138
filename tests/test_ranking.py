from pyspark.sql import functions as F

from plandesk.operators._common import ranked_top, running_total


def _brute_ranks(rows):
    """1-based ranks by units descending (nulls last), then id, computed in Python."""
    ordered = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))
    return {r[0]: i + 1 for i, r in enumerate(ordered)}


def test_full_numbering_matches_brute_force(spark):
    rows = [(f"S{i:03d}", float(i % 7) if i % 11 else None) for i in range(200)]
    rows += [("DUP-A", 3.0), ("DUP-B", 3.0)]
    df = spark.createDataFrame(rows, "sku_id string, units double").repartition(5)
    order = [F.col("units").desc_nulls_last(), F.col("sku_id")]
    got = {r["sku_id"]: r["rank"] for r in ranked_top(df, order, None).collect()}
    assert got == _brute_ranks(rows)


def test_full_numbering_with_more_partitions_than_rows(spark):
    rows = [("B", 2.0), ("A", 2.0), ("C", 5.0)]
    df = spark.createDataFrame(rows, "sku_id string, units double").repartition(16)
    order = [F.col("units").desc(), F.col("sku_id")]
    got = {r["sku_id"]: r["rank"] for r in ranked_top(df, order, None).collect()}
    assert got == {"C": 1, "A": 2, "B": 3}


def test_full_numbering_of_nothing(spark):
    df = spark.createDataFrame([], "sku_id string, units double")
    out = ranked_top(df, [F.col("units").desc(), F.col("sku_id")], None)
    assert out.columns == ["sku_id", "units", "rank"]
    assert out.count() == 0


def test_cut_and_full_numbering_agree(spark):
    rows = [(f"S{i:02d}", float((i * 37) % 13)) for i in range(60)]
    df = spark.createDataFrame(rows, "sku_id string, units double")
    order = [F.col("units").desc(), F.col("sku_id")]
    full = {r["sku_id"]: r["rank"] for r in ranked_top(df, order, None).collect()}
    cut = {r["sku_id"]: r["rank"] for r in ranked_top(df, order, 10).collect()}
    assert cut == {k: v for k, v in full.items() if v <= 10}


def test_running_total_matches_brute_force(spark):
    rows = [(f"S{i:03d}", float((i * 31) % 17) if i % 13 else None) for i in range(300)]
    df = spark.createDataFrame(rows, "sku_id string, units double").repartition(7)
    order = [F.col("units").desc_nulls_last(), F.col("sku_id")]
    got = {r["sku_id"]: (r["rank"], r["running_total"]) for r in running_total(df, order, "units").collect()}
    ranks = _brute_ranks(rows)
    by_rank = sorted(rows, key=lambda r: ranks[r[0]])
    total = 0.0
    for sku, units in by_rank:
        total += units or 0.0
        assert got[sku][0] == ranks[sku]
        assert abs(got[sku][1] - total) < 1e-9
