"""Cut a corpus into shards of near equal bytes with a k-d tree.

Every split takes the metadata dimension along which a node's documents spread
widest and cuts it at the weighted median of bytes, so a shard holds documents
that are alike in source, language and length.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plandesk.llm.frames import free_name, joinable, kept

#: A place on a dimension: 16 bits of value, 20 of the group's hash, 12 of the
#: row's.  Rows of equal value thus still have a median, and groups stay whole.
VALUE_BITS, GROUP_BITS, ROW_BITS = 16, 20, 12
#: The median is narrowed by this many bits in each pass over the places.
STEP_BITS = 16


def with_rank(docs: DataFrame, column: str, name: str) -> DataFrame:
    """Add as ``name`` the rank of ``column`` among its distinct values; null has rank 0.

    Ranks keep values apart however alike their names are.  ``column`` should have
    few values, such as sources or languages: they are ordered in one task.
    """
    value = free_name(docs, "_value")
    values = docs.where(F.col(column).isNotNull()).select(F.col(column).alias(value)).distinct()
    ranks = kept(values.withColumn(name, F.row_number().over(Window.orderBy(value))))
    found = docs.join(joinable(ranks), F.col(column) == F.col(value), "left").drop(value)
    return found.withColumn(name, F.coalesce(name, F.lit(0)))


def shard_by_kd_tree(
    docs: DataFrame,
    dimensions: list[Column],
    size: Column,
    group: Column,
    target_bytes: int | None = None,
    shards: int | None = None,
    tolerance: float = 0.002,
) -> DataFrame:
    """Add an int column ``shard`` (from 0) to ``docs``, which should be narrow.

    Give ``target_bytes`` per shard or the number of ``shards``.  ``size`` is a
    row's positive weight and ``group`` a 64-bit hash: rows of one group go to
    one shard, except that a group above ``tolerance`` of a shard's bytes is cut
    where a median falls inside it, since shards could not be equal otherwise.
    Null values of a dimension count as smallest.  An empty table stays empty.

    Medians come from byte sums over ever longer prefixes of the places; no
    node's rows are sorted or gathered, however many it has.
    """
    w, g, node, span, places = (free_name(docs, f"_{c}") for c in ("w", "g", "node", "span", "at"))
    values = [f"_v{i}" for i in range(len(dimensions))]
    rows = docs.select(
        F.struct("*").alias("doc"),
        size.cast("long").alias(w),
        F.coalesce(group, F.lit(0)).alias(g),
        F.xxhash64(*docs.columns).alias("row"),
        *[F.coalesce(d.cast("double"), F.lit(-1.0)).alias(v) for d, v in zip(dimensions, values)],
    )
    # A group is placed by the smallest value of its rows on each dimension.
    groups = kept(rows.groupBy(g).agg(F.sum(w).alias("bytes"), *[F.min(v).alias(v) for v in values]))
    total, *ends = groups.agg(F.sum("bytes"), *[f(v) for v in values for f in (F.min, F.max)]).first()
    if not total:
        return docs.withColumn("shard", F.lit(0))
    leaves = shards or max(1, math.ceil(total / target_bytes))

    def place(value: str, low: float, high: float) -> Column:
        scale = ((1 << VALUE_BITS) - 1) / (high - low) if high > low else 0.0
        cell = ((F.col(value) - F.lit(low)) * F.lit(scale)).cast("long")
        large = F.col("bytes") > total / leaves * tolerance
        own = F.when(large, F.col("row").bitwiseAND((1 << ROW_BITS) - 1)).otherwise(F.lit(0))
        own_group = F.shiftleft(F.col(g).bitwiseAND((1 << GROUP_BITS) - 1), ROW_BITS)
        return F.shiftleft(cell, GROUP_BITS + ROW_BITS) + own_group + own

    cells = [place(v, *ends[2 * i : 2 * i + 2]) for i, v in enumerate(values)]
    rows = rows.drop(*values).join(groups, g).select("doc", w, F.array(*cells).alias(places))
    # A node is named by its first shard; its span is the number of shards below it.
    rows = kept(rows.withColumns({node: F.lit(0), span: F.lit(leaves)}))
    for _ in range(math.ceil(math.log2(leaves))):
        cuts = _cuts(rows.select(w, node, span, places).toDF("w", "node", "span", "at"), len(cells))
        left = F.floor(F.col(span) / 2).cast("int")
        right = F.get(F.col(places), F.col("dim")) >= F.col("cut")
        rows = kept(
            rows.join(cuts, rows[node] == cuts["cut_node"], "left").select(
                "doc",
                w,
                places,
                F.when(right, F.col(node) + left).otherwise(F.col(node)).alias(node),
                F.when(right, F.col(span) - left)
                .when(F.col("cut").isNotNull(), left)
                .otherwise(F.col(span))
                .alias(span),
            )
        )
    return rows.select("doc.*", F.col(node).cast("int").alias("shard"))


def _cuts(rows: DataFrame, dimensions: int) -> DataFrame:
    """Where to cut each node of more than one shard: ``cut_node``, ``dim`` and ``cut``.

    ``rows`` has ``w``, ``node``, ``span`` and the places ``at``.
    """
    rows = rows.where("span > 1")
    spread = [F.max(F.get("at", F.lit(i))) - F.min(F.get("at", F.lit(i))) for i in range(dimensions)]
    nodes = (
        rows.groupBy("node", "span")
        .agg(F.sum("w").alias("bytes"), F.array(*spread).alias("spread"))
        .select(
            F.col("node").alias("cut_node"),
            (F.array_position("spread", F.array_max("spread")) - 1).cast("int").alias("dim"),
            (F.col("bytes") * F.floor(F.col("span") / 2) / F.col("span")).alias("want"),
            F.lit(0).cast("long").alias("prefix"),
        )
    )
    place = F.get("at", F.col("dim"))
    upto = Window.partitionBy("cut_node").orderBy("next")
    bits = VALUE_BITS + GROUP_BITS + ROW_BITS
    while bits > 0:
        step = min(STEP_BITS, bits)
        bits -= step
        nodes = kept(
            rows.join(nodes, F.col("node") == F.col("cut_node"))
            .where(F.shiftright(place, bits + step) == F.col("prefix"))
            .groupBy("cut_node", "dim", "want", F.shiftright(place, bits).alias("next"))
            .agg(F.sum("w").alias("bytes"))
            .withColumn("upto", F.sum("bytes").over(upto))
            .where((F.col("upto") >= F.col("want")) & (F.col("upto") - F.col("bytes") < F.col("want")))
            .select(
                "cut_node",
                "dim",
                (F.col("want") - F.col("upto") + F.col("bytes")).alias("want"),
                F.col("next").alias("prefix"),
                "bytes",
            )
        )
    # The last place goes to the side that it leaves nearer to the median.
    nearer = (F.col("want") * 2 >= F.col("bytes")).cast("long")
    return nodes.select("cut_node", "dim", (F.col("prefix") + nearer).alias("cut"))
