"""Mix sources to target weights by capped water-filling.

Each source gets a share of the mix in proportion to its weight, but never more
than ``max_epochs`` times its own size.  What a clamped source cannot take is
shared among the others by weight, again and again until no target is above
its cap.  A source's target is then met by whole repetitions of all its
documents and one further, partial pass over a seeded random choice of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plandesk.llm.frames import BUCKETS, free_name, joinable, kept

#: Words are runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def water_fill(sources: DataFrame, max_epochs: float, share: float) -> DataFrame:
    """Add ``target`` to ``sources`` (``size``, ``weight``).

    Targets sum to ``share`` of all sizes, or to all caps where those are less.
    One row per source is aggregated in each pass; only sums reach the driver.
    """
    cap = F.col("size") * F.lit(float(max_epochs))
    total = sources.agg(F.sum("size")).first()[0] or 0
    level, clamped = 0.0, -1
    while True:
        over = F.col("weight") * F.lit(level) >= cap
        full, free, count = sources.agg(
            F.sum(F.when(over, cap)), F.sum(F.when(~over, F.col("weight"))), F.count_if(over)
        ).first()
        if count == clamped:
            break
        clamped = count
        if not free:
            level = float("inf")
            break
        level = max(level, (total * share - (full or 0.0)) / free)
    if level == float("inf"):
        return sources.withColumn("target", cap)
    return sources.withColumn("target", F.least(F.col("weight") * F.lit(level), cap))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    identity: list[Column],
    max_epochs: float = 3.0,
    share: float = 1.0,
    seed: int = 17,
    name: str = "mix",
) -> DataFrame:
    """What the mix takes of every row of ``docs``.

    ``weights`` has one positive ``weight`` per ``source`` (null is a source of
    its own; sources without a row are left out of the mix).  ``docs`` keeps its
    columns and gains a struct ``name``: ``size``, ``source_size``, ``target``
    (of its source), ``taken`` (size taken, repeats counted).

    Rows are drawn by a hash of ``seed`` and ``identity``.  A source's extra,
    partial pass takes the rows whose hash lies below a cut, and of the rows at
    the cut just the part that fills the target; equal rows are taken alike.
    The cut is found from sums over hash buckets, then within one bucket, so a
    source may hold any part of the corpus.  An empty table gives an empty mix.
    """
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *identity), 1)
    sized = kept(docs.select(F.col("source"), size.alias("size"), draw.alias("draw")))
    bucket = F.shiftright("draw", 63 - (BUCKETS.bit_length() - 1)).alias("bucket")
    buckets = kept(sized.groupBy("source", bucket).agg(F.sum("size").alias("size")))

    totals = buckets.groupBy("source").agg(F.sum("size").alias("size"))
    w = weights.select(F.col("source").alias("w_source"), F.col("weight").cast("double"))
    sources = kept(totals.join(w, F.col("source").eqNullSafe(F.col("w_source"))).drop("w_source"))
    epochs = F.when(F.col("size") > 0, F.col("target") / F.col("size")).otherwise(0.0)
    plan = water_fill(sources, max_epochs, share).select(
        F.col("source").alias("s_source"),
        F.col("size").alias("source_size"),
        "target",
        F.floor(epochs).alias("whole"),
        F.round(F.col("target") - F.floor(epochs) * F.col("size")).cast("long").alias("part"),
    )
    same = F.col("source").eqNullSafe(F.col("s_source"))

    # The bucket in which each source's partial pass ends.
    upto = Window.partitionBy("source").orderBy("bucket")
    cut_bucket = (
        buckets.withColumn("upto", F.sum("size").over(upto))
        .join(plan, same)
        .where((F.col("upto") >= F.col("part")) & (F.col("upto") - F.col("size") < F.col("part")))
        .select("s_source", "bucket", (F.col("part") - F.col("upto") + F.col("size")).alias("rest"))
    )
    # The row in that bucket: rows of equal draw count as one.
    inside = Window.partitionBy("source").orderBy("draw")
    cut = (
        sized.withColumn("bucket_", bucket)
        .join(cut_bucket, same & (F.col("bucket_") == F.col("bucket")))
        .groupBy("source", "draw", "rest")
        .agg(F.sum("size").alias("size"))
        .withColumn("upto", F.sum("size").over(inside))
        .where((F.col("upto") >= F.col("rest")) & (F.col("upto") - F.col("size") < F.col("rest")))
        .select(
            F.col("source").alias("c_source"),
            F.col("draw").alias("cut"),
            ((F.col("rest") - F.col("upto") + F.col("size")) / F.col("size")).alias("cut_part"),
        )
    )
    plan = kept(
        plan.join(cut, F.col("s_source").eqNullSafe(F.col("c_source")), "left").drop("c_source")
    )

    names = {c: free_name(docs, f"_{c}") for c in plan.columns}
    plan = plan.select(*[F.col(c).alias(n) for c, n in names.items()])
    of = {c: F.col(n) for c, n in names.items()}
    extra = (
        F.when(draw < of["cut"], size)
        .when(draw == of["cut"], F.round(size * of["cut_part"]).cast("long"))
        .otherwise(F.lit(0))
    )
    return docs.join(joinable(plan), docs["source"].eqNullSafe(of["s_source"])).select(
        *[docs[c] for c in docs.columns],
        F.struct(
            size.alias("size"),
            of["source_size"].alias("source_size"),
            of["target"].alias("target"),
            (of["whole"] * size + extra).cast("long").alias("taken"),
        ).alias(name),
    )


def repeating_weights(docs: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """One weight per source of ``docs``: the given ones in turn, by code point, null last."""
    nth = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    turn = F.array(*[F.lit(float(x)) for x in weights])
    sources = docs.select("source").distinct()
    return sources.withColumn("weight", F.get(turn, F.pmod(nth, F.lit(len(weights)))))
