"""Group documents that are copies or near copies of one another.

Documents are distributions over shingles of five words, weighted by how often
each occurs.  ProbMinHash signatures agree in a component with the documents'
probability Jaccard similarity.  Banded signatures propose pairs, exact
similarity decides, and linked documents form a class.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plandesk.llm.components import components
from plandesk.llm.frames import free_name, joinable, kept

SHINGLE_WORDS = 5
#: Texts of 0.8 similarity share at least one of 20 bands of 5 components with
#: probability 0.9996.
BANDS, BAND_ROWS = 20, 5
COMPONENTS = BANDS * BAND_ROWS
#: Components of the finer signatures, of which one bit each is kept.  Comparing
#: more than 2000 makes a method too long for the JVM to compile.
FINE = 1536
#: Standard deviations by which a pair may seem less similar than the threshold.
#: Fine signatures then pass over a pair at the threshold as rarely as the bands do.
DEVIATIONS = 3.5
#: Texts are hashed together up to so many characters and signature components.
CHUNK = 2_000_000

_ODD = np.uint64(0x9E3779B97F4A7C15)
_BYTES = np.random.default_rng(5).integers(1, 1 << 63, 256, dtype="uint64")


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2**64."""
    base = np.full(n, _ODD)
    inverse = np.full(n, np.uint64(pow(int(_ODD), -1, 1 << 64)))
    base[0] = inverse[0] = 1
    return np.cumprod(base), np.cumprod(inverse)


def weighted_shingles(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct shingles of all texts: number of the text, 48-bit hash, share of its text.

    Words are parted by white space; case does not count.  A text of fewer than
    five words is one shingle, and one without words has none.
    """
    words = [text.lower().split() for text in texts]
    counts = np.array([len(w) for w in words])
    data = np.frombuffer("".join(f"{' '.join(w)} " if w else "" for w in words).encode(), dtype="uint8")
    if not len(data):
        return np.empty(0, "int64"), np.empty(0, "uint64"), np.empty(0)
    # Hashes of byte ranges are differences of one running sum.
    powers, inverses = _powers(1 << int(len(data)).bit_length())
    sums = np.concatenate([np.zeros(1, "uint64"), np.cumsum(_BYTES[data] * powers[: len(data)])])
    ends = np.flatnonzero(data == 32)
    starts = np.concatenate([[0], ends[:-1] + 1])
    hashes = _mix((sums[ends] - sums[starts]) * inverses[starts])

    text = np.repeat(np.arange(len(texts)), counts)
    left = np.repeat(np.cumsum(counts), counts) - np.arange(len(hashes))
    total = np.zeros(len(hashes), "uint64")
    for i in range(SHINGLE_WORDS):
        inside = hashes[i:] * (left[: len(hashes) - i] > i)
        total[: len(hashes) - i] += inside * np.uint64(2 * i + 3)
    first = left == counts[text]
    whole = (left >= SHINGLE_WORDS) | first
    text = text[whole]
    keys = (text.astype("uint64") << np.uint64(48)) | (_mix(total[whole]) >> np.uint64(16))
    keys, n = np.unique(keys, return_counts=True)
    text = (keys >> np.uint64(48)).astype("int64")
    return text, keys & np.uint64((1 << 48) - 1), n / np.bincount(text, n, len(texts))[text]


def signatures(texts: list[str], components: int = COMPONENTS) -> np.ndarray:
    """ProbMinHash signatures, one row of 32-bit components per text; 0 for texts without words.

    A shingle's arrivals are a Poisson process with its weight as rate; each
    arrival goes to a random component, which keeps the shingle that came first.
    A shingle stops once it comes later than all its text's components.
    """
    text, shingle, weight = weighted_shingles(texts)
    first = np.full(len(texts) * components, np.inf)
    winner = np.zeros(len(first), "uint64")
    time = np.zeros(len(text))
    arrival = 0
    while len(text):
        arrival += 1
        draw = _mix(shingle + np.uint64(arrival * int(_ODD) % (1 << 64)))
        time = time - np.log1p((draw >> np.uint64(11)) * -(2.0**-53)) / weight
        place = text * components + (_mix(draw) % np.uint64(components)).astype("int64")
        np.minimum.at(first, place, time)
        won = first[place] == time
        winner[place[won]] = shingle[won]
        latest = first.reshape(-1, components).max(axis=1)
        going = time < latest[text]
        text, shingle, weight, time = text[going], shingle[going], weight[going], time[going]
    return _mix(winner).astype("uint32").view("int32").reshape(-1, components)


def similarity(a: str, b: str) -> float:
    """Probability Jaccard similarity of two texts by their shingles.

    It sums 1 / sum_j max(p_j / p_i, q_j / q_i) over the shingles i of both; in
    order of p / q, the inner sum is one of p's from i on and of q's before it.
    """
    text, shingle, weight = weighted_shingles([a, b])
    if not len(text):
        return 0.0
    every, where = np.unique(shingle, return_inverse=True)
    p, q = np.zeros(len(every)), np.zeros(len(every))
    p[where[text == 0]], q[where[text == 1]] = weight[text == 0], weight[text == 1]
    with np.errstate(divide="ignore"):
        ratio = p / q
    order = np.argsort(ratio, kind="stable")
    p, q = p[order], q[order]
    from_here, before = np.cumsum(p[::-1])[::-1], np.cumsum(q) - q
    both = (p > 0) & (q > 0)
    return float((1 / (from_here[both] / p[both] + before[both] / q[both])).sum())


def sketch(texts: DataFrame, fine: bool = False) -> DataFrame:
    """``node`` and ``signature`` of every ``text``; a fine one is an array of 64-bit sets."""

    count = FINE if fine else COMPONENTS

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes = (batch["text"].str.len() + count).cumsum() // CHUNK
            for _, part in batch.groupby(sizes):
                found = signatures(part["text"].tolist(), count)
                if fine:
                    # A shingle that wins several components gives each a bit of its own.
                    own = _mix(found.view("uint32") + np.arange(1, count + 1, dtype="uint64") * _ODD)
                    found = np.packbits((own & np.uint64(1)).astype("uint8"), axis=1).view("int64")
                yield part[["node"]].assign(signature=list(found))

    kind = "long" if fine else "int"
    return texts.select("node", "text").mapInPandas(run, f"node long, signature array<{kind}>")


def texts_of(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """``node`` and ``text`` of each of ``nodes``, once."""
    texts = texts.join(nodes.select("node").distinct(), "node", "leftsemi")
    return kept(texts.groupBy("node").agg(F.first("text").alias("text")))


def verified(pairs: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``) whose texts are at least ``threshold`` similar.

    ``texts`` holds each ``node`` once.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            alike = [similarity(a, b) >= threshold for a, b in zip(batch["text_a"], batch["text_b"])]
            yield batch.loc[alike, ["a", "b"]]

    return (
        pairs.join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
        .join(texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b")
        .mapInPandas(run, "a long, b long")
    )


def labelled(df: DataFrame, found: DataFrame, node: str, label: str) -> DataFrame:
    """``df`` with the component of ``node`` as ``label``; a node without links is its own."""
    named = found.select(F.col("node").alias(node), F.col("component").alias(label))
    return df.join(named, node, "left").withColumn(label, F.coalesce(label, node))


def still_apart(members: DataFrame, found: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Texts apart from the most central one of their bucket, and all that they may be linked to.

    ``own`` is a text's component and ``other`` that of the central text.
    """
    rows = kept(labelled(labelled(members, found, "node", "own"), found, "first", "other"))
    outside = rows.where("own <> other")
    inside = rows.join(outside.select("bucket").distinct(), "bucket", "leftsemi")
    return outside, kept(inside.where("node <> first").select("bucket", "node", "own", "other"))


def likely_pairs(outside: DataFrame, inside: DataFrame, fine: DataFrame, threshold: float) -> DataFrame:
    """Pairs of a bucket in different components whose fine signatures allow for ``threshold``.

    Half of the bits of different components agree.  A pair is formed in one of the
    buckets that it shares; where one of the two is the central text of that bucket,
    the pair has been compared before.
    """
    differ = sum(
        F.bit_count(F.get("a.signature", F.lit(i)).bitwiseXOR(F.get("b.signature", F.lit(i))))
        for i in range(FINE // 64)
    )
    expected = (1 - threshold) / 2
    most = FINE * expected + DEVIATIONS * (FINE * expected * (1 - expected)) ** 0.5
    once = (F.col("b.own") == F.col("b.other")) | (F.col("a.node") < F.col("b.node"))
    shared = F.array_min(F.array_intersect("a.buckets", "b.buckets"))
    return (
        outside.join(fine, "node")
        .alias("a")
        .join(inside.join(fine, "node").alias("b"), "bucket")
        .where((F.col("a.own") != F.col("b.own")) & once & (differ <= most) & (F.col("bucket") == shared))
        .select(F.greatest("a.node", "b.node").alias("a"), F.least("a.node", "b.node").alias("b"))
    )


def duplicate_classes(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``id``, ``node`` and ``class_id`` for every row of ``docs`` (``id``, ``text``).

    ``class_id`` is the smallest id of all texts that links of at least
    ``threshold`` similarity connect.  ``node`` is the text's 64-bit hash; equal
    texts are one node and are compared once.  Texts without words are alike only
    if they are equal; a null text is a class of its own, named by its id.

    Two passes find the links without forming all pairs of a bucket.  First every
    text is compared with the most central one in each of its buckets, which joins
    large groups of near copies.  Then only those that are still apart from that
    text are compared with the others in the bucket, by signatures fine enough to
    leave few pairs for the exact comparison.
    """
    texts = docs.where("text IS NOT NULL").select("id", "text", F.xxhash64("text").alias("node"))
    nodes = kept(sketch(texts).groupBy("node").agg(F.first("signature").alias("signature")))
    worded = nodes.where(F.exists("signature", lambda x: x != 0))
    bands = F.transform(
        F.sequence(F.lit(0), F.lit(BANDS - 1)),
        lambda i: F.xxhash64(i, F.slice("signature", i * BAND_ROWS + 1, BAND_ROWS)),
    )
    buckets = worded.select("node", bands.alias("buckets"))
    banded = buckets.select("node", F.explode("buckets").alias("bucket"))
    sizes = banded.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = kept(banded.join(sizes, "bucket"))
    # The text that most others were made from lies in the largest buckets.
    central = members.groupBy("node").agg(F.sum("n").alias("central"))
    first = members.join(central, "node").groupBy("bucket").agg(F.max_by("node", F.struct("central", "node")).alias("first"))
    members = kept(members.join(first, "bucket"))
    worth = texts_of(members, texts)
    stars = members.where("node <> first").select(F.col("node").alias("a"), F.col("first").alias("b"))
    links = kept(verified(kept(stars.distinct()), worth, threshold))
    found = kept(components(links))
    outside, inside = still_apart(members.where("n > 2").select("bucket", "node", "first"), found)
    some = worth.join(inside.select("node").distinct(), "node", "leftsemi")
    fine = kept(sketch(some, fine=True).join(buckets, "node"))
    more = kept(verified(kept(likely_pairs(outside, inside, fine, threshold)), worth, threshold))
    if not more.isEmpty():
        found = components(links.union(more))
    rows = kept(texts.select("id", "node"))
    smallest = labelled(rows.groupBy("node").agg(F.min("id").alias("id")), found, "node", "component")
    classes = smallest.groupBy("component").agg(F.min("id").alias("class_id"))
    classes = smallest.join(classes, "component").select("node", "class_id")
    return (
        rows.join(classes, "node")
        .select("id", "node", "class_id")
        .unionByName(
            docs.where("text IS NULL").select(
                "id", F.lit(None).cast("long").alias("node"), F.col("id").alias("class_id")
            )
        )
    )


def without_duplicates(docs: DataFrame, id_column: str, text: str, threshold: float = 0.8) -> DataFrame:
    """``docs`` with one document of each class: the one with the smallest id.

    Of several rows with that id, the one whose values hash lowest stays, and of
    equal rows one.  Null texts are kept.
    """
    row = free_name(docs, "_row")
    rows = docs.withColumn(row, F.xxhash64(*docs.columns))
    key = F.struct(F.col(id_column).isNull().alias("no_id"), F.col(id_column).alias("id"), F.col(row).alias("row"))
    classes = duplicate_classes(rows.select(key.alias("id"), F.col(text).alias("text")), threshold)
    whole = (F.count("*") == 1) | F.max(F.col("node").isNull())
    stay = kept(classes.where("id = class_id").groupBy(F.col("id.row").alias(row)).agg(whole.alias("whole")))
    # Texts are moved once; equal rows are few as a rule and are found where they are.
    single = rows.join(stay.where("whole").select(row), row, "leftsemi")
    repeated = rows.join(joinable(stay.where("NOT whole").select(row)), row, "leftsemi").dropDuplicates([row])
    return single.unionByName(repeated).select(*docs.columns)
