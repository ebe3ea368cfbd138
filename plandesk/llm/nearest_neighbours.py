"""Approximate nearest neighbours by cosine with a hierarchical k-means tree.

Every row lies in one leaf of the tree.  A query visits leaves best bin first:
a priority queue holds the branches not taken, nearest centre first.  How many
leaves it visits is calibrated on queries whose true neighbours are known.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plandesk.llm.frames import kept
from plandesk.llm.vectors import BLOCK, Highest, dealt, matrix, parts, search_in_groups

BRANCHES = 8


def unit(vectors: np.ndarray) -> np.ndarray:
    """``vectors`` scaled to length 1, first by their largest component against overflow."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@dataclass
class Branch:
    """A node of the tree: the centres of its children, or the number of its leaf."""

    leaf: int = -1
    centres: np.ndarray | None = None
    children: list[Branch] = field(default_factory=list)

    def assign(self, points: np.ndarray) -> np.ndarray:
        """The leaf of each point, following the nearest centre at every node."""
        if self.centres is None:
            return np.full(len(points), self.leaf)
        nearest, out = (points @ self.centres.T).argmax(axis=1), np.empty(len(points), dtype=int)
        for i, child in enumerate(self.children):
            if (mine := nearest == i).any():
                out[mine] = child.assign(points[mine])
        return out

    def visit(self, query: np.ndarray) -> Iterator[int]:
        """All leaves, best bin first."""
        waiting, made = [(0.0, 0, self)], 0
        while waiting:
            _, _, node = heapq.heappop(waiting)
            if node.centres is None:
                yield node.leaf
                continue
            for far, child in zip((-(node.centres @ query)).tolist(), node.children):
                made += 1
                heapq.heappush(waiting, (far, made, child))


def grow(points: np.ndarray, leaf_points: float, seed: int = 3) -> tuple[Branch, int]:
    """A tree over unit vectors whose leaves hold about ``leaf_points``, and its number of leaves."""
    draw, leaves = np.random.default_rng(seed), 0

    def node(own: np.ndarray) -> Branch:
        nonlocal leaves
        if len(own) > leaf_points:
            centres = own[draw.choice(len(own), min(BRANCHES, len(own)), replace=False)]
            for _ in range(8):
                nearest = (own @ centres.T).argmax(axis=1)
                sums = np.stack([own[nearest == i].sum(axis=0) for i in range(len(centres))])
                length = np.linalg.norm(sums, axis=1)
                centres = sums[length > 0] / length[length > 0, None]
            nearest = (own @ centres.T).argmax(axis=1)
            filled = np.unique(nearest)
            if len(filled) > 1:  # equal vectors stay together
                return Branch(-1, centres[filled], [node(own[nearest == i]) for i in filled])
        leaves += 1
        return Branch(leaves - 1)

    return node(points), leaves


def nearest_by_cosine(
    rows: DataFrame,
    queries: DataFrame,
    k: int,
    recall: float = 0.97,
    sample_rows: int = 20_000,
    sample_queries: int = 200,
    leaf_rows: int = 512,
) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``id`` and ``score`` (cosine) of each query's nearest rows.

    Both tables have ``id``, ``vector`` (none zero) and ``dim``.  Only vectors of equal
    length are compared, each length by a tree of its own.  A tree is fitted on about
    ``sample_rows`` rows; then every row is put into its leaf.  About ``sample_queries``
    of the queries are compared with all rows, and the leaves of their true neighbours
    tell how many must be visited to find ``recall`` of them.  All queries visit that
    many.  A row with the query's own id does not count; ties go to the smaller id.
    """
    lengths = [row[0] for row in queries.select("dim").distinct().collect()]
    found = [
        _nearest(
            *(df.where(F.col("dim") == length) for df in (rows, queries)),
            k, recall, sample_rows, sample_queries, leaf_rows,
        )
        for length in lengths
    ]
    nothing = queries.where("false").selectExpr("id AS query_id", "id", "0D AS score", "1 AS rank")
    return reduce(DataFrame.unionByName, found, nothing)


def _nearest(
    rows: DataFrame,
    queries: DataFrame,
    k: int,
    recall: float,
    sample_rows: int,
    sample_queries: int,
    leaf_rows: int,
) -> DataFrame:
    """:func:`nearest_by_cosine` for vectors of one length."""
    total, asked = rows.count(), queries.count()
    if not total:
        return queries.where("false").selectExpr("id AS query_id", "id", "0D AS score", "1 AS rank")
    session = rows.sparkSession.sparkContext

    def some(df: DataFrame, number: int, size: int) -> pd.DataFrame:
        draw = F.pmod(F.xxhash64(F.lit(1), "id"), F.lit(1 << 30)) / F.lit(1 << 30)
        return df.where(draw < number / size).select("id", "vector").orderBy("id").toPandas()

    sample = some(rows, sample_rows, total)
    tree, leaves = grow(unit(matrix(sample["vector"])), max(8, len(sample) / total * leaf_rows)) if len(
        sample
    ) else (Branch(0), 1)
    shared_tree = session.broadcast(tree)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.assign(leaf=shared_tree.value.assign(unit(matrix(batch["vector"]))))

    placed = kept(rows.select("id", "vector").mapInPandas(place, "id long, vector array<double>, leaf int"))

    trial = some(queries, sample_queries, asked)
    visits = leaves
    if len(trial):
        shared_trial = session.broadcast((trial["id"].to_numpy(), unit(matrix(trial["vector"]))))

        def true_neighbours(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            ids, vectors = shared_trial.value
            for batch in batches:
                if len(batch):
                    found = cosines(ids, vectors, batch["id"].to_numpy(), unit(matrix(batch["vector"])), k)
                    yield found.merge(batch[["id", "leaf"]].drop_duplicates("id"), on="id")

        best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
        true = (
            placed.mapInPandas(true_neighbours, "query_id long, id long, score double, leaf int")
            .withColumn("rank", F.row_number().over(best))
            .where(F.col("rank") <= k)
            .select("query_id", "leaf")
            .toPandas()
        )
        order = {i: {leaf: n for n, leaf in enumerate(tree.visit(v))} for i, v in zip(*shared_trial.value)}
        needed = sorted(order[q][leaf] + 1 for q, leaf in zip(true["query_id"], true["leaf"]))
        if needed:
            visits = needed[min(len(needed) - 1, math.ceil(recall * len(needed)))]

    # Leaves that follow each other in the tree share a group of at most about BLOCK rows;
    # a larger leaf is spread over several.
    sizes = dict(placed.groupBy("leaf").count().collect())
    ends = np.cumsum([sizes.get(leaf, 0) for leaf in range(leaves)])
    first = (ends - [sizes.get(leaf, 0) for leaf in range(leaves)]) // BLOCK
    last = np.maximum(first, (ends - 1) // BLOCK)
    groups = session.broadcast((first, last))

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first, last = groups.value
        for batch in batches:
            leaf = batch["leaf"].to_numpy()
            spread = batch["draw"].to_numpy() % (last[leaf] - first[leaf] + 1)
            yield batch[["id", "vector", "leaf"]].assign(group=first[leaf] + spread)

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first, last = groups.value
        for batch in batches:
            found = []
            for i, vector in zip(batch["id"], batch["vector"]):
                near: dict[int, list[int]] = {}
                for leaf, _ in zip(shared_tree.value.visit(unit(vector[None])[0]), range(visits)):
                    for group in range(first[leaf], last[leaf] + 1):
                        near.setdefault(group, []).append(leaf)
                found += [(i, vector, leaves, group) for group, leaves in near.items()]
            yield pd.DataFrame(found, columns=["id", "vector", "leaves", "group"])

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"query_id": [], "id": [], "score": []})
        right = right.sort_values("id")
        leaf = right["leaf"].to_numpy()
        turns: dict[int, list[tuple[int, int]]] = {}
        for query, leaves in enumerate(left["leaves"]):
            for turn, number in enumerate(leaves):
                turns.setdefault(number, []).append((turn, query))
        # The leaves that most queries come to first set high marks for the others.
        order = sorted(turns, key=lambda number: sum(turn for turn, _ in turns[number]) / len(turns[number]))
        visited = [(np.array([q for _, q in turns[number]]), np.flatnonzero(leaf == number)) for number in order]
        vectors, near = unit(matrix(left["vector"])), unit(matrix(right["vector"]))
        return cosines(left["id"].to_numpy(), vectors, right["id"].to_numpy(), near, k, visited)

    query_parts = parts(asked)
    draw = F.pmod(F.xxhash64("id"), F.lit(1 << 30)).alias("draw")
    vectors = "id long, vector array<double>"
    filed = placed.select("id", "vector", "leaf", draw).mapInPandas(assign, f"{vectors}, leaf int, group long")
    visiting = queries.select("id", "vector").mapInPandas(visit, f"{vectors}, leaves array<int>, group long")
    return search_in_groups(
        dealt(filed, "row_part", 1, "query_part", query_parts),
        dealt(visiting, "query_part", query_parts, "row_part", 1),
        ["group", "query_part"],
        search,
        k,
        "double",
    )


def cosines(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    points: np.ndarray,
    k: int,
    visited: list[tuple[np.ndarray, np.ndarray]] | None = None,
) -> pd.DataFrame:
    """The ``k`` nearest of ``points`` for each query, without its own id.

    ``visited`` lists which queries (by number) meet which points; without it, all do.
    Matrix products may differ in the last bits between equal points, so they only
    choose, and each score is then summed on its own.
    """
    best, by_id = Highest(len(queries), k), np.argsort(ids, kind="stable")
    ids, points = ids[by_id], points[by_id]
    for asking, met in visited or [(np.arange(len(queries)), np.arange(len(ids)))]:
        for some in np.array_split(asking, math.ceil(len(asking) / 512)):
            scores = np.round(queries[some] @ points[met].T, 12)
            scores[query_ids[some, None] == ids[None, met]] = -np.inf
            best.meet(some, scores, met)
    query, place = np.nonzero(np.isfinite(best.scores))
    top = best.ids[query, place]
    found = np.einsum("nd,nd->n", points[top], queries[query])
    return pd.DataFrame({"query_id": query_ids[query], "id": ids[top], "score": found})
