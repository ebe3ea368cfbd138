"""Exact search for the highest inner products with two cover trees.

Queries and rows are both indexed by cover trees.  A pair of nodes is dropped
when no inner product within their covering radii can reach the worst k-th
score of the queries below the query node.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from plandesk.llm.vectors import Highest, dealt, matrix, parts, search_in_groups

#: Most points of a leaf.  Two leaves meet in one matrix product, which is far cheaper than
#: many small ones, and vectors without clusters can't be told apart by radii anyway.
LEAF = 1024
CHILDREN = 12


@dataclass
class Node:
    """Points ``start`` to ``end`` of a tree, all within ``radius`` of ``centre``."""

    start: int
    end: int
    centre: np.ndarray
    radius: float
    children: list[Node] = field(default_factory=list)

    def __post_init__(self) -> None:
        self.norm = float(np.linalg.norm(self.centre))


def cover_tree(points: np.ndarray) -> tuple[Node, np.ndarray]:
    """The tree's root, and the order in which its nodes number the points.

    A node's children are centred on points chosen one after another, each the
    farthest from those before, until they cover the node within half its radius
    or there are ``CHILDREN``; every point goes to its nearest centre.
    """
    order = np.arange(len(points))

    def grow(start: int, end: int, centre: np.ndarray) -> Node:
        own = points[order[start:end]]
        away = np.linalg.norm(own - centre, axis=1)
        node = Node(start, end, centre, float(away.max()))
        if end - start <= LEAF or node.radius == 0:
            return node
        nearest, child = away, np.zeros(end - start, dtype=int)
        centres = [centre]
        while len(centres) < CHILDREN and nearest.max() > node.radius / 2:
            centres.append(own[int(nearest.argmax())])
            distance = np.linalg.norm(own - centres[-1], axis=1)
            child[distance < nearest] = len(centres) - 1
            nearest = np.minimum(nearest, distance)
        order[start:end] = order[start:end][np.argsort(child, kind="stable")]
        for number, size in enumerate(np.bincount(child, minlength=len(centres)).tolist()):
            if size:
                node.children.append(grow(start, start + size, centres[number]))
                start += size
        return node

    return grow(0, len(points), points[0]), order


def highest(
    queries: np.ndarray, query_ids: np.ndarray, points: np.ndarray, ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``k`` points of highest inner product with each query.

    A query's own id is passed over.  Ties go to the smaller id; unused places
    have score -inf.  Whole numbers stay exact as long as scores are below 2**53.
    """
    query_root, query_order = cover_tree(queries)
    root, order = cover_tree(points)
    queries, query_ids, points, ids = queries[query_order], query_ids[query_order], points[order], ids[order]
    best = Highest(len(queries), k)

    def bound(q: Node, p: Node) -> float:
        reach = q.norm * p.radius + p.norm * q.radius + q.radius * p.radius
        return float(q.centre @ p.centre) + reach * (1 + 1e-12) + 1e-9

    pairs = [(-bound(query_root, root), 0, query_root, root)]
    made = 0
    while pairs:
        most, _, q, p = heapq.heappop(pairs)
        here = slice(q.start, q.end)
        if -most < best.scores[here, -1].min():
            continue
        if q.children and (not p.children or q.radius > p.radius):
            below = [(child, p) for child in q.children]
        elif p.children:
            below = [(q, child) for child in p.children]
        else:
            scores = queries[here] @ points[p.start : p.end].T
            scores[query_ids[here, None] == ids[None, p.start : p.end]] = -np.inf
            best.meet(np.arange(q.start, q.end), scores, ids[p.start : p.end])
            continue
        for pair in below:
            made += 1
            heapq.heappush(pairs, (-bound(*pair), made, *pair))
    back = np.argsort(query_order)
    return best.ids[back], best.scores[back]


def top_inner_products(rows: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``id`` and ``score`` of each query's ``k`` highest rows.

    Both tables have ``id``, ``vector`` (whole numbers as doubles) and ``dim``; see
    :func:`~plandesk.llm.vectors.finite_vectors`.  Only vectors of equal length
    are compared.  A row with the query's own id does not count.  Queries meet all
    rows in blocks of bounded size, whose results are merged per query.
    """
    row_parts, query_parts = parts(rows.count()), parts(queries.count())

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"query_id": [], "id": [], "score": []}, dtype="int64")
        query_ids = left["id"].to_numpy()
        ids, scores = highest(
            matrix(left["vector"]), query_ids, matrix(right["vector"]), right["id"].to_numpy(), k
        )
        used = np.isfinite(scores)
        return pd.DataFrame(
            {
                "query_id": np.repeat(query_ids, used.sum(axis=1)),
                "id": ids[used],
                "score": scores[used].astype("int64"),
            }
        )

    return search_in_groups(
        dealt(rows, "row_part", row_parts, "query_part", query_parts),
        dealt(queries, "query_part", query_parts, "row_part", row_parts),
        ["dim", "row_part", "query_part"],
        search,
        k,
        "long",
    )
