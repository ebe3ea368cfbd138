"""Vectors of a table, and searching them block by block."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Most rows, and most queries, that meet in one group.
BLOCK = 8192


def finite_vectors(df: DataFrame, id_column: str, vector: str) -> DataFrame:
    """``id``, ``vector`` (doubles) and ``dim`` of the rows whose vector is whole.

    Rows without an id, and vectors that are null, empty or hold a null, NaN or
    infinite component, are left out.
    """
    v = F.col(vector).cast("array<double>")
    return df.select(F.col(id_column).cast("long").alias("id"), v.alias("vector"), F.size(v).alias("dim")).where(
        F.col("id").isNotNull()
        & (F.col("dim") > 0)
        & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    )


def matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy())


def parts(rows: int) -> int:
    return max(1, math.ceil(rows / BLOCK))


def search_in_groups(
    rows: DataFrame,
    queries: DataFrame,
    keys: list[str],
    search: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame],
    k: int,
    score: str,
) -> DataFrame:
    """The best ``k`` of all that ``search`` finds for each query, ranked from 1.

    ``rows`` and ``queries`` (``id``, ``vector``) meet in groups of equal ``keys``;
    a group gives each of its queries at most ``k`` rows: ``query_id``, ``id`` and
    ``score``.  Equal scores are ranked by the smaller id.
    """
    found = (
        queries.groupBy(*keys)
        .cogroup(rows.groupBy(*keys))
        .applyInPandas(search, f"query_id long, id long, score {score}")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def dealt(df: DataFrame, own: str, own_parts: Column | int, other: str, other_parts: int) -> DataFrame:
    """``df`` cut by a hash of its ids into ``own_parts``, each repeated for every other part."""
    number = F.lit(own_parts) if isinstance(own_parts, int) else own_parts
    return df.withColumn(own, F.pmod(F.xxhash64("id"), number).cast("int")).withColumn(
        other, F.explode(F.sequence(F.lit(0), F.lit(other_parts - 1)))
    )


class Highest:
    """The ``k`` highest scores that each of some queries has met, ties to the smaller id.

    Unused places have score -inf.
    """

    def __init__(self, queries: int, k: int):
        self.k = k
        self.scores = np.full((queries, k), -np.inf)
        self.ids = np.full((queries, k), np.iinfo("int64").max)

    def meet(self, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take in ``scores``, with a row for each of ``queries`` and a column for each of ``ids``."""
        least = self.scores[queries, -1]
        high = scores >= least[:, None]
        if scores.shape[1] > self.k and np.count_nonzero(high) > 4 * self.k * len(queries):
            own = np.partition(scores, -self.k, axis=1)[:, -self.k]
            high = scores >= np.maximum(least, own)[:, None]
        row, column = np.nonzero(high)
        changed, place = np.unique(row, return_inverse=True)
        mine = queries[changed]
        places = np.concatenate([np.repeat(np.arange(len(mine)), self.k), place])
        all_scores = np.concatenate([self.scores[mine].ravel(), scores[row, column]])
        all_ids = np.concatenate([self.ids[mine].ravel(), ids[column]])
        order = np.lexsort((all_ids, -all_scores, places))
        first = np.searchsorted(places[order], np.arange(len(mine)))
        top = order[first[:, None] + np.arange(self.k)]
        self.scores[mine], self.ids[mine] = all_scores[top], all_ids[top]
