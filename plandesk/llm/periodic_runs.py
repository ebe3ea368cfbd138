"""Find stretches of words that repeat with a period, and keep one cycle of each.

Periods are searched by octave.  For the periods from S up to 2S, a text is cut at
every S words and the words around each cut form a tile, so tiles overlap and any
run spans several.  Each tile is solved by itself: Z-functions at its cut tell how
far the words agree with those one period later, ahead of the cut and before it.
These fragments meet again by document and period, where they join to whole runs.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import compress

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType

from plandesk.llm.frames import free_name, stored

#: Fewest words of a run, and fewest cycles.
LEAST_WORDS, LEAST_CYCLES = 24, 3

#: Words between cuts in the first octave, which holds all periods below twice this.
#: A run agrees with itself over at least twice as many words.
FIRST = 8

#: Words of one pass over neighbouring texts.
PASS = 1 << 20

RUNS = "array<struct<start:long, length:long, period:long>>"


def z_function(words: Sequence[int]) -> list[int]:
    """For every position, how many words from there on equal those from the start."""
    n = len(words)
    z, left, right = [n] + [0] * (n - 1), 0, 0
    for i in range(1, n):
        k = 0
        if i < right:
            k = z[i - left]
            if k > right - i:
                k = right - i
        while i + k < n and words[k] == words[i + k]:
            k += 1
        if i + k > right:
            left, right = i, i + k
        z[i] = k
    return z


def solve_tile(words: Sequence[int], cut: int, spacing: int, periods: Sequence[int]) -> Iterator[tuple[int, int, int]]:
    """Stretches around ``cut`` that agree with the words a period later: period, start, stop.

    ``periods`` ascend.  One that repeats a shorter period is left to that one.
    """
    ahead = z_function(words[cut : cut + 4 * spacing])
    root, own = 1, []
    for period in periods:
        while root < period and root + ahead[root] < period:
            root += 1
        if root == period or period % root:
            own.append(period)
    if own:
        first = max(0, cut - spacing)
        before = words[first:cut][::-1]
        behind = z_function([*before, -1, *words[first : cut + 2 * spacing][::-1]])
        last = len(before) + min(len(words), cut + 2 * spacing)
        for period in own:
            yield period, cut - behind[last - cut - period + 1], cut + ahead[period]


def candidate_tiles(words: np.ndarray, longest: int) -> Iterator[tuple[int, int, int]]:
    """Cuts whose next words recur a period later, by a hash of them: spacing, cut, period.

    Every run has such a cut.  Equal words always have equal hashes, so none is missed.
    """

    def mixed(values: np.ndarray) -> np.ndarray:
        values *= np.uint64(0xBF58476D1CE4E5B9)
        values ^= values >> np.uint64(31)
        return values

    hashes = mixed(words.astype("uint64"))
    width, spacing = 1, FIRST
    while LEAST_CYCLES * spacing <= longest or spacing == FIRST:
        while width < spacing:
            hashes = mixed(hashes[:-width] * np.uint64(3) + hashes[width:])
            width *= 2
        for low in (0, spacing) if spacing == FIRST else (spacing,):
            # The last row of cuts reaches past the end, where nothing is found.
            rows = max(0, -(-(len(hashes) - low) // spacing))
            later = np.resize(hashes[low:], rows * spacing).reshape(rows, spacing)
            later[rows - 1 :].flat[(len(hashes) - low) % spacing or spacing :] = 0
            tile, step = np.nonzero(later == hashes[: rows * spacing : spacing, None])
            yield from ((spacing, t * spacing, s + low) for t, s in zip(tile.tolist(), step.tolist()) if s + low)
        spacing *= 2


def fragments(texts: Sequence[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """Per text, given as words, its fragments of runs: period, start and stop."""
    number: dict[bytes, int] = defaultdict()
    number.default_factory = number.__len__
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    lengths = np.array([*map(len, texts)])
    starts = np.cumsum(lengths + 1) - lengths - 1
    # A word that is nowhere else ends each text.
    coded = np.concatenate(
        [np.append(np.fromiter(map(number.__getitem__, t), "int64", len(t)), -i) for i, t in enumerate(texts, 2)]
    )
    tiles = defaultdict(list)
    for spacing, cut, period in candidate_tiles(coded, lengths.max()):
        tiles[spacing, cut].append(period)
    if tiles:
        cuts = [cut for _, cut in tiles]
        owners = np.searchsorted(starts, cuts, side="right") - 1
        for ((spacing, cut), periods), owner in zip(tiles.items(), owners.tolist()):
            begin, end = int(starts[owner]), int(starts[owner] + lengths[owner])
            low = max(begin, cut - spacing)
            # Unequal words can share a hash, though hardly ever.
            periods = sorted(period for period in periods if cut + period < end)
            words = coded[low : min(end, cut + 4 * spacing)].tolist()
            for period, start, stop in solve_tile(words, cut - low, spacing, periods):
                found[owner].append((period, start + low - begin, stop + low - begin))
    return found


@F.pandas_udf(ArrayType(ArrayType(IntegerType())))
def _fragments(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in batches:
        found, group, held = [], [], 0
        for text in batch:
            group.append((text or "").encode().split())
            held += len(group[-1])
            if held > PASS:
                found += fragments(group)
                group, held = [], 0
        yield pd.Series(found + (fragments(group) if group else []), dtype=object)


@F.pandas_udf(StringType())
def _first_cycles(text: pd.Series, runs: pd.Series) -> pd.Series:
    def collapse(content: str, spans: Sequence[dict]) -> str:
        words = content.encode().split()
        if len(spans):
            change = np.zeros(len(words) + 1, "int64")
            for span in spans:
                change[span["start"] + span["period"]] += 1
                change[span["start"] + span["length"]] -= 1
            words = compress(words, np.cumsum(change) == 0)
        return b" ".join(words).decode()

    return pd.Series([None if t is None else collapse(t, r) for t, r in zip(text, runs)], dtype=object)


def stitch(pieces: DataFrame) -> DataFrame:
    """Runs of every ``row`` from fragments (``period``, ``start``, ``stop``), which overlap or touch."""
    by_period = Window.partitionBy("row", "period").orderBy("start")
    reached = F.max("stop").over(by_period.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("start") > reached, F.lit(True)).cast("int")
    length = F.max("stop") - F.min("start") + F.col("period")
    runs = (
        pieces.withColumn("begins", begins)
        .withColumn("run", F.sum("begins").over(by_period))
        .groupBy("row", "period", "run")
        .agg(F.min("start").alias("start"), length.alias("length"))
        .where(F.col("length") >= F.greatest(F.lit(LEAST_WORDS), LEAST_CYCLES * F.col("period")))
    )
    spans = F.array_sort(F.collect_list(F.struct("start", "length", "period")))
    return runs.groupBy("row").agg(spans.cast(RUNS).alias("runs"))


def collapse_runs(docs: DataFrame, text: Column) -> DataFrame:
    """``docs`` with the periodic ``runs`` of ``text`` and the text ``collapsed`` to first cycles.

    Words are what ASCII white space separates, numbered from 0.  A run is a stretch of
    at least 24 words and three cycles with its smallest period, as long as it can be;
    ``runs`` lists start, length and period, by start and then period.  ``collapsed``
    joins by one space the words that no run contains after its first cycle.  A null text
    has no runs and collapses to null; an empty one to an empty text.  Repeated rows are
    solved once each.

    Texts and fragments are written once.  Only texts with fragments are shuffled.
    """
    row, content, pieces = (free_name(docs, name) for name in ("_row", "_text", "_pieces"))
    solved = docs.withColumn(content, text).withColumn(pieces, _fragments(content))
    solved = stored(solved.withColumn(row, F.monotonically_increasing_id()), "periodic_runs")
    repeats = F.size(pieces) > 0
    parts = solved.where(repeats).select(F.col(row).alias("row"), F.explode(pieces).alias("part"))
    parts = parts.select("row", *[F.col("part")[i].alias(n) for i, n in enumerate(("period", "start", "stop"))])
    runs = stitch(parts).withColumnRenamed("row", row)
    none = F.array().cast(RUNS)
    plain = solved.where(~repeats).withColumn("runs", none)
    found = solved.where(repeats).join(runs, row, "left").withColumn("runs", F.coalesce("runs", none))
    every = plain.unionByName(found)
    return every.withColumn("collapsed", _first_cycles(content, "runs")).drop(row, content, pieces)
