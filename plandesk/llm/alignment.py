"""Align the tokens of two tokenizers over the same texts.

Tokens of both end together at some places of a text.  Those common ends cut both
id lists into groups that cover the same bytes, and tokens of a group are linked
where their bytes overlap.  How many documents hold a pair of ids linked tells
which token of one vocabulary stands for a token of the other.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, compress, count
from operator import not_

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plandesk.llm.frames import stored
from plandesk.llm.packing import grouped
from plandesk.llm.vocabularies import (
    byte_level_encoder,
    stretches,
    token_sizes,
    vocabulary_file,
)

#: Distinct stretches of text that a task remembers before it starts afresh.
REMEMBERED = 1 << 19

#: Characters of text whose documents share one list of linked pairs.
CHUNK = 4_000_000

def common_ends(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of tokens of both kinds up to every place where tokens of both end."""
    at_a = dict(zip(ends_a.tolist(), range(1, len(ends_a) + 1)))
    at_b = dict(zip(ends_b.tolist(), range(1, len(ends_b) + 1)))
    common = sorted(at_a.keys() & at_b.keys())
    return np.array([at_a[end] for end in common], "int64"), np.array([at_b[end] for end in common], "int64")


#: What follows an id in written groups.
MARKS = ",|;\n"


def written_groups(
    a: np.ndarray, b: np.ndarray, cut_a: np.ndarray, cut_b: np.ndarray, last: np.ndarray, digits: np.ndarray
) -> str:
    """Groups as ``a1,a2|b1;a3|b2``, with a line break after those that are ``last``.

    ``digits`` holds every id in digits, followed by each of :data:`MARKS`.
    """
    marks_a = np.zeros(len(a), "int64")
    marks_a[cut_a - 1] = 1
    marks_b = np.zeros(len(b), "int64")
    marks_b[cut_b - 1] = np.where(last, 3, 2)
    # Ids of a group's second kind follow all of its first kind.
    group_a = np.repeat(np.arange(len(cut_a)), np.diff(cut_a, prepend=0))
    group_b = np.repeat(np.arange(len(cut_b)), np.diff(cut_b, prepend=0))
    parts = np.empty(len(a) + len(b), object)
    parts[np.arange(len(a)) + np.append(0, cut_b)[group_a]] = digits[marks_a, a]
    parts[np.arange(len(b)) + cut_a[group_b]] = digits[marks_b, b]
    return "".join(parts.tolist())


class Aligner:
    """Aligned stretches of text, each worked out once while it is remembered."""

    def __init__(self, vocabulary_a: str, vocabulary_b: str):
        from sentencepiece import SentencePieceProcessor

        self.encode_a = byte_level_encoder(vocabulary_a)
        sizes = token_sizes(vocabulary_a)
        self.size_a = np.array([sizes.get(i, 0) for i in range(max(sizes) + 1)])
        self.model_b = SentencePieceProcessor(model_file=vocabulary_b)
        every = range(self.model_b.get_piece_size())
        self.bytes_b = [
            bytes([int(piece[3:5], 16)]) if self.model_b.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(self.model_b.id_to_piece, every))
        ]
        self.size_b = np.array([*map(len, self.bytes_b)])
        largest = max(len(self.size_a), len(self.size_b))
        self.digits = np.array([[f"{i}{mark}" for i in range(largest)] for mark in MARKS], object)
        self.forget()

    def forget(self) -> None:
        self.numbers: dict[str, int] = {}
        self.texts: list[str] = []
        #: Per stretch: its tokens of both kinds, its groups, and where its links start and stop.
        self.sizes = np.empty((0, 5), "int64")
        self.pairs = np.empty(0, "int64")

    def given_back(self, ids: Iterable[int], text: str) -> bool:
        """Whether tokens of the second kind stand for ``text`` after a space."""
        return b"".join([self.bytes_b[i] for i in ids]) == (" " + text).encode()

    def learn(self, unseen: list[str]) -> None:
        """Align stretches; one that its tokens don't give back has none of them, and -1 groups."""
        ids_b = self.model_b.encode(unseen, num_threads=1)
        if not self.given_back(chain.from_iterable(ids_b), " ".join(unseen)):
            whole = [*map(self.given_back, ids_b, unseen)]
            lost = [*compress(unseen, map(not_, whole))]
            self.numbers.update(zip(lost, count(len(self.texts))))
            self.texts += [""] * len(lost)
            self.sizes = np.concatenate([self.sizes, np.tile([0, 0, -1, 0, 0], (len(lost), 1))])
            unseen, ids_b = [*compress(unseen, whole)], [*compress(ids_b, whole)]
        if not unseen:
            return
        # Stretches are aligned as one text: both kinds of tokens end where a stretch does.
        a = np.array(self.encode_a(" " + " ".join(unseen)), "int64")
        b = np.fromiter(chain.from_iterable(ids_b), "int64")
        ends_a, ends_b = np.cumsum(self.size_a[a]), np.cumsum(self.size_b[b])
        stretch_b = np.cumsum([*map(len, ids_b)])
        stretch_ends = ends_b[stretch_b - 1]
        cut_a, cut_b = common_ends(ends_a, ends_b)
        stretch_a = np.searchsorted(ends_a, stretch_ends) + 1
        stretch_groups = np.searchsorted(cut_b, stretch_b) + 1
        last = np.zeros(len(cut_b), bool)
        last[stretch_groups - 1] = True
        written = written_groups(a, b, cut_a, cut_b, last, self.digits)

        # Two tokens overlap once for every run of bytes between neighbouring ends of any kind.
        ends = np.union1d(ends_a, ends_b)
        pairs = a[np.searchsorted(ends_a, ends)] << 32 | b[np.searchsorted(ends_b, ends)]
        stops = np.searchsorted(ends, stretch_ends) + 1
        sizes = [np.diff(x, prepend=0) for x in (stretch_a, stretch_b, stretch_groups)]
        stops += len(self.pairs)
        starts = np.append(len(self.pairs), stops[:-1])
        self.numbers.update(zip(unseen, count(len(self.texts))))
        self.texts += written.split("\n")[:-1]
        self.sizes = np.concatenate([self.sizes, np.stack([*sizes, starts, stops], axis=1)])
        self.pairs = np.concatenate([self.pairs, pairs])

    def chunk(self, texts: Sequence[str]) -> pd.DataFrame:
        """One row per text; the first one carries the distinct pairs of them all."""
        cut = [stretches(text) if text else [] for text in texts]
        if len(self.numbers) > REMEMBERED:
            self.forget()
        if unseen := set().union(*cut) - self.numbers.keys():
            self.learn([*unseen])
        numbers = [[*map(self.numbers.__getitem__, parts)] for parts in cut]
        lengths = np.array([*map(len, numbers)])
        flat = np.fromiter(chain.from_iterable(numbers), "int64", lengths.sum())
        row = np.repeat(np.arange(len(texts)), lengths)
        lost = np.unique(row[self.sizes[flat, 2] < 0])
        for text in lost.tolist():
            numbers[text] = []
        there = ~np.isin(row, lost)
        flat, row = flat[there], row[there]
        totals = [np.bincount(row, self.sizes[flat, i], len(texts)).astype("int64") for i in range(3)]
        groups = [";".join(map(self.texts.__getitem__, parts)) for parts in numbers]

        # The same stretch of the same text once, with how often it is there.
        row_part, times = np.unique(row * len(self.texts) + flat, return_counts=True)
        row, part = np.divmod(row_part, len(self.texts) or 1)
        start, many = self.sizes[part, 3], self.sizes[part, 4] - self.sizes[part, 3]
        within = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
        pairs, place = np.unique(self.pairs[np.repeat(start, many) + within], return_inverse=True)
        held, back = np.unique(np.repeat(row, many) * len(pairs) + place, return_inverse=True)
        repeats = np.bincount(back, np.repeat(times, many), len(held)).astype("int32")
        row, place = np.divmod(held, len(pairs) or 1)
        edges = np.searchsorted(row, np.arange(1, len(texts)))
        others = [None] * (len(texts) - 1)
        return pd.DataFrame(
            {
                "n_a": totals[0],
                "n_b": totals[1],
                "n_groups": totals[2],
                "groups": groups,
                "places": np.split(place.astype("int32"), edges),
                "times": np.split(repeats, edges),
                "pairs": [pairs, *others],
                "documents": [np.bincount(place, minlength=len(pairs)).astype("int32"), *others],
            }
        )


def align(docs: DataFrame, vocabulary_a: str | None = None, vocabulary_b: str | None = None) -> DataFrame:
    """Aligned tokens of every row of ``docs`` (``id`` and ``text``).

    ``vocabulary_a`` is a byte-level ``tokenizers`` file, read with a space before
    the text; ``vocabulary_b`` is a ``sentencepiece`` model that adds this space.
    Columns: ``id``; ``n_a``, ``n_b`` and ``n_groups``; ``groups``, written as
    ``a1,a2|b1;a3|b2`` with the ids of both.  A text that is null, empty or not given
    back by the second vocabulary has no tokens, zeros and an empty string.
    Repeated rows count as documents of their own.

    The other columns serve :func:`link_counts`.  Neighbouring documents form a
    ``chunk``, whose first row lists its distinct linked ``pairs`` (the first id times
    2^32 plus the second) and how many ``documents`` hold each; every row has the
    ``places`` of its own pairs in that list, and the ``times`` each is linked.
    """
    vocabulary_a = vocabulary_a or vocabulary_file("byte_bpe_50k.json")
    vocabulary_b = vocabulary_b or vocabulary_file("piece_bpe_32k.model")

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(vocabulary_a, vocabulary_b)
        first = TaskContext.get().partitionId() << 33
        for number, group in enumerate(grouped(batches, CHUNK), first):
            ids, texts = zip(*group)
            frame = aligner.chunk(texts)
            # Texts of the groups take the most room: pass them on in small batches.
            for start in range(0, len(ids), 500):
                part = frame[start : start + 500]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(ids[start : start + 500], kinds[0]),
                        pa.array([number] * len(part), kinds[1]),
                        *[pa.array(part[name].tolist(), kind) for name, kind in zip(part, kinds[2:])],
                    ],
                    names=["id", "chunk", *part],
                )

    kind = dict(docs.dtypes)["id"]
    small, large = pa.list_(pa.int32()), pa.list_(pa.int64())
    kinds = [None, pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), small, small, large, small]
    return docs.select("id", "text").mapInArrow(
        chunks,
        f"id {kind}, chunk long, n_a long, n_b long, n_groups long, groups string, "
        "places array<int>, times array<int>, pairs array<long>, documents array<int>",
    )


def link_counts(aligned: DataFrame) -> DataFrame:
    """Weigh the links of every row of :func:`align` by how many documents hold them.

    The count of a pair of ids is the number of documents in which it is linked.
    Adds ``n_links``, ``count_sum`` (the sum of the links' counts) and ``n_best``
    (links whose count is the highest of their first id, ties included) to all
    columns but those that serve this function.

    Chunks list a pair once, so what is shuffled per pair is a fraction of all
    links, and no pair or chunk is larger than others.
    """
    inner = ["places", "times", "pairs", "documents"]
    aligned = stored(aligned, "alignment")
    listed = aligned.where("pairs is not null").select(
        "chunk", F.posexplode(F.arrays_zip("pairs", "documents")).alias("place", "pair")
    )
    listed = listed.select(F.col("chunk").alias("listed_in"), "place", "pair.pairs", "pair.documents")
    totals = listed.groupBy("pairs").agg(F.sum("documents").alias("total"))
    of_first = Window.partitionBy(F.shiftright("pairs", 32))
    totals = totals.withColumn("best", F.col("total") == F.max("total").over(of_first))
    weights = listed.join(totals, "pairs").select("listed_in", "place", "total", "best")
    others = [name for name in aligned.columns if name not in inner]

    def weigh(rows: pd.DataFrame, pairs: pd.DataFrame) -> pd.DataFrame:
        pairs = pairs.sort_values("place")
        total, best = pairs["total"].to_numpy("int64"), pairs["best"].to_numpy("int64")
        edges = np.cumsum([0, *map(len, rows["places"])])
        place, times = (np.concatenate([*rows[name], np.empty(0, "int64")]).astype("int64") for name in inner[:2])

        def summed(values: np.ndarray) -> np.ndarray:
            return np.diff(np.concatenate([[0], np.cumsum(values)])[edges])

        return rows[others].assign(
            n_links=summed(times), n_best=summed(times * best[place]), count_sum=summed(times * total[place])
        )

    shape = ", ".join(f"`{name}` {kind}" for name, kind in aligned.dtypes if name in others)
    grouped_rows = aligned.select(*others, "places", "times").groupBy("chunk")
    return grouped_rows.cogroup(weights.groupBy("listed_in")).applyInPandas(
        weigh, f"{shape}, n_links long, n_best long, count_sum long"
    )
