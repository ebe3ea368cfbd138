"""Pack tokenized documents into training sequences by bounded-space best fit.

Documents become token ids ending in a separator; one that is longer than a
sequence is cut into full sequences after a shorter first piece.  Pieces arrive
one by one and go to the open bin that they leave fullest.  The number of open
bins is fixed: when a piece fits none and all are in use, the fullest closes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame

from plandesk.llm.vocabularies import byte_level_encoder, vocabulary_file

#: Bytes of one token id, stored as a little-endian number without sign.
WIDTH = 4

#: Documents arrive in groups of about this many characters, longest pieces first.
GROUP = 1_000_000


class OpenBins:
    """At most ``limit`` open bins of ``capacity``, found by their free space.

    Bit f of ``free`` is set while a bin with free space f is open, so the best
    fit for a piece is the lowest set bit from its length up.
    """

    def __init__(self, capacity: int, limit: int):
        self.capacity, self.limit = capacity, limit
        self.bins: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.free = self.open = self.made = 0

    def place(self, length: int) -> tuple[int, int]:
        """Bin and offset for a piece of 1 to ``capacity`` tokens."""
        if fitting := self.free >> length:
            space = length + (fitting & -fitting).bit_length() - 1
            number = self._take(space)
        else:
            if self.open == self.limit:
                self._take((self.free & -self.free).bit_length() - 1)
            space, number = self.capacity, self.made
            self.made += 1
        if left := space - length:
            self.bins[left].append(number)
            self.free |= 1 << left
            self.open += 1
        return number, self.capacity - space

    def _take(self, space: int) -> int:
        number = self.bins[space].pop()
        self.open -= 1
        if not self.bins[space]:
            self.free ^= 1 << space
        return number


def grouped(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[list[tuple[object, str]]]:
    """Rows of two columns (any value, a text) in lists of about ``size`` characters."""
    group, held = [], 0
    for batch in batches:
        for key, text in zip(*batch.columns):
            group.append((key.as_py(), text.as_py() or ""))
            held += len(group[-1][1])
            if held >= size:
                yield group
                group, held = [], 0
    if group:
        yield group


def pack(
    docs: DataFrame,
    doc_id: Column,
    text: Column,
    capacity: int = 1024,
    separator: int = 2,
    open_bins: int = 8192,
    vocabulary: str | None = None,
    special_tokens: bool = True,
    least_documents: int = 1024,
) -> DataFrame:
    """One row per piece: where it begins in its document and where it is packed.

    Columns: ``doc_id``; ``piece`` (from 0), ``start`` (tokens before it in its
    document), ``length``, ``ids`` (its token ids as little-endian 32-bit numbers),
    ``sequence_id`` and ``offset`` there.  The ids of a sequence's pieces, in order
    of ``offset``, are the sequence.  A null or empty text is one piece that holds
    the separator alone.  Repeated rows are packed once each.  Strings of special
    tokens become those tokens, unless ``special_tokens`` is false; choose that for
    texts that nobody has vetted.

    Every partition fills bins of its own in one pass where the texts are read, so
    nothing is shuffled.  Partitions are merged until they hold
    ``least_documents`` on average, which leaves few bins half empty.
    """
    vocabulary = vocabulary or vocabulary_file("byte_bpe_50k.json")
    step = capacity * WIDTH

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_level_encoder(vocabulary, special_tokens)
        bins, first = OpenBins(capacity, open_bins), TaskContext.get().partitionId() << 33
        for group in grouped(batches, GROUP):
            pieces = []
            for key, content in group:
                ids = np.append(encode(content), separator).astype("<u4").tobytes()
                edges = [0, *range(len(ids) % step or step, len(ids) + 1, step)]
                pieces += [
                    (key, piece, start // WIDTH, (stop - start) // WIDTH, ids[start:stop])
                    for piece, (start, stop) in enumerate(zip(edges, edges[1:]))
                ]
            pieces.sort(key=lambda piece: -piece[3])
            placed = [bins.place(piece[3]) for piece in pieces]
            columns = [*zip(*pieces), [first + number for number, _ in placed], [at for _, at in placed]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(columns, types)], names=names
            )

    source = docs.select(doc_id.alias("doc_id"), text.alias("text"))
    kind = dict(source.dtypes)["doc_id"]
    shape = (
        f"doc_id {kind}, piece int, start long, length long, ids binary, sequence_id long, offset long"
    )
    names = ["doc_id", "piece", "start", "length", "ids", "sequence_id", "offset"]
    types = [None, pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64()]
    tasks = max(1, source.count() // least_documents)
    return source.coalesce(tasks).mapInArrow(fill, shape)
