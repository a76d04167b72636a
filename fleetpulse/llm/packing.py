"""Packs tokenized documents into fixed-length training sequences, written as binary rows.

Documents are packed best fit first, the longest before the others. Each task packs the
documents it reads, a bounded number of tokens at a time, so ids never cross the network.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fleetpulse.llm.batches import id_and_text, text_bytes
from fleetpulse.llm.tokens import read_definition, word_tokenizer

#: Tokens that are packed together; about 2,000 sequences of 4,096.
TOKENS_AT_ONCE = 8_000_000


class FreeSpace:
    """Finds the fullest bin that still has room, with a segment tree over free capacities."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.filled = bytearray(2 * self.leaves)
        self.bins: list[list[int]] = [[] for _ in range(capacity + 1)]

    def put(self, number: int, free: int) -> None:
        self.bins[free].append(number)
        at = free + self.leaves
        while at and not self.filled[at]:
            self.filled[at] = 1
            at >>= 1

    def take(self, length: int) -> tuple[int, int] | None:
        """Removes and returns the bin with the least free space of at least ``length``, and that space."""
        filled, at = self.filled, length + self.leaves
        while not filled[at]:
            while at & 1:  # a right child: nothing larger under this parent
                at >>= 1
            if not at:
                return None
            at += 1
        while at < self.leaves:
            at = 2 * at if filled[2 * at] else 2 * at + 1
        free = at - self.leaves
        number = self.bins[free].pop()
        if not self.bins[free]:
            filled[at] = 0
            at >>= 1
            while at and not (filled[2 * at] or filled[2 * at + 1]):
                filled[at] = 0
                at >>= 1
        return number, free


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of each item: the longest items go first, each into the fullest bin with room for it."""
    bins = np.zeros(len(lengths), np.int64)
    space, count = FreeSpace(capacity), 0
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        found = space.take(length)
        if found is None:
            found, count = (count, capacity), count + 1
        bins[item] = found[0]
        space.put(found[0], found[1] - length)
    return bins


SCHEMA = "ids binary, segment_ends array<int>, positions binary, doc_ids array<{id}>, starts array<long>"


def _pack(docs: list, ids: list[np.ndarray], capacity: int, pad_id: int) -> pa.RecordBatch:
    """Rows of one packed block; ``docs`` holds one-element Arrow arrays of ids."""
    owners, starts, pieces = [], [], []
    for number, document in enumerate(ids):
        for start in range(0, len(document), capacity):
            owners.append(number)
            starts.append(start)
            pieces.append(document[start:start + capacity])
    lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
    bins = best_fit_decreasing(lengths, capacity)
    order = np.argsort(bins, kind="stable")
    count = int(bins.max()) + 1
    edges = np.searchsorted(bins[order], np.arange(count + 1))
    matrix = np.full((count, capacity), pad_id, "<u4")
    positions = np.zeros((count, capacity), "<u4")
    ends = np.cumsum(lengths[order])
    ends -= np.repeat(np.concatenate([[0], ends[edges[1:-1] - 1]]), np.diff(edges))
    steps = np.arange(capacity)
    for item, row, end in zip(order.tolist(), bins[order].tolist(), ends.tolist()):
        size = len(pieces[item])
        matrix[row, end - size:end] = pieces[item]
        positions[row, end - size:end] = steps[:size]
    offsets = pa.array(edges, pa.int32())
    return pa.RecordBatch.from_arrays(
        [pa.array([row.tobytes() for row in matrix], pa.binary()),
         pa.ListArray.from_arrays(offsets, pa.array(ends, pa.int32())),
         pa.array([row.tobytes() for row in positions], pa.binary()),
         pa.ListArray.from_arrays(offsets, pa.concat_arrays(docs).take(pa.array(np.array(owners, np.int64)[order]))),
         pa.ListArray.from_arrays(offsets, pa.array(np.array(starts, np.int64)[order]))],
        ["ids", "segment_ends", "positions", "doc_ids", "starts"])


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 4096, pad_id: int = 0,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenizes whole texts and packs them into sequences of ``capacity`` ids.

    Every text's ids end with ``end_id``; a null or empty text is that id alone. Longer
    documents are cut into full sequences and a rest, so nothing is lost. Returns one row per
    sequence: ``ids`` (``capacity`` little-endian unsigned 32-bit ids, padded with
    ``pad_id``), ``segment_ends`` (cumulative lengths of its pieces), ``positions`` (same
    layout as ``ids``, counting from 0 in every piece), and per piece ``doc_ids`` and
    ``starts`` (the ids of its document before it). An empty table gives no rows.
    """
    source = id_and_text(docs, id_col, text_col)
    definition = source.sparkSession.sparkContext.broadcast(read_definition(tokenizer_path))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(definition.value)
        owners, ids, held = [], [], 0
        for batch in batches:
            for number, text in enumerate(text_bytes(batch["text"])):
                owners.append(batch["doc_id"].slice(number, 1))
                ids.append(np.frombuffer(tokenizer.encode(text, end_id), "<u4"))
                held += len(ids[-1])
                if held >= TOKENS_AT_ONCE:
                    yield _pack(owners, ids, capacity, pad_id)
                    owners, ids, held = [], [], 0
        if ids:
            yield _pack(owners, ids, capacity, pad_id)

    return source.mapInArrow(pack, SCHEMA.format(id=source.schema["doc_id"].dataType.simpleString()))
