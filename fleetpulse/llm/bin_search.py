"""Packs documents into as few sequences as possible by swap-based local search.

Texts are tokenized where they are read; only the lengths of their pieces are packed.
Pieces are dealt by a hash into groups of bounded size with the same mix of lengths.
Each group starts with its pieces as they come, a new sequence wherever one doesn't fit any
more. The emptiest sequence is then emptied into the others: a document moves where it fits, or takes the place of one or two shorter ones.
Every step makes a fuller sequence fuller, so the sum of squared fills grows. Pieces of
sequences that stay underfull are packed again in other groups, until one group is left or
hardly any sequence gets full any more.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.batches import id_and_text, text_bytes
from fleetpulse.llm.packing import best_fit_decreasing
from fleetpulse.llm.tokens import read_definition, word_tokenizer
from fleetpulse.session import new_work_folder

#: Pieces that are packed together in one task.
GROUP_PIECES = 10_000
#: Underfull sequences that are tried as givers before the search ends.
SOURCES = 200
#: Sequences filled to this share are done; the others are packed again with other groups'.
FULL = 0.98
#: A pass that finishes less than this share of its pieces is the last one.
LEAST_FINISHED = 0.1


def improve(lengths: np.ndarray, bins: np.ndarray, capacity: int) -> np.ndarray:
    """Empties bins by moving and exchanging items between underfull ones.

    Stops at once when there are as few bins as the total length allows, and otherwise when no
    exchange makes any of the ``SOURCES`` emptiest bins emptier and another one fuller.
    """
    bins = bins.copy()
    fill = np.bincount(bins, weights=lengths).astype(np.int64)
    fewest = math.ceil(int(lengths.sum()) / capacity)
    while np.count_nonzero(fill) > fewest:
        used = np.flatnonzero((fill > 0) & (fill < capacity))
        emptiest = used[np.argsort(fill[used], kind="stable")][:SOURCES].tolist()
        if not any(_exchange(lengths, bins, fill, capacity, source, source == emptiest[0]) for source in emptiest):
            break
    return np.unique(bins, return_inverse=True)[1]


def _exchange(lengths: np.ndarray, bins: np.ndarray, fill: np.ndarray, capacity: int, source: int, pairs: bool) -> bool:
    """Makes the source bin emptier and one that is at least as full fuller; False if nothing does.

    Each exchange raises the sum of squared fills, so there is an end to them.
    """
    mine = np.flatnonzero(bins == source)
    free = np.where((fill >= fill[source]) & (fill > 0), capacity - fill, 0)
    free[source] = 0
    others = np.flatnonzero(free[bins] > 0)
    for item in mine[np.argsort(-lengths[mine], kind="stable")].tolist():
        size = int(lengths[item])
        room = np.flatnonzero(free >= size)
        if len(room):
            _place(lengths, bins, fill, item, int(room[np.argmin(free[room])]))
            return True
        # One for one: the shorter the other item, the more the other bin gains.
        gain = size - lengths[others]
        fits = np.flatnonzero((gain > 0) & (gain <= free[bins[others]]))
        swapped = [int(others[fits[np.argmax(gain[fits])]])] if len(fits) else []
        swapped = swapped or (_shorter_pair(lengths, bins, free, others, size) if pairs else [])
        if swapped:
            target = int(bins[swapped[0]])
            for other in swapped:
                _place(lengths, bins, fill, other, source)
            _place(lengths, bins, fill, item, target)
            return True
    return False


def _shorter_pair(lengths: np.ndarray, bins: np.ndarray, free: np.ndarray, others: np.ndarray, size: int) -> list[int]:
    """Two items of one bin that together are shorter than ``size`` by at most the bin's free space."""
    small = others[lengths[others] < size]
    small = small[np.lexsort((lengths[small], bins[small]))]
    for start, end in zip(*_runs(bins[small])):
        low, high = start, end - 1
        space = int(free[bins[small[start]]])
        while low < high:
            gain = size - int(lengths[small[low]] + lengths[small[high]])
            if 0 < gain <= space:
                return [int(small[low]), int(small[high])]
            low, high = (low + 1, high) if gain > 0 else (low, high - 1)
    return []


def _runs(values: np.ndarray) -> tuple[list[int], list[int]]:
    edges = np.flatnonzero(np.diff(values, prepend=-1, append=-1)) if len(values) else np.zeros(1, np.int64)
    return edges[:-1].tolist(), edges[1:].tolist()


def _place(lengths: np.ndarray, bins: np.ndarray, fill: np.ndarray, item: int, target: int) -> None:
    fill[bins[item]] -= lengths[item]
    fill[target] += lengths[item]
    bins[item] = target


def fill_in_turn(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of each item in the order given: the last one while there is room, else a new one."""
    bins, ends, start = np.zeros(len(lengths), np.int64), np.cumsum(lengths), 0
    while start < len(lengths):
        end = int(np.searchsorted(ends, ends[start] - lengths[start] + capacity, "right"))
        bins[end:] += 1
        start = end
    return bins


def pack_lengths(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of each item, numbered from 0: filled in turn, then improved by local search.

    Where that leaves more bins than the total length needs, a second search starts from a best-fit
    packing, and the one with fewer bins counts.
    """
    bins = improve(lengths, fill_in_turn(lengths, capacity), capacity)
    if len(bins) and bins.max() >= math.ceil(int(lengths.sum()) / capacity):
        bins = min(bins, improve(lengths, best_fit_decreasing(lengths, capacity), capacity), key=np.max)
    return bins


PIECES = 10_000
#: Underfull sequences that are tried as givers before the search ends.
SOURCES = 200
#: Sequences filled to this share are done; the others are packed again with other groups'.
FULL = 0.98
#: A pass that finishes less than this share of its pieces is the last one.
LEAST_FINISHED = 0.1


def improve(lengths: np.ndarray, bins: np.ndarray, capacity: int) -> np.ndarray:
    """Empties bins by moving and exchanging items between underfull ones.

    Stops at once when there are as few bins as the total length allows, and otherwise when no
    exchange makes any of the ``SOURCES`` emptiest bins emptier and another one fuller.
    """
    bins = bins.copy()
    fill = np.bincount(bins, weights=lengths).astype(np.int64)
    fewest = math.ceil(int(lengths.sum()) / capacity)
    while np.count_nonzero(fill) > fewest:
        used = np.flatnonzero((fill > 0) & (fill < capacity))
        emptiest = used[np.argsort(fill[used], kind="stable")][:SOURCES].tolist()
        if not any(_exchange(lengths, bins, fill, capacity, source, source == emptiest[0]) for source in emptiest):
            break
    return np.unique(bins, return_inverse=True)[1]


def _exchange(lengths: np.ndarray, bins: np.ndarray, fill: np.ndarray, capacity: int, source: int, pairs: bool) -> bool:
    """Makes the source bin emptier and one that is at least as full fuller; False if nothing does.

    Each exchange raises the sum of squared fills, so there is an end to them.
    """
    mine = np.flatnonzero(bins == source)
    free = np.where((fill >= fill[source]) & (fill > 0), capacity - fill, 0)
    free[source] = 0
    others = np.flatnonzero(free[bins] > 0)
    for item in mine[np.argsort(-lengths[mine], kind="stable")].tolist():
        size = int(lengths[item])
        room = np.flatnonzero(free >= size)
        if len(room):
            _place(lengths, bins, fill, item, int(room[np.argmin(free[room])]))
            return True
        # One for one: the shorter the other item, the more the other bin gains.
        gain = size - lengths[others]
        fits = np.flatnonzero((gain > 0) & (gain <= free[bins[others]]))
        swapped = [int(others[fits[np.argmax(gain[fits])]])] if len(fits) else []
        swapped = swapped or (_shorter_pair(lengths, bins, free, others, size) if pairs else [])
        if swapped:
            target = int(bins[swapped[0]])
            for other in swapped:
                _place(lengths, bins, fill, other, source)
            _place(lengths, bins, fill, item, target)
            return True
    return False


def _shorter_pair(lengths: np.ndarray, bins: np.ndarray, free: np.ndarray, others: np.ndarray, size: int) -> list[int]:
    """Two items of one bin that together are shorter than ``size`` by at most the bin's free space."""
    small = others[lengths[others] < size]
    small = small[np.lexsort((lengths[small], bins[small]))]
    for start, end in zip(*_runs(bins[small])):
        low, high = start, end - 1
        space = int(free[bins[small[start]]])
        while low < high:
            gain = size - int(lengths[small[low]] + lengths[small[high]])
            if 0 < gain <= space:
                return [int(small[low]), int(small[high])]
            low, high = (low + 1, high) if gain > 0 else (low, high - 1)
    return []


def _runs(values: np.ndarray) -> tuple[list[int], list[int]]:
    edges = np.flatnonzero(np.diff(values, prepend=-1, append=-1)) if len(values) else np.zeros(1, np.int64)
    return edges[:-1].tolist(), edges[1:].tolist()


def _place(lengths: np.ndarray, bins: np.ndarray, fill: np.ndarray, item: int, target: int) -> None:
    fill[bins[item]] -= lengths[item]
    fill[target] += lengths[item]
    bins[item] = target


def pack_lengths(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of each item, numbered from 0: best fit first, then local search."""
    return improve(lengths, best_fit_decreasing(lengths, capacity), capacity)


PIECES = "doc_id {id}, piece int, start long, length long, ids_crc32 long, place long"


def _pieces(source: DataFrame, tokenizer_path: str, end_id: int, capacity: int, schema: str) -> DataFrame:
    """One row per piece of each document; ``place`` tells all pieces apart."""
    definition = source.sparkSession.sparkContext.broadcast(read_definition(tokenizer_path))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, place = word_tokenizer(definition.value), TaskContext.get().partitionId() << 40
        for batch in batches:
            owners, rows = [], []
            for number, text in enumerate(text_bytes(batch["text"])):
                ids = tokenizer.encode(text, end_id)
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    owners.append(number)
                    rows.append((piece, at // 4, len(part) // 4, zlib.crc32(part), place))
                    place += 1
            columns = np.array(rows, np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(owners, pa.int64())), pa.array(columns[0], pa.int32()), *map(pa.array, columns[1:])],
                ["doc_id", "piece", "start", "length", "ids_crc32", "place"])

    return source.mapInArrow(cut, schema)


def pack_by_search(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 4096,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Assigns every document to training sequences of at most ``capacity`` ids, using few of them.

    Every text's ids end with ``end_id``; a null or empty text is that id alone. Only longer
    documents are cut, into pieces of ``capacity`` ids and a rest. Returns one row per piece:
    ``doc_id``, ``piece`` (from 0), ``start`` (its document's ids before it), ``length``,
    ``ids_crc32`` (of its ids as little-endian unsigned 32-bit integers), ``sequence_id`` and
    ``offset`` (its place there, without gaps). Repeated rows are packed like any other.
    """
    spark = docs.sparkSession
    source = id_and_text(docs, id_col, text_col)
    schema = PIECES.format(id=source.schema["doc_id"].dataType.simpleString())
    folder = new_work_folder(spark, "packing")
    _pieces(source, tokenizer_path, end_id, capacity, schema).write.parquet(f"{folder}/pieces")
    waiting, result, number = spark.read.schema(schema).parquet(f"{folder}/pieces"), None, 0
    count = waiting.count()
    packed_schema = schema + ", sequence_id long, offset long, done boolean"
    while True:
        groups = math.ceil(count / GROUP_PIECES)
        _pack_groups(waiting, groups, number, capacity, packed_schema).write.parquet(f"{folder}/packed-{number}")
        packed = spark.read.schema(packed_schema).parquet(f"{folder}/packed-{number}")
        waiting, before = packed.where("not done").select(waiting.columns), count
        count = waiting.count()
        last = groups <= 1 or count > (1 - LEAST_FINISHED) * before
        done = packed if last else packed.where("done")
        result = done if result is None else result.unionByName(done)
        if last:
            return result.drop("place", "done")
        number += 1


def _pack_groups(pieces: DataFrame, groups: int, number: int, capacity: int, schema: str) -> DataFrame:
    """Packs each group in one task. ``number``, of the pass, deals anew and keeps sequence ids apart."""

    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        lengths = rows["length"].to_numpy(np.int64)
        bins = pack_lengths(lengths, capacity)
        order = np.argsort(bins, kind="stable")
        ends = np.cumsum(lengths[order])
        fill = np.bincount(bins, weights=lengths).astype(np.int64)
        before = np.cumsum(fill) - fill
        rows = rows.iloc[order].drop(columns="_group")
        return rows.assign(sequence_id=(number << 56) + (int(key[0]) << 24) + bins[order],
                           offset=ends - lengths[order] - before[bins[order]], done=fill[bins[order]] >= FULL * capacity)

    grouped = pieces.withColumn("_group", F.pmod(F.xxhash64("place", F.lit(number)), F.lit(max(1, groups))))
    return grouped.groupBy("_group").applyInPandas(pack, schema)
