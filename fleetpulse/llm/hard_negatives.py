"""Hard negatives for contrastive training: rows of another label that score almost like a positive.

The vectors are stored as blocks of columns, one for each dimension. For each anchor a block is
read dimension by dimension, the anchor's largest components first. What the dimensions not yet
read can add at least and at most bounds the score of every row, and rows whose bounds miss what
is sought drop out, so that late dimensions are read for few rows. The scores of those left are exact.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.session import new_work_folder

#: Vectors of a block on average and at most, and anchors compared with a block at a time.
BLOCK_ROWS, MOST_ROWS, ANCHOR_BATCH = 4_096, 8_192, 256
#: Dimensions read before the rows left are looked at again.
STEP = 8
#: Whole numbers up to here are exact as doubles.
EXACT = 2**53

BLOCKS = "block long, piece long, ids binary, labels binary, columns binary"
ANCHORS = "piece long, place long, anchor_id long, label long, vector binary"


def _pack(array: np.ndarray) -> bytes:
    """An array of whole numbers with its type and shape, in the smallest type that holds it."""
    size = int(np.abs(array).max(initial=0))
    file = io.BytesIO()
    np.save(file, array.astype(np.int16 if size < 2**15 else np.int32 if size < 2**31 else np.int64))
    return file.getvalue()


def _unpack(data: bytes) -> np.ndarray:
    return np.load(io.BytesIO(data), allow_pickle=False)


def _matrix(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Vectors as rows, the shorter ones filled with zeros, and which of them have finite components only."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    rows = np.zeros((len(lengths), lengths.max(initial=0)))
    rows[np.arange(rows.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    finite = np.isfinite(rows).all(axis=1)
    return rows, finite


def _columns(batches: Iterator[pa.RecordBatch], scale: int) -> Iterator[pa.RecordBatch]:
    """Turns rows sorted by ``block`` into blocks of columns; a block with too many rows gets several pieces."""
    held: list[tuple] = []
    block, pieces = None, 0

    def piece() -> pa.RecordBatch:
        width = max(rows.shape[1] for *_, rows in held)
        columns = np.concatenate([np.pad(rows, ((0, 0), (0, width - rows.shape[1]))) for *_, rows in held]).T
        ids, labels = (np.concatenate([part[k] for part in held]) for k in (0, 1))
        row = {"block": block, "piece": (block << 24) + pieces, "ids": _pack(ids), "labels": _pack(labels), "columns": _pack(columns)}
        return pa.RecordBatch.from_pylist([row], _BLOCK_TYPES)

    for batch in batches:
        rows, finite = _matrix(batch["vector"])
        blocks, ids, labels = (batch[name].to_numpy()[finite] for name in ("block", "vec_id", "label"))
        whole = np.floor(rows[finite] * scale).astype(np.int64)
        starts = np.flatnonzero(np.diff(blocks, prepend=-1))
        for start, end in zip(starts, np.append(starts[1:], len(blocks))):
            if block != blocks[start]:
                if held:
                    yield piece()
                held, block, pieces = [], int(blocks[start]), 0
            for first in range(start, end, MOST_ROWS):
                part = slice(first, min(end, first + MOST_ROWS))
                if held and sum(len(kept[0]) for kept in held) + part.stop - part.start > MOST_ROWS:
                    yield piece()
                    held, pieces = [], pieces + 1
                held.append((ids[part], labels[part], whole[part]))
    if held:
        yield piece()


_BLOCK_TYPES = pa.schema([("block", pa.int64()), ("piece", pa.int64()), ("ids", pa.binary()), ("labels", pa.binary()), ("columns", pa.binary())])


def _anchors(batches: Iterator[pa.RecordBatch], every: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, piece, *packed in zip(*(column.to_pylist() for column in batch.columns)):
            ids, labels, columns = map(_unpack, packed)
            places = np.flatnonzero(ids % every == 0)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(places), piece, np.int64)), pa.array(places), pa.array(ids[places].astype(np.int64)),
                 pa.array(labels[places].astype(np.int64)), pa.array([_pack(columns[:, place]) for place in places], pa.binary())],
                ["piece", "place", "anchor_id", "label", "vector"])


def scan(anchor: np.ndarray, columns: np.ndarray, low: np.ndarray, high: np.ndarray, rows: np.ndarray,
         wanted: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Those of ``rows`` that may be sought, with their exact inner products with ``anchor``.

    ``low`` and ``high`` hold the least and greatest value of each column. ``wanted`` gets the least
    and the greatest score each row can still have and says which rows to keep.
    """
    order = np.argsort(-np.abs(anchor), kind="stable")
    factors = anchor[order]
    ends = np.stack([factors * low[order], factors * high[order]])
    rest_low, rest_high = (np.append(np.cumsum(side[::-1])[::-1], 0) for side in (ends.min(axis=0), ends.max(axis=0)))
    scores = np.zeros(len(rows), columns.dtype)
    for start in range(0, len(order), STEP):
        end = min(start + STEP, len(order))
        scores = scores + factors[start:end] @ columns[order[start:end][:, None], rows]
        keep = wanted(scores + rest_low[end], scores + rest_high[end])
        rows, scores = rows[keep], scores[keep]
        if not len(rows):
            break
    return rows, scores


def _among_highest(least: np.ndarray, most: np.ndarray, count: int) -> np.ndarray:
    """Rows that can be among the ``count`` highest."""
    return most >= np.partition(least, -count)[-count] if len(least) > count else np.ones(len(least), bool)


def _search(batches: Iterator[pa.RecordBatch], count: int, least_percent: int | None) -> Iterator[pa.RecordBatch]:
    """Finds the best rows of a block for each anchor that comes with it.

    Without ``least_percent`` these are other rows of the anchor's label; with it, rows of another
    label from that share of each of the anchor's ``tops`` up to the top itself.
    """
    for batch in batches:
        found = []
        for piece, *packed, anchors in zip(*(column.to_pylist() for column in batch.columns)):
            ids, labels, columns = map(_unpack, packed)
            low, high = columns.min(axis=1).astype(np.int64), columns.max(axis=1).astype(np.int64)
            reach = np.maximum(np.abs(low), np.abs(high)).sum(dtype=float)
            vectors = [_unpack(anchor["vector"]).astype(np.int64) for anchor in anchors]
            largest = max(int(np.abs(vector).max(initial=0)) for vector in vectors)
            kind = np.float64 if reach * largest < EXACT else np.int64
            columns, low, high = columns.astype(kind), low.astype(kind), high.astype(kind)
            rows_of = {label: np.flatnonzero(labels == label) for label in {anchor["label"] for anchor in anchors}}
            for anchor, vector in zip(anchors, vectors):
                width = min(len(vector), len(columns))
                look = partial(scan, vector[:width].astype(kind), columns[:width], low[:width], high[:width])
                rows, key = rows_of[anchor["label"]], (anchor["piece"], anchor["place"])
                if least_percent is None:
                    if piece == anchor["piece"]:
                        rows = rows[rows != anchor["place"]]
                    rows, scores = look(rows, partial(_among_highest, count=count))
                    found += [(*key, None, int(ids[k]), int(score)) for k, score in _best(ids, rows, scores, count)]
                    continue
                tops = [top for top in anchor["tops"] if top >= 0]
                if not tops:
                    continue
                others = np.ones(len(ids), bool)
                others[rows] = False
                floor, ceiling = -(-least_percent * min(tops) // 100), max(tops)
                rows, scores = look(np.flatnonzero(others), lambda least, most: (most >= floor) & (least <= ceiling))
                for top in tops:
                    inside = (100 * scores >= least_percent * top) & (scores <= top)
                    found += [(*key, top, int(ids[k]), int(score)) for k, score in _best(ids, rows[inside], scores[inside], count)]
        yield pa.RecordBatch.from_pylist([dict(zip(_FOUND_TYPES.names, row)) for row in found], _FOUND_TYPES)


_FOUND_TYPES = pa.schema([(name, pa.int64()) for name in ("piece", "place", "top", "vec_id", "score")])
FOUND = "piece long, place long, top long, vec_id long, score long"


def _best(ids: np.ndarray, rows: np.ndarray, scores: np.ndarray, count: int) -> Iterator[tuple[int, float]]:
    order = np.lexsort((ids[rows], -scores))[:count]
    return zip(rows[order], scores[order])


def _against_all(blocks: DataFrame, anchors: DataFrame, n_blocks: int, n_batches: int, search: Callable) -> DataFrame:
    """Runs ``search`` on every block with every batch of anchors; each batch is copied once for each block."""
    batch = F.pmod(F.xxhash64("piece", "place"), F.lit(n_batches))
    copies = (anchors.groupBy(batch.alias("batch")).agg(F.collect_list(F.struct(*anchors.columns)).alias("anchors"))
              .select("anchors", F.explode(F.expr(f"sequence(0L, {n_blocks - 1}L)")).alias("block")))
    return (blocks.join(copies, "block").select("piece", "ids", "labels", "columns", "anchors")
            .mapInArrow(search, FOUND))


def _ranked(found: DataFrame, count: int) -> DataFrame:
    best_first = Window.partitionBy("piece", "place", "top").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= count)


def hard_negatives(vectors: DataFrame, anchor_every: int = 100, positives: int = 5, negatives: int = 5, least_percent: int = 80,
                   scale: int = 256, id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding") -> DataFrame:
    """Mines hard negatives for the rows whose id is divisible by ``anchor_every``.

    Components are multiplied by ``scale`` and rounded down; a score is the inner product of two such
    vectors, and must fit in 64 bits. An anchor's positives are the ``positives`` best other rows of its
    label. For each of them the result has the ``negatives`` best rows of other labels that score at
    least ``least_percent`` of 100 of the positive's score and no more than it: ``anchor_id``,
    ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score``, ``negative_score``. Equal
    scores are ordered by id.

    Rows with a null id, label or vector, or a component that is null or not finite, take no part.
    Repeated rows are rows of their own, also as anchors. Of vectors of different lengths the shared
    components count. An empty table gives no rows. Other columns are not read.
    """
    spark, folder = vectors.sparkSession, new_work_folder(vectors.sparkSession, "hard-negatives")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).cast("long").alias("label"),
                          F.col(vector_col).cast("array<double>").alias("vector"))
    n_blocks = max(1, -(-rows.count() // BLOCK_ROWS))
    rows = (rows.where("vec_id is not null and label is not null and vector is not null")
            .withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks))))
    blocks = stored(rows.repartition("block").sortWithinPartitions("block").mapInArrow(partial(_columns, scale=scale), BLOCKS), "blocks")
    anchors = stored(blocks.mapInArrow(partial(_anchors, every=anchor_every), ANCHORS), "anchors")
    n_batches = max(1, -(-anchors.count() // ANCHOR_BATCH))

    best = _ranked(_against_all(blocks, anchors.withColumn("tops", F.array().cast("array<long>")), n_blocks, n_batches,
                                partial(_search, count=positives, least_percent=None)), positives)
    best = stored(best.select("piece", "place", F.col("vec_id").alias("positive_id"), F.col("score").alias("top")), "positives")
    tops = best.groupBy("piece", "place").agg(F.collect_set("top").alias("tops"))
    found = _ranked(_against_all(blocks, anchors.join(tops, ["piece", "place"]), n_blocks, n_batches,
                                 partial(_search, count=negatives, least_percent=least_percent)), negatives)
    return (found.join(best, ["piece", "place", "top"]).join(anchors.select("piece", "place", "anchor_id"), ["piece", "place"])
            .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"),
                    F.col("top").alias("positive_score"), F.col("score").alias("negative_score")))
