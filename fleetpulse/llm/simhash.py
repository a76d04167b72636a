"""Near-duplicate documents by SimHash, found with meet-in-the-middle ball hashing.

Two fingerprints within ``distance`` bits share a point within half that distance of
both. If every fingerprint emits all such points (its ball), near-duplicates meet at one.
A ball over 64 bits and radius 2 has 2,081 points, so the search runs in two steps that
together find the same pairs:

1. The 64 bits are cut into three blocks. At most a third of the differing bits lie in
   one of them, so the other two, a window, hold few enough for a small ball: 130 points
   per fingerprint over all windows. Fingerprints that meet are compared in full.
2. Where more than ``MOST_COMPARED`` fingerprints meet at one point, comparing them
   pairwise would cost the square of their number. They emit their full balls instead.
   All that meet at a point of a full ball are within ``distance``, so each is linked to
   the first one without any comparison.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.batches import id_and_text, rechunk, text_bytes
from fleetpulse.llm.components import connected_components, star_links
from fleetpulse.session import new_work_folder

BITS = 64
#: Fingerprints that meet at one point are compared pairwise up to this number.
MOST_COMPARED = 64
#: Rows compared at a time within a task.
CHUNK = 500_000
#: Shingle hashes whose bits are counted at a time.
HASHES = 65_536
SEED = 42


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """SimHash of a text: bit i is set if over half of the shingles' XXH64 values set it.

    Words are lower-cased (A-Z). A text with fewer words than a shingle is one shingle; one
    without words, or null, has fingerprint 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    size = min(shingle_words, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[:len(words) - size + 1].tolist(), ends[size - 1:].tolist())
    hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], np.uint64)
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), HASHES):
        bits = np.unpackbits(hashes[at:at + HASHES].view(np.uint8), bitorder="little")
        counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.uint64)[0])


def _fingerprints(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = np.fromiter((fingerprint(text, shingle_words) for text in text_bytes(batch["text"])),
                            np.uint64, batch.num_rows)
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text_hash"], pa.array(found.view(np.int64))],
                                         ["doc_id", "text_hash", "fingerprint"])


def ball(bits: list[int], radius: int) -> np.ndarray:
    """Every mask that flips at most ``radius`` of the given bits."""
    return np.array([sum(1 << bit for bit in flipped) for size in range(radius + 1)
                     for flipped in combinations(bits, size)], np.uint64)


def _windows(distance: int) -> list[tuple[int, np.uint64, np.ndarray]]:
    """Per pair of blocks: a tag that fits the left-out bits, the mask of the kept ones, and their ball."""
    blocks = [[int(bit) for bit in block] for block in np.array_split(np.arange(BITS), 3)]
    radius = (distance * 2 // 3 + 1) // 2
    windows = []
    for number, left_out in enumerate(blocks):
        kept = [bit for block in blocks if block is not left_out for bit in block]
        windows.append((number << left_out[0], np.uint64(sum(1 << bit for bit in kept)), ball(kept, radius)))
    return windows


def _emit_points(batches: Iterator[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    windows = _windows(distance)
    for batch in batches:
        prints = batch["fingerprint"].to_numpy(zero_copy_only=False).view(np.uint64)
        for start in range(0, len(prints), 2_000):
            some = prints[start:start + 2_000]
            for tag, kept, flips in windows:
                yield _points(((some & kept)[:, None] ^ flips) | np.uint64(tag), some)


def _emit_balls(batches: Iterator[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    """The full balls. With an odd distance their rims meet one bit too far apart and are marked as outer."""
    bits = list(range(BITS))
    flips = ball(bits, (distance + 1) // 2)
    outer = np.arange(len(flips)) >= len(ball(bits, distance // 2))
    for batch in batches:
        prints = batch["fingerprint"].to_numpy(zero_copy_only=False).view(np.uint64)
        for start in range(0, len(prints), 200):
            some = prints[start:start + 200]
            points = _points(some[:, None] ^ flips, some)
            yield points.add_column(1, "outer", pa.array(np.tile(outer, len(some))))


def _points(points: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
    owners = np.repeat(prints, points.shape[1])
    return pa.RecordBatch.from_arrays([pa.array(points.ravel().view(np.int64)), pa.array(owners.view(np.int64))],
                                      ["point", "fingerprint"])


def _meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Chunks of sorted rows with, per row, how many rows of its point came before it.

    A chunk repeats the last ``MOST_COMPARED`` rows of its first point from the chunk before,
    so rows that meet across chunks are seen together.
    """
    points = prints = np.zeros(0, np.int64)
    ranks = np.zeros(0, np.int64)
    for table in rechunk(batches, CHUNK):
        new = table["point"].to_numpy()
        before = int(ranks[-1]) + 1 if len(points) and points[-1] == new[0] else 0
        starts = np.flatnonzero(np.concatenate([[True], new[1:] != new[:-1]]))
        rank = np.arange(len(new)) - np.repeat(starts, np.diff(np.append(starts, len(new))))
        if before:
            rank[:starts[1] if len(starts) > 1 else len(new)] += before
        same = np.flatnonzero(points[-MOST_COMPARED:] == new[0]) + max(0, len(points) - MOST_COMPARED)
        points = np.concatenate([points[same], new])
        prints = np.concatenate([prints[same], table["fingerprint"].to_numpy()])
        ranks = np.concatenate([ranks[same], rank])
        yield points, prints, ranks


def _compare(batches: Iterator[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    """Links between fingerprints that meet; b is null for those that meet too many others."""
    for points, prints, ranks in _meetings(batches):
        full = np.isin(points, points[ranks >= MOST_COMPARED])
        crowded = np.unique(prints[full])
        left, right = [], []
        at = np.flatnonzero(~full)
        for step in range(1, MOST_COMPARED):
            at = at[at + step < len(points)]
            at = at[points[at] == points[at + step]]
            if not len(at):
                break
            near = at[np.bitwise_count(prints[at] ^ prints[at + step]) <= distance]
            left.append(prints[near])
            right.append(prints[near + step])
        a, b = star_links(np.concatenate(left), np.concatenate(right)) if left else (prints[:0], prints[:0])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate([a, crowded])), pa.concat_arrays([pa.array(b), pa.nulls(len(crowded), pa.int64())])],
            ["a", "b"])


def _link_to_first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links all that meet at a point to its first fingerprint, unless all of them are outer ones."""
    point = first = apart = None
    for table in rechunk(batches, CHUNK):
        points, prints = table["point"].to_numpy(), table["fingerprint"].to_numpy()
        starts = np.flatnonzero(np.concatenate([[True], points[1:] != points[:-1]]))
        heads, outer = prints[starts], table["outer"].to_numpy()[starts]
        if points[0] == point:
            heads[0], outer[0] = first, apart
        point, first, apart = points[-1], heads[-1], outer[-1]
        sizes = np.diff(np.append(starts, len(points)))
        linked = ~np.repeat(outer, sizes)
        a, b = star_links(prints[linked], np.repeat(heads, sizes)[linked])
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])


def _meet(prints: DataFrame, emit: Callable, link: Callable, schema: str = "point long, fingerprint long") -> DataFrame:
    points = prints.select("fingerprint").mapInArrow(emit, schema)
    return points.repartition("point").sortWithinPartitions(*points.columns).mapInArrow(link, "a long, b long")


def near_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that join all distinct fingerprints within ``distance`` bits of each other.

    Not every pair is listed: a cluster gets a few links per member, enough to connect it.
    """
    spark = prints.sparkSession
    found = _meet(prints, partial(_emit_points, distance=distance), partial(_compare, distance=distance)).distinct()
    folder = new_work_folder(spark, "simhash-links")
    found.write.parquet(folder)
    found = spark.read.schema("a long, b long").parquet(folder)
    crowded = found.where("b is null").select(F.col("a").alias("fingerprint")).distinct()
    return found.where("b is not null").unionByName(_meet(
        crowded, partial(_emit_balls, distance=distance), _link_to_first, "point long, outer boolean, fingerprint long"))


def _text_hash(text: Column) -> Column:
    """Tells the texts of rows that share an id apart."""
    return F.xxhash64(text.cast("string"))


def _find_groups(docs: DataFrame, shingle_words: int, distance: int, id_col: str, text_col: str) -> tuple[DataFrame, DataFrame]:
    """The fingerprint of every row, and per distinct fingerprint the root of its group and its ``first`` row.

    First is the row with the smallest id; rows without an id come last.
    """
    spark = docs.sparkSession
    folder = new_work_folder(spark, "simhash-prints")
    source = id_and_text(docs, id_col, text_col).withColumn("text_hash", _text_hash(F.col("text")))
    schema = f"doc_id {source.schema['doc_id'].dataType.simpleString()}, text_hash long, fingerprint long"
    source.mapInArrow(partial(_fingerprints, shingle_words=shingle_words), schema).write.parquet(folder)
    prints = spark.read.schema(schema).parquet(folder)
    # Copies share a fingerprint, so only one row per distinct fingerprint enters the search.
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")).alias("first")
    distinct = prints.groupBy("fingerprint").agg(first)
    roots = connected_components(near_links(distinct, distance))
    return prints, (distinct.join(roots, distinct.fingerprint == roots.node, "left")
                    .select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")))


def near_duplicates(docs: DataFrame, shingle_words: int = 4, distance: int = 4,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups documents whose SimHash fingerprints are linked by steps of at most ``distance`` bits.

    Returns one row per row of ``docs``: ``doc_id``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id that the links reach, the document's own included.
    Null and empty texts have fingerprint 0 and are linked like any other. Rows with a null
    id take part; a group of nothing else has a null component. An empty table gives no rows.
    """
    prints, groups = _find_groups(docs, shingle_words, distance, id_col, text_col)
    lowest = groups.groupBy("root").agg(F.min("first").alias("lowest"))
    components = groups.join(lowest, "root").select("fingerprint", F.col("lowest.doc_id").alias("component_id"))
    return prints.join(components, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 4, distance: int = 4,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Keeps exactly one row of each near-duplicate group, the one with the smallest id.

    All columns stay as they are. Of rows with the same id and text one stays; rows that share
    an id but not the text are judged one by one. A row without an id stays only if its group
    has no other.
    """
    _, groups = _find_groups(docs, shingle_words, distance, id_col, text_col)
    # A null id and an empty one may share a key: with the same text they are in one group anyway.
    id_key = lambda column: F.coalesce(F.col(column).cast("string"), F.lit("")).alias("id_key")
    kept = groups.groupBy("root").agg(F.min("first").alias("first")).select(id_key("first.doc_id"), "first.text_hash")
    rows = docs.select(F.struct("*").alias("row"), id_key(id_col), _text_hash(F.col(text_col)).alias("text_hash"))
    key = ["id_key", "text_hash"]
    return rows.dropDuplicates(key).join(kept, key, "left_semi").select("row.*")
