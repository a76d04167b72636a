"""Benchmark decontamination: documents that contain most of a test item.

A test item is short and a document may be very long, so their similarity is tiny even
when the item is copied whole. What counts is containment: the share of the item's
five-word shingles that the document holds. An item of fewer words is a shingle of its own.

Each item gets a MinHash sketch, its shingles with the smallest hashes. A document that
holds at least ``containment`` of n shingles misses at most ``n - ceil(containment * n)`` of
them, so a sketch of one more than that can't be missed whole. Items are partitioned by
size and each partition takes the sketch length that its largest items need. A document
that holds a shingle of an item's sketch is a candidate; it is then checked by counting the
item's shingles in it exactly.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.batches import id_and_text, text_bytes

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
#: Shorter items, such as "yes" or "New York", are in many documents that never saw the benchmark.
LEAST_WORDS = 3
#: Characters of test items that are sent to all executors at once; more items take more passes.
BLOCK_CHARS = 16_000_000

#: ASCII control characters, white space and punctuation separate words.
SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
TO_SPACES = bytes.maketrans(SEPARATORS, b" " * len(SEPARATORS))
#: No-break space, Latin-1 punctuation, the general punctuation block and that of Chinese and Japanese, as UTF-8.
WIDE_PUNCTUATION = re.compile(rb"\xc2[\xa0-\xbf]|\xe2\x80[\x80-\xbf]|\xe3\x80[\x80-\x83\x88-\x91]|\xef\xbc[\x81-\x8f\x9a-\x9f]")
#: Letters of scripts without spaces between words: Thai to Lao, Myanmar, Khmer, kana and Han. Each is a word.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\U00020000-\U0003ffff]")

_BASE = np.uint64(0x9E3779B97F4A7C15)
#: Bytes hashed at a time.
_SPAN = 1 << 20
_POWERS = np.cumprod(np.full(_SPAN, _BASE))


def normal_words(text: bytes | None) -> list[bytes]:
    """Words in lower case, without punctuation; single letters in scripts that put no spaces."""
    data = text or b""
    if not data.isascii():
        data = WIDE_PUNCTUATION.sub(b" ", UNSPACED.sub(r" \g<0> ", data.decode("utf-8", "replace").lower()).encode())
    return data.translate(TO_SPACES).lower().split()


def shingle_hashes(words: list[bytes], size: int = SHINGLE_WORDS) -> np.ndarray:
    """A 64-bit hash per shingle: equal shingles have equal hashes, wherever they stand.

    Each word gets a polynomial hash from running sums over the text's bytes, so there is no
    Python call per word; a shingle's hash mixes those of its words in order.
    """
    if len(words) < size:
        return np.zeros(0, np.uint64)
    hashes = [_word_hashes(part) for part in _spans(words)]
    word = np.concatenate(hashes)
    total = np.zeros(len(word) - size + 1, np.uint64)
    for number in range(size):
        total = (total ^ word[number:len(word) - size + 1 + number]) * _BASE
        total ^= total >> np.uint64(29)
    return total


def _spans(words: list[bytes]) -> Iterator[list[bytes]]:
    """Cuts the words into runs of at most ``_SPAN`` bytes; a longer word is a run of its own."""
    start, size = 0, 0
    if sum(map(len, words)) + len(words) <= _SPAN:
        yield words
        return
    for at, word in enumerate(words):
        if size + len(word) + 1 > _SPAN and at > start:
            yield words[start:at]
            start, size = at, 0
        size += len(word) + 1
    yield words[start:]


def _word_hashes(words: list[bytes]) -> np.ndarray:
    if len(words) == 1 and len(words[0]) >= _SPAN:
        return np.array([xxhash.xxh64_intdigest(words[0])], np.uint64)
    data = np.frombuffer(b" ".join(words) + b" ", np.uint8)
    running = np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _POWERS[:len(data)])
    ends = np.flatnonzero(data == 32)
    starts = np.concatenate([[0], ends[:-1] + 1])
    sums = running[ends] - np.concatenate([np.zeros(1, np.uint64), running[ends[:-1]]])
    # Scaling by the power that is missing up to the span's end makes the sum independent of the place.
    return sums * _POWERS[_SPAN - 1 - starts]


class Items:
    """Test items with their shingles and an index from sketch hashes to items."""

    def __init__(self, items: Iterable[tuple[object, bytes | None]], containment: float, least_words: int):
        self.ids, self.shingles, self.needed = [], [], []
        #: Words in a shingle: one length for most items, and those of shorter items.
        self.sizes = set()
        owners = defaultdict(list)
        for key, text in items:
            words = normal_words(text)
            if len(words) < max(1, least_words):
                continue
            size = min(SHINGLE_WORDS, len(words))
            self.sizes.add(size)
            hashes = shingle_hashes(words, size)
            wanted = {b" ".join(words[i:i + size]) for i in range(len(hashes))}
            distinct = np.unique(hashes)
            for value in distinct[:sketch_length(len(distinct), containment)].tolist():
                owners[value].append(len(self.ids))
            self.ids.append(key)
            self.shingles.append(wanted)
            self.needed.append(math.ceil(round(containment * len(wanted), 9)))
        self.owners = dict(owners)
        self.sketch = np.array(sorted(self.owners), np.uint64)
        #: One bit of each sketch hash's low bits: most shingles of a document end here.
        self.filter = np.zeros(1 << 20, bool)
        self.filter[self._low_bits(self.sketch)] = True

    @staticmethod
    def _low_bits(hashes: np.ndarray) -> np.ndarray:
        return (hashes & np.uint64((1 << 20) - 1)).astype(np.int64)

    def found_in(self, text: bytes | None) -> list[tuple[int, int, int]]:
        """(item number, its shingles, those in the text) of the items that the text contains."""
        words = normal_words(text)
        hits = np.zeros(0, np.uint64)
        for size in self.sizes:
            hashes = shingle_hashes(words, size)
            hits = np.union1d(hits, hashes[self.filter[self._low_bits(hashes)]])
        hits = np.intersect1d(hits, self.sketch) if len(hits) else hits
        if not len(hits):
            return []
        held = {b" ".join(words[i:i + size]) for size in self.sizes for i in range(len(words) - size + 1)}
        found = []
        for item in sorted({item for value in hits.tolist() for item in self.owners[value]}):
            count = len(self.shingles[item] & held)
            if count >= self.needed[item]:
                found.append((item, len(self.shingles[item]), count))
        return found


def sketch_length(shingles: int, containment: float) -> int:
    """Hashes in the sketch of an item: what the largest items of its size partition need.

    Partitions end at powers of two. Any document that holds enough of the item's shingles
    holds at least one of that many.
    """
    largest = 1 << (shingles - 1).bit_length()
    return min(shingles, largest - math.ceil(round(containment * largest, 9)) + 1)


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[object, bytes | None]]]:
    """The items in blocks of a bounded size, read one partition at a time."""
    block, size = [], 0
    for row in benchmark.toLocalIterator():
        block.append((row.item_id, row.text.encode()))
        size += len(row.text)
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


def contaminated(docs: DataFrame, benchmark: DataFrame, containment: float = CONTAINMENT,
                 id_col: str = "doc_id", text_col: str = "text",
                 item_id_col: str = "item_id", item_text_col: str = "text", least_words: int = LEAST_WORDS) -> DataFrame:
    """Pairs of a document and a test item that it contains.

    Returns ``doc_id``, ``item_id``, ``n_shingles`` (distinct five-word shingles of the item)
    and ``n_found`` (those that the document holds), for every pair with
    ``n_found >= containment * n_shingles``. Letter case and punctuation don't count. An item of
    fewer than five words must be there whole; those of fewer than ``least_words`` and null texts
    match nothing. Each letter of a script without spaces, such as Chinese, is a word. Repeated rows on
    either side give repeated pairs; ids may be null. Without a match the result is empty.

    The benchmark is the query set: it is compared with all documents in blocks of bounded
    size, each one pass over the documents; the usual benchmark is a single block.
    """
    source = id_and_text(docs, id_col, text_col)
    items = (benchmark.select(F.col(item_id_col).alias("item_id"), F.col(item_text_col).cast("string").alias("text"))
             .where("text is not null"))
    doc_kind = source.schema["doc_id"].dataType.simpleString()
    item_kind = items.schema["item_id"].dataType.simpleString()
    schema = f"doc_id {doc_kind}, item_id {item_kind}, n_shingles long, n_found long"
    result = None
    for block in _blocks(items):
        found = source.mapInArrow(_search(source.sparkSession.sparkContext.broadcast(block), containment, least_words,
                                          items.schema["item_id"].dataType), schema)
        result = found if result is None else result.unionByName(found)
    return result if result is not None else source.sparkSession.createDataFrame([], schema)


def _search(block, containment: float, least_words: int, item_type):
    from pyspark.sql.pandas.types import to_arrow_type

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = Items(block.value, containment, least_words)
        for batch in batches:
            at, rows = [], []
            for number, text in enumerate(text_bytes(batch["text"])):
                for found in items.found_in(text):
                    at.append(number)
                    rows.append(found)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(at, pa.int64())),
                 pa.array([items.ids[item] for item, _, _ in rows], to_arrow_type(item_type)),
                 pa.array([size for _, size, _ in rows], pa.int64()), pa.array([count for _, _, count in rows], pa.int64())],
                ["doc_id", "item_id", "n_shingles", "n_found"])

    return search


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, containment: float = CONTAINMENT,
                      id_col: str = "doc_id", text_col: str = "text", least_words: int = LEAST_WORDS) -> DataFrame:
    """The rows of ``docs`` whose text contains no test item, with all their columns.

    Each row is judged by its own text, so repeated and null ids make no difference.
    """
    items = benchmark.select("item_id", F.col("text").cast("string").alias("text")).where("text is not null")
    at = docs.columns.index(text_col)
    for block in _blocks(items):
        docs = docs.mapInArrow(_keep_clean(docs.sparkSession.sparkContext.broadcast(block), containment, least_words, at), docs.schema)
    return docs


def _keep_clean(block, containment: float, least_words: int, at: int):
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = Items(block.value, containment, least_words)
        for batch in batches:
            yield batch.filter(pa.array([not items.found_in(text) for text in text_bytes(batch.column(at))], pa.bool_()))

    return keep
