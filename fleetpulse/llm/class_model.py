"""Log probability of documents under a class-based bigram model.

Exchange clustering puts words into classes so that a class predicts the next one well. A
word's probability is that of its class after the one before, times its share of its class.
The most frequent words are clustered by themselves and rarer ones by their endings, so every
word, seen or not, has a class. Counts cover every word of all training texts, however many there
are. Counts of the most frequent words, a fixed number, are sent to all executors; those of all
others, most of the vocabulary, are joined.

Pairs of neighbours are stored once, dealt out by word. In each round the most frequent words
and the endings move one at a time, against all classes; then the other words move at once,
each to its best class by what stands next to it.
"""

from __future__ import annotations

import hashlib
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.batches import SLICE, id_and_text, text_bytes
from fleetpulse.llm.language import held_out
from fleetpulse.session import new_work_folder

#: Ends every text and is counted as a token; no word holds white space.
END = b"\n"
#: Words whose counts every executor knows, and the longest of them.
SHARED_WORDS, LONGEST_SHARED = 200_000, 64
#: Words seen this often are clustered by themselves, the most frequent ones if there are more than fit in memory.
LEAST_SEEN, MOST_CLUSTERED = 20, 100_000
#: Units that move one at a time: the most frequent words, and groups of endings of this many bytes for rarer words.
CLUSTERED_WORDS, ENDING_GROUPS, ENDING = 512, 256, 3
#: Rounds in which all other clustered words move, and how many are weighed at once.
ROUNDS, WEIGHED_AT_ONCE = 6, 256
CLASSES, SWEEPS = 32, 10
#: Weight of a class's overall share in its probability after another one.
SMOOTHING = 10.0
#: Distinct words that a task counts before it hands the counts on.
COUNTED_AT_ONCE = 200_000
#: Tokens whose pairs a task counts before it hands the counts on.
PAIRED_AT_ONCE = 2_000_000
PAIRS = "part int, packs array<struct<mirrored:boolean,pairs:binary,n:binary>>"

#: The last of them is the end; the units of all other clustered words follow.
UNITS = CLUSTERED_WORDS + ENDING_GROUPS + 1


def tokens(text: bytes | None) -> list[bytes]:
    """Words in lower case (A-Z), then the end."""
    return [*(text or b"").lower().split(), END]


def _ending(word: bytes) -> int:
    return CLUSTERED_WORDS + zlib.crc32(word[-ENDING:]) % ENDING_GROUPS


class Units(dict):
    """Maps a word to its clustered unit: its own, or that of its ending. Long words are known by their SHA-256."""

    def __init__(self, clustered: list[bytes]):
        super().__init__({word: number for number, word in enumerate(clustered[:CLUSTERED_WORDS])})
        self.update((word, number) for number, word in enumerate(clustered[CLUSTERED_WORDS:], UNITS))
        self[END] = UNITS - 1

    def __missing__(self, word: bytes) -> int:
        if len(word) > LONGEST_SHARED:
            return self.get(hashlib.sha256(word).digest(), _ending(word))
        unit = _ending(word)
        if len(self) < COUNTED_AT_ONCE:
            self[word] = unit
        return unit


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[bytes] = Counter()
    for batch in batches:
        for text in text_bytes(batch["text"]):
            counts.update(tokens(text))
            if len(counts) >= COUNTED_AT_ONCE:
                yield _counted(counts)
                counts = Counter()
    yield _counted(counts)


def _counted(counts: Counter) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["word", "n"])


def count_words(texts: DataFrame) -> DataFrame:
    """How often each token occurs in all texts: ``word``, ``n``."""
    return texts.select("text").mapInArrow(_count_words, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def clustered_words(word_counts: DataFrame) -> list[bytes]:
    """All words with a unit of their own, most frequent first; ``CLUSTERED_WORDS`` have one however rare they are."""
    short = F.when(F.length("word") > LONGEST_SHARED, F.unhex(F.sha2("word", 256))).otherwise(F.col("word"))
    words = word_counts.where(F.col("word") != F.lit(bytearray(END))).select(short.alias("word"), "n")
    found = (words.where(F.col("n") >= LEAST_SEEN).orderBy(F.desc("n"), "word").limit(MOST_CLUSTERED), words.orderBy(F.desc("n"), "word").limit(CLUSTERED_WORDS))
    return max((frame.toArrow() for frame in found), key=len).sort_by([("n", "descending"), ("word", "ascending")])["word"].to_pylist()


def store_pairs(texts: DataFrame, clustered: list[bytes], parts: int, folder: str) -> DataFrame:
    """Counts which unit follows which in all texts, and stores the counts in ``parts`` rows.

    A pair lies in the part of its first word, or of its second if the first is one of the first
    ``UNITS``; a mirrored copy lies in the second one's part if neither is. So each part
    has all neighbours of its words, and no frequent word burdens a single part.
    """
    shared, size = texts.sparkSession.sparkContext.broadcast(clustered), _units(clustered)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        units, held, arrays = Units(shared.value), [], []
        for batch in batches:
            for text in text_bytes(batch["text"]):
                held += map(units.__getitem__, tokens(text))
                if len(held) > 500_000:
                    arrays.append(np.array(held, np.int32))
                    held = []
                    if sum(map(len, arrays)) > PAIRED_AT_ONCE:
                        yield _packed(np.concatenate(arrays), size, parts)
                        arrays = []
        if held or arrays:
            yield _packed(np.concatenate([*arrays, np.array(held, np.int32)]), size, parts)

    (texts.select("text").mapInArrow(count, "part int, mirrored boolean, pairs binary, n binary")
     .groupBy("part").agg(F.collect_list(F.struct("mirrored", "pairs", "n")).alias("packs")).write.parquet(folder))
    return texts.sparkSession.read.schema(PAIRS).parquet(folder)


def _units(clustered: list[bytes]) -> int:
    return UNITS + max(0, len(clustered) - CLUSTERED_WORDS)


def _packed(units: np.ndarray, size: int, parts: int) -> pa.RecordBatch:
    """Counted pairs of neighbours; whole texts in a row, each starting after the end of another."""
    after = units.astype(np.int64)
    pairs, n = np.unique(np.concatenate([[UNITS - 1], after[:-1]]) * size + after, return_counts=True)
    first, second = np.divmod(pairs, size)
    both = (first >= UNITS) & (second >= UNITS)
    turned = second[both] * size + first[both]
    order = np.argsort(turned)
    pack, rows = zstandard.ZstdCompressor(level=1).compress, []
    for mirrored, keys, times, home in ((False, pairs, n, np.where(first >= UNITS, first, second)),
                                        (True, turned[order], n[both][order], second[both][order])):
        part = (home - UNITS) % parts
        order = np.argsort(part, kind="stable")
        ends = np.cumsum(np.bincount(part, minlength=parts))
        for number, (start, end) in enumerate(zip([0, *ends[:-1]], ends)):
            if start < end:
                here = order[start:end]
                rows.append((number, mirrored, pack(np.diff(keys[here], prepend=0).tobytes()), pack(times[here].astype(np.int32).tobytes())))
    kinds = (pa.int32(), pa.bool_(), pa.binary(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], ["part", "mirrored", "pairs", "n"])


def _unpacked(packs: pa.Scalar, size: int) -> Iterator[tuple[bool, np.ndarray, np.ndarray, np.ndarray]]:
    """Whether each pack is mirrored, its words, their neighbours and counts."""
    unpack = zstandard.ZstdDecompressor().decompress
    for pack in packs.values:
        pairs = np.cumsum(np.frombuffer(unpack(pack["pairs"].as_py()), np.int64))
        yield pack["mirrored"].as_py(), *np.divmod(pairs, size), np.frombuffer(unpack(pack["n"].as_py()), np.int32)


def _summed(found: list[tuple[np.ndarray, np.ndarray]], size: int) -> np.ndarray:
    """The sum of the counts at each place; ``found`` has arrays of places and counts."""
    places, counts = (np.concatenate(column) for column in zip(*found)) if found else (np.zeros(0, np.int64), None)
    return np.bincount(places, counts, size).astype(float)


def count_groups(pairs: DataFrame, group: np.ndarray, groups: int) -> np.ndarray:
    """How often each group of units follows each other one; ``group`` has each unit's."""
    shared, size = pairs.sparkSession.sparkContext.broadcast(group), len(group)

    def rows(totals: dict[int, np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(totals.keys(), pa.int32()), pa.array([total.tobytes() for total in totals.values()], pa.binary())],
                                          ["group", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, total = shared.value, np.zeros(groups * groups, np.int64)
        for batch in batches:
            for packs in batch["packs"]:
                found = [(group[first] * groups + group[second], n) for mirrored, first, second, n in _unpacked(packs, size) if not mirrored]
                total += _summed(found, groups * groups).astype(np.int64)
        yield rows({number: row for number, row in enumerate(total.reshape(groups, groups)) if row.any()})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for number, n in zip(batch["group"].to_pylist(), batch["n"]):
                totals[number] = totals.get(number, 0) + np.frombuffer(n.as_py(), np.int64)
        yield rows(totals)

    found = pairs.mapInArrow(count, "group int, n binary").repartition("group").mapInArrow(add, "group int, n binary").toArrow()
    total = np.zeros((groups, groups))
    for number, n in zip(found["group"].to_pylist(), found["n"].to_pylist()):
        total[number] = np.frombuffer(n, np.int64)
    return total


def best_classes(pairs: DataFrame, of: np.ndarray, table: np.ndarray, parts: int, turn: int) -> tuple[np.ndarray, np.ndarray]:
    """The units after the first ``UNITS`` that belong in another class, and that class.

    Every other unit is weighed in each turn, so that neighbours don't all move at once.
    """
    shared, size, classes = pairs.sparkSession.sparkContext.broadcast((of, table)), len(of), len(table)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of, table = shared.value
        for batch in batches:
            for part, packs in zip(batch["part"].to_pylist(), batch["packs"]):
                units = np.arange(UNITS + part, size, parts)
                found, looped = [], []
                for mirrored, first, second, n in _unpacked(packs, size):
                    own = first >= UNITS
                    # Neighbours after a unit stand before those that precede it.
                    home, near = np.where(own, first, second) - UNITS, of[np.where(own, second, first)]
                    kept, side = home >= 0, ~own | mirrored
                    found.append((((home // parts * 2 + side) * classes + near)[kept], n[kept]))
                    if not mirrored:
                        loop = own & (first == second)
                        looped.append((home[loop] // parts, n[loop]))
                near = _summed(found, len(units) * 2 * classes).reshape(len(units), 2, classes)
                loops = _summed(looped, len(units))
                chosen = np.flatnonzero((np.arange(len(units)) + turn) % 2)
                for start in range(0, len(chosen), WEIGHED_AT_ONCE):
                    at = chosen[start:start + WEIGHED_AT_ONCE]
                    each, own, loop = np.arange(len(at)), of[units[at]], loops[at]
                    out, into = near[at, 0], near[at, 1]
                    out[each, own] -= loop
                    into[each, own] -= loop
                    without = np.repeat(table[None], len(at), axis=0)
                    without[each, own] -= out
                    without[each, :, own] -= into
                    without[each, own, own] -= loop
                    gain = _gains(without, out, into, loop)
                    best = np.argmax(gain[:, :-1], axis=1)
                    moved = gain[each, best] > gain[each, own] + 1e-9
                    yield pa.RecordBatch.from_arrays([pa.array(units[at][moved]), pa.array(best[moved])], ["unit", "class"])

    found = pairs.mapInArrow(weigh, "unit long, class long").toArrow()
    return found["unit"].to_numpy(), found["class"].to_numpy()


def _log_of(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def _gains(table: np.ndarray, out: np.ndarray, into: np.ndarray, loop: np.ndarray) -> np.ndarray:
    """What a unit adds to the log likelihood in each class; ``table`` counts the pairs of classes without it.

    ``out`` and ``into`` count the classes after and before it, ``loop`` itself. Takes one unit or an array of them.
    """
    logs, both = _log_of(table), np.diagonal(table, axis1=-2, axis2=-1)
    rows, columns = table.sum(axis=-1) + into, table.sum(axis=-2) + out
    loop, sent, got = np.asarray(loop)[..., None], out.sum(axis=-1, keepdims=True), into.sum(axis=-1, keepdims=True)
    gain = (_log_of(table + out[..., None, :]) - logs).sum(axis=-1) + (_log_of(table + into[..., None]) - logs).sum(axis=-2)
    gain += _log_of(both + out + into + loop) + _log_of(both) - _log_of(both + out) - _log_of(both + into)
    return gain - (_log_of(rows + sent + loop) - _log_of(rows) + _log_of(columns + got + loop) - _log_of(columns))


def exchange_clustering(pairs: np.ndarray, classes: int = CLASSES, sweeps: int = SWEEPS, start: np.ndarray | None = None,
                        free: int | None = None) -> np.ndarray:
    """The class of each unit. Moves one at a time to where neighbouring classes predict each other best.

    Ends when no move helps or after ``sweeps`` rounds. Only the first ``free`` units move, by default all
    but the last, the end, which has a class of its own.
    """
    size = len(pairs)
    free = size - 1 if free is None else free
    of = np.append(np.arange(size - 1) % (classes - 1), classes - 1) if start is None else start.copy()
    member = np.eye(classes)[of]
    after, before = pairs @ member, pairs.T @ member
    table = member.T @ after
    order = np.argsort(-pairs.sum(axis=1), kind="stable")
    for _ in range(sweeps):
        moved = 0
        for unit in order[order < free].tolist():
            own, loop = of[unit], pairs[unit, unit]
            out, into = after[unit].copy(), before[unit].copy()
            out[own] -= loop
            into[own] -= loop
            table[own] -= out
            table[:, own] -= into
            table[own, own] -= loop
            gain = _gains(table, out, into, loop)
            best = int(np.argmax(gain[:-1]))
            if gain[best] <= gain[own] + 1e-9:
                best = own
            table[best] += out
            table[:, best] += into
            table[best, best] += loop
            if best != own:
                moved += 1
                of[unit] = best
                after[:, own] -= pairs[:, unit]
                after[:, best] += pairs[:, unit]
                before[:, own] -= pairs[unit]
                before[:, best] += pairs[unit]
        if not moved:
            break
    return of


def _likelihood(table: np.ndarray) -> float:
    return _log_of(table).sum() - _log_of(table.sum(axis=0)).sum() - _log_of(table.sum(axis=1)).sum()


def cluster(pairs: DataFrame, clustered: list[bytes], parts: int) -> tuple[np.ndarray, np.ndarray]:
    """The class of every unit, and how often each class follows each other one.

    Starts with each word in the class of its ending. Ends when a round brings nothing or after ``ROUNDS``.
    """
    endings = np.array([_ending(word) for word in clustered[CLUSTERED_WORDS:]], np.int64)
    first = exchange_clustering(count_groups(pairs, np.append(np.arange(UNITS), endings), UNITS), CLASSES)
    of, best = np.append(first, first[endings]), None
    for turn in range(ROUNDS + 1):
        # The words that move at once count as one unit per class here.
        counts = count_groups(pairs, np.append(np.arange(UNITS), UNITS + of[UNITS:]), UNITS + CLASSES)
        units = exchange_clustering(counts, CLASSES, start=np.append(of[:UNITS], np.arange(CLASSES)), free=UNITS - 1)
        of = np.append(units[:UNITS], of[UNITS:])
        member = np.eye(CLASSES)[units]
        table = member.T @ counts @ member
        if best and _likelihood(table) <= _likelihood(best[1]):
            break
        best = of, table
        if turn == ROUNDS or len(of) == UNITS:
            break
        moved, to = best_classes(pairs, of, table, parts, turn)
        of = of.copy()
        of[moved] = to
    return best


@dataclass
class Model:
    """``classes`` has each unit's class; ``steps``, per pair of classes, the log10 probability of one count in the second one."""

    words: list[bytes]
    counts: np.ndarray
    clustered: list[bytes]
    classes: np.ndarray
    steps: np.ndarray
    total: int
    distinct: int


def train(texts: DataFrame, word_counts: DataFrame, folder: str) -> Model:
    """Clusters the words of all ``texts``; ``word_counts`` is the stored result of ``count_words``. Pairs are stored in ``folder``."""
    size = word_counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("total"), F.count("*").alias("distinct")).first()
    top = (word_counts.where(F.length("word") <= LONGEST_SHARED).where(F.col("word") != F.lit(bytearray(END)))
           .orderBy(F.desc("n"), "word").limit(SHARED_WORDS).toArrow())
    clustered, parts = clustered_words(word_counts), int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    of, table = cluster(store_pairs(texts, clustered, parts, folder), clustered, parts)
    in_class = table.sum(axis=0)
    share = (in_class + 1) / (in_class.sum() + CLASSES)
    follows = (table + SMOOTHING * share) / (table.sum(axis=1, keepdims=True) + SMOOTHING)
    types = np.bincount(of[:UNITS], _types(word_counts, clustered), CLASSES) + np.bincount(of[UNITS:], minlength=CLASSES)
    steps = np.log10(follows) - np.log10(in_class + types + 1)
    return Model(top["word"].to_pylist(), top["n"].to_numpy(), clustered, of.astype(np.int8), steps, size.total, size.distinct)


def _types(word_counts: DataFrame, clustered: list[bytes]) -> np.ndarray:
    """Distinct words of each of the first ``UNITS`` units; all others have one."""
    shared = word_counts.sparkSession.sparkContext.broadcast(clustered)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        units, total = Units(shared.value), np.zeros(UNITS, np.int64)
        for batch in batches:
            total += np.bincount([units[word] for word in text_bytes(batch["word"])], minlength=UNITS)[:UNITS].astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(UNITS)), pa.array(total)], ["unit", "n"])

    rows = word_counts.select("word").mapInArrow(count, "unit long, n long").groupBy("unit").agg(F.sum("n").alias("n")).collect()
    total = np.zeros(UNITS)
    for row in rows:
        total[row.unit] = row.n
    return total


SCORED = "row long, doc_id {id}, n_tokens long, n_known long, log_counts double, log_classes double, rare array<struct<word:binary,n:int>>"


def _score(docs: DataFrame, model: Model, end_count: int, schema: str) -> DataFrame:
    """What each text's shared words give, and its other words with their numbers."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        units = Units(model.clustered)
        number = {word: at for at, word in enumerate(model.words)}
        number[END] = len(number)
        logs = np.log10(np.append(model.counts, end_count) + 1.0)
        row = TaskContext.get().partitionId() << 40
        for part in (batch.slice(start, SLICE) for batch in batches for start in range(0, batch.num_rows, SLICE)):
            rows, rare, times, ends = [], [], [], [0]
            for text in text_bytes(part["text"]):
                words = tokens(text)
                of = model.classes[[units[word] for word in words]]
                steps = model.steps[np.append(of[-1:], of[:-1]), of].sum()  # a text starts after an end
                at = np.array([number.get(word, -1) for word in words])
                if at.min() < 0:
                    others = Counter(words[place] for place in np.flatnonzero(at < 0))
                    rare += others
                    times += others.values()
                ends.append(len(rare))
                at = at[at >= 0]
                rows.append((row, len(words), len(at) if end_count else 0, logs[at].sum(), steps))
                row += 1
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64())
            row_ids, *others = (pa.array(column, kind) for column, kind in zip(zip(*rows), kinds))
            words = pa.StructArray.from_arrays([pa.array(rare, pa.binary()), pa.array(times, pa.int32())], ["word", "n"])
            yield pa.RecordBatch.from_arrays([row_ids, part["doc_id"], *others, pa.ListArray.from_arrays(pa.array(ends, pa.int32()), words)],
                                             ["row", "doc_id", "n_tokens", "n_known", "log_counts", "log_classes", "rare"])

    return docs.mapInArrow(score, schema)


def score_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", parts: int = 7, part: int = 2) -> DataFrame:
    """Scores every text under a model of those that aren't held out (one in ``parts``, by the id's CRC-32).

    Returns one row per row of ``docs``: ``doc_id``, ``held_out``, ``n_tokens`` (words and the
    end), ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (log10
    probability by add-one word counts) and ``score`` (by the class model). A null text is
    empty and has only its end. Without training texts every token counts as unseen.
    """
    spark = docs.sparkSession
    source = id_and_text(docs, id_col, text_col)
    folder = new_work_folder(spark, "class-model")
    training = source.where(~held_out(F.col("doc_id"), parts, part))
    count_words(training).write.parquet(f"{folder}/words")
    word_counts = spark.read.schema("word binary, n long").parquet(f"{folder}/words")
    model = train(training, word_counts, f"{folder}/pairs")
    ends = word_counts.where(F.col("word") == F.lit(bytearray(END))).first()
    schema = SCORED.format(id=source.schema["doc_id"].dataType.simpleString())
    _score(source, model, ends.n if ends else 0, schema).write.parquet(f"{folder}/scored")
    scored = spark.read.schema(schema).parquet(f"{folder}/scored")
    # An unseen word adds log10(0 + 1) = 0, so words without a count need no row.
    rare = (scored.select("row", F.inline("rare")).withColumnRenamed("n", "times").join(word_counts, "word")
            .groupBy("row").agg(F.sum("times").alias("more_known"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("more_logs")))
    log_counts = F.col("log_counts") + F.coalesce("more_logs", F.lit(0.0))
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id", held_out(F.col("doc_id"), parts, part).alias("held_out"), "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"), F.lit(model.total).cast("long").alias("train_tokens"),
        (log_counts - F.col("n_tokens") * float(np.log10(model.total + model.distinct + 1))).alias("base_score"),
        (log_counts + F.col("log_classes")).alias("score"))
