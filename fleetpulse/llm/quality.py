"""Quality rules for documents, applied as a short-circuit cascade.

A document is kept if no rule rejects it. Rules that need little work and reject much go
first: their cost and their share of rejections are measured on a sample, and the rules are
sorted by rejections per second. The order changes how long the cascade takes, never which
documents it keeps.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.batches import id_and_text, text_bytes

#: Documents on which costs and rejections are measured.
SAMPLE_DOCUMENTS = 1_000

SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\v\f\r"
#: Bytes that continue a character in UTF-8; all others start one.
CONTINUATION = bytes(range(0x80, 0xC0))
LETTERS_AND_ABOVE = bytes(b for b in range(256) if chr(b).isalpha() or b >= 0x80)
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
SMALL_LETTERS = bytes(range(ord("a"), ord("z") + 1))


class Text:
    """One document's measures, each computed when a rule first asks for it."""

    def __init__(self, text: bytes | None):
        self.data = text or b""

    @cached_property
    def words(self) -> list[bytes]:
        return self.data.split()

    @property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """Code points in words."""
        return len(self.data.translate(None, CONTINUATION + WHITE_SPACE))

    @cached_property
    def n_symbols(self) -> int:
        return len(self.data) - len(self.data.translate(None, SYMBOLS))

    @cached_property
    def lines(self) -> list[bytes]:
        """Lines that hold a word."""
        return [line for line in self.data.split(b"\n") if line and not line.isspace()]

    @cached_property
    def n_dup_lines(self) -> int:
        """Lines equal to an earlier line."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def word_numbers(self) -> np.ndarray:
        """The words as numbers, equal where the words are equal."""
        seen: dict[bytes, int] = {}
        return np.fromiter((seen.setdefault(word, len(seen)) for word in self.words), np.int64, self.n_words)

    @cached_property
    def n_repeat_words(self) -> int:
        """Words that lie in a window of three words which the text holds twice or more."""
        if self.n_words < 4:
            return 0
        numbers = self.word_numbers
        _, pairs = np.unique(numbers[:-1] * self.n_words + numbers[1:], return_inverse=True)
        windows = pairs[:-1] * self.n_words + numbers[2:]
        order = np.argsort(windows, kind="stable")
        same = np.flatnonzero(windows[order[1:]] == windows[order[:-1]])
        if not len(same):
            return 0
        repeated = np.zeros(self.n_words, bool)
        for at in (order[same], order[same + 1]):
            for word in range(3):
                repeated[at + word] = True
        return int(repeated.sum())

    @cached_property
    def n_letters(self) -> int:
        """Letters, counting every character beyond ASCII as one."""
        return len(self.data.translate(None, bytes(set(range(256)) - set(LETTERS_AND_ABOVE)) + CONTINUATION))

    @cached_property
    def n_capitals(self) -> int:
        return len(self.data) - len(self.data.translate(None, CAPITALS))

    @cached_property
    def n_small_letters(self) -> int:
        return len(self.data) - len(self.data.translate(None, SMALL_LETTERS))

    @cached_property
    def most_frequent_word(self) -> int:
        """How often the most frequent word occurs."""
        return int(np.bincount(self.word_numbers).max()) if self.n_words else 0


@dataclass(frozen=True)
class Rule:
    """``rejects`` tells whether a text breaks the rule."""

    name: str
    rejects: Callable[[Text], bool]


def too_short(text: Text) -> bool:
    return text.n_words < 50


def repeats_itself(text: Text) -> bool:
    """Over half of the words lie in repeated three-word windows."""
    return 100 * text.n_repeat_words > 50 * text.n_words


def many_symbols(text: Text) -> bool:
    """More than one symbol character for every ten words."""
    return 10 * text.n_symbols > text.n_words


def odd_word_length(text: Text) -> bool:
    """Words have fewer than 3 or more than 12 characters on average."""
    return not 3 * text.n_words <= text.word_chars <= 12 * text.n_words


def much_in_repeated_lines(text: Text) -> bool:
    """Over 30 of 100 bytes lie in lines that repeat an earlier line."""
    if not text.n_dup_lines:
        return False
    every = sum(map(len, text.lines))
    return 100 * (every - sum(map(len, set(text.lines)))) > 30 * every


def few_letters(text: Text) -> bool:
    """Fewer than 70 of 100 characters in words are letters."""
    return 100 * text.n_letters < 70 * text.word_chars


def mostly_capitals(text: Text) -> bool:
    """More capitals than small letters, in a text that has over one capital for each word."""
    return text.n_capitals > text.n_small_letters and text.n_capitals > text.n_words


def one_word_dominates(text: Text) -> bool:
    """One word makes up over 30 of 100 words."""
    return 100 * text.most_frequent_word > 30 * text.n_words


BASE_RULES = (Rule("too_short", too_short), Rule("repeats_itself", repeats_itself))
RULES = BASE_RULES + (
    Rule("many_symbols", many_symbols), Rule("odd_word_length", odd_word_length),
    Rule("much_in_repeated_lines", much_in_repeated_lines), Rule("few_letters", few_letters),
    Rule("mostly_capitals", mostly_capitals), Rule("one_word_dominates", one_word_dominates),
)


def _time_rules(batches: Iterator[pa.RecordBatch], rules: tuple[Rule, ...]) -> Iterator[pa.RecordBatch]:
    seconds, rejected = np.zeros(len(rules)), np.zeros(len(rules), np.int64)
    for batch in batches:
        for data in text_bytes(batch["text"]):
            for number, rule in enumerate(rules):
                text = Text(data)  # nothing measured for another rule is at hand
                start = time.perf_counter()
                rejected[number] += rule.rejects(text)
                seconds[number] += time.perf_counter() - start
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(rules))), pa.array(seconds), pa.array(rejected)],
                                     ["rule", "seconds", "rejected"])


def order_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES, sample_documents: int = SAMPLE_DOCUMENTS,
                text_col: str = "text") -> tuple[Rule, ...]:
    """Sorts rules by rejections per second, both measured on about ``sample_documents`` documents.

    Rules that reject nothing there go last, the cheapest first.
    """
    share = min(1.0, sample_documents / max(1, docs.count()))
    timed = (docs.select(F.col(text_col).cast("string").alias("text")).sample(share, seed=1)
             .mapInArrow(partial(_time_rules, rules=rules), "rule long, seconds double, rejected long")
             .groupBy("rule").agg(F.sum("seconds").alias("seconds"), F.sum("rejected").alias("rejected")).collect())
    rank = {row.rule: (-row.rejected / max(row.seconds, 1e-9), row.seconds) for row in timed}
    return tuple(rules[n] for n in sorted(range(len(rules)), key=lambda n: rank.get(n, (0.0, 0.0))))


def first_rejection(text: Text, rules: tuple[Rule, ...]) -> str | None:
    """The name of the first rule in the given order that rejects the text; later ones don't run."""
    return next((rule.name for rule in rules if rule.rejects(text)), None)


def _measure(batches: Iterator[pa.RecordBatch], rules: tuple[Rule, ...]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for data in text_bytes(batch["text"]):
            text = Text(data)
            base_failed = too_short(text) or repeats_itself(text)
            rows.append((text.n_words, text.word_chars, text.n_symbols, text.n_dup_lines, text.n_repeat_words,
                         base_failed, not base_failed and first_rejection(text, rules) is None))
        columns = [pa.array(column) for column in zip(*rows)] or [pa.array([], kind) for kind in (pa.int64(),) * 5 + (pa.bool_(),) * 2]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], ["doc_id", *MEASURES, "base_failed", "kept"])


MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def quality_report(docs: DataFrame, rules: tuple[Rule, ...] = RULES, sample_documents: int = SAMPLE_DOCUMENTS,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Measures and verdict of every document.

    Returns one row per row of ``docs``: ``doc_id``, ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` (fewer than 50 words,
    or over half of them in repeated windows) and ``kept`` (no rule rejects it). A null text
    counts as an empty one, which is too short. An empty table gives no rows.
    """
    source = id_and_text(docs, id_col, text_col)
    ordered = order_rules(source, tuple(rule for rule in rules if rule not in BASE_RULES), sample_documents)
    kind = source.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, " + ", ".join(f"{name} long" for name in MEASURES) + ", base_failed boolean, kept boolean"
    return source.mapInArrow(partial(_measure, rules=ordered), schema)


def _keep(batches: Iterator[pa.RecordBatch], rules: tuple[Rule, ...], at: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept = [first_rejection(Text(data), rules) is None for data in text_bytes(batch.column(at))]
        yield batch.filter(pa.array(kept, pa.bool_()))


def keep_good_documents(docs: DataFrame, rules: tuple[Rule, ...] = RULES, sample_documents: int = SAMPLE_DOCUMENTS,
                        text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that no rule rejects, with all their columns."""
    ordered = order_rules(docs, rules, sample_documents, text_col)
    return docs.mapInArrow(partial(_keep, rules=ordered, at=docs.columns.index(text_col)), docs.schema)
