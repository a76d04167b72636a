"""Licence notices in documents, recognised by conditional compression.

A block of text that repeats a licence's wording compresses much better when the
compressor may refer to that wording. Short windows of each candidate block are compressed
with every template as a raw zstandard dictionary. Templates that make a window smaller are
confirmed by comparing the words around it one by one.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from difflib import SequenceMatcher
from functools import lru_cache

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from fleetpulse.llm.batches import id_and_text, text_bytes
from fleetpulse.llm.license_texts import NAMES, NOTICES

#: A block without any of these can't hold a template.
TRIGGERS = re.compile(r"licen[cs]e|copyright|permission|redistribut|public domain|source code form|creative commons|a?gpl|apache-2|bsd-[23]|cc.by|cc0|mpl-2|\bmpl\b|mozilla|warrant(?:y|ies)|unencumbered", re.I)
#: The same test for whole texts, in lower case.
TRIGGER_PARTS = (b"licen", b"copyright", b"permission", b"redistribut", b"public domain", b"source code form", b"creative commons", b"gpl", b"apache-2",
                 b"bsd-", b"cc by", b"cc-by", b"cc0", b"mpl-2", b"unencumbered")
#: A sentence or line.
SENTENCES = re.compile(r"[^\n]*?(?:[.!?](?=\s+[A-Z0-9(\"])|\n|\Z)", re.S)
#: Sentences without a trigger that may lie between two that belong together.
GAP = 4
WORDS = re.compile(r"[a-z0-9]+(?:[.-][a-z0-9]+)*")
#: Starts an SPDX expression, in which these join licences.
SPDX_TAG, SPDX_JOINTS = "spdx-license-identifier", {"and", "or", "with"}
#: What an SPDX identifier may say about later versions.
SPDX_SUFFIX = re.compile(r"(?<=\d)-(?:only|or-later)\Z")
#: Words that may differ from a template's, in 100 of its words; names leave none.
CHANGES = 10
#: Words that tell licences apart and so can't differ.
TELLING = {"affero", "lesser"}
#: Characters compressed at once; in much longer texts a dictionary no longer helps.
WINDOW = 500
#: What stands before most licence names; the compressor can't use very short dictionaries.
USUAL_START = "This work is licensed under the "
#: Bytes that a template must save to be compared word by word.
LEAST_SAVED = 1
LEVEL = 3
#: Blocks whose result is remembered per Python worker.
REMEMBERED_BLOCKS = 20_000


@dataclass(frozen=True)
class Match:
    license: str
    saved: float
    changes: int
    wording: str


class Templates:
    """Compressors that know one template each, and the templates' words."""

    def __init__(self):
        texts = [(name, f"{USUAL_START}{text}", text) for name, found in NAMES.items() for text in found]
        texts += [(name, text, text) for name, text in NOTICES.items()]
        self.plain = zstandard.ZstdCompressor(level=LEVEL)
        self.known = []
        for name, context, text in texts:
            known = zstandard.ZstdCompressionDict(context.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(level=LEVEL)
            self.known.append((name, WORDS.findall(text.lower()), zstandard.ZstdCompressor(level=LEVEL, dict_data=known)))

    @lru_cache(maxsize=REMEMBERED_BLOCKS)
    def matches(self, block: str) -> tuple[Match, ...]:
        """The licences whose wording the block holds, the largest saving first, one match each."""
        starts, words = placed_words(block)
        found: dict[tuple, tuple[int, int, Match]] = {}
        for start, end in windows(block):
            data = block[start:end].encode("utf-8", "replace")
            size = len(self.plain.compress(data))
            first, last = bisect_left(starts, start), bisect_left(starts, end)
            for number, (name, wanted, compressor) in enumerate(self.known):
                saved = size - len(compressor.compress(data))
                if saved < LEAST_SAVED:
                    continue
                reach = 2 * len(wanted)
                low = max(0, first - reach)
                match = wording_differences(wanted, words[low:last + reach])
                if match:
                    at, to, differences = match
                    key = number, low + at
                    if key not in found or found[key][2].saved < saved / size:
                        found[key] = low + at, low + to, Match(name, saved / size, len(differences), " ".join(differences))
        # Where wordings overlap, the most complete one counts.
        kept: list[tuple[int, int, Match]] = []
        for at, to, match in sorted(found.values(), key=lambda item: (item[0] - item[1] + 2 * item[2].changes, -item[2].saved, item[0])):
            if all(match.license == other.license or to <= start or at >= end for start, end, other in kept):
                kept.append((at, to, match))
        best: dict[str, Match] = {}
        for _, _, match in kept:
            best.setdefault(match.license, match)
        return tuple(sorted(best.values(), key=lambda match: -match.saved))


def placed_words(block: str) -> tuple[list[int], list[str]]:
    """The words of a block and where they start.

    In an SPDX expression every licence follows a tag of its own, which takes the place of the
    word that joins it to the one before.
    """
    found = list(WORDS.finditer(block.lower()))
    words = [SPDX_SUFFIX.sub("", word[0]) for word in found]
    for number in range(2, len(words)):
        if words[number] in SPDX_JOINTS and words[number - 2] == SPDX_TAG:
            words[number] = SPDX_TAG
    return [word.start() for word in found], words


def windows(block: str) -> Iterator[tuple[int, int]]:
    """Overlapping windows of a block around all that speaks of licences; a short block is one window."""
    if len(block) <= WINDOW:
        yield 0, len(block)
        return
    last = -WINDOW
    for trigger in TRIGGERS.finditer(block):
        if trigger.start() >= last + WINDOW // 4:
            last = trigger.start()
            yield max(0, last - WINDOW // 2), last + WINDOW // 2


def wording_differences(wanted: list[str], words: list[str]) -> tuple[int, int, list[str]] | None:
    """Where a template's wording starts and ends, and which words it leaves out (-) or adds (+); None if it isn't there.

    Up to ``CHANGES`` in 100 words may differ, but none with a digit, such as a version, and none of ``TELLING``.
    """
    allowed = len(wanted) * CHANGES // 100
    if not allowed:
        size = len(wanted)
        return next(((at, at + size, []) for at in range(len(words) - size + 1) if words[at:at + size] == wanted), None)
    # The longest common run tells where the wording stands; what lies further off isn't part of it.
    run = SequenceMatcher(None, wanted, words, autojunk=False).find_longest_match()
    skipped = max(0, run.b - run.a - allowed)
    words = words[skipped:max(0, run.b - run.a + len(wanted) + allowed)]
    blocks = [block for block in SequenceMatcher(None, wanted, words, autojunk=False).get_matching_blocks() if block.size]
    if not blocks or sum(block.size for block in blocks) < len(wanted) - allowed:
        return None
    # A few words that also occur nearby don't stretch the wording.
    while len(blocks) > 1 and blocks[1].b - blocks[0].b > 2 * blocks[0].size:
        del blocks[0]
    while len(blocks) > 1 and blocks[-1].b - blocks[-2].b - blocks[-2].size > blocks[-1].size:
        del blocks[-1]
    start, end = blocks[0].b, blocks[-1].b + blocks[-1].size
    differences = []
    for kind, a, b, c, d in SequenceMatcher(None, wanted, words[start:end], autojunk=False).get_opcodes():
        if kind != "equal":
            differences += [f"-{word}" for word in wanted[a:b]] + [f"+{word}" for word in words[start + c:start + d]]
    close = len(differences) <= allowed and not any(word[1:] in TELLING or any(map(str.isdigit, word)) for word in differences)
    return (skipped + start, skipped + end, differences) if close else None


@lru_cache(maxsize=1)
def templates() -> Templates:
    return Templates()


def candidate_blocks(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of runs of sentences that speak of licences."""
    start = end = None
    quiet = 0
    for sentence in SENTENCES.finditer(text):
        if TRIGGERS.search(text, sentence.start(), sentence.end()):
            if start is None:
                start = sentence.start()
            end, quiet = sentence.end(), 0
        elif start is not None and sentence[0].strip():
            quiet += 1
            if quiet > GAP:
                yield start, end
                start = None
            elif not text[end - 3:end].rstrip().endswith((".", "!", "?")):
                end = sentence.end()  # a wrapped line goes on
    if start is not None:
        yield start, end


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known = templates()
    for batch in batches:
        owners, rows = [], []
        for number, data in enumerate(text_bytes(batch["text"])):
            lower = (data or b"").lower()
            if not any(part in lower for part in TRIGGER_PARTS):
                continue
            text = data.decode("utf-8", "replace")
            for start, end in candidate_blocks(text):
                for match in known.matches(text[start:end].strip()):
                    owners.append(number)
                    rows.append((match.license, start, end, match.saved, match.changes, match.wording))
        columns = zip(*rows) if rows else [()] * 6
        kinds = (pa.string(), pa.int64(), pa.int64(), pa.float64(), pa.int32(), pa.string())
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"].take(pa.array(owners, pa.int64())), *(pa.array(list(column), kind) for column, kind in zip(columns, kinds))],
            ["doc_id", "license", "block_start", "block_end", "saved", "n_changes", "changes"])


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Lists the licence notices in every document.

    Returns one row per document, block and licence: ``doc_id``, ``license`` (SPDX identifier),
    ``block_start`` and ``block_end`` (code points), ``saved`` (the share of a window's
    compressed size that the licence's wording saves), ``n_changes`` and ``changes`` (words left
    out or added). Null and empty texts have none; repeated rows give repeated results.
    """
    source = id_and_text(docs, id_col, text_col)
    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(_scan, f"doc_id {kind}, license string, block_start long, block_end long, "
                                    "saved double, n_changes int, changes string")
