"""Token ids of whole texts by a lower-casing tokenizer that drops white space.

Such a tokenizer never joins characters across white space, nor across the runs that its
split pattern finds in a word. A text's ids are those of its runs in order, so each run is
tokenized once and remembered.
"""

from __future__ import annotations

import json
import struct
from functools import lru_cache

import regex
from tokenizers import Tokenizer

#: Words remembered per Python worker in each of two generations.
REMEMBERED_WORDS = 800_000
#: Longer words are encoded whenever they occur, which bounds the memory.
LONGEST_REMEMBERED = 64
#: Below this character, lower case and normal form change letters one by one.
FIRST_SPECIAL = "İ"
#: Byte-level vocabularies write printable bytes as themselves and the others from U+0100 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_CHARACTERS = {byte: 256 + number for number, byte in enumerate(b for b in range(256) if b not in _PRINTABLE)}


class _Words(dict):
    """Maps a word's bytes to its ids, as little-endian unsigned 32-bit integers.

    When full, it becomes the older generation, from which words in use come back.
    """

    def __init__(self, definition: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        self.runs = regex.compile(_split_pattern(json.loads(definition)))
        self.older: dict[bytes, bytes] = {}

    def __missing__(self, word: bytes) -> bytes:
        found = self.older.get(word)
        if found is None:
            found = self._encode(word.decode("utf-8", "replace"))
        if len(word) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED_WORDS:
                self.older = dict(self)
                self.clear()
            self[word] = found
        return found

    def _encode(self, word: str) -> bytes:
        if max(word) >= FIRST_SPECIAL or not word.isprintable() or "<|" in word:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
            return struct.pack(f"<{len(ids)}I", *ids)
        runs = self.runs.findall(word.lower())
        if len(runs) > 1:
            return b"".join([self[run.encode()] for run in runs])
        written = runs[0].encode().decode("latin-1").translate(BYTE_CHARACTERS)
        ids = [token.id for token in self.model.tokenize(written)]
        return struct.pack(f"<{len(ids)}I", *ids)


class WordTokenizer:
    """Encodes texts with the ids that the defined tokenizer gives, without special tokens."""

    def __init__(self, definition: str):
        self._words = _Words(definition)

    def encode(self, text: bytes | None, end_id: int) -> bytes:
        """The text's ids and the end id, four bytes each; a null text has only the end id."""
        words, data = self._words, text or b""
        if b"<|" not in data:  # special tokens keep their case
            data = data.lower()
        return b"".join([words[word] for word in data.split()]) + end_id.to_bytes(4, "little")


@lru_cache(maxsize=1)
def word_tokenizer(definition: str) -> WordTokenizer:
    """One tokenizer per Python worker, kept between tasks."""
    return WordTokenizer(definition)


def _split_pattern(definition: dict) -> str:
    """The pattern of the runs; fails for a tokenizer that works in any other way."""
    steps = (definition.get("pre_tokenizer") or {}).get("pretokenizers", [{}])
    cases = [step["type"] for step in (definition.get("normalizer") or {}).get("normalizers", [])]
    if [step.get("type") for step in steps] != ["Split", "ByteLevel"] or steps[0]["behavior"] != "Removed" or cases[-1:] != ["Lowercase"]:
        raise ValueError("only lower-casing byte-level tokenizers that drop white space can encode word by word")
    return steps[0]["pattern"]["Regex"]


def read_definition(path: str) -> str:
    """The tokenizer file's content, which is sent to the executors instead of its path."""
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    _split_pattern(json.loads(definition))
    return definition
