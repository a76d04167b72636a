"""Language of documents by a linear-chain conditional random field over their words.

Every word gets a score per language from its byte n-grams, those that touch a word's edge
being its affixes, and from a lexicon of the words seen in training. Learned transitions
make neighbours agree, so short and shared words follow their surroundings while a switch
of language within a text is still seen. The forward-backward algorithm gives each word's
probabilities; a document's language has the largest mean over its words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.batches import id_and_text, text_bytes

#: Labelled documents that the model is fitted on, and consecutive words taken from each.
TRAINING_DOCUMENTS, TRAINING_WORDS = 2_000, 100
UNDETERMINED = "und"
#: Words in one chain.
CHAIN = 32
LONGEST_GRAM = 4
#: Rows of the weight table; n-grams and words are hashed into it. Row 0 stays zero.
FEATURES = 1 << 17
EPOCHS, BATCH, RATE = 3, 64, 0.5
#: Bytes scored at a time.
PIECE = 400_000
LONGEST_RUN = PIECE // 2

SPACE = 32
#: Everything in ASCII but letters separates words.
TO_SPACES = bytes(b if b >= 128 or chr(b).isalpha() else SPACE for b in range(256))
WIDE_PUNCTUATION = re.compile(rb"\xc2[\xa0-\xbf]|\xe2\x80[\x80-\xbf]|\xe3\x80[\x80-\x82]")
ASCII_LETTER = re.compile(rb"[A-Za-z]")


def letters(text: bytes | None) -> list[bytes]:
    """The runs of letters in a text, in lower case; none if it has no letter in any script."""
    data = text or b""
    if not data.isascii():
        decoded = data.decode("utf-8", "replace")
        if not ASCII_LETTER.search(data) and not any(map(str.isalpha, decoded)):
            return []
        data = WIDE_PUNCTUATION.sub(b" ", decoded.lower().encode("utf-8", "replace"))
    return data.translate(TO_SPACES).lower().split()


def features(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Table rows of the words' n-grams, one column per length, where each word starts in them, and of the words."""
    data = np.frombuffer(b" " + b" ".join(words) + b" " * LONGEST_GRAM, np.uint8).astype(np.uint32)
    count = len(data) - LONGEST_GRAM
    gram, inner = np.zeros(count, np.uint32), np.zeros(count, bool)
    rows = np.zeros((LONGEST_GRAM, count), np.int32)
    for size in range(LONGEST_GRAM):
        byte = data[size:size + count]
        if size > 1:  # a space inside would join two words
            inner |= data[size - 1:size - 1 + count] == SPACE
        gram = (gram + byte + np.uint32(1)) * np.uint32(0x9E3779B1)
        rows[size] = np.where(inner, 0, _row(gram))
    starts = np.flatnonzero(data[:count] == SPACE)[:len(words)]
    weighted = (data[:count] + np.uint32(7)) * _powers(count)
    sums = np.add.reduceat(weighted, starts)
    return rows, starts, _row(sums * _inverse_powers(starts))


def _row(hashes: np.ndarray) -> np.ndarray:
    return ((hashes ^ (hashes >> np.uint32(15))) * np.uint32(0x85EBCA6B) >> np.uint32(15)).astype(np.int32) % (FEATURES - 1) + 1


_STEP = 0x2C1B3C6D
_POWERS = np.cumprod(np.full(2 * PIECE, _STEP, np.uint32), dtype=np.uint32)
_INVERSE_POWERS = np.cumprod(np.full(2 * PIECE, pow(_STEP, -1, 2**32), np.uint32), dtype=np.uint32)


def _powers(count: int) -> np.ndarray:
    return _POWERS[:count]


def _inverse_powers(places: np.ndarray) -> np.ndarray:
    """Undoes a word's place in the powers, so that equal words have equal sums."""
    return _INVERSE_POWERS[places]


@dataclass
class Model:
    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray

    def scores(self, words: list[bytes]) -> np.ndarray:
        """Per word and language, the sum of its features' weights."""
        rows, starts, lexicon = features(words)
        total = self.weights[rows[0]]
        for size in range(1, LONGEST_GRAM):
            total += self.weights[rows[size]]
        return np.add.reduceat(total, starts, axis=0) + self.weights[lexicon]


def forward_backward(scores: np.ndarray, transitions: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label probabilities of every word, and the sum of those of neighbouring pairs.

    ``scores`` has shape (chains, words, labels); words from a chain's length on are padding.
    """
    chains, steps, labels = scores.shape
    step = np.exp(transitions - transitions.max())
    seen = np.exp(scores - scores.max(axis=2, keepdims=True))
    real = np.arange(steps) < lengths[:, None]
    forward, backward = np.empty_like(seen), np.ones_like(seen)
    state = np.full((chains, labels), 1 / labels, seen.dtype)
    for at in range(steps):
        state = seen[:, at] * (state @ step if at else state)
        state /= state.sum(axis=1, keepdims=True)
        forward[:, at] = state
    pairs = np.zeros((labels, labels))
    for at in range(steps - 2, -1, -1):
        later = seen[:, at + 1] * backward[:, at + 1]
        later /= later.sum(axis=1, keepdims=True)
        later[~real[:, at + 1]] = 1 / labels
        backward[:, at] = np.where(real[:, at + 1, None], later @ step.T, 1)
        joint = forward[:, at, :, None] * step * later[:, None, :]
        joint /= joint.sum(axis=(1, 2), keepdims=True)
        pairs += joint[real[:, at + 1]].sum(axis=0)
    both = forward * backward
    return both / both.sum(axis=2, keepdims=True), pairs


def fit(samples: list[tuple[str, bytes]], seed: int = 1) -> Model:
    """Learns from monolingual samples, half of which are joined to chains that switch language."""
    languages = sorted({language for language, _ in samples})
    labels = len(languages)
    model = Model(languages, np.zeros((FEATURES, labels), np.float32), np.zeros((labels, labels), np.float32))
    pick = np.random.default_rng(seed)
    texts = [(languages.index(language), text.split()) for language, text in samples]
    squares, pair_squares = np.full((FEATURES, labels), 1e-3, np.float32), np.full((labels, labels), 1e-3)
    for _ in range(EPOCHS if labels > 1 else 0):
        parts = []
        for label, words in texts:
            while words:
                size = int(pick.integers(4, 17)) if pick.random() < 0.5 else CHAIN
                parts.append((label, words[:size]))
                words = words[size:]
        words, truth = [], []
        for number in pick.permutation(len(parts)):
            label, some = parts[number]
            words += some
            truth += [label] * len(some)
        for start in range(0, len(words), BATCH * CHAIN):
            _learn(model, words[start:start + BATCH * CHAIN], np.array(truth[start:start + BATCH * CHAIN]), squares, pair_squares)
    return model


def _learn(model: Model, words: list[bytes], truth: np.ndarray, squares: np.ndarray, pair_squares: np.ndarray) -> None:
    labels = len(model.languages)
    rows, starts, lexicon = features(words)
    scores, lengths = _chains(model.scores(words), np.array([len(words)]))
    found, pairs = forward_backward(scores, model.transitions, lengths)
    found = found.reshape(-1, labels)[:len(words)]
    miss = np.eye(labels)[truth] - found
    owner = np.repeat(np.arange(len(words)), np.diff(np.append(starts, rows.shape[1])))
    used = np.concatenate([*rows, lexicon])
    change = np.concatenate([miss[owner]] * LONGEST_GRAM + [miss])
    slope = np.stack([np.bincount(used, change[:, k], FEATURES) for k in range(labels)], axis=1) / BATCH
    slope[0] = 0
    squares += slope * slope
    model.weights += (RATE * slope / np.sqrt(squares)).astype(np.float32)
    within = np.flatnonzero(np.arange(1, len(words)) % CHAIN)
    real_pairs = np.zeros((labels, labels))
    np.add.at(real_pairs, (truth[within], truth[within + 1]), 1)
    slope = (real_pairs - pairs) / BATCH
    pair_squares += slope * slope
    model.transitions += (RATE * slope / np.sqrt(pair_squares)).astype(np.float32)


def _chains(scores: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lays the words of texts with the given counts out in chains, each text from a new one."""
    chains = -(-counts // CHAIN)
    lengths = np.full(int(chains.sum()), CHAIN)
    lengths[np.cumsum(chains)[counts > 0] - 1] = (counts[counts > 0] - 1) % CHAIN + 1
    laid = np.zeros((len(lengths) * CHAIN, scores.shape[1]), np.float32)
    laid[np.flatnonzero((np.arange(CHAIN) < lengths[:, None]).ravel())] = scores
    return laid.reshape(len(lengths), CHAIN, -1), lengths


def shares(model: Model, texts: list[list[bytes]]) -> np.ndarray:
    """Per text and language, the sum of its words' probabilities."""
    words = [word for text in texts for word in text]
    result = np.zeros((len(texts), len(model.languages)))
    if not words:
        return result
    counts = np.fromiter(map(len, texts), np.int64, len(texts))
    scores, lengths = _chains(model.scores(words), counts)
    found, _ = forward_backward(scores, model.transitions, lengths)
    found[np.arange(CHAIN) >= lengths[:, None]] = 0
    owner = np.repeat(np.arange(len(texts)), -(-counts // CHAIN))
    for label in range(result.shape[1]):
        result[:, label] = np.bincount(owner, found[:, :, label].sum(axis=1), len(texts))
    return result


def _pieces(batch: pa.RecordBatch) -> Iterator[tuple[list[int], list[list[bytes]]]]:
    """Whole texts in groups of about ``PIECE`` bytes; longer ones are spread over several groups.

    A run of letters too long for a group counts as several words.
    """
    rows, texts, size = [], [], 0
    for row, text in enumerate(text_bytes(batch["text"])):
        words = letters(text)
        if len(text or b"") > LONGEST_RUN:
            words = [word[at:at + LONGEST_RUN] for word in words for at in range(0, len(word), LONGEST_RUN)]
        start = 0
        for at, word in enumerate(words):
            if size + len(word) + 1 > PIECE:
                rows.append(row)
                texts.append(words[start:at])
                yield rows, texts
                rows, texts, size, start = [], [], 0, at
            size += len(word) + 1
        rows.append(row)
        texts.append(words[start:])
    yield rows, texts


def predict(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The language of every text: ``doc_id``, ``lang_pred`` and ``score``, the mean probability of its words.

    A text that is null or has no letter is ``und`` with score 0.
    """
    source = id_and_text(docs, id_col, text_col)
    shared = source.sparkSession.sparkContext.broadcast(model)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            total = np.zeros((batch.num_rows, max(1, len(model.languages))))
            for rows, texts in _pieces(batch):
                if model.languages:
                    np.add.at(total, rows, shares(model, texts))
            words = total.sum(axis=1)
            best = total.argmax(axis=1)
            names = [model.languages[k] if n else UNDETERMINED for k, n in zip(best, words > 0)]
            score = np.where(words > 0, total.max(axis=1) / np.maximum(words, 1e-9), 0).clip(0, 1)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(names, pa.string()), pa.array(score)],
                                             ["doc_id", "lang_pred", "score"])

    return source.mapInArrow(label, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")


def _samples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for number, text in enumerate(text_bytes(batch["text"])):
            words = [word for word in letters(text) if len(word) <= 64]
            start = number * 7919 % max(1, len(words) - TRAINING_WORDS)
            texts.append(b" ".join(words[start:start + TRAINING_WORDS]))
        yield pa.RecordBatch.from_arrays([batch["lang"], pa.array(texts, pa.binary())], ["lang", "text"])


def train(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
          documents: int = TRAINING_DOCUMENTS) -> Model:
    """Fits a model on ``documents`` labelled rows, picked by a hash of their id.

    Rows without a text or label are not used. With no labelled row every text is ``und``.
    """
    rows = docs.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull()).select(
        F.col(id_col).alias("doc_id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    picked = rows.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(documents).distinct()
    samples = (rows.join(F.broadcast(picked), "doc_id", "left_semi").select("lang", "text")
               .mapInArrow(_samples, "lang string, text binary").limit(documents).collect())
    return fit(sorted((row.lang, bytes(row.text)) for row in samples if row.text))


def held_out(id_column: Column, parts: int = 4, part: int = 2) -> Column:
    """Whether a document is kept from training: one part of its id's CRC-32."""
    return F.coalesce(F.crc32(id_column.cast("string").cast("binary")) % parts == part, F.lit(False))


def document_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Learns from the labelled documents that aren't held out and predicts all: adds ``held_out`` to ``predict``."""
    model = train(docs.where(~held_out(F.col(id_col))), id_col, text_col, lang_col)
    return predict(docs, model, id_col, text_col).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
