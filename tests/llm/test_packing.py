import math
import os
import random
import zlib
from itertools import product

import numpy as np
import pytest
from tokenizers import Tokenizer

from fleetpulse.llm import bin_search
from fleetpulse.llm.bin_search import fill_in_turn, improve, pack_by_search, pack_lengths
from fleetpulse.llm.packing import best_fit_decreasing, pack_documents

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
SCHEMA = "doc_id long, text string, piece string"


def plain_best_fit(lengths, capacity):
    free = []
    for length in sorted(lengths, reverse=True):
        fits = [n for n, space in enumerate(free) if space >= length]
        if fits:
            free[min(fits, key=free.__getitem__)] -= length
        else:
            free.append(capacity - length)
    return sorted(capacity - space for space in free)


def fills(lengths, bins):
    return sorted(np.bincount(bins, weights=lengths).astype(int).tolist())


def test_best_fit_equals_a_plain_version():
    pick = random.Random(1)
    for _ in range(200):
        capacity = pick.choice([1, 7, 8, 100])
        lengths = np.array([pick.randint(1, capacity) for _ in range(pick.randint(1, 60))])
        assert fills(lengths, best_fit_decreasing(lengths, capacity)) == plain_best_fit(lengths.tolist(), capacity)


def test_search_reaches_the_optimum_where_best_fit_does_not():
    pick, better = random.Random(2), 0
    for _ in range(150):
        lengths = np.array([pick.randint(2, 9) for _ in range(7)])
        start, found = best_fit_decreasing(lengths, 12), pack_lengths(lengths, 12)
        assert max(fills(lengths, found)) <= 12
        fewest = next(n for n in range(1, 8) if any(max(fills(lengths, np.array(b))) <= 12 for b in product(range(n), repeat=7))) \
            if max(found) >= math.ceil(lengths.sum() / 12) else max(found) + 1
        assert fewest <= max(found) + 1 <= max(start) + 1
        better += max(found) < max(start)
    # Best fit needs three bins of 12 here; one-for-one and two-for-one exchanges find two.
    assert max(improve(np.array([6, 6, 4, 4, 4]), np.array([0, 1, 0, 1, 2]), 12)) == 1
    assert max(improve(np.array([5, 4, 3, 7, 5]), np.array([0, 1, 1, 2, 0]), 12)) == 1


def test_exchanges_alone_get_as_few_bins_as_best_fit():
    lengths = np.clip(np.random.default_rng(1).lognormal(6, 1, 3000), 1, 4096).astype(np.int64)
    start = fill_in_turn(lengths, 4096)
    found = improve(lengths, start, 4096)
    assert max(fills(lengths, start)) <= 4096 and max(fills(lengths, found)) <= 4096
    assert max(found) <= max(best_fit_decreasing(lengths, 4096)) < 0.9 * max(start)
    assert fill_in_turn(np.array([3, 4, 1, 8, 2, 7]), 8).tolist() == [0, 0, 0, 1, 2, 3]


def texts():
    """Made-up texts: short, odd, with special tokens as text, and longer than a sequence."""
    pick = random.Random(3)
    words = ["Hello,", "it's", "don't", "naïve", "ÉTÉ", "123abc", "<|endoftext|>", "日本語", "a b", "x\u001cy", "é", "...", "😀"]
    return [" ".join(pick.choices(words, k=pick.choice([1, 9, 80, 700]))) for _ in range(60)] + ["", None, "\n \t", "one\r\ntwo\vthree"]


@pytest.fixture(scope="module")
def expected():
    tokenizer = Tokenizer.from_file(PATH)
    return [tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts()]


def frame(spark):
    return spark.createDataFrame([(n, text, "") for n, text in enumerate(texts())], SCHEMA)


def test_packed_ids_give_back_every_document(spark, expected):
    rows = pack_documents(frame(spark), PATH, end_id=7, capacity=256, pad_id=9).collect()
    pieces = {}
    for row in rows:
        ids, positions, start = np.frombuffer(row.ids, "<u4"), np.frombuffer(row.positions, "<u4"), 0
        assert len(ids) == len(positions) == 256 and len(row.segment_ends) == len(row.doc_ids) == len(row.starts)
        for end, doc, at in zip(row.segment_ends, row.doc_ids, row.starts):
            assert positions[start:end].tolist() == list(range(end - start))
            pieces[doc, at] = ids[start:end].tolist()
            start = end
        assert set(ids[start:].tolist()) <= {9}
    for doc, ids in enumerate(expected):
        assert sum((pieces[key] for key in sorted(pieces) if key[0] == doc), []) == ids + [7]
    assert pack_documents(frame(spark).limit(0), PATH, 7).count() == 0


def check_assignment(rows, expected, capacity):
    places = {}
    for row in rows:
        ids = (expected[row.doc_id] + [1])[row.start:row.start + row.length]
        assert row.start == row.piece * capacity and len(ids) == row.length
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        places.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for held in places.values():
        held.sort()
        assert [offset for offset, _ in held] == [sum(n for _, n in held[:k]) for k in range(len(held))]
        assert sum(n for _, n in held) <= capacity
    total = sum(len(ids) + 1 for ids in expected)
    assert sum(row.length for row in rows) == total
    return len(places), len(plain_best_fit([row.length for row in rows], capacity))


def test_assignment_places_every_piece(spark, expected, monkeypatch):
    used, plain = check_assignment(pack_by_search(frame(spark), PATH, 1, 256).collect(), expected, 256)
    assert used <= plain
    monkeypatch.setattr(bin_search, "GROUP_PIECES", 30)
    used, plain = check_assignment(pack_by_search(frame(spark), PATH, 1, 256).collect(), expected, 256)
    assert used <= plain + 2
    assert pack_by_search(frame(spark).limit(0), PATH, 1).count() == 0


def test_pieces_that_never_fill_a_sequence_end_the_search(spark, monkeypatch):
    monkeypatch.setattr(bin_search, "GROUP_PIECES", 20)
    rows = [(n, "stone " * 150, "") for n in range(100)]
    got = pack_by_search(spark.createDataFrame(rows, SCHEMA), PATH, 1, 256).collect()
    assert sorted(row.doc_id for row in got) == list(range(100)) and len({row.sequence_id for row in got}) == 100


def test_assignment_with_nulls_and_repeated_rows(spark):
    rows = [(None, None, ""), (5, "same text", ""), (5, "same text", ""), (None, "x", "")]
    got = pack_by_search(spark.createDataFrame(rows, SCHEMA), PATH, 1).collect()
    assert len(got) == 4 and len({row.sequence_id for row in got}) == 1 and len({row.offset for row in got}) == 4
