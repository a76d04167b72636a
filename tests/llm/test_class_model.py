import math
import random
import tempfile
import zlib
from collections import Counter
from itertools import pairwise, product

import numpy as np

from fleetpulse.llm import class_model
from fleetpulse.llm.class_model import (END, Units, cluster, clustered_words, count_words, exchange_clustering, score_documents,
                                         store_pairs, tokens)

SCHEMA = "doc_id long, text string, score int"


def words(text):
    return (text or "").translate({n: n + 32 for n in range(65, 91)}).encode().split() + ["end"]


def texts():
    """Made-up texts in two languages that share no word, and odd ones."""
    pick = random.Random(1)
    sides = [[f"{side}{n}" for n in range(400)] for side in ("left", "Rig")]
    docs = [" ".join(pick.choices(side, weights=range(1, 401), k=pick.randint(1, 120))) for _ in range(150) for side in sides]
    return list(enumerate(docs)) + [(900, None), (901, ""), (902, "É ß unseen" + "y" * 100), (None, "left1 left2"), (5, "Rig1")]


def test_base_counts_equal_a_plain_count_and_classes_do_better(spark, monkeypatch):
    docs = texts()
    out = lambda key: key is not None and zlib.crc32(str(key).encode()) % 7 == 2
    seen = Counter(word for key, text in docs if not out(key) for word in words(text))
    total = sum(seen.values())
    want = sorted((key or -1, out(key), len(words(text)), sum(seen[w] > 0 for w in words(text)), total,
                   round(sum(math.log10((seen[w] + 1) / (total + len(seen) + 1)) for w in words(text)), 6)) for key, text in docs)
    frame = spark.createDataFrame([(*row, 0) for row in docs], SCHEMA)
    for shared in (class_model.SHARED_WORDS, 50):
        monkeypatch.setattr(class_model, "SHARED_WORDS", shared)
        got = score_documents(frame).collect()
        assert sorted((r.doc_id or -1, r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in got) == want
        if shared < class_model.CLUSTERED_WORDS:
            continue  # too few known words for classes to help
        held = [r for r in got if r.held_out]
        assert sum(r.score for r in held) > sum(r.base_score for r in held) + 0.1 * sum(r.n_tokens for r in held)


def test_score_equals_a_plain_formula(spark):
    """With the classes given: each class by the one before it, each word by its share of its class."""
    docs = [(key, text) for key, text in texts() if key is not None]
    frame = spark.createDataFrame([(*row, 0) for row in docs], SCHEMA)
    out = lambda key: zlib.crc32(str(key).encode()) % 7 == 2
    training = frame.where(frame.doc_id.isin([key for key, _ in docs if not out(key)]))
    model = class_model.train(training, count_words(training), f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/pairs")
    units, split = Units(model.clustered), lambda text: tokens(text and text.encode())
    of = lambda word: int(model.classes[units[word]])
    seen = Counter(word for key, text in docs if not out(key) for word in split(text))
    steps = Counter((of(a), of(b)) for key, text in docs if not out(key) for a, b in pairwise([END, *split(text)]))
    before, inside = Counter(), Counter()
    for (a, b), n in steps.items():
        before[a] += n
        inside[b] += n
    kinds, total = Counter(map(of, seen)), sum(seen.values())

    def log_probability(a, b):
        a, word_class = of(a), of(b)
        share = (inside[word_class] + 1) / (total + class_model.CLASSES)
        follows = (steps[a, word_class] + class_model.SMOOTHING * share) / (before[a] + class_model.SMOOTHING)
        return math.log10(follows * (seen[b] + 1) / (inside[word_class] + kinds[word_class] + 1))

    want = {}
    for key, text in docs:
        want.setdefault(key, []).append(round(sum(log_probability(a, b) for a, b in pairwise([END, *split(text)])), 6))
    got = {}
    for row in score_documents(frame).collect():
        got.setdefault(row.doc_id, []).append(round(row.score, 6))
    assert {key: sorted(scores) for key, scores in got.items()} == {key: sorted(scores) for key, scores in want.items()}


def test_clustering_finds_the_best_classes():
    pick = np.random.default_rng(1)
    pairs = pick.integers(0, 3, (7, 7)).astype(float)
    pairs[:3, 3:6] += 40
    pairs[3:6, :3] += 40

    def value(of):
        member = np.eye(3)[list(of)]
        table = member.T @ pairs @ member
        log = lambda x: (x * np.log(np.maximum(x, 1))).sum()
        return log(table) - log(table.sum(0)) - log(table.sum(1))

    best = max(value((*of, 2)) for of in product(range(2), repeat=6))
    assert abs(value(exchange_clustering(pairs, 3)) - best) < 1e-6


def test_words_beyond_the_most_frequent_are_clustered_by_their_neighbours(spark, monkeypatch):
    """Made-up words of two kinds take turns; their endings say nothing about the kind."""
    monkeypatch.setattr(class_model, "CLASSES", 4)
    pick = random.Random(3)
    kinds = [[f"{kind}{n}" + "-long" * 20 * (n == 7) + "-end" for n in range(700)] for kind in "xy"]
    docs = [" ".join(pick.choice(kinds[n % 2]) for n in range(200)) for _ in range(400)]
    frame = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")
    words = clustered_words(count_words(frame))
    assert len(words) == 1400
    of, table = cluster(store_pairs(frame, words, 3, f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/pairs"), words, 3)
    units = Units(words)
    found = [{of[units[word.encode()]] for word in kind} for kind in kinds]
    assert not found[0] & found[1]
    of_word = lambda word: of[units[word]]
    want = Counter((of_word(a), of_word(b)) for doc in docs for a, b in pairwise([END, *tokens(doc.encode())]))
    assert {(a, b): table[a, b] for a, b in np.argwhere(table)} == want


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert score_documents(docs).count() == 0
    held = next(n for n in range(99) if zlib.crc32(str(n).encode()) % 7 == 2)
    row = score_documents(spark.createDataFrame([(held, "a b", 0)], SCHEMA)).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (3, 0, 0, 0)
