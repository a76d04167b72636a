import itertools
import random

import numpy as np
import pyarrow as pa

from fleetpulse.llm.language import (CHAIN, LONGEST_RUN, _pieces, document_languages, fit, forward_backward, letters, predict,
                                     shares)

SCHEMA = "doc_id long, text string, lang string, score int"
SYLLABLES = {"aa": ["ba", "lo", "mi", "sha"], "bb": ["üb", "sch", "ein", "kt"], "cc": ["ció", "que", "ña", "los"]}


def made_up(pick, language, words=60):
    return " ".join("".join(pick.choices(SYLLABLES[language], k=pick.randint(1, 4))) for _ in range(words))


def test_forward_backward_equals_listing_every_labelling():
    pick = np.random.default_rng(1)
    scores, transitions = pick.normal(size=(2, 5, 3)), pick.normal(size=(3, 3))
    lengths = np.array([5, 3])
    found, pairs = forward_backward(scores, transitions, lengths)
    want_pairs = np.zeros((3, 3))
    for chain, length in enumerate(lengths):
        each, total = np.zeros((length, 3)), 0.0
        of_chain = np.zeros((3, 3))
        for labels in itertools.product(range(3), repeat=int(length)):
            weight = np.exp(sum(scores[chain, t, k] for t, k in enumerate(labels)) + sum(transitions[a, b] for a, b in zip(labels, labels[1:])))
            total += weight
            for t, k in enumerate(labels):
                each[t, k] += weight
            for a, b in zip(labels, labels[1:]):
                of_chain[a, b] += weight
        assert np.allclose(found[chain, :length], each / total)
        want_pairs += of_chain / total
    assert np.allclose(pairs, want_pairs)


def test_words_of_switching_texts_are_told_apart():
    pick = random.Random(1)
    model = fit([(language, made_up(pick, language).encode()) for language in SYLLABLES for _ in range(60)])
    for _ in range(20):
        first, second = pick.sample(sorted(SYLLABLES), 2)
        text = letters((made_up(pick, first, 40) + " " + made_up(pick, second, 20)).encode())
        share = shares(model, [text, [], text[:CHAIN]])
        assert abs(share[0][model.languages.index(first)] - 40) < 4 and abs(share[0][model.languages.index(second)] - 20) < 4
        assert share[1].sum() == 0 and abs(share[2].sum() - CHAIN) < 1e-3


def test_held_out_accuracy_and_odd_texts(spark):
    pick = random.Random(2)
    rows = [(n, made_up(pick, language), language, 0) for n, language in enumerate(list(SYLLABLES) * 80)]
    odd = [(1000, None, "aa", 0), (1001, "", "aa", 0), (1002, "123 — !!! …", "bb", 0), (None, rows[0][1].upper(), None, 0),
           (1003, "baloMI " * 90_000, None, 0), (1004, "x" * 900_000, None, 0), (5, rows[5][1], "cc", 0)]
    got = document_languages(spark.createDataFrame(rows + odd, SCHEMA)).collect()
    assert len(got) == len(rows + odd) and all(0 <= r.score <= 1 for r in got)
    by_id = {r.doc_id: r for r in got}
    assert {by_id[n].lang_pred for n in (1000, 1001, 1002)} == {"und"}
    assert by_id[None].lang_pred == by_id[1003].lang_pred == "aa" and not by_id[None].held_out
    held = [n for n, *_ in rows if by_id[n].held_out]
    assert 30 < len(held) < 90 and sum(by_id[n].lang_pred == rows[n][2] for n in held) >= 0.95 * len(held)


def test_an_endless_run_of_letters_is_scored_to_its_end(spark):
    """Made-up text without spaces: its first part is of one language, its much longer rest of another."""
    pick = random.Random(3)
    model = fit([(language, made_up(pick, language).encode()) for language in SYLLABLES for _ in range(60)])
    run = lambda language, count: (made_up(pick, language, 200).replace(" ", "") * count)
    first, second = sorted(SYLLABLES)[:2]
    text = run(first, 1)
    text = text * (LONGEST_RUN // len(text)) + run(second, 1) * 3 * (LONGEST_RUN // len(text))
    batch = pa.RecordBatch.from_arrays([pa.array([text])], ["text"])
    pieces = [word for _, texts in _pieces(batch) for words in texts for word in words]
    assert b"".join(pieces) == text.lower().encode() and max(map(len, pieces)) <= LONGEST_RUN
    assert predict(spark.createDataFrame([(1, text)], "doc_id long, text string"), model).first().lang_pred == second


def test_without_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, "some words", None, 0)], SCHEMA)
    assert [r.lang_pred for r in document_languages(docs).collect()] == ["und"]
    assert document_languages(docs.limit(0)).count() == 0
