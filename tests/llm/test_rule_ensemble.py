import math
import random

import pytest

from fleetpulse.llm.quality import Text
from fleetpulse.llm.rule_ensemble import STATISTICS, Ensemble, Rule, score_quality, text_statistics, tree_rules

DOCS, LABELS = "doc_id long, text string, score int, label string", "doc_id long, quality int, text int"
FOREST = """RandomForestClassificationModel: uid=x, numTrees=2, numClasses=2, numFeatures=2
  Tree 0 (weight 1.0):
    If (feature 0 <= 0.5)
     If (feature 1 <= 2.0)
      Predict: 0.0
     Else (feature 1 > 2.0)
      Predict: 1.0
    Else (feature 0 > 0.5)
     If (feature 0 <= 1.5E1)
      Predict: 0.0
     Else (feature 0 > 1.5E1)
      Predict: 1.0
  Tree 1 (weight 1.0):
    If (feature 0 <= 0.5)
     Predict: 0.0
    Else (feature 0 > 0.5)
     Predict: 1.0
"""


def made_up_documents(count):
    """Made-up texts: even numbers are prose of random words, odd ones repeat a few words or hold many symbols."""
    pick, docs = random.Random(5), []
    for number in range(count):
        words = ["".join(pick.choices("abcdeéo", k=pick.randint(2, 9))) for _ in range(pick.randint(20, 300))]
        if number % 4 == 1:
            words = (words[:3] * len(words))[:len(words)]
        elif number % 4 == 3:
            words = [word + pick.choice(["***", "$$$"]) for word in words]
        docs.append((number, " ".join(words), 0, "x"))
    return docs


def test_rules_are_the_paths_of_the_trees():
    inf = math.inf
    assert tree_rules(FOREST, ["a", "b"]) == sorted(Rule(bounds) for bounds in [
        (("a", -inf, 0.5),), (("a", 0.5, inf),), (("a", -inf, 0.5), ("b", -inf, 2.0)), (("a", -inf, 0.5), ("b", 2.0, inf)),
        (("a", 0.5, 15.0),), (("a", 15.0, inf),)])


def test_score_equals_a_plain_sum_of_weights(spark):
    rows = [(a / 2, b / 2) for a in range(-2, 5) for b in range(-2, 5)]
    weights = ((Rule((("a", 0.0, 1.0),)), 1.5), (Rule((("a", -math.inf, 0.5), ("b", 0.5, math.inf))), -2.0))
    scored = spark.createDataFrame(rows, "a double, b double").select("a", "b", Ensemble(0.25, weights).score().alias("score"))
    for a, b, score in scored.collect():
        total = 0.25 + 1.5 * (0 < a <= 1) - 2.0 * (a <= 0.5 and b > 0.5)
        assert score == pytest.approx(1 / (1 + math.exp(-total)))


def test_held_out_documents_are_told_apart(spark):
    docs = made_up_documents(400)
    labels = [(number, 1 - number % 2, 0) for number, *_ in docs]
    rows = score_quality(spark.createDataFrame(docs, DOCS), spark.createDataFrame(labels, LABELS)).collect()
    assert len(rows) == 400 and all(0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows)
    held_out = [row for row in rows if row.held_out]
    assert 50 < len(held_out) < 120
    assert sum(row.predicted == 1 - row.doc_id % 2 for row in held_out) >= 0.97 * len(held_out)


def test_statistics_of_odd_texts_are_defined(spark):
    texts = [None, "", " \n\t ", "a", "x" * 300_000, "a b\n" * 50_000, "日本語 " * 30]
    rows = text_statistics(spark.createDataFrame([(k, t, 0, "") for k, t in enumerate(texts)], DOCS)).collect()
    assert [tuple(row)[1:] for row in rows[:3]] == [(0.0,) * len(STATISTICS)] * 3
    assert all(math.isfinite(value) for row in rows for value in row)
    words = ["w%d" % (k % 150) for k in range(1000)]
    assert STATISTICS["fresh_words"](Text(" ".join(words).encode())) == 1.0
    assert STATISTICS["fresh_words"](Text(" ".join(words[:90] * 5).encode())) == pytest.approx(0.2)


def test_odd_tables(spark):
    docs = made_up_documents(60) + [(3, "again", 0, "x"), (None, None, None, None), (None, "no id", 1, None)]
    docs = spark.createDataFrame(docs + docs[:2], DOCS)
    labels = spark.createDataFrame([(k, 1, 0) for k in range(60)] + [(1, None, 0), (None, 1, 0), (2, 7, 0), (999, 0, 0)], LABELS)
    only_good = score_quality(docs, labels).collect()
    assert len(only_good) == 65 and {row.predicted for row in only_good} == {1}
    unlabelled = score_quality(docs, labels.limit(0)).collect()
    assert {row.score for row in unlabelled} == {0.5}
    assert score_quality(docs.limit(0), labels).count() == 0
    repeated = labels.unionByName(labels).unionByName(spark.createDataFrame([(5, 0, 0), (7, 0, 0)], LABELS))
    assert score_quality(docs, repeated).count() == 65
