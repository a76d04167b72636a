import random
import re
from collections import Counter

from fleetpulse.llm.quality import RULES, Text, first_rejection, keep_good_documents, order_rules, quality_report

SCHEMA = "doc_id long, text string, n_words int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_measures(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    inside = {i + k for i, window in enumerate(windows) if often[window] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    failed = len(words) < 50 or 100 * len(inside) > 50 * len(words)
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text),
            len(lines) - len(set(lines)), len(inside), failed)


def texts():
    """Made-up documents: prose, shouting, symbols, repeated lines and odd texts."""
    pick = random.Random(2)
    words = ["house", "tree", "grün", "naïve", "cat,", "of", "the", "river", "日本語", "stone."]
    good = [" ".join("".join(pick.choices("abcdeéü", k=pick.randint(2, 9))) for _ in range(80)) for _ in range(20)]
    good += [" ".join(pick.choices(words, k=90)) for _ in range(5)]
    return good, [good[0].upper(), good[1].replace(" ", "*** "), "\n".join([good[2][:30]] * 12), "x " * 70,
                         "", None, " \n\t\v\f\r\n", "a b c", "a b c a b c", "    x", "a|b\n\na|b\na|b "]


def test_measures_equal_a_plain_count(spark):
    good, poor = texts()
    docs = list(enumerate(good + poor))
    report = quality_report(spark.createDataFrame([(k, t, 0) for k, t in docs], SCHEMA)).collect()
    assert {r.doc_id: tuple(r)[1:7] for r in report} == {k: plain_measures(t) for k, t in docs}
    assert all(not (r.base_failed and r.kept) for r in report)


def test_order_changes_the_work_but_not_the_verdict(spark):
    good, poor = texts()
    docs = spark.createDataFrame([(k, t, 0) for k, t in enumerate(good + poor)], SCHEMA)
    ordered = order_rules(docs)
    assert sorted(r.name for r in ordered) == sorted(r.name for r in RULES)
    for text in good + poor:
        data = None if text is None else text.encode()
        verdicts = {first_rejection(Text(data), order) is None for order in (RULES, RULES[::-1], ordered)}
        assert len(verdicts) == 1


def test_good_documents_stay_with_all_their_columns(spark):
    good, poor = texts()
    docs = spark.createDataFrame([(None if k == 3 else k, t, 5) for k, t in enumerate(good + poor)], SCHEMA)
    kept = keep_good_documents(docs)
    assert kept.schema == docs.schema
    assert sorted(r.text for r in kept.collect()) == sorted(good)
    assert keep_good_documents(docs.limit(0)).count() == quality_report(docs.limit(0)).count() == 0
