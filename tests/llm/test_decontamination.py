import random
import re

import numpy as np

from fleetpulse.llm import decontamination
from fleetpulse.llm.decontamination import contaminated, drop_contaminated, shingle_hashes

DOCS, ITEMS = "doc_id long, text string, item_id string", "item_id long, text string, doc_id int"


def plain_words(text):
    return re.findall(r"[\u3040-\u30ff\u4e00-\u9fff]|[^\W_\u3040-\u30ff\u4e00-\u9fff]+", (text or "").lower())


def plain_shingles(words, size):
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)}


def plain_pairs(docs, items, least=3):
    pairs = []
    for item, text in items:
        size = min(5, len(plain_words(text)))
        wanted = plain_shingles(plain_words(text), size) if size >= max(1, least) else set()
        for doc, body in docs:
            found = len(wanted & plain_shingles(plain_words(body), size))
            if wanted and 10 * found >= 8 * len(wanted):
                pairs.append((doc, item, len(wanted), found))
    return sorted(pairs, key=str)


def tables():
    """Made-up items, and documents with whole, edited and cut copies of them."""
    pick = random.Random(4)
    words = [f"w{n}" for n in range(50)] + ["été", "ÜBER", "x"]
    items = [(n, " ".join(pick.choices(words, k=pick.choice([5, 9, 20, 60])))) for n in range(30)]
    docs = []
    for number, (_, text) in enumerate(items * 2):
        parts = text.split()
        if number % 3 == 0:
            parts[pick.randrange(len(parts))] = "changed"
        elif number % 3 == 1:
            parts = parts[:len(parts) * 9 // 10]
        body = " ".join(pick.choices(words, k=pick.choice([0, 10, 3000])))
        docs.append((number, f"{body}\n{', '.join(parts).upper()}. {body}"))
    return docs + [(900, None), (901, ""), (902, "w1 w2"), (0, docs[0][1]), (None, items[3][1])], \
        items + [(77, None), (78, ""), (79, "w1 w2"), (None, items[3][1]), (5, items[5][1]), (80, "x w7 été")]


def collect(frame):
    return sorted((tuple(row) for row in frame.collect()), key=str)


def test_pairs_equal_an_exact_search(spark, monkeypatch):
    docs, items = tables()
    frames = [spark.createDataFrame([(*row, None) for row in rows], schema) for rows, schema in ((docs, DOCS), (items, ITEMS))]
    want = plain_pairs(docs, items)
    assert len(want) > 40
    assert collect(contaminated(*frames)) == want
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", 400)
    assert collect(contaminated(*frames)) == want
    dirty = {text for doc, text in docs if plain_pairs([(doc, text)], items)}
    kept = drop_contaminated(*frames)
    assert kept.schema == frames[0].schema
    assert sorted((r.text or "" for r in kept.collect())) == sorted((text or "" for _, text in docs if text not in dirty))


def test_short_items_and_text_without_spaces(spark):
    items = [(1, "Who is he?"), (2, "yes"), (3, "水は何度で沸騰しますか。"), (4, "这条河有多长？")]
    docs = [(1, "They asked: who is he? Nobody knew."), (2, "Who is it? Yes, he is."), (3, "前の文。水は何度で沸騰しますか、百度です。"),
            (4, "水は冷たい。"), (5, "有人问这条河有多长，没有人知道。"), (6, "这条河很长。")]
    frames = [spark.createDataFrame([(*row, None) for row in rows], schema) for rows, schema in ((docs, DOCS), (items, ITEMS))]
    assert [row[:2] for row in collect(contaminated(*frames))] == [(1, 1), (3, 3), (5, 4)]
    assert collect(contaminated(*frames, least_words=1)) == plain_pairs(docs, items, 1)
    assert sorted(row.doc_id for row in drop_contaminated(*frames).collect()) == [2, 4, 6]


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b c d e f", None)], DOCS), spark.createDataFrame([], ITEMS)
    assert contaminated(docs, items).count() == 0 and drop_contaminated(docs, items).count() == 1
    assert contaminated(docs.limit(0), spark.createDataFrame([(1, "a b c d e", None)], ITEMS)).count() == 0


def test_hashes_do_not_depend_on_the_place(monkeypatch):
    words = [b"%d" % (n % 97) for n in range(5000)] + [b"y" * 3000] + [b"z"] * 10
    whole = shingle_hashes(words)
    assert np.array_equal(whole[:97], whole[97:194])
    assert len(np.unique(whole)) == len({tuple(words[i:i + 5]) for i in range(len(words) - 4)})
    assert np.array_equal(shingle_hashes(words[1000:1050]), whole[1000:1046])
    monkeypatch.setattr(decontamination, "_SPAN", 1000)
    monkeypatch.setattr(decontamination, "_POWERS", decontamination._POWERS[:1000])
    cut = shingle_hashes(words)
    assert len(np.unique(cut)) == len(np.unique(whole)) and np.array_equal(cut[:97], cut[97:194])
