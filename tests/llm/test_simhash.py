import random

import xxhash

from fleetpulse.llm.simhash import MOST_COMPARED, drop_near_duplicates, near_duplicates, near_links
from fleetpulse.llm.components import connected_components

SCHEMA = "doc_id long, text string, fingerprint int"


def plain_fingerprint(text, size=4):
    words = [w for w in "".join(c.lower() if c.isascii() else c for c in text or "").replace("\t", " ").replace("\n", " ").split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(prints, distance=4):
    """Smallest reachable key per key, comparing every pair."""
    root = {key: key for key in prints}

    def find(key):
        while root[key] != key:
            key = root[key]
        return key

    keys = sorted(prints)
    for i, a in enumerate(keys):
        for b in keys[i + 1:]:
            if (prints[a] ^ prints[b]).bit_count() <= distance:
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {key: find(key) for key in keys}


def texts():
    """Made-up documents: random words, copies, lightly edited copies and odd texts."""
    pick = random.Random(5)
    words = [f"w{n}" for n in range(300)]
    docs = [" ".join(pick.choices(words, k=pick.choice([3, 30, 400]))) for _ in range(40)]
    for text in docs[:20]:
        parts = text.split()
        parts[pick.randrange(len(parts))] = "changed"
        docs += [text, text.upper().replace(" ", "\n"), " ".join(parts)]
    return docs + ["", None, " \t\n", "Ünï codé ẞ x y z", "a", "a"]


def test_groups_equal_comparing_all_pairs(spark):
    docs = dict(enumerate(texts(), start=10))
    rows = [(key, text, 1) for key, text in docs.items()]
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    prints = {key: plain_fingerprint(text) for key, text in docs.items()}
    want = plain_components(prints)
    assert sorted((r.doc_id, r.fingerprint, r.component_id) for r in got) == [
        (key, f"{prints[key]:016x}", want[key]) for key in sorted(docs)]
    assert len({r.component_id for r in got}) < len(docs) - 20


def test_crowded_points_equal_comparing_all_pairs(spark):
    pick = random.Random(3)
    base = [pick.getrandbits(63) for _ in range(4)]
    prints = set(base)
    for start in base[:2]:
        for _ in range(4 * MOST_COMPARED):
            prints.add(start ^ sum(1 << bit for bit in pick.sample(range(63), pick.choice([1, 2, 3, 5]))))
    want = plain_components({p: p for p in prints})
    links = near_links(spark.createDataFrame([(p,) for p in prints], "fingerprint long"), 4)
    got = {r.node: r.root for r in connected_components(links).collect()}
    assert {p: got.get(p, p) for p in prints} == want


def test_an_odd_distance_means_the_same_in_a_crowd(spark):
    pick = random.Random(6)
    start = pick.getrandbits(63)
    crowd = {start ^ sum(1 << bit for bit in pick.sample(range(40), pick.choice([1, 2, 3]))) for _ in range(4 * MOST_COMPARED)}
    # Three bits from the first one, and four bits from it.
    prints = crowd | {start, start ^ 0b111 << 50, start ^ 0b1111 << 55}
    want = plain_components({p: p for p in prints}, 3)
    got = {r.node: r.root for r in connected_components(near_links(spark.createDataFrame([(p,) for p in prints], "fingerprint long"), 3)).collect()}
    assert {p: got.get(p, p) for p in prints} == want and len(set(want.values())) == 2


def test_nulls_repeated_ids_and_empty_tables(spark):
    rows = [(None, "one two three four five", 1), (7, "one two three four five", 1), (7, "one two three four five", 1),
            (3, None, None), (None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = sorted((r.doc_id or -1, r.component_id) for r in near_duplicates(docs).collect())
    assert got == [(-1, 3), (-1, 7), (3, 3), (7, 7), (7, 7)]
    assert near_duplicates(docs.limit(0)).count() == 0
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == [(3, None), (7, "one two three four five")]


def test_one_document_of_each_group_stays(spark):
    rows = [(key, text, 1) for key, text in enumerate(["a b c d e f", "A b c  d e f", "x y z", None])]
    kept = drop_near_duplicates(spark.createDataFrame(rows, SCHEMA))
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2, 3]


def test_rows_that_share_an_id_are_judged_by_their_texts(spark):
    rows = [(1, "a b c d e f", 1), (5, "a b c d e f", 2), (5, "u v w x y z", 3), (None, "k l m n o p", 4), (None, "k l m n o p", 5)]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, text_hash int"))
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [(0, "k l m n o p"), (1, "a b c d e f"), (5, "u v w x y z")]
