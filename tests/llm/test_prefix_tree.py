import hashlib
import random
from collections import defaultdict

from fleetpulse.llm import prefix_tree as module
from fleetpulse.llm.prefix_tree import prefix_tree

SCHEMA = "conv_id long, turn long, role string, text string, depth string, key int"


def plain_tree(conversations):
    members, children = defaultdict(list), defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    for prefix in members:
        if prefix:
            children[prefix[:-1]].append(prefix)
    leaves, saved, rows = {}, {}, []
    for prefix in sorted(members, key=len, reverse=True):
        here = members[prefix]
        leaves[prefix] = sum(leaves[child] for child in children[prefix]) or 1
        saved[prefix] = sum(saved[child] for child in children[prefix]) + (len(here) - 1) * (len(prefix[-1][1]) if prefix else 0)
        ends = ",".join(str(conv_id) for conv_id in sorted(here) if len(conversations[conv_id]) == len(prefix))
        rows.append((min(here), len(prefix), min(members[prefix[:-1]]) if prefix else None, len(here), len(children[prefix]),
                     leaves[prefix], saved[prefix], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=lambda row: row[:2])


def check(spark, conversations):
    """``conversations`` are made-up chat turns, shuffled before Spark gets them."""
    rows = [(conv_id, place, role, text, "x", 1) for conv_id, turns in conversations.items()
            for place, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    ids = spark.createDataFrame([(conv_id,) for conv_id in conversations], "conv_id long")
    found = [tuple(row) for row in prefix_tree(spark.createDataFrame(rows, SCHEMA), ids).collect()]
    assert sorted(found, key=lambda row: row[:2]) == plain_tree(conversations)


def test_tree_equals_a_plain_one(spark):
    pick = random.Random(3)
    turn = lambda: (pick.choice(["user", "assistant", ""]), pick.choice(["", "a", "hello", "grün 日本", "long " * 9]))
    check(spark, {number * 37 - 500: [turn() for _ in range(pick.randint(0, 6))] for number in range(300)})


def test_long_conversations_go_on_in_further_blocks(spark):
    """Copies and near copies of long conversations branch in every block, at its edges too."""
    long = [("user", f"turn {place}") for place in range(70)]
    conversations = {number: long[:length] for number, length in enumerate([7, 8, 9, 8, 23, 24, 25, 24, 55, 56, 57, 70, 70])}
    conversations |= {100 + cut: long[:cut] + [("user", "other")] + long[cut + 1:] for cut in (0, 7, 8, 23, 24, 40, 56, 69)}
    check(spark, conversations | {200: [("user", "alone")] * 90})


def test_a_node_where_many_conversations_end(spark, monkeypatch):
    monkeypatch.setattr(module, "WIDE_PARENTS", 2)
    check(spark, {number: [("user", "hello")] + [("user", str(number))] * (number % 3 == 0) for number in range(5_000)})


def test_odd_tables(spark):
    assert prefix_tree(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(1, None, None, "a", None, None), (1, 3, "user", None, None, None), (1, 3, "user", None, None, None),
            (2, 9, "", "a", None, None), (None, 1, "user", "lost", None, None)]
    found = [tuple(row)[:7] for row in prefix_tree(spark.createDataFrame(rows, SCHEMA)).orderBy("conv_id", "depth").collect()]
    assert found == [(1, 0, None, 2, 1, 1, 1), (1, 1, 1, 2, 1, 1, 1), (1, 2, 1, 1, 1, 1, 0), (1, 3, 1, 1, 0, 1, 0)]
