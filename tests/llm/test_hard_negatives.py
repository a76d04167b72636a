import math
import random
from functools import partial

import numpy as np
import pyarrow as pa

from fleetpulse.llm import hard_negatives as module
from fleetpulse.llm.hard_negatives import hard_negatives, scan

SCHEMA = "vec_id long, embedding array<float>, label int, rank string, score int"


def plain_search(rows, every=100):
    """All inner products, row by row; ``rows`` are (id, vector, label)."""
    usable = [(k, [math.floor(256 * float(np.float32(x))) for x in vector], label) for k, vector, label in rows
              if k is not None and label is not None and vector is not None
              and all(x is not None and math.isfinite(x) for x in vector)]
    found = []
    for at, (anchor, vector, label) in enumerate(usable):
        if anchor % every:
            continue
        others = sorted((-sum(a * b for a, b in zip(vector, other)), k, other_label)
                        for place, (k, other, other_label) in enumerate(usable) if place != at)
        for score, positive, _ in [row for row in others if row[2] == label][:5]:
            inside = [(-s, k) for s, k, other in others if other != label and 80 * -score <= 100 * -s <= 100 * -score]
            found += [(anchor, positive, rank, k, -score, s) for rank, (s, k) in enumerate(inside[:5], 1)]
    return sorted(found)


def found(spark, rows, **options):
    table = spark.createDataFrame([(*row, "x", 1) for row in rows], SCHEMA)
    return sorted(tuple(row) for row in hard_negatives(table, **options).collect())


def vectors(count, labels, seed=4):
    pick = random.Random(seed)
    centre = [[pick.gauss(0, 1) for _ in range(20)] for _ in range(3)]
    return [(k, [c + pick.gauss(0, 0.5) for c in centre[k % 3]], pick.randrange(labels)) for k in range(count)]


def test_equals_all_pairs(spark):
    rows = vectors(900, 4)
    expected = plain_search(rows, every=30)
    assert len(expected) > 300 and found(spark, rows, anchor_every=30) == expected


def test_ties_repeated_rows_and_odd_values(spark):
    """Few distinct vectors, many of them equal; repeated ids with the same and with other vectors."""
    pick = random.Random(8)
    rows = [(k, [float(pick.randrange(3)) for _ in range(3)], pick.randrange(3)) for k in range(250)]
    rows += rows[:5] + [(100, [1.0, 1.0, 1.0], 0), (200, [2.0, 0.0], 1), (7, [], 1), (100, [0.0, 0.0, 0.0], 2)]
    rows += [(None, [1.0] * 3, 1), (300, None, 1), (300, [1.0] * 3, None), (300, [1.0, None, 1.0], 1),
             (301, [math.nan, 1.0, 1.0], 1), (302, [math.inf, 1.0, 1.0], 2)]
    assert found(spark, rows) == plain_search(rows)


def test_no_rows_and_one_label(spark):
    assert found(spark, []) == []
    assert found(spark, [(k, [1.0, 0.5], 1) for k in range(150)]) == []
    assert found(spark, [(0, [1.0], 1), (1, [1.0], 2)]) == []


def test_scan_keeps_every_row_that_is_sought():
    numbers = np.random.default_rng(2)
    columns = numbers.integers(-90, 90, (40, 500)).astype(float)
    anchor = numbers.integers(-90, 90, 40).astype(float)
    exact = anchor @ columns
    low, high, rows = columns.min(axis=1), columns.max(axis=1), np.arange(500)
    kept, scores = scan(anchor, columns, low, high, rows, partial(module._among_highest, count=5))
    assert set(np.argsort(-exact)[:5]) <= set(kept) and len(kept) < 50
    assert (scores == exact[kept]).all()
    kept, _ = scan(anchor, columns, low, high, rows, lambda least, most: (most >= 9_000) & (least <= 20_000))
    assert sorted(kept) == sorted(np.flatnonzero((exact >= 9_000) & (exact <= 20_000)))


def test_crowded_blocks_are_cut_into_pieces():
    rows = 2 * module.MOST_ROWS + 5
    batch = pa.RecordBatch.from_arrays(
        [pa.array([3] * rows, pa.int64()), pa.array(range(rows), pa.int64()), pa.array([1] * rows, pa.int64()),
         pa.array([[0.5]] * rows, pa.list_(pa.float64()))], ["block", "vec_id", "label", "vector"])
    pieces = [piece.to_pylist()[0] for piece in module._columns(iter([batch]), 256)]
    assert len({piece["piece"] for piece in pieces}) == 3
    ids = [module._unpack(piece["ids"]) for piece in pieces]
    assert max(map(len, ids)) <= module.MOST_ROWS and np.concatenate(ids).tolist() == list(range(rows))
