import math
import random

import numpy as np
import pytest

from pyspark.sql import functions as F

from tickscope.llm import hard_negatives as hn

SHAPE = "vec_id bigint, embedding array<float>, label int"


def brute(rows, is_anchor):
    """All rows against each anchor, scored with whole numbers of any size."""
    good = [(i, [math.floor(256 * float(np.float32(x))) for x in v], label) for i, v, label in rows
            if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    score = lambda a, b: sum(x * y for x, y in zip(a, b))
    out = []
    for a, (anchor, vector, label) in enumerate(good):
        if not is_anchor(anchor):
            continue
        near = sorted((-score(vector, v), i) for k, (i, v, own) in enumerate(good) if own == label and k != a)[:5]
        for minus, positive in near:
            top = -minus
            others = sorted((-score(vector, v), i) for i, v, own in good if own != label
                            and 80 * top <= 100 * score(vector, v) <= 100 * top)[:5]
            out += [(anchor, positive, k + 1, i, top, -s) for k, (s, i) in enumerate(others)]
    return sorted(out)


def random_rows(seed, n, width, labels):
    draw = random.Random(seed)
    centres = [[draw.gauss(0, 1) for _ in range(width)] for _ in range(6)]
    return [(k, [c + draw.gauss(0, 0.5) for c in draw.choice(centres)], draw.randrange(labels)) for k in range(n)]


@pytest.mark.parametrize("cell", [8192, 70])
def test_negatives_match_a_full_search(spark, monkeypatch, cell):
    monkeypatch.setattr(hn, "ROWS_PER_CELL", cell)
    monkeypatch.setattr(hn, "ANCHORS_PER_CELL", max(cell // 10, 4))
    rows = random_rows(1, 400, 24, 4)
    rows += [(1000 + k, rows[7][1], k % 2) for k in range(30)]                  # many ties
    rows += [(2000, None, 1), (2001, [1.0, None] * 12, 1), (2002, [math.nan] * 24, 1), (2003, [math.inf] * 24, 0),
             (2004, [0.5] * 24, None), (2010, [0.25] * 3, 1), (2011, [], 2), (2020, [-1.0] * 24, 9)]
    found = hn.hard_negatives(spark.createDataFrame(rows, SHAPE), F.col("vec_id") % 10 == 0)
    expected = brute(rows, lambda i: i % 10 == 0)
    assert len(expected) > 300 and sorted(map(tuple, found.collect())) == expected


def test_long_vectors_and_empty_tables(spark):
    rows = [(0, [3e15, 1.0], 1), (1, [2e12, 5.0], 1), (2, [1.9e12, 0.0], 2), (3, [1.0, 0.0], 2)]
    found = hn.hard_negatives(spark.createDataFrame(rows, SHAPE), F.col("vec_id") == 3)
    assert sorted(map(tuple, found.collect())) == brute(rows, lambda i: i == 3)
    assert hn.hard_negatives(spark.createDataFrame([], SHAPE), F.lit(True)).collect() == []
    assert hn.hard_negatives(spark.createDataFrame(rows, SHAPE), F.lit(False)).collect() == []


def test_bounds_hold(spark):
    draw = np.random.default_rng(5)
    a, b = draw.integers(-400, 400, (40, 30)).astype(float), draw.integers(-400, 400, (60, 30)).astype(float)
    true = a @ b.T
    for low, high in ((-10**9, 10**9), (2000, 60_000), (0, 0)):
        x, y, score = hn.scored_pairs(hn.Side(a), hn.Side(b), np.full(40, low), np.full(40, high))
        assert sorted(zip(x, y)) == sorted(zip(*np.nonzero((true >= low) & (true <= high))))
        assert (score == true[x, y]).all()
