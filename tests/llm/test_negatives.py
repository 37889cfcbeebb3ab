"""Hard negatives against a comparison of every anchor with every row."""

import random

import pytest
from pyspark.sql import functions as F

from switchboard.llm import negatives

ROWS = "vec_id long, label int, vector array<double>, leaf string"


def rows():
    """Made-up whole-number vectors around a few centres, with ties and unusable rows."""
    draw = random.Random(8)
    centres = [[draw.randrange(-40, 90) for _ in range(6)] for _ in range(9)]
    out = [(i, draw.randrange(4), [float(c + draw.randrange(-9, 10)) for c in draw.choice(centres)], "x") for i in range(700)]
    out += [(i, i % 3, [50.0] * 6, "x") for i in range(700, 900)]  # a large group of equal vectors
    out += [(900, 1, [60.0, 30.0], "x"), (910, None, [1.0] * 6, "x"), (920, 1, None, "x"), (930, 1, [1.0, None], "x"),
            (940, 1, [float("nan")] * 6, "x"), (950, 2, [], "x"), (960, 9, [5.0] * 6, "x"), (None, 1, [1.0] * 6, "x"), (970, 1, [0.0] * 6, "x")]
    return out


def plainly(rows, every, positives, negatives, band):
    usable = [(i, l, v + [0.0] * (6 - len(v))) for i, l, v, _ in rows
              if i is not None and l is not None and v and all(x is not None and x == x for x in v)]
    out = set()
    for anchor, label, v in usable:
        if anchor % every:
            continue
        scored = sorted((-int(sum(a * b for a, b in zip(v, w))), i, l) for i, l, w in usable if i != anchor)
        for s, positive, _ in [r for r in scored if r[2] == label][:positives]:
            fits = [r for r in scored if r[2] != label and band[0] * -s <= 100 * -r[0] <= band[1] * -s]
            out |= {(anchor, positive, rank, i, -s, -n) for rank, (n, i, _) in enumerate(fits[:negatives], 1)}
    return out


@pytest.mark.parametrize("block", [4096, 60])
def test_equal_to_comparing_all(spark, monkeypatch, block):
    monkeypatch.setattr(negatives, "BLOCK", block)
    monkeypatch.setattr(negatives, "LEAF_SAMPLE", 30)
    table = spark.createDataFrame(rows() + rows()[:20], ROWS)
    got = negatives.hard_negatives(table, F.col("vec_id") % 30 == 0, 3, 4, (20, 95))
    assert sorted(map(tuple, got.collect())) == sorted(plainly(rows(), 30, 3, 4, (20, 95)))


def test_no_vectors(spark):
    assert negatives.hard_negatives(spark.createDataFrame([], ROWS), F.col("vec_id") % 2 == 0).count() == 0
