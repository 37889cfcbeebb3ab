"""The line field against all labellings of short chains, and on documents it never saw."""

import itertools
import math
import random

import numpy as np
import pyarrow as pa
import pytest

from switchboard.llm import quality


def test_chain_equals_the_sum_over_all_labellings():
    draw = np.random.default_rng(2)
    lengths, stay = np.array([3, 1, 6, 2, 6]), 0.7
    evidence = draw.normal(0, 2, lengths.sum())
    odds, alike = quality.Chains(lengths).good(evidence, stay)
    want_odds, want_alike = [], 0.0
    for u in np.split(evidence, np.cumsum(lengths)[:-1]):
        ways = [(np.array(y), math.exp(np.dot(y, u) + stay * sum(a == b for a, b in zip(y, y[1:])))) for y in itertools.product((0, 1), repeat=len(u))]
        total = sum(p for _, p in ways)
        good = sum(y * p for y, p in ways) / total
        want_odds += np.log(good / (1 - good)).tolist()
        want_alike += sum((y[1:] == y[:-1]).sum() * p for y, p in ways) / total
    np.testing.assert_allclose(odds, want_odds, atol=1e-9)
    assert alike == pytest.approx(want_alike)


def texts(count, seed):
    """Made-up documents: prose, or mostly rows of cells under a line of prose."""
    draw = random.Random(seed)
    word = lambda: "".join(draw.choices("abcdeé", k=draw.randrange(2, 9)))
    prose = lambda: " ".join(word() for _ in range(draw.randrange(4, 20))).capitalize() + "."
    cells = lambda: " | ".join(word() for _ in range(draw.randrange(4, 20)))
    out = []
    for _ in range(count):
        good = draw.random() < 0.7
        out.append((int(good), "\n".join([prose(), *((prose if good else cells)() for _ in range(draw.randrange(1, 12)))])))
    return out


def test_learns_from_documents_and_scores_others(spark):
    rows = [(i, t, y) for i, (y, t) in enumerate(texts(300, 1))]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    field = quality.learn(docs, spark.createDataFrame([(i, y) for i, _, y in rows], "doc_id long, quality int"))
    new = texts(200, 2)
    found = quality.scores(pa.array([t for _, t in new]), field)
    assert np.mean((found >= 0.5) == [y for y, _ in new]) > 0.97


def test_scores_do_not_depend_on_the_batch(spark, monkeypatch):
    draw = np.random.default_rng(3)
    field = quality.Field(draw.normal(0, 3, quality.FEATURES), draw.normal(0, 3, quality.FEATURES), 0.1, 0.6)
    odd = [None, "", "\n", "\n\n\n", "one", "same\nsame\nsame", "same", "a a a\tb b", "long\n" * 5000, "x" * 70000, *(t for _, t in texts(30, 4))]
    alone = [quality.scores(pa.array([t], pa.string()), field)[0] for t in odd]
    monkeypatch.setattr(quality, "BLOCK_LINES", 7)
    np.testing.assert_allclose(quality.scores(pa.array(odd), field), alone, rtol=1e-5)
    assert alone[0] == alone[1] and all(0 <= s <= 1 for s in alone)
    docs = spark.createDataFrame([(1, t, "x") for t in odd], "doc_id long, text string, score string")
    assert quality.quality(docs, field).count() == len(odd)
    assert quality.quality(docs.limit(0), field).count() == 0


def test_labels_of_one_kind_or_none(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    for labels, want in (([], 1), ([(1, 0), (2, 0)], 0), ([(1, 1), (2, None)], 1)):
        field = quality.learn(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
        assert [round(r.score, 6) for r in quality.quality(docs, field).collect()] == [want, want]
