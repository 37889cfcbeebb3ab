"""Document quality by a conditional random field over lines.

Each line is good or bad. Its evidence are the shares of neighbouring character kinds
(letters, digits, marks and so on), its length and what it repeats, and the same of the
lines before and after it; a chain links the labels of adjoining lines. Forward and backward messages
give the probability that a line is good, and a document's score is their mean,
weighted by the lines' lengths.

Only documents have labels, so the field is fitted to make that mean agree with them.
The slope is the difference of two passes with the evidence moved a little to either
side. Scores depend on nothing but the text. Null and empty texts are one empty line.
Without labels of both kinds every document scores the share of good labels (1 without
labels). Repeated rows score alike, and other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchboard.llm.words import text_bytes
from switchboard.sources.tables import read_table

SAMPLE_ROWS = 3_000  # labelled documents that the field is fitted on,
SAMPLE_CHARS = 20_000  # none of them longer than this
SHRINK, STEPS, MEMORY = 1e-3, 60, 8
THRESHOLD = 0.3
BLOCK_BYTES, BLOCK_LINES = 2 << 20, 1 << 14  # text whose features are held at a time

KINDS = 10
_KIND = np.full(256, 9, np.uint8)  # signs that prose seldom holds
for _n, _of in enumerate((range(97, 123), range(65, 91), range(48, 58), b" \t\r\x0b\x0c", range(128, 256), b".!?", b",;:", b"'\"()-", b"\n")):
    _KIND[list(_of)] = _n
FEATURES = KINDS * KINDS + 4
_SIGN = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)


@dataclass(frozen=True)
class Field:
    own: np.ndarray  # weights of a line's features,
    near: np.ndarray  # and of the mean of its neighbours'
    bias: float
    stay: float  # how much more likely adjoining lines are to be alike


class Chains:
    """Lines of documents, laid out by their place in the document.

    Documents stand in order of falling length, so the lines at any one place are a run
    that starts with the first document, and one step handles them all.
    """

    def __init__(self, lengths: np.ndarray):
        self.rank = np.argsort(-lengths, kind="stable")
        falling = lengths[self.rank]
        longest = int(falling[0]) if len(falling) else 0
        self.held = np.searchsorted(-falling, -np.arange(longest), "left")  # documents with a line at each place
        self.begin = np.concatenate([[0], np.cumsum(self.held)])
        starts = np.cumsum(lengths) - lengths
        rank_of = np.empty_like(self.rank)
        rank_of[self.rank] = np.arange(len(lengths))
        doc = np.repeat(np.arange(len(lengths)), lengths)
        self.at = self.begin[np.arange(len(doc)) - starts[doc]] + rank_of[doc]

    def good(self, evidence: np.ndarray, stay: float) -> tuple[np.ndarray, float]:
        """Log odds that each line is good, and the expected number of adjoining lines alike."""
        u = np.empty(len(evidence))
        u[self.at] = evidence
        pass_on = lambda m: np.logaddexp(m + stay, 0) - np.logaddexp(m, stay)
        ahead, back = u.copy(), np.zeros(len(u))
        places = [slice(a, b) for a, b in zip(self.begin[:-1], self.begin[1:])]
        for here, then, n in zip(places, places[1:], self.held[1:]):
            ahead[then] += pass_on(ahead[here][:n])
        for here, then in zip(places[-2::-1], places[:0:-1]):
            back[here][: then.stop - then.start] = pass_on(u[then] + back[then])
        alike = 0.0
        for here, then, n in zip(places, places[1:], self.held[1:]):
            one, two = ahead[here][:n], u[then] + back[then]
            same = stay + np.logaddexp(one + two, 0)
            alike += float((1 / (1 + np.exp(np.clip(np.logaddexp(one, two) - same, -500, 500)))).sum())
        return (ahead + back)[self.at], alike


def _odds(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def line_features(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features of lines, whose closing line feeds stand at ``ends`` of ``data``, and a
    sum over each line's signs. The last feature is left for ``_repeated``."""
    sizes = np.diff(ends, prepend=-1)
    kinds = _KIND[data].astype(np.int64)
    cell = np.repeat(np.arange(len(ends)) * KINDS * KINDS, sizes) + kinds * KINDS + np.concatenate([[8], kinds[:-1]])
    pairs = np.bincount(cell, minlength=len(ends) * KINDS * KINDS).reshape(len(ends), -1) / sizes[:, None]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_SIGN[data])])
    gap = (kinds == 3) | (kinds == 8)
    begins = np.flatnonzero(~gap & np.concatenate([[True], gap[:-1]]))
    words = sums[np.flatnonzero(~gap & np.concatenate([gap[1:], [True]])) + 1] - sums[begins]
    line = np.searchsorted(ends, begins)
    again = (words == np.roll(words, 1)) & (line == np.roll(line, 1)) & (np.arange(len(words)) > 0)
    held = np.bincount(line, minlength=len(ends))
    stuck = np.bincount(line[again], minlength=len(ends)) / np.maximum(held, 1)
    return np.column_stack([pairs, np.log(sizes) / 5, sizes < 20, stuck, np.zeros(len(ends))]).astype(np.float32), np.diff(sums[ends + 1], prepend=sums[:1])


def _repeated(sums: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Whether each line is the same as the one before it in its document."""
    same = np.concatenate([[False], sums[1:] == sums[:-1]])
    same[np.cumsum(counts) - counts] = False
    return same.astype(np.float32)


def _blocks(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Bytes and line ends of bounded runs of lines; every text ends in a line feed of its own."""
    data, starts = text_bytes(texts)
    data = np.insert(data, starts[1:], 10)
    ends = np.flatnonzero(data == 10)
    first, begin = 0, 0
    while first < len(ends):
        last = min(first + BLOCK_LINES, max(first + 1, int(np.searchsorted(ends, begin + BLOCK_BYTES))))
        yield data[begin : ends[last - 1] + 1], ends[first:last] - begin
        first, begin = last, ends[last - 1] + 1


def _line_counts(texts: pa.Array) -> np.ndarray:
    return pa.compute.fill_null(pa.compute.count_substring(texts, "\n"), 0).to_numpy(zero_copy_only=False).astype(np.int64) + 1


def _beside(x: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Half the sum of the values of the lines before and after, within each document."""
    inner = np.ones(len(x) + 1, bool)
    inner[np.concatenate([[0], np.cumsum(counts)])] = False
    inner = inner.reshape(-1, *[1] * (x.ndim - 1))
    return (np.concatenate([x[:1], x[:-1]]) * inner[:-1] + np.concatenate([x[1:], x[:1]]) * inner[1:]) / 2


def scores(texts: pa.Array, field: Field) -> np.ndarray:
    """Each text's share of good lines, by length."""
    if not len(texts):
        return np.zeros(0)
    counts = _line_counts(texts)
    weights, parts = np.column_stack([field.own, field.near]), []
    for data, ends in _blocks(texts):
        x, sums = line_features(data, ends)
        parts.append((x @ weights, sums, np.diff(ends, prepend=-1)))
    weighed, sums, sizes = (np.concatenate(p) for p in zip(*parts))
    weighed += np.outer(_repeated(sums, counts), weights[-1])
    good, _ = Chains(counts).good(weighed[:, 0] + _beside(weighed[:, 1], counts) + field.bias, field.stay)
    starts = np.cumsum(counts) - counts
    return np.add.reduceat(_odds(good) * sizes, starts) / np.add.reduceat(sizes, starts)


def fit(texts: pa.Array, labels: np.ndarray) -> Field:
    """Fit on texts with labels 0 (bad) and 1 (good)."""
    share = float(labels.mean()) if len(labels) else 1.0
    if share in (0.0, 1.0):
        return Field(np.zeros(FEATURES), np.zeros(FEATURES), 50.0 * (2 * share - 1), 0.0)
    counts = _line_counts(texts)
    x, sums, sizes = (np.concatenate(p) for p in zip(*((*line_features(data, ends), np.diff(ends, prepend=-1)) for data, ends in _blocks(texts))))
    x[:, -1] = _repeated(sums, counts)
    spread = x.std(0) + 1e-3
    x /= spread
    x = np.column_stack([x, _beside(x, counts)])
    chains, starts, doc = Chains(counts), np.cumsum(counts) - counts, np.repeat(np.arange(len(counts)), counts)
    part = sizes / np.add.reduceat(sizes, starts)[doc]

    def loss(w: np.ndarray) -> tuple[float, np.ndarray]:
        evidence, stay = x @ w[:-2] + w[-2], w[-1]
        good, _ = chains.good(evidence, stay)
        s = np.clip(np.add.reduceat(_odds(good) * part, starts), 1e-6, 1 - 1e-6)
        value = -np.mean(labels * np.log(s) + (1 - labels) * np.log(1 - s)) + SHRINK * (w[:-2] @ w[:-2]) / 2 + SHRINK * stay**2 / 2
        push = ((s - labels) / (s * (1 - s)) / len(s))[doc] * part
        step = 1e-3 / max(np.abs(push).max(), 1e-12)
        (up, alike_up), (down, alike_down) = (chains.good(evidence + sign * step * push, stay) for sign in (1, -1))
        moved = (_odds(up) - _odds(down)) / (2 * step)
        slope = np.concatenate([moved @ x, [moved.sum(), (alike_up - alike_down) / (2 * step)]])
        slope[:-2] += SHRINK * w[:-2]
        slope[-1] += SHRINK * stay
        return value, slope

    w = descend(loss, np.concatenate([np.zeros(x.shape[1]), [np.log(share / (1 - share)), 0.5]]))
    return Field(w[:FEATURES] / spread, w[FEATURES:-2] / spread, float(w[-2]), float(w[-1]))


def descend(loss, w: np.ndarray) -> np.ndarray:
    """Least point of ``loss``, which gives value and slope, by limited-memory BFGS."""
    value, slope = loss(w)
    past: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(STEPS):
        turn, kept = slope.copy(), []
        for s, y in reversed(past):
            kept.append(a := (s @ turn) / (s @ y))
            turn -= a * y
        turn *= (past[-1][0] @ past[-1][1]) / (past[-1][1] @ past[-1][1]) if past else 1 / max(1.0, np.linalg.norm(slope))
        for (s, y), a in zip(past, reversed(kept)):
            turn += (a - (y @ turn) / (s @ y)) * s
        length = 1.0
        while length > 1e-4:
            new_value, new_slope = loss(w - length * turn)
            if new_value <= value - 1e-4 * length * (slope @ turn):
                break
            length /= 4
        else:
            break
        s, y = -length * turn, new_slope - slope
        w, settled = w + s, value - new_value < 1e-5 * abs(value)
        value, slope = new_value, new_slope
        if settled:
            break
        if s @ y > 1e-12:
            past = [*past[1 - MEMORY :], (s, y)]
    return w


def learn(docs: DataFrame, labels: DataFrame) -> Field:
    """Fit on ``docs`` (doc_id, text) that ``labels`` (doc_id, quality: 0 or 1) marks,
    at most SAMPLE_ROWS of them and none over SAMPLE_CHARS long."""
    picked = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality")) \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_ROWS)
    rows = docs.where(F.length(F.coalesce("text", F.lit(""))) <= SAMPLE_CHARS).select("doc_id", "text").join(F.broadcast(picked), "doc_id") \
        .select(F.col("quality").cast("double"), F.col("text").cast("string")).orderBy(F.xxhash64("text")).limit(SAMPLE_ROWS).toArrow()
    return fit(rows.column(1).combine_chunks(), rows.column(0).to_numpy())


def _score(batches: Iterator[pa.RecordBatch], field: Field) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores(batch.column(1), field))], ["doc_id", "score"])


def quality(docs: DataFrame, field: Field) -> DataFrame:
    """(doc_id, score): length-weighted share of good lines of every text."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")) \
        .mapInArrow(partial(_score, field=field), "doc_id long, score double")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents by a field that a fifth of the labels had no part in."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = read_table(spark, tables_dir, "documents")
    field = learn(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    return quality(docs, field).select("doc_id", held_out.alias("held_out"), "score", F.when(F.col("score") >= THRESHOLD, 1).otherwise(0).alias("predicted"))
