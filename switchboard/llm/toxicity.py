"""Toxicity scores by a factorization machine over hashed terms.

The model adds up weights of the terms in a text and of all pairs of them; a
pair's weight is the product of the two terms' factor vectors. It so learns what
no sum of term weights can: an insult next to the mention of a group weighs more
than the two apart. Terms are 64-bit hashes of words without outer punctuation
marks.

The model is fitted on a sample of at most SAMPLE_ROWS labelled texts (all of them
if there are fewer), picked by a hash of their ids, and only on terms that set
the two labels apart. Every text is then scored whole. Null and empty texts get
the score of a text without such terms. Without labels of both kinds, all texts
get the share of label 1, or 0 if there are no labels.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchboard.llm.words import words
from switchboard.sources.tables import read_table
from switchboard.store import Store

SAMPLE_ROWS = 12_000
TERMS, FACTORS = 256, 8
LEAST_APART = 3.5  # deviations by which a term's share of label 1 must differ from that of all texts
STEPS, RATE, SHRINK = 150, 0.1, 3e-5
THRESHOLD = 0.7


@dataclass(frozen=True)
class Model:
    terms: np.ndarray  # sorted hashes
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def margins(self, x: np.ndarray) -> np.ndarray:
        """Log odds of rows that have 1 where a term is present."""
        return self.bias + x @ self.weights + ((x @ self.factors) ** 2 - x @ self.factors**2).sum(1) / 2


def _terms(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Distinct term hashes of each text."""
    plain = pa.compute.replace_substring_regex(texts.cast(pa.large_string()), r"[.,;:!?\"'()]+([\s]|$)", r"\1")
    for block in words(plain):
        for i, (lo, hi) in enumerate(zip(block.bounds[:-1].tolist(), block.bounds[1:].tolist())):
            yield block.first + i, np.unique(block.hashes[lo:hi])


def _held(terms: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Places in ``known`` of the terms that it has."""
    at = np.searchsorted(known, terms)
    at[at == len(known)] = 0
    return at[known[at] == terms] if len(known) else at[:0]


def fit(texts: list[np.ndarray], labels: np.ndarray) -> Model:
    """Fit on the term hashes of texts with labels 0 and 1."""
    share = float(labels.mean()) if len(labels) else 0.0
    if share in (0.0, 1.0):
        return Model(np.zeros(0, np.uint64), 50.0 * (2 * share - 1), np.zeros(0), np.zeros((0, FACTORS)))
    every, place = np.unique(np.concatenate(texts), return_inverse=True)
    row = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    held = np.bincount(place, minlength=len(every))
    toxic = np.bincount(place, labels[row], len(every))
    # How far the toxic share of a term's texts is from the share of all, in deviations.
    apart = (toxic - held * share) / np.sqrt(held * share * (1 - share) + 1)
    chosen = np.flatnonzero(np.abs(apart) >= LEAST_APART)
    chosen = np.sort(chosen[np.lexsort((every[chosen], -np.abs(apart[chosen])))][:TERMS])
    terms = every[chosen]
    x = np.zeros((len(texts), len(terms)), np.float32)
    for i, t in enumerate(texts):
        x[i, _held(t, terms)] = 1
    start = np.random.default_rng(5)
    parts = [np.array([np.log(share / (1 - share))]), np.zeros(len(terms)), start.normal(0, 0.01, (len(terms), FACTORS))]
    mean, spread = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
    for step in range(1, STEPS + 1):  # Adam on the whole sample
        model = Model(terms, parts[0][0], parts[1], parts[2])
        error = (1 / (1 + np.exp(-np.clip(model.margins(x), -30, 30))) - labels) / len(labels)
        by_factor = x.T @ (error[:, None] * (x @ parts[2])) - (error @ x)[:, None] * parts[2]
        slopes = [np.array([error.sum()]), error @ x + SHRINK * parts[1], by_factor + 5 * SHRINK * parts[2]]
        for p, g, m, s in zip(parts, slopes, mean, spread):
            m += 0.1 * (g - m)
            s += 0.001 * (g * g - s)
            p -= RATE * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    return Model(terms, float(parts[0][0]), parts[1], parts[2])


def learn(docs: DataFrame, labels: DataFrame) -> Model:
    """Fit on ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic: 0 or 1) marks.

    Terms are counted where the texts are; only those that ``fit`` chooses come back.
    """
    picked = labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic")) \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_ROWS)
    sample = Store.for_job(docs.sparkSession, "toxicity").write("sample", docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select(F.col("toxic").cast("int"), "text") \
        .mapInArrow(_hash_terms, "toxic int, terms array<long>"))
    share = sample.agg(F.avg("toxic")).first()[0] or 0.0
    apart = F.abs(F.col("toxic") - F.col("held") * share) / F.sqrt(F.col("held") * share * (1 - share) + 1)
    chosen = sample.select("toxic", F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("held"), F.sum("toxic").alias("toxic")) \
        .withColumn("apart", apart).where(F.col("apart") >= LEAST_APART).orderBy(F.desc("apart"), F.col("term") < 0, "term").limit(TERMS).collect()
    rows = sample.select("toxic", F.array_intersect("terms", F.lit([r.term for r in chosen]).cast("array<long>")).alias("terms")).collect()
    return fit([np.array(r.terms, np.int64).view(np.uint64) for r in rows], np.array([r.toxic for r in rows], float))


def _hash_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([t.view(np.int64) for _, t in _terms(batch.column(1))], pa.list_(pa.int64()))], ["toxic", "terms"])


def _score(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        x = np.zeros((batch.num_rows, len(model.terms)), np.float32)
        for i, terms in _terms(batch.column(1)):
            x[i, _held(terms, model.terms)] = 1
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(1 / (1 + np.exp(-np.clip(model.margins(x), -500, 500))))], ["doc_id", "score"])


def toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, score): probability of label 1 for every text."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(partial(_score, model=model), "doc_id long, score double")


def _keep(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        text = batch.schema.get_field_index("text")
        scores, = _score(iter([pa.RecordBatch.from_arrays([pa.nulls(batch.num_rows, pa.int64()), batch.column(text)], ["doc_id", "text"])]), model)
        yield batch.filter(pa.compute.less(scores.column(1), THRESHOLD))


def keep_clean(docs: DataFrame, model: Model) -> DataFrame:
    """Rows of ``docs``, with all their columns, that score below THRESHOLD."""
    return docs.mapInArrow(partial(_keep, model=model), docs.schema)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents by a model that a third of the labels had no part in."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = read_table(spark, tables_dir, "documents")
    model = learn(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    return toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", F.when(F.col("score") >= THRESHOLD, 1).otherwise(0).alias("predicted"))
