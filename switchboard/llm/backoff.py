"""Katz backoff language model: counted, stored and applied in partitioned tables.

A token is predicted from up to ``order - 1`` tokens before it by the Good-Turing
discounted count of that run of tokens. A run not seen in training backs off to the
one without its first token, times a weight that makes each context's probabilities
sum to exactly 1, and so on down to single tokens. Counts too large for Good-Turing
lose half a count, so that a context with frequent followers only still leaves room
for others. Words never seen in training share one class with the mass that
discounting freed. A text begins after an end token, and no run reaches beyond it.

Texts are cut into chunks of bounded size that hold each distinct word once. Every
chunk sends its distinct runs with their counts to hash buckets, whose tables answer
with the counts in all training texts, and then asks once for the weight of each
context that any of its texts backs off from. A word pair or a context that fills a
third of the corpus is thus one entry for each chunk. Null and empty texts are a
single end token. Every row is scored by itself, also where doc_ids repeat or are
null. Without training rows every token is unknown. Other columns are ignored.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchboard.llm.words import mix, words
from switchboard.sources.tables import read_table
from switchboard.store import Store

BUCKET_BYTES = 12 << 20  # text for each hash bucket
DISCOUNTED = 5  # counts up to this are discounted
END = np.uint64(0x1F83D9ABFB41BD6B)

TRAINS, NAMED = 1, 2  # flags of a document: the model learns from it; it has an id

_CHUNKS = "chunk string, doc_ids binary, flags binary, sizes binary, words binary, tokens binary"
_COUNTS = "chunk string, kind int, bucket int, keys binary, counts binary"
_ANSWERS = "chunk string, kind int, bucket int, answer binary"
_PARTS = "chunk string, kind int, bucket int, data binary"
_SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"


def _pack(x: np.ndarray) -> bytes:
    return pa.compress(np.ascontiguousarray(x), codec="zstd", asbytes=True) + len(x.tobytes()).to_bytes(8, "little")


def _unpack(x: bytes, kind: type) -> np.ndarray:
    size = int.from_bytes(x[-8:], "little")
    return np.frombuffer(pa.decompress(x[:-8], size, codec="zstd"), kind) if size else np.zeros(0, kind)


def _pack_all(arrays: list[np.ndarray]) -> bytes:
    return b"".join(len(p := _pack(x)).to_bytes(8, "little") + p for x in arrays)


def _unpack_all(data: bytes, kinds: list[type]) -> list[np.ndarray]:
    arrays, at = [], 0
    for kind in kinds:
        size = int.from_bytes(data[at : at + 8], "little")
        arrays.append(_unpack(data[at + 8 : at + 8 + size], kind))
        at += 8 + size
    return arrays


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as numbers: distinct word hashes, and for each token its word's place."""
    for batch in batches:
        ids = batch.column(0).fill_null(0).to_numpy()
        flags = np.where(batch.column(2).to_numpy(zero_copy_only=False), TRAINS, 0) + np.where(batch.column(0).is_valid(), NAMED, 0)
        for block in words(batch.column(1)):
            sizes = np.diff(block.bounds) + 1
            tokens = np.insert(block.hashes, block.bounds[1:], END)
            distinct, places = np.unique(tokens, return_inverse=True)
            of = slice(block.first, block.first + len(sizes))
            columns = [ids[of], flags[of].astype(np.uint8), sizes, distinct, places.astype(np.uint32)]
            yield pa.RecordBatch.from_arrays([pa.array([uuid.uuid4().hex]), *(pa.array([_pack(x)], pa.binary()) for x in columns)],
                                             ["chunk", "doc_ids", "flags", "sizes", "words", "tokens"])


@dataclass(frozen=True)
class _Runs:
    """Distinct runs of some number of tokens in a chunk.

    ``at`` has the run that ends at each token (-1: it would begin before the text's
    leading end token). ``context`` and ``rest`` are a run's places among the next
    shorter ones without its last and without its first token.
    """

    keys: np.ndarray
    at: np.ndarray
    context: np.ndarray
    rest: np.ndarray


class _Chunk:
    """One row of the chunk table; ``runs[k - 1]`` are those of k tokens."""

    def __init__(self, row: dict, order: int):
        self.doc_ids, self.flags = _unpack(row["doc_ids"], np.int64), _unpack(row["flags"], np.uint8)
        self.sizes, words = _unpack(row["sizes"], np.int64), _unpack(row["words"], np.uint64)
        tokens = _unpack(row["tokens"], np.uint32).astype(np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.learned = np.repeat(self.flags & TRAINS > 0, self.sizes)
        none = tokens[:0]
        self.runs = [_Runs(words, tokens, none, none)]
        place = np.arange(len(tokens)) - np.repeat(self.starts, self.sizes)
        for k in range(2, order + 1):
            shorter = self.runs[-1]
            before = np.concatenate([[np.searchsorted(words, END)], shorter.at[:-1]])  # a text follows the last one's end token
            there = np.flatnonzero(place >= k - 2)
            codes, places = np.unique(before[there] * len(words) + tokens[there], return_inverse=True)
            context, last = np.divmod(codes, len(words))
            at, rest = np.full(len(tokens), -1), np.empty(len(codes), np.int64)
            at[there], rest[places] = places, shorter.at[there]
            keys = mix(shorter.keys[context] * np.uint64(0x9E3779B97F4A7C15) + words[last])
            self.runs.append(_Runs(keys, at, context, rest))


def _by_bucket(keys: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Order of the keys by bucket and, within one, by value; where each bucket starts."""
    order = np.lexsort((keys, keys % np.uint64(buckets))) if buckets > 1 else np.argsort(keys)
    return order, np.searchsorted((keys % np.uint64(buckets))[order], np.arange(buckets + 1, dtype=np.uint64))


def _send_counts(batches: Iterator[pa.RecordBatch], buckets: int, order: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            chunk = _Chunk(row, order)
            for kind, runs in enumerate(chunk.runs, 1):
                counts = np.bincount(runs.at[chunk.learned & (runs.at >= 0)], minlength=len(runs.keys)).astype(np.uint32)
                sorted_, starts = _by_bucket(runs.keys, buckets)
                parts = [sorted_[a:b] for a, b in zip(starts[:-1], starts[1:])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["chunk"]] * buckets), pa.array([kind] * buckets, pa.int32()), pa.array(range(buckets), pa.int32()),
                     pa.array([_pack(runs.keys[p]) for p in parts], pa.binary()), pa.array([_pack(counts[p]) for p in parts], pa.binary())],
                    ["chunk", "kind", "bucket", "keys", "counts"])


def _add_up(table: pa.Table) -> pa.Table:
    """Answers of one bucket: for each chunk its keys' total counts, and which keys
    it owns (the first chunk that holds a key does). The row without a chunk has
    the bucket's numbers of keys by count, up to DISCOUNTED + 1, then of all keys
    and the sum of their counts."""
    keys = [_unpack(x.as_py(), np.uint64) for x in table["keys"]]
    counts = np.concatenate([_unpack(x.as_py(), np.uint32) for x in table["counts"]]).astype(np.float64)
    distinct, first, places = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
    totals = np.bincount(places, counts, len(distinct)).astype(np.int64)
    owned = np.zeros(len(places), bool)
    owned[first] = True
    answers, at = [], 0
    for k in keys:
        of = slice(at, at := at + len(k))
        answers.append(_pack(totals[places[of]] * 2 + owned[of]))
    of_count = [np.count_nonzero(totals == r) for r in range(1, DISCOUNTED + 2)]
    answers.append(_pack(np.array([*of_count, np.count_nonzero(totals), totals.sum()], np.int64)))
    n = len(answers)
    return pa.table({"chunk": pa.array([*table["chunk"].to_pylist(), None], pa.string()), "kind": pa.array([table["kind"][0].as_py()] * n, pa.int32()),
                     "bucket": pa.array([table["bucket"][0].as_py()] * n, pa.int32()), "answer": pa.array(answers, pa.binary())})


def discounts(of_count: np.ndarray) -> np.ndarray:
    """Good-Turing factors for counts 0 to DISCOUNTED; of_count: numbers of keys seen once, twice ...

    Where the numbers are too thin for Good-Turing (a factor outside 0 to 1), half
    a count is taken off instead.
    """
    n = np.concatenate([[0.0], of_count.astype(float)])
    r = np.arange(1, DISCOUNTED + 1)
    with np.errstate(all="ignore"):
        tail = (DISCOUNTED + 1) * n[DISCOUNTED + 1] / n[1]
        factors = ((r + 1) * n[r + 1] / (r * n[r]) - tail) / (1 - tail)
    good = np.isfinite(factors) & (factors > 0) & (factors < 1)
    return np.concatenate([[0.0], np.where(good, factors, (r - 0.5) / r)])


def _discounted(counts: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Counts times their factors; those beyond DISCOUNTED lose half a count."""
    return np.where(counts <= DISCOUNTED, counts * factors[np.minimum(counts, DISCOUNTED)], counts - 0.5)


def _predict(batches: Iterator[pa.RecordBatch], buckets: int, order: int, factors: list[np.ndarray],
             total: int, vocabulary: int, unknown: float) -> Iterator[pa.RecordBatch]:
    """Scores but for backoff weights, which need sums over all chunks.

    The row of kind 0 has the chunk's documents and, for each length of run, which of
    them wait how often for which weight. The others carry, for a bucket of contexts,
    what this chunk knows about their weights (sums over the runs it owns) and the
    contexts whose weights it asks for.
    """
    for batch in batches:
        for row in batch.to_pylist():
            chunk, answers = _Chunk(row, order), {(a["kind"], a["bucket"]): a["answer"] for a in row["answers"]}
            parts, waits = [], []
            for kind, runs in enumerate(chunk.runs, 1):
                answer = np.empty(len(runs.keys), np.int64)
                answer[_by_bucket(runs.keys, buckets)[0]] = np.concatenate([_unpack(answers[kind, b], np.int64) for b in range(buckets)])
                seen, owned = answer >> 1, (answer & 1).astype(bool)
                known = seen > 0
                if kind == 1:
                    share = np.where(known, _discounted(seen, factors[0]) / max(total, 1), unknown)
                    logs = np.log10(share)[runs.at]
                    base = np.log10((seen + 1.0) / (total + vocabulary + 1.0))[runs.at]
                    met = known[runs.at].astype(np.int64)
                else:
                    shorter, rest_share = chunk.runs[kind - 2].keys, share
                    share = np.where(known, _discounted(seen, factors[kind - 1]) / np.maximum(context_seen[runs.context], 1), 1.0)
                    there = np.flatnonzero(runs.at >= 0)
                    hit = known[runs.at[there]]
                    logs[there[hit]] = np.log10(share)[runs.at[there[hit]]]
                    mine = np.flatnonzero(owned & known)
                    spent = np.bincount(runs.context[mine], share[mine], len(shorter))
                    covered = np.bincount(runs.context[mine], rest_share[runs.rest[mine]], len(shorter))
                    told = np.flatnonzero(spent)
                    told_order, told_starts = _by_bucket(shorter[told], buckets)
                    told = told[told_order]
                    missed = there[~hit]
                    context = runs.context[runs.at[missed]]
                    missed, context = missed[context_seen[context] > 0], context[context_seen[context] > 0]
                    asked = np.unique(context)
                    asked_order, asked_starts = _by_bucket(shorter[asked], buckets)
                    slot = np.empty(len(shorter), np.int64)
                    slot[asked[asked_order]] = np.arange(len(asked))
                    asked = asked[asked_order]
                    doc = np.searchsorted(chunk.starts, missed, "right") - 1
                    pairs, times = np.unique(doc * max(len(asked), 1) + slot[context], return_counts=True)
                    waits += [pairs, times]
                    for b in range(buckets):
                        t, a = told[told_starts[b] : told_starts[b + 1]], asked[asked_starts[b] : asked_starts[b + 1]]
                        if len(t) or len(a):
                            parts.append((kind, b, _pack_all([shorter[t], spent[t], covered[t], shorter[a]])))
                context_seen = seen
            sums = [np.add.reduceat(x, chunk.starts) for x in (met, base, logs)]
            parts.append((0, 0, _pack_all([chunk.doc_ids, chunk.flags, chunk.sizes, *sums, *waits])))
            kinds, places, data = zip(*parts)
            yield pa.RecordBatch.from_arrays([pa.array([row["chunk"]] * len(parts)), pa.array(kinds, pa.int32()), pa.array(places, pa.int32()),
                                              pa.array(data, pa.binary())], ["chunk", "kind", "bucket", "data"])


def _weigh(table: pa.Table) -> pa.Table:
    """Log10 backoff weights of one bucket of contexts: for each chunk those it asks for."""
    told, spent, covered, asked = zip(*(_unpack_all(x.as_py(), [np.uint64, np.float64, np.float64, np.uint64]) for x in table["data"]))
    contexts, places = np.unique(np.concatenate(told), return_inverse=True)
    left = 1 - np.bincount(places, np.concatenate(spent), len(contexts))
    free = 1 - np.bincount(places, np.concatenate(covered), len(contexts))
    weights = np.log10(np.maximum(left, 1e-12) / np.maximum(free, 1e-12))
    answers = pa.array([_pack(weights[np.searchsorted(contexts, a)]) for a in asked], pa.binary())
    return table.select(["chunk", "kind", "bucket"]).append_column("answer", answers)


def _finish(batches: Iterator[pa.RecordBatch], order: int) -> Iterator[pa.RecordBatch]:
    """One row for each document of a chunk, with the weights it waited for."""
    for batch in batches:
        for row in batch.to_pylist():
            ids, flags, sizes, met, base, score, *waits = _unpack_all(
                row["data"], [np.int64, np.uint8, np.int64, np.int64, np.float64, np.float64] + [np.int64] * (2 * order - 2))
            answers = sorted(row["answers"] or [], key=lambda a: (a["kind"], a["bucket"]))
            for kind, pairs, times in zip(range(2, order + 1), waits[::2], waits[1::2]):
                if len(pairs):
                    weights = np.concatenate([_unpack(a["answer"], np.float64) for a in answers if a["kind"] == kind])
                    doc, slot = np.divmod(pairs, len(weights))
                    score = score + np.bincount(doc, weights[slot] * times, len(ids))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, mask=flags & NAMED == 0), pa.array(flags & TRAINS == 0), *map(pa.array, (sizes, met, base, score))],
                ["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score"])


def score_texts(docs: DataFrame, trains, order: int = 3) -> DataFrame:
    """Log10 probability of every text under a model of the rows where ``trains`` holds.

    ``order`` is the length of the longest counted run of tokens (2 or more). Returns
    doc_id, held_out, n_tokens, n_known, train_tokens, base_score (add-one single
    counts) and score.
    """
    store = Store.for_job(docs.sparkSession, "backoff")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(trains, F.lit(False)).alias("trains"))
    chunks = store.write("chunks", rows.mapInArrow(_chunks, _CHUNKS))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 4 + int(size // BUCKET_BYTES)
    counted = chunks.mapInArrow(partial(_send_counts, buckets=buckets, order=order), _COUNTS)
    tables = store.write("counts", counted.groupBy("kind", "bucket").applyInArrow(_add_up, _ANSWERS))
    of = {kind: np.zeros(DISCOUNTED + 3, np.int64) for kind in range(1, order + 1)}
    for kind, answer in tables.where("chunk is null").select("kind", "answer").toLocalIterator():  # a few numbers a bucket
        of[kind] = of[kind] + _unpack(bytes(answer), np.int64)
    factors = [discounts(numbers[: DISCOUNTED + 1]) for numbers in of.values()]
    vocabulary, total = int(of[1][-2]), int(of[1][-1])
    freed = (of[1][:DISCOUNTED] * np.arange(1, DISCOUNTED + 1) * (1 - factors[0][1:])).sum() + (vocabulary - of[1][:DISCOUNTED].sum()) / 2
    predict = partial(_predict, buckets=buckets, order=order, factors=factors, total=total, vocabulary=vocabulary,
                      unknown=float(freed / total) if total else 1.0)
    parts = store.write("parts", chunks.join(_by_chunk(tables.where("chunk is not null")), "chunk").mapInArrow(predict, _PARTS))
    weights = parts.where("kind > 0").groupBy("kind", "bucket").applyInArrow(_weigh, _ANSWERS)
    return parts.where("kind = 0").select("chunk", "data").join(_by_chunk(weights), "chunk", "left") \
        .mapInArrow(partial(_finish, order=order), _SCORES).select(
            "doc_id", "held_out", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")


def _by_chunk(answers: DataFrame) -> DataFrame:
    return answers.groupBy("chunk").agg(F.collect_list(F.struct("kind", "bucket", "answer")).alias("answers"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents by a model of six sevenths of them, from words and word pairs."""
    share = F.crc32(F.col("doc_id").cast("string")) % 7
    return score_texts(read_table(spark, tables_dir, "documents"), share != 2, order=2)
