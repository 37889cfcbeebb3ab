"""Near-duplicate embeddings by randomised binary codes with error bounds.

A random rotation spreads a vector over BITS signs. With the stored correction
factor (the vector's inner product with its own code), a code gives an unbiased
estimate of any inner product with the vector and a bound on its error. Vectors
that agree in all bits of a table's sample are compared: where the bound lies below
the limit, the pair is out; all others are recomputed exactly in double precision.
The numbers of tables and bits follow from the number of vectors, so that buckets
stay small and a pair at the limit is missed once in 100,000 times.

A large bucket is dealt out as pairs of blocks. A pair that meets in several tables
counts in the first. Equal vectors are compared once. Vectors that are null, zero or
hold null or non-finite components link with nothing, as do those of other lengths.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchboard.llm.graph import components
from switchboard.sources.tables import read_table
from switchboard.store import Store

BITS = 256
BLOCK = 1024  # vectors of a bucket compared with as many others in one go
DEVIATIONS = 5.0  # of the estimate's error
MISSED = 1e-5


@lru_cache
def rotation(size: int) -> np.ndarray:
    """``size`` orthonormal columns in max(BITS, size) dimensions."""
    drawn = np.random.default_rng(size).normal(size=(max(BITS, size), size))
    return np.linalg.qr(drawn)[0]


@lru_cache
def samples(tables: int, bits: int) -> np.ndarray:
    draw = np.random.default_rng(3)
    return np.stack([draw.choice(BITS, bits, replace=False) for _ in range(tables)])


def layout(vectors: int, limit: float) -> tuple[int, int]:
    """Tables, and bits in each: buckets of some 50 unrelated vectors."""
    bits = min(48, max(8, round(math.log2(max(vectors, 2) / 50))))
    differ = math.acos(limit) / math.pi
    differ += 2 * math.sqrt(differ * (1 - differ) / BITS)  # all tables draw on the same signs
    agree = (1 - differ) ** bits
    return math.ceil(math.log(MISSED) / math.log(1 - agree)), bits


def units(column: pa.Array) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """By length: places of the usable vectors in the batch, and their directions."""
    by_size: dict[int, tuple[list, list]] = {}
    for i, v in enumerate(column):
        if v.is_valid and len(v.values):
            x = np.asarray(v.values.cast(pa.float64()).to_numpy(zero_copy_only=False), float)
            top = np.abs(x).max()
            if np.isfinite(top) and top > 0:
                places, found = by_size.setdefault(len(x), ([], []))
                places.append(i)
                found.append(x / top)
    return {n: (np.array(p), (m := np.stack(f)) / np.linalg.norm(m, axis=1)[:, None]) for n, (p, f) in by_size.items()}


def _codes(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Signs of the rotated vectors, and their correction factors."""
    turned = x @ rotation(x.shape[1]).T
    return turned > 0, np.abs(turned).sum(1) / math.sqrt(turned.shape[1])


def _keys(signs: np.ndarray, tables: int, bits: int) -> np.ndarray:
    return signs[:, samples(tables, bits)].astype(np.int64) @ (1 << np.arange(bits, dtype=np.int64))


def _hash(batches: Iterator[pa.RecordBatch], tables: int, bits: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(0).to_numpy()
        for size, (places, x) in units(batch.column(1)).items():
            keys = _keys(_codes(x)[0], tables, bits)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(ids[places], tables)), pa.array(np.tile(np.arange(tables, dtype=np.int32), len(x))),
                 pa.array(keys.ravel()), pa.array(np.full(keys.size, size, np.int32))], ["vec_id", "table", "key", "size"])


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows of one (size, table, key, left, right), from batches sorted by these."""
    kept: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        marks = np.column_stack([batch.column(i).to_numpy().astype(np.int64) for i in range(5)])
        if not len(marks):
            continue
        edges = [0, *(np.flatnonzero((marks[1:] != marks[:-1]).any(1)) + 1).tolist(), len(marks)]
        for a, b in zip(edges, edges[1:]):
            if kept and tuple(marks[a]) != last:
                yield pa.Table.from_batches(kept)
                kept = []
            last = tuple(marks[a])
            kept.append(batch.slice(a, b - a))
    if kept:
        yield pa.Table.from_batches(kept)


def _compare(batches: Iterator[pa.RecordBatch], tables: int, bits: int, limit: float) -> Iterator[pa.RecordBatch]:
    """Links within each group: numbers by vector (b is null) and a pair for each
    vector and the first of those that it is connected with."""
    for rows in _groups(batches):
        if rows.num_rows < 2:
            continue
        table, left, right = (rows[name][0].as_py() for name in ("table", "left", "right"))
        ids, block, copies = (rows[name].to_numpy() for name in ("vec_id", "block", "copies"))
        (_, x), = units(rows["embedding"].combine_chunks()).values()
        signs, factor = _codes(x)
        one, two = np.flatnonzero(block == left), np.flatnonzero(block == right)
        code = (2.0 * signs - 1) / math.sqrt(signs.shape[1])
        turned = x @ rotation(x.shape[1]).T
        error = DEVIATIONS * np.sqrt(np.maximum(1 - factor**2, 0) / (signs.shape[1] - 1)) / factor
        estimate = (code[one] @ turned[two].T) / factor[one][:, None]
        a, b = np.nonzero(estimate + error[one][:, None] >= limit)
        a, b = one[a], two[b]
        if left == right:
            a, b = a[a < b], b[a < b]
        linked = np.einsum("ij,ij->i", x[a], x[b]) >= limit
        a, b = a[linked], b[linked]
        if table and len(a):
            keys = _keys(signs, tables, bits)[:, :table]
            new = ~np.concatenate([(keys[a[i : i + 65536]] == keys[b[i : i + 65536]]).any(1) for i in range(0, len(a), 65536)])
            a, b = a[new], b[new]
        if not len(a):
            continue
        counts = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
        root = np.arange(len(ids))
        while True:
            before = root.copy()
            np.minimum.at(root, a, root[b])
            np.minimum.at(root, b, root[a])
            root = root[root]
            if (root == before).all():
                break
        met, tied = np.flatnonzero(counts), np.flatnonzero(root != np.arange(len(ids)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate([ids[met], ids[tied]])), pa.array([None] * len(met) + ids[root[tied]].tolist(), pa.int64()),
             pa.array(np.concatenate([counts[met], np.zeros(len(tied))]).astype(np.int64))], ["a", "b", "links"])


def near_vectors(vectors: DataFrame, limit: float = 0.95) -> DataFrame:
    """(vec_id, n_links, component_id, kept) of every row of (vec_id, embedding).

    Vectors with a cosine of at least ``limit`` are linked; component_id is the
    smallest vec_id reachable by links.
    """
    store = Store.for_job(vectors.sparkSession, "vectors")
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    sound = F.col("embedding").isNotNull() & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    classes = store.write("classes", rows.where(sound).groupBy("embedding").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies")))
    ones = classes.select(F.col("first_id").alias("vec_id"), "embedding", "copies")
    tables, bits = layout(ones.count(), limit)
    bucket = ["size", "table", "key"]
    hashed = store.write("keys", ones.select("vec_id", "embedding").mapInArrow(partial(_hash, tables=tables, bits=bits), "vec_id long, table int, key long, size int"))
    shared = hashed.groupBy(*bucket).agg(F.count("*").alias("held")).where("held > 1")
    blocks = F.ceil(F.col("held") / BLOCK)
    own = F.pmod(F.xxhash64("vec_id"), blocks).cast("int")
    dealt = hashed.join(shared, bucket).withColumn("block", own).withColumn("other", F.explode(F.sequence(F.lit(0), (blocks - 1).cast("int")))) \
        .select(*bucket, F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"), "block", "vec_id")
    order = [*bucket, "left", "right"]
    found = store.write("links", dealt.join(ones, "vec_id").select(*order, "block", "vec_id", "copies", "embedding")
                        .repartition(*order).sortWithinPartitions(*order)
                        .mapInArrow(partial(_compare, tables=tables, bits=bits, limit=limit), "a long, b long, links long"))
    links = found.where("b is null").groupBy(F.col("a").alias("first_id")).agg(F.sum("links").alias("links"))
    groups = components(store, found.where("b is not null").select("a", "b")).withColumnRenamed("id", "first_id")
    of_class = classes.join(links, "first_id", "left").join(groups, "first_id", "left") \
        .select("embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "first_id").alias("component"))
    return rows.join(of_class, "embedding", "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id")) \
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))


def near_vector_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and classes of all rows of the ``embeddings`` table."""
    return near_vectors(read_table(spark, tables_dir, "embeddings"))
