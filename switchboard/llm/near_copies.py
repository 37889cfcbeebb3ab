"""Near-duplicate documents by an LSH forest over MinHash signatures.

A signature is cut into several keys, each of which sorts all documents in an
order of its own (a tree of the forest). In every order a document meets the
neighbours with which its key has the longest common prefix, so the depth at
which two texts count as alike adapts to how crowded that region is: no bucket
is ever gathered whole, whatever its size. Neighbours whose sketches (one bit of
each MinHash) rule out the wanted similarity are left out. In a crowded region closer
neighbours can hide a partner, so there all documents of different components that
share a sufficient prefix are compared as well, in pairs of blocks.

Pairs found either way must pass their parities (for each of PARITY places, whether
an odd number of shingles falls there), which differ in no more places than the sets
in shingles. What is left is confirmed by exact Jaccard similarity of the full shingle
sets. Pairs whose documents are already connected need no further confirmation, which
keeps the work linear in large groups of copies.

Null texts and texts without words have no shingles and link with nothing.
Equal texts (equal shingle sets) are one class before any search. An empty
table gives an empty result; columns other than ``doc_id`` and ``text`` are
ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from switchboard.llm.graph import components
from switchboard.llm.words import mix, shingles, words
from switchboard.sources.tables import read_table
from switchboard.store import Store

HASHES = 128  # of which each document keeps 16 bits apiece
TREES, DEPTH = 16, 16  # keys of DEPTH hashes, begun at every eighth one
SKETCH = HASHES // 16  # 16-bit words of a sketch
LEAST_PREFIX = 3  # a pair at similarity 0.8 shares so much in some order but for 1 in 100,000
REACH = 2  # neighbours looked at on either side; larger regions are compared in blocks
BLOCK = 1024  # documents of a region compared with as many others in one go
PARITY = 1024  # bits
PARTNERS = (2, None)  # best candidates confirmed for each document, round by round; None: all

_random = np.random.default_rng(11)
_FACTOR = _random.integers(1, 2**63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_TERM = _random.integers(1, 2**63, HASHES, dtype=np.uint64)


def signatures(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, n_shingles, set_a, set_b, signature, sketch, parity); the two digests name the set."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        partial(_sign, shingle_words=shingle_words),
        "doc_id long, n_shingles long, set_a long, set_b long, signature binary, sketch binary, parity binary")


def _sign(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(0)
        for block in words(batch.column(1)):
            sets = shingles(block, shingle_words)
            sizes = np.array([len(s) for s in sets], np.int64)
            full = np.flatnonzero(sizes)
            signature = np.zeros((len(sets), HASHES), ">u2")
            digests = np.zeros((2, len(sets)), np.uint64)
            parity = np.zeros((len(sets), PARITY // 64), np.uint64)
            if len(full):
                every, starts = np.concatenate(sets), (np.cumsum(sizes) - sizes)[full]
                digests[0, full] = np.add.reduceat(mix(every), starts)
                digests[1, full] = np.add.reduceat(mix(every ^ _TERM[0]), starts)
                place = mix(every ^ _TERM[1]) % np.uint64(PARITY)
                np.bitwise_xor.at(parity, (np.repeat(np.arange(len(sets)), sizes), (place >> np.uint64(6)).astype(np.int64)), np.uint64(1) << (place & np.uint64(63)))
                for k in range(HASHES):
                    drawn = ((every * _FACTOR[k] + _TERM[k]) >> np.uint64(32)).astype(np.uint32)
                    signature[full, k] = np.minimum.reduceat(drawn, starts) & 0xFFFF
            yield pa.RecordBatch.from_arrays(
                [ids.slice(block.first, len(sets)), pa.array(sizes), *(pa.array(d.view(np.int64)) for d in digests),
                 pa.array([s.tobytes() for s in signature], pa.binary()),
                 pa.array([s.tobytes() for s in np.packbits((signature & 1).astype(bool), axis=1)], pa.binary()),
                 pa.array([s.tobytes() for s in parity], pa.binary())],
                ["doc_id", "n_shingles", "set_a", "set_b", "signature", "sketch", "parity"])


def most_unlike(percent: int) -> int:
    """Bits in which sketches differ at most, for texts of that similarity.

    Six standard deviations above the mean: about one pair in a million differs more.
    """
    chance = (1 - percent / 100) / 2
    return int(HASHES * chance + 6 * (HASHES * chance * (1 - chance)) ** 0.5)


def most_odd(total: np.ndarray, percent: int) -> np.ndarray:
    """Bits in which parities differ at most, for sets of that similarity and ``total`` shingles in both.

    No more than the sets themselves, and for large sets, many of whose shingles share
    a place, six standard deviations above the mean.
    """
    apart = total * (100 - percent) // (100 + percent)
    one, two = (1 - 2 / PARITY) ** apart, (1 - 4 / PARITY) ** apart
    spread = PARITY / 4 * (1 - one**2) + PARITY * (PARITY - 1) / 4 * (two - one**2)
    return np.minimum(apart, PARITY / 2 * (1 - one) + 6 * np.sqrt(np.maximum(spread, 0)) + 1).astype(np.int64)


def _parities(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(-1, PARITY // 64)


def _score(differ: np.ndarray, total: np.ndarray) -> pa.Array:
    return pa.array((-10000 * differ.astype(np.int64) // total).astype(np.int32))


_NEIGHBOURS = "a long, b long, tree int, key binary"
_PAIRS = "a long, b long, score int"


def _neighbours(batches: Iterator[pa.RecordBatch], reach: int, unlike: int, borders: bool) -> Iterator[pa.RecordBatch]:
    """Pairs of near rows of sorted (tree, key, doc_id) rows.

    A key ends with the document's sketch; pairs whose sketches differ in more than
    ``unlike`` bits are left out.
    borders: also return the rows at either end of the partition (b is null),
    as some of their neighbours are in another one.
    """
    kept = first = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.frombuffer(b"".join(batch.column(1).to_pylist()), ">u2").reshape(-1, DEPTH + SKETCH)
        rows = np.column_stack([batch.column(0).to_numpy().astype(np.int64), batch.column(2).to_numpy(), keys.astype(np.int64)])
        if first is None:
            first, kept = rows[:reach], rows[:0]
        yield _pairs_of(np.concatenate([kept, rows]), reach, unlike)
        kept = np.concatenate([kept, rows])[-reach:]
    if borders and first is not None:
        ends = np.unique(np.concatenate([first, kept]), axis=0)
        none = pa.nulls(len(ends))
        yield pa.RecordBatch.from_arrays(
            [pa.array(ends[:, 1]), none.cast(pa.int64()), pa.array(ends[:, 0].astype(np.int32)),
             pa.array([r.tobytes() for r in ends[:, 2:].astype(">u2")], pa.binary())], ["a", "b", "tree", "key"])


def _pairs_of(rows: np.ndarray, reach: int, unlike: int) -> pa.RecordBatch:
    at = np.arange(len(rows))
    lo, hi = (np.concatenate(x) for x in zip(*((at[:-d], at[d:]) for d in range(1, reach + 1))))
    lo, hi = lo[rows[lo, 0] == rows[hi, 0]], hi[rows[lo, 0] == rows[hi, 0]]
    good = (rows[lo, 2 : 2 + LEAST_PREFIX] == rows[hi, 2 : 2 + LEAST_PREFIX]).all(1)
    lo, hi = lo[good], hi[good]
    differ = np.bitwise_count(rows[lo, 2 + DEPTH :] ^ rows[hi, 2 + DEPTH :]).sum(1, dtype=np.int32)
    good = differ <= unlike
    a, b = rows[lo[good], 1], rows[hi[good], 1]
    none = pa.nulls(len(a))
    return pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b)), none.cast(pa.int32()), none.cast(pa.binary())],
                                      ["a", "b", "tree", "key"])


def _likely(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Pairs of (a, b, shingles of both, parity of a, parity of b) rows whose parities allow the similarity."""
    for batch in batches:
        total = batch.column(2).to_numpy()
        differ = np.bitwise_count(_parities(batch.column(3)) ^ _parities(batch.column(4))).sum(1, dtype=np.int64)
        good = pa.array(differ <= most_odd(total, percent))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), _score(differ, total)], ["a", "b", "score"]).filter(good)


def neighbours(store: Store, signed: DataFrame, percent: int) -> DataFrame:
    """Pairs (a < b, score) of documents that are neighbours in some order of the forest."""
    rows = signed.select("doc_id", "sketch", F.expr(f"concat(signature, substring(signature, 1, {2 * DEPTH}))").alias("hashes"),
                         F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree")) \
        .select("tree", F.expr(f"concat(substring(hashes, 1 + tree * {2 * HASHES // TREES}, {2 * DEPTH}), sketch)").alias("key"), "doc_id")
    # Not by sketches: among equal keys the likest texts would hide the others.
    order = ["tree", F.substring("key", 1, 2 * DEPTH), "doc_id"]
    near = partial(_neighbours, reach=REACH, unlike=most_unlike(percent))
    found = store.write("forest/neighbours", rows.repartitionByRange(*order).sortWithinPartitions(*order)
                        .mapInArrow(partial(near, borders=True), _NEIGHBOURS))
    # A few rows for each partition, however large the partitions are.
    borders = found.where("b is null").select("tree", "key", F.col("a").alias("doc_id")) \
        .coalesce(1).sortWithinPartitions(*order).mapInArrow(partial(near, borders=False), _NEIGHBOURS)
    side = lambda x: signed.select(F.col("doc_id").alias(x), F.col("n_shingles").alias(f"n_{x}"), F.col("parity").alias(f"parity_{x}"))
    return store.write("forest/pairs", found.where("b is not null").unionByName(borders).select("a", "b").distinct()
                       .join(side("a"), "a").join(side("b"), "b").select("a", "b", F.expr("n_a + n_b"), "parity_a", "parity_b")
                       .mapInArrow(partial(_likely, percent=percent), _PAIRS))


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows of one (region, left, right), from batches sorted by these."""
    kept: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        marks = np.column_stack([batch.column(i).to_numpy().astype(np.int64) for i in range(3)])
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


def _compare(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Likely pairs of different components between the two blocks of each group."""
    for rows in _groups(batches):
        left, right = rows["left"][0].as_py(), rows["right"][0].as_py()
        block, ids, component, size = (rows[name].to_numpy() for name in ("block", "doc_id", "component", "n_shingles"))
        one, two = np.flatnonzero(block == left), np.flatnonzero(block == right)
        if not len(one) or not len(two):
            continue
        parity = _parities(rows["parity"])
        differ = np.zeros((len(one), len(two)), np.uint16)
        for word in parity.T:
            differ += np.bitwise_count(word[one][:, None] ^ word[two])
        total = size[one][:, None] + size[two]
        a, b = np.nonzero((differ <= most_odd(np.arange(total.max() + 1), percent)[total]) & (component[one][:, None] != component[two]))
        differ, total, a, b = differ[a, b], total[a, b], ids[one[a]], ids[two[b]]
        once = a < b if left == right else np.ones(len(a), bool)
        yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)[once]), pa.array(np.maximum(a, b)[once]), _score(differ[once], total[once])],
                                         ["a", "b", "score"])


def hidden(store: Store, signed: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Likely pairs (a < b, score) of different components among all documents that share
    a sufficient prefix, where those are too many to be neighbours.

    Blocks of a region's largest component meet those of the others, but not each other.
    """
    ones = signed.join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    prefix = F.expr(f"substring(signature, 1 + tree * {2 * HASHES // TREES}, {2 * LEAST_PREFIX})")
    rows = store.write("regions/rows", ones.select("doc_id", "component", "signature", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree"))
                       .select("doc_id", "component", F.xxhash64("tree", prefix).alias("region")))
    crowded = rows.groupBy("region", "component").agg(F.count("*").alias("n")) \
        .groupBy("region").agg(F.sum("n").alias("held"), F.max(F.struct("n", "component")).alias("main")) \
        .where((F.col("held") > REACH + 1) & (F.col("held") > F.col("main.n")))
    inner, outer = (F.ceil(n / BLOCK).cast("int") for n in (F.col("main.n"), F.col("held") - F.col("main.n")))
    own = F.xxhash64("doc_id")
    is_main = F.col("component") == F.col("main.component")
    dealt = rows.join(crowded, "region") \
        .withColumn("block", F.when(is_main, -1 - F.pmod(own, inner)).otherwise(F.pmod(own, outer)).cast("int")) \
        .withColumn("other", F.explode(F.sequence(F.when(is_main, 0).otherwise(-inner), outer - 1))) \
        .select("region", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"), "block", "doc_id", "component")
    order = ["region", "left", "right"]
    return store.write("regions/pairs", dealt.join(signed.select("doc_id", "n_shingles", "parity"), "doc_id")
                       .select(*order, "block", "doc_id", "component", "n_shingles", "parity")
                       .repartition(*order).sortWithinPartitions(*order)
                       .mapInArrow(partial(_compare, percent=percent), _PAIRS).groupBy("a", "b").agg(F.max("score").alias("score")))


def among(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose doc_id is in ``ids``, which holds each id once.

    A bitmap of hashed ids (at most 8 MB, sent to all executors) takes out most other
    rows before the join, so that their texts are not shuffled. (A semi join would be
    moved below the bitmap's.)
    """
    place = lambda: F.pmod(F.xxhash64("doc_id"), F.lit(1 << 26))
    bits = ids.select(place().alias("at")).groupBy(F.bitmap_bucket_number("at").alias("_bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("at")).alias("_bits"))
    byte = F.conv(F.hex(F.expr("substring(_bits, cast(_at div 8 as int) + 1, 1)")), 16, 10).cast("int")
    return docs.withColumns({"_bucket": F.bitmap_bucket_number(place()), "_at": F.bitmap_bit_position(place())}) \
        .join(F.broadcast(bits), "_bucket").where(F.getbit(byte, F.expr("cast(_at % 8 as int)")) == 1) \
        .drop("_bucket", "_at", "_bits").join(ids, "doc_id")


def _confirm(batches: Iterator[pa.RecordBatch], shingle_words: int, percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        a, b = ([s for block in words(batch.column(i)) for s in shingles(block, shingle_words)] for i in (2, 3))
        both = np.array([len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(a, b)], np.int64)
        either = np.array([len(x) + len(y) for x, y in zip(a, b)], np.int64) - both
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array((either > 0) & (100 * both >= percent * either))],
                                         ["a", "b", "linked"])


def near_copies(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Class of every document: (doc_id, n_shingles, component_id, kept).

    Documents are linked when their sets of distinct ``shingle_words``-word
    shingles have 100 * intersection >= ``percent`` * union; component_id is the
    smallest doc_id reachable by links and kept marks the document itself.
    """
    store = Store.for_job(docs.sparkSession, "near_copies")
    signed = store.write("signatures", signatures(docs, shingle_words))
    digest = ["set_a", "set_b", "n_shingles"]
    classes = store.write("classes", signed.where("n_shingles > 0").groupBy(*digest)
                          .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies")))
    ones = signed.join(classes.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi") \
        .select("doc_id", "n_shingles", "signature", "sketch", "parity")
    confirm = partial(_confirm, shingle_words=shingle_words, percent=percent)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    links, groups = _settle(store, texts, neighbours(store, ones, percent), None, confirm, "first")
    _, groups = _settle(store, texts, hidden(store, ones, groups, percent), links, confirm, "second")
    return signed.join(classes.select(*digest, "first_id"), digest, "left") \
        .join(groups.select(F.col("id").alias("first_id"), "component"), "first_id", "left") \
        .select("doc_id", "n_shingles", F.coalesce("component", "first_id", "doc_id").alias("component_id")) \
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))


def _ends(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array("a", "b")).alias("doc_id"))


def _settle(store: Store, docs: DataFrame, pairs: DataFrame, links: DataFrame | None, confirm, name: str) -> tuple[DataFrame, DataFrame]:
    """Links (a, b) known so far and those of ``pairs`` that hold on the full sets, and
    their components (id, component).

    Best candidates come first; the last round leaves out pairs that are connected.
    """
    texts = store.write(f"{name}/texts", among(docs, _ends(pairs).distinct()))
    side = lambda x: texts.select(F.col("doc_id").alias(x), F.col("text").alias(f"text_{x}"))
    rest = pairs
    for k, most in enumerate(PARTNERS):
        now = rest
        if most:
            nth = lambda x: F.row_number().over(Window.partitionBy(x).orderBy(F.desc("score"), "a", "b"))
            now = rest.withColumn("nth", F.least(nth("a"), nth("b"))).where(F.col("nth") <= most)
        checked = store.write(f"{name}/checked{k}", now.select("a", "b").join(side("a"), "a").join(side("b"), "b")
                              .select("a", "b", "text_a", "text_b").mapInArrow(confirm, "a long, b long, linked boolean"))
        found = checked.where("linked").select("a", "b")
        links = found if links is None else links.unionByName(found)
        groups = components(store, links, f"{name}/groups{k}")
        if most:
            of = lambda x: groups.select(F.col("id").alias(x), F.col("component").alias(f"group_{x}"))
            rest = store.write(f"{name}/rest", rest.join(checked.select("a", "b"), ["a", "b"], "left_anti")
                               .join(of("a"), "a", "left").join(of("b"), "b", "left")
                               .where("coalesce(group_a, a) <> coalesce(group_b, b)").select("a", "b", "score"))
    return links, groups


def near_copy_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classes of alike documents on two-word shingles."""
    return near_copies(read_table(spark, tables_dir, "documents"), shingle_words=2)
