"""Hard negatives by a tree of split points with distance ranges.

For an anchor and each of its nearest rows of the same label (its positives), the best
rows of other labels are wanted whose score lies in a band below the positive's. A score
is the inner product, so with the range of a subtree's lengths a band of scores becomes a
ring of distances around the anchor.

A node of the tree has several split points, and a row belongs to the nearest. Each
split point keeps the range of its distances to the rows under every sibling. By the
triangle inequality the ring gives such a range too; a sibling whose range it does not
meet holds nothing of use. Rows under the leaves that remain are compared exactly. An
anchor's own leaf is searched first, so that the band is narrow for all others.

The split points are chosen from a bounded sample; every row is indexed, and results are
exact whatever the tree. Large leaves and the anchors that visit them meet in blocks.
Rows with a null id or label, or with a null or non-finite component, take no part; a
shorter vector counts as filled up with zeros. Of rows with the same vec_id the one with
the least label and vector counts. Scores are taken to be whole numbers below 2**50.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from switchboard.sources.tables import read_table
from switchboard.store import Store

SAMPLE_ROWS = 8_192  # rows among which split points are chosen
WAYS, LEAF_SAMPLE, DEPTH = 12, 128, 4
BLOCK = 4096  # rows of a leaf, and searches, compared in one go
FAR = 1 << 50

_SEARCH = "anchor_id long, part int, label int, alike boolean, low long, high long, vector array<double>"


@dataclass
class Tree:
    """``children[node][i]`` is the node under its i-th split point, or ``-1 - leaf``."""
    points: list[np.ndarray] = field(default_factory=list)
    children: list[list[int]] = field(default_factory=list)
    leaves: int = 0
    near: list[np.ndarray] = field(default_factory=list)  # [split point, child]: least distance to a row there,
    far: list[np.ndarray] = field(default_factory=list)  # and the greatest
    lengths: list[np.ndarray] = field(default_factory=list)  # [child]: least and greatest length of a row there

    def descend(self, x: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Each node that rows come to: (node, rows, distances to its split points, child)."""
        waiting = [(0, np.arange(len(x)))]
        while waiting:
            node, rows = waiting.pop()
            if len(rows):
                apart = distances(x[rows], self.points[node])
                child = apart.argmin(1)
                yield node, rows, apart, child
                waiting += [(c, rows[child == i]) for i, c in enumerate(self.children[node]) if c >= 0]

    def leaf(self, x: np.ndarray) -> np.ndarray:
        found = np.zeros(len(x), np.int32)
        for node, rows, _, child in self.descend(x):
            under = np.array(self.children[node])[child]
            found[rows[under < 0]] = -1 - under[under < 0]
        return found

    def visits(self, x: np.ndarray, low: np.ndarray, high: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """(leaf, searches) for leaves that may hold rows scoring ``low`` to ``high`` with ``x``."""
        square = (x * x).sum(1)
        waiting = [(0, np.arange(len(x)))]
        while waiting:
            node, rows = waiting.pop()
            apart = distances(x[rows], self.points[node])
            for i, c in enumerate(self.children[node]):
                least, most = self.lengths[node][i]
                if least > most:  # nothing there
                    continue
                outer = np.sqrt(np.maximum(square[rows] + most**2 - 2.0 * low[rows], 0))[:, None]
                inner = np.sqrt(np.maximum(square[rows] + least**2 - 2.0 * high[rows], 0))[:, None]
                slack = 1e-6 * (1 + apart + outer)
                meets = (apart + outer + slack >= self.near[node][:, i]) & (np.maximum(apart - outer, inner - apart) - slack <= self.far[node][:, i])
                kept = rows[meets.all(1) & (square[rows] ** 0.5 * most * (1 + 1e-9) + 1 >= low[rows])]
                if len(kept):
                    if c >= 0:
                        waiting.append((c, kept))
                    else:
                        yield -1 - c, kept


def distances(x: np.ndarray, points: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((x * x).sum(1)[:, None] + (points * points).sum(1) - 2 * (x @ points.T), 0))


def grow(sample: np.ndarray) -> Tree:
    """Split points of every node: rows of the sample that lie far apart."""
    tree = Tree()
    waiting = [(sample, 0, None)]
    while waiting:
        x, depth, above = waiting.pop()
        chosen = [0]
        apart = distances(x, x[:1])[:, 0] if len(x) else np.zeros(0)
        while len(chosen) < WAYS and len(x) > LEAF_SAMPLE and apart.max() > 0:
            chosen.append(int(apart.argmax()))
            apart = np.minimum(apart, distances(x, x[chosen[-1:]])[:, 0])
        if above is not None and (len(chosen) < 2 or depth >= DEPTH):
            tree.children[above[0]][above[1]] = -1 - tree.leaves
            tree.leaves += 1
            continue
        node = len(tree.points)
        if above is not None:
            tree.children[above[0]][above[1]] = node
        tree.points.append(x[chosen] if len(x) else np.zeros((1, x.shape[1])))
        tree.children.append([0] * len(tree.points[node]))
        nearest = distances(x, tree.points[node]).argmin(1)
        waiting += [(x[nearest == i], depth + 1, (node, i)) for i in range(len(tree.points[node]))]
    return tree


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def _index(batches: Iterator[pa.RecordBatch], tree: Tree) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            yield batch.append_column("leaf", pa.array(tree.leaf(_matrix(batch["vector"]))))


def _ranges(batches: Iterator[pa.RecordBatch], tree: Tree) -> Iterator[pa.RecordBatch]:
    """(node, point, child, least, most) of the rows seen; point -1 has their lengths."""
    seen: dict[tuple[int, int], np.ndarray] = {}
    for batch in batches:
        x = _matrix(batch["vector"]) if batch.num_rows else np.zeros((0, 1))
        for node, rows, apart, child in tree.descend(x):
            measured = np.column_stack([np.sqrt((x[rows] ** 2).sum(1)), apart])
            for i in np.unique(child):
                m = measured[child == i]
                new = np.stack([m.min(0), m.max(0)])
                old = seen.get((node, int(i)), new)
                seen[node, int(i)] = np.stack([np.minimum(old[0], new[0]), np.maximum(old[1], new[1])])
    rows = [(node, p - 1, i, lo, hi) for (node, i), (least, most) in seen.items() for p, (lo, hi) in enumerate(zip(least.tolist(), most.tolist()))]
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.int32(), pa.int32(), pa.float64(), pa.float64()))],
                                         ["node", "point", "child", "least", "most"])


def _other_leaves(batches: Iterator[pa.RecordBatch], tree: Tree) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            x = _matrix(batch["vector"])
            own = tree.leaf(x)
            for leaf, rows in tree.visits(x, batch["low"].to_numpy(), batch["high"].to_numpy()):
                rows = rows[own[rows] != leaf]
                if len(rows):
                    yield batch.take(pa.array(rows)).append_column("leaf", pa.array(np.full(len(rows), leaf, np.int32)))


def _compare(searches: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """The k best rows of a block for each search, ties to the smaller vec_id."""
    out = []
    if searches.num_rows and rows.num_rows:
        rows = rows.sort_by("vec_id")
        ids, labels, x = rows["vec_id"].to_numpy(), rows["label"].to_numpy(), _matrix(rows["vector"].combine_chunks())
        tie = len(ids) - 1 - np.arange(len(ids))
        for start in range(0, searches.num_rows, 256):
            s = searches.slice(start, 256)
            column = lambda name: s[name].to_numpy()[:, None]
            scores = np.rint(_matrix(s["vector"].combine_chunks()) @ x.T).astype(np.int64)
            fits = (scores >= column("low")) & (scores <= column("high")) & ((labels == column("label")) == column("alike")) & (ids != column("anchor_id"))
            keys = np.where(fits, scores * len(ids) + tie, np.iinfo(np.int64).min)
            best = np.argpartition(keys, len(ids) - k, axis=1)[:, -k:] if len(ids) > k else np.tile(np.arange(len(ids)), (len(keys), 1))
            at, place = np.nonzero(np.take_along_axis(fits, best, 1))
            row = best[at, place]
            out.append(pa.table({"anchor_id": column("anchor_id")[at, 0], "part": column("part")[at, 0], "vec_id": ids[row], "score": scores[at, row]}))
    schema = pa.schema([("anchor_id", pa.int64()), ("part", pa.int32()), ("vec_id", pa.int64()), ("score", pa.int64())])
    return pa.concat_tables(out).cast(schema) if out else schema.empty_table()


@dataclass
class Index:
    tree: Tree
    rows: DataFrame  # vec_id, label, vector, leaf, block
    blocks: Column  # number of blocks of ``leaf``

    def best(self, searches: DataFrame, k: int) -> DataFrame:
        """(anchor_id, part, vec_id, score, rank) of the k best rows for each search."""
        store = Store.for_job(searches.sparkSession, "search")
        searches = store.write("searches", searches)
        groups = max(1, -(-searches.count() // BLOCK))
        key = ["leaf", "block", "team"]

        def compare(name: str, searches: DataFrame, leaves: Callable) -> DataFrame:
            store.write(name, searches.mapInArrow(partial(leaves, tree=self.tree), f"{_SEARCH}, leaf int"))
            dealt = lambda: store.read(name).withColumn("team", F.pmod(F.xxhash64("anchor_id", "part"), F.lit(groups)).cast("int")) \
                .withColumn("block", F.explode(F.sequence(F.lit(0), self.blocks - 1)))
            met = self.rows.join(dealt().select(*key).distinct(), ["leaf", "block"])
            return dealt().groupBy(*key).cogroup(met.groupBy(*key)).applyInArrow(
                lambda s, r: _compare(s, r, k), "anchor_id long, part int, vec_id long, score long")

        order = Window.partitionBy("anchor_id", "part").orderBy(F.desc("score"), "vec_id")
        ranked = lambda found: found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        home = store.write("home", ranked(compare("home_visits", searches, _index)))
        full = home.where(F.col("rank") == k).select("anchor_id", "part", F.col("score").alias("floor"))
        narrowed = searches.join(full, ["anchor_id", "part"], "left").withColumn("low", F.greatest("low", "floor")).select(searches.columns)
        return store.write("best", ranked(compare("other_visits", narrowed, _other_leaves).unionByName(home.drop("rank"))))


def index(vectors: DataFrame) -> Index:
    """Tree over all usable rows of (vec_id, label, vector)."""
    store = Store.for_job(vectors.sparkSession, "index")
    sound = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & (F.size("vector") > 0)
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("int").alias("label"), F.col("vector").cast("array<double>").alias("vector")) \
        .where(sound & F.col("vec_id").isNotNull() & F.col("label").isNotNull())
    rows = store.write("rows", rows.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("r")).select("vec_id", "r.*"))
    size = rows.agg(F.max(F.size("vector"))).first()[0] or 1
    rows = rows.withColumn("vector", F.when(F.size("vector") == size, F.col("vector")).otherwise(
        F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(size) - F.size("vector")))))
    sample = rows.orderBy(F.xxhash64("vec_id")).limit(SAMPLE_ROWS).select("vector").toArrow()
    tree = grow(_matrix(sample["vector"].combine_chunks()) if sample.num_rows else np.zeros((0, size)))
    indexed = store.write("indexed", rows.mapInArrow(partial(_index, tree=tree), "vec_id long, label int, vector array<double>, leaf int"))
    tree.near, tree.far = ([np.full((len(p), len(p)), end) for p in tree.points] for end in (np.inf, -np.inf))
    tree.lengths = [np.tile([np.inf, -np.inf], (len(p), 1)) for p in tree.points]
    for r in indexed.mapInArrow(partial(_ranges, tree=tree), "node int, point int, child int, least double, most double") \
            .groupBy("node", "point", "child").agg(F.min("least").alias("least"), F.max("most").alias("most")).collect():
        if r.point < 0:
            tree.lengths[r.node][r.child] = r.least, r.most
        else:
            tree.near[r.node][r.point, r.child], tree.far[r.node][r.point, r.child] = r.least, r.most
    held = dict(indexed.groupBy("leaf").count().collect())
    blocks = F.get(F.lit([-(-held.get(leaf, 1) // BLOCK) for leaf in range(tree.leaves)]), F.col("leaf")).cast("int")
    return Index(tree, indexed.withColumn("block", F.pmod(F.xxhash64("vec_id"), blocks).cast("int")), blocks)


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, band: tuple[int, int] = (30, 90)) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``vectors`` has vec_id, label and vector; ``anchors`` says which of its rows are
    anchors, by vec_id. Each anchor's ``positives`` best other rows of its label get the
    ``negatives`` best rows of other labels that score ``band`` per cent of the positive.
    """
    found = index(vectors)
    rows = found.rows.where(anchors).select(F.col("vec_id").alias("anchor_id"), "label", "vector")
    search = lambda part, alike, low, high: [F.col("anchor_id"), part.cast("int").alias("part"), F.col("label"), F.lit(alike).alias("alike"),
                                             low.cast("long").alias("low"), high.cast("long").alias("high"), F.col("vector")]
    near = found.best(rows.select(*search(F.lit(0), True, F.lit(-FAR), F.lit(FAR))), positives) \
        .select("anchor_id", F.col("rank").alias("part"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    # Below 0 the band is empty: its lower end lies above the upper one.
    wanted = rows.join(near.where("positive_score >= 0"), "anchor_id") \
        .select(*search(F.col("part"), False, F.expr(f"({band[0]} * positive_score + 99) div 100"), F.expr(f"({band[1]} * positive_score) div 100")))
    return found.best(wanted, negatives).join(near, ["anchor_id", "part"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


def embedding_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives of every hundredth row of the ``embeddings`` table, with components
    in 256ths and, to stand for labelling errors, every seventh row under the next label."""
    rows = read_table(spark, tables_dir, "embeddings").select(
        "vec_id", F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")).alias("label"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double")).alias("vector"))
    return hard_negatives(rows, F.col("vec_id") % 100 == 0)
