"""Benchmark passages in training texts, found by SimHash of item-sized windows.

A window of a text can only be like an item if it shares a run of words with it,
so every such run puts an item-sized window where the item would lie. Windows and
items have 64-bit SimHash fingerprints. These are cut into one block more than the
radius has bits, so that fingerprints within the radius agree in a block at least;
pairs that do are compared by their weighted shingles (weight: how often a shingle
occurs), which decides.

Null texts and items hold nothing. An item shorter than a shingle matches only a
text of the same words. Repeated items are reported one by one, and so are rows with a
null or repeated doc_id. Empty tables give an empty result; other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from switchboard.llm.rows import with_row_ids
from switchboard.sources.tables import read_table
from switchboard.store import Store

# Outer generators below: for others Spark infers a filter that computes the array once more.
RADIUS = 24  # of 64 bits; at similarity 0.8 about 10 differ, with a deviation of 3
BROADCAST_ROWS = 2_000_000  # item shingles that may be sent to every executor
SPACE = " \t\n\x0b\f\r"
WINDOW = ["doc_id", "item_id", "start"]


def _shingled(texts: DataFrame, size: int) -> DataFrame:
    """Adds n_words and the hashes of all word runs, in order."""
    trimmed = F.btrim(F.lower("text"), F.lit(SPACE))
    runs = F.transform(F.sequence(F.lit(0), F.greatest(F.size("_words") - size, F.lit(0))),
                       lambda i: F.xxhash64(*(F.get("_words", i + k) for k in range(size))))
    return texts.where(F.length(trimmed) > 0).withColumn("_words", F.split(trimmed, "[\\x09-\\x0D ]+")) \
        .withColumn("n_words", F.size("_words")).withColumn("shingles", runs).drop("_words", "text")


def _fingerprints(shingles: DataFrame, by: list[str]) -> DataFrame:
    """SimHash of the rows of each group: a bit is set if most hashes have it."""
    ones = [F.sum(F.shiftrightunsigned("shingle", b).bitwiseAND(1)).alias(f"b{b}") for b in range(64)]
    bits = [F.when(F.col(f"b{b}") * 2 > F.col("n"), F.shiftleft(F.lit(1).cast("long"), b)).otherwise(0) for b in range(64)]
    total = bits[0]
    for bit in bits[1:]:
        total = total.bitwiseOR(bit)
    return shingles.groupBy(*by).agg(F.count("*").alias("n"), *ones).select(*by, "n", total.alias("fingerprint"))


def _blocks(table: DataFrame) -> DataFrame:
    edges = [64 * k // (RADIUS + 1) for k in range(RADIUS + 2)]
    cut = [F.struct(F.lit(k).alias("block"), F.shiftrightunsigned("fingerprint", lo).bitwiseAND((1 << hi - lo) - 1).alias("bits"))
           for k, (lo, hi) in enumerate(zip(edges, edges[1:]))]
    return table.select("*", F.inline(F.array(*cut)))


def leaks(docs: DataFrame, items: DataFrame, shingle_words: int = 5, similarity: float = 0.8) -> DataFrame:
    """Passages of ``items`` (item_id, text) in ``docs`` (doc_id, text).

    Returns doc_id, item_id, start (word, from 0), n_words and similarity, one row for
    each place where a document holds an item: the best of the windows that start within
    half an item's length of the one before.
    """
    store = Store.for_job(docs.sparkSession, "leaks")
    wanted = store.write("items", _shingled(items.select("item_id", "text"), shingle_words)
                         .select("item_id", "n_words", F.posexplode_outer("shingles").alias("place", "shingle")))
    places = F.broadcast(wanted) if wanted.count() <= BROADCAST_ROWS else wanted
    rows = with_row_ids(store, docs.select("doc_id", "text"), "row")
    texts = rows.select(F.col("row").alias("doc_id"), "text")
    met = _shingled(texts, shingle_words).select("doc_id", F.posexplode_outer("shingles").alias("at", "shingle")) \
        .join(places, "shingle").select("doc_id", "item_id", F.greatest(F.col("at") - F.col("place"), F.lit(0)).alias("start"), F.col("n_words").alias("size"))
    # One row for each document with all its windows, so that its text is sent once.
    starts = store.write("starts", met.distinct().groupBy("doc_id").agg(F.collect_list(F.struct("item_id", "start", "size")).alias("windows")))
    cut = F.transform("windows", lambda w: F.struct(
        w["item_id"].alias("item_id"), w["start"].alias("start"), w["size"].alias("size"),
        F.slice("shingles", w["start"] + 1, F.greatest(w["size"] - (shingle_words - 1), F.lit(1))).alias("shingles")))
    windows = store.write("windows", _shingled(texts.join(starts, "doc_id"), shingle_words).select("doc_id", F.inline_outer(cut))
                          .select(*WINDOW, "size", F.explode_outer("shingles").alias("shingle")))
    item_prints = _blocks(_fingerprints(wanted, ["item_id"]).select("item_id", F.col("n").alias("n_item"), "fingerprint")) \
        .withColumnRenamed("fingerprint", "item_print")
    near = _blocks(_fingerprints(windows, WINDOW)).join(item_prints, ["item_id", "block", "bits"]) \
        .where(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("item_print"))) <= RADIUS).select(*WINDOW, "n", "n_item").distinct()
    weights = wanted.groupBy("item_id", "shingle").agg(F.count("*").alias("item_weight"))
    shared = windows.groupBy(*WINDOW, "size", "shingle").agg(F.count("*").alias("weight")).join(weights, ["item_id", "shingle"]) \
        .groupBy(*WINDOW, "size").agg(F.sum(F.least("weight", "item_weight")).alias("shared"))
    alike = near.join(shared, WINDOW).withColumn("similarity", F.col("shared") / (F.col("n") + F.col("n_item") - F.col("shared"))) \
        .where(F.col("similarity") >= similarity)
    in_order = Window.partitionBy("doc_id", "item_id").orderBy("start")
    apart = F.coalesce(2 * (F.col("start") - F.lag("start").over(in_order)) >= F.col("size"), F.lit(False))
    places = alike.withColumn("apart", apart.cast("int")).withColumn("place", F.sum("apart").over(in_order))
    best = F.max_by(F.struct("start", F.col("size").alias("n_words"), "similarity"), F.struct("similarity", -F.col("start")))
    found = store.write("found", places.groupBy(F.col("doc_id").alias("row"), "item_id", "place").agg(best.alias("best")))
    return rows.select("row", "doc_id").join(found, "row").select("doc_id", "item_id", "best.*")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold passages of the ``benchmark`` table."""
    return leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
