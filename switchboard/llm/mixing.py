"""Mixing sources to target weights by iterative proportional fitting.

Tokens are counted for each cell of source, language and topic. The cells' weights
are then raked: scaled in turn so that their sums meet the targets of the sources,
the languages and the topics, until all three hold. Weight over tokens, times the
budget, is how often a document of a cell is to be seen; a document's copies are
that number rounded up or down by chance, in proportion and the same in every run.

Null and empty texts have no tokens and the topic "plain". Null sources and
languages are values of their own. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchboard.sources.tables import read_table
from switchboard.store import Store

MARGINS = ("source", "lang", "topic")
TEMPER = 0.8  # default targets: shares of tokens to this power, which lifts small groups
SWEEPS, TOLERANCE = 40, 1e-4

# What a text is about, by marks that hold in any language; the first that fits counts.
TOPICS = {
    "legal": r"(?i)\b(copyright|licen[cs]ed?|all rights reserved|warranty)\b",
    "contact": r"[\w.+-]+@[\w-]+\.\w+|\+?\d[\d ()-]{8,}\d",
    "table": r" \| [^|\n]+ \| ",
}


def topic(text) -> F.Column:
    chosen = F.lit("plain")
    for name, pattern in reversed(TOPICS.items()):
        chosen = F.when(F.coalesce(text, F.lit("")).rlike(pattern), name).otherwise(chosen)
    return chosen


def rake(store: Store, cells: DataFrame, targets: Mapping[str, Mapping[str, float]] | None = None) -> DataFrame:
    """Adds ``weight`` (summing to 1) to cells of (*MARGINS, tokens).

    ``targets`` gives shares by value for some or all margins; values it leaves out
    get nothing. Margins without targets aim at tempered shares of their tokens.
    """
    cells = cells.where("tokens > 0")
    for margin in MARGINS:
        held = cells.groupBy(margin).agg(F.sum("tokens").alias("held"))
        given = (targets or {}).get(margin)
        if given is None:
            aim = F.pow("held", F.lit(TEMPER))
        else:
            aim = F.coalesce(F.create_map(*(F.lit(x) for pair in given.items() for x in pair))[F.col(margin)], F.lit(0.0))
        aims = held.select(F.col(margin).alias("_value"), aim.cast("double").alias("_aim"))
        aims = aims.crossJoin(F.broadcast(aims.agg(F.sum("_aim").alias("_all"))))  # one row
        cells = cells.join(aims, F.col(margin).eqNullSafe(F.col("_value"))).withColumn(f"aim_{margin}", F.col("_aim") / F.col("_all")).drop("_value", "_aim", "_all")
    raked = store.write("sweep0", cells.withColumn("weight", F.col("tokens").cast("double")))
    for sweep in range(1, SWEEPS + 1):
        off = F.lit(0.0)
        now = raked.withColumn("_off", F.lit(0.0))
        for margin in MARGINS:
            sums = now.groupBy(F.col(margin).alias("_value")).agg(F.sum("weight").alias("_sum"))
            ratio = F.when(F.col("_sum") > 0, F.col(f"aim_{margin}") / F.col("_sum")).otherwise(0.0)
            now = now.join(sums, F.col(margin).eqNullSafe(F.col("_value"))) \
                .withColumns({"weight": F.col("weight") * ratio, "_off": F.when(ratio > 0, F.greatest("_off", F.abs(ratio - 1))).otherwise(F.col("_off"))}) \
                .drop("_value", "_sum")
        done = store.write(f"sweep{sweep}", now)
        off, raked = done.agg(F.max("_off")).first()[0], done.drop("_off")
        if off is None or off <= TOLERANCE:
            break
    return raked


def mix(docs: DataFrame, targets: Mapping[str, Mapping[str, float]] | None = None, budget: float = 1.0, seed: int = 0) -> DataFrame:
    """Adds topic, n_tokens, rate and copies to each document (doc_id, text, source, lang).

    ``budget`` is the size of the mixture in tokens, as a share of the corpus.
    ``rate`` is the expected number of copies; columns of these names are replaced.
    """
    store = Store.for_job(docs.sparkSession, "mixing")
    marked = docs.withColumns({"topic": topic(F.col("text")), "n_tokens": F.coalesce(F.regexp_count("text", F.lit("[^\\x09-\\x0D ]+")), F.lit(0)).cast("long")})
    cells = store.write("cells", marked.groupBy(*MARGINS).agg(F.sum("n_tokens").alias("tokens")))
    total = cells.agg(F.sum("tokens")).first()[0] or 0
    rates = store.write("rates", rake(store, cells, targets).select(
        *(F.col(m).alias(f"_{m}") for m in MARGINS), (F.col("weight") * F.lit(float(total * budget)) / F.col("tokens")).alias("rate")))
    same = [F.col(m).eqNullSafe(F.col(f"_{m}")) for m in MARGINS]
    chance = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) / F.lit(float(1 << 52))
    return marked.drop("rate", "copies").join(rates, same[0] & same[1] & same[2], "left").drop(*(f"_{m}" for m in MARGINS)) \
        .withColumn("rate", F.coalesce("rate", F.lit(0.0))) \
        .withColumn("copies", (F.floor("rate") + F.when(chance < F.col("rate") - F.floor("rate"), 1).otherwise(0)).cast("long"))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each document is seen in the default mixture."""
    return mix(read_table(spark, tables_dir, "documents")).select("doc_id", *MARGINS, "n_tokens", "rate", "copies")
