"""The corpus pipeline: from raw documents to a training mixture.

Each stage takes (spark, docs, tables_dir) and returns the documents it keeps, with
the columns of ``documents``; the last adds how often each is to be seen. A stage's
result is written and read again before the next begins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchboard.llm import leaks, lines, mixing, near_copies, toxicity
from switchboard.sources.tables import read_table
from switchboard.store import Store


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that a model of all labels does not take for toxic."""
    model = toxicity.learn(docs, read_table(spark, tables_dir, "labels"))
    return toxicity.keep_clean(docs, model)


def drop_common_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without lines that others hold too; n_chars follows the text."""
    kept = lines.drop_common_lines(docs).select(docs.columns)
    return kept.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else kept


def keep_one_copy(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    kept = near_copies.near_copies(docs).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi")


def drop_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    found = leaks.leaks(docs, read_table(spark, tables_dir, "benchmark"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti")


def draw_mixture(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents of the mixture, with the number of copies of each."""
    return mixing.mix(docs).where("copies > 0")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_common_lines),
    ("near copies", keep_one_copy),
    ("benchmark leaks", drop_leaks),
    ("source mixture", draw_mixture),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    store = Store.for_job(spark, "corpus")
    docs = read_table(spark, tables_dir, "documents")
    for k, (_, stage) in enumerate(STAGES):
        docs = store.write(f"stage{k}", stage(spark, docs, tables_dir))
    return docs
