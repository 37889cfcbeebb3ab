"""Lines that many documents share, found with levelled sorted runs of line hashes.

The index grows batch by batch. Each batch of documents becomes a run: its line
hashes, sorted, with how many documents hold them. A join with the earlier runs
tells which lines are new; the batch that brings a line names the document that
keeps it. Runs of one level are merged into a run of the next, so a batch meets a
few runs, however many came before.

A line's key is the line without white space at its ends, A-Z as a-z. Null texts
count as empty texts (one empty line). Keys are compared by 128 bits of hashes.

Rows with a null or repeated doc_id are documents of their own: of equal lines in rows
with the same doc_id one stays. An empty table gives an empty result, and all other
columns are handed on as they are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchboard.llm.rows import free_name, with_row_ids
from switchboard.sources.tables import read_table
from switchboard.store import Store

SPACE = " \t\n\x0b\f\r"
KEY = ["key_a", "key_b"]
BATCHES = 4


class LineRuns:
    """Runs of (key_a, key_b, n_docs, keeper) in levels of at most ``fan`` runs."""

    def __init__(self, store: Store, fan: int = 2):
        self.store, self.fan = store, fan
        self.levels: list[list[DataFrame]] = []
        self.written = 0

    def _write(self, run: DataFrame) -> DataFrame:
        self.written += 1
        return self.store.write(f"run{self.written}", run.repartition(*KEY).sortWithinPartitions(*KEY))

    def merged(self) -> DataFrame | None:
        """All runs as one table, a row for each key."""
        runs = [run for level in self.levels for run in level]
        return self._merge(runs) if runs else None

    @staticmethod
    def _merge(runs: list[DataFrame]) -> DataFrame:
        return reduce(DataFrame.unionByName, runs).groupBy(*KEY).agg(F.sum("n_docs").alias("n_docs"), F.max("keeper").alias("keeper"))

    def add(self, lines: DataFrame) -> None:
        """Add a batch of (doc_id, key_a, key_b); documents must not be in earlier batches."""
        batch = lines.select("doc_id", *KEY).distinct().groupBy(*KEY).agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("keeper"))
        before = self.merged()
        if before is not None:
            known = batch.join(before.select(*KEY), KEY, "left_semi").withColumn("keeper", F.lit(None).cast("long"))
            batch = batch.join(before.select(*KEY), KEY, "left_anti").unionByName(known)
        level, run = 0, self._write(batch)
        while True:
            if level == len(self.levels):
                self.levels.append([])
            self.levels[level].append(run)
            if len(self.levels[level]) < self.fan:
                return
            run = self._write(self._merge(self.levels[level]))
            self.levels[level] = []
            level += 1


def text_lines(text) -> F.Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def dropped_lines(store: Store, docs: DataFrame, least_chars: int = 40, least_docs: int = 5) -> DataFrame:
    """(doc_id, dropped): places, from 0, of the lines that a document loses; doc_ids must differ."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    lines = docs.select("doc_id", F.posexplode_outer(text_lines(F.col("text"))).alias("line_no", "line")) \
        .where(F.length("line") >= least_chars) \
        .select("doc_id", "line_no", F.translate(F.btrim("line", F.lit(SPACE)), upper, lower).alias("key")) \
        .where(F.length("key") >= least_chars) \
        .select("doc_id", "line_no", F.xxhash64("key").alias("key_a"), F.xxhash64(F.lit("second"), "key").alias("key_b"))
    lines = store.write("lines", lines)
    # The largest doc_id keeps a line, so batches go from the largest to the smallest.
    cuts = lines.agg(F.percentile_approx("doc_id", [k / BATCHES for k in range(1, BATCHES)])).first()[0] or []
    bounds = [None, *sorted(set(cuts)), None]
    runs = LineRuns(store)
    for low, high in reversed(list(zip(bounds, bounds[1:]))):
        inside = F.lit(True) if low is None else F.col("doc_id") > low
        runs.add(lines.where(inside if high is None else inside & (F.col("doc_id") <= high)))
    common = runs.merged().where(F.col("n_docs") >= least_docs).select(*KEY, "keeper")
    return lines.join(common, KEY).where("doc_id <> keeper").groupBy("doc_id").agg(F.collect_list("line_no").alias("dropped"))


def drop_common_lines(docs: DataFrame, least_chars: int = 40, least_docs: int = 5) -> DataFrame:
    """``docs`` with common lines left in the largest doc_id that holds them.

    Lines whose key has at least ``least_chars`` characters and is in at least
    ``least_docs`` documents are common. Adds n_lines (before) and n_dropped;
    columns of those names are replaced.
    """
    store = Store.for_job(docs.sparkSession, "lines")
    row, lines, dropped = (free_name(docs, x) for x in ("row", "lines", "dropped"))
    docs = with_row_ids(store, docs, row)
    lost = dropped_lines(store, docs.select(F.col(row).alias("doc_id"), "text"), least_chars, least_docs).toDF(row, dropped)
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), dropped)
    kept = F.array_join(F.transform(left, lambda i: F.get(lines, i)), "\n")
    return docs.join(lost, row, "left").withColumn(lines, text_lines(F.col("text"))) \
        .withColumns({"text": F.when(F.col(dropped).isNull(), F.coalesce("text", F.lit(""))).otherwise(kept),
                      "n_lines": F.size(lines).cast("long"), "n_dropped": F.coalesce(F.size(dropped), F.lit(0)).cast("long")}) \
        .drop(row, lines, dropped)


def line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document loses to the line rule, and a digest of what it keeps."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return drop_common_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


LINE_DEDUP_SQL = r"""
WITH lines AS (
  SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
         generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS line_no FROM documents),
keyed AS (
  SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key FROM lines),
common AS (
  SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 40 GROUP BY key HAVING count(DISTINCT doc_id) >= 5)
SELECT doc_id, count(*) AS n_lines, count(keeper) FILTER (WHERE doc_id <> keeper) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (WHERE keeper IS NULL OR doc_id = keeper), '')) AS kept_sha256
FROM keyed LEFT JOIN common USING (key) GROUP BY doc_id
"""
