"""Landing files: extract files dropped per organisation folder and entity.

A landing file is one row (path, entity, drop time, size, bytes). Its content
is JSON lines. These readers turn files into lines and identify drops; all of
it is column work, so files are spread over tasks like any other rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from switchboard.sources.tables import read_table


def read_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landing_files")


def org_code(path: Column | str = "file_path") -> Column:
    """Second path segment: ``landing/<org_code>/...``."""
    p = F.col(path) if isinstance(path, str) else path
    return F.element_at(F.split(p, "/"), 2)


def content_md5(content: Column | str = "content") -> Column:
    c = F.col(content) if isinstance(content, str) else content
    return F.md5(c)


def landing_lines(files: DataFrame) -> DataFrame:
    """One row per line of every file: file_path, entity, modified_at, line_no, line.

    Content is split on newline; the empty text after a final newline (and
    the single empty text of an empty file) is not a line. ``line_no`` counts
    from 1. Lines are dealt out anew, as a few small files hold much to judge.
    """
    parts = F.split(F.decode(F.col("content"), "UTF-8"), "\n")
    exploded = files.select(
        "file_path", "entity", "modified_at",
        F.size(parts).alias("_n"),
        F.posexplode(parts).alias("_pos", "line"))
    return (exploded
            .filter(~((F.col("_pos") == F.col("_n") - 1) & (F.col("line") == "")))
            .select("file_path", "entity", "modified_at",
                    (F.col("_pos") + 1).cast("int").alias("line_no"), "line")
            .repartition(files.sparkSession.sparkContext.defaultParallelism, "file_path", "line_no"))


def first_copies(files: DataFrame) -> DataFrame:
    """Non-empty files that are the first of their content in their org folder.

    Files are ordered by drop time, then path; a file whose bytes equal an
    earlier file's in the same org folder and entity is a copy. The window is
    keyed by (org, entity, hash), so each group is tiny; no global order.
    """
    keyed = (files.filter(F.col("length") > 0)
             .withColumn("org_code", org_code())
             .withColumn("content_md5", content_md5()))
    w = Window.partitionBy("org_code", "entity", "content_md5").orderBy("modified_at", "file_path")
    return keyed.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def landing_file_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of byte-identical non-empty files per org folder and entity."""
    files = (read_landing(spark, tables_dir).filter(F.col("length") > 0)
             .select(org_code().alias("org_code"), "entity", content_md5().alias("content_md5"),
                     "modified_at", "file_path"))
    return (files.groupBy("org_code", "entity", "content_md5")
            .agg(F.min_by("file_path", F.struct("modified_at", "file_path")).alias("first_path"),
                 F.count(F.lit(1)).alias("copies")))


def latest_drop_per_entity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest file per org folder and entity (ties to the greatest path)."""
    files = read_landing(spark, tables_dir).select(
        org_code().alias("org_code"), "entity", "file_path", "modified_at")
    latest = F.max_by(F.struct("file_path", "modified_at"), F.struct("modified_at", "file_path"))
    return (files.groupBy("org_code", "entity").agg(latest.alias("_l"))
            .select("org_code", "entity", "_l.file_path", "_l.modified_at"))


def last_drops(files: DataFrame) -> DataFrame:
    """Files that are their org folder's newest drop of their entity."""
    w = Window.partitionBy(org_code(), "entity").orderBy(
        F.col("modified_at").desc(), F.col("file_path").desc())
    return files.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")
