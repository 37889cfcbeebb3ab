"""Tables a job run writes: silver records, quarantine, dimensions, facts.

A ``Store`` is a folder on shared storage (see ``session.run_dir``). Writing
a stage and reading it back cuts the lineage, so later stages plan against a
plain Parquet scan and a lost executor recomputes from the written table,
not from the raw input.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from switchboard.session import run_dir


@dataclass(frozen=True)
class Store:
    spark: SparkSession
    base: str

    @classmethod
    def for_job(cls, spark: SparkSession, job: str) -> "Store":
        return cls(spark, run_dir(spark, job))

    def path(self, name: str) -> str:
        return f"{self.base}/{name}"

    def write(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Write a new table (fails if the name is taken) and read it back."""
        w = df.write.mode("errorifexists")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(self.path(name))
        return self.read(name)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        df.write.mode("append").parquet(self.path(name))
        return self.read(name)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def exists(self, name: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        jpath = jvm.org.apache.hadoop.fs.Path(self.path(name))
        fs = jpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return bool(fs.exists(jpath))
