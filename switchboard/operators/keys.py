"""Surrogate-key lookups and load guards for fact tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from switchboard.operators.scd2 import DimensionSpec, active


class LoadRefused(RuntimeError):
    """A fact load was refused; nothing was written."""


@dataclass(frozen=True)
class Lookup:
    """Swap the natural id in ``column`` (an expression over the batch) for
    the surrogate key of its active row in ``dimension``; the result is named
    ``output``. Columns of that row named in ``also`` come with it."""
    output: str
    dimension: str
    natural: Column
    also: tuple[str, ...] = ()


def resolve_keys(batch: DataFrame, lookups: list[Lookup], dims: dict[str, DataFrame],
                 specs: dict[str, DimensionSpec]) -> DataFrame:
    """Left-join each lookup's active dimension rows; unmatched or null ids
    give a null key and keep the row. Only active versions are joined (at most
    one per key, see ``uniqueness_report``), so the row count is unchanged.

    The join strategy is left to the optimizer: a small dimension is
    broadcast from its file statistics, a large one is shuffled.
    """
    out = batch
    for lk in lookups:
        spec = specs[lk.dimension]
        nat = f"_nat_{lk.output}"
        side = active(dims[lk.dimension]).select(
            F.col(spec.natural_key).alias(nat), F.col(spec.surrogate_key).alias(f"_sk_{lk.output}"),
            *[F.col(c).alias(f"_{lk.output}_{c}") for c in lk.also])
        out = (out.withColumn(nat, lk.natural.cast("bigint"))
               .join(side, nat, "left")
               .drop(nat)
               .withColumnRenamed(f"_sk_{lk.output}", f"_key_{lk.output}"))
    return out


def match_counts(batch: DataFrame, lookups: list[Lookup], dims: dict[str, DataFrame],
                 specs: dict[str, DimensionSpec]) -> DataFrame:
    """One row per lookup: batch rows, rows whose id has an active row, and
    whether the load must fail (a non-empty batch that matches nothing)."""
    parts = []
    for lk in lookups:
        spec = specs[lk.dimension]
        keys = (active(dims[lk.dimension]).select(F.col(spec.natural_key).alias("_k"))
                .distinct().withColumn("_hit", F.lit(1)))
        ids = batch.select(lk.natural.cast("bigint").alias("_k"))
        parts.append(ids.join(keys, "_k", "left").agg(
            F.count(F.lit(1)).alias("rows"), F.count("_hit").alias("matched"))
            .select(F.lit(lk.dimension).alias("dimension"), "rows", "matched"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return (out.withColumn("unmatched", F.col("rows") - F.col("matched"))
            .withColumn("fails", (F.col("rows") > 0) & (F.col("matched") == 0)))


def clashing_ids(batch: DataFrame, existing: DataFrame, key: str = "interaction_id") -> DataFrame:
    """Distinct ids of the batch already present in the fact table."""
    return (batch.select(key).filter(F.col(key).isNotNull()).distinct()
            .join(existing.select(key), key, "left_semi"))


def dup_guard(batch: DataFrame, existing: DataFrame | None, mode: str = "fail",
              key: str = "interaction_id", refusals: str | None = None) -> DataFrame:
    """Protect a fact table from loading the same interaction twice.

    ``fail``: raise ``LoadRefused`` when any id clashes. All clashing ids are
    written to a new Parquet table at ``refusals``, which the error names.
    ``skip``: leave out rows whose id is already loaded (anti join), which
    makes a restarted load idempotent.
    """
    if existing is None:
        return batch
    if mode == "skip":
        return batch.join(existing.select(key).distinct(), key, "left_anti")
    clashes = clashing_ids(batch, existing, key)
    if refusals:
        clashes.write.parquet(refusals)
        clashes = batch.sparkSession.read.parquet(refusals)
    count = clashes.count()
    if count:
        raise LoadRefused(f"{count} interaction ids already loaded" + (f", listed in {refusals}" if refusals else ""))
    return batch
