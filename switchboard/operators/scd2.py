"""Change capture and type-2 history for dimensions.

Three entry points share one rule set:

* ``replay_history`` builds a dimension from a whole sequence of drops in one
  set-based plan. Because a key's active version is always the one opened
  last, "does this drop change key k?" equals "do k's values differ from its
  previous appearance?", which is a ``lag`` over the key's appearances in drop
  order. No loop over drops, no driver-side state.
* ``replay_onto`` does the same for new drops on top of active rows, which
  count as a drop before all others, so a load costs what is new.
* ``cdc_delta`` and ``scd2_apply`` apply one batch of records to an existing
  dimension.

Comparison is null-safe on the typed columns (null equals null, ``100.0``
equals ``100.00`` once both sides are decimals).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from typing import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN_END = dt.date(9999, 12, 31)
SCD_COLUMNS = ("active_flag", "start_date", "end_date")
RANGE = 100_000  # natural ids numbered by one task


@dataclass(frozen=True)
class DimensionSpec:
    """How one landing entity becomes a type-2 dimension."""
    name: str
    entity: str
    natural_key: str
    surrogate_key: str
    # Loaded columns in table order (natural key first) and their types.
    columns: tuple[tuple[str, str], ...]
    # Typed validated record (struct column ``record``) -> loaded columns.
    project: Callable[[Column], list[Column]] = field(compare=False)
    # Extra rule: a record failing it is quarantined before comparison.
    keep: Callable[[], Column] | None = field(default=None, compare=False)
    keep_reason: str = ""

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def value_columns(self) -> list[str]:
        return [c for c in self.column_names if c != self.natural_key]

    @property
    def table_columns(self) -> list[str]:
        return [self.surrogate_key, *self.column_names, *SCD_COLUMNS]

    @property
    def schema(self) -> str:
        """The dimension table's schema as DDL."""
        columns = ", ".join(f"`{c}` {t}" for c, t in self.columns)
        return f"{self.surrogate_key} bigint, {columns}, active_flag int, start_date date, end_date date"


def _values(spec: DimensionSpec) -> Column:
    return F.struct(*[F.col(c) for c in spec.value_columns])


def _last_line_per_key(records: DataFrame, spec: DimensionSpec, drop_cols: list[str]) -> DataFrame:
    """Within one drop, the last line of a key wins."""
    w = Window.partitionBy(*drop_cols, spec.natural_key).orderBy(F.col("line_no").desc())
    return records.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def replay_history(records: DataFrame, spec: DimensionSpec) -> DataFrame:
    """All versions after applying every drop in order, starting from empty.

    ``records``: loaded columns plus ``file_path``, ``modified_at``,
    ``line_no`` and ``as_of`` (one drop = one file). Drops are ordered by
    (modified_at, file_path).
    """
    key = spec.natural_key
    recs = _last_line_per_key(records, spec, ["file_path"])
    order = [F.col("modified_at"), F.col("file_path")]
    wk = Window.partitionBy(key).orderBy(*order)
    opened = (recs.withColumn("_prev", F.lag(_values(spec)).over(wk))
              .withColumn("_first", F.row_number().over(wk) == 1)
              .filter(F.col("_first") | ~_values(spec).eqNullSafe(F.col("_prev")))
              .drop("_prev", "_first"))
    # Each opened version ends where the key's next opened version starts.
    wo = Window.partitionBy(key).orderBy(*order)
    versions = (opened
                .withColumn("_next_as_of", F.lead("as_of").over(wo))
                .withColumn("active_flag", F.when(F.col("_next_as_of").isNull(), 1).otherwise(0))
                .withColumn("start_date", F.col("as_of"))
                .withColumn("end_date", F.coalesce(F.col("_next_as_of"), F.lit(OPEN_END))))
    return assign_keys(versions, spec, base=F.lit(0).cast("bigint"))


def replay_onto(active: DataFrame, records: DataFrame, spec: DimensionSpec, max_key: int) -> DataFrame:
    """Versions after applying new drops, in order, to a dimension's active rows.

    ``records`` is as in ``replay_history``. The result holds every row of
    ``active``, closed if its key has changed, and every version opened since;
    new surrogate keys follow ``max_key``. Versions closed earlier aren't needed
    and don't change. Replaying the drops in any number of calls gives the same
    table as one call with all of them, as long as their order is kept.
    """
    key, sk = spec.natural_key, spec.surrogate_key
    before = active.select(sk, *spec.column_names, F.col("start_date").alias("as_of"), F.lit(None).cast("timestamp").alias("modified_at"),
                           F.lit("").alias("file_path"))
    new = _last_line_per_key(records, spec, ["file_path"]).select(
        F.lit(None).cast("bigint").alias(sk), *[F.col(c).cast(t).alias(c) for c, t in spec.columns], "as_of", "modified_at", "file_path")
    wk = Window.partitionBy(key).orderBy(F.col("modified_at").asc_nulls_first(), "file_path")
    opened = (before.unionByName(new).withColumn("_prev", F.lag(_values(spec)).over(wk)).withColumn("_first", F.row_number().over(wk) == 1)
              .filter(F.col("_first") | ~_values(spec).eqNullSafe(F.col("_prev"))).drop("_prev", "_first"))
    versions = (opened.withColumn("_next", F.lead("as_of").over(wk))
                .withColumn("active_flag", F.when(F.col("_next").isNull(), 1).otherwise(0))
                .withColumn("start_date", F.col("as_of")).withColumn("end_date", F.coalesce("_next", F.lit(OPEN_END))))
    kept = versions.filter(F.col(sk).isNotNull()).select(*[_typed(spec, c) for c in spec.table_columns])
    return kept.unionByName(assign_keys(versions.filter(F.col(sk).isNull()), spec, F.lit(max_key)))


def assign_keys(versions: DataFrame, spec: DimensionSpec, base: Column) -> DataFrame:
    """Dense surrogate keys base+1, base+2, ... in (drop order, natural key) order.

    A drop is numbered in ranges of RANGE natural ids, each a window partition of its
    own, so a large batch is spread over tasks. A range's offset is the running sum of
    the rows counted in those before it; only these counts pass through one task.
    """
    numeric = dict(spec.columns)[spec.natural_key] in ("bigint", "int")
    versions = versions.withColumn("_range", F.floor(F.col(spec.natural_key) / RANGE) if numeric else F.lit(0).cast("bigint"))
    part = ["modified_at", "file_path", "_range"]
    before = Window.orderBy(*part).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (versions.groupBy(*part).agg(F.count(F.lit(1)).alias("_n"))
               .withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n"))
    within = Window.partitionBy(*part).orderBy(spec.natural_key)
    keyed = (versions.join(offsets, part)
             .withColumn(spec.surrogate_key,
                         (base + F.col("_off") + F.row_number().over(within)).cast("bigint")))
    return keyed.select(*[_typed(spec, c) for c in spec.table_columns])


def _typed(spec: DimensionSpec, name: str) -> Column:
    types = dict(spec.columns)
    types.update({spec.surrogate_key: "bigint", "active_flag": "int",
                  "start_date": "date", "end_date": "date"})
    return F.col(name).cast(types[name]).alias(name)


def cdc_delta(batch: DataFrame, dim: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Batch keys that are new or changed against the active rows.

    ``action`` is 'insert' when no active row has the key (unknown or only
    closed versions) and 'update' when the active row differs in a loaded
    column; unchanged keys give no row. The active side is reduced to the
    batch's keys by a semi join before comparison.
    """
    key = spec.natural_key
    active = (dim.filter(F.col("active_flag") == 1)
              .select(key, _values(spec).alias("_cur")))
    active = active.join(batch.select(key).distinct(), key, "left_semi")
    joined = batch.join(active, key, "left")
    action = (F.when(F.col("_cur").isNull(), F.lit("insert"))
              .when(~_values(spec).eqNullSafe(F.col("_cur")), F.lit("update")))
    return joined.withColumn("action", action).filter(F.col("action").isNotNull()).drop("_cur")


def scd2_apply(dim: DataFrame, batch: DataFrame, spec: DimensionSpec,
               as_of: Column | dt.date, max_key: int) -> DataFrame:
    """Dimension after applying one batch at ``as_of`` (a date, or a column
    of the batch when its keys come from drops of different days).

    Changed keys have their active row closed (active_flag 0, end_date as_of)
    and a new version opened (active_flag 1, start_date as_of, end_date open);
    new keys are opened. New surrogate keys follow ``max_key`` densely in
    natural-key order. Untouched rows pass unchanged.
    """
    key = spec.natural_key
    as_of_c = as_of if isinstance(as_of, Column) else F.lit(as_of)
    batch = batch.withColumn("_as_of", as_of_c.cast("date"))
    delta = cdc_delta(batch, dim, spec)
    updates = delta.filter(F.col("action") == "update").select(key, "_as_of")
    closing = F.col("_as_of").isNotNull() & (F.col("active_flag") == 1)
    kept = (dim.join(updates, key, "left")
            .withColumn("end_date", F.when(closing, F.col("_as_of")).otherwise(F.col("end_date")))
            .withColumn("active_flag", F.when(closing, F.lit(0)).otherwise(F.col("active_flag")))
            .select(*[_typed(spec, c) for c in spec.table_columns]))
    opened = assign_keys(delta.withColumns({
        "active_flag": F.lit(1), "start_date": F.col("_as_of"), "end_date": F.lit(OPEN_END),
        "modified_at": F.lit(0), "file_path": F.lit("")}), spec, F.lit(max_key))
    return kept.unionByName(opened)


def max_surrogate(dim: DataFrame, spec: DimensionSpec) -> int:
    """Greatest surrogate key in use (0 for an empty dimension): one scalar."""
    row = dim.agg(F.max(spec.surrogate_key).alias("m")).first()
    return int(row["m"] or 0)


def active(dim: DataFrame) -> DataFrame:
    """Current versions only."""
    return dim.filter(F.col("active_flag") == 1)


def as_of_view(dim: DataFrame, day: dt.date) -> DataFrame:
    """Versions valid on ``day``: start_date <= day < end_date."""
    d = F.lit(day)
    return dim.filter((F.col("start_date") <= d) & (d < F.col("end_date")))


def uniqueness_report(dim: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Natural keys with more than one active version."""
    return (active(dim).groupBy(spec.natural_key).agg(F.count(F.lit(1)).alias("active_rows"))
            .filter(F.col("active_rows") > 1))
