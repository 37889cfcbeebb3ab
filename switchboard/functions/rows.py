"""Row-level helpers: canonical forms for comparison, null-safe hashing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def canonical(c: Column, dtype: T.DataType) -> Column:
    """A comparable form of a value of any type.

    Maps cannot be grouped or compared in Spark, and two maps with the same
    entries may store them in another order. Maps become their entries sorted
    by key (recursively), so equal maps give equal values.
    """
    if isinstance(dtype, T.MapType):
        entries = F.map_entries(c)
        if _needs_canon(dtype.valueType):
            entries = F.transform(entries, lambda e: F.struct(
                e["key"].alias("key"), canonical(e["value"], dtype.valueType).alias("value")))
        return F.array_sort(entries)
    if isinstance(dtype, T.ArrayType) and _needs_canon(dtype.elementType):
        return F.transform(c, lambda x: canonical(x, dtype.elementType))
    if isinstance(dtype, T.StructType) and _needs_canon(dtype):
        return F.when(c.isNotNull(), F.struct(*[
            canonical(c[f.name], f.dataType).alias(f.name) for f in dtype.fields]))
    return c


def _needs_canon(dtype: T.DataType) -> bool:
    if isinstance(dtype, T.MapType):
        return True
    if isinstance(dtype, T.ArrayType):
        return _needs_canon(dtype.elementType)
    if isinstance(dtype, T.StructType):
        return any(_needs_canon(f.dataType) for f in dtype.fields)
    return False


def canonical_row(df: DataFrame) -> Column:
    """The whole row as one comparable struct (maps canonicalised)."""
    return F.struct(*[canonical(F.col(f.name), f.dataType).alias(f.name) for f in df.schema.fields])


# Stand-in character for a null value in a null-safe change hash (U+0001).
NULL_MARK = "\u0001"


def compat_hash(*cols: Column) -> Column:
    """SHA-1 over the values joined by ``'||'``, nulls skipped.

    Kept for compatibility with hashes already stored; two rows that differ
    only in which column holds a null can share this hash.
    """
    return F.sha1(F.concat_ws("||", *[c.cast("string") for c in cols]))


def null_safe_hash(*cols: Column) -> Column:
    """SHA-1 over the values joined by ``'||'``, each null replaced by U+0001."""
    return F.sha1(F.concat_ws("||", *[F.coalesce(c.cast("string"), F.lit(NULL_MARK)) for c in cols]))
