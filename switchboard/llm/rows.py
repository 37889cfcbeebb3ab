"""Numbers that tell rows apart where their doc_ids do not."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchboard.store import Store


def with_row_ids(store: Store, docs: DataFrame, name: str) -> DataFrame:
    """``docs`` with a long column ``name`` that no two rows share, in the order of doc_id.

    It is the doc_id itself, unless some doc_id is null or repeated. Then rows are
    numbered through sorted ranges and written, so that a number stays with its row.
    """
    own = docs.withColumn(name, F.col("doc_id").cast("long"))
    if own.groupBy(name).count().where(F.col(name).isNull() | (F.col("count") > 1)).isEmpty():
        return own
    order = [F.col("doc_id").cast("long"), F.xxhash64("text")]
    return store.write("numbered", docs.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(name, F.monotonically_increasing_id()))


def free_name(docs: DataFrame, name: str) -> str:
    """``name`` behind more underscores than any column of ``docs`` has letters."""
    return "_" * (1 + max(map(len, docs.columns))) + name
