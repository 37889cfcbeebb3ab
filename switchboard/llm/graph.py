"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchboard.store import Store


def components(store: Store, links: DataFrame, name: str = "components") -> DataFrame:
    """Smallest id reachable from each linked id: (id, component).

    Every round moves each id to its smallest neighbour and contracts the
    links, which at least halves the ids in all but star-like groups, whose
    leaves meet in the next round. Rounds are written tables, so a lost
    executor repeats one round only. Links are (a, b); self-links are ignored.
    """
    edges = store.write(f"{name}/links0", links.select("a", "b").where("a <> b").distinct())
    roots, round_no = None, 0
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        steps = store.write(f"{name}/steps{round_no}", both.groupBy("a").agg(F.min("b").alias("b"))
                            .select(F.col("a").alias("id"), F.least("a", "b").alias("to")))
        a, b = (steps.select(F.col("id").alias(x), F.col("to").alias(f"{x}_to")) for x in ("a", "b"))
        round_no += 1
        edges = store.write(f"{name}/links{round_no}", edges.join(a, "a").join(b, "b")
                            .select(F.col("a_to").alias("a"), F.col("b_to").alias("b")).where("a <> b").distinct())
        if roots is None:
            roots = steps.select("id", F.col("to").alias("component"))
        else:
            step = steps.select(F.col("id").alias("component"), "to")
            roots = roots.join(step, "component", "left").select("id", F.coalesce("to", "component").alias("component"))
    if roots is None:
        return links.select(F.col("a").alias("id"), F.col("b").alias("component")).limit(0)
    return store.write(f"{name}/roots", roots)
