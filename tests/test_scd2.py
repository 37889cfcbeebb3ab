"""Type-2 history: the set-based replay equals a plain sequential fold.

The drops below are made up for the test: three keys changing, repeating,
disappearing and coming back, with two drops on one day and null values.
"""

import datetime as dt

from pyspark.sql import functions as F

from switchboard.operators import scd2
from switchboard.operators.scd2 import DimensionSpec

SPEC = DimensionSpec(
    name="thing", entity="thing", natural_key="k", surrogate_key="sk",
    columns=(("k", "bigint"), ("a", "string"), ("b", "string")),
    project=lambda r: [r["k"], r["a"], r["b"]])

# (file_path, modified_at, line_no, k, a, b)
DROPS = [
    ("d1", dt.datetime(2024, 1, 1, 9), 1, 2, "x", None),
    ("d1", dt.datetime(2024, 1, 1, 9), 2, 1, "x", "y"),
    ("d1", dt.datetime(2024, 1, 1, 9), 3, 2, "x", "z"),      # last line of key 2 wins
    ("d2", dt.datetime(2024, 1, 1, 18), 1, 1, "x", "y"),     # unchanged
    ("d2", dt.datetime(2024, 1, 1, 18), 2, 2, "x", None),    # changed on the same day
    ("d3", dt.datetime(2024, 2, 1, 9), 1, 3, None, None),
    ("d3", dt.datetime(2024, 2, 1, 9), 2, 1, "x2", "y"),
    ("d4", dt.datetime(2024, 3, 1, 9), 1, 2, "x", None),     # back after a missing drop, unchanged
    ("d4", dt.datetime(2024, 3, 1, 9), 2, 3, None, None),
    ("d4", dt.datetime(2024, 3, 1, 9), 3, 1, "x", "y"),      # back to an old value
]


def brute_force():
    """Sequential fold of the drops over a list of versions."""
    versions, next_key = [], 1
    drops = sorted({(d[1], d[0]) for d in DROPS})
    for mod, path in drops:
        batch = {}
        for f, m, line, k, a, b in sorted(d for d in DROPS if d[0] == path):
            batch[k] = (a, b)
        as_of = mod.date()
        for k in sorted(batch):
            act = [v for v in versions if v["k"] == k and v["active_flag"] == 1]
            if act and (act[0]["a"], act[0]["b"]) == batch[k]:
                continue
            if act:
                act[0]["active_flag"], act[0]["end_date"] = 0, as_of
            versions.append(dict(sk=next_key, k=k, a=batch[k][0], b=batch[k][1], active_flag=1,
                                 start_date=as_of, end_date=scd2.OPEN_END))
            next_key += 1
    return sorted(tuple(v.values()) for v in versions)


def _records(spark):
    df = spark.createDataFrame(DROPS, "file_path string, modified_at timestamp, line_no int, k bigint, a string, b string")
    return df.withColumn("as_of", F.to_date("modified_at"))


def test_replay_matches_fold(spark):
    got = scd2.replay_history(_records(spark), SPEC).collect()
    assert sorted(tuple(r) for r in got) == brute_force()


def test_apply_batches_one_by_one_matches_fold(spark):
    recs = _records(spark)
    dim = spark.createDataFrame([], "sk bigint, k bigint, a string, b string, active_flag int, start_date date, end_date date")
    for path in ("d1", "d2", "d3", "d4"):
        drop = scd2._last_line_per_key(recs.filter(F.col("file_path") == path), SPEC, ["file_path"])
        as_of = drop.select("as_of").first()["as_of"]
        dim = scd2.scd2_apply(dim, drop.select("k", "a", "b"), SPEC, as_of, scd2.max_surrogate(dim, SPEC))
        dim = spark.createDataFrame(dim.collect(), dim.schema)
    assert sorted(tuple(r) for r in dim.collect()) == brute_force()


def test_second_apply_is_a_noop_and_keys_unique(spark):
    recs = _records(spark)
    dim = scd2.replay_history(recs, SPEC)
    last = scd2._last_line_per_key(recs.filter(F.col("file_path") == "d4"), SPEC, ["file_path"])
    again = scd2.scd2_apply(dim, last.select("k", "a", "b"), SPEC, dt.date(2024, 3, 1), scd2.max_surrogate(dim, SPEC))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, dim.collect()))
    assert scd2.uniqueness_report(dim, SPEC).count() == 0
    assert scd2.cdc_delta(last.select("k", "a", "b"), dim, SPEC).count() == 0
